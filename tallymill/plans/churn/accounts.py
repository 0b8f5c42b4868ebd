"""Account schema and validation rules for training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize
from tallymill.functions.columns import all_not_null
from tallymill.functions.numbers import is_finite
from tallymill.sources.csv_audit import find_invalid_lines
from tallymill.sources.datasets import SCHEMAS
from tallymill.sources.quarantine import write_quarantine

ACCOUNT_SCHEMA = SCHEMAS["churn_accounts"]
LABEL = "churn_int"

# Expected source CSV header: same columns and order as ACCOUNT_SCHEMA, but different names.
HEADER = (
    "customerID",
    "tenure",
    "PhoneService",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "MonthlyCharges",
    "TotalCharges",
    "Churn",
    "ChurnInt",
)


def filter_valid_accounts(accounts: DataFrame) -> DataFrame:
    """Return accounts with no nulls, finite charges and a label of 0 or 1."""
    finite_charges = is_finite(F.col("monthly_charges")) & is_finite(
        F.col("total_charges")
    )
    return accounts.where(
        all_not_null(accounts.columns) & finite_charges & F.col(LABEL).isin(0, 1)
    )


def quarantine_invalid_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine and return the CSV lines that `filter_valid_accounts` rejects, with reasons."""
    rules = {LABEL: lambda label: F.when(~label.isin(0, 1), "bad_label")}
    invalid_lines = materialize(find_invalid_lines(lines, ACCOUNT_SCHEMA, rules))
    write_quarantine(invalid_lines, quarantine_path)
    return invalid_lines


def compute_churn_by_segment(accounts: DataFrame) -> DataFrame:
    """Aggregate observed churn for valid accounts by contract and payment method."""
    segments = filter_valid_accounts(accounts).groupBy("contract", "payment_method")
    return segments.agg(
        F.count("*").alias("accounts"),
        F.sum(LABEL).alias("churners"),
        F.avg(LABEL).alias("churn_rate"),
        F.avg("tenure").alias("mean_tenure"),
        F.avg("monthly_charges").alias("mean_monthly_charges"),
    )
