"""Queries over ``churn_accounts`` and the source files in ``churn_csv_lines``."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.literals import create_literal_df
from tallymill.core.scratch import new_scratch_path
from tallymill.ml.categories import CategoryIndex
from tallymill.ml.roc import auc_per_score
from tallymill.plans.churn import evaluation
from tallymill.plans.churn.accounts import (
    ACCOUNT_SCHEMA,
    HEADER,
    LABEL,
    compute_churn_by_segment,
    quarantine_invalid_lines,
    filter_valid_accounts,
)
from tallymill.plans.churn.handover import train_and_export_model, score_records
from tallymill.plans.churn.model import (
    FEATURES,
    NUMERIC_INPUTS,
    ChurnModel,
    fit_per_contract,
    predict_churn,
    with_method_index,
)
from tallymill.sources.csv import parse_lines, scan_typed
from tallymill.sources.csv_audit import check_headers
from tallymill.sources.datasets import read_table, table_path
from tallymill.sources.formats import FORMATS, read_as, write_as

logger = logging.getLogger(__name__)

# Standard contract types and their term lengths in months.
CONTRACT_TERMS = (("Rolling", 1), ("12 months", 12), ("24 months", 24))


def _read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "churn_accounts")


def _read_valid_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_accounts(_read_accounts(spark, folder))


def csv_scan_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each CSV data line into a typed record, with null for malformed fields."""
    return scan_typed(spark, table_path(folder, "churn_csv_lines"), ACCOUNT_SCHEMA)


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each source file's header and field counts against the expected columns."""
    return check_headers(read_table(spark, folder, "churn_csv_lines"), HEADER)


def churn_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each CSV line excluded from training with its first invalid column and reason."""
    lines = read_table(spark, folder, "churn_csv_lines")
    return quarantine_invalid_lines(lines, new_scratch_path(spark, "quarantine")).drop(
        "line"
    )


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the churn job's score for each valid CSV record, with the in-sample ROC AUC."""
    report = predict_churn(spark, table_path(folder, "churn_csv_lines"))
    auc = report["roc_auc"].first().roc_auc
    return report["scores"].withColumn("roc_auc", F.lit(auc).cast("double"))


def churn_model_handover(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the accounts, export and reload it, then score the CSV lines."""
    model = train_and_export_model(
        _read_accounts(spark, folder), new_scratch_path(spark, "churn-model")
    )
    lines = read_table(spark, folder, "churn_csv_lines")
    scores = score_records(model, parse_lines(lines, ACCOUNT_SCHEMA, keep=["line_id"]))
    return scores.select(
        "line_id", "customer_id", "outcome", "features", "probability", "prediction"
    )


def named_format_read(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the accounts through CSV and Parquet, selecting the reader by format name."""

    def round_trip(file_format: str) -> DataFrame:
        path = new_scratch_path(spark, "accounts")
        write_as(_read_accounts(spark, folder), path, file_format)
        reloaded_accounts = read_as(spark, path, file_format, ACCOUNT_SCHEMA)
        return reloaded_accounts.select(F.lit(file_format).alias("file_format"), "*")

    return reduce(DataFrame.union, map(round_trip, FORMATS))


def inline_lookup_join(
    spark: SparkSession,
    folder: str,
    contract_terms: Sequence[tuple[str, int]] = CONTRACT_TERMS,
) -> DataFrame:
    """Inner join the accounts to an inline lookup table of contract term lengths."""
    lookup = create_literal_df(
        spark, contract_terms, "contract string, term_months int"
    )
    accounts_with_term = _read_accounts(spark, folder).join(lookup, "contract")
    return accounts_with_term.select("customer_id", "contract", "tenure", "term_months")


def churn_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the observed churn rate by contract and payment method."""
    return compute_churn_by_segment(_read_accounts(spark, folder))


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment method's frequency among valid accounts and its category index."""
    return CategoryIndex.fit(
        _read_valid_accounts(spark, folder), "payment_method"
    ).table


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training matrix: an ordered feature array and a label per valid account."""
    features = F.array(*FEATURES).cast("array<double>").alias("features")
    return with_method_index(_read_valid_accounts(spark, folder)).select(
        "customer_id", features, LABEL
    )


def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the churn model and return its coefficients, in log-odds per unit of each feature."""
    return ChurnModel.fit(_read_valid_accounts(spark, folder)).coefficients()


def logistic_fit_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one model per contract and return the coefficients for comparing churn drivers."""
    return fit_per_contract(_read_valid_accounts(spark, folder))


def logistic_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Score unlabelled accounts with a model trained on the valid labelled accounts."""
    unlabelled = _read_accounts(spark, folder).where(F.col(LABEL).isNull())
    scores = ChurnModel.fit(_read_valid_accounts(spark, folder)).score(unlabelled)
    return scores.select("customer_id", "tenure", "margin", "probability", "prediction")


def churn_holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the model's ROC AUC on the holdout and training sets."""
    return evaluation.evaluate_holdout(_read_valid_accounts(spark, folder))


def churn_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log loss of three regularization strengths on five folds and log the best one."""
    cv_result = evaluation.cross_validate(_read_valid_accounts(spark, folder))
    logger.info(
        "The penalty with the lowest mean log loss is %s", cv_result.best_penalty
    )
    return cv_result.losses


def churn_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed churn across ten probability bins."""
    return evaluation.compute_calibration(_read_valid_accounts(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric input as a standalone churn predictor."""
    return auc_per_score(_read_accounts(spark, folder), NUMERIC_INPUTS, LABEL)
