"""Churn model: logistic regression on tenure, charges and the indexed payment method."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.literals import create_literal_df
from tallymill.core.scratch import materialize
from tallymill.ml.categories import CategoryIndex
from tallymill.ml.grouped_logistic import fit_logistic_per_group
from tallymill.ml.logistic import INTERCEPT, LogisticModel, fit_logistic
from tallymill.ml.roc import area_under_roc
from tallymill.plans.churn.accounts import ACCOUNT_SCHEMA, LABEL, filter_valid_accounts
from tallymill.sources.csv import scan_typed
from tallymill.sources.versioned import VersionedTable

NUMERIC_INPUTS = ("tenure", "monthly_charges", "total_charges")
INPUTS = (*NUMERIC_INPUTS, "payment_method")
FEATURES = (*NUMERIC_INPUTS, "payment_method_index")

_INDEX_SCHEMA = "payment_method string, frequency bigint, payment_method_index int"
_TERMS_SCHEMA = "term string, coefficient double"


@dataclass(frozen=True)
class ChurnModel:
    """A payment method index and the classifier fitted with it."""

    payment_methods: CategoryIndex
    classifier: LogisticModel

    @classmethod
    def fit(cls, valid_accounts: DataFrame) -> Self:
        """Fit the index and classifier on records that have passed `filter_valid_accounts`."""
        payment_methods = CategoryIndex.fit(valid_accounts, "payment_method")
        return cls(
            payment_methods,
            fit_logistic(payment_methods.apply(valid_accounts), FEATURES, LABEL),
        )

    def score(self, accounts: DataFrame) -> DataFrame:
        """Add the payment method index, ``margin``, ``probability`` and ``prediction``.

        Supports batch and streaming DataFrames. All rows are kept; scores are null if an input
        is null, non-finite or an unseen category.
        """
        return self.classifier.score(self.payment_methods.apply(accounts))

    def coefficients(self) -> DataFrame:
        """Return one coefficient row per ``term``, including the intercept."""
        spark = self.payment_methods.table.sparkSession
        return create_literal_df(spark, self.classifier.terms(), _TERMS_SCHEMA)

    def as_pipeline(self) -> PipelineModel:
        """Build a fitted MLlib pipeline (indexer, assembler, classifier) for raw records."""
        classifier = self.classifier.as_pipeline(
            self.payment_methods.table.sparkSession, LABEL
        )
        return PipelineModel([self.payment_methods.as_stage(), *classifier.stages])

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already contain a model."""
        index_table, terms_table = _get_model_tables(
            self.payment_methods.table.sparkSession, path
        )
        if terms_table.exists():
            raise FileExistsError(f"{path} already holds a model")
        index_table.commit(self.payment_methods.table)
        terms_table.commit(self.coefficients())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self | None:
        """Load the model from ``path``, or return None if it is missing or partially saved."""
        index_table, terms_table = _get_model_tables(spark, path)
        if not terms_table.exists():
            return None
        weights = dict(terms_table.read().collect())
        classifier = LogisticModel(
            weights[INTERCEPT], {name: weights[name] for name in FEATURES}
        )
        return cls(CategoryIndex(index_table.read(), "payment_method"), classifier)


def _get_model_tables(
    spark: SparkSession, path: str
) -> tuple[VersionedTable, VersionedTable]:
    return (
        VersionedTable(spark, f"{path}/payment_methods", _INDEX_SCHEMA),
        VersionedTable(spark, f"{path}/terms", _TERMS_SCHEMA),
    )


def with_method_index(valid_accounts: DataFrame) -> DataFrame:
    """Add ``payment_method_index`` using an index fitted on the same records."""
    return CategoryIndex.fit(valid_accounts, "payment_method").apply(valid_accounts)


def predict_churn(
    spark: SparkSession, path: str, file_format: str | None = None
) -> dict[str, DataFrame]:
    """Train on CSV files with headers and return ``coefficients``, ``scores`` and ``roc_auc``.

    The model scores its own training rows, so the AUC is in-sample. The parsed records are
    materialized so that later passes do not reparse the files.
    """
    valid_accounts = filter_valid_accounts(
        scan_typed(spark, path, ACCOUNT_SCHEMA, file_format)
    )
    train_df = materialize(valid_accounts.select("customer_id", *INPUTS, LABEL))
    model = ChurnModel.fit(train_df)
    scores = model.score(train_df).select(
        "customer_id", LABEL, "payment_method_index", "probability", "prediction"
    )
    return {
        "coefficients": model.coefficients(),
        "scores": scores,
        "roc_auc": area_under_roc(scores, "probability", LABEL),
    }


def fit_per_contract(
    valid_accounts: DataFrame, min_rows_per_label: int = 10
) -> DataFrame:
    """Fit a model for each contract with enough rows of both labels and return the coefficients.

    All models share one payment method index, so their coefficients are comparable.
    """
    models = fit_logistic_per_group(
        with_method_index(valid_accounts),
        ["contract"],
        FEATURES,
        LABEL,
        min_rows_per_label=min_rows_per_label,
    )
    coefficients_by_term = F.map_from_arrays(
        F.lit([INTERCEPT, *FEATURES]), "coefficients"
    )
    return models.select(
        "contract",
        F.explode(coefficients_by_term).alias("term", "coefficient"),
        "training_rows",
    )
