"""Export the churn model as an MLlib pipeline and score records with it."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.functions.numbers import is_finite
from tallymill.plans.churn.accounts import filter_valid_accounts
from tallymill.plans.churn.model import INPUTS, ChurnModel


def train_and_export_model(accounts: DataFrame, path: str) -> PipelineModel:
    """Train on valid accounts, save the model to a new directory and return the reloaded copy."""
    ChurnModel.fit(filter_valid_accounts(accounts)).as_pipeline().save(path)
    return PipelineModel.load(path)


def score_records(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Add ``outcome``, the ``features`` array, churn ``probability`` and ``prediction``.

    The outcome is ``incomplete`` if an input is null or non-finite, ``unseen_method`` if the
    payment method was not seen in training, and ``scored`` otherwise. The other three columns
    are null for unscored rows.
    """
    indexer, assembler, _ = model.stages
    keep_invalid_params = {
        stage.handleInvalid: "keep" for stage in (indexer, assembler)
    }
    finite_charges = is_finite(F.col("monthly_charges")) & is_finite(
        F.col("total_charges")
    )
    outcome = (
        F.when(~(all_not_null(INPUTS) & finite_charges), "incomplete")
        .when(F.col(indexer.getOutputCol()) == len(indexer.labels), "unseen_method")
        .otherwise("scored")
    )
    is_scored = F.col("outcome") == "scored"
    scores = model.transform(records, keep_invalid_params).withColumn(
        "outcome", outcome
    )
    return scores.select(
        *records.columns,
        "outcome",
        F.when(is_scored, vector_to_array("features")).alias("features"),
        F.when(is_scored, vector_to_array("probability")[1]).alias("probability"),
    ).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
