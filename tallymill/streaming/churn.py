"""Score a stream of account records with the churn model."""

from pyspark.sql import DataFrame

from tallymill.plans.churn.accounts import filter_valid_accounts
from tallymill.plans.churn.model import ChurnModel
from tallymill.streaming.runner import RunningJob, append_to_folder


def start_churn_scoring(
    accounts: DataFrame, training_df: DataFrame, folder: str, drain: bool = True
) -> RunningJob:
    """Append a churn probability and prediction for every streamed record.

    The first run fits the model on the valid records in ``training_df`` and saves it next to the
    checkpoint. Every restart loads that model, even if the training data has changed.
    """
    spark = accounts.sparkSession
    model_folder = f"{folder}/model"
    model = ChurnModel.load(spark, model_folder)
    if model is None:
        model = ChurnModel.fit(filter_valid_accounts(training_df))
        model.save(model_folder)
    scores = model.score(accounts).select(
        "customer_id", "tenure", "probability", "prediction"
    )
    return append_to_folder(scores, folder, drain)
