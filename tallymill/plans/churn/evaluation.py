"""Churn model evaluation. Input records must already have passed `filter_valid_accounts`."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.core.literals import create_literal_df
from tallymill.core.scratch import materialize
from tallymill.ml.categories import CategoryIndex
from tallymill.ml.grouped_logistic import fit_logistic_per_group, predict_margin
from tallymill.ml.logistic import log_loss
from tallymill.ml.roc import auc_per_name
from tallymill.operators.joins import lookup_join
from tallymill.plans.churn.accounts import LABEL
from tallymill.plans.churn.model import FEATURES, INPUTS, ChurnModel

NUM_FOLDS = 5
REG_PARAMS = (0.0, 0.01, 0.1)


def customer_fold() -> Column:
    """Assign a fold: the customer ID's last code point modulo `NUM_FOLDS`, or 0 for an empty ID.

    Unlike a random split, this is deterministic and keeps a customer's records in one fold.
    """
    return F.ascii(F.substring("customer_id", -1, 1)) % NUM_FOLDS


def evaluate_holdout(valid_accounts: DataFrame) -> DataFrame:
    """Train with fold 0 held out and return the ROC AUC for the ``train`` and ``test`` sets."""
    is_test = customer_fold() == 0
    model = ChurnModel.fit(valid_accounts.where(~is_test))
    scores = model.score(valid_accounts).withColumn(
        "data_set", F.when(is_test, "test").otherwise("train")
    )
    auc_by_split = auc_per_name(
        scores, "probability", LABEL, "data_set", ["train", "test"]
    )
    scored_rows = (F.col("positives") + F.col("negatives")).alias("scored_rows")
    return auc_by_split.select("data_set", scored_rows, "positives", "roc_auc")


def compute_calibration(valid_accounts: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed churn in equal-width bins of predicted probability."""
    bin_index = F.least(
        F.floor(F.col("probability") * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    scores = ChurnModel.fit(valid_accounts).score(valid_accounts)
    return scores.groupBy(bin_index.alias("band")).agg(
        F.count("*").alias("accounts"),
        F.sum(LABEL).alias("churners"),
        F.avg("probability").alias("mean_probability"),
    )


@dataclass(frozen=True)
class CrossValidationResult:
    """Test log loss per penalty and fold, and the penalty with the lowest mean loss."""

    losses: DataFrame
    best_penalty: float | None


def cross_validate(
    valid_accounts: DataFrame, reg_params: Sequence[float] = REG_PARAMS
) -> CrossValidationResult:
    """Compare regularization strengths by log loss using k-fold cross-validation.

    Each fold's payment method index is fitted on the other folds, and test rows with an
    unseen method are excluded. All models are fitted together, sharing a few passes over the data.
    """
    test_df = valid_accounts.select(*INPUTS, LABEL, customer_fold().alias("fold"))
    other_folds = [
        (F.col("fold") + offset) % NUM_FOLDS for offset in range(1, NUM_FOLDS)
    ]
    train_df = test_df.withColumn("fold", F.explode(F.array(*other_folds)))
    index = CategoryIndex.fit(train_df, "payment_method", by=["fold"])
    models = fit_logistic_per_group(
        index.apply(train_df), ["fold"], FEATURES, LABEL, reg_params
    )

    indexed_test_df = index.apply(test_df).dropna(subset="payment_method_index")
    fold_metrics = (
        lookup_join(indexed_test_df, models, ["fold"], "inner")
        .groupBy("penalty", "fold")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(log_loss(predict_margin(FEATURES), F.col(LABEL))).alias("log_loss"),
        )
    )
    grid = create_literal_df(
        valid_accounts.sparkSession,
        product(reg_params, range(NUM_FOLDS)),
        "penalty double, fold int",
    )
    losses = materialize(
        grid.join(fold_metrics, grid.columns, "left").fillna({"test_rows": 0})
    )
    mean_losses = losses.groupBy("penalty").agg(F.avg("log_loss").alias("mean_loss"))
    best_row = mean_losses.dropna().orderBy("mean_loss", "penalty").first()
    return CrossValidationResult(losses, best_row.penalty if best_row else None)
