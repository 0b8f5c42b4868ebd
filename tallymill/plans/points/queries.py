"""Queries over the ``labelled_points`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import is_finite
from tallymill.ml.logistic import fit_logistic
from tallymill.ml.roc import binned_auc_per_score, roc_points
from tallymill.sources.datasets import read_table

FEATURES = ("feature1", "feature2")


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labelled_points")


def point_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic regression on points with a 0/1 label and finite features, then score them."""
    valid_points = _points(spark, folder).where(F.col("label").isin(0, 1))
    for feature in FEATURES:
        valid_points = valid_points.where(is_finite(F.col(feature)))
    return (
        fit_logistic(valid_points, FEATURES, "label").score(valid_points).drop("margin")
    )


def roc_curve(spark: SparkSession, folder: str, score: str = "feature1") -> DataFrame:
    """Compute a feature's ROC curve, with one point per distinct value, for threshold selection."""
    return roc_points(_points(spark, folder), score, "label")


def roc_auc_binned(spark: SparkSession, folder: str, bins: int = 1000) -> DataFrame:
    """Approximate each feature's ROC AUC using quantile bins."""
    return binned_auc_per_score(_points(spark, folder), FEATURES, "label", bins)
