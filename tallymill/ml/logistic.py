"""Fit a single binary logistic regression with MLlib."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.literals import create_literal_df
from tallymill.functions.numbers import is_finite

INTERCEPT = "intercept"
MAX_ITERATIONS = 100

# MLlib's default of 1e-6 stops before the coefficients of correlated features have converged.
_TOLERANCE = 1e-10

# A principal component of the standardized features is treated as constant below this variance.
_MIN_VARIANCE = 1e-12


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Return the negative log-likelihood of the true label, finite for any finite margin."""
    error_margin = margin * (1 - 2 * label)
    return (error_margin + F.abs(error_margin)) / 2 + F.log1p(
        F.exp(-F.abs(error_margin))
    )


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model whose weights are the log-odds per unit of each unscaled feature.

    If the training set was empty, every coefficient is None and all scores are null.
    """

    intercept: float | None
    weights: Mapping[str, float | None]

    def terms(self) -> list[tuple[str, float | None]]:
        """Return ``(term, coefficient)`` pairs, starting with the intercept."""
        return [(INTERCEPT, self.intercept), *self.weights.items()]

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` to a batch or streaming DataFrame.

        All three are null if any feature is null or non-finite. They use plain column arithmetic,
        so scoring stays within whole-stage code generation and builds no feature vectors.
        """
        margin = F.lit(self.intercept).cast("double")
        for name, weight in self.weights.items():
            margin = margin + F.when(is_finite(F.col(name)), F.col(name)) * F.lit(
                weight
            )
        return (
            df.withColumn("margin", margin)
            .withColumn("probability", sigmoid(F.col("margin")))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        )

    def as_pipeline(
        self, spark: SparkSession, label_col: str = "label"
    ) -> PipelineModel:
        """Convert to a fitted MLlib pipeline for use with other stages, evaluators and persistence.

        The pipeline adds the vector columns ``features``, ``rawPrediction`` and ``probability``,
        plus ``prediction``. A model with an empty training set predicts a probability of 0.5.
        """
        intercept, *weights = (value or 0.0 for _, value in self.terms())
        coef_matrix = Matrices.dense(1, len(weights), weights)
        intercept_vector = Vectors.dense(intercept)
        pipeline = build_classifier_pipeline(list(self.weights), label_col)
        # MLlib only creates models by fitting, so pin the coefficients with equal bounds.
        pipeline.getStages()[-1].setParams(
            lowerBoundsOnCoefficients=coef_matrix,
            upperBoundsOnCoefficients=coef_matrix,
            lowerBoundsOnIntercepts=intercept_vector,
            upperBoundsOnIntercepts=intercept_vector,
            maxIter=0,
        )
        unit_variance_rows = [
            (*[value] * len(weights), abs(value)) for value in (-1.0, 0.0, 1.0)
        ]
        return pipeline.fit(
            create_literal_df(spark, unit_variance_rows, [*self.weights, label_col])
        )


def build_classifier_pipeline(
    feature_cols: Sequence[str], label_col: str, penalty: float = 0.0
) -> Pipeline:
    """Build an MLlib pipeline of feature assembly followed by logistic regression."""
    classifier = LogisticRegression(
        labelCol=label_col,
        family="binomial",
        regParam=penalty,
        maxIter=MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    assembler = VectorAssembler(
        inputCols=list(feature_cols), outputCol=classifier.getFeaturesCol()
    )
    return Pipeline(stages=[assembler, classifier])


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float = 0.0
) -> LogisticModel:
    """Fit by maximum likelihood with an intercept. Features must be finite and labels 0 or 1.

    ``penalty`` is the L2 regularization strength, applied to the standardized coefficients.
    """
    covariance = _compute_covariance(df, feature_cols)
    if covariance is None:
        return LogisticModel(None, dict.fromkeys(feature_cols))
    # Each solver iteration scans the data, and decorrelated inputs need far fewer iterations.
    # The optimum is the same unless there is a penalty, which is defined on the original features.
    projection = (
        np.eye(len(feature_cols)) if penalty else _decorrelation_matrix(covariance)
    )
    input_exprs = {
        f"_input{i}": sum(
            F.col(name) * loading for name, loading in zip(feature_cols, loadings)
        )
        for i, loadings in enumerate(projection.T.tolist())
    }
    train_df = df.withColumns(input_exprs).select(*input_exprs, label_col)
    model = (
        build_classifier_pipeline(list(input_exprs), label_col, penalty)
        .fit(train_df)
        .stages[-1]
    )
    weights = projection @ model.coefficients.toArray()
    return LogisticModel(model.intercept, dict(zip(feature_cols, weights.tolist())))


def _compute_covariance(
    df: DataFrame, feature_cols: Sequence[str]
) -> np.ndarray | None:
    """Return the feature covariance matrix, or None if ``df`` is empty."""
    pairs = combinations_with_replacement(feature_cols, 2)
    upper_triangle = df.agg(*(F.covar_pop(*pair) for pair in pairs)).first()
    if None in tuple(upper_triangle):
        return None
    matrix = np.zeros((len(feature_cols),) * 2)
    upper_indices = np.triu_indices(len(feature_cols))
    matrix[upper_indices] = matrix.T[upper_indices] = tuple(upper_triangle)
    return matrix


def _decorrelation_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return a projection with one column per uncorrelated component, zeroing constant ones."""
    if not np.isfinite(covariance).all():
        return np.eye(len(covariance))
    stddevs = np.sqrt(np.diag(covariance))
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance * np.outer(scales, scales))
    return scales[:, None] * eigenvectors * (eigenvalues > _MIN_VARIANCE)
