"""Fit many logistic regressions in parallel, one per group and penalty.

MLlib fits one model at a time, with dozens of passes each, and ``applyInPandas`` would load an
entire group into one task. Newton's method only needs sums over the rows, so a single aggregation
updates all models at once, and they converge in about six iterations. Models are stored as
DataFrame rows, so there is no limit on the size or number of groups.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize, materialize_and_observe
from tallymill.functions.numbers import is_finite
from tallymill.ml.logistic import MAX_ITERATIONS, log_loss, sigmoid
from tallymill.operators.joins import fits_broadcast, lookup_join
from tallymill.operators.layout import cached, ensure_parallelism
from tallymill.operators.null_safe import join_null_safe

logger = logging.getLogger(__name__)

# A model has converged once a step reduces its mean loss by less than roughly this amount.
# Convergence is quadratic, so the coefficients are then accurate to about the same tolerance.
_TOLERANCE = 1e-9

# Keeps the Hessian invertible for constant or collinear features without changing the optimum.
_DAMPING = 1e-12


def fit_logistic_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
    penalties: Sequence[float] = (0.0,),
    min_rows_per_label: int = 0,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit the same model as `fit_logistic` to each group with enough rows of both labels.

    Returns one row per group and ``penalty``, with ``training_rows`` and ``coefficients`` (the
    intercept, then the log-odds per unit of each feature). A model that hasn't ``converged``
    within ``max_steps`` keeps the coefficients from its last iteration, and a warning is logged.
    """
    stats_df = materialize(
        _compute_group_stats(
            df, group_keys, feature_cols, label_col, min_rows_per_label
        )
    )
    can_broadcast = fits_broadcast(stats_df)
    scaled_df = lookup_join(df, stats_df, group_keys, "inner", can_broadcast).select(
        *group_keys,
        label_col,
        *(
            ((F.col(name) - F.col("_means")[i]) * F.col("_scales")[i]).alias(name)
            for i, name in enumerate(feature_cols)
        ),
    )
    penalty_expr = F.explode(F.lit([float(penalty) for penalty in penalties])).alias(
        "penalty"
    )
    models_df = stats_df.select(*group_keys, penalty_expr)
    with cached(ensure_parallelism(scaled_df)) as train_df:
        fitted_df = _minimise_loss(
            train_df, models_df, group_keys, feature_cols, label_col, max_steps
        )
    return lookup_join(fitted_df, stats_df, group_keys, is_small=can_broadcast).select(
        *group_keys,
        "penalty",
        "training_rows",
        _unscale_coefficients().alias("coefficients"),
        F.col("_converged").alias("converged"),
    )


def predict_margin(feature_cols: Sequence[str]) -> Column:
    """Return the log-odds for a row that has been joined to its model's ``coefficients``."""
    return _weighted_sum(_design_columns(feature_cols), F.col("coefficients"))


def _design_columns(feature_cols: Sequence[str]) -> list[Column]:
    return [F.lit(1.0), *map(F.col, feature_cols)]


def _compute_group_stats(
    df: DataFrame,
    group_keys: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
    min_rows: int,
) -> DataFrame:
    scales = [
        F.coalesce(F.try_divide(F.lit(1.0), F.stddev(name)), F.lit(0.0))
        for name in feature_cols
    ]
    stats_df = df.groupBy(*group_keys).agg(
        F.count("*").alias("training_rows"),
        F.least(F.sum(label_col), F.count("*") - F.sum(label_col)).alias(
            "_rarer_label_rows"
        ),
        F.array(*map(F.avg, feature_cols)).alias("_means"),
        F.array(*scales).alias("_scales"),
    )
    return stats_df.where(F.col("_rarer_label_rows") >= min_rows).drop(
        "_rarer_label_rows"
    )


def _minimise_loss(
    train_df: DataFrame,
    models_df: DataFrame,
    group_keys: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
    max_steps: int,
) -> DataFrame:
    """Fit each model's ``_beta`` with Newton's method. Finished models skip later iterations."""
    model_keys = models_df.columns
    terms = _design_columns(feature_cols)
    agg_exprs = _loss_and_derivatives(terms, F.col(label_col))
    penalty_exprs = _with_penalty()
    newton_step = _solve_linear_system(F.col("_hessian"), F.col("_gradient"))
    next_state = _next_state()
    initial_beta = F.lit([0.0] * len(terms))
    active_df = models_df.withColumns(
        {"_beta": initial_beta, "_best_beta": initial_beta, "_best_loss": F.lit(inf)}
    )
    # The set of active models only shrinks, so one broadcast size check covers all iterations.
    can_broadcast = fits_broadcast(active_df)
    finished_dfs, num_stalled = [], 0
    for _ in range(max_steps):
        loss_df = (
            lookup_join(train_df, active_df, group_keys, "inner", can_broadcast)
            .groupBy(*model_keys)
            .agg(*agg_exprs)
        )
        updated_df, metrics = materialize_and_observe(
            join_null_safe(
                loss_df,
                F.broadcast(active_df) if can_broadcast else active_df,
                model_keys,
            )
            .withColumns(penalty_exprs)
            .withColumn("_step", newton_step)
            .select(*model_keys, *next_state),
            active=F.count_if(~F.col("_done")),
            stuck=F.count_if(F.col("_done") & ~F.col("_converged")),
        )
        finished_dfs.append(updated_df.where("_done"))
        active_df = updated_df.where("NOT _done")
        num_stalled = num_stalled + metrics["stuck"]
        if not metrics["active"]:
            break
    if num_unconverged := num_stalled + metrics["active"]:
        logger.warning("%d logistic models have not converged", num_unconverged)
    return reduce(DataFrame.unionByName, finished_dfs, active_df)


def _loss_and_derivatives(terms: Sequence[Column], label: Column) -> list[Column]:
    """Build aggregate expressions for the mean log loss, gradient and Hessian at ``_beta``."""

    def mean(value: Column) -> Column:
        return F.sum(value) / F.count("*")

    margin = _weighted_sum(terms, F.col("_beta"))
    probability = sigmoid(margin)
    residual = probability - label
    variance = probability * (1.0 - probability)
    indices = range(len(terms))
    hessian = {}
    for i, j in combinations_with_replacement(indices, 2):
        hessian[i, j] = hessian[j, i] = mean(variance * terms[i] * terms[j])
    return [
        mean(log_loss(margin, label)).alias("_loss"),
        F.array(*(mean(residual * term) for term in terms)).alias("_gradient"),
        F.array(*(F.array(*(hessian[i, j] for j in indices)) for i in indices)).alias(
            "_hessian"
        ),
    ]


def _with_penalty() -> dict[str, Column]:
    """Add the L2 penalty to the loss, gradient and Hessian, excluding the intercept."""

    def get_penalty(term_index: Column) -> Column:
        return F.when(term_index > 0, F.col("penalty")).otherwise(0.0)

    def add_to_diagonal(row: Column, i: Column) -> Column:
        ridge = get_penalty(i) + _DAMPING
        return F.transform(
            row, lambda entry, j: F.when(i == j, entry + ridge).otherwise(entry)
        )

    penalty_gradient = F.transform("_beta", lambda coef, i: coef * get_penalty(i))
    return {
        "_loss": F.col("_loss") + _dot(penalty_gradient, F.col("_beta")) / 2,
        "_gradient": F.zip_with("_gradient", penalty_gradient, lambda a, b: a + b),
        "_hessian": F.transform("_hessian", add_to_diagonal),
    }


def _next_state() -> list[Column]:
    """Apply the Newton ``_step``, or backtrack by halving the last step if it raised the loss."""
    beta = F.col("_beta")
    best_beta = F.col("_best_beta")
    step = F.col("_step")
    loss_increased = F.col("_loss") > F.col("_best_loss") + _TOLERANCE
    squared_decrement = _dot(step, F.col("_gradient"))
    is_valid_step = is_finite(squared_decrement).eqNullSafe(True)
    next_beta = (
        F.when(loss_increased, F.zip_with(beta, best_beta, lambda a, b: (a + b) / 2))
        .when(is_valid_step, F.zip_with(beta, step, lambda a, b: a - b))
        .otherwise(beta)
    )
    return [
        next_beta.alias("_beta"),
        F.when(loss_increased, best_beta).otherwise(beta).alias("_best_beta"),
        F.least("_loss", "_best_loss").alias("_best_loss"),
        (~loss_increased & (~is_valid_step | (squared_decrement < _TOLERANCE))).alias(
            "_done"
        ),
        (~loss_increased & is_valid_step & (squared_decrement < _TOLERANCE)).alias(
            "_converged"
        ),
    ]


def _solve_linear_system(matrix: Column, vector: Column) -> Column:
    """Solve a small positive definite system by Gauss-Jordan elimination."""

    def eliminate(rows: Column, k: Column) -> Column:
        pivot_row = F.transform(rows[k], lambda entry: F.try_divide(entry, rows[k][k]))
        return F.transform(
            rows,
            lambda row, i: F.when(i == k, pivot_row).otherwise(
                F.zip_with(
                    row,
                    pivot_row,
                    lambda entry, pivot_entry: entry - row[k] * pivot_entry,
                )
            ),
        )

    augmented = F.zip_with(
        matrix, vector, lambda row, value: F.concat(row, F.array(value))
    )
    pivot_indices = F.transform(vector, lambda _, index: index)
    reduced = F.aggregate(
        pivot_indices, augmented.cast("array<array<double>>"), eliminate
    )
    return F.transform(reduced, lambda row: F.element_at(row, -1))


def _unscale_coefficients() -> Column:
    """Convert the standardized coefficients ``_beta`` back to the original feature scale."""
    weights = F.transform("_scales", lambda scale, i: F.col("_beta")[i + 1] * scale)
    intercept = F.col("_beta")[0] - _dot(weights, F.col("_means"))
    return F.concat(F.array(intercept), weights)


def _weighted_sum(terms: Sequence[Column], weights: Column) -> Column:
    return sum((term * weights[i] for i, term in enumerate(terms)), start=F.lit(0.0))


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
