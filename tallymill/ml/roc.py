"""Compute ROC curves and the area under the curve (AUC).

Only rows with a finite score and a label of 0 or 1 are included. Rows are aggregated by distinct
score before sorting, and row pairs are never materialized.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.core.literals import create_literal_df
from tallymill.core.scratch import materialize
from tallymill.functions.numbers import is_finite
from tallymill.operators.measures import FrameEnd, running_total
from tallymill.operators.series import Series


def area_under_roc(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``roc_auc`` for each group.

    AUC is the probability that a positive row scores higher than a negative row, with ties
    counted as half. It is null unless both labels are present.
    """
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    # Count pairs in three stages: within a score, within each partition's score range, and then
    # across ranges. The last stage is small because there is only one range per partition.
    counts_df = (
        _count_labels(df, score_col, label_col, by)
        .repartitionByRange(*by, "threshold")
        .withColumns({"wins": num_pairs / 2, "range": F.spark_partition_id()})
        .repartitionById(settings.get_shuffle_partitions(df.sparkSession), "range")
    )
    ranges_df = _merge_partial_auc(counts_df, [*by, "range"], "threshold")
    totals_df = _merge_partial_auc(ranges_df, by, "range").fillna(
        0, ["positives", "negatives"]
    )
    return totals_df.withColumn("roc_auc", F.try_divide("wins", num_pairs)).drop("wins")


def _merge_partial_auc(
    partials_df: DataFrame, group_keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial AUC counts per key. A row's positives outrank all earlier rows' negatives."""
    cumulative_df = Series(group_keys, [order_col]).measure_short(
        partials_df, lower=running_total("negatives", FrameEnd.PREVIOUS_ROW)
    )
    concordant_pairs = F.col("positives") * F.coalesce("lower", F.lit(0.0))
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.sum(F.col("wins") + concordant_pairs).alias("wins"),
    )


def auc_per_name(
    df: DataFrame, score_col: str, label_col: str, name_col: str, names: Sequence[str]
) -> DataFrame:
    """Compute `area_under_roc` for each of ``names`` in ``name_col``, even those with no rows."""
    names_df = create_literal_df(
        df.sparkSession, [(name,) for name in names], [name_col]
    )
    auc_df = area_under_roc(df, score_col, label_col, [name_col])
    return names_df.join(auc_df, name_col, "left").fillna(0, ["positives", "negatives"])


def auc_per_score(
    df: DataFrame, score_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute `area_under_roc` for several score columns in one pass, keyed by ``score_name``."""
    scores_df = df.select(
        label_col, *(F.col(name).cast("double") for name in score_cols)
    )
    unpivoted_df = scores_df.unpivot(label_col, list(score_cols), "score_name", "score")
    return auc_per_name(unpivoted_df, "score", label_col, "score_name", score_cols)


def binned_auc_per_score(
    df: DataFrame, score_cols: Sequence[str], label_col: str, bins: int = 1000
) -> DataFrame:
    """Approximate `auc_per_score` to within about ``1 / bins``, using a fixed-size shuffle.

    Scores are replaced by their quantile bins. Each bin edge gets its own bin, so a very
    frequent score is never merged with adjacent scores.
    """
    valid_df = df.where(F.col(label_col).isin(0, 1)).select(
        label_col,
        *(
            F.when(is_finite(F.col(name)), F.col(name) + 0.0).alias(name)
            for name in score_cols
        ),
    )
    probabilities = [i / bins for i in range(1, bins)]
    splits = [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *edges,
                *(math.nextafter(e, math.inf) for e in edges),
            }
        )
        for edges in valid_df.approxQuantile(
            list(score_cols), probabilities, 0.1 / bins
        )
    ]
    bin_cols = [f"_{name}_bin" for name in score_cols]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(score_cols), outputCols=bin_cols
    )
    binned_df = (
        bucketizer.transform(valid_df)
        .select(label_col, *bin_cols)
        .toDF(label_col, *score_cols)
    )
    return auc_per_score(binned_df, score_cols, label_col)


def roc_points(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return true and false positive counts and rates at or above each distinct ``threshold``."""
    counts_df = materialize(_count_labels(df, score_col, label_col, by=()))
    total_positives, total_negatives = counts_df.agg(
        F.sum("positives"), F.sum("negatives")
    ).first()
    points_df = Series([], [F.desc("threshold")]).measure(
        counts_df,
        true_positives=running_total("positives", FrameEnd.CURRENT_ROW),
        false_positives=running_total("negatives", FrameEnd.CURRENT_ROW),
    )
    return points_df.drop("positives", "negatives").withColumns(
        {
            "tpr": F.try_divide("true_positives", F.lit(total_positives or 0)),
            "fpr": F.try_divide("false_positives", F.lit(total_negatives or 0)),
        }
    )


def _count_labels(
    df: DataFrame, score_col: str, label_col: str, by: Sequence[str]
) -> DataFrame:
    valid_df = df.where(is_finite(F.col(score_col)) & F.col(label_col).isin(0, 1))
    return valid_df.groupBy(
        *by, F.col(score_col).cast("double").alias("threshold")
    ).agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )
