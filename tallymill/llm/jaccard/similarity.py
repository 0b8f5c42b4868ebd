"""Jaccard similarity settings and distance computation for near-duplicate detection."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize

# Tolerance added to every distance bound so that floating-point rounding never excludes a pair.
EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in ``words`` and the inclusive Jaccard ``threshold`` for a match."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be in (0, 1]"
            )

    @property
    def radius(self) -> float:
        """An upper bound on the Jaccard distance between matching sets."""
        return 1 - self.threshold + EPSILON

    def links(self, intersection_size, union_size):
        """Check whether the threshold is met, in integer arithmetic. Accepts columns or arrays."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    def measure(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Add the ``distance`` from each ``doc_id`` to its ``pivot``, and a ``linked`` match flag.

        If ``sets`` is bucketed by ``doc_id``, only the sets referenced by ``pairs`` are shuffled.
        Pivot sets are materialized separately and eagerly, so that adaptive query execution can
        split the skewed partition of a hot pivot.
        """
        sets = sets.select("doc_id", "size", "shingles")
        pivots = sets.toDF("pivot", "pivot_size", "pivot_shingles")
        pivots = materialize(
            pivots.join(pairs.select("pivot").distinct(), "pivot", "left_semi")
        )
        intersection_size = F.size(
            F.array_intersect("shingles", "pivot_shingles")
        ).cast("bigint")
        union_size = F.col("size") + F.col("pivot_size") - F.col("shared")
        return (
            pairs.join(sets, "doc_id")
            .join(pivots, "pivot")
            .withColumn("shared", intersection_size)
            .select(
                *pairs.columns,
                (1 - F.col("shared") / union_size).alias("distance"),
                self.links(F.col("shared"), union_size).alias("linked"),
            )
        )
