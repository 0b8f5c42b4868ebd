"""Recursively partition documents into Voronoi regions that can be joined independently.

A document belongs to the region of its nearest pivot, and to the boundary window of every pivot at
most one radius farther away. Take two similar documents x and y with nearest pivots p and q, and
d(x, p) <= d(y, q). Then d(y, p) <= d(y, x) + d(x, p) <= radius + d(y, q), so y is in the window
of p and is co-located with x. A split therefore never loses a similar pair.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize
from tallymill.llm.jaccard.similarity import SimilarityConfig
from tallymill.operators.joins import lookup_join
from tallymill.operators.ordering import top_rows_per_key

_PIVOTS_PER_SPLIT = 8

# A split is accepted only if the child regions hold at most this fraction of the parent's pairs.
_MAX_REMAINING_PAIR_RATIO = 0.7


class Partitioning(NamedTuple):
    """Similar pairs that involve a pivot, and regions that co-locate all other similar pairs."""

    pivot_links: DataFrame
    members: DataFrame


def partition(
    distances: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    leaf_size: int,
    all_links: bool,
) -> Partitioning:
    """Assign documents to regions by pivot distance, and split regions larger than ``leaf_size``.

    A region tighter than the radius can't be split and stays oversized. Unless ``all_links`` is
    set, a region whose members all match its pivot is already connected and needs no join.
    """
    distance_dfs = [distances]
    leaves = []
    radius = similarity.radius
    root_distances = distances.withColumn("parent", F.lit(0).cast("bigint"))
    members = materialize(_assign_regions(root_distances, radius))
    while True:
        sizes = members.groupBy("region").agg(
            F.count("*").alias("members"), F.bool_and("linked").alias("connected")
        )
        needs_join = (F.col("members") > 1) & (F.lit(all_links) | ~F.col("connected"))
        sizes = materialize(sizes.where(needs_join).drop("connected"))
        members = lookup_join(
            members.select("region", "doc_id"), sizes, ["region"], "inner"
        )
        is_oversized = F.col("members") > leaf_size
        leaves.append(members.where(~is_oversized))
        if sizes.where(is_oversized).isEmpty():
            break

        oversized = members.where(is_oversized).withColumnRenamed("region", "parent")
        distances = materialize(
            similarity.measure(_with_random_pivots(oversized), sets)
        )
        distance_dfs.append(distances)
        children = materialize(
            _assign_regions(distances.withColumn("inside", F.lit(True)), radius)
        )
        split_decisions = materialize(_evaluate_splits(children))
        unsplit = lookup_join(oversized, split_decisions, ["parent"], "inner").where(
            ~F.col("helps")
        )
        leaves.append(unsplit.withColumnRenamed("parent", "region"))
        members = lookup_join(children, split_decisions, ["parent"], "inner").where(
            "helps"
        )

    is_edge = F.col("linked") & (F.col("doc_id") != F.col("pivot"))
    return Partitioning(
        reduce(
            DataFrame.union,
            (df.where(is_edge).select("doc_id", "pivot") for df in distance_dfs),
        ),
        reduce(DataFrame.union, (df.select("region", "doc_id") for df in leaves)),
    )


def _assign_regions(distances: DataFrame, radius: float) -> DataFrame:
    """Assign each document to its region and boundary windows.

    A pivot is excluded from its own region, as it has already been compared with every member.
    """
    min_distance = F.min(F.when(F.col("inside"), F.col("distance")))
    return (
        distances.withColumn(
            "nearest", min_distance.over(Window.partitionBy("parent", "doc_id"))
        )
        .where(F.col("distance") <= F.col("nearest") + radius)
        .where(F.col("doc_id") != F.col("pivot"))
        .withColumn("region", F.xxhash64("parent", "pivot"))
    )


def _with_random_pivots(members: DataFrame) -> DataFrame:
    order_by = [F.xxhash64("parent", "doc_id"), "doc_id"]
    sampled = top_rows_per_key(members, ["parent"], order_by, _PIVOTS_PER_SPLIT)
    pivots = materialize(sampled.select("parent", F.col("doc_id").alias("pivot")))
    return lookup_join(members, pivots, ["parent"], "inner")


def _evaluate_splits(children: DataFrame) -> DataFrame:
    sizes = children.groupBy("parent", "members", "region").count()
    pair_ratio = F.sum(F.pow(F.col("count") / F.col("members"), 2))
    return sizes.groupBy("parent").agg(
        (pair_ratio <= _MAX_REMAINING_PAIR_RATIO).alias("helps")
    )
