"""Distributed ranking with SQL ``RANK`` semantics: ties share a rank and leave a gap after it.

Spark's ``rank`` sorts a whole table or key in one task. These operators avoid sorting the input:
they compute a running total of the row counts per distinct value, then join the ranks back.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.core.scratch import materialize
from tallymill.operators.joins import lookup_join, size_in_bytes
from tallymill.operators.measures import CumulativeMeasure, FrameEnd, running_total
from tallymill.operators.ordering import top_rows_per_key
from tallymill.operators.series import Series


def with_rank(
    df: DataFrame,
    column: Column | str,
    output_column: str = "rank",
    descending: bool = False,
) -> DataFrame:
    """Add each row's global rank by ``column``. Null is treated as the lowest value."""
    keyed_df = df.withColumn(
        "_value", F.col(column) if isinstance(column, str) else column
    )
    spark = df.sparkSession
    order = F.desc("_value") if descending else F.asc("_value")
    counts_df = (
        keyed_df.groupBy("_value")
        .agg(F.count("*").alias("_rows"))
        .repartitionByRange(order)
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(settings.get_shuffle_partitions(spark), "_range")
    )
    # Rank within each range partition, then offset by the row count of the preceding partitions.
    range_series = Series(["_range"], [order])
    local_ranks_df = materialize(
        range_series.measure_short(counts_df, _rank=_rank_from_counts())
    )
    lookup_bytes = size_in_bytes(local_ranks_df.select("_value", "_rank"))
    range_stats = sorted(
        local_ranks_df.groupBy("_range").agg(F.sum("_rows"), lookup_bytes).collect()
    )
    row_counts = {range_id: count for range_id, count, _ in range_stats}
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=0
    )
    global_rank = F.col("_rank") + F.get(F.lit(list(offsets)), "_range")
    is_small = sum(
        size for *_, size in range_stats
    ) <= settings.get_max_broadcast_bytes(spark)
    ranks_df = local_ranks_df.select("_value", global_rank.alias(output_column))
    return lookup_join(keyed_df, ranks_df, ["_value"], is_small=is_small).drop("_value")


def top_ranks_per_key(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    ranks: int,
    output_column: str = "rank",
) -> DataFrame:
    """Return each key's rows with rank at most ``ranks`` by descending ``column``, including ties.

    The input is read twice, so materialize it if it is expensive to compute.
    """
    order = [F.desc(column)]
    counts_df = df.groupBy(*keys, column).agg(F.count("*").alias("_rows"))
    top_values_df = top_rows_per_key(counts_df, keys, order, ranks, "_place")
    ranked_df = Series(keys, order).measure_short(
        top_values_df, **{output_column: _rank_from_counts()}
    )
    top_ranks_df = materialize(
        ranked_df.where(F.col(output_column) <= ranks).drop("_rows", "_place")
    )
    return lookup_join(df, top_ranks_df, [*keys, column], "inner")


def _rank_from_counts() -> CumulativeMeasure:
    preceding_count = running_total("_rows", FrameEnd.PREVIOUS_ROW)
    return replace(
        preceding_count, finish=lambda count: F.coalesce(count, F.lit(0)) + 1
    )
