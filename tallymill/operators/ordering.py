"""Sorting, row numbering, top-N selection and deduplication."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.core.literals import create_literal_df
from tallymill.core.scratch import materialize, materialize_in_order
from tallymill.functions.columns import column_named

Order = Sequence[Column | str]


def sort_skew_aware(df: DataFrame, order: Order) -> DataFrame:
    """Sort like ``orderBy``, but spread a skewed sort key across multiple partitions."""
    # Break ties by source partition ID. Unlike a random number, it is deterministic on task
    # retry.
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(
            settings.get_shuffle_partitions(df.sparkSession), *order, "_source"
        )
        .sortWithinPartitions(*order)
        .drop("_source")
    )


def with_global_row_number(
    df: DataFrame, order: Order, output_column: str = "position", sort: bool = False
) -> DataFrame:
    """Add a consecutive, 1-based global row number. Ties are broken arbitrarily.

    ``row_number`` would run in a single task. Instead, each task numbers one range partition,
    which is then offset by the row count of the preceding partitions. With ``sort``, the output
    is also sorted, without an extra shuffle.
    """
    sorted_df = sort_skew_aware(df, order).withColumns(
        {
            "_range": F.spark_partition_id(),
            output_column: F.monotonically_increasing_id(),
        }
    )
    # Each job resamples the range boundaries, so materialize the partitions before counting rows.
    numbered_df = materialize_in_order(sorted_df) if sort else materialize(sorted_df)
    range_stats = sorted(
        numbered_df.groupBy("_range").agg(F.min(output_column), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in range_stats), initial=1)
    offsets_df = create_literal_df(
        df.sparkSession,
        [
            (range_id, start - first_id)
            for (range_id, first_id, _), start in zip(range_stats, starts)
        ],
        "_range int, _shift bigint",
    )
    return (
        numbered_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(output_column, F.col(output_column) + F.col("_shift"))
        .drop("_range", "_shift")
    )


def top_rows(
    df: DataFrame, order: Order, limit: int, output_column: str = "position"
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1. Each task emits only its local top rows."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias(output_column), "*")


def top_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1.

    Spark also applies the limit on the map side (``WindowGroupLimit``, by default for limits up
    to 1000), so each task shuffles only its local top rows for a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_column, position).where(F.col(output_column) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row greatest in ``order_columns`` (nulls lowest, NaN highest).

    Partial aggregation means each task shuffles at most one row per key.
    """
    payload = F.struct(*(column_named(name) for name in df.columns if name not in keys))
    latest_df = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*map(column_named, df.columns))
