"""Operators that control partitioning, caching and expression reuse without changing the data."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache the DataFrame and unpersist it when the context exits.

    A DataFrame that the caller already cached stays cached.
    """
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.cache()
    finally:
        rows.unpersist()


def repartition_evenly(
    rows: DataFrame, num_partitions: int, output_column: str = "partition_no"
) -> DataFrame:
    """Repartition the rows round-robin and add a partition ID column."""
    return rows.repartition(num_partitions).withColumn(
        output_column, F.spark_partition_id()
    )


def ensure_parallelism(rows: DataFrame, splits_per_core: int = 1) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    Large scans already have ``splits_per_core`` splits per core and aren't shuffled. Increase it
    for wide rows: a Parquet row group then spans several splits, but only one of them reads it.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= num_cores * splits_per_core:
        return rows
    return rows.repartition(num_cores)


def compute_once(rows: DataFrame, output_column: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    After a plain ``withColumn``, Catalyst inlines the expression into each predicate that it
    pushes down. It can't do that with a generator's output, while predicates on the other
    columns are still pushed down to the scan.
    """
    return rows.withColumn(output_column, expression).withColumn(
        output_column, F.explode(F.array(output_column))
    )
