"""Tuning settings, read from the Spark session config. Set them with ``--conf name=value``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_HOT_ROWS = "spark.tallymill.minHotRows"
MAX_BROADCAST_BYTES = "spark.tallymill.maxBroadcastBytes"


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the hot-key row threshold. Groups up to this size are never split across tasks."""
    return int(spark.conf.get(MIN_HOT_ROWS, "100000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold. Lookup tables with a larger measured size are shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count or the default parallelism, whichever is larger."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
