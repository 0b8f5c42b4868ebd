"""Quarantine storage for rejected rows, so that nothing is dropped silently."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.core.filesystem import list_names
from tallymill.core.literals import create_literal_df


def write_quarantine(rejected_df: DataFrame, path: str) -> None:
    """Write rows to a quarantine directory, an append-only log of each run's rejected rows."""
    rejected_df.write.parquet(str(path), mode="append")


def read_quarantine(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of all quarantined rows. A missing directory reads as empty."""
    if not list_names(spark, path):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(str(path))
