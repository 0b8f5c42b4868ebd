"""Queries over ``housing_blocks``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.profiling import correlations
from tallymill.plans.housing.profile import age_by_rooms, profile_housing
from tallymill.sources.datasets import read_table, table_path


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "housing_blocks")


def housing_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profiling job's counts, mean, standard deviation, min and max per column."""
    statistics = profile_housing(spark, table_path(folder, "housing_blocks"))[
        "statistics"
    ]
    return statistics.drop("min_text", "max_text").withColumnsRenamed(
        {"min_number": "min_value", "max_number": "max_value"}
    )


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the housing blocks."""
    return _blocks(spark, folder).agg(F.count("*").alias("row_count"))


def distinct_values(
    spark: SparkSession, folder: str, column: str = "total_rooms"
) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return _blocks(spark, folder).select(column).distinct()


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the blocks' median ages by room count."""
    return age_by_rooms(_blocks(spark, folder))


def drop_nulls_any(spark: SparkSession, folder: str) -> DataFrame:
    """Drop blocks with a null or NaN in any column."""
    return _blocks(spark, folder).dropna()


def housing_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise column correlations over the blocks that have both values."""
    return correlations(_blocks(spark, folder))
