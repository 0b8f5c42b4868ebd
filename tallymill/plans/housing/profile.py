"""Profiling job for housing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.profiling import count_nulls, describe, schema_to_df
from tallymill.sources.csv import read_input

PREVIEW_ROWS = 5


def age_by_rooms(
    blocks: DataFrame,
    rooms_column: str = "total_rooms",
    age_column: str = "housing_median_age",
) -> DataFrame:
    """Sum the blocks' median ages by room count."""
    return blocks.groupBy(rooms_column).agg(F.sum(age_column).alias("age_sum"))


def profile_housing(
    spark: SparkSession,
    path: str,
    rooms_column: str = "total_rooms",
    age_column: str = "housing_median_age",
    file_format: str | None = None,
) -> dict[str, DataFrame]:
    """Profile housing blocks from Parquet, or from CSV with a header and an inferred schema."""
    blocks = read_input(spark, path, file_format)
    return {
        "schema": schema_to_df(blocks),
        "preview": blocks.limit(PREVIEW_ROWS),
        "row_count": blocks.agg(F.count("*").alias("row_count")),
        "statistics": describe(blocks),
        "null_counts": count_nulls(blocks),
        "room_counts": blocks.select(rooms_column).distinct(),
        "age_by_rooms": age_by_rooms(blocks, rooms_column, age_column),
    }
