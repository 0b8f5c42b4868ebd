"""Queries over the raw line tables of all CSV feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.csv import infer_column_types
from tallymill.sources.datasets import read_table

FEEDS = {"sales": "sales_csv_lines", "churn": "churn_csv_lines"}


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types per file, to help find files that widen a numeric column to string."""
    feed_dfs = [
        read_table(spark, folder, table).withColumn("feed", F.lit(feed))
        for feed, table in FEEDS.items()
    ]
    return infer_column_types(
        reduce(DataFrame.unionByName, feed_dfs), by=["feed", "file_name"]
    )
