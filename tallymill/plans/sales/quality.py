"""Data quality checks for the sales feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import is_finite
from tallymill.plans.sales.series import DAY_KEY, has_full_key

_REVENUE_TOLERANCE = 0.005


def check_revenue(sales: DataFrame) -> DataFrame:
    """Compare reported revenue with ``list_rev`` (quantity times price) and add a ``verdict``."""
    reported_rev = F.col("sales_rev")
    list_rev = F.col("list_rev")
    verdict = (
        F.when(
            list_rev.isNull() | reported_rev.isNull() | ~is_finite(reported_rev),
            "unknown",
        )
        .when(F.col("sales_qty") < 0, "return")
        .when(F.abs(reported_rev - list_rev) < _REVENUE_TOLERANCE, "at_list")
        .when(reported_rev < list_rev, "below_list")
        .otherwise("above_list")
    )
    revenue_df = sales.withColumn(
        "list_rev", F.col("sales_qty").cast("bigint") * F.col("price")
    )
    return revenue_df.select(
        *DAY_KEY, "sales_rev", "list_rev", verdict.alias("verdict")
    )


def count_quality_issues(sales: DataFrame) -> DataFrame:
    """Count incomplete keys, null quantities, duplicates and rows over a day late, per store."""
    is_late = F.datediff(F.col("loaded_at").cast("date"), "sales_date") > 1
    daily_counts = sales.groupBy(*DAY_KEY).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("sales_qty").isNull()).alias("null_qty_rows"),
        F.count_if(is_late).alias("late_rows"),
    )
    row_count = F.col("rows")
    return daily_counts.groupBy("store_code").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(has_full_key(), 0).otherwise(row_count)).alias("keyless_rows"),
        F.sum("null_qty_rows").alias("null_qty_rows"),
        F.sum(F.when(has_full_key(), row_count - 1).otherwise(0)).alias("surplus_rows"),
        F.sum("late_rows").alias("late_rows"),
    )
