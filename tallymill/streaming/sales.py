"""Incremental sales totals that handle late-arriving rows and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core.literals import to_struct_type
from tallymill.core.scratch import materialize, workspace
from tallymill.plans.sales.history import CURRENT_SCHEMA, merge_daily_sales
from tallymill.plans.sales.series import (
    SERIES_KEY,
    get_current_sales,
    has_full_key,
    month_of_sale,
)
from tallymill.sources.keyed import KeyedTable
from tallymill.streaming.runner import RunningJob, publish_batches

_TOTALS_SCHEMA = (
    "store_code string, product_code bigint, "
    "days bigint, last_date date, total_sales bigint, max_price int"
)
_MONTH_KEY = ("month", *SERIES_KEY)


def start_sales_totals(sales: DataFrame, folder: str, drain: bool = True) -> RunningJob:
    """Update each series' day count, last date, units sold and max price after every batch.

    A correction can lower the max price, so totals can't simply be accumulated. The job stores
    the current row for each day, plus monthly subtotals. Each batch upserts the changed days and
    the subtotals and totals of the affected series. Every step is idempotent, so a partially
    applied batch is safe to replay.
    """
    spark = sales.sparkSession
    day_key = (*_MONTH_KEY, "sales_date")
    daily = KeyedTable(
        spark, f"{folder}/days", f"month date, {CURRENT_SCHEMA}", day_key
    )
    monthly = KeyedTable(
        spark, f"{folder}/months", f"month date, {_TOTALS_SCHEMA}", _MONTH_KEY
    )
    totals = KeyedTable(spark, f"{folder}/totals", _TOTALS_SCHEMA, SERIES_KEY)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with workspace(spark):
            incoming = materialize(
                get_current_sales(batch_df).withColumn("month", month_of_sale())
            )
            current = changed = incoming
            if daily.exists():
                current = materialize(
                    merge_daily_sales(
                        daily.read(incoming.select(*_MONTH_KEY)), incoming
                    )
                )
                changed = current.where("is_new")
            daily.upsert(changed)
            monthly.upsert(_compute_monthly_subtotals(current))
            totals.upsert(
                _compute_series_totals(monthly.read(among=incoming.select(*SERIES_KEY)))
            )

    valid_sales = sales.where(has_full_key()).select(
        *to_struct_type(CURRENT_SCHEMA).names
    )
    return publish_batches(
        valid_sales, "append", process_batch, totals.read, folder, drain
    )


def _compute_monthly_subtotals(daily_sales: DataFrame) -> DataFrame:
    return daily_sales.groupBy(*_MONTH_KEY).agg(
        F.count("*").alias("days"),
        F.max("sales_date").alias("last_date"),
        F.sum("sales_qty").alias("total_sales"),
        F.max("price").alias("max_price"),
    )


def _compute_series_totals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy(*SERIES_KEY).agg(
        F.sum("days").alias("days"),
        F.max("last_date").alias("last_date"),
        F.sum("total_sales").alias("total_sales"),
        F.max("max_price").alias("max_price"),
    )
