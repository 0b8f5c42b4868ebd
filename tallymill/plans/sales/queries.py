"""Queries over ``daily_sales`` and the CSV deliveries in ``sales_csv_lines``."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.scratch import new_scratch_path
from tallymill.operators import measures, profiling
from tallymill.operators.mapping import map_column
from tallymill.operators.measures import Measure, FrameEnd
from tallymill.operators.ranking import with_rank
from tallymill.plans.sales import analysis, quality
from tallymill.plans.sales.history import SalesHistory, StoredMeasures
from tallymill.plans.sales.report import FOCUS_SERIES, FOCUS_STORE, sales_report
from tallymill.plans.sales.series import (
    RAW_SERIES,
    DAY_KEY,
    has_full_key,
    matches_series,
    sales_measures,
)
from tallymill.sources.csv import scan_inferred
from tallymill.sources.datasets import read_table, table_path


def _read_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_sales")


def _compute_raw_measures(
    sales: DataFrame, *value_cols: str, **window_measures: Measure
) -> DataFrame:
    """Return the key, ``value_cols`` and window measures for every row, without deduplicating."""
    required_cols = dict.fromkeys([*RAW_SERIES.keys, *RAW_SERIES.order, *value_cols])
    return RAW_SERIES.measure(sales.select(*required_cols), **window_measures).select(
        *DAY_KEY, *value_cols, *window_measures
    )


def sales_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all window measures for each sales CSV record, partitioned by store and product."""
    return sales_report(spark, table_path(folder, "sales_csv_lines"))["all_measures"]


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sales CSV files as one table, using header names and inferred types."""
    return scan_inferred(spark, table_path(folder, "sales_csv_lines"))


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative units sold per series, up to and including each row's date."""
    return _compute_raw_measures(
        _read_sales(spark, folder), "sales_qty", **sales_measures("total_sales")
    )


def running_max(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running maximum price per series, up to and including each row's date."""
    return _compute_raw_measures(
        _read_sales(spark, folder), "price", **sales_measures("max_price")
    )


def lag_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales row with the quantity lagged by one and seven rows within its series."""
    return _compute_raw_measures(
        _read_sales(spark, folder),
        "sales_qty",
        prev_qty=measures.lag("sales_qty"),
        qty_7_rows_earlier=measures.lag("sales_qty", 7),
    )


def lead_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales row with the next and previous quantities in its series."""
    return _compute_raw_measures(
        _read_sales(spark, folder),
        "sales_qty",
        next_qty=measures.lead("sales_qty", 1),
        prev_qty=measures.lead("sales_qty", -1),
    )


def trailing_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales row with the mean quantity of the three preceding rows in its series."""
    return _compute_raw_measures(
        _read_sales(spark, folder), "sales_qty", **sales_measures("last_3_day_avg")
    )


def expanding_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative mean quantity per series, excluding and including the current row."""
    return _compute_raw_measures(
        _read_sales(spark, folder),
        "sales_qty",
        mean_before=measures.expanding_mean("sales_qty", FrameEnd.PREVIOUS_ROW),
        mean_through=measures.expanding_mean("sales_qty", FrameEnd.CURRENT_ROW),
    )


def store_running_totals(
    spark: SparkSession, folder: str, store_code: str = FOCUS_STORE
) -> DataFrame:
    """Compute cumulative units and running maximum price for each product in one store."""
    store_sales = _read_sales(spark, folder).where(F.col("store_code") == store_code)
    window_measures = sales_measures("total_sales", "max_price")
    return _compute_raw_measures(store_sales, "sales_qty", "price", **window_measures)


def series_rows(
    spark: SparkSession, folder: str, series: tuple[str, int | str] = FOCUS_SERIES
) -> DataFrame:
    """Return all raw rows for one store and product. The product code may be a numeric string."""
    return _read_sales(spark, folder).where(matches_series(*series))


def series_drilldown(
    spark: SparkSession, folder: str, series: tuple[str, int | str] = FOCUS_SERIES
) -> DataFrame:
    """Compute the lagged quantity, trailing mean and cumulative mean over `series_rows`."""
    window_measures = sales_measures(
        "prev_day_sales_lag", "last_3_day_avg", "cumulative_mean"
    )
    measures_df = _compute_raw_measures(
        series_rows(spark, folder, series), "sales_qty", **window_measures
    )
    return measures_df.drop(*RAW_SERIES.keys)


def store_cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales row with cumulative units at the store and chain levels."""
    return analysis.with_store_and_chain_totals(
        _read_sales(spark, folder).select(*DAY_KEY, "sales_qty")
    )


def sales_revenue_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sales rows by descending revenue. Null and NaN tie for the last rank."""
    sales = _read_sales(spark, folder).select(*DAY_KEY, "sales_rev")
    return with_rank(
        sales, F.nanvl("sales_rev", F.lit(None)), "revenue_rank", descending=True
    )


def calendar_three_day_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean quantity over the previous three calendar days, accounting for date gaps."""
    return analysis.compute_calendar_mean(_read_sales(spark, folder), days=3)


def sales_calendar_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing dates in each series so that row-based windows match calendar days."""
    return analysis.fill_missing_dates(_read_sales(spark, folder))


def series_peak_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum price per store and product, and the first date it was charged."""
    return analysis.find_peak_prices(_read_sales(spark, folder))


def sales_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a product sold more than three times its trailing mean in a store."""
    return analysis.find_spikes(_read_sales(spark, folder))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each price change with the quantities before and after, flagging new highs."""
    return analysis.find_price_changes(_read_sales(spark, folder))


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's top five products by units sold, including ties."""
    return analysis.find_best_sellers(_read_sales(spark, folder))


def sales_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the lag, trailing mean and cumulative mean sales forecasts for each store."""
    return analysis.backtest_forecasts(_read_sales(spark, folder))


def sales_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate units, revenue and products by store and month, with totals and monthly change."""
    return analysis.build_monthly_report(_read_sales(spark, folder))


def sales_csv_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the CSV deliveries into the sales history and return the result."""
    history = SalesHistory(spark, new_scratch_path(spark, "sales-history"))
    history.create(_read_sales(spark, folder))
    history.merge(read_table(spark, folder, "sales_csv_lines"))
    return history.read()


def sales_window_refresh(
    spark: SparkSession, folder: str, cutoff_date: str = "2024-12-01"
) -> DataFrame:
    """Build window measures from rows loaded before ``cutoff_date``, then upsert the rest."""
    sales = _read_sales(spark, folder)
    is_before_cutoff = F.col("loaded_at") < F.lit(cutoff_date).cast("timestamp_ntz")
    stored_measures = StoredMeasures(spark, new_scratch_path(spark, "sales-measures"))
    stored_measures.update(sales.where(is_before_cutoff))
    stored_measures.update(sales.where(~is_before_cutoff))
    return stored_measures.read()


def sales_revenue_check(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each sales row's reported revenue against quantity times list price."""
    return quality.check_revenue(_read_sales(spark, folder))


def sales_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per store for each data quality issue that distorts window results."""
    return quality.count_quality_issues(_read_sales(spark, folder))


def unattributed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that have a quantity but a null store, product or date."""
    return _read_sales(spark, folder).where(
        F.col("sales_qty").isNotNull() & ~has_full_key()
    )


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row with the null count of each sales column."""
    return profiling.count_nulls(_read_sales(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values in each sales column."""
    return profiling.estimate_distinct(_read_sales(spark, folder))


def approx_column_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sales quartiles and tail percentiles, since outliers distort mean, min and max."""
    value_cols = ["sales_qty", "sales_rev", "price"]
    return profiling.estimate_quantiles(
        _read_sales(spark, folder), value_cols, [1, 25, 50, 75, 99]
    )


def map_values(
    spark: SparkSession,
    folder: str,
    function: Callable[[Any], Any] = lambda qty: qty * 2,
    output_col: str = "doubled",
    returns: str | None = None,
    vectorised: bool = False,
) -> DataFrame:
    """Return each quantity with the result of a unary ``function``, which doubles it by default.

    Quantities are passed as 64-bit integers. See `map_column` for the supported function types.
    """
    quantities = _read_sales(spark, folder).select(
        "sales_qty", F.col("sales_qty").cast("bigint").alias(output_col)
    )
    return map_column(quantities, output_col, function, output_col, returns, vectorised)
