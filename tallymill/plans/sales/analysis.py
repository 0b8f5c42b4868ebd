"""Sales history analyses. Each takes the raw sales rows, including corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize
from tallymill.functions.numbers import is_finite
from tallymill.operators.joins import lookup_join
from tallymill.operators.measures import FrameEnd, lag, lead, running_max, running_total
from tallymill.operators.null_safe import join_null_safe
from tallymill.operators.ranking import top_ranks_per_key
from tallymill.operators.series import Series
from tallymill.plans.sales.series import (
    DAILY_SERIES,
    DAY_KEY,
    SERIES_KEY,
    TRAILING_ROWS,
    get_current_sales,
    month_of_sale,
    sales_measures,
)


def with_store_and_chain_totals(sales: DataFrame) -> DataFrame:
    """Add ``store_total`` and ``chain_total``: cumulative units sold through each row's date.

    A window over the raw rows would put a whole store, and then the whole chain, into one task.
    Instead, the windows run over daily aggregates, which are joined back to the sales rows.
    """
    store_day_key = ["store_code", "sales_date"]
    store_daily = materialize(
        sales.groupBy(*store_day_key).agg(F.sum("sales_qty").alias("units"))
    )
    chain_daily = store_daily.groupBy("sales_date").agg(F.sum("units").alias("units"))
    store_totals = Series(["store_code"], ["sales_date"]).measure_short(
        store_daily, store_total=running_total("units")
    )
    chain_totals = Series([], ["sales_date"]).measure_short(
        chain_daily, chain_total=running_total("units")
    )
    with_store_total = lookup_join(sales, store_totals.drop("units"), store_day_key)
    return lookup_join(with_store_total, chain_totals.drop("units"), ["sales_date"])


def compute_calendar_mean(sales: DataFrame, days: int = 3) -> DataFrame:
    """For each current row, average non-null quantities over the prior ``days`` calendar days."""
    # Range frames over dates require SQL, and ordering by a day number would add another sort.
    window_sql = (
        f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY sales_date "
        f"RANGE BETWEEN {days:d} PRECEDING AND 1 PRECEDING"
    )
    return get_current_sales(sales, up_to="sales_qty").selectExpr(
        *DAY_KEY,
        "sales_qty",
        f"int(count(sales_qty) OVER ({window_sql})) AS days_used",
        f"avg(sales_qty) OVER ({window_sql}) AS mean_{days}_days",
    )


def fill_missing_dates(sales: DataFrame) -> DataFrame:
    """Fill date gaps within each series with zero-quantity rows, forward-filling the price.

    Each current row is exploded into the dates up to the next row, avoiding a calendar table join.
    """
    spans = DAILY_SERIES.measure_short(
        get_current_sales(sales), next_date=lead("sales_date")
    ).withColumn("price", F.last("price", ignorenulls=True).over(DAILY_SERIES.window))
    gap_days = F.coalesce(F.datediff("next_date", "sales_date") - 1, F.lit(0))
    exploded = spans.withColumn("days_later", F.explode(F.sequence(F.lit(0), gap_days)))
    is_added = F.col("days_later") > 0
    return exploded.select(
        *SERIES_KEY,
        F.date_add("sales_date", "days_later").alias("sales_date"),
        F.when(is_added, 0).otherwise(F.col("sales_qty")).alias("sales_qty"),
        "price",
        is_added.alias("added"),
    )


def find_peak_prices(sales: DataFrame) -> DataFrame:
    """Return each series' maximum price across all raw rows and the first date it occurred."""
    per_price = sales.groupBy(*SERIES_KEY, "price").agg(
        F.min("sales_date").alias("first_date")
    )
    return per_price.groupBy(*SERIES_KEY).agg(
        F.max("price").alias("max_price"),
        F.max_by("first_date", "price").alias("first_peak_date"),
    )


def find_spikes(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Return days whose quantity exceeds ``factor`` times the mean of the previous three rows.

    All three previous quantities must be non-null, and their mean must be positive.
    """
    trailing_window = DAILY_SERIES.window.rowsBetween(-TRAILING_ROWS, -1)
    with_baseline = get_current_sales(sales, up_to="sales_qty").withColumns(
        {
            "known": F.count("sales_qty").over(trailing_window),
            "units": F.sum("sales_qty").over(trailing_window),
        }
    )
    trailing_count = F.col("known")
    trailing_sum = F.col("units")
    has_baseline = (trailing_count == TRAILING_ROWS) & (trailing_sum > 0)
    # Compare as integers to avoid floating-point error in the mean.
    is_spike = F.col("sales_qty") * trailing_count > trailing_sum * factor
    return with_baseline.where(has_baseline & is_spike).select(
        *DAY_KEY, "sales_qty", (trailing_sum / trailing_count).alias("last_3_day_avg")
    )


def find_price_changes(sales: DataFrame) -> DataFrame:
    """Return days whose price differs from the previous non-null price in the series."""
    with_previous = DAILY_SERIES.measure_short(
        get_current_sales(sales).where(F.col("price").isNotNull()),
        old_price=lag("price"),
        old_qty=lag("sales_qty"),
        old_high=running_max("price", FrameEnd.PREVIOUS_ROW),
    )
    is_new_high = (F.col("price") > F.col("old_high")).alias("new_high")
    return with_previous.where(F.col("price") != F.col("old_price")).select(
        *DAY_KEY, "old_price", "price", "old_qty", "sales_qty", is_new_high
    )


def find_best_sellers(sales: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return each store's top products by units sold, up to ``max_rank``; ties share a rank."""
    totals = materialize(
        get_current_sales(sales, up_to="sales_qty")
        .groupBy(*SERIES_KEY)
        .agg(F.sum("sales_qty").alias("total_qty"))
        .where(F.col("total_qty").isNotNull())
    )
    top_products = top_ranks_per_key(
        totals, ["store_code"], "total_qty", max_rank, "product_rank"
    )
    return top_products.withColumn("product_rank", F.col("product_rank").cast("int"))


def backtest_forecasts(sales: DataFrame) -> DataFrame:
    """Compute the mean absolute error per store of three one-step-ahead baseline forecasts.

    All three are evaluated on the same rows: those with non-null actual and previous quantities.
    """
    forecasts = {
        "lag_mae": "prev_day_sales_lag",
        "trailing_mae": "last_3_day_avg",
        "cumulative_mae": "cumulative_mean",
    }
    scored = DAILY_SERIES.measure_short(
        get_current_sales(sales, up_to="sales_qty"),
        **sales_measures(*forecasts.values()),
    ).dropna(subset=["sales_qty", "prev_day_sales_lag"])
    actual = F.col("sales_qty").cast("double")
    return scored.groupBy("store_code").agg(
        F.count("*").alias("scored_rows"),
        *(
            F.avg(F.abs(actual - F.col(column))).alias(name)
            for name, column in forecasts.items()
        ),
    )


def build_monthly_report(sales: DataFrame) -> DataFrame:
    """Aggregate current sales into units, finite revenue and distinct products at four levels.

    The ``level`` is ``store_month``, ``store``, ``month`` or ``chain``. Monthly rows also include
    the month-over-month change in units if the previous calendar month has a total.
    """
    # Current sales are partitioned by series, so pre-aggregate by month before the cube expands them.
    finite_revenue = F.when(is_finite(F.col("sales_rev")), F.col("sales_rev"))
    product_monthly = (
        get_current_sales(sales, up_to="sales_rev")
        .groupBy(*SERIES_KEY, month_of_sale().alias("month_start"))
        .agg(F.sum("sales_qty").alias("units"), F.sum(finite_revenue).alias("revenue"))
    )
    totals = _aggregate_by_level(product_monthly)
    with_previous = Series(["level", "store_code"], ["month_start"]).measure_short(
        totals, last_month=lag("month_start"), last_qty=lag("total_qty")
    )
    is_consecutive = F.add_months("last_month", 1) == F.col("month_start")
    qty_change = F.when(is_consecutive, F.col("total_qty") - F.col("last_qty")).alias(
        "qty_change"
    )
    return with_previous.select("level", *totals.drop("level").columns, qty_change)


def _aggregate_by_level(product_monthly: DataFrame) -> DataFrame:
    """Compute the totals for `build_monthly_report` from one row per store, product and month.

    A distinct count within the cube would shuffle every product and its sums once per level.
    Within a store, counting rows is enough. Across stores, only products and months are shuffled.
    """
    first_month = F.min("month_start").over(Window.partitionBy(*SERIES_KEY))
    flagged = materialize(
        product_monthly.withColumn("is_first", F.col("month_start") == first_month)
    )
    by_store = F.grouping("store_code") == 0
    by_month = F.grouping("month_start") == 0
    store_product_count = F.when(by_month, F.count("*")).otherwise(
        F.count_if("is_first")
    )
    totals = flagged.cube("store_code", "month_start").agg(
        F.sum("units").alias("total_qty"),
        F.sum("revenue").alias("total_rev"),
        F.when(by_store, store_product_count).alias("products"),
        F.lit(["store_month", "store", "month", "chain"])[F.grouping_id()].alias(
            "level"
        ),
    )
    # Small enough to broadcast: one row per month plus one for all months.
    chain_counts = flagged.rollup("month_start").agg(
        F.count_distinct("product_code").alias("in_chain")
    )
    joined = join_null_safe(totals, F.broadcast(chain_counts), ["month_start"])
    return joined.withColumn("products", F.coalesce("products", "in_chain")).drop(
        "in_chain"
    )
