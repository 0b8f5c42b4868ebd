"""Keys, window measures and deduplication rules for sales time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import all_not_null
from tallymill.operators.measures import (
    Measure,
    expanding_mean,
    lag,
    lead,
    running_max,
    running_total,
    trailing_mean,
)
from tallymill.operators.ordering import latest_per_key
from tallymill.operators.series import Series
from tallymill.operators.skew import find_hot_keys

SERIES_KEY = ("store_code", "product_code")
DAY_KEY = (*SERIES_KEY, "sales_date")

# Schema of a delivered CSV file; columns are matched by position.
DELIVERY_SCHEMA = (
    "store_code string, product_code bigint, sales_date date, "
    "sales_qty int, sales_rev double, price int"
)

# Deduplication order: for each DAY_KEY, keep the row that sorts highest on these columns.
PRECEDENCE = ("loaded_at", "sales_qty", "price", "sales_rev")

TRAILING_ROWS = 3

# For deduplicated rows. With one row per day, series length is bounded by the date range.
DAILY_SERIES = Series(SERIES_KEY, ["sales_date"])

# For raw rows. Duplicates and corrections make series length unbounded.
RAW_SERIES = Series(SERIES_KEY, ["sales_date", "loaded_at", "sales_qty"])


def sales_measures(*names: str) -> dict[str, Measure]:
    """Return the named standard window measures, or all of them if no names are given."""
    measures = {
        "total_sales": running_total("sales_qty"),
        "max_price": running_max("price"),
        "prev_day_sales_lag": lag("sales_qty"),
        "prev_day_sales_lead": lead("sales_qty", -1),
        "last_3_day_avg": trailing_mean("sales_qty", TRAILING_ROWS),
        "cumulative_mean": expanding_mean("sales_qty"),
    }
    return {name: measures[name] for name in names or measures}


def has_full_key() -> Column:
    """Return a predicate for rows whose store, product and date are all non-null."""
    return all_not_null(DAY_KEY)


def matches_series(store_code: str, product_code: int | str) -> Column:
    """Return a predicate for one store and product. The product code may be a numeric string."""
    return (F.col("store_code") == store_code) & (
        F.col("product_code") == int(product_code)
    )


def month_of_sale() -> Column:
    """Return the partition expression for stored sales tables: the first day of the month."""
    return F.trunc("sales_date", "month")


def get_current_sales(sales: DataFrame, up_to: str = "price") -> DataFrame:
    """Deduplicate to the latest row per store, product and day, dropping incomplete keys.

    Only the `PRECEDENCE` columns through ``up_to`` are read and returned; later ones can't affect
    their values. The result is partitioned by series, so windows over it need no shuffle.
    """
    valid_df = sales.where(has_full_key()).select(
        *DAY_KEY, *PRECEDENCE[: PRECEDENCE.index(up_to) + 1]
    )
    if hot_keys := find_hot_keys(valid_df, SERIES_KEY):
        # Deduplicate skewed series before repartitioning so that each fits in a single task.
        non_skewed_df, skewed_df = hot_keys.split(valid_df)
        valid_df = non_skewed_df.unionByName(get_latest_per_day(skewed_df))
    return get_latest_per_day(valid_df.repartition(*SERIES_KEY))


def get_latest_per_day(sales: DataFrame) -> DataFrame:
    """Return the latest row per store, product and day, by the available `PRECEDENCE` columns."""
    return latest_per_key(
        sales, DAY_KEY, [name for name in PRECEDENCE if name in sales.columns]
    )
