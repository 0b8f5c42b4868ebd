"""Window function reports for a delivery of sales CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.literals import create_literal_df
from tallymill.operators.series import Series
from tallymill.plans.sales.series import (
    DAY_KEY,
    DELIVERY_SCHEMA,
    SERIES_KEY,
    matches_series,
    sales_measures,
)
from tallymill.sources.csv import load_and_infer

logger = logging.getLogger(__name__)

# Default report filters: one store, and one (store, product) series.
FOCUS_STORE = "B1"
FOCUS_SERIES = ("A1", 95955)

_DELIVERY_SERIES = Series(SERIES_KEY, ["sales_date", "sales_qty", "price"])
_TYPE_PROMOTIONS = {("int", "bigint"), ("int", "double"), ("bigint", "double")}


def read_delivery(
    spark: SparkSession, path: str, file_format: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read sales CSV files with headers; return the rows and inferred/declared type mismatches.

    One malformed value makes a whole column infer as string, which would break date ordering and
    sums. The declared schema is enforced instead, with a warning when that nulls a column's values.
    """
    sales, inferred_types = load_and_infer(spark, path, DELIVERY_SCHEMA, file_format)
    mismatches = [
        (name, inferred_types[name], declared) for name, declared in sales.dtypes
    ]
    mismatches = [
        (name, inferred, declared)
        for name, inferred, declared in mismatches
        if inferred != declared
    ]
    for name, inferred, declared in mismatches:
        if declared != "string" and (inferred, declared) not in _TYPE_PROMOTIONS:
            logger.warning(
                "%s reads as %s; its cells that aren't %s are null",
                name,
                inferred,
                declared,
            )
    schema = "column_name string, inferred_type string, fixed_type string"
    return sales, create_literal_df(spark, mismatches, schema)


def sales_report(
    spark: SparkSession,
    path: str,
    store_code: str = FOCUS_STORE,
    series: tuple[str, int | str] = FOCUS_SERIES,
    file_format: str | None = None,
) -> dict[str, DataFrame]:
    """Build ``all_measures`` for every CSV record at ``path``, plus five filtered reports.

    Running total and running maximum price cover one store; lagged quantity, trailing mean and
    cumulative mean cover one series. ``type_differences`` lists the columns whose inferred and
    declared types differ. The files are parsed only once for all reports.
    """
    sales, type_differences = read_delivery(spark, path, file_format)
    measures_df = _DELIVERY_SERIES.measure(sales.drop("sales_rev"), **sales_measures())
    store_df = measures_df.where(F.col("store_code") == store_code)
    series_df = measures_df.where(matches_series(*series))
    base_cols = ("sales_date", "sales_qty")
    return {
        "all_measures": measures_df,
        "type_differences": type_differences,
        "running_total": store_df.select(*DAY_KEY, "sales_qty", "total_sales"),
        "running_top_price": store_df.select(*DAY_KEY, "price", "max_price"),
        "previous_sale": series_df.select(
            *base_cols, "prev_day_sales_lag", "prev_day_sales_lead"
        ),
        "trailing_mean": series_df.select(*base_cols, "last_3_day_avg"),
        "cumulative_mean": series_df.select(*base_cols, "cumulative_mean"),
    }
