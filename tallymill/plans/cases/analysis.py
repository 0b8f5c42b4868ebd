"""Case report analyses and the exploration job that combines them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import parse_loose_date
from tallymill.operators.measures import running_max, running_total, trailing_mean
from tallymill.operators.ordering import top_rows, top_rows_per_key
from tallymill.operators.profiling import describe, schema_to_df
from tallymill.operators.series import Series
from tallymill.sources.csv import read_input

FOCUS_LOCATION = "United States"
LATEST_ROWS = 5
PREVIEW_ROWS = 20
REPORTS_VIEW = "case_reports"


def with_report_day(
    reports_df: DataFrame, date_column: str = "report_date", strict: bool = False
) -> DataFrame:
    """Add ``report_day``. Unparseable dates become null, or fail the job if ``strict``."""
    report_day = parse_loose_date(F.col(date_column).cast("string"), strict)
    return reports_df.withColumn("report_day", report_day)


def _latest_first_order(reports_df: DataFrame) -> list[Column]:
    tie_breakers = {"district": F.asc_nulls_last, "new_cases": F.desc_nulls_last}
    secondary_order = [
        sort(name) for name, sort in tie_breakers.items() if name in reports_df.columns
    ]
    return [F.desc_nulls_last("report_day"), *secondary_order]


def get_latest_for_location(
    reports_df: DataFrame, location: str = FOCUS_LOCATION, limit: int = LATEST_ROWS
) -> DataFrame:
    """Return one location's latest reports by ``report_day``, numbered in ``position``."""
    return top_rows(
        reports_df.where(F.col("location") == location),
        _latest_first_order(reports_df),
        limit,
    )


def get_latest_per_location(
    reports_df: DataFrame, limit: int = LATEST_ROWS
) -> DataFrame:
    """Return each location's latest reports by ``report_day``, numbered in ``position``."""
    return top_rows_per_key(
        reports_df, ["location"], _latest_first_order(reports_df), limit
    )


def location_totals(reports_df: DataFrame) -> DataFrame:
    """Return the report count and total new cases per location."""
    return reports_df.groupBy("location").agg(
        F.count("*").alias("row_count"), F.sum("new_cases").alias("total_new_cases")
    )


def compute_daily_trend(reports_df: DataFrame) -> DataFrame:
    """Compute daily new cases per location, with running total, running max and trailing mean."""
    # Pre-aggregate to one row per day so even a skewed location has a small window partition.
    daily_df = (
        reports_df.where(F.col("report_day").isNotNull())
        .groupBy("location", "report_day")
        .agg(F.sum("new_cases").alias("day_cases"))
    )
    return Series(["location"], ["report_day"]).measure_short(
        daily_df,
        total_cases=running_total("day_cases"),
        peak_cases=running_max("day_cases"),
        last_3_avg=trailing_mean("day_cases", 3),
    )


def explore_cases(
    spark: SparkSession,
    path: str,
    location: str = FOCUS_LOCATION,
    date_column: str = "report_date",
    file_format: str | None = None,
) -> dict[str, DataFrame]:
    """Run exploratory analysis on case reports in Parquet or CSV (with header, schema inferred).

    The input must have ``location``, ``new_cases`` and a date column. The reports remain
    available to SQL queries through the temporary view named by `REPORTS_VIEW`.
    """
    reports_df = read_input(spark, path, file_format)
    reports_df.createOrReplaceTempView(REPORTS_VIEW)
    parsed_df = with_report_day(reports_df, date_column)
    return {
        "schema": schema_to_df(reports_df),
        "preview": spark.table(REPORTS_VIEW).limit(PREVIEW_ROWS),
        "dates": parsed_df.select(date_column, "report_day"),
        "statistics": describe(reports_df),
        "latest_rows": get_latest_for_location(parsed_df, location),
        "reports_per_location": spark.sql(
            f"SELECT location, count(*) AS row_count FROM {REPORTS_VIEW} GROUP BY ALL"
        ),
        "location_totals": location_totals(spark.table(REPORTS_VIEW)).orderBy(
            F.desc("total_new_cases")
        ),
    }
