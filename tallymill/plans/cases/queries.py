"""Queries over ``case_reports``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.ordering import top_rows
from tallymill.operators.profiling import describe
from tallymill.plans.cases import analysis
from tallymill.sources.datasets import read_table, table_path


def _read_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_reports")


def _read_dated_cases(spark: SparkSession, folder: str) -> DataFrame:
    dated_reports = analysis.with_report_day(_read_reports(spark, folder))
    return dated_reports.select("location", "district", "report_day", "new_cases")


def case_exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exploration job's report and case totals per location, most cases first."""
    return analysis.explore_cases(spark, table_path(folder, "case_reports"))[
        "location_totals"
    ]


def reports_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Count reports per location using SQL over the exploration job's view."""
    return analysis.explore_cases(spark, table_path(folder, "case_reports"))[
        "reports_per_location"
    ]


def limit_rows(
    spark: SparkSession, folder: str, limit: int = analysis.PREVIEW_ROWS
) -> DataFrame:
    """Preview up to ``limit`` arbitrary reports with all columns."""
    return _read_reports(spark, folder).limit(limit)


def location_reports(
    spark: SparkSession, folder: str, location: str = analysis.FOCUS_LOCATION
) -> DataFrame:
    """Return all reports for the given location."""
    return _read_reports(spark, folder).where(F.col("location") == location)


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for each numeric or string column."""
    return describe(_read_reports(spark, folder)).drop("row_count", "null_count")


def fill_nulls_scalar(spark: SparkSession, folder: str, value: float = 0) -> DataFrame:
    """Replace null and NaN with ``value`` in every numeric column."""
    return _read_reports(spark, folder).fillna(value)


def parse_date(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse each report's date string. Malformed dates are flagged, or raise if ``strict``."""
    dated_reports = analysis.with_report_day(
        _read_reports(spark, folder), strict=strict
    )
    is_malformed = F.col("report_date").isNotNull() & F.col("report_day").isNull()
    return dated_reports.select(
        "location",
        "district",
        "report_date",
        "report_day",
        is_malformed.alias("malformed"),
    )


def latest_rows(
    spark: SparkSession, folder: str, location: str = analysis.FOCUS_LOCATION
) -> DataFrame:
    """Return the five most recent reports for the given location."""
    return analysis.get_latest_for_location(_read_dated_cases(spark, folder), location)


def latest_rows_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most recent reports for each location."""
    latest = analysis.get_latest_per_location(_read_dated_cases(spark, folder))
    return latest.select("location", "position", "district", "report_day", "new_cases")


def top_groups(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` locations by total reported cases."""
    totals = analysis.location_totals(_read_reports(spark, folder)).drop("row_count")
    return top_rows(
        totals, [F.desc("total_new_cases"), F.asc_nulls_last("location")], limit
    )


def case_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily cases per location with a running total, running max and trailing mean."""
    return analysis.compute_daily_trend(_read_dated_cases(spark, folder))
