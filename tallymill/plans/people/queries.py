"""Queries over ``people`` and ``person_jobs``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.literals import create_literal_df
from tallymill.operators.layout import cached, repartition_evenly
from tallymill.operators.ordering import with_global_row_number
from tallymill.operators.ranking import with_rank
from tallymill.plans.people import matching
from tallymill.plans.people.reports import (
    AGE_THRESHOLD,
    DEFAULTS,
    PEOPLE_VIEW,
    age_report,
    run_age_queries,
    jobs_report,
)
from tallymill.sources.datasets import read_table


def _read_people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def _read_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "person_jobs")


def people_age_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age report's head count per age, youngest first."""
    return age_report(_read_people(spark, folder))["head_counts"]


def people_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age report's list of names, reading only the name column."""
    return age_report(_read_people(spark, folder))["names"]


def people_jobs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the jobs report's main output: people joined to jobs on an exact name match."""
    return jobs_report(_read_people(spark, folder), _read_jobs(spark, folder))[
        "with_jobs"
    ]


def younger_people(
    spark: SparkSession, folder: str, threshold: int = AGE_THRESHOLD
) -> DataFrame:
    """Select all columns for people younger than ``threshold`` using Spark SQL."""
    _read_people(spark, folder).createOrReplaceTempView(PEOPLE_VIEW)
    return run_age_queries(spark, threshold)["younger"]


def filter_compare(
    spark: SparkSession, folder: str, threshold: int = AGE_THRESHOLD
) -> DataFrame:
    """Return people strictly over or under the age threshold, with ``side`` indicating which."""
    side = F.when(F.col("age") > threshold, "over").otherwise("under")
    return (
        _read_people(spark, folder)
        .where(F.col("age") != threshold)
        .withColumn("side", side)
    )


def drop_nulls_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Drop people with a null age. Null names are allowed."""
    return _read_people(spark, folder).dropna(subset="age")


def fill_nulls_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null names and ages with per-column defaults."""
    return _read_people(spark, folder).fillna(DEFAULTS)


def sort_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Sort people by ascending age, nulls first, and add a row number."""
    sorted_df = with_global_row_number(
        _read_people(spark, folder), [F.asc_nulls_first("age")], sort=True
    )
    return sorted_df.select("position", "name", "age")


def sort_descending(spark: SparkSession, folder: str) -> DataFrame:
    """Sort people by descending age, nulls last, and add a row number."""
    sorted_df = with_global_row_number(
        _read_people(spark, folder), [F.desc_nulls_last("age")], sort=True
    )
    return sorted_df.select("position", "name", "age")


def global_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all people by ascending age; ties share a rank."""
    return with_rank(_read_people(spark, folder), "age")


def job_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per job title, treating null as its own group."""
    return _read_jobs(spark, folder).groupBy("job").agg(F.count("*").alias("job_rows"))


def join_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether joining people to jobs drops, keeps or fans out each name's rows."""
    return matching.audit_join_matches(
        _read_people(spark, folder), _read_jobs(spark, folder)
    )


def job_age_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rank jobs by head count, with age statistics for each job."""
    return matching.summarise_jobs(
        _read_people(spark, folder), _read_jobs(spark, folder)
    )


def cache_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cache the people table, run four counts against it in sequence, then unpersist it."""
    with cached(_read_people(spark, folder)) as people:
        queries = {
            "all": people,
            f"over_{AGE_THRESHOLD}": people.where(F.col("age") > AGE_THRESHOLD),
            f"under_{AGE_THRESHOLD}": people.where(F.col("age") < AGE_THRESHOLD),
            "complete": people.dropna(),
        }
        row_counts = [(query_name, df.count()) for query_name, df in queries.items()]
    return create_literal_df(spark, row_counts, "question string, row_count bigint")


def repartition_table(
    spark: SparkSession, folder: str, num_partitions: int = 4
) -> DataFrame:
    """Repartition people evenly and add each row's partition ID."""
    return repartition_evenly(_read_people(spark, folder), num_partitions)
