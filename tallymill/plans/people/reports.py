"""The two standard people reports: an age breakdown and a SQL-based jobs report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.report import LazyReport
from tallymill.operators.joins import salt_hot_keys
from tallymill.operators.ordering import sort_skew_aware
from tallymill.operators.ranking import with_rank

AGE_THRESHOLD = 30

# Per-column defaults used to fill nulls.
DEFAULTS = {"name": "Unknown", "age": 0}

PEOPLE_VIEW = "people"
JOBS_VIEW = "person_jobs"


def age_report(
    people: DataFrame, threshold: int = AGE_THRESHOLD
) -> dict[str, DataFrame]:
    """Return name projections, people over ``threshold``, counts by age, and both age orderings."""
    age_counts = people.groupBy("age").agg(F.count("*").alias("people_count"))
    return {
        "names": people.select("name"),
        "names_and_ages": people.select("name", "age"),
        "older": people.where(F.col("age") > threshold),
        "head_counts": age_counts.orderBy("age"),
        "youngest_first": sort_skew_aware(people, [F.asc_nulls_first("age")]),
        "oldest_first": sort_skew_aware(people, [F.desc_nulls_last("age")]),
    }


def jobs_report(
    people: DataFrame, jobs: DataFrame, threshold: int = AGE_THRESHOLD
) -> LazyReport:
    """Build a report of SQL age and job queries, null-handling variants and an age ranking.

    Both inputs remain registered as temp views, replacing any existing views with the same names.
    """
    people.createOrReplaceTempView(PEOPLE_VIEW)
    jobs.createOrReplaceTempView(JOBS_VIEW)
    results = run_age_queries(people.sparkSession, threshold) | {
        "with_jobs": join_views(people.sparkSession),
        "complete": people.dropna(),
        "known_age": people.dropna(subset="age"),
        "ages_filled": people.fillna(DEFAULTS["age"]),
        "all_filled": people.fillna(DEFAULTS),
    }
    return LazyReport(results | {"ranked": lambda: with_rank(people, "age")})


def run_age_queries(
    spark: SparkSession, threshold: int = AGE_THRESHOLD
) -> dict[str, DataFrame]:
    """Query the people view for rows above and below the age threshold, and for counts by age."""
    queries = {
        "older": f"SELECT * FROM {PEOPLE_VIEW} WHERE age > :bound",
        "younger": f"SELECT * FROM {PEOPLE_VIEW} WHERE age < :bound",
        "head_counts": f"SELECT age, count(*) AS people_count FROM {PEOPLE_VIEW} GROUP BY ALL",
    }
    return {
        name: spark.sql(query, args={"bound": threshold})
        for name, query in queries.items()
    }


def join_views(spark: SparkSession) -> DataFrame:
    """Inner join the people and jobs views on name, salting hot keys to reduce skew."""
    people, jobs, keys = salt_hot_keys(
        spark.table(PEOPLE_VIEW), spark.table(JOBS_VIEW), ["name"]
    )
    query = (
        f"SELECT name, age, job FROM {{people}} JOIN {{jobs}} USING ({', '.join(keys)})"
    )
    return spark.sql(query, people=people, jobs=jobs)
