"""Statistics for the join of people and jobs on name, computed without the row-level join.

Duplicate join keys cause fan-out, so one common name can make the join far larger than its inputs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import with_rank
from tallymill.plans.people.reports import AGE_THRESHOLD


def audit_join_matches(people: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each name's row count on both sides, its joined row count and its match outcome."""
    join_keys = people.select("name", F.lit(True).alias("is_person")).unionByName(
        jobs.select("name", F.lit(False).alias("is_person"))
    )
    counts = join_keys.groupBy("name").agg(
        F.count_if(F.col("is_person")).alias("people_rows"),
        F.count_if(~F.col("is_person")).alias("job_rows"),
    )
    is_null_key = F.isnull("name")
    people_rows = F.col("people_rows")
    job_rows = F.col("job_rows")
    outcome = (
        F.when(is_null_key, "null_name")
        .when(job_rows == 0, "no_job")
        .when(people_rows == 0, "no_person")
        .when((people_rows == 1) & (job_rows == 1), "one_to_one")
        .otherwise("multiplied")
    )
    joined_rows = F.when(is_null_key, 0).otherwise(people_rows * job_rows)
    return counts.withColumns({"joined_rows": joined_rows, "outcome": outcome})


def summarise_jobs(
    people: DataFrame, jobs: DataFrame, threshold: int = AGE_THRESHOLD
) -> DataFrame:
    """Rank jobs by head count, with the mean age and the count older than ``threshold``.

    People with a null name or age are excluded.
    """
    stats_by_name = materialize(
        people.dropna(subset=["name", "age"])
        .groupBy("name")
        .agg(
            F.count("*").alias("people"),
            F.count_if(F.col("age") > threshold).alias("older"),
            F.sum(F.col("age").cast("double")).alias("years"),
        )
    )
    stats_by_job = materialize(
        lookup_join(jobs.dropna(subset="name"), stats_by_name, ["name"], "inner")
        .groupBy("job")
        .agg(
            F.sum("people").alias("holders"),
            F.sum("older").alias(f"over_{threshold}"),
            (F.sum("years") / F.sum("people")).alias("mean_age"),
        )
    )
    return with_rank(stats_by_job, "holders", "job_rank", descending=True)
