"""Partitioning must be deterministic, or task retries can drop or duplicate rows."""

import pytest
from pyspark.sql import functions as F

from tallymill.core.settings import overridden
from tallymill.registry import all_queries
from tests.support.failures import is_stable_after_shuffle_loss
from tests.support.spark import (
    LOW_THRESHOLDS,
    NO_AUTOMATIC_BROADCAST,
    NO_PARTITION_COALESCING,
)


def test_random_salt_is_unstable_after_shuffle_loss(spark):
    salted_df = spark.range(1000).repartition(
        8, F.expr("reflect('java.lang.Math', 'random')")
    )
    assert not is_stable_after_shuffle_loss(spark, salted_df)


@pytest.mark.parametrize(
    "name",
    [
        "people_jobs_report",
        "sales_window_report",
        "sales_revenue_rank",
        "sort_descending",
        "repartition_table",
        "csv_scan_typed",
    ],
)
def test_query_is_stable_after_shuffle_loss(spark, awkward_folder, name):
    with overridden(
        spark, LOW_THRESHOLDS | NO_AUTOMATIC_BROADCAST | NO_PARTITION_COALESCING
    ):
        assert is_stable_after_shuffle_loss(
            spark, all_queries()[name](spark, awkward_folder)
        )
