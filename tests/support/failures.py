"""Helpers for fault injection and for tracking row counts per commit."""

from collections import Counter
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from tallymill.sources.versioned import VersionedTable


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_after_commits(commits):
    """Simulate a crash once the nth commit is visible, before the job can record its success."""
    original_commit = VersionedTable.commit
    commit_counter = count(1)

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        if next(commit_counter) == commits:
            raise SimulatedCrash("stopped by the test")

    with patch.object(VersionedTable, "commit", commit_and_crash):
        yield


@contextmanager
def rows_committed():
    """Yield a list that records the row count of each commit made inside the context."""
    original_commit = VersionedTable.commit
    row_counts = []

    def count_and_commit(table, df, version=None):
        row_counts.append(df.count())
        original_commit(table, df, version)

    with patch.object(VersionedTable, "commit", count_and_commit):
        yield row_counts


def lose_shuffle_output(spark):
    """Unregister all shuffle output to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def is_stable_after_shuffle_loss(spark, df):
    """Return whether the result is unchanged by shuffle loss between even and odd partitions."""
    rdd = df.rdd.map(repr)
    partition_ids = list(range(rdd.getNumPartitions()))
    baseline = Counter(rdd.collect())
    before_loss = spark.sparkContext.runJob(rdd, list, partition_ids[0::2])
    lose_shuffle_output(spark)
    after_loss = spark.sparkContext.runJob(rdd, list, partition_ids[1::2])
    return Counter(before_loss + after_loss) == baseline
