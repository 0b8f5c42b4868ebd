"""Spark config overrides and helpers for inspecting query plans and partition sizes."""

import io
from collections import Counter
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tallymill.core import settings

# Thresholds low enough for a few hundred rows to trigger the hot-key and large-lookup code paths.
LOW_THRESHOLDS = {settings.MIN_HOT_ROWS: "8", settings.MAX_BROADCAST_BYTES: "0"}

# Disable AQE coalescing of small shuffle partitions so that tests can measure partition skew.
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_rows_per_task(df):
    """Return the output row count of each final-stage task, omitting empty partitions."""
    return Counter(
        df.select(F.spark_partition_id(), "*").toArrow()[0].to_pylist()
    ).values()
