"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallymill.core import settings
from tallymill.core.filesystem import ManagedDirectories, qualify_path
from tallymill.functions.columns import quoted

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)

_CHECKPOINT_LOCK = Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder below the session's ``spark.checkpoint.dir``.

    Only a local session may do without a checkpoint folder. It then gets a temporary one, which
    is removed when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    root_dir = configured_dir or _get_local_temp_dir(sc.master)
    return qualify_path(spark, f"{root_dir}/{sc.applicationId}")


@cache
def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tallymill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current workspace, or else in the scratch directory."""
    return f"{_workspace.get() or get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new directory that is deleted on exit.

    Results are lazy and may read those tables, so write or collect them within the block.
    """
    workspace_dir = new_scratch_path(spark, "workspace")
    managed_dirs = ManagedDirectories(spark)
    managed_dirs.create(workspace_dir)
    with ExitStack() as stack:
        stack.callback(managed_dirs.remove)
        stack.callback(_workspace.reset, _workspace.set(workspace_dir))
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def register_workspace_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run just before the workspace is deleted; a no-op outside one."""
    if stack := _cleanup_stack.get():
        stack.callback(callback)


def materialize(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Eagerly write the DataFrame to scratch storage as Parquet and read it back.

    Downstream steps benefit from column pruning, and the optimizer knows the actual size.
    With ``partition_by``, filters on that column also benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return (
        spark.read.schema(rows.schema).parquet(path).select(*map(quoted, rows.columns))
    )


def materialize_and_observe(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """`materialize` the DataFrame and compute named aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    materialized_df = materialize(rows.observe(observation, *metric_cols))
    return materialized_df, observation.get


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job and keep only its result, stored as in `materialize`.

    Shuffle files are deleted after each step, and intermediate tables when the job finishes.
    """
    path = new_scratch_path(spark, "table")
    with workspace(spark), settings.overridden(spark, {_SHUFFLE_CLEANUP: "true"}):
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_bucketed(
    spark: SparkSession, job: Callable[[], DataFrame], key: str
) -> DataFrame:
    """Like `materialize_result`, but bucket the result so that joins on ``key`` don't shuffle it.

    There is one bucket per shuffle partition. A join can't split a skewed bucket, so the key
    should be unique.
    """
    path = new_scratch_path(spark, "table")
    table_name = f"buckets_{uuid.uuid4().hex}"
    num_buckets = settings.get_shuffle_partitions(spark)
    with workspace(spark), settings.overridden(spark, {_SHUFFLE_CLEANUP: "true"}):
        # Bucketing requires a catalog table. The files and the result stay valid once it's dropped.
        register_workspace_cleanup(
            lambda: spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        )
        writer = job().repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(table_name, format="parquet", path=path)
        return spark.table(table_name)


def materialize_in_order(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but preserve partitioning and row order at the cost of slower reads."""
    spark = rows.sparkSession
    jvm_sc = spark.sparkContext._jsc.sc()
    # Write the checkpoint alongside the intermediate tables. PySpark has no API to restore a
    # context's previous checkpoint directory, so use the JVM accessors.
    with _CHECKPOINT_LOCK:
        previous_dir = jvm_sc.checkpointDir()
        jvm_sc.setCheckpointDir(new_scratch_path(spark, "checkpoint"))
        try:
            return rows.checkpoint()
        finally:
            getattr(jvm_sc, "checkpointDir_$eq")(previous_dir)
