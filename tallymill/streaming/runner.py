"""Start checkpointed streaming queries and await their termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Spark's default state store keeps all state on the executor heap, too small for per-word state.
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so queries must not start concurrently.
_START_LOCK = Lock()


@dataclass(frozen=True)
class RunningJob:
    """A streaming query paired with a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the job finishes or is stopped, then return its output."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. An incomplete batch is replayed on restart."""
        self.query.stop()


def append_to_folder(df: DataFrame, folder: str, drain: bool = True) -> RunningJob:
    """Append a stream to Parquet. The file sink's metadata log guarantees exactly-once writes."""
    path = f"{folder}/rows"
    query = _build_checkpointed_writer(df, folder, drain).start(path, "parquet")
    return RunningJob(
        query, lambda: df.sparkSession.read.schema(df.schema).parquet(path)
    )


def publish_batches(
    df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    read_output: Callable[[], DataFrame],
    folder: str,
    drain: bool,
) -> RunningJob:
    """Pass each batch and its ID to ``process_batch``, which writes what ``read_output`` reads.

    The last batch is replayed after a failure, so ``process_batch`` must be idempotent.
    """
    writer = (
        _build_checkpointed_writer(df, folder, drain)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    with _START_LOCK, _use_rocksdb_state_store(df.sparkSession):
        return RunningJob(writer.start(), read_output)


def _build_checkpointed_writer(
    df: DataFrame, folder: str, drain: bool
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.trigger(availableNow=True) if drain else writer


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in this context, unless the session config overrides it."""
    unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
