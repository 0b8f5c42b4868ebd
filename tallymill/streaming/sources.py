"""Replayable file-based streaming sources."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.core.filesystem import is_file
from tallymill.sources.datasets import SCHEMAS, table_path
from tallymill.sources.formats import PARQUET, resolve_format

# Prevents a backlog from becoming a single batch that must be fully replayed after a failure.
_BATCH_BYTES_PER_CORE = 1024**3


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files arriving in a directory, or a single file, with a declared schema."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is None:
        batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader.option("maxBytesPerTrigger", batch_bytes)
    else:
        reader.option("maxFilesPerTrigger", files_per_batch)
    path = str(path)
    if is_file(spark, path):
        # The file source rejects a plain file path, but accepts a glob matching only that file.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    return reader.load(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream one of the input tables."""
    return stream_files(
        spark, table_path(folder, name), SCHEMAS[name], "parquet", files_per_batch
    )


def stream_text(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines as a ``value`` column, from text files or Parquet files with that column."""
    file_format = PARQUET if resolve_format(spark, path) == PARQUET else "text"
    return stream_files(spark, path, "value string", file_format, files_per_batch)
