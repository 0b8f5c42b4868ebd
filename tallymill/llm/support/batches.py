"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

import tallymill
from tallymill.core import settings
from tallymill.core.literals import to_struct_type

Columns = Sequence[pa.Array | np.ndarray | list]

# Limits memory use, since intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 << 20


def sanitize_text(text_col: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit(""))).alias("text")


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(to_struct_type(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from arrays and lists, casting them to the schema's types."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices, each smaller than ``limit`` plus the size of one row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def sliced(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries to about `SLICE_BYTES` of a string or binary column each."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch[column]).to_numpy()):
            yield batch[row_slice]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches sent to Python to `SLICE_BYTES` instead of 64 MiB.

    Large batches use many times their size in executor memory, which matters in jobs that shuffle.
    """
    overrides = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    return settings.overridden(spark, overrides)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields plain columns and never receives an empty batch."""
    make_importable(df.sparkSession)
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield to_record_batch(columns, output_schema)
        _release_memory()

    return df.mapInArrow(apply, schema)


def map_text(
    spark: SparkSession,
    text_col: Column | str,
    func: Callable[[pa.Array], Columns],
    schema: str,
) -> Column:
    """Return a struct column whose fields are computed by ``func`` over batches of full texts."""
    make_importable(spark)
    output_schema = arrow_schema(schema)

    @F.arrow_udf(to_struct_type(schema))
    def apply(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy())
        chunks = [
            to_record_batch(func(texts[rows]), output_schema).to_struct_array()
            for rows in slices
        ]
        _release_memory()
        return pa.chunked_array(chunks, pa.struct(output_schema)).combine_chunks()

    return apply(sanitize_text(text_col))


def make_importable(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This works for local sessions and shared checkouts. Otherwise, use ``--py-files``.
    """
    environment = spark.sparkContext.environment
    root = str(Path(tallymill.__file__).parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers don't retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
