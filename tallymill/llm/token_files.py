"""Write and read a corpus as Huffman-encoded token ids.

A token store is a directory of three Parquet tables, so it works on any storage backend and a
failed task leaves no partial files:

``codebook``
    The code length of each token id in use, derived from corpus-wide frequencies.
``documents``
    One row per document, with its encoded bytes, checkpoints and offset within its shard. Shards
    are range partitions of ``doc_id``; files are named and written in ascending order.
``shards``
    The global token offset of each shard. Written last, so it also serves as the commit marker.
"""

import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.core.literals import create_literal_df
from tallymill.core.scratch import materialize, workspace
from tallymill.llm import huffman
from tallymill.llm.support.batches import (
    Columns,
    map_batches,
    sliced,
    limit_arrow_batch_size,
    sanitize_text,
)
from tallymill.llm.support.ragged import Ragged
from tallymill.llm.tokenizing import TextEncoder

_CODEBOOK_SCHEMA = "token_id bigint, bits int"
_ENCODED_SCHEMA = "doc_id bigint, shard int, n_tokens bigint, content binary, checkpoints array<bigint>"
_DOCUMENT_SCHEMA = f"{_ENCODED_SCHEMA}, start_in_shard bigint"
_SHARD_SCHEMA = "shard int, shard_start bigint"

# Sampling this many doc ids per shard balances the shards to within about 10%.
_SAMPLES_PER_SHARD = 100


def write_token_files(
    docs_df: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    shards: int | None = None,
    max_code_bits: int = 18,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids to a new directory.

    Null text is treated as empty and produces only the end id. Rows with a duplicate ``doc_id``
    are all stored contiguously, and null doc ids sort first. Empty input produces an empty store.

    ``shards`` defaults to the number of shuffle partitions, increased as needed to keep the mean
    shard size within ``shard_bytes``. A hot ``doc_id`` is split across several shards.
    """
    if not 0 <= end_id < encoder.id_limit:
        raise ValueError(f"The end id must be below {encoder.id_limit}")
    spark = docs_df.sparkSession
    with workspace(spark), limit_arrow_batch_size(spark):
        tokenized_df = materialize(
            _tokenize(docs_df, encoder, end_id), compression="zstd"
        )
        token_counts = _count_ids(tokenized_df, encoder)
        code_lengths = huffman.compute_code_lengths(token_counts, max_code_bits)
        codebook = [
            (token_id, bits)
            for token_id, bits in enumerate(code_lengths.tolist())
            if bits
        ]
        create_literal_df(spark, codebook, _CODEBOOK_SCHEMA).coalesce(1).write.parquet(
            f"{path}/codebook"
        )

        encoded_bytes = token_counts @ code_lengths / 8
        shards = shards or max(
            settings.get_shuffle_partitions(spark), ceil(encoded_bytes / shard_bytes)
        )
        shard_bounds = _estimate_shard_bounds(tokenized_df, shards)
        encoded_df = _compress(tokenized_df, encoder.dtype, code_lengths, shard_bounds)
        _with_shard_offsets(encoded_df, len(shard_bounds) + 1).write.parquet(
            f"{path}/documents"
        )

    stored_df = spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{path}/documents")
    shard_sizes = dict(
        sorted(stored_df.groupBy("shard").agg(F.sum("n_tokens")).collect())
    )
    shard_offsets = zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
    create_literal_df(spark, shard_offsets, _SHARD_SCHEMA).coalesce(1).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    return _read_and_decode(spark, path, Ragged.to_lists, "ids array<int>")


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_token_files`, but return the CRC-32 of the ids as little-endian uint32 values."""

    def compute_checksums(documents: Ragged) -> list[int]:
        return [
            zlib.crc32(token_ids.astype("<u4", copy=False)) for token_ids in documents
        ]

    return _read_and_decode(spark, path, compute_checksums, "ids_crc32 bigint")


def _tokenize(docs_df: DataFrame, encoder: TextEncoder, end_id: int) -> DataFrame:
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in sliced(batches):
            token_ids = broadcast_encoder.value.encode(batch["text"])
            offsets = token_ids.offsets + np.arange(len(token_ids) + 1)
            terminated_ids = Ragged(
                np.insert(token_ids.values, token_ids.offsets[1:], end_id), offsets
            )
            yield batch["doc_id"], terminated_ids.to_bytes()

    return map_batches(
        docs_df.select("doc_id", sanitize_text()),
        tokenize_batches,
        "doc_id bigint, ids binary",
    )


def _count_ids(tokenized_df: DataFrame, encoder: TextEncoder) -> np.ndarray:
    """Count each token id across all documents. Each task emits at most one row per id."""
    id_limit, dtype = encoder.id_limit, encoder.dtype

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(id_limit, np.int64)
        for batch in sliced(batches, "ids"):
            counts += np.bincount(
                Ragged.from_bytes(batch["ids"], dtype).values, minlength=id_limit
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = map_batches(
        tokenized_df.select("ids"), count_batches, "token_id bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(id_limit, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _estimate_shard_bounds(tokenized_df: DataFrame, shards: int) -> np.ndarray:
    """Estimate the inclusive upper ``doc_id`` bound of every shard except the last.

    A hot key is repeated as the bound of each shard it fills. The bounds are estimated from about
    `_SAMPLES_PER_SHARD` doc ids per shard and affect only balance, not correctness.
    """
    num_docs = tokenized_df.count()
    fraction = min(_SAMPLES_PER_SHARD * shards / max(num_docs, 1), 1.0)
    sample = np.sort(
        _sort_keys(tokenized_df.select("doc_id").sample(fraction, seed=0).toArrow()[0])
    )
    shards = min(shards, len(sample))
    if shards < 2:
        return sample[:0]
    quantiles = sample[np.arange(1, shards) * len(sample) // shards - 1]
    bounds, repeats = np.unique(quantiles, return_counts=True)
    is_hot_key = repeats * num_docs / shards > settings.get_min_hot_rows(
        tokenized_df.sparkSession
    )
    return np.repeat(bounds, np.where(is_hot_key, repeats, 1))


def _sort_keys(doc_ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy()


def _compress(
    tokenized_df: DataFrame,
    dtype: np.dtype,
    code_lengths: np.ndarray,
    shard_bounds: np.ndarray,
) -> DataFrame:
    """Huffman-encode documents and assign shards, so only compressed bytes are shuffled later."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        huffman_code = huffman.HuffmanCode(code_lengths)
        for batch in sliced(batches, "ids"):
            token_ids = Ragged.from_bytes(batch["ids"], dtype)
            doc_ids = batch["doc_id"]
            contents, checkpoints = huffman_code.encode(token_ids)
            keys = _sort_keys(doc_ids)
            start_shard, end_shard = (
                np.searchsorted(shard_bounds, keys, side) for side in ("left", "right")
            )
            shard_ids = start_shard + batch["salt"].to_numpy() % np.maximum(
                end_shard - start_shard, 1
            )
            yield doc_ids, shard_ids, token_ids.lengths, contents.to_bytes(), checkpoints.to_lists()

    # Salting by file and row index separates duplicate rows and is deterministic on task retries.
    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    return map_batches(
        tokenized_df.withColumn("salt", salt), compress_batches, _ENCODED_SCHEMA
    )


def _with_shard_offsets(encoded_df: DataFrame, shards: int) -> DataFrame:
    shard_window = Window.partitionBy("shard").orderBy("doc_id", "n_tokens", "content")
    cumulative_tokens = F.sum("n_tokens").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = encoded_df.repartitionById(shards, "shard")
    return partitioned_df.withColumn(
        "start_in_shard", cumulative_tokens - F.col("n_tokens")
    )


def _read_and_decode(
    spark: SparkSession,
    path: str,
    convert_ids: Callable[[Ragged], pa.Array | list],
    field_ddl: str,
) -> DataFrame:
    codebook = spark.read.schema(_CODEBOOK_SCHEMA).parquet(f"{path}/codebook").toArrow()
    used_ids = codebook["token_id"].to_numpy()
    code_lengths = np.zeros(used_ids.max(initial=0) + 1, np.uint8)
    code_lengths[used_ids] = codebook["bits"].to_numpy()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decoding_table = huffman.HuffmanCode(code_lengths).decoding_table()
        for batch in sliced(batches, "content"):
            contents = Ragged.from_bytes(batch["content"])
            doc_lengths = batch["n_tokens"].to_numpy()
            token_ids = huffman.decode(
                decoding_table,
                contents,
                Ragged.from_lists(batch["checkpoints"]),
                doc_lengths,
            )
            yield batch["doc_id"], batch["start"], token_ids.lengths, convert_ids(
                token_ids
            )

    shard_offsets_df = F.broadcast(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    )
    stored_df = (
        spark.read.schema(_DOCUMENT_SCHEMA)
        .parquet(f"{path}/documents")
        .join(shard_offsets_df, "shard")
        .withColumn("start", F.col("shard_start") + F.col("start_in_shard"))
    )
    return map_batches(
        stored_df,
        decode_batches,
        f"doc_id bigint, start bigint, n_tokens bigint, {field_ddl}",
    )
