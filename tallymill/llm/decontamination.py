"""Detect benchmark contamination in training documents, tolerating token substitutions.

Tokens are lowercased runs of letters and digits. A spaced seed hashes the tokens at the 1
positions of a mask and ignores those at the 0 positions. Documents and benchmark items are joined
on their seeds, and each candidate alignment is then verified token by token.

A document overlaps an item if, in some alignment, `MATCHES` of `WINDOW` consecutive tokens match.
An item shorter than the window needs the same match ratio, and at least `MIN_MATCHES` matches.
Items with fewer tokens than that are treated as common phrases and never match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.core.scratch import materialize, materialize_result
from tallymill.llm.support.batches import (
    Columns,
    map_batches,
    sliced,
    limit_arrow_batch_size,
    sanitize_text,
)
from tallymill.llm.support.hashing import window_hashes
from tallymill.llm.support.ids import exclude_ids
from tallymill.llm.support.ragged import Ragged, lengths_to_offsets, concat_ranges
from tallymill.llm.support.words import split_words
from tallymill.operators.joins import salted_join, lookup_join

WINDOW = 17
MATCHES = 13
MIN_MATCHES = 8

# For any placement of substituted tokens in an overlap, at least one of these masks still matches.
SEED_MASKS = (
    "111111",
    "1110111",
    "11011011",
    "1101001011",
    "1110000111",
    "11010001011",
)

_FILTER_BITS_PER_SEED = 256

# A seed's Bloom filter bit indices are the high bits of the seed rotated left by these amounts.
_FILTER_ROTATIONS = (1, 17, 33, 49)

_EXCERPT_SCHEMA = "id long, first_token long, tokens array<long>, seeds array<long>, places array<int>"


class SeedBloomFilter:
    """A Bloom filter of benchmark seeds that prunes nearly all non-matching seeds before the join.

    Its size is capped. An oversized benchmark causes more false positives, but no false negatives.
    """

    def __init__(self, seeds: DataFrame):
        max_bits = max(8 * settings.get_max_broadcast_bytes(seeds.sparkSession), 64)
        index_bits = (
            min(max(_FILTER_BITS_PER_SEED * seeds.count(), 64), max_bits).bit_length()
            - 1
        )
        self._shift = np.uint64(64 - index_bits)
        rotated = (
            F.shiftleft("seed", rotation).bitwiseOR(
                F.shiftrightunsigned("seed", 64 - rotation)
            )
            for rotation in _FILTER_ROTATIONS
        )
        bit_indices = F.array(
            *(F.shiftrightunsigned(seed, 64 - index_bits) for seed in rotated)
        )
        words = (
            seeds.select(F.explode(bit_indices).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(1 << (index_bits - 6), "<i8")
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
        self._bitmap = bitmap.view(np.uint8)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be present in the benchmark."""
        indices = np.flatnonzero(self._is_set(seeds, _FILTER_ROTATIONS[0]))
        for rotation in _FILTER_ROTATIONS[1:]:
            indices = indices[self._is_set(seeds[indices], rotation)]
        return indices

    def _is_set(self, seeds: np.ndarray, rotation: int) -> np.ndarray:
        rotated = seeds << np.uint64(rotation) | seeds >> np.uint64(64 - rotation)
        bits = (rotated >> self._shift).view(np.int64)
        return (self._bitmap.take(bits >> 3) >> (bits & 7).astype(np.uint8) & 1).view(
            bool
        )


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find every span of a document's full ``text`` that overlaps a benchmark item.

    Returns ``doc_id``, ``item_id``, the span's zero-based ``first_token`` and ``last_token`` in the
    document, its number of ``matched_tokens``, and the item's length as ``item_tokens``. Null and
    short texts on either side never match, duplicate rows count once, and null ids are preserved.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        return materialize_result(
            docs.sparkSession, lambda: _compute_overlaps(docs, benchmark)
        )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Report for each row whether its ``doc_id`` is ``contaminated``, and by how many items.

    ``item_coverage`` is the largest fraction of an item's tokens matched by a single overlap.
    """
    doc_stats = (
        find_overlaps(docs, benchmark)
        .groupBy("doc_id")
        .agg(
            F.count_distinct("item_id").alias("n_items"),
            F.max(F.col("matched_tokens") / F.col("item_tokens")).alias(
                "item_coverage"
            ),
        )
    )
    report = lookup_join(docs.select("doc_id"), materialize(doc_stats), ["doc_id"])
    report = report.fillna(0, ["n_items", "item_coverage"])
    is_contaminated = (F.col("n_items") > 0).alias("contaminated")
    return report.select("doc_id", is_contaminated, "n_items", "item_coverage")


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or has a benchmark overlap. Other rows are unchanged."""
    docs = docs.where(F.col("doc_id").isNotNull())
    return exclude_ids(docs, find_overlaps(docs, benchmark).select("doc_id").distinct())


def _compute_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    items = _extract_excerpts(
        benchmark.select("item_id", sanitize_text()).distinct(), None
    )
    excerpts = _extract_excerpts(
        docs.select("doc_id", sanitize_text()), SeedBloomFilter(_explode_seeds(items))
    )

    item_seeds = _explode_seeds(items).withColumnsRenamed(
        {"key": "item", "place": "item_place"}
    )
    alignments = materialize(
        salted_join(_explode_seeds(excerpts), item_seeds, ["seed"])
        .select("key", "item", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )
    item_tokens = items.select("key", "id", "tokens").toDF("item", "item_id", "wanted")
    with_excerpts = alignments.join(
        excerpts.select("key", "id", "first_token", "tokens"), "key"
    )
    return _verify_alignments(
        lookup_join(with_excerpts, item_tokens, ["item"], "inner")
    ).distinct()


def _extract_excerpts(
    texts: DataFrame, seed_filter: SeedBloomFilter | None
) -> DataFrame:
    """Extract the token spans within one window of any seed that passes the filter.

    Without a filter, the excerpt is the full text. An excerpt's ``key`` is a hash of its content,
    so it is stable across task retries.
    """
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(seed_filter)

    def extract_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in sliced(batches):
            tokens = split_words(batch["text"]).split(_tokenize_words).hashes()
            rows, *columns = _merge_seed_windows(
                tokens, *_compute_spaced_seeds(tokens, broadcast_filter.value)
            )
            yield batch[0].take(rows), *columns

    excerpts = map_batches(texts, extract_from_batches, _EXCERPT_SCHEMA)
    return materialize(
        excerpts.withColumn("key", F.xxhash64("id", "first_token", "tokens"))
    )


def _tokenize_words(words: pa.Array) -> pa.ListArray:
    return pc.split_pattern_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}\p{N}]+")


def _compute_spaced_seeds(
    tokens: Ragged, seed_filter: SeedBloomFilter | None
) -> list[np.ndarray]:
    """Return each seed's row index, flat token position and hash, sorted by position."""
    seeds_per_mask = []
    for mask in SEED_MASKS:
        hashes = window_hashes(
            tokens.values, [i for i, bit in enumerate(mask) if bit == "1"]
        )
        positions = (
            seed_filter.passing(hashes) if seed_filter else np.arange(len(hashes))
        )
        rows = np.searchsorted(tokens.offsets, positions, side="right") - 1
        in_bounds = positions + len(mask) <= tokens.offsets[rows + 1]
        seeds_per_mask.append(
            (rows[in_bounds], positions[in_bounds], hashes[positions[in_bounds]])
        )
    columns = [np.concatenate(parts) for parts in zip(*seeds_per_mask)]
    sort_order = np.argsort(columns[1], kind="stable")
    return [column[sort_order] for column in columns]


def _merge_seed_windows(
    tokens: Ragged, rows: np.ndarray, positions: np.ndarray, seeds: np.ndarray
) -> Columns:
    """Merge overlapping seed windows into excerpts.

    Returns their row indices, followed by the `_EXCERPT_SCHEMA` columns after ``id``.
    """
    window_starts = np.maximum(positions - WINDOW + 1, tokens.offsets[rows])
    window_ends = np.minimum(positions + WINDOW, tokens.offsets[rows + 1])
    is_excerpt_start = np.ones(len(seeds), bool)
    is_excerpt_start[1:] = window_starts[1:] >= window_ends[:-1]
    seed_offsets = np.append(np.flatnonzero(is_excerpt_start), len(seeds))
    starts = window_starts[is_excerpt_start]
    lengths = window_ends[seed_offsets[1:] - 1] - starts
    excerpt_tokens = tokens.values[concat_ranges(starts, lengths)].view(np.int64)
    return (
        rows[is_excerpt_start],
        starts - tokens.offsets[rows[is_excerpt_start]],
        Ragged(excerpt_tokens, lengths_to_offsets(lengths)).to_lists(),
        Ragged(seeds.view(np.int64), seed_offsets).to_lists(),
        Ragged(
            positions - np.repeat(starts, np.diff(seed_offsets)), seed_offsets
        ).to_lists(),
    )


def _explode_seeds(excerpts: DataFrame) -> DataFrame:
    pairs = F.inline(F.arrays_zip("seeds", "places"))
    return excerpts.select("key", pairs).toDF("key", "seed", "place")


def _verify_alignments(alignments: DataFrame) -> DataFrame:
    """Compare an item's tokens (``wanted``) with an excerpt's ``tokens`` at offset ``shift``."""
    item_size = F.size("wanted")
    shift = F.col("shift")
    matches = F.col("equal")
    required_matches = F.greatest(
        F.ceil(item_size * MATCHES / WINDOW), F.lit(MIN_MATCHES)
    )
    required_matches = F.least(required_matches, F.lit(MATCHES)).cast("int")
    positions = F.sequence(
        F.greatest(shift, F.lit(0)), F.least(shift + item_size, F.size("tokens")) - 1
    )
    match_positions = F.filter(
        positions, lambda i: F.get("tokens", i) == F.get("wanted", i - shift)
    )
    dense_run_starts = F.filter(
        F.sequence(F.lit(0), F.size(matches)),
        lambda i: F.get(matches, i + required_matches - 1) - F.get(matches, i) < WINDOW,
    )
    # Exploding an array of zero or one structs both filters rows and avoids recomputing the arrays.
    bounds = F.transform(
        F.filter(F.array(dense_run_starts), lambda starts: F.size(starts) > 0),
        lambda starts: F.struct(
            F.array_min(starts), F.array_max(starts) + required_matches - 1
        ),
    )
    return (
        alignments.withColumn("equal", match_positions)
        .select("*", F.inline(bounds).alias("first", "last"))
        .select(
            F.col("id").alias("doc_id"),
            "item_id",
            (F.col("first_token") + F.get(matches, "first")).alias("first_token"),
            (F.col("first_token") + F.get(matches, "last")).alias("last_token"),
            (F.col("last") - F.col("first") + 1).alias("matched_tokens"),
            item_size.alias("item_tokens"),
        )
    )
