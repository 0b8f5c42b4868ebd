"""Convert texts to sets of 64-bit shingle hashes, the points of the Jaccard metric space.

A shingle unique to one set contributes to no intersection. A set with too many unique shingles is
isolated: it is farther than the join radius from all others and would form a singleton region.
Most sets in a corpus are isolated, so they are pruned early and never materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize, materialize_bucketed, materialize_result
from tallymill.llm.jaccard.similarity import SimilarityConfig
from tallymill.llm.support.batches import (
    Columns,
    map_batches,
    sliced,
    limit_arrow_batch_size,
    sanitize_text,
)
from tallymill.llm.support.hashing import window_hashes
from tallymill.llm.support.ids import filter_by_ids
from tallymill.llm.support.ragged import Ragged, lengths_to_offsets, concat_ranges
from tallymill.llm.support.words import split_words
from tallymill.operators.skew import find_hot_keys

# The initial isolation check samples this multiple of the minimum number of shingles it needs.
_WITNESS_MARGIN = 1.5


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words forms a single shingle. A blank text has none.
    """
    hashes = split_words(pc.ascii_lower(texts)).hashes()
    counts = np.maximum(
        hashes.lengths - shingle_size + 1, np.minimum(hashes.lengths, 1)
    )
    padded = np.insert(
        hashes.values, np.repeat(hashes.offsets[1:], shingle_size - 1), 0
    )
    starts = hashes.offsets[:-1] + (shingle_size - 1) * np.arange(len(hashes))
    values = window_hashes(padded, range(shingle_size))[
        concat_ranges(starts, counts)
    ].view(np.int64)
    shingles = Ragged(values, lengths_to_offsets(counts))
    for row in shingles:
        row.sort()
    is_first_occurrence = np.ones(len(values), bool)
    is_first_occurrence[1:] = values[1:] != values[:-1]
    is_first_occurrence[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)


def summarise_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's set ``size``, set ``fingerprint`` and isolation flag (``lonely``).

    The isolation check samples the shingles whose low hash bits fall in a fixed range. Every
    occurrence of a sampled shingle is counted, so the flag has no false positives. Exact duplicates
    are never flagged unless their sets are empty.
    """
    sample_cutoff = round(min(_WITNESS_MARGIN * similarity.radius, 1) * 0x10000)

    def summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in sliced(batches):
            sets = build_shingle_sets(batch["text"], similarity.words)
            fingerprints = [xxhash.xxh3_128_digest(row) for row in sets]
            sampled_shingles = sets.where(sets.values & 0xFFFF < sample_cutoff)
            yield batch[
                "doc_id"
            ], sets.lengths, fingerprints, sampled_shingles.to_lists()

    def flag_isolated_sets() -> DataFrame:
        schema = (
            "doc_id bigint, size bigint, fingerprint binary, witnesses array<bigint>"
        )
        summaries = materialize(
            map_batches(
                docs.select("doc_id", sanitize_text()), summarise_batches, schema
            )
        )
        unique_counts = (
            summaries.select("doc_id", F.explode("witnesses").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
            .where(F.col("holders") == 1)
            .groupBy("doc_id")
            .agg(F.count("*").alias("private"))
        )
        max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
        is_isolated = (F.col("size") == 0) | ~similarity.links(
            max_overlap, F.col("size")
        )
        with_counts = summaries.join(unique_counts, "doc_id", "left")
        return with_counts.select(
            "doc_id", "size", "fingerprint", is_isolated.alias("lonely")
        )

    with limit_arrow_batch_size(docs.sparkSession):
        return materialize_result(docs.sparkSession, flag_isolated_sets)


def find_candidate_sets(
    docs: DataFrame, ids: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the documents in ``ids`` that share enough shingles with the rest to possibly match.

    Each row has the set's ``size`` and its shared ``shingles``, rarest first. Two more columns
    guide pivot selection. ``anchor`` is the first document, by id, to contain many of the set's
    rarer shingles, and near-duplicates tend to have the same one. ``oddity`` is a rarity score
    that is lowest at the centre of such a group.

    The result is bucketed by ``doc_id``, the lookup key of every downstream stage.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in sliced(batches):
            sets = build_shingle_sets(batch["text"], similarity.words)
            yield batch["doc_id"], sets.lengths, sets.to_lists()

    def build_candidates() -> DataFrame:
        texts = filter_by_ids(docs, ids).select("doc_id", sanitize_text())
        sets = materialize(
            map_batches(
                texts, shingle_batches, "doc_id long, size long, all array<long>"
            )
        )
        postings = _with_document_frequency(
            sets.select("doc_id", F.explode("all").alias("shingle"))
        )
        entries = F.sort_array(
            F.collect_list(F.struct("holders", "shingle", "first_holder"))
        )
        shared = (
            postings.where(F.col("holders") > 1)
            .groupBy("doc_id")
            .agg(entries.alias("shared"))
        )
        with_sizes = shared.join(sets.drop("all"), "doc_id")
        candidates = with_sizes.where(
            similarity.links(F.size("shared").cast("bigint"), F.col("size"))
        )
        shingles = F.col("shared.shingle").alias("shingles")
        return candidates.select(
            "doc_id", "size", shingles, _anchor_doc_id(), _rarity_score()
        )

    with limit_arrow_batch_size(docs.sparkSession):
        return materialize_bucketed(docs.sparkSession, build_candidates, "doc_id")


def _anchor_doc_id() -> Column:
    """Return the lower quartile of the shingles' minimum document ids.

    Only the rarer half of the set is used, which excludes boilerplate.
    """
    n_rare = F.greatest(F.size("shared") - F.shiftright("size", 1), F.lit(1)).cast(
        "int"
    )
    min_doc_ids = F.sort_array(F.slice("shared.first_holder", 1, n_rare))
    return F.get(min_doc_ids, F.shiftright(n_rare, 2)).alias("anchor")


def _rarity_score() -> Column:
    """Return the mean reciprocal document frequency of a set's shingles."""
    n_unique = (F.col("size") - F.size("shared")).cast("double")
    total = F.aggregate(
        "shared.holders", n_unique, lambda acc, doc_freq: acc + 1 / doc_freq
    )
    return (total / F.col("size")).alias("oddity")


def _with_document_frequency(postings: DataFrame) -> DataFrame:
    """Add each shingle's document frequency (``holders``) and minimum doc id (``first_holder``).

    This takes one shuffle. Hot shingles, which would overload a single task, skip the shuffle and
    get their values through a broadcast join.
    """
    aggregates = {"holders": F.count("*"), "first_holder": F.min("doc_id")}
    shingle_window = Window.partitionBy("shingle")
    window_columns = {
        name: agg.over(shingle_window) for name, agg in aggregates.items()
    }
    hot_keys = find_hot_keys(postings, ["shingle"])
    if hot_keys is None:
        return postings.withColumns(window_columns)
    non_hot, hot = hot_keys.split(postings)
    hot_stats = hot.groupBy("shingle").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return non_hot.withColumns(window_columns).unionByName(
        hot.join(F.broadcast(hot_stats), "shingle")
    )
