"""Mix sources to target weights by assigning blocks of words to shards.

Each source's documents are concatenated in a seeded random order, and that sequence repeats for
further epochs. Its first ``target`` words are split into blocks, which a `SplittingTree` assigns
to shards. Planning shuffles only ids and sizes, and a large source is spread across all tasks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.core.literals import create_literal_df
from tallymill.core.scratch import materialize
from tallymill.functions.columns import column_named
from tallymill.llm.splitting_tree import SplittingTree
from tallymill.llm.support.batches import Columns, map_batches
from tallymill.llm.support.ids import deduplicate_by_id
from tallymill.operators.joins import lookup_join

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_WORD = r"[^\x20\x09-\x0D]+"
_SOURCE_SCHEMA = (
    "source string, source_no int, source_size bigint, target double, words bigint"
)


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``sources`` has each source's ``source_size`` and ``target`` in words."""

    docs: DataFrame
    sources: DataFrame
    line: DataFrame
    tree: SplittingTree
    block_words: int

    def spans(self) -> DataFrame:
        """Return the mix as document spans of ``n_words``, starting at zero-based ``first_word``.

        Read each ``shard`` in order of ``position``, the span's word offset within the shard.
        A source's last block may be partial, which leaves a gap in the positions.
        """
        block_size = F.lit(self.block_words)
        start = F.col("start")
        end = F.col("end")
        last_epoch = _integer_divide(
            F.col("words") - 1 - F.col("offset"), F.col("source_size")
        )
        doc_epochs = (
            lookup_join(
                self.line, self.sources.drop("source", "target"), ["source_no"], "inner"
            )
            .where((F.col("size") > 0) & (F.col("offset") < F.col("words")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
            .withColumn(
                "start", F.col("epoch") * F.col("source_size") + F.col("offset")
            )
            .withColumn("end", F.least(start + F.col("size"), "words"))
        )
        block_ids = F.sequence(
            _integer_divide(start, block_size), _integer_divide(end - 1, block_size)
        )
        block_start = F.col("block") * block_size
        span_start = F.greatest(start, block_start)
        return (
            doc_epochs.withColumn("block", F.explode(block_ids))
            .join(self._blocks(), ["source_no", "block"])
            .select(
                "shard",
                (F.col("slot") * block_size + span_start - block_start).alias(
                    "position"
                ),
                "doc_id",
                "size",
                "epoch",
                (span_start - start).alias("first_word"),
                (F.least(end, block_start + block_size) - span_start).alias("n_words"),
            )
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source statistics and sampled word count (``taken``)."""
        sampled_counts = (
            self.spans().groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
        )
        return (
            lookup_join(self.line, self.sources, ["source_no"], "inner")
            .join(sampled_counts, "doc_id", "left")
            .fillna({"taken": 0})
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def documents(self) -> DataFrame:
        """Return the mix as full, unchanged rows, with one partition per shard.

        Repeated documents keep their id. Each copy is placed by the span containing its middle
        word, so a source deviates from its target by at most half a document.
        """
        midpoint_offset = _integer_divide(F.col("size"), F.lit(2)) - F.col("first_word")
        midpoint_spans = self.spans().where(
            midpoint_offset.between(0, F.col("n_words") - 1)
        )
        assignments = materialize(midpoint_spans.select("doc_id", "shard", "position"))
        row = F.struct(*map(column_named, self.docs.columns)).alias("row")
        assigned_docs = lookup_join(
            self.docs.select("doc_id", row), assignments, ["doc_id"], "inner"
        )
        by_shard = assigned_docs.repartitionById(self.tree.shards, "shard")
        return by_shard.sortWithinPartitions("position").select("row.*")

    def _blocks(self) -> DataFrame:
        spark, tree = self.docs.sparkSession, self.tree

        def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for shard in batch["id"].to_pylist():
                    sources, blocks = tree.blocks(shard)
                    yield sources, blocks, np.full(len(blocks), shard), np.arange(
                        len(blocks)
                    )

        num_partitions = min(tree.shards, settings.get_shuffle_partitions(spark))
        shards = spark.range(tree.shards, numPartitions=num_partitions)
        blocks = map_batches(
            shards, assign_blocks, "source_no int, block bigint, shard int, slot bigint"
        )
        # Force a sort-merge join: Spark would estimate this table's size from the small shard
        # list and broadcast it.
        return blocks.hint("merge")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    shards: int = 64,
    block_words: int = 1024,
    seed: int = 0,
    max_sources: int = 1_000_000,
    max_shard_words: int = 1 << 25,
) -> MixPlan:
    """Plan a mix of ``scale`` times the word count of ``docs``, allocated to sources by weight.

    ``weights`` maps each ``source`` to its weight (0 if missing), or is a callable that builds
    that mapping from the sources in code point order. Null is a valid source and sorts last. See
    `allocate_targets` for ``max_epochs``. The plan depends only on the rows and arguments, not on
    partitioning. Each shard is shuffled by a single task, so the shard count is raised above
    ``shards`` as needed to keep each within ``max_shard_words``.

    Null or blank texts have size 0 and are never sampled. Rows with a null ``doc_id`` are dropped,
    and the rest are deduplicated by it. Empty input gives an empty mix. One row per source is
    collected to the driver, so exceeding ``max_sources`` raises a ``ValueError``.
    """
    docs = deduplicate_by_id(docs)
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint")
    doc_sizes = materialize(docs.select("doc_id", "source", size.alias("size")))
    sizes = _collect_source_sizes(doc_sizes, max_sources)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_targets(
        sizes, weights, Fraction(scale) * sum(sizes.values()), max_epochs
    )
    target_words = [int(targets[source]) for source in sizes]
    rows = [
        (source, source_no, size, float(targets[source]), target_words[source_no])
        for source_no, (source, size) in enumerate(sizes.items())
    ]
    sources = create_literal_df(docs.sparkSession, rows, _SOURCE_SCHEMA)
    indexed_docs = lookup_join(
        doc_sizes, sources.select("source", "source_no"), ["source"], "inner"
    )
    quotas = -(-np.array(target_words, np.int64) // block_words)
    min_shards = ceil(quotas.sum() / max(max_shard_words // block_words, 1))
    tree = SplittingTree(quotas, max(shards, min_shards), seed)
    return MixPlan(
        docs,
        sources,
        materialize(_assign_offsets(indexed_docs, seed)),
        tree,
        block_words,
    )


def allocate_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` words by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources by weight until none exceeds its cap.
    """
    if min([budget, max_epochs, *weights.values()]) < 0:
        raise ValueError("Weights, scale and epochs can't be negative")
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        limit = Fraction(max_epochs) * sizes[source]
        targets[source] = min(budget * shares[source] / remaining_weight, limit)
        budget = budget - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def _collect_source_sizes(doc_sizes: DataFrame, max_sources: int) -> dict[Source, int]:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(max_sources + 1).collect()
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"There are over {max_sources} sources; raise max_sources to mix them"
        )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _assign_offsets(docs: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``offset``: the number of preceding words in its source's random order.

    Documents are bucketed by the leading bits of their sort hash. A running sum is computed in
    each bucket's own window partition, then shifted by the total size of the preceding buckets.
    """
    bucket_bits = settings.get_shuffle_partitions(docs.sparkSession).bit_length() + 2
    ranked = docs.withColumn(
        "rank", F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"))
    )
    ranked = ranked.withColumn("stretch", F.shiftright("rank", 64 - bucket_bits))
    keys = ["source_no", "stretch"]
    totals = ranked.groupBy(*keys).agg(F.sum("size").alias("size"))
    bucket_offset = _preceding_word_count(["source_no"], ["stretch"]).alias("shift")
    offset = F.col("shift") + _preceding_word_count(keys, ["rank", "doc_id"])
    joined = lookup_join(
        ranked, materialize(totals.select(*keys, bucket_offset)), keys, "inner"
    )
    return joined.select("doc_id", "source_no", "size", offset.alias("offset"))


def _preceding_word_count(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
