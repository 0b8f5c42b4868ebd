"""Approximate nearest neighbours by Euclidean distance, through multiprobe p-stable hashing.

Buckets are dealt among groups that each fit into a task. A vector goes to the groups of its own
buckets, and a query to those of the buckets that it probes. There the candidates of all tables
are merged and ranked by their exact distance, and only each query's best leave the task.

Tables have the columns ``vec_id`` and ``embedding``. Vectors that are null, empty or zero, or hold
a null or non-finite number, take no part; nor do rows without an id. Of rows that share an id, one
counts. Vectors of different lengths are never neighbours. Empty tables give an empty result.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize, materialize_result, workspace
from tallymill.llm.stable_hashing import EXHAUSTIVE, StableHash
from tallymill.llm.support.batches import Columns, arrow_schema, map_batches
from tallymill.llm.support.ids import deduplicate_by_id, exclude_ids
from tallymill.llm.support.ragged import Ragged, concat_ranges
from tallymill.operators.joins import lookup_join
from tallymill.operators.ordering import top_rows_per_key

# A task holds about so many numbers of indexed vectors, and as many of queries.
NUMBERS_PER_GROUP = 1 << 20

_ROUTED = "group bigint, vec_id bigint, embedding array<double>, buckets array<bigint>"
_FOUND = "query_id bigint, vec_id bigint, score double"

_VECTORS_PER_STEP = 256
_NUMBERS_IN_CACHE = 1 << 14
_WIDTH_STEP = 1.1


def fit_hash(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    sample_size: int = 128,
    shape: StableHash = StableHash(width=1.0),
) -> StableHash:
    """``shape`` with the narrowest cells that reach ``recall`` for a sample of the queries.

    The sample is the ``sample_size`` queries whose ids hash lowest. Their true neighbours are
    found among all rows, so the width follows the density of the data. ``k`` pairs of vectors per
    sampled query are collected.
    """
    if not 0 < recall <= 1:
        raise ValueError("Recall must be above 0 and at most 1")
    with workspace(rows.sparkSession):
        rows = _get_valid_vectors(rows)
        sample = (
            _get_valid_vectors(queries)
            .orderBy(F.xxhash64("vec_id"), "vec_id")
            .limit(sample_size)
        )
        sample = materialize(sample)
        truth = _search(rows, sample, EXHAUSTIVE, k, NUMBERS_PER_GROUP)
        truth = truth.join(F.broadcast(sample.toDF("query_id", "query")), "query_id")
        pairs = rows.join(F.broadcast(truth), "vec_id").toArrow()
    distances = pairs["score"].to_numpy()
    distances = distances[np.isfinite(distances) & (distances > 0)]
    if len(distances) == 0:
        return shape
    query_ids = pairs["query_id"]
    per_query = [
        pairs.filter(pc.equal(query_ids, query_id)) for query_id in query_ids.unique()
    ]
    examples = [
        (_to_matrix(own["query"][:1]), _to_matrix(own["embedding"]))
        for own in per_query
    ]

    def reaches_recall(width: float) -> bool:
        family = replace(shape, width=width)
        found = [
            np.isin(family.buckets(neighbours), family.probe_sequences(query)).any(
                axis=1
            )
            for query, neighbours in examples
        ]
        return np.concatenate(found).mean() >= recall

    narrow = wide = float(distances.min())
    while not reaches_recall(wide):
        narrow, wide = wide, wide * 4
    while wide > narrow * _WIDTH_STEP:
        middle = narrow * (wide / narrow) ** 0.5
        narrow, wide = (narrow, middle) if reaches_recall(middle) else (middle, wide)
    return replace(shape, width=wide)


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    family: StableHash,
    k: int = 10,
    numbers_per_group: int = NUMBERS_PER_GROUP,
) -> DataFrame:
    """The ``k`` nearest rows found for each query, other than the row with the query's own id.

    Gives ``query_id``, ``rank`` from 1, ``vec_id`` and the exact distance as ``score``; ties go
    to the smaller id. Every vector is indexed, under all of its ids that can win such a tie. A
    query whose probes find fewer than ``k`` rows is searched exhaustively, as all are with the
    family `EXHAUSTIVE`.
    """

    def search() -> DataFrame:
        indexed = _limit_duplicate_vectors(_get_valid_vectors(rows), k + 1)
        asked = _get_valid_vectors(queries)
        found = materialize(_search(indexed, asked, family, k, numbers_per_group))
        served = found.where(F.col("rank") == k).select("query_id")
        short = materialize(exclude_ids(asked, served.toDF("vec_id")))
        if family == EXHAUSTIVE or short.isEmpty():
            return found
        rest = _search(indexed, short, EXHAUSTIVE, k, numbers_per_group)
        return found.join(served, "query_id", "left_semi").union(rest)

    return materialize_result(rows.sparkSession, search)


def measure_recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the ``exact`` neighbours that were ``found``; 1 if there are none."""
    missed = exact.join(found, ["query_id", "vec_id"], "left_anti").count()
    return 1 - missed / max(exact.count(), 1)


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    # NaN is greater than infinity, so the largest magnitude tells all but nulls.
    magnitude = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    complete = F.forall("embedding", F.isnotnull)
    usable = (magnitude > 0) & (magnitude < float("inf")) & complete
    return deduplicate_by_id(vectors, "vec_id").where(usable)


def _limit_duplicate_vectors(rows: DataFrame, count: int) -> DataFrame:
    """Of rows with equal vectors, those with the ``count`` smallest ids.

    Equal vectors share all buckets and all distances, so the later ones lose every tie. Without
    them a large group of copies isn't compared with each query in it, and the result is the same.
    """
    halves = {f"hash{seed}": F.xxhash64(F.lit(seed), "embedding") for seed in range(2)}
    hashed = rows.withColumns(halves)
    keys = list(halves)
    firsts = top_rows_per_key(hashed.select(*keys, "vec_id"), keys, ["vec_id"], count)
    last = firsts.where(F.col("position") == count).select(
        *keys, F.col("vec_id").alias("last_id")
    )
    marked = lookup_join(hashed, materialize(last), keys)
    return marked.where(F.col("vec_id") <= F.coalesce("last_id", "vec_id")).select(
        *rows.columns
    )


def _search(
    rows: DataFrame,
    queries: DataFrame,
    family: StableHash,
    k: int,
    numbers_per_group: int,
) -> DataFrame:
    (numbers,) = rows.agg(F.sum(F.size("embedding"))).first()
    groups = max(ceil((numbers or 0) * family.tables / numbers_per_group), 1)
    index = _replicate_to_groups(rows, family.buckets, groups)
    probes = materialize(_replicate_to_groups(queries, family.probe_sequences, groups))
    index, probes = _split_skewed_groups(index, probes, numbers_per_group)
    schema = arrow_schema(_FOUND)

    def rank(indexed: pa.Table, asked: pa.Table) -> pa.Table:
        parts = [
            pa.record_batch(part, schema=schema) for part in _rank(indexed, asked, k)
        ]
        return pa.Table.from_batches(parts, schema).combine_chunks()

    tile = ["group", "row_part", "query_part"]
    candidates = (
        index.groupBy(*tile).cogroup(probes.groupBy(*tile)).applyInArrow(rank, _FOUND)
    )
    merged = candidates.repartition("query_id").dropDuplicates(["query_id", "vec_id"])
    best = top_rows_per_key(merged, ["query_id"], ["score", "vec_id"], k, "rank")
    return best.select("query_id", "rank", "vec_id", "score")


def _replicate_to_groups(
    vectors: DataFrame, buckets_of: Callable[[np.ndarray], np.ndarray], groups: int
) -> DataFrame:
    """One copy of each vector for each group that any of its buckets is in, with those buckets."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in (
            part for batch in batches for part in _group_by_dimension(batch).values()
        ):
            for start in range(0, batch.num_rows, _VECTORS_PER_STEP):
                some = batch.slice(start, _VECTORS_PER_STEP)
                buckets = buckets_of(_to_matrix(some["embedding"]))
                copy_of_bucket = (
                    np.arange(len(some))[:, None] * groups + buckets % groups
                ).ravel()
                order = np.argsort(copy_of_bucket, kind="stable")
                copies, starts = np.unique(copy_of_bucket[order], return_index=True)
                listed = Ragged(buckets.ravel()[order], np.append(starts, len(order)))
                yield copies % groups, *some.take(
                    copies // groups
                ).columns, listed.to_lists()

    return map_batches(vectors, route, _ROUTED)


def _split_skewed_groups(
    index: DataFrame, probes: DataFrame, numbers_per_group: int
) -> list[DataFrame]:
    """Cut both sides of a group with a crowded bucket into parts, and pair all of those."""
    sides = {"row_part": index, "query_part": probes}
    numbers = F.sum(F.size("embedding") + F.size("buckets"))
    part_count = F.ceil(numbers / (2 * numbers_per_group))
    rows, queries = (
        side.groupBy("group").agg(part_count.alias(n)) for n, side in sides.items()
    )
    part_counts = materialize(rows.join(queries, "group"))
    return [
        lookup_join(side, part_counts, ["group"], "inner")
        .withColumn(own, F.pmod(F.xxhash64("vec_id"), own))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        for (own, side), other in zip(sides.items(), reversed(sides))
    ]


def _rank(indexed: pa.Table, asked: pa.Table, k: int) -> Iterator[Columns]:
    """For each query, the ``k`` nearest of the vectors in the buckets that it probes."""
    indexed_by_length = _group_by_dimension(indexed.sort_by("vec_id"))
    for length, queries in _group_by_dimension(asked).items():
        if (rows := indexed_by_length.get(length)) is None:
            continue
        ids = rows["vec_id"].to_numpy()
        vectors = _to_matrix(rows["embedding"])
        entries = Ragged.from_lists(rows["buckets"].combine_chunks())
        order = np.argsort(entries.values)
        buckets, members = entries.values[order], entries.row_numbers[order]
        probe_lists = Ragged.from_lists(queries["buckets"].combine_chunks())
        for query_id, query, probes in zip(
            queries["vec_id"].to_numpy(), _to_matrix(queries["embedding"]), probe_lists
        ):
            starts, ends = (
                np.searchsorted(buckets, probes, side) for side in ("left", "right")
            )
            is_candidate = np.zeros(len(ids), bool)
            is_candidate[members[concat_ranges(starts, ends - starts)]] = True
            candidates = np.flatnonzero(is_candidate)
            candidates = candidates[ids[candidates] != query_id]
            distances = _compute_distances(vectors, candidates, query)
            best = _smallest_k_indices(distances, k)
            yield [np.full(len(best), query_id), ids[candidates[best]], distances[best]]


def _compute_distances(
    vectors: np.ndarray, candidates: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Each candidate's exact distance, worked out in steps that stay in the processor's cache."""
    squares = np.empty(len(candidates))
    step = max(_NUMBERS_IN_CACHE // len(query), 1)
    for start in range(0, len(candidates), step):
        gaps = vectors.take(candidates[start : start + step], axis=0)
        gaps -= query
        np.einsum("ij,ij->i", gaps, gaps, out=squares[start : start + step])
    return np.sqrt(squares)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` smallest values in rising order, ties to the earlier place."""
    bound = np.partition(values, k - 1)[k - 1] if len(values) > k else np.inf
    contenders = np.flatnonzero(values <= bound)
    return contenders[np.argsort(values[contenders], kind="stable")[:k]]


def _group_by_dimension(rows: pa.Table | pa.RecordBatch) -> dict:
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    return {length: rows.filter(lengths == length) for length in np.unique(lengths)}


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
