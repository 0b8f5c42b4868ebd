"""Tests for nearest neighbour search against a brute-force reference."""

import math
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest

from tallymill.core.literals import create_literal_df
from tallymill.llm import neighbours
from tallymill.llm.neighbours import fit_hash, measure_recall, find_nearest_neighbours
from tallymill.llm.queries import embedding_neighbours
from tallymill.llm.stable_hashing import EXHAUSTIVE, StableHash, likely_crossings
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import read_rows


def embeddings(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def brute_force_neighbours(vectors, query_ids, k=10):
    results = []
    for query_id in query_ids:
        candidates = [
            (math.dist(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        results += [
            (query_id, rank, i, d)
            for rank, (d, i) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return results


def assert_high_recall(actual, vectors, query_ids):
    exact = brute_force_neighbours(vectors, query_ids)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in exact)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
    assert len({row[::2] for row in actual} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )


def test_crossings_list_every_neighbouring_cell_once():
    crossings = likely_crossings(3, 1000)
    perturbations = crossings[:, :3] - crossings[:, :2:-1]
    assert sorted(map(tuple, perturbations)) == sorted(product((-1, 0, 1), repeat=3))
    assert perturbations[:3].tolist() == [[0, 0, 0], [1, 0, 0], [0, 1, 0]]


def test_earlier_probes_find_more_neighbours():
    rng = np.random.default_rng(0)
    hash_family = StableHash(width=6.0, probes=256)
    queries = rng.normal(size=(2000, 16))
    neighbour_buckets = hash_family.buckets(queries + rng.normal(0, 0.3, queries.shape))
    probes = hash_family.probe_sequences(queries)
    assert np.array_equal(probes[:, : hash_family.tables], hash_family.buckets(queries))
    hit_rates = (
        (probes[:, :, None] == neighbour_buckets[:, None]).any(axis=2).mean(axis=0)
    )
    mean_rates = [part.mean() for part in np.split(hit_rates, [4, 16, 64])]
    assert mean_rates == sorted(mean_rates, reverse=True) and mean_rates[-1] > 0


def test_clustered_search_prunes_candidates_and_is_independent_of_group_size(spark):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(60, 16)), 20, axis=0) + rng.normal(
        0, 0.1, (1200, 16)
    )
    points[800:] = points[800]
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(spark, vectors.items())
    queries = df.where("vec_id % 30 = 0")
    hash_family = fit_hash(df, queries)
    is_candidate = np.isin(
        hash_family.buckets(points[:800]), hash_family.probe_sequences(points[:1])
    ).any(axis=1)
    assert is_candidate.mean() < 0.1

    actual = collect_tuples(find_nearest_neighbours(df, queries, hash_family))
    assert_high_recall(actual, vectors, range(0, 1200, 30))
    assert_same_rows(
        find_nearest_neighbours(df, queries, hash_family, numbers_per_group=400), actual
    )


def test_searches_only_lowest_ids_of_heavily_duplicated_vectors(spark):
    points = np.random.default_rng(2).normal(size=(900, 7))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    query_ids = [0, 1, 30, 33, 897]
    df = embeddings(spark, vectors.items())
    index_sizes = []
    original_search = neighbours._search

    def search_spy(indexed, *args):
        index_sizes.append(indexed.count())
        return original_search(indexed, *args)

    with patch.object(neighbours, "_search", search_spy):
        actual = collect_tuples(
            find_nearest_neighbours(df, df[df.vec_id.isin(query_ids)], EXHAUSTIVE)
        )
    assert sorted(row[:3] for row in actual) == [
        row[:3] for row in brute_force_neighbours(vectors, query_ids)
    ]
    assert index_sizes == [600 + 11]


def test_skips_invalid_vectors_and_falls_back_to_exhaustive_search(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [0.0, 1.0],
        2: [0.0, -1.0],
        3: [1.0, 0.0],
        4: [1e30, -5.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    edge_case_rows = [(None, [1.0, 0.1]), (1, vectors[1]), (20, [1.0]), (21, [3.0])]
    df = embeddings(
        spark,
        [*vectors.items(), *enumerate(invalid_vectors, start=10), *edge_case_rows],
    )
    df = with_conflicting_columns(df)
    actual = find_nearest_neighbours(df, df, StableHash(width=1e-3))
    assert_same_rows(
        actual,
        [*brute_force_neighbours(vectors, vectors), (20, 1, 21, 2.0), (21, 1, 20, 2.0)],
    )
    assert fit_hash(df, df).width > 0
    exact = find_nearest_neighbours(df, df, EXHAUSTIVE, k=2)
    assert measure_recall(actual.where("rank = 1"), exact) == pytest.approx(7 / 12)


def test_empty_inputs_return_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    one_row_df = embeddings(spark, [(0, [1.0])])
    for df, queries in (
        (empty_df, one_row_df),
        (one_row_df, empty_df),
        (one_row_df, one_row_df),
    ):
        assert find_nearest_neighbours(df, queries, fit_hash(df, queries)).count() == 0


def test_recall_on_sample_embeddings(spark, sample_folder):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_rows(sample_folder, "embeddings")
    }
    actual = collect_tuples(embedding_neighbours(spark, sample_folder))
    assert_high_recall(actual, vectors, [i for i in vectors if i % 100 == 0])
