"""Tests for target allocation, the splitting tree and its distribution, and source mixing."""

from collections import Counter
from fractions import Fraction
from math import comb, prod

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallymill.core import settings
from tallymill.llm.mixing import plan_mix, allocate_targets
from tallymill.llm.queries import source_mix
from tallymill.llm.splitting_tree import SplittingTree, sample_hypergeometric
from tests.llm.corpus import (
    BLANK_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.spark import LOW_THRESHOLDS
from tests.support.tables import write_tables

WEIGHTS = {"web": 1, "books": 3, None: 1}
SOURCES = ("web", "web", "web", "books", None, "unwanted")
ROWS = [(i, generate_text(i, 1 + i * 7 % 60), None, SOURCES[i % 6]) for i in range(120)]
WORD_COUNTS = {i: len(text.split()) for i, text, *_ in ROWS}


def plan_small_mix(docs):
    return plan_mix(docs, WEIGHTS, scale=0.9, max_epochs=2, shards=5, block_words=16)


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 100, "d": 0, "e": 9}
    weights = {"a": 5, "b": 2, "c": 1, "d": 9}
    targets = allocate_targets(sizes, weights, Fraction(225), 2)
    assert targets == {"a": 20, "b": 80, "c": 125, "d": 0, "e": 0}
    assert sum(allocate_targets(sizes, weights, Fraction(999), 2).values()) == 300


@hypothesis_settings(deadline=None)
@given(st.lists(st.integers(0, 70), max_size=4), st.integers(1, 9), st.integers(0, 99))
def test_assigns_each_block_to_exactly_one_shard(quotas, num_shards, seed):
    tree = SplittingTree(np.array(quotas, np.int64), num_shards, seed)
    shard_blocks = [list(zip(*tree.blocks(shard))) for shard in range(num_shards)]
    expected = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(sum(shard_blocks, [])) == expected
    assert max(map(len, shard_blocks)) - min(map(len, shard_blocks)) <= 1


def test_shard_distribution_matches_global_shuffle():
    quotas, trials = np.array([6, 4, 2]), 4000
    allocation_counts = Counter(
        tuple(SplittingTree(quotas, 4, seed).share(2)[1]) for seed in range(trials)
    )
    assert len(allocation_counts) == 9
    for allocation, count in allocation_counts.items():
        probability = prod(map(comb, quotas, allocation)) / comb(12, 3)
        assert count / trials == pytest.approx(probability, abs=0.025)


def test_hypergeometric_sampling_is_exact_for_large_populations():
    counts = sample_hypergeometric(
        np.array([3 * 10**12, 10**12, 0]), 10**12, np.random.default_rng(0)
    )
    assert counts.sum() == 10**12 and counts == pytest.approx(
        [7.5e11, 2.5e11, 0], rel=1e-4
    )


def test_spans_meet_targets_without_overlap_within_an_epoch(spark):
    mix = plan_small_mix(documents(spark, ROWS))
    input_positions = Counter()
    output_positions = Counter()
    words_by_source = Counter()
    for span in mix.spans().collect():
        assert (
            0 < span.n_words <= 16
            and span.first_word + span.n_words <= WORD_COUNTS[span.doc_id]
        )
        input_positions.update(
            (span.doc_id, span.epoch, span.first_word + i) for i in range(span.n_words)
        )
        output_positions.update(
            (span.shard, span.position + i) for i in range(span.n_words)
        )
        words_by_source[SOURCES[span.doc_id % 6]] += span.n_words
    assert set(input_positions.values()) == set(output_positions.values()) == {1}
    assert {epoch for _, epoch, _ in input_positions} == {0, 1}
    assert words_by_source == Counter(
        {row.source: int(row.target) for row in mix.sources.collect()}
    )
    words_by_doc = Counter(doc_id for doc_id, _, _ in input_positions)
    assert_same_rows(
        mix.usage().select("doc_id", "taken"),
        [(i, words_by_doc[i]) for i in WORD_COUNTS],
    )


def test_mix_is_independent_of_row_order_partitioning_and_plan(spark):
    expected = collect_tuples(plan_small_mix(documents(spark, ROWS)).spans())
    with settings.overridden(
        spark, LOW_THRESHOLDS | {"spark.sql.shuffle.partitions": "40"}
    ):
        assert_same_rows(
            plan_small_mix(documents(spark, ROWS[::-1], partitions=7)).spans(), expected
        )


def test_document_mix_preserves_rows_and_approximates_targets(spark):
    edge_case_rows = [ROWS[0], (None, "no id"), *enumerate(BLANK_TEXTS, start=200)]
    docs = with_conflicting_columns(documents(spark, ROWS + edge_case_rows))
    mix = plan_small_mix(docs)
    mixed_rows = collect_tuples(mix.documents())
    assert set(mixed_rows) <= set(collect_tuples(docs.where("doc_id < 200")))
    assert max(Counter(mixed_rows).values()) == 2
    for source, target in collect_tuples(mix.sources.select("source", "target")):
        num_words = sum(WORD_COUNTS[row[0]] for row in mixed_rows if row[3] == source)
        assert abs(num_words - target) <= max(WORD_COUNTS.values()) / 2 + 1
    assert mix.usage().count() == len(ROWS) + len(BLANK_TEXTS)


def test_max_shard_words_adds_shards_without_changing_usage(spark):
    docs = documents(spark, ROWS)
    mix = plan_mix(
        docs, WEIGHTS, 0.9, max_epochs=2, shards=5, block_words=16, max_shard_words=100
    )
    shard_sizes = [
        total
        for _, total in collect_tuples(mix.spans().groupBy("shard").sum("n_words"))
    ]
    assert len(shard_sizes) == mix.tree.shards > 5 and max(shard_sizes) <= 100
    assert_same_rows(mix.usage(), plan_small_mix(docs).usage())


def test_empty_input_returns_empty_mix(spark):
    mix = plan_small_mix(documents(spark, []))
    assert mix.usage().count() == mix.documents().count() == 0


def test_assigns_source_weights_in_code_point_order(spark, tmp_path):
    # 150,015 words are split by weights 5, 2, 1, 5; non-null sources hit the cap of 2x their size.
    sizes = {"Z": 2, "￿": 8, "🙂": 0, None: 100_000}
    rows = [
        (i, "w\t" * size, None, source, None)
        for i, (source, size) in enumerate(sizes.items())
    ]
    actual = source_mix(spark, write_tables(tmp_path, documents=rows)).drop("source")
    targets = zip(sizes.values(), [4, 16, 0, 149_995])
    assert_same_rows(
        actual, [(i, n, n, float(t), t) for i, (n, t) in enumerate(targets)]
    )
