"""Tests for benchmark overlap detection against brute force. Benchmark items are synthetic."""

import random
from collections import defaultdict
from itertools import combinations
from math import ceil

import pytest
import regex

from tallymill.core import settings
from tallymill.llm.decontamination import (
    MIN_MATCHES,
    SEED_MASKS,
    MATCHES,
    WINDOW,
    contamination_report,
    decontaminate,
    find_overlaps,
)
from tallymill.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    with_replaced_words,
)
from tests.support.compare import assert_same_rows
from tests.support.spark import LOW_THRESHOLDS
from tests.support.tables import read_rows


def make_benchmark(spark, texts):
    return with_conflicting_columns(
        documents(spark, texts).withColumnRenamed("doc_id", "item_id")
    )


def required_matches(num_tokens):
    return min(max(ceil(num_tokens * MATCHES / WINDOW), MIN_MATCHES), MATCHES)


def brute_force_overlaps(docs, items):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    items, inverted_index = {
        item_id: tokenize(text) for item_id, text in items
    }, defaultdict(list)
    for item_id, tokens in items.items():
        for position, token in enumerate(tokens):
            inverted_index[token].append((item_id, position))
    for doc_id, text in docs:
        alignments = defaultdict(list)
        for position, token in enumerate(tokenize(text)):
            for item_id, item_position in inverted_index.get(token, ()):
                alignments[item_id, position - item_position].append(position)
        for (item_id, _), matches in alignments.items():
            end_offset = required_matches(len(items[item_id])) - 1
            starts = [
                i
                for i in range(len(matches) - end_offset)
                if matches[i + end_offset] - matches[i] < WINDOW
            ]
            if starts:
                first, last = starts[0], starts[-1] + end_offset
                yield doc_id, item_id, matches[first], matches[
                    last
                ], last - first + 1, len(items[item_id])


@pytest.mark.parametrize("tokens", range(MIN_MATCHES, WINDOW + 1))
def test_seed_masks_cover_every_substitution_pattern(tokens):
    seeds = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(tokens)
    ]
    for matches in combinations(range(tokens), required_matches(tokens)):
        assert any(seed.issubset(matches) for seed in seeds), matches


@pytest.mark.parametrize("limits", [{}, LOW_THRESHOLDS], ids=["filtered", "unfiltered"])
def test_overlaps_match_brute_force(spark, limits):
    rng = random.Random(0)
    items = [generate_text(size, size) for size in (5, 8, 10, 14, 17, 30, 60)] + [
        "again " * 9
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "again " * 30,
        f"{generate_text(1, 9_000)} {items[5]} {items[5]}",
    ]
    for seed in range(150):
        item = rng.choice(items)
        words = with_replaced_words(
            item, rng.sample(range(60), rng.randint(0, 25))
        ).split()
        passage = " ".join(words[rng.choice([0, 0, 3, 20]) :])
        texts.append(
            f"{generate_text(seed + 100, seed % 3 * 20)} {passage} {generate_text(seed + 300, seed % 4)}"
        )
    items += [None, "", items[5]]
    expected = list(set(brute_force_overlaps(enumerate(texts), enumerate(items))))
    assert 30 < len({row[0] for row in expected}) < 120
    with settings.overridden(spark, limits):
        actual = find_overlaps(documents(spark, texts), make_benchmark(spark, items))
        assert_same_rows(actual, expected)


def test_removes_fuzzy_matches_and_preserves_other_rows(spark):
    item = generate_text(1, 40)
    words = item.split()
    rows = [
        (0, f"Quoted: «{', '.join(words).upper()}»"),
        (1, with_replaced_words(item, range(0, 40, 4))),
        (2, with_replaced_words(item, range(0, 40, 3))),
        (3, " ".join(words[:12])),
        (4, " ".join(words[12:24])),
        (5, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *rows, (None, item)], partitions=1)
    )
    benchmark = make_benchmark(spark, [(7, item), (7, item)])
    assert_same_rows(decontaminate(docs, benchmark), docs.where("doc_id >= 2"))
    expected_report = [
        (0, True, 1, 1.0),
        (1, True, 1, 0.75),
        *((i, False, 0, 0.0) for i in range(2, 6)),
    ]
    assert_same_rows(
        contamination_report(docs.dropna(subset="doc_id"), benchmark),
        expected_report * 2,
    )


def test_empty_inputs_have_no_overlaps(spark):
    texts = [generate_text(1, 40)]
    assert (
        decontaminate(documents(spark, texts), make_benchmark(spark, [])).count() == 1
    )
    assert (
        contamination_report(documents(spark, []), make_benchmark(spark, texts)).count()
        == 0
    )


def test_sample_corpus_contamination_matches_brute_force(spark, sample_folder):
    docs = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_folder, "documents")
    ]
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_folder, "benchmark")
    ]
    contaminated_ids = {row[0] for row in brute_force_overlaps(docs, items)}
    actual = benchmark_contamination(spark, sample_folder).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_same_rows(
        actual, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in docs]
    )
