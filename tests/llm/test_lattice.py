"""Tests for lattice dynamic programming against brute force, and for the derived token counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tallymill.llm.lattice import Lattice, Vocabulary
from tallymill.llm.queries import document_token_counts
from tallymill.llm.token_counts import count_text_tokens, aggregate_token_counts
from tests.llm.corpus import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.spark import get_query_plan
from tests.support.tables import read_rows

PIECES = {
    " ": -2.0,
    "a": -1.5,
    "b": -2.5,
    "ab": -4.0,
    "aa": -2.0,
    " a": -3.0,
    "bab": -5.0,
}
SMALL_VOCABULARY = Vocabulary(
    {piece.encode(): score for piece, score in PIECES.items()}
)


def enumerate_segmentations(word):
    if not word:
        yield ()
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@settings(deadline=None)
@given(st.lists(st.text(" abé", min_size=1, max_size=7), unique=True, max_size=6))
def test_lattice_matches_brute_force_segmentation(words):
    log_likelihoods = []
    lengths = []
    expected_counts = Counter()
    for frequency, word in enumerate(words, start=1):
        scores = {
            path: SMALL_VOCABULARY.log_probs[list(path)].sum()
            for path in enumerate_segmentations(word.encode())
        }
        total = sum(map(math.exp, scores.values()))
        log_likelihoods.append(math.log(total))
        lengths.append(len(min(scores, key=lambda path: (-scores[path], len(path)))))
        for path, score in scores.items():
            for piece_id in path:
                expected_counts[piece_id] += frequency * math.exp(score) / total

    lattice = Lattice(pa.array(words, pa.string()), SMALL_VOCABULARY)
    assert lattice.log_likelihoods(SMALL_VOCABULARY.log_probs) == pytest.approx(
        log_likelihoods
    )
    assert lattice.best_lengths(SMALL_VOCABULARY.log_probs).tolist() == lengths
    counts = lattice.expected_counts(
        SMALL_VOCABULARY.log_probs, np.arange(1, len(words) + 1)
    )
    assert counts == pytest.approx(
        [expected_counts[piece_id] for piece_id in range(len(SMALL_VOCABULARY))]
    )


def test_common_prefixes_share_nodes():
    assert (
        Lattice(pa.array(["abab", "aba", "abb", "b"]), SMALL_VOCABULARY).nodes == 1 + 6
    )


def collect_token_counts(spark, docs, vocabulary):
    counts = docs.select("doc_id", count_text_tokens(spark, vocabulary).alias("counts"))
    return [
        tuple(row.values())
        for _, row in sorted(collect_tuples(counts), key=lambda row: row[0])
    ]


def test_counts_match_hand_computed_values(spark):
    # Tokens: " a" + "aa"; a space and two bytes; " a" + 63 * "aa", split, then 86 * "aa" + "a".
    docs = with_conflicting_columns(
        documents(spark, [*BLANK_TEXTS, "aaa\n aaa", "é", "a" * 300])
    )
    actual = [row[:2] for row in collect_token_counts(spark, docs, SMALL_VOCABULARY)]
    assert actual == [(0, 0), (0, 0), (0, 0), (2, 4), (1, 3), (1, 64 + 87)]


def test_counts_long_and_edge_case_texts_without_truncation(spark, vocabulary):
    *_, repeated_counts, single_counts = collect_token_counts(
        spark, documents(spark, [*EDGE_CASE_TEXTS, "Many words, again."]), vocabulary
    )
    assert repeated_counts == pytest.approx([20_000 * value for value in single_counts])


def test_counts_match_tokenizers_library(spark, sample_folder, vocabulary):
    def format_piece(piece):
        return (
            piece.decode()
            if len(piece) > 1 or piece.isascii()
            else f"<0x{piece[0]:02X}>"
        )

    pieces = [
        ("<unk>", -99.0),
        *zip(map(format_piece, vocabulary.pieces), vocabulary.log_probs),
    ]
    model = Unigram(pieces, 0, byte_fallback=True)
    expected = [
        (
            row["doc_id"],
            sum(len(model.tokenize(f" {word}")) for word in row["text"].split()),
        )
        for row in read_rows(sample_folder, "documents")
    ]
    counts = document_token_counts(spark, sample_folder)
    assert "Exchange" not in get_query_plan(counts)
    assert_same_rows(counts.select("doc_id", "n_tokens"), expected)


def test_aggregation_includes_duplicate_rows_and_null_groups(spark):
    docs = documents(
        spark, [(1, "aaa", None, "s"), (1, "aaa", None, "s"), (None, None)]
    )
    assert_same_rows(
        aggregate_token_counts(docs, SMALL_VOCABULARY),
        [("s", 2, 2, 4), (None, 1, 0, 0)],
    )
    assert aggregate_token_counts(docs.limit(0), SMALL_VOCABULARY).count() == 0
