"""Tests for word splitting, batching, ragged arrays and deduplication by ID."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm.support.batches import map_text, slice_by_size
from tallymill.llm.support.ids import deduplicate_by_id
from tallymill.llm.support.ragged import Ragged
from tallymill.llm.support.words import split_words
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.compare import collect_tuples


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85 aBé", max_size=12)))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = [words.distinct.take(codes).to_pylist() for codes in words.codes]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_with_bounded_size(sizes):
    batches = [
        sizes[row_slice] for row_slice in slice_by_size(np.array(sizes, int), limit=10)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch[:-1]) < 10 for batch in batches)


def test_sums_of_empty_rows_are_zero():
    rows = Ragged.from_lists(pa.array([[], [1, 2], [], [3], []], pa.list_(pa.int64())))
    assert rows.sums().tolist() == [0, 3, 0, 3, 0]


def test_map_text_converts_invalid_utf8_to_replacement_characters(spark):
    invalid_utf8 = F.unhex(F.lit("61FF")).cast("string")
    result = map_text(spark, invalid_utf8, lambda texts: [texts], "text string")
    assert spark.range(1).select(result["text"]).first()[0] == "a�"


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (1, None), (2, None), (None, "c")]
    results = [
        sorted(
            collect_tuples(
                deduplicate_by_id(
                    with_conflicting_columns(documents(spark, ordered_rows))
                )
            )
        )
        for ordered_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and [row[0] for row in results[0]] == [1, 2]
