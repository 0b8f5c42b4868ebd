"""Tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.core import settings
from tallymill.core.scratch import materialize
from tallymill.llm.queries import plan_training_mix
from tallymill.llm.token_files import read_token_files
from tests.llm.corpus import (
    BLANK_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    with_replaced_words,
)
from tests.support.compare import collect_tuples
from tests.support.failures import is_stable_after_shuffle_loss
from tests.support.spark import (
    LOW_THRESHOLDS,
    NO_AUTOMATIC_BROADCAST,
    NO_PARTITION_COALESCING,
)
from tests.support.tables import write_tables

BENCHMARK_ITEM = generate_text(1000, 30)
LANGUAGES = ("soft", "hard")
CLEAN_DOCS = [
    (i, generate_text(i, 100, LANGUAGES[i % 2]), LANGUAGES[i % 2], f"s{i % 3}")
    for i in range(30)
]
UNLABELLED_DOC = (30, generate_text(30, 20_000), None, None)
UNREADABLE_DOCS = [
    (40 + i, text, "soft", "s0") for i, text in enumerate([*BLANK_TEXTS, "1 2 3"])
]
DUPLICATE_DOCS = [
    (50, CLEAN_DOCS[0][1], "soft", "s1"),
    (51, with_replaced_words(CLEAN_DOCS[1][1], [9]), None, "s2"),
]
CONTAMINATED_DOC = (
    60,
    f"{generate_text(60, 50)} {with_replaced_words(BENCHMARK_ITEM, [7, 19])}",
    "soft",
    "s0",
)
ROWS = [
    *CLEAN_DOCS,
    UNLABELLED_DOC,
    *UNREADABLE_DOCS,
    *DUPLICATE_DOCS,
    CONTAMINATED_DOC,
]


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = with_conflicting_columns(
        documents(spark, [*ROWS, CLEAN_DOCS[2], (None, "lami", None, None)])
    )
    input_rows = set(collect_tuples(docs))
    id_counts = [Counter(row[0] for row in collect_tuples(docs))]
    for _, stage in corpus_pipeline.STAGES:
        assert set(collect_tuples(docs)) <= input_rows
        docs = materialize(stage(spark, docs, folder))
        id_counts.append(Counter(row[0] for row in collect_tuples(docs)))

    raw, language_filtered, deduplicated, decontaminated, mixed, stored = id_counts
    assert set(raw - language_filtered) == {40, 41, 42, 43}
    assert language_filtered - deduplicated == Counter([50, 51, 2, None])
    assert set(deduplicated - decontaminated) == {60} and decontaminated == Counter(
        range(31)
    )
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    assert stored == mixed


@pytest.mark.parametrize("rows", [ROWS, []], ids=["planted", "empty"])
def test_pipeline_writes_contiguous_token_stream(spark, folder, rows):
    write_tables(folder, documents=[(*row, None) for row in rows])
    stored = sorted(
        corpus_pipeline.run_pipeline(spark, folder, f"{folder}/tokens").collect()
    )
    assert {row.doc_id for row in stored} == set(range(31) if rows else ())
    end_offsets = list(accumulate(row.n_tokens for row in stored))
    assert [row.start + row.n_tokens for row in stored] == end_offsets
    assert read_token_files(spark, f"{folder}/tokens").count() == len(stored)


def test_mix_is_stable_after_shuffle_loss(spark):
    with settings.overridden(
        spark, LOW_THRESHOLDS | NO_AUTOMATIC_BROADCAST | NO_PARTITION_COALESCING
    ):
        assert is_stable_after_shuffle_loss(
            spark, plan_training_mix(documents(spark, CLEAN_DOCS)).spans()
        )
