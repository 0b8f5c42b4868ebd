"""Tests for slot table balance and stability, and for writing shards to disk."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymill.llm.queries import document_shards
from tallymill.llm.sharding import build_slot_table, with_shard, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.spark import get_query_plan
from tests.support.tables import read_rows


@pytest.mark.parametrize(("shards", "size"), [(1, 2), (7, 7), (10, 1009), (64, 65537)])
def test_slot_counts_differ_by_at_most_one(shards, size):
    slot_counts = Counter(build_slot_table(range(shards), size))
    assert (
        len(slot_counts) == shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = build_slot_table(range(20))
    after = build_slot_table([s for s in range(19, -1, -1) if s != 7])
    assert sum(old not in (7, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([0], 9), ([], 7), ([1, 1], 7), (range(8), 7)]
)
def test_rejects_invalid_slot_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_slot_table(shards, size)


def test_shard_assignment_uses_jvm_only_broadcast_join(spark):
    sharded_df = with_shard(spark.range(5000), range(5), "id", 503)
    slot_table = build_slot_table(range(5), 503)
    plan = get_query_plan(sharded_df)
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("Python", "Arrow", "RDD", "hashpartitioning")
    )
    rows = collect_tuples(sharded_df)
    assert len(rows) == 5000 and all(
        slot_table[slot] == shard for _, slot, shard in rows
    )
    assert max(Counter(shard for *_, shard in rows).values()) < 1100
    int_key_df = spark.range(5000).select(F.col("id").cast("int"))
    assert_same_rows(with_shard(int_key_df, range(5), "id", 503), rows)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "a"), (None, "b")]
    docs = with_conflicting_columns(documents(spark, rows))
    path = tmp_path / "shards"
    stored = write_shards(docs, str(path), [3, 5, 8], table_size=101)
    assert_same_rows(stored.drop("slot", "shard"), docs.drop("slot", "shard"))
    assert_same_rows(stored, with_shard(docs, [3, 5, 8], table_size=101))
    assert {folder.name for folder in path.glob("shard=*")} == {
        "shard=3",
        "shard=5",
        "shard=8",
    }


def test_empty_input_writes_no_rows(spark, tmp_path):
    assert (
        write_shards(
            documents(spark, []), str(tmp_path / "shards"), [0], "text", 2
        ).count()
        == 0
    )


def test_every_sample_document_is_stored_once(spark, sample_folder):
    rows = read_rows(sample_folder, "documents")
    stored = document_shards(spark, sample_folder).select("doc_id", "n_bytes")
    assert_same_rows(
        stored, [(row["doc_id"], len(row["text"].encode())) for row in rows]
    )
