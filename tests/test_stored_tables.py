"""Tests for jobs that persist tables: reruns, crash recovery and quarantine. Data is synthetic."""

from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.core.literals import create_literal_df
from tallymill.core.settings import overridden
from tallymill.plans.profiles import queries, sql
from tallymill.plans.profiles.documents import profile_fields
from tallymill.plans.profiles.maintenance import append_history, erase_closed_profiles
from tallymill.plans.profiles.tables import (
    LatestProfiles,
    ProfileLog,
    load_profiles,
    new_profile_table,
    validate_deliveries,
)
from tallymill.plans.sales.history import SalesHistory, StoredMeasures
from tallymill.sources.catalog import CatalogTable, unique_table_name
from tallymill.sources.datasets import SCHEMAS, read_table
from tallymill.sources.rewritable import RewritableTable
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.failures import SimulatedCrash, rows_committed, stop_after_commits
from tests.support.spark import get_query_plan, count_rows_per_task

OCTOBER = date(2024, 10, 5)
NOVEMBER = date(2024, 11, 5)
DECEMBER = date(2024, 12, 5)

DELIVERIES = [
    (1, 1, 7, '{"status": "new"}'),
    (2, 1, 8, '{"status": "new"}'),
    (3, 1, None, "{}"),
    (4, 2, 7, '{"status": "active"}'),
    (5, 2, 8, '{"status": "cut o'),
    (6, 3, 9, '{"status": "new"}'),
]


def sales(spark, *rows):
    """Build a sales DataFrame for a single series from (date, quantity, load hour) tuples."""
    data = [
        ("A1", 1, day, qty, 0.0, 5, datetime(2025, 1, 1, hour))
        for day, qty, hour in rows
    ]
    return create_literal_df(spark, data, SCHEMAS["daily_sales"])


@pytest.fixture
def deliveries(spark):
    return create_literal_df(spark, DELIVERIES, SCHEMAS["profile_docs"])


def list_month_partition_files(table, day):
    return table.read({str(day.replace(day=1))}).inputFiles()


def test_sales_merge_is_idempotent(spark, tmp_path):
    initial_df = sales(spark, (OCTOBER, 1, 0), (DECEMBER, 2, 0), (None, 3, 0))
    lines = [
        "header",
        "A1,1,2024-12-05,8,1,1",
        "A1,1,2024-12-05,9",
        "A1,2,2025-01-01,4",
        ",1",
    ]
    rows = [
        (line_no, "f.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    lines_df = create_literal_df(spark, rows, SCHEMAS["sales_csv_lines"])

    def run_merge():
        history = SalesHistory(spark, tmp_path)
        history.create(initial_df)
        history.merge(lines_df)
        return history

    with stop_after_commits(1), pytest.raises(SimulatedCrash):
        run_merge()
    october_files = list_month_partition_files(
        SalesHistory(spark, tmp_path).table, OCTOBER
    )
    for history in (run_merge(), run_merge()):
        merged_df = history.read().select("sales_qty", "price", "origin")
        assert_same_rows(
            merged_df, [(1, 5, "kept"), (9, None, "updated"), (4, None, "inserted")]
        )
    assert list_month_partition_files(history.table, OCTOBER) == october_files != []
    assert collect_tuples(
        spark.read.parquet(history.keyless_rows_path).select("sales_qty")
    ) == [(3,)]
    assert set(
        collect_tuples(spark.read.parquet(history.keyless_lines_path).select("line_id"))
    ) == {(5,)}


def test_correction_updates_later_rows_in_series(spark, tmp_path):
    measures = StoredMeasures(spark, tmp_path)
    measures.update(sales(spark, (OCTOBER, 1, 5), (NOVEMBER, 2, 5), (DECEMBER, 4, 5)))
    correction_and_stale_df = sales(spark, (NOVEMBER, 20, 6), (DECEMBER, 99, 4))
    for update_df in (correction_and_stale_df, correction_and_stale_df, sales(spark)):
        StoredMeasures(spark, tmp_path).update(update_df)
        assert_same_rows(
            measures.read().select("sales_date", "total_sales", "prev_qty"),
            [(OCTOBER, 1, None), (NOVEMBER, 21, 1), (DECEMBER, 25, 20)],
        )


def test_correction_writes_only_corrected_and_later_rows_in_series(
    spark, sample_folder, tmp_path
):
    measures = StoredMeasures(spark, tmp_path)
    series = [(day, 1, 5) for day in (OCTOBER, NOVEMBER, DECEMBER)]
    measures.update(
        read_table(spark, sample_folder, "daily_sales").union(sales(spark, *series))
    )
    with rows_committed() as rows_per_commit:
        measures.update(sales(spark, (NOVEMBER, 20, 6), (OCTOBER, 99, 4)))
    assert rows_per_commit == [2]


def test_measures_update_can_be_retried_after_crash(spark, tmp_path):
    def read_totals():
        return [
            row.total_sales
            for row in open_measures().read().orderBy("sales_date").collect()
        ]

    def open_measures():
        return StoredMeasures(spark, tmp_path)

    open_measures().update(
        sales(spark, (OCTOBER, 1, 5), (NOVEMBER, 2, 5), (DECEMBER, 4, 5))
    )
    update_df = sales(spark, (NOVEMBER, 20, 6))
    with stop_after_commits(1), pytest.raises(SimulatedCrash):
        open_measures().update(update_df)
    assert read_totals() == [1, 21, 25]
    # Remove the _SUCCESS marker to simulate an update that crashed mid-write.
    next(tmp_path.glob("measures/updates/*/_SUCCESS")).unlink()
    assert read_totals() == [1, 3, 7]
    open_measures().update(update_df)
    assert read_totals() == [1, 21, 25]


def test_load_profiles_stores_variants_and_quarantines_malformed_json(
    spark, deliveries, tmp_path
):
    table = new_profile_table(spark)
    load_profiles(deliveries, table, tmp_path)
    assert table.read().dtypes == [("id", "bigint"), ("properties", "variant")]
    assert table.read().count() == 5
    assert collect_tuples(spark.read.parquet(str(tmp_path))) == [
        (*DELIVERIES[4], "malformed")
    ]


def test_validation_quarantines_by_default_and_raises_in_strict_mode(
    spark, deliveries, tmp_path
):
    with pytest.raises(Exception, match="malformed"):
        validate_deliveries(deliveries, tmp_path, strict=True)
    validate_deliveries(deliveries, tmp_path)
    assert collect_tuples(spark.read.parquet(str(tmp_path))) == [
        (*DELIVERIES[4], "malformed")
    ]


def test_profile_log_reports_file_counts_and_supports_time_travel(
    spark, deliveries, tmp_path
):
    def open_in_new_catalog():
        table = CatalogTable(
            spark, unique_table_name(spark, "log"), str(tmp_path / "table")
        )
        return ProfileLog(table, tmp_path / "quarantine")

    open_in_new_catalog().append_batches(deliveries.where("batch_no = 1"))
    log = open_in_new_catalog()
    summary = log.append_batches(deliveries.where("batch_no > 1"))
    file_count = len(list((tmp_path / "table").rglob("*.parquet")))
    assert_same_rows(
        summary, [(2, 1, 1, 4, 1, file_count - 1), (3, 1, 0, 5, 1, file_count)]
    )
    with pytest.raises(ValueError, match="only batches after 3"):
        log.append_batches(deliveries.where("batch_no = 2"))
    assert [log.read_as_of(batch_no).count() for batch_no in range(4)] == [0, 3, 4, 5]


def test_append_summary(spark, folder):
    summary = queries.table_append_summary(spark, folder)
    assert_matches_sql(
        summary.drop("added_files", "total_files"), folder, sql.RECORDS_PER_APPEND
    )
    file_count = 0
    for row in sorted(summary.collect()):
        file_count += row.added_files
        assert (row.added_files > 0, row.total_files) == (
            row.added_records > 0,
            file_count,
        )


def test_upserts_resume_after_crash_and_skip_replayed_batches(
    spark, deliveries, tmp_path
):
    with stop_after_commits(2), pytest.raises(SimulatedCrash):
        LatestProfiles(spark, tmp_path).merge_batches(deliveries)
    profiles = LatestProfiles(spark, tmp_path)
    for batches_df in (deliveries, deliveries.where("batch_no = 1")):
        profiles.merge_batches(batches_df)
        statuses_df = profiles.read().select("id", *profile_fields("status"))
        assert_same_rows(statuses_df, [(7, "active"), (8, "new"), (9, "new")])
        assert profiles.table.version() == 2
    quarantined_df = spark.read.parquet(profiles.quarantine).select(
        "doc_no", "verdict", "json_str"
    )
    assert set(collect_tuples(quarantined_df)) == {
        (3, "null_id", "{}"),
        (5, "malformed", DELIVERIES[4][3]),
    }


def test_late_arriving_batch_inserts_only_new_ids(spark, deliveries, tmp_path):
    profiles = LatestProfiles(spark, tmp_path)
    profiles.merge_batches(deliveries.where("batch_no = 2"))
    profiles.merge_batches(deliveries.where("batch_no = 1"))
    assert_same_rows(profiles.read().select("id", "doc_no"), [(7, 4), (8, 2)])


def test_merging_one_document_writes_one_row(spark, sample_folder, tmp_path):
    profiles = LatestProfiles(spark, tmp_path)
    profiles.merge_batches(read_table(spark, sample_folder, "profile_docs"))
    profile_count = profiles.read().count()
    existing_id = profiles.read().first().id
    update_df = create_literal_df(
        spark, [(-1, 99, existing_id, "{}")], SCHEMAS["profile_docs"]
    )
    with rows_committed() as rows_per_commit:
        profiles.merge_batches(update_df)
    assert rows_per_commit == [1] and profiles.read().count() == profile_count > 1000


def make_history_table(spark, path):
    return RewritableTable(
        spark, unique_table_name(spark, "history"), path, {"team": "ours"}
    )


def crash_before_table_swap():
    return patch.object(CatalogTable, "move_to", side_effect=SimulatedCrash)


def test_erasure_removes_closed_profiles_from_all_data_files(
    spark, deliveries, tmp_path
):
    closed = '{"status": "closed"}'
    updates = [
        (7, 3, 7, closed),
        (0, 3, 9, closed),
        (8, 3, None, closed),
        (9, 3, 8, closed.title()),
    ]
    table = make_history_table(spark, tmp_path / "table")
    feed_df = deliveries.union(create_literal_df(spark, updates, deliveries.schema))
    append_history(feed_df, table, tmp_path / "quarantine")
    with crash_before_table_swap(), pytest.raises(SimulatedCrash):
        erase_closed_profiles(table)
    assert table.read().count() == 9
    assert [erase_closed_profiles(table) for _ in range(2)] == [(1, 3), (0, 0)]
    files = [
        pq.read_table(path, columns=["doc_no"])
        for path in tmp_path.glob("table/*/*.parquet")
    ]
    assert sorted(doc_no for file in files for (doc_no,) in collect_tuples(file)) == [
        0,
        2,
        3,
        6,
        8,
        9,
    ]


def test_compaction_preserves_table_and_meets_target_file_size(
    spark, sample_folder, tmp_path
):
    feed_df = read_table(spark, sample_folder, "profile_docs")
    target_bytes = 60_000
    table = make_history_table(spark, tmp_path / "table")
    append_history(feed_df, table, tmp_path / "quarantine")
    with crash_before_table_swap(), pytest.raises(SimulatedCrash):
        table.compact(target_bytes)
    before, after = table.compact(target_bytes)
    assert before.records == after.records and before.files > after.files > 1
    sizes = sorted(path.stat().st_size for path in tmp_path.glob("table/*/*.parquet"))
    assert (
        sum(sizes) == after.bytes
        and target_bytes / 4 <= sizes[1]
        and sizes[-1] <= 2 * target_bytes
    )
    assert table.compact(target_bytes) == (after, after)
    assert ("team", "ours") in collect_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {table.name}")
    )

    reopened_table = make_history_table(spark, tmp_path / "table")
    new_doc_df = create_literal_df(spark, [(-1, 99, 1, "{}")], feed_df.schema)
    append_history(new_doc_df, reopened_table, tmp_path / "quarantine")
    assert (
        reopened_table.read().select("doc_no").distinct().count() == before.records + 1
    )


def create_table_with_files(spark, path, rows_per_file, padding=0):
    """Create a table with one file per `rows_per_file` entry. Padding is highly compressible."""
    table = make_history_table(spark, path)
    start_id = 0
    table.create("id bigint, properties variant")
    payload = F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit("x" * padding))
    for row_count in rows_per_file:
        ids_df = spark.range(start_id, start_id + row_count, numPartitions=1)
        table.append(ids_df.withColumn("properties", payload.cast("variant")))
        start_id += row_count
    return table


def read_document_hashes(table):
    return sorted(
        collect_tuples(table.read().select("id", F.md5(F.to_json("properties"))))
    )


@pytest.mark.parametrize("rows_per_file", [[200] * 12, [6000], [6000, 30, 30]])
def test_compaction_limits_shuffle_bytes_per_task_to_target(
    spark, tmp_path, rows_per_file
):
    padding, target_bytes = 1000, 80_000
    table = create_table_with_files(spark, tmp_path, rows_per_file, padding)
    expected_hashes = read_document_hashes(table)
    rewrite = table.rewrite
    shuffle_bytes = [0]

    def measure_and_rewrite(df):
        if "Exchange" in get_query_plan(df):
            shuffle_bytes.append(max(count_rows_per_task(df)) * padding)
        rewrite(df)

    with patch.object(table, "rewrite", measure_and_rewrite):
        before, after = table.compact(target_bytes)
    assert max(shuffle_bytes) <= target_bytes
    assert after.suit(target_bytes) and not before.suit(target_bytes)
    assert read_document_hashes(table) == expected_hashes


def test_compaction_merges_skewed_files_regardless_of_scan_config(spark, tmp_path):
    table = create_table_with_files(
        spark, tmp_path, [2000, 2000, 2900, 900, 0, 5, 5, 5]
    )
    target_bytes = 60_000
    expected_hashes = read_document_hashes(table)
    scan_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.maxPartitionNum": "1",
    }
    with overridden(spark, scan_conf):
        before, after = table.compact(target_bytes)
        assert {key: spark.conf.get(key) for key in scan_conf} == scan_conf
    assert after.suit(target_bytes) and not before.suit(target_bytes)
    assert read_document_hashes(table) == expected_hashes


def test_compaction_splits_output_file_that_grows_past_target(spark, tmp_path):
    table = make_history_table(spark, tmp_path)
    target_bytes = 60_000
    table.create("id bigint, properties variant")
    payload = F.sha2((F.col("id") % 100).cast("string"), 512).cast("variant")
    for start_id in (0, 2000, 4000):
        table.append(
            spark.range(start_id, start_id + 2000, 1, 1).withColumn(
                "properties", payload
            )
        )
    expected_hashes = read_document_hashes(table)
    # Disable dictionary encoding and use small pages so repeated values no longer compress.
    writer_conf = {
        "parquet.enable.dictionary": "false",
        "parquet.page.row.count.limit": "100",
    }
    with overridden(spark, writer_conf):
        before, after = table.compact(target_bytes)
    assert (
        before.bytes < target_bytes
        and after.bytes > 2 * target_bytes
        and after.suit(target_bytes)
    )
    assert read_document_hashes(table) == expected_hashes


def test_compacted_history_contains_all_documents_in_one_file(spark, folder):
    compacted_df = queries.profile_table_compact(spark, folder)
    assert_matches_sql(
        compacted_df.drop("data_file", "file_bytes"), folder, sql.PROFILE_HISTORY
    )
    assert compacted_df.select("data_file", "file_bytes").distinct().count() == 1
