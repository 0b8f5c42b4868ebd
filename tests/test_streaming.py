"""Tests for streaming jobs across multiple micro-batches, including crashes and restarts."""

import os
import random
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from tallymill.core.settings import overridden
from tallymill.plans.profiles.documents import profile_fields
from tallymill.plans.profiles.tables import new_profile_table
from tallymill.sources.datasets import read_table
from tallymill.sources.versioned import VersionedTable
from tallymill.streaming import queries, sql, words
from tallymill.streaming.churn import start_churn_scoring
from tallymill.streaming.profiles import start_profile_append
from tallymill.streaming.sales import start_sales_totals
from tallymill.streaming.sources import stream_table, stream_text
from tests.support.awkward_tables import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.support.failures import rows_committed, stop_after_commits
from tests.support.tables import add_parquet_file, read_rows, run_sql, write_tables

ROWS = generate_edge_case_tables()


def uncommit_last_batch(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(job_dir).rglob("commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "start, table, statement",
    [
        (words.start_word_count, "text_lines", sql.STREAM_WORD_COUNT),
        (words.start_word_count_once, "text_lines", sql.STREAM_WORD_COUNT_ONCE),
        (words.start_top_words, "text_lines", sql.STREAM_TOP_WORDS),
        (words.start_hourly_word_count, "text_lines", sql.STREAM_HOURLY_WORD_COUNT),
        (start_sales_totals, "daily_sales", sql.STREAM_SALES_TOTALS),
    ],
    ids=["count", "count_once", "top_words", "hourly", "sales_totals"],
)
def test_replayed_batch_is_counted_once(spark, tmp_path, start, table, statement):
    def run_stream():
        return start(stream_table(spark, tmp_path, table, 1), f"{tmp_path}/job").wait()

    add_parquet_file(tmp_path, table, ROWS[table][0::3])
    add_parquet_file(tmp_path, table, ROWS[table][1::3])
    with stop_after_commits(2), pytest.raises(Exception, match="stopped by the test"):
        run_stream()
    add_parquet_file(tmp_path, table, ROWS[table][2::3])
    assert_matches_sql(run_stream(), tmp_path, statement)


def test_tokens_are_written_exactly_once_across_restart(spark, tmp_path):
    for half in (0, 1):
        add_parquet_file(tmp_path, "text_lines", ROWS["text_lines"][half::2])
        lines_df = stream_table(spark, tmp_path, "text_lines")
        tokens_df = words.start_tokenizer(lines_df, f"{tmp_path}/job").wait()
        uncommit_last_batch(tmp_path / "job")
    assert_matches_sql(tokens_df, tmp_path, sql.STREAM_TOKENIZE)


def test_profiles_are_stored_or_quarantined_exactly_once_across_restart(
    spark, tmp_path
):
    table = new_profile_table(spark)
    for half in (0, 1):
        add_parquet_file(tmp_path, "profile_docs", ROWS["profile_docs"][half::2])
        deliveries_df = stream_table(spark, tmp_path, "profile_docs")
        stored_df = start_profile_append(deliveries_df, table, f"{tmp_path}/job").wait()
        uncommit_last_batch(tmp_path / "job")
    fields_df = stored_df.select("doc_no", "id", *profile_fields("user_name", "status"))
    assert_matches_sql(fields_df, tmp_path, sql.STREAM_PROFILE_APPEND)
    quarantined_df = spark.read.parquet(f"{tmp_path}/job/quarantine")
    assert stored_df.count() + quarantined_df.count() == len(ROWS["profile_docs"])


@pytest.mark.parametrize(
    "batches", [[[2, 3]], [[3], [2]]], ids=["first_batch", "second_batch"]
)
def test_stream_appends_to_existing_profile_table_without_duplicates(
    spark, tmp_path, batches
):
    table = new_profile_table(spark)
    for feed, files in (("first", [[1, 2]]), ("second", batches)):
        for doc_nos in files:
            add_parquet_file(
                tmp_path / feed,
                "profile_docs",
                [(doc_no, 1, 7, "{}") for doc_no in doc_nos],
            )
        for mtime_offset, path in enumerate(sorted((tmp_path / feed).rglob("part-*"))):
            os.utime(path, (path.stat().st_atime, path.stat().st_mtime + mtime_offset))
        deliveries_df = stream_table(
            spark, tmp_path / feed, "profile_docs", files_per_batch=1
        )
        stored_df = start_profile_append(
            deliveries_df, table, f"{tmp_path}/{feed}/job"
        ).wait()
    assert_same_rows(stored_df.select("doc_no"), [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    "start, table, late_row, statement, rows_written",
    [
        (
            words.start_hourly_word_count,
            "text_lines",
            (-1, datetime(2024, 9, 10, 12), "the late the"),
            sql.STREAM_HOURLY_WORD_COUNT,
            [2],
        ),
        (
            start_sales_totals,
            "daily_sales",
            ("A1", 95955, date(2024, 1, 5), 7, 0.0, 1, datetime(2026, 1, 1)),
            sql.STREAM_SALES_TOTALS,
            [1, 1, 1],
        ),
    ],
    ids=["hourly", "sales_totals"],
)
def test_late_record_writes_only_affected_rows(
    spark, sample_folder, tmp_path, start, table, late_row, statement, rows_written
):
    def run_stream(rows):
        add_parquet_file(tmp_path, table, rows)
        return start(stream_table(spark, tmp_path, table), f"{tmp_path}/job").wait()

    run_stream([tuple(row.values()) for row in read_rows(sample_folder, table)])
    with rows_committed() as rows_per_commit:
        assert_matches_sql(run_stream([late_row]), tmp_path, statement)
    assert rows_per_commit == rows_written


def test_churn_scoring_reuses_saved_model_after_restart(spark, tmp_path):
    def run_stream(training_filter):
        add_parquet_file(tmp_path, "churn_accounts", ROWS["churn_accounts"])
        train_df = read_table(spark, tmp_path, "churn_accounts").where(training_filter)
        accounts_df = stream_table(spark, tmp_path, "churn_accounts")
        return collect_tuples(
            start_churn_scoring(accounts_df, train_df, f"{tmp_path}/job").wait()
        )

    first_scores = run_stream("tenure >= 30")
    uncommit_last_batch(tmp_path / "job")
    assert_same_rows(run_stream("tenure < 30"), first_scores * 2)


def test_correction_retracts_previous_max_price(spark, tmp_path):
    def add_sale(day, quantity, price, hour):
        row = (
            "A1",
            1,
            date(2024, 1, day),
            quantity,
            0.0,
            price,
            datetime(2024, 2, 1, hour),
        )
        add_parquet_file(tmp_path, "daily_sales", [row])

    def compute_totals():
        job = start_sales_totals(
            stream_table(spark, tmp_path, "daily_sales"), f"{tmp_path}/job"
        )
        return collect_tuples(job.wait().select("days", "total_sales", "max_price"))

    add_sale(day=1, quantity=10, price=900, hour=1)
    add_sale(day=2, quantity=1, price=8, hour=1)
    assert compute_totals() == [(2, 11, 900)]
    add_sale(day=1, quantity=4, price=7, hour=2)
    assert compute_totals() == [(2, 5, 8)]


def test_unbounded_word_count_publishes_each_batch_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    conf_before = spark.conf.getAll
    job = words.start_word_count(
        stream_text(spark, input_dir), f"{tmp_path}/job", drain=False
    )
    try:
        for batch_no in (1, 2):
            (tmp_path / "next.txt").write_text("a  A\n\n")
            (input_dir / f"{batch_no}.txt").hardlink_to(tmp_path / "next.txt")
            job.query.processAllAvailable()
            assert_same_rows(
                job.read(), [("a", batch_no), ("A", batch_no), ("", 2 * batch_no)]
            )
    finally:
        job.stop()
    assert job.wait().count() == 3
    assert spark.conf.getAll == conf_before


def test_hourly_word_count_is_independent_of_session_time_zone(spark, awkward_folder):
    with overridden(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        counts_df = queries.stream_hourly_word_count(spark, awkward_folder)
        assert_matches_sql(counts_df, awkward_folder, sql.STREAM_HOURLY_WORD_COUNT)


def assert_frequent_words_within_bounds(result_df, data_dir, one_in):
    counts = Counter(dict(collect_tuples(run_sql(data_dir, sql.STREAM_WORD_COUNT))))
    total = counts.total()
    rows = collect_tuples(result_df)
    assert {word for word, *_ in rows} >= {
        w for w, n in counts.items() if n >= total / one_in
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert counts[word] >= total / (2 * one_in) >= counts[word] - estimate >= 0


def test_frequent_words(spark, folder):
    assert_frequent_words_within_bounds(
        queries.stream_frequent_words(spark, folder), folder, 1000
    )


def test_frequent_words_with_empty_input(spark, empty_folder):
    assert collect_tuples(queries.stream_frequent_words(spark, empty_folder)) == []


def test_frequent_words_state_stays_bounded_across_restart(spark, tmp_path):
    rng = random.Random(1)
    unique_word_rows = [(n, None, f"once{n}") for n in range(300)]
    skewed_rows = [
        (n, None, f"w{int(rng.paretovariate(0.7))} once{n}") for n in range(300, 1500)
    ]
    add_parquet_file(tmp_path, "text_lines", unique_word_rows)

    def run_stream():
        lines_df = stream_table(spark, tmp_path, "text_lines", files_per_batch=1)
        return words.start_frequent_words(lines_df, f"{tmp_path}/job", one_in=20).wait()

    assert collect_tuples(run_stream()) == []
    write_tables(tmp_path, files=3, text_lines=skewed_rows)
    with stop_after_commits(2), pytest.raises(Exception, match="stopped by the test"):
        run_stream()
    result_df = run_stream()
    assert result_df.count() > 0
    assert_frequent_words_within_bounds(result_df, tmp_path, one_in=20)
    assert (
        VersionedTable(spark, f"{tmp_path}/job/summary", "word string").read().count()
        <= 81
    )
