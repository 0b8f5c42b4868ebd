"""Tests for window measures, including equivalence of chunked and unchunked series."""

import re
from statistics import mean

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.core.literals import create_literal_df
from tallymill.core.settings import overridden
from tallymill.operators import measures
from tallymill.operators.measures import FrameEnd
from tallymill.operators.series import Series
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.spark import LOW_THRESHOLDS, NO_PARTITION_COALESCING, get_query_plan

SCHEMA = "key string, day int, value int"
SERIES = Series(["key"], ["day", "value"])


def build_all_measures():
    return {
        "total": measures.running_total("value"),
        "peak": measures.running_max("value"),
        "before": measures.lag("value"),
        "ahead": measures.lead("value", 2),
        "recent": measures.trailing_mean("value", 3),
        "so_far": measures.expanding_mean("value"),
        "tied_mean": measures.expanding_mean("value", FrameEnd.TIES),
        "earlier_peak": measures.running_max("value", FrameEnd.PREVIOUS_ROW),
        "place": measures.row_number(),
    }


def compute_expected_measures(rows):
    def nulls_first(*values):
        return [(value is not None, value or 0) for value in values]

    def aggregate_frame(agg_func, frame):
        values = [value for _, _, value in frame if value is not None]
        return agg_func(values) if values else None

    def average(values):
        return float(mean(values))

    for key in {key for key, _, _ in rows}:
        series = sorted(
            (row for row in rows if row[0] == key), key=lambda r: nulls_first(*r[1:])
        )
        for i, row in enumerate(series):
            range_frame = [
                other
                for other in series
                if nulls_first(other[1]) <= nulls_first(row[1])
            ]
            yield (
                *row,
                aggregate_frame(sum, range_frame),
                aggregate_frame(max, range_frame),
                series[i - 1][2] if i else None,
                series[i + 2][2] if i + 2 < len(series) else None,
                aggregate_frame(average, series[max(i - 3, 0) : i]),
                aggregate_frame(average, series[:i]),
                aggregate_frame(average, range_frame),
                aggregate_frame(max, series[:i]),
                i + 1,
            )


def test_measures_match_known_values(spark):
    rows = [
        ("a", 1, 4),
        ("a", 2, None),
        ("a", 5, 1),
        ("a", 5, 7),
        ("a", 9, 2),
        ("b", 1, 3),
    ]
    result_df = SERIES.measure(
        create_literal_df(spark, rows, SCHEMA), **build_all_measures()
    )
    actual_df = result_df.select(
        "day", "total", "peak", "before", "ahead", "recent", "so_far"
    )
    assert_same_rows(
        actual_df,
        [
            (1, 4, 4, None, 1, None, None),
            (2, 4, 4, 4, 7, 4.0, 4.0),
            (5, 12, 7, None, 2, 4.0, 4.0),
            (5, 12, 7, 1, None, 2.5, 2.5),
            (9, 14, 7, 7, None, 4.0, 4.0),
            (1, 3, 3, None, None, None, None),
        ],
    )


skewed_rows = st.lists(
    st.tuples(
        st.sampled_from([None, None, "hot", "hot", "hot", "a", "b"]),
        st.none() | st.integers(0, 12),
        st.none() | st.integers(-3, 3),
    ),
    min_size=40,
    max_size=90,
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(rows=skewed_rows)
def test_chunked_series_match_unchunked_reference(spark, low_limits, rows):
    result_df = SERIES.measure(
        create_literal_df(spark, rows, SCHEMA), **build_all_measures()
    )
    assert "_chunk" in get_query_plan(result_df)
    assert_same_rows(result_df, list(compute_expected_measures(rows)))


def test_measure_rejects_existing_column_name(spark):
    with pytest.raises(ValueError, match="new column names"):
        Series([], ["id"]).measure(spark.range(3), id=measures.lag("id"))


def test_offset_can_exceed_chunk_size(spark, low_limits):
    result_df = Series([], ["id"]).measure(
        spark.range(200), back=measures.lead("id", -50)
    )
    assert_same_rows(result_df, [(n, n - 50 if n >= 50 else None) for n in range(200)])


@pytest.mark.parametrize("day", ["id", "0"], ids=["distinct_rows", "copies"])
def test_skewed_series_is_distributed_across_tasks(spark, low_limits, day):
    df = spark.range(0, 64_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 1000)) AS key",
        f"int({day}) AS day",
        "1 AS value",
    )
    with overridden(spark, NO_PARTITION_COALESCING):
        result_df = SERIES.measure(df, place=measures.row_number())
        task_stats_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count("place"), F.max("place")
        )
        _, row_counts, max_row_numbers = zip(*collect_tuples(task_stats_df))
    assert (sum(row_counts), max(max_row_numbers)) == (64_000, 32_000)
    assert max(row_counts) < 64_000 / 6


def test_short_series_use_one_shuffle_and_one_sort(spark):
    df = create_literal_df(spark, [("a", 1, 1), ("b", 2, 2)], SCHEMA)
    plan = get_query_plan(SERIES.measure(df, **build_all_measures()))
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


def test_only_input_columns_are_shuffled(spark):
    df = create_literal_df(spark, [("a", 1, 1), ("b", 2, None)], SCHEMA)
    plan = get_query_plan(SERIES.measure(df, **build_all_measures()), "formatted")
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert re.findall(r"(\w+)#", shuffled_columns) == df.columns


@pytest.mark.parametrize("limits", [{}, LOW_THRESHOLDS], ids=["whole", "chunked"])
@pytest.mark.parametrize("copies", [0, 5])
def test_measures_handle_null_keys_null_values_and_duplicates(spark, limits, copies):
    rows = [
        (None, None, None),
        (None, 1, None),
        (None, 1, 4),
        (None, 2, -1),
        ("a", 1, None),
    ]
    with overridden(spark, limits):
        result_df = SERIES.measure(
            create_literal_df(spark, rows * copies, SCHEMA), **build_all_measures()
        )
        assert_same_rows(result_df, list(compute_expected_measures(rows * copies)))
