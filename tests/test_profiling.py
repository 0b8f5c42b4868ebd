"""Tests for exact and approximate column statistics."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tallymill.core.literals import create_literal_df
from tallymill.operators.profiling import count_nulls, describe
from tallymill.plans.sales.queries import (
    approx_column_quantiles,
    approx_distinct_counts,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import read_rows

NAN = math.nan


@pytest.fixture
def mixed(spark):
    rows = [
        (1, NAN, " 4 ", date(2024, 1, 1)),
        (3, 1.0, "", None),
        (None, None, "NaN", None),
    ]
    return create_literal_df(
        spark, rows, "`a.b` int, share double, note string, day date"
    )


def test_describe(mixed):
    assert_same_rows(
        describe(mixed),
        [
            ("a.b", 3, 1, 2, 2.0, math.sqrt(2), 1.0, 3.0, None, None),
            ("share", 3, 1, 2, NAN, NAN, 1.0, NAN, None, None),
            ("note", 3, 0, 3, 4.0, None, None, None, "", "NaN"),
            ("day", 3, 2, 1, None, None, None, None, None, None),
        ],
    )


def test_count_nulls_excludes_nan_and_empty_strings(mixed):
    assert count_nulls(mixed).first().asDict() == {
        "a.b": 1,
        "share": 1,
        "note": 0,
        "day": 2,
    }


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    sales = read_rows(folder, "daily_sales")
    estimates = collect_tuples(approx_distinct_counts(spark, folder))
    assert [name for name, *_ in estimates] == list(sales[0])
    for name, value_count, estimate in estimates:
        values = [row[name] for row in sales if row[name] is not None]
        distinct_count = len({value if value == value else "NaN" for value in values})
        assert value_count == len(values)
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    sales = read_rows(folder, "daily_sales")
    estimates = collect_tuples(approx_column_quantiles(spark, folder))
    assert (
        len({(name, percentile) for name, percentile, *_ in estimates})
        == len(estimates)
        == 15
    )
    for name, percentile, count, estimate in estimates:
        values = sorted(
            r[name] for r in sales if r[name] is not None and not math.isnan(r[name])
        )
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * count + 1
        assert count == len(values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_approx_statistics_handle_empty_input(spark, empty_folder):
    assert [
        row[1:] for row in collect_tuples(approx_distinct_counts(spark, empty_folder))
    ] == [(0, 0)] * 7
    assert {
        row[2:] for row in collect_tuples(approx_column_quantiles(spark, empty_folder))
    } == {(0, None)}
