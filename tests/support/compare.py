"""Assertions that compare results as multisets of rows, with a floating-point tolerance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support.tables import run_sql


def collect_tuples(data):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, folder, sql):
    expected = run_sql(folder, sql)
    actual_schema = df.schema
    expected_schema = from_arrow_schema(expected.schema, True)
    assert (
        actual_schema.simpleString() == expected_schema.simpleString()
    ), actual_schema.simpleString()
    assert_same_rows(df, expected)


def _sort_key(row):
    """Sort by non-float values first so that floating-point error can't change their order."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    doubles = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (1, 0) if math.isnan(value) else (0, float(f"{value:.9g}")) for value in doubles
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        same_length = len(actual) == len(expected)
        return same_length and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
