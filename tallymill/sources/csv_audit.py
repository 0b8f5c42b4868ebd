"""Validate a table of raw CSV lines against a declared schema.

Reading by position hides swapped columns and turns invalid cells into nulls. These checks
report both problems.
"""

from collections.abc import Callable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallymill.core.literals import to_struct_type
from tallymill.functions.cells import parse_cells, split_cells
from tallymill.functions.numbers import is_finite
from tallymill.operators.layout import compute_once
from tallymill.sources.csv import is_data, is_header, with_cells

Rule = Callable[[Column], Column]
"""A validation rule that returns the rejection reason for a parsed value, or null if valid."""


def check_headers(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Validate each file's header and per-line cell counts against the expected columns.

    ``verdict`` is ``match``, ``case_only``, ``reordered`` or ``different``. ``first_mismatch``
    is the 1-based position of the first difference, ignoring ASCII case. ``ragged_lines`` counts
    the ``data_lines`` that have an unexpected number of cells.
    """
    is_ragged = is_data() & (F.size(split_cells(F.col("line"))) != len(column_names))
    # Group by the header first to keep the large aggregation's buffers fixed-width.
    file_stats = (
        lines.groupBy("file_name", F.when(is_header(), F.col("line")).alias("header"))
        .agg(
            F.count_if(is_data()).alias("data_lines"),
            F.count_if(is_ragged).alias("ragged_lines"),
        )
        .groupBy("file_name")
        .agg(
            F.max("header").alias("header"),
            F.sum("data_lines").alias("data_lines"),
            F.sum("ragged_lines").alias("ragged_lines"),
        )
        .withColumn("found", F.coalesce(split_cells(F.col("header")), F.array()))
    )
    actual = F.col("found")
    expected = F.lit(list(column_names))
    actual_lower = _fold_case(actual)
    expected_lower = _fold_case(expected)
    verdict = (
        F.when(actual == expected, "match")
        .when(actual_lower == expected_lower, "case_only")
        .when(F.sort_array(actual_lower) == F.sort_array(expected_lower), "reordered")
        .otherwise("different")
    )
    matches = F.zip_with(actual_lower, expected_lower, lambda a, b: a.eqNullSafe(b))
    first_mismatch = F.nullif(F.array_position(matches, False), F.lit(0)).cast("int")
    return file_stats.select(
        "file_name",
        verdict.alias("verdict"),
        first_mismatch.alias("first_mismatch"),
        "data_lines",
        "ragged_lines",
    )


def _fold_case(names: Column) -> Column:
    return F.transform(
        names, lambda name: F.translate(name, ascii_uppercase, ascii_lowercase)
    )


def find_invalid_lines(
    lines: DataFrame, schema: StructType | str, rules: Mapping[str, Rule] | None = None
) -> DataFrame:
    """Return invalid data lines with the first invalid cell's ``column_name`` and ``reason``.

    The reason is ``missing`` (the line is too short), ``empty``, ``ill_typed``, ``not_finite``,
    or the result of the column's rule in ``rules``.
    """
    fields = to_struct_type(schema)
    cells_df = with_cells(lines.where(is_data()))
    parsed_df = compute_once(
        cells_df, "record", F.struct(*parse_cells("cells", fields))
    )
    errors = [
        _cell_error(
            F.get("cells", index), F.col("record")[field.name], field, rules or {}
        )
        for index, field in enumerate(fields)
    ]
    validated_df = compute_once(parsed_df, "fault", F.coalesce(*errors))
    return validated_df.where(F.isnotnull("fault")).select(*lines.columns, "fault.*")


def _cell_error(
    cell: Column, value: Column, field: StructField, rules: Mapping[str, Rule]
) -> Column:
    null_reason = (
        F.when(cell.isNull(), "missing")
        .when(cell == "", "empty")
        .otherwise("ill_typed")
    )
    reason = F.when(value.isNull(), null_reason)
    if isinstance(field.dataType, DoubleType):
        reason = reason.when(~is_finite(value), "not_finite")
    if field.name in rules:
        reason = reason.otherwise(rules[field.name](value))
    error = F.struct(F.lit(field.name).alias("column_name"), reason.alias("reason"))
    return F.when(reason.isNotNull(), error)
