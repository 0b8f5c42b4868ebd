"""Helpers for creating DataFrames from literal values."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession,
    rows: Iterable[Sequence[Any]],
    schema: StructType | str | Sequence[str],
) -> DataFrame:
    """Create a DataFrame from literal rows, inferring types if only column names are given.

    The rows are passed through Arrow and embedded in the query plan, so the optimizer knows
    their exact size when choosing a join strategy, and reading them needs no Python worker.
    """
    explicit_schema = (
        to_struct_type(schema) if isinstance(schema, (StructType, str)) else None
    )
    column_names = explicit_schema.names if explicit_schema else schema
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    columns = {name: [record[name] for record in records] for name in column_names}
    arrow_table = pa.table(
        columns, schema=to_arrow_schema(explicit_schema) if explicit_schema else None
    )
    return spark.createDataFrame(arrow_table, explicit_schema)


def create_sequence_df(
    spark: SparkSession, values: Iterable[Any], column_name: str = "value"
) -> DataFrame:
    """Create a single-column DataFrame from scalars. A ``range`` is generated on the executors."""
    if isinstance(values, range):
        return spark.range(values.start, values.stop, values.step).toDF(column_name)
    return create_literal_df(spark, [(value,) for value in values], [column_name])
