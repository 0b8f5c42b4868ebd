"""Apply a user-supplied function to every value in a column."""

from collections.abc import Callable, Iterable
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallymill.core.literals import create_sequence_df


def map_column(
    df: DataFrame,
    column: str,
    function: Callable[[Any], Any],
    output_column: str,
    returns: DataType | str | None = None,
    vectorised: bool = False,
) -> DataFrame:
    """Apply ``function`` to ``column`` and add the result as ``output_column``.

    Without ``returns``, the function is called once with the ``Column`` to build an expression that
    runs in the JVM. Use this for Spark built-ins and arithmetic such as ``lambda value: value * 2``.

    With ``returns``, the function runs as a Python UDF with that return type. It is called on
    the executors with each non-null value, transferred in Arrow batches; nulls are preserved.
    If ``vectorised``, it takes a pandas Series of non-null values and returns one of equal length.
    """
    if returns is None:
        if vectorised:
            raise ValueError("A vectorised function needs its result type as returns=")
        return df.withColumn(output_column, _as_expression(function, F.col(column)))
    if vectorised:
        return df.withColumn(output_column, _vectorise(function, returns)(column))

    @F.udf(returnType=returns, useArrow=True)
    def apply(value):
        return None if value is None else function(value)

    return df.withColumn(output_column, apply(column))


def _as_expression(function: Callable[[Any], Any], value: Column) -> Column:
    error_message = (
        "This function can't work on a Column; give its result type as returns="
    )
    try:
        result = function(value)
    except (TypeError, ValueError, AttributeError) as error:
        raise TypeError(error_message) from error
    if not isinstance(result, Column):
        raise TypeError(error_message)
    return result


def _vectorise(
    function: Callable[[pd.Series], pd.Series], returns: DataType | str
) -> Callable:
    # Drop nulls first, since pandas would upcast an integer column containing nulls to double.
    @F.arrow_udf(returns)
    def apply(values: pa.Array) -> pa.Array:
        not_null_mask = values.is_valid().to_numpy(zero_copy_only=False)
        results = pa.array(function(values.drop_null().to_pandas()))
        return results.take(pa.array(not_null_mask.cumsum() - 1, mask=~not_null_mask))

    return apply


def map_sequence(
    spark: SparkSession,
    values: Iterable[Any],
    function: Callable[[Any], Any],
    returns: DataType | str | None = None,
) -> DataFrame:
    """Create a DataFrame from literals and map ``value`` to ``result`` using `map_column`."""
    return map_column(
        create_sequence_df(spark, values), "value", function, "result", returns
    )
