"""Column profiling. Each operator covers all columns in one pass, using map-side aggregation."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from tallymill.core.literals import create_literal_df
from tallymill.functions.columns import column_named
from tallymill.functions.numbers import is_finite, parse_decimal


def schema_to_df(df: DataFrame) -> DataFrame:
    """Return the schema as a DataFrame with one row per column."""
    fields = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return create_literal_df(df.sparkSession, fields, schema)


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row with each column's null count. NaN and empty strings don't count as null."""
    return df.agg(
        *(F.count_if(column_named(name).isNull()).alias(name) for name in df.columns)
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min and max as one typed row per column.

    Numeric columns get ``min_number`` and ``max_number``. String columns get ``min_text`` and
    ``max_text``, with mean and stddev over the values that parse as numbers. Other types only get
    counts. NaN is included: it sorts highest and propagates to the mean and stddev.
    """
    return _aggregate_per_column(
        df, {field.name: _column_statistics(field) for field in df.schema}
    )


def _column_statistics(field: StructField) -> dict[str, Column]:
    value = column_named(field.name)
    statistics = {
        "row_count": F.count("*"),
        "null_count": F.count("*") - F.count(value),
        "value_count": F.count(value),
        **dict.fromkeys(
            ["mean", "stddev", "min_number", "max_number"], F.lit(None).cast("double")
        ),
        **dict.fromkeys(["min_text", "max_text"], F.lit(None).cast("string")),
    }
    if isinstance(field.dataType, NumericType):
        number = value.cast("double")
        min_max = {"min_number": F.min(number), "max_number": F.max(number)}
    elif isinstance(field.dataType, StringType):
        number = parse_decimal(value)
        min_max = {"min_text": F.min(value), "max_text": F.max(value)}
    else:
        return statistics
    return (
        statistics | min_max | {"mean": F.avg(number), "stddev": F.stddev_samp(number)}
    )


def estimate_distinct(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Compute the exact ``value_count`` and a HyperLogLog ``distinct_estimate`` per column.

    The standard error is about ``1.04 / sqrt(2 ** precision_bits)``, or 0.8% by default.
    """

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = column_named(field.name)
        if isinstance(field.dataType, (FloatType, DoubleType)):
            value = value + 0.0  # Normalize -0.0 to 0.0
        # Hash the values first: HLL sketches support only a few types and ignore empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), precision_bits
        )
        return {
            "value_count": F.count(value),
            "distinct_estimate": F.hll_sketch_estimate(sketch),
        }

    return _aggregate_per_column(
        df, {field.name: build_aggregates(field) for field in df.schema}
    )


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per column, with a rank error of at most ``value_count / accuracy``.

    Null and NaN values are ignored.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        value = F.nanvl(column_named(name).cast("double"), F.lit(None))
        probabilities = [percentile / 100 for percentile in percentiles]
        return {
            "value_count": F.count(value),
            "estimates": F.percentile_approx(value, probabilities, accuracy),
        }

    quantiles_df = _aggregate_per_column(
        df, {name: build_aggregates(name) for name in columns}
    )
    return quantiles_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent")
    ).select(
        "column_name",
        "percent",
        "value_count",
        F.get("estimates", "index").alias("estimate"),
    )


def correlations(df: DataFrame) -> DataFrame:
    """Compute the Pearson ``correlation`` of each numeric column pair, named in code point order.

    Each pair uses the ``pair_count`` rows where both values are finite. The correlation is null
    if either column is constant over those rows, or if there are fewer than two rows.
    """
    names = sorted(
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    numeric_columns = [column_named(name).cast("double") for name in names]
    pairs = list(combinations(range(len(names)), 2))
    schema = "pair int, column_a string, column_b string"
    named_pairs = [
        (pair_id, names[a], names[b]) for pair_id, (a, b) in enumerate(pairs)
    ]

    # Explode to one row per pair so the aggregate stays small enough for codegen on wide tables.
    pair_indices = F.lit([list(pair) for pair in pairs]).cast("array<array<int>>")
    values = F.array(*numeric_columns).cast("array<double>").alias("values")
    exploded_df = df.select(values).select(
        "values", F.posexplode(pair_indices).alias("pair", "places")
    )
    x, y = (F.col("values")[F.col("places")[side]] for side in (0, 1))
    # Rounding error can give a constant column a nonzero stddev, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
    pair_stats_df = (
        exploded_df.where(is_finite(x) & is_finite(y))
        .groupBy("pair")
        .agg(F.count("*").alias("pair_count"), correlation.alias("ratio"))
    )
    clamped_correlation = F.when(F.abs("ratio") > 1, F.signum("ratio")).otherwise(
        F.col("ratio")
    )
    return (
        create_literal_df(df.sparkSession, named_pairs, schema)
        .join(pair_stats_df, "pair", "left")
        .fillna({"pair_count": 0})
        .select(
            "column_a",
            "column_b",
            "pair_count",
            clamped_correlation.alias("correlation"),
        )
    )


def _aggregate_per_column(
    df: DataFrame, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute all named aggregates in a single pass and return one row per column."""
    summaries = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(aggregate.alias(name) for name, aggregate in column_aggregates.items()),
        )
        for column, column_aggregates in aggregates.items()
    ]
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))
