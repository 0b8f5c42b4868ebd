"""Skew-aware joins that preserve parallelism on hot keys."""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallymill.core import settings
from tallymill.functions.columns import all_not_null, column_named
from tallymill.operators.null_safe import join_null_safe
from tallymill.operators.skew import find_hot_keys

_WORD_BYTES = 8

_SALT_COLUMNS = ("_left_salt", "_right_salt")

# Use many splits per task to balance the load. Keys that span only a few splits aren't salted.
_SPLITS_PER_TASK = 16
_SALTING_SPLIT_THRESHOLD = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast. Triggers a Spark job."""
    (estimated_bytes,) = df.agg(size_in_bytes(df)).first()
    return estimated_bytes <= settings.get_max_broadcast_bytes(df.sparkSession)


def size_in_bytes(df: DataFrame) -> Column:
    """Return the aggregate expression that `fits_broadcast` uses to estimate DataFrame size."""
    row_bytes = sum(
        (
            _estimate_value_bytes(column_named(field.name), field.dataType)
            for field in df.schema
        ),
        start=F.lit(_WORD_BYTES).cast("bigint"),
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: one word, plus the payload for variable-length types."""
    if data_type.typeName() in ("string", "binary"):
        payload_bytes = F.octet_length(value)
    elif data_type.typeName() in ("array", "map", "struct", "variant"):
        payload_bytes = F.octet_length(F.to_json(value)).cast("bigint") * _WORD_BYTES
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + 2 * _WORD_BYTES


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    is_small: bool | None = None,
) -> DataFrame:
    """Perform a null-safe join to a lookup table with one row, or a small fixed number, per key.

    A small lookup table is broadcast to avoid shuffling ``df``. A larger one uses a shuffle
    join, except for hot keys, whose few lookup rows are broadcast.
    ``lookup_df`` is read more than once, so materialize it if it is expensive to compute. If its
    size is already known, pass ``is_small`` to skip the `fits_broadcast` check.
    """
    if fits_broadcast(lookup_df) if is_small is None else is_small:
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    hot_keys = None if df.isStreaming else find_hot_keys(df, keys)
    if hot_keys is None:
        return join_null_safe(df, lookup_df, keys, how)
    non_hot_df, hot_df = hot_keys.split(df)
    _, hot_lookup_df = hot_keys.split(lookup_df)
    return join_null_safe(non_hot_df, lookup_df, keys, how).unionByName(
        join_null_safe(hot_df, F.broadcast(hot_lookup_df), keys, how)
    )


def build_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a DataFrame to ``keys_df`` on all of the latter's columns.

    Min/max filters on each key column are also pushed down, enabling data skipping on sorted tables.
    """
    keys, distinct_df = keys_df.columns, keys_df.distinct()
    bound_exprs = (
        F.array(F.min(key), F.max(key)).cast("array<string>") for key in keys
    )
    estimated_bytes, *key_ranges = distinct_df.agg(
        size_in_bytes(distinct_df), *bound_exprs
    ).first()
    if estimated_bytes <= settings.get_max_broadcast_bytes(keys_df.sparkSession):
        distinct_df = F.broadcast(distinct_df)

    def filter_by_keys(df: DataFrame) -> DataFrame:
        for field, bounds in zip(keys_df.schema, key_ranges):
            lower, upper = (F.lit(bound).cast(field.dataType) for bound in bounds)
            df = df.where(F.col(field.name).between(lower, upper))
        return df.join(distinct_df, keys, "left_semi").select(*df.columns)

    return filter_by_keys


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform an inner join, salting hot keys to mitigate skew; see `salt_hot_keys`."""
    left, right, join_keys = salt_hot_keys(left, right, keys)
    return left.join(right, join_keys).drop(*join_keys[len(keys) :])


def salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys for a many-to-many inner join and return both sides and the join keys.

    Hot keys are detected by join cost: output pairs plus input rows. Each side distributes a hot
    key's rows over its own salts and replicates them across the other side's. Without hot keys, the
    inputs are returned unchanged. Both sides are read eagerly, so materialize them if expensive.
    """
    salt_counts_df = _compute_salt_counts(left, right, keys)
    if salt_counts_df is None:
        return left, right, list(keys)
    join_keys = [*keys, *_SALT_COLUMNS]
    num_partitions = settings.get_shuffle_partitions(left.sparkSession)
    salted_dfs = _add_salts(left, salt_counts_df, keys, *_SALT_COLUMNS), _add_salts(
        right, salt_counts_df, keys, *reversed(_SALT_COLUMNS)
    )
    # Repartition explicitly: AQE would coalesce small input partitions regardless of output size.
    return *(df.repartition(num_partitions, *join_keys) for df in salted_dfs), join_keys


def _compute_salt_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Compute each side's salt count for at most `_SPLITS_PER_TASK` keys per shuffle task."""
    spark = left.sparkSession
    max_splits = settings.get_shuffle_partitions(spark) * _SPLITS_PER_TASK
    left_count = F.col("_on_left")
    right_count = F.col("_on_right")
    cost = F.col("_work")
    observation = Observation()
    counts_df = (
        left.select(*keys, F.lit(True).alias("_is_left"))
        .union(right.select(*keys, F.lit(False)))
        .where(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count_if("_is_left"), F.count_if(~F.col("_is_left")))
        .toDF(*keys, "_on_left", "_on_right")
        .withColumn(
            "_work", left_count.cast("double") * right_count + left_count + right_count
        )
        .observe(observation, F.sum(cost).alias("work"))
    )
    min_split_cost = settings.get_min_hot_rows(spark) / _SPLITS_PER_TASK
    candidates = (
        counts_df.where(cost > min_split_cost)
        .orderBy(cost.desc())
        .limit(max_splits)
        .toArrow()
    )
    if candidates.num_rows == 0:
        return None
    split_cost = max(min_split_cost, observation.get["work"] / max_splits)
    candidates = candidates.filter(
        candidates["_work"].to_numpy() > split_cost * _SALTING_SPLIT_THRESHOLD
    )
    if candidates.num_rows == 0:
        return None
    # Keep salt counts proportional to each side's row count to minimize replication.
    num_splits = F.ceil(cost / split_cost)
    num_left_salts = F.least(
        F.ceil(F.sqrt(num_splits * (left_count + 1) / (right_count + 1))), num_splits
    )
    hot_keys_df = spark.createDataFrame(candidates, counts_df.schema)
    return hot_keys_df.select(
        *keys, num_left_salts, F.ceil(num_splits / num_left_salts)
    ).toDF(*keys, *_SALT_COLUMNS)


def _add_salts(
    df: DataFrame,
    salt_counts_df: DataFrame,
    keys: Sequence[str],
    split_salt: str,
    replica_salt: str,
) -> DataFrame:
    # Assign salts round-robin after sorting hot rows by content. Unlike a random salt, this is
    # deterministic on task retry, and unlike a hash salt, it spreads out duplicate rows.
    row_hash = F.xxhash64(F.to_json(F.struct(*map(column_named, df.columns))))
    row_id = F.monotonically_increasing_id() + F.spark_partition_id()
    return (
        df.where(all_not_null(keys))
        .join(F.broadcast(salt_counts_df), list(keys), "left")
        .fillna(1, list(_SALT_COLUMNS))
        .sortWithinPartitions(F.when(F.col(split_salt) > 1, row_hash))
        .withColumn(split_salt, row_id % F.col(split_salt))
        .withColumn(
            replica_salt, F.explode(F.sequence(F.lit(0), F.col(replica_salt) - 1))
        )
    )
