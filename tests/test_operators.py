"""Tests for skew handling, joins, ordering, ranking, caching, partitioning and mapping."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.core.literals import create_literal_df, create_sequence_df
from tallymill.core.settings import overridden
from tallymill.operators.joins import (
    fits_broadcast,
    salted_join,
    build_key_filter,
    lookup_join,
    salt_hot_keys,
)
from tallymill.operators.layout import cached, ensure_parallelism
from tallymill.operators.mapping import map_column, map_sequence
from tallymill.operators.ordering import latest_per_key, with_global_row_number
from tallymill.operators.ranking import top_ranks_per_key, with_rank
from tallymill.operators.skew import find_hot_keys, deduplicate_within_batches
from tallymill.plans.sales.queries import map_values
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.spark import (
    NO_AUTOMATIC_BROADCAST,
    NO_PARTITION_COALESCING,
    get_query_plan,
    count_rows_per_task,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, of which a third have a null key and a third have key 1."""
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id END AS key"
    return spark.range(0, 30_000, numPartitions=16).selectExpr(key_expr)


def test_find_hot_keys_detects_only_skewed_keys(skewed, low_limits):
    non_hot_df, hot_df = find_hot_keys(skewed, ["key"]).split(skewed)
    assert_same_rows(hot_df.groupBy("key").count(), [(None, 10_000), (1, 10_000)])
    assert non_hot_df.count() == 10_000
    assert find_hot_keys(non_hot_df.selectExpr("key % 100 AS key"), ["key"]) is None


def test_find_hot_keys_ignores_small_groups(skewed):
    assert find_hot_keys(skewed, ["key"]) is None


def test_batch_deduplication_preserves_keys_and_reduces_duplicates(skewed):
    key_counts = Counter(collect_tuples(deduplicate_within_batches(skewed, "key")))
    assert key_counts.keys() == set(collect_tuples(skewed))
    assert max(key_counts.values()) == skewed.rdd.getNumPartitions()


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    with overridden(spark, {settings.MAX_BROADCAST_BYTES: "1000"}):
        assert fits_broadcast(spark.range(10).select(F.lit("short").alias("text")))
        assert not fits_broadcast(
            spark.range(1).select(F.lit("long" * 500).alias("text"))
        )
        assert not fits_broadcast(
            spark.range(1).selectExpr("sequence(1, 500) AS numbers")
        )
        assert not fits_broadcast(spark.range(500))


def test_large_lookup_join_avoids_shuffling_hot_keys(spark, skewed, low_limits):
    lookup_df = skewed.distinct().withColumn("found", F.coalesce("key", F.lit(-1)))
    with overridden(spark, NO_PARTITION_COALESCING | NO_AUTOMATIC_BROADCAST):
        joined_df = lookup_join(skewed, lookup_df, ["key"])
        assert max(count_rows_per_task(joined_df)) < 2_000
        assert joined_df.where("found = coalesce(key, -1)").count() == 30_000


@pytest.mark.parametrize("hot_side", [0, 1])
def test_salting_distributes_hot_keys_on_either_join_side(
    spark, skewed, low_limits, hot_side
):
    input_dfs = [spark.range(600).selectExpr("id div 2 AS key")]
    input_dfs.insert(hot_side, skewed)
    with overridden(spark, NO_PARTITION_COALESCING | NO_AUTOMATIC_BROADCAST):
        left_df, right_df, join_on = salt_hot_keys(*input_dfs, ["key"])
        joined_df = left_df.join(right_df, join_on).select("key")
        assert max(count_rows_per_task(joined_df)) < joined_df.count() / 3
        assert_same_rows(joined_df, input_dfs[0].join(input_dfs[1], "key"))


@pytest.mark.parametrize(
    "left_hot, right_hot",
    [
        ("id % 100 = 0", "id % 100 = 0"),
        ("id < 12500", "id % 1000 = 0"),
        ("id < 3", "id % 3 = 0"),
    ],
    ids=["common_on_both_sides", "equal_rows_in_one_split", "a_third_of_one_side"],
)
def test_salted_join_keeps_task_output_below_twice_the_mean(spark, left_hot, right_hot):
    left_df, right_df = (
        spark.range(0, 100_000, numPartitions=8).selectExpr(
            f"if({hot_condition}, -1, id) AS key"
        )
        for hot_condition in (left_hot, right_hot)
    )
    with overridden(spark, NO_AUTOMATIC_BROADCAST):
        row_counts = count_rows_per_task(salted_join(left_df, right_df, ["key"]))
        assert sum(row_counts) == left_df.join(right_df, "key").count()
    assert max(row_counts) < 2 * sum(row_counts) / settings.get_shuffle_partitions(
        spark
    )


def test_key_filter_pushes_down_range_predicates(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/ids")
    filtered_df = build_key_filter(create_sequence_df(spark, [7, 9, 9], "id"))(
        spark.read.parquet(f"{tmp_path}/ids")
    )
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in get_query_plan(
        filtered_df
    )
    assert_same_rows(filtered_df, [(7,), (9,)])


def test_sampling_finds_hot_keys_in_large_input(spark):
    df = spark.range(1_000_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert collect_tuples(find_hot_keys(df, ["key"]).table.select("key")) == [(-1,)]


def test_global_row_numbers_are_consecutive_and_hot_keys_span_tasks(spark, skewed):
    with overridden(spark, NO_PARTITION_COALESCING):
        numbered_df = with_global_row_number(skewed, [F.desc("key")], sort=True)
    keys, row_numbers = zip(*collect_tuples(numbered_df))
    assert list(row_numbers) == list(range(1, 30_001))
    assert list(keys) == sorted(
        keys, key=lambda key: -1 if key is None else key, reverse=True
    )
    assert max(count_rows_per_task(numbered_df)) < 6_000


@pytest.mark.parametrize("descending", [False, True])
def test_with_rank_matches_window_rank(spark, low_limits, descending):
    edge_values = [None, None, math.nan, math.nan, math.inf, -math.inf, 0.0, -0.0]
    df = create_sequence_df(spark, edge_values + [n % 37 / 4 for n in range(100)])
    order = F.desc("value") if descending else F.asc("value")
    expected_df = df.withColumn("rank", F.rank().over(Window.orderBy(order)))
    assert_same_rows(with_rank(df, "value", descending=descending), expected_df)


def test_top_ranks_keep_ties_and_leave_gaps(spark):
    df = create_literal_df(
        spark, [("a", 3), ("a", 2), ("a", 2), ("a", 1), (None, 5)], ["key", "n"]
    )
    top_df = top_ranks_per_key(df, ["key"], "n", ranks=3)
    assert_same_rows(top_df, [("a", 3, 1), ("a", 2, 2), ("a", 2, 2), (None, 5, 1)])


def test_latest_per_key_ranks_null_lowest_and_nan_highest(spark):
    rows = [
        ("a", None, 1),
        ("a", -1.0, None),
        ("b", math.nan, 3),
        ("b", math.inf, 4),
        (None,) * 3,
    ]
    df = create_literal_df(spark, rows, "key string, score double, other int")
    expected = [("a", -1.0, None), ("b", math.nan, 3), (None, None, None)]
    assert_same_rows(latest_per_key(df, ["key"], ["score"]), expected)


def test_cached_computes_once_and_unpersists_on_exit(spark):
    nondeterministic_df = spark.range(50).select(
        F.expr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert collect_tuples(nondeterministic_df) != collect_tuples(nondeterministic_df)
    with cached(nondeterministic_df) as cached_df:
        with cached(cached_df):
            first_result = collect_tuples(cached_df.select("*"))
        assert collect_tuples(cached_df.select("*")) == first_result
    assert not nondeterministic_df.storageLevel.useMemory


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_query_plan(
        ensure_parallelism(spark.range(0, 100, numPartitions=cores))
    )
    assert (
        len(
            count_rows_per_task(
                ensure_parallelism(spark.range(0, 1000, numPartitions=1))
            )
        )
        == cores
    )


@pytest.mark.parametrize("values", [range(1, 6), [1, 2, 3, 4, 5], []])
def test_map_sequence_avoids_python_udf_for_column_expressions(spark, values):
    mapped_df = map_sequence(spark, values, lambda value: value * 2)
    assert_same_rows(mapped_df, [(value, 2 * value) for value in values])
    assert "Python" not in get_query_plan(mapped_df)


def test_map_sequence_accepts_arbitrary_python_function(spark):
    def compute_checksum(value):
        return zlib.crc32(value.to_bytes(8, "big"))

    values = [1, 2**60 + 1, None]
    mapped_df = map_sequence(spark, values, compute_checksum, returns="bigint")
    assert_same_rows(
        mapped_df, [(value, value and compute_checksum(value)) for value in values]
    )


def test_vectorized_mapping_preserves_nulls_and_large_integers(spark):
    df = create_sequence_df(spark, [None, 2**60 + 1, 3, None]).coalesce(1)
    mapped_df = map_column(
        df, "value", lambda series: series.clip(lower=5), "out", "bigint", True
    )
    assert [out for _, out in collect_tuples(mapped_df)] == [None, 2**60 + 1, 5, None]


@pytest.mark.parametrize(
    "function", [lambda v: v if v > 1 else 0, math.sqrt, lambda v: 1]
)
def test_python_udf_requires_return_type(spark, function):
    with pytest.raises(TypeError, match="returns="):
        map_sequence(spark, [1], function)


def test_map_values_applies_custom_function_to_quantities(spark, awkward_folder):
    rows = collect_tuples(
        map_values(spark, awkward_folder, hex, "digits", returns="string")
    )
    assert rows and all(
        digits == (None if qty is None else hex(qty)) for qty, digits in rows
    )
