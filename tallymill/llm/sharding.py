"""Consistent sharding with Maglev hashing (Eisenbud et al., 2016), using only Spark built-ins.

Each shard has a preference list over the slots of a prime-sized lookup table. The table is filled
round-robin, with each shard taking its next free slot. Slot counts therefore differ by at most one,
and adding or removing a shard moves few keys between the other shards.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65537


def build_slot_table(shards: Sequence[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard for each slot. About 100 slots per shard keeps the imbalance within 1%."""
    if size < 2 or any(size % divisor == 0 for divisor in range(2, isqrt(size) + 1)):
        raise ValueError(f"The table size must be a prime, not {size}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"There must be from 1 to {size} shards, all different")
    slot_to_shard: dict[int, int] = {}
    preferences = [(shard, _slot_preferences(shard, size)) for shard in sorted(shards)]
    for shard, slots in islice(cycle(preferences), size):
        slot_to_shard[next(slot for slot in slots if slot not in slot_to_shard)] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def with_shard(
    df: DataFrame,
    shards: Sequence[int],
    key_col: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Assignment depends only on the key cast to a string, so equal keys share a shard, as do null
    keys, and widening an id's type doesn't change its shard. Only the ``table_size`` rows of the
    lookup table are broadcast; ``df`` isn't shuffled.
    """
    slot = F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(table_size)).cast(
        "int"
    )
    slotted_df = df.withColumn("slot", slot).drop("shard")
    lookup_df = _build_lookup_table(
        df.sparkSession, build_slot_table(shards, table_size)
    )
    joined_df = slotted_df.join(
        F.broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
    )
    return joined_df.select(slotted_df["*"], lookup_df["shard"])


def write_shards(
    df: DataFrame,
    path: str,
    shards: Sequence[int],
    key_col: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write `with_shard` output to a new path as Parquet partitioned by shard, and read it back.

    The rebalance hint produces one file for a small shard and splits a large shard, such as one
    with a hot key, across several tasks.
    """
    sharded_df = with_shard(df, shards, key_col, table_size)
    sharded_df.hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_preferences(shard: int, size: int) -> Iterator[int]:
    """Yield slots from a hashed offset and step. The prime size ensures every slot is visited."""
    digest = hashlib.blake2b(str(shard).encode(), digest_size=16).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:]) % (size - 1) + 1
    return (slot % size for slot in count(offset, step))


def _build_lookup_table(spark: SparkSession, slot_to_shard: list[int]) -> DataFrame:
    # A single JSON literal avoids the planning overhead of thousands of expressions.
    shard_array = F.from_json(F.lit(json.dumps(slot_to_shard)), "array<int>")
    return spark.range(0, 1, 1, 1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )
