"""Detect hot keys, which have too many rows for one task, and mitigate shuffle skew."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.operators.null_safe import join_null_safe

_KEY_COUNT_COLUMN = "_key_rows"

# Expected sample count for the smallest hot key, giving about 3% error in its estimated size.
_SAMPLES_PER_HOT_KEY = 1000

# Keep splits smaller than an average partition to balance the load across tasks.
_SPLITS_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the target number of rows per split.

    There are no more hot keys than shuffle partitions, so ``table`` is safe to broadcast.
    """

    keys: Sequence[str]
    table: DataFrame
    piece_rows: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the DataFrame into (non-hot, hot) rows by key, without a shuffle."""
        if not self.keys:
            return df.limit(0), df
        return self._join(df, "left_anti"), self._join(df, "left_semi")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(df, F.broadcast(self.table), self.keys, how)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Eagerly detect keys with more rows than an average partition; return None if there are none.

    Null is a valid key, and without ``keys`` the whole table counts as one key. Only the key
    columns are read, and row counts are estimated from a sample to minimize the shuffle.
    The estimate only affects the choice of plan, never the query result.
    """
    spark = df.sparkSession
    min_hot_rows = settings.get_min_hot_rows(spark)
    num_partitions = settings.get_shuffle_partitions(spark)
    fraction = _SAMPLES_PER_HOT_KEY / max(min_hot_rows, _SAMPLES_PER_HOT_KEY)
    counts_df = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias(_KEY_COUNT_COLUMN))
    )
    candidates = (
        counts_df.where(F.col(_KEY_COUNT_COLUMN) > min_hot_rows)
        .orderBy(F.desc(_KEY_COUNT_COLUMN))
        .limit(num_partitions)
        .toArrow()
    )
    if candidates.num_rows == 0:
        return None
    max_key_rows = int(candidates[_KEY_COUNT_COLUMN][0].as_py())
    threshold = max(
        min_hot_rows, (df.count() if keys else max_key_rows) // num_partitions
    )
    if max_key_rows <= threshold:
        return None
    hot_keys_df = spark.createDataFrame(candidates, counts_df.schema).where(
        F.col(_KEY_COUNT_COLUMN) > threshold
    )
    return HotKeys(
        keys, hot_keys_df, piece_rows=max(threshold // _SPLITS_PER_PARTITION, 1)
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key within each Arrow batch of a few thousand rows, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so it would send every duplicate of a
    hot key to one task. This function provides that map-side deduplication.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
