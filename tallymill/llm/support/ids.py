"""Schema-agnostic helpers for filtering and deduplicating rows by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize
from tallymill.functions.columns import column_named
from tallymill.operators.joins import fits_broadcast


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose id is in the single-column ``ids``, which is evaluated twice."""
    return _join_on_ids(df, ids, "left_semi")


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose id is null or not in the single-column ``ids``, which is evaluated twice."""
    return _join_on_ids(df, ids, "left_anti")


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    The row kept depends only on the row values. Only the ids and the rows with duplicate ids are
    shuffled, and partial aggregation reduces the latter to one row per id per task.
    """
    df = df.where(F.col(id_col).isNotNull())
    duplicate_ids = materialize(
        df.groupBy(id_col).count().where(F.col("count") > 1).select(id_col)
    )
    if duplicate_ids.isEmpty():
        return df
    row = F.struct(*map(column_named, df.columns))
    min_hash_row = F.min_by(row, F.xxhash64(F.to_json(row))).alias("row")
    deduplicated_df = (
        filter_by_ids(df, duplicate_ids)
        .groupBy(id_col)
        .agg(min_hash_row)
        .select("row.*")
    )
    return exclude_ids(df, duplicate_ids).union(deduplicated_df)


def _join_on_ids(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup_df = F.broadcast(ids) if fits_broadcast(ids) else ids
    return df.join(lookup_df, ids.columns, how).select(*map(column_named, df.columns))
