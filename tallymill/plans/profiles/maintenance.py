"""Profile history table maintenance: erasure of closed profiles and compaction."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.scratch import (
    register_workspace_cleanup,
    materialize,
    new_scratch_path,
    workspace,
)
from tallymill.operators.joins import lookup_join
from tallymill.plans.profiles.documents import (
    DELIVERY_ORDER,
    parse_deliveries,
    profile_fields,
    rejected,
    nullify_parsed_text,
)
from tallymill.plans.profiles.tables import TABLE_PROPERTIES, iter_staged_batches
from tallymill.sources.catalog import unique_table_name
from tallymill.sources.quarantine import write_quarantine
from tallymill.sources.rewritable import RewritableTable

CLOSED = "closed"


class ErasureResult(NamedTuple):
    """Counts of deleted profiles and their rows."""

    profiles: int
    rows: int


def new_history_table(spark: SparkSession) -> RewritableTable:
    """Return a handle to a workspace-scoped history table without creating the table."""
    name = unique_table_name(spark, "profile_history")
    location = new_scratch_path(spark, "history")
    table = RewritableTable(spark, name, location, TABLE_PROPERTIES)
    register_workspace_cleanup(table.forget)
    return table


def append_history(
    deliveries: DataFrame, table: RewritableTable, quarantine_path: str
) -> None:
    """Append each batch's valid documents in ``batch_no`` order and quarantine invalid ones."""
    table.create("doc_no bigint, batch_no int, id bigint, properties variant")
    with workspace(deliveries.sparkSession):
        staged = materialize(
            nullify_parsed_text(parse_deliveries(deliveries)), "batch_no"
        )
        write_quarantine(rejected(staged), quarantine_path)
        for _, documents in iter_staged_batches(staged):
            table.append(documents)


def erase_closed_profiles(table: RewritableTable) -> ErasureResult:
    """Delete all rows for each id whose latest document has the status `CLOSED`.

    Rows with a null id are retained. The rewrite is skipped if no profiles are closed.
    """
    history = table.read()
    statuses = history.dropna(subset="id").select(
        "id", *DELIVERY_ORDER, *profile_fields("status")
    )
    profiles = statuses.groupBy("id").agg(
        F.max_by("status", F.struct(*DELIVERY_ORDER)).alias("status"),
        F.count("*").alias("closed_rows"),
    )
    with workspace(history.sparkSession):
        closed = materialize(profiles.where(F.col("status") == CLOSED).drop("status"))
        profile_count, row_count = closed.agg(
            F.count("*"), F.sum("closed_rows")
        ).first()
        if profile_count:
            table.rewrite(
                lookup_join(history, closed, ["id"]).where(F.isnull("closed_rows"))
            )
    return ErasureResult(profile_count, row_count or 0)
