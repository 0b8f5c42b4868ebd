"""Streaming ingestion of JSON profiles into a catalog table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.layout import cached
from tallymill.plans.profiles.documents import (
    filter_valid_deliveries,
    parse_deliveries,
    rejected,
    nullify_parsed_text,
)
from tallymill.sources.catalog import CatalogTable
from tallymill.sources.quarantine import read_quarantine, write_quarantine
from tallymill.streaming.runner import RunningJob, publish_batches


def start_profile_append(
    deliveries: DataFrame, table: CatalogTable, folder: str, drain: bool = True
) -> RunningJob:
    """Append valid deliveries to the table, creating it if it doesn't exist.

    Invalid deliveries go to ``<folder>/quarantine``. A ``doc_no`` that already exists in its
    destination is skipped. This check reads only stored rows in the batch's ``doc_no`` range.
    """
    table.create("doc_no bigint, batch_no int, id bigint, properties variant")
    quarantine_path = f"{folder}/quarantine"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(nullify_parsed_text(parse_deliveries(batch_df))) as parsed_df:
            min_doc_no, max_doc_no = parsed_df.agg(
                F.min("doc_no"), F.max("doc_no")
            ).first()
            in_range = F.col("doc_no").between(min_doc_no, max_doc_no)

            def exclude_existing(existing_df: DataFrame, df: DataFrame) -> DataFrame:
                return df.join(
                    existing_df.where(in_range).select("doc_no"), "doc_no", "left_anti"
                )

            quarantined_df = read_quarantine(
                table.spark, quarantine_path, "doc_no bigint"
            )
            write_quarantine(
                exclude_existing(quarantined_df, rejected(parsed_df)), quarantine_path
            )
            table.append(
                exclude_existing(table.read(), filter_valid_deliveries(parsed_df))
            )

    return publish_batches(
        deliveries, "append", process_batch, table.read, folder, drain
    )
