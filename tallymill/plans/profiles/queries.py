"""Queries over ``profile_docs``. Each query that stores data creates its own table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.scratch import new_scratch_path
from tallymill.functions.variant import (
    get_cast_status,
    get_json_type,
    get_field_status,
    extract_typed,
    extract_variant,
)
from tallymill.plans.profiles import analysis, maintenance
from tallymill.plans.profiles.documents import (
    AGE_PATH,
    EMAIL_PATH,
    NAME_PATH,
    get_latest_batch_no,
    profile_fields,
    parse_valid_documents,
)
from tallymill.plans.profiles.tables import (
    LatestProfiles,
    ProfileLog,
    load_profiles,
    new_profile_table,
    read_profile_fields,
    validate_deliveries,
)
from tallymill.sources.datasets import read_table
from tallymill.sources.rewritable import TARGET_FILE_BYTES, RewritableTable

logger = logging.getLogger(__name__)


def _read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_docs")


def _read_fields(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    documents = parse_valid_documents(_read_deliveries(spark, folder))
    return documents.select("doc_no", "id", *profile_fields(*names))


def _build_history_table(spark: SparkSession, folder: str) -> RewritableTable:
    table = maintenance.new_history_table(spark)
    maintenance.append_history(
        _read_deliveries(spark, folder), table, new_scratch_path(spark, "quarantine")
    )
    return table


def json_validation(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report whether each delivery's JSON parses as VARIANT, with the reason for any failure."""
    return validate_deliveries(
        _read_deliveries(spark, folder), new_scratch_path(spark, "quarantine"), strict
    )


def json_to_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each valid document through VARIANT, returning compact JSON with sorted keys."""
    documents = parse_valid_documents(_read_deliveries(spark, folder))
    return documents.select("doc_no", "id", F.to_json("properties").alias("document"))


def variant_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract name, age, city and status from each valid document as typed columns."""
    return _read_fields(spark, folder, "user_name", "user_age", "city", "status")


def variant_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the first hobby and second tag from each valid document."""
    return _read_fields(spark, folder, "first_hobby", "second_tag")


def variant_default(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the email from each valid document, using a placeholder if it is missing."""
    return _read_fields(spark, folder, "email_status")


def profile_field_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each document's email as missing, JSON null, empty, populated or non-string."""
    email_state = get_field_status("properties", EMAIL_PATH).alias("email_state")
    return parse_valid_documents(_read_deliveries(spark, folder)).select(
        "doc_no", "id", email_state
    )


def profile_cast_check(
    spark: SparkSession,
    folder: str,
    path: str = AGE_PATH,
    data_type: str = "int",
    name: str = "user_age",
    strict: bool = False,
) -> DataFrame:
    """Classify the value at ``path`` as absent, castable to ``data_type`` or not castable.

    Checks age as an integer by default. If ``strict``, an invalid cast fails the job.
    """
    documents = parse_valid_documents(_read_deliveries(spark, folder))
    value = extract_typed("properties", path, data_type, strict)
    cast_status = get_cast_status("properties", path, data_type, strict)
    return documents.select(
        "doc_no", "id", cast_status.alias("verdict"), value.alias(name)
    )


def profile_path_census(spark: SparkSession, folder: str) -> DataFrame:
    """List each JSON path and value type with its counts and the first batch it appeared in."""
    paths = analysis.discover_paths(_read_deliveries(spark, folder))
    return paths.select("path", "kind", "occurrences", "documents", "first_batch")


def profile_auto_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten valid documents to Parquet, with one typed column per path, and read them back."""
    path = new_scratch_path(spark, "flat-profiles")
    analysis.flatten_profiles(_read_deliveries(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def profile_list_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each tag and hobby in the current profiles."""
    return analysis.count_list_entries(_read_deliveries(spark, folder))


def profile_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate current profiles by city and status: profile count, email count and mean age."""
    return analysis.summarise_cities(_read_deliveries(spark, folder))


def profile_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every status change in each profile's document history."""
    return analysis.find_status_changes(_read_deliveries(spark, folder))


def profile_jobs_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join current profiles to ``person_jobs`` on the user name extracted from each document."""
    return analysis.join_jobs(
        _read_deliveries(spark, folder), read_table(spark, folder, "person_jobs")
    )


def profile_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the profiles into a catalog table and read their typed fields back from it."""
    table = new_profile_table(spark)
    load_profiles(
        _read_deliveries(spark, folder), table, new_scratch_path(spark, "quarantine")
    )
    return read_profile_fields(table)


def table_append_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load twice and count rows per id. Table creation is idempotent; appends are not."""
    table = new_profile_table(spark)
    quarantine_path = new_scratch_path(spark, "quarantine")
    for _ in range(2):
        load_profiles(_read_deliveries(spark, folder), table, quarantine_path)
    has_name = get_json_type(extract_variant("properties", NAME_PATH)) == "string"
    per_id = table.read().groupBy("id")
    return per_id.agg(
        F.count("*").alias("stored_rows"), F.count_if(has_name).alias("named_rows")
    )


def table_append_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Append each batch and return the number of records and files added, with running totals."""
    log = ProfileLog(new_profile_table(spark), new_scratch_path(spark, "quarantine"))
    return log.append_batches(_read_deliveries(spark, folder))


def table_read_as_of(
    spark: SparkSession, folder: str, batch_no: int | None = None
) -> DataFrame:
    """Append all batches, then read the table as of ``batch_no`` (default: before the last batch)."""
    deliveries = _read_deliveries(spark, folder)
    log = ProfileLog(new_profile_table(spark), new_scratch_path(spark, "quarantine"))
    log.append_batches(deliveries)
    if batch_no is None:
        batch_no = (get_latest_batch_no(deliveries) or 0) - 1
    return log.read_as_of(batch_no).select(
        "id", "batch_no", *profile_fields("user_name", "status")
    )


def profile_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the batches into a table of the latest document per id and read it back."""
    latest = LatestProfiles(spark, new_scratch_path(spark, "latest-profiles"))
    latest.merge_batches(_read_deliveries(spark, folder))
    fields = profile_fields("user_name", "city", "status")
    return latest.read().select("id", "batch_no", "doc_no", *fields)


def profile_table_erase(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history table, delete all rows of closed profiles and return the remaining rows."""
    table = _build_history_table(spark, folder)
    logger.info(
        "Erased %d profiles with %d rows", *maintenance.erase_closed_profiles(table)
    )
    return table.read().select(
        "doc_no", "batch_no", "id", *profile_fields("user_name", "status")
    )


def profile_table_compact(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Build and compact the history table, returning each row with its data file name and size."""
    table = _build_history_table(spark, folder)
    for phase, stats in zip(("Before", "After"), table.compact(target_bytes)):
        logger.info(
            "%s compaction: %d records in %d files of %d bytes", phase, *stats[:3]
        )
    return table.read().select(
        "doc_no",
        "batch_no",
        "id",
        *profile_fields("user_name", "status"),
        F.col("_metadata.file_name").alias("data_file"),
        F.col("_metadata.file_size").alias("file_bytes"),
    )
