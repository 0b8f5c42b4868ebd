"""Load profile deliveries into tables.

Each load parses a document only once and quarantines invalid deliveries.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.scratch import (
    register_workspace_cleanup,
    materialize,
    new_scratch_path,
    workspace,
)
from tallymill.functions.variant import get_json_type
from tallymill.operators.measures import running_total
from tallymill.operators.ordering import latest_per_key
from tallymill.operators.series import Series
from tallymill.plans.profiles.documents import (
    DELIVERY_ORDER,
    filter_valid_deliveries,
    is_valid,
    get_latest_batch_no,
    parse_deliveries,
    profile_fields,
    rejected,
    nullify_parsed_text,
)
from tallymill.sources.catalog import CatalogTable, unique_table_name
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.quarantine import write_quarantine

# Versioned table formats require version 3 for VARIANT; plain Parquet only stores the property.
TABLE_PROPERTIES = {"format-version": "3"}


def new_profile_table(spark: SparkSession) -> CatalogTable:
    """Return a handle to a workspace-scoped catalog table without creating the table."""
    name = unique_table_name(spark, "profiles")
    location = new_scratch_path(spark, "profiles")
    table = CatalogTable(spark, name, location, properties=TABLE_PROPERTIES)
    register_workspace_cleanup(table.forget)
    return table


def validate_deliveries(
    deliveries: DataFrame, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid deliveries and return every delivery's ``verdict`` and ``root_kind``.

    If ``strict``, a malformed document or a duplicate key fails the job before it writes.
    """
    parsed = nullify_parsed_text(parse_deliveries(deliveries, strict))
    validated = materialize(
        parsed.withColumn("root_kind", get_json_type(F.col("properties"))).drop(
            "properties"
        )
    )
    write_quarantine(rejected(validated).drop("root_kind"), quarantine_path)
    return validated.select("doc_no", "id", "verdict", "root_kind")


def load_profiles(
    deliveries: DataFrame, table: CatalogTable, quarantine_path: str
) -> None:
    """Create the table if needed and append the id and variant of each valid delivery."""
    table.create("id bigint, properties variant")
    with workspace(deliveries.sparkSession):
        staged = materialize(nullify_parsed_text(parse_deliveries(deliveries)))
        write_quarantine(rejected(staged), quarantine_path)
        table.append(filter_valid_deliveries(staged).select("id", "properties"))


def read_profile_fields(table: CatalogTable) -> DataFrame:
    """Read each stored profile's typed fields, first hobby, second tag, and email or placeholder."""
    fields = profile_fields(
        "user_name",
        "user_age",
        "city",
        "status",
        "first_hobby",
        "second_tag",
        "email_status",
    )
    return table.read().select("id", *fields)


class ProfileLog:
    """An append-only table partitioned by ``batch_no``.

    The partitioning supports per-batch statistics and as-of reads from the table alone.
    """

    def __init__(self, table: CatalogTable, quarantine_path: str):
        self.table = table
        self.quarantine = quarantine_path

    def append_batches(self, deliveries: DataFrame) -> DataFrame:
        """Append batches one at a time in ``batch_no`` order and return a summary of each append.

        Record counts, file counts and their running totals are computed from the table.
        Raises ValueError unless every batch is newer than all stored ones, to keep history immutable.
        """
        self.table.create(
            "id bigint, properties variant, batch_no int", partition_by=["batch_no"]
        )
        max_batch_no = get_latest_batch_no(self.table.read())
        if (
            max_batch_no is not None
            and not deliveries.where(F.col("batch_no") <= max_batch_no).isEmpty()
        ):
            raise ValueError(
                f"{self.table.name} takes only batches after {max_batch_no}"
            )
        staged = materialize(
            nullify_parsed_text(parse_deliveries(deliveries)), "batch_no"
        )
        write_quarantine(rejected(staged), self.quarantine)
        for _, documents in iter_staged_batches(staged):
            self.table.append(documents.select("id", "properties", "batch_no"))
        return self._summary(staged)

    def read_as_of(self, batch_no: int) -> DataFrame:
        """Read the table as of ``batch_no``, inclusive. Later partitions are pruned."""
        return self.table.read().where(F.col("batch_no") <= batch_no)

    def _summary(self, staged: DataFrame) -> DataFrame:
        rejected_counts = staged.groupBy("batch_no").agg(
            F.count_if(~is_valid()).alias("rejected")
        )
        batch_stats = rejected_counts.join(
            self.table.stored_counts("batch_no"), "batch_no", "full"
        )
        totals = Series([], ["batch_no"]).measure_short(
            batch_stats.fillna(0, ["records", "files"]),
            total_records=running_total("records"),
            total_files=running_total("files"),
        )
        # Batches from earlier runs count toward the totals but are excluded from the output.
        return totals.dropna(subset="rejected").select(
            "batch_no",
            F.col("records").alias("added_records"),
            F.col("rejected").alias("rejected_records"),
            "total_records",
            F.col("files").alias("added_files"),
            "total_files",
        )


class LatestProfiles:
    """A table that holds only the latest valid document for each id.

    Merges keep the latest document in delivery order, so replaying any batch is idempotent, even
    an old one. Each merge writes its changed documents in a single commit. To recover from an
    interrupted run, retry the same call.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "id bigint, batch_no int, doc_no bigint, properties variant"
        self.table = KeyedTable(spark, f"{folder}/profiles", schema, ["id"])
        self.quarantine = f"{folder}/quarantine"

    def merge_batches(self, deliveries: DataFrame) -> None:
        """Upsert batches in ``batch_no`` order, quarantining invalid documents and null ids."""
        verdict = F.when(is_valid() & F.isnull("id"), "null_id").otherwise(
            F.col("verdict")
        )
        parsed = parse_deliveries(deliveries).withColumn("verdict", verdict)
        staged = materialize(nullify_parsed_text(parsed), "batch_no")
        write_quarantine(rejected(staged), self.quarantine)
        max_batch_no = get_latest_batch_no(self.read())
        for batch_no, documents in iter_staged_batches(staged):
            updates = latest_per_key(documents, ["id"], DELIVERY_ORDER)
            if max_batch_no is not None and batch_no <= max_batch_no:
                updates = materialize(self._later_than_stored(updates))
                if updates.isEmpty():
                    continue
            self.table.upsert(updates)

    def read(self) -> DataFrame:
        """Return one row per id, including its document's ``batch_no`` and ``doc_no``."""
        return self.table.read()

    def _later_than_stored(self, documents: DataFrame) -> DataFrame:
        order_key = F.struct(*DELIVERY_ORDER)
        stored = self.table.read(among=documents.select("id"))
        joined = documents.join(
            stored.select("id", order_key.alias("stored")), "id", "left"
        )
        return joined.where(F.isnull("stored") | (order_key > F.col("stored"))).drop(
            "stored"
        )


def iter_staged_batches(staged: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch's number and valid documents in ascending ``batch_no`` order."""
    for (batch_no,) in sorted(staged.select("batch_no").distinct().collect()):
        yield batch_no, filter_valid_deliveries(
            staged.where(F.col("batch_no") == batch_no)
        )
