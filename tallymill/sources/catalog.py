"""Persistent, append-only catalog tables."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.filesystem import list_names, qualify_path
from tallymill.functions.columns import quoted


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table's qualified name and storage settings.

    Defaults to zstd-compressed Parquet, where readers may see a partially written append.
    For atomic appends, use a transactional ``provider`` that is installed on the cluster.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    provider: str = "parquet"
    properties: Mapping[str, str] = field(default_factory=dict)

    def create(self, schema: str, partition_by: Sequence[str] = ()) -> None:
        """Create the table if it doesn't exist; an existing table keeps its rows and properties.

        Existing data at ``location`` becomes part of the new table, so it persists across
        sessions even with an in-memory catalog.
        """
        if self.spark.catalog.tableExists(self.name):
            return
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING {self.provider}"
        ]
        if self.provider == "parquet":
            clauses.append("OPTIONS (compression 'zstd')")
        if partition_by:
            clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
        if self.location:
            clauses.append(
                f"LOCATION {_quote_sql_literal(qualify_path(self.spark, self.location))}"
            )
        if self.properties:
            pairs = (
                f"{_quote_sql_literal(k)} = {_quote_sql_literal(v)}"
                for k, v in self.properties.items()
            )
            clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
        self.spark.sql(" ".join(clauses))
        has_files = self.location and list_names(self.spark, self.location)
        if has_files and partition_by and self.provider == "parquet":
            self.spark.catalog.recoverPartitions(self.name)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. Not idempotent: repeats create duplicates."""
        df.sparkSession.sql(
            "INSERT INTO IDENTIFIER(:table) BY NAME SELECT * FROM {rows}",
            args={"table": self.name},
            rows=df,
        )

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows appended by streams or other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def move_to(self, location: str) -> None:
        """Set the location of an unpartitioned table without moving any files."""
        location_literal = _quote_sql_literal(qualify_path(self.spark, location))
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {location_literal}")

    def forget(self) -> None:
        """Drop an external table (one with a ``location``) from the catalog, keeping its files."""
        if not self.location:
            raise ValueError(f"Dropping {self.name} would remove its files")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def stored_counts(self, *group_cols: str) -> DataFrame:
        """Count the stored ``records`` and data ``files`` per group."""
        counts_per_file = (
            self.read().groupBy(*group_cols, F.col("_metadata.file_path")).count()
        )
        return counts_per_file.groupBy(*group_cols).agg(
            F.sum("count").alias("records"), F.count("*").alias("files")
        )


def unique_table_name(spark: SparkSession, prefix: str) -> str:
    """Generate a unique, fully qualified table name in the current database."""
    namespace = (spark.catalog.currentCatalog(), spark.catalog.currentDatabase())
    return ".".join(map(quoted, (*namespace, f"{prefix}_{uuid.uuid4().hex}")))


def _quote_sql_literal(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
