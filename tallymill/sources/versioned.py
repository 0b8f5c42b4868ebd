"""A versioned Parquet table with atomic overwrites.

An in-place overwrite deletes the old rows before the new ones are durable, and can't read from
the directory it replaces. Instead, each write goes to a new directory and is committed only once
Spark writes its ``_SUCCESS`` marker. An interrupted job leaves the table unchanged.
"""

import re
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession

from tallymill.core.filesystem import ManagedDirectories, list_names
from tallymill.core.literals import to_struct_type, create_literal_df

_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{12})-[0-9a-f]{32}")
_PART = "part"
_UNPARTITIONED = ""


class VersionedTable:
    """A table that supports one writer at a time and any number of readers.

    Without ``partition``, each commit overwrites the whole table. With it, a commit overwrites
    only the partitions it has rows for. ``partition`` computes a row's partition value, such as
    its month, which must be a non-null, low-cardinality date, integer or simple string.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._schema = to_struct_type(schema)
        self._partition = partition
        self._written = ManagedDirectories(spark)
        self._finished: dict[str, list[str]] = {}

    def version(self) -> int:
        """Return the latest version, or -1 if nothing has been committed."""
        return max((version for version, _, _ in self._commits()), default=-1)

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self.version() >= 0

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows`` as strings."""
        values = rows.select(self._partition.alias(_PART)).distinct()
        return {
            value for (value,) in values.select(values[_PART].cast("string")).collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        paths = [
            (
                folder
                if partition_value == _UNPARTITIONED
                else f"{folder}/{_PART}={partition_value}"
            )
            for partition_value, folder in self._owners().items()
            if partitions is None or partition_value in partitions
        ]
        if not paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def commit(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit the rows as the next or a given later version, matching columns by name.

        Directories written by this instance are deleted once neither the new snapshot nor the
        previous one references them, so readers have a grace period of one commit. Directories
        from earlier runs are never deleted.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            raise ValueError(f"{self._path} is already at version {latest_version}")
        previous_folders = set(self._owners().values())
        folder = f"{self._path}/v{version:012d}-{uuid.uuid4().hex}"
        self._write(rows.select(*self._schema.names).to(self._schema), folder)
        self._written.remove(keep=previous_folders | {folder})

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self._partition is None:
            writer = rows.write
        else:
            partitioned_df = rows.withColumn(_PART, self._partition).hint(
                "rebalance", _PART
            )
            writer = partitioned_df.write.partitionBy(_PART)
        self._written.create(folder)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(folder, mode="append")

    def _commits(self) -> list[tuple[int, str, list[str]]]:
        """Return the version, directory and entry names of each commit, oldest first."""
        commits = []
        for name in list_names(self._spark, self._path):
            if match := _VERSION_FOLDER_PATTERN.fullmatch(name):
                folder = f"{self._path}/{name}"
                entries = self._finished.get(folder) or list_names(self._spark, folder)
                if "_SUCCESS" in entries:
                    self._finished[folder] = entries
                    commits.append((int(match[1]), folder, entries))
        return commits

    def _owners(self) -> dict[str, str]:
        """Map each partition value to the directory of the latest commit that wrote it."""
        if self._partition is None:
            return {_UNPARTITIONED: folder for _, folder, _ in self._commits()[-1:]}
        return {
            entry.removeprefix(f"{_PART}="): folder
            for _, folder, entries in self._commits()
            for entry in entries
            if entry.startswith(f"{_PART}=")
        }
