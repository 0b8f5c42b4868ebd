"""A Parquet catalog table that can be rewritten atomically, for deletes or compaction."""

import logging
import math
import re
import uuid
from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.filesystem import ManagedDirectories, list_names
from tallymill.core.settings import overridden
from tallymill.sources.catalog import CatalogTable

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

_GENERATION_PATTERN = re.compile(r"g\d{6}-[0-9a-f]{32}")
_ADOPTED_MARKER = "_adopted"

# Rows compress better in larger files, so the initial file count estimate may be off.
_MAX_COMPACTION_ATTEMPTS = 4

# Compaction splits files larger than this multiple of the target size and merges the rest.
_SPLIT_THRESHOLD_RATIO = 1.5


class FileStatistics(NamedTuple):
    """A table's totals, plus the sizes in bytes of its second smallest and largest data files."""

    records: int
    files: int
    bytes: int
    second_smallest: int | None
    largest: int | None

    def suit(self, target_bytes: int) -> bool:
        """Return whether at most one file is under 1/4 of the target size and none is over 2x."""
        min_size_ok = (
            self.second_smallest is None or self.second_smallest >= target_bytes / 4
        )
        return min_size_ok and (self.largest or 0) <= 2 * target_bytes


class RewritableTable:
    """A single-writer table stored in the latest generation directory under ``folder``.

    A rewrite writes a new generation and then points the catalog at it, so the table keeps its
    name, schema and properties, and an interrupted rewrite leaves it unchanged. Old generations
    from this instance are then deleted. Those from earlier runs are logged for manual cleanup.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        properties: Mapping[str, str] | None = None,
    ):
        self._folder = str(folder).rstrip("/")
        self._owned = ManagedDirectories(spark)
        self._table = CatalogTable(
            spark, name, self._folder, properties=properties or {}
        )

    @property
    def name(self) -> str:
        """The table's name in the catalog."""
        return self._table.name

    def create(self, schema: str) -> None:
        """Create the catalog table if it doesn't exist, reusing any data in ``folder``."""
        spark = self._table.spark
        if spark.catalog.tableExists(self.name):
            return
        committed = [
            path
            for path in self._generations()
            if _ADOPTED_MARKER in list_names(spark, path)
        ]
        location = committed[-1] if committed else self._adopt(self._new_generation())
        replace(self._table, location=location).create(schema)

    def append(self, df: DataFrame) -> None:
        """Append the rows, matching columns by name."""
        self._table.append(df)

    def read(self) -> DataFrame:
        """Read the table by its catalog name."""
        return self._table.read()

    def forget(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        self._table.forget()

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        generation = self._new_generation()
        df.select(*self.read().columns).write.parquet(
            generation, "append", compression="zstd"
        )
        self._table.move_to(generation)
        self._owned.remove(keep=[self._adopt(generation)])
        if unused := [folder for folder in self._generations() if folder != generation]:
            logger.warning("%s no longer uses %s", self.name, ", ".join(unused))

    def statistics(self) -> FileStatistics:
        """Compute the row count and file size statistics, ignoring files with no rows."""
        files = self._files()
        smallest_two = files.select("file_size").orderBy("file_size").take(2)
        num_rows, num_files, total_bytes, largest = files.agg(
            F.sum("count"), F.count("*"), F.sum("file_size"), F.max("file_size")
        ).first()
        second_smallest = smallest_two[1].file_size if num_files > 1 else None
        return FileStatistics(
            num_rows or 0, num_files, total_bytes or 0, second_smallest, largest
        )

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES
    ) -> tuple[FileStatistics, ...]:
        """Compact the files to about the target size, unless they are already within tolerance.

        Returns the statistics before and after compaction.
        """
        initial_stats = current_stats = self.statistics()
        for attempt in range(_MAX_COMPACTION_ATTEMPTS):
            if current_stats.suit(target_bytes):
                break
            self._repack(target_bytes, small_row_groups=attempt > 0)
            current_stats = self.statistics()
        return initial_stats, current_stats

    def _repack(self, target_bytes: int, small_row_groups: bool) -> None:
        """Run one compaction pass, where each task reads about ``target_bytes`` into one file.

        This avoids a shuffle, where rows can be arbitrarily larger than on disk. However, a scan
        can split a file only at row group boundaries. Unless an earlier pass wrote small row
        groups, oversized files are repartitioned by their JSON size, for the next pass to merge.
        """
        limit = _SPLIT_THRESHOLD_RATIO * target_bytes
        df = self.read()
        size = F.col("file_size")
        is_oversized = F.col("_metadata.file_size") > limit
        size_stats = self._files().agg(
            F.max(F.when(size <= limit, size)), F.count_if(size > limit)
        )
        largest_unsplit, num_oversized = size_stats.first()
        if num_oversized and not small_row_groups:
            unsplit = df.where(~is_oversized)
            oversized = df.where(is_oversized)
            (json_bytes,) = oversized.agg(
                F.sum(F.octet_length(F.to_json(F.struct("*"))))
            ).first()
            df = unsplit.union(
                oversized.repartition(math.ceil(json_bytes / target_bytes))
            )
        with overridden(
            self._table.spark, _task_size_conf(max(target_bytes, largest_unsplit or 0))
        ):
            self.rewrite(df)

    def _files(self) -> DataFrame:
        return self.read().groupBy("_metadata.file_path", "_metadata.file_size").count()

    def _generations(self) -> list[str]:
        names = list_names(self._table.spark, self._folder)
        return [
            f"{self._folder}/{name}"
            for name in names
            if _GENERATION_PATTERN.fullmatch(name)
        ]

    def _new_generation(self) -> str:
        numbers = (
            int(folder.rpartition("/g")[2][:6]) for folder in self._generations()
        )
        generation = (
            f"{self._folder}/g{max(numbers, default=-1) + 1:06d}-{uuid.uuid4().hex}"
        )
        self._owned.create(generation)
        return generation

    def _adopt(self, generation: str) -> str:
        """Mark a generation as committed, so it can be recovered without a persistent catalog."""
        ManagedDirectories(self._table.spark).create(f"{generation}/{_ADOPTED_MARKER}")
        return generation


def _task_size_conf(task_bytes: int) -> dict[str, str]:
    """Return settings so each task reads up to ``task_bytes`` and writes several row groups."""
    return {
        "spark.sql.files.maxPartitionBytes": str(math.ceil(task_bytes)),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
        "parquet.block.size": str(math.ceil(min(task_bytes, TARGET_FILE_BYTES) / 4)),
    }
