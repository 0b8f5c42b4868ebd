"""A merge-on-read table with one row per key, where upserts write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import fits_broadcast, build_key_filter
from tallymill.operators.ordering import latest_per_key
from tallymill.sources.versioned import VersionedTable

# Reads get slow beyond this many uncompacted updates, regardless of their size.
_MAX_PENDING_UPDATES = 100


class KeyedTable:
    """A base snapshot plus versioned updates; reads return the latest row for each key.

    Updates are compacted into the base once they exceed its row count, so a changed row is
    written about three times (amortized), regardless of table size. Keys must be non-null.
    Files are sorted by ``keys``, so lead with a column that spans a narrow range in each update.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._keys = list(keys)
        self._base = VersionedTable(spark, path, schema)
        delta_schema = f"{schema}, _update bigint, _since_base bigint"
        self._updates = VersionedTable(
            spark, f"{path}/updates", delta_schema, F.col("_since_base")
        )

    def version(self) -> int:
        """Return the latest version, or -1 if nothing has been committed."""
        return max(self._base.version(), self._updates.version())

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self._base.exists()

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the full or partial keys in ``among``."""
        base, pending = self._base.read(), self._pending()
        if among is not None and self.exists():
            base, pending = map(build_key_filter(among), (base, pending))
        if self._updates.version() <= self._base.version():
            return base
        updated_keys = pending.select(*self._keys)
        updated_keys = (
            F.broadcast(updated_keys) if fits_broadcast(updated_keys) else updated_keys
        )
        latest = latest_per_key(pending, self._keys, ["_update"]).select(*base.columns)
        return latest.unionByName(base.join(updated_keys, self._keys, "left_anti"))

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Atomically upsert rows as the next or the given version. Keys must be unique."""
        version = self.version() + 1 if version is None else version
        if not self.exists():
            self._base.commit(df.sortWithinPartitions(*self._keys), version)
            return
        versions_since_base = version - self._base.version()
        version_columns = {
            "_update": F.lit(version),
            "_since_base": F.lit(versions_since_base),
        }
        self._updates.commit(df.withColumns(version_columns), version)
        too_many_updates = versions_since_base >= _MAX_PENDING_UPDATES
        if too_many_updates or self._pending().count() > self._base.read().count():
            self._base.commit(self.read().sortWithinPartitions(*self._keys), version)

    def _pending(self) -> DataFrame:
        base_version = self._base.version()
        partitions = {
            str(offset + 1) for offset in range(self._updates.version() - base_version)
        }
        return self._updates.read(partitions).where(F.col("_update") > base_version)
