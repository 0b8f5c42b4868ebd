"""Incrementally maintained sales tables.

Each update is a single atomic, idempotent commit, so it is safe to retry or interrupt.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.core.scratch import materialize
from tallymill.operators.ordering import latest_per_key
from tallymill.plans.sales.series import (
    DAILY_SERIES,
    DAY_KEY,
    DELIVERY_SCHEMA,
    SERIES_KEY,
    get_current_sales,
    has_full_key,
    get_latest_per_day,
    month_of_sale,
    sales_measures,
)
from tallymill.sources.csv import parse_lines
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.quarantine import write_quarantine
from tallymill.sources.versioned import VersionedTable

CURRENT_SCHEMA = (
    "store_code string, product_code bigint, sales_date date, "
    "loaded_at timestamp_ntz, sales_qty int, price int"
)
_MEASURES_SCHEMA = "total_sales bigint, max_price int, prev_qty int, last_3_day_avg double, cumulative_mean double"
_VALUE_COLUMNS = ("sales_qty", "sales_rev", "price")


class SalesHistory:
    """Sales history with one row per store, product and day, upserted from CSV deliveries.

    ``origin`` is ``kept`` for a row from the initial load, ``updated`` once a file overwrites it,
    and ``inserted`` if its key appears only in files. Rows with an incomplete key are quarantined.
    A merge rewrites only the affected monthly partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{DELIVERY_SCHEMA}, origin string"
        self.table = VersionedTable(spark, f"{folder}/history", schema, month_of_sale())
        self.keyless_rows_path = f"{folder}/keyless_rows"
        self.keyless_lines_path = f"{folder}/keyless_lines"

    def create(self, sales: DataFrame) -> None:
        """Initialize the history from deduplicated ``sales``, unless it already exists."""
        if self.table.exists():
            return
        write_quarantine(sales.where(~has_full_key()), self.keyless_rows_path)
        current_sales = get_current_sales(sales, up_to="sales_rev")
        self.table.commit(current_sales.withColumn("origin", F.lit("kept")))

    def merge(self, lines: DataFrame) -> None:
        """Upsert a CSV line table. The last line per key overwrites all values, even with nulls."""
        records = materialize(
            parse_lines(lines, DELIVERY_SCHEMA, keep=["line_id", "file_name"])
        )
        write_quarantine(records.where(~has_full_key()), self.keyless_lines_path)
        valid_df = records.where(has_full_key()).drop("file_name")
        updates_df = latest_per_key(valid_df, DAY_KEY, ["line_id"])
        existing_df = self.table.read(self.table.partitions_of(valid_df))

        joined_df = existing_df.select(
            *DAY_KEY, F.struct(*_VALUE_COLUMNS).alias("old"), "origin"
        ).join(
            updates_df.select(*DAY_KEY, F.struct(*_VALUE_COLUMNS).alias("new")),
            list(DAY_KEY),
            "full",
        )
        origin = (
            F.when(F.col("old").isNull(), "inserted")
            .when(F.col("new").isNotNull() & (F.col("origin") == "kept"), "updated")
            .otherwise(F.col("origin"))
        )
        merged_df = joined_df.withColumns(
            {"figures": F.coalesce("new", "old"), "origin": origin}
        )
        self.table.commit(merged_df.select(*DAY_KEY, "figures.*", "origin"))

    def read(self) -> DataFrame:
        """Return the current snapshot of the history."""
        return self.table.read()


class StoredMeasures:
    """Incrementally maintained window measures over the deduplicated sales rows."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{CURRENT_SCHEMA}, {_MEASURES_SCHEMA}"
        self.table = KeyedTable(spark, f"{folder}/measures", schema, DAY_KEY)

    def update(self, sales: DataFrame) -> None:
        """Upsert new days, late-arriving rows and corrections; the first call creates the table.

        Only the series present in ``sales`` are recomputed. No measure depends on later rows,
        so each series is rewritten only from its earliest changed date onward.
        """
        if not self.table.exists():
            self.table.upsert(_compute_window_measures(get_current_sales(sales)))
            return
        updates_df = materialize(get_current_sales(sales))
        existing_df = self.table.read(among=updates_df.select(*SERIES_KEY)).select(
            *updates_df.columns
        )
        measures_df = _compute_window_measures(
            merge_daily_sales(existing_df, updates_df)
        )
        is_affected = F.max("is_new").over(DAILY_SERIES.window)
        self.table.upsert(
            measures_df.withColumn("is_affected", is_affected).where("is_affected")
        )

    def read(self) -> DataFrame:
        """Return the deduplicated sales rows with their window measures."""
        return self.table.read().drop("loaded_at")


def merge_daily_sales(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Merge two deduplicated tables, keeping the latest row per key; ``is_new`` flags updates."""
    combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
        updates_df.withColumn("is_new", F.lit(True))
    )
    # With at most two rows per day there are no hot keys, so later steps can reuse this shuffle.
    return get_latest_per_day(combined_df.repartition(*SERIES_KEY))


def _compute_window_measures(current_sales: DataFrame) -> DataFrame:
    measures = sales_measures(
        "total_sales",
        "max_price",
        "prev_day_sales_lag",
        "last_3_day_avg",
        "cumulative_mean",
    )
    measures_df = DAILY_SERIES.measure_short(current_sales, **measures)
    return measures_df.withColumnRenamed("prev_day_sales_lag", "prev_qty")
