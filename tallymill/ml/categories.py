"""Index the values of a string column by frequency."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.core.scratch import materialize_and_observe
from tallymill.operators.joins import lookup_join, size_in_bytes
from tallymill.operators.measures import row_number
from tallymill.operators.series import Series


@dataclass(frozen=True)
class CategoryIndex:
    """Indexes a column's values from 0 by descending frequency, then by ascending code point.

    The indices match MLlib's ``StringIndexer``, which collects all distinct values to the driver.
    Here they stay in a ``table`` of the value, ``frequency`` and ``<column>_index``, so
    cardinality is unlimited. Each group of the ``by`` columns is indexed separately.
    ``is_small`` indicates whether the table can be broadcast, or is None if its size is unknown.
    """

    table: DataFrame
    column: str
    by: Sequence[str] = ()
    is_small: bool | None = None

    @classmethod
    def fit(cls, df: DataFrame, column: str, by: Sequence[str] = ()) -> Self:
        """Fit the index on the non-null values of ``column`` in ``df``."""
        spark = df.sparkSession
        non_null_df = df.where(F.col(column).isNotNull())
        counts_df = non_null_df.groupBy(*by, column).agg(
            F.count("*").alias("frequency")
        )
        frequencies_df, metrics = materialize_and_observe(
            counts_df, rows=F.count("*"), bytes=size_in_bytes(counts_df)
        )
        by_frequency = Series(by, [F.desc("frequency"), column])
        fits_single_task = metrics["rows"] <= settings.get_min_hot_rows(spark)
        apply_window = (
            by_frequency.measure_short if fits_single_task else by_frequency.measure
        )
        index_df = apply_window(frequencies_df, _place=row_number()).select(
            *frequencies_df.columns,
            (F.col("_place") - 1).cast("int").alias(f"{column}_index"),
        )
        can_broadcast = metrics["bytes"] <= settings.get_max_broadcast_bytes(spark)
        if can_broadcast:
            # Keep the table on the driver, since every broadcast would collect it there anyway.
            index_df = spark.createDataFrame(index_df.toArrow(), index_df.schema)
        return cls(index_df, column, by, can_broadcast)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` to batch or streaming data. Null and unseen values map to null."""
        join_keys = [*self.by, self.column]
        return lookup_join(
            df, self.table.drop("frequency"), join_keys, is_small=self.is_small
        )

    def as_stage(self, max_labels: int = 1_000_000) -> StringIndexerModel:
        """Convert an ungrouped index to a fitted MLlib stage, which holds all labels in memory."""
        index_col = f"{self.column}_index"
        index_rows = self.table.select(index_col, self.column).take(max_labels + 1)
        if self.by or len(index_rows) > max_labels:
            raise ValueError(
                f"The index of {self.column} has groups or over {max_labels} values"
            )
        labels = [label for _, label in sorted(index_rows)]
        return StringIndexerModel.from_labels(
            labels, inputCol=self.column, outputCol=index_col
        )
