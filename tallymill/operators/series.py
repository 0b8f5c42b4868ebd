"""Skew-aware window measures over series of any length.

Spark evaluates each window partition in one task. That is the best plan for typical series,
so they use a standard window. A series that is too long for one task is split into chunks,
each with just the overlap rows and carry-in aggregates needed to produce identical results.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.core import settings
from tallymill.core.scratch import materialize
from tallymill.functions.columns import column_named
from tallymill.operators.joins import lookup_join
from tallymill.operators.measures import (
    CumulativeMeasure,
    Measure,
    BoundedMeasure,
    MergeableAggregate,
    FrameEnd,
)
from tallymill.operators.ordering import Order, with_global_row_number
from tallymill.operators.skew import find_hot_keys


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` (including null keys) and sorted by ``order``.

    Without keys, the whole table is one series. Column names in ``order`` sort ascending with nulls
    first. For `FrameEnd.TIES` measures, the first entry of ``order`` must be a column name.
    """

    keys: Sequence[str]
    order: Order

    @property
    def window(self) -> WindowSpec:
        """The standard Spark window specification for the series."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def measure(self, rows: DataFrame, /, **measures: Measure) -> DataFrame:
        """Add one column per measure, for series of any length.

        The input is scanned eagerly to detect hot keys, so materialize it if it is expensive.
        """
        if conflicting_names := measures.keys() & rows.columns:
            raise ValueError(
                f"Measures need new column names, not {sorted(conflicting_names)}"
            )
        hot_keys = find_hot_keys(rows, self.keys)
        if hot_keys is None:
            return self.measure_short(self._gathered(rows), **measures)
        non_hot_df, hot_df = hot_keys.split(rows)
        tie_measures, row_measures = _split_tie_measures(measures)
        if tie_measures:
            hot_df = self._measure_ties(hot_df, tie_measures)
        if row_measures:
            hot_df = self._measure_chunks(hot_df, row_measures, hot_keys.piece_rows)
        return self.measure_short(self._gathered(non_hot_df), **measures).unionByName(
            hot_df
        )

    def measure_short(self, rows: DataFrame, /, **measures: Measure) -> DataFrame:
        """Add one column per measure, for series of bounded length such as one row per day.

        All measures share one shuffle and one sort.
        """
        tie_measures, row_measures = _split_tie_measures(measures)
        # Evaluate row frames first so the range frames for ties can reuse their full sort.
        columns = {
            name: self._column(measure)
            for name, measure in (row_measures | tie_measures).items()
        }
        return _select_output_columns(rows.withColumns(columns), rows, measures)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Repartition by key first, as a window's own shuffle would include the aggregate inputs."""
        return rows.repartition(*self.keys) if self.keys else rows

    def _measure_ties(
        self, rows: DataFrame, measures: Mapping[str, CumulativeMeasure]
    ) -> DataFrame:
        """Add `FrameEnd.TIES` measures to long series without sorting their rows.

        Tied rows have identical results, so aggregate each group of ties to one row, compute
        the measures on those rows, and join the results back.
        """
        tie_keys = [*self.keys, self.order[0]]
        totals_df = materialize(
            rows.groupBy(*tie_keys).agg(
                *(
                    agg.merge(agg.value).alias(name)
                    for name, agg in _iter_aggregates(measures)
                )
            )
        )
        group_measures = {
            name: replace(measure, through=FrameEnd.CURRENT_ROW)
            for name, measure in _bind_aggregate_columns(measures).items()
        }
        result_df = Series(self.keys, self.order[:1]).measure(
            totals_df, **group_measures
        )
        return lookup_join(rows, result_df.select(*tie_keys, *measures), tie_keys)

    def _measure_chunks(
        self, rows: DataFrame, measures: Mapping[str, Measure], chunk_size: int
    ) -> DataFrame:
        """Compute measures over long series in chunks, each containing three kinds of rows.

        * The chunk's original rows, which are the only ones returned.
        * Overlap rows copied from both adjacent chunks, for each `BoundedMeasure`.
          Their aggregate columns are null, so a `CumulativeMeasure` ignores them.
        * One carry-in row aggregating all preceding chunks, for each `CumulativeMeasure`.
          Its data columns are null, so a `BoundedMeasure` ignores it.
        """
        overlap = max(
            (m.reach for m in measures.values() if isinstance(m, BoundedMeasure)),
            default=0,
        )
        aggregates = dict(_iter_aggregates(measures))

        def get_chunk_id(offset: int) -> Column:
            return F.expr(f"int((_position + {offset}) div {max(chunk_size, overlap)})")

        numbered_df = with_global_row_number(
            rows, [*self.keys, *self.order], "_position"
        )
        chunked_df = numbered_df.withColumns(
            {"_chunk": get_chunk_id(0), "_own": F.lit(True)}
        )
        combined_df = chunked_df
        if overlap:
            overlap_df = numbered_df.withColumn(
                "_chunk",
                F.explode(F.array(get_chunk_id(-overlap), get_chunk_id(overlap))),
            ).where(F.col("_chunk") != get_chunk_id(0))
            combined_df = combined_df.unionByName(overlap_df, allowMissingColumns=True)
        if aggregates:
            combined_df = combined_df.unionByName(
                self._opening_rows(chunked_df, aggregates), allowMissingColumns=True
            )
        # Partition directly by chunk ID to avoid hash collisions and AQE partition coalescing.
        partitioned_df = combined_df.repartitionById(
            settings.get_shuffle_partitions(rows.sparkSession), "_chunk"
        )
        # Compute aggregate inputs for the original rows after repartitioning to reduce shuffle size.
        is_original = F.col("_own")
        window_input_df = partitioned_df.withColumns(
            {
                name: F.when(is_original, agg.value).otherwise(F.col(name))
                for name, agg in aggregates.items()
            }
        )
        chunk_series = Series([*self.keys, "_chunk"], ["_position"])
        result_df = chunk_series.measure_short(
            window_input_df, **_bind_aggregate_columns(measures)
        )
        return _select_output_columns(result_df.where(is_original), rows, measures)

    def _opening_rows(
        self, chunked_df: DataFrame, aggregates: Mapping[str, MergeableAggregate]
    ) -> DataFrame:
        """Aggregate preceding chunks into one carry-in row per chunk. Its null position sorts first."""
        totals_df = chunked_df.groupBy(*self.keys, "_chunk").agg(
            *(agg.merge(agg.value).alias(name) for name, agg in aggregates.items())
        )
        preceding_frame = Series(self.keys, ["_chunk"])._frame(FrameEnd.PREVIOUS_ROW)
        return totals_df.withColumns(
            {
                name: agg.merge(F.col(name)).over(preceding_frame)
                for name, agg in aggregates.items()
            }
        )

    def _column(self, measure: Measure) -> Column:
        if isinstance(measure, BoundedMeasure):
            return measure.over(self.window)
        frame = self._frame(measure.through)
        return measure.finish(
            *(agg.merge(agg.value).over(frame) for agg in measure.tallies)
        )

    def _frame(self, frame_end: FrameEnd) -> WindowSpec:
        if frame_end is FrameEnd.TIES:
            tie_window = Series(self.keys, self.order[:1]).window
            return tie_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        upper_bound = -1 if frame_end is FrameEnd.PREVIOUS_ROW else Window.currentRow
        return self.window.rowsBetween(Window.unboundedPreceding, upper_bound)


def _split_tie_measures(
    measures: Mapping[str, Measure],
) -> tuple[dict[str, CumulativeMeasure], dict[str, Measure]]:
    tie_measures = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, CumulativeMeasure) and measure.through is FrameEnd.TIES
    }
    return tie_measures, {
        name: measure for name, measure in measures.items() if name not in tie_measures
    }


def _iter_aggregates(
    measures: Mapping[str, Measure],
) -> Iterator[tuple[str, MergeableAggregate]]:
    """Yield (temporary column name, aggregate) pairs for all cumulative measures."""
    for name, measure in measures.items():
        if isinstance(measure, CumulativeMeasure):
            for index, agg in enumerate(measure.tallies):
                yield f"_{name}_tally{index}", agg


def _bind_aggregate_columns(measures: Mapping[str, Measure]) -> dict[str, Measure]:
    """Return the measures bound to the temporary columns named by `_iter_aggregates`."""
    bound_measures = dict(measures)
    for name, measure in measures.items():
        if isinstance(measure, CumulativeMeasure):
            aggregates = [
                MergeableAggregate(agg.merge, F.col(column))
                for column, agg in _iter_aggregates({name: measure})
            ]
            bound_measures[name] = replace(measure, tallies=aggregates)
    return bound_measures


def _select_output_columns(
    result_df: DataFrame, rows: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Select the input columns followed by the measures, dropping temporary columns."""
    return result_df.select(
        *map(column_named, dict.fromkeys([*rows.columns, *measures]))
    )
