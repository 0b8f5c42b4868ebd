"""Window measure definitions for ordered series of rows.

A measure is either a `BoundedMeasure` or a `CumulativeMeasure`. The type tells `Series.measure`
what data each chunk of a long series needs from the other chunks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


class FrameEnd(Enum):
    """The inclusive upper bound of a cumulative measure's window frame."""

    PREVIOUS_ROW = auto()
    CURRENT_ROW = auto()
    TIES = auto()
    """The last row tied with the current row on the series' first ordering column."""


@dataclass(frozen=True)
class BoundedMeasure:
    """A window measure over rows at most ``reach`` positions from the current row.

    It must treat an all-null row beyond the series boundary the same as a missing row.
    """

    over: Callable[[WindowSpec], Column]
    reach: int


@dataclass(frozen=True)
class MergeableAggregate:
    """A per-row ``value`` and an aggregate that can also ``merge`` its own partial results."""

    merge: Callable[[Column], Column]
    value: Column


@dataclass(frozen=True)
class CumulativeMeasure:
    """An expanding-window measure: ``finish`` applied to the running aggregates in ``tallies``."""

    tallies: Sequence[MergeableAggregate]
    through: FrameEnd
    finish: Callable[..., Column] = lambda total: total


Measure = BoundedMeasure | CumulativeMeasure


def lag(column: str, offset: int = 1) -> BoundedMeasure:
    """Return the value ``offset`` rows earlier, without skipping nulls; null outside the series."""
    return BoundedMeasure(F.lag(column, offset).over, abs(offset))


def lead(column: str, offset: int = 1) -> BoundedMeasure:
    """Return the value ``offset`` rows later. A negative offset behaves like `lag`."""
    return lag(column, -offset)


def trailing_mean(column: str, window_size: int = 3) -> BoundedMeasure:
    """Average the non-null values in up to ``window_size`` preceding rows, regardless of date."""
    return BoundedMeasure(
        lambda window: F.avg(column).over(window.rowsBetween(-window_size, -1)),
        window_size,
    )


def running_total(
    column: str, frame_end: FrameEnd = FrameEnd.TIES
) -> CumulativeMeasure:
    """Return the cumulative sum of non-null values, or null if there are none."""
    return CumulativeMeasure([MergeableAggregate(F.sum, F.col(column))], frame_end)


def running_max(column: str, frame_end: FrameEnd = FrameEnd.TIES) -> CumulativeMeasure:
    """Return the cumulative maximum of non-null values, or null if there are none."""
    return CumulativeMeasure([MergeableAggregate(F.max, F.col(column))], frame_end)


def expanding_mean(
    column: str, frame_end: FrameEnd = FrameEnd.PREVIOUS_ROW
) -> CumulativeMeasure:
    """Return the cumulative mean of non-null values, or null if there are none."""
    total = MergeableAggregate(F.sum, F.col(column).cast("double"))
    count = MergeableAggregate(F.sum, F.col(column).isNotNull().cast("int"))
    return CumulativeMeasure([total, count], frame_end, F.try_divide)


def row_number() -> CumulativeMeasure:
    """Return the 1-based row number within the series."""
    return CumulativeMeasure(
        [MergeableAggregate(F.sum, F.lit(1))], FrameEnd.CURRENT_ROW
    )
