"""The named results of a job."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame


class LazyReport(Mapping[str, DataFrame]):
    """Results of which some are given as functions, because building them already runs jobs.

    Such a result is built when it is first asked for.
    """

    def __init__(self, parts: Mapping[str, DataFrame | Callable[[], DataFrame]]):
        self._parts = {
            key: cache(part) if callable(part) else part for key, part in parts.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        part = self._parts[name]
        return part() if callable(part) else part

    def __iter__(self) -> Iterator[str]:
        return iter(self._parts)

    def __len__(self) -> int:
        return len(self._parts)
