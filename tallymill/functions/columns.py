"""Helpers for referencing columns by name."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the top-level column with this exact name; dots don't access struct fields."""
    return F.col(quoted(name))


def all_not_null(column_names: Sequence[str]) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this allows filter pushdown."""
    return reduce(and_, map(F.isnotnull, column_names))
