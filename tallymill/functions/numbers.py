"""Strict parsing of numeric strings.

Spark's casts are lenient: they accept ``12d``, ``0x1p3`` and ``infinity``, and strip control
characters. These functions validate the format first, so such values are treated as malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?\d+\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# CSV representations of non-finite doubles.
NON_FINITE_LITERALS = ("NaN", "Inf", "-Inf")


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value.cast("double")) < float("inf")


def is_integer_text(text: Column) -> Column:
    """Check whether the entire string is an optional sign followed by digits."""
    return text.rlike(_INTEGER)


def is_decimal_text(text: Column) -> Column:
    """Check whether the entire string is a number in decimal or scientific notation."""
    return text.rlike(_DECIMAL)


def parse_integer(text: Column, type_name: str = "int") -> Column:
    """Parse an integer, returning null if it is malformed or overflows the type."""
    return F.when(is_integer_text(text), text.try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """Parse a numeric string as a double, ignoring surrounding spaces; null if malformed."""
    return F.when(is_decimal_text(F.trim(text)), text.try_cast("double"))


def parse_double(text: Column) -> Column:
    """Like `parse_decimal`, but also accept ``NaN``, ``Inf`` and ``-Inf``."""
    is_valid = is_decimal_text(F.trim(text)) | text.isin(*NON_FINITE_LITERALS)
    return F.when(is_valid, text.try_cast("double"))
