"""Date parsing that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept signed years, year zero and years of up to seven digits.
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_LOOSE_DATE = r"(?s)\A *(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*)?)?)? *\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in exact ``yyyy-mm-dd`` format, returning null otherwise."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_loose_date(text: Column, strict: bool = False) -> Column:
    """Parse a valid ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` date, ignoring surrounding spaces.

    A time after a full date is ignored, and a missing month or day defaults to 1. Any other
    text returns null, or fails the job if ``strict``. Null input always returns null.
    """
    parsed_date = F.when(text.rlike(_LOOSE_DATE), text.try_cast("date"))
    if not strict:
        return parsed_date
    parse_error = F.raise_error(F.concat(F.lit("Malformed date: '"), text, F.lit("'")))
    return F.when(text.isNotNull(), F.coalesce(parsed_date, parse_error))
