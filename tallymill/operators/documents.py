"""Parse JSON strings into VARIANT documents, with a validation status for each row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.layout import compute_once

VALID = "valid"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maximum nesting depth supported by Spark's JSON parser.
_MAX_NESTING_DEPTH = 1000


def parse_documents(
    df: DataFrame, column: str, output_column: str, strict: bool = False
) -> DataFrame:
    """Parse ``column`` into the variant ``output_column`` and add a ``verdict`` status column.

    The status is the first match among ``absent`` (null), ``malformed`` (not exactly one
    JSON value), ``duplicate_key`` (in any object) and ``valid``. The variant is null unless the
    input is valid. If ``strict``, malformed JSON and duplicate keys fail the job instead.

    Spark's parser also rejects nesting over 1,000 levels, numbers over 1,000 digits and keys over
    50,000 characters. Such input can't be stored as a variant and is reported as malformed.
    """
    text = F.col(column)
    # Spark's parser stops after the first value, so it accepts '{} trailing text'. To detect this,
    # parse '[text,sentinel]': the sentinel is the second element only if the text is exactly one
    # value. Using the text's hash as the sentinel prevents the input from spoofing it.
    sentinel = F.xxhash64(text).cast("string")
    wrapped_text = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    parsed_df = compute_once(
        df, "_pair", F.from_json(wrapped_text, "array<variant>", _STRICT_JSON_OPTIONS)
    )
    unwrapped = F.when(F.get("_pair", 1).cast("string") == sentinel, F.get("_pair", 0))
    document = F.coalesce(unwrapped, _parse_at_depth_limit(text, F.try_parse_json))
    is_valid = document.isNotNull()

    # Unlike a variant, a string allows duplicate keys. Only rejected input is parsed again.
    is_well_formed = (
        F.get(F.from_json(wrapped_text, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )
    is_well_formed |= _parse_at_depth_limit(text, _values_as_text).isNotNull()
    error_reason = F.when(is_well_formed, "duplicate_key").otherwise("malformed")
    if strict:
        error = F.raise_error(F.concat(F.lit("Invalid JSON document: "), error_reason))
        parsed_df = parsed_df.where(
            F.when(text.isNull() | is_valid, True).otherwise(error)
        )
    status = (
        F.when(text.isNull(), "absent").when(is_valid, VALID).otherwise(error_reason)
    )
    return parsed_df.withColumns({output_column: document, "verdict": status}).drop(
        "_pair"
    )


def _parse_at_depth_limit(text: Column, parse: Callable[[Column], Column]) -> Column:
    """Parse an array or object that the sentinel wrapper may have pushed over the depth limit.

    The text has no trailing content if removing its last character makes it unparseable.
    """
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    may_reach_limit = (F.length(trimmed) >= 2 * _MAX_NESTING_DEPTH) & F.left(
        trimmed, F.lit(1)
    ).isin("[", "{")
    return F.when(
        may_reach_limit & parse(F.left(trimmed, F.length(trimmed) - 1)).isNull(),
        parse(trimmed),
    )


def _values_as_text(text: Column) -> Column:
    elements = F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
    members = F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)
    return F.when(text.startswith("["), elements).otherwise(F.map_values(members))
