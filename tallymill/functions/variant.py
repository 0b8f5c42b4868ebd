"""Helpers for extracting values from VARIANT documents.

Paths look like ``$.user.hobbies[0]``: keys are case-sensitive and indexes are zero-based.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType


def extract_text(
    document: Column | str, path: str, default: str | None = None
) -> Column:
    """Extract a value as text. Non-strings are serialized as compact JSON with sorted keys.

    A missing path and a JSON null both return ``default``; `get_field_status` distinguishes them.
    """
    text = F.try_variant_get(document, path, "string")
    return text if default is None else F.coalesce(text, F.lit(default))


def extract_integer(document: Column | str, path: str) -> Column:
    """Extract a 32-bit int from a number (truncated toward zero) or integer string; else null."""
    return extract_typed(document, path, "int")


def extract_typed(
    document: Column | str, path: str, data_type: str, strict: bool = False
) -> Column:
    """Extract a value and cast it to a SQL type. A missing path or JSON null returns null.

    A failed cast also returns null, or fails the job if ``strict``.
    """
    value = F.try_variant_get(document, path, data_type)
    text = extract_text(document, path)
    if isinstance(DataType.fromDDL(data_type), NumericType):
        # The cast alone would turn true and false into 1 and 0.
        value = F.when(~text.isin("true", "false"), value)
    if not strict:
        return value
    cast_error = F.raise_error(
        F.concat(F.lit(f"Can't read {path} as {data_type}: "), text)
    )
    return F.coalesce(value, F.when(text.isNotNull(), cast_error))


def get_cast_status(
    document: Column | str, path: str, data_type: str, strict: bool = False
) -> Column:
    """Return the outcome of `extract_typed`: ``cast``, ``absent`` or ``impossible``."""
    return (
        F.when(extract_typed(document, path, data_type, strict).isNotNull(), "cast")
        .when(extract_text(document, path).isNull(), "absent")
        .otherwise("impossible")
    )


def extract_variant(document: Column | str, path: str) -> Column:
    """Extract a variant. Only a missing path returns SQL null; a JSON null is preserved."""
    return F.try_variant_get(document, path, "variant")


def extract_array(document: Column | str, path: str = "$") -> Column:
    """Extract an array of variants, or null if the value is not an array."""
    return F.try_variant_get(document, path, "array<variant>")


def extract_map(document: Column | str, path: str = "$") -> Column:
    """Extract an object as a map of variants, or null if the value is not an object."""
    return F.try_variant_get(document, path, "map<string,variant>")


def extract_strings(document: Column | str, path: str) -> Column:
    """Extract an array's JSON string elements, or null if the value is not an array."""
    strings = F.filter(
        extract_array(document, path), lambda value: get_json_type(value) == "string"
    )
    return strings.cast("array<string>")


def get_sql_type(value: Column) -> Column:
    """Return a variant's top-level SQL type without parameters, such as OBJECT or DECIMAL."""
    return F.regexp_extract(F.schema_of_variant(value), r"\A[A-Z]+", 0)


def get_json_type(value: Column) -> Column:
    """Return a variant's JSON type name: object, array, string, number, boolean or ``"null"``."""
    sql_to_json_type = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    type_map = F.map_from_arrays(
        F.lit(list(sql_to_json_type)), F.lit(list(sql_to_json_type.values()))
    )
    return F.try_element_at(type_map, get_sql_type(value))


def get_field_status(document: Column | str, path: str) -> Column:
    """Classify a string field as missing, json_null, empty, given or other (not a string)."""
    json_type = get_json_type(extract_variant(document, path))
    return (
        F.when(json_type.isNull(), "missing")
        .when(json_type == "null", "json_null")
        .when(json_type != "string", "other")
        .when(extract_text(document, path) == "", "empty")
        .otherwise("given")
    )
