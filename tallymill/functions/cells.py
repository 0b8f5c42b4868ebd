"""CSV line splitting, cell parsing and type inference."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tallymill.functions.dates import parse_iso_date
from tallymill.functions.numbers import (
    NON_FINITE_LITERALS,
    is_decimal_text,
    is_integer_text,
    parse_double,
    parse_integer,
)

_CELL_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*),'

# Candidate types for inference, narrowest first, each mapped to its bit in a type mask.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "boolean": 16}


def split_cells(line: Column) -> Column:
    """Split a line into an array of untrimmed cells, removing enclosing double quotes.

    Unlike ``from_csv``, this preserves the line's actual field count, so empty cells can be
    distinguished from missing ones.
    """
    raw_cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CELL_AND_COMMA))
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    content = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        cell
    )


def parse_cells(cells: Column | str, schema: StructType) -> list[Column]:
    """Parse cells by position into one named, typed column per schema field."""
    return [
        parse_cell(F.get(cells, index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, returning null if it is missing, empty or invalid."""
    match data_type.simpleString():
        case "string":
            return F.when(cell != "", cell)
        case "tinyint" | "smallint" | "int" | "bigint" as type_name:
            return parse_integer(cell, type_name)
        case "double":
            return parse_double(cell)
        case "date":
            return parse_iso_date(cell)
        case "boolean":
            return F.when(_is_boolean_text(cell), cell.try_cast("boolean"))
        case _:
            return cell.try_cast(data_type)


def _is_boolean_text(cell: Column) -> Column:
    return cell.rlike(r"(?i)\A(?:true|false)\z")


def compatible_type_mask(cell: Column) -> Column:
    """Return a bitmask of the types compatible with the cell, or null for an empty cell.

    ``bit_and`` intersects these masks, which makes type inference an ordinary aggregation.
    """

    def to_mask(*type_names: str) -> int:
        return sum(_TYPE_BITS[name] for name in type_names)

    integer_mask = (
        F.when(cell.try_cast("int").isNotNull(), to_mask("int", "bigint", "double"))
        .when(cell.try_cast("bigint").isNotNull(), to_mask("bigint", "double"))
        .otherwise(to_mask("double"))
    )
    return (
        F.when(is_integer_text(cell), integer_mask)
        .when(
            is_decimal_text(cell) | cell.isin(*NON_FINITE_LITERALS), to_mask("double")
        )
        .when(parse_iso_date(cell).isNotNull(), to_mask("date"))
        .when(_is_boolean_text(cell), to_mask("boolean"))
        .when(cell != "", to_mask())
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type name in a `compatible_type_mask`, defaulting to ``string``."""
    candidates = [
        F.when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))
