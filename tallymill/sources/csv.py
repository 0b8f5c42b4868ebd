"""Readers for CSV deliveries with header rows.

Every function that takes a path accepts both input formats:

* CSV files: a single file, a directory or a glob.
* A line table: Parquet with one row per line of each file, and the columns ``line_id``
  (increasing in delivery order), ``file_name``, ``line_no`` (1-based) and ``line``.

The format is detected from file content unless ``file_format`` is ``csv`` or ``parquet``. CSV files
are first converted to a line table, so both formats yield the same rows and types.
Line 1 of each file is its header, and blank lines are skipped. Multiline records are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.core.literals import to_struct_type
from tallymill.core.scratch import materialize
from tallymill.functions.cells import (
    compatible_type_mask,
    narrowest_type,
    parse_cells,
    split_cells,
)
from tallymill.functions.columns import quoted
from tallymill.operators.joins import lookup_join
from tallymill.operators.layout import compute_once, ensure_parallelism
from tallymill.operators.measures import FrameEnd, running_total
from tallymill.operators.series import Series
from tallymill.sources.formats import CSV, PARQUET, resolve_format

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"

# Matches the default of Spark's CSV reader, which guards against non-CSV input.
MAX_COLUMNS = 20480


def read_input(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a table of unknown schema: Parquet directly, or CSV with headers via `scan_inferred`."""
    if resolve_format(spark, path, file_format) == PARQUET:
        return spark.read.parquet(path)
    return scan_inferred(spark, path, CSV)


def scan_inferred(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Read a CSV delivery, taking column names from the headers and inferring types from the data.

    Columns are matched by each file's header, ignoring case and order; missing columns are null.
    A file with a blank header uses the first non-blank header. Empty or duplicate names are
    suffixed with their position. Raises ValueError if there are more than ``max_columns`` columns.
    """
    lines = read_lines(spark, path, file_format)
    headers = lines.where(is_header() & (F.trim("line") != ""))
    headers = materialize(
        headers.withColumn("names", _make_names_unique(split_cells(F.col("line"))))
    )
    headers = headers.withColumn(
        "keys", F.transform("names", lambda name: F.lower(name))
    )
    if (first_header := headers.orderBy("line_id").first()) is None:
        return lines.where(is_data()).select()
    files = lines.select("file_name").distinct().join(headers, "file_name", "left")
    keys = F.coalesce("keys", F.lit(first_header["keys"])).alias("keys")
    files = materialize(files.select("file_name", keys))
    records = with_cells(lines.where(is_data()))

    columns = _merge_column_schemas(
        headers, lookup_join(records, files, ["file_name"])
    ).take(max_columns + 1)
    if len(columns) > max_columns:
        raise ValueError(
            f"The headers name more than {max_columns} columns; see max_columns"
        )
    output_keys = F.lit([column.key for column in columns])
    cell_indices = F.transform(
        output_keys, lambda key: (F.array_position("keys", key) - 1).cast("int")
    )
    indexed_df = lookup_join(
        records, files.select("file_name", cell_indices.alias("places")), ["file_name"]
    )
    aligned_df = compute_once(
        indexed_df, "cells", F.transform("places", lambda i: F.get("cells", i))
    )
    schema_ddl = ", ".join(
        f"{quoted(column.name)} {column.data_type}" for column in columns
    )
    return aligned_df.select(*parse_cells("cells", to_struct_type(schema_ddl)))


def _make_names_unique(header: Column) -> Column:
    def append_unique_name(names: Column, name: Column) -> Column:
        def is_available(candidate: Column) -> Column:
            return (candidate != "") & ~F.exists(
                names, lambda existing: F.lower(existing) == F.lower(candidate)
            )

        suffix = F.concat(F.lit("_"), (F.size(names) + 1).cast("string"))
        suffixed_name = F.aggregate(
            F.array_append(names, name),
            name,
            lambda candidate, _: F.when(is_available(candidate), candidate).otherwise(
                F.concat(candidate, suffix)
            ),
        )
        return F.array_append(
            names, F.when(is_available(name), name).otherwise(suffixed_name)
        )

    return F.aggregate(header, F.array().cast("array<string>"), append_unique_name)


def _merge_column_schemas(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Return each column's ``key``, first-seen name and narrowest type, in first-seen order."""
    header_names = headers.select(
        "line_id", F.posexplode("names").alias("index", "name")
    )
    first_occurrence = F.min(F.struct("line_id", "index", "name")).alias("at")
    first_seen_df = header_names.groupBy(F.lower("name").alias("key")).agg(
        first_occurrence
    )
    cells = records.select(F.inline(F.arrays_zip("keys", "cells")).alias("key", "cell"))
    type_masks = cells.groupBy("key").agg(
        F.bit_and(compatible_type_mask(F.col("cell"))).alias("types")
    )
    columns = first_seen_df.join(type_masks, "key", "left").orderBy("at")
    return columns.select(
        "key", "at.name", narrowest_type(F.col("types")).alias("data_type")
    )


def scan_typed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str | None = None,
) -> DataFrame:
    """Read a CSV delivery with a declared schema, matching cells to columns by position.

    Every data line produces a row. Missing, empty or malformed cells become null without
    affecting the rest of the row; cells beyond the schema are ignored.
    """
    return parse_lines(read_lines(spark, path, file_format), schema)


def load_and_infer(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Materialize the rows of `scan_typed`, and infer each column's type in the same pass.

    Spark's built-in schema inference would scan all files a second time.
    """
    fields = to_struct_type(schema)
    observation = Observation()
    type_masks = F.array(
        *(compatible_type_mask(F.get("cells", index)) for index in range(len(fields)))
    )
    type_exprs = (
        narrowest_type(F.bit_and(F.get("_fits", index))).alias(name)
        for index, name in enumerate(fields.names)
    )
    records = with_cells(read_lines(spark, path, file_format).where(is_data()))
    typed_df = records.select(*parse_cells("cells", fields), type_masks.alias("_fits"))
    return (
        materialize(typed_df.observe(observation, *type_exprs).drop("_fits")),
        observation.get,
    )


def read_lines(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a delivery as a line table. For CSV files, path order defines delivery order.

    Lines are numbered within each file block on read, then offset by the line counts of the
    preceding blocks. This materializes the lines once but never shuffles them.
    """
    if resolve_format(spark, path, file_format) == PARQUET:
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    raw_lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("read_order"),
            F.col("value").alias("line"),
        )
    )
    block_key = ["file_name", "block_start"]
    blocks = raw_lines.groupBy(*block_key).agg(
        F.max("read_order").alias("last"), F.count("*").alias("n")
    )
    cumulative_count = running_total("n", FrameEnd.CURRENT_ROW)
    blocks = materialize(
        Series(block_key[:1], block_key[1:]).measure_short(
            blocks, last_no=cumulative_count
        )
    )
    blocks = materialize(
        Series([], block_key).measure(blocks, last_id=cumulative_count)
    )
    offset_from_end = F.col("last") - F.col("read_order")
    return lookup_join(raw_lines, blocks, block_key).select(
        (F.col("last_id") - offset_from_end).alias("line_id"),
        "file_name",
        (F.col("last_no") - offset_from_end).cast("int").alias("line_no"),
        "line",
    )


def is_header() -> Column:
    """Return a predicate for the header rows of a line table."""
    return F.col("line_no") == 1


def is_data() -> Column:
    """Return a predicate for the non-header, non-blank rows of a line table."""
    return ~is_header() & (F.trim("line") != "")


def with_cells(lines: DataFrame) -> DataFrame:
    """Split each line into a ``cells`` array column."""
    return compute_once(ensure_parallelism(lines), "cells", split_cells(F.col("line")))


def parse_lines(
    lines: DataFrame, schema: StructType | str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse a line table as in `scan_typed`, prepending the columns listed in ``keep``."""
    typed_cols = parse_cells("cells", to_struct_type(schema))
    return with_cells(lines.where(is_data())).select(*keep, *typed_cols)


def infer_column_types(
    lines: DataFrame, by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Infer the narrowest type that fits all values at each header position, per group of lines.

    Returns ``position`` (1-based), ``column_name``, ``value_count`` and ``inferred_type``. If a
    group spans several files, each name comes from the earliest header that has that position.
    """
    cells = with_cells(lines.where(is_header() | is_data())).select(
        *by,
        F.when(is_header(), F.col("line_id")).alias("header_id"),
        F.posexplode("cells").alias("index", "cell"),
    )
    is_header_cell = F.isnotnull("header_id")
    # Use header cells as grouping keys first, so the large aggregation has fixed-width buffers.
    partial_stats = (
        cells.withColumn(
            "types", F.when(~is_header_cell, compatible_type_mask(F.col("cell")))
        )
        .groupBy(
            *by,
            "index",
            "header_id",
            F.when(is_header_cell, F.col("cell")).alias("name"),
        )
        .agg(F.count("types").alias("values"), F.bit_and("types").alias("types"))
    )
    return (
        partial_stats.groupBy(*by, (F.col("index") + 1).alias("position"))
        .agg(
            F.min_by("name", "header_id").alias("column_name"),
            F.sum("values").alias("value_count"),
            narrowest_type(F.bit_and("types")).alias("inferred_type"),
        )
        .where(F.col("column_name").isNotNull())
    )
