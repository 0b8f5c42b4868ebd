"""Read and write tables in an explicit or auto-detected file format."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.core.filesystem import read_first_bytes

CSV, PARQUET = FORMATS = ("csv", "parquet")

_PARQUET_MAGIC = b"PAR1"
_MAX_HEADER_LENGTH = 1 << 20

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def resolve_format(
    spark: SparkSession, path: str, file_format: str | None = None
) -> str:
    """Return ``file_format`` if given, otherwise detect it from the first file's magic bytes.

    Falls back to the file extension only if the path has no data yet.
    """
    if file_format is not None:
        if file_format not in FORMATS:
            raise ValueError(
                f"Unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
            )
        return file_format
    if magic_bytes := read_first_bytes(spark, path, len(_PARQUET_MAGIC)):
        return PARQUET if magic_bytes == _PARQUET_MAGIC else CSV
    return PARQUET if str(path).rstrip("/").endswith(".parquet") else CSV


def write_as(df: DataFrame, path: str, file_format: str) -> None:
    """Write a DataFrame to a new directory so that it round-trips exactly through `read_as`.

    CSV files include a header and encode null as an empty field and the empty string as ``""``.
    Nulls in a single-column table raise an error: they would be blank lines, which readers skip.
    """
    if resolve_format(df.sparkSession, path, file_format) == PARQUET:
        df.write.parquet(path)
        return
    if len(df.columns) == 1 and not df.where(df[0].isNull()).isEmpty():
        raise ValueError("CSV can't hold the nulls of a table with one column")
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path)


def read_as(
    spark: SparkSession, path: str, file_format: str | None, schema: StructType | str
) -> DataFrame:
    """Read a stored table with a declared schema; see `resolve_format` for format detection.

    Unlike the raw feeds read by `tallymill.sources.csv`, a CSV table may have line breaks in
    quoted cells, and a type mismatch fails the job. CSV files are not split across tasks.
    """
    reader = spark.read.schema(schema)
    if resolve_format(spark, path, file_format) == PARQUET:
        return reader.parquet(path)
    header = read_first_bytes(spark, path, _MAX_HEADER_LENGTH).partition(b"\n")[0]
    # Spark's line ending auto-detection would also normalize line breaks inside cells.
    line_sep_option = {} if header.endswith(b"\r") else {"lineSep": "\n"}
    # Spark reads an unquoted empty cell as nullValue, so it must not collide with real data.
    reader.options(
        **_CSV_OPTIONS, **line_sep_option, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, mode="FAILFAST")
