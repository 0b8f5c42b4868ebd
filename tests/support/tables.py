"""Helpers for writing and reading input tables without Spark."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.sources.datasets import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_parquet_file(folder, table_name, rows):
    """Append row tuples to an input table as a new Parquet file."""
    fields = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    directory = Path(table_path(folder, table_name))
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / f"part-{len(list(directory.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, files=1, **tables):
    """Write each table's rows round-robin across `files` Parquet files and return the folder."""
    for table_name, rows in tables.items():
        for file_index in range(files):
            add_parquet_file(folder, table_name, rows[file_index::files])
    return str(folder)


def make_line_rows(*files):
    """Build line table rows from lists of lines, naming the files 0.csv, 1.csv and so on."""
    records = [
        (f"{file_index}.csv", line_no, line)
        for file_index, lines in enumerate(files)
        for line_no, line in enumerate(lines, start=1)
    ]
    return [(line_id, *record) for line_id, record in enumerate(records, start=1)]


def read_rows(folder, table_name):
    """Read an input table as a list of dictionaries."""
    return pq.read_table(table_path(folder, table_name)).to_pylist()


def run_sql(folder, sql):
    """Run a DuckDB query over the input tables in `folder` and return an Arrow table."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(table_path(folder, table_name))
            if path.exists():
                # Copy the data into DuckDB because Parquet statistics ignore NaN.
                conn.from_arrow(pq.read_table(path)).create(table_name)
        return conn.sql(sql).to_arrow_table()
