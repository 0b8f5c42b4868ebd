"""Test CSV ingestion from raw files and from line tables."""

import csv
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.core.literals import (
    to_struct_type,
    create_literal_df,
    create_sequence_df,
)
from tallymill.core.settings import overridden
from tallymill.functions.cells import parse_cell, split_cells
from tallymill.plans.sales.queries import csv_scan_inferred
from tallymill.plans.sales.series import DELIVERY_SCHEMA
from tallymill.sources.csv import read_input, read_lines, scan_inferred, scan_typed
from tallymill.sources.datasets import table_path
from tallymill.sources.formats import FORMATS, read_as, write_as
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import make_line_rows, write_tables

# Synthetic files with intentionally malformed cells.
FILES = {
    "a.csv": [
        "name,count,share",
        "Ann,007,0.5",
        "",
        '"Lee, ""Bo""", 3, 2e1 ',
        "   ",
        "Cy,1.5",
    ],
    "b.csv": ["share,other", '"",2147483648,NaN,extra', " Di ,-4,12d"],
}


@pytest.fixture
def files(tmp_path):
    (tmp_path / "csv").mkdir()
    for name, lines in FILES.items():
        (tmp_path / "csv" / name).write_text("\n".join(lines) + "\n")
    return str(tmp_path / "csv")


@pytest.fixture
def both_forms(tmp_path):
    """Provide a writer that saves line lists as CSV files and a line table, returning both paths."""

    def write_inputs(*files):
        (tmp_path / "both").mkdir()
        for file_index, lines in enumerate(files):
            (tmp_path / "both" / f"{file_index}.csv").write_text(
                "\n".join(lines) + "\n"
            )
        write_tables(tmp_path, sales_csv_lines=make_line_rows(*files))
        return str(tmp_path / "both"), table_path(tmp_path, "sales_csv_lines")

    return write_inputs


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é'), min_size=1, max_size=5), min_size=20, max_size=40
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = create_sequence_df(spark, buffer.getvalue().splitlines())
    assert [
        cells
        for (cells,) in collect_tuples(lines_df.select(split_cells(F.col("value"))))
    ] == records


def test_split_cells_preserves_very_long_quoted_cell(spark):
    lines_df = create_sequence_df(spark, ['a,"' + 'x,""' * 100_000 + '",b'])
    assert collect_tuples(lines_df.select(split_cells(F.col("value")))) == [
        (["a", 'x,"' * 100_000, "b"],)
    ]


@pytest.mark.parametrize(
    "type_name, good, bad",
    [
        (
            "int",
            {"+007": 7, "-2147483648": -(2**31)},
            [" 1", "1\n", "1.0", "2147483648", "٣"],
        ),
        (
            "double",
            {" 1.e1 ": 10.0, "-.5": -0.5, "NaN": math.nan, "-Inf": -math.inf},
            [" ", ".", "1d", "0x1p3", "nan", "Infinity", "\t1", "$4"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "0000-01-01"],
        ),
        ("boolean", {"TRUE": True, "false": False}, ["1", "yes", " true"]),
        ("string", {" ": " ", "NULL": "NULL"}, []),
    ],
)
def test_parse_cell_casts_strictly(spark, type_name, good, bad):
    expected = good | dict.fromkeys([*bad, "", None])
    data_type = to_struct_type(f"cell {type_name}")[0].dataType
    parsed_df = create_sequence_df(spark, expected).select(
        "value", parse_cell(F.col("value"), data_type)
    )
    assert_same_rows(parsed_df, list(expected.items()))


def test_csv_files_and_line_table_return_same_rows(spark, files, tmp_path):
    expected = [
        ("Ann", 7, 0.5),
        ('Lee, "Bo"', None, 20.0),
        ("Cy", None, None),
        (None, None, math.nan),
        (" Di ", -4, None),
    ]
    line_table_path = str(tmp_path / "lines.parquet")
    read_lines(spark, files).write.parquet(line_table_path)
    for path in (files, line_table_path):
        assert_same_rows(
            scan_typed(spark, path, "a string, `b.c` int, d double"), expected
        )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name, num_lines in (("a.csv", 3000), ("b.csv", 5)):
        (tmp_path / name).write_text("".join(f"{n}\n" for n in range(1, num_lines + 1)))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, str(tmp_path))
    expected = [(n, n, str(n)) for n in range(1, 3001)]
    expected += [(3000 + n, n, str(n)) for n in range(1, 6)]
    assert_same_rows(lines_df.select("line_id", "line_no", "line"), expected)


def test_first_line_is_header_even_if_blank(spark, both_forms):
    for path in both_forms(["", "first,1", "\t", " "], ["a,b", "a,b"]):
        expected = [("first", 1), ("\t", None), ("a", None)]
        assert_same_rows(scan_typed(spark, path, "a string, b int"), expected)


def test_schema_inference_uses_narrowest_types_and_unique_names(spark, both_forms):
    lines = [
        "id,ID,,day,flag,padded,unused,id_2,moment,huge",
        "007,1,1,2024-01-31,TRUE,1,,1d,2024-01-31 10:00:00,12345678901234567890",
        "-1,3000000000,.5,,false, ,,2,,1,beyond the header",
    ]
    for path in both_forms(lines):
        assert scan_inferred(spark, path).schema.simpleString() == (
            "struct<id:int,ID_2:bigint,_3:double,day:date,flag:boolean,padded:string,"
            "unused:string,id_2_8:string,moment:string,huge:double>"
        )
        with pytest.raises(ValueError, match="max_columns"):
            scan_inferred(spark, path, max_columns=9)


def test_columns_are_resolved_by_header_per_file(spark, both_forms):
    files = (
        ["qty,price", "1,100"],
        ["PRICE,qty", "200,2"],
        ["note,qty", "x,3"],
        ["", "4,400"],
    )
    for path in both_forms(*files):
        df = scan_inferred(spark, path)
        assert df.dtypes == [("qty", "int"), ("price", "int"), ("note", "string")]
        assert_same_rows(
            df, [(1, 100, None), (2, 200, None), (3, None, "x"), (4, 400, None)]
        )


def test_inferred_schema_matches_spark_csv_reader(spark, both_forms):
    path, _ = both_forms(
        ["a,b,c,d,e", "1,3000000000,2.5,2024-01-31,x", "007,4,,2024-02-01,2"]
    )
    expected_df = spark.read.csv(path, header=True, inferSchema=True)
    assert scan_inferred(spark, path).schema == expected_df.schema


@pytest.mark.parametrize("file_format", FORMATS)
def test_table_round_trips_regardless_of_path_extension(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " ",
        ' "a", \\"b\\ ',
        '""',
        "x\ny\r\nz\r",
        "\n",
        "#",
        "NULL",
        "\\N",
        "text",
    ]
    texts += ["e\u0301 é\t\x00", "\ufeff"]
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324]
    rows = [(text, number, text) for text in texts for number in numbers] * 2
    schema = "text string, number double, last string"
    path = str(tmp_path / {"csv": "table.parquet", "parquet": "table.csv"}[file_format])
    write_as(create_literal_df(spark, rows, schema), path, file_format)
    for read_format in (file_format, None):
        assert_same_rows(read_as(spark, path, read_format, schema), rows, tolerance=0)


def test_format_is_explicit_or_detected_from_content(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/plain")
    (tmp_path / "windows").write_bytes(b"id\r\n1\r\n")
    assert read_input(spark, f"{tmp_path}/plain").count() == 3
    assert collect_tuples(read_as(spark, f"{tmp_path}/windows", "csv", "id int")) == [
        (1,)
    ]
    with pytest.raises(ValueError, match="Unknown format 'xlsx'"):
        read_input(spark, f"{tmp_path}/plain", "xlsx")


def test_sales_rows_match_with_inferred_and_explicit_schemas(spark, sample_folder):
    explicit_df = scan_typed(
        spark, table_path(sample_folder, "sales_csv_lines"), DELIVERY_SCHEMA
    )
    inferred_df = csv_scan_inferred(spark, sample_folder)
    assert inferred_df.columns == explicit_df.columns
    assert_same_rows(inferred_df, explicit_df)
