"""End-to-end tests for CLI jobs, plus tests for order-sensitive queries.

All input files are synthetic.
"""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallymill import cli
from tallymill.plans.cases import queries as cases
from tallymill.plans.cases.analysis import explore_cases
from tallymill.plans.people import queries as people
from tallymill.registry import all_queries
from tallymill.sources.catalog import unique_table_name
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import read_rows


@pytest.fixture
def text_file(tmp_path):
    def write_lines(name, *lines):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        return str(tmp_path / name)

    return write_lines


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        output_dir = tmp_path / "output"
        cli.main([*map(str, args), "--output", str(output_dir)])
        # PyArrow reads part files in filename order, which preserves the sort order.
        return {
            table_dir.name: collect_tuples(pq.read_table(table_dir))
            for table_dir in output_dir.iterdir()
        }

    return run_command


def test_list_command_prints_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


def test_query_command_prints_result_without_output_path(spark, awkward_folder, capsys):
    cli.main(["query", "row_count", awkward_folder])
    assert (
        f"{len(read_rows(awkward_folder, 'housing_blocks'))}|"
        in capsys.readouterr().out
    )


def test_sales_report(run, text_file, caplog):
    path = text_file(
        "sales.csv",
        "store,product,day,qty,rev,price",
        "07,5,2024-01-02,6,60,9",
        "07,5,2024-01-01,2,20,10",
        "07,5,2024-01-09,n/a,0,12",
        "08,5,2024-01-01,1,10,10",
    )
    report = run("sales-report", path, "--store-code", "07", "--series", "07", "005")
    assert len(report.pop("all_measures")) == 4
    assert sorted(report.pop("type_differences")) == [
        ("product_code", "int", "bigint"),
        ("sales_qty", "string", "int"),
        ("sales_rev", "int", "double"),
        ("store_code", "int", "string"),
    ]
    assert {
        name: [row[-1] for row in sorted(rows)] for name, rows in report.items()
    } == {
        "running_total": [2, 8, 8],
        "running_top_price": [10, 10, 12],
        "previous_sale": [None, 2, 6],
        "trailing_mean": [None, 2.0, 4.0],
        "cumulative_mean": [None, 2.0, 4.0],
    }
    assert caplog.messages == [
        "sales_qty reads as string; its cells that aren't int are null"
    ]


def test_case_exploration(spark, run, text_file):
    path = text_file(
        "cases.csv",
        "location,date,new_cases",
        "Isle,2023-01-02,3",
        "Isle,2023-01-03,",
        "Vale,,5",
    )
    report = run("explore-cases", path, "--location", "Isle", "--date-column", "date")
    assert [dtype for _, _, dtype, _ in sorted(report["schema"])] == [
        "string",
        "date",
        "int",
    ]
    assert [row[-1] for row in sorted(report["latest_rows"])] == [
        date(2023, 1, d) for d in (3, 2)
    ]
    assert_same_rows(report["location_totals"], [("Vale", 1, 5), ("Isle", 2, 3)])
    assert_same_rows(report["reports_per_location"], [("Vale", 1), ("Isle", 2)])
    assert (
        len(report["statistics"]) == len(report["dates"]) == len(report["preview"]) == 3
    )
    explore_cases(spark, path, date_column="date")
    assert spark.table("case_reports").count() == 3


def test_housing_profile(run, text_file):
    path = text_file("blocks.csv", "rooms,age", "4,10", "4,20", *[",7"] * 5)
    report = run(
        "profile-housing", path, "--rooms-column", "rooms", "--age-column", "age"
    )
    assert (report["row_count"], report["null_counts"]) == ([(7,)], [(5, 0)])
    assert_same_rows(report["room_counts"], [(4,), (None,)])
    assert_same_rows(report["age_by_rooms"], [(4, 30), (None, 35)])
    assert len(report["preview"]) == 5


def test_age_report(run, text_file):
    report = run(
        "age-report", text_file("people.csv", "Name,Age", "Ann,31", "Bo,30", "Cy,")
    )
    assert report["older"] == [("Ann", 31)]
    assert report["youngest_first"] == [("Cy", None), ("Bo", 30), ("Ann", 31)]
    assert report["oldest_first"] == report["youngest_first"][::-1]


def test_jobs_report(run, text_file):
    people_path = text_file("people.csv", "Name,Age", "Ann,31", ",29", "Cy,")
    jobs_path = text_file(
        "jobs.csv", "Name,Job", "Ann,Cook", "Ann,", "ann,Pilot", ",Clerk"
    )
    expected = {
        "older": [("Ann", 31)],
        "younger": [(None, 29)],
        "head_counts": [(31, 1), (29, 1), (None, 1)],
        "with_jobs": [("Ann", 31, "Cook"), ("Ann", 31, None)],
        "complete": [("Ann", 31)],
        "known_age": [("Ann", 31), (None, 29)],
        "ages_filled": [("Ann", 31), (None, 29), ("Cy", 0)],
        "all_filled": [("Ann", 31), ("Unknown", 29), ("Cy", 0)],
        "ranked": [("Ann", 31, 3), (None, 29, 2), ("Cy", None, 1)],
    }
    report = run("jobs-report", people_path, jobs_path)
    assert report.keys() == expected.keys()
    for name, rows in expected.items():
        assert_same_rows(report[name], rows)


def test_profile_load(spark, run, text_file, tmp_path):
    path = text_file(
        "docs.csv", "id,json_str", '1,"{""user"": {""age"": 44}, ""tags"": [1, 2]}"'
    )
    report = run(
        "load-profiles", path, unique_table_name(spark, "cli"), tmp_path / "quarantine"
    )
    assert report == {
        "profiles": [(1, None, 44, None, None, None, "2", "No email provided")]
    }


def test_word_count(run, text_file, tmp_path):
    report = run(
        "count-words", text_file("lines.txt", "to be", "or not to be"), tmp_path / "job"
    )
    assert_same_rows(report["counts"], [("to", 2), ("be", 2), ("or", 1), ("not", 1)])


def test_churn_prediction(run, text_file):
    lines = [
        f"C{n},{n},Yes,Rolling,No,Card,{n % 7},{n % 5},-,{int(n < 20)}"
        for n in range(40)
    ]
    report = run(
        "predict-churn", text_file("churn.csv", "header", *lines, "C99,incomplete")
    )
    assert report["roc_auc"] == [(20, 20, 1.0)]
    assert [row[1] for row in report["scores"]] == [row[-1] for row in report["scores"]]
    assert len(report["coefficients"]) == 5


def nulls_lowest(value):
    return (value is not None, value or 0)


@pytest.mark.parametrize(
    "query, descending",
    [(people.sort_ascending, False), (people.sort_descending, True)],
)
def test_people_are_sorted_by_age_with_sequential_row_numbers(
    spark, folder, query, descending
):
    rows = collect_tuples(query(spark, folder))
    row_numbers, _, ages = map(list, zip(*rows))
    assert row_numbers == list(range(1, len(rows) + 1))
    assert ages == sorted(ages, key=nulls_lowest, reverse=descending)
    source_rows = [tuple(person.values()) for person in read_rows(folder, "people")]
    assert_same_rows([row[1:] for row in rows], source_rows)


def test_report_summaries_are_sorted(spark, folder):
    ages = [age for age, _ in collect_tuples(people.people_age_report(spark, folder))]
    assert ages == sorted(ages, key=nulls_lowest)
    totals = [
        total
        for *_, total in collect_tuples(cases.case_exploration_report(spark, folder))
    ]
    assert totals == sorted(totals, key=nulls_lowest, reverse=True)


def test_sort_handles_empty_input(spark, empty_folder):
    assert collect_tuples(people.sort_ascending(spark, empty_folder)) == []


def test_repartition_creates_four_balanced_partitions(spark, sample_folder):
    partitions = people.repartition_table(spark, sample_folder).rdd.glom().collect()
    source_rows = [
        tuple(person.values()) for person in read_rows(sample_folder, "people")
    ]
    assert [{row.partition_no for row in rows} for rows in partitions] == [
        {0},
        {1},
        {2},
        {3},
    ]
    assert all(0.2 <= len(rows) / len(source_rows) <= 0.3 for rows in partitions)
    assert_same_rows([row[:2] for rows in partitions for row in rows], source_rows)


def test_limit_rows_returns_twenty_source_rows(spark, folder):
    source_counts = Counter(
        repr(tuple(row.values())) for row in read_rows(folder, "case_reports")
    )
    preview_counts = Counter(map(repr, collect_tuples(cases.limit_rows(spark, folder))))
    assert preview_counts.total() == 20 and preview_counts <= source_counts


def test_strict_date_parsing_rejects_malformed_text_but_accepts_null(
    spark, awkward_folder
):
    parsed_df = cases.parse_date(spark, awkward_folder, strict=True)
    assert collect_tuples(
        parsed_df.where("report_date IS NULL OR report_date = '2023'")
    )
    with pytest.raises(Exception, match="Malformed date"):
        parsed_df.collect()
