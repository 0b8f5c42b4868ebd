"""Command-line interface: run a query or an end-to-end job, and show or write its results."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.core.scratch import workspace
from tallymill.core.session import build_session
from tallymill.plans.cases.analysis import FOCUS_LOCATION, explore_cases
from tallymill.plans.churn.model import predict_churn
from tallymill.plans.housing.profile import profile_housing
from tallymill.plans.people.reports import AGE_THRESHOLD, age_report, jobs_report
from tallymill.plans.profiles.tables import (
    TABLE_PROPERTIES,
    load_profiles,
    read_profile_fields,
)
from tallymill.plans.sales.report import FOCUS_SERIES, FOCUS_STORE, sales_report
from tallymill.registry import all_queries
from tallymill.sources.catalog import CatalogTable
from tallymill.sources.csv import read_input
from tallymill.sources.formats import FORMATS
from tallymill.streaming.sources import stream_text
from tallymill.streaming.words import start_word_count

Report = Mapping[str, DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, query in all_queries().items():
            print(f"{name:26}{_summary(query)}")
        return
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    job = options.pop("job")
    output = options.pop("output")
    spark = build_session(f"tallymill {command}")
    with workspace(spark):
        for name, df in job(spark, **options).items():
            if output:
                df.write.parquet(f"{output}/{name}")
            else:
                print(name)
                df.show(truncate=60)


def _run_query(spark: SparkSession, name: str, folder: str) -> Report:
    """Run one of the listed queries over a folder of input tables."""
    return {name: all_queries()[name](spark, folder)}


def _build_age_report(
    spark: SparkSession, people: str, bound: int, file_format: str | None
) -> Report:
    """List, filter, count and sort people by age."""
    return age_report(read_input(spark, people, file_format), bound)


def _build_jobs_report(
    spark: SparkSession, people: str, jobs: str, bound: int, file_format: str | None
) -> Report:
    """Query people and their jobs in SQL, and clean and rank the people."""
    return jobs_report(
        *(read_input(spark, path, file_format) for path in (people, jobs)), bound
    )


def _load_profiles(
    spark: SparkSession,
    path: str,
    table: str,
    quarantine: str,
    location: str | None,
    provider: str,
    file_format: str | None,
) -> Report:
    """Append JSON profiles to a catalog table and read their fields back."""
    target = CatalogTable(spark, table, location, provider, TABLE_PROPERTIES)
    load_profiles(read_input(spark, path, file_format), target, quarantine)
    return {"profiles": read_profile_fields(target)}


def _count_words(spark: SparkSession, path: str, folder: str, follow: bool) -> Report:
    """Count the words of a stream of text files, resuming from the state in a folder."""
    return {
        "counts": start_word_count(
            stream_text(spark, path), folder, drain=not follow
        ).wait()
    }


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("`", "")


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser. Each subcommand's argument names match its job's parameter names."""
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries and what each returns.")

    def add_command(
        name: str, job: Callable[..., Report], *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_summary(job), description=_summary(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output", help="store each result as Parquet below this folder"
        )
        if "file_format" in inspect.signature(job).parameters:
            help_text = (
                "the format of the input, which is otherwise told from its content"
            )
            subparser.add_argument(
                "--format", dest="file_format", choices=FORMATS, help=help_text
            )
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("folder")

    sales_parser = add_command("sales-report", sales_report, "path")
    sales_parser.add_argument("--store-code", default=FOCUS_STORE)
    sales_parser.add_argument(
        "--series", nargs=2, metavar=("STORE", "PRODUCT"), default=FOCUS_SERIES
    )

    cases_parser = add_command("explore-cases", explore_cases, "path")
    cases_parser.add_argument("--location", default=FOCUS_LOCATION)
    cases_parser.add_argument("--date-column", default="report_date")

    housing_parser = add_command("profile-housing", profile_housing, "path")
    housing_parser.add_argument("--rooms-column", default="total_rooms")
    housing_parser.add_argument("--age-column", default="housing_median_age")

    age_parser = add_command("age-report", _build_age_report, "people")
    age_parser.add_argument("--bound", type=int, default=AGE_THRESHOLD)

    jobs_parser = add_command("jobs-report", _build_jobs_report, "people", "jobs")
    jobs_parser.add_argument("--bound", type=int, default=AGE_THRESHOLD)

    profiles_parser = add_command(
        "load-profiles", _load_profiles, "path", "table", "quarantine"
    )
    profiles_parser.add_argument("--location", help="where a new table keeps its files")
    profiles_parser.add_argument("--provider", default="parquet")

    words_parser = add_command("count-words", _count_words, "path", "folder")
    words_parser.add_argument(
        "--follow", action="store_true", help="wait for new files until stopped"
    )

    add_command("predict-churn", predict_churn, "path")
    return parser
