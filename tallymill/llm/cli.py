"""Apply one corpus operator, with its production settings, to a folder of tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallymill.core.scratch import workspace
from tallymill.core.session import build_session
from tallymill.llm import queries

COMMANDS = {
    "identify-languages": queries.document_languages,
    "score-quality": queries.document_quality,
    "store-tokens": queries.stored_token_ids,
    "find-neighbours": queries.embedding_neighbours,
    "find-near-copies": queries.near_copy_classes,
    "scan-licenses": queries.document_licenses,
    "mix-sources": queries.source_mix,
    "count-tokens": queries.document_token_counts,
    "store-shards": queries.document_shards,
    "find-contamination": queries.benchmark_contamination,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"{__package__} {command}")
    with workspace(spark):
        result_df = COMMANDS[command](spark, **options)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=f"python -m {__package__}", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in COMMANDS.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("folder", help="the folder that holds the input tables")
        if "path" in inspect.signature(query).parameters:
            subparser.add_argument("path", help="a new folder for the store")
        subparser.add_argument(
            "--output", help="store the result as Parquet in this new folder"
        )
    return parser
