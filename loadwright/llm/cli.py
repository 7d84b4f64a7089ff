"""Command-line interface that runs a corpus operator on a directory of tables and writes the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadwright.llm import queries
from loadwright.scratch import releasing, write_with_metrics
from loadwright.session import build_session
from loadwright.settings import Settings

COMMANDS = {
    "toxicity": queries.toxicity_scores,
    "near-duplicates": queries.near_duplicate_components,
    "repeats": queries.words_left_without_repeats,
    "leaks": queries.benchmark_leaks,
    "languages": queries.document_languages,
    "licenses": queries.document_licenses,
    "urls": queries.url_verdicts,
    "neighbours": queries.nearest_embeddings,
    "byte-pairs": queries.byte_pair_round_trip,
    "token-files": queries.token_file_round_trip,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv`` and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        prog="loadwright.llm", description="Report on a corpus."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, query in COMMANDS.items():
        add_corpus_options(
            subparsers.add_parser(name, help=query.__doc__)
        ).set_defaults(query=query)
    args = parser.parse_args(argv)
    with releasing():
        result = write_with_metrics(
            args.query(create_session(args), args.tables), args.output
        )
    print(f"{result.row_count} rows in {args.output}")


def add_corpus_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    """Add the input, output and settings options for a corpus job."""
    parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds each table as <name>.parquet",
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where the result goes"
    )
    parser.add_argument(
        "--settings",
        action="append",
        default=[],
        metavar="FILE",
        help="may be repeated",
    )
    return parser


def create_session(args: argparse.Namespace) -> SparkSession:
    """Create a SparkSession configured from the settings files in ``args``."""
    settings = Settings.from_files(*args.settings)
    return build_session(
        settings.get("app-name", "loadwright-corpus"), settings.spark_settings()
    )
