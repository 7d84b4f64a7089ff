"""Command-line interface: start the service, run or validate stored specs, and run the built-in jobs."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadwright.errors import LoadError, SettingsError
from loadwright.jobs.listing import discover_jobs
from loadwright.loader import Loader
from loadwright.operators.control_records import RECORD_SCHEMA
from loadwright.operators.spec_analysis import PROFILE_SCHEMA, faults
from loadwright.operators.spec_tables import read_specs
from loadwright.plans.load import Mode
from loadwright.scratch import releasing, write_with_metrics
from loadwright.session import build_session
from loadwright.settings import Settings
from loadwright.streaming.service import serve

_RECORDS_HELP = "a Parquet table of control records"


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if a job failed or a spec is invalid, and 2 if the command couldn't run."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadwright").setLevel(logging.INFO)
    try:
        return options.command(Settings.from_files(*options.settings), options)
    except (LoadError, AnalysisException) as error:
        print(f"loadwright: {error}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadwright", description="Load tables as told by JSON job specs."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Settings, argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--settings",
            action="append",
            default=[],
            metavar="FILE",
            help="may be repeated",
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("serve", _serve).add_argument(
        "--until-caught-up", action="store_true", help="end once the topic is read"
    )

    run_inputs = add_command("run", _run).add_mutually_exclusive_group(required=True)
    run_inputs.add_argument(
        "--specs", nargs="+", metavar="FILE", help="JSON files with one spec each"
    )
    run_inputs.add_argument("--records", metavar="PATH", help=_RECORDS_HELP)

    check_parser = add_command("check", _validate_specs)
    check_parser.add_argument(
        "--records", required=True, metavar="PATH", help=_RECORDS_HELP
    )
    check_parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="a new folder for the list of faults",
    )

    add_command("jobs", _list_jobs)
    job_parser = add_command("job", _run_job)
    job_parser.add_argument("name", help="as listed by the command jobs")
    job_parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="holds each table as <name>.parquet",
    )
    job_parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder for the result"
    )
    return parser


def _serve(settings: Settings, options: argparse.Namespace) -> int:
    """Consume the control topic and run incoming jobs."""
    serve(Loader(_create_session(settings), settings), options.until_caught_up)
    return 0


def _run(settings: Settings, options: argparse.Namespace) -> int:
    """Run stored specs once, sequentially."""
    loader = Loader(_create_session(settings), settings)
    failed_jobs = (
        loader.run_files(options.specs)
        if options.specs
        else loader.run_records(_read_control_records(loader.spark, options))
    )
    for job in failed_jobs:
        print(f"failed: {job.origin}: {job.outcome.error}")
    return 1 if failed_jobs else 0


def _validate_specs(settings: Settings, options: argparse.Namespace) -> int:
    """Validate stored specs without running them, write the errors and print a count per error type."""
    spark = _create_session(settings)
    profiles = [
        (profile.name, profile.family, profile.database)
        for profile in settings.profiles()
    ]
    modes = list(Mode) if settings.is_on("spec.modes", default=True) else []
    faults_df = faults(
        read_specs(_read_control_records(spark, options)),
        spark.createDataFrame(profiles, PROFILE_SCHEMA),
        modes,
    )
    report = write_with_metrics(faults_df, options.output)
    for fault, count in sorted(report.rows.groupBy("fault").count().collect()):
        print(f"{fault}: {count}")
    return 1 if report.row_count else 0


def _list_jobs(settings: Settings, options: argparse.Namespace) -> int:
    """List the built-in jobs and their descriptions."""
    print(
        "\n".join(f"{name}\n    {job.__doc__}" for name, job in discover_jobs().items())
    )
    return 0


def _run_job(settings: Settings, options: argparse.Namespace) -> int:
    """Run a built-in job and write its result as Parquet."""
    if (job := discover_jobs().get(options.name)) is None:
        raise SettingsError(f"there is no ready-made job {options.name}")
    with releasing():
        job(_create_session(settings), options.tables).write.parquet(options.output)
    return 0


def _create_session(settings: Settings) -> SparkSession:
    return build_session(
        settings.get("app-name", "loadwright"), settings.spark_settings()
    )


def _read_control_records(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(options.records)
