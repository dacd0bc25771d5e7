"""Command-line interface. Run with ``python -m boutbook <command>`` or ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from boutbook.plans.linking import link_sheet
from boutbook.plans.staged_run import STEPS, RunJournal, RunSettings, StagedRun
from boutbook.queries.catalog import all_queries
from boutbook.session import build_session, overridden
from boutbook.sources.files import Folder
from boutbook.sources.scratch import OUTPUT_SETTING
from boutbook.sources.tables import write_table


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("boutbook").setLevel(logging.INFO)
    args.command(spark or build_session(), args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, correct and link results, saving a snapshot after every step."""
    # Store absolute paths so the run can be resumed from any working directory.
    settings = RunSettings(
        input_path=Folder(spark, args.input).absolute(),
        output_dir=Folder(spark, args.output).absolute(),
        corrections_path=args.corrections
        and Folder(spark, args.corrections).absolute(),
        input_format=args.input_format,
        snapshot_format=args.snapshot_format,
        with_archive_corrections=args.archive_corrections,
        extra_columns=args.extra_columns,
    )
    StagedRun(spark, settings).advance(args.through)
    status(spark, args)


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish a stopped run from its last snapshot."""
    StagedRun.from_record(spark, args.output).advance()
    status(spark, args)


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a run's settings, its last finished step and the size of its outputs."""
    record = RunJournal(spark, args.output).current()
    if record is None:
        print(f"No run is recorded in {args.output}")
        return
    row_counts = {name: output["rows"] for name, output in record.outputs.items()}
    print(json.dumps(asdict(record) | {"outputs": row_counts}, indent=2))


def reset(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clear a run's saved progress so the next run starts from the beginning."""
    RunJournal(spark, args.output).reset()


def link(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, correct and link a Parquet sheet in one job, without snapshots."""
    result = link_sheet(spark, args.input, args.corrections, args.output)
    print(f"{result.participant_count} participants")


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of standard tables and write Parquet to <output>/<name>."""
    with overridden(spark, {OUTPUT_SETTING: args.output}):
        result = all_queries()[args.name](spark, args.input)
    write_table(result, f"{args.output}/{args.name}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="boutbook", description="Jobs on wrestling results."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parsers = {}
    for command in (run, resume, status, reset, link, query):
        subparser = parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "-o", "--output", required=True, help="the folder of the output"
        )
    for command in (run, link, query):
        parsers[command].add_argument(
            "-i", "--input", required=True, help="a file or folder"
        )
    for command in (run, link):
        parsers[command].add_argument(
            "--corrections", help="a Parquet table or a .csv file"
        )

    parsers[run].add_argument(
        "--input-format", choices=["xlsx", "parquet"], default="xlsx"
    )
    parsers[run].add_argument(
        "--snapshot-format", choices=["csv", "parquet"], default="csv"
    )
    parsers[run].add_argument(
        "--through", choices=STEPS, default=STEPS[-1], help="the last step"
    )
    parsers[run].add_argument(
        "--archive-corrections",
        action="store_true",
        help="first apply the standing corrections for the historical championship workbook",
    )
    parsers[run].add_argument(
        "--extra-columns", help="more workbook columns to read, such as 'mat int'"
    )
    parsers[query].add_argument("name", choices=sorted(all_queries()), metavar="name")
    return parser
