"""The command line: one command per job, for a scheduler to call."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hirehouse.catalogue import all_queries
from hirehouse.conventions import SOURCE_SCHEMA
from hirehouse.errors import WarehouseError
from hirehouse.functions.times import as_utc
from hirehouse.history import candidates
from hirehouse.history.erasure import erase_everywhere
from hirehouse.plans import receipts
from hirehouse.plans.hourly import run_hourly_append
from hirehouse.plans.refresh import restore_warehouse, run_full_refresh
from hirehouse.plans.storage import Storage
from hirehouse.session import build_session
from hirehouse.sources.base import Source
from hirehouse.sources.files import ExtractFolder
from hirehouse.sources.jdbc import JdbcSchema
from hirehouse.streaming import appends, upserts
from hirehouse.streaming.inputs import snapshot_stream, stage_row_stream

STREAMS = {
    "candidates": (appends.CandidateAppend, snapshot_stream),
    "entries": (appends.EntryIngest, stage_row_stream),
    "offer-hires": (appends.OfferHireMatch, stage_row_stream),
    "hourly-counts": (upserts.HourlyStageCounts, stage_row_stream),
    "current-stages": (upserts.CurrentStages, stage_row_stream),
    "funnel": (upserts.OpeningFunnel, stage_row_stream),
    "breaches": (upserts.ServiceLevelBreaches, stage_row_stream),
}

SHOWN_ROWS = 50


def _create_storage(spark: SparkSession, args: argparse.Namespace) -> Storage:
    return Storage(spark, args.root, args.name, args.schema)


def _open_source(
    spark: SparkSession, args: argparse.Namespace
) -> AbstractContextManager[Source]:
    if args.extracts:
        return nullcontext(ExtractFolder(spark, args.extracts, args.tables))
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    schema = JdbcSchema(spark, args.jdbc_url, args.schema, options, args.slices)
    return schema.frozen() if args.live else nullcontext(schema)


def _show(df: DataFrame) -> None:
    df.show(SHOWN_ROWS, truncate=60)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the source, load the operational store and rebuild the warehouse."""
    storage = _create_storage(spark, args)
    with _open_source(spark, args) as source:
        run_full_refresh(
            source, storage, args.run_time, args.strict, args.declare_empty
        )
    _show(receipts.batch_counts(storage.warehouse))


def append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the run date's staged data to the warehouse as one batch."""
    storage = _create_storage(spark, args)
    run_hourly_append(
        storage.store, storage.temp, storage.warehouse, args.run_time, args.batch_id
    )


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the warehouse tables with the exports of the newest complete run."""
    storage = _create_storage(spark, args)
    restore_warehouse(storage.exports, storage.warehouse)


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new days of the store into the current and the versioned candidates."""
    storage = _create_storage(spark, args)
    copies = storage.store.read("candidates")
    for table, update in candidates.kept_tables(storage).values():
        candidates.catch_up(table, copies, update)


def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete candidates that the source no longer has from every day, batch and version of every layer."""
    with _open_source(spark, args) as source:
        remaining = source.read("candidates")
        if remaining.isEmpty():
            raise WarehouseError(
                "The source has no candidates at all, which is more likely a fault than an erasure"
            )
        _show(erase_everywhere(_create_storage(spark, args), remaining))
    print(
        "The erasure is complete once the paths that the superseded command lists are deleted."
    )


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List what replaced and failed writes have left, for deletion while no job is running."""
    for path in _create_storage(spark, args).superseded():
        print(path)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the files that have landed, once or continuously."""
    job_type, read_input = STREAMS[args.job]
    job = job_type(spark, args.folder)
    rows = read_input(spark, args.input)
    if args.every:
        job.start(rows, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.run(rows)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query over a folder of Parquet extracts."""
    function = all_queries()[args.query]
    timed = (
        {"run_time": args.run_time}
        if "run_time" in inspect.signature(function).parameters
        else {}
    )
    result = function(spark, args.extracts, **timed)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _add_run_time(parser: argparse.ArgumentParser) -> None:
    def time(text: str) -> datetime:
        return as_utc(datetime.fromisoformat(text))

    now = as_utc(datetime.now(UTC))
    parser.add_argument(
        "--run-time",
        type=time,
        default=now,
        help="ISO time, UTC without a zone; default: now",
    )


def _add_storage(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="folder or bucket URL that holds all layers"
    )
    parser.add_argument(
        "--name", default="recruitment", help="start of the database names"
    )
    parser.add_argument(
        "--schema", default=SOURCE_SCHEMA, help="name of the source schema"
    )


def _add_source(parser: argparse.ArgumentParser) -> None:
    origin = parser.add_mutually_exclusive_group(required=True)
    origin.add_argument("--extracts", help="folder of TABLE.parquet extracts")
    origin.add_argument("--jdbc-url", help="URL of the source database")
    parser.add_argument(
        "--tables", nargs="+", help="the extracts to take; default: all"
    )
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file of reader options, such as user and password",
    )
    parser.add_argument("--slices", type=int, default=8, help="connections per table")
    parser.add_argument(
        "--live", action="store_true", help="read all database tables as of one moment"
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="hirehouse", description="A recruitment data warehouse on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Describe the queries.")

    def command(
        action: Callable, *groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        for add_group in groups:
            add_group(own)
        return own

    own = command(refresh, _add_storage, _add_source, _add_run_time)
    own.add_argument(
        "--strict", action="store_true", help="fail on unreadable time text"
    )
    own.add_argument(
        "--declare-empty",
        action="store_true",
        help="let hourly runs accept tables that never had a row",
    )

    own = command(append, _add_storage, _add_run_time)
    own.add_argument(
        "--batch-id",
        help="a batch that is run again is replaced; default: the hour of the run",
    )

    command(restore, _add_storage)
    command(history, _add_storage)
    command(superseded, _add_storage)
    command(purge, _add_storage, _add_source)

    own = command(stream)
    own.add_argument("job", choices=STREAMS)
    own.add_argument("--input", required=True, help="folder in which files land")
    own.add_argument(
        "--folder", required=True, help="folder for the job's tables and progress"
    )
    own.add_argument(
        "--every",
        help="keep running with this pause between batches, such as '5 minutes'",
    )

    own = command(query, _add_run_time)
    own.add_argument(
        "query", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    own.add_argument(
        "--extracts", required=True, help="folder of TABLE.parquet extracts"
    )
    own.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in all_queries().items():
            print(f"{name:28}{inspect.getdoc(function)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hirehouse").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except WarehouseError as error:
        print(f"hirehouse: {error}", file=sys.stderr)
        return 1
    return 0
