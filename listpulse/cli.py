"""The command line. Every command is a thin call into the library."""

from __future__ import annotations

import argparse
import inspect
import logging
import math
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from listpulse.functions.times import utc_now
from listpulse.jobs import dumps
from listpulse.jobs.alerts import publish_alerts
from listpulse.jobs.history import SampleHistory
from listpulse.jobs.pages import PageHistory
from listpulse.jobs.scrape import export_text, publish_snapshot
from listpulse.operators.alerts import Thresholds
from listpulse.operators.exposition import DEFAULT_PREFIX, check_prefix, page_text
from listpulse.operators.fleet import SCRAPE_INTERVAL, SCRAPE_TIMEOUT
from listpulse.plans.catalogue import QUERIES
from listpulse.session import build_session
from listpulse.sinks.tables import publish
from listpulse.sources.database import Database
from listpulse.sources.files import FORMATS, export_database, open_file_database
from listpulse.sources.filter_setting import InvalidSetting, parse_setting
from listpulse.sources.jdbc import Connection, CountingDatabase, jdbc_database
from listpulse.sources.schemas import (
    BOUNCE_EVENTS_SCHEMA,
    DUMP_LINES_SCHEMA,
    RECEIVED_SAMPLES_SCHEMA,
)
from listpulse.sources.warehouse import Warehouse
from listpulse.streaming.alerts import AlertStream
from listpulse.streaming.bounces import BounceBursts, BounceWindows
from listpulse.streaming.job import read_parquet_stream
from listpulse.streaming.poll import Poller
from listpulse.streaming.sites import LatestSamplesStream, ScrapeGapStream
from listpulse.streaming.snapshots import SnapshotStream
from listpulse.workspace import cleaning_up

# The database password comes from the environment, so that it shows in no process list.
PASSWORD_ENV_VAR = "LISTPULSE_DB_PASSWORD"

# Per stream: the schema of the arriving files, and how to set its job up.
STREAMS = {
    "snapshots": (
        DUMP_LINES_SCHEMA,
        lambda spark, args: SnapshotStream(spark, args.output, args.filters),
    ),
    "alerts": (
        RECEIVED_SAMPLES_SCHEMA,
        lambda spark, args: AlertStream(spark, args.output, args.thresholds),
    ),
    "current": (
        RECEIVED_SAMPLES_SCHEMA,
        lambda spark, args: LatestSamplesStream(spark, args.output),
    ),
    "gaps": (
        RECEIVED_SAMPLES_SCHEMA,
        lambda spark, args: ScrapeGapStream(spark, args.output),
    ),
    "bounce-windows": (
        BOUNCE_EVENTS_SCHEMA,
        lambda spark, args: BounceWindows(spark, args.output),
    ),
    "bounce-bursts": (
        BOUNCE_EVENTS_SCHEMA,
        lambda spark, args: BounceBursts(spark, args.output),
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Bad arguments, an invalid filter setting among them, exit with status 2."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.thresholds = _thresholds(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig()
    logging.getLogger("listpulse").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    with cleaning_up():
        args.run(spark or build_session(args.master), args)


def scrape(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scrape a database once into OUTPUT/samples."""
    publish_snapshot(_database(spark, args), args.filters, args.as_of, args.output)


def text(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scrape a database once into the text page OUTPUT/metrics."""
    lines = export_text(
        _database(spark, args), args.filters, args.as_of, args.output, args.prefix
    )
    if args.print:
        for (line,) in page_text(lines).toLocalIterator():
            print(line)


def poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scrape a live database into OUTPUT/history and the page OUTPUT/current until interrupted."""
    connect = partial(_database, spark, args, math.ceil(args.timeout.total_seconds()))
    page = f"{args.output}/current"
    history = None if args.no_history else args.output
    poller = Poller(
        spark,
        connect,
        args.filters,
        history,
        args.timeout,
        page=page,
        prefix=args.prefix,
    )
    poller.run(args.every, args.limit)


def copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the scraped columns of a database to one new folder per table in OUTPUT."""
    export_database(_database(spark, args), args.output, args.to)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw export lines into typed tables and a quarantine in OUTPUT."""
    dumps.ingest(spark.read.parquet(args.input), args.output).groupBy("status").sum(
        "lines", "deliveries"
    ).show()


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn raw export lines into OUTPUT/history and OUTPUT/alerts."""
    dumps.monitor(
        spark.read.parquet(args.input), args.filters, args.output, args.thresholds
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert received samples into OUTPUT/merged."""
    SampleHistory(spark, args.output).merge(spark.read.parquet(args.input))


def pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load saved pages of metric text into OUTPUT/page_samples and OUTPUT/quarantine."""
    PageHistory(spark, args.output).load(args.input, args.prefix)


def alert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Evaluate the health conditions on received samples into OUTPUT/alerts."""
    publish_alerts(spark.read.parquet(args.input), args.output, args.thresholds)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table in OUTPUT current from the Parquet files that arrive in INPUT."""
    schema, set_up = STREAMS[args.name]
    arriving = read_parquet_stream(spark, args.input, schema, args.files_per_batch)
    set_up(spark, args).start(arriving, args.every).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a warehouse and write its result to OUTPUT/NAME."""
    plan = QUERIES[args.name]
    accepted = inspect.signature(plan).parameters
    options = {
        name: value
        for name, value in vars(args).items()
        if name in accepted and value is not None
    }
    publish(plan(spark, args.warehouse, **options), f"{args.output}/{args.name}")


def build_parser() -> argparse.ArgumentParser:
    """Return the parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="listpulse", description="Metrics and alerts for mailing-list servers."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument("--output", required=True, help="folder for the results")
        for add_options in option_groups:
            add_options(sub)
        return sub

    command(scrape, _source_options, _filter_options, _time_options)

    sub = command(
        text, _source_options, _filter_options, _time_options, _prefix_options
    )
    sub.add_argument(
        "--print", action="store_true", help="also send the page to standard output"
    )

    sub = command(poll, _source_options, _filter_options, _prefix_options)
    sub.add_argument(
        "--every",
        type=_seconds,
        default=SCRAPE_INTERVAL,
        help="seconds between scrapes (default: 60)",
    )
    sub.add_argument(
        "--timeout",
        type=_seconds,
        default=SCRAPE_TIMEOUT,
        help="seconds per scrape (default: 30)",
    )
    sub.add_argument("--limit", type=int, help="stop after this many scrapes")
    sub.add_argument(
        "--no-history", action="store_true", help="only keep the page current"
    )

    sub = command(copy, _source_options)
    sub.add_argument("--to", choices=FORMATS, default="parquet", help="format to write")
    sub.set_defaults(read_rows=True)

    command(pages, _input_options, _prefix_options)
    command(ingest, _input_options)
    command(monitor, _input_options, _filter_options, _threshold_options)
    command(merge, _input_options)
    command(alert, _input_options, _threshold_options)

    sub = command(stream, _input_options, _filter_options, _threshold_options)
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--every",
        type=_seconds,
        help="seconds between batches (default: catch up and stop)",
    )
    sub.add_argument("--files-per-batch", type=int, default=1000)

    sub = command(query, _time_options)
    sub.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    sub.add_argument(
        "--warehouse", required=True, help="folder with the warehouse tables"
    )
    sub.add_argument(
        "--train-until", type=datetime.fromisoformat, help="for gauge_outlier_scores"
    )
    sub.add_argument(
        "--hold-out-from", type=datetime.fromisoformat, help="for bounce_risk_model"
    )
    return parser


def _source_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--warehouse", help="folder with the warehouse tables")
    source.add_argument(
        "--files", help="folder with one export folder per source table"
    )
    source.add_argument(
        "--jdbc",
        metavar="URL",
        help=f"live database; the password is read from ${PASSWORD_ENV_VAR}",
    )
    parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="format of --files"
    )
    parser.add_argument("--user", help="database role for --jdbc")
    parser.add_argument(
        "--read-rows",
        action="store_true",
        help="with --jdbc, count in Spark and not in the database",
    )


def _input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="the data to read")


def _prefix_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--prefix",
        type=check_prefix,
        default=DEFAULT_PREFIX,
        help="stands before every metric name",
    )


def _filter_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--filters",
        type=_valid_setting,
        help='lists to leave out per filter: {"name": ["list id"]}',
    )


def _time_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="UTC time (default: now)",
    )


def _threshold_options(parser: argparse.ArgumentParser) -> None:
    for field in fields(Thresholds):
        flag = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )


def _valid_setting(setting: str) -> str:
    try:
        parse_setting(setting)
    except InvalidSetting as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return setting


def _seconds(number: str) -> timedelta:
    return timedelta(seconds=float(number))


def _thresholds(args: argparse.Namespace) -> Thresholds:
    return Thresholds(
        **{
            field.name: getattr(args, field.name, field.default)
            for field in fields(Thresholds)
        }
    )


def _database(
    spark: SparkSession, args: argparse.Namespace, query_timeout: int | None = None
) -> Database:
    if args.jdbc:
        connection = Connection(
            args.jdbc,
            args.user,
            os.environ.get(PASSWORD_ENV_VAR),
            query_timeout=query_timeout,
        )
        return (
            jdbc_database(spark, connection)
            if args.read_rows
            else CountingDatabase(spark, connection)
        )
    if args.files:
        return open_file_database(spark, args.files, args.format)
    return Warehouse(spark, args.warehouse).database()
