"""Load, repair and analyse the retail warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tierhouse.catalog import discover_jobs
from tierhouse.functions.dates import today_utc
from tierhouse.plans import silver
from tierhouse.plans.added_feeds import read_tasks
from tierhouse.plans.daily_run import DailyRun, backfill, backfill_day, entities_for
from tierhouse.plans.intake import run_ingestion, ingest_call_log
from tierhouse.plans.model import RETAIL_TABLES
from tierhouse.plans.service_config import ServiceConfig
from tierhouse.plans.sql_job import merge_sql_file, run_sql_file
from tierhouse.plans.stored_archive import StoredArchive
from tierhouse.session import start_session
from tierhouse.sources.archive import Archive
from tierhouse.sources.csv_files import LandingZone
from tierhouse.sources.feeds import RETAIL_FEEDS
from tierhouse.tables import Warehouse
from tierhouse.tables.spec import LAYERS
from tierhouse.tables.warehouse import DEFAULT_PREFIX

Command = Callable[[SparkSession, argparse.Namespace], None]

TABLES = {spec.full_name: spec for spec in RETAIL_TABLES}

# Parameter names that jobs use for their reference date; populated from --run-date.
DATE_PARAMETERS = ("run_date", "as_of", "month", "cutoff")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    options.command(start_session(dict(options.conf)), options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process one day's CSV files through the bronze, silver and gold layers."""
    if "bronze" in options.layers and not options.landing:
        raise SystemExit("the bronze layer needs --landing")
    landing = LandingZone(spark, options.landing)
    added_feeds = (
        {feed.name: feed for feed in read_tasks(options.tasks, landing)}
        if options.tasks
        else {}
    )
    selected_feeds = options.only or [*RETAIL_FEEDS, *added_feeds]
    retail_feeds = [name for name in selected_feeds if name not in added_feeds]
    run = DailyRun(
        _open_warehouse(spark, options),
        options.run_date,
        entities_for(retail_feeds, allow_subset=True) if retail_feeds else (),
        options.full_refresh,
        options.run_id,
        added_feeds=[
            feed for name, feed in added_feeds.items() if name in selected_feeds
        ],
    )
    if "bronze" in options.layers:
        run.bronze_layer(landing.delivery)
    if "silver" in options.layers:
        run.silver_layer()
    if "gold" in options.layers and retail_feeds:
        run.gold_layer()


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill all three layers from an archive of historical deliveries."""
    backfill(
        _open_warehouse(spark, options),
        Archive(spark, options.archive),
        options.run_date,
    )


def _backfill_day(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a missed or corrected date across all layers after later dates have been processed."""
    deliveries = LandingZone(spark, options.landing).delivery
    entities = entities_for(options.only, allow_subset=True)
    backfill_day(_open_warehouse(spark, options), deliveries, options.day, entities)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build a table from a Spark SQL file."""
    job_args = (
        _open_warehouse(spark, options),
        options.layer,
        options.file,
        options.table,
        options.run_date,
    )
    deliveries = options.landing and LandingZone(spark, options.landing).delivery
    if options.merge_on:
        merge_sql_file(*job_args, keys=options.merge_on, deliveries=deliveries)
    else:
        run_sql_file(*job_args, keep_history=not options.replace, deliveries=deliveries)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the REST service's endpoints into bronze, applying data quality checks."""
    warehouse = _open_warehouse(spark, options)
    config = ServiceConfig.from_toml(options.config.read_text())
    if options.recorded:
        ingest_call_log(warehouse, config, spark.read.parquet(options.recorded))
    else:
        run_ingestion(warehouse, config, options.run_date)


def _roll_back_delivery(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back one delivery from bronze and repair silver. Gold is updated on its next run."""
    (entity,) = entities_for([options.feed], allow_subset=True)
    silver.roll_back_delivery(_open_warehouse(spark, options), entity, options.day)


def _rebuild_silver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild a feed's silver table from bronze, e.g. after reloading an earlier date."""
    (entity,) = entities_for([options.feed], allow_subset=True)
    silver.restate(_open_warehouse(spark, options), entity)


def _recluster(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a table into fewer, clustered files."""
    _open_warehouse(spark, options).table(TABLES[options.table]).recluster()


def _list_unused_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the files and folders that a table no longer references."""
    for path in (
        _open_warehouse(spark, options)
        .find(options.layer, options.table)
        .unused_paths()
    ):
        print(path)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report, model or replay job and write its result as Parquet."""
    job = discover_jobs()[options.name]
    source = options.archive or StoredArchive(_open_warehouse(spark, options))
    _, _, *parameters = inspect.signature(job).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    job_kwargs = {
        name: options.run_date for name in DATE_PARAMETERS if name in defaults
    }
    for name, value in options.set:
        if name not in defaults:
            raise SystemExit(
                f"{options.name} has no parameter {name}; it has {list(defaults)}"
            )
        job_kwargs[name] = (
            date.fromisoformat(value)
            if isinstance(defaults[name], date)
            else json.loads(value)
        )
    job(spark, source, **job_kwargs).write.parquet(options.output)


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.root, options.prefix)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Command,
        *,
        with_run_date: bool = False,
        allow_archive: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--root", help="the warehouse's folder")
        if allow_archive:
            source_group.add_argument(
                "--archive", help="a folder of past deliveries, to read instead"
            )
        subparser.add_argument(
            "--prefix",
            default=DEFAULT_PREFIX,
            help="the environment (default: %(default)s)",
        )
        subparser.add_argument(
            "--conf",
            nargs=2,
            action="append",
            default=[],
            metavar=("KEY", "VALUE"),
            help="a Spark setting",
        )
        if with_run_date:
            subparser.add_argument(
                "--run-date",
                type=date.fromisoformat,
                default=today_utc(),
                help="default: today in UTC",
            )
        return subparser

    run_parser = add_command("run", _run, with_run_date=True)
    run_parser.add_argument(
        "--landing", help="the folder that the CSV files are delivered to"
    )
    run_parser.add_argument(
        "--layers", nargs="+", choices=LAYERS, default=LAYERS, help="default: all"
    )
    run_parser.add_argument(
        "--tasks",
        type=Path,
        help="a TOML file of further feeds, like tierhouse/jobs/added_feeds.toml",
    )
    run_parser.add_argument(
        "--only", nargs="+", metavar="FEED", help="default: all feeds"
    )
    run_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="replace every table with this delivery",
    )
    run_parser.add_argument(
        "--run-id", help="skip the tables that a run with this id has already written"
    )

    add_command("backfill", _backfill, with_run_date=True).add_argument(
        "archive", help="a folder of past deliveries"
    )

    backfill_day_parser = add_command("backfill-day", _backfill_day)
    backfill_day_parser.add_argument("day", type=date.fromisoformat)
    backfill_day_parser.add_argument(
        "--landing",
        required=True,
        help="the folder that the CSV files are delivered to",
    )
    backfill_day_parser.add_argument(
        "--only",
        nargs="+",
        choices=RETAIL_FEEDS,
        default=RETAIL_FEEDS,
        help="default: all feeds",
    )

    sql_parser = add_command("sql", _sql, with_run_date=True)
    sql_parser.add_argument("file")
    sql_parser.add_argument("layer", choices=LAYERS)
    sql_parser.add_argument("table")
    sql_parser.add_argument(
        "--landing",
        help="the folder of the CSV deliveries that the file names as {landing.feed}",
    )
    mode_group = sql_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--replace", action="store_true", help="keep no other run dates"
    )
    mode_group.add_argument(
        "--merge-on",
        nargs="+",
        metavar="KEY",
        help="merge the result instead of storing it by date",
    )

    ingest_parser = add_command("intake", _ingest, with_run_date=True)
    ingest_parser.add_argument(
        "config", type=Path, help="a TOML file like tierhouse/plans/service.toml"
    )
    ingest_parser.add_argument(
        "--recorded",
        help="a Parquet log of calls, all of whose days stand in for the service",
    )

    rollback_parser = add_command("withdraw", _roll_back_delivery)
    rollback_parser.add_argument("feed", choices=RETAIL_FEEDS)
    rollback_parser.add_argument("day", type=date.fromisoformat)

    add_command("restate", _rebuild_silver).add_argument("feed", choices=RETAIL_FEEDS)
    add_command("recluster", _recluster).add_argument("table", choices=TABLES)

    unused_parser = add_command("unused", _list_unused_files)
    unused_parser.add_argument("layer", choices=LAYERS)
    unused_parser.add_argument("table")

    job_parser = add_command("job", _run_job, with_run_date=True, allow_archive=True)
    job_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = {
        name: function.__doc__.splitlines()[0]
        for name, function in discover_jobs().items()
    }
    job_parser.epilog = "jobs:\n" + "\n".join(
        f"  {name:30}{summary}" for name, summary in summaries.items()
    )
    job_parser.add_argument(
        "name", choices=summaries, metavar="name", help="one of the jobs below"
    )
    job_parser.add_argument("output", help="a new folder for the result, as Parquet")
    job_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a parameter, as a date or JSON",
    )
    return parser
