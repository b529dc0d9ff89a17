"""Command-line interface. Run with ``python -m deedlake COMMAND`` or via ``spark-submit``."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deedlake.analytics import jobs as studies
from deedlake.errors import DeedlakeError
from deedlake.lake import Lake
from deedlake.market import PARIS, Market
from deedlake.models import jobs as models
from deedlake.plans import (
    backfill,
    curate,
    editions,
    history,
    ingest,
    load,
    refresh,
    report,
    transactions,
    upkeep,
)
from deedlake.plans.refresh import Refresh
from deedlake.session import build_session
from deedlake.sources.catalogs import entries
from deedlake.sources.database import Database
from deedlake.sources.inputs import read_archives, read_catalogs, read_raw_files
from deedlake.streaming import jobs as streams

PASSWORD_ENV_VAR = "DEEDLAKE_DB_PASSWORD"

_PLAN_MODULES = (
    refresh,
    ingest,
    upkeep,
    curate,
    transactions,
    load,
    history,
    report,
    backfill,
)
_JOB_MODULES = (*_PLAN_MODULES, studies, models, streams)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all functions that take ``(spark, data_dir)`` and return a DataFrame, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(job).return_annotation is DataFrame
    }


def _print_reports(run: Refresh) -> None:
    for name in ("ranking", "trend"):
        print(run.lake.read_report(name, run.period))


def _build_database(args: argparse.Namespace) -> Database | None:
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value}
    return Database(args.url, properties) if args.url else None


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, _build_database(args))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = _build_lake(spark, args)
    market = Market(tuple(args.departments), tuple(args.postal_codes))
    if args.extract:
        run = Refresh.from_extract(lake, args.extract, args.run_time, market)
    else:
        catalogs = read_catalogs(spark, args.published)
        archives = read_archives(spark, args.published)
        run = Refresh.from_published(lake, catalogs, archives, args.run_time, market)
    _print_reports(run.finish())


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_reports(Refresh.latest(_build_lake(spark, args)).finish())


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = _build_lake(spark, args)
    report.latest_market_row(lake.market.read(), lake.zones.read()).show(vertical=True)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _build_lake(spark, args).sql(args.statement).show(args.rows, truncate=False)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake)
    n_rows = report.publish(
        _build_database(args), lake.zones.read(), lake.market.read()
    )
    print(f"{n_rows} row(s) published")


def _type_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    files = read_raw_files(spark, args.lake)
    transactions.load_raw_transactions(Lake(spark, args.lake), files, args.run_time)


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog_entries = entries(read_catalogs(spark, args.published))
    archives = read_archives(spark, args.published)
    results = editions.sync_editions(
        Lake(spark, args.lake), catalog_entries, archives, args.run_time
    )
    results.groupBy("outcome").count().show()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    cli_options = {"lake_dir": args.lake, "run_time": args.run_time}
    job_kwargs = {name: value for name, value in cli_options.items() if value}
    if unsupported := set(job_kwargs) - set(inspect.signature(job).parameters):
        raise DeedlakeError(f"{args.job} takes no {' or '.join(sorted(unsupported))}.")
    result = job(spark, args.data, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deedlake", description="Run a property-sales lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, requires_lake: bool = True
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--lake", required=requires_lake, help="root folder of the lake"
        )
        subparser.set_defaults(action=handler)
        return subparser

    refresh_cmd = add_command(
        "refresh", _refresh, "land a delivery, update both tables and report"
    )
    source_group = refresh_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--extract", help="a text extract, or a folder of its parts"
    )
    source_group.add_argument(
        "--published", help="a data folder with catalogs and archives"
    )
    refresh_cmd.add_argument("--departments", nargs="+", default=PARIS.departments)
    refresh_cmd.add_argument("--postal-codes", nargs="+", default=PARIS.postal_codes)

    resume_cmd = add_command(
        "resume", _resume, "finish the last refresh from what it stored"
    )
    status_cmd = add_command(
        "status", _status, "show the newest market row and the zone table's size"
    )
    type_raw_cmd = add_command(
        "type-raw", _type_raw, "fill the transactions table from the raw zone"
    )
    sync_cmd = add_command(
        "sync", _sync, "store the latest edition of every published year"
    )
    sync_cmd.add_argument(
        "--published", required=True, help="a data folder with catalogs and archives"
    )

    sql_cmd = add_command(
        "sql", _sql, "query the zone, market, history and transaction tables"
    )
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument("--rows", type=int, default=100, help="how many rows to print")
    publish_cmd = add_command(
        "publish", _publish, "upsert both tables of a lake into a database"
    )

    for cmd in (refresh_cmd, type_raw_cmd, sync_cmd):
        cmd.add_argument(
            "--run-time", type=datetime.fromisoformat, default=datetime.now()
        )
    for db_cmd in (refresh_cmd, resume_cmd, status_cmd, sql_cmd, publish_cmd):
        url_help = "JDBC address of the database that keeps the zone and market tables"
        db_cmd.add_argument("--url", required=db_cmd is publish_cmd, help=url_help)
        db_cmd.add_argument(
            "--user", help=f"the password is read from {PASSWORD_ENV_VAR}"
        )

    run_cmd = add_command(
        "run", _run, "run one job on a data folder", requires_lake=False
    )
    run_cmd.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="JOB", help="%(choices)s"
    )
    run_cmd.add_argument("--data", required=True, help="folder of input tables")
    run_cmd.add_argument(
        "--output", help="new folder for the result; without it a preview is printed"
    )
    run_cmd.add_argument("--run-time", type=datetime.fromisoformat)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("deedlake").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except DeedlakeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
