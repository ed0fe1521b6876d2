"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from offerscope.cleaning.rules import RULE_SETS
from offerscope.collection.archive import build_archive_rows
from offerscope.collection.audit import audit_pages
from offerscope.collection.screening import DRIFT_THRESHOLD
from offerscope.plans import incremental, outputs, star
from offerscope.plans.clean import clean, quarantine_invalid_offers
from offerscope.plans.collect import collect
from offerscope.plans.layout import WarehouseLayout
from offerscope.plans.publish import publish
from offerscope.plans.refresh import refresh
from offerscope.plans.screen import screen
from offerscope.registry import get_all_queries
from offerscope.session import build_session
from offerscope.sinks.catalog import TableNameConflictError, register_table
from offerscope.sources import schemas
from offerscope.sources.pages import read_page_files
from offerscope.sources.tables import EmptyInputError, read_raw_offers
from offerscope.streaming.campaigns import HiringCampaigns
from offerscope.streaming.offers import (
    FactTables,
    SalaryChanges,
    SkillDemand,
    WeeklyTrend,
)
from offerscope.streaming.pages import CollectorHealth, PageIngest

log = logging.getLogger(__name__)

LOAD_MODES = {
    "merge": incremental.merge_new,
    "upsert": incremental.upsert_latest,
    "backfill": incremental.backfill_weeks,
}

STREAMS = {
    "ingest-pages": PageIngest,
    "collector-health": CollectorHealth,
    "fact-tables": FactTables,
    "weekly-trend": WeeklyTrend,
    "skill-demand": SkillDemand,
    "hiring-campaigns": HiringCampaigns,
    "salary-changes": SalaryChanges,
}

OPTIONS = {
    "--warehouse": {
        "required": True,
        "help": "root folder of the snapshots, tables and exports",
    },
    "--database": {
        "help": "existing database for the named tables (default: the current one)"
    },
    "--pages": {"required": True, "help": "Parquet table of result pages"},
    "--json": {"action": "store_true", "help": "the pages are a folder of JSON files"},
    "--raw": {"required": True, "help": "Parquet table of raw offers"},
    "--departments": {"required": True, "help": "official list of departments"},
    "--rules": {"choices": RULE_SETS, "default": "original", "help": "cleaning rules"},
    "--resume": {
        "action": "store_true",
        "help": "finish the last run instead of starting anew",
    },
    "--quarantine": {
        "required": True,
        "help": "new folder for the rows that need review",
    },
    "--store": {"required": True, "help": "root folder of the job's stored tables"},
    "--out": {
        "help": "new folder for the result as Parquet (default: print its first rows)"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, EmptyInputError, TableNameConflictError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="offerscope", description="Job-market analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    page_options = ("--pages", "--json")
    warehouse_options = ("--warehouse", "--database")
    add_command(
        "refresh", _refresh, *page_options, *warehouse_options, "--rules", "--resume"
    )
    add_command("collect", _collect, *page_options, "--warehouse")
    clean_parser = add_command("clean", _clean, "--warehouse", "--rules")
    clean_parser.add_argument(
        "--raw", help="raw offers (default: the warehouse's raw snapshot)"
    )
    add_command("transform", _transform, *warehouse_options, "--resume")
    add_command("sql", _sql, *warehouse_options, "--out").add_argument("statement")

    add_command("audit-pages", _audit_pages, *page_options, "--quarantine", "--out")
    add_command(
        "validate", _validate, "--raw", "--departments", "--quarantine", "--rules"
    )
    add_command("archive", _archive, *page_options, "--raw", "--out")
    screen_parser = add_command("screen", _screen, *page_options, "--raw", "--rules")
    screen_parser.add_argument(
        "--into", required=True, help="new folder for the report and the sweep"
    )
    screen_parser.add_argument(
        "--max-shift", type=float, default=DRIFT_THRESHOLD, help="from 0 to 1"
    )

    load_parser = add_command("load", _load, "--store", "--json", "--rules")
    load_parser.add_argument("mode", choices=LOAD_MODES)
    star_parser = add_command(
        "star",
        _star,
        "--store",
        "--departments",
        *warehouse_options,
        "--json",
        "--rules",
    )
    for subparser in (load_parser, star_parser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        for option in ("--raw", "--pages"):
            source_group.add_argument(option, help=OPTIONS[option]["help"])

    stream_parser = add_command("stream", _stream, "--store")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument("--max-files", type=int, help="most files in one batch")

    query_parser = add_command("query", _query, "--out")
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see below"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    query_parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}"
        for name, query in get_all_queries().items()
    )
    return parser


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Collect, clean and transform in one run."""
    layout = WarehouseLayout(args.warehouse, args.database)
    refresh(_pages(spark, args), layout, RULE_SETS[args.rules], resume=args.resume)


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Build the raw snapshot from result pages."""
    collect(_pages(spark, args), WarehouseLayout(args.warehouse).raw_snapshot)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Build the clean snapshot from raw offers."""
    layout = WarehouseLayout(args.warehouse)
    raw_path = args.raw or layout.raw_snapshot
    clean(
        spark,
        raw_path,
        layout.clean_snapshot,
        RULE_SETS[args.rules],
        unique_ids=not args.raw,
    )


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Publish the clean snapshot as catalog tables and CSV exports."""
    publish(spark, WarehouseLayout(args.warehouse, args.database), resume=args.resume)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's catalog tables."""
    layout = WarehouseLayout(args.warehouse, args.database)
    for table in outputs.TABLES:
        register_table(spark, layout.table_name(table.name), table.path(layout))
    _write_or_show(spark.sql(args.statement), args)


def _audit_pages(spark: SparkSession, args: Namespace) -> None:
    """Classify result pages and quarantine the failed or malformed ones."""
    _write_or_show(audit_pages(_pages(spark, args), args.quarantine), args)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine offers that fail validation."""
    raw, _ = read_raw_offers(spark, args.raw)
    quarantine_invalid_offers(
        raw, _read_departments(spark, args), args.quarantine, RULE_SETS[args.rules]
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Convert result pages into rows to append to the raw archive."""
    _write_or_show(
        build_archive_rows(_read_raw_offers(spark, args), _pages(spark, args)), args
    )


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Check a batch of pages for data drift against the archive, then release or hold it."""
    rules = RULE_SETS[args.rules]
    screen(
        _read_raw_offers(spark, args),
        _pages(spark, args),
        args.into,
        rules,
        args.max_shift,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load an archive or a batch of pages into stored tables."""
    LOAD_MODES[args.mode](
        _read_observations(spark, args), args.store, RULE_SETS[args.rules]
    )


def _star(spark: SparkSession, args: Namespace) -> None:
    """Load an archive or a batch of pages into the star schema and publish its dimensions."""
    observations = _read_observations(spark, args)
    departments = _read_departments(spark, args)
    store = star.load_star(observations, departments, args.store, RULE_SETS[args.rules])
    star.publish_dimensions(store, WarehouseLayout(args.warehouse, args.database))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates stored tables from a landing directory."""
    job = STREAMS[args.job](spark, args.store)
    job.start(args.landing, args.every, args.max_files).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query on a data directory."""
    _write_or_show(get_all_queries()[args.name](spark, args.data), args)


def _pages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.json:
        return read_page_files(spark, args.pages)
    return spark.read.schema(schemas.RESULT_PAGES_SCHEMA).parquet(args.pages)


def _read_raw_offers(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.RAW_OFFERS_SCHEMA).parquet(args.raw)


def _read_departments(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.DEPARTMENTS_SCHEMA).parquet(args.departments)


def _read_observations(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.raw:
        return incremental.from_archive(_read_raw_offers(spark, args))
    if args.json:
        return incremental.from_page_files(_pages(spark, args))
    return incremental.from_pages(_pages(spark, args))


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)
