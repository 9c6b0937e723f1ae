"""Command-line interface. Spark settings, such as the master, come from `spark-submit`."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audits.columns import profile_columns
from tillhouse.audits.integrity import passes_key_checks
from tillhouse.feeds import (
    ALL_FEEDS,
    CHECKS,
    DAILY_FEEDS,
    EMPLOYEES,
    ORDER_FEED,
    ORDERS,
    RAW_TABLES,
    TIME_ENTRIES,
    TIME_ENTRY_FEED,
    Feed,
)
from tillhouse.marts.publish import MART_INPUTS, MartPublisher
from tillhouse.marts.views import PublishedMarts
from tillhouse.plans import serve
from tillhouse.plans.backfill import backfill
from tillhouse.plans.compact import compact_raw_tables
from tillhouse.plans.daily import daily_run, find_unfinished_days
from tillhouse.plans.refresh import MARTS, compute_control_totals, refresh_marts
from tillhouse.plans.roster_history import merge_rosters
from tillhouse.plans.sql_marts import run_sql_marts
from tillhouse.plans.takeover import import_tables
from tillhouse.plans.upsert import CurrentRecords
from tillhouse.registry import REPORTING_PACKAGES, discover_queries
from tillhouse.rules import DEFAULT_RULES, DayRange, Rules
from tillhouse.sinks.changes import consolidate
from tillhouse.sinks.database import Database
from tillhouse.sinks.table import Table
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.api import ApiSettings
from tillhouse.sources.existing import DatabaseTables
from tillhouse.sources.extract import extract
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.tables import TableFolder
from tillhouse.sources.working import WorkingTables
from tillhouse.sql_files import SqlFile
from tillhouse.streaming.daily_labor import LiveDailyLabor
from tillhouse.streaming.daily_sales import LiveDailySales
from tillhouse.streaming.feed_health import LiveFeedHealth
from tillhouse.streaming.ingest import start_ingest
from tillhouse.streaming.loaded_rows import LoadedRows
from tillhouse.streaming.open_orders import LiveOpenOrders
from tillhouse.streaming.runner import await_streams
from tillhouse.streaming.tickets import LiveTickets

Arguments = argparse.Namespace

log = logging.getLogger(__name__)

# Maximum number of result rows to print. Jobs also save their full report as a table.
MAX_DISPLAY_ROWS = 50

_KEY_VALUE_KWARGS = {
    "nargs": "+",
    "default": [],
    "type": lambda x: x.split("=", 1),
    "metavar": "OURS=THEIRS",
}

OPTIONS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "report": {
        "choices": sorted(discover_queries(REPORTING_PACKAGES)),
        "metavar": "NAME",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--no-history": {
        "action": "store_true",
        "help": "--data has no previously loaded raw tables",
    },
    "--output": {"required": True, "help": "root folder of the warehouse"},
    "--brand-output": {
        "help": "folder for the brand's copies (default: inside --output)"
    },
    "--landing": {"required": True, "help": "folder of landed responses"},
    "--from-landing": {
        "help": "take responses from this landing folder and not from --data"
    },
    "--first-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first extract day",
    },
    "--last-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last extract day",
    },
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last summary day",
    },
    "--skip-finished": {
        "action": "store_true",
        "help": "start at the first outstanding day",
    },
    "--extend-items": {
        "action": "store_true",
        "help": "append to the line-item mart if possible",
    },
    "--update-summary": {
        "action": "store_true",
        "help": "restate only the sales days that change",
    },
    "--load-spec": {
        "type": Path,
        "help": "JSON file with other field names and further tables",
    },
    "--sql-marts": {
        "type": Path,
        "help": "folder of .sql files to build after the other marts",
    },
    "--append-to": {
        "type": Path,
        "help": "JSON file of a database that gets the loaded rows too",
    },
    "--feeds": {
        "nargs": "+",
        "choices": [feed.name for feed in ALL_FEEDS],
        "default": [feed.name for feed in DAILY_FEEDS],
    },
    "--brand": {
        "default": DEFAULT_RULES.brand,
        "help": "brand name (default: %(default)s)",
    },
    "--first-summary-day": {
        "type": date.fromisoformat,
        "default": DEFAULT_RULES.first_summary_day,
    },
    "--utc-offset": {
        "type": int,
        "default": DEFAULT_RULES.local_offset_hours,
        "help": "hours from UTC to local time (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on null or repeated time entry ids",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--api": {
        "required": True,
        "type": Path,
        "help": "JSON file with the API settings",
    },
    "--database": {
        "required": True,
        "type": Path,
        "help": "JSON file with url and options",
    },
    "--called": {
        **_KEY_VALUE_KWARGS,
        "help": "tables that have another name in the database",
    },
    "--columns": {
        **_KEY_VALUE_KWARGS,
        "help": "columns that have another name in the database",
    },
    "--sql": {"required": True, "type": Path, "help": "folder of .sql files"},
    "--namespace": {
        "default": "marts",
        "help": "catalog schema of the marts (default: %(default)s)",
    },
    "--brand-only": {"action": "store_true", "help": "take the brand's copies"},
    "--save": {"help": "write the result to this new Parquet folder"},
}

_INPUT_OPTIONS = ("--data", "--no-history")
_WAREHOUSE_OPTIONS = ("--output", "--brand-output", "--namespace")
_LOAD_OPTIONS = (
    "--data",
    "--landing",
    "--output",
    "--namespace",
    "--feeds",
    "--load-spec",
)
_RULE_OPTIONS = ("--brand", "--first-summary-day", "--utc-offset")
_MART_OPTIONS = (
    *_INPUT_OPTIONS,
    *_WAREHOUSE_OPTIONS,
    "--run-date",
    *_RULE_OPTIONS,
    "--strict",
)
_DAILY_LOAD_OPTIONS = (
    "--first-day",
    "--skip-finished",
    "--from-landing",
    "--feeds",
    "--load-spec",
)
_POST_LOAD_OPTIONS = (
    "--extend-items",
    "--update-summary",
    "--sql-marts",
    "--append-to",
)


def _get_spark() -> SparkSession:
    builder = SparkSession.builder.appName("tillhouse")
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _get_stored_tables(args: Arguments) -> TableFolder:
    empty_tables = (
        [spec.table for spec in RAW_TABLES]
        if getattr(args, "no_history", False)
        else []
    )
    return TableFolder(_get_spark(), args.data, empty=empty_tables)


def _get_warehouse(args: Arguments) -> Warehouse:
    optional_args = (
        getattr(args, name, None) for name in ("brand_output", "namespace")
    )
    return Warehouse(_get_spark(), args.output, *optional_args)


def _get_feeds(args: Arguments) -> list[Feed]:
    spec = (
        json.loads(args.load_spec.read_text())
        if getattr(args, "load_spec", None)
        else {}
    )
    return [feed.with_settings(spec) for feed in ALL_FEEDS if feed.name in args.feeds]


def _get_rules(args: Arguments) -> Rules:
    return Rules(args.brand, args.first_summary_day, args.utc_offset)


def _get_working_tables(args: Arguments) -> WorkingTables:
    landing_path = getattr(args, "from_landing", None)
    landing = LandingZone(_get_spark(), landing_path) if landing_path else None
    return WorkingTables(_get_stored_tables(args), _get_warehouse(args), landing)


def _get_publisher(args: Arguments) -> MartPublisher:
    return MartPublisher(
        _get_working_tables(args),
        _get_warehouse(args),
        args.run_date,
        _get_rules(args),
        args.strict,
    )


def _get_database(settings: Path) -> Database:
    return Database(_get_spark(), **json.loads(settings.read_text()))


def _save_report(report: DataFrame, table: Table) -> DataFrame:
    """Overwrite `table` with a job's full report and log its path."""
    version = table.replace(report)
    log.info(
        "all %d rows are in %s/%s",
        version.rows_written,
        table.data_path,
        *version.folders,
    )
    return version.read()


def _import(args: Arguments) -> DataFrame:
    """Import holidays and raw history from a relational database as new tables in --data."""
    source = DatabaseTables(
        _get_database(args.database), dict(args.called), dict(args.columns)
    )
    import_tables(source, MART_INPUTS, args.data)
    report_table = Table(_get_spark(), f"{args.data}/import_figures")
    return _save_report(
        profile_columns(_get_stored_tables(args), MART_INPUTS), report_table
    )


def _extract(args: Arguments) -> None:
    """Fetch pending days from the API into the landing folder. Exit with 1 if any batch fails."""
    settings = ApiSettings(**json.loads(args.api.read_text()))
    days = DayRange(args.first_day, args.last_day)
    landing = LandingZone(_get_spark(), args.landing)
    batches = extract(
        _get_stored_tables(args)["locations"], days, settings, landing, _get_feeds(args)
    )
    report = _save_report(batches, Table(_get_spark(), f"{landing.root}/last_extract"))
    failed_batches = report.filter("failure IS NOT NULL")
    if failed_count := failed_batches.count():
        failed_batches.show(MAX_DISPLAY_ROWS, truncate=False)
        raise SystemExit(
            f"{failed_count} batches failed; the others are landed and can be loaded"
        )


def _daily(args: Arguments) -> DataFrame:
    """Load pending batches, then rebuild all ten marts and any custom SQL marts."""
    daily_run(
        _get_stored_tables(args),
        _get_warehouse(args),
        args.first_day,
        args.run_date,
        _get_rules(args),
        landing=_get_working_tables(args).landing,
        feeds=_get_feeds(args),
        strict=args.strict,
        skip_finished=args.skip_finished,
        extend_items=args.extend_items,
        update_summary=args.update_summary,
        sql_marts=SqlFile.read_all(args.sql_marts) if args.sql_marts else (),
        database=_get_database(args.append_to) if args.append_to else None,
    )
    if days := find_unfinished_days(
        _get_warehouse(args), DayRange(args.first_day, args.run_date)
    ):
        log.warning(
            "%d days from %s on have failed batches or none yet", len(days), days[0]
        )
    return compute_control_totals(_get_warehouse(args))


def _backfill(args: Arguments) -> DataFrame:
    """Load or reload a range of extract days from the landing folder."""
    days = DayRange(args.first_day, args.last_day)
    landing = LandingZone(_get_spark(), args.landing)
    report = backfill(
        landing,
        _get_stored_tables(args)["locations"],
        _get_warehouse(args),
        days,
        _get_feeds(args),
    )
    return _save_report(report, _get_warehouse(args).audit("last_backfill"))


def _ingest(args: Arguments) -> None:
    """Stream newly landed responses into the raw tables."""
    landing = LandingZone(_get_spark(), args.landing)
    locations = _get_stored_tables(args)["locations"]
    streams = [
        start_ingest(
            landing.stream(feed), feed, locations, _get_warehouse(args), args.every
        )
        for feed in _get_feeds(args)
    ]
    await_streams(*streams)


def _refresh(args: Arguments) -> DataFrame:
    """Rebuild all ten marts without loading new data."""
    refresh_marts(_get_publisher(args))
    return compute_control_totals(_get_warehouse(args))


def _sql_marts(args: Arguments) -> None:
    """Build custom marts from SQL files on top of the published marts."""
    run_sql_marts(
        _get_publisher(args), SqlFile.read_all(args.sql), reuse_published=MARTS
    )


def _compact(args: Arguments) -> DataFrame:
    """Write deduplicated copies of the raw tables."""
    report = compact_raw_tables(_get_working_tables(args), _get_warehouse(args))
    return _save_report(report, _get_warehouse(args).audit("last_compaction"))


def _merge(args: Arguments) -> None:
    """Merge loaded days into the current orders, current time entries and employee history."""
    stored_tables = _get_stored_tables(args)
    warehouse = _get_warehouse(args)
    days = DayRange(args.first_day, args.last_day).dates()
    for spec in (ORDERS, TIME_ENTRIES):
        records = CurrentRecords(warehouse, spec)
        if not records.table.exists():
            records.merge(stored_tables[spec.table])
        if warehouse.raw(spec).exists():
            records.merge(warehouse.raw(spec).read(days))
    if warehouse.raw(EMPLOYEES).exists():
        merge_rosters(warehouse, warehouse.raw(EMPLOYEES).read(days))


def _live(args: Arguments) -> None:
    """Update the live tables as responses land, loads commit and new files arrive in --data."""
    warehouse = _get_warehouse(args)
    rules = _get_rules(args)
    trigger_interval = args.every
    stored_tables = _get_stored_tables(args)
    landing = _get_working_tables(args).landing
    sales = LoadedRows(warehouse, ORDER_FEED, [ORDERS, CHECKS])
    labor = LoadedRows(warehouse, TIME_ENTRY_FEED, [TIME_ENTRIES])

    def stream_responses(feed: Feed) -> DataFrame:
        return (
            landing.stream(feed)
            if landing
            else stored_tables.stream(feed.response_table)
        )

    upstream_queries = [sales.start(trigger_interval), labor.start(trigger_interval)]
    if not trigger_interval:
        await_streams(*upstream_queries)
    orders, checks, time_entries = (
        stored_tables.stream(spec.table).union(loaded_rows.stream(spec))
        for loaded_rows in (sales, labor)
        for spec in loaded_rows.tables
    )
    await_streams(
        *upstream_queries,
        LiveDailySales(warehouse, rules).start(
            stream_responses(ORDER_FEED), trigger_interval
        ),
        LiveFeedHealth(warehouse).start(
            {f.name: stream_responses(f) for f in _get_feeds(args)}, trigger_interval
        ),
        LiveTickets(warehouse, rules).start(orders, checks, trigger_interval),
        LiveOpenOrders(warehouse, rules).start(orders, trigger_interval),
        LiveDailyLabor(warehouse, rules).start(time_entries, trigger_interval),
    )


def _consolidate(args: Arguments) -> None:
    """Compact the small files left by frequent loads. Run only while no other job is writing."""
    for table in _get_warehouse(args).tables():
        if table.exists():
            consolidate(table)


def _register(args: Arguments) -> None:
    """Register the published marts in a new catalog or namespace. Later runs update the entries."""
    serve.register_marts(_get_warehouse(args))


def _export(args: Arguments) -> None:
    """Export the published marts to a relational database."""
    serve.export_marts(
        _get_warehouse(args), _get_database(args.database), args.brand_only
    )


def _list_unused(args: Arguments) -> None:
    """Print the folders that no current table uses, for a retention job to expire."""
    for table in _get_warehouse(args).tables():
        for folder in table.unused_folders():
            print(folder)


def _report(args: Arguments) -> DataFrame:
    """Run a named audit, report or model on the warehouse and its published marts."""
    marts = PublishedMarts(
        _get_working_tables(args),
        args.run_date,
        _get_rules(args),
        warehouse=_get_warehouse(args),
    )
    return discover_queries()[args.report](_get_spark(), marts)


def _query(args: Arguments) -> DataFrame:
    """Run any named query directly on a folder of tables, with the default dates and rules."""
    return discover_queries()[args.name](_get_spark(), args.data)


def _list(_args: Arguments) -> None:
    """Print the named queries."""
    print(
        "\n".join(
            f"{name:32}{query.__doc__}"
            for name, query in sorted(discover_queries().items())
        )
    )


COMMANDS: dict[str, tuple[Callable[[Arguments], DataFrame | None], Sequence[str]]] = {
    "import": (_import, ("--database", "--data", "--called", "--columns", "--save")),
    "extract": (
        _extract,
        ("--data", "--landing", "--api", "--first-day", "--last-day", "--feeds"),
    ),
    "daily": (_daily, (*_MART_OPTIONS, *_DAILY_LOAD_OPTIONS, *_POST_LOAD_OPTIONS)),
    "backfill": (_backfill, (*_LOAD_OPTIONS, "--first-day", "--last-day", "--save")),
    "ingest": (_ingest, (*_LOAD_OPTIONS, "--every")),
    "refresh": (_refresh, _MART_OPTIONS),
    "sql-marts": (_sql_marts, (*_MART_OPTIONS, "--sql")),
    "compact": (_compact, (*_INPUT_OPTIONS, "--output", "--save")),
    "merge": (_merge, (*_INPUT_OPTIONS, "--output", "--first-day", "--last-day")),
    "live": (
        _live,
        (
            "--data",
            "--from-landing",
            *_WAREHOUSE_OPTIONS,
            *_RULE_OPTIONS,
            "--feeds",
            "--every",
        ),
    ),
    "consolidate": (_consolidate, _WAREHOUSE_OPTIONS),
    "register": (_register, _WAREHOUSE_OPTIONS),
    "export": (_export, (*_WAREHOUSE_OPTIONS, "--database", "--brand-only")),
    "unused": (_list_unused, _WAREHOUSE_OPTIONS),
    "report": (
        _report,
        (
            "report",
            *_INPUT_OPTIONS,
            "--from-landing",
            "--output",
            "--run-date",
            *_RULE_OPTIONS,
            "--save",
        ),
    ),
    "query": (_query, ("name", "--data", "--save")),
    "list": (_list, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and save or preview its result, if any."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.run(args)
    if getattr(args, "save", None):
        result.write.parquet(args.save)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    query_name = getattr(args, "report", None) or getattr(args, "name", None)
    if query_name == "primary_key_check" and not passes_key_checks(result):
        raise SystemExit("the labor mart has null or repeated keys")
