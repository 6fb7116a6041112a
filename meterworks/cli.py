"""Command-line interface: ``python -m meterworks <command>`` or ``spark-submit meterworks/__main__.py <command>``.

Each command runs one job, so any scheduler can call it. A failed job exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterworks import plans
from meterworks.catalog import recover_all_tables
from meterworks.jobs import (
    chains,
    downloads,
    exports,
    ingest,
    landing,
    revisions,
    rollups,
)
from meterworks.jobs.ledger import Ledger
from meterworks.operators.date_ranges import serve_requests
from meterworks.operators.rollups import sql_over_readings
from meterworks.schemas import (
    EXPORT_ID,
    HOUSEHOLD_METER_ID,
    LINE_NO,
    METER_ID,
    TABLE_SCHEMAS,
)
from meterworks.session import build_session
from meterworks.sinks.warehouse import Warehouse
from meterworks.sources.bundles import read_daily_bundles, read_history_bundles
from meterworks.sources.drop_folder import (
    LISTING_COLUMNS,
    Household,
    list_drop_folder,
    read_daily_exports,
    read_history_exports,
)
from meterworks.sources.landing import scan_landing
from meterworks.sources.tables import scan_table
from meterworks.streaming.exports import incremental_ingest
from meterworks.streaming.runner import StreamRun

Arguments = argparse.Namespace

_FORM_DATE_KWARGS = {
    "nargs": 3,
    "metavar": ("DAY", "MONTH", "YEAR"),
    "required": True,
    "help": "such as 03 Aug 2020",
}
_OPTIONS = {
    "--drop": {"required": True, "help": "folder of daily CSV exports"},
    "--history": {"required": True, "help": "folder of historical CSV exports"},
    "--landing": {"required": True, "help": "landing folder"},
    "--lake": {"required": True, "help": "lake folder"},
    "--revisions": {
        "required": True,
        "help": "Parquet path of the provider's corrections",
    },
    "--downloads": {
        "required": True,
        "help": "folder of one household's plain *.csv downloads",
    },
    "--corrections": {
        "help": "Parquet path of corrections that have come in meanwhile"
    },
    "--staged-history": {
        "help": "Parquet path of readings that are older than the landing folder"
    },
    "--series-table": {
        "default": "daily_usage_series",
        "help": "table of the accounts' series (default: %(default)s)",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream remembers its progress",
    },
    "--staging": {
        "default": "staging_readings",
        "help": "staging table (default: %(default)s)",
    },
    "--avg-table": {
        "default": "daily_avg_kwh",
        "help": "table of daily averages (default: %(default)s)",
    },
    "--sum-table": {
        "default": "daily_sum_kwh",
        "help": "table of daily totals (default: %(default)s)",
    },
    "--table": {"required": True, "help": "table to write"},
    "--quarantine-table": {"required": True, "help": "table for the failing lines"},
    "--run-date": {
        "required": True,
        "type": datetime.date.fromisoformat,
        "help": "the day before it is landed",
    },
    "--from-date": _FORM_DATE_KWARGS,
    "--to-date": _FORM_DATE_KWARGS,
    "--first-day": {
        "type": datetime.date.fromisoformat,
        "help": "first day to publish",
    },
    "--last-day": {"type": datetime.date.fromisoformat, "help": "last day to publish"},
    "--impute": {
        "action": "store_true",
        "help": "fill missing kWh with the mean of the meter's batch",
    },
    "--bundled": {
        "action": "store_true",
        "help": "each CSV file holds many exports, with columns that label them",
    },
    "--meter": {
        "type": int,
        "help": "the folder holds plain *.csv downloads, all of this meter",
    },
    "--time-zone": {
        "default": "UTC",
        "help": "with --meter, a download is of the run of the day it came in this zone",
    },
    "--register": {
        "help": "Parquet path of the meter register; without it the last one given stays in force"
    },
    "--connector": {
        "help": "Spark format through which the tables are read and written, such as jdbc or orc"
    },
    "--table-option": {
        "default": "table",
        "help": "the connector's option that names a table, or '' for names in a catalog (default: %(default)s)",
    },
    "--kept-beside": {
        "default": "staging_readings",
        "help": "catalog table beside which the corrections and accounts in force are kept (default: %(default)s)",
    },
    "--requests": {
        "required": True,
        "help": "Parquet path of the date ranges that were requested",
    },
    "--audit": {"required": True, "help": "folder under which the verdicts are filed"},
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "for the connector; may repeat",
    },
    "--restore": {
        "action": "store_true",
        "help": "copy a connector's table first, and put it back if the write fails",
    },
    "--all-meters": {
        "action": "store_true",
        "help": "one row per day instead of one per meter and day",
    },
    "--interval": {
        "help": "keep running and look for input this often, such as '15 minutes'"
    },
    "--data": {"required": True, "help": "data folder"},
    "--output": {
        "help": "new Parquet folder for the result; without it the first rows are shown"
    },
    "statement": {"help": "SQL in which 'readings' stands for the staging table"},
    "plan": {
        "choices": sorted(plans.catalogue()),
        "metavar": "plan",
        "help": "one of: %(choices)s",
    },
}
_CONNECTOR_OPTIONS = "--connector", "--table-option", "--option", "--restore"
_OPTIONAL_INPUT_OPTIONS = "--staged-history", "--corrections", "--register"
_DASHBOARD_OPTIONS = "--series-table", "--kept-beside", *_CONNECTOR_OPTIONS
_INGEST_OPTIONS = "--drop", "--bundled", "--meter", "--time-zone", "--landing"
_DAILY_OPTIONS = "--run-date", "--drop", "--bundled", "--meter", "--landing"
_TABLE_OPTIONS = "--staging", "--avg-table", "--sum-table"
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]
] = {}


def _command(name: str, *options: str) -> Callable:
    def register(handler: Callable[[SparkSession, Arguments], None]) -> Callable:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _read_archive(spark: SparkSession, args: Arguments) -> tuple[DataFrame, DataFrame]:
    lines_df = (read_daily_bundles if args.bundled else read_daily_exports)(
        spark, args.drop
    )
    listing_df = (
        lines_df.select(*LISTING_COLUMNS)
        if args.bundled
        else list_drop_folder(spark, args.drop)
    )
    return listing_df.dropna().dropDuplicates([EXPORT_ID]), lines_df.dropna(
        subset=[LINE_NO]
    )


def _read_optional_table(
    spark: SparkSession, table_name: str, path: str | None
) -> DataFrame | None:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path) if path else None


def _read_meter_register(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return _read_optional_table(spark, "meters", args.register)


def _read_optional_inputs(
    spark: SparkSession, args: Arguments
) -> dict[str, DataFrame | None]:
    return {
        "history": _read_optional_table(spark, "readings", args.staged_history),
        "revisions": _read_optional_table(spark, "reading_revisions", args.corrections),
        "meters": _read_meter_register(spark, args),
    }


def _build_ingest_kwargs(args: Arguments) -> dict:
    household = None if args.meter is None else Household(args.meter, args.time_zone)
    return {"bundled": args.bundled, "household": household}


def _household(args: Arguments) -> int:
    return HOUSEHOLD_METER_ID if args.meter is None else args.meter


def _build_warehouse(args: Arguments) -> Warehouse:
    if not args.connector:
        raise SystemExit(f"{args.command} needs --connector")
    return Warehouse(
        args.connector,
        dict(map(_parse_key_value, args.option)),
        args.table_option,
        args.restore,
    )


@_command("daily-ingest", *_DAILY_OPTIONS, "--staging", "--register", "--impute")
def _daily_ingest(spark: SparkSession, args: Arguments) -> None:
    """Clean and land yesterday's exports, then reload the staging table."""
    locations = args.drop, args.landing, args.staging
    ingest.daily_ingest(
        spark,
        args.run_date,
        *locations,
        args.impute,
        args.bundled,
        args.meter,
        _read_meter_register(spark, args),
    )


@_command(
    "daily-dashboard",
    *_DAILY_OPTIONS,
    *_TABLE_OPTIONS,
    *_OPTIONAL_INPUT_OPTIONS,
    *_DASHBOARD_OPTIONS,
)
def _daily_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Clean and land yesterday's exports, then replace a warehouse's staging table, rollups and series."""
    locations = (
        args.drop,
        args.landing,
        _build_warehouse(args),
        args.staging,
        args.avg_table,
        args.sum_table,
        args.series_table,
    )
    source_kwargs = {"bundled": args.bundled, "meter_id": args.meter}
    chains.daily_run_to_dashboard(
        spark,
        args.run_date,
        *locations,
        args.kept_beside,
        **_read_optional_inputs(spark, args),
        **source_kwargs,
    )


@_command("catch-up", *_INGEST_OPTIONS, *_TABLE_OPTIONS, *_OPTIONAL_INPUT_OPTIONS)
def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Do every outstanding daily run of the drop folder, then reload staging and refresh the rollups."""
    locations = args.drop, args.landing, args.staging, args.avg_table, args.sum_table
    chains.catch_up(
        spark,
        *locations,
        **_build_ingest_kwargs(args),
        **_read_optional_inputs(spark, args),
    )


@_command("ingest-household", "--downloads", "--meter", "--landing", *_TABLE_OPTIONS)
def _ingest_household(spark: SparkSession, args: Arguments) -> None:
    """Take one household's plain CSV downloads all the way to its daily averages and totals."""
    locations = (
        args.downloads,
        args.landing,
        args.staging,
        args.avg_table,
        args.sum_table,
    )
    chains.ingest_household(spark, *locations, _household(args))


@_command(
    "publish-dashboard", "--landing", "--register", "--staging", *_DASHBOARD_OPTIONS
)
def _publish_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Load the landing folder into a warehouse, with the corrections in force, and publish the accounts' series."""
    locations = args.landing, _build_warehouse(args), args.staging, args.series_table
    chains.publish_dashboard(
        spark,
        *locations,
        _read_meter_register(spark, args),
        kept_beside=args.kept_beside,
    )


@_command(
    "backfill",
    "--from-date",
    "--to-date",
    "--history",
    "--bundled",
    "--meter",
    "--landing",
    "--impute",
)
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Clean and land historical exports as one labelled batch."""
    date_range = args.from_date, args.to_date
    source_kwargs = {"bundled": args.bundled, "meter_id": args.meter}
    print(
        ingest.backfill(
            spark, args.history, args.landing, *date_range, args.impute, **source_kwargs
        )
    )


@_command("incremental-ingest", *_INGEST_OPTIONS, "--checkpoint", "--interval")
def _incremental_ingest(spark: SparkSession, args: Arguments) -> None:
    """Land every export that has not been seen before."""
    stream_config = StreamRun(args.checkpoint, args.interval)
    incremental_ingest(
        spark, args.drop, args.landing, stream_config, **_build_ingest_kwargs(args)
    ).awaitTermination()


@_command("ledger", "--landing", "--output")
def _show_ledger(spark: SparkSession, args: Arguments) -> None:
    """Show which files of the drop folder have been consumed, newest first."""
    _write_or_show(
        Ledger(spark, args.landing).entries().orderBy("intake", ascending=False),
        args.output,
    )


@_command("audit-landing", "--landing", "--output")
def _audit_landing(spark: SparkSession, args: Arguments) -> None:
    """Show what a reload makes of each file that another tool has put into the landing folder."""
    _write_or_show(landing.audit_files(spark, args.landing), args.output)


@_command(
    "deletable-downloads", "--downloads", "--meter", "--staging", "--audit", "--output"
)
def _list_deletable_downloads(spark: SparkSession, args: Arguments) -> None:
    """List the raw downloads whose every reading is staged, so that their owner can delete them."""
    locations = args.downloads, args.staging, args.audit
    _write_or_show(
        downloads.deletable_downloads(spark, *locations, _household(args)), args.output
    )


@_command("serve-requests", "--requests", "--staging", "--output")
def _serve_requests(spark: SparkSession, args: Arguments) -> None:
    """Serve requested date ranges from the staging table, reading only their days."""
    requests_df = _read_optional_table(spark, "range_requests", args.requests)
    _write_or_show(
        serve_requests(requests_df, scan_table(spark, args.staging)), args.output
    )


@_command("reload-staging", "--landing", "--staging", "--register")
def _reload_staging(spark: SparkSession, args: Arguments) -> None:
    """Replace the staging table with all of the landing folder."""
    landing.reload_staging(
        spark, args.landing, args.staging, meters=_read_meter_register(spark, args)
    )


@_command("refresh-rollups", *_TABLE_OPTIONS, "--all-meters", *_CONNECTOR_OPTIONS)
def _refresh_rollups(spark: SparkSession, args: Arguments) -> None:
    """Recompute the daily average and total tables."""
    tables = (args.staging, args.avg_table, args.sum_table)
    group_keys = () if args.all_meters else (METER_ID,)
    if args.connector:
        warehouse = _build_warehouse(args)
        rollups.refresh_warehouse_rollups(
            warehouse.read(spark, args.staging), warehouse, *tables[1:], group_keys
        )
    else:
        rollups.refresh_rollups(spark, *tables, group_keys)


@_command("apply-revisions", "--revisions", *_TABLE_OPTIONS)
def _apply_revisions(spark: SparkSession, args: Arguments) -> None:
    """Merge corrections into the staging table and update the affected days of the per-meter rollups."""
    revisions_df = spark.read.schema(TABLE_SCHEMAS["reading_revisions"]).parquet(
        args.revisions
    )
    revisions.apply_revisions(revisions_df, args.staging)
    revisions.update_rollups(revisions_df, args.staging, args.avg_table, args.sum_table)


@_command("publish", "--landing", "--lake", "--first-day", "--last-day")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the landing folder to a lake that holds each meter's day once."""
    landing.publish_to_lake(
        scan_landing(spark, args.landing), args.lake, args.first_day, args.last_day
    )


@_command("compact", "--landing", "--table")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the landing folder as a few large files per month and show the manifest."""
    landing.compact_landing(spark, args.landing, args.table).orderBy(
        "landing_month"
    ).show(truncate=False)


@_command("merge-exports", "--drop", "--bundled", "--table")
def _merge_exports(spark: SparkSession, args: Arguments) -> None:
    """Upsert both days of every export into one table."""
    exports.merge_overlapping_exports(*_read_archive(spark, args), args.table)


@_command("quarantine", "--drop", "--bundled", "--table", "--quarantine-table")
def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Split all export lines into a clean table and a quarantine."""
    exports.quarantine_export_lines(
        *_read_archive(spark, args), args.table, args.quarantine_table
    )


@_command("rebuild", "--history", "--drop", "--bundled", "--landing", *_TABLE_OPTIONS)
def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Fill a new landing folder from all raw exports, then replace staging and both rollups."""
    read_history = read_history_bundles if args.bundled else read_history_exports
    history_df = read_history(spark, args.history).dropna(subset=[METER_ID, LINE_NO])
    tables = args.staging, args.avg_table, args.sum_table
    exports.rebuild_from_exports(
        history_df, *_read_archive(spark, args), args.landing, *tables
    )


@_command("sql", "statement", "--staging", "--output")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over the staged readings and the published tables."""
    recover_all_tables(spark)
    _write_or_show(
        sql_over_readings(scan_table(spark, args.staging), args.statement), args.output
    )


@_command("run", "plan", "--data", "--output")
def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made plan over a data folder."""
    _write_or_show(plans.catalogue()[args.plan](spark, args.data), args.output)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def parse(argv: Sequence[str] | None = None) -> Arguments:
    parser = argparse.ArgumentParser(
        prog="meterworks", description="Jobs for interval meter readings."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help="a Spark setting; may repeat",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("meterworks").setLevel(logging.INFO)
    args.run(
        build_session(f"meterworks {args.command}", settings=dict(args.conf)), args
    )
