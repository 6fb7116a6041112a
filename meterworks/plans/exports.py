"""Plans that read, validate and merge raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions import clock
from meterworks.jobs import chains
from meterworks.jobs import exports as jobs
from meterworks.jobs.downloads import audit_downloads
from meterworks.jobs.ingest import scan_uploads
from meterworks.jobs.rollups import read_rollups
from meterworks.operators import audits, cleaning, csv_exports, downloads, exports
from meterworks.plans.workspace import Workspace
from meterworks.schemas import (
    DAY,
    EXPORT_ID,
    KWH,
    LINE_NO,
    METER_ID,
    RAW_KWH,
    RAW_TIME,
    RUN_DATE,
    TIME,
)
from meterworks.session import build_sized_session
from meterworks.sources.landing import scan_landing
from meterworks.sources.tables import load_table

PROVIDER_TIME_ZONE = "America/Vancouver"


def _load_daily_exports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "export_files"), load_table(
        spark, data_dir, "export_rows"
    )


def scan_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the two non-PII fields of every record in the uploaded files, resolving them by header name."""
    return scan_uploads(
        load_table(spark, data_dir, "csv_files"), Workspace(spark).root, "uploads"
    )


def ingest_household_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, land and stage the uploaded files, and return each household's rollups with each day's source file."""
    workspace = Workspace(spark)
    rollup_tables = workspace.table("daily_avg_kwh"), workspace.table("daily_sum_kwh")
    files = load_table(spark, data_dir, "csv_files")
    chains.ingest_downloads(
        files, workspace.path("landing"), workspace.table("staging"), *rollup_tables
    )
    landed = scan_landing(spark, workspace.path("landing"))
    source_files = landed.groupBy(METER_ID, clock.to_interval_day(TIME).alias(DAY)).agg(
        F.max(EXPORT_ID).alias("file_id")
    )
    return source_files.join(read_rollups(spark, *rollup_tables), [METER_ID, DAY])


def purge_stored_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a purge and return each uploaded file's status, which is ``purged`` if all its readings are stored."""
    files = load_table(spark, data_dir, "csv_files")
    readings = load_table(spark, data_dir, "readings")
    return audit_downloads(files, readings, Workspace(spark).root).replace(
        downloads.STORED, "purged", ["status"]
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the headers of the uploaded files to warehouse column names and flag collisions."""
    return csv_exports.normalise_header_names(load_table(spark, data_dir, "csv_files"))


def scan_latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest export in each drop folder, with counts of superseded exports and ignored files."""
    return exports.scan_latest_export(*_load_daily_exports(spark, data_dir))


def drop_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all export lines without their PII columns."""
    return exports.drop_pii(load_table(spark, data_dir, "export_rows"))


def filter_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's unparsed lines for the day before its run date."""
    lines = cleaning.filter_day(
        exports.join_export_metadata(*_load_daily_exports(spark, data_dir))
    )
    return lines.select(EXPORT_ID, LINE_NO, RUN_DATE, RAW_TIME, RAW_KWH)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export line's timestamp, returning null unless it matches the daily run's strict format."""
    return load_table(spark, data_dir, "export_rows").select(
        EXPORT_ID, LINE_NO, clock.parse_timestamp(RAW_TIME).alias(TIME)
    )


def parse_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each history line's timestamp in any format that the backfill supports."""
    timestamp = clock.parse_timestamp_lenient(RAW_TIME)
    return load_table(spark, data_dir, "history_rows").select(
        METER_ID, LINE_NO, timestamp.alias(TIME)
    )


def coerce_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each export line's kWh to a number and classify the raw value as ``valid``, ``missing`` or ``invalid``."""
    return cleaning.with_kwh(load_table(spark, data_dir, "export_rows")).select(
        EXPORT_ID, LINE_NO, KWH, "kwh_kind"
    )


def check_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each export's kWh column is numeric."""
    return cleaning.check_numeric(load_table(spark, data_dir, "export_rows"))


def pii_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines where PII leaked into a retained column."""
    return audits.pii_leak_audit(load_table(spark, data_dir, "export_rows"))


def timestamp_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp formats used in each historical export."""
    return audits.timestamp_format_audit(load_table(spark, data_dir, "history_rows"))


def frequent_kwh_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent raw kWh strings across daily and historical exports."""
    daily, history = (
        load_table(spark, data_dir, name).select(RAW_KWH)
        for name in ("export_rows", "history_rows")
    )
    return audits.frequent_kwh_texts(daily.unionByName(history))


def wall_clock_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert historical local timestamps to UTC, handling both daylight saving transitions."""
    return audits.wall_clock_to_utc(
        load_table(spark, data_dir, "history_rows"), PROVIDER_TIME_ZONE
    )


def export_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly readings that the provider filled in, blanked or changed between consecutive exports."""
    sized_session = build_sized_session(load_table(spark, data_dir, "export_rows"))
    return exports.export_restatements(*_load_daily_exports(sized_session, data_dir))


def merge_overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exports into one table, and return it."""
    workspace = Workspace(spark)
    jobs.merge_overlapping_exports(
        *_load_daily_exports(spark, data_dir), workspace.table("merged")
    )
    return workspace.read("merged").select(EXPORT_ID, LINE_NO, METER_ID, TIME, KWH)


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all export lines into clean and quarantine tables, and return the quarantine table."""
    workspace = Workspace(spark)
    jobs.quarantine_export_lines(
        *_load_daily_exports(spark, data_dir),
        workspace.table("clean"),
        workspace.table("quarantine"),
    )
    return workspace.read("quarantine")


def rebuild_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild from raw lines, and return the rollups with the source and row count of each landed day."""
    workspace = Workspace(spark)
    landing_path = workspace.path("landing")
    rollup_tables = (workspace.table("daily_avg_kwh"), workspace.table("daily_sum_kwh"))
    history = load_table(spark, data_dir, "history_rows")
    jobs.rebuild_from_exports(
        history,
        *_load_daily_exports(spark, data_dir),
        landing_path,
        workspace.table("staging"),
        *rollup_tables,
    )
    source = F.when(F.isnull(EXPORT_ID), "history").otherwise("daily")
    grouped = scan_landing(spark, landing_path).groupBy(
        METER_ID, clock.to_interval_day(TIME).alias(DAY), source.alias("source")
    )
    return grouped.agg(F.count("*").alias("n_rows")).join(
        read_rollups(spark, *rollup_tables), [METER_ID, DAY]
    )
