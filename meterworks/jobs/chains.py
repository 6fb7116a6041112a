"""End-to-end pipelines, from raw input files to the reporting tables.

Every step is idempotent, so a failed pipeline can simply be rerun.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.filesystem import HadoopPath
from meterworks.functions.clock import to_interval_day
from meterworks.jobs.ingest import clean_daily, land_pending_runs, read_once
from meterworks.jobs.landing import (
    to_staging_rows,
    land_if_newer,
    land_staged_history,
    loadable_readings,
    reload_staging,
)
from meterworks.jobs.revisions import upsert_active_revisions
from meterworks.jobs.rollups import refresh_rollups, refresh_warehouse_rollups
from meterworks.operators import cleaning
from meterworks.operators.csv_exports import CSV_TEXT, RECORD_NO, parse_export_records
from meterworks.operators.exports import CSV_SUFFIX
from meterworks.operators.rollups import account_series
from meterworks.operators.skew import skew_join
from meterworks.schemas import (
    ACCOUNT_ID,
    DAY,
    EXPORT_ID,
    HOUSEHOLD_METER_ID,
    LINE_NO,
    METER_ID,
    TIME,
)
from meterworks.session import briefly_checkpointed
from meterworks.sinks.folders import write_audit_report
from meterworks.sinks.warehouse import Warehouse
from meterworks.sources.drop_folder import Household, read_household_exports


def ingest_downloads(
    files: DataFrame,
    landing_folder: str,
    staging_table: str,
    avg_table: str,
    sum_table: str,
) -> None:
    """Ingest household ``*.csv`` downloads (``csv_files`` rows) and compute each household's daily average and total.

    A download may cover any days. If it is unreadable or any record lacks a valid timestamp, the entire file is
    rejected and the reason is written to an audit report. Each day is taken from the accepted download with the highest
    ``file_id`` that has records for it, regardless of arrival order. That id is landed as ``export_id``.
    """
    downloads = files.filter(F.col("file_name").endswith(CSV_SUFFIX)).select(
        METER_ID,
        F.col("file_id").alias(EXPORT_ID),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        CSV_TEXT,
    )
    lines = parse_export_records(downloads).withColumnRenamed(RECORD_NO, LINE_NO)
    with briefly_checkpointed(cleaning.parse_download_lines(lines)) as parsed_lines:
        _publish_downloads(
            parsed_lines, landing_folder, staging_table, avg_table, sum_table
        )


def ingest_household(
    spark: SparkSession,
    folder: str,
    landing_folder: str,
    staging_table: str,
    avg_table: str,
    sum_table: str,
    meter_id: int = HOUSEHOLD_METER_ID,
) -> None:
    """Like ``ingest_downloads``, for one household's folder of plain files. Each day uses its last modified file."""
    with read_once(
        cleaning.parse_download_lines(read_household_exports(spark, folder, meter_id)),
        folder,
    ) as parsed_lines:
        _publish_downloads(
            parsed_lines, landing_folder, staging_table, avg_table, sum_table
        )


def _publish_downloads(
    parsed_lines: DataFrame,
    landing_folder: str,
    staging_table: str,
    avg_table: str,
    sum_table: str,
) -> None:
    with briefly_checkpointed(cleaning.rejected_downloads(parsed_lines)) as rejected:
        accepted = skew_join(parsed_lines, rejected, [METER_ID, EXPORT_ID], "left_anti")
        land_if_newer(cleaning.select_source_per_day(accepted), landing_folder)
        write_audit_report(
            rejected,
            landing_folder,
            "rejected_downloads",
            "latest",
            replacing=parsed_lines.select(METER_ID, EXPORT_ID),
        )
    reload_staging(parsed_lines.sparkSession, landing_folder, staging_table)
    refresh_rollups(parsed_lines.sparkSession, staging_table, avg_table, sum_table)


def catch_up(
    spark: SparkSession,
    drop_folder: str,
    landing_folder: str,
    staging_table: str,
    avg_table: str,
    sum_table: str,
    history: DataFrame | None = None,
    revisions: DataFrame | None = None,
    bundled: bool = False,
    meters: DataFrame | None = None,
    household: Household | None = None,
) -> None:
    """Process all pending daily runs in one pass, then reload staging once and overwrite both rollups.

    ``history`` holds readings staged before the landing folder existed, and only needs to be passed once.
    ``revisions`` and ``meters`` are persisted and apply to all later runs. Any of them may precede the first export.
    See ``land_pending_runs`` for which runs are processed and why their order does not matter.
    """
    _ingest_history_and_revisions(
        spark, landing_folder, staging_table, history, revisions
    )
    land_pending_runs(spark, drop_folder, landing_folder, bundled, household)
    reload_staging(spark, landing_folder, staging_table, meters=meters)
    refresh_rollups(spark, staging_table, avg_table, sum_table)


def _ingest_history_and_revisions(
    spark: SparkSession,
    landing_folder: str,
    kept_beside: str,
    history: DataFrame | None,
    revisions: DataFrame | None,
) -> None:
    HadoopPath(spark, landing_folder).make_folder()
    if history is not None:
        land_staged_history(history, landing_folder)
    if revisions is not None:
        upsert_active_revisions(revisions, kept_beside)


def publish_dashboard(
    spark: SparkSession,
    landing_folder: str,
    warehouse: Warehouse,
    staging_table: str,
    series_table: str,
    meters: DataFrame | None = None,
    audit_folder: str | None = None,
    kept_beside: str | None = None,
    rollup_tables: tuple[str, str] | None = None,
) -> DataFrame:
    """Load the landing folder into a warehouse, publish each account's daily series, and return the stored series.

    ``kept_beside`` names the catalog staging table whose companion tables hold the active revisions and accounts; the
    table itself need not exist. ``rollup_tables`` names the warehouse tables for daily averages and totals per meter.
    The rollups and the series are all computed from the warehouse's staging table, so they are consistent.

    Meters missing from the meter registry are staged without an account and reported alongside the rejected objects.
    """
    with loadable_readings(spark, landing_folder, audit_folder) as readings:
        staging_rows = to_staging_rows(readings, kept_beside, meters)
        staged = warehouse.replace(
            staging_table, staging_rows.withColumn(DAY, to_interval_day(TIME))
        )
    unlisted_meters = (
        staged.filter(F.isnull(ACCOUNT_ID))
        .groupBy(METER_ID)
        .agg(F.count("*").alias("n_rows"))
    )
    write_audit_report(
        unlisted_meters, audit_folder or landing_folder, "unlisted_meters", "latest"
    )
    # Use the date column: some warehouses apply time zone conversion to timestamps, but never to dates.
    dated_readings = staged.withColumn(TIME, F.col(DAY))
    if rollup_tables:
        refresh_warehouse_rollups(dated_readings, warehouse, *rollup_tables)
    return warehouse.replace(series_table, account_series(dated_readings))


def daily_run_to_dashboard(
    spark: SparkSession,
    run_date: datetime.date,
    drop_folder: str,
    landing_folder: str,
    warehouse: Warehouse,
    staging_table: str,
    avg_table: str,
    sum_table: str,
    series_table: str,
    kept_beside: str,
    *,
    history: DataFrame | None = None,
    revisions: DataFrame | None = None,
    meters: DataFrame | None = None,
    bundled: bool = False,
    meter_id: int | None = None,
    require_export: bool = True,
) -> DataFrame:
    """Land the day before ``run_date``, then overwrite the warehouse's staging table, both rollups and the series.

    As in ``catch_up``, ``history``, ``revisions`` and ``meters`` are only needed when new. Returns the stored series.
    See ``publish_dashboard`` for ``kept_beside`` and ``clean_daily`` for the last three parameters.
    """
    _ingest_history_and_revisions(
        spark, landing_folder, kept_beside, history, revisions
    )
    source_options = {"bundled": bundled, "meter_id": meter_id}
    clean_daily(
        spark,
        drop_folder,
        landing_folder,
        run_date,
        **source_options,
        require_export=require_export,
    )
    table_options = {
        "kept_beside": kept_beside,
        "rollup_tables": (avg_table, sum_table),
    }
    return publish_dashboard(
        spark,
        landing_folder,
        warehouse,
        staging_table,
        series_table,
        meters,
        **table_options,
    )
