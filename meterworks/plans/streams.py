"""Plans that run each streaming job until all input files are processed, then return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterworks.plans.workspace import Workspace
from meterworks.schemas import (
    ACCOUNT_ID,
    DAY,
    HOUR_START,
    KWH,
    METER_ID,
    TABLE_SCHEMAS,
    TIME,
)
from meterworks.sources.streams import file_stream
from meterworks.sources.tables import load_table, table_path
from meterworks.streaming import exports, feed, readings


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return file_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily row count, average kWh and total kWh per account."""
    workspace = Workspace(spark)
    readings_df = _read_stream(spark, data_dir, "readings")
    readings.stream_daily_rollups(
        readings_df, workspace.table("rollups"), workspace.stream_run()
    ).awaitTermination()
    return workspace.read("rollups").select(
        ACCOUNT_ID, DAY, "n_rows", "avg_kwh", "sum_kwh"
    )


def stream_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each reading, excluding withdrawn readings."""
    workspace = Workspace(spark)
    revisions_df = _read_stream(spark, data_dir, "reading_revisions")
    table_names = workspace.table("winners"), workspace.table("in_force")
    readings.stream_apply_revisions(
        revisions_df, *table_names, workspace.stream_run()
    ).awaitTermination()
    return workspace.read("in_force").select(
        METER_ID, TIME, "revision_id", "issued_at", KWH
    )


def stream_export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for export rows by run date."""
    workspace = Workspace(spark)
    export_rows_df = _read_stream(spark, data_dir, "export_rows")
    export_files_df = load_table(spark, data_dir, "export_files")
    table_names = (workspace.table("exports"), workspace.table("runs"))
    exports.stream_export_quality(
        export_rows_df, export_files_df, *table_names, workspace.stream_run()
    ).awaitTermination()
    return workspace.read("runs")


def stream_hourly_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time messages into hourly readings and count late arrivals."""
    workspace = Workspace(spark)
    messages_df = _read_stream(spark, data_dir, "meter_feed")
    table_names = (
        workspace.table("intervals"),
        workspace.table("late"),
        workspace.table("hourly"),
    )
    feed.stream_hourly_kwh(
        messages_df, *table_names, workspace.stream_run()
    ).awaitTermination()
    return workspace.read("hourly").select(
        METER_ID, HOUR_START, KWH, "n_intervals", "n_late"
    )


def stream_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage per account over a one-hour window that slides every 15 minutes."""
    workspace = Workspace(spark)
    messages_df = _read_stream(spark, data_dir, "meter_feed")
    table_names = workspace.table("intervals"), workspace.table("demand")
    feed.stream_rolling_demand(
        messages_df, *table_names, workspace.stream_run()
    ).awaitTermination()
    return workspace.read("demand").select(
        ACCOUNT_ID, "window_start", "sum_kwh", "n_intervals"
    )


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's latest valid reading and the time its last message was received."""
    workspace = Workspace(spark)
    messages_df = _read_stream(spark, data_dir, "meter_feed")
    feed.stream_latest_reading(
        messages_df, workspace.table("latest"), workspace.stream_run()
    ).awaitTermination()
    return workspace.read("latest").select(
        METER_ID, "last_received_at", "message_id", TIME, KWH
    )


def stream_meter_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's reporting gaps longer than one hour."""
    workspace = Workspace(spark)
    messages_df = _read_stream(spark, data_dir, "meter_feed")
    table_names = workspace.table("spans"), workspace.table("silences")
    feed.stream_meter_silences(
        messages_df, *table_names, workspace.stream_run()
    ).awaitTermination()
    return workspace.read("silences").drop("end_day")


def stream_usage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose hourly usage rate exceeds twice the meter's historical 99th percentile."""
    workspace = Workspace(spark)
    messages_df = _read_stream(spark, data_dir, "meter_feed")
    history_df = load_table(spark, data_dir, "readings")
    feed.stream_usage_alerts(
        messages_df, history_df, workspace.table("alerts"), workspace.stream_run()
    ).awaitTermination()
    return workspace.read("alerts").select(
        "message_id", METER_ID, TIME, KWH, "high_kwh"
    )
