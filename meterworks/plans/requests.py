"""Query plans for the date ranges submitted to the provider's export form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions import dates
from meterworks.jobs.landing import staging
from meterworks.operators import date_ranges
from meterworks.operators.rollups import daily_rollups
from meterworks.plans.workspace import Workspace
from meterworks.schemas import EXPORT_ID, OBJECT_NAME, RUN_DATE
from meterworks.sources.tables import load_table


def range_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's parsed date range, validation status and backfill batch label."""
    labelled_df = date_ranges.label_ranges(
        load_table(spark, data_dir, "range_requests")
    )
    return labelled_df.select(
        "request_id", "from_date", "to_date", "status", "batch_label", "n_days"
    )


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that match each request's meter and date range."""
    requests_df = load_table(spark, data_dir, "range_requests")
    return date_ranges.serve_requests(
        requests_df, load_table(spark, data_dir, "readings")
    )


def serve_staged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition readings by day, read only the requested partitions, and return daily rollups per request."""
    workspace = Workspace(spark)
    staging(workspace.table("staging")).replace(load_table(spark, data_dir, "readings"))
    matched_df = date_ranges.serve_requests(
        load_table(spark, data_dir, "range_requests"), workspace.read("staging")
    )
    return daily_rollups(matched_df, ["request_id"])


def missed_run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to request again for runs that delivered no export."""
    export_files_df = load_table(spark, data_dir, "export_files")
    return date_ranges.missed_run_windows(
        load_table(spark, data_dir, "meters"), export_files_df
    )


def run_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-day date range covered by each export file's run."""
    windows_df = date_ranges.with_run_window(
        load_table(spark, data_dir, "export_files")
    )
    return windows_df.select(EXPORT_ID, RUN_DATE, "from_date", "to_date")


def format_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each export file's landing date for use in filters, object names and the export form."""
    landing_day = dates.landing_day_for_run(RUN_DATE)
    return load_table(spark, data_dir, "export_files").select(
        EXPORT_ID,
        F.date_format(landing_day, "yyyy-MM-dd").alias("day_text"),
        dates.day_key(landing_day).alias("day_key"),
        dates.day_object_name(landing_day).alias(OBJECT_NAME),
        dates.form_text(landing_day).alias("form_text"),
    )
