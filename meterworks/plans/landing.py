"""Plans for the landing folder and its downstream staging table and data lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.jobs import chains
from meterworks.jobs import landing as jobs
from meterworks.operators import imputation, landing
from meterworks.operators.readings import nullify_non_finite_kwh
from meterworks.plans.workspace import Workspace
from meterworks.schemas import (
    DAY,
    EXPORT_ID,
    KWH,
    METER_ID,
    OBJECT_NAME,
    STAGING_SCHEMA,
    TIME,
)
from meterworks.sinks.folders import lake_folder
from meterworks.sinks.warehouse import Warehouse
from meterworks.sources import landing as sources
from meterworks.sources import tables
from meterworks.sources.tables import table_path


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_table(spark, data_dir, "landing_rows")


def _is_history() -> Column:
    return F.col(OBJECT_NAME).contains("-")


def _write_and_scan_landing(object_rows: DataFrame) -> DataFrame:
    landing_path = Workspace(object_rows.sparkSession).path("landing")
    jobs.land_objects(nullify_non_finite_kwh(object_rows), landing_path)
    return sources.scan_landing(object_rows.sparkSession, landing_path).select(
        METER_ID, OBJECT_NAME, TIME, KWH
    )


def scan_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of all ``*.parquet`` objects using the declared schema."""
    landed = sources.scan_landing(spark, table_path(data_dir, "landing_rows")).drop(
        EXPORT_ID
    )
    return nullify_non_finite_kwh(landing.filter_parquet_objects(landed))


def land_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily objects to a new landing folder, and return its rows."""
    return _write_and_scan_landing(
        landing.filter_parquet_objects(_landed(spark, data_dir)).filter(~_is_history())
    )


def land_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history objects to a new landing folder, and return its rows."""
    return _write_and_scan_landing(
        landing.filter_parquet_objects(_landed(spark, data_dir)).filter(_is_history())
    )


def union_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history and daily objects without deduplicating overlaps, tagging each row with its ``source``."""
    source = F.when(_is_history(), "history").otherwise("daily")
    return scan_landing(spark, data_dir).select(
        METER_ID, source.alias("source"), TIME, KWH
    )


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed object against the staging schema, using the same checks as a reload."""
    return landing.validate_object_schemas(_landed(spark, data_dir), STAGING_SCHEMA)


def column_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each object's finite kWh values, which is the fill value for mean imputation."""
    return imputation.column_mean(_landed(spark, data_dir), landing.OBJECT_KEY)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed rows, imputing missing kWh values with the per-object mean."""
    return imputation.impute_mean(
        _landed(spark, data_dir).drop("uploaded_at"), landing.OBJECT_KEY
    )


def landing_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter days that appear in multiple objects and would be double-counted by a full load."""
    return landing.landing_overlap_audit(_landed(spark, data_dir))


def reload_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed objects into a staging table, and return it."""
    workspace = Workspace(spark)
    jobs.reload_staging(
        spark,
        table_path(data_dir, "landing_rows"),
        workspace.table("staging"),
        audit_folder=workspace.root,
    )
    return workspace.read("staging").select(METER_ID, TIME, KWH)


def landing_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed objects into an ORC warehouse, and return the published per-account time series."""
    workspace = Workspace(spark)
    meters = tables.load_table(spark, data_dir, "meters")
    storage_args = (
        table_path(data_dir, "landing_rows"),
        Warehouse("orc"),
        workspace.path("staging"),
        workspace.path("series"),
    )
    return chains.publish_dashboard(
        spark, *storage_args, meters, audit_folder=workspace.root
    ).drop("n_corrected")


def publish_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed objects to a data lake, and return the published rows."""
    lake_path = Workspace(spark).path("lake")
    jobs.publish_to_lake(_landed(spark, data_dir), lake_path)
    return (
        lake_folder(lake_path).read(spark).select(METER_ID, DAY, OBJECT_NAME, TIME, KWH)
    )


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed objects by month, and return the manifest."""
    return jobs.compact_landing(
        spark, table_path(data_dir, "landing_rows"), Workspace(spark).table("compacted")
    )
