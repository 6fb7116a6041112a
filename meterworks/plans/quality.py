"""Plans for data quality checks and imputation on the staged readings."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import coverage, feed, imputation, quality
from meterworks.sources.tables import load_table

# Hours that occurred twice in the provider's local time when daylight saving ended.
REPEATED_HOURS = (datetime.datetime(2020, 11, 1, 1),)


def check_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per meter and day, and flag days where all values are missing."""
    return quality.check_missing_days(load_table(spark, data_dir, "readings"))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, counting the occurrences of each and flagging conflicting values."""
    return quality.dedupe_readings(
        load_table(spark, data_dir, "readings"), REPEATED_HOURS
    )


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive hours with an identical value."""
    return quality.stuck_meter_runs(load_table(spark, data_dir, "readings"))


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers for their meter and hour of day."""
    return quality.usage_spikes(load_table(spark, data_dir, "readings"))


def copied_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter days with duplicate 24-hour profiles."""
    return quality.copied_days(load_table(spark, data_dir, "readings"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's gaps: consecutive hours without a finite reading."""
    return coverage.reading_gaps(load_table(spark, data_dir, "readings"))


def meter_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and covered hours per registered meter and month."""
    return coverage.meter_completeness(
        load_table(spark, data_dir, "meters"), load_table(spark, data_dir, "readings")
    )


def feed_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hourly exports with the live feed totals, per meter and day."""
    inputs = (
        load_table(spark, data_dir, name)
        for name in ("meter_feed", "export_files", "export_rows")
    )
    return feed.feed_export_reconciliation(*inputs)


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each meter's readings to an hourly grid and linearly interpolate short gaps."""
    return imputation.interpolate_gaps(load_table(spark, data_dir, "readings"))


def impute_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing reading from its meter's mean usage for that hour and day type (weekday or weekend)."""
    return imputation.impute_hour_profile(load_table(spark, data_dir, "readings"))


def imputed_daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rollups per account after mean imputation."""
    return imputation.imputed_daily_rollups(load_table(spark, data_dir, "readings"))
