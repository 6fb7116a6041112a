"""Query plans for daily rollups and other aggregations of the staged readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions import clock, exact
from meterworks.functions.kwh import finite_or_null
from meterworks.jobs import rollups as jobs
from meterworks.operators import feed, rollups
from meterworks.plans.workspace import Workspace
from meterworks.schemas import ACCOUNT_ID, DAY, KWH, METER_ID, TIME
from meterworks.sources import tables
from meterworks.sources.tables import load_table

# Ad hoc query for weekly usage per account. Pre-aggregating by day avoids two distinct counts over all readings.
# Values that could overflow the decimal type are summed separately as doubles.
WEEKLY_USAGE_SQL = """
WITH finite AS (
    SELECT *, if(abs(net_consumption_kwh) < double('inf'), net_consumption_kwh, NULL) AS kwh FROM readings
), days AS (
    SELECT account_id, meter_id, CAST(interval_start_date_time AS DATE) AS interval_day, count(kwh) AS n_values,
           sum(CAST(if(abs(kwh) >= 1e13, 0, kwh) AS DECIMAL(28, 9))) AS total, sum(if(abs(kwh) >= 1e13, kwh, 0)) AS huge
    FROM finite
    GROUP BY 1, 2, 3
)
SELECT account_id,
       trunc(interval_day, 'week') AS week_start,
       count(DISTINCT meter_id) FILTER (WHERE n_values > 0) AS n_meters,
       CAST(bit_count(bit_or(if(n_values > 0, shiftleft(1, weekday(interval_day)), 0))) AS BIGINT) AS n_days,
       CAST(round(sum(total), 2) AS DOUBLE) + sum(huge) AS sum_kwh,
       CAST(round(try_divide(CAST(sum(total) AS DECIMAL(28, 9)), sum(n_values)), 2) AS DOUBLE)
           + try_divide(sum(huge), sum(n_values)) AS avg_kwh
FROM days
GROUP BY 1, 2
"""


def daily_avg_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average kWh per day and return the published table."""
    workspace = Workspace(spark)
    jobs.publish_daily_avg(
        spark, workspace.attach(data_dir, "readings"), workspace.table("daily_avg_kwh")
    )
    return workspace.read("daily_avg_kwh")


def daily_sum_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the total kWh per day and return the published table."""
    workspace = Workspace(spark)
    jobs.publish_daily_sum(
        spark, workspace.attach(data_dir, "readings"), workspace.table("daily_sum_kwh")
    )
    return workspace.read("daily_sum_kwh")


def refresh_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average and total rollup tables per meter and day, and return their combined contents."""
    workspace = Workspace(spark)
    rollup_tables = workspace.table("daily_avg_kwh"), workspace.table("daily_sum_kwh")
    jobs.refresh_rollups(spark, workspace.attach(data_dir, "readings"), *rollup_tables)
    return jobs.read_rollups(spark, *rollup_tables)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full staging table by its catalog name."""
    return tables.scan_table(spark, Workspace(spark).attach(data_dir, "readings"))


def overwrite_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a rollup table with the daily totals per account, and return it."""
    workspace = Workspace(spark)
    totals_df = rollups.daily_sum_kwh(
        load_table(spark, data_dir, "readings"), [ACCOUNT_ID]
    )
    jobs.publish_rollup(
        totals_df, workspace.table("account_sum_kwh"), [ACCOUNT_ID], show=False
    )
    return workspace.read("account_sum_kwh").select(*totals_df.columns)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 days of the daily rollups."""
    return rollups.preview(
        rollups.daily_rollups(load_table(spark, data_dir, "readings"))
    )


def to_interval_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each reading's calendar date from its interval start time."""
    return load_table(spark, data_dir, "readings").select(
        METER_ID, TIME, clock.to_interval_day(TIME).alias(DAY)
    )


def round_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round feed values from three decimal places to the two used in exports, rounding half away from zero."""
    messages_df = load_table(spark, data_dir, "meter_feed").withColumn(
        KWH, finite_or_null(KWH)
    )
    return messages_df.select(
        "message_id", KWH, exact.round_kwh(F.col(KWH)).alias("rounded_kwh")
    )


def sql_over_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly usage per account with an ad hoc SQL query."""
    return rollups.sql_over_readings(
        load_table(spark, data_dir, "readings"), WEEKLY_USAGE_SQL
    )


def hourly_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the 15-minute feed into hourly readings."""
    return feed.hourly_kwh(load_table(spark, data_dir, "meter_feed"))


def daily_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's time series of daily totals per account."""
    return rollups.daily_usage_series(load_table(spark, data_dir, "readings"))


def rolling_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with a seven-day rolling average and the week-over-week change."""
    return rollups.rolling_daily_usage(load_table(spark, data_dir, "readings"))


def daily_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of 24 hourly values per meter and day."""
    return rollups.daily_hour_matrix(load_table(spark, data_dir, "readings"))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's hourly load profile for weekdays and weekends."""
    return rollups.hourly_load_profile(load_table(spark, data_dir, "readings"))


def monthly_usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by city, premise type and month, including all subtotals."""
    return rollups.monthly_usage_cube(
        load_table(spark, data_dir, "readings"), load_table(spark, data_dir, "meters")
    )


def net_export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly grid import and export totals for meters that generate power."""
    return rollups.net_export_summary(load_table(spark, data_dir, "readings"))


def top_meters_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three meters by usage for each account and month."""
    return rollups.top_meters_per_account(load_table(spark, data_dir, "readings"))


def approx_daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each day's readings."""
    return rollups.approx_daily_percentiles(load_table(spark, data_dir, "readings"))


def approx_reporting_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reporting meters and accounts per day, week and month."""
    return rollups.approx_reporting_meters(load_table(spark, data_dir, "readings"))
