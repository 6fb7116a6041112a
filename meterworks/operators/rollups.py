"""Totals and averages by hour, day and month.

Null, NaN and infinite kWh are excluded from sums and denominators. Negative values are included, and so are duplicate
rows, because the hour repeated when DST ends is real usage. A period with no values yields null, not 0.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import (
    is_weekend,
    month_start,
    to_interval_day,
    week_start,
)
from meterworks.functions.exact import exact_mean, exact_ratio, exact_sum, round_kwh
from meterworks.functions.text import clean_label
from meterworks.operators.date_ranges import filter_between_days
from meterworks.operators.hours import HOUR_KWH, group_by_day, hourly_sum, hour_bitmask
from meterworks.operators.readings import filter_finite_readings, nullify_non_finite_kwh
from meterworks.operators.skew import skew_join
from meterworks.schemas import ACCOUNT_ID, DAY, KWH, METER_ID, MONTH, TIME

PREVIEW_ROWS = 20
UNKNOWN = "unknown"

# Percentile sketches have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# HyperLogLog sketches have 2**14 buckets, for a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_rollups(
    readings: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows``, ``avg_kwh``, ``sum_kwh`` and ``extra_aggs`` per key and date in one shuffle. Supports streaming."""
    base_aggs = (
        F.count("*").alias("n_rows"),
        exact_mean(KWH, 2).alias("avg_kwh"),
        exact_sum(KWH, 2).alias("sum_kwh"),
    )
    return (
        nullify_non_finite_kwh(readings)
        .groupBy(*keys, to_interval_day(TIME).alias(DAY))
        .agg(*base_aggs, *extra_aggs)
    )


def daily_avg_kwh(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the mean kWh per key and calendar date, rounded to 2 decimals."""
    return daily_rollups(readings, keys).select(*keys, DAY, "avg_kwh")


def daily_sum_kwh(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the total kWh per key and calendar date, rounded to 2 decimals after summing."""
    return daily_rollups(readings, keys).select(*keys, DAY, "sum_kwh")


def preview(
    rollup: DataFrame, keys: Sequence[str] = (), n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first rows of a daily rollup, sorted by date and keys so the preview is deterministic."""
    return rollup.orderBy(DAY, *keys).limit(n_rows)


def daily_usage_series(
    readings: DataFrame,
    key: str = ACCOUNT_ID,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> DataFrame:
    """Return each key's daily totals for charting, numbered by date and optionally limited to an inclusive date range."""
    totals = daily_sum_kwh(filter_between_days(readings, first_day, last_day), [key])
    point_no = F.row_number().over(Window.partitionBy(key).orderBy(DAY))
    return totals.select(key, DAY, point_no.alias("point_no"), "sum_kwh")


def account_series(readings: DataFrame) -> DataFrame:
    """Return each account's daily rollups of staged readings, numbered by date, with a count of corrected readings.

    Readings without an account are excluded.
    """
    point_no = F.row_number().over(Window.partitionBy(ACCOUNT_ID).orderBy(DAY))
    days = daily_rollups(
        readings.dropna(subset=[ACCOUNT_ID]),
        [ACCOUNT_ID],
        F.count("revision_id").alias("n_corrected"),
    )
    return days.select(
        ACCOUNT_ID,
        DAY,
        point_no.alias("point_no"),
        "n_rows",
        "avg_kwh",
        "sum_kwh",
        "n_corrected",
    )


def rolling_daily_usage(readings: DataFrame) -> DataFrame:
    """Return each meter's daily total, rolling mean over seven calendar days, and week-over-week change."""
    by_date = Window.partitionBy(METER_ID).orderBy(F.unix_date(DAY))
    week_window = by_date.rangeBetween(-6, 0)
    week_ago_kwh = F.max("sum_kwh").over(by_date.rangeBetween(-7, -7))
    return daily_sum_kwh(readings, [METER_ID]).select(
        "*",
        F.count("sum_kwh").over(week_window).alias("n_days_7"),
        F.avg("sum_kwh").over(week_window).alias("mean_7_kwh"),
        round_kwh(F.col("sum_kwh") - week_ago_kwh).alias("week_change_kwh"),
    )


def daily_hour_matrix(readings: DataFrame) -> DataFrame:
    """Return one row per meter and date with its 24 hourly sums, their non-null count, and the earliest peak hour."""
    days = group_by_day(nullify_non_finite_kwh(readings), [METER_ID]).agg(
        hourly_sum(2), F.bit_count(hour_bitmask(F.isnotnull(KWH))).alias("n_hours")
    )
    peak_hour = F.array_position(HOUR_KWH, F.array_max(HOUR_KWH)) - 1
    return days.withColumn("peak_hour", peak_hour.cast("int"))


def hourly_load_profile(readings: DataFrame) -> DataFrame:
    """Return each meter's reading count and mean, min and max kWh by hour of day, for weekdays and weekends."""
    profile = (
        filter_finite_readings(readings)
        .groupBy(
            METER_ID,
            is_weekend(TIME).alias("day_kind"),
            F.hour(TIME).alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.avg(KWH).alias("avg_kwh"),
            F.min(KWH).alias("min_kwh"),
            F.max(KWH).alias("max_kwh"),
        )
    )
    return profile.withColumn(
        "day_kind", F.when(F.col("day_kind"), "weekend").otherwise("weekday")
    )


def monthly_totals(readings: DataFrame, keys: Sequence[str] = (METER_ID,)) -> DataFrame:
    """Return ``n_readings`` and the unrounded ``total_kwh`` of finite readings per key and calendar month."""
    return (
        filter_finite_readings(readings)
        .groupBy(*keys, month_start(TIME).alias(MONTH))
        .agg(F.count("*").alias("n_readings"), exact_sum(KWH).alias("total_kwh"))
    )


def normalise_register_labels(meters: DataFrame) -> DataFrame:
    """Normalise each meter's city and premise type. Labels missing from the register are null."""
    return meters.select(
        METER_ID,
        clean_label("city").alias("city"),
        clean_label("premise_type").alias("premise_type"),
    )


def monthly_usage_cube(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Aggregate usage by city, premise type and month with all subtotals. Rolled-up dimensions show ``ALL``.

    Readings are pre-aggregated to one row per meter and month before the join and the expansion into eight grouping sets.
    """
    dimensions = ["city", "premise_type", "usage_month"]
    labelled = (
        monthly_totals(readings)
        .join(normalise_register_labels(meters), METER_ID, "left")
        .fillna(UNKNOWN, ["city", "premise_type"])
        .withColumn("usage_month", F.date_format(MONTH, "yyyy-MM"))
    )
    cube = labelled.cube(*dimensions).agg(
        F.count_distinct(METER_ID).alias("n_meters"),
        F.sum("n_readings").alias("n_readings"),
        exact_sum("total_kwh", 2).alias("sum_kwh"),
        exact_ratio(exact_sum("total_kwh"), F.sum("n_readings"), 2).alias("avg_kwh"),
    )
    return cube.fillna("ALL", dimensions)


def net_export_summary(readings: DataFrame) -> DataFrame:
    """Summarise imported and exported energy per meter and month, for months with any export."""
    kwh = F.col(KWH)
    days = (
        filter_finite_readings(readings)
        .groupBy(METER_ID, to_interval_day(TIME).alias(DAY))
        .agg(
            exact_sum(F.greatest(kwh, F.lit(0.0))).alias("drawn"),
            exact_sum(F.greatest(-kwh, F.lit(0.0))).alias("returned"),
            F.count_if(kwh < 0).alias("n_negative"),
        )
        .withColumn("net", F.col("drawn") - F.col("returned"))
    )
    months = days.groupBy(METER_ID, month_start(DAY).alias(MONTH)).agg(
        exact_sum("drawn", 2).alias("drawn_kwh"),
        exact_sum("returned", 2).alias("returned_kwh"),
        exact_sum("net", 2).alias("net_kwh"),
        F.sum("n_negative").alias("n_negative"),
        F.count_if(round_kwh("net") < 0).alias("n_surplus_days"),
    )
    return months.filter(F.col("n_negative") > 0)


def top_meters_per_account(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` meters by usage for each account and month, with their share of the account's total.

    Spark keeps only the top rows of each partition before it shuffles for the ranking, so an account may have
    any number of meters.
    """
    group_keys = [ACCOUNT_ID, MONTH]
    totals = monthly_totals(readings, [ACCOUNT_ID, METER_ID]).select(
        *group_keys, METER_ID, round_kwh("total_kwh").alias("sum_kwh")
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("sum_kwh"), METER_ID)
    )
    top_meters = totals.withColumn("place", rank).filter(F.col("place") <= top_n)
    account_totals = totals.groupBy(*group_keys).agg(
        exact_sum("sum_kwh").alias("account_kwh")
    )
    share = share_of(F.col("sum_kwh"), F.col("account_kwh"))
    return skew_join(top_meters, account_totals, group_keys).select(
        *group_keys, "place", METER_ID, "sum_kwh", share.alias("share")
    )


def share_of(part: Column, total: Column) -> Column:
    """Return ``part / total``, or null if the total is not positive, since a share of net export is meaningless."""
    return F.when(total > 0, F.try_divide(part, total))


def approx_daily_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th, 95th and 99th percentiles of each day's readings using mergeable sketches."""
    quantiles = {"p05_kwh": 0.05, "p50_kwh": 0.5, "p95_kwh": 0.95, "p99_kwh": 0.99}
    days = (
        filter_finite_readings(readings)
        .groupBy(to_interval_day(TIME).alias(DAY))
        .agg(
            F.count("*").alias("n_readings"),
            F.percentile_approx(
                KWH, list(quantiles.values()), _PERCENTILE_ACCURACY
            ).alias("spread"),
        )
    )
    return days.select(
        DAY,
        "n_readings",
        *(F.col("spread")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def approx_reporting_meters(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct meters and accounts that reported per day, week and month.

    HyperLogLog sketches are built once, by day, then merged for weeks and months.
    """
    days = (
        filter_finite_readings(readings)
        .groupBy(to_interval_day(TIME).alias(DAY))
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg(METER_ID, _SKETCH_BITS).alias("meters"),
            F.hll_sketch_agg(ACCOUNT_ID, _SKETCH_BITS).alias("accounts"),
        )
    )
    periods = days.withColumns(
        {"day": F.col(DAY), "week": week_start(DAY), "month": month_start(DAY)}
    ).unpivot(
        ["n_readings", "meters", "accounts"],
        ["day", "week", "month"],
        "grain",
        "period_start",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("n_readings").alias("n_readings"),
        F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("approx_meters"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"),
    )


def sql_over_readings(
    readings: DataFrame, statement: str, view_name: str = "readings"
) -> DataFrame:
    """Run ad hoc SQL with the readings registered as the temporary view ``view_name``.

    The view exists only for this call; any existing temporary view with the same name is restored afterwards.
    """
    spark = readings.sparkSession
    temp_view_exists = (
        spark.catalog.tableExists(view_name)
        and spark.catalog.getTable(view_name).isTemporary
    )
    previous_view = spark.table(view_name) if temp_view_exists else None
    readings.createOrReplaceTempView(view_name)
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.dropTempView(view_name)
        if previous_view is not None:
            previous_view.createTempView(view_name)
