"""Load and demand metrics: peaks, duration curves, base load and peer comparisons.

Window partitions and collected lists in this module hold at most one row per wall-clock hour, however many meters an
account has. Quantiles of individual readings have no such bound and use the ``ordering`` module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import to_epoch_hour, month_start
from meterworks.functions.exact import exact_ratio, exact_sum, round_kwh
from meterworks.operators.hours import (
    HOUR_KWH,
    HOUR_NO,
    group_by_day,
    hourly_max,
    hourly_sum,
    regroup_by_day,
    explode_hours,
)
from meterworks.operators.ordering import (
    nearest_rank,
    order_statistics,
    percentiles,
    value_at,
    with_positions,
)
from meterworks.operators.readings import filter_finite_readings
from meterworks.operators.rollups import (
    monthly_totals,
    normalise_register_labels,
    share_of,
)
from meterworks.operators.skew import skew_join
from meterworks.schemas import ACCOUNT_ID, DAY, HOUR_START, KWH, METER_ID, MONTH, TIME
from meterworks.session import checkpointed

HOURS_PER_WEEK = 168


def compute_account_loads(readings: DataFrame) -> DataFrame:
    """Compute hourly load per account and date by summing the hourly maximum of each of the account's meters."""
    meter_hours = explode_hours(
        group_by_day(filter_finite_readings(readings), [ACCOUNT_ID, METER_ID]).agg(
            hourly_max()
        )
    )
    return regroup_by_day(meter_hours, [ACCOUNT_ID]).agg(hourly_sum(2))


def account_month_to_date(readings: DataFrame) -> DataFrame:
    """Compute each account's hourly usage and its month-to-date running total."""
    account_days = (
        group_by_day(filter_finite_readings(readings), [ACCOUNT_ID])
        .agg(hourly_sum())
        .withColumn(MONTH, month_start(DAY))
    )
    mtd_window = (
        Window.partitionBy(ACCOUNT_ID, MONTH)
        .orderBy(TIME)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return explode_hours(account_days.repartition(ACCOUNT_ID, MONTH)).select(
        ACCOUNT_ID,
        F.col(TIME).alias(HOUR_START),
        round_kwh(KWH).alias("hour_kwh"),
        exact_sum(KWH, 2, over=mtd_window).alias("month_to_date_kwh"),
    )


def account_peak_demand(readings: DataFrame) -> DataFrame:
    """Compute each account's monthly peak, earliest peak hour, sum of individual meter peaks and load factor."""
    peak = F.col("peak_kwh")
    daily_peaks = (
        explode_hours(
            compute_account_loads(readings).withColumn(
                "peak_kwh", F.array_max(HOUR_KWH)
            )
        )
        .groupBy(ACCOUNT_ID, DAY, peak)
        .agg(
            F.min(F.when(F.col(KWH) == peak, F.col(TIME))).alias("peak_hour"),
            exact_sum(KWH).alias("total_kwh"),
            F.count("*").alias("n_hours"),
        )
    )
    monthly_peaks = daily_peaks.groupBy(ACCOUNT_ID, month_start(DAY).alias(MONTH)).agg(
        F.max(peak).alias("peak_kwh"),
        F.min_by("peak_hour", F.struct(-peak, DAY)).alias("peak_hour"),
        exact_ratio(exact_sum("total_kwh"), F.sum("n_hours")).alias("mean_kwh"),
    )
    meter_peaks = (
        filter_finite_readings(readings)
        .groupBy(ACCOUNT_ID, METER_ID, month_start(TIME).alias(MONTH))
        .agg(F.max(KWH).alias(KWH))
        .groupBy(ACCOUNT_ID, MONTH)
        .agg(exact_sum(KWH, 2).alias("meter_peaks_kwh"))
    )
    load_factor = share_of(F.col("mean_kwh"), peak)
    return (
        monthly_peaks.join(meter_peaks, [ACCOUNT_ID, MONTH])
        .withColumn("load_factor", load_factor)
        .drop("mean_kwh")
    )


def system_peak_contribution(readings: DataFrame, n_hours: int = 10) -> DataFrame:
    """Compute each account's contribution to the top ``n_hours`` hours by system load, breaking ties by earliest hour."""
    system_load = (
        explode_hours(compute_account_loads(readings))
        .groupBy(HOUR_NO)
        .agg(exact_sum(KWH, 2).alias("system_kwh"))
    )
    sort_order = (F.desc("system_kwh"), HOUR_NO)
    top_hours = system_load.orderBy(*sort_order).limit(n_hours)
    # At most n_hours rows, so they are ranked in one task and broadcast.
    peaks = F.broadcast(
        checkpointed(
            top_hours.withColumn(
                "place", F.row_number().over(Window.orderBy(*sort_order))
            )
        )
    )
    peak_readings = readings.join(
        peaks, to_epoch_hour(TIME) == F.col(HOUR_NO), "left_semi"
    )
    return (
        explode_hours(compute_account_loads(peak_readings))
        .join(peaks, HOUR_NO)
        .select(
            "place",
            ACCOUNT_ID,
            F.col(TIME).alias(HOUR_START),
            "system_kwh",
            F.col(KWH).alias("account_kwh"),
        )
        .withColumn("share", share_of(F.col("account_kwh"), F.col("system_kwh")))
    )


def load_duration_curve(readings: DataFrame, step: int = 5) -> DataFrame:
    """Compute the load each account reaches or exceeds in 0 to 100 percent of its hours, in increments of ``step``."""
    loads = F.flatten(F.collect_list(F.array_compact(HOUR_KWH)))
    curves = (
        compute_account_loads(readings)
        .groupBy(ACCOUNT_ID)
        .agg(F.sort_array(loads, asc=False).alias("loads"))
    )
    n_hours = F.size("loads").cast("long")
    points = F.transform(
        F.sequence(F.lit(0), F.lit(100), F.lit(step)),
        lambda pct: F.struct(
            pct.alias("pct"),
            n_hours.alias("n_hours"),
            F.element_at("loads", nearest_rank(pct)(n_hours).cast("int")).alias(
                "load_kwh"
            ),
        ),
    )
    return curves.select(ACCOUNT_ID, F.inline(points))


def meter_baseload(readings: DataFrame) -> DataFrame:
    """Compute each meter's monthly base, median and high load as its exact 5th, 50th and 95th percentiles."""
    percentile_levels = {"baseload_kwh": 5, "median_kwh": 50, "high_kwh": 95}
    finite_readings = filter_finite_readings(readings).select(
        METER_ID, month_start(TIME).alias(MONTH), KWH
    )
    return percentiles(
        finite_readings, [METER_ID, MONTH], KWH, percentile_levels
    ).select(
        METER_ID,
        MONTH,
        F.col("n_values").alias("n_readings"),
        *(round_kwh(name, 6).alias(name) for name in percentile_levels),
    )


def compute_high_usage_thresholds(
    readings: DataFrame, key: str, percent: int = 99
) -> DataFrame:
    """Compute ``n_values`` and ``high_kwh``, the nearest-rank percentile of the finite readings, per key."""
    finite_readings = filter_finite_readings(readings).select(key, KWH)
    return order_statistics(
        finite_readings, [key], KWH, {"high_kwh": nearest_rank(percent)}
    )


def account_high_readings(readings: DataFrame, percent: int = 99) -> DataFrame:
    """Return the readings strictly above their account's exact percentile threshold (the 99th by default)."""
    thresholds = compute_high_usage_thresholds(readings, ACCOUNT_ID, percent).select(
        ACCOUNT_ID, F.col("high_kwh").alias("threshold_kwh")
    )
    return (
        skew_join(
            filter_finite_readings(readings), checkpointed(thresholds), [ACCOUNT_ID]
        )
        .filter(F.col(KWH) > F.col("threshold_kwh"))
        .select(ACCOUNT_ID, METER_ID, TIME, KWH, "threshold_kwh")
    )


def peer_usage_rank(
    readings: DataFrame, meters: DataFrame, min_readings: int = HOURS_PER_WEEK
) -> DataFrame:
    """Rank each meter's monthly mean reading among premises of the same type in the same city.

    Ranks are computed on the distinct means and joined back, so ties share a rank and add no ranking cost.
    """
    peer_keys = [MONTH, "city", "premise_type"]
    usage = checkpointed(
        monthly_totals(readings)
        .filter(F.col("n_readings") >= min_readings)
        .join(normalise_register_labels(meters).dropna(), METER_ID)
        .select(
            METER_ID,
            *peer_keys,
            exact_ratio("total_kwh", "n_readings", 4).alias("avg_kwh"),
        )
    )
    n_ties, n_peers = F.col("count"), F.col("n_total")
    ranks = with_positions(
        usage.groupBy(*peer_keys, "avg_kwh").count(), peer_keys, ["avg_kwh"], n_ties
    )
    lower_median, upper_median = (
        value_at("avg_kwh", n_ties, F.floor((n_peers + offset) / 2))
        for offset in (1, 2)
    )
    medians = ranks.groupBy(*peer_keys).agg(
        ((lower_median + upper_median) / 2).alias("peer_median_kwh")
    )
    percent_ranks = ranks.select(
        *peer_keys,
        "avg_kwh",
        n_peers.alias("n_peers"),
        F.try_divide("n_before", n_peers - 1).alias("share_below"),
    )
    return skew_join(
        skew_join(usage, percent_ranks, [*peer_keys, "avg_kwh"]), medians, peer_keys
    )
