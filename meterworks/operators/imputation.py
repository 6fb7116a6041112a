"""Impute missing kWh using means, hour-of-day profiles and linear interpolation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import is_weekend, from_epoch_hour, to_interval_day
from meterworks.functions.exact import (
    exact_mean,
    exact_ratio,
    exact_sum,
    round_kwh,
    sum_of_quotients,
)
from meterworks.operators.coverage import find_placeholder_timestamps
from meterworks.operators.hours import (
    HOUR_NO,
    HOUR_OF_DAY,
    group_by_day,
    hourly_mean,
    explode_hours,
)
from meterworks.operators.readings import filter_finite_readings, nullify_non_finite_kwh
from meterworks.operators.skew import skew_join
from meterworks.schemas import ACCOUNT_ID, DAY, KWH, METER_ID, TIME


def column_mean(readings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the unrounded ``mean_kwh`` of the finite values per key, or one global mean if there are no keys."""
    return (
        filter_finite_readings(readings)
        .groupBy(*keys)
        .agg(exact_mean(KWH).alias("mean_kwh"))
    )


def impute_mean(readings: DataFrame, batch_keys: Sequence[str] = ()) -> DataFrame:
    """Fill missing kWh with the mean of its batch, adding ``batch_mean`` and the ``imputed`` flag.

    Without keys, all rows form one batch. Row counts and batch means are preserved; a batch with no values stays null.
    """
    cleaned = nullify_non_finite_kwh(readings)
    means = column_mean(readings, batch_keys).withColumnRenamed(
        "mean_kwh", "batch_mean"
    )
    cleaned = (
        skew_join(cleaned, means, batch_keys, "left")
        if batch_keys
        else cleaned.withColumn("batch_mean", means.scalar())
    )
    return cleaned.withColumns(
        {
            KWH: F.coalesce(KWH, "batch_mean"),
            "imputed": F.isnull(KWH) & F.isnotnull("batch_mean"),
        }
    )


def impute_hour_profile(readings: DataFrame) -> DataFrame:
    """Impute placeholder-only timestamps from the meter's mean for that hour and day type (weekday or weekend).

    ``basis`` records the source: the hourly ``profile``, the ``meter``'s overall mean as a fallback, or ``none``.
    """
    profile_keys = [METER_ID, "weekend", HOUR_OF_DAY]
    cleaned = nullify_non_finite_kwh(readings)
    missing = find_placeholder_timestamps(readings).withColumn(
        "weekend", is_weekend(TIME)
    )
    profile_totals = (
        cleaned.withColumns({"weekend": is_weekend(TIME), HOUR_OF_DAY: F.hour(TIME)})
        .groupBy(*profile_keys)
        .agg(F.sum(KWH).alias("total"), F.count(KWH).alias("n"))
    )
    meter_window = Window.partitionBy(METER_ID)
    means = profile_totals.select(
        *profile_keys,
        F.try_divide("total", "n").alias("profile_kwh"),
        F.try_divide(
            F.sum("total").over(meter_window), F.sum("n").over(meter_window)
        ).alias("meter_kwh"),
    )
    basis = (
        F.when(F.isnotnull("profile_kwh"), "profile")
        .when(F.isnotnull("meter_kwh"), "meter")
        .otherwise("none")
    )
    return skew_join(missing, means, profile_keys).select(
        METER_ID,
        TIME,
        F.coalesce("profile_kwh", "meter_kwh").alias("estimate_kwh"),
        basis.alias("basis"),
    )


def imputed_daily_rollups(readings: DataFrame) -> DataFrame:
    """Compute daily account rollups with missing values imputed from each meter's mean, alongside the measured total.

    Individual readings are not filled in: a meter's imputed daily total is its placeholder count times its mean.
    """
    daily_totals = (
        nullify_non_finite_kwh(readings)
        .groupBy(ACCOUNT_ID, METER_ID, to_interval_day(TIME).alias(DAY))
        .agg(
            exact_sum(KWH).alias("measured"),
            F.count(KWH).alias("n_measured"),
            F.count("*").alias("n_rows"),
        )
    )
    means = daily_totals.groupBy(METER_ID).agg(
        exact_ratio(exact_sum("measured"), F.sum("n_measured")).alias("mean_kwh")
    )
    n_imputed = F.when(
        F.isnotnull("mean_kwh"), F.col("n_rows") - F.col("n_measured")
    ).otherwise(0)
    total_kwh = F.coalesce("measured", F.lit(0.0)) + n_imputed * F.col("mean_kwh")
    return (
        skew_join(daily_totals, means, [METER_ID])
        .groupBy(ACCOUNT_ID, DAY)
        .agg(
            F.sum(n_imputed).alias("n_imputed"),
            exact_sum("measured", 2).alias("measured_kwh"),
            exact_ratio(
                sum_of_quotients(total_kwh), F.sum(F.col("n_measured") + n_imputed), 2
            ).alias("avg_kwh"),
            round_kwh(sum_of_quotients(total_kwh)).alias("sum_kwh"),
        )
    )


def interpolate_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each meter to an hourly grid from its first to its last measured hour, interpolating short gaps linearly.

    ``method`` is ``measured``, ``interpolated`` or, for every hour of a gap over ``max_gap_hours``, ``unfilled``.
    """
    meter_window = Window.partitionBy(METER_ID).orderBy(HOUR_NO)
    kwh = F.col(KWH)
    step = F.col("step")
    span = F.col("span")
    meter_days = group_by_day(filter_finite_readings(readings), [METER_ID]).agg(
        hourly_mean()
    )
    meter_hours = explode_hours(meter_days.repartition(METER_ID)).withColumns(
        {
            "span": F.coalesce(
                F.lead(HOUR_NO).over(meter_window) - F.col(HOUR_NO), F.lit(1)
            ),
            "next_kwh": F.lead(KWH).over(meter_window),
        }
    )
    can_interpolate = span <= max_gap_hours + 1
    filled_kwh = F.when(step == 0, kwh).when(
        can_interpolate, kwh + (F.col("next_kwh") - kwh) * step / span
    )
    return meter_hours.withColumn(
        "step", F.explode(F.sequence(F.lit(0), span - 1))
    ).select(
        METER_ID,
        from_epoch_hour(F.col(HOUR_NO) + step).alias(TIME),
        round_kwh(filled_kwh, 6).alias(KWH),
        F.when(step == 0, "measured")
        .when(can_interpolate, "interpolated")
        .otherwise("unfilled")
        .alias("method"),
    )
