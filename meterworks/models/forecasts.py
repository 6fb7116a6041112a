"""Per-meter usage forecasts. Data at or after the forecast origin is never read."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import HOURS_PER_DAY, is_weekend, to_interval_day
from meterworks.models.profiles import log_scale_kwh, hour_slot, inverse_log_scale_kwh
from meterworks.operators.date_ranges import filter_between_days
from meterworks.operators.readings import filter_finite_readings, aggregate_meter_days
from meterworks.schemas import DAY, HOUR_START, KWH, METER_ID, TIME
from meterworks.session import checkpointed

_ONE_DAY = datetime.timedelta(days=1)
# The prior is a normal 80% interval, in mean absolute deviations. Its weight is a pseudo-count of backtest errors.
_PRIOR_BOUNDS, _PRIOR_WEIGHT = (-1.61, 1.61), 30


def _recency_weight(
    day: Column, origin: datetime.date, half_life_days: float
) -> Column:
    """Return a weight that decays exponentially with days before the origin, clamped to stay above zero."""
    return F.greatest(
        F.pow(0.5, F.datediff(F.lit(origin), day) / half_life_days), F.lit(1e-6)
    )


def forecast_hourly_kwh(
    readings: DataFrame,
    origin: datetime.date,
    n_days: int = 7,
    min_readings: int = 336,
    max_inactive_days: int = 7,
    half_life_days: float = 14.0,
) -> DataFrame:
    """Forecast hourly usage for ``n_days`` from ``origin``, for recently active meters with enough readings.

    The forecast is the meter's recency-weighted mean for that hour and day type (weekday or weekend).
    The mean takes a single pre-aggregated pass and is computed on the log scale, which makes it robust to spikes.
    """
    day = to_interval_day(TIME)
    weight = _recency_weight(day, origin, half_life_days)
    slots = (
        filter_finite_readings(filter_between_days(readings, None, origin - _ONE_DAY))
        .groupBy(METER_ID, hour_slot(TIME).alias("slot"))
        .agg(
            (F.sum(weight * log_scale_kwh(KWH)) / F.sum(weight)).alias("typical"),
            F.count("*").alias("n"),
            F.max(day).alias("last_day"),
        )
    )
    meters = slots.groupBy(METER_ID).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "typical"))).alias(
            "by_slot"
        ),
        F.avg("typical").alias("overall"),
        F.sum("n").alias("n_train"),
        F.max("last_day").alias("last_day"),
    )
    is_eligible = (F.col("n_train") >= min_readings) & (
        F.datediff(F.lit(origin), "last_day") <= max_inactive_days
    )
    step = F.explode(F.sequence(F.lit(0), F.lit(n_days * HOURS_PER_DAY - 1)))
    hours = (
        meters.filter(is_eligible)
        .withColumn("step", step)
        .withColumn(
            HOUR_START,
            F.lit(origin).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR * step"),
        )
    )
    slot = hour_slot(HOUR_START)
    by_slot = F.col("by_slot")
    other_day_type_slot = (slot + HOURS_PER_DAY) % (2 * HOURS_PER_DAY)
    log_forecast = F.coalesce(by_slot[slot], by_slot[other_day_type_slot], "overall")
    return hours.select(
        METER_ID,
        HOUR_START,
        "n_train",
        inverse_log_scale_kwh(log_forecast).alias("forecast_kwh"),
    )


def _fit_daily_models(
    days: DataFrame, origin: datetime.date, half_life_days: float
) -> DataFrame:
    """Fit each meter's recency-weighted median weekday and weekend totals, and the mean absolute deviation from them."""
    meter_window = Window.partitionBy(METER_ID)
    total = F.col("total_kwh")
    weekend = is_weekend(DAY)
    weight = F.ceil(_recency_weight(F.col(DAY), origin, half_life_days) * 1000)
    medians = days.filter(F.col(DAY) < origin).withColumns(
        {
            "weekday_kwh": F.percentile(F.when(~weekend, total), 0.5, weight).over(
                meter_window
            ),
            "weekend_kwh": F.percentile(F.when(weekend, total), 0.5, weight).over(
                meter_window
            ),
        }
    )
    return medians.groupBy(METER_ID, "weekday_kwh", "weekend_kwh").agg(
        F.count("*").alias("n_train_days"),
        F.avg(F.abs(total - _daily_forecast())).alias("spread"),
    )


def _daily_forecast() -> Column:
    return F.when(is_weekend(DAY), F.coalesce("weekend_kwh", "weekday_kwh")).otherwise(
        F.coalesce("weekday_kwh", "weekend_kwh")
    )


def forecast_daily_usage(
    readings: DataFrame,
    origin: datetime.date,
    n_days: int = 14,
    min_days: int = 28,
    half_life_days: float = 10.0,
) -> DataFrame:
    """Forecast each meter's daily total for ``n_days`` from ``origin``, with an 80% prediction interval.

    The interval is calibrated by backtesting the same model on the last ``n_days`` of history. The bounds are the
    fleet-wide 10th and 90th percentiles of the errors, each normalized by its meter's mean absolute deviation.
    With fewer errors, the bounds shrink toward those of a normal distribution.
    """
    history = aggregate_meter_days(
        filter_between_days(readings, None, origin - _ONE_DAY)
    )
    days = checkpointed(history.filter("complete").select(METER_ID, DAY, "total_kwh"))
    backtest_origin = origin - n_days * _ONE_DAY
    scaled_error = F.try_divide(F.col("total_kwh") - _daily_forecast(), F.col("spread"))
    n_errors, bounds = (
        days.filter(F.col(DAY) >= backtest_origin)
        .join(
            _fit_daily_models(days, backtest_origin, half_life_days).filter(
                F.col("n_train_days") >= min_days // 2
            ),
            METER_ID,
        )
        .agg(F.count(scaled_error), F.percentile_approx(scaled_error, [0.1, 0.9]))
        .first()
    )
    backtest_weight = n_errors / (n_errors + _PRIOR_WEIGHT)
    bounds = [
        prior + backtest_weight * (observed - prior)
        for observed, prior in zip(bounds or _PRIOR_BOUNDS, _PRIOR_BOUNDS)
    ]
    horizon = F.explode(
        F.sequence(F.lit(origin), F.lit(origin + (n_days - 1) * _ONE_DAY))
    )
    models = _fit_daily_models(days, origin, half_life_days).filter(
        F.col("n_train_days") >= min_days
    )
    forecast = _daily_forecast()
    return models.withColumn(DAY, horizon).select(
        METER_ID,
        DAY,
        "n_train_days",
        forecast.alias("forecast_kwh"),
        (forecast + F.col("spread") * min(bounds[0], 0.0)).alias("low_kwh"),
        (forecast + F.col("spread") * max(bounds[1], 0.0)).alias("high_kwh"),
    )
