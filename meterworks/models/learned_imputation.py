"""Impute missing hours with a per-meter ridge regression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import (
    HOURS_PER_DAY,
    to_epoch_hour,
    is_weekend,
    from_epoch_hour,
)
from meterworks.models.profiles import log_scale_kwh, inverse_log_scale_kwh
from meterworks.operators.demand import HOURS_PER_WEEK
from meterworks.operators.hours import (
    HOUR_KWH,
    HOUR_NO,
    group_by_day,
    hourly_mean,
    hour_bitmask,
)
from meterworks.operators.readings import nullify_non_finite_kwh
from meterworks.schemas import DAY, HOUR_START, KWH, METER_ID

# An hour's residual from its profile is predicted from the mean residual in windows of these radii.
_WINDOW_RADII_HOURS = (1, 3, 12, 72)
_RIDGE_PENALTY = 1.0
_ESTIMATES_SCHEMA = (
    f"{METER_ID} BIGINT, {HOUR_NO} BIGINT, is_test BOOLEAN, value DOUBLE"
)


def _column_medians(values: np.ndarray) -> np.ndarray:
    """Return each column's median, ignoring NaNs. An all-NaN column gives NaN."""
    sorted_values = np.sort(values, axis=0)
    n_observed = (~np.isnan(values)).sum(axis=0)
    return np.take_along_axis(
        sorted_values, np.array([(n_observed - 1) // 2, n_observed // 2]), axis=0
    ).mean(axis=0)


def _median_profile(values: np.ndarray, weekend: np.ndarray) -> np.ndarray:
    """Return each day's hourly weekday or weekend medians, falling back to the meter's overall median."""
    weekdays, weekends = (
        _column_medians(np.where(mask[:, None], values, np.nan))
        for mask in (~weekend, weekend)
    )
    profile = np.where(weekend[:, None], weekends, weekdays)
    return np.where(np.isnan(profile), np.nanmedian(values), profile)


def _local_mean_residual(
    hours: np.ndarray, residuals: np.ndarray, observed: np.ndarray, radius: int
) -> np.ndarray:
    """Return the leave-one-out mean residual within ``radius`` hours, shrunk towards 0 when few are observed."""
    start = np.searchsorted(hours, hours - radius)
    end = np.searchsorted(hours, hours + radius, side="right")
    sums, counts = (
        np.concatenate([[0], np.cumsum(column)]) for column in (residuals, observed)
    )
    return (sums[end] - sums[start] - residuals) / (
        counts[end] - counts[start] - observed + 0.5
    )


def _estimate_hourly_values(
    hours: np.ndarray, values: np.ndarray, profile: np.ndarray
) -> np.ndarray:
    """Fit on a meter's non-NaN ``values`` and predict every hour. The inputs must be in time order."""
    observed = ~np.isnan(values)
    residuals = np.where(observed, values - profile, 0.0)
    residuals = (
        np.clip(residuals, *np.quantile(residuals[observed], [0.01, 0.99])) * observed
    )
    features = np.column_stack(
        [
            _local_mean_residual(hours, residuals, observed, radius)
            for radius in _WINDOW_RADII_HOURS
        ]
    )
    train = features[observed]
    weights = np.linalg.solve(
        train.T @ train + _RIDGE_PENALTY * np.eye(len(_WINDOW_RADII_HOURS)),
        train.T @ residuals[observed],
    )
    return np.clip(
        profile + features @ weights, values[observed].min(), values[observed].max()
    )


def _impute_meter(days: pa.Table) -> pa.Table:
    days, hour_of_day = days.sort_by("first_hour"), np.arange(HOURS_PER_DAY)
    hours = np.add.outer(days["first_hour"].to_numpy(), hour_of_day).ravel()
    values = days[HOUR_KWH].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    profile = _median_profile(
        values.reshape(-1, HOURS_PER_DAY), days["weekend"].to_numpy()
    ).ravel()
    to_impute, is_test = (
        (days[mask].to_numpy()[:, None] >> hour_of_day & 1).ravel() == 1
        for mask in ("wanted", "tested")
    )
    return pa.table(
        {
            METER_ID: pa.repeat(days[METER_ID][0], to_impute.sum()),
            HOUR_NO: hours[to_impute],
            "is_test": is_test[to_impute],
            "value": _estimate_hourly_values(hours, values, profile)[to_impute],
        }
    )


def learned_imputation(
    readings: DataFrame,
    hidden: Column | None = None,
    min_readings: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Impute every hour that has rows but no usable value, for meters with at least ``min_readings`` training values.

    The estimate is the meter's median for that hour and day type, adjusted by the residuals of the surrounding
    hours. Readings for which ``hidden`` is true are treated as missing, and their hours are marked
    ``is_test``, so that the estimates can be scored against held-out values.
    """
    hidden = F.lit(False) if hidden is None else hidden
    masked_readings = nullify_non_finite_kwh(readings).withColumns(
        {
            "is_test": hidden & F.isnotnull(KWH),
            KWH: log_scale_kwh(F.when(~hidden, F.col(KWH))),
        }
    )
    days = group_by_day(masked_readings, [METER_ID]).agg(
        hourly_mean(),
        F.count(KWH).alias("n_training"),
        hour_bitmask().bitwiseXOR(hour_bitmask(F.isnotnull(KWH))).alias("wanted"),
        hour_bitmask(F.col("is_test")).alias("tested"),
    )
    imputed = (
        days.withColumn(
            "n_training", F.sum("n_training").over(Window.partitionBy(METER_ID))
        )
        .filter(F.col("n_training") >= max(min_readings, 1))
        .withColumns(
            {
                "first_hour": to_epoch_hour(F.col(DAY).cast("timestamp_ntz")),
                "weekend": is_weekend(DAY),
            }
        )
        .groupBy(METER_ID)
        .applyInArrow(_impute_meter, _ESTIMATES_SCHEMA)
    )
    return imputed.select(
        METER_ID,
        from_epoch_hour(HOUR_NO).alias(HOUR_START),
        "is_test",
        inverse_log_scale_kwh(F.col("value")).alias("estimate_kwh"),
    )
