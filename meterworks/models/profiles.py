"""Daily load profiles for meters, with scaling and distance helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.clock import HOURS_PER_DAY, is_weekend
from meterworks.functions.exact import deterministic_mean
from meterworks.operators.readings import filter_finite_readings
from meterworks.schemas import KWH, METER_ID, TIME

N_SLOTS = 2 * HOURS_PER_DAY

# A profile whose hourly means have a standard deviation below this is flat and cannot be standardised.
_MIN_DEVIATION = 1e-9
# ``log_scale_kwh`` is roughly linear below this many kWh and logarithmic above it.
_LINEAR_RANGE_KWH = 0.25


def hour_slot(time: Column | str) -> Column:
    """Return the hour-of-day slot: 0-23 on weekdays and 24-47 at weekends."""
    return F.hour(time) + is_weekend(time).cast("int") * HOURS_PER_DAY


def log_scale_kwh(kwh: Column | str) -> Column:
    """Apply a log-like asinh transform that accepts zero and negative kWh and limits the effect of spikes on a mean."""
    return F.asinh((F.col(kwh) if isinstance(kwh, str) else kwh) / _LINEAR_RANGE_KWH)


def inverse_log_scale_kwh(value: Column) -> Column:
    """Convert a ``log_scale_kwh`` value back to kWh."""
    return F.sinh(value) * _LINEAR_RANGE_KWH


def compute_load_shapes(readings: DataFrame) -> DataFrame:
    """Compute each meter's ``shape``: its 24 hourly means, standardised to be independent of total consumption.

    Meters with a flat profile or with no readings for some hour of the day are excluded.
    """
    means = (
        filter_finite_readings(readings)
        .groupBy(METER_ID, F.hour(TIME).alias("hour"))
        .agg(deterministic_mean(KWH).alias(KWH))
        .groupBy(METER_ID)
        .agg(F.sort_array(F.collect_list(F.struct("hour", KWH)))[KWH].alias("means"))
        .filter(F.size("means") == HOURS_PER_DAY)
    )
    # Aggregating the sorted array fixes the summation order, so identical inputs give bit-identical shapes.
    return (
        means.withColumn(
            "mean", F.expr("aggregate(means, 0D, (sum, x) -> sum + x) / size(means)")
        )
        .withColumn(
            "deviation",
            F.expr(
                "sqrt(aggregate(means, 0D, (sum, x) -> sum + pow(x - mean, 2)) / size(means))"
            ),
        )
        .filter(
            (F.col("deviation") >= _MIN_DEVIATION) & F.expr("deviation < double('inf')")
        )
        .select(
            METER_ID,
            F.expr("transform(means, x -> (x - mean) / deviation)").alias("shape"),
        )
    )


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two arrays."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
