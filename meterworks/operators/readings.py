"""Common filters and aggregations on readings, shared by other operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.clock import HOURS_PER_DAY, to_interval_day
from meterworks.functions.exact import exact_sum
from meterworks.functions.kwh import finite_or_null, is_finite
from meterworks.schemas import DAY, KWH, METER_ID, TIME


def filter_finite_readings(readings: DataFrame) -> DataFrame:
    """Drop rows whose kWh is null, NaN or infinite."""
    return readings.filter(is_finite(KWH))


def nullify_non_finite_kwh(readings: DataFrame) -> DataFrame:
    """Replace NaN and infinite kWh with null, keeping all rows."""
    return readings.withColumn(KWH, finite_or_null(KWH))


def aggregate_meter_days(readings: DataFrame) -> DataFrame:
    """Return ``n_rows``, unrounded ``total_kwh`` and ``complete`` (exactly 24 rows, all finite) per meter and date."""
    return (
        nullify_non_finite_kwh(readings)
        .groupBy(METER_ID, to_interval_day(TIME).alias(DAY))
        .agg(
            F.count("*").alias("n_rows"),
            exact_sum(KWH).alias("total_kwh"),
            ((F.count("*") == HOURS_PER_DAY) & (F.count(KWH) == HOURS_PER_DAY)).alias(
                "complete"
            ),
        )
    )


def meter_totals(readings: DataFrame, decimal_places: int | None = None) -> DataFrame:
    """Return ``sum_kwh`` for each meter with at least one finite reading."""
    return (
        filter_finite_readings(readings)
        .groupBy(METER_ID)
        .agg(exact_sum(KWH, decimal_places).alias("sum_kwh"))
    )
