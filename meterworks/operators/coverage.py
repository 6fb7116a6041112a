"""Hourly reading coverage, gaps and completeness per meter.

Each day's hours are stored as a 24-bit mask. Masks are partially aggregated before the shuffle, so only one narrow
row per meter and day is shuffled, and duplicate readings do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import (
    HOURS_PER_DAY,
    month_start,
    from_epoch_hour,
    to_interval_day,
)
from meterworks.functions.kwh import is_finite
from meterworks.operators.date_ranges import days_in_service, months_between
from meterworks.operators.hours import HOUR_OF_DAY, group_by_day, hour_bitmask
from meterworks.schemas import DAY, KWH, METER_ID, MONTH, TIME


def compute_hour_masks(
    readings: DataFrame, keys: Sequence[str] = (METER_ID,)
) -> DataFrame:
    """Compute hour bitmasks per key and date: ``covered`` (has a finite kWh) and ``placeholders`` (has only placeholders)."""
    covered = hour_bitmask(is_finite(KWH))
    return group_by_day(readings, keys).agg(
        covered.alias("covered"),
        hour_bitmask().bitwiseXOR(covered).alias("placeholders"),
    )


def _explode_hour_mask(mask_col: str) -> Column:
    return F.explode(
        F.expr(
            f"filter(sequence(0, {HOURS_PER_DAY - 1}), h -> bit_get({mask_col}, h) = 1)"
        )
    )


def find_placeholder_timestamps(readings: DataFrame) -> DataFrame:
    """Return each meter's timestamps that have rows but no finite kWh, with their ``hour_of_day``.

    Each offset within the hour gets its own mask, so a value elsewhere in the same hour does not count as coverage.
    """
    one_hour = F.expr("INTERVAL 1 HOUR")
    shifted = readings.withColumn(
        "in_first_hour", F.col(TIME) - one_hour * F.hour(TIME)
    )
    return (
        compute_hour_masks(shifted, [METER_ID, "in_first_hour"])
        .filter(F.col("placeholders") != 0)
        .withColumn(HOUR_OF_DAY, _explode_hour_mask("placeholders"))
        .select(
            METER_ID,
            (F.col("in_first_hour") + one_hour * F.col(HOUR_OF_DAY)).alias(TIME),
            HOUR_OF_DAY,
        )
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Find each meter's gaps: consecutive hours without a finite reading between two covered hours."""
    preceding_days = (
        Window.partitionBy(METER_ID)
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_masks = compute_hour_masks(readings).withColumns(
        {
            "placeholders_before": F.coalesce(
                F.sum(F.bit_count("placeholders")).over(preceding_days), F.lit(0)
            ),
            "run_starts": F.expr("covered & ~shiftleft(covered, 1)"),
        }
    )
    # One row per run of covered hours within a day; a full day is a single run.
    runs = daily_masks.withColumn("hour", _explode_hour_mask("run_starts")).select(
        METER_ID,
        (F.unix_date(DAY).cast("long") * HOURS_PER_DAY + F.col("hour")).alias("first"),
        F.expr(
            "bit_count(shiftright(covered, hour) ^ (shiftright(covered, hour) + 1)) - 1"
        ).alias("length"),
        F.expr(
            "placeholders_before + bit_count(placeholders & (shiftleft(1, hour) - 1))"
        ).alias("n_placeholders"),
    )
    meter_window = Window.partitionBy(METER_ID).orderBy("first")
    gaps = runs.withColumns(
        {
            "after_previous": F.lag(F.col("first") + F.col("length")).over(
                meter_window
            ),
            "n_placeholder_hours": F.col("n_placeholders")
            - F.lag("n_placeholders").over(meter_window),
        }
    )
    return gaps.filter(F.col("after_previous") < F.col("first")).select(
        METER_ID,
        from_epoch_hour("after_previous").alias("gap_start"),
        from_epoch_hour("first").alias("gap_end"),
        (F.col("first") - F.col("after_previous")).alias("n_hours"),
        "n_placeholder_hours",
    )


def meter_completeness(meters: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare expected and covered hours per registered meter and month.

    The period runs from the first to the last date of all readings, clipped to the meter's service period.
    """
    first_day, last_day = (
        readings.select(to_interval_day(agg_fn(TIME))).scalar()
        for agg_fn in (F.min, F.max)
    )
    first_due = F.col("first_due")
    last_due = F.col("last_due")
    service_months = days_in_service(meters, first_day, last_day).withColumn(
        MONTH, F.explode(months_between(first_due, last_due))
    )
    daily_masks = compute_hour_masks(readings).withColumn(MONTH, month_start(DAY))
    n_days = (
        F.datediff(F.least(last_due, F.last_day(MONTH)), F.greatest(first_due, MONTH))
        + 1
    )
    return (
        service_months.withColumn("expected_hours", n_days.cast("long") * HOURS_PER_DAY)
        .join(daily_masks, [METER_ID, MONTH], "left")
        .groupBy(METER_ID, MONTH, "expected_hours")
        .agg(
            F.sum(
                F.when(
                    F.col(DAY).between(first_due, last_due), F.bit_count("covered")
                ).otherwise(0)
            ).alias("covered_hours")
        )
        .withColumn("completeness", F.col("covered_hours") / F.col("expected_hours"))
    )
