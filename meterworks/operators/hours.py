"""Hourly aggregates packed into one row per day to reduce shuffle size.

There are about as many meter-hours as readings, so grouping by hour gains nothing from partial aggregation. Grouping
by day, with one aggregate per hour, shuffles 1/24 of the rows and about a third of the bytes. Performance, but not
correctness, depends on each meter-day's rows being co-located, as they are in the staging table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from meterworks.functions.clock import HOURS_PER_DAY, from_epoch_hour, to_interval_day
from meterworks.functions.exact import to_fixed_point_parts, from_fixed_point_parts
from meterworks.schemas import DAY, KWH, TIME

HOUR_KWH = "hour_kwh"
HOUR_OF_DAY = "hour_of_day"
HOUR_NO = "hour_no"

_HUNDREDTHS = "_hundredths"
_BILLIONTHS = "_billionths"


def group_by_day(readings: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by key and date for the aggregates below. The kWh aggregates require finite or null values."""
    return regroup_by_day(
        readings.withColumns({DAY: to_interval_day(TIME), HOUR_OF_DAY: F.hour(TIME)}),
        keys,
    )


def regroup_by_day(hourly_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group the output of ``explode_hours`` like ``group_by_day``, reusing its date and hour-of-day columns."""
    hundredths, billionths = to_fixed_point_parts(KWH)
    return hourly_df.withColumns(
        {_HUNDREDTHS: hundredths, _BILLIONTHS: billionths}
    ).groupBy(*keys, DAY)


def _hourly_agg_array(agg_expr: str) -> Column:
    hourly_exprs = ", ".join(
        f"{agg_expr} FILTER (WHERE {HOUR_OF_DAY} = {hour})"
        for hour in range(HOURS_PER_DAY)
    )
    return F.expr(f"array({hourly_exprs})")


def hourly_max() -> Column:
    """Aggregate to ``hour_kwh``, an array of the 24 hourly kWh maximums, with null for hours without a value."""
    return _hourly_agg_array(f"max({KWH})").alias(HOUR_KWH)


def hourly_sum(places: int | None = None) -> Column:
    """Aggregate to ``hour_kwh``, an array of the 24 exact hourly sums, with null for hours without a value."""
    part_sums = _hourly_agg_array(f"sum({_HUNDREDTHS})"), _hourly_agg_array(
        f"sum({_BILLIONTHS})"
    )
    return F.zip_with(
        *part_sums,
        lambda hundredths, billionths: from_fixed_point_parts(
            hundredths, billionths, places
        ),
    ).alias(HOUR_KWH)


def hourly_mean() -> Column:
    """Aggregate to ``hour_kwh``, an array of the 24 unrounded hourly means, with null for hours without a value."""
    return F.zip_with(
        hourly_sum(), _hourly_agg_array(f"count({KWH})"), F.try_divide
    ).alias(HOUR_KWH)


def hour_bitmask(condition: Column | None = None) -> Column:
    """Aggregate to a 24-bit mask of the hours that have a row, counting only rows matching ``condition`` if given."""
    bit = F.expr(f"shiftleft(1, {HOUR_OF_DAY})")
    return F.bit_or(bit if condition is None else F.when(condition, bit).otherwise(0))


def explode_hours(daily_df: DataFrame) -> DataFrame:
    """Explode ``hour_kwh`` into readings at the start of each non-null hour, adding ``hour_no`` and ``hour_of_day``.

    Partitioning is preserved, so for a downstream window, repartition the daily input rather than the hourly output.
    """
    hourly_df = daily_df.select(
        "*", F.posexplode_outer(HOUR_KWH).alias(HOUR_OF_DAY, KWH)
    )
    epoch_hour = F.unix_date(DAY).cast("long") * HOURS_PER_DAY + F.col(HOUR_OF_DAY)
    return hourly_df.dropna(subset=[KWH]).withColumns(
        {HOUR_NO: epoch_hour, TIME: from_epoch_hour(epoch_hour)}
    )
