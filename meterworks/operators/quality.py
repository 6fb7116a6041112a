"""Data quality checks on staged readings: missing days, duplicates, stuck meters, spikes and copied days."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import (
    HOURS_PER_DAY,
    to_epoch_hour,
    from_epoch_hour,
    to_interval_day,
)
from meterworks.operators.hours import (
    HOUR_KWH,
    HOUR_NO,
    HOUR_OF_DAY,
    group_by_day,
    hourly_max,
    hour_bitmask,
    explode_hours,
)
from meterworks.operators.ordering import percentiles
from meterworks.operators.readings import filter_finite_readings, nullify_non_finite_kwh
from meterworks.operators.skew import SkewedGroups, skew_join
from meterworks.schemas import ACCOUNT_ID, DAY, KWH, METER_ID, TIME
from meterworks.session import checkpointed

ALL_HOURS = (1 << HOURS_PER_DAY) - 1

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745


def check_missing_days(
    readings: DataFrame, keys: Sequence[str] = (METER_ID,)
) -> DataFrame:
    """Count each day's rows and missing values, and flag days where every value is missing."""
    return (
        nullify_non_finite_kwh(readings)
        .groupBy(*keys, to_interval_day(TIME).alias(DAY))
        .agg(F.count("*").alias("n_rows"), F.count_if(F.isnull(KWH)).alias("n_missing"))
        .withColumn("all_missing", F.col("n_rows") == F.col("n_missing"))
    )


def dedupe_readings(
    readings: DataFrame, repeated_hours: Sequence[datetime.datetime] = ()
) -> DataFrame:
    """Deduplicate identical rows, counting them in ``n_copies``, and flag timestamps with conflicting values.

    A timestamp may have one distinct value, or two within ``repeated_hours``, the hours repeated when DST ends.
    """
    day_key = [METER_ID, DAY]
    reading_key = [METER_ID, TIME]
    df = nullify_non_finite_kwh(readings).select(
        METER_ID, ACCOUNT_ID, TIME, (F.col(KWH) + 0.0).alias(KWH)
    )
    # Most days have at most one row per hour, so they can skip deduplication.
    days = group_by_day(df, [METER_ID]).agg(
        (F.count("*") > F.bit_count(hour_bitmask())).alias("crowded")
    )
    with_day_flags = skew_join(
        df.withColumn(DAY, to_interval_day(TIME)),
        checkpointed(days.filter("crowded")),
        day_key,
        "left",
    )
    unique_rows = with_day_flags.filter(F.isnull("crowded")).select(
        *df.columns, F.lit(1).cast("long").alias("n_copies")
    )
    deduplicated = (
        with_day_flags.filter("crowded")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("n_copies"))
    )

    repeated_epoch_hours = [
        to_epoch_hour(F.lit(hour.isoformat()).cast("timestamp_ntz"))
        for hour in repeated_hours
    ]
    n_allowed = F.when(to_epoch_hour(TIME).isin(repeated_epoch_hours), 2).otherwise(1)
    # Referencing n_copies makes Spark reuse the deduplicated rows instead of rescanning the readings.
    has_conflict = (F.sum("n_copies") > 1) & (F.count_distinct(KWH) > n_allowed)
    conflicts = (
        deduplicated.groupBy(*reading_key)
        .agg(has_conflict.alias("conflicting"))
        .filter("conflicting")
    )
    flagged = skew_join(deduplicated, conflicts, reading_key, "left")
    return flagged.unionByName(unique_rows, allowMissingColumns=True).fillna(
        False, ["conflicting"]
    )


def stuck_meter_runs(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which a meter reported an identical value."""
    if min_hours < 2:
        raise ValueError("A run takes at least two hours")
    by_date = Window.partitionBy(METER_ID).orderBy(DAY)
    hour = F.col(HOUR_OF_DAY)
    has_previous_day = F.lag(DAY).over(by_date) == F.date_sub(DAY, 1)
    days = group_by_day(filter_finite_readings(readings), [METER_ID]).agg(hourly_max())
    days = days.withColumn(
        "last_night",
        F.when(has_previous_day, F.lag(F.element_at(HOUR_KWH, -1)).over(by_date)),
    )
    previous_hour_kwh = F.when(hour == 0, F.col("last_night")).otherwise(
        F.get(HOUR_KWH, hour - 1)
    )
    # Gaps and islands: hour minus rank is constant within a run. Only hours that repeat the previous value are sorted.
    runs = (
        explode_hours(days)
        .filter(F.col(KWH) == previous_hour_kwh)
        .withColumn(
            "run",
            F.col(HOUR_NO)
            - F.row_number().over(Window.partitionBy(METER_ID).orderBy(HOUR_NO)),
        )
        .groupBy(METER_ID, "run")
        .agg(
            from_epoch_hour(F.min(HOUR_NO) - 1).alias("run_start"),
            F.max(TIME).alias("run_end"),
            (F.count("*") + 1).alias("n_hours"),
            (F.max(KWH) + 0.0).alias("stuck_kwh"),
        )
    )
    return runs.filter(F.col("n_hours") >= min_hours).drop("run")


def usage_spikes(
    readings: DataFrame, max_score: float = 10.0, min_values: int = 14
) -> DataFrame:
    """Detect outliers per meter and hour of day using the median absolute deviation (MAD).

    The score is a modified z-score. Groups with fewer than ``min_values`` readings or a MAD of 0 are skipped.
    """
    group_keys = [METER_ID, HOUR_OF_DAY]
    finite_readings = filter_finite_readings(readings).select(
        METER_ID, TIME, KWH, F.hour(TIME).alias(HOUR_OF_DAY)
    )
    hot = SkewedGroups.find(finite_readings, group_keys)
    deviation = F.col(KWH) - F.col("median_kwh")

    def add_mad_by_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*group_keys)
        with_median = df.withColumns(
            {
                "n_values": F.count("*").over(window),
                "median_kwh": F.median(KWH).over(window),
            }
        )
        return with_median.withColumn("mad", F.median(F.abs(deviation)).over(window))

    def add_mad_by_join(df: DataFrame) -> DataFrame:
        medians = checkpointed(
            percentiles(df, group_keys, KWH, {"median_kwh": 50}, hot)
        )
        abs_deviations = skew_join(df, medians, group_keys).select(
            *group_keys, F.abs(deviation).alias("away")
        )
        mads = percentiles(abs_deviations, group_keys, "away", {"mad": 50}, hot).drop(
            "n_values"
        )
        return skew_join(df, medians.join(mads, group_keys), group_keys)

    return (
        hot.route(finite_readings, add_mad_by_window, add_mad_by_join)
        .withColumn("score", F.try_divide(deviation * _MAD_PER_SIGMA, F.col("mad")))
        .filter((F.col("n_values") >= min_values) & (F.abs("score") > max_score))
        .select(METER_ID, TIME, KWH, "median_kwh", "score")
    )


def copied_days(readings: DataFrame) -> DataFrame:
    """Find meter days with identical, non-constant 24-hour profiles, with each group's earliest member and size.

    Only days with a duplicate hash are compared in full. The final comparison uses the actual values, so a
    hash collision cannot produce a false match.
    """
    has_one_value_per_hour = (F.count("*") == HOURS_PER_DAY) & (
        hour_bitmask(F.isnotnull(KWH)) == ALL_HOURS
    )
    days = checkpointed(
        group_by_day(
            nullify_non_finite_kwh(readings).withColumn(KWH, F.col(KWH) + 0.0),
            [METER_ID],
        )
        .agg(
            hourly_max(),
            (has_one_value_per_hour & (F.min(KWH) < F.max(KWH))).alias("has_profile"),
        )
        .filter("has_profile")
        .select(METER_ID, DAY, HOUR_KWH, F.xxhash64(HOUR_KWH).alias("hash"))
    )
    duplicate_hashes = days.groupBy("hash").count().filter(F.col("count") > 1)
    candidates = skew_join(days, duplicate_hashes, ["hash"], "left_semi").drop("hash")
    earliest = F.min(F.struct(DAY, METER_ID))
    groups = candidates.groupBy(HOUR_KWH).agg(
        earliest[METER_ID].alias("first_meter_id"),
        earliest[DAY].alias("first_day"),
        F.count("*").alias("n_days"),
        F.count_distinct(METER_ID).alias("n_meters"),
    )
    return skew_join(candidates, groups.filter(F.col("n_days") > 1), [HOUR_KWH]).drop(
        HOUR_KWH
    )
