"""Operators for the live feed of 15-minute messages, where an interval may be resent with a different value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import to_epoch_hour, hour_start, to_interval_day
from meterworks.functions.exact import exact_sum, round_kwh
from meterworks.functions.kwh import is_finite
from meterworks.operators.exports import EXPORT_ORDER, parse_export_readings
from meterworks.operators.readings import filter_finite_readings, nullify_non_finite_kwh
from meterworks.operators.skew import skew_join
from meterworks.operators.versions import get_latest_row
from meterworks.schemas import ACCOUNT_ID, DAY, HOUR_START, KWH, LINE_NO, METER_ID, TIME

INTERVALS_PER_HOUR = 4
MESSAGE_ORDER = ("received_at", "message_id")
FEED_PLACES = 3


def deduplicate_intervals(messages: DataFrame) -> DataFrame:
    """Keep the latest message per meter and timestamp, even if it has no finite kWh. Drop null timestamps."""
    return get_latest_row(
        nullify_non_finite_kwh(messages).dropna(subset=[TIME]),
        [METER_ID, TIME],
        MESSAGE_ORDER,
        [ACCOUNT_ID, KWH],
    )


def sum_intervals_by_hour(
    intervals: DataFrame, places: int | None = FEED_PLACES
) -> DataFrame:
    """Sum the intervals per meter and ``hour_start``, counting the non-null values as ``n_intervals``."""
    return intervals.groupBy(METER_ID, hour_start(TIME).alias(HOUR_START)).agg(
        exact_sum(KWH, places).alias(KWH), F.count(KWH).alias("n_intervals")
    )


def hourly_kwh(messages: DataFrame) -> DataFrame:
    """Aggregate the feed to hourly readings, the grain that every other job expects."""
    return sum_intervals_by_hour(deduplicate_intervals(messages)).withColumnRenamed(
        HOUR_START, TIME
    )


def feed_export_reconciliation(
    messages: DataFrame,
    listing: DataFrame,
    lines: DataFrame,
    tolerance_kwh: float = 0.05,
) -> DataFrame:
    """Compare the feed's complete hours with the latest non-null export values, per meter and date."""
    complete_hours = (
        sum_intervals_by_hour(deduplicate_intervals(messages), places=None)
        .filter(F.col("n_intervals") == INTERVALS_PER_HOUR)
        .select(METER_ID, F.col(HOUR_START).alias(TIME), F.col(KWH).alias("fed"))
    )
    export_readings = parse_export_readings(listing, lines).dropna(subset=[KWH])
    latest_exported = get_latest_row(
        export_readings, [METER_ID, TIME], [*EXPORT_ORDER, LINE_NO], [KWH]
    )
    is_mismatch = round_kwh(F.abs(F.col("fed") - F.col(KWH)), 9) > tolerance_kwh
    return (
        complete_hours.join(latest_exported, [METER_ID, TIME])
        .groupBy(METER_ID, to_interval_day(TIME).alias(DAY))
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if(is_mismatch).alias("n_mismatched"),
            exact_sum("fed", FEED_PLACES).alias("feed_kwh"),
            exact_sum(KWH, FEED_PLACES).alias("export_kwh"),
        )
    )


def is_late(grace_hours: int) -> Column:
    """Return true for a message received more than ``grace_hours`` after the end of the hour it belongs to."""
    return F.col("received_at") > hour_start(TIME) + F.expr(
        f"INTERVAL {1 + grace_hours} HOURS"
    )


def get_latest_readings(messages: DataFrame) -> DataFrame:
    """Return each meter's last arrival time and its latest valid message by event time. Supports streaming input."""
    latest_message = F.max(
        F.when(F.isnotnull(TIME) & is_finite(KWH), F.struct(TIME, *MESSAGE_ORDER, KWH))
    )
    return messages.groupBy(METER_ID).agg(
        F.max("received_at").alias("last_received_at"),
        *(latest_message[name].alias(name) for name in ("message_id", TIME, KWH)),
    )


def window_starts(timestamp: Column | str) -> Column:
    """Return the start times of the four one-hour windows, sliding every 15 minutes, that contain ``timestamp``."""
    slide = F.expr("INTERVAL 15 MINUTES")
    latest_start = hour_start(timestamp) + slide * F.floor(F.minute(timestamp) / 15)
    return F.array(
        *(latest_start - slide * offset for offset in range(INTERVALS_PER_HOUR))
    )


def rolling_demand(intervals: DataFrame) -> DataFrame:
    """Sum each account's usage over one-hour windows that slide every 15 minutes."""
    return (
        filter_finite_readings(intervals)
        .groupBy(
            ACCOUNT_ID,
            F.window(TIME, "1 hour", "15 minutes")["start"].alias("window_start"),
        )
        .agg(
            exact_sum(KWH, FEED_PLACES).alias("sum_kwh"),
            F.count("*").alias("n_intervals"),
        )
    )


def usage_alerts(
    messages: DataFrame, thresholds: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Return the distinct messages whose hourly rate exceeds ``factor`` times their meter's ``high_kwh``."""
    return (
        skew_join(filter_finite_readings(messages), thresholds, [METER_ID])
        .filter(F.col(KWH) * INTERVALS_PER_HOUR > F.col("high_kwh") * factor)
        .select("message_id", METER_ID, TIME, KWH, "high_kwh")
        .distinct()
    )


def _gap_exceeds(start: Column, end: Column, minutes: int) -> Column:
    return end > start + F.expr(f"INTERVAL {minutes} MINUTES")


def compute_activity_spans(messages: DataFrame) -> DataFrame:
    """Return the first and last arrival time per meter and arrival hour. A span cannot contain a gap over an hour."""
    return (
        messages.groupBy(METER_ID, to_epoch_hour("received_at"))
        .agg(
            F.min("received_at").alias("heard_from"),
            F.max("received_at").alias("heard_until"),
        )
        .select(METER_ID, "heard_from", "heard_until")
    )


def merge_spans(spans: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Merge each meter's spans that overlap or are at most ``max_gap_minutes`` apart. The merge is idempotent."""
    meter_window = Window.partitionBy(METER_ID).orderBy("heard_from", "heard_until")
    previous_max_end = F.max("heard_until").over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_silence",
            _gap_exceeds(previous_max_end, F.col("heard_from"), max_gap_minutes),
        )
        .withColumn("span_no", F.count_if("after_silence").over(meter_window))
        .groupBy(METER_ID, "span_no")
        .agg(
            F.min("heard_from").alias("heard_from"),
            F.max("heard_until").alias("heard_until"),
        )
        .drop("span_no")
    )


def with_next_start(merged_spans: DataFrame) -> DataFrame:
    """Add ``silent_until``, the start of the meter's next span. It is null for the meter's latest span."""
    meter_window = Window.partitionBy(METER_ID).orderBy("heard_from")
    return merged_spans.withColumn(
        "silent_until", F.lead("heard_from").over(meter_window)
    )


def silences(spans: DataFrame, max_gap_minutes: int = 60) -> DataFrame:
    """Return the gaps longer than ``max_gap_minutes`` that follow the spans from ``with_next_start``.

    An ongoing gap has a null ``silent_until`` and is measured up to the latest message from any meter.
    """
    gaps = spans.select(
        METER_ID, F.col("heard_until").alias("silent_from"), "silent_until"
    )
    bounded_gaps = gaps.withColumn(
        "end", F.coalesce("silent_until", spans.select(F.max("heard_until")).scalar())
    )
    return bounded_gaps.filter(
        _gap_exceeds(F.col("silent_from"), F.col("end"), max_gap_minutes)
    ).select(
        METER_ID,
        "silent_from",
        "silent_until",
        F.expr("(end - silent_from) DIV INTERVAL 1 SECOND").alias("silent_seconds"),
    )
