"""Date range handling for user requests and scheduled daily runs."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.clock import month_start, to_interval_day
from meterworks.functions.dates import (
    day_object_name,
    form_text,
    parse_form_date,
    range_label,
    export_date_range,
)
from meterworks.functions.kwh import finite_or_null
from meterworks.operators.exports import is_export
from meterworks.operators.skew import skew_join
from meterworks.schemas import DAY, KWH, METER_ID, MONTH, OBJECT_NAME, RUN_DATE, TIME

# Requests longer than this justify an extra scan to find the date bounds of the stored data.
_LONG_RANGE_DAYS = 3653


def _date(day: datetime.date | None) -> Column:
    """Build a date literal from its ISO string, since PySpark cannot pass a date before the year 1000."""
    return F.lit(day and day.isoformat()).cast("date")


def filter_between_days(
    readings: DataFrame, first_day: datetime.date | None, last_day: datetime.date | None
) -> DataFrame:
    """Filter readings to ``first_day`` through ``last_day``, inclusive. ``None`` leaves that side unbounded.

    Data partitioned by day is filtered on the partition column to enable partition pruning.
    """
    day = F.col(DAY) if DAY in readings.columns else to_interval_day(TIME)
    if first_day is not None:
        readings = readings.filter(day >= _date(first_day))
    if last_day is not None:
        readings = readings.filter(day <= _date(last_day))
    return readings


def prune_day_partitions(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Restrict day-partitioned readings to the partitions in ``days(interval_day)``. Other inputs are returned unchanged.

    The days need not be known at planning time: Spark computes them first, then lists and opens only their
    partitions (dynamic partition pruning). This requires a filter on the broadcast side. The filter used here keeps
    the days within the valid year range, which also bounds the broadcast size.
    """
    if DAY not in readings.columns:
        return readings
    valid_days = (
        days.select(DAY)
        .distinct()
        .filter(F.year(DAY).between(datetime.MINYEAR, datetime.MAXYEAR))
    )
    return readings.join(F.broadcast(valid_days), DAY, "left_semi").select(
        readings.columns
    )


def months_between(first_day: Column, last_day: Column) -> Column:
    """Return the start date of each month that overlaps the range. Requires ``first_day <= last_day``."""
    return F.sequence(
        month_start(first_day), month_start(last_day), F.expr("INTERVAL 1 MONTH")
    )


def label_ranges(requests: DataFrame) -> DataFrame:
    """Parse the form's six date fields into ``from_date`` and ``to_date`` and validate the range.

    ``status`` is ``unreadable``, ``reversed`` or ``ok``; only valid ranges get a ``batch_label`` and ``n_days``.
    """
    from_date = F.col("from_date")
    to_date = F.col("to_date")
    is_ordered = from_date <= to_date
    parsed = requests.withColumns(
        {
            f"{prefix}_date": parse_form_date(
                f"{prefix}_day", f"{prefix}_month", f"{prefix}_year"
            )
            for prefix in ("from", "to")
        }
    )
    return parsed.withColumns(
        {
            "status": F.when(is_ordered, "ok")
            .when(~is_ordered, "reversed")
            .otherwise("unreadable"),
            "batch_label": F.when(is_ordered, range_label(from_date, to_date)),
            "n_days": F.when(is_ordered, F.datediff(to_date, from_date) + 1),
        }
    )


def serve_requests(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings for each valid request, including its start and end dates.

    The join keys are meter and month, so a reading only matches requests that overlap its month. For day-partitioned
    tables, only the requested days are read, however far apart they are. For other tables, Parquet skips data outside
    the overall requested range. Very long requests are first clipped to the date bounds of the stored data.
    """
    from_date = F.col("from_date")
    to_date = F.col("to_date")
    valid_requests = label_ranges(requests).filter(from_date <= to_date)
    min_date, max_date, max_days = valid_requests.agg(
        F.min(from_date), F.max(to_date), F.max("n_days")
    ).first()
    readings = filter_between_days(readings, min_date, max_date)
    if min_date and max_days > _LONG_RANGE_DAYS:
        day = F.col(DAY) if DAY in readings.columns else to_interval_day(TIME)
        min_date, max_date = readings.agg(F.min(day), F.max(day)).first()
    clipped_bounds = {
        "from_date": F.greatest(from_date, _date(min_date)),
        "to_date": F.least(to_date, _date(max_date)),
    }
    request_months = (
        valid_requests.withColumns(clipped_bounds)
        .filter(F.lit(min_date is not None) & (from_date <= to_date))
        .select(
            "request_id",
            METER_ID,
            from_date,
            to_date,
            F.explode(months_between(from_date, to_date)).alias(MONTH),
        )
    )
    # A month has fewer than 500 distinct date ranges, so deduplicate the ranges before exploding them into days.
    month_ranges = request_months.select(
        F.greatest(from_date, MONTH).alias("a"),
        F.least(to_date, F.last_day(MONTH)).alias("b"),
    )
    readings = prune_day_partitions(
        readings,
        month_ranges.distinct().select(F.explode(F.sequence("a", "b")).alias(DAY)),
    )
    return (
        readings.withColumn(MONTH, month_start(TIME))
        .join(request_months, [METER_ID, MONTH])
        .filter(to_interval_day(TIME).between(from_date, to_date))
        .select("request_id", METER_ID, TIME, finite_or_null(KWH).alias(KWH))
    )


def days_in_service(
    meters: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Clip each meter's service period to the range, as ``first_due`` and ``last_due``. Drop meters with no overlap."""
    service_periods = meters.select(
        METER_ID,
        F.greatest(first_day, "connected_on").alias("first_due"),
        F.least(last_day, F.date_sub("closed_on", 1)).alias("last_due"),
    )
    return service_periods.filter(
        first_day.isNotNull() & (F.col("first_due") <= F.col("last_due"))
    )


def with_run_window(runs: DataFrame) -> DataFrame:
    """Add the range each ``run_date`` covers, as dates and form strings, and the landing object name for its day."""
    from_date, to_date = export_date_range(RUN_DATE)
    return runs.withColumns(
        {
            "from_date": from_date,
            "to_date": to_date,
            "from_text": form_text(from_date),
            "to_text": form_text(to_date),
            OBJECT_NAME: day_object_name(to_date),
        }
    )


def missed_run_windows(meters: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each meter's expected runs that produced no export, with the parameters needed to backfill them.

    ``covered_by_next`` is true if the next day's export, whose window overlaps the missed day, was delivered.
    """
    first_day, last_day = (
        listing.select(F.date_sub(agg_fn(RUN_DATE), 1)).scalar()
        for agg_fn in (F.min, F.max)
    )
    expected_runs = days_in_service(meters, first_day, last_day).select(
        METER_ID,
        F.explode(
            F.sequence(F.date_add("first_due", 1), F.date_add("last_due", 1))
        ).alias(RUN_DATE),
    )
    delivered_runs = (
        listing.filter(is_export("file_name")).select(METER_ID, RUN_DATE).distinct()
    )
    covered_by_next = delivered_runs.select(
        METER_ID,
        F.date_sub(RUN_DATE, 1).alias(RUN_DATE),
        F.lit(True).alias("covered_by_next"),
    )
    missed_runs = with_run_window(
        skew_join(expected_runs, delivered_runs, [METER_ID, RUN_DATE], "left_anti")
    )
    return skew_join(missed_runs, covered_by_next, [METER_ID, RUN_DATE], "left").fillna(
        False, ["covered_by_next"]
    )
