"""Parse and bucket wall-clock timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert ``TIMESTAMP_NTZ`` values through the session time zone,
which shifts timestamps that fall in a daylight saving time (DST) gap. These functions avoid that shift.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
MONTH_FIRST_FORMAT = "MM/dd/yyyy HH:mm"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_STANDARD_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d\z"
_YEAR_FIRST_PATTERN = _DATE_PATTERN + r"(?:[ T]\d\d?:\d\d(?::\d\d)?)?\z"


def _read(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def _parse_with_format(text: Column, timestamp_format: str) -> Column:
    format_col = F.lit(timestamp_format)
    return F.when(
        F.year(F.try_to_timestamp(text, format_col)).between(1, 9999),
        F.to_timestamp_ntz(text, format_col),
    )


def _require_timestamp(time: Column) -> Column:
    return F.coalesce(time, F.raise_error("Timestamp text is missing or unreadable"))


def parse_timestamp(text: Column | str, strict: bool = False) -> Column:
    """Parse a timestamp in exact ``yyyy-MM-dd HH:mm`` format. Invalid input is null, or fails the job if ``strict``."""
    parsed = _read(
        F.col(text) if isinstance(text, str) else text, _STANDARD_TIMESTAMP_PATTERN
    )
    return _require_timestamp(parsed) if strict else parsed


def parse_timestamp_lenient(
    text: Column | str,
    fallback_formats: Sequence[str] = (MONTH_FIRST_FORMAT,),
    strict: bool = False,
) -> Column:
    """Parse the timestamp formats used in historical exports, after trimming spaces.

    Try a year-first date, optionally followed by a space or ``T`` and ``H:mm`` or ``H:mm:ss``, then each of
    ``fallback_formats``. Date-only values parse as midnight. Anything else is null, or fails the job if ``strict``.
    """
    trimmed = F.trim(text)
    parsed = F.coalesce(
        _read(trimmed, _YEAR_FIRST_PATTERN),
        *(_parse_with_format(trimmed, fmt) for fmt in fallback_formats),
    )
    return _require_timestamp(parsed) if strict else parsed


def classify_timestamp_format(text: Column | str, time: Column) -> Column:
    """Classify the format of ``text``, given the ``time`` that ``parse_timestamp_lenient`` parsed from it."""
    trimmed = F.trim(text)
    return (
        F.when(trimmed.isNull() | (trimmed == ""), "missing")
        .when(time.isNull(), "unreadable")
        .when(trimmed.rlike(_STANDARD_TIMESTAMP_PATTERN), "standard")
        .when(trimmed.contains("/"), "month_first")
        .when(trimmed.contains(":"), "iso_variant")
        .otherwise("date_only")
    )


def to_interval_day(time: Column | str) -> Column:
    """Return the calendar date of a wall-clock timestamp."""
    return (F.col(time) if isinstance(time, str) else time).cast("date")


def month_start(time: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(to_interval_day(time), "month")


def week_start(time: Column | str) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(to_interval_day(time), "week")


def to_epoch_hour(time: Column | str) -> Column:
    """Return wall-clock hours since 1970-01-01 00:00, counting 24 per day so consecutive hours differ by one."""
    return F.unix_date(to_interval_day(time)).cast("long") * HOURS_PER_DAY + F.hour(
        time
    )


def from_epoch_hour(epoch_hour: Column | str) -> Column:
    """Convert an epoch hour to a wall-clock timestamp. Inverse of ``to_epoch_hour``."""
    epoch_hour = F.col(epoch_hour) if isinstance(epoch_hour, str) else epoch_hour
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 HOUR") * epoch_hour


def hour_start(time: Column | str) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    return from_epoch_hour(to_epoch_hour(time))


def is_weekend(time: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(to_interval_day(time)) >= 5


def utc_candidates(time: Column, time_zone: str) -> tuple[Column, Column]:
    """Return the earlier and later UTC timestamps that correspond to local ``time`` in ``time_zone``.

    They are equal for an unambiguous time, differ during the autumn DST overlap and are both null in the
    spring DST gap.
    """
    # convert_timezone would be simpler, but it repeats the time zone lookup for every row.
    epoch = F.expr(_EPOCH)
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    local_micros = F.call_function("div", time - epoch, microsecond)
    micros_per_day = 86_400_000_000

    def to_utc_micros(micros: Column) -> Column:
        return F.unix_micros(F.to_utc_timestamp(F.timestamp_micros(micros), time_zone))

    def to_timestamp_if_valid(utc_micros: Column) -> Column:
        round_trip_micros = F.unix_micros(
            F.from_utc_timestamp(F.timestamp_micros(utc_micros), time_zone)
        )
        return F.when(
            round_trip_micros == local_micros, epoch + microsecond * utc_micros
        )

    earlier_candidate = to_timestamp_if_valid(to_utc_micros(local_micros))
    next_day_offset_candidate = to_timestamp_if_valid(
        to_utc_micros(local_micros + micros_per_day) - micros_per_day
    )
    return earlier_candidate, F.coalesce(next_day_offset_candidate, earlier_candidate)
