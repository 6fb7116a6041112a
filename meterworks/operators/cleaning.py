"""Clean raw export lines into typed readings for landing.

Cleaning has three steps. Parsing drops all raw text and records each line's error in ``problem``.
Validation then checks each export as a whole and sets ``reason`` if it is rejected. Finally, the lines of the
accepted exports become landing rows. A ``file_problem`` from the CSV reader also counts as an error.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.clock import (
    parse_timestamp,
    parse_timestamp_lenient,
    to_interval_day,
)
from meterworks.functions.dates import day_object_name, landing_day_for_run
from meterworks.functions.kwh import coerce_kwh, is_missing_text
from meterworks.operators.csv_exports import FILE_ERROR
from meterworks.operators.date_ranges import filter_between_days
from meterworks.operators.exports import EXPORT_ORDER, drop_pii, join_export_metadata
from meterworks.operators.skew import skew_join
from meterworks.operators.versions import get_latest_row, filter_latest_version
from meterworks.schemas import (
    DAY,
    EXPORT_ID,
    KWH,
    LINE_NO,
    METER_ID,
    OBJECT_NAME,
    RAW_KWH,
    RAW_TIME,
    RUN_DATE,
    TIME,
)


def has_no_timestamp() -> Column:
    """Return whether the raw timestamp is null or empty."""
    return F.coalesce(F.col(RAW_TIME) == "", F.lit(True))


def is_on_day(day: Column) -> Column:
    """Return whether the raw timestamp starts with ``day``. Nothing is parsed, so other days may be malformed."""
    return F.startswith(RAW_TIME, day.cast("string"))


def filter_day(lines: DataFrame) -> DataFrame:
    """Filter lines to their run's landing day: the day before ``run_date``."""
    return lines.filter(is_on_day(landing_day_for_run(RUN_DATE)))


def with_kwh(lines: DataFrame) -> DataFrame:
    """Add the numeric kWh and ``kwh_kind``, which marks the raw value as ``valid``, ``missing`` or ``invalid``."""
    kwh_kind = (
        F.when(F.isnotnull(KWH), "valid")
        .when(is_missing_text(RAW_KWH), "missing")
        .otherwise("invalid")
    )
    return lines.withColumn(KWH, coerce_kwh(RAW_KWH)).withColumn("kwh_kind", kwh_kind)


def _numeric_counts(condition: Column) -> list[Column]:
    n_missing, n_invalid = (
        F.count_if(condition & (F.col("kwh_kind") == kind))
        for kind in ("missing", "invalid")
    )
    return [
        F.count_if(condition).alias("n_rows"),
        n_missing.alias("n_missing"),
        n_invalid.alias("n_invalid"),
        (n_invalid == 0).alias("is_numeric"),
    ]


def check_numeric(lines: DataFrame, keys: Sequence[str] = (EXPORT_ID,)) -> DataFrame:
    """Check that each export's kWh column is numeric. Missing-value placeholders are allowed and counted separately."""
    return with_kwh(lines).groupBy(*keys).agg(*_numeric_counts(F.lit(True)))


def _validation_error(
    lines: DataFrame, bad_timestamp: Column, bad_kwh: Column
) -> Column:
    line_error = (
        F.when(has_no_timestamp(), "no_timestamp")
        .when(bad_timestamp, "bad_timestamp")
        .when(bad_kwh, "bad_kwh")
    )
    file_error = F.col(FILE_ERROR) if FILE_ERROR in lines.columns else F.lit(None)
    return F.coalesce(file_error, F.when(F.isnotnull(LINE_NO), line_error)).alias(
        "problem"
    )


def parse_daily_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each export's landing-day lines, keeping ``passthrough_cols``. Other lines get a null timestamp.

    A missing timestamp is an error because the line might belong to the landing day. So is a malformed timestamp on
    that day, but invalid kWh is not. Only landing-day lines have a ``kwh_kind``, whether or not their timestamp parses.
    """
    is_landing_day = is_on_day(landing_day_for_run(RUN_DATE))
    parsed = with_kwh(lines).withColumn(
        TIME, F.when(is_landing_day, parse_timestamp(RAW_TIME))
    )
    error = _validation_error(lines, is_landing_day & F.isnull(TIME), F.lit(False))
    kwh_kind = F.when(is_landing_day, F.col("kwh_kind")).alias("kwh_kind")
    return parsed.select(
        METER_ID,
        RUN_DATE,
        *EXPORT_ORDER,
        LINE_NO,
        TIME,
        KWH,
        kwh_kind,
        error,
        *passthrough_cols,
    )


def validate_daily_exports(parsed: DataFrame) -> DataFrame:
    """Validate each daily export and count the total, missing and invalid kWh values on its landing day.

    Spark uses a sort-based aggregate for ``min`` over strings. The lines are therefore pre-aggregated by ``problem``,
    which needs no sort and leaves only a row or two per export.
    """
    export_keys = [METER_ID, RUN_DATE, *EXPORT_ORDER]
    counts_by_error = parsed.groupBy(*export_keys, "problem").agg(
        *_numeric_counts(F.isnotnull("kwh_kind"))
    )
    counts = (F.sum(name).alias(name) for name in ("n_rows", "n_missing", "n_invalid"))
    is_numeric = F.every("is_numeric").alias("is_numeric")
    return counts_by_error.groupBy(export_keys).agg(
        F.min("problem").alias("reason"), *counts, is_numeric
    )


def get_latest_validation_results(validations: DataFrame) -> DataFrame:
    """Return the result for each drop folder's latest export, with no fallback to an older one if it is rejected."""
    value_cols = [
        name
        for name in validations.columns
        if name not in (METER_ID, RUN_DATE, *EXPORT_ORDER)
    ]
    return get_latest_row(validations, [METER_ID, RUN_DATE], EXPORT_ORDER, value_cols)


def has_export() -> Column:
    """Return false if a parsed line or validation result is a placeholder for a drop folder with only non-export files."""
    return F.isnotnull(EXPORT_ID) | F.isnotnull("created_at")


def get_run_statuses(validations: DataFrame) -> DataFrame:
    """Derive each meter's run status from its latest validation result. Only the last three statuses land data."""
    n_usable = F.col("n_rows") - F.col("n_missing") - F.col("n_invalid")
    status = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(~has_export(), "no_export")
        .when(F.col("n_rows") == 0, "empty")
        .when(n_usable == 0, "all_missing")
        .when(n_usable < F.col("n_rows"), "some_missing")
        .otherwise("ok")
    )
    return validations.select(
        METER_ID,
        RUN_DATE,
        EXPORT_ID,
        status.alias("status"),
        "n_rows",
        n_usable.alias("n_usable"),
    )


def build_daily_landing_rows(parsed: DataFrame, validations: DataFrame) -> DataFrame:
    """Build landing rows from the landing day of each accepted export. Duplicate lines are kept.

    Validation results grow with the input, so they are not broadcast. A shuffle hash join avoids sorting the lines.
    """
    valid_exports = validations.filter(F.isnull("reason")).hint("shuffle_hash")
    accepted = skew_join(
        parsed.dropna(subset=[TIME]), valid_exports, [EXPORT_ID], "left_semi"
    )
    name = day_object_name(landing_day_for_run(RUN_DATE))
    return accepted.select(
        METER_ID,
        name.alias(OBJECT_NAME),
        F.col("created_at").alias("uploaded_at"),
        EXPORT_ID,
        TIME,
        KWH,
    )


def parse_history_lines(lines: DataFrame, reject_invalid_kwh: bool = True) -> DataFrame:
    """Parse historical lines, whose timestamps come in several formats."""
    parsed = with_kwh(lines).withColumn(TIME, parse_timestamp_lenient(RAW_TIME))
    error = _validation_error(
        lines,
        F.isnull(TIME),
        F.lit(reject_invalid_kwh) & (F.col("kwh_kind") == "invalid"),
    )
    return parsed.select(METER_ID, *EXPORT_ORDER, TIME, KWH, error)


def validate_history_exports(parsed: DataFrame) -> DataFrame:
    """Validate each meter's latest historical export. Any invalid line rejects it, regardless of the line's date."""
    exports = parsed.groupBy(METER_ID, EXPORT_ID).agg(
        F.max("created_at").alias("created_at"), F.min("problem").alias("reason")
    )
    return get_latest_row(exports, [METER_ID], EXPORT_ORDER, ["reason"])


def build_history_landing_rows(
    parsed: DataFrame,
    validations: DataFrame,
    object_name: str,
    first_day: datetime.date,
    last_day: datetime.date,
) -> DataFrame:
    """Build landing rows under ``object_name`` from accepted exports, for ``first_day`` to ``last_day`` inclusive."""
    in_range = filter_between_days(parsed, first_day, last_day)
    accepted = skew_join(
        in_range,
        validations.filter(F.isnull("reason")),
        [METER_ID, EXPORT_ID],
        "left_semi",
    )
    return accepted.select(
        METER_ID,
        F.lit(object_name).alias(OBJECT_NAME),
        F.col("created_at").alias("uploaded_at"),
        TIME,
        KWH,
    )


def parse_download_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of downloads, which may cover any dates. Every line needs a timestamp in the standard format."""
    parsed = lines.withColumn(TIME, parse_timestamp(RAW_TIME))
    error = _validation_error(lines, F.isnull(TIME), F.lit(False))
    return parsed.select(
        METER_ID, *EXPORT_ORDER, TIME, coerce_kwh(RAW_KWH).alias(KWH), error
    )


def rejected_downloads(parsed: DataFrame) -> DataFrame:
    """Return the downloads with at least one validation error, along with the rejection ``reason``."""
    return (
        parsed.dropna(subset=["problem"])
        .groupBy(METER_ID, EXPORT_ID)
        .agg(F.min("problem").alias("reason"))
    )


def parse_lines_leniently(
    history_lines: DataFrame, listing: DataFrame, export_lines: DataFrame
) -> DataFrame:
    """Leniently parse all history and export lines. History has no ``export_id``; unparseable timestamps become null."""
    all_lines = drop_pii(history_lines, [METER_ID, LINE_NO]).unionByName(
        join_export_metadata(listing, export_lines).drop(RUN_DATE),
        allowMissingColumns=True,
    )
    return all_lines.select(
        METER_ID,
        *EXPORT_ORDER,
        LINE_NO,
        parse_timestamp_lenient(RAW_TIME).alias(TIME),
        coerce_kwh(RAW_KWH).alias(KWH),
    )


def select_source_per_day(parsed: DataFrame) -> DataFrame:
    """Build landing rows from the latest daily export for each meter and day, falling back to the meter's history."""
    days = parsed.dropna(subset=[TIME]).withColumn(DAY, to_interval_day(TIME))
    return filter_latest_version(days, [METER_ID, DAY], EXPORT_ORDER).select(
        METER_ID,
        day_object_name(DAY).alias(OBJECT_NAME),
        F.col("created_at").alias("uploaded_at"),
        EXPORT_ID,
        TIME,
        KWH,
    )
