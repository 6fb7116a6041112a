"""Line-level audits of raw exports. The results never include values from PII columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.clock import (
    parse_timestamp,
    parse_timestamp_lenient,
    classify_timestamp_format,
    to_interval_day,
    utc_candidates,
)
from meterworks.functions.dates import export_date_range
from meterworks.functions.kwh import coerce_kwh, is_missing_text
from meterworks.functions.text import ascii_lower, prevent_filter_pushdown
from meterworks.operators.cleaning import has_no_timestamp
from meterworks.operators.exports import drop_pii
from meterworks.operators.skew import skew_join
from meterworks.schemas import (
    EXPORT_ID,
    KWH,
    LINE_NO,
    METER_ID,
    PII_COLUMNS,
    RAW_KWH,
    RAW_TIME,
    RUN_DATE,
    TIME,
)


def validate_lines(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse every line and set ``reason`` to the first check it fails, or null if it is valid.

    The reasons, in order: ``no_timestamp``, ``bad_timestamp``, ``outside_window`` (not one of the two days that its
    run covers), ``bad_kwh``, and ``repeated`` (an earlier line of the export has the same raw timestamp and kWh).
    """
    dedup_keys = [EXPORT_ID, RAW_TIME, RAW_KWH]
    lines = drop_pii(lines)
    occurrences = lines.groupBy(*dedup_keys).agg(
        F.min(LINE_NO).alias("first_line"), F.count("*").alias("n_copies")
    )
    enriched = skew_join(
        lines, listing.select(EXPORT_ID, METER_ID, RUN_DATE), [EXPORT_ID], "left"
    )
    parsed = skew_join(
        enriched, occurrences.filter(F.col("n_copies") > 1), dedup_keys, "left"
    ).withColumns({TIME: parse_timestamp(RAW_TIME), KWH: coerce_kwh(RAW_KWH)})
    reason = (
        F.when(has_no_timestamp(), "no_timestamp")
        .when(F.isnull(TIME), "bad_timestamp")
        .when(
            ~to_interval_day(TIME).between(*export_date_range(RUN_DATE)),
            "outside_window",
        )
        .when(F.isnull(KWH) & ~is_missing_text(RAW_KWH), "bad_kwh")
        .when(F.col(LINE_NO) > F.col("first_line"), "repeated")
    )
    return parsed.select(
        EXPORT_ID, LINE_NO, METER_ID, TIME, KWH, reason.alias("reason")
    )


def pii_leak_audit(lines: DataFrame) -> DataFrame:
    """Find lines where a retained column contains one of that line's PII values, ignoring ASCII case."""

    def detect_leak(retained_col: str, pii_col: str) -> Column:
        pii_value = F.trim(pii_col)
        # Most PII values are longer than a timestamp or a number, so checking the length first avoids case folding.
        length_fits = F.octet_length(pii_value).between(1, F.octet_length(retained_col))
        column_pair = F.struct(
            F.lit(retained_col).alias("kept_column"),
            F.lit(pii_col).alias("personal_column"),
        )
        return F.when(
            length_fits & F.contains(ascii_lower(retained_col), ascii_lower(pii_value)),
            column_pair,
        )

    leaks = F.array(
        *(
            detect_leak(retained_col, pii_col)
            for retained_col in (RAW_TIME, RAW_KWH)
            for pii_col in PII_COLUMNS
        )
    )
    return (
        lines.withColumn("leak", F.explode(leaks))
        .dropna(subset=["leak"])
        .select(EXPORT_ID, LINE_NO, "leak.*")
    )


def timestamp_format_audit(history_lines: DataFrame) -> DataFrame:
    """Return the line count and time range for each meter and timestamp format."""
    return (
        history_lines.withColumn(TIME, parse_timestamp_lenient(RAW_TIME))
        .groupBy(
            METER_ID, classify_timestamp_format(RAW_TIME, F.col(TIME)).alias("form")
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
        )
    )


def frequent_kwh_texts(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find trimmed kWh strings that exceed ``min_share`` of non-null values, to expose placeholders and defaults.

    Cardinality is low enough that an exact count shuffles about as little data as a sketch would.
    """
    raw_values = lines.select(F.trim(RAW_KWH).alias("kwh_text")).dropna()
    counts = raw_values.groupBy("kwh_text").agg(F.count("*").alias("approx_count"))
    return counts.withColumn(
        "n_total", raw_values.select(F.count("*")).scalar()
    ).filter(F.col("approx_count") > F.col("n_total") * min_share)


def wall_clock_to_utc(history_lines: DataFrame, zone: str) -> DataFrame:
    """Add ``utc_time`` to each parseable line, interpreting its timestamp as local time in ``zone``.

    For an ambiguous time (DST overlap), a meter's earliest line has status ``first`` and the others ``second``.
    A nonexistent time (DST gap) has status ``skipped`` and a null ``utc_time``. All other lines are ``plain``.
    """
    earlier, later = utc_candidates(F.col(TIME), zone)
    lines = (
        history_lines.select(
            METER_ID,
            LINE_NO,
            prevent_filter_pushdown(parse_timestamp_lenient(RAW_TIME)).alias(TIME),
        )
        .dropna(subset=[TIME])
        .withColumns({"earlier": earlier, "later": later})
    )
    ambiguous = (
        lines.filter(F.col("earlier") < F.col("later"))
        .groupBy(METER_ID, TIME)
        .agg(F.min(LINE_NO).alias("first_line"))
    )
    is_repeat = F.col(LINE_NO) > F.col("first_line")
    status = (
        F.when(F.isnull("earlier"), "skipped")
        .when(is_repeat, "second")
        .when(~is_repeat, "first")
    )
    return skew_join(lines, ambiguous, [METER_ID, TIME], "left").select(
        METER_ID,
        LINE_NO,
        TIME,
        F.when(is_repeat, F.col("later")).otherwise(F.col("earlier")).alias("utc_time"),
        status.otherwise("plain").alias("status"),
    )
