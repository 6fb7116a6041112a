"""Select among the provider's daily exports and reconcile those that overlap.

A *listing* has one row per file: ``export_id``, ``meter_id``, ``run_date``, ``file_name`` and ``created_at``.
*Lines* have one row per line of a file: ``export_id``, ``line_no`` and the fields as raw text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.clock import parse_timestamp, to_interval_day
from meterworks.functions.kwh import coerce_kwh
from meterworks.functions.text import prevent_filter_pushdown
from meterworks.operators.ordering import with_offset_value
from meterworks.operators.skew import SkewedGroups, skew_join, split_by_bloom_filter
from meterworks.operators.versions import get_latest_row, merge_versions
from meterworks.schemas import (
    EXPORT_ID,
    KWH,
    LINE_NO,
    METER_ID,
    RAW_KWH,
    RAW_TIME,
    RUN_DATE,
    TIME,
)

EXPORT_PREFIX = "usage_export"
CSV_SUFFIX = ".csv"

# Exports are ordered by creation time; on a tie, the one with the higher id is newer.
EXPORT_ORDER = ("created_at", EXPORT_ID)


def is_export(file_name: Column | str) -> Column:
    """Return true for ``usage_export*.csv``. The drop folders also contain failed downloads and other reports."""
    return F.startswith(file_name, F.lit(EXPORT_PREFIX)) & F.endswith(
        file_name, F.lit(CSV_SUFFIX)
    )


def drop_pii(lines: DataFrame, keys: Sequence[str] = (EXPORT_ID, LINE_NO)) -> DataFrame:
    """Keep only the keys, the raw timestamp and the raw kWh. Any column the provider adds is dropped automatically."""
    return lines.select(*keys, RAW_TIME, RAW_KWH)


def join_export_metadata(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to their export's meter, run date and creation time, dropping PII and non-export files."""
    exports = listing.filter(is_export("file_name")).select(
        EXPORT_ID, METER_ID, RUN_DATE, "created_at"
    )
    return skew_join(drop_pii(lines), exports, [EXPORT_ID])


def parse_export_readings(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse the output of ``join_export_metadata`` into typed readings, dropping lines without a valid timestamp."""
    typed_cols = {
        TIME: prevent_filter_pushdown(parse_timestamp(RAW_TIME)),
        KWH: prevent_filter_pushdown(coerce_kwh(RAW_KWH)),
    }
    return (
        join_export_metadata(listing, lines)
        .withColumns(typed_cols)
        .drop(RAW_TIME, RAW_KWH)
        .dropna(subset=[TIME])
    )


def scan_latest_export(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each drop folder's latest export, its line count, and the number of superseded and ignored files."""
    is_export_file = is_export("file_name")
    latest_export = F.max(F.when(is_export_file, F.struct(*EXPORT_ORDER, "file_name")))
    folders = listing.groupBy(METER_ID, RUN_DATE).agg(
        latest_export[EXPORT_ID].alias(EXPORT_ID),
        latest_export["file_name"].alias("file_name"),
        F.greatest(F.count_if(is_export_file) - 1, F.lit(0)).alias("n_superseded"),
        F.count_if(~is_export_file).alias("n_ignored"),
    )
    with_line_counts = skew_join(
        folders, lines.groupBy(EXPORT_ID).count(), [EXPORT_ID], "left"
    )
    n_lines = F.when(F.isnotnull(EXPORT_ID), F.coalesce("count", F.lit(0)))
    return with_line_counts.select(
        METER_ID,
        RUN_DATE,
        EXPORT_ID,
        "file_name",
        n_lines.alias("n_lines"),
        "n_superseded",
        "n_ignored",
    )


def merge_exports(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Per meter and timestamp, keep the lines of the latest export with a non-null kWh, or else of the latest export.

    A restated value therefore replaces a provisional one, but a later placeholder never overwrites a value. The
    merge is order-independent and idempotent.

    ``stored`` is the result of earlier merges. Its meter-days with no incoming rows pass through without a shuffle.
    """
    merge_candidates, unaffected = split_by_bloom_filter(
        stored, arriving, [METER_ID, to_interval_day(TIME)]
    )
    skewed_groups = SkewedGroups.find(
        stored.select(METER_ID).union(arriving.select(METER_ID)), [METER_ID]
    )
    return merge_versions(
        merge_candidates,
        arriving,
        [METER_ID, TIME],
        EXPORT_ORDER,
        F.isnotnull(KWH),
        skewed_groups,
    ).unionByName(unaffected)


def export_restatements(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the hours an export ``filled``, ``blanked`` or ``changed`` relative to the previous export containing them."""
    deduplicated = get_latest_row(
        parse_export_readings(listing, lines),
        [METER_ID, TIME, *EXPORT_ORDER],
        [LINE_NO],
        [KWH],
    )
    # Each export now has at most one row per hour, so the listing alone is enough to detect skew.
    skewed_groups = SkewedGroups.find(listing, [METER_ID])
    with_previous = with_offset_value(
        deduplicated,
        [METER_ID, TIME],
        EXPORT_ORDER,
        F.struct(EXPORT_ID, KWH),
        -1,
        skewed_groups,
    )
    previous = F.col("neighbour")
    old_kwh, new_kwh = previous[KWH], F.col(KWH)
    return with_previous.filter(
        previous.isNotNull() & ~old_kwh.eqNullSafe(new_kwh)
    ).select(
        EXPORT_ID,
        TIME,
        METER_ID,
        previous[EXPORT_ID].alias("old_export_id"),
        old_kwh.alias("old_kwh"),
        new_kwh.alias("new_kwh"),
        F.when(old_kwh.isNull(), "filled")
        .when(new_kwh.isNull(), "blanked")
        .otherwise("changed")
        .alias("change_kind"),
    )
