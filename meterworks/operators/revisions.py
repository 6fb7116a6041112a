"""Late-arriving provider corrections. A revision replaces or withdraws one meter's reading at one timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.clock import to_interval_day
from meterworks.functions.kwh import finite_or_null
from meterworks.operators.ordering import with_offset_value
from meterworks.operators.readings import nullify_non_finite_kwh
from meterworks.operators.rollups import daily_rollups
from meterworks.operators.skew import skew_join, split_by_bloom_filter
from meterworks.operators.versions import get_latest_row
from meterworks.schemas import DAY, KWH, METER_ID, TIME

READING_KEY = (METER_ID, TIME)
REVISION_ORDER = ("issued_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest issued revision for each meter and timestamp, regardless of redeliveries or arrival order."""
    return get_latest_row(
        nullify_non_finite_kwh(revisions),
        READING_KEY,
        REVISION_ORDER,
        ["withdrawn", KWH],
    )


def build_replacement_rows(latest_revisions: DataFrame) -> DataFrame:
    """Build the staging rows to upsert from the latest revisions, excluding withdrawals."""
    return latest_revisions.filter(~F.col("withdrawn")).select(
        METER_ID, TIME, KWH, "revision_id"
    )


def merge_revisions(readings: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Upsert the latest revisions into the readings and drop withdrawn readings. The merge is idempotent.

    Few readings are ever revised, so a Bloom filter limits the shuffle to those that may match a revision.
    """
    candidates, unmatched = split_by_bloom_filter(
        readings, latest_revisions, READING_KEY
    )
    unchanged = unmatched.unionByName(
        skew_join(candidates, latest_revisions, READING_KEY, "left_anti")
    )
    return unchanged.unionByName(
        build_replacement_rows(latest_revisions), allowMissingColumns=True
    )


def recompute_revised_days(
    readings: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Recompute rollups for only the meter days affected by revisions. A day with no rows left has ``n_rows`` 0.

    The readings may or may not have the revisions applied already.
    """
    affected = latest_revisions.select(
        METER_ID, to_interval_day(TIME).alias(DAY)
    ).distinct()
    with_day = (
        readings
        if DAY in readings.columns
        else readings.withColumn(DAY, to_interval_day(TIME))
    )
    revised = merge_revisions(
        with_day.join(affected, [METER_ID, DAY], "left_semi").select(
            METER_ID, TIME, KWH
        ),
        latest_revisions,
    )
    return affected.join(
        daily_rollups(revised, [METER_ID]), [METER_ID, DAY], "left"
    ).fillna(0, ["n_rows"])


def revision_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of revised readings. Each version is valid from its issue time until the next one's."""
    versions = revisions.select(
        "revision_id",
        METER_ID,
        TIME,
        F.when(~F.col("withdrawn"), finite_or_null(KWH)).alias(KWH),
        "withdrawn",
        "issued_at",
    ).distinct()
    return with_offset_value(
        versions, READING_KEY, REVISION_ORDER, F.col("issued_at"), 1
    ).select(
        "revision_id",
        METER_ID,
        TIME,
        F.col("position").cast("int").alias("version_no"),
        KWH,
        "withdrawn",
        F.col("issued_at").alias("valid_from"),
        F.col("neighbour").alias("valid_to"),
        F.isnull("neighbour").alias("is_current"),
    )
