"""Operators for landing data.

An *object* is the set of rows with the same meter and ``object_name``, covering one day or a full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterworks.functions.clock import to_interval_day
from meterworks.functions.dates import OBJECT_SUFFIX
from meterworks.functions.exact import exact_sum, round_kwh
from meterworks.operators.readings import nullify_non_finite_kwh
from meterworks.operators.skew import skew_join
from meterworks.operators.versions import get_latest_row
from meterworks.schemas import (
    ACCOUNT_ID,
    DAY,
    HOUSEHOLD_METER_ID,
    KWH,
    METER_ID,
    OBJECT_NAME,
    STAGING_SCHEMA,
    TIME,
)

OBJECT_KEY = (METER_ID, OBJECT_NAME)
# Objects are ordered by upload time; on a tie, the greater object name counts as newer.
OBJECT_ORDER = ("uploaded_at", OBJECT_NAME)
UNATTRIBUTED = "unattributed"


class SchemaViolation(ValueError):
    """Raised when a DataFrame does not match its declared schema."""


def filter_parquet_objects(landing: DataFrame) -> DataFrame:
    """Keep objects named ``*.parquet``. Incomplete uploads and unrelated files have other suffixes."""
    return landing.filter(F.col(OBJECT_NAME).endswith(OBJECT_SUFFIX))


def validate_object_schemas(landing: DataFrame, schema: str) -> DataFrame:
    """Return each object's row count, count of rows with a null required column, and the first such column."""
    required = [
        field.name for field in StructType.fromDDL(schema).fields if not field.nullable
    ]
    first_null_column = F.coalesce(*(F.when(F.isnull(name), name) for name in required))
    return landing.groupBy(*OBJECT_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count(first_null_column).alias("n_bad_rows"),
        F.min(first_null_column).alias("null_column"),
        (F.count(first_null_column) == 0).alias("conforms"),
    )


def rejected_objects(landing: DataFrame) -> DataFrame:
    """Report ``*.parquet`` objects that violate the staging schema, and ``unattributed`` rows with a null object key."""
    is_unattributed = F.isnull(METER_ID) | F.isnull(OBJECT_NAME)
    reason = F.when(is_unattributed, UNATTRIBUTED).otherwise("null_timestamp")
    validated = validate_object_schemas(
        landing.filter(
            F.isnull(OBJECT_NAME) | F.col(OBJECT_NAME).endswith(OBJECT_SUFFIX)
        ),
        STAGING_SCHEMA,
    )
    return validated.filter(is_unattributed | ~F.col("conforms")).select(
        *OBJECT_KEY, reason.alias("reason"), "n_bad_rows"
    )


def filter_accepted_objects(landing: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``*.parquet`` objects that were not rejected, with NaN and infinite kWh set to null."""
    return nullify_non_finite_kwh(
        skew_join(filter_parquet_objects(landing), rejected, OBJECT_KEY, "left_anti")
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the declared columns. Fill missing nullable columns with null; raise on missing required ones."""
    fields = StructType.fromDDL(schema).fields
    missing_columns = [
        field.name
        for field in fields
        if not field.nullable and field.name not in df.columns
    ]
    if missing_columns:
        raise SchemaViolation(f"Required columns are absent: {missing_columns}")
    values = [
        F.col(field.name) if field.name in df.columns else F.lit(None)
        for field in fields
    ]
    return df.select(
        [
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, fields)
        ]
    )


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Apply ``conform_to_schema`` and raise immediately if a required column contains nulls.

    The check is needed because file formats do not enforce ``NOT NULL``.
    """
    conformed = conform_to_schema(df, schema)
    required = [
        field.name for field in StructType.fromDDL(schema).fields if not field.nullable
    ]
    null_counts = conformed.agg(
        F.count("*"), *(F.count_if(F.isnull(name)).alias(name) for name in required)
    ).first()
    violations = {name: null_counts[name] for name in required if null_counts[name]}
    if violations:
        raise SchemaViolation(f"Required columns hold nulls: {violations}")
    return conformed


def build_lake_rows(landing: DataFrame) -> DataFrame:
    """Return the rows of the most recently uploaded accepted object for each meter and ``interval_day``.

    The latest objects are selected from one aggregated row per object and day, then joined to a second scan of the input.
    """
    readings = nullify_non_finite_kwh(filter_parquet_objects(landing)).withColumn(
        DAY, to_interval_day(TIME)
    )
    by_object = Window.partitionBy(*OBJECT_KEY)
    object_days = (
        readings.groupBy(*OBJECT_KEY, DAY)
        .agg(F.max("uploaded_at").alias("uploaded_at"))
        .withColumns(
            {
                "uploaded_at": F.max("uploaded_at").over(by_object),
                "timed": F.every(F.isnotnull(DAY)).over(by_object),
            }
        )
    )
    latest_objects = get_latest_row(
        object_days.filter("timed"), [METER_ID, DAY], OBJECT_ORDER, []
    )
    latest_readings = skew_join(
        readings.drop("uploaded_at"), latest_objects, [METER_ID, DAY, OBJECT_NAME]
    )
    return latest_readings.select(METER_ID, DAY, OBJECT_NAME, "uploaded_at", TIME, KWH)


def with_accounts(readings: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Add each meter's ``account_id``, null if unmatched. If ``accounts`` is None, only the household meter gets one."""
    if accounts is None:
        return readings.withColumn(
            ACCOUNT_ID, F.when(F.col(METER_ID) == HOUSEHOLD_METER_ID, F.col(METER_ID))
        )
    return skew_join(
        readings.drop(ACCOUNT_ID),
        accounts.groupBy(METER_ID).agg(F.min(ACCOUNT_ID).alias(ACCOUNT_ID)),
        [METER_ID],
        "left",
    )


def file_audit(files: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Count the superseded, rejected and staged ``uploaded`` rows for each entry in ``files(file, reason)``.

    ``status`` is ``ignored`` for a non-matching name, ``unreadable`` for an incompatible footer, and otherwise ``read``.
    """
    object_stats = uploaded.groupBy("file", *OBJECT_KEY, "superseded").agg(
        F.count("*").alias("n_rows"), F.every(F.isnotnull(TIME)).alias("timed")
    )
    has_all_timestamps = F.every("timed").over(Window.partitionBy(*OBJECT_KEY))
    is_accepted = (
        has_all_timestamps
        & F.isnotnull(METER_ID)
        & F.col(OBJECT_NAME).endswith(OBJECT_SUFFIX)
    )
    outcome = (
        F.when(F.col("superseded"), "n_superseded")
        .when(is_accepted, "n_staged")
        .otherwise("n_rejected")
    )
    outcomes = ["n_superseded", "n_rejected", "n_staged"]
    counts = (
        object_stats.withColumn("fate", outcome)
        .groupBy("file")
        .pivot("fate", outcomes)
        .sum("n_rows")
    )
    status = (
        F.when(F.isnull("reason"), "read")
        .when(F.col("reason") == "other_name", "ignored")
        .otherwise("unreadable")
    )
    return (
        files.join(counts, "file", "left")
        .select("file", status.alias("status"), "reason", *outcomes)
        .fillna(0, outcomes)
    )


def landing_overlap_audit(landing: DataFrame) -> DataFrame:
    """Report meter days found in multiple objects, comparing the kWh of all objects with that of the latest."""
    per_object = (
        nullify_non_finite_kwh(filter_parquet_objects(landing).dropna(subset=[TIME]))
        .groupBy(METER_ID, to_interval_day(TIME).alias(DAY), OBJECT_NAME)
        .agg(
            F.count("*").alias("n_rows"),
            F.max("uploaded_at").alias("uploaded_at"),
            exact_sum(KWH).alias(KWH),
        )
    )
    latest = F.max(F.struct(*OBJECT_ORDER, KWH))
    days = per_object.groupBy(METER_ID, DAY).agg(
        F.count("*").alias("n_objects"),
        F.sum("n_rows").alias("n_rows"),
        latest[OBJECT_NAME].alias("latest_object"),
        exact_sum(KWH, 2).alias("loaded_kwh"),
        round_kwh(latest[KWH]).alias("latest_kwh"),
    )
    return days.filter(F.col("n_objects") > 1)


def build_landing_manifest(compacted: DataFrame) -> DataFrame:
    """Return row, meter, object and missing-value counts and total kWh for each ``landing_month``."""
    objects = (
        nullify_non_finite_kwh(compacted)
        .groupBy("landing_month", *OBJECT_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(KWH)).alias("n_missing"),
            exact_sum(KWH).alias(KWH),
        )
    )
    return objects.groupBy("landing_month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct(METER_ID).alias("n_meters"),
        F.count("*").alias("n_objects"),
        F.sum("n_missing").alias("n_missing"),
        exact_sum(KWH, 2).alias("sum_kwh"),
    )
