"""Landing folder jobs: writing objects, loading them into staging, publishing and compacting them."""

from __future__ import annotations

import datetime
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.filesystem import HadoopPath
from meterworks.functions.clock import to_interval_day
from meterworks.functions.dates import OBJECT_SUFFIX
from meterworks.operators import landing
from meterworks.operators.date_ranges import filter_between_days
from meterworks.operators.revisions import merge_revisions
from meterworks.operators.skew import hint_hash_join
from meterworks.operators.versions import merge_versions
from meterworks.schemas import (
    ACCOUNT_ID,
    DAY,
    EXPORT_ID,
    LANDING_SCHEMA,
    METER_ID,
    OBJECT_NAME,
    STAGING_SCHEMA,
    TIME,
)
from meterworks.session import briefly_checkpointed, checkpointed, settings_in_force
from meterworks.sinks import folders
from meterworks.sinks.partitions import PartitionLayout
from meterworks.sinks.tables import READINGS_BY_DAY, REVISIONS_BY_MONTH, Table
from meterworks.sources.drop_folder import small_file_settings
from meterworks.sources.footers import FOOTER_CHECK_SCHEMA
from meterworks.sources.landing import LandingFiles, scan_landing

_MONTHLY_LAYOUT = PartitionLayout(
    "landing_month",
    f"coalesce(date_format(to_date({TIME}), 'yyyy-MM'), 'unknown')",
    (METER_ID, TIME),
)
_VALIDATED_FILES = "passed_files"


class RowCountMismatch(RuntimeError):
    """Raised when a rewrite's output row count differs from its input row count."""


def staging(name: str) -> Table:
    """Return the staging table, which holds every landed reading, partitioned by day."""
    return Table(name, READINGS_BY_DAY)


def active_revisions_table(staging_table: str) -> Table:
    """Return the companion table holding the latest revision of every corrected or withdrawn hourly reading."""
    return Table(f"{staging_table}__revisions", REVISIONS_BY_MONTH)


def active_accounts_table(staging_table: str) -> Table:
    """Return the companion table mapping meters to accounts, from the most recently loaded meter registry."""
    return Table(f"{staging_table}__accounts")


def land_objects(
    objects: DataFrame, landing_folder: str, replacing: DataFrame | None = None
) -> None:
    """Upsert daily or history objects into the landing folder, keyed by meter and object name.

    An externally uploaded file with the same key is left in place but shadowed, so it is no longer read.
    Objects listed in ``replacing`` that have no new rows are deleted, which makes any shadowed file visible again.
    """
    landing_sink = folders.landing_folder(objects.sparkSession, landing_folder)
    rows = landing.conform_to_schema(objects, LANDING_SCHEMA)
    if replacing is None:
        landing_sink.upsert(rows, landing.OBJECT_KEY)
    else:
        landing_sink.replace_keys(replacing, rows, landing.OBJECT_KEY)


def land_if_newer(objects: DataFrame, landing_folder: str) -> None:
    """Like ``land_objects``, but keep existing objects from newer exports, so run order does not matter."""
    merge_latest = partial(
        merge_versions, keys=landing.OBJECT_KEY, version=("uploaded_at", EXPORT_ID)
    )
    with briefly_checkpointed(
        landing.conform_to_schema(objects, LANDING_SCHEMA)
    ) as rows:
        landing_sink = folders.landing_folder(rows.sparkSession, landing_folder)
        if landing_sink.exists(rows.sparkSession):
            landing_sink.merge(rows, merge_latest)
        else:
            landing_sink.overwrite_partitions(rows)


def land_staged_history(readings: DataFrame, landing_folder: str) -> None:
    """Land externally staged readings as one object per meter and month, so that reloads preserve them.

    The readings must match the staging schema; otherwise a reload would reject them and drop them from staging.
    The write skips the shuffle because every reload repartitions them anyway, so each task writes its own files.
    """
    object_name = F.concat(
        F.lit("staged-"),
        F.date_format(to_interval_day(TIME), "yyyyMM"),
        F.lit(OBJECT_SUFFIX),
    )
    objects = landing.conform_to_schema(
        landing.enforce_schema(readings, STAGING_SCHEMA).withColumn(
            OBJECT_NAME, object_name
        ),
        LANDING_SCHEMA,
    )
    landing_sink = folders.landing_folder(readings.sparkSession, landing_folder)
    replace(
        landing_sink, layout=replace(landing_sink.layout, gather=False, sort_by=())
    ).upsert(objects, landing.OBJECT_KEY)


def _validate_landing_files(
    spark: SparkSession, landing_folder: str, audit_folder: str
) -> LandingFiles:
    folders.landing_folder(spark, landing_folder).recover(spark)
    path = folders.get_audit_path(audit_folder, _VALIDATED_FILES)
    validated_files = (
        spark.read.schema(FOOTER_CHECK_SCHEMA).parquet(path)
        if HadoopPath(spark, path).exists()
        else None
    )
    return LandingFiles(spark, landing_folder, passed=validated_files)


def audit_files(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Return how a reload would treat each externally uploaded file in the landing folder, and its rows."""
    files = _validate_landing_files(spark, landing_folder, landing_folder)
    # Every task adds driver overhead, so pack many of these small files into each task.
    with settings_in_force(spark, small_file_settings(spark)):
        return checkpointed(
            landing.file_audit(files.other_tools_files(), files.uploaded_rows())
        )


@contextmanager
def loadable_readings(
    spark: SparkSession, landing_folder: str, audit_folder: str | None = None
) -> Iterator[DataFrame]:
    """Yield the valid landed rows for use within a ``with`` block. Overlapping objects are not deduplicated.

    Before yielding, audit reports are written under ``audit_folder`` (default: the landing folder): unreadable uploads
    go to ``unreadable_files``, and objects that violate the staging schema go to ``rejected_objects``.
    Uploads that pass the footer check are appended to ``passed_files``, so later loads check only new or changed files.
    """
    audit_folder = audit_folder or landing_folder
    files = _validate_landing_files(spark, landing_folder, audit_folder)
    landed_rows = files.rows()
    if (validated_files := files.newly_passed()) is not None:
        validated_files.coalesce(1).write.parquet(
            folders.get_audit_path(audit_folder, _VALIDATED_FILES), mode="append"
        )
    with briefly_checkpointed(landing.rejected_objects(landed_rows)) as rejected:
        folders.write_audit_report(
            files.unreadable_files(), audit_folder, "unreadable_files", "latest"
        )
        folders.write_audit_report(rejected, audit_folder, "rejected_objects", "latest")
        yield landing.filter_accepted_objects(landed_rows, hint_hash_join(rejected))


def to_staging_rows(
    readings: DataFrame, kept_beside: str | None, meters: DataFrame | None = None
) -> DataFrame:
    """Conform readings to the staging schema, applying revisions and accounts from ``kept_beside``'s companion tables.

    Passing a meter registry as ``meters`` overwrites the stored accounts, so later loads can omit it.
    """
    spark = readings.sparkSession
    if kept_beside:
        revisions_table = active_revisions_table(kept_beside)
        accounts_table = active_accounts_table(kept_beside)
        if revisions_table.exists(spark):
            revisions_table.recover(spark)
            readings = merge_revisions(readings, revisions_table.read(spark))
        if meters is not None:
            accounts_table.replace(meters.select(METER_ID, ACCOUNT_ID))
        meters = (
            hint_hash_join(accounts_table.read(spark))
            if accounts_table.exists(spark)
            else None
        )
    return landing.conform_to_schema(
        landing.with_accounts(readings, meters), STAGING_SCHEMA
    )


def reload_staging(
    spark: SparkSession,
    landing_folder: str,
    staging_table: str,
    audit_folder: str | None = None,
    meters: DataFrame | None = None,
) -> None:
    """Create or replace the staging table from the entire landing folder, applying the active revisions.

    See ``loadable_readings`` for what is rejected before the table is modified. Accounts come from the ``meters``
    registry, falling back to the most recently supplied one.
    """
    with loadable_readings(spark, landing_folder, audit_folder) as readings:
        staging(staging_table).replace(to_staging_rows(readings, staging_table, meters))


def publish_to_lake(
    landed_rows: DataFrame,
    lake_folder: str,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
) -> None:
    """Publish landed objects to the lake, optionally within a date range, keeping one version per meter and day.

    Each day uses the most recently uploaded object, whether incoming or already in the lake. Other days are unchanged.
    """
    rows = filter_between_days(
        landing.build_lake_rows(landed_rows), first_day, last_day
    )
    lake = folders.lake_folder(lake_folder)
    if not lake.exists(landed_rows.sparkSession):
        lake.overwrite_partitions(rows)
        return
    with briefly_checkpointed(rows) as rows:
        lake.merge(
            rows,
            partial(merge_versions, keys=[METER_ID, DAY], version=landing.OBJECT_ORDER),
        )


def compact_landing(
    spark: SparkSession, landing_folder: str, compacted_table: str
) -> DataFrame:
    """Compact the landed objects into a few large files per month and return a manifest of the output.

    Rows keep their object name. The table switches to the new files only if the row counts match.
    The landing folder is not modified.
    """
    rows = landing.filter_parquet_objects(scan_landing(spark, landing_folder))
    table = Table(compacted_table, _MONTHLY_LAYOUT)
    with table.staged(rows) as written_rows:
        n_written = written_rows.count()
        n_landed = rows.count()
        if n_written != n_landed:
            raise RowCountMismatch(
                f"{landing_folder} holds {n_landed} rows, but {n_written} were written"
            )
    return landing.build_landing_manifest(table.read(spark))
