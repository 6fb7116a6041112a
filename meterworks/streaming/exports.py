"""Streaming jobs for incoming exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.clock import parse_timestamp
from meterworks.functions.dates import day_object_name, landing_day_for_run
from meterworks.functions.kwh import coerce_kwh
from meterworks.jobs.ingest import write_daily_audit
from meterworks.jobs.ledger import Ledger
from meterworks.operators.cleaning import (
    build_daily_landing_rows,
    validate_daily_exports,
    has_export,
)
from meterworks.operators.exports import is_export
from meterworks.operators.landing import OBJECT_KEY
from meterworks.operators.skew import skew_join
from meterworks.operators.versions import filter_latest_version
from meterworks.schemas import (
    EXPORT_ID,
    METER_ID,
    OBJECT_NAME,
    RAW_KWH,
    RAW_TIME,
    RUN_DATE,
)
from meterworks.session import briefly_checkpointed, clone_session
from meterworks.sinks import folders
from meterworks.sinks.partitions import PartitionLayout
from meterworks.sinks.tables import Table
from meterworks.sources.drop_folder import Household, small_file_settings, stream_files
from meterworks.streaming.runner import StreamRun

_QUALITY_COUNTS = ("n_lines", "n_bad_timestamp", "n_without_kwh")


def incremental_ingest(
    spark: SparkSession,
    drop_folder: str,
    landing_folder: str,
    run: StreamRun,
    max_files_per_batch: int | None = None,
    bundled: bool = False,
    household: Household | None = None,
) -> StreamingQuery:
    """Ingest each new export in the drop folder once, without deleting the source file.

    The stream carries only file names. Each batch passes them to the ledger, which reads the files that no job has
    parsed yet, and splits each bundle across tasks unless it contains a multiline record.

    Each meter-day holds the latest accepted export with lines for that day, regardless of arrival order. An export
    may arrive in parts across batches, and is revalidated using all of them. If a later part invalidates it, the
    meter-day falls back to the previous export.

    With ``household``, the files need no labels. A stream sees each path once, so every download needs a unique name.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with briefly_checkpointed(batch) as files:
            if files.isEmpty():
                return
            with (
                Ledger(session, landing_folder, bundled, household).runs_of(
                    files
                ) as lines,
                briefly_checkpointed(
                    validate_daily_exports(lines).filter(has_export())
                ) as validations,
            ):
                _upsert_latest_exports(
                    lines, validations, folders.landing_folder(session, landing_folder)
                )
                affected = skew_join(
                    validations,
                    lines.filter("is_asked").select(EXPORT_ID).distinct(),
                    [EXPORT_ID],
                    "left_semi",
                )
                write_daily_audit(affected, landing_folder, f"stream-{batch_id}")

    listing_session = clone_session(spark, small_file_settings(spark))
    return run.start(
        stream_files(listing_session, drop_folder, max_files_per_batch, household),
        ingest_batch,
    )


def _upsert_latest_exports(
    lines: DataFrame, validations: DataFrame, landing: folders.PartitionedFolder
) -> None:
    """Upsert validated exports over their earlier copies, unless another job has landed a newer export."""
    day_keys = validations.select(
        METER_ID, day_object_name(landing_day_for_run(RUN_DATE)).alias(OBJECT_NAME)
    ).dropna()
    objects = build_daily_landing_rows(lines, validations)
    if landing.exists(lines.sparkSession):
        existing = skew_join(
            landing.read_around(day_keys), day_keys, OBJECT_KEY, "left_semi"
        ).select(*objects.columns)
        objects = objects.unionByName(
            skew_join(existing, validations, [EXPORT_ID], "left_anti")
        )
    landing.replace_keys(
        day_keys,
        filter_latest_version(objects, OBJECT_KEY, ("uploaded_at", EXPORT_ID)),
        OBJECT_KEY,
    )


def stream_export_quality(
    lines: DataFrame,
    listing: DataFrame,
    exports_table: str,
    runs_table: str,
    run: StreamRun,
) -> StreamingQuery:
    """Count incoming lines, invalid timestamps and missing kWh per export and per run date, to show provider outages.

    Lines are aggregated per export before the join with the listing, so a huge export does not skew it. An
    export must be listed before its lines arrive; pass a catalog table or view for a listing that grows.
    """
    export_metrics = Table(exports_table, PartitionLayout(RUN_DATE))
    counts = lines.groupBy(EXPORT_ID).agg(
        F.count("*").alias("n_lines"),
        F.count_if(parse_timestamp(RAW_TIME).isNull()).alias("n_bad_timestamp"),
        F.count_if(coerce_kwh(RAW_KWH).isNull()).alias("n_without_kwh"),
    )
    exports = listing.filter(is_export("file_name")).select(EXPORT_ID, RUN_DATE)

    def write_metrics(updates: DataFrame, _batch_id: int) -> None:
        # Spark expects every partition of a stateful batch to be read, which a join with no matches may skip.
        with briefly_checkpointed(updates) as updates:
            export_metrics.upsert(updates.join(exports, EXPORT_ID), [EXPORT_ID])
        by_run_date = export_metrics.read(updates.sparkSession).groupBy(RUN_DATE)
        totals = by_run_date.agg(*(F.sum(name).alias(name) for name in _QUALITY_COUNTS))
        Table(runs_table).replace(
            totals.withColumn(
                "without_kwh_share", F.col("n_without_kwh") / F.col("n_lines")
            )
        )

    return run.start(counts, write_metrics, "update")
