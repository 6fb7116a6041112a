"""Jobs over the full archive of raw exports: merging, quarantining, and rebuilding everything downstream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.filesystem import HadoopPath
from meterworks.jobs.landing import reload_staging
from meterworks.jobs.rollups import refresh_rollups
from meterworks.operators.audits import validate_lines
from meterworks.operators.cleaning import select_source_per_day, parse_lines_leniently
from meterworks.operators.exports import merge_exports, parse_export_readings
from meterworks.schemas import EXPORT_ID, LINE_NO, METER_ID, OBJECT_NAME, RUN_DATE, TIME
from meterworks.session import briefly_checkpointed, settings_in_force
from meterworks.sinks import folders
from meterworks.sinks.tables import READINGS_BY_DAY, Table
from meterworks.sources.landing import scan_landing

# Keep partitions small: readings take about 20x more space during a sort than in a file or a shuffle.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def merge_overlapping_exports(
    listing: DataFrame, lines: DataFrame, readings_table: str
) -> None:
    """Upsert both days of every export into one table, in run date order.

    The overlap between consecutive exports fills in missed runs and picks up restated values. Each run date is
    committed separately and rewrites only the day partitions it covers, so an interrupted job can simply be rerun.
    Most rows for those days are read from the table and are already co-located, so they are not repartitioned.
    """
    table = Table(readings_table, replace(READINGS_BY_DAY, gather=False))
    with (
        settings_in_force(lines.sparkSession, _SMALL_PARTITION_CONF),
        briefly_checkpointed(
            parse_export_readings(listing, lines), partition=RUN_DATE
        ) as readings,
    ):
        for run_date in sorted(
            row.run_date for row in readings.select(RUN_DATE).distinct().collect()
        ):
            table.merge(readings.filter(F.col(RUN_DATE) == run_date), merge_exports)
        if not table.exists(lines.sparkSession):
            table.replace(readings)


def quarantine_export_lines(
    listing: DataFrame, lines: DataFrame, clean_table: str, quarantine_table: str
) -> None:
    """Split lines into parsed readings and a quarantine table, which stores line references but never raw content."""
    is_valid = F.isnull("reason")
    with (
        briefly_checkpointed(validate_lines(listing, lines)) as validated,
        Table(quarantine_table).staged(
            validated.filter(~is_valid).select(EXPORT_ID, LINE_NO, "reason")
        ),
    ):
        Table(clean_table, READINGS_BY_DAY).replace(
            validated.filter(is_valid).drop("reason")
        )


def rebuild_from_exports(
    history_lines: DataFrame,
    listing: DataFrame,
    export_lines: DataFrame,
    landing_folder: str,
    staging_table: str,
    avg_table: str,
    sum_table: str,
) -> None:
    """Rebuild the landing folder, staging and both rollups from raw lines, without double-counting any day.

    Unlike the daily run, this rejects individual lines rather than entire exports. It lands daily objects and deletes
    nothing, so it fails if the landing folder holds other objects, such as a backfill's, that would be double-counted.
    Each table keeps its existing data until the new data is fully written.
    """
    spark = listing.sparkSession
    landing_sink = folders.landing_folder(spark, landing_folder)
    with briefly_checkpointed(
        parse_lines_leniently(history_lines, listing, export_lines)
    ) as lines:
        objects = select_source_per_day(lines)
        if HadoopPath(spark, landing_folder).exists():
            landing_sink.recover(spark)
            if (
                unexpected_object := scan_landing(spark, landing_folder)
                .select(OBJECT_NAME)
                .subtract(objects.select(OBJECT_NAME))
                .first()
            ):
                raise FileExistsError(
                    f"{landing_folder} also holds {unexpected_object[0]}; rebuild into a new folder"
                )
        landing_sink.overwrite_partitions(objects)
        invalid_lines = lines.filter(F.isnull(TIME)).select(
            METER_ID, EXPORT_ID, LINE_NO, F.lit("bad_timestamp").alias("reason")
        )
        folders.write_audit_report(
            invalid_lines, landing_folder, "quarantined_lines", "rebuild"
        )
    reload_staging(spark, landing_folder, staging_table)
    refresh_rollups(spark, staging_table, avg_table, sum_table)
