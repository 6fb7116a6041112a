"""Jobs that identify raw downloads that are safe to delete because all their readings are verified as stored.

These jobs never delete files. They record an audit result for every file and return the deletable ones. Deletion is
left to the folder's owner, and a deletable file that still exists is returned again by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.operators.downloads import (
    STORED,
    parse_download_records,
    download_verdicts,
)
from meterworks.schemas import HOUSEHOLD_METER_ID, METER_ID
from meterworks.session import briefly_checkpointed, checkpointed
from meterworks.sinks.folders import write_audit_report
from meterworks.sources.drop_folder import read_downloads
from meterworks.sources.tables import scan_table


def audit_downloads(
    files: DataFrame, readings: DataFrame, audit_folder: str
) -> DataFrame:
    """Reconcile each ``csv_files`` row with ``readings``, then write and return the ``download_verdicts`` report.

    The report holds only ids and counts. It retains the last result for files that have since been deleted.
    """
    with briefly_checkpointed(parse_download_records(files)) as records:
        audit_results = checkpointed(download_verdicts(records, readings))
    write_audit_report(
        audit_results,
        audit_folder,
        "download_verdicts",
        "latest",
        replacing=audit_results.select("file_id"),
    )
    return audit_results


def deletable_downloads(
    spark: SparkSession,
    download_folder: str,
    readings_table: str,
    audit_folder: str,
    meter_id: int = HOUSEHOLD_METER_ID,
) -> DataFrame:
    """Run ``audit_downloads`` on a folder and return each deletable file's ``path`` and its size at audit time.

    A file's meter is taken from the ``meter_id=`` label in its path, falling back to ``meter_id``.
    """
    files = read_downloads(spark, download_folder, meter_id)
    stored_files = audit_downloads(
        files, scan_table(spark, readings_table), audit_folder
    ).filter(F.col("status") == STORED)
    return checkpointed(
        files.join(stored_files, "file_id", "left_semi").select(
            "file_id", METER_ID, "path", "length"
        )
    )
