"""Read CSV exports from drop folders.

An export does not contain its meter ID, so metadata is encoded in its path as ``name=value`` labels. A label is either
a directory name or a comma-terminated prefix of the file name::

    drop/run_date=2021-01-12/meter_id=17/usage_export_0112.csv
    drop/run_date=2021-01-12/meter_id=17,export_id=905,usage_export_0112.csv

One flat folder per run is much faster to list than one folder per meter. For a large fleet, see ``bundles``.

``meter_id``    required, unless the job is configured for a single meter.
``run_date``    required for daily exports, unless they are read with a ``Household``.
``export_id``   defaults to a hash of the path. Files with the same ID are parts of the same export.
``created_at``  formatted as ``yyyyMMddTHHmmss[.SSSSSS]``; defaults to the file's modification time in UTC.
``first_line``  the starting line number of a part; defaults to 1.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.filesystem import HadoopPath, to_escaped_globs
from meterworks.operators.csv_exports import (
    CSV_TEXT,
    FILE_ERROR,
    RECORD_NO,
    parse_export_records,
)
from meterworks.operators.exports import CSV_SUFFIX, EXPORT_PREFIX, is_export
from meterworks.schemas import (
    EXPORT_ID,
    FILE_PATH,
    HOUSEHOLD_METER_ID,
    LINE_NO,
    METER_ID,
    RUN_DATE,
)
from meterworks.session import create_empty_df
from meterworks.sources.streams import file_stream

CREATED_AT_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]"
LISTING_COLUMNS = (EXPORT_ID, METER_ID, RUN_DATE, "file_name", "created_at")

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_DAILY_PATTERN = f"*{EXPORT_PREFIX}*{CSV_SUFFIX}"
_HISTORY_PATTERN = f"*{CSV_SUFFIX}"
# In-progress downloads are renamed on completion, so a file may disappear right after it is listed.
_IGNORE_MISSING_FILES = {"ignoreMissingFiles": "true"}


@dataclass(frozen=True)
class Household:
    """Supplies the labels for a drop folder containing the unlabeled ``*.csv`` downloads of a single meter.

    For a download outside any ``run_date=`` folder, the run date defaults to its arrival date in ``time_zone``.
    """

    meter_id: int = HOUSEHOLD_METER_ID
    time_zone: str = "UTC"

    def label(self, files_df: DataFrame) -> DataFrame:
        """Assign each file a meter ID and run date. A file name reused on another day gets a different export ID."""
        arrival_date = F.convert_timezone(
            F.lit("UTC"), F.lit(self.time_zone), "created_at"
        ).cast("date")
        labels = {
            METER_ID: F.lit(self.meter_id).cast("long"),
            RUN_DATE: F.coalesce(RUN_DATE, arrival_date),
        }
        return files_df.withColumns(labels).withColumn(
            EXPORT_ID, F.xxhash64(EXPORT_ID, RUN_DATE)
        )


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for reading exports, which are only a few kilobytes each.

    By default, Spark packs only 32 such files into a read task, and a stream launches one listing task per file.
    """
    return {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
    }


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for listing per-meter folders with few tasks and no block location lookups."""
    return {
        **small_file_settings(spark),
        "spark.sql.sources.ignoreDataLocality": "true",
    }


def _extract_path_label(name: str) -> Column:
    return F.nullif(F.regexp_extract("path", rf"[/,]{name}=([^/,]*)[/,]", 1), F.lit(""))


def modified_at(modification_time: Column) -> Column:
    """Convert a file's modification time to a ``TIMESTAMP_NTZ`` in UTC."""
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + microsecond * F.unix_micros(
        modification_time
    )


def absent_label(required_labels: Sequence[str]) -> Column:
    """Return an error message for the first missing required label, or null if all are present."""
    return F.coalesce(
        *(
            F.when(F.isnull(label), f"absent_label: {label}")
            for label in required_labels
        )
    )


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise ``FileNotFoundError`` with the path if the export folder does not exist."""
    if not HadoopPath(spark, folder).exists():
        raise FileNotFoundError(
            f"No export found in {folder}: the folder does not exist"
        )


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add each file's ``file_path``, size and modification time from ``_metadata``, as captured at listing time."""
    metadata_fields = {
        FILE_PATH: "file_path",
        "length": "file_size",
        "modificationTime": "file_modification_time",
    }
    return files_df.withColumns(
        {name: F.col(f"_metadata.{field}") for name, field in metadata_fields.items()}
    )


def _parse_file_paths(files_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    modified_utc = modified_at(F.col("modificationTime"))
    return files_df.select(
        F.coalesce(
            _extract_path_label(EXPORT_ID).try_cast("long"), F.xxhash64("path")
        ).alias(EXPORT_ID),
        _extract_path_label(METER_ID).try_cast("long").alias(METER_ID),
        _extract_path_label(RUN_DATE).try_cast("date").alias(RUN_DATE),
        F.regexp_extract("path", r"/(?:\w+=[^/,]*,)*([^/]*)\z", 1).alias("file_name"),
        F.coalesce(
            F.to_timestamp_ntz(
                _extract_path_label("created_at"), F.lit(CREATED_AT_FORMAT)
            ),
            modified_utc,
        ).alias("created_at"),
        F.coalesce(_extract_path_label("first_line").try_cast("long"), F.lit(1)).alias(
            "first_line"
        ),
        F.col("content").cast("string").alias(CSV_TEXT),
        *extra_cols,
    )


def _listing(files_df: DataFrame, household: Household | None) -> DataFrame:
    modified_utc = modified_at(F.col("modificationTime")).alias("modified_at")
    labeled_df = _parse_file_paths(
        _with_file_metadata(files_df), FILE_PATH, "length", modified_utc
    )
    labeled_df = household.label(labeled_df) if household else labeled_df
    return labeled_df.select(
        FILE_PATH, "length", "modified_at", METER_ID, RUN_DATE, "file_name"
    )


def _lines(files_df: DataFrame, required_labels: Sequence[str]) -> DataFrame:
    file_error = F.coalesce(absent_label(required_labels), FILE_ERROR)
    return (
        parse_export_records(files_df)
        .withColumns(
            {
                LINE_NO: F.col("first_line") + F.col(RECORD_NO) - 1,
                FILE_ERROR: file_error,
            }
        )
        .drop("first_line", RECORD_NO)
    )


def _scan(spark: SparkSession, paths: str | list[str], **options: str) -> DataFrame:
    return spark.read.load(
        paths, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True, **options
    )


def _read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    require_folder(spark, folder)
    return _parse_file_paths(_scan(spark, folder, pathGlobFilter=pattern))


def list_drop_folder(spark: SparkSession, drop_folder: str) -> DataFrame:
    """List all files in the folder, including non-exports, without opening them."""
    return _read_files(spark, drop_folder, "*").select(*LISTING_COLUMNS)


def list_files(
    spark: SparkSession, folder: str, household: Household | None = None
) -> DataFrame:
    """List each file's ``file_path``, ``length``, ``modified_at``, meter ID, run date and name without opening it."""
    return _listing(_scan(spark, folder, **_IGNORE_MISSING_FILES), household)


def stream_files(
    spark: SparkSession,
    folder: str,
    max_files_per_batch: int | None = None,
    household: Household | None = None,
) -> DataFrame:
    """Stream the same listing as ``list_files``, emitting each path once."""
    options = {"recursiveFileLookup": "true", **_IGNORE_MISSING_FILES}
    return _listing(
        file_stream(
            spark, folder, _FILE_SCHEMA, "binaryFile", max_files_per_batch, **options
        ),
        household,
    )


def run_folder(drop_folder: str, run_date: datetime.date | None) -> str:
    """Return the subfolder for ``run_date``, or the drop folder itself if ``run_date`` is None."""
    return (
        drop_folder
        if run_date is None
        else f"{drop_folder.rstrip('/')}/{RUN_DATE}={run_date.isoformat()}"
    )


def read_daily_exports(
    spark: SparkSession, drop_folder: str, run_date: datetime.date | None = None
) -> DataFrame:
    """Read the ``usage_export*.csv`` lines for one run or all runs, with their listing columns and without PII.

    An empty export yields one row with a null ``line_no``.
    """
    files_df = _read_files(spark, run_folder(drop_folder, run_date), _DAILY_PATTERN)
    return _lines(files_df.filter(is_export("file_name")), (METER_ID, RUN_DATE))


def read_listed_exports(
    files_df: DataFrame, household: Household | None = None
) -> DataFrame:
    """Read the exports in a ``list_files`` result like ``read_daily_exports``, adding each line's ``file_path``.

    Non-export files are not opened. Each yields a row with only its meter ID, run date and file path, so that runs
    without an export can be detected.
    """
    spark = files_df.sparkSession
    is_export_file = (
        F.col("file_name").endswith(CSV_SUFFIX) if household else is_export("file_name")
    )
    paths = to_escaped_globs(
        path for (path,) in files_df.filter(is_export_file).select(FILE_PATH).collect()
    )
    exports_df = (
        _with_file_metadata(_scan(spark, paths))
        if paths
        else create_empty_df(spark, f"{_FILE_SCHEMA}, {FILE_PATH} STRING")
    )
    non_exports_df = (
        files_df.filter(~is_export_file).select(METER_ID, RUN_DATE, FILE_PATH).dropna()
    )
    labeled_df = _parse_file_paths(exports_df, FILE_PATH)
    lines_df = _lines(
        household.label(labeled_df) if household else labeled_df, (METER_ID, RUN_DATE)
    )
    return lines_df.unionByName(non_exports_df, allowMissingColumns=True)


def read_history_exports(spark: SparkSession, history_folder: str) -> DataFrame:
    """Read every ``*.csv`` file in a folder of historical exports, like ``read_daily_exports``."""
    return _lines(_read_files(spark, history_folder, _HISTORY_PATTERN), (METER_ID,))


def read_household_exports(
    spark: SparkSession,
    folder: str,
    meter_id: int,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Read one meter's ``*.csv`` files like ``read_daily_exports``, without requiring labels or a file name prefix."""
    labels = {
        METER_ID: F.lit(meter_id).cast("long"),
        RUN_DATE: F.coalesce(RUN_DATE, F.lit(run_date)),
    }
    files_df = _read_files(spark, folder, _HISTORY_PATTERN).withColumns(labels)
    return _lines(
        files_df.filter(F.col(RUN_DATE) == run_date) if run_date else files_df,
        (METER_ID,),
    )


def read_downloads(spark: SparkSession, folder: str, meter_id: int) -> DataFrame:
    """Return one ``csv_files`` row per file, with its ``path`` and ``length``. Only ``*.csv`` files are opened."""
    require_folder(spark, folder)
    files_df = _scan(spark, folder)
    is_csv = F.col("_metadata.file_name").endswith(CSV_SUFFIX)
    non_csv_df = _with_file_metadata(files_df.filter(~is_csv)).withColumn(
        "content", F.lit(None).cast("binary")
    )
    labeled_df = _parse_file_paths(
        _with_file_metadata(files_df.filter(is_csv)).union(non_csv_df), "path", "length"
    )
    meter_id_col = F.coalesce(METER_ID, F.lit(meter_id)).alias(METER_ID)
    return labeled_df.select(
        F.xxhash64("path").alias("file_id"),
        meter_id_col,
        "file_name",
        CSV_TEXT,
        "path",
        "length",
    )
