"""Read exports that have been consolidated into large CSV files.

One file per export works for thousands of meters. With millions, listing and opening the small files costs more than
reading them, so the upstream collector should append exports to *bundles*: CSV files with one record per export line
and five extra metadata columns that identify its source::

    drop/run_date=2021-01-12/part-0.csv
    meter_id,export_id,file_name,created_at,line_no,Account Number,...,Net Consumption (kWh)
    17,905,usage_export_0112.csv,2021-01-12 16:00:07,1,0001,...,0.50

An export may span any number of bundles. An empty export is represented by a record with an empty ``line_no``.
History bundles only need the ``meter_id`` and ``line_no`` metadata columns.

The metadata repeats on every record, so bundles compress well as ``*.csv.gz``. Gzip files are not splittable.

Spark's CSV reader binds columns by position, and either splits all files in a scan or none. A first pass over the raw
text therefore detects each bundle's *layout*: its header, and whether it has multiline records. Each layout then gets
its own CSV scan, so columns may be reordered, added or duplicated between bundles. If a required column is missing,
the exports in that bundle are rejected and the other bundles still load.
"""

from __future__ import annotations

import csv
import datetime
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.filesystem import to_escaped_globs
from meterworks.functions.text import has_unclosed_quote
from meterworks.operators.csv_exports import FILE_ERROR
from meterworks.operators.exports import CSV_SUFFIX, is_export
from meterworks.schemas import (
    EXPORT_ID,
    FILE_PATH,
    KWH_HEADER,
    LINE_NO,
    METER_ID,
    RAW_KWH,
    RAW_TIME,
    RUN_DATE,
    TIME_HEADER,
)
from meterworks.session import create_empty_df
from meterworks.sources.drop_folder import (
    absent_label,
    modified_at,
    require_folder,
    run_folder,
)

# RFC 4180: quotes are escaped by doubling, and quoted fields may contain line breaks. Without the second escape
# option, Spark treats NUL as an escape character and drops it, which could turn a corrupt value into a valid number.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
PROVIDER_HEADER = (
    "Account Number",
    "Account Holder",
    "Service Address",
    TIME_HEADER,
    KWH_HEADER,
)
DAILY_HEADER = (
    METER_ID,
    EXPORT_ID,
    "file_name",
    "created_at",
    LINE_NO,
    *PROVIDER_HEADER,
)

BUNDLE_SUFFIXES = (CSV_SUFFIX, f"{CSV_SUFFIX}.gz")

_DAILY_COLUMNS = (
    METER_ID,
    EXPORT_ID,
    "file_name",
    "created_at",
    LINE_NO,
    TIME_HEADER,
    KWH_HEADER,
)
_HISTORY_COLUMNS = (METER_ID, LINE_NO, TIME_HEADER, KWH_HEADER)
_DAILY_LABELS = (METER_ID, EXPORT_ID, RUN_DATE, "created_at")
_TYPES = {
    METER_ID: "long",
    EXPORT_ID: "long",
    RUN_DATE: "date",
    "created_at": "timestamp_ntz",
    LINE_NO: "long",
}


class BundleHeaderLayout(NamedTuple):
    """A bundle's column positions (None if missing), and whether it needs a non-splittable multiline read."""

    positions: tuple[int | None, ...]
    multi_line: bool


def is_bundle(file_name_col: str) -> Column:
    """Check whether the file name has a plain or compressed bundle suffix."""
    return reduce(or_, map(F.col(file_name_col).endswith, BUNDLE_SUFFIXES))


def group_bundles_by_layout(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> dict[BundleHeaderLayout, list[str]]:
    """Group the bundles at or under ``paths`` by layout. Duplicate header names resolve to the first occurrence.

    A line with an odd number of quotes indicates a multiline record. Only candidate header lines are shuffled, and
    only one header and one flag per file are collected to the driver, which already holds the file listing.
    """
    text_df = spark.read.text(
        list(paths),
        pathGlobFilter=f"*{{{','.join(BUNDLE_SUFFIXES)}}}",
        recursiveFileLookup=True,
    )
    is_header_candidate = (F.col("_metadata.file_block_start") == 0) & (
        F.trim("value") != ""
    )
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias(FILE_PATH),
        F.when(
            is_header_candidate & F.col("value").contains(LINE_NO), F.col("value")
        ).alias("header"),
        F.when(is_header_candidate, F.monotonically_increasing_id()).alias("place"),
        has_unclosed_quote("value").alias("is_open"),
    )
    headers_df = lines_df.groupBy(FILE_PATH, "header").agg(
        F.min("place").alias("place"), F.max("is_open").alias("is_open")
    )
    files_df = headers_df.groupBy(FILE_PATH).agg(
        F.min_by("header", "place"), F.max("is_open")
    )
    paths_by_layout = defaultdict(list)
    for path, header, multi_line in sorted(files_df.collect()):
        header_names = next(csv.reader([header])) if header else []
        positions = tuple(
            header_names.index(name) if name in header_names else None
            for name in columns
        )
        paths_by_layout[BundleHeaderLayout(positions, multi_line)].append(path)
    return paths_by_layout


def _scan(
    spark: SparkSession, layout: BundleHeaderLayout, paths: Sequence[str]
) -> DataFrame:
    """Read CSV records with positional column names. A file with none of the expected columns yields a single row."""
    if not (
        positions := [position for position in layout.positions if position is not None]
    ):
        return spark.read.load(to_escaped_globs(paths), "binaryFile")
    schema = ", ".join(f"_{position} STRING" for position in range(max(positions) + 1))
    return spark.read.options(**{**CSV_OPTIONS, "multiLine": layout.multi_line}).csv(
        to_escaped_globs(paths), schema
    )


def _read_bundle_records(
    spark: SparkSession,
    paths: Sequence[str],
    required_cols: Sequence[str],
    *optional_cols: str,
) -> DataFrame:
    """Read only the requested columns of all bundles as strings, plus each file's path, modification time and error."""
    columns = [*required_cols, *optional_cols]
    dfs = []
    for layout, bundle_paths in (
        group_bundles_by_layout(spark, paths, columns) if paths else {}
    ).items():
        present_cols = {
            name: F.col(f"_{index}")
            for name, index in zip(columns, layout.positions)
            if index is not None
        }
        missing_cols = ", ".join(
            name for name in required_cols if name not in present_cols
        )
        dfs.append(
            _scan(spark, layout, bundle_paths).select(
                *(
                    present_cols.get(name, F.lit(None).cast("string")).alias(name)
                    for name in columns
                ),
                F.lit(f"absent_column: {missing_cols}" if missing_cols else None)
                .cast("string")
                .alias(FILE_ERROR),
                F.col("_metadata.file_path").alias(FILE_PATH),
                modified_at(F.col("_metadata.file_modification_time")).alias(
                    "modified_at"
                ),
            )
        )
    string_cols_ddl = "".join(
        f"`{name}` STRING, " for name in (*columns, FILE_ERROR, FILE_PATH)
    )
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else create_empty_df(spark, f"{string_cols_ddl} modified_at TIMESTAMP_NTZ")
    )


def _lines(
    records_df: DataFrame, required_labels: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    lines_df = records_df.select(
        *(
            F.col(name).try_cast(_TYPES[name]).alias(name)
            for name in (*required_labels, LINE_NO)
        ),
        *extra_cols,
        F.col(TIME_HEADER).alias(RAW_TIME),
        F.col(KWH_HEADER).alias(RAW_KWH),
        FILE_ERROR,
        FILE_PATH,
    )
    return lines_df.withColumn(
        FILE_ERROR, F.coalesce(FILE_ERROR, absent_label(required_labels))
    )


def read_bundle_files(
    spark: SparkSession, paths: Sequence[str], other_files: bool = False
) -> DataFrame:
    """Read the ``usage_export*.csv`` export lines from daily bundle files or folders, excluding PII columns.

    With ``other_files``, non-export lines are kept with only their meter ID, run date and file path, so that runs
    without an export can be detected.
    """
    run_date = F.substring_index(
        F.substring_index(FILE_PATH, f"/{RUN_DATE}=", -1), "/", 1
    )
    records_df = _read_bundle_records(spark, paths, _DAILY_COLUMNS).withColumn(
        RUN_DATE, run_date
    )
    # If a malformed bundle has no readable file names, treat its records as exports so that they are rejected.
    may_be_export = F.coalesce(is_export("file_name"), F.isnotnull(FILE_ERROR))
    lines_df = _lines(
        records_df, _DAILY_LABELS, "file_name", may_be_export.alias("real")
    )
    is_export_line = F.col("real")
    if not other_files:
        return lines_df.filter(is_export_line).drop("real")
    masked_cols = {
        name: F.when(is_export_line, F.col(name))
        for name in lines_df.columns
        if name not in (METER_ID, RUN_DATE, FILE_PATH)
    }
    return (
        lines_df.filter(is_export_line | F.isnotnull(METER_ID))
        .withColumns(masked_cols)
        .drop("real")
    )


def read_daily_bundles(
    spark: SparkSession, drop_folder: str, run_date: datetime.date | None = None
) -> DataFrame:
    """Read a drop folder of bundles. This is the bundle equivalent of ``read_daily_exports``."""
    folder = run_folder(drop_folder, run_date)
    require_folder(spark, folder)
    return _require_bundles(read_bundle_files(spark, [folder]), folder)


def read_history_bundles(spark: SparkSession, history_folder: str) -> DataFrame:
    """Read a folder of history bundles. This is the bundle equivalent of ``read_history_exports``.

    A history is dated by its newest file. Without an ``export_id`` column, all lines of a meter form one export.
    """
    require_folder(spark, history_folder)
    records_df = _require_bundles(
        _read_bundle_records(spark, [history_folder], _HISTORY_COLUMNS, EXPORT_ID),
        history_folder,
    )
    return _lines(
        records_df,
        (METER_ID,),
        F.col("modified_at").alias("created_at"),
        F.col(EXPORT_ID).try_cast("long"),
    )


def _require_bundles(df: DataFrame, folder: str) -> DataFrame:
    if not df.inputFiles():
        raise FileNotFoundError(f"No export found in {folder}")
    return df
