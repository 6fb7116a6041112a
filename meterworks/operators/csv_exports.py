"""Parse the text of CSV exports into their two non-PII columns.

Spark's CSV reader maps columns by position across files, so one reordered header would silently put account
numbers into the kWh column. This module resolves columns from each file's own header and rejects invalid files
without failing the batch. Each file is one meter's download and is split into records by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.text import (
    csv_fields,
    csv_records,
    first_csv_record,
    has_unclosed_quote,
    snake_case,
    unquote,
)
from meterworks.schemas import KWH_HEADER, RAW_KWH, RAW_TIME, TIME_HEADER

CSV_TEXT = "csv_text"
FILE_ERROR = "file_problem"
RECORD_NO = "record_no"

_HEADER_INDEX_COLUMNS = {TIME_HEADER: "_time_at", KWH_HEADER: "_kwh_at"}


def _header(skip_empty_lines: bool) -> Column:
    return F.transform(
        csv_fields(first_csv_record(CSV_TEXT, skip_empty_lines)), unquote
    )


def _validate_files(files: DataFrame) -> DataFrame:
    with_header_indexes = files.withColumn(
        "_header", _header(skip_empty_lines=True)
    ).withColumns(
        {
            index_col: F.array_position("_header", name).cast("int")
            for name, index_col in _HEADER_INDEX_COLUMNS.items()
        }
    )
    missing_columns = F.concat_ws(
        ", ",
        *(
            F.when(F.col(index_col) == 0, name)
            for name, index_col in _HEADER_INDEX_COLUMNS.items()
        ),
    )
    error = (
        F.when(F.isnull(CSV_TEXT), "no_content")
        .when(has_unclosed_quote(CSV_TEXT), "unclosed_quote")
        .when(
            missing_columns != "", F.concat(F.lit("absent_column: "), missing_columns)
        )
    )
    return with_header_indexes.withColumn(FILE_ERROR, error)


def rejected_files(files: DataFrame) -> DataFrame:
    """Return invalid files without their text. ``file_problem`` gives the reason and names any missing columns."""
    metadata_cols = [name for name in files.columns if name != CSV_TEXT]
    return (
        _validate_files(files)
        .select(*metadata_cols, FILE_ERROR)
        .dropna(subset=[FILE_ERROR])
    )


def parse_export_records(files: DataFrame) -> DataFrame:
    """Parse ``csv_text`` into one row per data record: ``record_no`` and the raw timestamp and kWh, null if empty.

    This is the privacy boundary for CSV input: no other CSV field is returned. The other columns of ``files`` are
    preserved. A file with no records, or with a ``file_problem``, produces one row with a null ``record_no``.
    """
    metadata_cols = [name for name in files.columns if name != CSV_TEXT] + [FILE_ERROR]
    data_records = F.when(
        F.isnull(FILE_ERROR),
        F.slice(csv_records(CSV_TEXT), 2, F.octet_length(CSV_TEXT)),
    )
    records = (
        _validate_files(files)
        .select(
            *metadata_cols,
            *_HEADER_INDEX_COLUMNS.values(),
            F.posexplode_outer(data_records).alias("_index", "_record"),
        )
        .withColumn("_fields", csv_fields("_record"))
    )

    def get_field(header: str) -> Column:
        return F.nullif(
            unquote(F.get("_fields", F.col(_HEADER_INDEX_COLUMNS[header]) - 1)),
            F.lit(""),
        )

    return records.select(
        *metadata_cols,
        (F.col("_index") + 1).alias(RECORD_NO),
        get_field(TIME_HEADER).alias(RAW_TIME),
        get_field(KWH_HEADER).alias(RAW_KWH),
    )


def normalise_header_names(files: DataFrame, key: str = "file_id") -> DataFrame:
    """Map each header field's ``raw_name`` to a lower snake case ``column_name`` and flag name collisions."""
    headers = files.filter(F.col(CSV_TEXT) != "").select(
        key, _header(skip_empty_lines=False).alias("raw")
    )
    normalized = headers.withColumn("names", F.transform("raw", snake_case))
    fields = F.transform(
        "names",
        lambda name, index: F.struct(
            (index + 1).alias("field_no"),
            F.get("raw", index).alias("raw_name"),
            name.alias("column_name"),
            (F.size(F.filter("names", lambda other: other == name)) > 1).alias(
                "collides"
            ),
        ),
    )
    return normalized.select(key, F.inline(fields))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower snake case, as warehouses require. Raise ``ValueError`` on duplicate or empty names."""
    new_names = (
        df.sparkSession.range(1)
        .select(F.transform(F.lit(df.columns), snake_case))
        .first()[0]
    )
    invalid_columns = [
        old
        for old, new in zip(df.columns, new_names)
        if new is None or new_names.count(new) > 1
    ]
    if invalid_columns:
        raise ValueError(
            f"These columns have no distinct snake case name: {invalid_columns}"
        )
    return df.toDF(*new_names)
