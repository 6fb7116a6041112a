"""Validate Parquet footers on the executors before any rows are read.

Spark fails an entire scan if one file has no footer or stores a declared column in an incompatible type. Its option
to ignore corrupt files would also skip a healthy file after a network error, and reports neither case. This module
rejects a file only on the basis of its footer, and lets storage errors propagate.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterworks.schemas import FILE_PATH

WHOLE_FILE_BYTES = 64 << 20
FOOTER_CHECK_SCHEMA = f"{FILE_PATH} STRING, version BIGINT, reason STRING, has_integers BOOLEAN, has_optional BOOLEAN"

# For each declared type, the stored types that can be read as it.
_COMPATIBLE_TYPES = {
    "bigint": {"int32", "int64", "null"},
    "double": {"double", "float", "int32", "int64", "null"},
    "string": {"string"},
    "timestamp_ntz": {
        "timestamp in milliseconds",
        "timestamp in microseconds",
        "int96",
    },
}
# A Parquet file ends with its footer, the 4-byte footer length, and these magic bytes.
_MAGIC = b"PAR1"


def file_version(schema: str) -> Column:
    """Return a hash of a scanned file's size, its modification time, and the ``schema`` it is validated against."""
    return F.xxhash64(
        "_metadata.file_size", "_metadata.file_modification_time", F.lit(schema)
    ).alias("version")


def check_footers(
    files: DataFrame,
    schema: str,
    required: Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Validate each file of a ``binaryFile`` scan against ``schema``, returning ``file_path`` and any failure ``reason``.

    ``has_integers`` flags a file that stores a declared double as 64-bit integers, which requires a separate scan.
    ``has_optional`` is false only if the file is known to have no declared columns beyond the ``required`` ones. A
    result stays valid as long as the file's ``file_version`` equals ``version``.

    Spark can only fetch whole files, so for files larger than ``whole_file_bytes`` just the footer is read, through
    PyArrow. If PyArrow does not support the file system, the file passes unvalidated, and if it is invalid the scan
    fails as usual.
    """
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }

    def check_footer(path: str, footer: bytes | None) -> tuple[str | None, bool, bool]:
        if footer is None and (footer := _fetch_footer_bytes(path)) is None:
            return None, False, True
        if (actual_types := _parse_column_types(footer)) is None:
            return "no_footer", False, True
        has_integers = any(
            dtype == "double" and actual_types.get(name) == "int64"
            for name, dtype in expected_types.items()
        )
        has_optional = any(
            name in actual_types and name not in required for name in expected_types
        )
        return (
            _find_schema_mismatch(actual_types, expected_types, required),
            has_integers,
            has_optional,
        )

    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths, versions, footers in (
            batch.columns for batch in batches if len(batch)
        ):
            reasons, *flags = zip(
                *map(check_footer, paths.to_pylist(), footers.to_pylist())
            )
            columns = [
                paths,
                versions,
                pa.array(reasons, pa.string()),
                *map(pa.array, flags),
            ]
            yield pa.record_batch(
                columns,
                [FILE_PATH, "version", "reason", "has_integers", "has_optional"],
            )

    id_cols = ("_metadata.file_path", file_version(schema))
    is_small = F.col("_metadata.file_size") <= whole_file_bytes
    footers = (
        files.filter(is_small)
        .select(*id_cols, _footer_bytes())
        .union(files.filter(~is_small).select(*id_cols, F.lit(None)))
    )
    return footers.mapInArrow(check_batches, FOOTER_CHECK_SCHEMA)


def _footer_bytes() -> Column:
    """Slice the footer from ``content`` using its stored length, so that no row data is sent to Python."""
    length_big_endian = F.concat(
        *(F.substring("content", -offset, 1) for offset in range(5, 9))
    )
    footer_size = F.conv(F.hex(length_big_endian), 16, 10).try_cast("long") + 8
    return F.substr("content", -F.least(footer_size, F.length("content")).cast("int"))


def _fetch_footer_bytes(uri: str) -> bytes | None:
    try:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", uri)
        )
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return None
    with filesystem.open_input_file(path) as file:

        def read_tail(n_bytes: int) -> bytes:
            return file.read_at(
                min(n_bytes, file.size()), max(file.size() - n_bytes, 0)
            )

        trailer = read_tail(8)
        return (
            read_tail(int.from_bytes(trailer[:4], "little") + 8)
            if trailer.endswith(_MAGIC)
            else trailer
        )


def _parse_column_types(footer: bytes) -> dict[str, str] | None:
    """Map top-level column names, lowercased as Spark matches them, to types. Return None for an unreadable footer."""
    try:
        columns = list(pq.read_metadata(pa.BufferReader(_MAGIC + footer)).schema)
    except (pa.ArrowException, OSError):
        return None
    column_types = {}
    for column in columns:
        is_nested = column.path != column.name or column.max_repetition_level
        name = (column.path.partition(".")[0] if is_nested else column.name).lower()
        column_types[name] = (
            "nested"
            if is_nested
            else "doubled" if name in column_types else _type_of(column)
        )
    return column_types


def _type_of(column: pq.ColumnSchema) -> str:
    logical_type = json.loads(column.logical_type.to_json())
    if logical_type["Type"] == "Timestamp":
        return f"timestamp in {logical_type['timeUnit']}"
    if logical_type["Type"] in ("None", "Int"):
        return (
            "" if logical_type.get("isSigned", True) else "u"
        ) + column.physical_type.lower()
    return logical_type["Type"].lower()


def _find_schema_mismatch(
    actual: Mapping[str, str], expected: Mapping[str, str], required: Sequence[str]
) -> str | None:
    if missing := [name for name in required if name not in actual]:
        return f"absent_column: {', '.join(missing)}"
    mismatched = [
        name
        for name, dtype in expected.items()
        if name in actual and actual[name] not in _COMPATIBLE_TYPES[dtype]
    ]
    return (
        "wrong_type: " + ", ".join(f"{name} is {actual[name]}" for name in mismatched)
        if mismatched
        else None
    )
