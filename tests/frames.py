"""Helpers for creating small DataFrames and files, and collecting results as plain tuples."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterable, Sequence
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterworks.schemas import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")

_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def on(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema or table name. Dates and timestamps may be ISO strings."""
    rows, columns = list(rows), {}
    for index, field in enumerate(TABLE_SCHEMAS.get(schema, schema).split(", ")):
        name, sql_type = field.split()
        parser = {"DATE": on, "TIMESTAMP_NTZ": at}.get(sql_type)
        values = [
            parser(row[index]) if parser and isinstance(row[index], str) else row[index]
            for row in rows
        ]
        columns[name] = pa.array(values, _TYPES[sql_type])
    return pa.table(columns)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return sorted(
        zip(*table.to_pydict().values()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def append_parquet_file(directory: str, table: pa.Table) -> None:
    """Add one Parquet file to a directory."""
    local(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, local(directory) / f"{uuid.uuid4().hex}.parquet")


def data_files(directory: str) -> set[Path]:
    """Return the Parquet files of a dataset, excluding its audit reports."""
    return {
        path
        for path in local(directory).rglob("part-*.parquet")
        if "_audit" not in path.parts
    }
