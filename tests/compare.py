"""Compare Spark results with DuckDB queries by column names, types and rows, ignoring row order."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterworks.schemas import TABLE_SCHEMAS
from meterworks.sources.tables import table_path

# Summation order affects the last bits of unrounded means. Mismatches in rounded values are far larger.
_RELATIVE_TOLERANCE = 1e-11


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def _normalize_type(arrow_type: pa.DataType) -> str:
    return (
        f"list<{arrow_type.value_type}>"
        if pa.types.is_list(arrow_type)
        else str(arrow_type).removeprefix("large_")
    )


def _sort_table(table: pa.Table) -> pa.Table:
    scalars = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_keys = {
        field.name: table[field.name]
        for field in scalars
        if not pa.types.is_floating(field.type)
    }
    sort_keys |= {
        field.name: pc.round(table[field.name], 7)
        for field in scalars
        if pa.types.is_floating(field.type)
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> pa.Array:
    if pa.types.is_list(actual.type):
        return pa.array(
            [
                left == right
                for left, right in zip(actual.to_pylist(), expected.to_pylist())
            ],
            pa.bool_(),
        )
    is_equal = pc.equal(actual, expected)
    if pa.types.is_floating(actual.type):
        tolerance = pc.multiply(pc.add(pc.abs(expected), 1.0), _RELATIVE_TOLERANCE)
        is_close = pc.less_equal(pc.abs(pc.subtract(actual, expected)), tolerance)
        is_equal = pc.or_(
            pc.or_(is_equal, is_close), pc.and_(pc.is_nan(actual), pc.is_nan(expected))
        )
    return pc.coalesce(is_equal, pc.and_(pc.is_null(actual), pc.is_null(expected)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        is_mismatch = pc.invert(_values_match(actual[name], expected[name]))
        assert not pc.any(is_mismatch, min_count=0).as_py(), (
            f"{pc.sum(is_mismatch)} rows differ in {name}, such as\n"
            f"{actual.filter(is_mismatch).slice(0, 2).to_pylist()}\n"
            f"instead of\n{expected.filter(is_mismatch).slice(0, 2).to_pylist()}"
        )


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), connect(data_dir).sql(query).to_arrow_table())
