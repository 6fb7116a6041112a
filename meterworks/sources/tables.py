"""Read Parquet datasets, catalog tables and warehouse connectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterworks.catalog import find_or_recover_table
from meterworks.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, refreshing it first in case another session has rewritten it since the last read."""
    if find_or_recover_table(spark, name):
        spark.catalog.refreshTable(name)
    return spark.read.table(name)


def scan_connector(
    spark: SparkSession, source_format: str, **options: str
) -> DataFrame:
    """Read a table through any Spark connector, such as a cloud warehouse. Options are passed through unchanged."""
    return spark.read.format(source_format).options(**options).load()
