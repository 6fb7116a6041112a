"""An isolated workspace for a single plan's folders and tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterworks.catalog import TableDefinition, location_literal
from meterworks.schemas import TABLE_SCHEMAS
from meterworks.session import create_scratch_folder
from meterworks.sources.tables import scan_table, table_path
from meterworks.streaming.runner import StreamRun


class Workspace:
    """A scratch folder on shared storage, with a database stored inside it.

    The folder is deleted when the application exits, but the ``meterworks_<id>`` database remains in the metastore.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = str(create_scratch_folder(spark))
        self._database = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified table name, creating the workspace database on first use."""
        if self._database is None:
            self._database = f"meterworks_{uuid.uuid4().hex}"
            location = location_literal(self.spark, self.path("tables"))
            self.spark.sql(f"CREATE DATABASE {self._database} LOCATION {location}")
        return f"{self._database}.{name}"

    def read(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.table(name))

    def attach(self, data_dir: str, name: str) -> str:
        """Register a dataset in ``data_dir`` as an external table, without copying it, and return its qualified name."""
        TableDefinition(table_path(data_dir, name), TABLE_SCHEMAS[name]).register(
            self.spark, self.table(name)
        )
        return self.table(name)

    def stream_run(self) -> StreamRun:
        return StreamRun(self.path("checkpoint"))
