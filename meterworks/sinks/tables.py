"""Catalog tables that stay readable while they are replaced.

A plain overwrite deletes a Parquet table before writing the new one, so a failure loses both. This module uses a
blue-green swap between two directories in the table's database, ``<name>__blue`` and ``<name>__green``. New data
is written to the inactive directory before the table name is switched over to it. The previous version remains
readable as ``<name>__previous`` until the next replacement starts.

Custom catalogs, such as those for Iceberg or Delta, do not need the swap. Their tables are written through
``DataFrameWriterV2`` and rely on the catalog's own transactions for atomicity.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterworks.catalog import (
    NEXT,
    PREVIOUS,
    TableDefinition,
    default_location,
    find_or_recover_table,
    is_in_custom_catalog,
)
from meterworks.operators.skew import skew_join
from meterworks.schemas import DAY, METER_ID, TIME
from meterworks.session import briefly_checkpointed
from meterworks.sinks.partitions import PartitionLayout, PartitionedData, columns_as_ddl
from meterworks.sources.tables import scan_table

READINGS_BY_DAY = PartitionLayout(DAY, f"to_date({TIME})", (METER_ID, TIME))
# A month of daily rollups has about as many rows as a day of hourly readings.
ROLLUPS_BY_MONTH = PartitionLayout("interval_month", f"trunc({DAY}, 'month')", (DAY,))
# Only about 1% of readings are ever revised, so a month of revisions is smaller than a day of readings.
REVISIONS_BY_MONTH = PartitionLayout(
    "interval_month", f"trunc(to_date({TIME}), 'month')", (METER_ID, TIME)
)


@dataclass(frozen=True)
class Table(PartitionedData):
    """A catalog table named ``[[catalog.]database.]table``. Writes other than a full replace require a layout."""

    name: str
    layout: PartitionLayout | None = None

    def exists(self, spark: SparkSession) -> bool:
        return find_or_recover_table(spark, self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return scan_table(spark, self.name)

    def replace(self, rows: DataFrame) -> None:
        """Create or replace the table. The existing data is preserved if the write fails."""
        if is_in_custom_catalog(rows.sparkSession, self.name):
            replace_in_catalog(rows, self.name, layout=self.layout)
        else:
            self._publish(rows.sparkSession, self._build(rows))

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Run ``replace`` as write-audit-publish: yield the staged data, then publish it unless the block raises."""
        if is_in_custom_catalog(rows.sparkSession, self.name):
            with briefly_checkpointed(rows) as checkpointed_df:
                yield checkpointed_df
                _create_or_replace(checkpointed_df, self.name, None, self.layout)
            return
        definition = self._build(rows)
        yield scan_table(rows.sparkSession, self._next)
        self._publish(rows.sparkSession, definition)

    def recover(self, spark: SparkSession) -> None:
        if not is_in_custom_catalog(spark, self.name):
            super().recover(spark)

    def rewrite(
        self,
        rows: DataFrame,
        affected_partitions: Collection[tuple],
        may_empty: bool = False,
    ) -> None:
        if not is_in_custom_catalog(rows.sparkSession, self.name):
            super().rewrite(rows, affected_partitions, may_empty)
            return
        with briefly_checkpointed(rows) as checkpointed_df, self.layout.arranged(
            checkpointed_df
        ) as prepared_df:
            prepared_df.writeTo(self.name).overwrite(
                self.layout.within(affected_partitions)
            )

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not already in the table, so that retries are idempotent."""
        spark = rows.sparkSession
        if not self.exists(spark):
            self.replace(rows)
            return
        with briefly_checkpointed(rows) as rows:
            # A new partition is registered only after its files are written, so a crash can leave it unregistered.
            if not is_in_custom_catalog(spark, self.name):
                spark.catalog.recoverPartitions(self.name)
            self._insert(
                skew_join(
                    rows, self.read_around(rows).select(*keys), keys, "left_anti"
                ),
                overwrite=False,
            )

    @property
    def _next(self) -> str:
        return self.name + NEXT

    @property
    def _previous(self) -> str:
        return self.name + PREVIOUS

    def _idle_folder(self, spark: SparkSession) -> str:
        blue, green = (
            f"{default_location(spark, self.name)}__{colour}"
            for colour in ("blue", "green")
        )
        if not self.exists(spark):
            return blue
        table_metadata = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        is_blue_active = any(
            row.col_name == "Location" and row.data_type.endswith("__blue")
            for row in table_metadata
        )
        return green if is_blue_active else blue

    def _build(self, rows: DataFrame) -> TableDefinition:
        spark = rows.sparkSession
        if self.exists(spark):
            self.recover(spark)
        for name in (self._next, self._previous):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        staging_dir = self._idle_folder(spark)
        partition_cols = self.layout.columns if self.layout else None
        with (
            self.layout.arranged(rows) if self.layout else nullcontext(rows)
        ) as prepared_df:
            prepared_df.write.option("partitionOverwriteMode", "static").parquet(
                staging_dir, "overwrite", partition_cols
            )
        definition = TableDefinition(
            staging_dir,
            columns_as_ddl(prepared_df),
            partition_cols and ", ".join(partition_cols),
        )
        definition.register(spark, self._next)
        return definition

    def _publish(self, spark: SparkSession, definition: TableDefinition) -> None:
        table_existed = spark.catalog.tableExists(self.name)
        if table_existed:
            spark.sql(f"ALTER TABLE {self.name} RENAME TO {self._previous}")
        try:
            spark.sql(f"ALTER TABLE {self._next} RENAME TO {self.name}")
        finally:
            if table_existed and not spark.catalog.tableExists(self.name):
                spark.sql(f"ALTER TABLE {self._previous} RENAME TO {self.name}")
        definition.remember(spark, self.name)

    def _create(self, rows: DataFrame) -> None:
        self.replace(rows)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        self._insert(rows, overwrite=True)

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        columns = rows.sparkSession.read.table(self.name).columns
        with self.layout.arranged(rows) as prepared_df:
            prepared_df.select(*columns).write.insertInto(self.name, overwrite)

    def _journal(self, spark: SparkSession) -> str:
        return f"{default_location(spark, self.name)}__journal"

    def _clear_partition(self, spark: SparkSession, values: Sequence[str]) -> None:
        partition_spec = ", ".join(
            f"{name} = '{value}'" for name, value in zip(self.layout.columns, values)
        )
        data_types = [
            dtype
            for name, dtype in spark.read.table(self.name).dtypes
            if name not in self.layout.columns
        ]
        null_exprs = ", ".join(f"CAST(NULL AS {dtype})" for dtype in data_types)
        spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {null_exprs} WHERE false"
        )


def replace_in_catalog(
    rows: DataFrame,
    name: str,
    sink_format: str | None = None,
    layout: PartitionLayout | None = None,
    **options: str,
) -> None:
    """Create or replace a table by name, using the catalog's default format unless ``sink_format`` is given.

    Catalogs that support staging replace the table atomically, so a failed write preserves the existing data. Other
    catalogs drop the table first. The rows are therefore materialized up front, so that at least a query error cannot
    cause data loss.
    """
    with briefly_checkpointed(rows) as checkpointed_df:
        _create_or_replace(checkpointed_df, name, sink_format, layout, **options)


def _create_or_replace(
    rows: DataFrame,
    name: str,
    sink_format: str | None,
    layout: PartitionLayout | None,
    **options: str,
) -> None:
    with layout.arranged(rows) if layout else nullcontext(rows) as prepared_df:
        writer = prepared_df.writeTo(name).options(**options)
        if sink_format:
            writer = writer.using(sink_format)
        if layout:
            writer = writer.partitionedBy(*layout.columns)
        try:
            writer.createOrReplace()
        except AnalysisException as error:
            # Spark's built-in catalog does not support REPLACE TABLE for file formats, and raises before writing.
            if error.getCondition() != "UNSUPPORTED_FEATURE.TABLE_OPERATION":
                raise
            prepared_df.write.saveAsTable(
                name, sink_format, "overwrite", layout and layout.columns, **options
            )


def overwrite_connector(rows: DataFrame, sink_format: str, **options: str) -> None:
    """Overwrite a table through any Spark connector, passing ``options`` through unchanged.

    The rows are materialized first, so a query error cannot destroy the existing table. A failed write still can,
    since most connectors truncate the table before loading it. Prefer ``replace_in_catalog``.
    """
    with briefly_checkpointed(rows) as rows:
        rows.write.format(sink_format).options(**options).mode("overwrite").save()
