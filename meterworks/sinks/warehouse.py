"""Read and write warehouse tables through any Spark format or connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterworks.catalog import has_custom_catalog_prefix
from meterworks.operators.landing import conform_to_schema
from meterworks.session import briefly_checkpointed
from meterworks.sinks.partitions import columns_as_ddl
from meterworks.sinks.tables import overwrite_connector, replace_in_catalog
from meterworks.sources.tables import scan_connector, scan_table

# File formats that do not store column types.
_UNTYPED_FORMATS = ("csv", "json", "xml")


@dataclass(frozen=True)
class Warehouse:
    """A Spark ``format`` and its ``options``. ``table_option`` is the option key for the table: ``path`` for files.

    If ``table_option`` is unset, or the name starts with a custom catalog configured in the session (such as
    ``lake.energy.daily``), the table is replaced through the catalog. This is atomic if the catalog supports staging.

    Other tables are truncated and reloaded. With ``restores``, the table is first backed up to the shared folder and
    restored if the write fails. This does not protect against an application crash or an ongoing warehouse outage.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    table_option: str | None = "path"
    restores: bool = False

    def _options_for(self, table: str) -> dict[str, str]:
        return {**self.options, self.table_option: table}

    def _is_in_catalog(self, spark: SparkSession, table: str) -> bool:
        return not self.table_option or has_custom_catalog_prefix(spark, table)

    def read(
        self, spark: SparkSession, table: str, schema: str | None = None
    ) -> DataFrame:
        """Read the table, casting the warehouse's column types to ``schema`` if one is given."""
        if self._is_in_catalog(spark, table):
            df = scan_table(spark, table)
        elif schema and self.format.lower() in _UNTYPED_FORMATS:
            df = spark.read.load(
                format=self.format, schema=schema, **self._options_for(table)
            )
        else:
            df = scan_connector(spark, self.format, **self._options_for(table))
        return conform_to_schema(df, schema) if schema else df

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Materialize ``df``, overwrite the table with it, and return the table read back from the warehouse."""
        if self._is_in_catalog(df.sparkSession, table):
            replace_in_catalog(df, table, self.format, **self.options)
        elif (
            self.restores
            and (existing_df := self._present_rows(df.sparkSession, table)) is not None
        ):
            self._overwrite_or_restore(table, df, existing_df)
        else:
            overwrite_connector(df, self.format, **self._options_for(table))
        return self.read(df.sparkSession, table, columns_as_ddl(df))

    def _present_rows(self, spark: SparkSession, table: str) -> DataFrame | None:
        """Read the table, or return None if it cannot be opened, since connectors have no common not-found error."""
        try:
            df = self.read(spark, table)
        except (AnalysisException, Py4JJavaError):
            return None
        return df if df.columns else None

    def _overwrite_or_restore(
        self, table: str, df: DataFrame, existing_df: DataFrame
    ) -> None:
        def overwrite(source_df: DataFrame) -> None:
            source_df.write.format(self.format).options(
                **self._options_for(table)
            ).mode("overwrite").save()

        with briefly_checkpointed(df) as checkpointed_df, briefly_checkpointed(
            existing_df
        ) as backup_df:
            try:
                overwrite(checkpointed_df)
            except Exception:
                overwrite(backup_df)
                raise
