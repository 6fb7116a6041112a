"""Register Parquet directories as tables in the session catalog.

Without a metastore, Spark loses all table metadata when the application ends. A later job would not find the staging
table, and a restarted stream would recreate its table from scratch. In such sessions, a published table's definition
is persisted to ``<name>.table.json`` in the database directory, so the next application can re-register it.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from meterworks.filesystem import HadoopPath
from meterworks.session import CHECKPOINT_DIR

# Table name suffixes for the new and old versions during a table swap.
NEXT, PREVIOUS = "__next", "__previous"
# Set this to true if every cluster node mounts the same file system at the same paths.
SHARED_MOUNT = "spark.meterworks.sharedMount"

_DEFINITION_SUFFIX = ".table.json"
_SESSION_CATALOG = "spark_catalog"


@dataclass(frozen=True)
class TableDefinition:
    """The location, DDL schema and optional partition column of an existing Parquet dataset."""

    path: str
    columns: str
    partition: str | None = None

    def register(self, spark: SparkSession, table_name: str) -> None:
        """Register the dataset as an external table. Dropping the table does not delete its files."""
        partition_clause = (
            f"PARTITIONED BY ({self.partition})" if self.partition else ""
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({self.columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
            f"{partition_clause} LOCATION {location_literal(spark, self.path)}"
        )
        if self.partition:
            spark.catalog.recoverPartitions(table_name)

    def remember(self, spark: SparkSession, table_name: str) -> None:
        """Persist the definition if there is no metastore, so later applications can recover the table."""
        if _is_in_memory_catalog(spark):
            _definition_file(spark, table_name).write_text(json.dumps(asdict(self)))


def location_literal(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a SQL string literal."""
    return "'" + str(HadoopPath(spark, path)).replace("'", r"\'") + "'"


def default_location(spark: SparkSession, table_name: str) -> str:
    """Return the default storage location for a name of the form ``table`` or ``database.table``."""
    database, _, table = table_name.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return require_shared_location(spark, f"{unquote(database_uri)}/{table.lower()}")


def require_shared_location(spark: SparkSession, location: str) -> str:
    """Reject a non-shared ``file:`` location on a cluster, where each executor would write to its own local disk."""
    is_node_local = location.startswith(
        "file:"
    ) and not spark.sparkContext.master.startswith("local")
    if is_node_local and spark.conf.get(SHARED_MOUNT, "false") != "true":
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not (
            checkpoint_dir
            and location.startswith(f"{HadoopPath(spark, checkpoint_dir)}/")
        ):
            raise RuntimeError(
                f"{location} is local to each machine; set spark.sql.warehouse.dir to a shared folder"
            )
    return location


def has_custom_catalog_prefix(spark: SparkSession, table_name: str) -> bool:
    """Return whether the name starts with a custom catalog configured through ``spark.sql.catalog.<name>``."""
    prefix, separator, _ = table_name.partition(".")
    return bool(
        separator
        and prefix != _SESSION_CATALOG
        and spark.conf.get(f"spark.sql.catalog.{prefix}", None)
    )


def is_in_custom_catalog(spark: SparkSession, table_name: str) -> bool:
    """Return whether the table resolves to a custom catalog, through its prefix or the current catalog."""
    defaults_to_custom = (
        spark.catalog.currentCatalog() != _SESSION_CATALOG
        and not table_name.startswith(f"{_SESSION_CATALOG}.")
    )
    return defaults_to_custom or has_custom_catalog_prefix(spark, table_name)


def find_or_recover_table(spark: SparkSession, table_name: str) -> bool:
    """Return whether the table exists, recovering it from an interrupted swap or a persisted definition if needed."""
    if spark.catalog.tableExists(table_name):
        return True
    if is_in_custom_catalog(spark, table_name):
        return False
    if spark.catalog.tableExists(table_name + NEXT) and spark.catalog.tableExists(
        table_name + PREVIOUS
    ):
        spark.sql(f"ALTER TABLE {table_name}{PREVIOUS} RENAME TO {table_name}")
        return True
    if (
        _is_in_memory_catalog(spark)
        and (definition_path := _definition_file(spark, table_name)).exists()
    ):
        TableDefinition(**json.loads(definition_path.read_text())).register(
            spark, table_name
        )
        return True
    return False


def recover_all_tables(spark: SparkSession) -> None:
    """Run ``find_or_recover_table`` for each persisted table in the current database, so SQL can reference it."""
    if _is_in_memory_catalog(spark):
        for path in _definition_file(spark, "*").matching_paths():
            find_or_recover_table(
                spark, path.rpartition("/")[2].removesuffix(_DEFINITION_SUFFIX)
            )


def _is_in_memory_catalog(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


def _definition_file(spark: SparkSession, table_name: str) -> HadoopPath:
    return HadoopPath(spark, default_location(spark, table_name) + _DEFINITION_SUFFIX)
