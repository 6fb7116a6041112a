"""Update partitioned Parquet data by rewriting only the affected partitions.

Writes use dynamic partition overwrite: Spark stages the new files and swaps them in when the job commits,
so a failed task or a lost executor leaves the existing rows in place. The commit deletes a partition before moving
its replacement in, so a crash between the two steps would lose data. To prevent this, the new content is first
written to a write-ahead journal next to the data, and the next writer completes any interrupted rewrite.
Assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.filesystem import HadoopPath, TempFolder
from meterworks.operators.skew import skew_join
from meterworks.session import (
    MAX_OPEN_PARTITIONS,
    UNSORTED_WRITE_SETTINGS,
    briefly_checkpointed,
    settings_in_force,
)


def columns_as_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


@dataclass(frozen=True)
class PartitionLayout:
    """Storage layout: a low-cardinality partition column, such as a date, and a sort order within each file.

    ``derived_from`` is the SQL expression for the partition column, if the input does not already have it. Disable
    ``gather`` to skip the shuffle when the source is already clustered by partition. ``split_by`` is the name and
    SQL expression of a subpartition column, for partitions that would be too large to rewrite in full.
    """

    partition: str
    derived_from: str | None = None
    sort_by: Sequence[str] = ()
    gather: bool = True
    split_by: tuple[str, str] | None = None

    @property
    def columns(self) -> list[str]:
        return [self.partition, self.split_by[0]] if self.split_by else [self.partition]

    def with_partition(self, df: DataFrame) -> DataFrame:
        if self.derived_from:
            df = df.withColumn(self.partition, F.expr(self.derived_from))
        return (
            df.withColumn(self.split_by[0], F.expr(self.split_by[1]))
            if self.split_by
            else df
        )

    @contextmanager
    def arranged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``df`` rebalanced and sorted to produce few files per partition. Write it inside the ``with`` block.

        Rebalancing splits a large partition across many tasks. Small partitions would be coalesced into one task even
        though file creation dominates their cost, so AQE's minimum partition size is temporarily lowered.
        If neither ``gather`` nor ``sort_by`` is set, rows are written without a shuffle or sort.
        """
        df = self.with_partition(df)
        if not self.gather and not self.sort_by:
            with settings_in_force(df.sparkSession, UNSORTED_WRITE_SETTINGS):
                yield df
            return
        rebalanced_df = df.hint("rebalance", *self.columns) if self.gather else df
        with settings_in_force(
            df.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"},
        ):
            yield rebalanced_df.sortWithinPartitions(*self.columns, *self.sort_by)

    def portions(self, prepared_df: DataFrame) -> list[DataFrame]:
        """Split the output of ``arranged`` into batches with disjoint partitions, to be written sequentially.

        In an unsorted write, a task that opens too many partitions falls back to sorting and spills to disk. To avoid
        this, the input is scanned once per ``MAX_OPEN_PARTITIONS`` partitions. All other writes use a single batch.
        """
        partitions = (
            []
            if self.gather or self.sort_by
            else sorted(self.values_in(prepared_df), key=str)
        )
        if len(partitions) <= MAX_OPEN_PARTITIONS:
            return [prepared_df]
        offsets = range(0, len(partitions), MAX_OPEN_PARTITIONS)
        return [
            prepared_df.filter(
                self.within(partitions[start : start + MAX_OPEN_PARTITIONS])
            )
            for start in offsets
        ]

    def values_in(self, df: DataFrame) -> set[tuple]:
        """Return the distinct partition values in ``df``, in ``columns`` order. They are few enough to collect."""
        return {tuple(row) for row in df.select(self.columns).distinct().collect()}

    def within(self, partitions: Collection[tuple]) -> Column:
        """Build a predicate matching ``partitions`` that Spark can use for partition pruning."""
        top_level_values = {values[0] for values in partitions}
        predicate = F.col(self.partition).isin(list(top_level_values - {None}))
        if self.split_by:
            return predicate & F.concat_ws("/", *self.columns).isin(
                ["/".join(map(str, values)) for values in partitions]
            )
        return (
            predicate | F.isnull(self.partition)
            if None in top_level_values
            else predicate
        )


class PartitionedData(ABC):
    """Base class providing merge and upsert for sinks that can overwrite individual partitions."""

    layout: PartitionLayout

    @abstractmethod
    def exists(self, spark: SparkSession) -> bool: ...

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame: ...

    @abstractmethod
    def _create(self, rows: DataFrame) -> None: ...

    @abstractmethod
    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others unchanged."""

    @abstractmethod
    def _clear_partition(self, spark: SparkSession, values: Sequence[str]) -> None: ...

    @abstractmethod
    def _journal(self, spark: SparkSession) -> str:
        """Return the journal directory, which must outlive the application and be hidden from readers of the data."""

    def recover(self, spark: SparkSession) -> None:
        """Replay the pending rewrite, if there is one. Its staged data is left in the journal."""
        manifest_path, manifest = self._note(spark), None
        # A truncated manifest is safe to ignore: its rewrite was interrupted before modifying any data.
        with suppress(json.JSONDecodeError):
            manifest = (
                json.loads(manifest_path.read_text())
                if manifest_path.exists()
                else None
            )
        if manifest:
            self.overwrite_partitions(
                spark.read.schema(manifest["columns"]).parquet(manifest["rows"])
            )
            for values in manifest["emptied"]:
                self._clear_partition(spark, values)
            manifest_path.write_text("null")

    def rewrite(
        self,
        rows: DataFrame,
        affected_partitions: Collection[tuple],
        may_empty: bool = False,
    ) -> None:
        """Run a journaled ``overwrite_partitions`` for rows derived from the ``affected_partitions`` themselves.

        Dynamic overwrite skips partitions that receive no rows. Set ``may_empty`` to clear those partitions.
        """
        spark = rows.sparkSession
        rows = self.layout.with_partition(rows)
        staging_dir = TempFolder(spark, f"{self._journal(spark)}/{uuid.uuid4().hex}")
        manifest = {
            "rows": f"{staging_dir}/rows",
            "columns": columns_as_ddl(rows),
            "emptied": [],
        }
        rows.write.parquet(manifest["rows"])
        if may_empty:
            staged_partitions = self.layout.values_in(
                spark.read.schema(rows.schema).parquet(manifest["rows"])
            )
            manifest["emptied"] = [
                list(map(str, values))
                for values in set(affected_partitions) - staged_partitions
            ]
        staging_dir.outlive_application()
        self._note(spark).write_text(json.dumps(manifest))
        self.recover(spark)
        staging_dir.remove()

    def _note(self, spark: SparkSession) -> HadoopPath:
        return HadoopPath(spark, f"{self._journal(spark)}/pending.json")

    def read_where(self, spark: SparkSession, partition_filter: Column) -> DataFrame:
        """Recover any interrupted rewrite, then read the partitions matching ``partition_filter``."""
        self.recover(spark)
        return self.read(spark).filter(partition_filter)

    def read_partitions(
        self, spark: SparkSession, partitions: Collection[tuple]
    ) -> DataFrame:
        return self.read_where(spark, self.layout.within(partitions))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of only the partitions that ``df`` would be written to."""
        return self.read_partitions(
            df.sparkSession, self.layout.values_in(self.layout.with_partition(df))
        )

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``incoming_df`` with ``merge_fn(existing_df, incoming_df)``.

        Both inputs have the columns of ``incoming_df``, which is evaluated more than once. An empty batch is a no-op.
        ``merge_fn`` must be idempotent for retries to be safe.
        """
        spark = incoming_df.sparkSession
        if not self.exists(spark):
            self._create(merge_fn(incoming_df.limit(0), incoming_df))
        elif affected_partitions := self.layout.values_in(
            self.layout.with_partition(incoming_df)
        ):
            existing_df = self.read_partitions(spark, affected_partitions).select(
                *incoming_df.columns
            )
            self.rewrite(merge_fn(existing_df, incoming_df), affected_partitions)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing all existing rows with matching keys. ``df`` is evaluated only once.

        Each key must always map to the same partition.
        """

        def merge_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return skew_join(
                existing_df, incoming_df.select(*keys).distinct(), keys, "left_anti"
            ).unionByName(incoming_df)

        if not self.exists(df.sparkSession):
            self._create(df)
            return
        with briefly_checkpointed(df) as df:
            self.merge(df, merge_by_key)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Delete the existing rows whose keys are in ``keys_df``, then insert ``df``.

        ``keys_df`` must contain every key in ``df``, as well as the columns that the partition layout depends on.
        """
        spark, layout = df.sparkSession, self.layout
        if not self.exists(spark):
            self._create(df)
        elif affected_partitions := layout.values_in(layout.with_partition(keys_df)):
            retained_df = skew_join(
                self.read_partitions(spark, affected_partitions),
                keys_df.select(*keys).distinct(),
                keys,
                "left_anti",
            )
            updated_df = retained_df.unionByName(
                layout.with_partition(df), allowMissingColumns=True
            )
            self.rewrite(updated_df, affected_partitions, may_empty=True)
