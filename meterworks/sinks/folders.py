"""Path-based Parquet datasets: the landing folder, the data lake and audit reports."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterworks.filesystem import HadoopPath
from meterworks.schemas import (
    DAILY_RUNS_SCHEMA,
    DAY,
    LAKE_SCHEMA,
    LANDING_SCHEMA,
    METER_ID,
    METER_BUCKET,
    OBJECT_NAME,
    RUN_DATE,
    TIME,
)
from meterworks.session import create_empty_df
from meterworks.sinks.partitions import PartitionLayout, PartitionedData, columns_as_ddl

# Number of meter buckets for backfills in a landing folder. The count is fixed by the folder's first bucketed write.
METER_BUCKETS = "spark.meterworks.meterBuckets"
DEFAULT_METER_BUCKETS = 16

_IS_DAILY_OBJECT = f"{OBJECT_NAME} RLIKE '^[0-9]{{8}}[.]parquet$'"
# Object names are free text and unsafe as folder names. Partition daily objects by day and hash the rest into 16 groups.
OBJECT_GROUP = f"if({_IS_DAILY_OBJECT}, 'day-' || left({OBJECT_NAME}, 8), 'other-' || pmod(hash({OBJECT_NAME}), 16))"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedFolder(PartitionedData):
    """A partitioned Parquet folder with an explicit schema. All writes are at the partition level.

    Other files in the folder are neither read nor modified.
    """

    path: str
    schema: str
    layout: PartitionLayout

    def exists(self, spark: SparkSession) -> bool:
        return bool(
            HadoopPath(
                spark, f"{self.path}/{{{self.layout.partition}=*,_journal}}"
            ).matching_paths()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self._pattern())

    def read_partitions(
        self, spark: SparkSession, partitions: Collection[tuple]
    ) -> DataFrame:
        """Read only the given partitions, so file listing cost does not grow with the size of the dataset."""
        self.recover(spark)
        return self._read(spark, self._pattern(partitions)).filter(
            self.layout.within(partitions)
        )

    def rewrite(
        self,
        df: DataFrame,
        affected_partitions: Collection[tuple],
        may_empty: bool = False,
    ) -> None:
        """Rewrite partitions, skipping the journal if all are new (as in a daily load), since a crash cannot lose data."""
        if HadoopPath(
            df.sparkSession, self._pattern(affected_partitions)
        ).matching_paths():
            super().rewrite(df, affected_partitions, may_empty)
        else:
            self.overwrite_partitions(df)

    def overwrite_partitions(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def _write(self, df: DataFrame, mode: str) -> None:
        with self.layout.arranged(df) as prepared_df:
            for chunk_df in self.layout.portions(prepared_df):
                chunk_df.write.option("partitionOverwriteMode", "dynamic").parquet(
                    self.path, mode, self.layout.columns
                )

    def _pattern(self, partitions: Collection[tuple] | None = None) -> str:
        """Return a glob for all partition folders, or only those sharing a top-level value with ``partitions``."""
        top_level_values = {
            _NULL_PARTITION if values[0] is None else str(values[0])
            for values in partitions or ()
        }
        return self._folder_of(
            ["*" if partitions is None else f"{{{','.join(top_level_values)}}}", "*"]
        )

    def _folder_of(self, values: Sequence[str]) -> str:
        return "/".join(
            [
                self.path,
                *(
                    f"{name}={value}"
                    for name, value in zip(self.layout.columns, values)
                ),
            ]
        )

    def _read(self, spark: SparkSession, pattern: str) -> DataFrame:
        if not (folders := HadoopPath(spark, pattern).matching_paths()):
            return create_empty_df(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .options(basePath=self.path, pathGlobFilter="*.parquet")
            .parquet(*folders)
        )

    def _create(self, df: DataFrame) -> None:
        self.overwrite_partitions(df)

    def _clear_partition(self, spark: SparkSession, values: Sequence[str]) -> None:
        create_empty_df(spark, self.schema).drop(*self.layout.columns).write.parquet(
            self._folder_of(values), mode="overwrite"
        )

    def _journal(self, spark: SparkSession) -> str:
        return f"{self.path}/_journal"


def landing_folder(spark: SparkSession, path: str) -> PartitionedFolder:
    """Return the landing dataset. Daily objects for all meters share one partition per day to avoid small files.

    A backfill spans many days, so its partition is bucketed by meter and reloading a meter rewrites only one
    bucket. Bucket names such as ``3-of-16`` encode the bucket count for later jobs.
    """
    existing_buckets = HadoopPath(
        spark, f"{path}/object_group=other-*/{METER_BUCKET}=*-of-*"
    ).matching_paths()
    configured_count = spark.conf.get(METER_BUCKETS, str(DEFAULT_METER_BUCKETS))
    n_buckets = int(
        existing_buckets[0].rpartition("-")[2] if existing_buckets else configured_count
    )
    bucket_expr = f"if({_IS_DAILY_OBJECT}, 'all', pmod(hash({METER_ID}), {n_buckets}) || '-of-{n_buckets}')"
    layout = PartitionLayout(
        "object_group",
        OBJECT_GROUP,
        (OBJECT_NAME, METER_ID, TIME),
        split_by=(METER_BUCKET, bucket_expr),
    )
    return PartitionedFolder(
        path, f"{LANDING_SCHEMA}, object_group STRING, {METER_BUCKET} STRING", layout
    )


def lake_folder(path: str) -> PartitionedFolder:
    """Return the lake dataset, partitioned by day. Each meter-day comes from exactly one source object."""
    return PartitionedFolder(
        path, LAKE_SCHEMA, PartitionLayout(DAY, sort_by=(METER_ID, TIME))
    )


def get_audit_path(folder: str, report_name: str) -> str:
    """Return the path of an audit report. Readers of ``folder`` ignore it because ``_audit`` starts with ``_``."""
    return f"{folder.rstrip('/')}/_audit/{report_name}"


def daily_runs(folder: str) -> PartitionedFolder:
    """Return a landing folder's audit table of daily run status per meter. It stores ids and counts, not readings."""
    return PartitionedFolder(
        get_audit_path(folder, "daily_runs"),
        DAILY_RUNS_SCHEMA,
        PartitionLayout(RUN_DATE, sort_by=(METER_ID,)),
    )


def write_audit_report(
    findings_df: DataFrame,
    folder: str,
    report_name: str,
    batch: str,
    replacing: DataFrame | None = None,
) -> None:
    """Write a batch's findings to ``<folder>/_audit/<report_name>``, overwriting those of any earlier attempt.

    If ``replacing`` is given, only findings for its keys are replaced; findings for all other keys are preserved.
    """
    path = get_audit_path(folder, report_name)
    report_folder = PartitionedFolder(
        path,
        f"{columns_as_ddl(findings_df)}, batch STRING",
        PartitionLayout("batch", repr(batch)),
    )
    if replacing is None or not report_folder.exists(findings_df.sparkSession):
        findings_df.hint("rebalance").write.parquet(
            f"{path}/batch={batch}", mode="overwrite"
        )
    else:
        report_folder.replace_keys(replacing, findings_df, replacing.columns)
