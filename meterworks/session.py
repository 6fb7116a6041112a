"""Helpers for configuring Spark sessions and checkpointing intermediate results to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterworks.filesystem import TempFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
ROWS_PER_TASK = "spark.meterworks.taskRows"
DEFAULT_ROWS_PER_TASK = 1_000_000

# These settings only improve performance or reduce noise; they never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Maximum number of partitions a task writes concurrently before it falls back to sorting rows by partition.
MAX_OPEN_PARTITIONS = 64
# Add one because Spark falls back to sorting when the limit is reached, not when it is exceeded.
UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_PARTITIONS + 1)
}


def build_session(
    app_name: str = "meterworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_in_force(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the current config overridden by ``settings``, for work that outlives a ``with`` block."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if new_session.conf.isModifiable(key) or key.startswith("spark.meterworks."):
            new_session.conf.set(key, value)
    return new_session


def build_sized_session(rows: DataFrame) -> SparkSession:
    """Return a session tuned to scan and shuffle this DataFrame at about ``spark.meterworks.taskRows`` rows per task.

    Spark sizes tasks by compressed bytes. Readings compress so well that sorting one task's rows can use gigabytes.
    """
    spark = rows.sparkSession
    n_tasks = -(
        -rows.count() // int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
    )
    if n_tasks <= 1:
        return spark
    n_tasks = str(max(n_tasks, spark.sparkContext.defaultParallelism))
    settings = {
        "spark.sql.files.minPartitionNum": n_tasks,
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(spark, settings)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty and that requires no Python worker."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(null_columns).limit(0)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    If none is set, local mode falls back to a temporary folder. On a cluster this raises an error, because a
    node-local folder would be inaccessible to other nodes and would be lost if that node failed.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterworks-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> TempFolder:
    """Create a scratch folder on shared storage that is deleted when the application exits."""
    return TempFolder(
        spark, f"{get_shared_folder(spark)}/meterworks-{uuid.uuid4().hex}"
    )


def _materialise_to_parquet(
    folder: TempFolder, rows: DataFrame, partition: str | None = None
) -> DataFrame:
    path = f"{folder}/rows"
    (rows.hint("rebalance", partition) if partition else rows).write.parquet(
        path, partitionBy=partition
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet on shared storage, so the result can be reused even after executor loss.

    Compared with ``DataFrame.checkpoint``, Parquet is compact, supports column pruning, and gives the optimiser
    actual sizes instead of estimates that are squared by every join in a loop.
    """
    return _materialise_to_parquet(create_scratch_folder(rows.sparkSession), rows)


class IterationCheckpointer:
    """Checkpoint each loop iteration like ``checkpointed``, retaining only the latest ``n_kept`` results on disk."""

    def __init__(self, n_kept: int = 1):
        self._n_kept = n_kept
        self._folders: deque[TempFolder] = deque()

    def checkpointed(self, rows: DataFrame) -> DataFrame:
        self._folders.append(create_scratch_folder(rows.sparkSession))
        checkpointed_df = _materialise_to_parquet(self._folders[-1], rows)
        if len(self._folders) > self._n_kept:
            self._folders.popleft().remove()
        return checkpointed_df


@contextmanager
def briefly_checkpointed(
    rows: DataFrame, partition: str | None = None
) -> Iterator[DataFrame]:
    """Checkpoint ``rows`` within a ``with`` block and clean up on exit, so long-running streams do not leak files.

    Pass a ``partition`` column if the block processes its values one at a time.
    """
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _materialise_to_parquet(folder, rows, partition)
    finally:
        folder.remove()
