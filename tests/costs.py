"""Collect Spark task metrics for a block of code."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_METRICS = ("shuffleWriteRecords", "peakExecutionMemory", "numCompleteTasks")


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is filled on exit with the ``_METRICS`` totals for the stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            attempt = scala_sc.statusStore().lastStageAttempt(stage_id)
            totals.update({name: getattr(attempt, name)() for name in _METRICS})
