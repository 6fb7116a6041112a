"""Streaming jobs for staged readings and their corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.jobs.revisions import remembered_winners
from meterworks.operators.revisions import READING_KEY
from meterworks.operators.rollups import daily_rollups
from meterworks.schemas import ACCOUNT_ID, DAY
from meterworks.sinks.partitions import PartitionLayout
from meterworks.sinks.tables import REVISIONS_BY_MONTH, Table
from meterworks.streaming.runner import StreamRun


def stream_daily_rollups(
    readings: DataFrame, rollup_table: str, run: StreamRun, key: str = ACCOUNT_ID
) -> StreamingQuery:
    """Maintain each account's daily count, average and total, no matter how late a reading arrives."""
    table = Table(rollup_table, PartitionLayout(DAY, sort_by=(key,)))
    return run.start(
        daily_rollups(readings, [key]),
        lambda updates, _: table.upsert(updates, [key, DAY]),
        "update",
    )


def stream_apply_revisions(
    revisions: DataFrame, winners_table: str, in_force_table: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the table of active corrections from revisions that may arrive out of order.

    ``winners_table`` also keeps withdrawals as tombstones, so an older revision cannot restore a withdrawn hour.
    """
    latest_revisions = Table(winners_table, REVISIONS_BY_MONTH)
    active_revisions = Table(in_force_table, REVISIONS_BY_MONTH)

    def apply_revisions(batch: DataFrame, _batch_id: int) -> None:
        with remembered_winners(batch, latest_revisions) as current:
            active_revisions.replace_keys(
                current,
                current.filter(~F.col("withdrawn")).drop("withdrawn"),
                READING_KEY,
            )

    return run.start(revisions, apply_revisions)
