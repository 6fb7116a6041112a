"""Jobs that apply the provider's revisions to stored tables, updating only the affected days.

Batches may arrive out of order or more than once. Each is first merged into the active revisions table, which
includes withdrawals and is also applied on every staging reload. As a result, an older revision never overwrites a
newer one, and a reload never loses a revision.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.clock import to_interval_day
from meterworks.jobs.landing import active_revisions_table, staging
from meterworks.jobs.rollups import rollup_table
from meterworks.operators.landing import with_accounts
from meterworks.operators.revisions import (
    READING_KEY,
    recompute_revised_days,
    build_replacement_rows,
    get_latest_revisions,
)
from meterworks.operators.skew import skew_join
from meterworks.schemas import ACCOUNT_ID, DAY, METER_ID, TIME
from meterworks.session import briefly_checkpointed, checkpointed
from meterworks.sinks.tables import Table
from meterworks.sources.tables import scan_table


def _merge_revisions(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    return get_latest_revisions(stored.unionByName(arriving))


def upsert_active_revisions(revisions: DataFrame, staging_table: str) -> None:
    """Upsert a batch into the active revisions table without modifying staging, for jobs that reload it afterwards."""
    with briefly_checkpointed(get_latest_revisions(revisions)) as arriving:
        active_revisions_table(staging_table).merge(arriving, _merge_revisions)


@contextmanager
def remembered_winners(revisions: DataFrame, winners: Table) -> Iterator[DataFrame]:
    """Upsert a batch into the ``winners`` table and yield the active revision for each reading key in the batch."""
    with briefly_checkpointed(get_latest_revisions(revisions)) as arriving:
        winners.merge(arriving, _merge_revisions)
        yield skew_join(
            winners.read_around(arriving).select(*arriving.columns),
            arriving,
            READING_KEY,
            "left_semi",
        )


def _get_staged_accounts(table: Table, winners: DataFrame) -> DataFrame:
    """Return the revised meters' accounts, scanning other days only for meters with no readings on the revised days."""
    accounts = checkpointed(
        table.read_around(winners).select(METER_ID, ACCOUNT_ID).distinct()
    )
    unmatched_meters = checkpointed(
        winners.select(METER_ID).subtract(accounts.select(METER_ID))
    )
    if unmatched_meters.isEmpty():
        return accounts
    return accounts.union(
        skew_join(
            table.read(winners.sparkSession), unmatched_meters, [METER_ID]
        ).select(METER_ID, ACCOUNT_ID)
    )


def apply_revisions(revisions: DataFrame, staging_table: str) -> None:
    """Apply revisions to the staged hourly readings as updates, inserts and deletes. This is idempotent."""
    table = staging(staging_table)
    with remembered_winners(
        revisions, active_revisions_table(staging_table)
    ) as active_revisions:
        replacement_rows = with_accounts(
            build_replacement_rows(active_revisions),
            _get_staged_accounts(table, active_revisions),
        )
        table.replace_keys(active_revisions, replacement_rows, READING_KEY)


def update_rollups(
    revisions: DataFrame, staging_table: str, avg_table: str, sum_table: str
) -> DataFrame:
    """Incrementally update the per-meter rollup tables to match a full recompute with the revisions applied.

    Returns the affected days with their new aggregates and the previously stored total as ``old_sum_kwh``.
    """
    spark = revisions.sparkSession
    rollup_key = [METER_ID, DAY]
    previous_totals = scan_table(spark, sum_table).select(
        *rollup_key, F.col("sum_kwh").alias("old_sum_kwh")
    )
    revisions_table = active_revisions_table(staging_table)
    with remembered_winners(revisions, revisions_table) as matched_revisions:
        affected_days = matched_revisions.select(
            METER_ID, to_interval_day(TIME).alias(DAY)
        ).distinct()
        active_revisions = skew_join(
            revisions_table.read_around(matched_revisions).withColumn(
                DAY, to_interval_day(TIME)
            ),
            affected_days,
            rollup_key,
        ).drop(DAY)
        readings = scan_table(spark, staging_table)
        if DAY in readings.columns:
            readings = staging(staging_table).read_around(active_revisions)
        changes = checkpointed(
            recompute_revised_days(readings, active_revisions).join(
                previous_totals, rollup_key, "left"
            )
        )
    non_empty_days = changes.filter(F.col("n_rows") > 0)
    for table_name, metric_column in ((avg_table, "avg_kwh"), (sum_table, "sum_kwh")):
        rollup_table(table_name).replace_keys(
            changes, non_empty_days.select(*rollup_key, metric_column), rollup_key
        )
    return changes.select(*rollup_key, "old_sum_kwh", "avg_kwh", "sum_kwh", "n_rows")
