"""Streaming jobs for the live feed of 15-minute messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterworks.functions.clock import hour_start
from meterworks.operators import feed
from meterworks.operators.demand import HOURS_PER_WEEK, compute_high_usage_thresholds
from meterworks.operators.skew import skew_join
from meterworks.operators.versions import get_latest_row
from meterworks.schemas import ACCOUNT_ID, DAY, HOUR_START, METER_ID, METER_BUCKET, TIME
from meterworks.session import briefly_checkpointed, checkpointed
from meterworks.sinks.partitions import PartitionLayout
from meterworks.sinks.tables import READINGS_BY_DAY, Table
from meterworks.sources.tables import scan_table
from meterworks.streaming.runner import StreamRun

_BATCH = "batch_id"
_HOURS_BY_DAY = PartitionLayout(DAY, f"to_date({HOUR_START})", (METER_ID, HOUR_START))
_WINDOWS_BY_DAY = PartitionLayout(
    DAY, "to_date(window_start)", (ACCOUNT_ID, "window_start")
)
# Open silences are extended by every batch. A closed silence changes only if late data falls within it.
_OPEN = "open"
_END_DAY = f"coalesce(CAST(to_date(silent_until) AS STRING), '{_OPEN}')"
_SILENCES_BY_END = PartitionLayout("end_day", _END_DAY, (METER_ID, "silent_from"))
_SPANS_BY_END = PartitionLayout("end_day", _END_DAY, (METER_ID, "heard_from"))


def _meter_bucket_layout(n_buckets: int) -> PartitionLayout:
    """Hash-partition by meter. Batches rewrite whole buckets, so use enough to keep each small, and never change the count."""
    return PartitionLayout(
        METER_BUCKET, f"pmod(hash({METER_ID}), {n_buckets})", (METER_ID,)
    )


def _upsert_latest_intervals(table: Table, messages: DataFrame) -> None:
    table.merge(
        feed.deduplicate_intervals(messages),
        lambda existing, new: feed.deduplicate_intervals(existing.unionByName(new)),
    )


def stream_hourly_kwh(
    messages: DataFrame,
    intervals_table: str,
    late_table: str,
    hourly_table: str,
    run: StreamRun,
    grace_hours: int = 2,
) -> StreamingQuery:
    """Aggregate hourly kWh per meter from the messages received within ``grace_hours`` of the hour's end.

    Later messages go to ``late_table`` and are only counted. Lateness is based on ``received_at`` rather than a
    watermark, so replaying the feed at any speed gives the same hourly totals.
    """
    intervals = Table(intervals_table, READINGS_BY_DAY)
    late = Table(late_table, READINGS_BY_DAY)
    hourly = Table(hourly_table, _HOURS_BY_DAY)
    hour_key = [METER_ID, HOUR_START]

    def upsert_hourly_totals(batch: DataFrame, _batch_id: int) -> None:
        with briefly_checkpointed(batch.dropna(subset=[TIME])) as incoming:
            is_late = feed.is_late(grace_hours)
            _upsert_latest_intervals(intervals, incoming.filter(~is_late))
            late.upsert(incoming.filter(is_late).distinct(), ["message_id"])
            sums = feed.sum_intervals_by_hour(intervals.read_around(incoming))
            hour_col = hour_start(TIME).alias(HOUR_START)
            late_counts = (
                late.read_around(incoming)
                .groupBy(METER_ID, hour_col)
                .agg(F.count("*").alias("n_late"))
            )
            affected = incoming.select(METER_ID, hour_col).distinct()
            totals = (
                affected.join(sums, hour_key, "left")
                .join(late_counts, hour_key, "left")
                .fillna(0, ["n_intervals", "n_late"])
            )
            hourly.upsert(totals, hour_key)

    return run.start(messages, upsert_hourly_totals)


def stream_rolling_demand(
    messages: DataFrame, intervals_table: str, demand_table: str, run: StreamRun
) -> StreamingQuery:
    """Maintain each account's usage over one-hour windows that slide every 15 minutes.

    A resent interval replaces its previous value, which a running sum could not retract. Affected windows are
    therefore recomputed from the latest intervals, for all accounts, since a resend may change the account.
    """
    intervals = Table(intervals_table, READINGS_BY_DAY)
    demand = Table(demand_table, _WINDOWS_BY_DAY)

    def refresh_windows(batch: DataFrame, _batch_id: int) -> None:
        timestamps = batch.select(TIME).dropna().distinct()
        windows = timestamps.select(
            F.explode(feed.window_starts(TIME)).alias("window_start")
        ).distinct()
        with briefly_checkpointed(windows) as affected:
            _upsert_latest_intervals(intervals, batch)
            bounds = F.array(
                "window_start", F.col("window_start") + F.expr("INTERVAL 45 MINUTES")
            )
            sums = feed.rolling_demand(
                intervals.read_around(affected.select(F.explode(bounds).alias(TIME)))
            )
            demand.replace_keys(
                affected,
                skew_join(sums, affected, ["window_start"], "left_semi"),
                ["window_start"],
            )

    return run.start(messages, refresh_windows)


def _pending_changes_table(latest_table: str) -> Table:
    """Return the staging table for changed rows that have not yet been merged into ``latest_table``."""
    return Table(
        f"{latest_table}__changes", PartitionLayout(_BATCH, sort_by=(METER_ID,))
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return get_latest_row(
        changes, [METER_ID], [_BATCH], changes.drop(METER_ID, _BATCH).columns
    ).drop(_BATCH)


def _upsert_by_meter(older: DataFrame, newer: DataFrame) -> DataFrame:
    return (
        older.select(*newer.columns)
        .join(newer, METER_ID, "left_anti")
        .unionByName(newer)
    )


def read_current_readings(spark: SparkSession, latest_table: str) -> DataFrame:
    """Read the output of ``stream_latest_reading`` as of its last batch, with pending changes applied."""
    merged = scan_table(spark, latest_table).drop(METER_BUCKET)
    changes = _pending_changes_table(latest_table)
    return (
        _upsert_by_meter(merged, _get_latest_changes(changes.read(spark)))
        if changes.exists(spark)
        else merged
    )


def stream_latest_reading(
    messages: DataFrame,
    latest_table: str,
    run: StreamRun,
    n_buckets: int = 32,
    merge_every: int = 1,
) -> StreamingQuery:
    """Maintain one row per meter with its last-seen time and its valid reading for the latest interval.

    Changes are merged into the table every ``merge_every`` batches. Other batches only append their changed rows to a
    staging table, at a cost independent of fleet size, and ``read_current_readings`` includes them immediately.
    Increase ``merge_every`` for short trigger intervals.

    Individual buckets are written twice because they go through the journal, so a merge that affects more than half
    of them overwrites the whole table instead.
    """
    if merge_every < 1:
        raise ValueError("merge_every must be at least 1")
    table = Table(latest_table, _meter_bucket_layout(n_buckets))
    changes = _pending_changes_table(latest_table)

    def merge(updates: DataFrame) -> None:
        if (
            2 * len(table.layout.values_in(table.layout.with_partition(updates)))
            > n_buckets
        ):
            table.replace(
                _upsert_by_meter(
                    table.read_where(updates.sparkSession, F.lit(True)), updates
                )
            )
        else:
            table.merge(updates, _upsert_by_meter)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not table.exists(spark):
            table.replace(batch)
        elif batch_id % merge_every:
            changes.append_new(
                batch.withColumn(_BATCH, F.lit(batch_id).cast("long")), [METER_ID]
            )
            return
        else:
            with briefly_checkpointed(batch) as updates:
                merge(
                    _upsert_by_meter(_get_latest_changes(changes.read(spark)), updates)
                    if changes.exists(spark)
                    else updates
                )
        # Truncate the staging table last, so a failure before this point only merges the same rows again.
        if changes.exists(spark) and not (merged := changes.read(spark)).isEmpty():
            changes.replace(merged.limit(0))

    return run.start(feed.get_latest_readings(messages), write_batch, "update")


def _open_or_ended_since(first_day: str | None) -> Column:
    """Build a partition filter for silences that are open or that ended on or after ``first_day``."""
    end_day = F.col("end_day")
    return (end_day == _OPEN) | (
        end_day.try_cast("date") >= F.lit(first_day).cast("date")
    )


def _overwrite_changed_partitions(
    table: Table, df: DataFrame, partition_filter: Column
) -> None:
    """Replace the matching partitions with ``df``, rewriting only those that differ. Its rows must be distinct."""
    spark = df.sparkSession
    if not table.exists(spark):
        table.replace(df)
        return
    existing = table.read_where(spark, partition_filter).select(*df.columns)
    flagged = df.withColumn("is_new", F.lit(True)).union(
        existing.withColumn("is_new", F.lit(False))
    )
    row_counts = flagged.groupBy(*df.columns).agg(
        F.max("is_new").alias("is_new"), F.count("*").alias("n_sides")
    )
    with briefly_checkpointed(row_counts.filter(F.col("n_sides") == 1)) as diff:
        table.replace_keys(diff, diff.filter("is_new").select(*df.columns), df.columns)


def stream_meter_silences(
    messages: DataFrame, spans_table: str, silences_table: str, run: StreamRun
) -> StreamingQuery:
    """Maintain the table of silences (reporting gaps of over an hour), closing each when its meter reports again.

    ``spans_table`` holds each meter's activity spans, partitioned by the end day of the silence that follows.
    Late data within a silence shortens or splits it, and every batch extends all open silences. A silence that ended
    before a batch's earliest message cannot change, so earlier partitions are neither read nor written.
    """
    spans = Table(spans_table, _SPANS_BY_END)
    silences = Table(silences_table, _SILENCES_BY_END)

    def update_silences(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        with briefly_checkpointed(
            feed.compute_activity_spans(batch.dropna(subset=["received_at"]))
        ) as activity:
            is_recent = _open_or_ended_since(
                activity.agg(F.to_date(F.min("heard_from")).cast("string")).first()[0]
            )
            if spans.exists(spark):
                activity = activity.union(
                    spans.read_where(spark, is_recent).select(*activity.columns)
                )
            _overwrite_changed_partitions(
                spans, feed.with_next_start(feed.merge_spans(activity)), is_recent
            )
        _overwrite_changed_partitions(
            silences, feed.silences(spans.read_where(spark, is_recent)), is_recent
        )

    return run.start(messages, update_silences)


def stream_usage_alerts(
    messages: DataFrame,
    readings: DataFrame,
    alerts_table: str,
    run: StreamRun,
    min_readings: int = HOURS_PER_WEEK,
) -> StreamingQuery:
    """Append one alert for each message whose usage rate exceeds twice its meter's historical 99th percentile.

    Thresholds are computed once, at startup. Meters with too little history or no positive threshold never alert.
    """
    is_eligible = (F.col("n_values") >= min_readings) & (F.col("high_kwh") > 0)
    thresholds = checkpointed(
        compute_high_usage_thresholds(readings, METER_ID)
        .filter(is_eligible)
        .select(METER_ID, "high_kwh")
    )
    table = Table(alerts_table, READINGS_BY_DAY)
    return run.start(
        messages,
        lambda batch, _: table.append_new(
            feed.usage_alerts(batch, thresholds), ["message_id"]
        ),
    )
