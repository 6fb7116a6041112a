"""Jobs that publish the daily average and daily total tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import rollups
from meterworks.schemas import DAY, METER_ID
from meterworks.session import briefly_checkpointed
from meterworks.sinks.tables import ROLLUPS_BY_MONTH, Table
from meterworks.sinks.warehouse import Warehouse
from meterworks.sources.tables import scan_table


def rollup_table(name: str, keys: Sequence[str] = (METER_ID,)) -> Table:
    """Return a daily rollup table definition. Without keys it has one row per day, so it is left unpartitioned."""
    return Table(name, ROLLUPS_BY_MONTH if keys else None)


def publish_rollup(
    rollup_df: DataFrame, table_name: str, keys: Sequence[str] = (), show: bool = True
) -> None:
    """Overwrite a rollup table. If ``show`` is set, read it back and print a preview and its schema."""
    table = rollup_table(table_name, keys)
    table.replace(rollup_df)
    if show:
        published_df = table.read(rollup_df.sparkSession).select(*rollup_df.columns)
        rollups.preview(published_df, keys).show(rollups.PREVIEW_ROWS)
        published_df.printSchema()


def publish_daily_avg(
    spark: SparkSession, staging_table: str, avg_table: str = "daily_avg_kwh"
) -> None:
    """Publish the daily average reading across all meters."""
    publish_rollup(rollups.daily_avg_kwh(scan_table(spark, staging_table)), avg_table)


def publish_daily_sum(
    spark: SparkSession, staging_table: str, sum_table: str = "daily_sum_kwh"
) -> None:
    """Publish the daily total across all meters."""
    publish_rollup(rollups.daily_sum_kwh(scan_table(spark, staging_table)), sum_table)


def refresh_rollups(
    spark: SparkSession,
    staging_table: str,
    avg_table: str,
    sum_table: str,
    keys: Sequence[str] = (METER_ID,),
) -> None:
    """Recompute both rollup tables from one scan of staging. Neither is published unless both writes succeed.

    The daily aggregates are repartitioned by month once and checkpointed, so neither write needs another shuffle.
    """
    rollups_df = rollups.daily_rollups(scan_table(spark, staging_table), keys)
    layout = replace(ROLLUPS_BY_MONTH, gather=False) if keys else None
    with (
        (
            ROLLUPS_BY_MONTH.arranged(rollups_df) if keys else nullcontext(rollups_df)
        ) as partitioned_df,
        briefly_checkpointed(partitioned_df) as daily_df,
        Table(avg_table, layout).staged(daily_df.select(*keys, DAY, "avg_kwh")),
    ):
        Table(sum_table, layout).replace(daily_df.select(*keys, DAY, "sum_kwh"))


def refresh_warehouse_rollups(
    readings_df: DataFrame,
    warehouse: Warehouse,
    avg_table: str,
    sum_table: str,
    keys: Sequence[str] = (METER_ID,),
) -> None:
    """Refresh both rollup tables in any warehouse. Both are fully computed before either is overwritten."""
    with briefly_checkpointed(rollups.daily_rollups(readings_df, keys)) as daily_df:
        for table, metric_col in ((avg_table, "avg_kwh"), (sum_table, "sum_kwh")):
            warehouse.replace(table, daily_df.select(*keys, DAY, metric_col))


def read_rollups(
    spark: SparkSession,
    avg_table: str,
    sum_table: str,
    keys: Sequence[str] = (METER_ID,),
) -> DataFrame:
    """Read the average and total tables and join them on ``keys`` and day."""
    avg_df = scan_table(spark, avg_table).select(*keys, DAY, "avg_kwh")
    return avg_df.join(
        scan_table(spark, sum_table).select(*keys, DAY, "sum_kwh"), [*keys, DAY]
    )
