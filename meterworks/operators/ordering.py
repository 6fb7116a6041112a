"""Exact row positions, lead/lag values and quantiles within groups of any size.

A regular group is sorted in a single task. A hot group is range-partitioned and sorted in parallel, with each
partition's offset computed from the sizes of the preceding partitions. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.operators.skew import SkewedGroups, skew_join
from meterworks.session import checkpointed

PositionFn = Callable[[Column], Column]


def _with_positions_single_task(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "n_before": F.sum(weight).over(running_window) - weight,
            "n_total": F.sum(weight).over(full_window),
        }
    )


def with_positions_distributed(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``with_positions`` by range-partitioning every group, which avoids the skew detection pass."""
    # The checkpoint pins the range bounds, which are resampled each time the plan runs.
    partitioned = checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    sizes = partitioned.groupBy(*keys, "_range").agg(F.sum(weight).alias("_size"))
    offsets = _with_positions_single_task(
        sizes, keys, ["_range"], F.col("_size")
    ).select(*keys, "_range", F.col("n_before").alias("_offset"), "n_total")
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        skew_join(partitioned, offsets, [*keys, "_range"])
        .withColumn(
            "n_before", F.col("_offset") + F.sum(weight).over(running_window) - weight
        )
        .drop("_range", "_offset")
    )


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column | None = None,
    hot: SkewedGroups | None = None,
) -> DataFrame:
    """Add ``n_before``, the count (or weight) of preceding rows in the group, and ``n_total``, the group total.

    ``order_by`` must be unique within a group. Pass ``hot`` if the skewed groups are known from a cheaper table.
    """
    weight = F.lit(1) if weight is None else weight
    return (hot or SkewedGroups.find(df, keys)).route(
        df,
        lambda regular_df: _with_positions_single_task(
            regular_df, keys, order_by, weight
        ),
        lambda hot_df: with_positions_distributed(hot_df, keys, order_by, weight),
    )


def with_offset_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    offset: int,
    hot: SkewedGroups | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` and ``neighbour``, the ``value`` from ``offset`` rows ahead (null if out of range).

    ``order_by`` must be unique within a group.
    """

    def lead_by_window(regular_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return regular_df.withColumns(
            {
                "position": F.row_number().over(window).cast("long"),
                "neighbour": F.lead(value, offset).over(window),
            }
        )

    def lead_by_self_join(hot_df: DataFrame) -> DataFrame:
        ranked = with_positions_distributed(hot_df, keys, order_by, F.lit(1))
        numbered = ranked.select(
            *hot_df.columns, (F.col("n_before") + 1).alias("position")
        )
        shifted = numbered.select(
            *keys,
            (F.col("position") - offset).alias("position"),
            value.alias("neighbour"),
        )
        return skew_join(numbered, shifted, [*keys, "position"], "left")

    return (hot or SkewedGroups.find(df, keys)).route(
        df, lead_by_window, lead_by_self_join
    )


def nearest_rank(percent: int | Column) -> PositionFn:
    """Return a function of n that computes ``max(ceil(n * percent / 100), 1)`` using integer arithmetic."""
    return lambda n: F.greatest(
        F.call_function("div", n * percent + 99, F.lit(100)), F.lit(1)
    )


def value_at(value_col: str, weight: Column, position: Column) -> Column:
    """Aggregate ``with_positions`` output to the value whose weighted rank range contains ``position``."""
    n_before = F.col("n_before")
    return F.max(
        F.when(
            (n_before < position) & (position <= n_before + weight), F.col(value_col)
        )
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, PositionFn],
    hot: SkewedGroups | None = None,
) -> DataFrame:
    """Return one row per group with ``n_values`` and the value at each named position in ascending order.

    Positions are 1-based and computed from the group size. Values must not be null.
    """

    def select_from_sorted_values(regular_df: DataFrame) -> DataFrame:
        groups = regular_df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(value_col)).alias("_values")
        )
        n = F.size("_values").cast("long")
        stats = [
            F.element_at("_values", position_fn(n).cast("int")).alias(name)
            for name, position_fn in positions.items()
        ]
        return groups.select(*keys, n.alias("n_values"), *stats)

    def select_from_histogram(hot_df: DataFrame) -> DataFrame:
        frequency, n = F.col("count"), F.col("n_total")
        ranked = with_positions_distributed(
            hot_df.groupBy(*keys, value_col).count(), keys, [value_col], frequency
        )
        stats = [
            value_at(value_col, frequency, position_fn(n)).alias(name)
            for name, position_fn in positions.items()
        ]
        return ranked.groupBy(*keys).agg(F.max(n).alias("n_values"), *stats)

    return (hot or SkewedGroups.find(df, keys)).route(
        df, select_from_sorted_values, select_from_histogram
    )


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    hot: SkewedGroups | None = None,
) -> DataFrame:
    """Return one row per group with ``n_values`` and exact percentiles, linearly interpolated between adjacent values."""

    def make_position_fn(percent: int, rounding_offset: int) -> PositionFn:
        return (
            lambda n: F.call_function(
                "div", (n - 1) * percent + rounding_offset, F.lit(100)
            )
            + 1
        )

    def interpolate(name: str, percent: int) -> Column:
        lower = F.col(f"{name}_below")
        upper = F.col(f"{name}_above")
        fraction = (F.col("n_values") - 1) * percent % 100 / 100
        return (
            F.when(lower == upper, lower)
            .otherwise(lower * (1 - fraction) + upper * fraction)
            .alias(name)
        )

    positions = {
        f"{name}_below": make_position_fn(percent, 0)
        for name, percent in percents.items()
    }
    positions |= {
        f"{name}_above": make_position_fn(percent, 99)
        for name, percent in percents.items()
    }
    bounds = order_statistics(df, keys, value_col, positions, hot)
    return bounds.select(
        *keys,
        "n_values",
        *(interpolate(name, percent) for name, percent in percents.items()),
    )
