"""Detect change points in a meter's daily consumption using binary segmentation."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.kwh import is_finite
from meterworks.operators.readings import aggregate_meter_days
from meterworks.schemas import DAY, METER_ID


def _find_candidate_splits(totals: np.ndarray, min_days: int) -> list[int]:
    """Return the splits that reduce the squared error most, within floating-point tolerance. Usually there is one."""
    splits = np.arange(min_days, len(totals) - min_days + 1)
    offsets = totals / 2 - totals[0] / 2
    if not len(splits) or not offsets.any():
        return []
    offsets /= np.abs(offsets).max()
    sums = np.cumsum(offsets - offsets.mean())[splits - 1]
    gains = sums**2 * len(totals) / (splits * (len(totals) - splits))
    return splits[gains >= gains.max() * (1 - 1e-6)].tolist()


def find_segment_bounds(totals: np.ndarray, min_days: int) -> list[int]:
    """Return the start index of each segment, followed by the length of the series.

    NumPy scores all splits at once. Only the best are compared in rational arithmetic, so ties and thresholds are exact.
    """
    frac_parts, int_parts = np.modf(totals)
    scaled = [
        int(whole) * 10**9 + int(frac)
        for whole, frac in zip(int_parts.tolist(), np.rint(frac_parts * 1e9).tolist())
    ]
    prefix_sums = [0, *accumulate(scaled)]
    prefix_squares = [0, *accumulate(x * x for x in scaled)]

    def score(start: int, end: int) -> Fraction:
        return Fraction((prefix_sums[end] - prefix_sums[start]) ** 2, end - start)

    bounds = [len(scaled)]
    pending = [(0, len(scaled))]
    while pending:
        start, end = pending.pop()
        splits = (
            start + split
            for split in _find_candidate_splits(totals[start:end], min_days)
        )
        split = max(splits, key=lambda i: score(start, i) + score(i, end), default=None)
        squared_error = prefix_squares[end] - prefix_squares[start] - score(start, end)
        if (
            split is not None
            and 2 * (score(start, split) + score(split, end) - score(start, end))
            > squared_error
        ):
            pending += [(start, split), (split, end)]
        else:
            bounds.append(start)
    return sorted(bounds)


def usage_level_segments(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Split each meter's complete days into segments of stable consumption.

    A segment is split at the point that minimises its squared error, leaving at least ``min_days`` on either side,
    and only if the error falls by more than half. Both sides are then split recursively.
    """

    def find_bounds(series: pd.Series) -> pd.Series:
        return series.map(lambda totals: find_segment_bounds(totals, min_days))

    meters = (
        aggregate_meter_days(readings)
        .where(F.col("complete") & is_finite("total_kwh"))
        .groupBy(METER_ID)
        .agg(F.sort_array(F.collect_list(F.struct(DAY, "total_kwh"))).alias("days"))
        .withColumn(
            "bounds",
            F.pandas_udf(find_bounds, "ARRAY<INT>")(F.col("days")["total_kwh"]),
        )
    )
    segments = "transform(sequence(1, size(bounds) - 1), i -> slice(days, bounds[i - 1] + 1, bounds[i] - bounds[i - 1]))"
    return meters.select(
        METER_ID, F.posexplode(F.expr(segments)).alias("index", "days")
    ).select(
        METER_ID,
        (F.col("index") + 1).alias("segment_no"),
        F.element_at("days", 1)[DAY].alias("first_day"),
        F.element_at("days", -1)[DAY].alias("last_day"),
        F.size("days").cast("long").alias("n_days"),
        F.expr(
            "aggregate(days.total_kwh, 0D, (sum, total) -> sum + total) / size(days)"
        ).alias("mean_daily_kwh"),
    )
