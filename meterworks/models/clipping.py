"""Outlier-resistant per-meter means using sigma clipping."""

from __future__ import annotations

import itertools
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.readings import filter_finite_readings
from meterworks.operators.skew import SkewedGroups, skew_join
from meterworks.schemas import KWH, METER_ID
from meterworks.session import IterationCheckpointer, checkpointed

# One value among nine equal ones lies at exactly three standard deviations; rounding error must not get it clipped.
_TOLERANCE_FACTOR = 1 + 1e-10
_CLIP_RESULT_SCHEMA = "n_kept BIGINT, n_rounds INT, clipped_mean_kwh DOUBLE"


def _sigma_clip(
    values: np.ndarray, counts: np.ndarray, n_sigma: float
) -> tuple[int, int, float]:
    for iteration in itertools.count():
        mean = np.average(values, weights=counts)
        deviation = np.abs(values - mean)
        is_outlier = deviation > n_sigma * np.sqrt(
            np.average(deviation**2, weights=counts)
        )
        if not is_outlier.any():
            return counts.sum(), iteration, mean
        values = values[~is_outlier]
        counts = counts[~is_outlier]


def _clip_single_task(histogram: DataFrame, n_sigma: float) -> DataFrame:
    def clip(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        clipped = [_sigma_clip(*meter, n_sigma) for meter in zip(values, counts)]
        return pd.DataFrame(clipped, columns=["n_kept", "n_rounds", "clipped_mean_kwh"])

    meters = histogram.groupBy(METER_ID).agg(
        F.sort_array(F.collect_list(F.struct(KWH, "count"))).alias("bars")
    )
    clipped = F.pandas_udf(clip, _CLIP_RESULT_SCHEMA)(
        F.col("bars")[KWH], F.col("bars")["count"]
    )
    return meters.select(METER_ID, clipped.alias("clipped")).select(
        METER_ID, "clipped.*"
    )


def _clip_distributed(histogram: DataFrame, n_sigma: float) -> DataFrame:
    counts = F.col("count")
    deviation = F.abs(F.col(KWH) - F.col("clipped_mean_kwh"))
    results = []
    checkpointer = IterationCheckpointer()
    for iteration in itertools.count():
        means = histogram.groupBy(METER_ID).agg(
            (F.sum(F.col(KWH) * counts) / F.sum(counts)).alias("clipped_mean_kwh")
        )
        threshold = n_sigma * F.sqrt(
            F.sum(deviation * deviation * counts) / F.sum(counts)
        )
        stats = checkpointed(
            skew_join(histogram, means, [METER_ID])
            .groupBy(METER_ID, "clipped_mean_kwh")
            .agg(
                F.sum(counts).alias("n_kept"),
                threshold.alias("limit"),
                (F.max(deviation) > threshold).alias("drops"),
            )
        )
        converged = stats.where(~F.col("drops"))
        results.append(
            converged.select(
                METER_ID,
                "n_kept",
                F.lit(iteration).alias("n_rounds"),
                "clipped_mean_kwh",
            )
        )
        if stats.where("drops").isEmpty():
            return reduce(DataFrame.unionByName, results)
        remaining = skew_join(histogram, stats.where("drops"), [METER_ID]).where(
            deviation <= F.col("limit")
        )
        histogram = checkpointer.checkpointed(remaining.select(METER_ID, KWH, "count"))


def clipped_meter_mean(readings: DataFrame, max_deviations: float = 3.0) -> DataFrame:
    """Compute each meter's mean, dropping values beyond ``max_deviations`` standard deviations until convergence.

    Readings are first aggregated into value counts. Meters with a modest number of distinct values are each clipped
    in a single task; the rest are clipped together, with one distributed pass per iteration.
    """
    if max_deviations < 1:
        raise ValueError("Clipping within one deviation could drop every value")
    n_sigma = max_deviations * _TOLERANCE_FACTOR
    counts = F.col("count")
    histogram = checkpointed(
        filter_finite_readings(readings).groupBy(METER_ID, KWH).count()
    )
    clipped = SkewedGroups.find(histogram, [METER_ID]).route(
        histogram,
        lambda df: _clip_single_task(df, n_sigma),
        lambda df: _clip_distributed(df, n_sigma),
    )
    unclipped = histogram.groupBy(METER_ID).agg(
        F.sum(counts).alias("n_values"),
        (F.sum(F.col(KWH) * counts) / F.sum(counts)).alias("plain_mean_kwh"),
    )
    n_dropped = F.col("n_values") - F.col("n_kept")
    return clipped.join(unclipped, METER_ID).select(
        METER_ID,
        "n_kept",
        n_dropped.alias("n_dropped"),
        "n_rounds",
        "clipped_mean_kwh",
        "plain_mean_kwh",
    )
