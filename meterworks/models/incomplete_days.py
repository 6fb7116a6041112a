"""Estimate incomplete days with a multiplicative model: meter factor times date factor.

The factors must reproduce the observed total of every meter and of every date. Meter factors have a closed form given
the date factors, so only the date factors are unknown, and their number is bounded by the calendar. Newton's method
finds them in a few passes over the meters. Iterative proportional fitting would be simpler, but can take
thousands of passes when meters overlap little in time.

The date-by-date Hessian is never materialised. Each pass over the meters computes a few Hessian-vector products, and
the Newton step is solved in the subspace those vectors span: first a fixed-size piecewise-linear basis over time, then
one more search direction per pass until the residual is small. Only per-date vectors are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.operators.readings import aggregate_meter_days
from meterworks.operators.skew import skew_join
from meterworks.schemas import DAY, METER_ID
from meterworks.session import checkpointed

MIN_OBSERVED_KWH = 0.005

_SHAPES = 128
_DAYS_PER_CHUNK = 20_000
_MAX_STEPS = 200
# Relative residual tolerance and step-size threshold. Each Newton step shrinks the error by at least the first factor,
# so after a step below the threshold the remaining error is well within tolerance.
_LEFT_OVER, _LAST_STEP = 1e-4, 1e-6


def _sum_over_chunks(
    meters: DataFrame, chunk_fn: Callable[[pd.DataFrame], np.ndarray]
) -> np.ndarray:
    """Sum the matrices from ``chunk_fn`` over chunks of meters. Return non-zero cells as (date, column, value) rows."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = (
            b.groupby(b["dates"].map(len).cumsum() // _DAYS_PER_CHUNK) for b in batches
        )
        total = np.atleast_2d(
            sum(chunk_fn(chunk) for grouped in chunks for _, chunk in grouped)
        )
        date, column = np.nonzero(total)
        yield pd.DataFrame(
            {"date": date, "column": column, "value": total[date, column].astype(float)}
        )

    partial_sums = meters.mapInPandas(
        compute_partial_sums, "date INT, column INT, value DOUBLE"
    )
    return (
        partial_sums.groupBy("date", "column")
        .agg(F.sum("value"))
        .toArrow()
        .to_pandas()
        .to_numpy()
    )


def _compute_matrix_products(
    meters: DataFrame, log_factors: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return per-date fitted totals and the Hessian's diagonal, negated superdiagonal and product with ``vectors``."""
    broadcast_vectors = meters.sparkSession.sparkContext.broadcast(vectors)

    def compute_chunk_sums(chunk: pd.DataFrame) -> np.ndarray:
        sizes = chunk["dates"].map(len).to_numpy()
        dates = np.concatenate(chunk["dates"].to_numpy())
        starts = sizes.cumsum() - sizes
        meter_idx = np.repeat(np.arange(len(chunk)), sizes)
        shares = np.exp(
            log_factors[dates]
            - np.maximum.reduceat(log_factors[dates], starts)[meter_idx]
        )
        shares /= np.add.reduceat(shares, starts)[meter_idx]
        fitted = shares * chunk["total_kwh"].to_numpy()[meter_idx]
        off_diagonal = np.append(
            fitted[:-1]
            * shares[1:]
            * (np.diff(dates) == 1)
            * (np.diff(meter_idx) == 0),
            0,
        )
        values = broadcast_vectors.value[dates]
        products = fitted[:, None] * (
            values - np.add.reduceat(shares[:, None] * values, starts)[meter_idx]
        )
        sums = np.zeros((len(log_factors), 3 + values.shape[1]))
        np.add.at(
            sums,
            dates,
            np.column_stack([fitted, fitted * (1 - shares), off_diagonal, products]),
        )
        return sums

    date, column, value = _sum_over_chunks(meters, compute_chunk_sums).T
    broadcast_vectors.unpersist()
    sums = np.zeros((len(log_factors), 3 + vectors.shape[1]))
    sums[date.astype(int), column.astype(int)] = value
    return sums


def _find_component_roots(n_dates: int, edges: Iterable[tuple[int, int]]) -> np.ndarray:
    """Map each date to the earliest date in its connected component, using union-find."""
    parents = list(range(n_dates))

    def find_root(date: int) -> int:
        while parents[date] != date:
            parents[date] = date = parents[parents[date]]
        return date

    for edge in edges:
        earlier, later = sorted(map(find_root, edge))
        parents[later] = earlier
    return np.array([find_root(date) for date in range(n_dates)], dtype=int)


def _find_connected_components(meters: DataFrame, n_dates: int) -> np.ndarray:
    """Map each date to the earliest date connected to it through shared meters. Each task emits one edge per date."""

    def reduce_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        roots = _find_component_roots(
            n_dates,
            (edge for batch in batches for edge in zip(batch["one"], batch["other"])),
        )
        yield pd.DataFrame({"one": np.arange(n_dates), "other": roots})

    date_pairs = F.arrays_zip(
        F.col("dates").alias("one"),
        F.array_prepend("dates", F.col("dates")[0]).alias("other"),
    )
    edges = (
        meters.select(F.inline(date_pairs))
        .dropna()
        .distinct()
        .mapInPandas(reduce_edges, "one INT, other INT")
    )
    return _find_component_roots(n_dates, edges.distinct().collect())


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve the Hessian's tridiagonal approximation, used as a preconditioner. ``off_diagonal`` is given negated."""
    pivots, result = diagonal.copy(), rhs.copy()
    for date in range(1, len(result)):
        multiplier = off_diagonal[date - 1] / pivots[date - 1]
        pivots[date] -= multiplier * off_diagonal[date - 1]
        result[date] += multiplier * result[date - 1]
    next_value = 0.0
    for date in reversed(range(len(result))):
        result[date] = next_value = (
            result[date] + off_diagonal[date] * next_value
        ) / pivots[date]
    return result


def _newton_step(
    meters: DataFrame,
    log_factors: np.ndarray,
    observed: np.ndarray,
    is_free: np.ndarray,
) -> np.ndarray:
    positions = np.arange(len(is_free)) / math.ceil(len(is_free) / _SHAPES)
    basis = (
        np.maximum(
            1 - np.abs(positions[:, None] - np.arange(math.ceil(positions[-1]) + 1)), 0
        )
        * is_free[:, None]
    )
    sums = _compute_matrix_products(meters, log_factors, basis)
    rhs = (observed - sums[:, 0]) * is_free
    products = sums[:, 3:]
    diagonal = np.where(is_free, sums[:, 1], 1) * (1 + 1e-12)
    off_diagonal = sums[:, 2] * is_free * np.roll(is_free, -1)
    tolerance = (
        _LEFT_OVER * np.abs(_solve_tridiagonal(diagonal, off_diagonal, rhs)).max()
        + 1e-11
    )
    while True:
        matrix = basis.T @ products
        scale = 1 / np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1))
        coefficients = (
            scale
            * np.linalg.lstsq(scale[:, None] * matrix * scale, scale * (basis.T @ rhs))[
                0
            ]
        )
        direction = _solve_tridiagonal(
            diagonal, off_diagonal, (rhs - products @ coefficients) * is_free
        )
        if np.abs(direction).max() <= tolerance or basis.shape[1] >= 2 * _SHAPES:
            return basis @ coefficients
        basis = np.column_stack([basis, direction])
        products = np.column_stack(
            [
                products,
                _compute_matrix_products(meters, log_factors, direction[:, None])[:, 3],
            ]
        )


def _fit_date_factors(
    meters: DataFrame, observed: np.ndarray, initial: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each date's log factor and component. A component's scale is arbitrary, so its first date is fixed."""
    log_factors = initial.copy()
    component = _find_connected_components(meters, len(initial))
    for _ in range(_MAX_STEPS):
        step = _newton_step(
            meters, log_factors, observed, component != np.arange(len(initial))
        )
        # Damping a step's largest per-meter spread from s to log(1 + s) guarantees progress from any starting point.
        spread = _max_step_spread(meters, step) if np.ptp(step) > 0.1 else np.ptp(step)
        log_factors += step * (np.log1p(spread) / spread if spread else 1)
        if spread < _LAST_STEP:
            return log_factors, component
    raise RuntimeError(f"The date factors did not settle in {_MAX_STEPS} steps")


def _max_step_spread(meters: DataFrame, step: np.ndarray) -> float:
    spread_udf = F.pandas_udf(
        lambda dates: dates.map(lambda meter_dates: np.ptp(step[meter_dates])), "DOUBLE"
    )
    return meters.agg(F.max(spread_udf("dates"))).first()[0]


def _solve_dates(observed: DataFrame) -> DataFrame:
    spark = observed.sparkSession
    schema = f"{DAY} DATE, log_factor DOUBLE, component INT"
    totals = observed.groupBy(DAY).agg(
        F.sum("total_kwh").alias("total"), F.avg("total_kwh").alias("mean")
    )
    dates = totals.orderBy(DAY).toPandas()
    if dates.empty:
        return spark.createDataFrame([], schema)
    date_index = F.broadcast(
        spark.createDataFrame(dates[[DAY]].reset_index(), f"date_no INT, {DAY} DATE")
    )
    meters = checkpointed(
        observed.join(date_index, DAY)
        .groupBy(METER_ID)
        .agg(
            F.sort_array(F.collect_list("date_no")).alias("dates"),
            F.sum("total_kwh").alias("total_kwh"),
        )
    )
    log_factors, component = _fit_date_factors(
        meters, dates["total"].to_numpy(), np.log(dates["mean"].to_numpy())
    )
    return spark.createDataFrame(
        dates[[DAY]].assign(log_factor=log_factors, component=component), schema
    )


def estimate_incomplete_days(readings: DataFrame) -> DataFrame:
    """Return ``estimate_kwh`` for each meter day that has readings but not exactly 24 usable ones.

    The estimate is null unless observed days connect that meter to that date, as only then is it identifiable.
    """
    days = checkpointed(aggregate_meter_days(readings))
    observed = days.where(F.col("complete") & (F.col("total_kwh") >= MIN_OBSERVED_KWH))
    date_factors = F.broadcast(_solve_dates(observed))
    meter_factors = (
        observed.join(date_factors, DAY)
        .groupBy(METER_ID, "component")
        .agg((F.sum("total_kwh") / F.sum(F.exp("log_factor"))).alias("level"))
    )
    incomplete = days.where(~F.col("complete")).join(date_factors, DAY, "left")
    return skew_join(incomplete, meter_factors, [METER_ID, "component"], "left").select(
        METER_ID,
        DAY,
        "n_rows",
        (F.col("level") * F.exp("log_factor")).alias("estimate_kwh"),
    )
