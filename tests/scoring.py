"""Naive reference implementations of the models, and holdout metrics. All operate on pandas DataFrames of readings."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd

from meterworks.schemas import DAY, HOUR_START, KWH, METER_ID, TIME
from tests import fleet


def clipped_means(readings: pd.DataFrame) -> Iterator[tuple]:
    """Compute each meter's sigma-clipped mean using exact rational arithmetic."""
    for meter_id, values in fleet.filter_finite_readings(readings).groupby(METER_ID)[
        KWH
    ]:
        counts = {
            Fraction(str(value)): count
            for value, count in values.value_counts().items()
        }
        for n_passes in range(len(values)):
            n_retained = sum(counts.values())
            mean = sum(value * count for value, count in counts.items()) / n_retained
            variance = (
                sum((value - mean) ** 2 * count for value, count in counts.items())
                / n_retained
            )
            inliers = {
                value: count
                for value, count in counts.items()
                if (value - mean) ** 2 <= 9 * variance
            }
            if len(inliers) == len(counts):
                yield meter_id, n_retained, len(values) - n_retained, n_passes, float(
                    mean
                ), values.mean()
                break
            counts = inliers


def segments(readings: pd.DataFrame) -> Iterator[tuple]:
    """Run brute-force binary segmentation, recomputing the squared error for every candidate split."""

    def sse(totals: np.ndarray) -> float:
        return ((totals - totals.mean()) ** 2).sum()

    def split(days: pd.DataFrame) -> list[pd.DataFrame]:
        totals = days["total"].round(6).to_numpy()
        costs = {
            idx: round(sse(totals[:idx]) + sse(totals[idx:]), 6)
            for idx in range(7, len(totals) - 6)
        }
        best_idx = min(costs, key=costs.get, default=None)
        if best_idx is None or 2 * costs[best_idx] >= round(sse(totals), 6):
            return [days]
        return split(days[:best_idx]) + split(days[best_idx:])

    for meter_id, days in fleet.days(readings).query("complete").groupby(METER_ID):
        for segment_no, segment in enumerate(split(days), 1):
            yield meter_id, segment_no, segment["day"].iloc[0], segment["day"].iloc[
                -1
            ], len(segment), segment["total"].mean()


def incomplete_days(
    readings: pd.DataFrame, n_iterations: int = 3_000
) -> Iterator[tuple]:
    """Estimate totals for incomplete days by iterative proportional fitting of meter and date factors."""
    days = fleet.days(readings)
    totals = days.query("complete and total >= 0.005").pivot(
        index=METER_ID, columns="day", values="total"
    )
    mask = totals.notna().to_numpy().astype(float)
    observed = totals.fillna(0).to_numpy()
    date_factors = np.ones(totals.shape[1])
    for _ in range(n_iterations):
        meter_factors = observed.sum(axis=1) / (mask @ date_factors)
        date_factors = observed.sum(axis=0) / (meter_factors @ mask)
    reachable = mask
    for _ in range(10):
        reachable = np.sign(reachable @ (reachable.T @ reachable))
    fitted = pd.DataFrame(
        np.where(reachable > 0, np.outer(meter_factors, date_factors), np.nan),
        totals.index,
        totals.columns,
    )
    estimates = fitted.stack().to_dict()
    for day in days.query("not complete").itertuples():
        yield day.meter_id, day.day, day.n_rows, estimates.get((day.meter_id, day.day))


def neighbour_recall(
    neighbours: pd.DataFrame, readings: pd.DataFrame, n_neighbours: int = 5
) -> float:
    """Validate a neighbour list against exact pairwise distances and return its recall."""
    shapes = fleet.compute_load_shapes(readings)
    points = shapes.to_numpy()
    distances = np.stack([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    k = min(n_neighbours, len(points) - 1)
    neighbours = neighbours.sort_values([METER_ID, "distance", "neighbour_id"])
    assert neighbours[METER_ID].tolist() == np.repeat(shapes.index, k).tolist()
    assert neighbours["place"].tolist() == list(range(1, k + 1)) * len(points)
    assert not neighbours.duplicated([METER_ID, "neighbour_id"]).any()
    meter_idx, neighbour_idx = (
        shapes.index.get_indexer(neighbours[column])
        for column in (METER_ID, "neighbour_id")
    )
    assert np.allclose(
        neighbours["distance"], distances[meter_idx, neighbour_idx], atol=1e-7
    )
    return (
        distances[meter_idx, neighbour_idx]
        <= np.sort(distances, axis=1)[meter_idx, k - 1] + 1e-6
    ).mean()


def cluster_fit(
    assignments: pd.DataFrame, readings: pd.DataFrame
) -> tuple[float, float]:
    """Validate sizes and distances; return the nearest-centroid assignment rate and the unexplained variance ratio."""
    shapes = fleet.compute_load_shapes(readings)
    assignments = assignments.set_index(METER_ID).sort_index()
    assert assignments.index.tolist() == shapes.index.tolist()
    centroids = shapes.groupby(assignments["cluster_no"]).mean()
    assert centroids.index.tolist() == list(range(len(centroids)))
    assert (
        assignments["cluster_size"]
        == assignments.groupby("cluster_no")["distance"].transform("size")
    ).all()
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_dist = distances[np.arange(len(shapes)), assignments["cluster_no"]]
    assert np.allclose(assignments["distance"], assigned_dist, atol=1e-7)
    return (assigned_dist <= distances.min(axis=1) + 1e-9).mean(), (
        assigned_dist**2
    ).sum() / ((shapes - shapes.mean()) ** 2).sum().sum()


def relative_error_vs_mean(
    estimates: pd.DataFrame, column: str, training: pd.DataFrame, holdout: pd.DataFrame
) -> float:
    """Return the median across meters of the estimates' MAE relative to a per-meter training-mean baseline."""
    scored = holdout.assign(**{HOUR_START: holdout[TIME].dt.floor("h")}).merge(
        estimates, on=[METER_ID, HOUR_START]
    )
    baseline = scored[METER_ID].map(training.groupby(METER_ID)[KWH].mean())
    errors = pd.DataFrame(
        {"model": scored[column] - scored[KWH], "mean": baseline - scored[KWH]}
    ).abs()
    mae_by_meter = errors.groupby(scored[METER_ID]).mean().query("mean > 1e-9")
    return (mae_by_meter["model"] / mae_by_meter["mean"]).median()


def daily_forecast_fit(
    forecast: pd.DataFrame, readings: pd.DataFrame
) -> tuple[float, float]:
    """Return interval coverage on complete days and the median absolute error relative to a training-mean baseline."""
    days = fleet.days(readings).query("complete").rename(columns={"day": DAY})
    training = days[days[DAY] < forecast[DAY].min()].groupby(METER_ID)["total"]
    assert (forecast["n_train_days"] == forecast[METER_ID].map(training.size())).all()
    assert set(forecast[METER_ID]) == set(
        training.size().loc[lambda n_days: n_days >= 28].index
    )
    assert (
        forecast["forecast_kwh"]
        .between(forecast["low_kwh"], forecast["high_kwh"])
        .all()
    )
    scored = forecast.merge(days, on=[METER_ID, DAY])
    predictions = scored["forecast_kwh"], scored[METER_ID].map(training.mean())
    errors = [
        (prediction - scored["total"]).abs().median() for prediction in predictions
    ]
    return (
        scored["total"].between(scored["low_kwh"], scored["high_kwh"]).mean(),
        errors[0] / errors[1],
    )


def assert_close(actual: pd.DataFrame, expected_rows: Iterator[tuple]) -> None:
    """Assert that the rows match within a tolerance of 1e-9 after sorting by the first two columns."""
    expected, sort_keys = pd.DataFrame(expected_rows, columns=actual.columns), list(
        actual.columns[:2]
    )
    actual, expected = (
        df.sort_values(sort_keys).reset_index(drop=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=1e-9
    )
