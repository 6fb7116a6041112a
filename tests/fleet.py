"""A small synthetic meter fleet with known load profiles, for testing models against ground truth."""

from __future__ import annotations

import numpy as np
import pandas as pd

from meterworks.schemas import ACCOUNT_ID, KWH, METER_ID, TIME

FIRST_HOUR = pd.Timestamp("2020-11-02")
N_DAYS = 70

# Premise type -> (peak hours, ratio of weekend to weekday usage).
LOAD_PROFILES = {
    "house": ((7, 19), 1.1),
    "flat": ((21,), 1.0),
    "office": ((10, 15), 0.3),
    "plant": ((3,), 0.6),
}


def premise_type(meter: int) -> str:
    return list(LOAD_PROFILES)[meter % len(LOAD_PROFILES)]


def readings(n_meters: int = 60, seed: int = 0) -> pd.DataFrame:
    """Generate hourly readings with daily and weekly seasonality, day-to-day level variation, and noise."""
    rng = np.random.default_rng(seed)
    times = pd.date_range(FIRST_HOUR, periods=N_DAYS * 24, freq="h", unit="us")
    meter_dfs = []
    for meter in range(n_meters):
        peaks, weekend_factor = LOAD_PROFILES[premise_type(meter)]
        peak_load = sum(
            np.exp(
                -0.5 * ((times.hour.to_numpy() - peak - rng.normal(0, 0.5)) / 2) ** 2
            )
            for peak in peaks
        )
        pattern = 0.3 + peak_load * np.where(times.dayofweek >= 5, weekend_factor, 1.0)
        noise = np.repeat(rng.normal(0, 0.1, N_DAYS), 24) + rng.normal(
            0, 0.15, len(times)
        )
        kwh = np.round(rng.uniform(0.5, 4) * pattern * np.exp(noise), 2)
        meter_dfs.append(
            pd.DataFrame(
                {METER_ID: meter, ACCOUNT_ID: meter // 3, TIME: times, KWH: kwh}
            )
        )
    return pd.concat(meter_dfs, ignore_index=True)


def inject_bad_data(clean_df: pd.DataFrame, seed: int = 0) -> pd.DataFrame:
    """Return shuffled readings with a few non-finite values, spikes, missing rows, duplicates and unusable meters."""
    rng = np.random.default_rng(seed)
    df = clean_df.copy()
    for value in (np.nan, np.inf, 9999.99):
        df.loc[rng.random(len(df)) < 0.001, KWH] = value
    template_df = clean_df[clean_df[METER_ID] == 0]
    unusable_dfs = [
        template_df.assign(**{METER_ID: -1, KWH: np.nan}),
        template_df.assign(**{METER_ID: -2, KWH: 0.1}),
        template_df.head(5).assign(**{METER_ID: -3}),
    ]
    parts = [
        df.sample(frac=0.999, random_state=seed),
        df.sample(frac=0.001, random_state=seed + 1),
        *unusable_dfs,
    ]
    return pd.concat(parts).sample(frac=1, random_state=seed).reset_index(drop=True)


def filter_finite_readings(df: pd.DataFrame) -> pd.DataFrame:
    return df[np.isfinite(df[KWH])]


def days(df: pd.DataFrame) -> pd.DataFrame:
    """Return the row count, total consumption and a completeness flag for each meter and date."""
    values = df.assign(day=df[TIME].dt.date, kwh=df[KWH].where(np.isfinite(df[KWH])))
    totals = (
        values.groupby([METER_ID, "day"])["kwh"]
        .agg(n_rows="size", n_values="count", total="sum")
        .reset_index()
    )
    return totals.assign(complete=(totals["n_rows"] == 24) & (totals["n_values"] == 24))


def compute_load_shapes(df: pd.DataFrame) -> pd.DataFrame:
    """Return 24 standardised hourly means per meter, excluding meters with an incomplete or constant profile."""
    finite_df = filter_finite_readings(df)
    means = (
        finite_df.groupby([METER_ID, finite_df[TIME].dt.hour])[KWH]
        .mean()
        .unstack()
        .dropna()
    )
    stddev = means.std(axis=1, ddof=0)
    return means.sub(means.mean(axis=1), axis=0).div(stddev, axis=0)[stddev >= 1e-9]
