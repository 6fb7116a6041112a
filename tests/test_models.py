"""Test models against brute-force reference implementations and held-out data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterworks.models import (
    anomalies,
    clipping,
    clustering,
    forecasts,
    incomplete_days,
    neighbours,
    premises,
    segments,
)
from meterworks.operators import register
from meterworks.plans import catalogue, demand, models, rollups
from meterworks.schemas import (
    ACCOUNT_ID,
    DAY,
    HOUR_START,
    KWH,
    METER_ID,
    TABLE_SCHEMAS,
    TIME,
)
from meterworks.sources.tables import load_table, table_path
from tests import fleet, scoring
from tests.frames import arrow_table, create_df, on, tuples


def to_spark(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pandas(rows, preserve_index=False), TABLE_SCHEMAS["readings"]
    )


def to_pandas(rows):
    return rows.toArrow().to_pandas()


def write_data_folder(folder, rows):
    pq.write_table(
        pa.Table.from_pandas(rows, preserve_index=False),
        table_path(str(folder), "readings"),
    )
    premise_types = {
        meter: None if meter % 7 == 3 else fleet.premise_type(meter)
        for meter in range(60)
    }
    meter_rows = [
        (meter, 0, None, premise_type, None, None, None)
        for meter, premise_type in premise_types.items()
    ]
    pq.write_table(arrow_table("meters", meter_rows), table_path(str(folder), "meters"))
    return str(folder)


def series(meter, values, first_hour=fleet.FIRST_HOUR):
    times = pd.date_range(first_hour, periods=len(values), freq="h", unit="us")
    return pd.DataFrame(
        {METER_ID: meter, ACCOUNT_ID: 0, TIME: times, KWH: np.asarray(values, float)}
    )


def readings_from_daily_totals(meter, totals, first_day=0):
    hourly_kwh = np.zeros((len(totals), 24))
    hourly_kwh[:, 0] = totals
    return series(
        meter, hourly_kwh.ravel(), fleet.FIRST_HOUR + pd.Timedelta(days=first_day)
    )


@pytest.fixture(scope="module")
def rows():
    return fleet.inject_bad_data(fleet.readings())


@pytest.fixture(scope="module")
def data_dir(rows, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("fleet"), rows)


CLIPPING_CASES = [
    [0.1] * 9 + [0.7],
    [0.1] * 10 + [0.7],
    [0.3] * 7,
    [-5.0],
    [0.0] * 30 + [1.0, 10.0, 100.0, -1000.0],
]


def test_clipping_matches_exact_arithmetic(spark, rows, data_dir):
    scoring.assert_close(
        to_pandas(models.clipped_meter_mean(spark, data_dir)),
        scoring.clipped_means(rows),
    )


@pytest.mark.parametrize("distributed", [False, True])
def test_clipping_handles_boundary_values_and_multiple_iterations(
    spark, request, distributed
):
    if distributed:
        request.getfixturevalue("tiny_group_limit")
    cases = [*CLIPPING_CASES, [-3.0, 3.0] + [0.0] * 16]
    rows = pd.concat([series(meter, values) for meter, values in enumerate(cases)])
    clipped = to_pandas(clipping.clipped_meter_mean(to_spark(spark, rows)))
    scoring.assert_close(clipped, scoring.clipped_means(rows))
    assert clipped.sort_values(METER_ID)["n_rounds"].tolist() == [0, 1, 0, 0, 4, 0]


def test_segments_match_exhaustive_search(spark, rows):
    cases = [
        [0.1] * 30,
        [1] * 7 + [2] * 7,
        [1] * 6 + [2] * 7,
        [1] * 7 + [5] * 7 + [9] * 7,
        [2, 0] * 4 + [4, 2] * 4,
    ]
    shifted = rows.assign(
        **{
            KWH: rows[KWH].where(
                rows[TIME] < "2020-12-01", rows[KWH] * (1 + rows[METER_ID] % 3)
            )
        }
    )
    rows = pd.concat(
        [
            shifted,
            *(
                readings_from_daily_totals(100 + meter, totals)
                for meter, totals in enumerate(cases)
            ),
        ]
    )
    result = to_pandas(segments.usage_level_segments(to_spark(spark, rows)))
    scoring.assert_close(result, scoring.segments(rows))
    assert result[result[METER_ID] >= 100].groupby(METER_ID).size().tolist() == [
        1,
        2,
        1,
        3,
        1,
    ]


def test_incomplete_day_estimates_match_alternating_rescaling(spark, rows, data_dir):
    result = to_pandas(models.estimate_incomplete_days(spark, data_dir))
    scoring.assert_close(result, scoring.incomplete_days(rows))
    assert result["estimate_kwh"].notna().sum() > 100


def test_estimates_propagate_only_within_connected_components(spark):
    connected = [
        readings_from_daily_totals(meter, [1.0, 1.1], first_day=meter)
        for meter in range(40)
    ]
    isolated = [
        readings_from_daily_totals(100, [5.0], first_day=50),
        readings_from_daily_totals(101, [0.004], first_day=0),
    ]
    partial_days = [
        readings_from_daily_totals(meter, [1.0], day).head(3)
        for meter, day in ((0, 40), (0, 50), (0, 60), (101, 1))
    ]
    result_df = incomplete_days.estimate_incomplete_days(
        to_spark(spark, pd.concat(connected + isolated + partial_days))
    )
    assert [row[-1] for row in tuples(result_df)] == [
        pytest.approx(1.1**40),
        None,
        None,
        None,
    ]


def test_approximate_nearest_neighbours_have_high_recall(spark, rows, data_dir):
    assert (
        scoring.neighbour_recall(
            to_pandas(models.similar_meters(spark, data_dir)), rows
        )
        >= 0.9
    )


def test_neighbour_recall_with_noise_duplicates_and_split_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_SIZE", 256)
    noise = np.random.default_rng(0).normal(size=(1_000, 24)).round(2)
    profiles = np.concatenate([noise, np.tile(noise[0], (500, 1)), noise[:3] * 2])
    rows = pd.concat([series(meter, values) for meter, values in enumerate(profiles)])
    assert (
        scoring.neighbour_recall(
            to_pandas(neighbours.find_similar_meters(to_spark(spark, rows))), rows
        )
        >= 0.9
    )


def test_small_fleet_has_full_neighbour_recall_and_one_cluster_per_shape(spark):
    profiles = [np.roll(np.arange(24), shift) for shift in (0, 0, 5, 11)]
    rows = pd.concat([series(meter, values) for meter, values in enumerate(profiles)])
    assert (
        scoring.neighbour_recall(
            to_pandas(neighbours.find_similar_meters(to_spark(spark, rows))), rows
        )
        == 1
    )
    clusters_df = clustering.cluster_load_shapes(to_spark(spark, rows))
    assert tuples(clusters_df, METER_ID, "cluster_size") == [
        (0, 2),
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert scoring.cluster_fit(to_pandas(clusters_df), rows) == (1, pytest.approx(0))


def test_clustering_recovers_load_shapes_from_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(clustering, "DRAWS_PER_PASS", 5)
    rows = fleet.readings()
    result = to_pandas(clustering.cluster_load_shapes(to_spark(spark, rows)))
    nearest_centroid_rate, unexplained_variance = scoring.cluster_fit(result, rows)
    assert nearest_centroid_rate >= 0.95 and unexplained_variance <= 0.5
    assert (
        result[METER_ID]
        .map(fleet.premise_type)
        .groupby(result["cluster_no"])
        .nunique()
        .tolist()
        == [1] * 6
    )


def test_clustering_converges_on_spiky_shapes_and_ignores_row_order(
    spark, rows, data_dir
):
    result_df = models.cluster_load_shapes(spark, data_dir)
    assert (
        to_pandas(result_df)["cluster_no"].nunique() == 6
        and scoring.cluster_fit(to_pandas(result_df), rows)[0] >= 0.95
    )
    assert tuples(
        clustering.cluster_load_shapes(to_spark(spark, rows[::-1]).repartition(5))
    ) == tuples(result_df)


def test_empty_cluster_is_reinitialized(spark, rows, data_dir, monkeypatch):
    monkeypatch.setattr(
        clustering,
        "_starting_centres",
        lambda sample, *_: np.vstack([sample[:5], sample[0] + 100]),
    )
    assert (
        to_pandas(models.cluster_load_shapes(spark, data_dir))["cluster_no"].nunique()
        == 6
    )


def test_premise_classifier_generalizes_without_label_leakage(spark, data_dir):
    result = (
        to_pandas(models.classify_premise_type(spark, data_dir))
        .set_index(METER_ID)
        .sort_index()
    )
    assert result.index.tolist() == [-2, *range(60)]
    assert result["role"][[-2, 0, 1, 3, 10]].tolist() == [
        "unlabelled",
        "test",
        "train",
        "unlabelled",
        "unlabelled",
    ]
    unseen = result[(result["role"] != "train") & (result.index >= 0)]
    assert (
        unseen["predicted_type"] == unseen.index.map(fleet.premise_type)
    ).mean() >= 0.9

    readings_df = load_table(spark, data_dir, "readings")
    meters_df = load_table(spark, data_dir, "meters")
    is_held_out = F.col(METER_ID) % 5 == 0
    mislabelled_df = meters_df.withColumn(
        "premise_type", F.when(is_held_out, "barn").otherwise(F.col("premise_type"))
    )
    rerun_df = premises.classify_premise_type(readings_df, mislabelled_df, is_held_out)
    assert [
        label for _, label in tuples(rerun_df, METER_ID, "predicted_type")
    ] == result["predicted_type"].tolist()
    single_label_df = premises.classify_premise_type(
        readings_df, meters_df.where(F.col(METER_ID) == 1)
    )
    assert set(tuples(single_label_df, "predicted_type")) == {("flat",)}


def test_hourly_forecast_beats_mean_baseline_without_data_leakage(
    spark, rows, data_dir
):
    is_future = rows[TIME] >= pd.Timestamp(models.HOURLY_FORECAST_ORIGIN)
    training = fleet.filter_finite_readings(rows[~is_future])
    result = to_pandas(models.forecast_hourly_kwh(spark, data_dir)).sort_values(
        [METER_ID, HOUR_START]
    )
    assert result.groupby(METER_ID).size().to_dict() == dict.fromkeys(
        [-2, *range(60)], 168
    )
    assert (
        result["n_train"] == result[METER_ID].map(training.groupby(METER_ID).size())
    ).all()
    assert (
        scoring.relative_error_vs_mean(
            result,
            "forecast_kwh",
            training,
            fleet.filter_finite_readings(rows[is_future]),
        )
        <= 0.5
    )
    past_only_result = to_pandas(
        forecasts.forecast_hourly_kwh(
            to_spark(spark, rows[~is_future]), models.HOURLY_FORECAST_ORIGIN
        )
    )
    assert np.allclose(
        past_only_result.sort_values([METER_ID, HOUR_START])["forecast_kwh"],
        result["forecast_kwh"],
    )


def test_daily_prediction_interval_has_about_80_percent_coverage(spark, rows, data_dir):
    result = to_pandas(models.forecast_daily_usage(spark, data_dir))
    coverage, relative_error = scoring.daily_forecast_fit(result, rows)
    assert sorted(set(result[DAY])) == list(
        pd.date_range("2020-12-28", "2021-01-10").date
    )
    assert 0.7 <= coverage <= 0.9 and relative_error < 1


def test_learned_imputation_beats_mean_baseline_without_data_leakage(
    spark, rows, data_dir, tmp_path
):
    is_held_out = (rows[TIME] - pd.Timestamp(0)) // pd.Timedelta(
        hours=1
    ) % models.HIDE_EVERY_NTH_HOUR == 0
    training = fleet.filter_finite_readings(rows[~is_held_out])
    held_out = fleet.filter_finite_readings(rows[is_held_out])
    result = to_pandas(models.learned_imputation(spark, data_dir)).sort_values(
        [METER_ID, HOUR_START]
    )

    def get_meter_hours(readings):
        return {
            (meter, time)
            for meter, time in zip(readings[METER_ID], readings[TIME])
            if meter not in (-1, -3)
        }

    assert set(zip(result[METER_ID], result[HOUR_START])) == get_meter_hours(
        rows
    ) - get_meter_hours(training)
    assert set(
        zip(*(result[result["is_test"]][name] for name in (METER_ID, HOUR_START)))
    ) == get_meter_hours(held_out)
    assert (
        scoring.relative_error_vs_mean(result, "estimate_kwh", training, held_out)
        <= 0.5
    )
    perturbed_dir = write_data_folder(
        tmp_path, rows.assign(**{KWH: rows[KWH].where(~is_held_out, rows[KWH] + 50)})
    )
    rerun_result = to_pandas(
        models.learned_imputation(spark, perturbed_dir)
    ).sort_values([METER_ID, HOUR_START])
    assert rerun_result["estimate_kwh"].tolist() == result["estimate_kwh"].tolist()


def test_detects_injected_anomalies_and_ignores_fleet_wide_increase(spark):
    rows = fleet.readings()
    day, kwh = rows[TIME].dt.date, rows[KWH]
    injected = {
        (4, "low_use"): kwh * 0.05,
        (5, "high_baseload"): kwh + 2,
        (6, "flat_load"): kwh * 0 + 1.5,
    }
    injected[7, "spike"] = kwh.where(rows[TIME].dt.hour != 12, 200.0)
    for (meter, _), values in injected.items():
        kwh = kwh.where((rows[METER_ID] != meter) | (day != on("2020-12-02")), values)
    kwh = kwh.where(day != on("2020-12-09"), kwh * 2)
    result = to_pandas(
        anomalies.anomalous_days(to_spark(spark, rows.assign(**{KWH: kwh})))
    )
    top_ranked = result[(result["place"] == 1) & (result[DAY] == on("2020-12-02"))]
    assert set(zip(top_ranked[METER_ID], top_ranked["reason"])) == set(injected)
    assert len(result) - len(injected) <= 5


def test_unscorable_days_are_reported_with_reason(spark):
    rows = series(1, [1.0] * 24 * 9 + [np.nan] * 24 + [1.0] * 5)
    result = to_pandas(anomalies.anomalous_days(to_spark(spark, rows), min_days=4))
    assert (
        result["reason"].value_counts().to_dict() == {"few_readings": 2, "no_norm": 2}
        and result["score"].isna().all()
    )


def test_premise_classifier_supports_sixty_classes(spark):
    week_hours = np.arange(24 * 7)
    profiles = {
        label: np.where(week_hours % 24 == label % 20, 9.0, 0.0)
        + np.where(week_hours % 24 == 20 + label // 20, 9.0, 0.1)
        for label in range(60)
    }
    rows = pd.concat([series(meter, profiles[meter % 60]) for meter in range(120)])
    meters_df = create_df(
        spark,
        "meters",
        [
            (meter, 0, None, f"type {meter % 60}", None, None, None)
            for meter in range(120)
        ],
    )
    predictions = tuples(
        premises.classify_premise_type(to_spark(spark, rows), meters_df),
        METER_ID,
        "predicted_type",
    )
    assert predictions == [(meter, f"type {meter % 60}") for meter in range(120)]


@pytest.mark.parametrize("days_per_meter, stride", [(2, 1), (400, 150)])
def test_estimates_stay_accurate_over_more_than_4000_dates(
    spark, days_per_meter, stride
):
    rng = np.random.default_rng(0)
    day_factors = rng.uniform(0.5, 2, 4_500)
    start_days = np.arange(0, 4_100, stride)
    meter_levels = rng.uniform(1, 9, len(start_days))
    days = (start_days[:, None] + np.arange(days_per_meter)).ravel()
    meters = np.repeat(np.arange(len(start_days)), days_per_meter)
    times = (
        (np.datetime64("2000-01-01", "h") + days[:, None] * 24 + np.arange(24))
        .ravel()
        .astype("datetime64[us]")
    )
    kwh = np.repeat(meter_levels[meters] * day_factors[days], 24)
    rows = pd.DataFrame(
        {METER_ID: np.repeat(meters, 24), ACCOUNT_ID: 0, TIME: times, KWH: kwh}
    )
    partial_day = series(
        0, [1.0], pd.Timestamp("2000-01-01") + pd.Timedelta(days=4_050)
    )
    ((*_, estimate),) = tuples(
        incomplete_days.estimate_incomplete_days(
            to_spark(spark, pd.concat([rows, partial_day]))
        )
    )
    assert estimate == pytest.approx(
        24 * meter_levels[0] * day_factors[4_050], rel=1e-7
    )


def test_rare_load_shape_gets_its_own_cluster(spark):
    rng = np.random.default_rng(0)
    hours = np.arange(24)
    profiles = [
        np.roll(hours, 12 * (meter % 2)) + rng.normal(0, 0.01, 24)
        for meter in range(1_500)
    ] + [hours % 2]
    rows = pd.concat([series(meter, values) for meter, values in enumerate(profiles)])
    result_df = clustering.cluster_load_shapes(to_spark(spark, rows), n_clusters=3)
    assert sorted(size for (size,) in set(tuples(result_df, "cluster_size"))) == [
        1,
        750,
    ]


def test_sketches_stay_within_their_error_bounds(spark, rows, data_dir):
    readings = fleet.filter_finite_readings(rows)
    dates = readings[TIME].dt.date
    percentiles = to_pandas(
        rollups.approx_daily_percentiles(spark, data_dir)
    ).set_index(DAY)
    assert percentiles["n_readings"].to_dict() == dates.value_counts().to_dict()
    for name, quantile in {
        "p05_kwh": 0.05,
        "p50_kwh": 0.5,
        "p95_kwh": 0.95,
        "p99_kwh": 0.99,
    }.items():
        estimate = dates.map(percentiles[name])
        assert (
            (readings[KWH] < estimate).groupby(dates).mean() <= quantile + 0.002
        ).all()
        assert (
            (readings[KWH] <= estimate).groupby(dates).mean() >= quantile - 0.002
        ).all()

    frequencies = {"day": "D", "week": "W", "month": "M"}
    period_starts = {
        grain: readings[TIME].dt.to_period(freq).dt.start_time.dt.date
        for grain, freq in frequencies.items()
    }
    exact_counts = [
        (
            grain,
            start,
            len(group),
            group[METER_ID].nunique(),
            group[ACCOUNT_ID].nunique(),
        )
        for grain in sorted(period_starts)
        for start, group in readings.groupby(period_starts[grain])
    ]
    approx_counts = tuples(rollups.approx_reporting_meters(spark, data_dir))
    assert [row[:3] for row in approx_counts] == [row[:3] for row in exact_counts]
    assert np.allclose(
        [row[3:] for row in approx_counts], [row[3:] for row in exact_counts], rtol=0.03
    )


def test_sample_is_deterministic_and_takes_ten_percent_per_stratum(
    spark, rows, data_dir, request
):
    sample_df = demand.load_research_sample(spark, data_dir)
    totals = fleet.filter_finite_readings(rows).groupby(METER_ID)[KWH].sum()
    strata = totals.index.map(
        lambda meter: (
            "unknown" if meter < 0 or meter % 7 == 3 else fleet.premise_type(meter)
        )
    )
    sample = to_pandas(sample_df)
    assert (
        sample.groupby("stratum").size().to_dict()
        == np.ceil(strata.value_counts() / 10).to_dict()
    )
    assert sample.groupby("stratum")["weight"].sum().to_dict() == pytest.approx(
        strata.value_counts().to_dict()
    )
    assert np.allclose(sample["sum_kwh"], totals[sample[METER_ID]])
    request.getfixturevalue("tiny_group_limit")
    rerun_df = register.load_research_sample(
        to_spark(spark, rows[::-1]), load_table(spark, data_dir, "meters")
    )
    assert tuples(rerun_df) == tuples(sample_df)


def test_sample_is_unbiased_across_id_ranges(spark):
    readings_df = to_spark(spark, series(np.arange(5_000), np.ones(5_000)))
    sample = to_pandas(
        register.load_research_sample(readings_df, create_df(spark, "meters", []))
    )
    assert len(sample) == 500 and np.bincount(sample[METER_ID] // 1_000).min() >= 70


@pytest.mark.parametrize(
    "name",
    [name for name, plan in catalogue().items() if plan.__module__ == models.__name__],
)
def test_models_accept_readings_without_any_usable_value(spark, tmp_path, name):
    result_df = getattr(models, name)(
        spark, write_data_folder(tmp_path, series(1, [np.nan] * 30))
    )
    assert result_df.count() == (
        2 if name in ("estimate_incomplete_days", "anomalous_days") else 0
    )
