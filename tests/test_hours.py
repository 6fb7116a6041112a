"""Test that hourly aggregates stored as one row per day match a simple group-by-hour, regardless of row order."""

import datetime
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from meterworks.operators import coverage, hours, quality
from meterworks.operators.readings import nullify_non_finite_kwh
from meterworks.schemas import DAY, KWH, METER_ID, TIME
from tests.frames import INF, NAN, at, create_df, tuples

START = at("2021-03-13 00:00")


@pytest.fixture(scope="module")
def rows():
    """Return three days of unordered readings around the spring DST gap, with duplicate, missing and off-hour times."""
    rng = random.Random(7)
    minutes = [0, 0, 0, 0, 20]
    values = [None, NAN, INF, 0.0, -0.0, 0.005, 0.125, -1.005, 9999.99]
    offsets = [
        datetime.timedelta(hours=rng.randrange(72), minutes=rng.choice(minutes))
        for _ in range(400)
    ]
    return [
        (rng.randrange(3), 1, START + offset, rng.choice(values)) for offset in offsets
    ]


def group_valid_values(rows, time_key_fn):
    groups = defaultdict(list)
    for meter, _, time, value in rows:
        groups[meter, time_key_fn(time)] += (
            [Decimal(str(value))] if value is not None and abs(value) < INF else []
        )
    return groups


@pytest.mark.parametrize(
    "aggregate, plainly",
    [
        (hours.hourly_max, max),
        (hours.hourly_mean, lambda values: sum(values) / len(values)),
        (
            lambda: hours.hourly_sum(2),
            lambda values: sum(values).quantize(Decimal("0.01"), ROUND_HALF_UP),
        ),
    ],
)
def test_hourly_aggregates_match_reference_grouping(spark, rows, aggregate, plainly):
    readings_df = nullify_non_finite_kwh(
        create_df(spark, "readings", rows)
    ).repartition(5)
    actual = tuples(
        hours.explode_hours(
            hours.group_by_day(readings_df, [METER_ID]).agg(aggregate())
        ),
        METER_ID,
        TIME,
        KWH,
    )
    groups = sorted(
        group_valid_values(rows, lambda time: time.replace(minute=0)).items()
    )
    assert actual == [
        (*key, pytest.approx(float(plainly(values)), abs=1e-11))
        for key, values in groups
        if values
    ]


def test_timestamp_overrides_stale_date_and_hour_columns(spark):
    stale_columns = {DAY: F.lit(datetime.date(2020, 1, 1)), hours.HOUR_OF_DAY: F.lit(7)}
    readings_df = create_df(spark, "readings", [(1, 1, START, 0.5)]).withColumns(
        stale_columns
    )
    daily_df = hours.group_by_day(readings_df, [METER_ID]).agg(hours.hourly_max())
    assert tuples(hours.explode_hours(daily_df), TIME, KWH) == [(START, 0.5)]


def test_placeholder_is_reported_unless_same_timestamp_has_valid_value(spark, rows):
    actual = tuples(
        coverage.find_placeholder_timestamps(create_df(spark, "readings", rows)),
        METER_ID,
        TIME,
    )
    assert actual == sorted(
        key
        for key, values in group_valid_values(rows, lambda time: time).items()
        if not values
    )


def test_stuck_meter_run_spans_midnight_but_not_missing_hours_or_days(spark):
    def make_hourly_rows(meter, first_hour, values):
        return [
            (meter, 1, START + datetime.timedelta(hours=first_hour + n), value)
            for n, value in enumerate(values)
        ]

    rows = [
        *make_hourly_rows(1, 21, [1.0] * 6 + [2.0] * 30),
        *make_hourly_rows(2, 21, [1.0] * 3),
        *make_hourly_rows(2, 48, [1.0] * 3),
        *make_hourly_rows(3, 0, [1.0] * 5 + [None] + [1.0] * 5),
    ]
    assert tuples(quality.stuck_meter_runs(create_df(spark, "readings", rows))) == [
        (1, at("2021-03-13 21:00"), at("2021-03-14 02:00"), 6, 1.0),
        (1, at("2021-03-14 03:00"), at("2021-03-15 08:00"), 30, 2.0),
    ]
