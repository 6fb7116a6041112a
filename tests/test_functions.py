"""Test column expressions against Python's decimal, date and time zone arithmetic."""

import datetime
import random
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from meterworks.functions import clock, dates, exact, kwh, text
from tests.frames import at, create_df, on, tuples


def apply_to_values(spark, column_fn, values, data_type="STRING"):
    df = create_df(spark, f"position INT, value {data_type}", enumerate(values))
    return [
        result
        for _, result in tuples(
            df.select("position", column_fn(F.col("value")).alias("result"))
        )
    ]


def reference_round_half_away(value: Decimal, scale: int) -> float:
    return float(value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP))


def test_kwh_parsing_handles_valid_missing_and_invalid_text(spark):
    valid = {
        " 1.5 ": 1.5,
        "2": 2.0,
        "-0.4": -0.4,
        "1e3": 1000.0,
        ".5": 0.5,
        "5.": 5.0,
        "+1E-2": 0.01,
    }
    missing = [None, " N/A ", *kwh.MISSING_TOKENS]
    invalid = [
        "error",
        "1,5",
        "1d",
        "1f",
        "inf",
        "Infinity",
        "1e999",
        "0x1p3",
        "１.５",
        "1.5\n",
        "N/a",
        "1" * 400,
    ]
    texts = [*valid, *missing, *invalid]
    assert apply_to_values(spark, kwh.coerce_kwh, texts) == [
        *valid.values(),
        *[None] * (len(missing) + len(invalid)),
    ]
    assert apply_to_values(spark, kwh.is_missing_text, texts) == [
        value in missing for value in texts
    ]


def test_strict_kwh_raises_on_invalid_value_without_leaking_it(spark):
    assert apply_to_values(
        spark, lambda value: kwh.coerce_kwh(value, strict=True), ["1", "N/A", None]
    ) == [1.0, None, None]
    with pytest.raises(SparkRuntimeException, match="not a number") as exc_info:
        create_df(spark, "value STRING", [("secret",)]).select(
            kwh.coerce_kwh("value", strict=True)
        ).collect()
    assert "secret" not in str(exc_info.value)


def test_parses_supported_timestamp_formats(spark):
    lenient_only = {
        "2021-01-10 5:00": "2021-01-10 05:00",
        "2021-01-10 05:00:30": "2021-01-10 05:00:30",
        " 2021-01-10T05:00 ": "2021-01-10 05:00",
        "2021-01-10": "2021-01-10 00:00",
        "03/14/2021 02:30": "2021-03-14 02:30",
    }
    invalid = [
        "2021-02-30 00:00",
        "2021-01-10 24:00",
        "0000-01-10 05:00",
        "01/10/0000 05:00",
        "2021",
        "",
        None,
    ]
    texts = ["2021-03-14 02:30", *lenient_only, *invalid]
    assert apply_to_values(spark, clock.parse_timestamp, texts) == [at(texts[0])] + [
        None
    ] * (len(texts) - 1)
    expected = [at(texts[0]), *map(at, lenient_only.values()), *[None] * len(invalid)]
    assert apply_to_values(spark, clock.parse_timestamp_lenient, texts) == expected


def test_fallback_formats_are_configurable(spark):
    def parse_day_first(value):
        return clock.parse_timestamp_lenient(value, ["dd.MM.yyyy HH:mm"])

    assert apply_to_values(
        spark, parse_day_first, ["01.10.2021 05:00", "01/10/2021 05:00"]
    ) == [at("2021-10-01 05:00"), None]


@pytest.mark.parametrize(
    "parse", [clock.parse_timestamp, clock.parse_timestamp_lenient]
)
def test_strict_parsing_raises_on_invalid_timestamp(spark, parse):
    with pytest.raises(SparkRuntimeException, match="unreadable"):
        create_df(spark, "value STRING", [("2021-02-30 00:00",)]).select(
            parse("value", strict=True)
        ).collect()


def test_hour_start_truncates_wall_clock_time(spark):
    times = ["2021-03-14 02:30", "2020-11-01 01:59:59.999999", "1969-12-31 23:10"]
    hour_starts = ["2021-03-14 02:00", "2020-11-01 01:00", "1969-12-31 23:00"]
    assert apply_to_values(spark, clock.hour_start, times, "TIMESTAMP_NTZ") == [
        at(start) for start in hour_starts
    ]


@pytest.mark.parametrize("zone", ["America/Vancouver", "Australia/Lord_Howe"])
def test_utc_candidates_match_zoneinfo(spark, zone):
    times = [
        at("2020-09-01") + datetime.timedelta(minutes=30 * step)
        for step in range(48 * 240)
    ]

    def to_utc(time, fold):
        instant = time.replace(tzinfo=ZoneInfo(zone), fold=fold).astimezone(
            datetime.timezone.utc
        )
        return (
            instant.replace(tzinfo=None)
            if instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None) == time
            else None
        )

    pairs = apply_to_values(
        spark,
        lambda time: F.array(*clock.utc_candidates(time, zone)),
        times,
        "TIMESTAMP_NTZ",
    )
    assert pairs == [[to_utc(time, 0), to_utc(time, 1)] for time in times]
    assert any(earlier is None for earlier, _ in pairs) and any(
        earlier != later for earlier, later in pairs
    )


def test_round_kwh_rounds_half_away_from_zero(spark):
    values = [1.005, 0.125, -0.125, 2.675, -0.004, 1e15, None]
    assert apply_to_values(spark, exact.round_kwh, values, "DOUBLE") == [
        1.01,
        0.13,
        -0.13,
        2.68,
        0.0,
        1e15,
        None,
    ]


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [
            Decimal(rng.randint(-bound, bound)).scaleb(-scale)
            for _ in range(rng.randint(1, 8))
        ]
        for scale in range(2, 10)
        for bound in (10, 10**3, 10**9)
        for _ in range(200)
    ]
    rows = [(key, float(value)) for key, group in enumerate(groups) for value in group]
    df = create_df(spark, "key INT, kwh DOUBLE", rows)
    aggregated_df = df.groupBy("key").agg(
        exact.exact_sum("kwh", 2).alias("two"),
        exact.exact_sum("kwh", 3).alias("three"),
        exact.exact_mean("kwh", 2),
    )
    assert tuples(aggregated_df) == [
        (
            key,
            reference_round_half_away(sum(group), 2),
            reference_round_half_away(sum(group), 3),
            reference_round_half_away(sum(group) / len(group), 2),
        )
        for key, group in enumerate(groups)
    ]


def test_large_sum_does_not_accumulate_floating_point_error(spark):
    df = spark.range(2_000_001).select(
        F.when(F.col("id") == 0, 9e11).otherwise(0.01).alias("kwh")
    )
    assert df.agg(exact.exact_sum("kwh", 2)).first()[0] == 900_000_020_000.00


def test_parses_form_dates_and_formats_range_labels(spark):
    def parse(value):
        return dates.parse_form_date(
            *(F.split(value, "[|]")[index] for index in range(3))
        )

    fields = [
        "03|Aug|2020",
        " 3|oCT |2020",
        "29|Feb|2020",
        "29|Feb|2021",
        "0|Jan|2021",
        "1|Jan|21",
        "1|Sept|2021",
    ]
    assert apply_to_values(spark, parse, fields) == [
        on("2020-08-03"),
        on("2020-10-03"),
        on("2020-02-29"),
        *[None] * 4,
    ]
    label = apply_to_values(
        spark,
        lambda day: dates.range_label(day, F.lit(on("2021-01-10"))),
        ["2020-10-03"],
        "DATE",
    )
    assert label == ["20201003-20210110"]


def test_snake_case_is_idempotent(spark):
    names = [
        "Net Consumption (kWh)",
        "Interval Start Date/Time",
        " Température (°C)",
        "İ\u212a_",
        "#",
        "",
    ]
    expected = [
        "net_consumption_kwh",
        "interval_start_date_time",
        "temp_rature_c",
        None,
        None,
        None,
    ]
    assert apply_to_values(spark, text.snake_case, names) == expected
    assert apply_to_values(spark, text.snake_case, expected) == expected
