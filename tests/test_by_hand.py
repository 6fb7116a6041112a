"""Tests for plans on small inputs with hand-computed expected results. All personal data is synthetic."""

import pyarrow.parquet as pq
import pytest

from meterworks import plans
from meterworks.functions.exact import round_kwh
from meterworks.operators import imputation, rollups
from meterworks.schemas import KWH, TABLE_SCHEMAS
from meterworks.sources.tables import table_path
from tests.frames import INF, NAN, arrow_table, at, create_df, on, tuples

PERSON = ("0042", " Ann Example ", "")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given rows as input tables, runs a plan and collects the selected columns."""

    def run_plan(plan_name, columns, **rows_by_table):
        for table in TABLE_SCHEMAS:
            pq.write_table(
                arrow_table(table, rows_by_table.get(table, [])),
                table_path(str(tmp_path), table),
            )
        return tuples(
            plans.catalogue()[plan_name](spark, str(tmp_path)), *columns.split()
        )

    return run_plan


def make_hourly_readings(meter_id, day, values, account=1):
    return [
        (meter_id, account, f"{day} {hour:02}:00", value)
        for hour, value in enumerate(values)
    ]


def make_message(message_id, time, kwh, received="2021-01-16 23:00", meter_id=1):
    return message_id, meter_id, 1, time and f"2021-01-16 {time}", kwh, received


def make_meter_row(
    meter_id, city=None, premise_type=None, connected_on=None, closed_on=None
):
    return meter_id, 1, city, premise_type, connected_on, closed_on, None


def test_hourly_kwh(run):
    feed = [
        *[make_message(1, "10:00", 0.1)] * 2,
        make_message(2, "10:15", 9.0),
        make_message(3, "10:15", 0.2005),
        make_message(5, "10:30", 9.0),
        make_message(4, "10:30", NAN, received="2021-01-17 00:00"),
        make_message(6, "11:00", None),
        make_message(7, None, 9.0),
    ]
    assert run(
        "hourly_kwh", f"interval_start_date_time {KWH} n_intervals", meter_feed=feed
    ) == [
        (at("2021-01-16 10:00"), 0.301, 2),
        (at("2021-01-16 11:00"), None, 0),
    ]


def test_filter_date_range(run):
    requests = [
        (1, 1, " 31 ", "dec", "2020", "01", "JAN", "2021"),
        (2, 1, "1", "Jan", "0001", "31", "Dec", "9999"),
        (3, 1, "2", "Jan", "2021", "1", "Jan", "2021"),
        (4, 1, "30", "Feb", "2020", "1", "Jan", "2021"),
        (6, 1, "1", "Jan", "0000", "1", "Jan", "0000"),
        (5, 1, None, "Jan", "2020", "1", "Jan", "2021"),
    ]
    readings = [
        (1, 1, "2020-12-30 23:59", 1.0),
        *[(1, 1, "2020-12-31 00:00", 2.0)] * 2,
        (1, 1, "2021-01-01 23:59", INF),
    ]
    actual = run(
        "filter_date_range",
        f"request_id {KWH}",
        range_requests=requests,
        readings=[*readings, (2, *readings[1][1:])],
    )
    assert actual == [
        (1, None),
        (1, 2.0),
        (1, 2.0),
        (2, None),
        (2, 1.0),
        (2, 2.0),
        (2, 2.0),
    ]


def test_reading_gaps(run):
    readings = [
        *make_hourly_readings(1, "2021-03-13", [None, 1.0, NAN, INF, 0.0]),
        (1, 1, "2021-03-14 03:30", 1.0),
    ]
    readings += [(1, 1, "2021-03-13 01:30", None), (1, 1, "2021-03-14 05:00", None)]
    assert run(
        "reading_gaps",
        "gap_start gap_end n_hours n_placeholder_hours",
        readings=readings,
    ) == [
        (at("2021-03-13 02:00"), at("2021-03-13 04:00"), 2, 2),
        (at("2021-03-13 05:00"), at("2021-03-14 03:00"), 22, 0),
    ]


def test_copied_days(run):
    profile = [0.0, *range(1, 24)]
    flat_profile = [1.0] * 24
    readings = (
        make_hourly_readings(2, "2021-01-01", profile)
        + make_hourly_readings(3, "2021-01-01", profile)
        + make_hourly_readings(2, "2021-01-02", [-0.0, *profile[1:]])
    )
    readings += (
        make_hourly_readings(1, "2021-01-01", profile)
        + make_hourly_readings(1, "2021-01-01", [0.0])
        + make_hourly_readings(1, "2021-01-02", profile[::-1])
    )
    readings += make_hourly_readings(
        4, "2021-01-01", flat_profile
    ) + make_hourly_readings(4, "2021-01-02", flat_profile)
    duplicate_group = 2, on("2021-01-01"), 3, 2
    assert run(
        "copied_days",
        "meter_id interval_day first_meter_id first_day n_days n_meters",
        readings=readings,
    ) == [
        (2, on("2021-01-01"), *duplicate_group),
        (2, on("2021-01-02"), *duplicate_group),
        (3, on("2021-01-01"), *duplicate_group),
    ]


DEMAND = [
    *make_hourly_readings(1, "2021-01-01", [1.0, 3.0, 2.0, NAN]),
    *make_hourly_readings(1, "2021-01-01", [0.5]),
    *make_hourly_readings(2, "2021-01-01", [1.005, 1.0, 2.0]),
    *make_hourly_readings(3, "2021-01-01", [-3.0, -1.0], account=2),
]


def test_account_peak_demand(run):
    assert run(
        "account_peak_demand",
        "account_id peak_kwh peak_hour meter_peaks_kwh load_factor",
        readings=DEMAND,
    ) == [
        (1, 4.0, at("2021-01-01 01:00"), 5.0, pytest.approx(10.01 / 3 / 4)),
        (2, -1.0, at("2021-01-01 01:00"), -1.0, None),
    ]


def test_system_peak_contribution(run):
    assert run(
        "system_peak_contribution",
        "place account_id system_kwh account_kwh share",
        readings=DEMAND,
    ) == [
        (1, 1, 4.0, 4.0, 1.0),
        (2, 1, 3.0, 4.0, pytest.approx(4 / 3)),
        (2, 2, 3.0, -1.0, pytest.approx(-1 / 3)),
        (3, 1, -0.99, 2.01, None),
        (3, 2, -0.99, -3.0, None),
    ]


def test_monthly_usage_cube(run):
    readings = (
        make_hourly_readings(1, "2021-01-01", [0.1, 0.15, NAN])
        + make_hourly_readings(1, "2021-02-01", [1.0])
        + make_hourly_readings(9, "2021-01-01", [2.0])
    )
    columns = "city premise_type usage_month n_meters n_readings sum_kwh avg_kwh"
    actual = run(
        "monthly_usage_cube",
        columns,
        readings=readings,
        meters=[make_meter_row(1, " MONTRÉAL ", "")],
    )
    assert len(actual) == 3 + (2 + 3 + 2) + (2 + 1 + 2) + 1
    assert ("montréal", "unknown", "2021-01", 1, 2, 0.25, 0.13) in actual
    assert ("unknown", "ALL", "ALL", 1, 1, 2.0, 2.0) in actual
    assert ("ALL", "unknown", "2021-01", 2, 3, 2.25, 0.75) in actual
    assert ("ALL", "ALL", "ALL", 2, 4, 3.25, 0.81) in actual


def test_meter_completeness(run):
    readings = (
        make_hourly_readings(1, "2021-01-30", [1.0])
        + make_hourly_readings(1, "2021-01-31", [1.0] * 6 + [NAN]) * 2
        + make_hourly_readings(9, "2021-02-02", [None])
    )
    meters = [
        make_meter_row(1, connected_on="2021-01-31", closed_on="2021-02-02"),
        make_meter_row(2),
        make_meter_row(3, closed_on="2021-01-30"),
    ]
    columns = "meter_id month_start expected_hours covered_hours completeness"
    assert run("meter_completeness", columns, readings=readings, meters=meters) == [
        (1, on("2021-01-01"), 24, 6, 0.25),
        (1, on("2021-02-01"), 24, 0, 0.0),
        (2, on("2021-01-01"), 48, 0, 0.0),
        (2, on("2021-02-01"), 48, 0, 0.0),
    ]


def test_missed_run_windows(run):
    deliveries = [
        (1, "2021-01-09", "usage_export.csv"),
        (1, "2021-01-10", "USAGE_EXPORT.csv"),
        (1, "2021-01-11", "usage_export_2.csv"),
    ]
    files = [
        (export_id, *delivery, "2021-01-12")
        for export_id, delivery in enumerate(deliveries)
    ]
    meters = [
        make_meter_row(1),
        make_meter_row(2, connected_on="2021-01-10"),
        make_meter_row(3, closed_on="2021-01-08"),
    ]
    columns = "meter_id run_date from_text to_text object_name covered_by_next"
    assert run("missed_run_windows", columns, export_files=files, meters=meters) == [
        (1, on("2021-01-10"), "8 Jan 2021", "9 Jan 2021", "20210109.parquet", True),
        (2, on("2021-01-11"), "9 Jan 2021", "10 Jan 2021", "20210110.parquet", False),
    ]


def test_pii_leak_audit(run):
    lines = [
        (1, 1, *PERSON, "2021-01-11 00:00", "0.42"),
        (1, 2, *PERSON, "x ANN example,", "10042"),
        (1, 3, "0.4_", "É", None, "é", "0.42"),
    ]
    assert run(
        "pii_leak_audit", "line_no kept_column personal_column", export_rows=lines
    ) == [
        (2, "interval_start", "account_holder"),
        (2, "net_consumption", "account_number"),
    ]


def test_feed_export_reconciliation(run):
    quarter_hours = [
        f"{hour}:{minute}"
        for hour in (10, 11, 12)
        for minute in ("00", "15", "30", "45")
    ]
    feed = [
        make_message(message_id, time, 0.25)
        for message_id, time in enumerate(quarter_hours[:-1])
    ]
    files = [
        (n, 1, "2021-01-17", name, f"2021-01-17 1{n}:00")
        for n, name in enumerate(["usage_export.csv"] * 2 + ["bill.csv"])
    ]
    export_readings = [
        (0, "10:00", "7"),
        (1, "10:00", " 1.05 "),
        (2, "10:00", "8"),
        (0, "11:00", "0.949"),
        (1, "11:00", "N/A"),
        (1, "12:00", "1"),
    ]
    lines = [
        (export_id, n, *PERSON, f"2021-01-16 {time}", kwh)
        for n, (export_id, time, kwh) in enumerate(export_readings)
    ]
    columns = "n_hours n_mismatched feed_kwh export_kwh"
    actual = run(
        "feed_export_reconciliation",
        columns,
        meter_feed=feed,
        export_files=files,
        export_rows=lines,
    )
    assert actual == [(2, 1, 2.0, 1.999)]


def test_imputed_daily_rollups_use_full_precision_means(run):
    readings = make_hourly_readings(4, "2021-01-02", [None], account=2)
    for meter_id, total in enumerate([0.02, 0.02, 0.05]):
        readings += make_hourly_readings(
            meter_id, "2021-01-01", [total, 0, 0, 0, 0, 0]
        ) + make_hourly_readings(meter_id, "2021-01-02", [NAN])
    assert run(
        "imputed_daily_rollups",
        "account_id n_imputed measured_kwh avg_kwh sum_kwh",
        readings=readings,
    ) == [
        (1, 0, 0.09, 0.01, 0.09),
        (1, 3, None, 0.01, 0.02),
        (2, 0, None, None, None),
    ]


def test_enforce_schema_reports_on_every_object(run):
    landing_rows = [
        (1, name, "2021-01-03", time, 1.0)
        for name in ("a.parquet", "b.tmp")
        for time in (None, "2021-01-01")
    ]
    actual = run(
        "enforce_schema",
        "meter_id object_name n_rows n_bad_rows conforms",
        landing_rows=[*landing_rows, (2, *landing_rows[1][1:])],
    )
    assert actual == [
        (1, "a.parquet", 2, 1, False),
        (1, "b.tmp", 2, 1, False),
        (2, "a.parquet", 1, 0, True),
    ]


def test_extreme_finite_values_produce_finite_aggregates(spark, run):
    values_by_meter = [
        [1e307],
        [1e307, 1e307, 1.0],
        [1e19, 0.01, -1e19],
        [0.0049999999996],
        [1.7e308, -1.7e308] * 2,
    ]
    readings = [
        row
        for meter_id, values in enumerate(values_by_meter)
        for row in make_hourly_readings(meter_id, "2021-01-01", values)
    ]
    actual = tuples(
        rollups.daily_rollups(create_df(spark, "readings", readings), ["meter_id"]),
        "meter_id",
        "avg_kwh",
        "sum_kwh",
    )
    expected = [
        (0, 1e307, 1e307),
        (1, 2e307 / 3, 2e307),
        (2, 0.0, 0.01),
        (3, 0.0, 0.0),
        (4, 0.0, 0.0),
    ]
    assert actual == [pytest.approx(row, rel=1e-15) for row in expected]
    weekly = run(
        "sql_over_readings",
        "n_meters n_days sum_kwh avg_kwh",
        readings=make_hourly_readings(1, "2021-01-01", [1e19, 0.0, INF]),
    )
    assert weekly == [(1, 1, 1e19, 5e18)]


def test_preserves_precision_beyond_nine_decimal_places(spark):
    readings_df = create_df(
        spark, "readings", make_hourly_readings(1, "2021-01-01", [4e-10, None])
    )
    assert (
        tuples(imputation.impute_mean(readings_df), "batch_mean")
        == [(pytest.approx(4e-10, rel=1e-15, abs=0),)] * 2
    )
    values_df = create_df(
        spark,
        "kwh DOUBLE",
        [(0.0049999999996,), (1.0049999999996,), (1.005,), (-2.675,)],
    )
    assert tuples(values_df.select(round_kwh("kwh"))) == [
        (-2.68,),
        (0.0,),
        (1.0,),
        (1.01,),
    ]


def test_check_missing_days(run):
    readings = [
        *make_hourly_readings(1, "2021-01-01", [None, NAN, INF]),
        *make_hourly_readings(1, "2021-01-03", [0.0, -1.0, None]),
    ]
    actual = run(
        "check_missing_days",
        "interval_day n_rows n_missing all_missing",
        readings=readings,
    )
    assert actual == [(on("2021-01-01"), 3, 3, True), (on("2021-01-03"), 3, 1, False)]


def test_rolling_daily_usage(run):
    values_by_day = {1: [1.0, 0.005], 2: [NAN], 7: [3.0], 8: [5.0], 9: [7.0]}
    readings = [
        row
        for day, values in values_by_day.items()
        for row in make_hourly_readings(1, f"2021-01-0{day}", values)
    ]
    actual = run(
        "rolling_daily_usage",
        "interval_day sum_kwh n_days_7 week_change_kwh mean_7_kwh",
        readings=readings,
    )
    expected = [
        (1.01, 1, None),
        (None, 1, None),
        (3.0, 2, None),
        (5.0, 2, 3.99),
        (7.0, 3, None),
    ]
    assert [row[1:4] for row in actual] == expected
    assert [row[4] for row in actual] == pytest.approx([1.01, 1.01, 2.005, 4.0, 5.0])


def test_hourly_load_profile(run):
    # 2021-01-01 was a Friday.
    readings = [
        row
        for day, kwh in enumerate([1.0, 2.0, NAN, 4.0], 1)
        for row in make_hourly_readings(1, f"2021-01-0{day}", [kwh])
    ]
    actual = run(
        "hourly_load_profile",
        "day_kind hour_of_day n_readings avg_kwh min_kwh max_kwh",
        readings=readings,
    )
    assert actual == [
        ("weekday", 0, 2, 2.5, 1.0, 4.0),
        ("weekend", 0, 1, 2.0, 2.0, 2.0),
    ]


def test_net_export_summary(run):
    readings = [
        *make_hourly_readings(1, "2021-01-01", [1.0, -3.0, -INF]),
        *make_hourly_readings(1, "2021-01-02", [1.0, -1.004]),
    ]
    readings += make_hourly_readings(1, "2021-02-01", [1.0])
    columns = "month_start drawn_kwh returned_kwh net_kwh n_negative n_surplus_days"
    assert run("net_export_summary", columns, readings=readings) == [
        (on("2021-01-01"), 2.0, 4.0, -2.0, 2, 1)
    ]


def test_top_meters_per_account(run):
    readings = [
        row
        for meter_id, kwh in enumerate([1.0, 4.0, 1.0, 2.0])
        for row in make_hourly_readings(meter_id, "2021-01-01", [kwh])
    ]
    readings += make_hourly_readings(9, "2021-01-01", [-1.0], account=2)
    actual = run(
        "top_meters_per_account",
        "account_id place meter_id sum_kwh share",
        readings=readings,
    )
    assert actual == [
        (1, 1, 1, 4.0, 0.5),
        (1, 2, 3, 2.0, 0.25),
        (1, 3, 0, 1.0, 0.125),
        (2, 1, 9, -1.0, None),
    ]


def test_timestamp_format_audit(run):
    raw_timestamps = [
        " ",
        None,
        " 2021-03-14 02:30",
        "2021-01-01 00:00",
        "2021-01-02",
        "2021-01-03T4:05:06",
        "01/04/2021 05:00",
    ]
    lines = [
        (1, n, *PERSON, text, "1")
        for n, text in enumerate([*raw_timestamps, "2021-02-30 00:00"])
    ]
    assert run(
        "timestamp_format_audit",
        "form n_lines first_time last_time",
        history_rows=lines,
    ) == [
        ("date_only", 1, *[at("2021-01-02")] * 2),
        ("iso_variant", 1, *[at("2021-01-03 04:05:06")] * 2),
        ("missing", 2, None, None),
        ("month_first", 1, *[at("2021-01-04 05:00")] * 2),
        ("standard", 2, at("2021-01-01"), at("2021-03-14 02:30")),
        ("unreadable", 1, None, None),
    ]


def test_frequent_kwh_texts(run):
    raw_values = [None, "0.5", *["0.50"] * 2, *[" N/A", "N/A "] * 2, *[""] * 293]
    lines = [(1, n, *PERSON, None, text) for n, text in enumerate(raw_values)]
    actual = run(
        "frequent_kwh_texts",
        "kwh_text approx_count n_total",
        export_rows=lines[:6],
        history_rows=lines[6:],
    )
    assert actual == [("", 293, 300), ("0.50", 2, 300), ("N/A", 4, 300)]


def test_landing_overlap_audit(run):
    rows = [
        (1, "history.parquet", "2021-01-05", "2021-01-01 00:00", 1.0),
        (1, "history.parquet", "2021-01-05", "2021-01-02 00:00", 9.0),
        *[(1, "20210101.parquet", "2021-01-02", "2021-01-01 00:00", 2.0)] * 2,
        (1, "20210102.parquet.tmp", "2021-01-03", "2021-01-02 00:00", 9.0),
    ]
    actual = run(
        "landing_overlap_audit",
        "n_objects n_rows latest_object loaded_kwh latest_kwh",
        landing_rows=rows,
    )
    assert actual == [(2, 3, "history.parquet", 5.0, 1.0)]


def test_dedupe_readings(run):
    values_by_time = {
        "00:00": [1.0, 2.0],
        "01:00": [3.0, 3.0, 4.0],
        "02:00": [NAN, None, 0.0, -0.0],
    }
    readings = [
        (1, 1, f"2020-11-01 {time}", kwh)
        for time, values in values_by_time.items()
        for kwh in values
    ]
    actual = run("dedupe_readings", f"{KWH} n_copies conflicting", readings=readings)
    assert actual == [
        (None, 2, False),
        (0, 2, False),
        (1, 1, True),
        (2, 1, True),
        (3, 2, False),
        (4, 1, False),
    ]


def test_usage_spikes(run):
    # The median is 2 and the median absolute deviation is 1. Meter 2 is one short of the minimum sample size of 14.
    values = [*[1.0] * 5, 2.0, 2.0, *[3.0] * 4, -18.0, 16.0, 22.0]
    readings = [
        (meter_id, 1, "2021-01-01 05:00", kwh)
        for meter_id in (1, 2)
        for kwh in values[meter_id - 1 :]
    ]
    actual = run("usage_spikes", f"meter_id {KWH} median_kwh score", readings=readings)
    assert actual == [
        (1, -18.0, 2.0, pytest.approx(-13.49)),
        (1, 22.0, 2.0, pytest.approx(13.49)),
    ]


def test_impute_hour_profile(run):
    readings = [
        *make_hourly_readings(1, "2021-01-01", [1.0, 5.0]),
        *make_hourly_readings(1, "2021-01-01", [None]),
        *make_hourly_readings(1, "2021-01-02", [NAN]),
    ]
    readings += [
        *make_hourly_readings(1, "2021-01-04", [None]) * 2,
        *make_hourly_readings(2, "2021-01-04", [INF]),
    ]
    actual = run(
        "impute_hour_profile", "meter_id estimate_kwh basis", readings=readings
    )
    assert actual == [(1, 1.0, "profile"), (1, 3.0, "meter"), (2, None, "none")]


def test_account_high_readings(run):
    readings = [
        (n % 2, account, "2021-01-01", float(n))
        for account, n_readings in ((1, 200), (2, 99))
        for n in range(n_readings)
    ]
    actual = run(
        "account_high_readings", f"account_id {KWH} threshold_kwh", readings=readings
    )
    assert actual == [(1, 198.0, 197.0), (1, 199.0, 197.0)]


def test_peer_usage_rank(run):
    kwh_by_meter = {1: 1.0, 2: 1.0, 3: 4.0, 4: 2.0, 5: 9.0}
    readings = [
        (meter_id, 1, "2021-01-01", kwh)
        for meter_id, kwh in kwh_by_meter.items()
        for _ in range(168 - (meter_id == 5))
    ]
    meters = [
        make_meter_row(meter_id, city, "House")
        for meter_id, city in enumerate([" Ély", "ély", "ÉLY ", "Hull", "Ély"], 1)
    ]
    actual = run(
        "peer_usage_rank",
        "meter_id n_peers share_below peer_median_kwh",
        readings=readings,
        meters=meters,
    )
    assert actual == [
        (1, 3, 0.0, 1.0),
        (2, 3, 0.0, 1.0),
        (3, 3, 1.0, 1.0),
        (4, 1, None, 2.0),
    ]


def test_revision_history(run):
    first_ts = at("2021-02-01")
    second_ts = at("2021-02-02")
    versions = [
        (7, 1.0, False, first_ts),
        (7, 1.0, False, first_ts),
        (3, 3.0, True, second_ts),
        (2, NAN, False, second_ts),
    ]
    revisions = [
        (revision_id, 1, "2021-01-01", *rest) for revision_id, *rest in versions
    ]
    actual = run(
        "revision_history",
        f"version_no revision_id {KWH} valid_to is_current",
        reading_revisions=revisions,
    )
    assert actual == [
        (1, 7, 1.0, second_ts, False),
        (2, 2, None, second_ts, False),
        (3, 3, None, None, True),
    ]
