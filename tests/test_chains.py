"""End-to-end tests for jobs that turn source files into published tables. All files and names are synthetic."""

import datetime
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from meterworks import cli
from meterworks.jobs import chains, ingest
from meterworks.jobs.rollups import read_rollups
from meterworks.operators.landing import SchemaViolation
from meterworks.plans import exports
from meterworks.schemas import (
    DAY,
    EXPORT_ID,
    KWH,
    KWH_HEADER,
    METER_ID,
    OBJECT_NAME,
    RUN_DATE,
    TIME,
    TIME_HEADER,
)
from meterworks.sinks.folders import get_audit_path, daily_runs
from meterworks.sinks.warehouse import Warehouse
from meterworks.sources.landing import scan_landing
from meterworks.sources.tables import load_table
from tests.frames import (
    NAN,
    arrow_table,
    append_parquet_file,
    create_df,
    local,
    on,
    tuples,
)
from tests.test_csv_exports import expected_records
from tests.test_ingest import HOLDER, TEST_RUN_DATE, daily, write_export

NEXT_RUN_DATE = on("2021-01-13")


@pytest.fixture
def tables(space):
    return space.table("staging"), space.table("daily_avg"), space.table("daily_sum")


def collect_rollups(spark, tables):
    return tuples(read_rollups(spark, *tables[1:]))


def report(spark, landing_dir, audit_name, *columns):
    return tuples(spark.read.parquet(get_audit_path(landing_dir, audit_name)), *columns)


def parse_day(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d", text or "", re.ASCII):
        return None
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M").date()
    except ValueError:
        return None


def parse_finite_decimals(raw_values):
    trimmed = [(text or "").strip(" ") for text in raw_values]
    numeric_strings = [
        text
        for text in trimmed
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    ]
    return [Decimal(text) for text in numeric_strings if math.isfinite(float(text))]


def test_household_csv_rollups_match_reference_implementation(spark, small_data):
    files = tuples(load_table(spark, small_data, "csv_files"))
    days_by_file = defaultdict(lambda: defaultdict(list))
    expected = {}
    for file_id, _, time, kwh in expected_records(files):
        days_by_file[file_id][parse_day(time)].append(kwh)
    for file_id, meter_id, *_ in files:
        for day, raw_values in (
            days_by_file[file_id].items() if None not in days_by_file[file_id] else ()
        ):
            values = parse_finite_decimals(raw_values)
            aggregates = (sum(values) / len(values), sum(values)) if values else ()
            rounded = [
                float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))
                for value in aggregates
            ] or [None, None]
            expected[meter_id, day] = (meter_id, day, file_id, *rounded)
    assert expected and tuples(
        exports.ingest_household_csv(spark, small_data)
    ) == sorted(expected.values())


def test_keeps_highest_file_id_per_day_regardless_of_arrival_order(
    spark, space, tables
):
    def make_upload(file_id, *records):
        return file_id, 7, "a.csv", "\n".join([f"{TIME_HEADER},{KWH_HEADER}", *records])

    older_upload = make_upload(
        1, "2021-01-10 00:00,1", "2021-01-11 00:00,9", "2021-01-11 01:00,9"
    )
    for batch in (
        [make_upload(2, "2021-01-11 00:00,2"), (3, 7, "b.csv", None)],
        [older_upload],
        [],
    ):
        chains.ingest_downloads(
            create_df(spark, "csv_files", batch), space.path("landing"), *tables
        )
    assert collect_rollups(spark, tables) == [
        (7, on("2021-01-10"), 1.0, 1.0),
        (7, on("2021-01-11"), 2.0, 2.0),
    ]
    assert report(
        spark, space.path("landing"), "rejected_downloads", EXPORT_ID, "reason"
    ) == [(3, "no_content")]
    chains.ingest_downloads(
        create_df(spark, "csv_files", [make_upload(3)]), space.path("landing"), *tables
    )
    assert report(spark, space.path("landing"), "rejected_downloads", EXPORT_ID) == []


def test_ingest_household_builds_rollups_without_pii(spark, space, tables):
    downloads_dir = space.path("downloads")
    landing_dir = space.path("landing")
    write_export(
        downloads_dir,
        "a.csv",
        [
            ("2021-01-10 00:00", "0.10"),
            ("2021-01-10 01:00", "0.15"),
            ("2021-01-11 00:00", "9"),
        ],
    )
    write_export(
        downloads_dir, "a (1).csv", [("2021-01-11 00:00", "N/A")], modified=2_000
    )
    write_export(
        downloads_dir,
        "spoiled.csv",
        [("2021-01-10 00:00", "5"), (HOLDER, "5")],
        modified=3_000,
    )
    table_args = [
        arg
        for pair in zip(("--staging", "--avg-table", "--sum-table"), tables)
        for arg in pair
    ]
    args = cli.parse(
        [
            "ingest-household",
            "--downloads",
            downloads_dir,
            "--landing",
            landing_dir,
            *table_args,
        ]
    )
    for _ in range(2):
        args.run(spark, args)
        assert collect_rollups(spark, tables) == [
            (0, on("2021-01-10"), 0.13, 0.25),
            (0, on("2021-01-11"), None, None),
        ]
    assert report(spark, landing_dir, "rejected_downloads", "reason") == [
        ("bad_timestamp",)
    ]
    assert not any(
        HOLDER in str(pq.ParquetFile(path).read().to_pylist())
        for path in local(landing_dir).rglob("*.parquet")
    )


def test_records_status_per_run_and_rerun_overwrites_only_its_run_date(spark, space):
    drop_dir = space.path("drop")
    landing_dir = space.path("landing")
    hour = "2021-01-11 00:00"
    write_export(drop_dir, daily(1, "bill.csv"), [(hour, "1")])
    write_export(drop_dir, daily(2), [(hour, "1"), ("2021-01-11 25:00", "2")])
    write_export(drop_dir, daily(3), [("2021-01-10 00:00", "1")])
    write_export(drop_dir, daily(4), [(hour, "N/A"), (hour, "error")])
    write_export(drop_dir, daily(5), [(hour, "N/A"), (hour, "1")])
    write_export(drop_dir, daily(6), [(hour, "1"), ("2021-01-10 00:00", "error")])
    write_export(drop_dir, daily(6, "bill.csv"), [], modified=2_000)
    write_export(drop_dir, daily(6, run=NEXT_RUN_DATE), [("2021-01-12 00:00", "1")])
    ingest.clean_daily(spark, drop_dir, landing_dir)
    run_stats = [
        ("rejected", 2, 2),
        ("empty", 0, 0),
        ("all_missing", 2, 0),
        ("some_missing", 2, 1),
        ("ok", 1, 1),
    ]
    unchanged_runs = [
        *(
            (meter_id, TEST_RUN_DATE, *stats)
            for meter_id, stats in enumerate(run_stats, 2)
        ),
        (6, NEXT_RUN_DATE, "ok", 1, 1),
    ]
    assert tuples(
        daily_runs(landing_dir).read(spark),
        METER_ID,
        RUN_DATE,
        "status",
        "n_rows",
        "n_usable",
    ) == [
        (1, TEST_RUN_DATE, "no_export", 0, 0),
        *unchanged_runs,
    ]
    assert set(tuples(scan_landing(spark, landing_dir), METER_ID)) == {(4,), (5,), (6,)}

    write_export(drop_dir, daily(1), [(hour, "1")])
    ingest.clean_daily(spark, drop_dir, landing_dir, TEST_RUN_DATE)
    runs_df = daily_runs(landing_dir).read(spark).drop(EXPORT_ID)
    assert tuples(runs_df, METER_ID, RUN_DATE, "status", "n_rows", "n_usable") == [
        (1, TEST_RUN_DATE, "ok", 1, 1),
        *unchanged_runs,
    ]


def test_incremental_catch_up_preserves_history_and_revisions_and_retracts_rejected_day(
    spark, space, tables
):
    drop_dir = space.path("drop")
    locations = (space.path("drop"), space.path("landing"), *tables)
    history_df = create_df(
        spark,
        "readings",
        [(1, 1, "2021-01-09 00:00", 4.0), (1, 1, "2021-01-10 00:00", 5.0)],
    )
    newer_revisions = [
        (2, 1, "2021-01-11 00:00", 7.0, False, "2021-02-02"),
        (3, 1, "2021-01-09 00:00", None, True, "2021-02-02"),
    ]
    older_revisions = [(1, 1, "2021-01-11 00:00", 6.0, False, "2021-02-01")]
    write_export(drop_dir, daily(1, run=NEXT_RUN_DATE), [("2021-01-12 00:00", "3")])
    write_export(drop_dir, daily(2), [("2021-01-11 00:00", "8")])
    chains.catch_up(
        spark,
        *locations,
        history_df,
        create_df(spark, "reading_revisions", newer_revisions),
    )

    write_export(
        drop_dir, daily(1), [("2021-01-11 00:00", "1"), ("2021-01-11 01:00", "2")]
    )
    write_export(drop_dir, daily(2, "usage_export_2.csv"), [("", "8")], modified=2_000)
    chains.catch_up(
        spark,
        *locations,
        revisions=create_df(spark, "reading_revisions", older_revisions),
    )
    assert collect_rollups(spark, tables) == [
        (1, on("2021-01-10"), 5.0, 5.0),
        (1, on("2021-01-11"), 4.5, 9.0),
        (1, on("2021-01-12"), 3.0, 3.0),
    ]


def test_catch_up_applies_history_and_revisions_before_first_export(
    spark, space, tables
):
    locations = space.path("drop"), space.path("landing"), *tables
    revisions_df = create_df(
        spark,
        "reading_revisions",
        [(1, 1, "2021-01-09 01:00", 6.0, False, "2021-02-01")],
    )
    chains.catch_up(spark, *locations, revisions=revisions_df)
    local(locations[0]).mkdir()
    chains.catch_up(
        spark,
        *locations,
        create_df(spark, "readings", [(1, 1, "2021-01-09 00:00", 4.0)]),
    )
    assert collect_rollups(spark, tables) == [(1, on("2021-01-09"), 5.0, 10.0)]
    with pytest.raises(SchemaViolation, match=TIME):
        chains.catch_up(
            spark, *locations, create_df(spark, "readings", [(1, 1, None, 4.0)])
        )


def test_daily_run_applies_revisions_consistently_across_warehouse_tables(spark, space):
    write_export(
        space.path("drop"),
        daily(1),
        [("2021-01-11 00:00", "1"), ("2021-01-11 01:00", "2")],
    )
    input_tables = {
        "staged-history": arrow_table("readings", [(1, 5, "2021-01-10 00:00", 4.0)]),
        "corrections": arrow_table(
            "reading_revisions", [(1, 1, "2021-01-11 00:00", 7.0, False, "2021-02-01")]
        ),
        "register": arrow_table("meter_id BIGINT, account_id BIGINT", [(1, 10)]),
    }
    for name, table in input_tables.items():
        append_parquet_file(space.path(name), table)

    def make_path_args(*names):
        return [f"--{name}={space.path(name)}" for name in names]

    dashboard_args = [
        *make_path_args("landing", "staging", "series-table"),
        f"--kept-beside={space.table('staging')}",
    ]
    dashboard_args += ["--connector=orc", "--table-option=path"]
    daily_command = [
        "daily-dashboard",
        f"--run-date={TEST_RUN_DATE}",
        *make_path_args("drop", "avg-table", "sum-table"),
        *dashboard_args,
    ]
    for command in (
        daily_command + make_path_args(*input_tables),
        daily_command,
        ["publish-dashboard", *dashboard_args],
    ):
        cli.main(command)
        staging_df, avg_df, sum_df, series_df = (
            spark.read.orc(space.path(name))
            for name in ("staging", "avg-table", "sum-table", "series-table")
        )
        assert tuples(staging_df, "account_id", KWH, "revision_id") == [
            (10, 2.0, None),
            (10, 4.0, None),
            (10, 7.0, 1),
        ]
        assert (tuples(avg_df, "avg_kwh"), tuples(sum_df, "sum_kwh")) == (
            [(4.0,), (4.5,)],
            [(4.0,), (9.0,)],
        )
        assert tuples(series_df) == [
            (10, on("2021-01-10"), 1, 1, 4.0, 4.0, 0),
            (10, on("2021-01-11"), 2, 2, 4.5, 9.0, 1),
        ]


@pytest.mark.parametrize(
    "warehouse",
    [Warehouse("orc"), Warehouse("json"), Warehouse("csv", {"header": "true"})],
)
def test_dashboard_series_is_identical_across_warehouse_formats(
    spark, space, warehouse
):
    rows = [
        (1, "a.parquet", "2021-04-01", "2021-03-14 02:30", 0.1),
        (2, "a.parquet", "2021-04-01", "2021-03-14 23:59", 0.15),
        (2, "a.parquet", "2021-04-01", "2021-03-20 00:00", NAN),
        (2, "b.parquet", "2021-04-01", None, 9.0),
        (3, "a.parquet", "2021-04-01", "2021-03-14 00:00", 9.0),
    ]
    landing_dir = space.path("landing")
    append_parquet_file(landing_dir, arrow_table("landing_rows", rows))
    meters_df = create_df(
        spark, "meter_id BIGINT, account_id BIGINT", [(1, 10), (2, 10)]
    )
    spark.range(3).write.parquet(space.path("series"))
    series_df = chains.publish_dashboard(
        spark,
        landing_dir,
        warehouse,
        space.path("staging"),
        space.path("series"),
        meters_df,
    )
    assert tuples(series_df) == [
        (10, on("2021-03-14"), 1, 2, 0.13, 0.25, 0),
        (10, on("2021-03-20"), 2, 1, None, None, 0),
    ]
    assert report(spark, landing_dir, "unlisted_meters", METER_ID, "n_rows") == [(3, 1)]
    assert report(spark, landing_dir, "rejected_objects", METER_ID, OBJECT_NAME) == [
        (2, "b.parquet")
    ]


def test_publishes_dashboard_from_unpartitioned_single_household_directory(
    spark, space
):
    landing_dir = local(space.path("landing"))
    landing_dir.mkdir()
    daily_table = arrow_table(
        f"{TIME} TIMESTAMP_NTZ, {KWH} DOUBLE", [("2021-01-11 00:00", 1.5)]
    )
    pq.write_table(daily_table, landing_dir / "20210111.parquet")
    path_args = (
        "--landing",
        str(landing_dir),
        "--staging",
        space.path("staging"),
        "--series-table",
        space.path("series"),
    )
    args = cli.parse(
        [
            "publish-dashboard",
            *path_args,
            "--connector",
            "orc",
            "--table-option",
            "path",
        ]
    )
    for _ in range(2):
        args.run(spark, args)
    assert tuples(
        spark.read.orc(space.path("series")), "account_id", DAY, "sum_kwh"
    ) == [(0, on("2021-01-11"), 1.5)]
