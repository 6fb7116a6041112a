"""Test ingestion from CSV files on disk to landing, staging and rollups. The account holder is fictitious."""

import datetime
import os
import random

import pyarrow.parquet as pq
import pytest

from meterworks import cli
from meterworks.jobs import ingest
from meterworks.jobs.rollups import read_rollups
from meterworks.operators.exports import scan_latest_export
from meterworks.operators.rollups import daily_usage_series
from meterworks.schemas import (
    DAY,
    HOUSEHOLD_METER_ID,
    KWH,
    KWH_HEADER,
    METER_ID,
    OBJECT_NAME,
    TIME,
    TIME_HEADER,
)
from meterworks.sinks.folders import get_audit_path, lake_folder
from meterworks.sources.drop_folder import list_drop_folder, read_daily_exports
from meterworks.sources.landing import scan_landing
from meterworks.streaming.exports import incremental_ingest
from tests.frames import arrow_table, at, data_files, local, on, tuples

HOLDER = "Ann Example"
TEST_RUN_DATE = on("2021-01-12")
TWO_DAYS = [
    ("2021-01-10 22:00", "0.50"),
    ("2021-01-10 23:00", "0.70"),
    ("2021-01-11 00:00", "0.20"),
    ("2021-01-11 01:00", "N/A"),
    ("2021-01-11 02:00", "0.40"),
    ("2021-01-11 23:00", "1.20"),
]
HISTORY = [
    ("2020-08-02 23:00", "9"),
    ("2020-08-03", "1.00"),
    ("2020-08-03T1:00", "n/a"),
    ("10/15/2020 12:00", "3.00"),
    ("2021-01-10 22:00:00", "0.50"),
    ("2021-01-10 23:00", "0.70"),
]
RANGE = ("03", "Aug", "2020"), ("10", "Jan", "2021")


def write_export(folder, name, readings, modified=1_000):
    path = local(folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [f'0001,"{HOLDER}, Jr",{time},{kwh}' for time, kwh in readings]
    path.write_text(
        "\r\n".join(
            [f"Account Number,Account Holder,{TIME_HEADER},{KWH_HEADER}", *records]
        )
    )
    os.utime(path, (modified, modified))
    return path


def daily(meter, name="usage_export.csv", run=TEST_RUN_DATE):
    return f"run_date={run}/meter_id={meter}/{name}"


@pytest.fixture
def drop(space):
    return space.path("drop")


@pytest.fixture
def landing(space):
    return space.path("landing")


def report(spark, landing, name, *columns):
    return tuples(spark.read.parquet(get_audit_path(landing, name)), *columns)


def test_lands_only_previous_day_from_latest_export_and_audits_invalid_exports(
    spark, drop, landing
):
    write_export(drop, daily(1), TWO_DAYS, modified=2_000)
    write_export(drop, daily(1, "usage_export (old).csv"), [("2021-01-11 00:00", "9")])
    write_export(
        drop,
        daily(1, "usage_export.csv.download"),
        [("2021-01-11 00:00", "9")],
        modified=3_000,
    )
    malformed_rows = [("2021-01-10 junk", "1"), ("2021-01-11 00:00", HOLDER)]
    write_export(
        drop, f"run_date={TEST_RUN_DATE}/meter_id=2,usage_export.csv", malformed_rows
    )
    write_export(drop, daily(3, "usage_export_good.csv"), TWO_DAYS)
    write_export(drop, daily(3), [*TWO_DAYS, ("", "1")], modified=2_000)
    write_export(drop, daily(4), [("2021-01-11 5:00", "1")])
    write_export(drop, daily(5), TWO_DAYS).write_text(
        f"Holder,{TIME_HEADER}\n{HOLDER},2021-01-11 00:00"
    )
    write_export(drop, daily(6), [])
    write_export(drop, f"run_date={TEST_RUN_DATE}/usage_export.csv", TWO_DAYS)

    ingest.clean_daily(spark, drop, landing, TEST_RUN_DATE)

    assert tuples(scan_landing(spark, landing), METER_ID, OBJECT_NAME, TIME, KWH) == [
        (1, "20210111.parquet", at("2021-01-11 00:00"), 0.2),
        (1, "20210111.parquet", at("2021-01-11 01:00"), None),
        (1, "20210111.parquet", at("2021-01-11 02:00"), 0.4),
        (1, "20210111.parquet", at("2021-01-11 23:00"), 1.2),
        (2, "20210111.parquet", at("2021-01-11 00:00"), None),
    ]
    assert report(spark, landing, "rejected_exports", METER_ID, "reason") == [
        (None, "absent_label: meter_id"),
        (3, "no_timestamp"),
        (4, "bad_timestamp"),
        (5, f"absent_column: {KWH_HEADER}"),
    ]
    assert report(
        spark, landing, "non_numeric_exports", METER_ID, "n_rows", "n_invalid"
    ) == [(2, 1, 1)]
    output_files = [path for path in local(landing).rglob("part-*.parquet")]
    assert output_files and not any(
        HOLDER in str(spark.read.parquet(str(path)).collect()) for path in output_files
    )


def test_missing_export_raises_error_with_path(spark, drop, landing):
    with pytest.raises(FileNotFoundError, match="run_date=2021-01-12"):
        ingest.clean_daily(spark, drop, landing, TEST_RUN_DATE)
    write_export(drop, daily(1, "billing_summary.csv"), TWO_DAYS)
    with pytest.raises(FileNotFoundError, match="run_date=2021-01-12"):
        ingest.clean_daily(spark, drop, landing, TEST_RUN_DATE)


def test_finds_latest_export_from_directory_listing(spark, drop):
    write_export(drop, daily(1, "usage_export_a.csv"), TWO_DAYS, modified=1_000)
    write_export(drop, daily(1, "usage_export b.csv"), TWO_DAYS[:2], modified=2_000)
    write_export(drop, daily(1, "other.csv"), TWO_DAYS, modified=3_000)
    latest_df = scan_latest_export(
        list_drop_folder(spark, drop), read_daily_exports(spark, drop)
    )
    assert tuples(latest_df.drop("export_id")) == [
        (1, TEST_RUN_DATE, "usage_export b.csv", 2, 1, 1)
    ]


def test_rerun_overwrites_day_only_for_re_exported_meter(spark, space, drop, landing):
    first_export = write_export(drop, daily(1), TWO_DAYS)
    write_export(drop, daily(2), [("2021-01-11 05:00", "2")])
    ingest.daily_ingest(
        spark, TEST_RUN_DATE, drop, landing, space.table("staging"), impute=True
    )
    assert [kwh for (kwh,) in tuples(space.read("staging"), KWH)] == [
        0.2,
        0.4,
        0.6,
        1.2,
        2.0,
    ]

    second_drop = space.path("second drop")
    write_export(second_drop, daily(1), [("2021-01-11 00:00", "7")])
    for _ in range(2):
        ingest.daily_ingest(
            spark, TEST_RUN_DATE, second_drop, landing, space.table("staging")
        )
        assert tuples(space.read("staging"), METER_ID, KWH) == [(1, 7.0), (2, 2.0)]
    assert first_export.exists()


def test_backfill_is_idempotent_and_rejects_invalid_exports_entirely(
    spark, space, landing
):
    history_dir = space.path("history")
    write_export(history_dir, "meter_id=1/all.csv", HISTORY)
    write_export(history_dir, "meter_id=2/all.csv", [*HISTORY, ("2019-01-01", "1d")])
    write_export(history_dir, "meter_id=3/all.csv", [*HISTORY, ("2020-02-30", "1")])
    for _ in range(2):
        assert (
            ingest.backfill(spark, history_dir, landing, *RANGE) == "20200803-20210110"
        )
        assert tuples(scan_landing(spark, landing), METER_ID, OBJECT_NAME, KWH) == [
            (1, "20200803-20210110.parquet", kwh) for kwh in (None, 0.5, 0.7, 1.0, 3.0)
        ]
    assert report(spark, landing, "rejected_histories", METER_ID, "reason") == [
        (2, "bad_kwh"),
        (3, "bad_timestamp"),
    ]

    ingest.backfill(
        spark, history_dir, landing, *RANGE, impute=True, reject_junk_kwh=False
    )
    imputed = [(meter, kwh) for meter in (1, 2) for kwh in (0.5, 0.7, 1.0, 1.3, 3.0)]
    assert tuples(scan_landing(spark, landing), METER_ID, KWH) == imputed


def test_backfill_matches_daily_runs_over_same_date_range(spark, space, drop):
    rng = random.Random(1)
    days = [on("2020-10-31") + datetime.timedelta(days=n) for n in range(-1, 4)]
    for meter in (1, 2):
        # The sampled hours include duplicates and gaps, and the date range spans the end of DST.
        rows_by_day = {
            day: [
                (
                    f"{day} {rng.randrange(24):02}:00",
                    rng.choice(["N/A", "", " 1e1", "-0.25"]),
                )
                for _ in range(24)
            ]
            for day in days
        }
        write_export(
            space.path("history"),
            f"meter_id={meter}/all.csv",
            sum(rows_by_day.values(), []),
        )
        for previous_day, day, run_date in zip(days, days[1:], days[2:]):
            write_export(
                drop,
                daily(meter, run=run_date),
                rows_by_day[previous_day] + rows_by_day[day],
            )

    ingest.backfill(
        spark,
        space.path("history"),
        space.path("at once"),
        ("31", "Oct", "2020"),
        ("2", "Nov", "2020"),
    )
    ingest.clean_daily(spark, drop, space.path("by day"))

    backfill_rows, daily_rows = (
        tuples(scan_landing(spark, space.path(name)), METER_ID, TIME, KWH)
        for name in ("at once", "by day")
    )
    assert backfill_rows == daily_rows and len(daily_rows) == 2 * 3 * 24


def test_backfill_raises_on_reversed_range_and_write_failure(spark, space):
    source_path = write_export(space.path("history"), "meter_id=1/all.csv", HISTORY)
    with pytest.raises(ValueError, match="reversed"):
        ingest.backfill(
            spark, space.path("history"), space.path("landing"), *reversed(RANGE)
        )
    with pytest.raises(Exception, match="all.csv"):
        ingest.backfill(spark, space.path("history"), f"{source_path}/landing", *RANGE)
    assert source_path.exists()


def test_stream_ingests_each_export_once_across_restarts(spark, space, drop, landing):
    def run_stream():
        incremental_ingest(spark, drop, landing, space.stream_run()).awaitTermination()
        return tuples(scan_landing(spark, landing), METER_ID, OBJECT_NAME, KWH)

    write_export(drop, daily(1), TWO_DAYS[:3], modified=90 * 86_400)
    write_export(drop, daily(2), TWO_DAYS[:3], modified=90 * 86_400)
    assert (
        run_stream()
        == run_stream()
        == [(1, "20210111.parquet", 0.2), (2, "20210111.parquet", 0.2)]
    )

    write_export(
        drop,
        daily(1, "usage_export_newer.csv"),
        [("2021-01-11 00:00", "5")],
        modified=91 * 86_400,
    )
    write_export(drop, daily(1, "usage_export_empty.csv"), [], modified=92 * 86_400)
    write_export(
        drop,
        daily(2, "usage_export_older.csv"),
        [("2021-01-11 00:00", "6")],
        modified=89 * 86_400,
    )
    write_export(
        drop, daily(2, "usage_export_broken.csv"), [("", "7")], modified=92 * 86_400
    )
    write_export(
        drop,
        daily(2, run="2021-01-13"),
        [("2021-01-11 23:00", "8"), ("2021-01-12 00:00", "2")],
        modified=86_400,
    )
    assert run_stream() == [
        (1, "20210111.parquet", 5.0),
        (2, "20210111.parquet", 0.2),
        (2, "20210112.parquet", 2.0),
    ]
    assert report(spark, landing, "rejected_exports", METER_ID, "reason") == [
        (2, "no_timestamp")
    ]


def test_cli_loads_raw_files_into_rollups_and_lake(spark, space, drop, landing):
    write_export(drop, daily(1), TWO_DAYS)
    write_export(
        space.path("history"),
        "meter_id=1/all.csv",
        [*HISTORY, ("2021-01-11 00:00", "4")],
        modified=500,
    )
    avg_table = space.table("avg")
    sum_table = space.table("sum")
    landing_args = ["--landing", landing]
    staging_args = ["--staging", space.table("staging")]
    rollup_args = ["--avg-table", avg_table, "--sum-table", sum_table]
    date_args = ["--from-date", "10", "Jan", "2021", "--to-date", "11", "Jan", "2021"]

    cli.main(
        ["backfill", "--history", space.path("history"), *date_args, *landing_args]
    )
    cli.main(
        [
            "daily-ingest",
            "--run-date",
            str(TEST_RUN_DATE),
            "--drop",
            drop,
            *landing_args,
            *staging_args,
        ]
    )
    cli.main(["refresh-rollups", *staging_args, *rollup_args, "--all-meters"])
    rollup_rows = tuples(read_rollups(spark, avg_table, sum_table, ()))
    assert rollup_rows == [(on("2021-01-10"), 0.6, 1.2), (on("2021-01-11"), 1.45, 5.8)]

    cli.main(
        [
            "publish",
            *landing_args,
            "--lake",
            space.path("lake"),
            "--first-day",
            "2021-01-11",
        ]
    )
    assert tuples(lake_folder(space.path("lake")).read(spark), KWH) == [
        (None,),
        (0.2,),
        (0.4,),
        (1.2,),
    ]

    rebuild_args = [
        "rebuild",
        "--history",
        space.path("history"),
        "--drop",
        drop,
        *staging_args,
        *rollup_args,
    ]
    files_before = data_files(landing)
    with pytest.raises(FileExistsError, match="20210110-20210111"):
        cli.main([*rebuild_args, *landing_args])
    assert data_files(landing) == files_before
    for _ in range(2):
        cli.main([*rebuild_args, "--landing", space.path("rebuilt")])
        last_days = tuples(read_rollups(spark, avg_table, sum_table), DAY, "sum_kwh")[
            -2:
        ]
        assert last_days == [(on("2021-01-10"), 1.2), (on("2021-01-11"), 1.8)]
    assert tuples(space.read("staging").filter(f"{DAY} = '2021-01-11'"), KWH) == [
        (None,),
        (0.2,),
        (0.4,),
        (1.2,),
    ]


def test_unpartitioned_household_files_load_into_daily_series(
    spark, space, drop, landing
):
    write_export(drop, "download.csv", TWO_DAYS)
    write_export(space.path("history"), "all.csv", HISTORY[-2:])
    local(landing).mkdir()
    upload_table = arrow_table(
        f"{TIME} TIMESTAMP_NTZ, {KWH} DOUBLE", [("2021-01-09 10:00", 4.0)]
    )
    pq.write_table(upload_table, local(landing) / "20210109.parquet")
    date_args = ["--from-date", "10", "Jan", "2021", "--to-date", "10", "Jan", "2021"]
    household_args = ["--meter", str(HOUSEHOLD_METER_ID), "--landing", landing]

    cli.main(
        ["backfill", "--history", space.path("history"), *date_args, *household_args]
    )
    cli.main(
        [
            "daily-ingest",
            "--run-date",
            str(TEST_RUN_DATE),
            "--drop",
            drop,
            "--staging",
            space.table("staging"),
            *household_args,
        ]
    )

    series = tuples(
        daily_usage_series(space.read("staging")), "point_no", DAY, "sum_kwh"
    )
    assert series == [
        (1, on("2021-01-09"), 4.0),
        (2, on("2021-01-10"), 1.2),
        (3, on("2021-01-11"), 1.8),
    ]


def test_day_with_only_placeholders_is_audited_as_missing(spark, drop, landing):
    write_export(drop, daily(1), TWO_DAYS)
    write_export(
        drop,
        daily(2),
        [*TWO_DAYS[:2], *((f"2021-01-11 {hour:02}:00", "N/A") for hour in range(24))],
    )
    ingest.clean_daily(spark, drop, landing, TEST_RUN_DATE)
    assert report(spark, landing, "missing_days", METER_ID, "n_rows") == [(2, 24)]
