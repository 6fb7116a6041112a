"""Test that jobs sharing a drop folder read each file only once. All personal data in the files is synthetic."""

import datetime
import os

import pyarrow.parquet as pq
import pytest

from meterworks import cli
from meterworks.jobs import ingest
from meterworks.jobs.ledger import CAUGHT_UP, PARSED, Ledger
from meterworks.schemas import KWH, METER_ID, RUN_DATE
from meterworks.session import settings_in_force
from meterworks.sinks.folders import daily_runs
from meterworks.sources.drop_folder import Household
from meterworks.sources.landing import scan_landing
from meterworks.streaming.exports import incremental_ingest
from tests.frames import data_files, local, on, tuples
from tests.test_bundles import write_bundle, line, with_single_line_address
from tests.test_ingest import HOLDER, TEST_RUN_DATE, daily, write_export, report

HOUR = "2021-01-11 00:00"
NEXT_HOUR = "2021-01-12 00:00"
NEXT_RUN = "2021-01-13"


@pytest.fixture
def folders(space):
    return space.path("drop"), space.path("landing")


def collect_landed_rows(spark, folders):
    return tuples(scan_landing(spark, folders[1]), METER_ID, KWH)


def corrupt_preserving_metadata(path):
    """Corrupt an export so that it is rejected if read again, preserving the file's size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(path.read_bytes().replace(b" 00:00", b" 99:99"))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_catch_up_rerun_skips_processed_files_and_partitions(spark, space, folders):
    drop_dir, landing_dir = folders
    processed_file = write_export(
        drop_dir, daily(1, "usage_export [1] {a,b} 5%+.csv"), [(HOUR, "1")]
    )
    write_export(drop_dir, daily(2), [("", "2")])
    assert ingest.land_pending_runs(spark, *folders) == 2
    first_day_files = data_files(f"{landing_dir}/object_group=day-20210111")

    corrupt_preserving_metadata(processed_file)
    assert ingest.land_pending_runs(spark, *folders) == 0
    write_export(drop_dir, daily(1, run=NEXT_RUN), [(NEXT_HOUR, "3")])
    assert ingest.land_pending_runs(spark, *folders) == 1
    assert collect_landed_rows(spark, folders) == [
        (1, 1.0),
        (1, 3.0),
    ] and first_day_files < data_files(landing_dir)
    assert report(spark, landing_dir, "rejected_exports", METER_ID, "reason") == [
        (2, "no_timestamp")
    ]
    assert not any(
        HOLDER in str(pq.ParquetFile(path).read().to_pylist())
        for path in local(landing_dir).rglob("*.parquet")
    )
    cli.main(["ledger", "--landing", landing_dir, "--output", space.path("entries")])
    assert (
        tuples(spark.read.parquet(space.path("entries")), "step")
        == [(CAUGHT_UP,)] * 3 + [(PARSED,)] * 3
    )


def test_modified_file_is_reprocessed_and_deleted_file_data_is_retained(spark, folders):
    write_export(folders[0], daily(1), [(HOUR, "1"), (HOUR, "1")])
    latest_file = write_export(folders[0], daily(2), [(HOUR, "2")], modified=2_000)
    ingest.land_pending_runs(spark, *folders)

    write_export(folders[0], daily(1), [(HOUR, "5")])
    latest_file.unlink()
    write_export(
        folders[0], daily(2, "usage_export_late.csv"), [(HOUR, "9")], modified=1_000
    )
    ingest.land_pending_runs(spark, *folders)
    assert collect_landed_rows(spark, folders) == [(1, 5.0), (2, 2.0)]


def test_daily_streaming_and_catch_up_jobs_share_files_but_apply_own_rules(
    spark, space, folders
):
    valid_files = write_export(folders[0], daily(1), [(HOUR, "1")]), write_export(
        folders[0], daily(2), [(HOUR, "2")]
    )
    write_export(
        folders[0], daily(2, "usage_export_2.csv"), [("", "9")], modified=2_000
    )
    ingest.clean_daily(spark, *folders, TEST_RUN_DATE)
    assert collect_landed_rows(spark, folders) == [(1, 1.0)]

    for path in valid_files:
        corrupt_preserving_metadata(path)
    incremental_ingest(spark, *folders, space.stream_run()).awaitTermination()
    assert collect_landed_rows(spark, folders) == [(1, 1.0), (2, 2.0)]
    ingest.land_pending_runs(spark, *folders)
    assert collect_landed_rows(spark, folders) == [(1, 1.0)]


def download(folders, name, hour, kwh, arrived_at):
    return write_export(
        folders[0],
        name,
        [(hour, kwh)],
        modified=datetime.datetime.fromisoformat(arrived_at).timestamp(),
    )


def test_household_downloads_are_ingested_once_by_local_arrival_date(
    spark, space, folders
):
    common_args = [
        "--drop",
        folders[0],
        "--landing",
        folders[1],
        "--meter",
        "7",
        "--time-zone",
        "Asia/Tokyo",
    ]
    table_args = [
        arg
        for name in ("staging", "avg-table", "sum-table")
        for arg in (f"--{name}", space.table(name[:3]))
    ]
    first_file = download(folders, "download.csv", HOUR, "1", "2021-01-12 00:30+09:00")
    download(folders, "download.csv.part", HOUR, "9", "2021-01-12 08:00+09:00")
    cli.main(
        ["incremental-ingest", *common_args, "--checkpoint", space.path("checkpoint")]
    )
    assert collect_landed_rows(spark, folders) == [(7, 1.0)]

    corrupt_preserving_metadata(first_file)
    download(
        folders,
        f"run_date={NEXT_RUN}/late.csv",
        NEXT_HOUR,
        "2",
        "2021-02-01 12:00+09:00",
    )
    cli.main(["catch-up", *common_args, *table_args])
    assert tuples(space.read("sum"), METER_ID, "sum_kwh") == [(7, 1.0), (7, 2.0)]
    assert (
        ingest.land_pending_runs(spark, *folders, household=Household(7, "Asia/Tokyo"))
        == 0
    )


def test_download_overwritten_on_later_day_is_treated_as_new_export(spark, folders):
    def catch_up_and_collect():
        ingest.land_pending_runs(spark, *folders, household=Household())
        return collect_landed_rows(spark, folders)

    download(folders, "download.csv", HOUR, "1", "2021-01-12 16:00+00:00")
    assert catch_up_and_collect() == [(0, 1.0)]
    arrived_at = datetime.datetime.fromisoformat("2021-01-13 16:00+00:00").timestamp()
    write_export(
        folders[0], "download.csv", [(NEXT_HOUR, "2"), ("", "2")], modified=arrived_at
    )
    download(folders, "older.csv", HOUR, "9", "2021-01-12 08:00+00:00")
    assert catch_up_and_collect() == [(0, 1.0)]
    assert tuples(daily_runs(folders[1]).read(spark), RUN_DATE, "status") == [
        (TEST_RUN_DATE, "ok"),
        (on(NEXT_RUN), "rejected"),
    ]
    with pytest.raises(ValueError, match="either bundles or"):
        ingest.land_pending_runs(spark, *folders, bundled=True, household=Household())


@pytest.mark.parametrize("stopped_before", [PARSED, CAUGHT_UP])
def test_failure_before_ledger_write_causes_no_data_loss_or_duplicates(
    spark, folders, monkeypatch, stopped_before
):
    original_enter = Ledger.enter

    def failing_enter(self, files, step, *args):
        if step == stopped_before:
            monkeypatch.undo()
            raise RuntimeError("stopped")
        original_enter(self, files, step, *args)

    write_export(folders[0], daily(1), [(HOUR, "1"), (HOUR, "1")])
    write_export(folders[0], daily(2), [("", "1")])
    monkeypatch.setattr(Ledger, "enter", failing_enter)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.land_pending_runs(spark, *folders)
    assert ingest.land_pending_runs(spark, *folders) == 2
    assert collect_landed_rows(spark, folders) == [(1, 1.0)] * 2 and report(
        spark, folders[1], "rejected_exports", METER_ID
    ) == [(2,)]


def test_later_bundles_complete_export_without_duplicates(spark, folders):
    run_folder = f"{folders[0]}/run_date={TEST_RUN_DATE}"
    write_bundle(
        f"{run_folder}/a.csv",
        [line(1, 1, 1, kwh="1"), line(1, 1, 2, kwh="2"), line(2, 2, 1), line(3, 3, 1)],
    )
    ingest.land_pending_runs(spark, *folders, bundled=True)
    late_records = [
        line(1, 1, 2, kwh="2.5"),
        line(1, 1, 3, kwh="3"),
        line(2, 2, 2, time=""),
        line(4, 4, 1, name="bill.csv"),
    ]
    write_bundle(f"{run_folder}/b.csv", late_records, reverse_columns=True)
    ingest.land_pending_runs(spark, *folders, bundled=True)
    assert collect_landed_rows(spark, folders) == [
        (1, 1.0),
        (1, 2.5),
        (1, 3.0),
        (3, 1.0),
    ]
    statuses = tuples(daily_runs(folders[1]).read(spark), METER_ID, "status", "n_rows")
    assert statuses == [
        (1, "ok", 3),
        (2, "rejected", 1),
        (3, "ok", 1),
        (4, "no_export", 0),
    ]


def test_stream_splits_large_bundle_unless_it_has_multiline_records(
    spark, space, folders
):
    write_bundle(
        f"{folders[0]}/run_date={TEST_RUN_DATE}/a.csv",
        [with_single_line_address(line(1, 1, n)) for n in range(5_000)],
    )
    write_bundle(
        f"{folders[0]}/run_date={TEST_RUN_DATE}/b.csv",
        [line(2, 2, n) for n in range(5_000)],
    )
    with settings_in_force(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        incremental_ingest(
            spark, *folders, space.stream_run(), bundled=True
        ).awaitTermination()
    meter_per_task = [
        pq.ParquetFile(path).read()[METER_ID][0].as_py()
        for path in data_files(f"{folders[1]}/_ledger/lines")
    ]
    assert meter_per_task.count(1) > 3 and meter_per_task.count(2) == 1
    assert (
        collect_landed_rows(spark, folders) == [(1, 1.0)] * 5_000 + [(2, 1.0)] * 5_000
    )


@pytest.mark.parametrize("bundled", [False, True])
def test_outage_is_audited_before_run_fails(spark, folders, bundled):
    if bundled:
        write_bundle(
            f"{folders[0]}/run_date={TEST_RUN_DATE}/a.csv",
            [line(1, 1, 1, name="error.html")],
        )
    else:
        write_export(folders[0], daily(1, "error.html"), [])
    with pytest.raises(FileNotFoundError, match=f"run_date={TEST_RUN_DATE}"):
        ingest.clean_daily(spark, *folders, TEST_RUN_DATE, bundled=bundled)
    assert tuples(daily_runs(folders[1]).read(spark), METER_ID, "status") == [
        (1, "no_export")
    ]
