"""Test a landing folder shared with external writers. The corrupt files are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterworks import cli
from meterworks.jobs import ingest, landing
from meterworks.schemas import (
    ACCOUNT_ID,
    KWH,
    LANDING_SCHEMA,
    METER_ID,
    OBJECT_NAME,
    TIME,
)
from meterworks.session import settings_in_force
from meterworks.sinks.folders import METER_BUCKETS
from meterworks.sources.footers import check_footers
from meterworks.sources.landing import LandingFiles, scan_landing
from tests.frames import arrow_table, at, data_files, create_df, local, tuples
from tests.test_ingest import HISTORY, RANGE, TEST_RUN_DATE, write_export, report

# This time falls in the session time zone's DST gap, so any conversion through that zone would change it.
DST_GAP_TIME = at("2021-03-14 02:30")


def upload(folder, name, kwh=1.0, time=DST_GAP_TIME, columns=None, **options):
    """Write a Parquet file with one reading. ``columns`` overrides or adds columns; a None value drops the column."""
    merged_columns = {
        TIME: pa.array([time], pa.timestamp("us")),
        KWH: pa.array([kwh]),
        **(columns or {}),
    }
    table = pa.table(
        {
            column: values
            for column, values in merged_columns.items()
            if values is not None
        }
    )
    path = local(folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path, **options)
    return path


@pytest.fixture
def folder(space):
    return space.path("landing")


def land_reading(spark, folder, meter, object_name, kwh):
    landing.land_objects(
        create_df(
            spark,
            "landing_rows",
            [(meter, object_name, "2021-01-03", DST_GAP_TIME, kwh)],
        ),
        folder,
    )


def test_stages_each_reading_once_with_unrelated_files_history_and_reingested_day(
    spark, space, folder
):
    hour = at("2021-01-11 00:00")
    upload(folder, "history.parquet", 5.0, at("2020-12-01 00:00"))
    upload(folder, "20210111.parquet", 1.0, hour)
    upload(folder, "meter_id=7/20210111.parquet", 7.0, hour)
    upload(folder, "20210110.parquet", 8.0, None)
    upload(folder, "20210112.parquet.tmp", 9.0)
    upload(folder, "20210109.PARQUET", 9.0)
    upload(folder, "20210108.parquet", "9")
    (local(folder) / "notes.txt").write_text("not Parquet")
    original_contents = {path: path.read_bytes() for path in local(folder).rglob("*.*")}

    for kwh in (2.0, 3.0):
        write_export(space.path("drop"), "download.csv", [("2021-01-11 00:00", kwh)])
        ingest.daily_ingest(
            spark,
            TEST_RUN_DATE,
            space.path("drop"),
            folder,
            space.table("staging"),
            meter_id=0,
        )
        assert tuples(space.read("staging"), METER_ID, KWH) == [
            (0, kwh),
            (0, 5.0),
            (7, 7.0),
        ]
    assert {path: path.read_bytes() for path in original_contents} == original_contents

    wrong_type = f"wrong_type: {KWH} is string"
    assert report(spark, folder, "unreadable_files", "file", "reason") == [
        ("20210108.parquet", wrong_type)
    ]
    cli.main(["audit-landing", "--landing", folder, "--output", space.path("audit")])
    assert tuples(spark.read.parquet(space.path("audit"))) == [
        ("20210108.parquet", "unreadable", wrong_type, 0, 0, 0),
        ("20210109.PARQUET", "ignored", "other_name", 0, 0, 0),
        ("20210110.parquet", "read", None, 0, 1, 0),
        ("20210111.parquet", "read", None, 1, 0, 0),
        ("20210112.parquet.tmp", "ignored", "other_name", 0, 0, 0),
        ("history.parquet", "read", None, 0, 0, 1),
        ("meter_id=7/20210111.parquet", "read", None, 0, 0, 1),
        ("notes.txt", "ignored", "other_name", 0, 0, 0),
    ]


def test_upload_with_any_name_loads_until_superseded_by_landed_object(spark, space):
    folder = space.path("a b+c%20.parquet")
    names = ["x.parquet", "my history+(1) 100%41.parquet", "[a]{b,c}*.parquet"]
    for name in names:
        upload(folder, name)
    for part in ("part-0.parquet", "part-1.parquet"):
        upload(folder, f"2021/meter_id=-4/20210101.parquet/{part}")
    multipart_rows = [(-4, "20210101.parquet", 1.0)] * 2
    assert tuples(
        scan_landing(spark, folder, 9), METER_ID, OBJECT_NAME, KWH
    ) == multipart_rows + sorted((9, n, 1.0) for n in names)

    rows = [
        (9, name, "2000-01-01", DST_GAP_TIME, 2.0)
        for name in [*names, "20210101.parquet"]
    ]
    landing.land_objects(create_df(spark, "landing_rows", rows), folder)
    assert (
        tuples(scan_landing(spark, folder, 9), METER_ID, KWH)
        == [(-4, 1.0)] * 2 + [(9, 2.0)] * 4
    )
    to_delete_df = create_df(spark, "landing_rows", rows[:1])
    landing.land_objects(to_delete_df.limit(0), folder, replacing=to_delete_df)
    assert tuples(
        scan_landing(spark, folder, 9).filter(F.col(OBJECT_NAME) == names[0]), KWH
    ) == [(1.0,)]


def test_landed_object_supersedes_only_matching_rows_in_multi_object_file(
    spark, folder
):
    # This also matches the layout of a folder written without buckets.
    (unbucketed_dir := local(folder) / "object_group=day-20210101").mkdir(parents=True)
    rows = [
        (meter, "20210101.parquet", "2030-01-01", DST_GAP_TIME, 1.0) for meter in (1, 2)
    ]
    pq.write_table(arrow_table("landing_rows", rows), unbucketed_dir / "part-0.parquet")
    for kwh in (2.0, 3.0):
        land_reading(spark, folder, 2, "20210101.parquet", kwh)
    assert tuples(scan_landing(spark, folder), METER_ID, KWH) == [(1, 1.0), (2, 3.0)]


def corrupt_data_pages(path):
    """Overwrite the start of the data pages but keep the footer intact, so that only a data scan fails."""
    content = path.read_bytes()
    path.write_bytes(content[:4] + b"\xff" * 40 + content[44:])


def test_superseded_uploads_without_optional_columns_are_pruned_without_join(
    spark, folder
):
    corrupt_data_pages(upload(folder, "meter_id=1/20210101.parquet"))
    corrupt_data_pages(upload(folder, "meter_id=1/history.parquet", 1))
    upload(folder, "meter_id=2/20210101.parquet", 2.0)
    upload(folder, "meter_id=1/20210102.parquet", 3)
    land_reading(spark, folder, 1, "20210101.parquet", 4.0)
    land_reading(spark, folder, 1, "history.parquet", 5.0)

    landing_df = scan_landing(spark, folder)
    assert tuples(landing_df, METER_ID, TIME, KWH) == [
        (1, DST_GAP_TIME, 3),
        (1, DST_GAP_TIME, 4),
        (1, DST_GAP_TIME, 5),
        (2, DST_GAP_TIME, 2),
    ]
    plan = landing_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_key_lookup_reads_only_partitions_matching_uploaded_names(spark, folder):
    upload(folder, "meter_id=1/20210101.parquet", 1.0)
    upload(folder, "20210101.parquet", 2.0, columns={METER_ID: [1]})
    upload(
        folder,
        "many.parquet",
        3.0,
        columns={METER_ID: [2], OBJECT_NAME: ["20210102.parquet"]},
    )
    daily_rows = [
        (1, f"2021010{day}.parquet", "2021-01-04", DST_GAP_TIME, 9.0)
        for day in (1, 2, 3)
    ]
    landing.land_objects(create_df(spark, "landing_rows", daily_rows), folder)
    assert tuples(scan_landing(spark, folder), METER_ID, KWH) == [(1, 9.0)] * 3 + [
        (2, 3.0)
    ]

    (unrelated_file,) = data_files(f"{folder}/object_group=day-20210103")
    unrelated_file.write_bytes(b"spoiled")
    uploaded_df = LandingFiles(spark, folder).uploaded_rows()
    assert tuples(uploaded_df, KWH, "superseded") == [
        (1.0, True),
        (2.0, True),
        (3.0, False),
    ]


def test_null_has_optional_in_cached_footer_check_is_not_treated_as_false(
    spark, folder
):
    upload(folder, "20210101.parquet", 1.0, columns={METER_ID: [1]})
    land_reading(spark, folder, 1, "20210101.parquet", 2.0)
    cached_checks_df = (
        LandingFiles(spark, folder)
        .newly_passed()
        .withColumn("has_optional", F.lit(None).cast("boolean"))
    )
    assert tuples(
        LandingFiles(spark, folder, passed=cached_checks_df).rows(), METER_ID, KWH
    ) == [(1, 2.0)]


def test_multipart_upload_is_staged_only_if_all_parts_are_readable(
    spark, space, folder
):
    def reload_and_get_kwh():
        landing.reload_staging(spark, folder, space.table("staging"))
        return [kwh for (kwh,) in tuples(space.read("staging"), KWH)]

    upload(folder, "20210101.parquet/part-0.parquet", 1.0)
    upload(folder, "20210101.parquet/part-1.parquet").write_bytes(b"PAR1")
    upload(folder, "meter_id=7/20210101.parquet/part-0.parquet", 7.0)
    assert reload_and_get_kwh() == [7.0]
    assert report(spark, folder, "unreadable_files", "file", "reason") == [
        ("20210101.parquet/part-0.parquet", "other_part_unreadable"),
        ("20210101.parquet/part-1.parquet", "no_footer"),
    ]
    upload(folder, "20210101.parquet/part-1.parquet", 2.0)
    assert reload_and_get_kwh() == [1.0, 2.0, 7.0]


def test_partition_values_inside_landing_folder_override_parent_path(spark, space):
    folder = space.path("meter_bucket=3/meter_id=5/landing")
    upload(folder, "20210101.parquet", 1.0)
    upload(folder, "meter_id=7/20210101.parquet", 2.0)
    upload(folder, "meter_id=8/20210101.parquet", 3.0)
    upload(folder, "text.parquet", "4")
    land_reading(spark, folder, 8, "20210101.parquet", 5.0)
    assert tuples(scan_landing(spark, folder), METER_ID, KWH) == [
        (5, 1.0),
        (7, 2.0),
        (8, 5.0),
    ]


def test_invalid_files_are_reported_with_reason_and_valid_files_load(spark, folder):
    def make_time_column(*type_args):
        return {TIME: pa.array([DST_GAP_TIME], pa.timestamp(*type_args))}

    upload(folder, "millis.parquet", 1.0, columns=make_time_column("ms"))
    upload(folder, "utc.parquet", 2.0, columns=make_time_column("us", "UTC"))
    upload(folder, "int96.parquet", 3.0, use_deprecated_int96_timestamps=True)
    upload(folder, "whole numbers.parquet", 4)
    upload(
        folder,
        "small.parquet",
        columns={KWH: pa.array([5], pa.int16()), METER_ID: pa.array([0], pa.int32())},
    )
    upload(
        folder,
        "float.parquet",
        columns={KWH: None, KWH.upper(): pa.array([6.5], pa.float32()), "x": [[1]]},
    )
    upload(folder, "all missing.parquet", None)
    upload(folder, "text.parquet", "1.0")
    upload(folder, "nanos.parquet", columns=make_time_column("ns"))
    upload(folder, "numbers.parquet", [1.0], columns={TIME: [1]})
    upload(folder, "text meter.parquet", columns={METER_ID: ["7"]})
    upload(folder, "other columns.parquet", columns={TIME: None, KWH: None, "x": [1]})
    valid_bytes = upload(folder, "sub/cut off.parquet").read_bytes()
    corrupt_files = {
        "sub/cut off": valid_bytes[:-9],
        "empty": b"",
        "tiny": b"PAR1",
        "no start": valid_bytes[-30:],
    }
    corrupt_files |= {
        "garbled": valid_bytes[:-200] + bytes(192) + valid_bytes[-8:],
        "huge footer": valid_bytes[:-8] + b"\xff" * 4 + b"PAR1",
    }
    for name, content in corrupt_files.items():
        (local(folder) / f"{name}.parquet").write_bytes(content)

    files = LandingFiles(spark, folder)
    assert tuples(files.rows(), METER_ID, TIME, KWH) == [
        (0, DST_GAP_TIME, kwh) for kwh in (None, 1, 2, 3, 4, 5, 6.5)
    ]
    assert dict(tuples(files.unreadable_files())) == {
        "text.parquet": f"wrong_type: {KWH} is string",
        "nanos.parquet": f"wrong_type: {TIME} is timestamp in nanoseconds",
        "numbers.parquet": f"wrong_type: {TIME} is int64, {KWH} is nested",
        "text meter.parquet": f"wrong_type: {METER_ID} is string",
        "other columns.parquet": f"absent_column: {TIME}, {KWH}",
        **{f"{name}.parquet": "no_footer" for name in corrupt_files},
    }
    binary_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    full_read_results, footer_read_results = (
        tuples(check_footers(binary_df, LANDING_SCHEMA, [TIME], limit))
        for limit in (1 << 20, 0)
    )
    assert full_read_results == footer_read_results


def test_reload_reads_footers_only_for_new_changed_and_rejected_uploads(
    spark, space, folder, monkeypatch
):
    checked_files = []

    def check_footers_spy(files_df, *args):
        results_df = check_footers(files_df, *args)
        checked_files.extend(local(path).stem for path, *_ in tuples(results_df))
        return results_df

    def reload_and_track_checks():
        checked_files.clear()
        landing.reload_staging(spark, folder, space.table("staging"))
        return checked_files, [kwh for (kwh,) in tuples(space.read("staging"), KWH)]

    monkeypatch.setattr("meterworks.sources.landing.check_footers", check_footers_spy)
    for name, kwh in {"a": 1.0, "b": 2, "c": "3"}.items():
        upload(folder, f"{name}.parquet", kwh)
    assert reload_and_track_checks() == (["a", "b", "c"], [1, 2])
    upload(folder, "d.parquet", 4.0)
    upload(folder, "a.parquet", "1")
    assert reload_and_track_checks() == (["a", "c", "d"], [2, 4])
    upload(folder, "a.parquet", 5)
    upload(folder, "c.parquet", 3.0)
    assert reload_and_track_checks() == (["a", "c"], [2, 3, 4, 5])
    assert reload_and_track_checks() == ([], [2, 3, 4, 5])


def test_single_meter_rerun_rewrites_only_its_bucket_and_preserves_other_rejections(
    spark, space, folder
):
    for meter in range(30):
        write_export(
            space.path("all"),
            f"meter_id={meter}/a.csv",
            HISTORY[1:2] if meter > 1 else [("junk", "1")],
        )
    with settings_in_force(spark, {METER_BUCKETS: "4"}):
        ingest.backfill(spark, space.path("all"), folder, *RANGE)
    files_before = data_files(folder)
    assert {path.parent.name for path in files_before} == {
        f"meter_bucket={n}-of-4" for n in range(4)
    }

    write_export(space.path("one"), "meter_id=1/a.csv", [("2020-08-03", "5")])
    ingest.backfill(spark, space.path("one"), folder, *RANGE)
    assert len({path.parent for path in files_before ^ data_files(folder)}) == 1
    assert tuples(scan_landing(spark, folder), METER_ID, KWH) == [
        (1, 5.0),
        *((meter, 1.0) for meter in range(2, 30)),
    ]
    assert report(spark, folder, "rejected_histories", METER_ID, "reason") == [
        (0, "bad_timestamp")
    ]


def test_account_ids_are_preserved_without_meters_table_and_null_when_unmatched(
    spark, space, folder
):
    def reload_and_get_accounts(*meter_accounts):
        meters_df = (
            create_df(spark, "meter_id BIGINT, account_id BIGINT", meter_accounts)
            if meter_accounts
            else None
        )
        landing.reload_staging(spark, folder, space.table("staging"), meters=meters_df)
        return tuples(space.read("staging"), METER_ID, ACCOUNT_ID)

    land_reading(spark, folder, 7, "20210314.parquet", 1.0)
    assert reload_and_get_accounts() == [(7, None)]
    assert reload_and_get_accounts((7, 99)) == reload_and_get_accounts() == [(7, 99)]
    assert reload_and_get_accounts((8, 99)) == [(7, None)]
