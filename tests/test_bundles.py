"""Tests for jobs that read bundles (files containing multiple exports). All personal data is synthetic."""

import csv
import gzip

import pytest
from pyspark.sql import functions as F

from meterworks import cli
from meterworks.jobs import ingest
from meterworks.schemas import (
    EXPORT_ID,
    KWH,
    KWH_HEADER,
    LINE_NO,
    METER_ID,
    OBJECT_NAME,
)
from meterworks.session import settings_in_force
from meterworks.sinks.folders import get_audit_path
from meterworks.sources.bundles import (
    DAILY_HEADER,
    PROVIDER_HEADER,
    group_bundles_by_layout,
    read_daily_bundles,
)
from meterworks.sources.landing import scan_landing
from meterworks.streaming.exports import incremental_ingest
from meterworks.streaming.runner import StreamRun
from tests.frames import local, on, tuples

TEST_RUN_DATE = on("2021-01-12")
PERSON = ("0001", 'Ann "Nan" Example', "1 Sample Road,\r\nNowhere")


def line(
    meter_id,
    export_id,
    line_no,
    time="2021-01-11 00:00",
    kwh="1",
    name="usage_export.csv",
):
    """Build a bundle record. Higher export IDs get later timestamps."""
    return (
        meter_id,
        export_id,
        name,
        f"2021-01-12 16:00:{export_id:02}",
        line_no,
        *PERSON,
        time,
        kwh,
    )


def with_single_line_address(record):
    return *record[:7], "1 Sample Road", *record[8:]


def write_bundle(path, records, header=DAILY_HEADER, reverse_columns=False):
    local(path).parent.mkdir(parents=True, exist_ok=True)
    with local(path).open("w", newline="") as file:
        csv.writer(file).writerows(
            record[::-1] if reverse_columns else record for record in (header, *records)
        )


@pytest.fixture
def run_folder(space):
    return space.path(f"drop/run_date={TEST_RUN_DATE}")


def collect_landed_rows(spark, space):
    return tuples(
        scan_landing(spark, space.path("landing")), METER_ID, OBJECT_NAME, KWH
    )


@pytest.mark.parametrize("reverse_columns", [False, True])
def test_export_spanning_bundles_is_validated_as_a_unit(
    spark, space, run_folder, reverse_columns
):
    first_bundle = [
        line(1, 1, 1, kwh="9"),
        line(1, 2, 1, kwh=" 0.5 "),
        line(2, 3, 1),
        line(3, 4, 1),
        line("", 5, 1),
    ]
    second_bundle = [
        line(1, 2, 2, "2021-01-10 junk"),
        line(1, 2, 3, kwh="N/A"),
        line(1, 6, 1, name="billing.csv"),
        line(2, 3, 2, time=""),
        line(3, 7, "", time="", kwh=""),
    ]
    for name, records in (("a", first_bundle), ("b", second_bundle)):
        write_bundle(
            f"{run_folder}/{name}.csv", records, reverse_columns=reverse_columns
        )
    write_bundle(
        space.path("drop/run_date=2021-01-13/a.csv"),
        [line(4, 8, 1, "2021-01-12 00:00")],
    )

    ingest.clean_daily(
        spark, space.path("drop"), space.path("landing"), TEST_RUN_DATE, bundled=True
    )

    assert collect_landed_rows(spark, space) == [
        (1, "20210111.parquet", None),
        (1, "20210111.parquet", 0.5),
    ]
    rejected_df = spark.read.parquet(
        get_audit_path(space.path("landing"), "rejected_exports")
    )
    assert tuples(rejected_df, EXPORT_ID, "reason") == [
        (3, "no_timestamp"),
        (5, "absent_label: meter_id"),
    ]


def test_raises_when_no_bundles_are_found(spark, space, run_folder):
    write_bundle(f"{run_folder}/a.csv.download", [line(1, 1, 1)])
    with pytest.raises(FileNotFoundError, match=f"run_date={TEST_RUN_DATE}"):
        ingest.clean_daily(
            spark,
            space.path("drop"),
            space.path("landing"),
            TEST_RUN_DATE,
            bundled=True,
        )
    with pytest.raises(FileNotFoundError, match=f"run_date={TEST_RUN_DATE}"):
        read_daily_bundles(spark, space.path("drop"), TEST_RUN_DATE)


def test_loads_mixed_headers_and_rejects_bundles_with_missing_columns(
    spark, space, run_folder
):
    write_bundle(f"{run_folder}/a.csv", [line(1, 1, 1, kwh="1")])
    write_bundle(f"{run_folder}/a [again] 100%.csv", [line(1, 1, 2, kwh="1.5")])
    write_bundle(
        f"{run_folder}/reversed.csv", [line(2, 2, 1, kwh="2")], reverse_columns=True
    )
    wide_records = [("0001", *with_single_line_address(line(3, 3, 1, kwh="3")), "9")]
    write_bundle(
        f"{run_folder}/wider.csv",
        wide_records,
        header=("Note, quoted", *DAILY_HEADER, KWH_HEADER),
    )
    for meter_id, prefix in ((4, "\ufeff"), (5, "\r\n\n")):
        write_bundle(
            path := f"{run_folder}/{meter_id}.csv",
            [with_single_line_address(line(meter_id, meter_id, 1, kwh=meter_id))],
        )
        local(path).write_bytes(prefix.encode() + local(path).read_bytes())
    write_bundle(
        f"{run_folder}/no kwh.csv", [line(6, 6, 1)[:-1]], header=DAILY_HEADER[:-1]
    )
    local(f"{run_folder}/error.csv").write_text(f"<html>\n{','.join(DAILY_HEADER)}\n")

    ingest.clean_daily(
        spark, space.path("drop"), space.path("landing"), TEST_RUN_DATE, bundled=True
    )

    assert [row[::2] for row in collect_landed_rows(spark, space)] == [
        (1, 1.0),
        (1, 1.5),
        (2, 2.0),
        (3, 3.0),
        (4, 4.0),
        (5, 5.0),
    ]
    rejected = dict(
        tuples(
            spark.read.parquet(
                get_audit_path(space.path("landing"), "rejected_exports")
            ),
            METER_ID,
            "reason",
        )
    )
    assert rejected.pop(None).startswith("absent_column: meter_id") and rejected == {
        6: f"absent_column: {KWH_HEADER}"
    }
    layouts = group_bundles_by_layout(spark, [run_folder], [METER_ID, KWH_HEADER])
    assert sorted(map(len, layouts.values())) == [1, 1, 1, 1, 2, 2]


def test_stream_can_start_before_first_bundle_arrives(spark, space, run_folder):
    def start_stream(config):
        return incremental_ingest(
            spark, space.path("drop"), space.path("landing"), config, bundled=True
        )

    local(space.path("drop")).mkdir()
    query = start_stream(StreamRun(space.path("checkpoint"), interval="1 second"))
    try:
        write_bundle(
            space.path("incoming.csv"), [line(1, 2, 1, kwh="2"), line(2, 3, 1, kwh="3")]
        )
        local(run_folder).mkdir()
        local(f"{run_folder}/a.csv").hardlink_to(local(space.path("incoming.csv")))
        query.processAllAvailable()
    finally:
        query.stop()
    write_bundle(
        f"{run_folder}/b.csv", [line(1, 1, 1, kwh="1"), line(2, 4, 1, kwh="4")]
    )
    start_stream(space.stream_run()).awaitTermination()
    assert collect_landed_rows(spark, space) == [
        (1, "20210111.parquet", 2.0),
        (2, "20210111.parquet", 4.0),
    ]


def test_cli_backfills_and_merges_bundles(spark, space, run_folder):
    history = [
        (1, 1, *PERSON, "2020-08-03", "1"),
        (2, 1, *PERSON, "2020-08-03", "2"),
        (2, 2, *PERSON, "soon", "3"),
    ]
    write_bundle(
        space.path("history/a.csv"),
        history,
        header=(METER_ID, LINE_NO, *PROVIDER_HEADER),
    )
    date_args = ["--from-date", "3", "Aug", "2020", "--to-date", "4", "Aug", "2020"]
    cli.main(
        [
            "backfill",
            *date_args,
            "--history",
            space.path("history"),
            "--bundled",
            "--landing",
            space.path("landing"),
        ]
    )
    assert collect_landed_rows(spark, space) == [(1, "20200803-20200804.parquet", 1.0)]

    write_bundle(
        f"{run_folder}/a.csv",
        [line(1, 1, 1, kwh="1"), line(1, 2, 1, kwh="2"), line(1, 3, 1, kwh="N/A")],
    )
    cli.main(
        [
            "merge-exports",
            "--drop",
            space.path("drop"),
            "--bundled",
            "--table",
            space.table("merged"),
        ]
    )
    assert tuples(space.read("merged"), EXPORT_ID, KWH) == [(2, 2.0)]


def test_large_bundle_is_split_into_partitions_unless_multiline(
    spark, space, run_folder
):
    write_bundle(
        f"{run_folder}/a.csv",
        [with_single_line_address(line(1, 1, n)) for n in range(5_000)],
    )
    write_bundle(f"{run_folder}/b.csv", [line(2, 2, n) for n in range(5_000)])
    with settings_in_force(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        lines_df = read_daily_bundles(spark, space.path("drop")).withColumn(
            "task", F.spark_partition_id()
        )
        (_, n_rows, n_partitions), multiline_stats = tuples(
            lines_df.groupBy(METER_ID).agg(F.count(LINE_NO), F.count_distinct("task"))
        )
    assert n_rows == 5_000 and n_partitions > 3 and multiline_stats == (2, 5_000, 1)


def test_reads_gzipped_and_uncompressed_bundles_together(spark, space, run_folder):
    write_bundle(f"{run_folder}/plain.csv", [line(1, 1, 1)])
    for name, record in {
        "a": line(2, 2, 1, kwh="2"),
        "b": with_single_line_address(line(3, 3, 1, kwh="3")),
    }.items():
        write_bundle(space.path(name), [record])
        local(f"{run_folder}/{name}.csv.gz").write_bytes(
            gzip.compress(local(space.path(name)).read_bytes())
        )
    ingest.clean_daily(spark, space.path("drop"), space.path("landing"), bundled=True)
    assert collect_landed_rows(spark, space) == [
        (meter_id, "20210111.parquet", float(meter_id)) for meter_id in (1, 2, 3)
    ]
