"""Test job reruns after a mid-commit failure, with changed input, and with out-of-order batches."""

import shutil
from itertools import permutations
from types import SimpleNamespace

import pytest

from meterworks.catalog import SHARED_MOUNT, require_shared_location
from meterworks.jobs import ingest, landing, revisions, rollups
from meterworks.schemas import ACCOUNT_ID, KWH, METER_ID, OBJECT_NAME, TIME
from meterworks.sinks.folders import PartitionedFolder, get_audit_path
from meterworks.sinks.tables import READINGS_BY_DAY, Table
from meterworks.sources.landing import scan_landing
from meterworks.streaming.exports import incremental_ingest
from tests.frames import (
    arrow_table,
    data_files,
    append_parquet_file,
    create_df,
    local,
    tuples,
)
from tests.test_bundles import TEST_RUN_DATE, write_bundle, line
from tests.test_ingest import HISTORY, RANGE, write_export
from tests.test_storage import LANDED, ROWS


def fail_after_partition_delete(monkeypatch, sink_class, partition_folder):
    """Make the next overwrite fail mid-commit, after deleting a partition but before moving in its replacement."""

    def failing_overwrite(self, df):
        monkeypatch.undo()
        shutil.rmtree(partition_folder)
        raise RuntimeError("stopped")

    monkeypatch.setattr(sink_class, "overwrite_partitions", failing_overwrite)


@pytest.mark.parametrize("next_job", ["retry", "reload"])
def test_failure_during_landing_commit_preserves_other_meters(
    spark, space, monkeypatch, next_job
):
    landing_dir = space.path("landing")
    incoming_df = create_df(spark, "landing_rows", [(3, *LANDED[2][1:])])
    landing.land_objects(create_df(spark, "landing_rows", LANDED), landing_dir)
    fail_after_partition_delete(
        monkeypatch, PartitionedFolder, local(landing_dir) / "object_group=day-20210102"
    )
    with pytest.raises(RuntimeError, match="stopped"):
        landing.land_objects(incoming_df, landing_dir)
    if next_job == "retry":
        landing.land_objects(incoming_df, landing_dir)
    landing.reload_staging(spark, landing_dir, space.table("staging"))
    assert tuples(space.read("staging"), METER_ID, KWH) == [
        (1, 1.0),
        (1, 2.0),
        (2, 3.0),
        (3, 3.0),
    ]


def test_failure_during_table_commit_causes_no_data_loss(spark, space, monkeypatch):
    table = Table(space.table("t"), READINGS_BY_DAY)
    incoming_df = create_df(spark, "readings", [(*ROWS[2][:3], 7.0)])
    table.replace(create_df(spark, "readings", ROWS))
    fail_after_partition_delete(
        monkeypatch, Table, local(max(table.read(spark).inputFiles())).parent
    )
    with pytest.raises(RuntimeError, match="stopped"):
        table.upsert(incoming_df, [METER_ID, TIME])
    table.upsert(incoming_df, [METER_ID, TIME])
    assert tuples(table.read(spark), KWH) == [(1.0,), (2.0,), (7.0,)]


def test_previous_table_is_restored_after_failure_between_renames(
    spark, space, monkeypatch
):
    table = Table(space.table("t"))
    readings_df = create_df(spark, "readings", ROWS)
    table.replace(readings_df)
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "_publish",
            lambda *_: spark.sql(
                f"ALTER TABLE {table.name} RENAME TO {table.name}__previous"
            ),
        )
        table.replace(readings_df.limit(1))
    # With a metastore there is no definition file to fall back on.
    local(space.path("tables/t.table.json")).unlink()
    assert table.read(spark).count() == 3
    table.replace(readings_df.limit(2))
    assert (table.read(spark).count(), space.read("t__previous").count()) == (2, 3)


def test_cluster_rejects_node_local_table_location():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.sql.warehouse.dir"):
        require_shared_location(
            cluster_session, "file:/home/jobs/spark-warehouse/staging"
        )
    assert (
        require_shared_location(cluster_session, "hdfs://store/staging")
        == "hdfs://store/staging"
    )
    cluster_session.conf[SHARED_MOUNT] = "true"
    assert (
        require_shared_location(cluster_session, "file:/mnt/staging")
        == "file:/mnt/staging"
    )


def test_objects_with_arbitrary_names_are_landed_and_replaced(spark, space):
    object_names = [
        "",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 300,
        "a/b=c%.parquet",
        "_hidden.parquet",
        "20210101.parquet\n",
    ]
    for kwh in (1.0, 2.0):
        rows = [(1, name, "2021-01-03", "2021-01-01", kwh) for name in object_names]
        landing.land_objects(
            create_df(spark, "landing_rows", rows), space.path("landing")
        )
        assert tuples(
            scan_landing(spark, space.path("landing")), OBJECT_NAME, KWH
        ) == sorted((name, kwh) for name in object_names)


def test_object_without_meter_id_is_rejected_and_not_staged(spark, space):
    landing_dir = space.path("landing")
    landing.land_objects(create_df(spark, "landing_rows", LANDED), landing_dir)
    append_parquet_file(
        landing_dir, arrow_table("landing_rows", [(None, *LANDED[0][1:])])
    )
    landing.reload_staging(spark, landing_dir, space.table("staging"))
    assert space.read("staging").count() == 3
    assert tuples(
        spark.read.parquet(get_audit_path(landing_dir, "rejected_objects")), "reason"
    ) == [("unattributed",)]


def test_backfill_rerun_matches_fresh_run(spark, space):
    history_dir = space.path("history")
    rerun_dir = space.path("rerun")
    for meter in (1, 2):
        write_export(history_dir, f"meter_id={meter}/a.csv", HISTORY)
    ingest.backfill(spark, history_dir, rerun_dir, *RANGE)
    write_export(
        history_dir, "meter_id=1/a (1).csv", [("2020-08-03", "5")], modified=2_000
    )
    for invalid_file in ("meter_id=2/a.csv", "meter_id=1/a (1).csv"):
        write_export(
            history_dir,
            invalid_file,
            [*HISTORY, ("2020-08-04", "junk")],
            modified=3_000,
        )
        fresh_dir = space.path(f"fresh {len(invalid_file)}")
        for folder in (rerun_dir, fresh_dir):
            ingest.backfill(spark, history_dir, folder, *RANGE)
        expected = [(1, 5.0)] if invalid_file == "meter_id=2/a.csv" else []
        assert [
            tuples(scan_landing(spark, folder), METER_ID, KWH)
            for folder in (rerun_dir, fresh_dir)
        ] == [expected] * 2


REVISIONS = [
    [
        (1, 1, "2021-01-01 00:00", 10.0, False, "2021-01-05"),
        (2, 2, "2021-01-02 00:00", 11.0, False, "2021-01-05"),
    ],
    [
        (3, 1, "2021-01-01 00:00", 20.0, False, "2021-01-06"),
        (4, 2, "2021-01-02 00:00", None, True, "2021-01-06"),
    ],
    [(5, 1, "2021-01-09 00:00", 30.0, False, "2021-01-10")],
]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::5])
def test_revisions_are_order_independent_and_persist_after_reload(spark, space, order):
    landing_dir = space.path("landing")
    table_names = [space.table(name) for name in ("staging", "avg", "sum")]
    meters_df = create_df(
        spark, "meters", [(meter, 70, *[None] * 5) for meter in (1, 2)]
    )
    landing.land_objects(create_df(spark, "landing_rows", LANDED), landing_dir)
    landing.reload_staging(spark, landing_dir, table_names[0], meters=meters_df)
    rollups.refresh_rollups(spark, *table_names)
    for batch_df in (
        create_df(spark, "reading_revisions", REVISIONS[index]) for index in order
    ):
        revisions.update_rollups(batch_df, *table_names)
        revisions.apply_revisions(batch_df, table_names[0])
    expected = [(1, 70, 2.0, None), (1, 70, 20.0, 3), (1, 70, 30.0, 5)]
    assert (
        tuples(space.read("staging"), METER_ID, ACCOUNT_ID, KWH, "revision_id")
        == expected
    )
    assert tuples(space.read("sum"), METER_ID, "sum_kwh") == [
        (1, 2.0),
        (1, 20.0),
        (1, 30.0),
    ]
    landing.reload_staging(spark, landing_dir, table_names[0], meters=meters_df)
    assert (
        tuples(space.read("staging"), METER_ID, ACCOUNT_ID, KWH, "revision_id")
        == expected
    )


def test_export_spanning_batches_is_landed_and_validated_as_a_whole(spark, space):
    def ingest_and_collect(*bundles):
        for records in bundles:
            write_bundle(
                space.path(
                    f"drop/run_date={TEST_RUN_DATE}/{records[0][1]}-{records[0][4]}.csv"
                ),
                records,
            )
        folders = space.path("drop"), space.path("landing")
        incremental_ingest(
            spark, *folders, space.stream_run(), 1, bundled=True
        ).awaitTermination()
        return tuples(scan_landing(spark, space.path("landing")), METER_ID, KWH)

    first_bundle = [
        line(1, 2, 1, kwh="2"),
        line(1, 1, 1, kwh="1"),
        line(2, 3, 1, kwh="4"),
    ]
    assert ingest_and_collect(first_bundle, [line(1, 2, 2, kwh="3")]) == [
        (1, 2.0),
        (1, 3.0),
        (2, 4.0),
    ]
    assert ingest_and_collect([line(1, 2, 3, time=""), line(2, 3, 2, time="")]) == [
        (1, 1.0)
    ]
    assert len(data_files(space.path("landing/object_group=day-20210111"))) == 1
