"""Storage tests for idempotent reruns, partition-scoped updates and preserving existing data on failure."""

import pytest
from pyspark.sql import functions as F

from meterworks import cli
from meterworks.jobs import exports, landing, revisions, rollups
from meterworks.operators.landing import (
    SchemaViolation,
    conform_to_schema,
    enforce_schema,
)
from meterworks.operators.rollups import daily_rollups, sql_over_readings
from meterworks.schemas import (
    DAY,
    EXPORT_ID,
    KWH,
    LINE_NO,
    METER_ID,
    OBJECT_NAME,
    STAGING_SCHEMA,
    TIME,
)
from meterworks.session import (
    IterationCheckpointer,
    briefly_checkpointed,
    get_shared_folder,
)
from meterworks.sinks.folders import get_audit_path, lake_folder
from meterworks.sinks.tables import READINGS_BY_DAY, Table, overwrite_connector
from meterworks.sources.landing import scan_landing
from meterworks.sources.tables import scan_connector
from tests import odd_rows
from tests.frames import (
    NAN,
    arrow_table,
    data_files,
    append_parquet_file,
    create_df,
    local,
    on,
    tuples,
)

ROWS = [
    (1, 1, "2021-01-01 00:00", 1.0),
    (1, 1, "2021-01-02 00:00", 2.0),
    (2, 1, "2021-01-02 00:00", 3.0),
]
LANDED = [
    (1, "20210101-20210102.parquet", "2021-01-03 08:00", "2021-01-01 00:00", 1.0),
    (1, "20210101-20210102.parquet", "2021-01-03 08:00", "2021-01-02 00:00", 2.0),
    (2, "20210102.parquet", "2021-01-03 08:00", "2021-01-02 00:00", 3.0),
]


def with_task_failure(df):
    """Return a DataFrame that fails inside a Spark task when evaluated."""
    return df.repartition(2).withColumn(
        KWH, F.when(F.rand() < 2, F.raise_error("lost")).otherwise(F.col(KWH))
    )


@pytest.fixture
def readings(spark):
    return create_df(spark, "readings", ROWS)


@pytest.mark.parametrize("layout", [None, READINGS_BY_DAY])
def test_replace_overwrites_all_rows_and_preserves_data_on_failure(
    spark, space, readings, layout
):
    table = Table(space.table("t"), layout)
    for df in (
        readings,
        readings.filter(F.col(KWH) == 2),
        readings.filter(F.col(KWH) == 1),
    ):
        table.replace(df)
        assert tuples(table.read(spark), KWH) == tuples(df, KWH)
    assert tuples(space.read("t__previous"), KWH) == [(2.0,)]
    with pytest.raises(Exception, match="lost"):
        table.replace(with_task_failure(readings))
    assert tuples(table.read(spark), KWH) == [(1.0,)]
    table.replace(readings.limit(0))
    assert tuples(table.read(spark)) == []


def test_replace_overwrites_externally_created_table(spark, space, readings):
    readings.write.saveAsTable(space.table("t"))
    Table(space.table("t")).replace(readings.filter(F.col(KWH) == 2))
    assert tuples(space.read("t"), KWH) == [(2.0,)]


def test_table_missing_from_catalog_is_recovered_with_latest_data(
    spark, space, readings
):
    table = Table(space.table("t"), READINGS_BY_DAY)

    def simulate_application_restart():
        for name in (table.name, f"{table.name}__previous"):
            spark.sql(f"DROP TABLE IF EXISTS {name}")

    table.replace(readings.limit(0))
    table.replace(readings)
    simulate_application_restart()
    table.upsert(
        create_df(spark, "readings", [(2, 1, "2021-01-02 00:00", 7.0)]),
        [METER_ID, TIME],
    )
    simulate_application_restart()
    with pytest.raises(Exception, match="lost"):
        table.replace(with_task_failure(readings))
    simulate_application_restart()
    assert tuples(space.read("t"), KWH) == [(1.0,), (2.0,), (7.0,)]


def test_sql_command_reads_tables_from_previous_applications(spark, space, readings):
    for name in ("staging", "totals"):
        Table(space.table(name)).replace(readings)
        spark.sql(f"DROP TABLE {space.table(name)}")
    statement = (
        "SELECT (SELECT count(*) FROM readings) + (SELECT count(*) FROM totals) AS n"
    )
    spark.catalog.setCurrentDatabase(space.table("staging").partition(".")[0])
    try:
        cli.main(
            ["sql", statement, "--staging", "staging", "--output", space.path("result")]
        )
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert tuples(spark.read.parquet(space.path("result"))) == [(6,)]


def test_failed_merge_preserves_existing_rows(spark, space, readings):
    table = Table(space.table("t"), READINGS_BY_DAY)
    table.replace(readings)
    with pytest.raises(Exception, match="lost"):
        table.merge(
            readings, lambda existing_df, incoming_df: with_task_failure(existing_df)
        )
    assert tuples(table.read(spark), KWH) == [(1.0,), (2.0,), (3.0,)]


def test_landing_rewrites_only_incoming_objects(spark, space):
    folder = space.path("landing")
    landing.land_objects(create_df(spark, "landing_rows", LANDED), folder)
    files_before = data_files(folder)
    landing.land_objects(create_df(spark, "landing_rows", []), folder)
    assert data_files(folder) == files_before
    landing.land_objects(
        create_df(spark, "landing_rows", [(3, *LANDED[2][1:])]), folder
    )
    assert {path.parent.parent.name for path in files_before - data_files(folder)} == {
        "object_group=day-20210102"
    }
    assert tuples(scan_landing(spark, folder), METER_ID, KWH) == [
        (1, 1.0),
        (1, 2.0),
        (2, 3.0),
        (3, 3.0),
    ]


def test_reload_audits_bad_input_and_preserves_staging_on_failure(spark, space):
    folder = space.path("landing")
    table = space.table("staging")
    append_parquet_file(
        folder,
        arrow_table(
            "landing_rows",
            [*LANDED, (2, "20210102.parquet", "2021-01-03 08:00", None, 1.0)],
        ),
    )
    landing.reload_staging(spark, folder, table)
    assert tuples(
        spark.read.parquet(get_audit_path(folder, "rejected_objects")),
        METER_ID,
        OBJECT_NAME,
        "reason",
    ) == [(2, "20210102.parquet", "null_timestamp")]
    # Simulate a corrupt Parquet file.
    (local(folder) / "broken.parquet").write_text("not Parquet")
    landing.reload_staging(spark, folder, table)
    assert tuples(
        spark.read.parquet(get_audit_path(folder, "unreadable_files")), "file"
    ) == [("broken.parquet",)]
    landing.land_objects(create_df(spark, "landing_rows", LANDED[2:]), folder)
    (managed_file,) = data_files(folder)
    managed_file.write_text("not Parquet")
    with pytest.raises(Exception, match=managed_file.name):
        landing.reload_staging(spark, folder, table)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        landing.reload_staging(spark, space.path("mistyped"), table)
    assert tuples(space.read("staging"), KWH) == [(1.0,), (2.0,)]


def test_lake_keeps_latest_upload_regardless_of_publish_order(spark, space):
    lake_path = space.path("lake")
    newer_rows = [(1, "20210102.parquet", "2021-01-04 08:00", "2021-01-02 05:00", NAN)]
    for batch in (newer_rows, LANDED, [], newer_rows):
        landing.publish_to_lake(create_df(spark, "landing_rows", batch), lake_path)
    assert tuples(lake_folder(lake_path).read(spark), METER_ID, DAY, KWH) == [
        (1, on("2021-01-01"), 1.0),
        (1, on("2021-01-02"), None),
        (2, on("2021-01-02"), 3.0),
    ]


def test_compaction_writes_one_file_per_month_and_is_idempotent(spark, space):
    for row in LANDED:
        append_parquet_file(space.path("landing"), arrow_table("landing_rows", [row]))
    for _ in range(2):
        manifest_df = landing.compact_landing(
            spark, space.path("landing"), space.table("compacted")
        )
        assert tuples(manifest_df) == [("2021-01", 3, 2, 2, 0, 6.0)]
    assert len(space.read("compacted").inputFiles()) == 1
    assert len(list(local(space.path("landing")).iterdir())) == 3


def test_staged_write_is_not_published_when_validation_fails(spark, space, readings):
    table = Table(space.table("t"))
    table.replace(readings)
    with pytest.raises(landing.RowCountMismatch), table.staged(
        readings.limit(1)
    ) as staged_df:
        assert staged_df.count() == 1
        raise landing.RowCountMismatch
    assert table.read(spark).count() == 3


def test_neither_rollup_changes_unless_both_can_be_written(spark, space, readings):
    staging_table = Table(space.table("staging"))
    avg_table_name = space.table("avg")
    staging_table.replace(readings)
    rollups.refresh_rollups(
        spark, staging_table.name, avg_table_name, space.table("sum")
    )
    staging_table.replace(readings.limit(1))
    with pytest.raises(Exception, match="no_such_database"):
        rollups.refresh_rollups(
            spark, staging_table.name, avg_table_name, "no_such_database.sum"
        )
    assert rollups.read_rollups(spark, avg_table_name, space.table("sum")).count() == 3


def test_rollups_write_one_file_per_month_from_fragmented_staging(spark, space):
    rows = [
        (meter_id, 1, f"2021-0{month}-01 00:00", 1.0)
        for meter_id in range(50)
        for month in (1, 2, 3)
    ]
    Table(space.table("staging")).replace(
        create_df(spark, "readings", rows).repartition(8)
    )
    rollups.refresh_rollups(
        spark, space.table("staging"), space.table("avg"), space.table("sum")
    )
    assert [len(space.read(name).inputFiles()) for name in ("avg", "sum")] == [3, 3]
    assert rollups.read_rollups(
        spark, space.table("avg"), space.table("sum")
    ).count() == len(rows)


def test_iteration_checkpointer_retains_only_latest_checkpoints(spark):
    checkpointer = IterationCheckpointer(n_kept=2)
    df = spark.range(3)
    folders = []
    for _ in range(4):
        df = checkpointer.checkpointed(df.select((F.col("id") + 1).alias("id")))
        folders.append(local(df.inputFiles()[0]).parent)
    assert [folder.exists() for folder in folders] == [False, False, True, True]
    assert tuples(df) == [(4,), (5,), (6,)]


def test_publish_daily_sum_prints_rows_and_schema(spark, space, readings, capsys):
    Table(space.table("staging")).replace(readings)
    rollups.publish_daily_sum(spark, space.table("staging"), space.table("sum"))
    stdout = capsys.readouterr().out
    assert "2021-01-02|    5.0|" in stdout and "sum_kwh: double" in stdout


def test_incremental_revisions_match_full_recompute_and_are_idempotent(spark, space):
    table_names = space.table("staging"), space.table("avg"), space.table("sum")
    landing.staging(table_names[0]).replace(
        conform_to_schema(
            create_df(spark, "readings", odd_rows.ROWS["readings"]), STAGING_SCHEMA
        )
    )
    rollups.refresh_rollups(spark, *table_names)
    revisions_df = create_df(
        spark, "reading_revisions", odd_rows.ROWS["reading_revisions"]
    )
    files_before = set(space.read("staging").inputFiles())
    snapshots = []
    for _ in range(2):
        revisions.apply_revisions(revisions_df, table_names[0])
        revisions.update_rollups(revisions_df, *table_names)
        recomputed = tuples(
            daily_rollups(space.read("staging"), [METER_ID]).drop("n_rows")
        )
        assert tuples(rollups.read_rollups(spark, *table_names[1:])) == recomputed
        snapshots.append(
            repr(tuples(space.read("staging"), METER_ID, TIME, "revision_id"))
        )
    assert snapshots[0] == snapshots[1]
    rewritten_partitions = {
        local(path).parent.name
        for path in files_before - set(space.read("staging").inputFiles())
    }
    assert rewritten_partitions == {
        f"{DAY}={day}" for day in ("2020-11-01", "2021-02-20", "2021-03-14")
    }


def test_update_rollups_reads_only_revised_partitions(spark, space, readings):
    table_names = space.table("staging"), space.table("avg"), space.table("sum")
    landing.staging(table_names[0]).replace(conform_to_schema(readings, STAGING_SCHEMA))
    rollups.refresh_rollups(spark, *table_names)
    (first_day_file,) = (
        local(path)
        for path in space.read("staging").inputFiles()
        if f"{DAY}=2021-01-01" in path
    )
    # Corrupt the unrevised partition so that any attempt to read it fails.
    first_day_file.write_text("not Parquet")
    revisions_df = create_df(
        spark,
        "reading_revisions",
        [(1, 2, "2021-01-02 00:00", 4.0, False, "2021-01-05")],
    )
    assert tuples(revisions.update_rollups(revisions_df, *table_names)) == [
        (2, on("2021-01-02"), 3.0, 4.0, 4.0, 1)
    ]


def test_export_merge_is_order_independent_and_idempotent(spark, space):
    files_df, lines_df = (
        create_df(spark, name, odd_rows.ROWS[name])
        for name in ("export_files", "export_rows")
    )
    for export_ids in ([4], [2], [1, 2]):
        exports.merge_overlapping_exports(
            files_df.filter(F.col(EXPORT_ID).isin(export_ids)),
            lines_df,
            space.table("merged"),
        )
    jan_11_df = space.read("merged").filter(F.col(DAY) == "2021-01-11")
    assert tuples(jan_11_df, EXPORT_ID, LINE_NO, KWH) == [
        (1, 3, 1.0),
        (2, 4, 0.5),
        (2, 5, 0.2),
        (2, 6, None),
    ]


def test_clean_and_quarantined_lines_reconcile_with_input(spark, space):
    files_df, lines_df = (
        create_df(spark, name, odd_rows.ROWS[name])
        for name in ("export_files", "export_rows")
    )
    exports.quarantine_export_lines(
        files_df, lines_df, space.table("clean"), space.table("quarantine")
    )
    clean_df = space.read("clean")
    quarantine_df = space.read("quarantine")
    assert sorted(
        tuples(clean_df, EXPORT_ID, LINE_NO) + tuples(quarantine_df, EXPORT_ID, LINE_NO)
    ) == tuples(lines_df, EXPORT_ID, LINE_NO)
    assert [
        name
        for name, dtype in clean_df.dtypes + quarantine_df.dtypes
        if dtype == "string"
    ] == ["reason"]


def test_declared_schema_is_enforced(spark, readings):
    assert enforce_schema(readings, STAGING_SCHEMA).columns == [
        METER_ID,
        "account_id",
        TIME,
        KWH,
        "revision_id",
    ]
    with pytest.raises(SchemaViolation, match=TIME):
        enforce_schema(
            create_df(spark, "readings", [(1, 1, None, 1.0)]), STAGING_SCHEMA
        )
    with pytest.raises(SchemaViolation, match=TIME):
        enforce_schema(readings.drop(TIME), STAGING_SCHEMA)


def test_connectors_receive_format_and_options(spark, space, readings):
    overwrite_connector(readings, "orc", path=space.path("orc"))
    with pytest.raises(Exception, match="lost"):
        overwrite_connector(with_task_failure(readings), "orc", path=space.path("orc"))
    assert tuples(scan_connector(spark, "orc", path=space.path("orc"))) == tuples(
        readings
    )


def test_rollups_are_refreshed_through_a_connector(spark, space, readings):
    readings.write.orc(space.path("staging"))
    table_args = [
        f"--{name}={space.path(name)}" for name in ("staging", "avg-table", "sum-table")
    ]
    for _ in range(2):
        cli.main(
            [
                "refresh-rollups",
                *table_args,
                "--all-meters",
                "--connector",
                "orc",
                "--table-option",
                "path",
            ]
        )
    assert tuples(spark.read.orc(space.path("avg-table")), "avg_kwh") == [
        (1.0,),
        (2.5,),
    ]
    assert tuples(spark.read.orc(space.path("sum-table")), "sum_kwh") == [
        (1.0,),
        (5.0,),
    ]


def test_sql_over_readings_preserves_existing_temp_views(spark, readings):
    spark.range(7).createOrReplaceTempView("readings")
    try:
        counts_df = sql_over_readings(
            readings, "SELECT meter_id, count(*) FROM readings GROUP BY 1"
        )
        assert tuples(counts_df) == [(1, 2), (2, 1)]
        assert spark.table("readings").count() == 7
    finally:
        spark.catalog.dropTempView("readings")


def test_temporary_checkpoints_use_shared_folder_and_are_cleaned_up(spark, readings):
    with briefly_checkpointed(readings) as df:
        checkpoint_file = local(df.inputFiles()[0])
        assert checkpoint_file.is_relative_to(local(get_shared_folder(spark)))
    assert not checkpoint_file.exists()
