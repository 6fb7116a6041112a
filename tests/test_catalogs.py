"""Tests that tables in a user-supplied catalog plugin are replaced using that catalog's own transactions."""

import shutil
import subprocess
from pathlib import Path

import pytest
from pyspark.find_spark_home import _find_spark_home

from meterworks import cli
from meterworks.jobs import landing, revisions, rollups
from meterworks.schemas import ACCOUNT_ID, KWH, METER_ID, TABLE_SCHEMAS
from meterworks.session import settings_in_force
from meterworks.sinks.warehouse import Warehouse
from tests.frames import create_df, tuples
from tests.test_storage import LANDED, ROWS, with_task_failure


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Compile and register ``MemoryCatalog``, then yield the name of a database in it."""
    if not shutil.which("javac"):
        pytest.skip("The stand-in catalog needs a Java compiler")
    classes_dir = tmp_path_factory.mktemp("classes")
    source_path = Path(__file__).with_name("MemoryCatalog.java")
    subprocess.run(
        [
            "javac",
            "-proc:none",
            "-cp",
            f"{_find_spark_home()}/jars/*",
            "-d",
            classes_dir,
            source_path,
        ],
        check=True,
    )
    spark.sql(f"ADD JAR '{shutil.make_archive(str(classes_dir), 'zip', classes_dir)}'")
    with settings_in_force(spark, {"spark.sql.catalog.lake": "MemoryCatalog"}):
        yield "lake.energy"


def test_failed_write_preserves_existing_table(spark, lake):
    readings_df = create_df(spark, "readings", ROWS)
    table = f"{lake}.result"
    for df in (readings_df.select(METER_ID), readings_df):
        assert tuples(Warehouse("orc").replace(table, df)) == tuples(df)
    with pytest.raises(Exception, match="connection lost"):
        Warehouse("orc", {"fail": "true"}).replace(table, readings_df.limit(1))
    assert tuples(spark.table(table)) == tuples(readings_df)
    assert ("Provider", "orc") in tuples(
        spark.sql(f"DESCRIBE EXTENDED {table}"), "col_name", "data_type"
    )


def test_staging_revisions_and_rollups_use_custom_catalog(spark, space, lake):
    table_names = [f"{lake}.{name}" for name in ("staging", "daily_avg", "daily_sum")]
    landing_dir = space.path("landing")
    landing.land_objects(create_df(spark, "landing_rows", LANDED), landing_dir)
    meters_df = create_df(spark, "meter_id BIGINT, account_id BIGINT", [(1, 70)])
    landing.reload_staging(spark, landing_dir, table_names[0], meters=meters_df)
    rollups.refresh_rollups(spark, *table_names)
    for revision in (1, 1, "2021-01-01 00:00", None, True), (
        2,
        1,
        "2021-01-02 00:00",
        9.0,
        False,
    ):
        revisions_df = create_df(
            spark, "reading_revisions", [(*revision, "2021-01-05")]
        )
        revisions.apply_revisions(revisions_df, table_names[0])
        revisions.update_rollups(revisions_df, *table_names)
    expected = [(1, 70, 9.0), (2, None, 3.0)]
    assert tuples(spark.table(table_names[0]), METER_ID, ACCOUNT_ID, KWH) == expected
    assert tuples(spark.table(table_names[2]), METER_ID, "sum_kwh") == [
        (1, 9.0),
        (2, 3.0),
    ]

    landing.reload_staging(spark, landing_dir, table_names[0])
    assert tuples(spark.table(table_names[0]), METER_ID, ACCOUNT_ID, KWH) == expected
    catalog_tables = {
        name for (name,) in tuples(spark.sql(f"SHOW TABLES IN {lake}"), "tableName")
    }
    assert catalog_tables - {"result"} == {
        "staging",
        "staging__accounts",
        "staging__revisions",
        "daily_avg",
        "daily_sum",
    }


def test_non_transactional_connector_restores_table_after_failed_write(spark, space):
    readings_df = create_df(spark, "readings", ROWS)
    table = space.path("staging")
    warehouse = Warehouse("csv", restores=True)
    for df in (readings_df.limit(0), readings_df.limit(1), readings_df):
        assert tuples(warehouse.replace(table, df)) == tuples(df)

    # TIMESTAMP_NTZ has no zone offset to format, so the write tasks fail after the table has been truncated.
    for restores, expected in (True, tuples(readings_df)), (False, []):
        with pytest.raises(Exception, match="TASK_WRITE_FAILED"):
            Warehouse("csv", {"timestampNTZFormat": "XXX"}, restores=restores).replace(
                table, readings_df.limit(1)
            )
        assert (
            tuples(warehouse.read(spark, table, TABLE_SCHEMAS["readings"])) == expected
        )


def test_falls_back_to_overwrite_when_catalog_does_not_support_replace(spark, space):
    warehouse = Warehouse("orc", table_option=None)
    readings_df = create_df(spark, "readings", ROWS)
    warehouse.replace(space.table("staging"), readings_df)
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(space.table("staging"), with_task_failure(readings_df))
    table_args = [
        f"--{name}={space.table(name.replace('-', '_'))}"
        for name in ("staging", "avg-table", "sum-table")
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
                "",
            ]
        )
    assert tuples(space.read("sum_table"), "sum_kwh") == [(1.0,), (5.0,)]
