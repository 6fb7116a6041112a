"""Scalability tests for shuffle volume, file listing cost and per-task data size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from meterworks import plans
from meterworks.jobs import landing
from meterworks.jobs.ledger import Ledger
from meterworks.operators import cleaning, exports, revisions
from meterworks.operators.skew import GROUP_ROW_LIMIT, split_by_bloom_filter
from meterworks.schemas import (
    ACCOUNT_ID,
    EXPORT_ID,
    KWH,
    LEDGER_LINES_SCHEMA,
    METER_ID,
    OBJECT_NAME,
    TIME,
)
from meterworks.session import ROWS_PER_TASK, settings_in_force
from meterworks.sources.drop_folder import list_files
from meterworks.sources.landing import LandingFiles, scan_landing
from meterworks.sources.tables import table_path
from tests.costs import costs
from tests.frames import arrow_table, append_parquet_file, create_df, local, tuples
from tests.test_bundles import TEST_RUN_DATE, write_bundle, line

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def readings(spark):
    """Return 10 days of hourly readings for 100 meters."""
    meter_id = F.floor(F.col("id") / 240)
    timestamp = F.expr("TIMESTAMP_NTZ '2021-01-01' + INTERVAL 1 HOUR * (id % 240)")
    columns = (
        meter_id.alias(METER_ID),
        meter_id.alias(ACCOUNT_ID),
        timestamp.alias(TIME),
        F.lit(1.0).alias(KWH),
    )
    return spark.range(24_000, numPartitions=2).select(*columns)


def test_bloom_filter_split_preserves_rows_without_false_negatives(spark):
    df = create_df(spark, "key BIGINT", [(None,), (3,), *((n,) for n in range(1_000))])
    candidate_rows, unmatched_rows = map(
        tuples,
        split_by_bloom_filter(
            df, create_df(spark, "key INT", [(None,), (3,), (3,), (-1,)]), ["key"]
        ),
    )
    assert candidate_rows == [(None,), (3,), (3,)] and unmatched_rows == [
        (n,) for n in range(1_000) if n != 3
    ]


def test_readings_without_a_revision_are_not_shuffled(spark, readings):
    revision_rows = [
        (1, 7, "2021-01-02 03:00", 5.0, False, "2021-02-01"),
        (2, 8, "2021-01-01", None, True, "2021-02-01"),
    ]
    latest_revisions_df = revisions.get_latest_revisions(
        create_df(spark, "reading_revisions", revision_rows)
    )
    with settings_in_force(spark, NO_BROADCASTS), costs(spark) as metrics:
        assert tuples(
            revisions.merge_revisions(readings, latest_revisions_df).agg(
                F.count("*"), F.sum(KWH)
            )
        ) == [(23_999, 24_003.0)]
    assert metrics["shuffleWriteRecords"] < 100


def test_history_is_landed_without_a_shuffle(spark, space, readings):
    with costs(spark) as metrics:
        landing.land_staged_history(readings, space.path("landing"))
    assert metrics["shuffleWriteRecords"] < 100
    assert tuples(
        scan_landing(spark, space.path("landing")), METER_ID, TIME, KWH
    ) == tuples(readings, METER_ID, TIME, KWH)


def test_long_history_is_landed_without_sort_based_writer_fallback(
    spark, space, readings, monkeypatch
):
    multi_month_df = readings.withColumn(
        TIME, F.expr(f"{TIME} + INTERVAL 1 MONTH * (day({TIME}) - 1)")
    ).coalesce(1)
    original_write = DataFrameWriter.parquet
    writer_headroom = []

    def write_and_record_headroom(writer, path, mode, partition_columns):
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        writer_headroom.append(
            max_writers - writer._df.select(partition_columns).distinct().count()
        )
        original_write(writer, path, mode, partition_columns)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_headroom)
    landing.land_staged_history(multi_month_df, space.path("landing"))
    assert min(writer_headroom) > 0 and len(writer_headroom) > 1
    assert tuples(
        scan_landing(spark, space.path("landing")), METER_ID, TIME, KWH
    ) == tuples(multi_month_df, METER_ID, TIME, KWH)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("row_limit, is_shuffled", [("100", False), ("0", True)])
def test_account_and_rejection_joins_avoid_sort_merge_join(
    spark, space, readings, row_limit, is_shuffled
):
    landing.land_objects(
        readings.withColumn(OBJECT_NAME, F.lit("20210101.parquet")),
        space.path("landing"),
    )
    uploads = [
        (1, "20210101.parquet", None, "2021-01-01", 9.0),
        (2, "broken.parquet", None, None, 9.0),
    ]
    append_parquet_file(
        space.path("landing/bulk"), arrow_table("landing_rows", uploads)
    )
    meters_df = create_df(
        spark, f"{METER_ID} BIGINT, {ACCOUNT_ID} BIGINT", [(1, 8), (1, 7), (None, 9)]
    )
    with (
        settings_in_force(
            spark, {**NO_BROADCASTS, "spark.meterworks.broadcastRowLimit": row_limit}
        ),
        landing.loadable_readings(spark, space.path("landing")) as loadable_df,
    ):
        totals_df = (
            landing.to_staging_rows(loadable_df, space.table("staging"), meters_df)
            .groupBy(ACCOUNT_ID)
            .sum(KWH)
        )
        assert "SortMergeJoin" not in get_executed_plan(totals_df)
        with costs(spark) as metrics:
            assert tuples(totals_df) == [(None, 23_760.0), (7, 240.0)]
    assert (metrics["shuffleWriteRecords"] > 1_000) == is_shuffled


def test_merge_shuffles_only_incoming_meter_days(spark, readings):
    existing_df = readings.withColumns({EXPORT_ID: F.lit(1), "created_at": F.lit(0)})
    incoming_df = existing_df.filter(F.col(METER_ID) == 7).withColumns(
        {EXPORT_ID: F.lit(2), KWH: F.lit(2.0)}
    )
    with settings_in_force(spark, NO_BROADCASTS), costs(spark) as metrics:
        assert tuples(
            exports.merge_exports(existing_df, incoming_df).groupBy(KWH).count()
        ) == [(1.0, 23_760), (2.0, 240)]
    assert metrics["shuffleWriteRecords"] < 1_000


@pytest.mark.parametrize("group_limit", ["2", "100"])
def test_merge_results_match_for_skewed_and_non_skewed_meters(spark, group_limit):
    schema = f"{METER_ID} BIGINT, {TIME} TIMESTAMP_NTZ, created_at INT, {EXPORT_ID} BIGINT, {KWH} DOUBLE"
    day = "2021-01-01"
    existing_rows = [
        (1, day, None, 1, 1.0),
        (1, day, None, 1, None),
        (None, day, 1, 2, 2.0),
        (3, day, 1, 3, None),
    ]
    incoming_rows = [
        (1, day, 2, 4, None),
        (None, day, 1, 2, 5.0),
        (3, day, None, 6, None),
    ]
    with settings_in_force(spark, {GROUP_ROW_LIMIT: group_limit}):
        merged_df = exports.merge_exports(
            create_df(spark, schema, existing_rows),
            create_df(spark, schema, incoming_rows),
        )
        assert tuples(merged_df, EXPORT_ID, KWH) == [
            (1, None),
            (1, 1.0),
            (2, 5.0),
            (3, None),
        ]


def test_footer_and_filename_checks_share_one_listing_with_bounded_task_count(
    spark, space
):
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    daily_table = arrow_table(
        f"{TIME} TIMESTAMP_NTZ, {KWH} DOUBLE", [("2021-01-01", 1.0)]
    )
    for meter_id in range(2 * n_tasks):
        (folder := local(space.path(f"landing/{METER_ID}={meter_id}"))).mkdir(
            parents=True
        )
        pq.write_table(
            daily_table, folder / ("20210101.tmp" if meter_id else "20210101.parquet")
        )
    with settings_in_force(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "2"}
    ):
        with costs(spark) as metrics:
            files_df = LandingFiles(spark, space.path("landing")).other_tools_files()
    assert tuples(files_df.groupBy("reason").count()) == [
        (None, 1),
        ("other_name", 2 * n_tasks - 1),
    ]
    assert metrics["numCompleteTasks"] < 3 * n_tasks


def test_run_lookup_for_full_delivery_does_not_shuffle_lines(spark, space):
    write_bundle(
        space.path(f"drop/run_date={TEST_RUN_DATE}/a.csv"),
        [line(1, 1, number) for number in range(2_000)],
    )
    ledger = Ledger(spark, space.path("landing"), bundled=True)
    files_df = list_files(spark, space.path("drop"))
    with (
        settings_in_force(spark, NO_BROADCASTS),
        costs(spark) as metrics,
        ledger.runs_of(files_df) as lines_df,
    ):
        assert lines_df.filter("is_asked").count() == 2_000
    assert metrics["shuffleWriteRecords"] < 100


def count_rows_per_partition(df):
    return [
        n_rows
        for _, n_rows in tuples(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]


def test_export_restatements_partition_count_scales_with_input_size(spark, space):
    file_rows = [
        (n, n // 2, "2021-01-12", "usage_export.csv", "2021-01-12")
        for n in range(2_000)
    ]
    line_rows = [
        (n, 1, None, None, None, "2021-01-11 00:00", str(n)) for n in range(2_000)
    ]
    for name, rows in {"export_files": file_rows, "export_rows": line_rows}.items():
        append_parquet_file(table_path(space.root, name), arrow_table(name, rows))
    with settings_in_force(spark, {ROWS_PER_TASK: "100"}):
        partition_sizes = count_rows_per_partition(
            plans.catalogue()["export_restatements"](spark, space.root)
        )
    assert sum(partition_sizes) == 1_000 and max(partition_sizes) < 100


def test_parsed_lines_are_written_without_sorting(spark, space, monkeypatch):
    for run_date in (TEST_RUN_DATE, "2021-01-13"):
        write_bundle(space.path(f"drop/run_date={run_date}/a.csv"), [line(1, 1, 1)])
    ledger = Ledger(spark, space.path("landing"), bundled=True)
    files_df = list_files(spark, space.path("drop"))
    records = ledger._read(files_df)
    monkeypatch.setattr(ledger, "_read", lambda _: records)
    monkeypatch.setattr(ledger, "enter", lambda *_: None)
    with costs(spark) as metrics:
        lines_df = ledger.take_in(files_df)
    assert (
        metrics["peakExecutionMemory"] == 0
        and lines_df.select("run_date").distinct().count() == 2
    )


@pytest.fixture
def typed_lines(spark):
    """Return parsed lines for three exports from different meters: one valid, one with multiple errors and one empty."""
    day = "2021-01-11"
    lines = [
        *[(1, day, 1.0, "valid", None)] * 2,
        (1, None, 5.0, None, None),
        (2, day, None, "missing", None),
        (2, None, None, None, "no_timestamp"),
        (2, None, None, "invalid", "bad_timestamp"),
        (3, None, None, None, None),
    ]
    return create_df(
        spark,
        LEDGER_LINES_SCHEMA,
        [
            (export_id, day, export_id, 1, *rest, 1, 1, TEST_RUN_DATE)
            for export_id, *rest in lines
        ],
    )


def test_export_validation_aggregates_lines_before_sorting(typed_lines):
    validation_df = cleaning.validate_daily_exports(typed_lines)
    assert "Sort" not in get_executed_plan(validation_df).rpartition("Exchange")[2]
    assert tuples(
        validation_df,
        EXPORT_ID,
        "reason",
        "n_rows",
        "n_missing",
        "n_invalid",
        "is_numeric",
    ) == [
        (1, None, 2, 0, 0, True),
        (2, "bad_timestamp", 2, 1, 1, False),
        (3, None, 0, 0, 0, True),
    ]


def test_lines_join_validation_results_without_sorting(spark, typed_lines):
    validation_df = create_df(
        spark,
        f"{EXPORT_ID} BIGINT, reason STRING",
        [(1, None), (2, "bad_timestamp"), (3, None)],
    )
    with settings_in_force(spark, NO_BROADCASTS):
        landing_df = cleaning.build_daily_landing_rows(typed_lines, validation_df)
        assert "Sort" not in get_executed_plan(landing_df)
        assert (
            tuples(landing_df, METER_ID, OBJECT_NAME, KWH)
            == [(1, "20210111.parquet", 1.0)] * 2
        )


def test_running_totals_partition_count_scales_with_input_size(spark, space, readings):
    readings.write.parquet(table_path(space.root, "readings"))
    with settings_in_force(spark, {ROWS_PER_TASK: "1000"}):
        partition_sizes = count_rows_per_partition(
            plans.catalogue()["account_month_to_date"](spark, space.root)
        )
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 3_000
