"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from meterworks import plans
from meterworks.operators import imputation, landing, ordering, register, rollups
from meterworks.operators.date_ranges import serve_requests
from meterworks.operators.skew import GROUP_ROW_LIMIT, SkewedGroups
from meterworks.schemas import KWH, METER_ID, OBJECT_NAME, TIME
from meterworks.session import CHECKPOINT_DIR, settings_in_force, get_shared_folder
from meterworks.sinks.tables import READINGS_BY_DAY, Table
from meterworks.sources.tables import load_table
from tests.frames import at, create_df, local, on, tuples

# Simulate data too large to broadcast, with a skewed partition far above the skew join threshold.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return 90,000 readings, a third of which belong to meter 0."""
    meter_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(90_000, numPartitions=8).select(
        meter_id.alias(METER_ID), F.sqrt("id").alias(KWH)
    )


@pytest.mark.parametrize("rollup", [rollups.daily_avg_kwh, rollups.daily_sum_kwh])
def test_daily_rollup_prunes_columns_and_shuffles_partial_sums_once(
    spark, small_data, rollup
):
    plan = get_executed_plan(rollup(load_table(spark, small_data, "readings")))
    assert (
        plan.count("Exchange") == 1
        and "partial_sum" in plan
        and "SortAggregate" not in plan
    )
    assert (
        "ReadSchema: struct<interval_start_date_time:timestamp_ntz,net_consumption_kwh:double>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "account_month_to_date",
        "daily_hour_matrix",
        "interpolate_gaps",
        "load_duration_curve",
        "stuck_meter_runs",
    ],
)
def test_hourly_data_is_shuffled_at_daily_grain(spark, small_data, name):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)",
        get_executed_plan(plans.catalogue()[name](spark, small_data)),
    )
    assert shuffle_keys and not any(
        re.search("hour|date_time", keys) for keys in shuffle_keys
    )


def test_date_range_prunes_partitions(spark, space):
    table = Table(space.table("staging"), READINGS_BY_DAY)
    table.replace(
        create_df(
            spark,
            "readings",
            [(1, 1, f"2021-01-0{day} 23:00", 1.0) for day in range(1, 6)],
        )
    )
    series_df = rollups.daily_usage_series(
        table.read(spark), first_day=on("2021-01-02"), last_day=on("2021-01-03")
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*interval_day#\d+ >= 2021-01-02",
        get_executed_plan(series_df),
    )
    assert tuples(series_df) == [
        (1, on("2021-01-02"), 1, 1.0),
        (1, on("2021-01-03"), 2, 1.0),
    ]


def test_requests_prune_partitions_outside_requested_ranges(spark, space):
    table = Table(space.table("staging"), READINGS_BY_DAY)
    table.replace(
        create_df(
            spark,
            "readings",
            [(1, 1, f"2021-01-0{day} 00:00", 1.0) for day in (1, 2, 3)],
        )
    )
    result_df = serve_requests(
        create_df(spark, "range_requests", [(1, 1, *["2", "Jan", "2021"] * 2)]),
        table.read(spark),
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*interval_day#\d+ >= 2021-01-02",
        get_executed_plan(result_df),
    )
    assert result_df.count() == 1


def test_dynamic_pruning_skips_partitions_between_distant_requests(spark, space):
    days = ["2009-01-31", "2009-02-01", "2015-06-01", "2021-01-01", "2021-01-02"]
    table = Table(space.table("staging"), READINGS_BY_DAY)
    table.replace(
        create_df(spark, "readings", [(1, 1, f"{day} 23:00", 1.0) for day in days])
    )
    for path in table.read(spark).inputFiles():
        if days[0] not in path and days[-1] not in path:
            # Deliberately corrupt the Parquet file so the test fails if it is read.
            local(path).write_text("not Parquet")
    requests_df = create_df(
        spark,
        "range_requests",
        [(1, 1, *["31", "Jan", "2009"] * 2), (2, 1, *["2", "Jan", "2021"] * 2)],
    )
    with settings_in_force(spark, LARGE_SCALE_CONF):
        result_df = serve_requests(requests_df, table.read(spark))
        assert "dynamicpruning" in get_executed_plan(result_df)
        assert tuples(result_df, "request_id", TIME) == [
            (1, at(f"{days[0]} 23:00")),
            (2, at(f"{days[-1]} 23:00")),
        ]


def test_build_lake_rows_uses_two_file_scans(spark, small_data):
    assert (
        get_executed_plan(
            landing.build_lake_rows(load_table(spark, small_data, "landing_rows"))
        ).count("FileScan")
        == 2
    )


@pytest.mark.parametrize("module", ["quality", "demand", "requests"])
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, small_data, module
):
    for name, plan in plans.catalogue().items():
        if plan.__module__.endswith(module):
            physical_plan = get_executed_plan(plan(spark, small_data))
            assert not re.search(
                "Python|InPandas|CartesianProduct|NestedLoopJoin", physical_plan
            ), name


def test_pii_columns_are_pruned_from_scans(spark, small_data):
    for name in (
        "drop_pii",
        "filter_day",
        "check_numeric",
        "export_restatements",
        "wall_clock_to_utc",
    ):
        assert "account_holder" not in get_executed_plan(
            plans.catalogue()[name](spark, small_data)
        ), name


def test_joining_rows_to_their_aggregate_uses_skew_join(spark, skewed):
    with settings_in_force(spark, LARGE_SCALE_CONF):
        imputed_df = imputation.impute_mean(skewed, [METER_ID])
        max_deviation_df = imputed_df.groupBy(METER_ID).agg(
            F.max(F.col(KWH) - F.col("batch_mean")).alias("top")
        )
        count_df = max_deviation_df.agg(F.count("top"))
        assert count_df.collect()[0][0] == 60_001
        assert "skew=true" in get_executed_plan(count_df)


def test_build_lake_rows_uses_skew_join_for_skewed_object(spark, skewed):
    noon = F.lit("2021-01-01 12:00").cast("timestamp_ntz")
    landed_df = skewed.withColumns(
        {OBJECT_NAME: F.lit("20210101.parquet"), "uploaded_at": noon, TIME: noon}
    )
    with settings_in_force(spark, LARGE_SCALE_CONF):
        count_df = landing.build_lake_rows(landed_df).agg(F.count(KWH))
        assert count_df.collect()[0][0] == 90_000 and "skew=true" in get_executed_plan(
            count_df
        )


def test_skewed_group_is_sorted_across_multiple_tasks(spark, skewed):
    with settings_in_force(spark, {**LARGE_SCALE_CONF, GROUP_ROW_LIMIT: "1000"}):
        assert tuples(SkewedGroups.find(skewed, [METER_ID]).groups) == [(0,)]
        ranked_df = ordering.with_positions(skewed, [METER_ID], [KWH]).withColumn(
            "task", F.spark_partition_id()
        )
        skewed_group = (
            ranked_df.where(F.col(METER_ID) == 0).toArrow().to_pandas().sort_values(KWH)
        )
    assert skewed_group["n_before"].tolist() == list(range(30_000)) and set(
        skewed_group["n_total"]
    ) == {30_000}
    assert skewed_group["task"].value_counts().max() < 10_000


def test_meter_lineage_resolves_long_replacement_chain(spark):
    meters_df = spark.range(3_000).select(
        F.col("id").alias(METER_ID), (F.col("id") - 1).alias("replaces_meter_id")
    )
    lineage_df = register.meter_lineage(
        meters_df, create_df(spark, "readings", [(0, 1, "2021-01-01", 0.125)])
    )
    assert tuples(lineage_df) == [
        (meter, 0, meter, 0.13, False) for meter in range(3_000)
    ]


def test_impute_mean_without_keys_uses_global_mean(spark):
    df = create_df(
        spark,
        "readings",
        [
            (1, 1, "2021-01-01", 1.0),
            (2, 1, "2021-01-01", 2.0),
            (3, 1, "2021-01-01", None),
        ],
    )
    assert tuples(imputation.impute_mean(df), KWH, "imputed") == [
        (1.0, False),
        (1.5, True),
        (2.0, False),
    ]


class StubClusterSession:
    """Minimal SparkSession stub with only the members that ``get_shared_folder`` uses."""

    master = "yarn"
    conf = {}
    sparkContext = property(lambda self: self)

    def getCheckpointDir(self):
        return None


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(StubClusterSession())
