"""Operators on the meter register: replacement lineage and stratified research samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.exact import round_kwh
from meterworks.operators.ordering import nearest_rank, with_positions
from meterworks.operators.readings import meter_totals
from meterworks.operators.rollups import UNKNOWN
from meterworks.operators.skew import skew_join
from meterworks.schemas import METER_ID
from meterworks.session import IterationCheckpointer, checkpointed


def _extend_lineage_paths(paths: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, extending each unresolved path with the path of its ``next_id`` meter."""
    path = F.struct("origin_id", "next_id", "n_steps", "kwh")
    next_paths = paths.select(F.col(METER_ID).alias("next_id"), path.alias("rest"))
    suffix = F.col("rest")
    extended = skew_join(
        paths.dropna(subset=["next_id"]), next_paths, ["next_id"], "left"
    ).select(
        METER_ID,
        F.coalesce(suffix["origin_id"], "origin_id").alias("origin_id"),
        suffix["next_id"].alias("next_id"),
        (F.col("n_steps") + F.coalesce(suffix["n_steps"] + 1, F.lit(0))).alias(
            "n_steps"
        ),
        F.coalesce(F.col("kwh") + suffix["kwh"], "kwh", suffix["kwh"]).alias("kwh"),
    )
    return paths.filter(F.isnull("next_id")).unionByName(extended)


def meter_lineage(meters: DataFrame, readings: DataFrame) -> DataFrame:
    """Trace replacements back to the first registered meter at each site and sum the usage along the chain.

    A chain of n meters takes about log2(n) joins. While any acyclic chain is unresolved, each join resolves at
    least one path, so if a join resolves none, the remaining paths lead into a cycle.
    """
    checkpointer = IterationCheckpointer()
    paths = checkpointer.checkpointed(
        meters.join(meter_totals(readings), METER_ID, "left").select(
            METER_ID,
            F.col(METER_ID).alias("origin_id"),
            F.col("replaces_meter_id").alias("next_id"),
            F.lit(0).cast("long").alias("n_steps"),
            F.col("sum_kwh").alias("kwh"),
        )
    )
    prev_n_unresolved = None
    while (n_unresolved := paths.dropna(subset=["next_id"]).count()) not in (
        0,
        prev_n_unresolved,
    ):
        paths = checkpointer.checkpointed(_extend_lineage_paths(paths))
        prev_n_unresolved = n_unresolved
    is_resolved = F.isnull("next_id")
    return paths.select(
        METER_ID,
        F.when(is_resolved, F.col("origin_id")).alias("origin_meter_id"),
        F.when(is_resolved, F.col("n_steps")).cast("int").alias("n_predecessors"),
        F.when(is_resolved, round_kwh("kwh")).alias("lineage_kwh"),
        (~is_resolved).alias("in_loop"),
    )


def load_research_sample(
    readings: DataFrame, meters: DataFrame, percent: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``percent`` of the reporting meters of each premise type, rounded up, with expansion weights.

    Meters are selected in order of a seeded hash of their id, so the sample is independent of row order and partitioning.
    """
    population = checkpointed(
        meter_totals(readings, 2)
        .join(meters, METER_ID, "left")
        .select(
            METER_ID,
            F.coalesce("premise_type", F.lit(UNKNOWN)).alias("stratum"),
            F.xxhash64(METER_ID, F.lit(seed)).alias("ticket"),
            "sum_kwh",
        )
    )
    stratum_size = F.col("n_total")
    sample_size = nearest_rank(percent)(stratum_size)
    return (
        with_positions(population, ["stratum"], ["ticket", METER_ID])
        .filter(F.col("n_before") < sample_size)
        .select(
            METER_ID,
            "stratum",
            stratum_size.alias("stratum_size"),
            (stratum_size / sample_size).alias("weight"),
            "sum_kwh",
        )
    )
