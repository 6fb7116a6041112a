"""Plans for load, demand and meter register analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterworks.operators import demand, register
from meterworks.session import build_sized_session
from meterworks.sources.tables import load_table


def account_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's cumulative month-to-date consumption."""
    sized_session = build_sized_session(load_table(spark, data_dir, "readings"))
    return demand.account_month_to_date(load_table(sized_session, data_dir, "readings"))


def account_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly peak demand and load factor."""
    return demand.account_peak_demand(load_table(spark, data_dir, "readings"))


def system_peak_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's share of system load in the top ten peak hours."""
    return demand.system_peak_contribution(load_table(spark, data_dir, "readings"))


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load that each account meets or exceeds for a given percentage of its hours."""
    return demand.load_duration_curve(load_table(spark, data_dir, "readings"))


def meter_baseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's monthly baseload (5th percentile), median and high (95th percentile) consumption."""
    return demand.meter_baseload(load_table(spark, data_dir, "readings"))


def account_high_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings above each account's 99th percentile."""
    return demand.account_high_readings(load_table(spark, data_dir, "readings"))


def peer_usage_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each meter's monthly usage among peers with the same city and premise type."""
    return demand.peer_usage_rank(
        load_table(spark, data_dir, "readings"), load_table(spark, data_dir, "meters")
    )


def meter_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each meter to the original meter at its site and sum usage along the replacement chain."""
    return register.meter_lineage(
        load_table(spark, data_dir, "meters"), load_table(spark, data_dir, "readings")
    )


def load_research_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 10% sample of meters, stratified by premise type."""
    return register.load_research_sample(
        load_table(spark, data_dir, "readings"), load_table(spark, data_dir, "meters")
    )
