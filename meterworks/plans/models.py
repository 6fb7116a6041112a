"""Plans that run models on the staged readings. Forecasts and classifiers hold out data for evaluation."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.functions.clock import to_epoch_hour
from meterworks.models import (
    anomalies,
    clipping,
    clustering,
    forecasts,
    incomplete_days,
    neighbours,
    premises,
    segments,
)
from meterworks.models.learned_imputation import learned_imputation as fill_hours
from meterworks.schemas import METER_ID, TIME
from meterworks.sources.tables import load_table

HOURLY_FORECAST_ORIGIN = datetime.date(2021, 1, 4)
DAILY_FORECAST_ORIGIN = datetime.date(2020, 12, 28)
# 23 is coprime with 24 and 168, so the held-out hours cycle through every hour of the day and of the week.
HIDE_EVERY_NTH_HOUR = 23
TEST_EVERY_NTH_METER = 5


def clipped_meter_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's mean with and without outliers."""
    return clipping.clipped_meter_mean(load_table(spark, data_dir, "readings"))


def estimate_incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total consumption for days with missing readings."""
    return incomplete_days.estimate_incomplete_days(
        load_table(spark, data_dir, "readings")
    )


def usage_level_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each meter's history at change points in its daily usage level."""
    return segments.usage_level_segments(load_table(spark, data_dir, "readings"))


def similar_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's five approximate nearest neighbours by load shape."""
    return neighbours.find_similar_meters(load_table(spark, data_dir, "readings"))


def cluster_load_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the meters into six clusters by load shape."""
    return clustering.cluster_load_shapes(load_table(spark, data_dir, "readings"))


def classify_premise_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each meter's premise type, holding out every fifth meter's label from training."""
    readings = load_table(spark, data_dir, "readings")
    meters = load_table(spark, data_dir, "meters")
    return premises.classify_premise_type(
        readings, meters, held_out=F.col(METER_ID) % TEST_EVERY_NTH_METER == 0
    )


def forecast_hourly_kwh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's hourly usage for one week."""
    return forecasts.forecast_hourly_kwh(
        load_table(spark, data_dir, "readings"), HOURLY_FORECAST_ORIGIN
    )


def forecast_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's daily totals for two weeks, with an 80% prediction interval."""
    return forecasts.forecast_daily_usage(
        load_table(spark, data_dir, "readings"), DAILY_FORECAST_ORIGIN
    )


def learned_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hours and the hours held out for evaluation."""
    return fill_hours(
        load_table(spark, data_dir, "readings"),
        hidden=to_epoch_hour(TIME) % HIDE_EVERY_NTH_HOUR == 0,
    )


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each meter's anomalous days and rank them for review."""
    return anomalies.anomalous_days(load_table(spark, data_dir, "readings"))
