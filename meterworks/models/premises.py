"""Classify a meter's premise type from its readings."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.functions.exact import deterministic_mean
from meterworks.models.profiles import N_SLOTS, log_scale_kwh, hour_slot
from meterworks.operators.demand import HOURS_PER_WEEK
from meterworks.operators.readings import filter_finite_readings
from meterworks.schemas import KWH, METER_ID, TIME
from meterworks.session import checkpointed

_EXAMPLES_PER_TASK = 200_000


def _usage_features(readings: DataFrame, min_readings: int) -> DataFrame:
    """Build per-meter features: the mean log-scaled usage and each weekday and weekend hour's offset from it."""
    slot_means = (
        filter_finite_readings(readings)
        .groupBy(METER_ID, hour_slot(TIME).alias("slot"))
        .agg(
            deterministic_mean(log_scale_kwh(KWH)).alias("value"),
            F.count("*").alias("n"),
        )
    )
    meters = slot_means.groupBy(METER_ID).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("by_slot"),
        deterministic_mean("value").alias("level"),
        F.sum("n").alias("n"),
    )
    offsets = F.expr(
        f"transform(sequence(0, {N_SLOTS - 1}), slot -> coalesce(by_slot[slot] - level, 0D))"
    )
    usage = F.array_append(offsets, F.col("level"))
    return meters.filter(F.col("n") >= min_readings).select(
        METER_ID, usage.alias("usage")
    )


def classify_premise_type(
    readings: DataFrame,
    meters: DataFrame,
    held_out: Column | None = None,
    min_readings: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Predict every meter's premise type by logistic regression on its usage pattern.

    ``role`` is ``unlabelled`` without a registered type, ``test`` where ``held_out`` is true, and ``train`` otherwise.
    The model is fitted on all ``train`` meters and no others. If there are none, the prediction is null.
    """
    role = F.when(F.isnull("premise_type"), "unlabelled")
    role = (role if held_out is None else role.when(held_out, "test")).otherwise(
        "train"
    )
    examples = checkpointed(
        _usage_features(readings, min_readings)
        .join(meters.select(METER_ID, "premise_type"), METER_ID, "left")
        .select(
            METER_ID,
            "usage",
            role.alias("role"),
            F.when(role == "train", F.col("premise_type")).alias("known_type"),
        )
    )
    class_counts = examples.dropna(subset=["known_type"]).groupBy("known_type").count()
    sorted_counts = class_counts.orderBy(F.desc("count"), "known_type").collect()
    labels = [row.known_type for row in sorted_counts]
    if len(labels) < 2:
        return examples.select(
            METER_ID,
            "role",
            F.lit(labels[0] if labels else None).cast("string").alias("predicted_type"),
        )
    label_array = F.lit(labels)
    vectors = examples.withColumn("features", array_to_vector("usage"))
    training = vectors.withColumn(
        "label", F.array_position(label_array, F.col("known_type")) - 1
    ).filter(F.col("label") >= 0)
    # Partitioning and row order depend only on the data, which makes the fit reproducible.
    n_partitions = sum(row["count"] for row in sorted_counts) // _EXAMPLES_PER_TASK + 2
    training = training.repartition(n_partitions, METER_ID).sortWithinPartitions(
        METER_ID
    )
    model = LogisticRegression(regParam=0.02, maxIter=30).fit(training)
    predicted = F.get(label_array, F.col("prediction").cast("int"))
    return model.transform(vectors).select(
        METER_ID, "role", predicted.alias("predicted_type")
    )
