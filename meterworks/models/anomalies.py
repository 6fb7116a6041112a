"""Daily anomaly detection against each meter's own baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterworks.functions.clock import HOURS_PER_DAY, is_weekend
from meterworks.functions.exact import round_kwh
from meterworks.models.profiles import log_scale_kwh
from meterworks.operators.hours import HOUR_KWH, group_by_day, hourly_mean
from meterworks.operators.readings import nullify_non_finite_kwh
from meterworks.schemas import DAY, KWH, METER_ID
from meterworks.session import checkpointed

DAILY_FEATURES = ("level", "floor", "peak", "swing")

_SIGMA_PER_MAD = 1.4826
# About 5% on the log scale. Without this lower bound, every small change in a very regular meter would be flagged.
_MIN_SPREAD = 0.05
# A daily median over few meters reflects those meters more than the weather. It gets half weight at this many peers.
_HALF_WEIGHT_FLEET_SIZE = 5


def _compute_daily_features(readings: DataFrame) -> DataFrame:
    """Return one row per meter and day with readings. Days with no valid values have zero hours and null features."""
    log_kwh = log_scale_kwh(KWH)
    days = group_by_day(nullify_non_finite_kwh(readings), [METER_ID]).agg(hourly_mean())
    return (
        days.select(METER_ID, DAY, F.explode(HOUR_KWH).alias(KWH))
        .groupBy(METER_ID, DAY)
        .agg(
            F.count(KWH).alias("n_hours"),
            (F.avg(KWH) * HOURS_PER_DAY).alias("day_kwh"),
            F.avg(log_kwh).alias("level"),
            F.min(log_kwh).alias("floor"),
            F.max(log_kwh).alias("peak"),
            log_scale_kwh(F.stddev_pop(KWH) * 4).alias("swing"),
        )
    )


def _anomaly_scores() -> dict[str, Column]:
    """Return the score expression for each anomaly reason, in priority order."""
    level, floor, peak, swing = (
        F.col(f"{feature}_score") for feature in DAILY_FEATURES
    )
    is_baseload_only = F.col("peak") < F.col("floor") / 2
    return {
        "low_use": -level,
        "flat_load": -swing,
        "high_baseload": F.when(is_baseload_only, floor),
        "high_use": level,
        "spike": peak,
    }


def anomalous_days(
    readings: DataFrame, min_score: float = 5.0, min_days: int = 6, min_hours: int = 20
) -> DataFrame:
    """Rank each meter's anomalous days for review, each with a likely ``reason``.

    Four daily features are compared with the meter's weekday or weekend median: the mean, minimum, maximum and
    standard deviation of hourly usage. The fleet-wide deviation for that day is subtracted to control for weather and
    holidays. ``score`` is the largest remaining deviation, in robust standard deviations.
    ``low_use`` suggests vacancy or a bypass, ``flat_load`` tampering or a stuck meter, and ``high_baseload`` an
    appliance that never switches off.

    Days that cannot be scored rank last, with a null score: ``few_readings`` if there are fewer than ``min_hours`` valid
    hours, as when a meter goes offline, and ``no_norm`` if the baseline for that day type has under ``min_days`` days.
    """
    day_type_window = Window.partitionBy(METER_ID, is_weekend(DAY))
    has_enough_hours = F.col("n_hours") >= min_hours
    baselines = {
        name: F.median(F.when(has_enough_hours, F.col(name))).over(day_type_window)
        for name in ("day_kwh", *DAILY_FEATURES)
    }
    skip_reason = F.when(~has_enough_hours, "few_readings").when(
        F.count_if(has_enough_hours).over(day_type_window) < min_days, "no_norm"
    )
    days = checkpointed(
        _compute_daily_features(readings).withColumns(
            {
                "reason": skip_reason,
                "usual_kwh": baselines["day_kwh"],
                **{c: F.col(c) - baselines[c] for c in DAILY_FEATURES},
            }
        )
    )
    deviations = days.filter(F.isnull("reason"))
    n_peers_squared = F.pow(F.count("*") - 1, 2)
    fleet_weight = n_peers_squared / (n_peers_squared + _HALF_WEIGHT_FLEET_SIZE**2)
    fleet = deviations.groupBy(DAY).agg(
        *(
            (fleet_weight * F.percentile_approx(c, 0.5)).alias(f"fleet_{c}")
            for c in DAILY_FEATURES
        )
    )
    residuals = deviations.join(fleet, DAY).withColumns(
        {
            feature: F.col(feature) - F.col(f"fleet_{feature}")
            for feature in DAILY_FEATURES
        }
    )
    meter_window = Window.partitionBy(METER_ID)
    spreads = {
        feature: F.greatest(
            F.median(F.abs(feature)).over(meter_window) * _SIGMA_PER_MAD,
            F.lit(_MIN_SPREAD),
        )
        for feature in DAILY_FEATURES
    }
    scores = _anomaly_scores()
    anomalies = (
        residuals.withColumns(
            {
                f"{feature}_score": F.col(feature) / spread
                for feature, spread in spreads.items()
            }
        )
        .withColumn("score", F.greatest(*scores.values()))
        .withColumn(
            "reason",
            F.coalesce(
                *(
                    F.when(score >= min_score, reason)
                    for reason, score in scores.items()
                )
            ),
        )
        .filter(F.col("score") >= min_score)
    )
    return anomalies.unionByName(
        days.dropna(subset=["reason"]), allowMissingColumns=True
    ).select(
        METER_ID,
        DAY,
        F.row_number().over(meter_window.orderBy(F.desc("score"), DAY)).alias("place"),
        "score",
        "reason",
        round_kwh("day_kwh").alias("day_kwh"),
        round_kwh("usual_kwh").alias("usual_kwh"),
    )
