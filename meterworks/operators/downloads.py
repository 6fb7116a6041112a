"""Identify raw downloads that can be deleted. They contain PII and should not be retained longer than necessary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.functions.clock import parse_timestamp, to_interval_day
from meterworks.functions.kwh import coerce_kwh
from meterworks.operators.csv_exports import (
    CSV_TEXT,
    FILE_ERROR,
    RECORD_NO,
    parse_export_records,
)
from meterworks.operators.date_ranges import prune_day_partitions
from meterworks.operators.exports import CSV_SUFFIX
from meterworks.operators.skew import skew_join
from meterworks.schemas import DAY, KWH, METER_ID, RAW_KWH, RAW_TIME, TIME

IGNORED = "ignored"
UNREADABLE = "unreadable"
PENDING = "pending"
STORED = "stored"

_FILE_KEY = ["file_id", METER_ID]


def parse_download_records(files: DataFrame) -> DataFrame:
    """Parse ``csv_files`` rows into typed records. An ignored or unreadable file produces one row with a ``status``."""
    is_csv = F.col("file_name").endswith(CSV_SUFFIX)
    csv_text = F.when(is_csv, F.col(CSV_TEXT))
    records = parse_export_records(
        files.select(*_FILE_KEY, is_csv.alias("is_csv"), csv_text.alias(CSV_TEXT))
    )
    status = F.when(~F.col("is_csv"), IGNORED).when(F.isnotnull(FILE_ERROR), UNREADABLE)
    typed_cols = parse_timestamp(RAW_TIME).alias(TIME), coerce_kwh(RAW_KWH).alias(KWH)
    return records.select(*_FILE_KEY, status.alias("status"), RECORD_NO, *typed_cols)


def download_verdicts(records: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each file's ``status``, ``n_records`` and ``n_stored``, the number of its records found in ``readings``.

    A record is stored if a reading matches its meter, timestamp and, when the record has one, kWh value. A file is
    ``stored`` if all its records are, and ``pending`` otherwise. Only the days present in the records are read.
    """
    record_keys = records.select(METER_ID, TIME).dropna()
    pruned_readings = prune_day_partitions(
        readings, record_keys.select(to_interval_day(TIME).alias(DAY))
    )
    # A reading matches both records with the same kWh and records with a null kWh.
    matchable_kwh = F.explode(F.array(KWH, F.lit(None))).alias(KWH)
    stored_keys = skew_join(
        pruned_readings, record_keys, [METER_ID, TIME], "left_semi"
    ).select(METER_ID, TIME, matchable_kwh, F.lit(True).alias("proven"))
    flagged_records = skew_join(
        records, stored_keys.distinct(), [METER_ID, TIME, KWH], "left"
    )

    n_records, n_stored = (
        F.when(F.isnull("status"), F.count(name)) for name in (RECORD_NO, "proven")
    )
    record_counts = flagged_records.groupBy(*_FILE_KEY, "status").agg(
        n_records.alias("n_records"), n_stored.alias("n_stored")
    )
    ingestion_status = F.when(
        F.col("n_stored") < F.col("n_records"), PENDING
    ).otherwise(STORED)
    return record_counts.withColumn("status", F.coalesce("status", ingestion_status))
