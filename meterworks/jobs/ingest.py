"""Daily ingestion and historical backfill of CSV exports into the landing folder and the staging table.

Inputs are never moved or deleted, and errors are never swallowed. Rejected data is reported under
``<landing folder>/_audit``. Each job reads one file per export or, with ``bundled``, files holding multiple exports.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.filesystem import HadoopPath
from meterworks.functions.dates import (
    OBJECT_SUFFIX,
    day_object_name,
    landing_day_for_run,
)
from meterworks.jobs.landing import land_objects, reload_staging
from meterworks.jobs.ledger import CAUGHT_UP, Ledger
from meterworks.operators import cleaning
from meterworks.operators.csv_exports import (
    FILE_ERROR,
    RECORD_NO,
    parse_export_records,
    rejected_files,
)
from meterworks.operators.date_ranges import label_ranges
from meterworks.operators.exports import CSV_SUFFIX
from meterworks.operators.imputation import impute_mean
from meterworks.operators.landing import OBJECT_KEY
from meterworks.schemas import (
    EXPORT_ID,
    METER_ID,
    OBJECT_NAME,
    RAW_KWH,
    RAW_TIME,
    RUN_DATE,
)
from meterworks.session import briefly_checkpointed, settings_in_force
from meterworks.sinks.folders import daily_runs, write_audit_report
from meterworks.sources.bundles import read_history_bundles
from meterworks.sources.drop_folder import (
    Household,
    list_files,
    read_history_exports,
    read_household_exports,
    run_folder,
    small_file_settings,
)

log = logging.getLogger(__name__)

FormDate = tuple[str, str, str]


def write_daily_audit(
    validation_results: DataFrame, landing_folder: str, batch: str
) -> None:
    """Report rejected exports with reasons, and accepted exports whose day has non-numeric or only missing values."""
    export_key = [EXPORT_ID, METER_ID, RUN_DATE]
    is_accepted = F.isnull("reason")
    write_audit_report(
        validation_results.filter(~is_accepted).select(*export_key, "reason"),
        landing_folder,
        "rejected_exports",
        batch,
    )
    non_numeric = validation_results.filter(is_accepted & ~F.col("is_numeric")).select(
        *export_key, "n_rows", "n_missing", "n_invalid"
    )
    write_audit_report(non_numeric, landing_folder, "non_numeric_exports", batch)
    all_missing = validation_results.filter(
        is_accepted & (F.col("n_rows") > 0) & (F.col("n_missing") == F.col("n_rows"))
    )
    write_audit_report(
        all_missing.select(*export_key, "n_rows"), landing_folder, "missing_days", batch
    )


@contextmanager
def read_once(
    lines: DataFrame, folder: str, require_export: bool = True
) -> Iterator[DataFrame]:
    """Checkpoint to a few large Parquet files so the CSVs are parsed once. With ``require_export``, fail if empty."""
    with ExitStack() as stack:
        with settings_in_force(
            lines.sparkSession, small_file_settings(lines.sparkSession)
        ):
            lines = stack.enter_context(briefly_checkpointed(lines))
        if require_export and lines.isEmpty():
            raise FileNotFoundError(f"No export found in {folder}")
        yield lines


@contextmanager
def _impute_if_enabled(objects: DataFrame, impute: bool) -> Iterator[DataFrame]:
    if not impute:
        yield objects
        return
    with briefly_checkpointed(objects) as objects:
        yield impute_mean(objects, OBJECT_KEY).select(*objects.columns)


def _land_runs(
    lines: DataFrame,
    landing_folder: str,
    batch: str,
    impute: bool = False,
    retract: bool = False,
) -> bool:
    """Validate, land and audit the meter runs in the parsed lines. Return whether any run had an export."""
    with (
        briefly_checkpointed(
            cleaning.get_latest_validation_results(
                cleaning.validate_daily_exports(lines)
            )
        ) as validation_results,
        _impute_if_enabled(
            cleaning.build_daily_landing_rows(lines, validation_results), impute
        ) as objects,
    ):
        object_keys = validation_results.filter(cleaning.has_export()).select(
            METER_ID, day_object_name(landing_day_for_run(RUN_DATE)).alias(OBJECT_NAME)
        )
        land_objects(
            objects, landing_folder, replacing=object_keys.dropna() if retract else None
        )
        daily_runs(landing_folder).upsert(
            cleaning.get_run_statuses(validation_results), [METER_ID, RUN_DATE]
        )
        write_daily_audit(validation_results, landing_folder, batch)
        return not object_keys.isEmpty()


def clean_daily(
    spark: SparkSession,
    drop_folder: str,
    landing_folder: str,
    run_date: datetime.date | None = None,
    impute: bool = False,
    bundled: bool = False,
    meter_id: int | None = None,
    require_export: bool = True,
) -> None:
    """Land the day before ``run_date``, or before every run in the drop folder, from each meter's latest export.

    Invalid kWh values are reported and landed as null. With ``impute``, nulls are filled with the meter's daily mean.
    With ``meter_id``, the folder holds that meter's plain ``*.csv`` downloads, and the latest one is cleaned.
    A previously landed day is retained if its latest export is rejected or empty. The run's files are always reread,
    and labelled files are recorded in the ledger so that catch-up and streaming jobs do not read them again.

    Each meter's run status is upserted into the ``daily_runs`` audit table by meter and run date. Only after that
    does a run with no exports fail, or log a warning if ``require_export`` is disabled.
    """
    folder = run_folder(drop_folder, run_date)
    batch = run_date.isoformat() if run_date else "all-runs"
    if meter_id is not None:
        raw_lines = read_household_exports(spark, drop_folder, meter_id, run_date)
        with read_once(
            cleaning.parse_daily_lines(raw_lines), folder, require_export
        ) as lines:
            export_found = _land_runs(lines, landing_folder, batch, impute)
    elif export_found := HadoopPath(spark, folder).exists():
        lines = Ledger(spark, landing_folder, bundled).take_in(
            list_files(spark, folder)
        )
        export_found = _land_runs(lines, landing_folder, batch, impute)
    if not export_found:
        if require_export:
            raise FileNotFoundError(f"No export found in {folder}")
        log.warning("No export found in %s", folder)


def land_pending_runs(
    spark: SparkSession,
    drop_folder: str,
    landing_folder: str,
    bundled: bool = False,
    household: Household | None = None,
) -> int:
    """Process every meter run with files added or modified since the last call, and return the number of such files.

    Already processed files are listed but not read, and other runs' days are not rewritten. The result is independent
    of arrival order: if a run's latest export is rejected, the day landed from an older export is retracted.
    An empty or missing drop folder has no pending runs. With ``household``, the files do not need labels or a
    specific file name.
    """
    if not HadoopPath(spark, drop_folder).exists():
        log.warning("%s does not exist yet", drop_folder)
        return 0
    ledger = Ledger(spark, landing_folder, bundled, household)
    with briefly_checkpointed(
        ledger.outstanding(list_files(spark, drop_folder, household), CAUGHT_UP)
    ) as pending_files:
        # Derive the batch name from its files, so a retry overwrites only its own audit reports.
        n_files, batch_hash = pending_files.agg(
            F.count("*"), F.hex(F.bit_xor(F.xxhash64(*pending_files.columns)))
        ).first()
        if n_files:
            with ledger.runs_of(pending_files) as lines:
                _land_runs(
                    lines, landing_folder, f"catch-up-{batch_hash}", retract=True
                )
            ledger.enter(pending_files, CAUGHT_UP)
    log.info("Caught up with %d files of %s", n_files, drop_folder)
    return n_files


def daily_ingest(
    spark: SparkSession,
    run_date: datetime.date,
    drop_folder: str,
    landing_folder: str,
    staging_table: str,
    impute: bool = False,
    bundled: bool = False,
    meter_id: int | None = None,
    meters: DataFrame | None = None,
    require_export: bool = True,
) -> None:
    """Clean and land the day before ``run_date``, then reload the staging table from the landing folder."""
    clean_daily(
        spark,
        drop_folder,
        landing_folder,
        run_date,
        impute,
        bundled,
        meter_id,
        require_export,
    )
    reload_staging(spark, landing_folder, staging_table, meters=meters)


def backfill(
    spark: SparkSession,
    history_folder: str,
    landing_folder: str,
    from_date: FormDate,
    to_date: FormDate,
    impute: bool = False,
    reject_junk_kwh: bool = True,
    bundled: bool = False,
    meter_id: int | None = None,
) -> str:
    """Land each meter's history for an inclusive date range as one object, and return the batch label.

    Dates use the export form's format: ``("03", "Aug", "2020")``. History reaches the staging table on the next
    reload. With ``impute``, missing kWh values are filled with the meter's mean over the range. Only each meter's
    latest export is used. A rerun replaces the object of every meter in its input, or deletes it if no rows remain.
    It rewrites only those meters' buckets and preserves other meters' rejections in the audit report.
    """
    date_columns = {
        f"{bound}_{part}": F.lit(value)
        for bound, date in (("from", from_date), ("to", to_date))
        for part, value in zip(("day", "month", "year"), date, strict=True)
    }
    date_range = label_ranges(spark.range(1).withColumns(date_columns)).first()
    if date_range.status != "ok":
        raise ValueError(
            f"The range from {from_date} to {to_date} is {date_range.status}"
        )
    object_name = date_range.batch_label + OBJECT_SUFFIX
    if meter_id is None:
        raw_lines = (read_history_bundles if bundled else read_history_exports)(
            spark, history_folder
        )
    else:
        raw_lines = read_household_exports(spark, history_folder, meter_id)
    with (
        read_once(
            cleaning.parse_history_lines(raw_lines, reject_junk_kwh), history_folder
        ) as lines,
        briefly_checkpointed(
            cleaning.validate_history_exports(lines)
        ) as validation_results,
        _impute_if_enabled(
            cleaning.build_history_landing_rows(
                lines,
                validation_results,
                object_name,
                date_range.from_date,
                date_range.to_date,
            ),
            impute,
        ) as objects,
    ):
        land_objects(
            objects,
            landing_folder,
            replacing=validation_results.select(
                METER_ID, F.lit(object_name).alias(OBJECT_NAME)
            ),
        )
        rejected = validation_results.dropna(subset=["reason"]).select(
            METER_ID, "reason"
        )
        write_audit_report(
            rejected,
            landing_folder,
            "rejected_histories",
            date_range.batch_label,
            replacing=validation_results.select(METER_ID),
        )
    log.info("Landed history %s in %s", date_range.batch_label, landing_folder)
    return date_range.batch_label


def scan_uploads(files: DataFrame, audit_folder: str, batch: str) -> DataFrame:
    """Return the raw timestamp and kWh of each record in manual ``*.csv`` uploads, and report unreadable files."""
    uploads = files.filter(F.col("file_name").endswith(CSV_SUFFIX)).select(
        "file_id", "csv_text"
    )
    write_audit_report(
        rejected_files(uploads).withColumnRenamed(FILE_ERROR, "reason"),
        audit_folder,
        "rejected_files",
        batch,
    )
    return (
        parse_export_records(uploads)
        .dropna(subset=[RECORD_NO])
        .select(
            "file_id",
            RECORD_NO,
            F.col(RAW_TIME).alias("raw_timestamp"),
            F.col(RAW_KWH).alias("raw_kwh"),
        )
    )
