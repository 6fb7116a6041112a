"""Ledger of processed files, which lets jobs share a drop folder without deleting files or reading them twice.

The first job to see a file parses it and stores the parsed lines, without personal data, under
``<landing folder>/_ledger``. The daily, catch-up and streaming jobs each apply their own validation rules to these
lines. A change in size or modification time makes a new file version, whose lines supersede the old ones.
Lines still apply after the source file is deleted, or after a household download is overwritten by a later run's.

The ledger is append-only. Each *intake* (ingestion batch) writes its lines to its own folder before recording its
files, so partial output from an interrupted intake is never referenced and its files are simply read again.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.filesystem import to_escaped_globs
from meterworks.operators.cleaning import parse_daily_lines
from meterworks.operators.landing import conform_to_schema
from meterworks.operators.skew import skew_join
from meterworks.operators.versions import get_latest_row, filter_latest_version
from meterworks.schemas import (
    EXPORT_ID,
    FILE_PATH,
    LEDGER_FILES_SCHEMA,
    LEDGER_LINES_SCHEMA,
    LINE_NO,
    METER_ID,
    RUN_DATE,
)
from meterworks.session import (
    UNSORTED_WRITE_SETTINGS,
    briefly_checkpointed,
    settings_in_force,
)
from meterworks.sinks.folders import PartitionedFolder
from meterworks.sinks.partitions import PartitionLayout
from meterworks.sources.bundles import is_bundle, read_bundle_files
from meterworks.sources.drop_folder import (
    Household,
    read_listed_exports,
    small_file_settings,
)

# Steps recorded per file: its parsed lines are stored, or a catch-up has landed the runs that they belong to.
PARSED, CAUGHT_UP = "parsed", "caught_up"

_FILE_VERSION_KEY = [FILE_PATH, "length", "modified_at"]
_RUN_KEY = [METER_ID, RUN_DATE]
_RUN_DATE_LAYOUT = PartitionLayout(RUN_DATE)


def _file_id() -> Column:
    return F.xxhash64(FILE_PATH)


class Ledger:
    """Ledger for one landing folder. ``files`` arguments are ``drop_folder.list_files`` rows for the same household."""

    def __init__(
        self,
        spark: SparkSession,
        landing_folder: str,
        bundled: bool = False,
        household: Household | None = None,
    ):
        if bundled and household:
            raise ValueError(
                "A drop folder holds either bundles or a household's plain downloads"
            )
        self._spark = spark
        self._bundled = bundled
        self._household = household
        self._folder = f"{landing_folder.rstrip('/')}/_ledger"
        self._entries = PartitionedFolder(
            f"{self._folder}/files", LEDGER_FILES_SCHEMA, _RUN_DATE_LAYOUT
        )

    def entries(self) -> DataFrame:
        """Return every completed ``step`` for each file version, with its ``intake`` timestamp in nanoseconds."""
        return self._entries.read(self._spark)

    def outstanding(self, files: DataFrame, step: str) -> DataFrame:
        """Return the files whose current version has not completed ``step``."""
        completed_entries = self._entries.read_around(files).filter(
            F.col("step") == step
        )
        return skew_join(
            files,
            _get_latest_entries(completed_entries),
            _FILE_VERSION_KEY,
            "left_anti",
        )

    def enter(self, files: DataFrame, step: str, intake_id: int | None = None) -> None:
        """Record ``step`` as complete. Call this last, so that an earlier failure only causes the step to be rerun."""
        entries = files.withColumns(
            {"step": F.lit(step), "intake": F.lit(intake_id or time.time_ns())}
        )
        self._entries.append(conform_to_schema(entries, LEDGER_FILES_SCHEMA))

    def take_in(self, files: DataFrame) -> DataFrame:
        """Ingest the files, even if already recorded, and return parsed lines. Non-exports yield a placeholder row."""
        intake_id = time.time_ns()
        with settings_in_force(
            self._spark, {**small_file_settings(self._spark), **UNSORTED_WRITE_SETTINGS}
        ):
            lines = parse_daily_lines(
                self._read(files).withColumn("file_id", _file_id()), "file_id"
            )
            lines.write.parquet(
                f"{self._folder}/lines/intake={intake_id}", partitionBy=RUN_DATE
            )
            self.enter(files, PARSED, intake_id)
        return self._lines([intake_id])

    @contextmanager
    def runs_of(self, files: DataFrame) -> Iterator[DataFrame]:
        """Yield all parsed lines for the meter runs that ``files`` belong to. Only files not yet parsed are read.

        An export may arrive in parts at different times, and takes the timestamp of its latest part. Redelivered lines
        are deduplicated, keeping the most recently modified file's version. ``is_asked`` flags lines from ``files``.
        """
        with briefly_checkpointed(self.outstanding(files, PARSED)) as unparsed_files:
            if not unparsed_files.isEmpty():
                self.take_in(unparsed_files)
        run_dates = _RUN_DATE_LAYOUT.values_in(files)
        parsed_entries = self._entries.read_partitions(self._spark, run_dates).filter(
            F.col("step") == PARSED
        )
        intake_ids = [
            row.intake for row in parsed_entries.select("intake").distinct().collect()
        ]
        stored_lines = self._lines(intake_ids).filter(
            _RUN_DATE_LAYOUT.within(run_dates)
        )

        requested_files = files.select(
            _file_id().alias("file_id"), F.lit(True).alias("is_asked")
        )
        file_versions = _get_latest_entries(parsed_entries).select(
            _file_id().alias("file_id"), "intake", "modified_at"
        )
        file_versions = file_versions.join(requested_files, "file_id", "left").fillna(
            False, ["is_asked"]
        )
        # Unrelated runs can only come from other files with the same run dates. Skip the semi joins if there are none.
        if not file_versions.filter(~F.col("is_asked")).isEmpty():
            run_keys = skew_join(
                stored_lines.select(*_RUN_KEY, "file_id").distinct(),
                requested_files,
                ["file_id"],
                "left_semi",
            ).select(_RUN_KEY)
            stored_lines = skew_join(stored_lines, run_keys, _RUN_KEY, "left_semi")
        lines = skew_join(
            stored_lines,
            F.broadcast(file_versions) if self._bundled else file_versions,
            ["file_id", "intake"],
        )
        with briefly_checkpointed(lines) as lines, _merge_export_parts(lines) as lines:
            yield lines

    def _read(self, files: DataFrame) -> DataFrame:
        if not self._bundled:
            return read_listed_exports(files, self._household)
        bundles = files.filter(is_bundle("file_name")).select(FILE_PATH).collect()
        return read_bundle_files(
            self._spark, to_escaped_globs(path for (path,) in bundles), other_files=True
        )

    def _lines(self, intake_ids: Iterable[int]) -> DataFrame:
        reader = self._spark.read.schema(LEDGER_LINES_SCHEMA).option(
            "basePath", f"{self._folder}/lines"
        )
        return reader.parquet(
            *(f"{self._folder}/lines/intake={intake_id}" for intake_id in intake_ids)
        )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return get_latest_row(
        entries, [FILE_PATH, RUN_DATE], ["intake"], ["length", "modified_at"]
    )


@contextmanager
def _merge_export_parts(lines: DataFrame) -> Iterator[DataFrame]:
    """Merge the parts of each export that spans multiple files. Single-file exports need no shuffle."""
    export_key = [*_RUN_KEY, EXPORT_ID]
    export_stats = lines.groupBy(export_key).agg(
        F.max("created_at").alias("newest_part"),
        (F.min("file_id") < F.max("file_id")).alias("is_spread"),
    )
    with briefly_checkpointed(
        export_stats.filter("is_spread").drop("is_spread")
    ) as multipart_exports:
        if multipart_exports.isEmpty():
            yield lines
            return
        multipart_lines = (
            skew_join(lines, multipart_exports, export_key)
            .withColumn("created_at", F.col("newest_part"))
            .drop("newest_part")
        )
        # Without this checkpoint, Spark would push the deduplication below the join above and shuffle all lines.
        with briefly_checkpointed(multipart_lines) as multipart_lines:
            deduplicated = filter_latest_version(
                multipart_lines,
                [*export_key, LINE_NO],
                ["modified_at", "intake", "file_id"],
            )
            with briefly_checkpointed(
                skew_join(
                    lines, multipart_exports, export_key, "left_anti"
                ).unionByName(deduplicated)
            ) as merged_lines:
                yield merged_lines
