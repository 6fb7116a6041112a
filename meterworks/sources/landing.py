"""Read the landing folder, which the jobs share with any tool that can upload a Parquet file::

    landing/object_group=day-20210111/meter_bucket=all/part-0.parquet    landed by a job, for many meters
    landing/history.parquet                                              uploaded, for the household
    landing/meter_id=17/20210111.parquet                                 uploaded, for meter 17
    landing/20210112.parquet.tmp                                         never opened

Three filters determine what is read. None of them modifies a file:

1. *By name.* Only ``*.parquet`` is read. As usual in Spark, names that start with ``_`` or ``.`` are ignored.
2. *By footer.* An upload that does not match the declared schema is rejected along with all its part files, since the
   remaining parts would look like a complete day. Files written by the jobs are not validated: each holds many
   meters, so a corrupt one should fail the load.
3. *By key.* An object landed by a job supersedes any upload with the same meter and object name.

A *plain* upload has only timestamp and kWh columns. It is a single object, named after its file or its enclosing
``*.parquet`` folder, and its upload time is its modification time. It belongs to the meter of the nearest
``meter_id=`` folder above it, defaulting to the household. The key filter therefore needs only its path: superseded
plain uploads are not scanned, and rows from the others need no join.

An upload may also include the other columns of ``LANDING_SCHEMA`` and hold many objects. These are filtered row by
row. For both kinds, the key lookup is pruned to the landed partitions that the uploaded object names map to.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property, reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterworks.filesystem import HadoopPath, list_input_files
from meterworks.functions.dates import OBJECT_SUFFIX
from meterworks.operators.skew import skew_join
from meterworks.schemas import (
    FILE_PATH,
    HOUSEHOLD_METER_ID,
    KWH,
    LANDING_SCHEMA,
    METER_ID,
    METER_BUCKET,
    OBJECT_NAME,
    TIME,
)
from meterworks.session import create_empty_df, settings_in_force
from meterworks.sinks.folders import OBJECT_GROUP
from meterworks.sources.drop_folder import listing_settings, modified_at
from meterworks.sources.footers import FOOTER_CHECK_SCHEMA, check_footers, file_version

_SCAN_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": f"*{OBJECT_SUFFIX}"}
_BUCKET_DIR_PREFIX = f"{METER_BUCKET}="
_KEY = [METER_ID, OBJECT_NAME]


class _FooterCheckResult(NamedTuple):
    """The result of ``check_footers`` for one uploaded file."""

    reason: str | None
    has_integers: bool = False
    is_plain: bool = False


class LandingFiles:
    """A snapshot of the landing folder. Raises an error if the folder does not exist.

    Files are classified by their paths, which the driver already holds for any scan. No data rows are collected.

    ``passed`` may hold cached results from earlier ``newly_passed`` calls. Those uploads are not revalidated unless
    their size or modification time has changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        meter_id: int = HOUSEHOLD_METER_ID,
        passed: DataFrame | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._meter_id = meter_id
        self._passed = passed
        # Pin the file listing before footers are listed, so a file that arrives in between is never read unvalidated.
        self._scan = self._scan_as(LANDING_SCHEMA)
        paths = list_input_files(self._scan)
        self._uploads = [
            path
            for path in paths
            if not path.split("/")[-2].startswith(_BUCKET_DIR_PREFIX)
        ]
        self._has_landed = len(self._uploads) < len(paths)

    def rows(self) -> DataFrame:
        """Return the rows that pass the name, footer and key filters, with the declared schema."""
        if not self._uploads:
            return self._scan
        if not self._has_landed:
            return self._uploaded(self._readable).drop(FILE_PATH)
        plain_paths = {path for path in self._readable if self._verdicts[path].is_plain}
        dfs = [self._landed()]
        if active_paths := plain_paths - self._superseded(plain_paths):
            dfs.append(self._uploaded(active_paths))
        if keyed_paths := self._readable - plain_paths:
            uploaded = self._uploaded(keyed_paths)
            # There is only one key per object, so use a shuffle hash join to avoid sorting the rows.
            dfs.append(
                skew_join(
                    uploaded,
                    self._landed_keys(uploaded).hint("shuffle_hash"),
                    _KEY,
                    "left_anti",
                )
            )
        return reduce(DataFrame.unionByName, (df.drop(FILE_PATH) for df in dfs))

    def uploaded_rows(self) -> DataFrame:
        """Return the rows of readable uploads, with their ``file`` and whether a landed object ``superseded`` them."""
        uploaded = self._uploaded(self._readable)
        landed_keys = self._landed_keys(uploaded).withColumn("superseded", F.lit(True))
        flagged = skew_join(uploaded, landed_keys, _KEY, "left").fillna(
            False, ["superseded"]
        )
        return flagged.withColumn("file", self._relative(F.col(FILE_PATH))).drop(
            FILE_PATH
        )

    def unreadable_files(self) -> DataFrame:
        """Return the uploads rejected by footer validation, with the relative path (``file``) and the ``reason``."""
        return self._listing(
            {
                path: result.reason
                for path, result in self._verdicts.items()
                if result.reason
            }
        )

    def other_tools_files(self) -> DataFrame:
        """Return each ``file`` not written by a job, with a ``reason`` if skipped: a footer error or ``other_name``."""
        non_parquet = {
            path: "other_name"
            for path in list_input_files(self._files)
            if not path.endswith(OBJECT_SUFFIX)
        }
        return self._listing(
            non_parquet
            | {path: result.reason for path, result in self._verdicts.items()}
        )

    def newly_passed(self) -> DataFrame | None:
        """Return the results for uncached uploads that passed footer validation, or None if there are none.

        Failures are not cached, because a stale one would silently exclude readings from every load.
        """
        passed_results = [row.asDict() for row in self._footers[1] if not row.reason]
        return (
            self._spark.createDataFrame(
                pa.Table.from_pylist(passed_results), FOOTER_CHECK_SCHEMA
            )
            if passed_results
            else None
        )

    @cached_property
    def _files(self) -> DataFrame:
        """All files, of any name. Listings go to the driver, so footer checks and non-Parquet reporting share one."""
        with settings_in_force(self._spark, listing_settings(self._spark)):
            return self._spark.read.load(
                self._folder, "binaryFile", recursiveFileLookup=True
            )

    @cached_property
    def _footers(self) -> tuple[list[Row], list[Row]]:
        """The cached footer results that are still valid, and fresh results for all other uploads."""
        if not self._uploads:
            return [], []
        files = self._files.filter(_path().endswith(OBJECT_SUFFIX) & ~_is_landed())
        cached_results = []
        if self._passed is not None:
            versions = files.select(
                _path().alias(FILE_PATH), file_version(LANDING_SCHEMA)
            )
            cached_results = self._passed.join(
                versions, [FILE_PATH, "version"], "left_semi"
            ).collect()
        if not (
            unchecked_paths := set(self._uploads)
            - {row[FILE_PATH] for row in cached_results}
        ):
            return cached_results, []
        files = (
            files.filter(_path().isin(sorted(unchecked_paths)))
            if cached_results
            else files
        )
        return (
            cached_results,
            check_footers(files, LANDING_SCHEMA, (TIME, KWH)).collect(),
        )

    @cached_property
    def _verdicts(self) -> dict[str, _FooterCheckResult]:
        """The validation result for each uploaded file. One invalid part file rejects all parts of its upload."""
        footer_results = {
            row[FILE_PATH]: _FooterCheckResult(
                row.reason, row.has_integers, row.has_optional is False
            )
            for rows in self._footers
            for row in rows
        }
        # Spark lists zero-byte files but returns no rows for them.
        results = {
            path: footer_results.get(path, _FooterCheckResult("no_footer"))
            for path in self._uploads
        }
        rejected = {
            self._whole_of(path) for path, result in results.items() if result.reason
        }
        valid_paths = (path for path, result in results.items() if not result.reason)
        return results | {
            path: _FooterCheckResult("other_part_unreadable")
            for path in valid_paths
            if self._whole_of(path) in rejected
        }

    @cached_property
    def _readable(self) -> set[str]:
        return {path for path, result in self._verdicts.items() if not result.reason}

    @cached_property
    def _depth(self) -> int:
        """The number of leading segments to strip for a relative path. The folder may itself be a single file."""
        folder = HadoopPath(self._spark, self._folder)
        return str(folder).rstrip("/").count("/") + (not folder.is_file())

    def _scan_as(self, schema: str) -> DataFrame:
        with settings_in_force(self._spark, listing_settings(self._spark)):
            return (
                self._spark.read.schema(schema)
                .options(**_SCAN_OPTIONS)
                .parquet(self._folder)
            )

    def _whole_of(self, path: str) -> str:
        """Return the relative path, without suffix, of a file's enclosing ``*.parquet`` folder, or else of the file."""
        return f"{path.split('/', self._depth)[-1]}/".partition(f"{OBJECT_SUFFIX}/")[0]

    def _landed(self) -> DataFrame:
        return self._scan.filter(_is_landed())

    def _landed_keys(self, objects: DataFrame) -> DataFrame:
        """Return the keys in the landed partitions that ``objects`` map to, out of one per day plus sixteen others."""
        groups = (
            objects.select(F.expr(OBJECT_GROUP)).distinct().collect()
            if self._has_landed
            else []
        )
        partition_dir = F.substring_index(F.substring_index(_path(), "/", -3), "/", 1)
        pruned = self._landed().filter(
            partition_dir.isin([f"object_group={group}" for (group,) in groups])
        )
        return pruned.select(_KEY).distinct()

    def _superseded(self, plain_paths: Collection[str]) -> set[str]:
        """Return the paths of plain uploads whose meter and object name match a landed object."""
        if not plain_paths:
            return set()
        files = self._spark.createDataFrame(pa.table({FILE_PATH: sorted(plain_paths)}))
        files = files.withColumns(self._key_of(F.col(FILE_PATH)))
        return {
            row[FILE_PATH]
            for row in files.join(self._landed_keys(files), _KEY, "left_semi").collect()
        }

    def _uploaded(self, paths: set[str]) -> DataFrame:
        """Read the given uploads. Spark pushes the path filter down to its listing, so no other file is opened."""
        integer_paths = {path for path in paths if self._verdicts[path].has_integers}
        df = self._attributed(self._scan.filter(self._is_among(paths - integer_paths)))
        if integer_paths:
            scan = self._scan_as(
                LANDING_SCHEMA.replace(f"{KWH} DOUBLE", f"{KWH} BIGINT")
            ).filter(self._is_among(integer_paths))
            df = df.unionByName(
                self._attributed(scan).withColumn(KWH, F.col(KWH).cast("double"))
            )
        return df

    def _is_among(self, paths: set[str]) -> Column:
        """Build a predicate matching these uploads. The plan lists them or their complement, whichever is smaller."""
        if 2 * len(paths) <= len(self._uploads):
            return _path().isin(sorted(paths))
        is_upload = ~_is_landed() if self._has_landed else F.lit(True)
        return is_upload & ~_path().isin(sorted(set(self._uploads) - paths))

    def _key_of(self, path: Column) -> dict[str, Column]:
        """Derive the meter ID and object name from a file path."""
        path_meter_id = F.regexp_extract(
            path, rf"\A.*/{METER_ID}=(-?\d+)/", 1
        ).try_cast("long")
        object_name = F.regexp_extract(
            self._relative(path), rf"([^/]*\{OBJECT_SUFFIX})(?:/|\z)", 1
        )
        return {
            METER_ID: F.coalesce(path_meter_id, F.lit(self._meter_id)),
            OBJECT_NAME: object_name,
        }

    def _attributed(self, scan: DataFrame) -> DataFrame:
        """Add the file path, and default the key and upload time from file metadata for rows with no object name."""
        defaults = {
            **self._key_of(_path()),
            "uploaded_at": modified_at(F.col("_metadata.file_modification_time")),
        }
        filled = {
            name: F.coalesce(name, F.when(F.isnull(OBJECT_NAME), value))
            for name, value in defaults.items()
        }
        return scan.withColumns({**filled, FILE_PATH: _path()})

    def _relative(self, path: Column) -> Column:
        relative_path = F.regexp_replace(path, rf"\A(?:[^/]*/){{{self._depth}}}", "")
        return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))

    def _listing(self, reasons: dict[str, str | None]) -> DataFrame:
        schema = "file STRING, reason STRING"
        files = [unquote(path.split("/", self._depth)[-1]) for path in reasons]
        table = pa.table(
            {"file": files, "reason": pa.array(reasons.values(), pa.string())}
        )
        return (
            self._spark.createDataFrame(table, schema)
            if reasons
            else create_empty_df(self._spark, schema)
        )


def _path() -> Column:
    return F.col("_metadata.file_path")


def _is_landed() -> Column:
    """Match files written by a job. Only the parent folder is checked, so higher folders may have any name."""
    return F.substring_index(_path(), "/", -2).startswith(_BUCKET_DIR_PREFIX)


def scan_landing(
    spark: SparkSession, landing_folder: str, meter_id: int = HOUSEHOLD_METER_ID
) -> DataFrame:
    """Read the landing folder. Uploads that specify no meter default to ``meter_id``."""
    return LandingFiles(spark, landing_folder, meter_id).rows()
