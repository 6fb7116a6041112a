"""Streaming file sources."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from meterworks.filesystem import HadoopPath

# By default Spark ignores files modified over a week before the newest file, which would drop backlogs.
_MAX_FILE_AGE = "3650d"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    source_format: str = "parquet",
    max_files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a folder or a single file as a stream with the given schema."""
    if HadoopPath(spark, path).is_file():
        # The file source accepts only folders and globs, so use a glob that matches just this file.
        path = re.sub(r"([^/])\Z", r"[\1]", path)
    reader = (
        spark.readStream.format(source_format)
        .schema(schema)
        .options(maxFileAge=_MAX_FILE_AGE, **options)
    )
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(path)
