"""File system operations that Spark's readers and writers don't expose. They work on any Hadoop URI."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote

from py4j.java_collections import JavaArray
from py4j.java_gateway import JVMView
from pyspark.sql import DataFrame, SparkSession


def _java_array_to_strings(jvm: JVMView, java_array: JavaArray | None) -> list[str]:
    """Convert a Java array to a list of strings in bulk, avoiding a Py4J round trip per element."""
    return (
        jvm.scala.Predef.genericWrapArray(java_array).mkString("\0").split("\0")
        if java_array
        else []
    )


def list_input_files(df: DataFrame) -> list[str]:
    """Return the DataFrame's input file paths in the same format as ``_metadata.file_path``."""
    return [
        path.replace(":///", ":/", 1)
        for path in _java_array_to_strings(df.sparkSession._jvm, df._jdf.inputFiles())
    ]


def to_escaped_globs(file_paths: Iterable[str]) -> list[str]:
    """URL-decode ``_metadata.file_path`` values and escape glob characters, so Spark reads them as literal paths."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in file_paths]


class HadoopPath:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def matching_paths(self) -> list[str]:
        """Expand this path as a glob pattern and return the matches."""
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.globStatus(self._path)
        )
        return _java_array_to_strings(self._jvm, paths)

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        with closing(self._system.create(self._path)) as stream:
            stream.write(text.encode())


class TempFolder(HadoopPath):
    """A new, empty directory that is deleted on application exit, or earlier by calling ``remove``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def outlive_application(self) -> None:
        """Cancel delete-on-exit, so the directory persists until ``remove`` is called."""
        self._system.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
