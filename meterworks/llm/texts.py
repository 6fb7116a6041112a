"""Shared utilities for text operators: applying a function to a text column and splitting texts into words."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

WHITE_SPACE = b" \t\n\x0b\x0c\r"
HASH_SEED = 42
SLICE_BYTES = 4 << 20
SLICE_ROWS = 2048


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(
    df: DataFrame, source: Column, fields: str, func: Callable, *extra_cols: Column
) -> DataFrame:
    """Add or replace the columns defined by the DDL string ``fields``, without a shuffle.

    ``func`` receives a slice of ``source``, and of any ``extra_cols``, as Arrow arrays. It returns one tuple per
    row, or a struct array.
    """
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_fields(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*(column[chunk] for column in columns)), arrow_type)
            for chunk in iter_slices(columns[0])
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    # Mark the UDF nondeterministic, or Spark would inline it into a later filter and evaluate every row twice.
    result_col = temp_column_name()
    df = df.withColumn(
        result_col, compute_fields.asNondeterministic()(source, *extra_cols)
    )
    return df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def min_count_for_budget(words: DataFrame, size: Column, budget: int) -> int:
    """Return the lowest power-of-two threshold on count ``n`` that keeps the total ``size`` within ``budget``."""
    histogram = (
        words.groupBy((F.length(F.bin("n")) - 1).alias("level"))
        .agg(F.sum(size))
        .collect()
    )
    for exponent, total_size in sorted(histogram, reverse=True):
        if (budget := budget - total_size) < 0:
            return 2 << exponent
    return 1


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a batch of texts or lists into slices of about ``SLICE_BYTES`` to bound a task's working memory."""
    offsets = get_offsets(values)[:-1]
    slice_ids = offsets // SLICE_BYTES + np.arange(len(values)) // SLICE_ROWS
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the Arrow offsets: the start of each text or list, followed by the end of the last one."""
    if not len(values):
        return np.zeros(1, np.int64)
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    offsets = get_offsets(texts)
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. The inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a ``bytes`` object, whose ``split`` and ``lower`` are ASCII-only."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each text, matching Spark's ``xxhash64``."""
    return np.fromiter(
        map(xxh64_intdigest, as_bytes(texts), repeat(HASH_SEED)), np.uint64, len(texts)
    ).view(np.int64)


def find_sorted_positions(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the position of each value in a sorted array, or -1 if it is missing."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    # Searching in sorted order improves CPU cache locality on large arrays.
    order = np.argsort(values)
    positions = np.empty_like(order)
    positions[order] = np.minimum(
        np.searchsorted(sorted_array, values[order]), len(sorted_array) - 1
    )
    return np.where(sorted_array[positions] == values, positions, -1)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``.

    Each word is processed once in ``distinct``, and results are mapped to its occurrences by indexing with ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def closed_with(self, end_token: bytes) -> Words:
        """Return a copy with ``end_token`` appended to each text. The token must not be an existing word."""
        codes = np.insert(self.codes, self.offsets[1:], len(self.distinct))
        distinct = pa.concat_arrays([self.distinct, pa.array([end_token])])
        return Words(distinct, codes, self.offsets + np.arange(len(self.offsets)))


def split_words(texts: pa.Array, punctuation: bytes = b"") -> Words:
    """Split texts into words on ASCII whitespace and any given ASCII ``punctuation``."""
    if punctuation:
        data, offsets = to_bytes_and_offsets(texts)
        normalized = data.tobytes().translate(
            bytes.maketrans(punctuation, b" " * len(punctuation))
        )
        texts = from_bytes(np.frombuffer(normalized, np.uint8), offsets).view(
            pa.string()
        )
    word_lists = pc.ascii_split_whitespace(texts)
    word_bytes, starts = to_bytes_and_offsets(word_lists.flatten())
    # Leading or trailing whitespace produces an empty word.
    empty_idx = np.flatnonzero(starts[1:] == starts[:-1])
    list_offsets = get_offsets(word_lists)
    return Words.of(
        from_bytes(word_bytes, np.delete(starts, empty_idx)),
        list_offsets - np.searchsorted(empty_idx, list_offsets),
    )
