"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length.

``chunk_documents`` tokenizes texts into chunks (pieces), ``pack`` assigns each chunk a sequence and an offset, and
``build_sequences`` concatenates the token ids. Token ids are stored in binary columns as little-endian uint32 values,
the layout a data loader would memory-map.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from meterworks.llm.bin_completion import minimize_bins
from meterworks.llm.texts import (
    as_bytes,
    to_bytes_and_offsets,
    from_bytes,
    get_offsets,
    iter_slices,
    temp_column_name,
    split_words,
    sanitize_text,
)
from meterworks.session import checkpointed

_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 4096


class _Encoder:
    """A per-worker tokenizer wrapper with a word cache.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words' ids. In that case each
    distinct word is encoded once, and up to ``max_cache_size`` words are cached for later batches.
    """

    def __init__(
        self, tokenizer_file: str, eos_id: int, max_cache_size: int = 1_000_000
    ):
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([eos_id], _ID_DTYPE).tobytes()
        self._remembered = max_cache_size
        self._known = {b"": self._end}
        probe = " It's 12  o'clock ,\tsaid\r\nthe\x0bold\x0cman .\n"
        self._by_word = self._whole(probe) == b"".join(
            self._whole(word) for word in probe.split()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of token ids, with the EOS id after each text, and each text's offset in the buffer."""
        if not self._by_word:
            return to_bytes_and_offsets(
                pa.array(
                    [self._whole(text) + self._end for text in texts.to_pylist()],
                    pa.binary(),
                )
            )
        words = split_words(texts).closed_with(b"")
        word_bytes = as_bytes(words.distinct)
        ids = list(map(self._known.get, word_bytes))
        cache_misses = [
            index for index, token_ids in enumerate(ids) if token_ids is None
        ]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, token_ids in zip(indices, self._each(word_bytes[indices])):
                ids[index] = token_ids
                if len(self._known) < self._remembered and len(word_bytes[index]) <= 32:
                    self._known[word_bytes[index]] = token_ids
        data, offsets = to_bytes_and_offsets(
            pa.array(ids, pa.binary()).take(words.codes)
        )
        return data, offsets[words.offsets]

    def _whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, _ID_DTYPE
        ).tobytes()

    def _each(self, words: np.ndarray) -> list[bytes]:
        encoding = self._tokenizer.encode(
            [word.decode() for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        data = np.array(encoding.ids, _ID_DTYPE).tobytes()
        starts = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * _ID_DTYPE.itemsize
        )
        return [data[start:stop] for start, stop in pairwise(starts.tolist())]


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents into chunks with columns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_id`` is appended to each document. Only documents with more than ``capacity`` ids are split, and only the
    last chunk can be shorter than that. Null or empty text yields just the EOS id. Rows are chunked independently,
    regardless of ``doc_id``. Other columns are ignored.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(
        _Encoder(tokenizer_file, eos_id)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for row_slice in iter_slices(texts):
                data, offsets = encoder.value.encode(texts[row_slice])
                n_chunks = -(-np.diff(offsets) // (capacity * _ID_DTYPE.itemsize))
                doc_indices = np.repeat(np.arange(len(n_chunks)), n_chunks)
                chunk_indices = (
                    np.arange(len(doc_indices))
                    - (n_chunks.cumsum() - n_chunks)[doc_indices]
                )
                ids = from_bytes(
                    data,
                    np.append(
                        offsets[doc_indices]
                        + chunk_indices * capacity * _ID_DTYPE.itemsize,
                        len(data),
                    ),
                )
                lengths = np.diff(get_offsets(ids)) // _ID_DTYPE.itemsize
                columns = [
                    doc_ids[row_slice].take(doc_indices),
                    chunk_indices.astype(np.int32),
                    chunk_indices * capacity,
                    lengths,
                    ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", sanitize_text()).mapInArrow(chunk_batches, schema)


def pack(
    chunks: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 16_384,
    steps_per_chunk: int = 50,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk. A ``length`` outside 1 to ``capacity`` is an error.

    Rows are distributed evenly into shards of about ``shard_pieces`` rows, independent of their content, so shards
    have similar length distributions and no key can cause skew. Each shard is packed by bin completion with a search
    budget of ``steps_per_chunk``. Sharding overhead is less than one sequence per shard. Chunks of equal length are
    assigned in row order. Other columns are preserved unless they share a name with an output column.
    """
    row_id_col = temp_column_name()
    shard_col = temp_column_name()
    chunks = chunks.drop("sequence_id", "offset")
    schema = (
        StructType(list(chunks.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    numbered = checkpointed(
        chunks.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    n_shards = max(1, math.ceil(numbered.count() / shard_pieces))

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(row_id_col)
        lengths = rows["length"].to_pylist()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"Every length must be from 1 to {capacity}")
        rows_by_length = defaultdict(list)
        for row in reversed(range(len(lengths))):
            rows_by_length[lengths[row]].append(row)
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_index, items in enumerate(
            minimize_bins(lengths, capacity, steps_per_chunk * max(len(lengths), 1000))
        ):
            offset = 0
            for length in items:
                row = rows_by_length[length].pop()
                sequence_ids[row], offsets[row] = bin_index, offset
                offset += length
        sequence_ids = sequence_ids * n_shards + rows[shard_col][0].as_py()
        packed = rows.drop_columns([row_id_col, shard_col]).append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets])

    sharded = numbered.withColumn(
        shard_col, F.pmod(F.xxhash64(row_id_col), F.lit(n_shards))
    )
    return (
        sharded.repartition(n_shards, shard_col)
        .groupBy(shard_col)
        .applyInArrow(pack_shard, schema)
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence of ``pack(chunk_documents(...))``, with its ``ids`` and chunk start ``offsets``."""
    parts = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part["ids"]))
    return parts.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )
