"""Byte-pair encoding and decoding, implemented as joins against word and token lookup tables.

BPE merges never cross word boundaries, so a text's token ids are the concatenated ids of its words. Spark splits the
texts into words, encodes each distinct word once, and joins its ids back to every occurrence.

Frequent words are the hot keys of that join, so a size-limited lookup table of them is broadcast. Only rare word
occurrences are shuffled, without their texts: first to the word table, then with their ids back to a checkpoint of the
documents. Both tables are bucketed, so neither is shuffled. Decoding joins each id to the token table, whose size is
fixed by the vocabulary.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from meterworks.llm.duplex import map_batches
from meterworks.llm.texts import (
    WHITE_SPACE,
    Words,
    as_bytes,
    to_bytes_and_offsets,
    min_count_for_budget,
    from_bytes,
    iter_slices,
    temp_column_name,
    sanitize_text,
    with_fields,
)
from meterworks.session import checkpointed, create_scratch_folder, clone_session

_ID_DTYPE = np.dtype("<u4")
# Possible final UTF-8 bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_END_BYTES = bytes([*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
# Splitting off trailing punctuation avoids a second word table entry for every word that ends a clause.
_PUNCTUATION_BYTES = b'.,;:!?#$%&*)"'
_PROBE_TEXT = (
    " It's 12  o'clock ,\tsaid\r\nthe\x0bold\x0cman.\u00a0 (No!) \"a*b\", x#1 & y;z:\n"
)
_BLOCKS_PER_TASK = 16
# An extra row costs far more than an extra join, so each row carries this many ids, with one join per id.
_IDS_PER_ROW = 8
# Without codegen, explode copies the whole input row for each output row. Splitting the ids into progressively
# smaller chunks keeps the cost linear in the text length rather than quadratic.
_CHUNK_SIZES = (_IDS_PER_ROW << 18, _IDS_PER_ROW << 12, _IDS_PER_ROW << 6)
# Worker memory overhead per broadcast word, excluding the bytes of the word and its ids.
_ENTRY_BYTES = 128
# Reuse the existing bucketing in joins, read many bucket files per task, and cap batch size for worker memory headroom.
_SPARK_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@dataclass(frozen=True)
class Vocabulary:
    """A BPE tokenizer, whether it drops whitespace, and each token id's decoded bytes, prefixed with ``separator``."""

    tokenizer: Tokenizer
    drops_space: bool
    pieces: dict[int, bytes]
    separator: bytes

    @classmethod
    def load(cls, tokenizer_file: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, with truncation and padding disabled.

        Raises ``ValueError`` if tokens can span words, or if the tokenizer has a decoder that is not byte-level.
        """
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        decoder = json.loads(config_json)["decoder"]
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = _PROBE_TEXT + "".join(
            f"a{token.content}, "
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        valid_modes = [
            drops_space
            for drops_space in (True, False)
            if _can_encode_by_word(tokenizer, probe, drops_space)
        ]
        if not valid_modes or decoder and decoder["type"] != "ByteLevel":
            raise ValueError(
                f"{tokenizer_file} does not encode word by word, or does not decode piece by piece"
            )
        token_to_bytes, separator = (
            (_make_byte_decoder(), b"") if decoder else (str.encode, b" ")
        )
        pieces = {
            token_id: separator + token_to_bytes(token)
            for token, token_id in tokenizer.get_vocab().items()
        }
        return cls(tokenizer, valid_modes[0], pieces, separator)


def _pretokenize(texts: pa.Array, drops_space: bool) -> Words:
    """Split texts at boundaries that no token can span. Whitespace is either dropped or attached to the next word."""
    data, offsets = to_bytes_and_offsets(texts)
    raw_bytes = data.tobytes()

    def is_in(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_space = is_in(WHITE_SPACE)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = (
        is_in(string.ascii_lowercase.encode())[:-1] & is_in(_PUNCTUATION_BYTES)[1:]
    )
    is_start[1:-1] |= (
        is_space[:-1]
        if drops_space
        else is_space[1:] & ~is_in(WHITE_SPACE + _UNICODE_SPACE_END_BYTES)[:-1]
    )
    is_start[offsets] = True
    keep_mask = np.append(~(is_space & drops_space), True)
    words = from_bytes(data[keep_mask[:-1]], np.flatnonzero(is_start[keep_mask]))
    return Words.of(
        words, np.searchsorted(np.flatnonzero(is_start & keep_mask), offsets)
    )


def _can_encode_by_word(tokenizer: Tokenizer, text: str, drops_space: bool) -> bool:
    words = _pretokenize(pa.array([text]), drops_space)
    ids_by_word = _encode_to_packed_ids(
        tokenizer, words.distinct.take(words.codes).cast(pa.string()).to_pylist()
    )
    return np.array_equal(
        to_bytes_and_offsets(ids_by_word)[0],
        to_bytes_and_offsets(_encode_to_packed_ids(tokenizer, [text]))[0],
    )


def _make_byte_decoder() -> Callable[[str], bytes]:
    """Return a function that converts a byte-level token to raw bytes.

    Byte-level tokens represent printable bytes as their Latin-1 characters, and all others as U+0100 onwards.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(unprintable)
    }
    return lambda token: (
        bytes(map(char_to_byte.get, token))
        if set(token) <= char_to_byte.keys()
        else token.encode()
    )


def _encode_to_packed_ids(tokenizer: Tokenizer, words: list[str]) -> pa.Array:
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    starts = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
    return from_bytes(
        np.array(encoding.ids, _ID_DTYPE).view(np.uint8), starts * _ID_DTYPE.itemsize
    )


def build_word_table(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its occurrence count ``n`` and its ``packed_ids``."""
    tokenizer_bc = documents_df.sparkSession.sparkContext.broadcast(
        vocabulary.tokenizer
    )
    drops_space = vocabulary.drops_space

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (
            _pretokenize(batch[0][span], drops_space)
            for batch in batches
            for span in iter_slices(batch[0])
        ):
            yield pa.record_batch(
                [words.distinct.cast(pa.string()), np.bincount(words.codes)],
                ["word", "n"],
            )

    def encode_words(words: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [_encode_to_packed_ids(tokenizer_bc.value, words.to_pylist())],
            ["packed_ids"],
        )

    partial_counts_df = map_batches(
        documents_df.select(sanitize_text()), count_words, "word string, n long"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
    return with_fields(word_counts_df, F.col("word"), "packed_ids binary", encode_words)


def _find_count_threshold(words_df: DataFrame, budget_bytes: int) -> int:
    """Return a count threshold such that the words at or above it fit in ``budget_bytes``.

    The initial power-of-two threshold could leave half the budget unused, so it is refined.
    """
    entry_size = _ENTRY_BYTES + F.octet_length("word") + F.octet_length("packed_ids")
    coarse_threshold = min_count_for_budget(words_df, entry_size, budget_bytes)
    thresholds = sorted(
        {max(1, coarse_threshold * sixteenths // 16) for sixteenths in range(9, 17)}
    )
    totals = words_df.agg(
        *(
            F.sum(F.when(F.col("n") >= threshold, entry_size))
            for threshold in thresholds
        )
    ).first()
    return next(
        threshold
        for threshold, total in zip(thresholds, totals)
        if (total or 0) <= budget_bytes
    )


def _block_id() -> Column:
    """Map ``row`` to one of its source partition's blocks. Row ids store the partition id above the low 33 bits."""
    return F.shiftright("row", 33) * _BLOCKS_PER_TASK + F.col("row") % _BLOCKS_PER_TASK


def _checkpoint_bucketed(df: DataFrame, n_buckets: int, column: str) -> DataFrame:
    """Checkpoint ``df`` bucketed by ``column``, so joins on that column do not shuffle it.

    Intended for data where each task holds few buckets. Spark only buckets named tables, so the checkpoint is
    temporarily registered in the current database.
    """
    spark = df.sparkSession
    table_name = f"{spark.catalog.currentDatabase()}.by_{column}{temp_column_name()}"
    writer = df.write.bucketBy(n_buckets, column)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=f"{create_scratch_folder(spark)}/rows",
        compression="zstd",
    )
    bucketed_df = clone_session(spark, _SPARK_CONF).table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _explode_chunks(df: DataFrame, chunk_size: int) -> DataFrame:
    """Explode to one row per chunk of ``ids``, with its offset in ``first``. Only the first chunk keeps ``head``."""
    chunk_offsets = F.sequence(
        F.lit(0), F.greatest(F.array_size("ids") - 1, F.lit(0)), F.lit(chunk_size)
    )
    return df.withColumn("first", F.explode(chunk_offsets)).withColumn(
        "head", F.when(F.col("first") == 0, F.col("head"))
    )


def _reassemble_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, pa.Array, np.ndarray]]:
    """Regroup exploded ``(head, part)`` rows into heads, parts and offsets. A non-null head marks a row's first part.

    This relies on broadcast joins preserving the streamed side's partitioning and order, which keeps a row's parts
    contiguous.
    """

    def merge_batches(
        buffered: list[pa.RecordBatch],
    ) -> tuple[pa.StructArray, pa.Array, np.ndarray]:
        heads, parts = pa.concat_batches(buffered).columns
        starts = pc.indices_nonzero(heads.is_valid())
        return (
            heads.take(starts),
            parts,
            np.append(starts.to_numpy().astype(np.int64), len(parts)),
        )

    buffered = []
    for batch in batches:
        if len(starts := pc.indices_nonzero(batch["head"].is_valid())):
            yield merge_batches([*buffered, batch[: starts[-1].as_py()]])
            buffered, batch = [], batch[starts[-1].as_py() :]
        buffered.append(batch)
    if buffered:
        yield merge_batches(buffered)


def _kept(
    df: DataFrame, keep: Sequence[str], result_ddl: str
) -> tuple[Column, StructType]:
    """Return the ``keep`` columns as a struct, and the output schema: those columns followed by ``result_ddl``."""
    result_schema = StructType.fromDDL(result_ddl)
    if not keep or set(keep) & set(result_schema.names):
        raise ValueError(
            f"keep must name at least one column, and none of {result_schema.names}"
        )
    return F.struct(*keep).alias("kept"), StructType(
        [*df.select(*keep).schema.toNullable(), *result_schema]
    )


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenize each row's full ``text`` and return the ``keep`` columns, ``ids`` and ``packed_ids``.

    The ids match the tokenizer's output, with no special tokens added. ``packed_ids`` stores them as little-endian
    uint32 values for a data loader to map. ``broadcast_bytes`` caps the broadcast size and does not affect the ids.

    Null or empty text produces no ids. Texts and words may have any length. Rows are encoded independently, so
    duplicate rows and null document ids are preserved. Empty input returns no rows. Other columns are ignored,
    regardless of name.
    """
    spark = documents_df.sparkSession
    passthrough, schema = _kept(documents_df, keep, "ids array<int>, packed_ids binary")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    indexed_df = documents_df.select(
        passthrough,
        sanitize_text().alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    texts_df = _checkpoint_bucketed(
        indexed_df.withColumn("block", _block_id()), n_buckets, "block"
    )
    words_df = _checkpoint_bucketed(
        build_word_table(texts_df, vocabulary), n_buckets, "word"
    )
    min_count = _find_count_threshold(words_df, broadcast_bytes)
    frequent_words = (
        words_df.filter(F.col("n") >= min_count).select("word", "packed_ids").toArrow()
    )
    lookup_bc = spark.sparkContext.broadcast(
        dict(zip(*map(as_bytes, frequent_words.columns)))
    )
    drops_space = vocabulary.drops_space

    def lookup_frequent_words(texts: pa.Array) -> tuple[Words, pa.Array]:
        """Split texts into words and look up each distinct word's ids in the broadcast. Rare words get null."""
        words = _pretokenize(texts, drops_space)
        return words, pa.array(
            list(map(lookup_bc.value.get, as_bytes(words.distinct))), pa.binary()
        )

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span] for batch in batches for span in iter_slices(batch["text"])
        ):
            words, frequent_ids = lookup_frequent_words(rows["text"])
            positions = np.flatnonzero(np.asarray(frequent_ids.is_null())[words.codes])
            row_indices = words.owners()[positions]
            rare_words = words.distinct.take(words.codes[positions]).cast(pa.string())
            columns = [
                rows["row"].take(row_indices),
                positions - words.offsets[row_indices],
                rare_words,
            ]
            yield pa.record_batch(columns, ["row", "position", "word"])

    def assemble_token_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span] for batch in batches for span in iter_slices(batch["text"])
        ):
            words, frequent_ids = lookup_frequent_words(rows["text"])
            take_indices = words.codes.copy()
            rare_ids = rows["rare"].flatten()
            take_indices[np.asarray(frequent_ids.is_null())[take_indices]] = len(
                frequent_ids
            ) + np.arange(len(rare_ids))
            data, offsets = to_bytes_and_offsets(
                pa.concat_arrays([frequent_ids, rare_ids]).take(take_indices)
            )
            offsets = offsets[words.offsets]
            ids = pa.ListArray.from_arrays(
                (offsets // _ID_DTYPE.itemsize).astype(np.int32), data.view("<i4")
            )
            yield pa.record_batch(
                [*rows["kept"].flatten(), ids, from_bytes(data, offsets)], schema.names
            )

    rare_words_df = map_batches(
        texts_df.select("row", "text"),
        extract_rare_words,
        "row long, position long, word string",
    )
    encoded_rare_df = rare_words_df.join(
        words_df.filter(F.col("n") < min_count), "word"
    ).select("row", "position", "packed_ids")
    ordered_ids = F.array_sort(F.collect_list(F.struct("position", "packed_ids")))[
        "packed_ids"
    ].alias("rare")
    rare_ids_df = (
        encoded_rare_df.withColumn("block", _block_id())
        .repartition(n_buckets, "block")
        .groupBy("block", "row")
        .agg(ordered_ids)
    )
    return map_batches(
        texts_df.join(rare_ids_df.hint("merge"), ["block", "row"], "left"),
        assemble_token_ids,
        schema,
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return the ``keep`` columns and ``text``.

    The text matches the tokenizer's decoding, so anything lost in encoding, such as case, is not restored. Null or
    empty ``ids`` decode to an empty string, null and out-of-vocabulary ids are skipped, and invalid UTF-8 becomes
    U+FFFD. Rows of any length are decoded in full and independently, without a shuffle. Empty input returns no rows.
    Other columns are ignored, regardless of name.
    """
    passthrough, schema = _kept(encoded_df, keep, "text binary")
    pieces_table = pa.table(
        {
            "id": pa.array(vocabulary.pieces, pa.int32()),
            "piece": list(vocabulary.pieces.values()),
        }
    )
    pieces_df = F.broadcast(
        checkpointed(encoded_df.sparkSession.createDataFrame(pieces_table))
    )
    separator_length = len(vocabulary.separator)

    def assemble_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for heads, parts, row_offsets in _reassemble_rows(batches):
            data, byte_offsets = to_bytes_and_offsets(parts)
            texts = pc.binary_replace_slice(
                from_bytes(data, byte_offsets[row_offsets]), 0, separator_length, b""
            )
            yield pa.record_batch([*heads.flatten(), texts], schema.names)

    chunks_df = encoded_df.select(passthrough.alias("head"), "ids")
    for size in _CHUNK_SIZES:
        chunks_df = _explode_chunks(chunks_df, size).select(
            "head", F.slice("ids", F.col("first") + 1, size).alias("ids")
        )
    joined_df = _explode_chunks(chunks_df, _IDS_PER_ROW)
    for i in range(_IDS_PER_ROW):
        joined_df = joined_df.withColumn("id", F.get("ids", F.col("first") + i))
        joined_df = joined_df.join(pieces_df, "id", "left").withColumnRenamed(
            "piece", f"piece_{i}"
        )
    part = F.concat(
        *(F.coalesce(f"piece_{i}", F.lit(b"")) for i in range(_IDS_PER_ROW))
    ).alias("part")
    return map_batches(
        joined_df.select("head", part), assemble_texts, schema
    ).withColumn("text", sanitize_text())
