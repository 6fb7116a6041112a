"""SentencePiece encoding and decoding, with encoding expressed as relational operations.

Texts are pre-tokenized into words at boundaries that no piece can span. Each distinct word is segmented once: its
substrings are joined to the piece table, the matches are grouped into a lattice, and a higher-order aggregate runs
Viterbi over it. The aggregate stores a path for every position, so words longer than ``MAX_WORD_BYTES`` are instead
segmented, without splitting, in a Python worker. The per-word token ids are then concatenated in text order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.piece_table import MAX_IDS, MAX_WORD_BYTES, SPACE_MARK, PieceTable
from meterworks.llm.texts import (
    Words,
    to_bytes_and_offsets,
    min_count_for_budget,
    from_bytes,
    hash_texts,
    get_offsets,
    find_sorted_positions,
    iter_slices,
    temp_column_name,
    sanitize_text,
    with_fields,
)
from meterworks.operators.skew import skew_join
from meterworks.session import checkpointed, settings_in_force

# A path is a flat numeric array: its cost, then _COST_END, then _STEP + position * MAX_IDS + id for each piece.
# This makes paths comparable by cost and avoids nested values in the aggregate, which Spark evaluates slowly.
_COST_END, _STEP = 2.0**49, 2.0**50
_NO_PIECE = MAX_IDS - 1
_CHARS_PER_TASK = 100_000
_AGG_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def segment(words: DataFrame, table: PieceTable) -> DataFrame:
    """Add ``ids``, the token ids on the lowest-cost lattice path of each ``word``. Input rows must be distinct."""

    def segment_in_python(batch: pa.Array) -> list[tuple]:
        return [(table.ids_of(word),) for word in batch.to_pylist()]

    is_long = F.octet_length("word") > MAX_WORD_BYTES
    # A lattice is much larger than its word, so size partitions by character count. Tasks can then avoid a sort.
    n_chars = dict(words.groupBy(is_long).agg(F.sum(F.length("word"))).collect())
    segmented = _segment_in_jvm(
        words.filter(~is_long).repartition(
            1 + n_chars.get(False, 0) // _CHARS_PER_TASK, "word"
        ),
        table,
    )
    if True in n_chars:
        long_words = words.filter(is_long).repartition(
            1 + n_chars[True] // _CHARS_PER_TASK, "word"
        )
        segmented = segmented.unionByName(
            with_fields(long_words, F.col("word"), "ids array<int>", segment_in_python)
        )
    with settings_in_force(
        words.sparkSession, {_AGG_FALLBACK_THRESHOLD_KEY: str(_CHARS_PER_TASK)}
    ):
        return checkpointed(segmented.hint("rebalance"))


def _segment_in_jvm(words: DataFrame, table: PieceTable) -> DataFrame:
    """Add ``ids`` to words of at most ``MAX_WORD_BYTES``, without leaving the JVM."""
    spark = words.sparkSession
    start = F.col("start")
    end = F.col("end")
    length = F.length("word")
    rows = [
        {"piece": piece, "id": piece_id, "path": [*cost, _STEP + piece_id]}
        for piece, (piece_id, cost) in table.costs.items()
    ]
    schema = pa.schema(
        {"piece": pa.string(), "id": pa.int32(), "path": pa.list_(pa.float64())}
    )
    pieces = checkpointed(spark.createDataFrame(pa.Table.from_pylist(rows, schema)))
    spans = words.withColumn("start", F.explode(F.sequence(F.lit(0), length - 1)))
    max_end = F.least(start + max(map(len, table.costs)), length)
    spans = spans.withColumn("end", F.explode(F.sequence(start + 1, max_end)))
    spans = spans.withColumn("piece", F.col("word").substr(start + 1, end - start))
    matches = spans.join(F.broadcast(pieces), "piece", "left").filter(
        F.col("id").isNotNull() | (end == start + 1)
    )
    char_step = F.when(
        end == start + 1, _STEP + start * MAX_IDS + F.coalesce("id", F.lit(_NO_PIECE))
    )
    edge = F.when(
        F.size("path") > 1,
        F.struct("start", "end", (start * float(MAX_IDS)).alias("shift"), "path"),
    )
    lattices = matches.groupBy(*words.columns).agg(
        F.sort_array(F.collect_list(char_step)).alias("letters"),
        F.collect_list(edge).alias("edges"),
    )
    steps = F.filter(_viterbi(table), lambda x: x >= _STEP)
    ids = F.flatten(
        F.transform(steps, lambda step: _step_to_ids((step - _STEP).cast("int"), table))
    )
    return lattices.select(*words.columns, ids.alias("ids"))


def _viterbi(table: PieceTable) -> Column:
    """Return a word's lowest-cost path. Entry ``i`` of the accumulator is the best path to position ``i``."""

    def extend_with_char(path: Column, char_step: Column) -> Column:
        return F.array_append(
            path if table.by_merges else add_cost(path, F.lit(table.unknown_cost)),
            char_step,
        )

    def extend_with_edge(path: Column, edge: Column) -> Column:
        shift = edge["shift"]
        if table.by_merges:
            return F.sort_array(
                F.concat(path, F.transform(edge["path"], lambda x: x + shift))
            )
        return F.array_append(add_cost(path, edge["path"][0]), edge["path"][1] + shift)

    def add_cost(path: Column, cost: Column) -> Column:
        return F.array_prepend(F.slice(path, 2, F.size(path)), path[0] + cost)

    def append_best_path(best_paths: Column, end: Column) -> Column:
        incoming_edges = F.filter("edges", lambda edge: edge["end"] == end)
        char_step = F.element_at("letters", end)
        best_edge_path = F.array_min(
            F.transform(
                incoming_edges,
                lambda edge: extend_with_edge(best_paths[edge["start"]], edge),
            )
        )
        return F.array_append(
            best_paths,
            F.least(
                extend_with_char(F.element_at(best_paths, -1), char_step),
                best_edge_path,
            ),
        )

    initial_paths = F.lit([[_COST_END] if table.by_merges else [0.0, _COST_END]]).cast(
        "array<array<double>>"
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.size("letters")),
        initial_paths,
        append_best_path,
        lambda acc: F.element_at(acc, -1),
    )


def _step_to_ids(step: Column, table: PieceTable) -> Column:
    fallback = F.array(F.lit(table.unknown_id))
    if table.first_byte_id is not None:
        char = F.col("word").substr(F.floor(step / MAX_IDS).cast("int") + 1, F.lit(1))
        hex_bytes = F.regexp_extract_all(F.hex(char), F.lit(".."), 0)
        fallback = F.transform(
            hex_bytes,
            lambda hex_byte: F.conv(hex_byte, 16, 10).cast("int") + table.first_byte_id,
        )
    return F.when(step % MAX_IDS == _NO_PIECE, fallback).otherwise(
        F.array(step % MAX_IDS)
    )


def _pretokenize(texts: pa.Array, inseparable: np.ndarray) -> Words:
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~inseparable[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.of(from_bytes(data, boundaries), np.searchsorted(boundaries, offsets))


def _broadcast_ids(
    words: DataFrame, vocab_size: int
) -> Broadcast[tuple[np.ndarray, pa.Array]]:
    """Broadcast sorted word hashes and their token ids. Spark sorts and downcasts them so they are copied only once."""
    downcast_ids = F.col("ids").cast(
        "array<short>" if vocab_size <= 2**15 else "array<int>"
    )
    hashes, ids = (
        words.select("hash", downcast_ids)
        .orderBy("hash")
        .toArrow()
        .combine_chunks()
        .columns
    )
    ids = ids.chunk(0) if len(ids) else pa.array([], ids.type)
    return words.sparkSession.sparkContext.broadcast((hashes.to_numpy(), ids))


def encode(
    documents: DataFrame,
    table: PieceTable,
    broadcast_bytes: int = 128 << 20,
    also_decode: bool = False,
) -> DataFrame:
    """Add ``ids``, the token ids of each ``text``, without truncation. Null or empty text yields an empty array.

    Token ids for the most frequent words are broadcast, up to ``broadcast_bytes``; the rest are joined to the
    documents. Duplicate rows are preserved, and empty input returns no rows. Other columns are preserved, but an
    existing ``ids`` column is replaced.

    ``also_decode`` adds ``decoded``, as ``decode`` would, without sending the ids to a worker a second time.
    """
    inseparable = table.inseparable()
    decoder = _make_decoder(table)
    normalized_text = F.replace(sanitize_text(), F.lit(SPACE_MARK), F.lit(" "))
    text = F.concat(
        F.when(F.octet_length("text") > 0, " ").otherwise(""), normalized_text
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in (
            _pretokenize(batch[0][row_slice], inseparable)
            for batch in batches
            for row_slice in iter_slices(batch[0])
        ):
            yield pa.record_batch(
                [words.distinct.cast(pa.string()), np.bincount(words.codes)],
                ["word", "n"],
            )

    counts = (
        documents.select(text)
        .mapInArrow(count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    words = segment(checkpointed(counts), table).select(
        F.xxhash64("word").alias("hash"), "n", "ids"
    )
    min_count = min_count_for_budget(words, 12 + 4 * F.size("ids"), broadcast_bytes)
    broadcast_lookup = _broadcast_ids(
        words.filter(F.col("n") >= min_count), len(table.texts)
    )

    def find_rare_words(texts: pa.Array) -> pa.StructArray:
        batch_words = _pretokenize(texts, inseparable)
        hashes = hash_texts(batch_words.distinct)
        is_rare = (find_sorted_positions(broadcast_lookup.value[0], hashes) < 0)[
            batch_words.codes
        ]
        offsets = np.concatenate([[0], is_rare.cumsum()])[batch_words.offsets].astype(
            np.int32
        )
        return _fields(
            {
                "rare": pa.ListArray.from_arrays(
                    offsets, hashes[batch_words.codes[is_rare]]
                )
            }
        )

    def encode_batch(
        texts: pa.Array, rare_lookup: pa.Array | None = None
    ) -> pa.StructArray:
        batch_words = _pretokenize(texts, inseparable)
        hashes = hash_texts(batch_words.distinct)
        indices = find_sorted_positions(broadcast_lookup.value[0], hashes)
        ids = (
            broadcast_lookup.value[1]
            .take(pa.array(indices, mask=indices < 0))
            .cast(pa.list_(pa.int32()))
        )
        if rare_lookup is not None:
            rare_hashes, rare_ids = rare_lookup.flatten().flatten()
            ids = pc.coalesce(
                ids, rare_ids.cast(ids.type).take(pc.index_in(hashes, rare_hashes))
            )
        ids = ids.take(batch_words.codes)
        ids = pa.ListArray.from_arrays(
            get_offsets(ids)[batch_words.offsets].astype(np.int32), ids.flatten()
        )
        return _fields(
            {"ids": ids, "decoded": decoder(ids)} if also_decode else {"ids": ids}
        )

    fields = "ids array<int>" + ", decoded string" * also_decode
    if min_count <= 1:
        return with_fields(documents, text, fields, encode_batch)
    join_key = temp_column_name()
    lookup_col = temp_column_name()
    keyed = documents.withColumn(join_key, F.xxhash64(text))
    rare_words = with_fields(keyed, text, "rare array<long>", find_rare_words).select(
        join_key, F.explode("rare").alias("hash")
    )
    rare_lookups = rare_words.distinct().join(words, "hash").groupBy(join_key)
    rare_lookups = rare_lookups.agg(
        F.collect_list(F.struct("hash", "ids")).alias(lookup_col)
    )
    return with_fields(
        skew_join(keyed, rare_lookups, [join_key], "left"),
        text,
        fields,
        encode_batch,
        F.col(lookup_col),
    ).drop(join_key, lookup_col)


def decode(
    encoded: DataFrame, table: PieceTable, output_col: str = "text"
) -> DataFrame:
    """Decode ``ids`` into ``output_col``, replacing any existing column with that name.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids decode to the unknown piece, and
    invalid UTF-8 bytes to U+FFFD. A ``SPACE_MARK`` in the original text decodes to a space, as in the model itself.
    """
    decoder = _make_decoder(table)
    ids = F.coalesce("ids", F.array())
    decoded = with_fields(
        encoded,
        ids,
        f"`{output_col}` binary",
        lambda batch: _fields({output_col: decoder(batch)}),
    )
    return decoded.withColumn(output_col, sanitize_text(output_col))


def _make_decoder(table: PieceTable) -> Callable[[pa.Array], pa.Array]:
    """Return a function that decodes lists of token ids to bytes and strips the leading space added by encoding."""
    piece_bytes = pa.array(table.texts, pa.binary())
    unknown_id = table.unknown_id

    def decode_ids(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, byte_offsets = to_bytes_and_offsets(
            piece_bytes.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < len(piece_bytes)),
                    flat_ids,
                    unknown_id,
                )
            )
        )
        offsets = get_offsets(ids)
        decoded = from_bytes(data, byte_offsets[offsets - offsets[0]])
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )

    return decode_ids


def _fields(columns: dict[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
