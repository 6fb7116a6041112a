"""SimHash near-duplicate detection, using Golay-code fuzzy hashing to generate candidates.

A 64-bit fingerprint is split into three segments, and each segment is decoded to a few keys that tolerate two bit
flips. For any four bit flips, some segment has at most two of them while two of the four halves of the other
segments have none. Combining a key with two such halves therefore gives a 33-bit bucket key with no false negatives
and few collisions between unrelated texts. Candidates in a bucket are verified by exact Hamming distance, and the
resulting edges define connected components. Texts are never shuffled, and duplicate fingerprints only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterworks.llm.components import merge_roots, assign_component_ids
from meterworks.llm.golay import INDEX_BITS, TOLERANCE, fuzzy_keys
from meterworks.llm.texts import (
    HASH_SEED,
    as_bytes,
    temp_column_name,
    sanitize_text,
    with_fields,
)
from meterworks.llm.tiles import assign_tiles, map_tiles
from meterworks.operators.skew import skew_join
from meterworks.session import checkpointed

# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
_MAX_DISTANCE_WITH_HALVES = 4
MAX_DISTANCE = len(SEGMENTS) * (TOLERANCE + 1) - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(islice(hashes, 65535), "<u8")):
        bit_counts += (
            np.unpackbits(block.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(block)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def with_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``, computed after lowercasing A-Z and splitting on ASCII whitespace.

    A text shorter than a shingle is treated as one shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[tuple[int]]:
        return [(fingerprint(text, shingle_words),) for text in as_bytes(texts)]

    return with_fields(
        documents, sanitize_text(), "fingerprint long", compute_fingerprints
    )


def _bucket_patterns(
    max_distance: int,
) -> Iterator[tuple[Sequence[int], Sequence[tuple[int, int]]]]:
    """Yield the fuzzy-match segments and exact-match bit ranges of each bucket pattern.

    Any pair within ``max_distance`` matches on at least one pattern. Beyond four bit flips, exact matches on halves
    are not guaranteed, but at most one segment (two, from six flips up) can fail to share a fuzzy key.
    """
    segment_ids = range(len(SEGMENTS))
    if max_distance > _MAX_DISTANCE_WITH_HALVES:
        yield from (
            (fuzzy, ())
            for fuzzy in combinations(
                segment_ids, len(SEGMENTS) - max_distance // (TOLERANCE + 1)
            )
        )
        return
    halves = [
        ((offset, width // 2), (offset + width // 2, width - width // 2))
        for offset, width in SEGMENTS
    ]
    for fuzzy in segment_ids:
        other_halves = [
            half
            for segment_id in segment_ids
            if segment_id != fuzzy
            for half in halves[segment_id]
        ]
        yield from (([fuzzy], exact) for exact in combinations(other_halves, 2))


def assign_buckets(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of bucket keys and fingerprints. Fingerprints within ``max_distance`` share a bucket."""

    def extract_bits(offset: int, width: int) -> np.ndarray:
        return fingerprints >> offset & (1 << width) - 1

    segment_keys = [fuzzy_keys(extract_bits(*segment)) for segment in SEGMENTS]
    for pattern_id, (fuzzy, exact) in enumerate(
        patterns := list(_bucket_patterns(max_distance))
    ):
        row_indices = np.arange(len(fingerprints))
        bucket_keys = np.zeros(len(fingerprints), np.int64)
        for offset, width in exact:
            bucket_keys = bucket_keys << width | extract_bits(offset, width)
        for segment in fuzzy:
            entry_indices, key_indices = np.nonzero(
                segment_keys[segment][row_indices] >= 0
            )
            row_indices = row_indices[entry_indices]
            bucket_keys = (
                bucket_keys[entry_indices] << INDEX_BITS
                | segment_keys[segment][row_indices, key_indices]
            )
        yield bucket_keys * len(patterns) + pattern_id, fingerprints[row_indices]


def _verify_candidate_pairs(
    rows: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Check pairs in each tile by Hamming distance, at strides 1, 2, ..., and return a spanning forest of matches."""
    simhashes = rows["node"].to_numpy()
    sides = rows["side"].to_numpy()
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    roots = np.arange(len(simhashes))
    left, stride = roots.copy(), 1
    while len(left := left[left + stride < tile_ends[left]]):
        matches = left[
            np.bitwise_count(
                (simhashes[left] ^ simhashes[left + stride]).view(np.uint64)
            )
            <= max_distance
        ]
        matches = matches[sides[matches] + sides[matches + stride] == 0]
        merge_roots(roots, matches, matches + stride)
        stride += 1
    is_non_root = roots != np.arange(len(simhashes))
    return pa.record_batch(
        [simhashes[is_non_root], simhashes[roots[is_non_root]]], ["a", "b"]
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints match if they differ in at most ``max_distance`` bits. Null and empty texts have fingerprint 0 and
    match like any other. Rows with duplicate ids are each grouped by their own text. ``component_id`` is null only
    if all ids in the component are null. Empty input returns no rows. Other columns are ignored. ``block_rows``
    affects only task size.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    def explode_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in assign_buckets(batch["node"].to_numpy(), max_distance):
                yield pa.record_batch(list(columns), ["bucket", "node"])

    fingerprints = with_fingerprints(documents.select("doc_id", "text"), shingle_words)
    fingerprints = checkpointed(
        fingerprints.select("doc_id", F.col("fingerprint").alias("node"))
    )
    nodes = checkpointed(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    # Each fingerprint maps to about 95 buckets, so repartition the nodes across all tasks before the fan-out.
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = (
        nodes.select("node")
        .repartition(n_partitions, "node")
        .mapInArrow(explode_buckets, "bucket long, node long")
    )
    tiles = assign_tiles(members, block_rows)
    edges = map_tiles(
        tiles,
        lambda rows, offsets: _verify_candidate_pairs(rows, offsets, max_distance),
        "a long, b long",
    )
    grouped = skew_join(fingerprints, assign_component_ids(nodes, edges), ["node"])
    return grouped.select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the minimum id in each connected component.

    A content hash breaks ties between duplicate or null ids, and only one copy of identical rows is kept.
    """
    key_col = temp_column_name()
    count_col = temp_column_name()
    digest = F.unhex(
        F.md5(F.to_json(F.struct(*(documents[name] for name in documents.columns))))
    )
    keyed = documents.withColumn(
        key_col,
        F.struct(
            F.col("doc_id").isNull().alias("no_id"), "doc_id", digest.alias("row")
        ),
    )
    groups = near_duplicates(
        keyed.select(F.col(key_col).alias("doc_id"), "text"),
        shingle_words,
        max_distance,
    )
    canonical_keys = groups.filter(F.col("doc_id") == F.col("component_id")).groupBy(
        F.col("doc_id").alias(key_col)
    )
    canonical_keys = checkpointed(canonical_keys.agg(F.count("*").alias(count_col)))
    unique_rows = keyed.join(
        canonical_keys.filter(F.col(count_col) == 1), key_col, "left_semi"
    )
    deduped_rows = keyed.join(
        canonical_keys.filter(F.col(count_col) > 1), key_col, "left_semi"
    ).dropDuplicates([key_col])
    has_duplicates = not canonical_keys.filter(F.col(count_col) > 1).isEmpty()
    return (
        unique_rows.unionByName(deduped_rows) if has_duplicates else unique_rows
    ).select(*(documents[name] for name in documents.columns))
