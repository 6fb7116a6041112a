"""Near-duplicate detection for embeddings, using random-hyperplane locality-sensitive hashing (LSH).

In each hash table, a vector's key records which side of each random hyperplane it falls on, so similar vectors are
likely to share a bucket. Candidate pairs in a bucket are verified by exact cosine similarity, one tile at a time. A
pair is counted only in the first table where it collides, which gives exact link counts without materializing pairs.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.components import merge_roots, assign_component_ids
from meterworks.llm.texts import get_offsets, with_fields
from meterworks.llm.tiles import LEFT, RIGHT, assign_tiles, map_tiles
from meterworks.operators.skew import skew_join
from meterworks.session import checkpointed

LEAST_BITS, MOST_BITS = 20, 31
BUCKETS_PER_VECTOR = 16


def required_hash_bits(n_vectors: int) -> int:
    """Return the key width, in bits, at which most of ``n_vectors`` unrelated vectors have no collisions."""
    return min(
        max((BUCKETS_PER_VECTOR * n_vectors).bit_length(), LEAST_BITS), MOST_BITS
    )


def required_hash_tables(threshold: float, bits: int, miss_rate: float) -> int:
    """Return the number of hash tables needed to keep the false negative rate at ``threshold`` within ``miss_rate``."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _normalize_rows(values: np.ndarray, dim: int) -> np.ndarray:
    matrix = values.reshape(-1, dim).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_lsh_keys(
    vectors: pa.Array, n_tables: int, bits: int, seed: int
) -> pa.StructArray:
    dims = np.diff(get_offsets(vectors))
    keys = np.empty((len(vectors), n_tables), np.int32)
    for dim in np.unique(dims):
        hyperplanes = np.random.default_rng([seed, dim]).normal(
            size=(dim, n_tables * bits)
        )
        sign_bits = (
            _normalize_rows(vectors.filter(dims == dim).flatten().to_numpy(), dim)
            @ hyperplanes
            > 0
        )
        keys[dims == dim] = sign_bits.reshape(-1, n_tables, bits) @ (
            1 << np.arange(bits)
        )
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * n_tables
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, keys.ravel())], ["keys"]
    )


def _verify_candidate_pairs(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, threshold: float, n_tables: int
) -> pa.RecordBatch:
    """Return the tile-local component root and link count for each node with verified links in its tile."""
    nodes, copies, sides, table_ids = (
        batch[name].to_numpy() for name in ("node", "copies", "side", "table")
    )
    keys = batch["keys"].flatten().to_numpy().reshape(-1, n_tables)
    values = batch["embedding"].flatten().to_numpy()
    offsets = get_offsets(batch["embedding"])
    offsets -= offsets[0]
    n_links, roots = np.zeros((2, len(batch)), np.int64)
    for start, stop in pairwise(tile_offsets.tolist()):
        unit_vectors = _normalize_rows(
            values[offsets[start] : offsets[stop]], offsets[start + 1] - offsets[start]
        )
        left = np.flatnonzero(sides[start:stop] != RIGHT)
        right = np.flatnonzero(sides[start:stop] != LEFT)
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
        a, b = np.nonzero(is_similar if sides[start] else np.triu(is_similar, 1))
        a, b = left[a], right[b]
        for earlier_keys in keys[start:stop, : table_ids[start]].T:
            if not len(a):
                break
            is_new_pair = earlier_keys[a] != earlier_keys[b]
            a, b = a[is_new_pair], b[is_new_pair]
        local_roots = np.arange(stop - start)
        merge_roots(local_roots, a, b)
        roots[start:stop] = start + local_roots
        np.add.at(n_links, start + a, copies[start + b])
        np.add.at(n_links, start + b, copies[start + a])
    has_links = n_links > 0
    return pa.record_batch(
        [nodes[has_links], nodes[roots[has_links]], n_links[has_links]],
        ["a", "b", "n_links"],
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and embedding, used as a join key to avoid shuffling the vectors."""
    return F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )


def find_near_duplicates(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    bits: int | None = None,
    miss_rate: float = 1e-5,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates in ``vectors_df(vec_id, embedding, label)``.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``threshold``. There are no false positives, and a true link is missed with probability at most ``miss_rate``.
    ``component_id`` is the minimum id in the connected component, and the row with that id is marked ``kept``. Unless
    ``bits`` is given, the key width and number of hash tables scale with the largest label's row count, which keeps
    buckets small while still meeting ``miss_rate``.

    A vector is never linked if its label is null, or if it is null, empty, all zeros or not all finite. Duplicate rows
    are preserved and linked to each other. A null id is the component id only if the component has no other id. Empty
    input returns no rows. Other columns are ignored. ``block_rows`` only affects task size.
    """
    if bits is None:
        label_counts_df = vectors_df.select("label").dropna().groupBy("label").count()
        bits = required_hash_bits(label_counts_df.agg(F.max("count")).first()[0] or 0)
    if not (0 < threshold < 1 and 0 < bits <= MOST_BITS):
        raise ValueError(
            f"threshold must lie between 0 and 1, and bits be from 1 to {MOST_BITS}"
        )
    n_tables = required_hash_tables(threshold, bits, miss_rate)
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    digests_df = vectors_df.select(
        "vec_id", F.when(is_valid, _vector_digest()).alias("digest")
    )
    valid_df = vectors_df.select("vec_id", "label", "embedding").filter(is_valid)

    distinct_df = valid_df.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    hashed_df = with_fields(
        distinct_df,
        F.col("embedding"),
        "keys array<int>",
        lambda v: _compute_lsh_keys(v, n_tables, bits, seed),
    )
    nodes_df = checkpointed(
        hashed_df.withColumns(
            {"node": F.monotonically_increasing_id(), "digest": _vector_digest()}
        )
    )

    members_df = nodes_df.select(
        "node", "label", F.size("embedding").alias("width"), F.posexplode("keys")
    )
    bucket = F.xxhash64("label", "width", "pos", "col")
    members_df = members_df.select(
        bucket.alias("bucket"), "node", F.col("pos").alias("table")
    )
    # Drop singleton buckets first, so vectors are only shuffled to buckets with candidate pairs.
    collisions_df = members_df.groupBy("bucket").count().filter(F.col("count") > 1)
    tiles_df = assign_tiles(
        checkpointed(skew_join(members_df, collisions_df, ["bucket"], "left_semi")),
        block_rows,
    )
    tiles_df = tiles_df.join(
        nodes_df.select("node", "copies", "keys", "embedding"), "node"
    )
    schema = "a long, b long, n_links long"
    edges_df = checkpointed(
        map_tiles(
            tiles_df,
            lambda *args: _verify_candidate_pairs(*args, threshold, n_tables),
            schema,
        )
    )

    link_counts_df = edges_df.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("to_others")
    )
    components_df = assign_component_ids(
        nodes_df.drop("keys", "label", "embedding"), edges_df
    ).join(link_counts_df, "node", "left")
    component_id = F.coalesce("component_id", "vec_id")
    return skew_join(digests_df, components_df, ["digest"], "left").select(
        "vec_id",
        (F.coalesce("to_others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
