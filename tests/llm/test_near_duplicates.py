"""Test SimHash and embedding near-duplicates and their connected components against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterworks.llm import embeddings, golay, simhash
from meterworks.llm.components import assign_component_ids
from tests.frames import INF, NAN, create_df, tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    sort_rows,
    brute_force_components,
    generate_text,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_near_duplicates():
    """Generate clusters in which each text is a small edit of the previous one, so some matches are only transitive."""
    rng, rows = random.Random(0), []
    for cluster in range(6):
        words = generate_text(cluster, 250).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "edit"
            rows.append((1_000 + len(rows) * 37 % 150, " ".join(words)))
    return rows


def test_words_within_two_bits_share_a_golay_key():
    words = np.random.default_rng(0).integers(1 << 23, size=300)
    keys = golay.fuzzy_keys(words)
    assert set((keys >= 0).sum(axis=1)) == {1, 6}
    for bit_a, bit_b in combinations(range(24), 2):
        flipped_keys = golay.fuzzy_keys(
            words ^ ((1 << bit_a | 1 << bit_b) & (1 << 23) - 1)
        )
        assert (
            (
                (keys[:, :, None] == flipped_keys[:, None, :])
                & (flipped_keys[:, None, :] >= 0)
            )
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize("distance", [0, 4, 5, 8])
def test_fingerprints_within_hamming_distance_share_a_bucket(distance):
    rng = random.Random(distance)
    for _ in range(500):
        fingerprint = rng.getrandbits(64)
        pair = np.array(
            [
                fingerprint,
                fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
            ],
            np.uint64,
        ).view(np.int64)
        buckets = [
            {
                int(b)
                for keys, _ in simhash.assign_buckets(pair[[n]], distance)
                for b in keys
            }
            for n in (0, 1)
        ]
        assert buckets[0] & buckets[1]


def test_all_four_bit_flips_share_a_bucket_with_original():
    flip_masks = np.bitwise_or.reduce(
        1 << np.array(list(combinations(range(64), 4))), axis=1
    )
    original = np.random.default_rng(0).integers(-(2**63), 2**63, 1)
    original_keys = np.concatenate(
        [keys for keys, _ in simhash.assign_buckets(original, 4)]
    )
    matched = [
        members[np.isin(keys, original_keys)]
        for keys, members in simhash.assign_buckets(original ^ flip_masks, 4)
    ]
    assert len(np.unique(np.concatenate(matched))) == len(flip_masks)


def test_unrelated_fingerprints_have_low_bucket_collision_rate():
    unrelated = np.random.default_rng(0).integers(-(2**63), 2**63, 800_000)
    sizes = (
        np.unique(keys, return_counts=True)[1]
        for keys, _ in simhash.assign_buckets(unrelated, 4)
    )
    assert sum((size * (size - 1) // 2).sum() for size in sizes) < len(unrelated) / 10


@pytest.mark.parametrize("block_rows", [3, 2048])
def test_simhash_components_match_brute_force(spark, block_rows):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_near_duplicates(),
        (7, generate_text(908).upper().replace("É", "é")),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    component_ids = brute_force_components(
        [row[0] for row in rows],
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4,
    )
    actual = simhash.near_duplicates(
        documents(spark, rows, ("fingerprint", "node")), block_rows=block_rows
    )
    unsigned = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in tuples(actual)
    ]
    assert sort_rows(unsigned) == sort_rows(
        zip([row[0] for row in rows], fingerprints, component_ids)
    )
    assert 20 < len(set(component_ids)) < len(set(fingerprints)) - 20


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (2, "A B"),
        (None, "a b"),
        (2, "c d"),
        (None, "e f"),
        (5, None),
        (6, ""),
    ]
    deduplicated = simhash.drop_near_duplicates(
        documents(spark, rows, ("component_id",))
    )
    assert tuples(deduplicated) == [
        (None, "e f", "junk"),
        (2, "A B", "junk"),
        (2, "c d", "junk"),
        (5, None, "junk"),
    ]
    assert tuples(simhash.drop_near_duplicates(documents(spark, []))) == []


def test_finds_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2_000, leaf) for leaf in range(1_000, 1_500)),
        (7, 7),
    ]
    nodes = create_df(
        spark,
        "node BIGINT, first_id BIGINT",
        [(n, -n) for n in [*chain, *range(1_000, 1_501), 2_000]],
    )
    actual = assign_component_ids(nodes, create_df(spark, "a BIGINT, b BIGINT", edges))
    assert tuples(actual.groupBy("component_id").count()) == [
        (-2_000, 501),
        (-1_500, 1),
        (-199, 200),
    ]


def create_vectors_df(spark, rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    columns = {
        name: pa.array([row[n] for row in rows], dtype)
        for n, (name, dtype) in enumerate(types.items())
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(
        {"keys": F.lit(1), "n_links": F.lit("junk")}
    )


@pytest.mark.parametrize(
    "block_rows, bits", [(8, None), (1024, None), (1024, embeddings.MOST_BITS)]
)
def test_embedding_near_duplicates_match_brute_force(spark, block_rows, bits):
    rng, rows = np.random.default_rng(0), []
    for centroid in rng.normal(size=(6, 16)):
        rows += [
            (len(rows) + n, list(centroid + rng.normal(size=16) * 0.16), n % 2)
            for n in range(40)
        ]
    vector = rows[0][1]
    rows += [
        (500, vector, 0),
        (500, vector, 0),
        (None, vector, 0),
        (501, [x * 1e300 for x in vector], 0),
        (502, vector, 7),
    ]
    rows += [(0, [1.0, 0.0], 0), (503, [1.0, 0.1], 0), (504, [1.0, -0.0], 0)]
    invalid_values = [
        (None, 0),
        ([], 0),
        ([0.0] * 16, 0),
        ([1.0, None], 0),
        ([1.0, NAN], 0),
        ([1.0, INF], 0),
        (vector, None),
    ]

    unit_vecs = [np.array(row[1]) / max(map(abs, row[1])) for row in rows]
    unit_vecs = [vec / np.linalg.norm(vec) for vec in unit_vecs]

    def is_linked(i, j):
        return (
            i != j
            and rows[i][2] == rows[j][2]
            and len(unit_vecs[i]) == len(unit_vecs[j])
            and unit_vecs[i] @ unit_vecs[j] >= 0.98
        )

    component_ids = brute_force_components([row[0] for row in rows], is_linked)
    n_links = [
        sum(bool(is_linked(i, j)) for j in range(len(rows))) for i in range(len(rows))
    ]
    expected = [
        (row[0], n, component, row[0] == component)
        for row, n, component in zip(rows, n_links, component_ids)
    ]
    invalid_rows = [(600 + n, *row) for n, row in enumerate(invalid_values * 2)]
    actual = embeddings.find_near_duplicates(
        create_vectors_df(spark, rows + invalid_rows), bits=bits, block_rows=block_rows
    )
    assert tuples(actual) == sort_rows(
        expected + [(row[0], 0, row[0], True) for row in invalid_rows]
    )
    assert 500 < sum(n_links) < 6 * 2 * 20 * 19


@pytest.mark.parametrize("n_vectors", [0, 1_000, 10**6, 10**8])
def test_hash_bits_scale_with_vector_count_and_tables_bound_miss_rate(n_vectors):
    bits = embeddings.required_hash_bits(n_vectors)
    collision_prob = (1 - np.arccos(0.98) / np.pi) ** bits
    assert (
        2**bits >= 16 * n_vectors
        and (1 - collision_prob) ** embeddings.required_hash_tables(0.98, bits, 1e-5)
        <= 1e-5
    )


def test_empty_vector_input_returns_no_rows(spark):
    assert tuples(embeddings.find_near_duplicates(create_vectors_df(spark, []))) == []
