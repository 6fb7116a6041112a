"""Test the manifest against full in-memory Merkle trees. All documents are synthetic."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterworks.llm.merkle import Manifest, compute_root_from_proof, get_proof_siblings
from tests.frames import create_df, local, tuples
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
)
SIZES = {
    "en": 513,
    "de": 64,
    "": 9,
    None: 8,
    "é": 2,
    "Z": 1,
    "😀": 1,
    "￿": 3,
    "fr": 65,
    "es": 7,
}
ROWS = [
    (n * 7 % 1009 - 5, "web", lang, n, f"Text {n}")
    for lang, size in SIZES.items()
    for n in range(size)
]
EDGE_CASE_DOCUMENTS = [
    (doc_id, None, "odd", None, text) for doc_id, text in EDGE_CASE_ROWS
]


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def build_reference_tree(nodes, fan_out):
    """Return the root hash and each node's proof: its ``(left, right)`` siblings at every level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // span
            start = node_index - node_index % fan_out
            proof.append(
                (nodes[start:node_index], nodes[node_index + 1 : start + fan_out])
            )
        nodes = [
            digest(nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
        span *= fan_out
    return nodes[0], proofs


def build_reference_manifest(rows, fan_out=8):
    """Return ``(row, leaf, subroot, root, proof)`` for each row."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row))):
        groups[row[2]].append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subtrees = [
        build_reference_tree([leaf(row) for row in groups[lang]], fan_out)
        for lang in langs
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row, leaf(row), subroot, root, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(
            langs, subtrees, subroot_proofs
        )
        for row, proof in zip(groups[lang], proofs)
    ]


def flat(proof):
    return [node for left, right in proof for node in left + right]


def collect_proofs(proofs):
    computed_root = compute_root_from_proof(F.col("leaf"), F.col("proof")).alias(
        "folded"
    )
    return tuples(
        proofs.select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            get_proof_siblings(F.col("proof")).alias("all"),
            computed_root,
        )
    )


def expected_proofs(rows, fan_out=8):
    reference = build_reference_manifest(rows, fan_out)
    return sort_rows(
        (row[0], leaf_hash, subroot, root, flat(proof), root)
        for row, leaf_hash, subroot, root, proof in reference
    )


@pytest.mark.parametrize(
    "fan_out, stride, levels", [(8, 3, [0, 3, 6]), (3, 2, [0, 2, 4, 6])]
)
def test_proofs_from_strided_levels_match_reference_trees(
    spark, space, fan_out, stride, levels
):
    conflicting_columns = {
        name: F.lit("junk") for name in ("tree", "node", "leaf", "position", "serial")
    }
    corpus = (
        create_df(spark, DOCUMENTS_SCHEMA, ROWS + EDGE_CASE_DOCUMENTS)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    Manifest.build(corpus, space.path("manifest"), fan_out=fan_out, stride=stride)
    assert sorted(
        path.name for path in local(space.path("manifest/rows")).iterdir()
    ) == [f"level-{n}" for n in levels]

    manifest = Manifest(spark, space.path("manifest"))
    expected = expected_proofs(ROWS + EDGE_CASE_DOCUMENTS, fan_out)
    assert (
        collect_proofs(manifest.proofs()) == expected
        and manifest.root() == expected[0][3]
    )
    requested_ids = create_df(spark, "doc_id BIGINT", [(2,), (2,), (None,), (5_000,)])
    assert collect_proofs(manifest.proofs(requested_ids)) == [
        row for row in expected if row[0] in (2, None)
    ]


def test_only_modified_missing_and_added_rows_fail_verification(spark):
    rows = [*((n, "web", "en", 1, "a") for n in range(20)), *EDGE_CASE_DOCUMENTS]
    modified = [
        (0, "web", "en", 1, "A"),
        (1, "web", "de", 1, "a"),
        (2, "web", "en", 1, None),
    ]
    added = [(4, "web", "en", 1, "one more"), (77, "web", "en", 1, "new")]
    copy_df = create_df(
        spark, DOCUMENTS_SCHEMA, [*modified, *added, *rows[4:]]
    ).withColumn("verified", F.lit("junk"))
    results = (
        Manifest.build(create_df(spark, DOCUMENTS_SCHEMA, rows))
        .verify(copy_df)
        .collect()
    )

    failed = [row for row in results if not row.verified]
    assert len(results) == len(rows) + len(added)
    assert sorted(
        (row.doc_id, row.leaf is not None, row.folded_root is not None)
        for row in failed
    ) == [
        (0, True, True),
        (1, True, True),
        (2, True, True),
        (3, True, False),
        (4, False, False),
        (77, False, False),
    ]


def test_rows_with_mismatched_counts_fail_verification(spark):
    unique, duplicated, missing, modified = (
        (doc_id, "web", "en", 1, "a") for doc_id in (900, 901, 902, 903)
    )
    rows = [unique, *[duplicated] * 3, missing, modified, *EDGE_CASE_DOCUMENTS]
    copy_rows = [
        *[unique] * 500,
        *[duplicated] * 2,
        (*modified[:4], "b"),
        (*modified[:4], "c"),
        *reversed(EDGE_CASE_DOCUMENTS),
    ]
    manifest = Manifest.build(create_df(spark, DOCUMENTS_SCHEMA, rows))
    copy_df = create_df(spark, DOCUMENTS_SCHEMA, copy_rows).withColumns(
        {"is_listed": F.lit("junk"), "n_found": F.lit("junk")}
    )

    before, after = Counter(rows), Counter(copy_rows)
    expected = [
        (row[0], leaf(row), before[row], after[row])
        for row in before | after
        if before[row] != after[row]
    ]
    assert tuples(manifest.differences(copy_df)) == sort_rows(expected)
    assert (
        tuples(manifest.differences(create_df(spark, DOCUMENTS_SCHEMA, rows[::-1])))
        == []
    )
    failed = manifest.verify(copy_df).filter("NOT verified")
    assert tuples(failed, "doc_id", "miscounted") == [
        (900, True),
        *[(901, True)] * 3,
        (902, False),
        (903, False),
    ]


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    single_row_manifest = Manifest.build(
        create_df(spark, DOCUMENTS_SCHEMA, [(None,) * 5])
    )
    assert collect_proofs(single_row_manifest.proofs()) == [
        (None, *[digest("-----")] * 3, [], digest("-----"))
    ]
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    empty_manifest = Manifest.build(empty_df)
    assert (
        empty_manifest.root() is None
        and tuples(empty_manifest.verify(empty_df), "doc_id") == []
    )
