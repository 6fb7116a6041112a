"""Test SentencePiece encoding against the reference library and brute-force segmentation."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterworks.llm import lattice
from meterworks.llm.piece_table import PieceTable
from meterworks.llm.queries import tokenizer_file
from tests.frames import create_df, tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def table():
    return PieceTable.load(tokenizer_file("piece_bpe_32k.model"))


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 128 << 20])
def test_encoding_matches_sentencepiece_and_round_trips(
    spark, library, table, broadcast_bytes
):
    # Deliberately scrambled synthetic text: random pieces, runs of one character, and unknown characters.
    rng = random.Random(broadcast_bytes)
    fragments = [
        *rng.sample(sorted(table.costs), 3_000),
        *[" ", "  ", "l", "ll", "ss", "=", "-", "\n", "𒀀", "ก"] * 100,
    ]
    rows = [(n, "".join(rng.choices(fragments, k=30))) for n in range(150)]
    rows += [(200 + n, "a" + char * n + "b") for char in " =l" for n in range(40)]
    rows += EDGE_CASE_ROWS
    encoded = lattice.encode(
        documents(spark, rows, ("ids", "rare", "hash")), table, broadcast_bytes, True
    )
    actual = (
        lattice.decode(encoded, table, "again")
        .select("text", "ids", "decoded", "again")
        .collect()
    )
    assert len(actual) == len(rows)
    assert [
        row.text for row in actual if row.ids != library.encode(row.text or "")
    ] == []
    assert all(row.decoded == row.again == (row.text or "") for row in actual)


def test_very_long_word_round_trips(spark, table):
    texts = ["x" * 3_000, "ла" * 20_000, "a▁b"]
    decoded = lattice.decode(
        lattice.encode(documents(spark, list(enumerate(texts))), table), table
    )
    assert tuples(decoded, "text") == sorted(
        (text.replace("▁", " "),) for text in texts
    )


def test_long_runs_without_safe_split_point_match_sentencepiece(spark, library, table):
    # Synthetic text that deliberately has no safe split points.
    rng = random.Random(0)
    texts = [
        "a" + pattern * n + "b"
        for pattern in (" ", "=", "-", "l", "ла", "the")
        for n in (511, 512, 513, 1_001)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=5_000))
        for alphabet in ("aeinrst", "=-", "аеинот")
    ] + ["ла" * 20_000]
    actual = tuples(
        lattice.encode(documents(spark, list(enumerate(texts))), table), "doc_id", "ids"
    )
    assert len(actual) == len(texts)
    assert [n for n, ids in actual if ids != library.encode(texts[n])] == []


def test_unigram_model_segments_long_word_without_chunking(spark):
    scores = {"a": (1, -5.0), "b": (2, -5.0), "ab": (3, -2.0), "ba": (4, -1.0)}
    table = PieceTable.of(scores, [b"?", *map(str.encode, scores)], by_merges=False)
    words = create_df(spark, "word STRING", [("ab" * 3_000 + "?",), ("abab",)])
    assert tuples(lattice.segment(words, table), "ids") == [
        ([1, *[4] * 2_999, 2, 0],),
        ([3, 3],),
    ]


def test_unigram_model_selects_highest_scoring_segmentation(spark):
    rng = random.Random(0)
    pieces = [
        "a",
        "b",
        *sorted({"".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(15)}),
    ]
    scores = {piece: (n, -rng.uniform(1, 5)) for n, piece in enumerate(pieces, 1)}
    words = {"".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(60)}

    def list_segmentations(word):
        return [
            [p, *rest]
            for p in pieces
            if word.startswith(p)
            for rest in list_segmentations(word[len(p) :])
        ] or [[]]

    table = PieceTable.of(scores, [b"?", *map(str.encode, pieces)], by_merges=False)
    ids_by_word = dict(
        tuples(
            lattice.segment(
                create_df(spark, "word STRING", [(word,) for word in {*words, "a?"}]),
                table,
            )
        )
    )
    assert ids_by_word.pop("a?") == [1, 0]
    for word in words:
        best_score = max(
            sum(scores[piece][1] for piece in path) for path in list_segmentations(word)
        )
        path = [pieces[n - 1] for n in ids_by_word[word]]
        assert "".join(path) == word and sum(
            scores[piece][1] for piece in path
        ) == pytest.approx(best_score)


def test_handles_edge_case_ids_and_empty_input(spark, library, table):
    word_id = library.encode("the")[0]
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids = F.expr(
        f"array(array(1, {word_id}, 2), array({word_id}, NULL, 99999), array({lead_byte_id}), array(), NULL)"
    )
    decoded = lattice.decode(
        spark.range(1).select(F.posexplode(ids).alias("n", "ids")), table
    )
    assert [text for _, text in tuples(decoded, "n", "text")] == [
        "the",
        "the ⁇  ⁇ ",
        "\ufffd",
        "",
        "",
    ]
    assert (
        tuples(lattice.decode(lattice.encode(documents(spark, []), table), table)) == []
    )
