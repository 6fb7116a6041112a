"""Test word-table BPE encoding and decoding against the reference tokenizer run on full texts."""

import random
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from meterworks.llm import bpe
from meterworks.llm.queries import tokenizer_file
from meterworks.session import checkpointed, settings_in_force
from tests.frames import tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def generate_corrupted_texts(n_texts):
    """Generate deliberately corrupted synthetic texts from fragments that may tokenize differently at a split."""
    fragments = [
        *"aZs'.,!#*)\"7 \t\n\x0b\x1c\x85  ᠎̸́=éİΣ😀中",
        "'ll",
        "  ",
        "<|endoftext|>",
        "the",
    ]
    rng = random.Random(0)
    return [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for n in range(n_texts)
    ]


@pytest.mark.parametrize(
    "name, broadcast_bytes",
    [
        (TOKENIZER_FILES[0], 64 << 20),
        (TOKENIZER_FILES[0], 0),
        (TOKENIZER_FILES[1], 20_000),
    ],
)
def test_encode_and_decode_match_reference_tokenizer(spark, name, broadcast_bytes):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_corrupted_texts(800),
        (1_000, generate_text(1, 150_000)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    vocabulary = bpe.Vocabulary.load(tokenizer_file(name))
    corpus = documents(spark, rows, ("row", "block", "word", "position", "ids", "kept"))
    encoded = bpe.encode(corpus, vocabulary, ("doc_id", "position"), broadcast_bytes)
    decoded = bpe.decode(
        encoded, vocabulary, ("doc_id", "ids", "packed_ids", "position")
    )

    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        expected.append(
            (
                doc_id,
                ids,
                packed,
                "junk",
                tokenizer.decode(ids, skip_special_tokens=False),
            )
        )
    assert tuples(decoded) == sort_rows(expected)
    if name == "byte_bpe_50k.json":
        assert [row[-1] for row in expected] == [text or "" for _, text in rows]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(1)
    rows = [
        (n, [rng.randrange(rng.choice([256, 51_000])) for _ in range(n % 30)])
        for n in range(300)
    ]
    expected = [
        (n, tokenizer.decode(ids, skip_special_tokens=False)) for n, ids in rows
    ]
    invalid_rows = [(300, None), (301, [None, -1, 64])]
    encoded = spark.createDataFrame(
        [(*row, 1) for row in rows + invalid_rows],
        "doc_id long, ids array<long>, text int",
    )
    decoded = bpe.decode(encoded, bpe.Vocabulary.load(tokenizer_file(name)))
    assert tuples(decoded) == [*expected, (300, ""), (301, "a")]


@pytest.mark.parametrize("generated_code", ["true", "false"])
def test_decodes_very_long_rows_in_order_with_and_without_codegen(
    spark, generated_code
):
    vocabulary = bpe.Vocabulary.load(tokenizer_file(TOKENIZER_FILES[1]))
    lengths = [512, 513, 32_769, 2_200_000]
    # Ids 0 to 88 in this vocabulary map to consecutive characters starting at "!".
    ids = F.transform(
        F.sequence(F.lit(0), F.col("doc_id") - 1),
        lambda index: (index % 89).cast("int"),
    )
    encoded = checkpointed(
        spark.createDataFrame([(n,) for n in lengths], "doc_id long").withColumn(
            "ids", ids
        )
    )
    with settings_in_force(spark, {"spark.sql.codegen.wholeStage": generated_code}):
        decoded = tuples(
            bpe.decode(encoded, vocabulary).select("doc_id", F.crc32("text"))
        )
    assert decoded == [
        (n, zlib.crc32(bytes(33 + index % 89 for index in range(n)))) for n in lengths
    ]


def test_each_word_is_encoded_once_and_no_text_is_shuffled(spark):
    vocabulary = bpe.Vocabulary.load(tokenizer_file(TOKENIZER_FILES[0]))
    corpus = documents(spark, [(1, "to be, or not to be"), (2, "be")])
    counts = tuples(bpe.build_word_table(corpus, vocabulary), "word", "n")
    assert counts == [(",", 1), ("be", 3), ("not", 1), ("or", 1), ("to", 2)]
    with settings_in_force(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            bpe.encode(corpus, vocabulary, broadcast_bytes=200)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("Bucketed: true") == plan.count("Exchange hashpartitioning") == 2


def test_empty_input_returns_no_rows(spark):
    vocabulary = bpe.Vocabulary.load(tokenizer_file(TOKENIZER_FILES[0]))
    assert (
        tuples(bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary))
        == []
    )


def test_rejects_tokenizer_with_cross_word_tokens(tmp_path):
    tokenizer = Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")]))
    tokenizer.save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="word by word"):
        bpe.Vocabulary.load(str(tmp_path / "spanning.json"))
