"""Tests for secret scanning and password strength estimation. All credentials are synthetic."""

import random
from functools import cache

import pytest

from meterworks.llm import secret_scan
from meterworks.llm.guesses import (
    SEGMENT_BITS,
    GuessEstimator,
    brute_force_bits,
    find_repeats,
)
from tests.frames import tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_periodic_runs import brute_force_runs

GUESSER = GuessEstimator(["password", "summer", "dragon", "sum", "mer"])
HEX, ACCESS, STRONG = (
    "0a1b2c3d4e5f60718293a4b5",
    "AKIA" + "MADEUP0123456789",
    "x7#Qz!p2Lw9$",
)
EXPECTED_FINDINGS = {
    f"😀 TOKEN\" :'{HEX}'": [("assign", HEX), ("hex", HEX)],
    f"api_key=abcdef, apikey=abcde, x{ACCESS}x {ACCESS[:-1]} {HEX[1:]}": [
        ("assign", "abcdef"),
        ("access", ACCESS),
    ],
    "ſecret=abcdef toKen=abcdef".replace("K", "\u212a"): [],
    f"The password is {STRONG}. Or --password '{STRONG} x'": [
        ("credential", STRONG),
        ("credential", f"{STRONG} x"),
    ],
    f"db://admin:{STRONG}@host pwd: {STRONG}": [("credential", STRONG)] * 2,
    f"secret=abcdefg{STRONG}": [
        ("assign", "abcdefgx7"),
        ("credential", f"abcdefg{STRONG}"),
    ],
    "The password is required. pwd: <your_secret_name_here> pwd=qwertyuiop pwd=****************": [],
}


def test_dynamic_programming_matches_exhaustive_segmentation():
    rng = random.Random(0)
    for _ in range(200):
        value = "".join(
            rng.choices(
                ["summer", "Dr4gon", "1987", "qwer", "abab", "x", "7", "#", "é", "sum"],
                k=4,
            )
        )
        matches = list(GUESSER.matches(value))

        @cache
        def compute_min_bits(start):
            brute_force_segments = [
                (stop, sum(map(brute_force_bits, value[start:stop])))
                for stop in range(start + 1, len(value) + 1)
            ]
            segments = brute_force_segments + [
                (stop, bits) for offset, stop, bits in matches if offset == start
            ]
            return min(
                (
                    SEGMENT_BITS + bits + compute_min_bits(stop)
                    for stop, bits in segments
                ),
                default=0,
            )

        assert GUESSER.bits(value) == pytest.approx(compute_min_bits(0))


@pytest.mark.parametrize(
    "value",
    [
        "P@ssw0rdSUMMER",
        "1987-06-21",
        "zxcvbnm,./",
        "1qazxsw2",
        "k9k9k9k9k9k9",
        "mnopqrstu",
    ],
)
def test_common_patterns_score_far_fewer_bits_than_brute_force(value):
    assert GUESSER.bits(value) < min(30, 0.8 * sum(map(brute_force_bits, value)))


def test_repeats_of_any_period_match_brute_force():
    rng = random.Random(0)
    for _ in range(500):
        value = "".join(
            "".join(rng.choices("ab", k=rng.randrange(1, 20))) * rng.randrange(4)
            for _ in range(3)
        )
        runs = brute_force_runs(value, min_words=2, min_repeats=2)
        assert sorted(find_repeats(value)) == [
            (start, period, length // period) for start, length, period in runs
        ]


@pytest.mark.parametrize("length", [12, 13, 500])
def test_repetition_adds_few_bits(length):
    unit = "".join(random.Random(length).choices("bcdfgXYZ2689#%", k=length))
    assert (
        GUESSER.bits(unit * 4) <= GUESSER.bits(unit) + SEGMENT_BITS + 2
        and GUESSER.bits("0" * 50_000) < 30
    )


def test_common_words_are_exact_top_k_by_frequency(spark):
    corpus_df = documents(
        spark, [(1, "Eel eel eel eel dog dog dog cat cat cat bee bee ant")]
    )
    assert secret_scan.get_common_words(corpus_df, 2) == ["eel", "cat"]
    assert secret_scan.get_common_words(corpus_df, 9) == [
        "eel",
        "cat",
        "dog",
        "bee",
        "ant",
    ]


def test_spans_and_masking(spark):
    long_text = f"{generate_text(0, 30_000)} pwd={STRONG}"
    expected = {**EXPECTED_FINDINGS, long_text: [("credential", STRONG)]}
    corpus_df = documents(
        spark,
        [*enumerate(expected), *EDGE_CASE_ROWS],
        ("secrets", "masked_text", "row"),
    )
    scanned_rows = (
        secret_scan.find_secrets(corpus_df, words=[])
        .select("text", "secrets")
        .collect()
    )
    assert len(scanned_rows) == len(expected) + len(EDGE_CASE_ROWS)
    for text, spans in scanned_rows:
        assert [
            (span.kind, text[span.start : span.end]) for span in spans
        ] == expected.get(text, [])

    masked_df = secret_scan.mask_secrets(corpus_df, words=[])
    assert (
        masked_df.columns == corpus_df.columns
        and dict(tuples(masked_df, "doc_id", "text"))[0] == "😀 TOKEN\" :'[REDACTED]'"
    )
    assert tuples(masked_df.filter("doc_id > 900")) == tuples(
        corpus_df.filter("doc_id > 900")
    )
    assert (
        secret_scan.find_secrets(masked_df, words=[])
        .filter("size(secrets) > 0")
        .count()
        == 0
    )


def test_corpus_dictionary_includes_words_but_excludes_secrets(spark):
    rows = [
        (1, "Das ist selbstverständlich, ja."),
        (2, "Das Passwort ist selbstverständlich."),
    ]
    rows += [(3, "Das Passwort ist kqzjxwvhfbgy.")] * 20
    scanned_df = secret_scan.find_secrets(documents(spark, rows))
    assert set(tuples(scanned_df.filter("size(secrets) > 0"), "doc_id")) == {(3,)}
    assert tuples(secret_scan.find_secrets(documents(spark, []))) == []
