"""Tests for periodic run detection against a brute-force reference implementation."""

import random
from fractions import Fraction

import numpy as np
import pytest

from meterworks.llm.periodic_runs import find_runs, stable_argsort, most_repeated_run
from tests.frames import tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words


def brute_force_runs(words, min_words=24, min_repeats=3):
    """Return ``(start, length, period)`` runs sorted by start and period, keeping the smallest period per span."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos == len(words) - period or words[pos] != words[pos + period]:
                if pos + period - start >= max(min_words, min_repeats * period):
                    period_by_span.setdefault((start, pos + period - start), period)
                start = pos + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def strongest(runs):
    return max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)


def generate_nested_repeats(rng, depth=3):
    """Generate nested, overlapping runs with partial final periods from a three-word vocabulary."""
    if not depth:
        return rng.choices("abc", k=rng.randrange(1, 4))
    unit = generate_nested_repeats(rng, depth - 1)
    return (unit * 6)[
        : rng.randrange(len(unit), 6 * len(unit))
    ] + generate_nested_repeats(rng, rng.randrange(depth))


def collect_runs(spark, texts, **settings):
    result_df = find_runs(
        documents(spark, list(enumerate(texts))), **settings
    ).withColumn("best", most_repeated_run())
    rows = result_df.orderBy("doc_id").collect()
    return [
        (
            [tuple(run) for run in row.runs],
            row.collapsed_text,
            row.best and tuple(row.best),
        )
        for row in rows
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"min_words": 1}, {"min_words": 12}, {"min_words": 10, "min_repeats": 5}],
)
def test_runs_match_brute_force(spark, settings):
    rng, fibonacci = random.Random(0), ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        *(generate_nested_repeats(rng) for _ in range(150)),
        *(rng.choices("ab", k=200) for _ in range(20)),
        *fibonacci,
    ]
    expected = [brute_force_runs(words, **settings) for words in texts]
    assert sum(map(len, expected)) > 100
    assert collect_runs(spark, [" ".join(words) for words in texts], **settings) == [
        (runs, collapse_runs(words, runs), strongest(runs))
        for words, runs in zip(texts, expected)
    ]


@pytest.mark.parametrize("largest", [5, 2**53 - 1, 2**53, 2**63 - 1])
def test_argsort_is_stable_for_small_and_large_keys(largest):
    keys = np.random.default_rng(0).choice([0, 1, largest - 1, largest], 1_000)
    assert stable_argsort(keys).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_run_thresholds_and_tie_breaking(spark):
    nine_words = "a b c d e f g h i "
    texts = [
        "x " * 23,
        "x " * 23,
        "go " + "x\n" * 24,
        nine_words * 3,
        (nine_words * 3)[:-2],
        "a b " * 24 + "c " * 24,
    ]
    assert collect_runs(spark, texts) == [
        ([], texts[0].strip(), None),
        ([], texts[1].strip(), None),
        ([(1, 24, 1)], "go x", (1, 24, 1)),
        ([(0, 27, 9)], nine_words.strip(), (0, 27, 9)),
        ([], texts[4].strip(), None),
        ([(0, 48, 2), (48, 24, 1)], "a b c", (0, 48, 2)),
    ]


def test_long_texts_are_not_truncated(spark):
    unit = " ".join(f"w{n}" for n in range(70_001))
    texts = ["same " * 300_000, f"{generate_text(1, 200_000)} {unit} {unit} {unit} w0"]
    assert [runs for runs, *_ in collect_runs(spark, texts)] == [
        [(0, 300_000, 1)],
        [(200_000, 210_004, 70_001)],
    ]


def test_edge_case_rows_empty_input_and_invalid_min_repeats(spark):
    rows = find_runs(
        documents(spark, EDGE_CASE_ROWS, ("runs", "collapsed_text", "words"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        (row.runs, row.collapsed_text, row.words)
        == ([], " ".join(split_words(row.text)), "junk")
        for row in rows
    )
    assert tuples(find_runs(documents(spark, []))) == []
    with pytest.raises(ValueError, match="min_repeats"):
        find_runs(documents(spark, []), min_repeats=2)
