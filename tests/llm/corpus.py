"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba be di do fu ga he ki lo ma ne po ra si tu wé".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "ste")
]


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    words = random.Random(seed).choices(
        VOCABULARY, [1 / (rank + 20) for rank in range(len(VOCABULARY))], k=n_words
    )
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


# Null and empty texts, all whitespace types, multi-byte characters, a very long text, duplicates and edge-case ids.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "one"),
    (905, "Ünï\u00a0cöde 😀 \x00\x1c two\x85words İ ΣΑΣ <|endoftext|> it's 12,5"),
    (906, generate_text(906, 30_000)),
    (907, "x" * 3_000),
    (908, generate_text(908)),
    (908, generate_text(908)),
    (908, generate_text(909)),
    (None, generate_text(910)),
    (-(2**63), "Least  ID\n\nleast id"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: list[tuple], conflicting_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame in three partitions, adding ``conflicting_columns`` with dummy values."""
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.withColumns({name: F.lit("junk") for name in conflicting_columns})


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.frames.tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def brute_force_components(ids: list, is_linked) -> list:
    """Return the minimum id in each index's connected component, by brute force over ``is_linked(i, j)`` pairs."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and is_linked(i, j):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    min_ids = {
        c: min(
            (n for n, label in zip(ids, labels) if label == c and n is not None),
            default=None,
        )
        for c in set(labels)
    }
    return [min_ids[label] for label in labels]
