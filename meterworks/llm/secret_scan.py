"""Detect and redact secrets in text.

Three patterns detect secrets by format. Many other values only appear in a credential context: after
"the password is", in a URL's userinfo, or as a command-line option. These count as secrets only if they are hard to
guess, which separates them from prose and placeholders. The guess estimator uses the corpus's most frequent words.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.guesses import MIN_WORD, GuessEstimator
from meterworks.llm.texts import (
    min_count_for_budget,
    iter_slices,
    split_words,
    sanitize_text,
    with_fields,
)
from meterworks.session import briefly_checkpointed

Span = tuple[int, int, str, float, int]

PATTERN_KINDS = ("assign", "access", "hex")
GUESSED_KIND = "credential"
KINDS = (*PATTERN_KINDS, GUESSED_KIND)
SPANS_SCHEMA = "array<struct<start: long, end: long, kind: string, guess_bits: double, match_start: long>>"
MASK = "[REDACTED]"
# Longer runs of letters are assumed not to be real words. This also bounds the size of the broadcast dictionary.
MAX_WORD_LENGTH = 24

# One (pattern, minimum secret length) pair per entry in PATTERN_KINDS. The capture group is the secret.
_PATTERNS = [
    (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    (re.compile("(AKIA[A-Z0-9]+)"), 20),
    (re.compile("([0-9a-f]{24,})"), 24),
]
_SECRET_KEYWORDS = (
    "pass(?:word|wd|phrase|code|wort)|pwd|kennwort|mot de passe|contraseña|secret|token|credentials?"
    "|(?:api|access|auth|private|secret)[ _-]?key"
)
_ASSIGNMENT_PREFIX = rf"""(?:{_SECRET_KEYWORDS})["']?(?:[ \t]*(?::=|=>|[:=])[ \t]*| (?:is|was|ist|est|es):? )"""
_ARGUMENT_PREFIX = "(?:--password|--token|--secret|bearer|identified by) "
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;:)]))"""
# Contexts in which credentials appear. The capture group that matches is the value.
_CONTEXT_PATTERNS = [
    re.compile(f"(?i)(?:{_ASSIGNMENT_PREFIX}|{_ARGUMENT_PREFIX}){_VALUE_PATTERN}"),
    re.compile(r"://[^\s/:@]+:([^\s/@]+)@"),
]
# Matches every text that any pattern above can match, and is much cheaper to evaluate.
_PREFILTER_PATTERN = (
    rf"(?i:{_ASSIGNMENT_PREFIX}|{_ARGUMENT_PREFIX})|://[^\s/:@]+:|AKIA|[0-9a-f]{{24}}"
)

# Words that stand in for a real credential in examples and templates.
PLACEHOLDERS = (
    "password secret token key api your here example test changeme redacted none null true false required "
    "incorrect invalid expired missing default admin user name value sample dummy placeholder insert enter"
).split()


def get_common_words(documents: DataFrame, max_words: int = 50_000) -> list[str]:
    """Return the ``max_words`` most frequent alphabetic words, lowercased, breaking ties lexicographically.

    These form the guess estimator's dictionary. Texts that may contain a secret are excluded, so that a frequently
    copied secret is not scored as easy to guess.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[0].filter(
                pc.invert(pc.match_substring_regex(batch[0], _PREFILTER_PATTERN))
            )
            for chunk in iter_slices(texts):
                words = split_words(texts[chunk], b".,;:!?()\"'")
                lowered = pc.utf8_lower(words.distinct.cast(pa.string()))
                counts = pa.record_batch(
                    [lowered, np.bincount(words.codes, minlength=len(lowered))],
                    ["word", "n"],
                )
                yield counts.filter(pc.utf8_is_alpha(lowered))

    counts = documents.select(sanitize_text()).mapInArrow(
        count_words, "word string, n long"
    )
    totals = (
        counts.filter(F.length("word").between(MIN_WORD, MAX_WORD_LENGTH))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    with briefly_checkpointed(totals) as totals:
        # Words below the frequency bucket where the limit is reached cannot qualify, so drop them before sorting.
        candidates = totals.filter(
            F.col("n") >= min_count_for_budget(totals, F.lit(1), max_words) // 2
        )
        return [
            row.word for row in candidates.orderBy(F.desc("n"), "word").take(max_words)
        ]


def find_secret_spans(
    text: str, estimator: GuessEstimator, min_bits: float
) -> list[Span]:
    """Return secret spans sorted by start, then kind. Context matches inside a pattern's span are skipped."""
    spans = [
        (*match.span(1), kind, estimator.bits(match[1]), match.start())
        for kind, (pattern, min_length) in zip(PATTERN_KINDS, _PATTERNS)
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    starts, ends = zip(*_merged(spans)) if spans else ((), ())
    for start, end in {
        match.span(match.lastindex)
        for context in _CONTEXT_PATTERNS
        for match in context.finditer(text)
    }:
        n_preceding = bisect_right(starts, start)
        if n_preceding and end <= ends[n_preceding - 1]:
            continue
        if (bits := _estimate_guess_bits(text[start:end], estimator)) >= min_bits:
            spans.append((start, end, GUESSED_KIND, bits, start))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def _estimate_guess_bits(value: str, estimator: GuessEstimator) -> float:
    """Estimate guessing cost in bits. A placeholder like ``<your_api_key>`` is scored by its hardest word."""
    is_template = re.fullmatch(r"\$?[<\[{]+[\w -]+[>\]}]+", value)
    return max(
        map(estimator.bits, re.findall(r"[^\W_]+", value) if is_template else [value]),
        default=0.0,
    )


def _merged(spans: Sequence[Span]) -> list[list[int]]:
    """Merge overlapping or adjacent spans into sorted intervals."""
    intervals = []
    for start, end, *_ in sorted(spans):
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], end)
        else:
            intervals.append([start, end])
    return intervals


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    boundaries = [
        0,
        *(offset for interval in _merged(spans) for offset in interval),
        len(text),
    ]
    return MASK.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def find_secrets(
    documents: DataFrame, min_bits: float = 32.0, words: Sequence[str] | None = None
) -> DataFrame:
    """Add ``secrets``, an array of ``(start, end, kind, guess_bits, match_start)``, and ``masked_text``.

    ``start`` and ``end`` delimit the secret itself, which is what gets masked. ``match_start`` is where the pattern
    match begins: at the name for an ``assign``, as in ``token=...``, and at ``start`` for every other kind.
    ``masked_text`` is null if no secrets are found.

    Offsets are zero-based, in code points, and ``end`` is exclusive. A value in a credential context is a secret if
    its guessing cost is at least ``min_bits``. ``words`` is the estimator's dictionary, which defaults to
    ``get_common_words(documents)``. Null and empty texts have no secrets. Each row is scanned independently on its
    full text, and empty input returns no rows. Other columns are preserved unless an output has the same name.
    """
    ranked_words = [
        *PLACEHOLDERS,
        *(get_common_words(documents) if words is None else words),
    ]
    broadcast_estimator = documents.sparkSession.sparkContext.broadcast(
        GuessEstimator(ranked_words)
    )

    def scan(texts: pa.Array) -> list[tuple]:
        results = [([], None)] * len(texts)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[i].as_py()
            if spans := find_secret_spans(text, broadcast_estimator.value, min_bits):
                results[i] = spans, _mask_spans(text, spans)
        return results

    return with_fields(
        documents, sanitize_text(), f"secrets {SPANS_SCHEMA}, masked_text string", scan
    )


def mask_secrets(
    documents: DataFrame, min_bits: float = 32.0, words: Sequence[str] | None = None
) -> DataFrame:
    """Replace each merged secret span in ``text`` with ``MASK``, preserving all rows, columns and nulls."""
    row_struct = F.struct(*(documents[name] for name in documents.columns)).alias("row")
    scanned = find_secrets(documents.select(row_struct, "text"), min_bits, words)
    return scanned.select(
        F.col("row").withField("text", F.coalesce("masked_text", "text")).alias("row")
    ).select("row.*")
