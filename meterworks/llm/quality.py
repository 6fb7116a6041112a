"""Quality rules, applied as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects only the cost. An initial job profiles every rule on
a sample to measure its runtime and which documents it rejects. The cascade then evaluates the rules in order of
rejections per second, and stops at the first one that rejects a document.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import WHITE_SPACE, as_bytes, sanitize_text, with_fields

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SMALL_LETTERS = bytes(range(ord("a"), ord("z") + 1))
_ASCII_NON_LETTERS = bytes(
    set(range(0x80)) - set(_CAPITALS + _SMALL_LETTERS + WHITE_SPACE)
)


class Text:
    """UTF-8 text with lazily computed metrics. Words are delimited by ASCII whitespace."""

    def __init__(self, raw: bytes):
        self.raw = raw

    def count(self, byte_values: bytes) -> int:
        return len(self.raw) - len(self.raw.translate(None, byte_values))

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points in words."""
        return len(self.raw) - self.count(WHITE_SPACE + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by an n-gram of ``WINDOW_WORDS`` words that occurs more than once."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(WINDOW_WORDS))))
        ngram_counts = Counter(ngrams)
        n_covered = covered_end = 0
        for start, ngram in enumerate(
            ngrams if len(ngram_counts) < len(ngrams) else ()
        ):
            if ngram_counts[ngram] > 1:
                n_covered += start + WINDOW_WORDS - max(start, covered_end)
                covered_end = start + WINDOW_WORDS
        return n_covered

    @property
    def n_lettered_words(self) -> int:
        return len(self.raw.translate(None, _ASCII_NON_LETTERS).split())

    @property
    def n_top_word(self) -> int:
        return max(Counter(self.words).values(), default=0)


Rule = Callable[[Text], bool]

# Each rule returns True to reject a text.
RULES: Mapping[str, Rule] = {
    "few_words": lambda text: text.n_words < 20,
    "repeated_passages": lambda text: 100 * text.n_repeat_words > 30 * text.n_words,
    "repeated_lines": lambda text: text.n_dup_lines > 0.5 * len(text.lines),
    "one_word_dominates": lambda text: text.n_top_word > 0.3 * text.n_words,
    "symbols": lambda text: text.n_symbols > 0.2 * text.n_words,
    "capitals": lambda text: text.count(_CAPITALS)
    > max(text.count(_SMALL_LETTERS), 0.3 * len(text.raw)),
    "word_length": lambda text: not 2 * text.n_words
    <= text.word_chars
    <= 15 * text.n_words,
    "few_lettered_words": lambda text: text.n_lettered_words < 0.6 * text.n_words,
}


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: runtime per rule in seconds, and document counts per set of failed rules."""

    seconds: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Order the rules greedily by rejections per second, counting only documents that pass the earlier rules."""
        order, remaining = [], dict(self.rejections)

        def get_priority(name: str) -> tuple[float, float]:
            n_rejected = sum(
                count for names, count in remaining.items() if name in names
            )
            return n_rejected / max(self.seconds[name], 1e-9), -self.seconds[name]

        while len(order) < len(self.seconds):
            order.append(
                max(
                    (name for name in self.seconds if name not in order),
                    key=get_priority,
                )
            )
            remaining = {
                names: count
                for names, count in remaining.items()
                if order[-1] not in names
            }
        return order


def profile_rules(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 2000
) -> RuleProfile:
    """Profile every rule on about ``sample_rows`` documents. Collects one row per distinct set of failed rules."""

    def profile_text(raw: bytes) -> tuple[list[str], list[float]]:
        failed_rules, seconds = [], []
        for name, rule in rules.items():
            start_time = time.perf_counter()
            failed_rules += [name] * bool(rule(Text(raw)))
            seconds.append(time.perf_counter() - start_time)
        return failed_rules, seconds

    sample = documents.select("text").sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    fields = "rejecting array<string>, seconds array<double>"
    profiled = with_fields(
        sample,
        sanitize_text(),
        fields,
        lambda texts: [profile_text(raw) for raw in as_bytes(texts)],
    )
    totals = F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules))))
    groups = (
        profiled.groupBy("rejecting")
        .agg(F.count("*").alias("documents"), totals.alias("seconds"))
        .collect()
    )
    return RuleProfile(
        {
            name: sum(group.seconds[i] for group in groups)
            for i, name in enumerate(rules)
        },
        {frozenset(group.rejecting): group.documents for group in groups},
    )


def apply_rules(
    documents: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    figures: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` (the first failed rule) and the ``Text`` metrics named in ``figures``.

    ``kept`` never depends on the sample. When several rules would reject a text, ``rejected_by`` does, and may
    differ between runs. Null text is treated as empty, so it has too few words. Each row is evaluated independently
    on its full text, and empty input returns no rows. Other columns are preserved unless an output has the same name.
    """
    cascade = [
        (name, rules[name])
        for name in profile_rules(documents, rules, sample_rows).best_order()
    ]

    def evaluate(text: Text) -> tuple:
        rejected_by = next((name for name, rule in cascade if rule(text)), None)
        return (
            *(getattr(text, metric) for metric in figures),
            rejected_by is None,
            rejected_by,
        )

    fields = ", ".join(
        [
            *(f"{metric} long" for metric in figures),
            "kept boolean",
            "rejected_by string",
        ]
    )
    return with_fields(
        documents,
        sanitize_text(),
        fields,
        lambda texts: [evaluate(Text(raw)) for raw in as_bytes(texts)],
    )
