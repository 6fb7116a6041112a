"""Estimate the guessing entropy of a value, in bits, for an attacker who tries likely patterns first.

Dictionary words, dates, repeats and keyboard walks are matched throughout the value, and each match is assigned a
cost. Dynamic programming then finds the minimum-cost segmentation of the value into matches and brute-force spans.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, pairwise

Match = tuple[int, int, float]

# Per-segment penalty for choosing the pattern type, so a random value is not split into many short matches.
SEGMENT_BITS = 2.0
MIN_WORD, MIN_WALK = 3, 4

# US keyboard rows, unshifted and shifted. Each lower row starts under the second key of the top row.
_KEYBOARD_ROWS = ["`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./"]
_SHIFTED_ROWS = ["~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?"]
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_DIRECTIONS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Maps uppercase letters and leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ01345@$7", "abcdefghijklmnopqrstuvwxyzoieasast"
)

_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
# Date formats, each with the size of its search space.
_DATE_PATTERNS = [
    (re.compile(rf"(?=({pattern}))", re.ASCII), math.log2(count))
    for pattern, count in [
        (_YEAR, 200),
        (rf"{_YEAR}([-/.]?){_MONTH}\2{_DAY}", 4 * 200 * 366),
        (rf"{_DAY}([-/.]?){_MONTH}\2{_YEAR}", 4 * 200 * 366),
        (rf"{_MONTH}([-/.]?){_DAY}\2{_YEAR}", 4 * 200 * 366),
    ]
]


def brute_force_bits(char: str) -> float:
    """Return the brute-force cost of one character, based on the size of its character class."""
    return math.log2(
        100
        if not char.isascii()
        else 10 if char.isdigit() else 26 if char.isalpha() else 33
    )


class GuessEstimator:
    """Estimates guessing entropy using a dictionary of lowercase words, ordered most likely first."""

    def __init__(self, words: Iterable[str]):
        ranked_words = dict.fromkeys(word for word in words if len(word) >= MIN_WORD)
        self._word_bits = {
            word: math.log2(rank) for rank, word in enumerate(ranked_words, 1)
        }
        self._prefixes = {
            word[:stop] for word in ranked_words for stop in range(1, len(word) + 1)
        }

    def bits(self, value: str) -> float:
        """Return the minimum cost, in bits, over all segmentations of ``value``."""
        matches_by_stop = defaultdict(list)
        for start, stop, bits in self.matches(value):
            matches_by_stop[stop].append((start, bits))
        min_costs, brute_force_cost = [0.0], math.inf
        for stop, char in enumerate(value, 1):
            brute_force_cost = min(
                brute_force_cost, min_costs[-1] + SEGMENT_BITS
            ) + brute_force_bits(char)
            match_costs = (
                min_costs[start] + SEGMENT_BITS + bits
                for start, bits in matches_by_stop.get(stop, ())
            )
            min_costs.append(min([brute_force_cost, *match_costs]))
        return min_costs[-1]

    def matches(self, value: str) -> Iterator[Match]:
        """Yield ``(start, stop, bits)`` for every pattern match in ``value``."""
        yield from self._words(value)
        yield from _find_sequence_matches(value)
        for pattern, bits in _DATE_PATTERNS:
            yield from (
                (*date_match.span(1), bits) for date_match in pattern.finditer(value)
            )
        unit_bits = cache(self.bits)
        for start, period, n_repeats in find_repeats(value):
            yield start, start + period * n_repeats, unit_bits(
                value[start : start + period]
            ) + math.log2(n_repeats)

    def _words(self, value: str) -> Iterator[Match]:
        """Yield dictionary matches. Each costs log2(rank), plus one bit per substitution or one bit if all uppercase."""
        normalized = value.translate(_LEET_TRANSLATION)
        for start in range(len(value)):
            stop = start + 1
            while (
                stop <= len(value)
                and (word := normalized[start:stop]) in self._prefixes
            ):
                if word in self._word_bits:
                    original = value[start:stop]
                    variation_bits = (
                        1
                        if original == word.upper()
                        else sum(a != b for a, b in zip(original, word))
                    )
                    yield start, stop, self._word_bits[word] + variation_bits
                stop += 1


def find_repeats(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, period, full repeat count)`` for each maximal run whose shortest unit occurs at least twice.

    Periods may have any length. A run always covers an index that is a multiple of its period, so only those indices
    are checked.
    """
    length, reversed_value = len(value), value[::-1]
    last_run_at = [(1, 0)] * length
    for period in range(1, length // 2 + 1):
        stop = 0
        for index in range(0, length - period, period):
            if index + period < stop or value[index] != value[index + period]:
                continue
            previous_period, stop = last_run_at[index]
            if period % previous_period or index + period >= stop:
                start = index - _common_prefix_length(
                    reversed_value, length - index - period, length - index
                )
                stop = (
                    index + period + _common_prefix_length(value, index, index + period)
                )
                if (
                    stop - start >= 2 * period
                    and (unit := value[start : start + period]) not in (unit * 2)[1:-1]
                ):
                    last_run_at[start:stop] = [(period, stop)] * (stop - start)
                    yield start, period, (stop - start) // period


def _common_prefix_length(value: str, first_start: int, second_start: int) -> int:
    """Return the length of the longest common prefix of two suffixes of ``value``, using galloping search."""
    length, stride = 0, 1
    while stride:
        chunk = value[second_start + length : second_start + length + stride]
        if len(chunk) == stride and value.startswith(chunk, first_start + length):
            length, stride = length + stride, 2 * stride
        else:
            stride //= 2
    return length


def _find_sequence_matches(value: str) -> Iterator[Match]:
    """Yield keyboard walks and alphabetical sequences. The cost covers the starting key, length and direction changes."""
    key_positions = [_KEY_POSITIONS.get(char, (-9, -9)) for char in value]
    keyboard_deltas = [(b[0] - a[0], b[1] - a[1]) for a, b in pairwise(key_positions)]
    codepoint_deltas = [(0, ord(b) - ord(a)) for a, b in pairwise(value)]
    for deltas in (keyboard_deltas, codepoint_deltas):
        start = 0
        for is_walk, run in groupby(deltas, _DIRECTIONS.__contains__):
            steps = list(run)
            if is_walk and len(steps) + 1 >= MIN_WALK:
                n_segments = sum(1 for _ in groupby(steps))
                yield start, start + len(steps) + 1, math.log2(
                    len(_KEY_POSITIONS)
                ) + n_segments * math.log2(6 * len(steps) / n_segments)
            start += len(steps)
