"""Detect periodic runs: spans in which a word sequence repeats back to back, as when a text generator loops.

Runs are found with a dictionary of basic factors (prefix doubling). For each power-of-two length, every factor (word
n-gram) of that length gets an id derived from the ids of its two halves. The occurrences of a factor within a window of
twice its length form an arithmetic progression whose step is the smallest period of the words they cover. The gap to
the next occurrence is therefore a candidate period. Adjacent candidates are extended into a maximal run, and runs found
at several lengths are deduplicated.

A factor that occurs only once in its text cannot be half of a repeated factor and is pruned, so ordinary prose drops
out after two or three lengths. Texts are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import Words, split_words, sanitize_text, with_fields

RUNS_SCHEMA = "array<struct<start: long, length: long, period: long>>"
# With three or more repeats, a run contains a factor at least as long as its period, plus its next occurrence.
MIN_REPEATS = 3


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative keys, using a much faster packed key/index sort if both fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _next_occurrence_gaps(
    words: Words, min_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(length, gaps)`` for each power-of-two factor length of at least ``min_length``.

    ``gaps`` holds the distance from each position to its factor's next occurrence in the same text, or 0 if none.
    Every text must end with a non-word sentinel so that repeated factors cannot cross into the next text.
    """
    n_words, length = len(words.codes), 1
    positions = np.arange(n_words)
    keys = words.owners() * len(words.distinct) + words.codes
    while len(positions):
        order = stable_argsort(keys)
        positions, keys = positions[order], keys[order]
        matches_next = keys[1:] == keys[:-1]
        if length >= min_length:
            gaps = np.zeros(n_words, np.int64)
            gaps[positions[:-1][matches_next]] = np.diff(positions)[matches_next]
            yield length, gaps

        factor_ids = np.zeros(n_words, np.int64)
        is_repeated = np.append(matches_next, False) | np.append(False, matches_next)
        factor_ids[positions[is_repeated]] = np.append(True, ~matches_next).cumsum()[
            is_repeated
        ]
        positions = np.flatnonzero(
            (factor_ids[:-length] > 0) & (factor_ids[length:] > 0)
        )
        keys = factor_ids[positions] * (n_words + 1) + factor_ids[positions + length]
        length *= 2


def _extend_candidate_runs(length: int, gaps: np.ndarray) -> np.ndarray:
    """Return the candidate runs for one factor length, as rows of start, period and length.

    Within a run, every position's gap equals the period until the next occurrence would cross the end of the run. A
    run is therefore a maximal span of equal gaps, extended through the next occurrence of its last factor.
    """
    periods = np.where(gaps <= length, gaps, 0)
    changes = np.flatnonzero(np.diff(periods, prepend=0, append=0))
    starts, stops = changes[:-1], changes[1:]
    runs = np.column_stack(
        [starts, periods[starts], stops - starts - 1 + periods[starts] + length]
    )
    return runs[periods[starts] > 0]


def _find_and_collapse_runs(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    words = split_words(texts).closed_with(b"")
    # A run is detected by the longest factor that fits after its first period, which covers over half the remainder.
    min_length = min_words * (min_repeats - 1) // (2 * min_repeats) + 1
    candidates = (
        _extend_candidate_runs(length, gaps)
        for length, gaps in _next_occurrence_gaps(words, min_length)
    )
    valid_runs = [
        runs[runs[:, 2] >= np.maximum(min_words, min_repeats * runs[:, 1])]
        for runs in candidates
    ]
    starts, periods, lengths = np.unique(
        np.concatenate([np.empty((0, 3), np.int64), *valid_runs]), axis=0
    ).T

    run_offsets = np.searchsorted(starts, words.offsets)
    relative_starts = starts - np.repeat(words.offsets[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )

    n_words = len(words.codes)
    coverage_deltas = np.bincount(starts + periods, minlength=n_words) - np.bincount(
        starts + lengths, minlength=n_words
    )
    retained_positions = np.flatnonzero(
        (coverage_deltas.cumsum() == 0) & (words.codes < len(words.distinct) - 1)
    )
    retained_words = _to_list_array(
        words.distinct.take(words.codes[retained_positions]),
        np.searchsorted(retained_positions, words.offsets),
    )
    collapsed = pc.binary_join(retained_words, b" ").cast(pa.string())
    return pa.StructArray.from_arrays(
        [_to_list_array(runs, run_offsets), collapsed], ["runs", "collapsed_text"]
    )


def _to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def find_runs(
    documents: DataFrame, min_words: int = 24, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add ``runs``, an array of ``(start, length, period)`` sorted by start and period, and ``collapsed_text``.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span whose smallest period is ``period``,
    with at least ``min_words`` words and ``min_repeats`` periods. Runs may overlap and nest. ``collapsed_text`` drops
    the words after the first period of each run and joins the remaining words with single spaces.

    Null or empty text has no runs and collapses to an empty string. Text is never truncated, and memory use is linear
    in its word count. Rows are processed independently, so duplicate rows and null ids are preserved, and empty input
    returns no rows. Other columns are preserved unless they share a name with an output column.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"min_repeats must be at least {MIN_REPEATS}")
    fields = f"runs {RUNS_SCHEMA}, collapsed_text string"
    return with_fields(
        documents,
        sanitize_text(),
        fields,
        lambda texts: _find_and_collapse_runs(texts, min_words, min_repeats),
    )


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the run with the highest exact ``length / period``, or null if there are no runs. Ties go to the first."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)
