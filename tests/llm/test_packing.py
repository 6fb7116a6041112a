"""Test bin completion against exhaustive search, and packed sequences against the reference tokenizer."""

import random
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterworks.llm import packing
from meterworks.llm.bin_completion import (
    best_fit_decreasing,
    minimize_bins,
    bin_count_lower_bound,
)
from meterworks.llm.queries import tokenizer_file
from tests.frames import create_df, tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def brute_force_min_bins(lengths, capacity):
    @cache
    def solve(item_mask):
        """Return the minimum ``(bin count, last bin's load)`` over all orderings of the items in the bitmask."""
        candidates = []
        for item in (n for n in range(len(lengths)) if item_mask >> n & 1):
            n_bins, load = solve(item_mask ^ 1 << item)
            candidates.append(
                (n_bins, load + lengths[item])
                if load + lengths[item] <= capacity
                else (n_bins + 1, lengths[item])
            )
        return min(candidates, default=(0, capacity))

    return solve((1 << len(lengths)) - 1)[0]


def test_minimize_bins_is_optimal_and_often_beats_best_fit():
    rng, n_improved = random.Random(0), 0
    for _ in range(300):
        capacity = rng.choice([7, 20, 60, 101])
        lengths = [
            rng.randint(
                *rng.choice([(1, capacity), *[(capacity // 5, capacity // 2)] * 5])
            )
            for _ in range(11)
        ]
        bins = minimize_bins(lengths, capacity, 10**6)
        assert (
            sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= capacity
        )
        assert (
            bin_count_lower_bound(lengths, capacity)
            <= len(bins)
            == brute_force_min_bins(lengths, capacity)
        )
        n_improved += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert n_improved >= 10


def test_zero_step_budget_returns_initial_solution():
    lengths = [5, 4, 3, 3, 3, 2]
    assert (
        len(minimize_bins(lengths, 10, 0)),
        len(minimize_bins(lengths, 10, 100)),
    ) == (3, 2)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_contain_every_token_once_without_gaps(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_text(seed, seed)) for seed in range(150)),
    ]
    capacity = 256
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    np.array(ids[start : start + capacity], "<u4").tobytes(),
                )
            )

    chunks = packing.chunk_documents(
        documents(spark, rows, ("ids", "length")), tokenizer_file(name), capacity
    )
    packed = packing.pack(
        chunks.withColumn("offset", chunks.piece), capacity, shard_pieces=200
    )
    assert tuples(packed, "doc_id", "piece", "start", "ids") == sort_rows(expected)
    sequences = defaultdict(bytes)
    for sequence_id, offset, length, ids in tuples(
        packed, "sequence_id", "offset", "length", "ids"
    ):
        assert (4 * offset, 4 * length) == (len(sequences[sequence_id]), len(ids))
        sequences[sequence_id] += ids
    assert (
        dict(tuples(packing.build_sequences(packed), "sequence_id", "ids")) == sequences
    )
    assert max(map(len, sequences.values())) <= 4 * capacity
    assert (
        len(sequences)
        <= sum(map(len, sequences.values())) / (4 * capacity) + len(expected) / 200 + 1
    )


def test_empty_input_returns_no_rows_and_oversized_chunk_raises(spark):
    assert (
        tuples(
            packing.pack(
                packing.chunk_documents(
                    documents(spark, []), tokenizer_file("word_bpe_49k.json")
                )
            )
        )
        == []
    )
    with pytest.raises(Exception, match="from 1 to 8"):
        packing.pack(create_df(spark, "length BIGINT", [(9,)]), 8).collect()
