"""Fuzzy matching keys based on the binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. A word has either one or six keys: the indices
of the codewords that it and its 23 single-bit neighbours decode to. Two words within Hamming distance 2 share a
neighbour, and therefore share a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
TOLERANCE = 2
MAX_KEYS = 6
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial. Codewords have a syndrome of zero."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of at most four bits, padded with -1."""
    errors = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(5)
            for bits in combinations(range(WORD_BITS), n)
        ]
    )
    table = np.full((1 << CHECK_BITS, MAX_KEYS), -1)
    for syndrome, error in zip(compute_syndromes(errors), errors):
        table[syndrome, np.argmin(table[syndrome])] = error
    return table


_CORRECTION_TABLE = _build_correction_table()


def fuzzy_keys(words: np.ndarray) -> np.ndarray:
    """Return ``MAX_KEYS`` columns of 12-bit keys per word, nearest codeword first, padded with -1."""
    errors = _CORRECTION_TABLE[compute_syndromes(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> CHECK_BITS, -1)
