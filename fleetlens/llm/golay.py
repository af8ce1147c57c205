"""The perfect binary Golay code of 23 bits, used as a fuzzy hash.

Every 23-bit word lies within 3 bits of exactly one of the 4096 codewords. Two words that
differ in at most 2 bits have a word between them that is within 1 bit of both, so the
codewords nearest to a word and to its one-bit neighbours, at most six, always include one
that the two words share.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def _remainder(word: int) -> int:
    while word >> 11:
        word ^= GENERATOR << (word.bit_length() - 12)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, and the error pattern that leaves each remainder."""
    upper = np.array([_remainder(i << 11) for i in range(1 << 12)], np.int64)
    errors = np.zeros(1 << 11, np.int64)
    for weight in range(1, 4):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            errors[_remainder(error)] = error
    return upper, errors


def nearest(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    upper, errors = _tables()
    return (words ^ errors[upper[words >> 11] ^ (words & 0x7FF)]) >> 11


def fuzzy_indices(words: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, index) pairs: the distinct codeword indices of each word and of the words that
    differ from it in one of its lowest ``bits`` bits."""
    flips = np.concatenate([[0], 1 << np.arange(bits)])
    found = np.sort(nearest(words[:, None] ^ flips), axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(new)[0], found[new]
