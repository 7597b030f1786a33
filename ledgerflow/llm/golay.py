"""Fuzzy keys of 23-bit words by the perfect binary Golay code.

Every 23-bit word lies within distance 3 of exactly one of the 4,096 codewords.
A word at distance 3 also lies at distance 4 of five more.  Two words that
differ in at most two bits always share one of these codewords, so the codeword
indices (12 bits each) serve as hash keys that tolerate two errors.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

# Generator polynomial of the (23, 12) code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
MAX_KEYS = 6


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the bits of a word, and per syndrome its error patterns and their number."""
    bits = np.array([_remainder(1 << i) for i in range(23)], dtype=np.int64)
    errors = np.zeros((2048, MAX_KEYS), dtype=np.int64)
    count = np.zeros(2048, dtype=np.int64)
    lightest = np.zeros(2048, dtype=np.int64)
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = int(np.bitwise_xor.reduce(bits[list(places)])) if places else 0
            if weight <= 3:
                lightest[syndrome] = weight
            elif lightest[syndrome] < 3:
                continue
            errors[syndrome, count[syndrome]] = sum(1 << p for p in places)
            count[syndrome] += 1
    return bits, errors, count


def codeword_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices near each word: an ``(n, 6)`` array and how many of each row count."""
    bits, errors, count = _tables()
    words = words.astype(np.int64)
    syndrome = np.zeros(len(words), dtype=np.int64)
    for i, s in enumerate(bits):
        syndrome ^= (words >> i & 1) * s
    return (words[:, None] ^ errors[syndrome]) >> 11, count[syndrome]
