"""Locality-sensitive keys for 64-bit fingerprints: any two within Hamming distance 4 share a key.

The binary Golay code is perfect: every 23-bit word lies within 3 bits of exactly one of its 4096
codewords. If two words differ in at most 2 bits, some word is within 1 bit of both, and that word's
codeword is within 4 bits of both. Each word has either one or six codewords within 4 bits, and
their 12-bit indices are its fuzzy hashes.

A fingerprint is split into two 23-bit segments and an 18-bit tail. If at most 4 bits differ, either

- neither segment differs in more than 2 bits, so both segments share a hash; or
- one segment differs in 3 or 4 bits, leaving at most one difference elsewhere. Then the other
  segment is equal, or it shares a hash and the tail is equal.

Each case has its own key type. This gives 41 keys on average, and two unrelated fingerprints
collide with a probability of about 1 in 20,000, compared with 1 in 70 for a single segment's hash.
"""

from __future__ import annotations

import itertools
import math

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12

# Fraction of all fingerprints with a given key of the most common type (two codeword indices).
CHANCE_SHARE = (
    sum(math.comb(WORD_BITS, weight) for weight in range(5)) / 2**WORD_BITS
) ** 2

_MAX_NEAR_CODEWORDS = 6
_NONE = -1


class GolayHasher:
    """Decodes words with a lookup table from syndrome to error patterns of up to four bits."""

    def __init__(self) -> None:
        bits = [1 << position for position in range(WORD_BITS)]
        errors = np.array(
            [sum(e) for n in range(5) for e in itertools.combinations(bits, n)]
        )
        errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
        syndromes = _compute_syndromes(errors)
        slots = np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)
        self._errors = np.full((1 << CHECK_BITS, _MAX_NEAR_CODEWORDS), _NONE)
        self._errors[syndromes, slots] = errors

    def near_codewords(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of the codewords within 4 bits of each 23-bit word, padded with -1."""
        errors = self._errors[_compute_syndromes(words)]
        return np.where(errors == _NONE, _NONE, (words[:, None] ^ errors) >> CHECK_BITS)

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys of the signed fingerprints, and the index of each key's fingerprint."""
        low = fingerprints & (1 << WORD_BITS) - 1
        high = fingerprints >> WORD_BITS & (1 << WORD_BITS) - 1
        tail = (fingerprints.view(np.uint64) >> 2 * WORD_BITS).astype(np.int64)[:, None]
        near_low = self.near_codewords(low)
        near_high = self.near_codewords(high)
        codeword_pairs = near_low[:, :, None] << INDEX_BITS | near_high[:, None, :]
        keys_by_type = [
            codeword_pairs.reshape(-1, _MAX_NEAR_CODEWORDS**2),
            low[:, None],
            high[:, None],
            tail << INDEX_BITS | near_low,
            tail << INDEX_BITS | near_high,
        ]
        # Keys built from the -1 padding stay negative and are filtered out.
        keys = np.hstack(
            [key_type << 32 | values for key_type, values in enumerate(keys_by_type)]
        )
        return keys[keys >= 0], np.nonzero(keys >= 0)[0]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial over GF(2)."""
    for position in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> position & 1) * (
            GENERATOR_POLYNOMIAL << position - CHECK_BITS
        )
    return words
