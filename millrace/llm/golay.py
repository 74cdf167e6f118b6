"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: every 23-bit word lies within three bits of exactly one of 4,096 codewords. Decoding a word and
each of its one-bit neighbours gives only a few codeword indices. Two words within Hamming distance 2 always share one
of them, the index of the word halfway between the two.

A fingerprint is split into three segments. By the pigeonhole principle, two fingerprints that differ in at most

- 2 bits match exactly on one segment, and differ in at most two bits of the other two;
- 3 bits differ in at most two bits of some two segments;
- 8 bits differ in at most two bits of some segment.

A key contains the bits of the exactly matching segment, if any, and a codeword index for each near-matching segment.
The keys are 45, 24 and 12 bits wide respectively, so distances above 2 produce many more candidates.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and its dimensions.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = 12
_CORRECTED_BITS = 3

_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))

MAX_DISTANCE = 8


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    patterns = (
        bits
        for weight in range(_CORRECTED_BITS + 1)
        for bits in combinations(range(_WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
    return errors[np.argsort(_compute_syndromes(errors))]


_CHECKS_OF_INDEX = _compute_syndromes(np.arange(1 << _INDEX_BITS) << _CHECK_BITS)
_ERROR_OF_SYNDROME = _build_syndrome_table()


def nearest_codewords(words: np.ndarray) -> np.ndarray:
    """Decode 23-bit words to their nearest codewords. A codeword's index is its upper 12 bits."""
    syndromes = _CHECKS_OF_INDEX[words >> _CHECK_BITS] ^ (
        words & (1 << _CHECK_BITS) - 1
    )
    return words ^ _ERROR_OF_SYNDROME[syndromes]


def _layouts(max_distance: int) -> list[tuple[range, tuple[range, ...]]]:
    """Return the key layout for each pigeonhole case, as (exact-match bits, segments to decode)."""
    if max_distance <= 2:
        return [
            (exact, tuple(other for other in _SEGMENTS if other != exact))
            for exact in _SEGMENTS
        ]
    return [
        (range(0), fuzzy_segments)
        for fuzzy_segments in combinations(_SEGMENTS, 2 if max_distance == 3 else 1)
    ]


def _extract_bits(fingerprints: np.ndarray, segment: range) -> np.ndarray:
    return fingerprints >> segment.start & (1 << len(segment)) - 1


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield column batches with one row per `fingerprint` and `key`.

    `flips` is a bitmask of the single-bit flips that produce that key. Two distinct fingerprints within
    `max_distance` share a key whose `flips` mask includes a bit in which they differ.
    """
    for layout_idx, (exact, fuzzy_segments) in enumerate(_layouts(max_distance)):
        flips = np.left_shift(1, [bit for bit in range(64) if bit not in exact])
        neighbours = fingerprints[:, None] ^ flips
        keys = _extract_bits(neighbours, exact)
        for segment in fuzzy_segments:
            keys = (
                keys << _INDEX_BITS
                | nearest_codewords(_extract_bits(neighbours, segment)) >> _CHECK_BITS
            )

        order = np.argsort(keys, axis=1)
        keys = np.take_along_axis(keys, order, axis=1)
        run_starts = np.flatnonzero(np.diff(keys, axis=1, prepend=-1))
        yield {
            "key": keys.ravel()[run_starts] * len(_SEGMENTS) + layout_idx,
            "fingerprint": fingerprints[run_starts // len(flips)],
            "flips": np.bitwise_or.reduceat(flips[order].ravel(), run_starts),
        }
