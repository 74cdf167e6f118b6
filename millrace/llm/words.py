"""Vectorized word tokenization and 64-bit word and n-gram hashing for batches of texts."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from millrace.llm.batches import CACHED_TEXT_BYTES, offsets

_GAP, _LETTER, _SYMBOL, _IDEOGRAPH = range(4)

# SplitMix64 constants: the increment, and the finalizer's shifts and multipliers.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31

_SPACE = re.compile(r"\s")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + np.uint64(_GOLDEN_RATIO_64)
    for shift, multiplier in _MIXING_STEPS:
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> _LAST_SHIFT)


class Words(NamedTuple):
    """Flattened word hashes for a batch of texts, with the word count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag per-word values by one position, using `fill_value` for the first word of each text."""
        lagged = np.roll(values, 1)
        lagged[offsets(self.lengths)[:-1][self.lengths > 0]] = fill_value
        return lagged

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """For n from 1 to `order`, yield the hashes of the n-grams ending at each word, left-padding each text."""
        ngram_hashes = self.hashes
        yield ngram_hashes
        for _ in range(order - 1):
            ngram_hashes = mix64(self.previous(ngram_hashes, 0)) + self.hashes
            yield ngram_hashes


def _classify_character(character: str, symbols: bool) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
    return _SYMBOL if symbols and not character.isspace() else _GAP


def _hash_words(
    text: str, symbols: bool, stem_letters: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and polynomial hash of each word. `text` must end with whitespace."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    class_lookup[unique_code_points] = [
        _classify_character(chr(cp), symbols) for cp in unique_code_points
    ]
    char_classes = class_lookup[code_points]

    boundaries = np.flatnonzero(
        (char_classes != np.roll(char_classes, 1)) | (char_classes == _IDEOGRAPH)
    )
    start_indices = np.flatnonzero(char_classes[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    if stem_letters:
        ends = np.minimum(ends, starts + stem_letters)

    powers = np.cumprod(np.full(len(code_points), _GOLDEN_RATIO_64, np.uint64))
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points.view(np.uint64) * powers, out=prefix_sums[1:])
    inv_powers = powers[len(code_points) - 1 - starts] * np.uint64(
        pow(_GOLDEN_RATIO_64, -len(code_points), 1 << 64)
    )
    return starts, mix64((prefix_sums[ends] - prefix_sums[starts]) * inv_powers)


def split_words(
    texts: Iterable[str], symbols: bool = False, stem_letters: int | None = None
) -> Words:
    """Tokenize texts into runs of letters, marks and digits. Each wide East Asian character is a separate word.

    If `symbols` is set, runs of other non-whitespace characters also count as words. If `stem_letters` is set,
    words are truncated to that many characters before hashing.
    """
    texts = list(texts)
    joined = "\n".join(texts) + "\n"
    start = 0
    chunk_results = []
    while start < len(joined):
        end = _SPACE.search(
            joined, min(start + CACHED_TEXT_BYTES // 4, len(joined) - 1)
        ).end()
        starts, hashes = _hash_words(joined[start:end], symbols, stem_letters)
        chunk_results.append((starts + start, hashes))
        start = end
    starts, hashes = map(np.concatenate, zip(*chunk_results, strict=True))
    text_starts = offsets(np.array([len(text) + 1 for text in texts], np.int64))
    return Words(hashes, np.diff(np.searchsorted(starts, text_starts)))
