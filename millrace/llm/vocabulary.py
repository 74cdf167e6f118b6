"""Byte-level BPE vocabulary utilities: rank file loading, pre-tokenization, encoding and decoding."""

import base64
import heapq
import os
import sys
from collections.abc import Callable, Sequence
from functools import cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from millrace.llm.batches import offsets, runs

Ranks = dict[bytes, int]

# GPT-2 style pre-tokenization pattern: contractions, then letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_ALPHANUMERIC = r"[\p{L}\p{N}]"
_CHARACTERS_PER_PROBE = 1 << 12

# tiktoken can take O(n^2) time on an n-byte word, and a very long whitespace run overflows its regex stack.
_MAX_TIKTOKEN_TEXT_LENGTH = 1 << 14

_IDS_PER_LOOKUP = 1 << 20


def read_ranks(
    filename: str = MULTILINGUAL_RANKS, directory: str | None = None
) -> Ranks:
    """Load a file with one base64 token and its rank per line. `directory` defaults to $TOKENIZER_DIR."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split(b" ") for line in lines if line)
    }
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{filename} lacks some single bytes, so it cannot encode every text."
        )
    return ranks


@cache
def _find_unsupported_alphanumerics() -> frozenset[str]:
    """Return the alphanumerics recognized by `regex` but missing from the installed tiktoken's Unicode tables."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumerics = "".join(regex.findall(f"{_ALPHANUMERIC}+", all_chars))
    # Without merges, the token IDs are just the bytes of the matched text.
    byte_ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "alphanumerics",
        pat_str=_ALPHANUMERIC,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    unsupported = set()
    for chunk in map("".join, batched(alphanumerics, _CHARACTERS_PER_PROBE)):
        unsupported |= set(chunk) - set(bytes(probe.encode_ordinary(chunk)).decode())
    return frozenset(unsupported)


@cache
def make_pre_tokenizer(pattern: str = SPLIT_PATTERN) -> Callable[[str], list[str]]:
    """Return a tiktoken-compatible pre-tokenizer. Alphanumerics unknown to tiktoken are treated as symbols."""
    compiled = regex.compile(pattern)
    unsupported = _find_unsupported_alphanumerics()
    replacements = dict.fromkeys(map(ord, unsupported), "\N{REPLACEMENT CHARACTER}")

    def pre_tokenize(text: str) -> list[str]:
        if text.isascii() or unsupported.isdisjoint(text):
            # Holding the GIL between matches cuts the runtime by 25%.
            return compiled.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in compiled.finditer(text.translate(replacements))
        ]

    return pre_tokenize


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """BPE-encode a word, merging the lowest-ranked, then leftmost, pair first. A heap avoids O(n^2) time."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments are indexed by start offset. `ends` holds each segment's end, or 0 once merged into its predecessor.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start : ends[start]]] for start in range(size) if ends[start]]


def make_text_encoder(
    ranks: Ranks, pattern: str = SPLIT_PATTERN
) -> Callable[[str], list[int]]:
    """Return an encoder that uses tiktoken for short texts and `encode_word` for long ones, with identical IDs."""
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> list[int]:
        if len(text) <= _MAX_TIKTOKEN_TEXT_LENGTH:
            return encoding.encode_ordinary(text)
        encode_cached = cache(lambda word: encode_word(word.encode(), ranks))
        return list(
            chain.from_iterable(map(encode_cached, make_pre_tokenizer(pattern)(text)))
        )

    return encode


def build_token_table(ranks: Ranks, special_tokens: Sequence[str] = ()) -> pa.Array:
    """Build an ID-to-bytes lookup table, with nulls for unused IDs. `special_tokens` follow the highest rank."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [
            *map(id_to_token.get, range(max(id_to_token) + 1)),
            *map(str.encode, special_tokens),
        ],
        pa.binary(),
    )


def join_tokens(sequences: pa.ListArray, table: pa.Array) -> pa.Array:
    """Decode ID sequences to bytes using a table from `build_token_table`. Sequences with unknown IDs become null."""
    lengths = pc.list_value_length(sequences).fill_null(0).to_numpy()
    decoded_chunks = [pa.array([], pa.binary())]
    for row_slice in runs(offsets(lengths)[:-1] // _IDS_PER_LOOKUP):
        ids = sequences[row_slice].flatten().fill_null(-1).to_numpy()
        tokens = table.take(pa.array(ids, mask=(ids < 0) | (ids >= len(table))))
        decoded_chunks.append(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets(lengths[row_slice]), tokens), b""
            )
        )
    return pa.concat_arrays(decoded_chunks)
