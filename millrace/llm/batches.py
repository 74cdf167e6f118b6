"""Utilities for batching text into size-bounded blocks within a task and compressing integer arrays for shuffles."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Text block size for which per-word arrays fit in the CPU cache.
CACHED_TEXT_BYTES = 1 << 18

# Fixed overhead per row, so that blocks of empty texts are also bounded.
_ROW_BYTES = 32


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = CACHED_TEXT_BYTES
) -> Iterator[pa.Table]:
    """Rebatch rows into tables, flushing each once it reaches `block_bytes` of `text`. Texts are never split."""
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        byte_offsets = offsets(sizes + _ROW_BYTES)
        start = 0
        while start < batch.num_rows:
            stop = min(
                np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes),
                batch.num_rows,
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (
                byte_offsets[stop] - byte_offsets[start]
            )
            start = stop
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], block_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_utf8(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_strings(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and decoding invalid UTF-8 as the replacement character."""
    return (text.decode(errors="replace") for text in iter_utf8(texts))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because each row may hold an entire block."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap `func` as an Arrow UDF, marked nondeterministic so that filter pushdown does not duplicate it."""

    def wrapper(values: pa.Array) -> pa.Array:
        return func(values)

    return F.arrow_udf(wrapper, return_type).asNondeterministic()


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if start < stop]


def reindex_by_frequency(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Remap dictionary indices so that frequent entries get small indices, which compress well.

    Returns the original indices in descending frequency order, and the remapped input.
    """
    frequency_order = np.argsort(-np.bincount(indices), kind="stable")
    return frequency_order, np.argsort(frequency_order).astype(np.uint32)[indices]


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, splitting them into byte planes so that zero high-order bytes compress well."""
    dtype = np.min_scalar_type(values.max(initial=0)).newbyteorder("<")
    byte_planes = values.astype(dtype).view(np.uint8).reshape(-1, dtype.itemsize).T
    return bytes([dtype.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return byte_planes.T.copy().view(f"<u{packed[0]}").ravel().astype(dtype, copy=False)
