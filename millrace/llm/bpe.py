"""Byte-level BPE through a global shuffle of distinct words, so that each word is encoded once in the corpus.

1. Explode texts into pre-tokens. Each block of documents is dictionary-encoded: it stores its distinct words and,
   for every position, the index (slot) of the word at that position.
2. Hash-partition the distinct words of all blocks, so identical words reach the same shard and are encoded once.
3. Join the token ids back to their blocks and reassemble them by position.

Words are deduplicated within each block before the shuffle, so frequent words cause no skew. The words sent from
one block to one shard are packed into a single compressed row, called a word group.
"""

import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable
from functools import cache, partial
from itertools import batched, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    Batches,
    make_arrow_udf,
    reindex_by_frequency,
    iter_rows,
    offsets,
    pack,
    runs,
    iter_strings,
    iter_text_blocks,
    unpack,
)
from millrace.llm.documents import id_and_text
from millrace.llm.vocabulary import (
    SPLIT_PATTERN,
    Ranks,
    encode_word,
    join_tokens,
    make_pre_tokenizer,
    build_token_table,
)
from millrace.plans.shaping import get_shuffle_partitions, repartition_by_keys

_BLOCK_SCHEMA = "block bigint, doc_ids array<bigint>, lengths binary, positions binary, n_words int, words binary"
_WORD_SCHEMA = "shard int, block bigint, slots binary, words binary"
_ENCODED_WORD_SCHEMA = "block bigint, slots binary, sizes binary, ids binary"
_SEQUENCE_SCHEMA = "doc_id bigint, token_ids array<int>"

# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"

_BLOCK_BYTES = 16 << 20
_POSITIONS_PER_BATCH = 1 << 18
_WORD_GROUPS_PER_BATCH = 32

# A shard streams its rows and holds only its part of the vocabulary. More shards would just make the rows tiny.
_MAX_SHARDS = 4096


def _pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(_WORD_SEPARATOR.join([*words, b""]), 1)


def _unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(_WORD_SEPARATOR)[:-1]


def _explode_pre_tokens(batches: Batches, pattern: str, block_bytes: int) -> Batches:
    pre_tokenize = make_pre_tokenizer(pattern)
    for block in iter_text_blocks(batches, block_bytes):
        word_to_slot = defaultdict(count().__next__)
        positions = array("i")
        doc_offsets = [0]
        for text in iter_strings(block["text"]):
            positions.extend(map(word_to_slot.__getitem__, pre_tokenize(text)))
            doc_offsets.append(len(positions))
        order, positions = reindex_by_frequency(np.asarray(positions))
        doc_ids, words = block["doc_id"].to_pylist(), list(word_to_slot)
        words = _pack_words([words[slot].encode() for slot in order])
        yield pa.record_batch(
            {
                "block": [xxhash.xxh64_intdigest(words + repr(doc_ids).encode()) >> 1],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [pack(np.diff(doc_offsets))],
                "positions": [pack(positions)],
                "n_words": pa.array([len(order)], pa.int32()),
                "words": [words],
            }
        )


def _shard_words(batches: Batches, shards: int) -> Batches:
    for block in iter_rows(batches):
        if not block["n_words"]:
            continue
        words = _unpack_words(block["words"])
        shard_ids = np.fromiter(map(zlib.crc32, words), np.int64) % shards
        order = np.argsort(shard_ids, kind="stable")
        slot_groups = [order[run] for run in runs(shard_ids[order])]
        yield pa.record_batch(
            {
                "shard": pa.array(
                    [shard_ids[slots[0]] for slots in slot_groups], pa.int32()
                ),
                "block": [block["block"]] * len(slot_groups),
                "slots": [pack(np.diff(slots, prepend=0)) for slots in slot_groups],
                "words": [
                    _pack_words([words[slot] for slot in slots.tolist()])
                    for slots in slot_groups
                ],
            }
        )


def _encode_word_group(group: dict, cached_encode: Callable[[bytes], bytes]) -> dict:
    encoded = list(map(cached_encode, _unpack_words(group["words"])))
    ids = np.frombuffer(b"".join(encoded), np.intc)
    sizes = np.fromiter(map(len, encoded), np.int64) // ids.itemsize
    return {
        "block": group["block"],
        "slots": group["slots"],
        "sizes": pack(sizes),
        "ids": pack(ids),
    }


def _encode_distinct_words(batches: Batches, shared_ranks: Broadcast) -> Batches:
    ranks = shared_ranks.value
    for _, groups in groupby(iter_rows(batches), itemgetter("shard")):
        cached_encode = cache(
            lambda word: array("i", encode_word(word, ranks)).tobytes()
        )
        for chunk in batched(groups, _WORD_GROUPS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [_encode_word_group(group, cached_encode) for group in chunk]
            )


def _ids_by_slot(block: dict) -> pa.ListArray:
    groups = block["hands"] or []
    empty = np.zeros(0, np.int32)
    slots = np.concatenate(
        [empty, *(np.cumsum(unpack(group["slots"])) for group in groups)]
    )
    if len(np.unique(slots)) != block["n_words"]:
        raise RuntimeError("The documents changed while they were being encoded.")
    sizes, ids = (
        np.concatenate([empty, *(unpack(group[name], np.int32) for group in groups)])
        for name in ("sizes", "ids")
    )
    slot_to_entry = np.empty(block["n_words"], np.int64)
    slot_to_entry[slots] = np.arange(len(slots))
    return pa.ListArray.from_arrays(offsets(sizes), ids).take(slot_to_entry)


def _reassemble(batches: Batches) -> Batches:
    for block in iter_rows(batches):
        slot_to_ids = _ids_by_slot(block)
        doc_ids = pa.array(block["doc_ids"], pa.int64())
        positions = unpack(block["positions"], np.int32)
        doc_offsets = offsets(unpack(block["lengths"]))
        for rows in runs(doc_offsets[:-1] // _POSITIONS_PER_BATCH):
            bounds = doc_offsets[rows.start : rows.stop + 1]
            ordered_ids = slot_to_ids.take(positions[bounds[0] : bounds[-1]])
            token_ids = pa.ListArray.from_arrays(
                ordered_ids.offsets.take(bounds - bounds[0]), ordered_ids.values
            )
            yield pa.record_batch({"doc_id": doc_ids[rows], "token_ids": token_ids})


def _reassemble_and_decode(batches: Batches, table: Broadcast) -> Batches:
    for batch in _reassemble(batches):
        id_bytes = pa.array(
            [
                ids.values.to_numpy().astype("<u4").tobytes()
                for ids in batch["token_ids"]
            ],
            pa.binary(),
        )
        decoded = join_tokens(batch["token_ids"], table.value)
        yield batch.append_column("id_bytes", id_bytes).append_column(
            "decoded", decoded
        )


def _encode_blocks(
    documents: DataFrame, ranks: Ranks, pattern: str, block_bytes: int
) -> DataFrame:
    shared_ranks = documents.sparkSession.sparkContext.broadcast(ranks)
    shards = min(get_shuffle_partitions(documents), _MAX_SHARDS)
    # Sort so that blocks are deterministic across task retries. Both consumers of the blocks reuse the same shuffle.
    texts = id_and_text(documents).sortWithinPartitions("doc_id", "text")
    blocks = texts.mapInArrow(
        partial(_explode_pre_tokens, pattern=pattern, block_bytes=block_bytes),
        _BLOCK_SCHEMA,
    )
    blocks = repartition_by_keys(blocks, ["block"])

    words = blocks.mapInArrow(
        partial(_shard_words, shards=shards), _WORD_SCHEMA
    ).repartitionById(shards, "shard")
    encoded = (
        words.sortWithinPartitions("shard")
        .mapInArrow(
            partial(_encode_distinct_words, shared_ranks=shared_ranks),
            _ENCODED_WORD_SCHEMA,
        )
        .groupBy("block")
        .agg(F.collect_list(F.struct("slots", "sizes", "ids")).alias("hands"))
    )
    return blocks.join(encoded.hint("merge"), "block", "left")


def encode(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id` and `token_ids` for every row, encoding each match of `pattern` independently.

    `pattern` must have no capturing groups. There are no special tokens. Null or empty texts produce no ids, and
    long texts are not truncated. Rows are independent, so duplicate rows and null ids are preserved.
    Other columns are ignored. `block_bytes` bounds a task's memory and has no effect on the result.
    """
    return _encode_blocks(documents, ranks, pattern, block_bytes).mapInArrow(
        _reassemble, _SEQUENCE_SCHEMA
    )


def round_trip(
    documents: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Encode and decode in one Python process, using half the memory of chaining `encode` and `decode`.

    Also returns the ids as `id_bytes`, in the little-endian 32-bit integer format used by training files.
    """
    table = documents.sparkSession.sparkContext.broadcast(build_token_table(ranks))
    return _encode_blocks(documents, ranks, pattern, block_bytes).mapInArrow(
        partial(_reassemble_and_decode, table=table),
        f"{_SEQUENCE_SCHEMA}, id_bytes binary, decoded binary",
    )


def decode(sequences: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing column of that name.

    The token-to-bytes lookup table is no larger than the vocabulary, so it is broadcast to avoid a shuffle.
    Null or empty sequences decode to empty bytes; sequences containing a null or unknown id decode to null.
    """
    table = sequences.sparkSession.sparkContext.broadcast(build_token_table(ranks))
    decode_udf = make_arrow_udf(lambda ids: join_tokens(ids, table.value), "binary")
    return sequences.withColumn("decoded", decode_udf("token_ids"))
