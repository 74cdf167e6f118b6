"""Detect benchmark contamination in documents.

A window that meets the similarity threshold can be missing at most k of an item's shingles. Each item is indexed by
k + 1 shingles, its anchors, so every such window contains an anchor even if the item was truncated or edited (prefix
filtering). All document shingles are looked up in the anchor index, and all windows around a hit are verified by
exact shingle comparison.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import Batches, offsets, iter_strings, iter_text_blocks
from millrace.llm.documents import id_and_text
from millrace.llm.words import Words, split_words
from millrace.operators.joins import broadcast_if_small, fits_broadcast
from millrace.plans.lineage import materialize, materialize_to_parquet
from millrace.settings import BLOCK_ROWS

_MATCH_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)
_MATCH_SCHEMA = "doc_id bigint, item_id bigint, similarity double, first_word bigint, n_words bigint"
_ITEM_SCHEMA = (
    "item_id bigint, words binary, shingle_size bigint, anchors array<bigint>"
)

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16


def build_hamming_index(
    fingerprints: np.ndarray, radius: int
) -> list[tuple[np.ndarray, ...]]:
    """Build an inverted index per 16-bit block, as (posting list lengths, start offsets, postings)."""
    values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
    tables = []
    for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T[: radius + 1]:
        keys = (block[:, None] ^ flip_masks).ravel()
        counts = np.bincount(keys, minlength=_BLOCK_VALUES)
        postings = np.argsort(keys, kind="stable") // len(flip_masks)
        tables.append(
            tuple(part.astype(np.int32) for part in (counts, offsets(counts), postings))
        )
    return tables


def find_within_radius(
    probes: np.ndarray,
    fingerprints: np.ndarray,
    index: list[tuple[np.ndarray, ...]],
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield probe and fingerprint indices for all pairs within Hamming distance `radius`. Pairs may repeat."""
    blocks = probes.view(np.uint16).reshape(-1, _BLOCKS).T[: radius + 1]
    for block, (counts, starts, postings) in zip(blocks, index, strict=True):
        sizes = counts.take(block)
        hits = np.flatnonzero(sizes > 0)
        sizes = sizes[hits]
        probe_idx = np.repeat(hits, sizes)
        entry_idx = postings[
            np.repeat(starts[block[hits]] - offsets(sizes)[:-1], sizes)
            + np.arange(len(probe_idx))
        ]
        matches = np.flatnonzero(
            np.bitwise_count(probes[probe_idx] ^ fingerprints[entry_idx]) <= radius
        )
        if len(matches):
            yield probe_idx[matches], entry_idx[matches]


def _split_casefolded_words(texts: pa.ChunkedArray) -> Words:
    return split_words(map(str.casefold, iter_strings(texts)))


def _shingle_sizes(lengths: np.ndarray, shingle_words: int) -> np.ndarray:
    """Return each item's shingle size in words. An item shorter than `shingle_words` forms a single shingle."""
    return np.clip(lengths, 1, shingle_words)


def _select_anchors(
    words: Words, shingle_words: int, min_similarity: float
) -> Iterator[np.ndarray]:
    """Yield each item's anchors, preferring rare shingles so that a shared phrase does not hit every item using it."""
    sizes = _shingle_sizes(words.lengths, shingle_words)
    keys = np.stack([*words.ngrams(shingle_words)])[
        sizes[words.owners()] - 1, np.arange(len(words.hashes))
    ]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    for size, (start, stop) in zip(
        sizes, pairwise(offsets(words.lengths)), strict=True
    ):
        ends = np.arange(start + size - 1, stop)
        n_anchors = sum(
            overlap / len(ends) >= min_similarity for overlap in range(1, len(ends) + 1)
        )
        yield np.unique(
            keys[ends[np.lexsort((keys[ends], counts[inverse[ends]]))[:n_anchors]]]
        )


def _prepare_items(
    batches: Batches, shingle_words: int, min_similarity: float, index_bytes: int
) -> Batches:
    for block in iter_text_blocks(batches, index_bytes):
        words = _split_casefolded_words(block["text"])
        anchors = [
            keys.view(np.int64)
            for keys in _select_anchors(words, shingle_words, min_similarity)
        ]
        yield pa.record_batch(
            {
                "item_id": block["item_id"].combine_chunks(),
                "words": [
                    hashes.tobytes()
                    for hashes in np.split(words.hashes, offsets(words.lengths)[1:-1])
                ],
                "shingle_size": _shingle_sizes(words.lengths, shingle_words),
                "anchors": pa.array(anchors, pa.list_(pa.int64())),
            }
        )


def _index_items(items: pa.Table) -> dict:
    """Return the prepared items' ids, words and anchors, along with an index over the anchors."""
    anchors = items["anchors"].combine_chunks()
    keys = anchors.flatten().to_numpy().view(np.uint64)
    return {
        "ids": items["item_id"].to_pylist(),
        "words": [
            np.frombuffer(hashes, np.uint64) for hashes in items["words"].to_pylist()
        ],
        "sizes": set(items["shingle_size"].to_pylist()),
        "anchors": keys,
        "owners": anchors.value_parent_indices().to_numpy(),
        "index": build_hamming_index(keys, 0),
    }


def _shingle_keys(words: Words, sizes: set[int]) -> Iterator[np.ndarray]:
    """For each shingle size, yield the hashes of the shingles ending at each word."""
    return (
        keys
        for size, keys in enumerate(words.ngrams(max(sizes, default=1)), 1)
        if size in sizes
    )


def _find_anchor_hits(
    words: Words, items: dict
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word positions where anchor matches end, and the indices of the matching anchors."""
    for keys in _shingle_keys(words, items["sizes"]):
        yield from find_within_radius(keys, items["anchors"], items["index"], 0)


def _find_candidate_passages(
    words: Words, items: dict
) -> Iterator[tuple[int, int, int, int]]:
    """Yield passages as (text index, item index, start, stop), in order, merging the windows around nearby hits."""
    text_indices = words.owners()
    bounds = offsets(words.lengths).tolist()
    passages = {}
    for ends, anchor_idx in _find_anchor_hits(words, items):
        for text_idx, item_idx, end in np.column_stack(
            [text_indices[ends], items["owners"][anchor_idx], ends]
        ).tolist():
            item_length = len(items["words"][item_idx])
            start = max(end + 1 - item_length, bounds[text_idx])
            stop = min(end + item_length, bounds[text_idx + 1])
            current_start, current_stop = passages.get(
                (text_idx, item_idx), (start, stop)
            )
            if start > current_stop:
                yield text_idx, item_idx, current_start, current_stop
                current_start = start
            passages[text_idx, item_idx] = current_start, stop
    yield from (pair + passage for pair, passage in passages.items())


def _shingles(hashes: np.ndarray, shingle_words: int) -> list[tuple[int, ...]]:
    words = hashes.tolist()
    return list(zip(*(words[offset:] for offset in range(shingle_words)), strict=False))


def _find_best_window(
    passage: np.ndarray, item: np.ndarray, shingle_words: int
) -> tuple[float, int]:
    """Return the similarity and start offset of the best item-length sliding window. Ties go to the earliest."""
    size = min(shingle_words, len(item))
    shingles = _shingles(passage, size)
    missing_counts = Counter(_shingles(item, size))
    total = missing_counts.total()
    overlap = 0
    best_overlap = 0
    best_start = 0
    for position, shingle in enumerate(shingles):
        if (
            position >= total
            and (evicted := shingles[position - total]) in missing_counts
        ):
            missing_counts[evicted] += 1
            overlap -= missing_counts[evicted] > 0
        if shingle in missing_counts:
            overlap += missing_counts[shingle] > 0
            missing_counts[shingle] -= 1
        if overlap > best_overlap:
            best_overlap = overlap
            best_start = max(position + 1 - total, 0)
    return best_overlap / total, best_start


def _find_matches(
    block: pa.Table,
    items: dict,
    shingle_words: int,
    min_similarity: float,
    pairs: set[tuple[int, int]] | None = None,
) -> Batches:
    """Yield the best match per text and item, optionally restricted to the given (text, item) index pairs."""
    words = _split_casefolded_words(block["text"])
    doc_ids = block["doc_id"].to_pylist()
    bounds = offsets(words.lengths).tolist()
    best_matches = {}
    for text_idx, item_idx, start, stop in _find_candidate_passages(words, items):
        best_similarity = (
            best_matches[text_idx, item_idx]["similarity"]
            if (text_idx, item_idx) in best_matches
            else 0
        )
        if best_similarity == 1 or (
            pairs is not None and (text_idx, item_idx) not in pairs
        ):
            continue
        similarity, window_start = _find_best_window(
            words.hashes[start:stop], items["words"][item_idx], shingle_words
        )
        if similarity >= min_similarity and similarity > best_similarity:
            best_matches[text_idx, item_idx] = {
                "doc_id": doc_ids[text_idx],
                "item_id": items["ids"][item_idx],
                "similarity": similarity,
                "first_word": start + window_start - bounds[text_idx],
                "n_words": min(len(items["words"][item_idx]), stop - start),
            }
    if best_matches:
        yield pa.RecordBatch.from_pylist(
            list(best_matches.values()), _MATCH_ARROW_SCHEMA
        )


def _search_broadcast_index(
    batches: Batches, shared: Broadcast, shingle_words: int, min_similarity: float
) -> Batches:
    items = _index_items(shared.value)
    for block in iter_text_blocks(batches):
        yield from _find_matches(block, items, shingle_words, min_similarity)


def _explode_shingles(batches: Batches, sizes: set[int]) -> Batches:
    for block in iter_text_blocks(batches):
        words = _split_casefolded_words(block["text"])
        digests = block["digest"].to_numpy()[words.owners()]
        for keys in _shingle_keys(words, sizes):
            yield pa.record_batch({"digest": digests, "key": keys.view(np.int64)})


def _search_candidates(
    batches: Batches, shingle_words: int, min_similarity: float
) -> Batches:
    """Search each text for the candidate items listed in its row."""
    for block in iter_text_blocks(batches):
        item_lists = block["items"].combine_chunks()
        items = pa.Table.from_struct_array(item_lists.flatten())
        _, first_indices, inverse = np.unique(
            items["item_no"].to_numpy(), return_index=True, return_inverse=True
        )
        pairs = set(
            zip(
                item_lists.value_parent_indices().to_pylist(),
                inverse.tolist(),
                strict=True,
            )
        )
        yield from _find_matches(
            block,
            _index_items(items.take(first_indices)),
            shingle_words,
            min_similarity,
            pairs,
        )


def _with_candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return the texts that contain anchors, each with its candidate items in one or more bounded-length lists."""
    # Ids may be null or duplicated, so use a row hash as the join key. A collision only adds candidates.
    texts = texts.withColumn("digest", F.xxhash64("doc_id", "text"))
    sizes = set(items.agg(F.collect_set("shingle_size")).first()[0])
    shingles = texts.mapInArrow(
        partial(_explode_shingles, sizes=sizes), "digest bigint, key bigint"
    )
    anchors = broadcast_if_small(
        items.select("item_no", F.explode("anchors").alias("key"))
    )
    pairs = (
        shingles.join(anchors, "key")
        .select("digest", "item_no")
        .distinct()
        .join(items.hint("merge"), "item_no")
    )
    groups = pairs.groupBy(
        "digest", F.floor(F.col("item_no") / BLOCK_ROWS.of(items)).alias("list_no")
    )
    candidates = materialize_to_parquet(
        groups.agg(F.collect_list(F.struct(*items.columns)).alias("items")).drop(
            "list_no"
        )
    )
    return texts.join(broadcast_if_small(candidates), "digest")


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    index_bytes: int = 1 << 20,
) -> DataFrame:
    """Return one row for each document and each `benchmark` item (`item_id`, `text`) found in it.

    Words are case-folded, and punctuation is ignored. `similarity` is the fraction of the item's shingles, weighted
    by frequency, contained in a window of the item's length. `first_word` (zero-based) and `n_words` locate the best
    window, with ties going to the earliest. A document shorter than the item is treated as a single window.
    Every item that reaches `min_similarity` is found, whether it appears verbatim, truncated or edited.

    Tasks select anchors in chunks of about `index_bytes` of text. If the prepared items are small enough, they are
    broadcast and the documents are scanned once. Otherwise their anchors are joined with the documents' shingles,
    and a second scan verifies the candidates. Neither the chunk size nor the join strategy affects the result.

    An item shorter than one shingle only matches verbatim. Null texts and texts without words match nothing.
    Long texts are not truncated. Items are deduplicated, duplicate documents each produce their own rows, and null
    ids are preserved. Other columns are ignored.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    )
    items = items.filter(F.col("text") != "").distinct()
    params = {"shingle_words": shingle_words, "min_similarity": min_similarity}
    items = items.mapInArrow(
        partial(_prepare_items, index_bytes=index_bytes, **params), _ITEM_SCHEMA
    )
    items = materialize(
        items.filter(F.size("anchors") > 0).withColumn(
            "item_no", F.monotonically_increasing_id()
        )
    )
    if fits_broadcast(items):
        shared = documents.sparkSession.sparkContext.broadcast(items.toArrow())
        return id_and_text(documents).mapInArrow(
            partial(_search_broadcast_index, shared=shared, **params), _MATCH_SCHEMA
        )
    return _with_candidates(id_and_text(documents), items).mapInArrow(
        partial(_search_candidates, **params), _MATCH_SCHEMA
    )
