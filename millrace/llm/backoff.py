"""Stupid Backoff language model scoring (Brants et al., 2007), using joins so that no task loads the full model.

For each order, the n-grams of all documents are exploded and hash-partitioned. Each partition aggregates its
shard of the count table and joins it to the co-located n-grams. The counts are then joined back to token
positions, and the scores, with backoff applied for zero counts, are summed per document.

N-grams are pre-aggregated per block of documents before the shuffle, so frequent n-grams cause no skew. Each
n-gram is identified by a 64-bit hash.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    Batches,
    reindex_by_frequency,
    iter_rows,
    pack,
    iter_strings,
    iter_text_blocks,
    unpack,
)
from millrace.llm.counting import (
    PARTIAL_COUNTS_SCHEMA,
    partition_counts,
    join_totals,
    plan_levels,
)
from millrace.llm.documents import id_and_text
from millrace.llm.words import Words, split_words
from millrace.plans.lineage import materialize_to_parquet
from millrace.plans.shaping import get_shuffle_partitions, repartition_by_keys
from millrace.settings import ROWS_PER_TASK

_BLOCK_SCHEMA = "doc_ids array<bigint>, lengths binary, words binary, positions binary, n_tokens bigint, n_texts bigint"
_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, n_backoffs bigint, log10_score double"


def _tokenize(batches: Batches, block_bytes: int) -> Batches:
    for block in iter_text_blocks(batches, block_bytes):
        words = split_words(
            map(str.casefold, iter_strings(block["text"])), symbols=True
        )
        vocabulary, inverse_indices = np.unique(words.hashes, return_inverse=True)
        frequency_order, token_ids = reindex_by_frequency(inverse_indices)
        yield pa.record_batch(
            {
                "doc_ids": pa.array(
                    [block["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "lengths": [pack(words.lengths)],
                "words": [pack(vocabulary[frequency_order])],
                "positions": [pack(token_ids)],
                "n_tokens": [len(token_ids)],
                "n_texts": [np.count_nonzero(words.lengths)],
            }
        )


def _unpack_words(block: dict) -> Words:
    return Words(
        unpack(block["words"], np.uint64)[unpack(block["positions"])],
        unpack(block["lengths"]),
    )


def _explode_ngrams(batches: Batches, order: int, shards: int) -> Batches:
    for block in iter_rows(batches):
        if block["n_tokens"]:
            *_, ngrams = _unpack_words(block).ngrams(order)
            keys, counts = np.unique(ngrams, return_counts=True)
            yield from partition_counts(
                block["block"], keys, counts * block["is_counted"], shards
            ).to_batches()


def _count_corpus_ngrams(
    blocks: DataFrame, order: int, levels: int, fan_out: int
) -> DataFrame:
    """Materialize corpus counts for the blocks' n-grams of one order, so only one order is shuffled at a time."""
    ngrams = blocks.mapInArrow(
        partial(_explode_ngrams, order=order, shards=fan_out), PARTIAL_COUNTS_SCHEMA
    )
    totals = materialize_to_parquet(join_totals(ngrams, levels, fan_out))
    return totals.toDF("shard", "block", "counts").withColumn("order", F.lit(order))


def _leave_one_out_counts(
    block: dict, order: int, ngrams: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the corpus count of the n-gram at each position, excluding its own document's contribution."""
    _, ngram_ids = np.unique(ngrams, return_inverse=True)
    shard_counts = [
        unpack(part["counts"])
        for part in block["parts"] or []
        if part["order"] == order
    ]
    counts = np.concatenate([np.zeros(0, np.int64), *shard_counts])[ngram_ids]
    if block["is_counted"]:
        _, doc_ngram_ids, doc_ngram_counts = np.unique(
            doc_indices * len(ngram_ids) + ngram_ids,
            return_inverse=True,
            return_counts=True,
        )
        counts -= doc_ngram_counts[doc_ngram_ids]
    return counts


def _sum_scores(
    batches: Batches, order: int, backoff: float, n_tokens: int, n_texts: int
) -> Batches:
    for block in iter_rows(batches):
        words = _unpack_words(block)
        doc_indices = words.owners()
        context_counts = n_tokens - words.lengths[doc_indices] * block["is_counted"]
        scores = 1 / (context_counts + 1)
        for ngram_order, ngrams in enumerate(words.ngrams(order), 1):
            counts = _leave_one_out_counts(block, ngram_order, ngrams, doc_indices)
            scores = np.divide(
                counts, context_counts, out=scores * backoff, where=counts > 0
            )
            context_counts = words.previous(counts, n_texts - block["is_counted"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "n_tokens": words.lengths,
                "n_backoffs": np.bincount(
                    doc_indices[counts == 0], minlength=len(words.lengths)
                ),
                "log10_score": np.bincount(
                    doc_indices, np.log10(scores), len(words.lengths)
                ).astype(np.float64),
            }
        )


def backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 4 << 20,
    max_fan_out: int = 4096,
) -> DataFrame:
    """Score each document using n-gram counts from `corpus`, or from all other documents if no corpus is given.

    Tokens are case-folded words and runs of symbols. A token's score is its n-gram count divided by the count of the
    n-gram's context. An unseen n-gram scores `backoff` times the score at the next lower order, and an
    unseen token scores `backoff` / (tokens in the corpus + 1). The start of a text also counts as a context.

    Returns `doc_id`, `n_tokens`, `n_backoffs` (tokens whose longest n-gram was unseen), `log10_score` (the sum) and
    `perplexity`. Null or empty texts have no tokens, a score of 0 and a null perplexity; long texts are not
    truncated. Each row is a separate document, even if it is a duplicate or has a null id. Other columns are ignored.
    `block_bytes` bounds a task's memory and `max_fan_out` the shuffled rows per block; neither affects the result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "The order must be at least 1, and the backoff factor above 0 and at most 1."
        )

    def build_token_blocks(
        df: DataFrame, is_scored: bool, is_counted: bool
    ) -> DataFrame:
        flags = {"is_scored": F.lit(is_scored), "is_counted": F.lit(is_counted)}
        return (
            id_and_text(df)
            .mapInArrow(partial(_tokenize, block_bytes=block_bytes), _BLOCK_SCHEMA)
            .withColumns(flags)
        )

    blocks = build_token_blocks(documents, is_scored=True, is_counted=corpus is None)
    if corpus is not None:
        blocks = blocks.unionByName(
            build_token_blocks(corpus, is_scored=False, is_counted=True)
        )
    blocks = materialize_to_parquet(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )

    corpus_aggs = [
        F.sum(F.when(F.col("is_counted"), F.col(name)))
        for name in ("n_tokens", "n_texts")
    ]
    total_tokens, n_tokens, n_texts = (
        total or 0 for total in blocks.agg(F.sum("n_tokens"), *corpus_aggs).first()
    )
    shards = max(
        get_shuffle_partitions(blocks),
        math.ceil(total_tokens / ROWS_PER_TASK.of(blocks)),
    )
    levels, fan_out = plan_levels(shards, max_fan_out)

    counts = reduce(
        DataFrame.unionByName,
        [_count_corpus_ngrams(blocks, n, levels, fan_out) for n in range(order, 0, -1)],
    )
    shard_counts = F.sort_array(
        F.collect_list(F.struct("order", "shard", "counts"))
    ).alias("parts")
    joined = repartition_by_keys(blocks.filter("is_scored"), ["block"]).join(
        counts.groupBy("block").agg(shard_counts).hint("merge"), "block", "left"
    )
    sum_scores = partial(
        _sum_scores, order=order, backoff=backoff, n_tokens=n_tokens, n_texts=n_texts
    )
    perplexity = F.pow(10, -F.try_divide("log10_score", "n_tokens"))
    return joined.mapInArrow(sum_scores, _SCORE_SCHEMA).withColumn(
        "perplexity", perplexity
    )
