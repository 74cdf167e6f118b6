"""Approximate nearest neighbour search by inner product, over learned partitions.

Each vector is assigned to the partition that the router ranks highest. A query probes several of its top-ranked
partitions, and their vectors are reranked by exact score. Large partitions are searched in tiles.

Both vectors and queries are rows of `vec_id` and `embedding`; other columns are ignored. A row is dropped if its id
is null, or its vector is null, empty, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping
the vector that sorts first. Short vectors are zero-padded.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import make_arrow_udf, offsets
from millrace.llm.router import Router, fit_router
from millrace.operators.blocks import summarize_against
from millrace.operators.ordering import first_per_key, top_rows
from millrace.plans.lineage import materialize

_HITS_SCHEMA = (
    "query_id bigint, hits array<struct<vec_id: bigint, score: double, partition: int>>"
)

_SCORES_PER_STEP = 1 << 20


class VectorIndex(NamedTuple):
    """The fitted router, the indexed vectors with their `partition`, and the vector count per partition."""

    router: Router
    vectors: DataFrame
    sizes: np.ndarray


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_rows = embeddings.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )
    return materialize(first_per_key(valid_rows, ["vec_id"], ["embedding"]))


def _sample(vectors: DataFrame, num_rows: int, seed: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(num_rows)


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """Stack vectors into a float64 matrix, zero-padded or truncated to `dim` (default: the longest vector's length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def _select_probe_partitions(
    router: Router, probes: int, sizes: np.ndarray | None = None, min_rows: int = 0
) -> Column:
    """Select each row's top `probes` partitions, adding more if needed to cover at least `min_rows` vectors."""

    def route(vectors: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_matrix(vectors, len(router.weights)))
        is_probed = np.broadcast_to(np.arange(ranking.shape[1]) < probes, ranking.shape)
        if sizes is not None:
            is_probed = is_probed | (
                np.cumsum(sizes[ranking], axis=1) - sizes[ranking] < min_rows
            )
        return pa.ListArray.from_arrays(
            offsets(is_probed.sum(axis=1)), ranking[is_probed].astype(np.int32)
        )

    return make_arrow_udf(route, "array<int>")("embedding")


def build_index(
    embeddings: DataFrame,
    partitions: int = 64,
    sample_rows: int = 8_192,
    degree: int = 16,
    seed: int = 0,
) -> VectorIndex:
    """Fit a router on up to `sample_rows` vectors and their `degree` neighbours, then partition all vectors with it."""
    vectors = _prepare_embeddings(embeddings)
    sample = _to_matrix(_sample(vectors, sample_rows, seed).toArrow()["embedding"])
    router = fit_router(sample, partitions, degree, seed)
    indexed = materialize(
        vectors.withColumn("partition", _select_probe_partitions(router, 1)[0])
    )
    counts = dict(indexed.groupBy("partition").count().collect())
    return VectorIndex(
        router,
        indexed,
        np.array([counts.get(partition, 0) for partition in range(len(router.biases))]),
    )


def _select_candidates(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) indices that may rank in a query's top `k`, allowing for matmul rounding error."""
    scores = queries @ vectors.T
    cutoff = np.partition(scores, -min(k, len(vectors)), axis=1)[
        :, -min(k, len(vectors))
    ]
    tolerance = (
        4
        * queries.shape[1]
        * np.finfo(np.float64).eps
        * (np.abs(queries) @ np.abs(vectors).max(axis=0))
    )
    return np.nonzero(~(scores < (cutoff - tolerance)[:, None]))


def _rerank(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` hits in one tile. Summation order is fixed, so equal vectors tie across tiles."""
    vectors = _to_matrix(candidates["embedding"])
    ids = candidates["vec_id"].to_numpy()
    partitions = candidates["partition"].to_numpy()
    result_batches = []
    for batch in queries.to_batches(max(1, _SCORES_PER_STEP // len(ids))):
        query_matrix, query_ids = (
            _to_matrix(batch["embedding"], vectors.shape[1]),
            batch["vec_id"].to_numpy(),
        )
        query_idx, hit_idx = _select_candidates(query_matrix, vectors, k + 1)
        is_not_self = query_ids[query_idx] != ids[hit_idx]
        query_idx, hit_idx = query_idx[is_not_self], hit_idx[is_not_self]
        scores = sum(
            left[query_idx] * right[hit_idx]
            for left, right in zip(query_matrix.T, vectors.T, strict=True)
        )

        counts = np.bincount(query_idx, minlength=len(query_matrix))
        top_k = np.lexsort((ids[hit_idx], -scores, query_idx))[
            np.arange(len(query_idx)) - offsets(counts)[query_idx] < k
        ]
        hits = pa.StructArray.from_arrays(
            [ids[hit_idx[top_k]], scores[top_k], partitions[hit_idx[top_k]]],
            ["vec_id", "score", "partition"],
        )
        hits = pa.ListArray.from_arrays(offsets(np.minimum(counts, k)), hits)
        result_batches.append(pa.record_batch({"query_id": query_ids, "hits": hits}))
    return pa.Table.from_batches(result_batches)


def _find_top_k(
    index: VectorIndex, queries: DataFrame, k: int, join_keys: list[str]
) -> DataFrame:
    hits = summarize_against(
        index.vectors, queries, partial(_rerank, k=k), _HITS_SCHEMA, join_keys
    )
    top_k = top_rows(
        hits.select("query_id", F.inline("hits")),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
        "rank",
    )
    return top_k.select("query_id", "rank", "vec_id", "score", "partition")


def recall_by_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    sample_rows: int = 256,
    seed: int = 1,
) -> np.ndarray:
    """Measure recall for each probe count, starting at 1, against brute-force search on a sample of the queries."""
    sample = materialize(_sample(_prepare_embeddings(queries), sample_rows, seed))
    query_table = sample.toArrow().sort_by("vec_id")
    ground_truth = _find_top_k(index, sample, k, []).toArrow()
    if not ground_truth.num_rows:
        return np.ones(len(index.sizes))
    ranks = np.argsort(
        index.router.ranking(
            _to_matrix(query_table["embedding"], len(index.router.weights))
        ),
        axis=1,
    )
    query_idx = np.searchsorted(
        query_table["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    hit_probe_ranks = ranks[query_idx, ground_truth["partition"].to_numpy()]
    return (
        np.cumsum(np.bincount(hit_probe_ranks, minlength=len(index.sizes)))
        / ground_truth.num_rows
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    probes: int | None = None,
    recall: float = 0.95,
) -> DataFrame:
    """Return the `k` nearest vectors found for each query, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    The score is the double-precision inner product, with ties broken by the smaller id. A query's own id is excluded
    from its results, and it gets fewer than `k` rows only if the index has too few vectors. `probes` defaults to the
    smallest probe count at which `recall_by_probes` reaches `recall`.
    """
    if probes is None:
        probes = int(np.searchsorted(recall_by_probes(index, queries, k), recall)) + 1
    routed = _prepare_embeddings(queries).withColumn(
        "routes", _select_probe_partitions(index.router, probes, index.sizes, k + 1)
    )
    query_probes = materialize(routed).select(
        "vec_id", "embedding", F.explode("routes").alias("partition")
    )
    return _find_top_k(index, query_probes, k, ["partition"]).drop("partition")
