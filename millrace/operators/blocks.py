"""NumPy computation on bounded-size row blocks, with Spark handling partitioning and shuffles."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.operators.joins import size_aware_join
from millrace.plans.lineage import materialize, get_checkpoint_dir
from millrace.plans.shaping import get_shuffle_partitions, repartition_by_keys
from millrace.settings import BLOCK_ROWS

Summarize = Callable[[pa.Table, pa.Table], pa.Table]
Sums = tuple[np.ndarray | float, ...]
Pack = Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]

_PACKED_SCHEMA = "number bigint, block binary"

# Above this count, partial sums are tree-reduced on the executors before being collected.
_PARTIALS_PER_REDUCE = 64

# Maximum number of hashed blocks that share a bundle ID, and therefore a task and a partial sum.
_MAX_BLOCKS_PER_BUNDLE = 16


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equal-length lists as a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def iter_chunks(batches: Iterable[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Combine batches into non-empty tables of at least `min_rows` rows. The last table may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _summarize_broadcast(
    df: DataFrame, table: DataFrame, summarize: Summarize, schema: str
) -> DataFrame:
    broadcast_table = df.sparkSession.sparkContext.broadcast(table.toArrow())

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and broadcast_table.value.num_rows:
                yield from summarize(
                    pa.Table.from_batches([batch]), broadcast_table.value
                ).to_batches()

    return df.mapInArrow(summarize_batches, schema)


def _summarize_tiled(
    df: DataFrame,
    table: DataFrame,
    summarize: Summarize,
    schema: str,
    keys: Sequence[str],
) -> DataFrame:
    def count_blocks(side: DataFrame, block_col: str) -> DataFrame:
        return side.groupBy(*keys).agg(
            F.ceil(F.count("*") / BLOCK_ROWS.of(side)).alias(f"{block_col}s")
        )

    tile_cols = ["_row_block", "_table_block"]
    block_counts = materialize(
        count_blocks(df, tile_cols[0])
        .unionByName(count_blocks(table, tile_cols[1]), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *(
                F.greatest(F.max(f"{name}s"), F.lit(1)).alias(f"{name}s")
                for name in tile_cols
            )
        )
    )

    def group_by_tile(
        side: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        block_id = F.pmod(F.xxhash64(*side.columns), F.col(f"{block_col}s")).alias(
            block_col
        )
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)
        ).alias(other_block_col)
        tiled = size_aware_join(side, block_counts, keys).select(
            *side.columns, block_id, other_block_ids
        )
        # toDF assigns new expression IDs to the columns, which a self-cogroup requires.
        return repartition_by_keys(
            tiled.toDF(*tiled.columns), [*keys, *tile_cols]
        ).groupBy(*keys, *tile_cols)

    def summarize_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return pa.table({})
        return summarize(left.drop_columns(tile_cols), right.drop_columns(tile_cols))

    return (
        group_by_tile(df, *tile_cols)
        .cogroup(group_by_tile(table, *reversed(tile_cols)))
        .applyInArrow(summarize_tile, schema)
    )


def summarize_against(
    df: DataFrame,
    table: DataFrame,
    summarize: Summarize,
    schema: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Evaluate `df` against a materialized table of centroids, candidates or other summaries.

    `summarize` receives a block of `df` and a block of `table` with matching `keys`. It returns partial results,
    at most one per row of either block, for the caller to aggregate. Without keys, a single-block table is
    broadcast. Otherwise it is hash-partitioned and each of its blocks is paired with each block of `df`, so
    memory per task stays bounded while the work grows with the product of the two block counts.
    """
    if not keys and table.count() <= BLOCK_ROWS.of(table):
        return _summarize_broadcast(df, table, summarize, schema)
    return _summarize_tiled(df, table, summarize, schema, keys)


def _add(left: Sums, right: Sums) -> Sums:
    return tuple(a + b for a, b in zip(left, right, strict=True))


def _add_in_order(numbered: Iterable[tuple[int, Sums]]) -> Sums:
    return reduce(_add, (sums for _, sums in sorted(numbered, key=itemgetter(0))))


class Blocks:
    """Rows packed into NumPy blocks, keyed by bundle ID and cached on the executors for iterative jobs."""

    def __init__(self, blocks: RDD):
        self._blocks = blocks
        sizes_and_ids = blocks.map(lambda block: (len(block[1][0]), block[0]))
        self.rows, self._last = sizes_and_ids.fold(
            (0, 0), lambda acc, x: (acc[0] + x[0], max(acc[1], x[1]))
        )

    def sum(self, compute_sums: Callable[..., Sums]) -> Sums:
        """Call `compute_sums` on each block's arrays and sum the resulting tuples element-wise, in one pass.

        Results are added in bundle ID order, so floating-point rounding does not depend on block placement.
        """
        return self.sum_bundles(
            lambda bundle: (compute_sums(*arrays) for arrays in bundle)
        )

    def sum_bundles(
        self, compute_sums: Callable[[Iterator[tuple[np.ndarray, ...]]], Iterable[Sums]]
    ) -> Sums:
        """Like `sum`, but `compute_sums` receives all blocks in a bundle and yields their tuples."""
        if not self.rows:
            raise ValueError("There are no rows to learn from.")

        def compute_partials(
            blocks: Iterable[tuple[int, tuple]],
        ) -> Iterator[tuple[int, Sums]]:
            for bundle_id, bundle in groupby(blocks, itemgetter(0)):
                yield bundle_id, reduce(
                    _add, compute_sums(arrays for _, arrays in bundle)
                )

        partials = self._blocks.mapPartitions(compute_partials)
        max_id = self._last
        while max_id := max_id // _PARTIALS_PER_REDUCE:
            grouped_partials = partials.groupBy(
                lambda partial: partial[0] // _PARTIALS_PER_REDUCE, max_id + 1
            )
            partials = grouped_partials.mapValues(_add_in_order)
        return _add_in_order(partials.collect())


@contextmanager
def _cache_as_rdd(packed: DataFrame) -> Iterator[Blocks]:
    """Cache blocks as an RDD to avoid query planning on every pass.

    The RDD is also checkpointed, which truncates the lineage shipped with each task and allows blocks to be
    reloaded after executor loss.
    """
    get_checkpoint_dir(packed.sparkSession)
    blocks = packed.rdd.map(lambda row: (row.number, pickle.loads(row.block)))
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
    try:
        yield Blocks(blocks)
    finally:
        blocks.unpersist()


def cached_blocks(df: DataFrame, pack: Pack) -> AbstractContextManager[Blocks]:
    """Pack rows into cached blocks without a shuffle, for sums that do not depend on block boundaries.

    Task overhead is incurred on every pass, so rows are counted first and small inputs are coalesced.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "number": [TaskContext.get().partitionId()],
                    "block": [pickle.dumps(pack(batch))],
                }
            )

    num_partitions = max(1, math.ceil(df.count() / BLOCK_ROWS.of(df)))
    return _cache_as_rdd(
        df.coalesce(num_partitions).mapInArrow(pack_batches, _PACKED_SCHEMA)
    )


def hashed_blocks(
    df: DataFrame, key: str, block_rows: int, pack: Pack
) -> AbstractContextManager[Blocks]:
    """Pack a materialized DataFrame into blocks of about `block_rows` rows, for training with block-local updates.

    Rows are assigned by a hash of the unique `key`, so blocks do not depend on the cluster or input partitioning.
    When there are many blocks, they are bundled so that each pass combines their sums locally before any shuffle.
    """

    def pack_group(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        (batch,) = rows.sort_by(key).combine_chunks().to_batches()
        return pa.table(
            {"number": [group_key[0].as_py()], "block": [pickle.dumps(pack(batch))]}
        )

    num_blocks = max(1, math.ceil(df.count() / block_rows))
    bucketed = df.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(num_blocks)))
    bundle_size = min(
        math.ceil(num_blocks / _PARTIALS_PER_REDUCE), _MAX_BLOCKS_PER_BUNDLE
    )
    bundled = bucketed.withColumn(
        "_bundle", (F.col("_block") / bundle_size).cast("int")
    )
    partitioned = bundled.repartitionById(
        min(math.ceil(num_blocks / bundle_size), get_shuffle_partitions(df)), "_bundle"
    )
    return _cache_as_rdd(
        partitioned.groupBy("_bundle", "_block").applyInArrow(
            pack_group, _PACKED_SCHEMA
        )
    )
