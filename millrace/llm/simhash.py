"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code fuzzy hashing to generate candidates."""

from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.graphs.components import label_components
from millrace.llm import golay
from millrace.llm.batches import Batches, make_arrow_udf, iter_utf8
from millrace.llm.documents import id_and_text, keep_documents, exclude_documents
from millrace.operators.joins import lookup_join, size_aware_join
from millrace.operators.ordering import first_per_key
from millrace.plans.lineage import materialize
from millrace.plans.shaping import repartition_by_keys

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        _SHINGLES_PER_BATCH,
    ):
        bit_counts = (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in iter_utf8(texts)], pa.int64()
        )

    return make_arrow_udf(compute, "bigint")(text)


def _explode_keys(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        if batch.num_rows:
            yield from map(
                pa.record_batch,
                golay.fuzzy_keys(batch["fingerprint"].to_numpy(), max_distance),
            )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, tile_size: int = 256
) -> DataFrame:
    """Return all pairs `src` < `dst` of distinct `fingerprint` values within Hamming distance `max_distance`.

    A pair may appear a few times. Each key's fingerprints are split into tiles of `tile_size`, and each tile pair
    gets its own join key, so a skewed key is spread across many tasks without dropping any pairs.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The distance must be between 0 and {golay.MAX_DISTANCE} bits."
        )
    keys = fingerprints.select("fingerprint").mapInArrow(
        partial(_explode_keys, max_distance=max_distance),
        "key bigint, fingerprint bigint, flips bigint",
    )
    # Fingerprints are distinct, so the Golay code bounds the bucket size regardless of corpus size.
    bucket_window = Window.partitionBy("key").orderBy("fingerprint")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    collisions = materialize(
        keys.withColumns(
            {
                "place": F.row_number().over(bucket_window),
                "places": F.count("*").over(full_window),
            }
        ).filter(F.col("places") > 1)
    )

    tile, last_tile = (
        F.floor((F.col(name) - 1) / tile_size) for name in ("place", "places")
    )
    left = collisions.select(
        "key",
        tile.alias("src_tile"),
        F.explode(F.sequence(tile, last_tile)).alias("dst_tile"),
        F.col("fingerprint").alias("src"),
        "flips",
    )
    right = collisions.select(
        "key",
        F.explode(F.sequence(F.lit(0), tile)).alias("src_tile"),
        tile.alias("dst_tile"),
        F.col("fingerprint").alias("dst"),
    )
    diff_bits = F.col("src").bitwiseXOR(F.col("dst"))
    is_near_duplicate = (F.col("src") < F.col("dst")) & (
        F.bit_count(diff_bits) <= max_distance
    )
    # Similar fingerprints share most of their keys. To limit duplicates, emit a pair only for keys between the two.
    is_key_between = diff_bits.bitwiseAND(F.col("flips")) != 0
    candidates = left.join(right.hint("merge"), ["key", "src_tile", "dst_tile"])
    return candidates.filter(is_near_duplicate & is_key_between).select("src", "dst")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and `component_id` is
    the smallest id in the connected component. Fingerprints are deduplicated before pairing, so large groups of exact
    duplicates generate no extra pairs. Null and empty texts have fingerprint 0 and are matched like any other; long
    texts are not truncated. Duplicate rows each get a result. Null ids are ignored when choosing `component_id`, so
    it is null for a group with only null ids. Other columns are ignored.
    """
    fingerprinted = materialize(
        id_and_text(documents).select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    unique_hashes = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_near_duplicate_pairs(
        repartition_by_keys(unique_hashes, ["fingerprint"]), max_distance
    )
    labels = label_components(edges).toDF("fingerprint", "label")

    labelled = materialize(
        size_aware_join(unique_hashes, labels, ["fingerprint"]).withColumn(
            "label", F.coalesce("label", "fingerprint")
        )
    )
    groups = lookup_join(
        labelled,
        labelled.groupBy("label").agg(F.min("first_id").alias("component_id")),
        ["label"],
    )
    return lookup_join(
        fingerprinted, groups.select("fingerprint", "component_id"), ["fingerprint"]
    )


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the canonical (smallest-id) document of each group from `near_duplicate_groups`, with all its columns.

    Rows with that id are deduplicated by text. Rows with a null id are always kept.
    """
    duplicate_ids = materialize(
        groups.groupBy("doc_id")
        .agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
            F.count("*").alias("rows"),
        )
        .filter(~F.col("stays") | (F.col("rows") > 1))
    )
    unique_docs = exclude_documents(documents, duplicate_ids)
    repeated_canonical_ids = duplicate_ids.filter("stays")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    duplicates = keep_documents(documents, repeated_canonical_ids).select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    return unique_docs.union(
        first_per_key(duplicates, ["doc_id", "text"], [F.to_json("row")]).select(
            "row.*"
        )
    )
