import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millrace.llm import golay, queries, simhash
from tests.llm.support import make_documents_df, random_words
from tests.support import assert_rows_equal, read_dataset_rows, make_df, collect_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    ids_by_fingerprint = defaultdict(list)
    for (doc_id, _), value in zip(rows, fingerprints, strict=True):
        ids_by_fingerprint[value] += [] if doc_id is None else [doc_id]
    return [
        (
            doc_id,
            value,
            min(
                (
                    member_id
                    for member in groups[value]
                    for member_id in ids_by_fingerprint[member]
                ),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_golay_decoding_returns_codeword_within_hamming_distance_three():
    words = np.random.default_rng(0).integers(0, 1 << 23, 200_000)
    codewords = golay.nearest_codewords(words)
    assert np.bitwise_count(words ^ codewords).max() == 3
    assert len(set(codewords)) == 4096
    assert set(np.bitwise_count(codewords)) == {0, 7, 8, 11, 12, 15, 16, 23}


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5, 8])
def test_finds_all_near_duplicate_pairs_in_dense_clusters(spark, distance):
    rng, values = random.Random(distance), set()
    for centre in (0, rng.getrandbits(64), rng.getrandbits(64)):
        bit_flips = (
            rng.sample(range(64), rng.randint(0, distance + 1)) for _ in range(120)
        )
        values |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    expected = {
        tuple(sorted(map(to_signed_int64, pair)))
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }
    fingerprints = make_df(
        spark, [(to_signed_int64(value),) for value in values], "fingerprint bigint"
    )
    assert (
        set(
            collect_rows(
                simhash.find_near_duplicate_pairs(fingerprints, distance, tile_size=7)
            )
        )
        == expected
    )


def test_finds_all_fingerprints_within_hamming_distance_two(spark):
    centre = random.Random(7).getrandbits(64)
    variants = {
        to_signed_int64(centre ^ (1 << i | 1 << j))
        for i in range(64)
        for j in range(64)
    }
    fingerprints = make_df(
        spark,
        [(value,) for value in {to_signed_int64(centre), *variants}],
        "fingerprint bigint",
    )
    pairs = collect_rows(
        simhash.find_near_duplicate_pairs(fingerprints).filter(
            f"{to_signed_int64(centre)} in (src, dst)"
        )
    )
    assert {value for pair in pairs for value in pair} == {
        to_signed_int64(centre),
        *variants,
    }


def test_simhash_groups_match_brute_force(spark, data_dir):
    groups = reference_groups(
        [
            (row["doc_id"], row["text"])
            for row in read_dataset_rows(data_dir, "documents")
        ]
    )
    expected = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in groups
    ]
    assert_rows_equal(queries.document_simhash_groups(spark, data_dir), expected)


def test_handles_edge_case_rows_transitive_matches_and_large_duplicate_group(any_scale):
    words = random_words(0, 2_100)
    rows = [
        (100 + offset, " ".join(words[offset : offset + 2_000]))
        for offset in range(0, 100, 2)
    ]
    rows += [(doc_id, "One  TEXT\tcopied often") for doc_id in range(200, 260)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Été x"),
        (5, "two words"),
        (5, "two words"),
        (None, "alone"),
    ]
    rows += [(6, " ".join(random_words(1, 70_000))), (None, "two words")]
    expected = [
        (doc_id, to_signed_int64(value), component)
        for doc_id, value, component in reference_groups(rows)
    ]
    assert_rows_equal(
        simhash.near_duplicate_groups(make_documents_df(any_scale, rows)), expected
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(simhash.near_duplicate_groups(make_documents_df(spark, [])), [])


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    documents = make_documents_df(
        spark, [(1, "a b c"), (1, "a b c"), (2, "A B C"), (3, "d e f"), (None, "g h i")]
    )
    deduplicated = simhash.deduplicate_by_group(
        documents, simhash.near_duplicate_groups(documents)
    )
    assert deduplicated.columns == documents.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [(1, "a b c"), (3, "d e f"), (None, "g h i")],
    )
