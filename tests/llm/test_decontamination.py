import random
from collections import Counter

import numpy as np
import pytest
import regex

from millrace.llm import queries
from millrace.llm.decontamination import (
    find_benchmark_items,
    build_hamming_index,
    find_within_radius,
)
from millrace.session import temporary_settings
from millrace.settings import BROADCAST_BYTES
from tests.llm.support import make_documents_df, random_words, with_conflicting_columns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    read_dataset_rows,
    make_df,
    collect_rows,
)


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "item_id bigint, text string"))


def join_words(*parts):
    return " ".join(word for part in parts for word in part)


def brute_force_window_matches(texts, items, min_similarity=0.8):
    def count_shingles(words):
        return Counter(
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        )

    for item_id, item in enumerate(items):
        item_shingles = count_shingles(item)
        for doc_id, text in enumerate(texts):
            if item_shingles & count_shingles(text):
                size = min(len(item), len(text))
                windows = (
                    text[start : start + size] for start in range(len(text) - size + 1)
                )
                scores = [
                    (item_shingles & count_shingles(window)).total()
                    / item_shingles.total()
                    for window in windows
                ]
                if max(scores) >= min_similarity:
                    yield doc_id, item_id, max(scores), scores.index(max(scores)), size


def to_indexed_rows(texts):
    return enumerate(map(join_words, texts))


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    probes = np.repeat(fingerprints, 20) ^ np.packbits(
        rng.random((6_000, 64)) < (radius + 1) / 64
    ).view(np.uint64)
    match_batches = find_within_radius(
        probes, fingerprints, build_hamming_index(fingerprints, radius), radius
    )
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert {
        pair for parts in match_batches for pair in zip(*parts, strict=True)
    } == set(map(tuple, expected))


def test_contaminated_documents_match_brute_force_shingle_overlap(spark, data_dir):
    def extract_shingles(text):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.casefold())
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    shingles_by_item = {
        row["item_id"]: extract_shingles(row["text"])
        for row in read_dataset_rows(data_dir, "benchmark")
    }
    shingles_by_doc = {
        row["doc_id"]: extract_shingles(row["text"])
        for row in read_dataset_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, item_id)
        for doc_id, doc_shingles in shingles_by_doc.items()
        for item_id, item_shingles in shingles_by_item.items()
        if len(doc_shingles & item_shingles) >= 0.8 * len(item_shingles)
    ]
    assert expected
    assert_rows_equal(
        queries.contaminated_documents(spark, data_dir).select("doc_id", "item_id"),
        expected,
    )


@pytest.mark.parametrize("index_bytes", [10_000, 1 << 20])
def test_finds_items_of_varying_length_and_offset_in_long_document(spark, index_bytes):
    items = {
        length: random_words(length, length)
        for length in [*range(5, 70), 255, 300, 700]
    }
    words, expected = [], []
    for length, item in items.items():
        expected.append((1, length, 1.0, len(words), length))
        words += item + random_words(1_000 + length, 600 * (length < 700))
    benchmark = make_benchmark_df(
        spark, [(length, join_words(item)) for length, item in items.items()]
    )
    documents = make_documents_df(spark, [(1, ", ".join(words).upper())])
    assert_rows_equal(
        find_benchmark_items(documents, benchmark, index_bytes=index_bytes), expected
    )


def test_finds_most_edited_copies_and_ignores_shuffled_copies(spark):
    items = [random_words(seed, 44) for seed in range(100)]
    edited = [
        (
            seed,
            join_words(
                random_words(500 + seed, 30),
                item[:20],
                ["changed"],
                item[21:],
                random_words(700 + seed, 30),
            ),
        )
        for seed, item in enumerate(items)
    ]
    shuffled = [
        (100 + seed, join_words(sorted(item))) for seed, item in enumerate(items)
    ]
    benchmark = make_benchmark_df(spark, enumerate(map(join_words, items)))
    matches = collect_rows(
        find_benchmark_items(make_documents_df(spark, edited + shuffled), benchmark)
    )
    assert set(matches) <= {(seed, seed, 35 / 40, 30, 44) for seed in range(100)}
    assert len(matches) >= 95


@pytest.mark.parametrize("min_similarity", [0.5, 0.8])
def test_truncated_and_edited_quote_detection_matches_brute_force(
    any_scale, min_similarity
):
    # The quotes and their edits are synthetic test data.
    items = [random_words(length, length) for length in (15, 29, 37, 44, 47, 59)]
    texts = []
    for item in items:
        middle, max_trim = len(item) // 2, round((len(item) - 4) * (1 - min_similarity))
        quotes = [
            quote
            for trim in (max_trim - 1, max_trim, max_trim + 1)
            for quote in (item[:-trim], item[trim:])
        ]
        quotes += [
            item[:pos] + random_words(1, num_inserted) + item[pos:]
            for pos in (2, middle)
            for num_inserted in (1, 5)
        ]
        quotes += [item[:middle] + item[middle + 2 :], item[middle:] + item[:middle]]
        quotes += [
            item[:-max_trim] + random_words(2, 150) + item[trim:]
            for trim in (1, max_trim)
        ]
        texts += [
            random_words(3, padding) + quote + random_words(4, padding)
            for quote in quotes
            for padding in (0, 3, 70)
        ]
    expected = list(brute_force_window_matches(texts, items, min_similarity))
    assert len(texts) / 2 < len(expected) < len(texts)
    documents = make_documents_df(any_scale, to_indexed_rows(texts))
    benchmark = make_benchmark_df(any_scale, to_indexed_rows(items))
    assert_rows_equal(
        find_benchmark_items(documents, benchmark, min_similarity=min_similarity),
        expected,
    )


def test_repeated_shingle_weighting_matches_brute_force(any_scale):
    rng = random.Random(0)
    items = [
        rng.choices(["tick", "tock"], [3, 1], k=length) for length in range(5, 40, 3)
    ]
    texts = [
        rng.choices(["tick", "tock"], [3, 1], k=length) for length in range(1, 120, 4)
    ]
    documents = make_documents_df(any_scale, to_indexed_rows(texts))
    benchmark = make_benchmark_df(any_scale, to_indexed_rows(items))
    assert_rows_equal(
        find_benchmark_items(documents, benchmark),
        brute_force_window_matches(texts, items),
    )


def test_items_shorter_than_a_shingle_use_exact_matching(any_scale):
    items = [random_words(length, length) for length in range(1, 6)]
    texts = [
        random_words(10, before) + item + random_words(11, after)
        for item in items
        for before, after in [(0, 0), (7, 9)]
    ]
    expected = [
        (2 * n + is_padded, n, 1.0, 7 * is_padded, n + 1)
        for n in range(5)
        for is_padded in (0, 1)
    ]
    texts += [items[3][:2], items[3][2:], items[3][::-1], ["?!"]]
    documents = (
        make_documents_df(any_scale, to_indexed_rows(texts))
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert_rows_equal(
        find_benchmark_items(
            documents, make_benchmark_df(any_scale, to_indexed_rows([*items, ["?!"]]))
        ),
        expected,
    )


@pytest.mark.parametrize("limit", ["0", "10000"])
def test_benchmark_over_broadcast_limit_is_joined_without_collecting(
    spark, monkeypatch, limit
):
    items = [random_words(seed, 30) for seed in range(40)]
    texts = [[word for item in items for word in item], *items]
    expected = [
        row
        for n in range(40)
        for row in [(0, n, 1.0, 30 * n, 30), (n + 1, n, 1.0, 0, 30)]
    ]
    documents = make_documents_df(spark, to_indexed_rows(texts))
    benchmark = make_benchmark_df(spark, to_indexed_rows(items))
    with temporary_settings(spark, LARGE_DATA_SETTINGS | {BROADCAST_BYTES.name: limit}):
        with monkeypatch.context() as patch:
            patch.setattr(
                type(benchmark), "toArrow", lambda _: pytest.fail("collected")
            )
            patch.setattr(
                type(spark.sparkContext),
                "broadcast",
                lambda *_: pytest.fail("broadcast"),
            )
            result = find_benchmark_items(documents, benchmark, index_bytes=1_000)
        assert_rows_equal(result, expected)
        assert_rows_equal(
            find_benchmark_items(make_documents_df(spark, []), benchmark), []
        )


def test_handles_null_empty_short_and_duplicate_inputs(any_scale):
    item = random_words(0, 20)
    benchmark_rows = [
        (1, join_words(item)),
        (1, join_words(item)),
        (None, join_words(item)),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, join_words(item[:10])),
        (5, join_words(item[10:])),
    ]
    rows += [
        (6, join_words(item, item)),
        (6, join_words(item, item)),
        (None, join_words(item)),
    ]
    expected = [
        (doc_id, item_id, 1.0, 0, 20)
        for doc_id in (6, 6, None)
        for item_id in (1, None)
    ]
    expected.append((3, 4, 1.0, 0, 2))
    documents = (
        make_documents_df(any_scale, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    assert_rows_equal(
        find_benchmark_items(documents, make_benchmark_df(any_scale, benchmark_rows)),
        expected,
    )


def test_empty_input_returns_no_matches(spark):
    rows = [(1, join_words(random_words(0, 20)))]
    assert_rows_equal(
        find_benchmark_items(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ),
        [],
    )
    assert_rows_equal(
        find_benchmark_items(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ),
        [],
    )
