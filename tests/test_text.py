import math
from collections import Counter
from itertools import pairwise

import pytest

from millrace.session import temporary_settings
from millrace.settings import GROUPED_ROWS
from millrace.sources.files import read_dataset
from millrace.text import duckdb_sql as sql
from millrace.text import queries
from millrace.text.books import extract_chapter_keywords, extract_hero_verbs, read_books
from millrace.text.compression import (
    compute_compression_ratios,
    build_corpus_huffman_code,
)
from tests.single_machine import rank_chapter_words
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_dataset_rows,
    make_df,
    collect_rows,
)

LEXICON_SCHEMA = "form string, lemma string, word_class string"
DOCUMENTS_SCHEMA = "doc_id bigint, text string"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.book_hero_verbs, sql.HERO_VERBS),
        (queries.document_tfidf_terms, sql.DISTINCTIVE_TERMS),
        (queries.document_word_counts, sql.WORD_COUNTS),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_chapter_keywords_match_reference_implementation(spark, data_dir, tmp_path):
    books_df, lexicon_df = (
        read_dataset(spark, data_dir, name) for name in ("books", "lexicon")
    )
    expected = rank_chapter_words(data_dir, lambda word, chapter, _: chapter[word])
    assert_rows_equal(
        extract_chapter_keywords(books_df, lexicon_df, str(tmp_path / "report")),
        expected,
    )


def test_chapter_tfidf_matches_reference_implementation(spark, data_dir):
    def compute_tfidf(word, chapter, chapters):
        return (
            chapter[word]
            / chapter.total()
            * math.log(len(chapters) / sum(word in other for other in chapters))
        )

    assert_rows_equal(
        queries.book_chapter_tfidf(spark, data_dir),
        rank_chapter_words(data_dir, compute_tfidf),
    )


def test_writes_keyword_and_verb_reports_from_book_files(any_scale, tmp_path):
    book_text = "Front.\r\nCHAPTER I.\r\nÉva ran; the cats ran! A cat saw.\r\néchapter 2 runs\r\n"
    book_text += "Chapter 2.\r\nMedievaÉVA runs, is"
    (tmp_path / "7.txt").write_bytes(("😀" * 655 + book_text).encode())
    books_df = read_books(
        any_scale,
        str(tmp_path / "*.txt"),
        make_df(any_scale, [(7, "Éva")], "book_id bigint, hero string"),
    )
    entries = [
        ("cats", "cat", "noun"),
        ("cats", "kit", "noun"),
        ("ran", "run", "verb"),
        ("runs", None, "verb"),
        ("is", "be", "verb"),
    ]
    lexicon_df = make_df(
        any_scale,
        entries * 2 + [(form, None, "stop") for form in ("the", "a", "is")],
        LEXICON_SCHEMA,
    )
    extract_chapter_keywords(books_df, lexicon_df, str(tmp_path / "words"), limit=3)
    extract_hero_verbs(books_df, lexicon_df, str(tmp_path / "verbs"))
    expected_lines = [
        "Book 7, chapter 1: cat (2), ran (2), runs (1)",
        "Book 7, chapter 2: medievaéva (1), runs (1)",
        "Book 7: run (2), runs (1)",
    ]
    assert_rows_equal(
        any_scale.read.text([str(tmp_path / "words"), str(tmp_path / "verbs")]),
        [(line,) for line in expected_lines],
    )


def optimal_bits(frequencies):
    weights, bits = sorted(frequencies), 0
    while len(weights) > 1:
        bits += weights[0] + weights[1]
        weights = sorted([weights[0] + weights[1], *weights[2:]])
    return bits or sum(weights)


def lzw_phrases(data):
    dictionary = {bytes([byte]) for byte in range(256)}
    phrases = [b""]
    for byte in data:
        candidate = phrases[-1] + bytes([byte])
        phrases[-1:] = (
            [candidate] if candidate in dictionary else [candidate[:-1], candidate[-1:]]
        )
        dictionary.add(candidate)
    return [phrase for phrase in phrases if phrase]


def test_corpus_huffman_code_is_prefix_free_and_optimal(spark, data_dir):
    char_counts = Counter(
        "".join(row["text"] or "" for row in read_dataset_rows(data_dir, "documents"))
    )
    rows = collect_rows(queries.corpus_prefix_code(spark, data_dir))
    expected_bits = optimal_bits(char_counts.values())
    assert {
        chr(code_point): frequency for code_point, frequency, *_ in rows
    } == char_counts
    assert not any(
        next_code.startswith(code)
        for code, next_code in pairwise(sorted(row[2] for row in rows))
    )
    assert sum(row[1] * len(row[2]) for row in rows) == expected_bits
    assert {row[3:] for row in rows} == {
        (expected_bits, 8 * char_counts.total() / expected_bits)
    }


def test_single_symbol_corpus_uses_one_bit_code(spark):
    assert_rows_equal(
        build_corpus_huffman_code(
            make_df(spark, [(1, "😀😀"), (2, None), (3, "")], DOCUMENTS_SCHEMA)
        ),
        [(0x1F600, 2, "0", 2, 8.0)],
    )
    assert_rows_equal(
        build_corpus_huffman_code(make_df(spark, [(1, "")], DOCUMENTS_SCHEMA)), []
    )


def test_compression_ratios_match_known_values(spark):
    documents_df = make_df(
        spark, enumerate(["aaaabbc", "abababab", "ééé", "", None]), DOCUMENTS_SCHEMA
    )
    expected = [
        (0, 10, 5.6, 6, 56 / 72),
        (1, 8, 8.0, 5, 64 / 60),
        (2, 3, 8.0, 4, 1.0),
        (3, 0, None, 0, None),
        (4, 0, None, 0, None),
    ]
    assert_rows_equal(compute_compression_ratios(documents_df), expected)


def test_compressed_sizes_match_reference_encoders(spark, data_root):
    dataset_dir = f"{data_root}/sf0.001"
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_dataset_rows(dataset_dir, "documents")
    }
    expected = [
        (doc_id, optimal_bits(Counter(text).values()), len(lzw_phrases(text.encode())))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.document_compression_ratios(spark, dataset_dir).select(
            "doc_id", "huffman_bits", "lzw_codes"
        ),
        expected,
    )


@pytest.mark.parametrize("count", [12, 24])
def test_partition_count_scales_with_book_count(spark, tmp_path, count):
    body = "Chapter 1\nwhale whale ship".ljust(60)
    books_df = make_df(
        spark,
        [(i, None, body) for i in range(count)],
        "book_id bigint, hero string, body string",
    )
    lexicon_df = make_df(spark, [("the", None, "stop")], LEXICON_SCHEMA)
    with temporary_settings(spark, {GROUPED_ROWS.name: "10"}):
        keywords_df = extract_chapter_keywords(
            books_df, lexicon_df, str(tmp_path / "report"), outline_length=0
        )
    assert keywords_df.rdd.getNumPartitions() == count
    assert_rows_equal(
        keywords_df,
        [
            (i, 1, *entry)
            for i in range(count)
            for entry in [(1, "whale", 2), (2, "ship", 1)]
        ],
    )
