import hashlib
import sys
import unicodedata

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import bpe, queries
from millrace.llm.vocabulary import (
    SPLIT_PATTERN,
    encode_word,
    make_pre_tokenizer,
    make_text_encoder,
)
from tests.llm.support import make_documents_df, final_plan, random_words
from tests.support import assert_rows_equal, read_dataset_rows, make_df

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "It's  42°, isn't it?\r\n\n  <|endoftext|> 日本語 👩‍👩‍👧 \x00\x1c "),
    (4, "a" * 30_000),
    (5, " ".join(random_words(0, 500) * 600)),
    (6, "the same row"),
    (6, "the same row"),
    (6, "another text under that id"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.text("abet éß日'1 \n.", max_size=40))
def test_merges_match_tiktoken(ranks, library, text):
    ids = [
        token
        for word in regex.findall(SPLIT_PATTERN, text)
        for token in encode_word(word.encode(), ranks)
    ]
    assert ids == library.encode_ordinary(text)


def test_pre_tokenizer_matches_tiktoken_on_recently_assigned_code_points(
    ranks, library
):
    unassigned = "".join(
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) == "Cn"
    )
    text = " ".join(
        f"{letter}'s 1{letter}."
        for letter in regex.findall(r"[\p{L}\p{N}]", unassigned)
    )
    ids = [
        token
        for word in make_pre_tokenizer()(text)
        for token in encode_word(word.encode(), ranks)
    ]
    assert ids == library.encode_ordinary(text)


def test_text_encoder_matches_tiktoken_for_any_length(ranks, library):
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    assert list(map(make_text_encoder(ranks), texts)) == list(
        map(library.encode_ordinary, texts)
    )


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark, data_dir, library):
    def compute_digests(text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"] or ""))
        for row in read_dataset_rows(data_dir, "documents")
    ]
    assert_rows_equal(queries.document_token_digests(spark, data_dir), expected)


@pytest.mark.parametrize("block_bytes", [1, 1 << 24])
def test_edge_case_rows_round_trip_at_any_block_size(
    spark, ranks, library, block_bytes
):
    result = bpe.decode(
        bpe.encode(
            make_documents_df(spark, EDGE_CASE_ROWS), ranks, block_bytes=block_bytes
        ),
        ranks,
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(result, expected)


def test_empty_input_returns_no_rows(spark, ranks):
    assert_rows_equal(
        bpe.decode(bpe.encode(make_documents_df(spark, []), ranks), ranks), []
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    sequences = make_df(
        spark,
        enumerate([None, [], [ranks[b"a"]], [-1], [10**6], [None]]),
        "n int, token_ids array<int>",
    )
    assert_rows_equal(
        bpe.decode(sequences, ranks).drop("token_ids"),
        enumerate([b"", b"", b"a", None, None, None]),
    )


def test_texts_are_pre_tokenized_once(spark, ranks, capsys):
    plan = final_plan(
        bpe.encode(make_documents_df(spark, [(1, "some words")]), ranks), capsys
    )
    assert "ReusedExchange [block" in plan
