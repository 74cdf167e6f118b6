import math
import random
from collections import Counter

import pytest
import regex

from millrace.llm import queries
from millrace.llm.backoff import backoff_scores
from tests.llm.support import make_documents_df, random_words
from tests.support import assert_rows_equal, read_dataset_rows


def reference_tokenize(text):
    return regex.findall(
        r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+", (text or "").casefold()
    )


def ngram_counts(text, order):
    tokens = reference_tokenize(text)
    padded = [None] * order + tokens
    counts = Counter(
        tuple(padded[end - n : end])
        for end in range(order + 1, len(padded) + 1)
        for n in range(order + 1)
    )
    counts.update((None,) * n for n in range(1, order) if tokens)
    return counts


def reference_scores(rows, corpus=None, order=3):
    counts = Counter()
    for _, text in rows if corpus is None else corpus:
        counts.update(ngram_counts(text, order))

    def score_ngram(ngram, held_out):
        if not ngram:
            return 1 / (counts[()] - held_out[()] + 1)
        count = counts[ngram] - held_out[ngram]
        return (
            count / (counts[ngram[:-1]] - held_out[ngram[:-1]])
            if count
            else 0.4 * score_ngram(ngram[1:], held_out)
        )

    for doc_id, text in rows:
        held_out, padded = ngram_counts(text if corpus is None else "", order), [
            None
        ] * (order - 1) + reference_tokenize(text)
        ngrams = [
            tuple(padded[end - order : end]) for end in range(order, len(padded) + 1)
        ]
        log10_score = math.fsum(
            math.log10(score_ngram(ngram, held_out)) for ngram in ngrams
        )
        backoffs = sum(counts[ngram] == held_out[ngram] for ngram in ngrams)
        yield doc_id, len(ngrams), backoffs, log10_score, (
            10 ** (-log10_score / len(ngrams)) if ngrams else None
        )


def small_corpus(seed):
    rng = random.Random(seed)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "B", "c!", "d", "é"], k=doc_id)))
        for doc_id in range(12)
    ]
    return [
        *rows,
        (20, None),
        (21, "rare word"),
        (22, "a b a"),
        (22, "a b a"),
        (None, "a d"),
    ]


def test_corpus_scores_match_in_memory_reference(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_dataset_rows(data_dir, "documents")
    ]
    assert_rows_equal(
        queries.document_backoff_scores(spark, data_dir), reference_scores(rows)
    )


def test_scores_match_hand_computed_example(spark):
    result = backoff_scores(
        make_documents_df(spark, [(9, "a b d x")]),
        make_documents_df(spark, [(1, "a b c"), (2, "b d")]),
    )
    expected_score = 1 / 2 * 1 * (0.4 * 1 / 2) * (0.4**3 / 6)
    assert_rows_equal(
        result, [(9, 4, 2, math.log10(expected_score), expected_score**-0.25)]
    )


@pytest.mark.parametrize("order", [1, 4])
def test_scores_edge_case_rows_across_blocks_and_shards(any_scale, order):
    rows = small_corpus(0)
    result = backoff_scores(
        make_documents_df(any_scale, rows), order=order, block_bytes=60
    )
    assert_rows_equal(result, reference_scores(rows, order=order))


@pytest.mark.parametrize("max_fan_out", [2, 3])
def test_fan_out_limit_does_not_change_scores(spark, max_fan_out):
    rows = small_corpus(2)
    result = backoff_scores(
        make_documents_df(spark, rows), block_bytes=60, max_fan_out=max_fan_out
    )
    assert_rows_equal(result, reference_scores(rows))


@pytest.mark.parametrize("corpus", [small_corpus(1), []])
def test_scores_long_and_edge_case_texts_against_separate_corpus(spark, corpus):
    rows = [*small_corpus(0), (30, " a ".join(random_words(0, 20_000)))]
    result = backoff_scores(
        make_documents_df(spark, rows), make_documents_df(spark, corpus)
    )
    assert_rows_equal(result, reference_scores(rows, corpus))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_corpus_without_tokens(spark, rows):
    assert_rows_equal(
        backoff_scores(make_documents_df(spark, rows)),
        [(doc_id, 0, 0, 0.0, None) for doc_id, _ in rows],
    )
