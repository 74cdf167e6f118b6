import random

import pytest
from pyspark.sql import functions as F

from millrace.llm.urls import Rule, entropy, classify_urls, train_url_model
from tests.llm.support import random_words, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_rows

RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
]


def make_synthetic_urls(seed, count):
    """Yield `(url, blocked)` examples, where each blocked URL follows one of four suspicious lexical patterns."""
    rng = random.Random(seed)
    for index in range(count):
        site, page = random_words(seed * count + index, 2)
        blocked_urls = [
            f"http://{rng.getrandbits(80):x}.example/{page}",
            f"http://{site}.example/{page}?"
            + "&".join(f"p{n}={n}" for n in range(rng.randint(5, 9))),
            f"http://{site}.example/" + "a/" * rng.randint(7, 12),
            f"http://{site}.invalid/{page}",
        ]
        allowed_url = f"http://{site}.{rng.choice(['example', 'test'])}/{page}{rng.choice(['', '.html', '?page=2', '/7'])}"
        yield (
            (rng.choice(blocked_urls), True) if index % 3 == 0 else (allowed_url, False)
        )


def make_labelled_urls_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "url string, blocked boolean"))


def make_pages_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "page_id bigint, url string"))


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, False), ("", False), ("http://unlabelled.example/", None)]
    return train_url_model(
        make_labelled_urls_df(spark, [*make_synthetic_urls(1, 900), *edge_cases]),
        max_examples=600,
    )


def test_classifies_held_out_urls_accurately(spark, model):
    urls, labels = zip(*make_synthetic_urls(2, 900), strict=True)
    verdicts = collect_rows(
        classify_urls(make_pages_df(spark, enumerate(urls)), model).select(
            "page_id", "verdict"
        )
    )
    assert sum(
        (verdict == "block") == labels[page_id] for page_id, verdict in verdicts
    ) >= 0.98 * len(urls)


def test_longest_matching_rule_overrides_model(any_scale, model):
    cases = [
        (
            "https://WWW.Example.com/en/A?x=://y/#z",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "http://a.com/" + "a/" * 30_000,
            "a.com",
            "/" + "a/" * 30_000,
            "com/",
            "allow",
        ),
        ("http://Écom.invalid/page", "Écom.invalid", "/page", None, "block"),
    ]
    result = classify_urls(
        make_pages_df(
            any_scale, [(page_id, case[0]) for page_id, case in enumerate(cases)]
        ),
        model,
        RULES,
    )
    assert_rows_equal(
        result.drop("block_score"),
        [(page_id, *case[1:]) for page_id, case in enumerate(cases)],
    )


def test_null_and_incomplete_urls_fall_back_to_model(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "example.com/en/"),
        (3, "example.com/en/"),
        (None, "http://a.com?x/"),
    ]
    result = classify_urls(make_pages_df(spark, rows), model, RULES)
    expected = [
        *((page_id, "", "", None) for page_id in (1, 2, 3, 3)),
        (None, "a.com", "", None),
    ]
    assert_rows_equal(
        result.filter("verdict in ('allow', 'block')").drop("verdict", "block_score"),
        expected,
    )
    assert_rows_equal(classify_urls(make_pages_df(spark, []), model, RULES), [])


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], "allow"), ([("a", False)], "allow"), ([("a", True)], "block")],
)
def test_empty_or_single_class_training_data_yields_constant_prediction(
    spark, rows, verdict
):
    result = classify_urls(
        make_pages_df(spark, [(1, "http://a.example/")]),
        train_url_model(make_labelled_urls_df(spark, rows)),
    )
    assert_rows_equal(result.select("verdict"), [(verdict,)])


def test_entropy_returns_bits_per_character(spark):
    texts = make_df(spark, [("",), ("aaaa",), ("aabb",), ("ab\n😀",)], "text string")
    assert_rows_equal(
        texts.select(entropy(F.col("text"))), [(0.0,), (0.0,), (1.0,), (2.0,)]
    )
