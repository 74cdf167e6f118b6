import math

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.resampling import (
    Target,
    gumbel_top_k,
    importance_weights,
    resample,
    select_by_quality,
)
from millrace.sources.files import read_dataset, read_repartitioned
from tests.llm.support import make_documents_df, random_words
from tests.support import assert_rows_equal, read_dataset_rows, make_df, collect_rows


def make_target(spark, rows, **options):
    return Target(make_df(spark, rows, "doc_id bigint, wanted boolean"), **options)


def test_selects_clean_and_rejects_low_quality_or_toxic_held_out_documents(
    spark, data_root
):
    documents, labels = (
        read_repartitioned(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    predictions = select_by_quality(documents, labels.filter(~is_held_out)).join(
        labels.filter(is_held_out), "doc_id"
    )
    category = (
        F.when(F.col("quality") == 0, "poor")
        .when(F.col("toxic") == 1, "toxic")
        .otherwise("clean")
    )
    selection_rates = dict(
        collect_rows(
            predictions.groupBy(category).agg(F.avg(F.col("selected").cast("int")))
        )
    )
    assert selection_rates["clean"] >= 0.99
    assert selection_rates["poor"] <= 0.05
    assert selection_rates["toxic"] <= 0.15


def test_selection_returns_one_row_per_document_and_is_independent_of_partitioning(
    spark, data_dir
):
    predictions = collect_rows(queries.document_quality_sample(spark, data_dir))
    assert sorted(row[0] for row in predictions) == sorted(
        row["doc_id"] for row in read_dataset_rows(data_dir, "documents")
    )
    documents, labels = (
        read_dataset(spark, data_dir, name).repartition(3)
        for name in ("documents", "labels")
    )
    assert_rows_equal(select_by_quality(documents, labels), predictions)


def test_importance_weights_use_leave_one_out_count_ratios(spark):
    documents = make_documents_df(
        spark, [(1, "good"), (2, "good"), (3, "bad"), (4, "bad")]
    )
    weights = importance_weights(
        documents, make_target(spark, [(1, True), (3, False)], significance=0)
    )
    positive_weight, negative_weight = (
        2 * math.log((target_count + 1) / (1 / 3 + 1)) for target_count in (1, 0)
    )
    assert_rows_equal(
        weights,
        [
            (1, True, 0.0),
            (2, None, positive_weight),
            (3, False, negative_weight),
            (4, None, negative_weight),
        ],
    )


def test_stemming_aggregates_counts_of_unique_word_forms(spark):
    # Synthetic texts: each negative example contains a unique form of the same invented insult.
    suffixes = random_words(1, 200)
    rows = [
        (n, f"what a {'Grumbl' if n < 100 else 'splend'}{suffix} day")
        for n, suffix in enumerate(suffixes)
    ]
    documents = make_documents_df(spark, rows)
    labels = [(n, n >= 100) for n in range(0, 200, 2)]

    def compute_negative_example_weights(**options):
        weights = importance_weights(
            documents, make_target(spark, labels, least_log_ratio=1.0, **options)
        )
        return [weight for doc_id, _, weight in collect_rows(weights) if doc_id < 100]

    assert set(compute_negative_example_weights()) == {0.0}
    assert max(compute_negative_example_weights(stem_letters=5)) < -3


def test_samples_exactly_k_rows_in_proportion_to_weights(any_scale):
    weights = any_scale.range(100_000).selectExpr(
        "id doc_id", "true wanted", "ln(1 + 2 * (id % 2)) log_weight"
    )
    sampled_rows = collect_rows(gumbel_top_k(weights, 2_000).filter("selected"))
    assert len(sampled_rows) == 2_000
    assert sum(row[0] % 2 for row in sampled_rows) / 2_000 == pytest.approx(
        0.75, abs=0.03
    )


def test_halving_the_temperature_squares_the_weights(spark):
    weights = spark.range(100_000).selectExpr(
        "id doc_id", "true wanted", "ln(1 + 2 * (id % 2)) log_weight"
    )
    sampled_rows = collect_rows(
        gumbel_top_k(weights, 2_000, temperature=0.5).filter("selected")
    )
    assert sum(row[0] % 2 for row in sampled_rows) / 2_000 == pytest.approx(
        0.9, abs=0.03
    )
    with pytest.raises(ValueError, match="temperature"):
        gumbel_top_k(weights, temperature=0)


@pytest.mark.parametrize("stem_letters", [None, 5])
def test_handles_edge_case_documents_and_null_or_conflicting_labels(
    any_scale, stem_letters
):
    rows = [(doc_id, f"the plain words of text {doc_id}") for doc_id in range(100)]
    rows += [(doc_id, "buy now " * 200) for doc_id in range(100, 120)]
    rows += [
        (200, None),
        (201, ""),
        (202, " ".join(random_words(0, 80_000))),
        (203, "the"),
        (203, "the"),
        (None, "the"),
    ]
    labels = [
        *((doc_id, True) for doc_id in range(50)),
        (100, False),
        (100, True),
        (50, None),
        (None, False),
    ]
    sample = resample(
        make_documents_df(any_scale, rows),
        make_target(any_scale, labels, stem_letters=stem_letters),
        k=106,
    )
    assert_rows_equal(
        sample.select("doc_id", "selected"),
        [(doc_id, doc_id not in range(100, 120)) for doc_id, _ in rows],
    )
    assert_rows_equal(
        sample.filter("doc_id in (200, 201)").select("log_weight"), [(0.0,), (0.0,)]
    )


@pytest.mark.parametrize("labels", [[], [(1, True)]])
def test_selects_all_documents_when_there_are_no_negative_examples(spark, labels):
    sample = resample(
        make_documents_df(spark, [(1, "a"), (2, "b"), (3, None)]),
        make_target(spark, labels),
    )
    assert_rows_equal(sample.select("selected"), [(True,)] * 3)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        resample(make_documents_df(spark, []), make_target(spark, [(1, True)])), []
    )


def test_selects_clean_documents_regardless_of_unlabelled_duplicate_count(
    spark, data_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_dataset_rows(data_dir, "documents")
    }
    labels = [
        row
        for row in read_dataset_rows(data_dir, "labels")
        if 800 < len(texts[row["doc_id"]]) < 3_000
    ]
    clean_texts = [
        texts[row["doc_id"]] for row in labels if row["quality"] and not row["toxic"]
    ]
    low_quality_text = next(
        texts[row["doc_id"]] for row in labels if not row["quality"]
    )
    duplicates = (
        [clean_texts[0]] * 200
        + [clean_texts[1]] * 20
        + [f"{clean_texts[2]} {word}" for word in random_words(0, 50)]
    )
    added_texts = dict(enumerate(duplicates + [low_quality_text] * 50, max(texts) + 1))

    predictions = select_by_quality(
        make_documents_df(spark, (texts | added_texts).items()),
        read_dataset(spark, data_dir, "labels"),
    )
    assert_rows_equal(
        predictions.filter(F.col("doc_id") > max(texts)).select("doc_id", "selected"),
        [(doc_id, text != low_quality_text) for doc_id, text in added_texts.items()],
    )
