import hashlib

import pytest

import corpus_pipeline
from millrace.plans.lineage import materialize_to_parquet
from tests.llm.support import random_words, with_conflicting_columns
from tests.support import assert_rows_equal, read_dataset_rows, make_df, collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def random_text(seed, num_words=60):
    return " ".join(random_words(seed, num_words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    # The cutoff is the top-scoring document labelled low quality (21), so the unlabelled spam (20) must rank below it.
    labels = [(1, 1, 0), (2, 1, None), (3, 1, 0), (21, 0, 0), (5, None, None)]
    make_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        str(path / "labels.parquet")
    )
    make_df(
        spark, [(0, random_text(99, 20))], "item_id bigint, text string"
    ).write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    passage = "first line\nsecond line\nthird line"
    # Synthetic documents: clean text, a shared passage, a near-duplicate, benchmark contamination, spam and edge cases.
    rows = [
        (1, f"{random_text(1)}\n{passage}"),
        (2, f"{passage}\n{random_text(2)}"),
        (3, random_text(3, 50_000)),
        (4, f"{random_text(3, 50_000)} more"),
        (5, f"{random_text(5)} {random_text(99, 20)}"),
        (6, passage),
        (7, random_text(7)),
        (7, random_text(7)),
        (8, None),
        (9, ""),
        (20, "buy now " * 500),
        (21, "click here " * 800),
        (None, random_text(10)),
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            [(*row, None, None, len(row[1] or "")) for row in rows],
            DOCUMENTS_SCHEMA,
        )
    )
    expected_dtypes = docs.dtypes
    expected_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, ([20, 21], [6], [4, 7, 9], [5]), strict=False
    ):
        docs = materialize_to_parquet(stage(spark, docs, folder))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert_rows_equal(docs.select("doc_id"), zip(expected_ids))
    assert_rows_equal(
        docs.filter("doc_id = 2").select("text", "n_chars"),
        [(random_text(2), len(random_text(2)))],
    )

    texts = collect_rows(docs.select("doc_id", "text"))
    assert_rows_equal(
        corpus_pipeline.tokenize(spark, docs, folder).select(
            "doc_id", "decoded_sha256"
        ),
        [
            (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
            for doc_id, text in texts
        ],
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, folder, stage):
    assert_rows_equal(
        stage(
            spark, materialize_to_parquet(make_df(spark, [], DOCUMENTS_SCHEMA)), folder
        ),
        [],
    )


def test_pipeline_deduplicates_decontaminates_and_retains_clean_texts(spark, data_dir):
    retained_ids = {
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, data_dir).select("doc_id")
        )
    }
    texts = {
        row["doc_id"]: row["text"] for row in read_dataset_rows(data_dir, "documents")
    }
    clean_texts = {
        texts[row["doc_id"]]
        for row in read_dataset_rows(data_dir, "labels")
        if row["quality"] and not row["toxic"]
    }
    contaminated_texts = {
        text
        for row in read_dataset_rows(data_dir, "benchmark")
        for text in texts.values()
        if row["text"] in text
    }
    retained_texts = {texts[doc_id] for doc_id in retained_ids}
    assert len(retained_texts) == len(retained_ids)
    assert not retained_texts & contaminated_texts
    assert len(clean_texts & retained_texts) >= 0.95 * len(
        clean_texts - contaminated_texts
    )
