import sys

import pytest
from pyspark.sql import functions as F

from millrace.questions import duckdb_sql as sql
from millrace.questions import queries
from millrace.questions.items import read_split
from millrace.questions.prompts import (
    build_finetune_set,
    padded_token_ids,
    validation_prompts,
)
from millrace.questions.scoring import compare_techniques, score_questions
from tests.support import assert_matches_sql, assert_rows_equal, make_df

ITEMS_SCHEMA = (
    "qa_id bigint, data_split string, question string, passage string, answer boolean"
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.qa_scoring_with_retries, sql.SCORED_QUESTIONS),
        (queries.qa_technique_comparison, sql.TECHNIQUE_METRICS),
        (queries.qa_balanced_sample, sql.EVALUATION_SAMPLE),
        (queries.qa_few_shot_prompts, sql.VALIDATION_PROMPTS),
        (queries.qa_token_padding, sql.PADDED_TOKEN_IDS),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_balanced_sample_does_not_fill_minority_class_shortfall(spark, tmp_path):
    rows = [(i, "train", "q", "p", i > 0) for i in range(9)] + [
        (9, "validation", "q", "p", False),
        (10, "train", None, "p", False),
    ]
    make_df(spark, rows, ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "items"), partitionBy="data_split"
    )
    sample_df = build_finetune_set(
        read_split(spark, str(tmp_path / "items"), "train"),
        str(tmp_path / "set"),
        size=6,
    )
    assert_rows_equal(
        sample_df.groupBy("response").count(),
        [('{"answer": true}', 3), ('{"answer": false}', 1)],
    )


def test_prompts_insert_text_verbatim_and_skip_missing_examples(spark):
    items_df = make_df(
        spark,
        [(1, "validation", "%s {x}", "\\$1", False), (2, "train", "q", "", True)],
        ITEMS_SCHEMA,
    )
    zero_shot = "text: \\$1\nquestion: %s {x}\nanswer: "
    few_shot = (
        "Example 1:\ntext: \nquestion: q\nanswer: true\n\n\nNow answer this question:\n"
        + zero_shot
    )
    assert_rows_equal(validation_prompts(items_df), [(1, zero_shot, few_shot)])


def test_vocabulary_includes_truncated_tokens(any_scale):
    items_df = make_df(
        any_scale,
        [
            (1, "train", "B a", "é c", True),
            (2, "train", "", "12", True),
            (3, "train", "c", "", True),
        ],
        ITEMS_SCHEMA,
    )
    expected = [
        (1, 4, [4, 3, 2], [1, 1, 1]),
        (2, 0, [0, 0, 0], [0, 0, 0]),
        (3, 1, [3, 0, 0], [1, 0, 0]),
    ]
    assert_rows_equal(padded_token_ids(items_df, length=3), expected)


@pytest.mark.parametrize("batch_size", [1, 5])
def test_scorer_exceptions_are_isolated_to_failing_items(spark, batch_size):
    def scorer(requests):
        # Stub scorer that returns canned responses.
        assert len(requests) <= batch_size and not any(
            "answer" in request for request in requests
        )
        if any(request["attempt"] <= request["qa_id"] for request in requests):
            raise TimeoutError
        return [
            'Sure: {"answer": true, "confidence": 1, "reasoning": "", "evidence": 5}'
        ] * len(requests)

    items_df = make_df(
        spark, [(i, "validation", "q", "p", None) for i in range(4)], ITEMS_SCHEMA
    ).coalesce(1)
    scored_df = score_questions(items_df, scorer, batch_size=batch_size).select(
        "qa_id", "technique", "tries", "predicted"
    )
    expected = [
        (i, technique, min(i + 1, 3), i < 3)
        for i in range(4)
        for technique in ("naive", "few_shot", "chain_of_thought")
    ]
    assert_rows_equal(scored_df, expected + [(i, "role", 3, False) for i in range(4)])


def test_comparison_lists_every_technique_for_empty_input(spark):
    items_df = make_df(
        spark,
        [],
        f"{ITEMS_SCHEMA}, replies array<struct<technique: string, attempt: int, reply: string>>",
    )
    assert_rows_equal(
        compare_techniques(items_df).drop("technique"), [(0, 0, 0.0, 0.0, 0.0, 0.0)] * 4
    )


def test_comparison_plan_has_no_python_udfs_or_checkpoints(spark, data_dir, capsys):
    queries.qa_technique_comparison(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        node in plan for node in ("Python", "InArrow", "ExistingRDD")
    )


def test_scorer_worker_memory_stays_bounded_as_input_grows(spark):
    def scorer(requests):
        # Stub responses report the number of memory blocks allocated in the Python worker.
        return [f'{{"answer": true, "evidence": "{sys.getallocatedblocks()}"}}'] * len(
            requests
        )

    def measure_peak_blocks(num_items):
        items_df = make_df(
            spark,
            [(i, "validation", "q", "p", None) for i in range(num_items)],
            ITEMS_SCHEMA,
        ).coalesce(1)
        scored_df = score_questions(
            items_df.withColumn("notes", F.array_repeat(F.lit("note"), 500)),
            scorer,
            max_tries=1,
        )
        assert scored_df.count() == 4 * num_items
        return scored_df.agg(F.max(F.col("explanation").cast("bigint"))).first()[0]

    assert measure_peak_blocks(1000) < measure_peak_blocks(1) + 1_000_000
