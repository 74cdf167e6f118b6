import random
import re

import pytest

from millrace.llm import queries
from millrace.llm.lines import remove_repeated_lines
from tests.llm.support import make_documents_df, final_plan
from tests.support import assert_rows_equal, read_dataset_rows, collect_rows


def reference_deduplicate_lines(rows, window_size=3):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(
                *non_blank_lines[start : start + window_size], strict=True
            )
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )


def test_line_deduplication_matches_sequential_reference(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_dataset_rows(data_dir, "documents")
    ]
    assert_rows_equal(
        queries.documents_without_repeated_lines(spark, data_dir).drop("removed_spans"),
        reference_deduplicate_lines(rows),
    )


@pytest.mark.parametrize("size", [1, 3])
def test_deduplicates_random_documents_with_shared_passage(any_scale, size):
    rng = random.Random(size)
    lines = [*"abcdefg", "", " a\r"]
    rows = [
        (doc_id, "\n".join([*rng.choices(lines, k=rng.randint(0, 14)), "x", "y", "z"]))
        for doc_id in range(60)
    ]
    result = remove_repeated_lines(make_documents_df(any_scale, rows), size)
    assert_rows_equal(
        result.select("doc_id", "text"), reference_deduplicate_lines(rows, size)
    )


def test_overlapping_windows_merge_into_spans(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\na\nb\n\nc\nd\nkept\nb\nc\nd"),
        (3, "a\nb\nc\nd"),
        (4, "a\nb\nother"),
    ]
    expected = [
        (1, rows[0][1], []),
        (2, "new\nkept", [(1, 5), (7, 9)]),
        (3, "", [(0, 3)]),
        (4, rows[3][1], []),
    ]
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows)).select(
            "doc_id", "text", "removed_spans"
        ),
        expected,
    )


def test_preserves_extra_columns_for_null_blank_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "p\nq\nr"),
        (3, "p\nq\nr"),
        (None, "a\nb\nc"),
        (4, "a\nb\nc"),
        (4, "\n\n\n\n\n"),
    ]
    documents = make_documents_df(spark, rows)
    result = remove_repeated_lines(documents)
    assert result.columns == [*documents.columns, "removed_spans"]
    assert_rows_equal(result.select("doc_id", "text"), [*rows[:5], (4, ""), rows[6]])
    assert set(collect_rows(result.select("row", "spans", "`with.dot`"))) == {
        ("extra",) * 3
    }
    assert remove_repeated_lines(result).columns == result.columns


def test_deduplicates_long_document_with_many_spans(spark):
    rows = [(1, "\n".join(f"{index}\na\nb\nc" for index in range(20_000)))]
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows)).select("doc_id", "text"),
        reference_deduplicate_lines(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_lines(make_documents_df(spark, [])), [])


def test_query_plan_has_no_python_udfs(spark, capsys):
    plan = final_plan(
        remove_repeated_lines(make_documents_df(spark, [(1, "a\na\na\na")])), capsys
    )
    assert not re.search("Python|InArrow|InPandas", plan)
