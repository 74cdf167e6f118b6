import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.llm import duckdb_sql as sql
from millrace.llm import queries
from tests.support import assert_matches_sql

parametrize_queries = pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.documents_without_repeated_lines, sql.TEXTS_WITHOUT_REPEATED_LINES),
        (queries.page_archive_records, sql.ARCHIVE_RECORDS),
    ],
)


@parametrize_queries
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@parametrize_queries
def test_queries_match_reference_sql_on_duplicate_and_blank_texts(
    spark, tmp_path, query, statement
):
    texts = [
        None,
        "",
        "\n\n",
        "a\nb\nc",
        " a\r\n\nb\nc\t\nd",
        "é\n" * 7,
        "x\na\nb\nc\ny\na\nb\nc",
    ] * 3
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"page_id": range(len(texts)), "url": texts, "html": texts}),
        tmp_path / "pages.parquet",
    )
    assert_matches_sql(query(spark, str(tmp_path)), statement, str(tmp_path))
