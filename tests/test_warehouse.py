import pyarrow.parquet as pq
import pytest
from millrace.warehouse import duckdb_sql as sql
from millrace.warehouse import queries
from millrace.warehouse.preview import preview_query
from millrace.warehouse.writes import apply_writes
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_audit_row,
    make_audit_df,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.warehouse_write_upsert, sql.WRITTEN_ROWS),
        (queries.warehouse_query_preview, sql.PURCHASE_PREVIEW),
        (queries.event_value_histogram, sql.VALUE_HISTOGRAM),
        (queries.order_total_sort, sql.ORDERS_BY_PRICE),
        (queries.nation_hierarchy_encoding, sql.NATION_CODES),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_small_upsert_is_incremental_and_idempotent(spark, tmp_path):
    def upsert_and_count_stored_rows(seconds, request_id, keys):
        args = {
            "table": "t",
            "data": [{"id": key and str(key)} for key in keys],
            "deduplication_key": "id",
        }
        assert (
            apply_writes(
                make_audit_df(
                    spark, [make_audit_row(seconds, request_id, "write", args)]
                ),
                str(tmp_path),
            ).count()
            == 500
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("commit=*/*.parquet")
        )

    assert upsert_and_count_stored_rows(0, "large", range(500)) == 500
    assert upsert_and_count_stored_rows(1, "small", [1, 2, 3]) == 503
    assert upsert_and_count_stored_rows(1, "small", [1, 2, 3]) == 503


def test_preview_handles_braces_in_sql_and_preserves_temp_views(spark):
    spark.range(3).createTempView("digits")
    statement = """SELECT id, get_json_object('{"a": 1}', '$.a') FROM digits WHERE id RLIKE '^[0-9]{2}$' ORDER BY id"""
    assert_rows_equal(
        preview_query(spark, statement, 1, digits=spark.range(1000)), [(1, 10, "1", 90)]
    )
    assert spark.table("digits").count() == 3
    assert spark.catalog.dropTempView("digits")


def test_preview_preserves_order_and_reports_total_row_count(spark):
    numbers_df = spark.range(1000, numPartitions=5)
    preview_df = preview_query(
        spark, "SELECT id FROM numbers ORDER BY id DESC", 2, numbers=numbers_df
    )
    assert_rows_equal(preview_df, [(1, 999, 1000), (2, 998, 1000)])
    assert_rows_equal(
        preview_query(spark, "SELECT '{}' FROM range(5) WHERE id < 0"), []
    )
