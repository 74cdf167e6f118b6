"""Warehouse jobs that run on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ordering import number_rows
from millrace.operators.profiling import histogram
from millrace.plans.lineage import scratch_path
from millrace.sources.files import read_dataset
from millrace.warehouse.encoding import encode_nations
from millrace.warehouse.preview import preview_query
from millrace.warehouse.writes import apply_writes

PURCHASES = """
SELECT event_id, ts, user_id, value FROM events WHERE event_type = 'purchase'
ORDER BY ts NULLS LAST, event_id NULLS LAST, user_id NULLS LAST, value NULLS LAST
"""


def warehouse_write_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all logged writes and return the rows of all warehouse tables."""
    merged_rows = apply_writes(
        read_dataset(spark, data_dir, "audit_log"), scratch_path(spark, "warehouse")
    )
    return merged_rows.drop("record", "written_at")


def warehouse_query_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 purchases with the total purchase count."""
    return preview_query(
        spark, PURCHASES, events=read_dataset(spark, data_dir, "events")
    )


def event_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of `events.value` with 24 equal-width bins."""
    return histogram(read_dataset(spark, data_dir, "events"), "value", 24)


def order_total_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order a global row number by total price."""
    orders = read_dataset(spark, data_dir, "orders").select(
        "o_orderkey", "o_totalprice"
    )
    return number_rows(orders, [], [F.asc_nulls_last("o_totalprice"), "o_orderkey"])


def nation_hierarchy_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each customer's nation as a one-hot region vector and a hash bucket."""
    return encode_nations(
        *(
            read_dataset(spark, data_dir, name)
            for name in ("customer", "nation", "region")
        )
    )
