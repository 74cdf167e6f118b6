"""DuckDB reference queries for the warehouse jobs."""

from millrace.audit.duckdb_sql import CALLS
from millrace.functions.duckdb_sql import (
    json_array,
    json_kind,
    json_number,
    json_string,
)

WRITTEN_ROWS = f"""WITH {CALLS},
requests AS (
    SELECT request_id, ts, {json_string("args", "table")} AS table_name,
        {json_string("args", "deduplication_key")} AS key_field, {json_array("args", "data")} AS records
    FROM timed WHERE tool = 'write' AND status = 'STARTED' AND table_name IS NOT NULL AND records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, args) = 1),
listed AS (SELECT *, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS position FROM requests),
keyed AS (SELECT *, json_extract(record, '$."' || key_field || '"') AS cell FROM listed
    WHERE {json_kind("record")} = 'OBJECT'),
written AS (SELECT *, {json_string("cell")} AS key_value FROM keyed)
SELECT request_id, position, table_name, if(key_value IS NULL, NULL, key_field) AS key_name, key_value,
    if(key_value IS NULL, NULL, floor(epoch(ts))::BIGINT) AS version,
    {json_string("record", "event_type")} AS event_type, {json_number("record", "value")} AS value
FROM written QUALIFY key_value IS NULL
    OR row_number() OVER (
        PARTITION BY table_name, key_field, key_value ORDER BY ts DESC, request_id DESC, position DESC) = 1"""

PURCHASE_PREVIEW = """
SELECT row_number() OVER (ORDER BY ts, event_id, user_id, value)::INT AS position, event_id, ts, user_id, value,
    count(*) OVER () AS row_count
FROM events WHERE event_type = 'purchase' QUALIFY position <= 100"""

VALUE_HISTOGRAM = """
WITH finite AS (SELECT value, min(value) OVER () AS low, max(value) OVER () AS high FROM events WHERE isfinite(value)),
counts AS (
    SELECT if(high = low, 0, least(floor(24 * (value - low) / (high - low)), 23)) AS bin, count(*) AS hits
    FROM finite GROUP BY ALL)
SELECT bin::INT AS bin, low + bin * (high - low) / 24 AS bin_start, low + (bin + 1) * (high - low) / 24 AS bin_end,
    coalesce(hits, 0) AS value_count
FROM (SELECT *, unnest(range(24)) AS bin FROM (SELECT DISTINCT low, high FROM finite)) LEFT JOIN counts USING (bin)"""

ORDERS_BY_PRICE = """
SELECT o_orderkey, o_totalprice, row_number() OVER (ORDER BY o_totalprice NULLS LAST, o_orderkey) AS position
FROM orders"""

NATION_CODES = """
WITH keyed AS (SELECT *, (SELECT list(r_regionkey ORDER BY r_regionkey) FROM region) AS region_keys FROM customer)
SELECT c_custkey, n_name AS nation_name, r_name AS region_name,
    [(key IS NOT DISTINCT FROM r_regionkey)::INT FOR key IN region_keys] AS region_flags,
    ('0x' || md5(n_name)[1])::INT AS nation_bucket
FROM keyed LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey"""
