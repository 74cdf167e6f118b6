"""DuckDB reference queries for the event jobs."""

from millrace.functions.duckdb_sql import (
    parse_iso_timestamp,
    json_kind,
    json_number,
    json_string,
)
from millrace.sources.duckdb_sql import LOG, LOG_ORDER

EVENTS = f"""{LOG},
fields AS (
    SELECT *, {json_string("payload", "event_id")} AS event_id,
        {json_number("payload", "timestamp", "DECIMAL(30, 9)")} AS epoch,
        {json_string("payload", "timestamp")} AS time_text,
        json_extract_string(try_cast(payload AS JSON), '$.event_type') AS event_type,
        json_extract_string(try_cast(payload AS JSON), '$.user_id') AS user_id,
        {json_number("payload", "value")} AS value,
        json_extract_string(try_cast(payload AS JSON), '$.metadata') AS metadata
    FROM log WHERE topic = 'raw_events'),
messages AS (
    SELECT *,
        CASE WHEN epoch >= 0 AND epoch < 100000000000 THEN make_timestamp((epoch * 1000000)::BIGINT)
            WHEN epoch >= 0 AND epoch < 100000000000000 THEN make_timestamp((epoch * 1000)::BIGINT)
            ELSE {parse_iso_timestamp("time_text")} END AS ts,
        (epoch_us(appended_at) - epoch_us(ts)) / 1e6 AS lag,
        CASE WHEN {json_kind("payload")} <> 'OBJECT' THEN 'not_json_object'
            WHEN coalesce(event_id, '') = '' THEN 'bad_event_id'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN value IS NULL AND {json_kind("payload", "value")} NOT IN ('NULL', 'ABSENT') THEN 'bad_value'
        END AS defect
    FROM fields),
valid AS (SELECT * FROM messages WHERE defect IS NULL),
firsts AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {LOG_ORDER}) = 1)"""

SLIDING_WINDOWS_SELECT = """
SELECT date_trunc('minute', ts) - to_minutes(back) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    event_type, count(*) AS event_count, avg(value) AS avg_value
FROM (SELECT *, unnest(range(5)) AS back FROM counted) GROUP BY window_start, event_type"""

SLIDING_WINDOWS = f"WITH {EVENTS}, counted AS (FROM valid) {SLIDING_WINDOWS_SELECT}"

DAILY_TOTALS = f"""WITH {EVENTS}
SELECT ts::DATE AS event_date, count(*) AS row_count, count(DISTINCT user_id) AS users, sum(value) AS value_sum,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM firsts GROUP BY ALL"""

TOP_TYPES = f"""WITH {EVENTS}
SELECT row_number() OVER (ORDER BY count(*) DESC, event_type NULLS LAST)::INT AS position, event_type,
    count(*) AS event_count, (SELECT count(*) FROM firsts) AS total_events
FROM firsts GROUP BY event_type ORDER BY position LIMIT 5"""

LOAD_RECONCILIATION = f"""WITH {EVENTS},
copies AS (
    SELECT *, defect IS NULL AND row_number() OVER same_id > 1 AS is_repeat, first(payload) OVER same_id AS original
    FROM messages WINDOW same_id AS (PARTITION BY event_id, defect ORDER BY {LOG_ORDER}))
SELECT partition_no, count(*) AS messages, count(defect) AS rejected, count(*) FILTER (is_repeat) AS repeats,
    count(*) FILTER (is_repeat AND payload <> original) AS conflicts,
    count(*) FILTER (defect IS NULL AND NOT is_repeat) AS expected, 0::BIGINT AS missing, 0::BIGINT AS duplicated
FROM copies GROUP BY partition_no"""

MERGED_SUMMARY = f"""WITH {EVENTS}
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, event_type, count(*) AS event_count,
    count(value) AS value_count, avg(value) AS avg_value, count(DISTINCT appended_at::DATE)::INT AS loads
FROM valid GROUP BY ALL"""

SORTED_LAGS = f"""WITH {EVENTS}
SELECT appended_at::DATE AS log_date, event_type, list(lag ORDER BY lag) AS lags, count(DISTINCT user_id) AS users
FROM valid GROUP BY ALL"""
