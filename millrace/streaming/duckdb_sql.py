"""DuckDB reference queries for the output tables of the streaming jobs."""

from millrace.events.duckdb_sql import EVENTS, SLIDING_WINDOWS_SELECT
from millrace.functions.duckdb_sql import preview

INGESTED_EVENTS = f"""WITH {EVENTS}
SELECT event_id, ts, ts::DATE AS event_date, event_type, user_id, value, metadata FROM firsts"""

DEAD_LETTERS = f"""WITH {EVENTS}
SELECT partition_no, log_offset, appended_at, coalesce(defect, 'late') AS reason, {preview("payload")} AS preview
FROM messages WHERE defect IS NOT NULL OR lag > 600"""

ON_TIME_SLIDING_WINDOWS = (
    f"WITH {EVENTS}, counted AS (FROM valid WHERE lag <= 600) {SLIDING_WINDOWS_SELECT}"
)

CLOSED_WINDOWS = f"""WITH {EVENTS}, counted AS (FROM valid WHERE lag BETWEEN 0 AND 600)
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    event_type, count(*) AS event_count, avg(value) AS avg_value
FROM counted GROUP BY window_start, event_type
HAVING window_start + INTERVAL 15 MINUTE <= (SELECT max(ts) FROM counted)"""

LAG_PER_MINUTE = f"""WITH {EVENTS}
SELECT date_trunc('minute', appended_at) AS minute_start, count(*) AS messages,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(*) FILTER (defect IS NULL) AS event_count,
    avg(lag) FILTER (defect IS NULL) AS mean_lag, max(lag) FILTER (defect IS NULL) AS max_lag
FROM messages GROUP BY ALL"""
