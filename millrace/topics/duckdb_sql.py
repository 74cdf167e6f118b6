"""DuckDB reference queries for the topic jobs."""

from millrace.audit.duckdb_sql import CALLS
from millrace.functions.duckdb_sql import json_integer, json_string
from millrace.sources.duckdb_sql import LOG, LOG_ORDER

FIRST_MESSAGES = f"""WITH {LOG}
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY {LOG_ORDER})::INT AS position, partition_no,
    log_offset, msg_key, payload, least(count(*) OVER (PARTITION BY topic), 10)::INT AS sample_count
FROM log QUALIFY position <= 10"""

COMPACTED_LOG = f"""WITH {LOG}
FROM log QUALIFY msg_key IS NULL
    OR (payload IS NOT NULL AND lead(log_offset) OVER (PARTITION BY topic, msg_key ORDER BY {LOG_ORDER}) IS NULL)"""

RETENTION_OUTCOME = f"""WITH {LOG}, {CALLS},
settings AS (
    SELECT topic, {json_integer("args", "retention_ms")} AS wanted FROM timed
    WHERE tool = 'set_retention' AND status = 'OK' AND wanted BETWEEN 3600000 AND 2592000000
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY ts DESC, wanted DESC) = 1),
judged AS (
    SELECT topic, appended_at, coalesce(wanted, 604800000) AS retention_ms,
        epoch_us(appended_at) >= epoch_us(max(appended_at) OVER ()) - 1000 * retention_ms AS is_kept
    FROM log LEFT JOIN settings USING (topic))
SELECT topic, retention_ms, count(*) FILTER (is_kept) AS kept, count(*) FILTER (NOT is_kept) AS expired,
    min(appended_at) FILTER (is_kept) AS oldest_kept
FROM judged GROUP BY ALL"""

HOURLY_BACKLOG = f"""WITH {LOG}, {CALLS},
flows(topic, ts, inflow, outflow) AS (
    SELECT topic, appended_at, 1, 0 FROM log
    UNION ALL SELECT topic, ts, 0, {json_integer("result_preview", "count")} FROM timed
    WHERE tool = 'consume_sample' AND status = 'OK')
SELECT topic, date_trunc('hour', ts) AS hour_start, sum(inflow)::BIGINT AS produced, sum(outflow)::BIGINT AS consumed,
    (sum(sum(inflow - outflow)) OVER (PARTITION BY topic ORDER BY hour_start))::BIGINT AS backlog
FROM flows WHERE topic IS NOT NULL AND outflow IS NOT NULL GROUP BY topic, hour_start"""

PRODUCED_RECONCILIATION = f"""WITH {CALLS},
sent AS (
    SELECT topic, {json_string("args", "message")} AS message,
        count(DISTINCT request_id) FILTER (status = 'OK') AS acknowledged
    FROM calls WHERE tool = 'produce_sample' AND topic IS NOT NULL AND message IS NOT NULL GROUP BY ALL),
copies AS (SELECT topic, payload AS message, count(*) AS copies FROM topic_log GROUP BY ALL)
SELECT topic, message, acknowledged, coalesce(copies, 0) AS logged,
    CASE WHEN logged < acknowledged THEN 'missing' WHEN logged > acknowledged THEN 'surplus' ELSE 'ok' END AS verdict
FROM sent LEFT JOIN copies USING (topic, message)"""

DASHBOARD = f"""WITH {LOG}, {CALLS},
names(name) AS (
    SELECT topic FROM log UNION SELECT msg_key FROM log WHERE topic = '_schemas' UNION SELECT topic FROM calls)
SELECT name AS topic,
    (SELECT count(*) FROM log WHERE log.topic = name) AS messages,
    (SELECT count(DISTINCT partition_no) FROM log WHERE log.topic = name) AS partitions_used,
    (SELECT max(appended_at) FROM log WHERE log.topic = name) AS last_appended_at,
    (SELECT count(*) FROM log WHERE log.topic = '_schemas' AND msg_key = name) AS proposals,
    (SELECT count(DISTINCT submission_id) FROM submissions WHERE input_topic = name) AS jobs,
    (SELECT count(DISTINCT request_id) FROM calls WHERE status = 'ERROR' AND calls.topic = name) AS failed_requests
FROM names WHERE name IS NOT NULL"""
