"""DuckDB reference queries that define the expected output of the audit jobs."""

from millrace.functions.duckdb_sql import (
    parse_iso_timestamp,
    json_array,
    json_integer,
    json_kind,
    json_number,
    json_string,
    preview,
)

CALLS = f"""
calls AS (
    SELECT * REPLACE ({parse_iso_timestamp("ts")} AS ts),
        {json_string("args", "topic")} AS topic,
        {json_string("args", "job_type")} AS job_type,
        {json_string("args", "parameters.input_topic")} AS input_topic,
        {json_string("result_preview", "submission_id")} AS submission_id
    FROM (SELECT DISTINCT * FROM audit_log)),
timed AS (FROM calls WHERE ts IS NOT NULL),
submissions AS (FROM calls WHERE tool = 'submit_job' AND status = 'OK' AND submission_id IS NOT NULL)"""

_RUNS = f"""{CALLS},
starts AS (
    FROM submissions WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY ts, args) = 1),
reports AS (SELECT submission_id, ts, {json_string("result_preview", "status")} AS reported FROM timed
    WHERE status = 'OK'),
runs AS (
    SELECT s.job_type, s.ts AS started_at, r.ts AS ended_at, coalesce(reported, 'RUNNING') AS final_status,
        epoch_us(r.ts) - epoch_us(s.ts) AS micros
    FROM starts s LEFT JOIN (FROM reports WHERE reported IN ('COMPLETED', 'FAILED', 'TERMINATED')) r
        ON r.submission_id = s.submission_id AND r.ts >= s.ts
    QUALIFY row_number() OVER (PARTITION BY s.submission_id ORDER BY r.ts, reported) = 1)"""

_PLAN = rf"""try_cast(regexp_extract(
    regexp_replace({json_string("result_preview", "reply")}, '(?s)<think>.*?</think>', '', 'g'),
    '(?s)\{{.*\}}') AS JSON)"""

_PLANS = f"""
plans AS (
    SELECT row_number() OVER () AS plan_no, request_id, status, lower({json_string("args", "content")}) AS content,
        {_PLAN} AS plan
    FROM (SELECT DISTINCT * FROM audit_log) WHERE tool = 'make_plan' AND status IN ('OK', 'ERROR'))"""

AUDIT_LOG_OVERVIEW = f"""
SELECT {parse_iso_timestamp("ts")} AS ts, user_id, request_id, source, tool, status, {preview("error")} AS error_preview
FROM audit_log"""

CACHED_RESULTS = f"""WITH {CALLS},
cache AS (
    SELECT request_id, tool, ts AS cached_at, result_preview AS cached_result FROM timed WHERE status = 'OK'
    QUALIFY row_number() OVER (PARTITION BY request_id, tool ORDER BY ts, result_preview NULLS LAST) = 1)
SELECT request_id, tool, count(*) FILTER (status = 'STARTED') AS deliveries, cached_at, cached_result,
    count(*) FILTER (status = 'STARTED' AND ts > cached_at) AS repeats
FROM timed LEFT JOIN cache USING (request_id, tool) GROUP BY ALL"""

LABELLED_METRICS = f"""WITH {CALLS},
samples(metric, label1, label2, label3, amount) AS (
    SELECT 'requests', source, tool, if(status = 'OK', 'success', 'error'), 1 FROM timed WHERE status IN ('OK', 'ERROR')
    UNION ALL SELECT 'jobs_submitted', job_type, if(status = 'OK', 'success', 'submitted'), NULL, 1
        FROM timed WHERE tool = 'submit_job' AND status IN ('STARTED', 'OK')
    UNION ALL SELECT 'messages_produced', topic, NULL, NULL, 1 FROM timed WHERE tool = 'produce_sample'
        AND status = 'OK'
    UNION ALL SELECT 'messages_consumed', topic, NULL, NULL, {json_integer("result_preview", "count")}
        FROM timed WHERE tool = 'consume_sample' AND status = 'OK'
    UNION ALL SELECT 'rows_written', {json_string("args", "table")}, NULL, NULL,
        {json_integer("result_preview", "written")} FROM timed WHERE tool = 'write' AND status = 'OK'
    UNION ALL SELECT 'topic_partitions', topic, NULL, NULL, {json_integer("args", "partitions")} AS wanted
        FROM timed WHERE tool = 'create_topic' AND status = 'STARTED' AND wanted IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY topic ORDER BY ts DESC, wanted DESC) = 1)
SELECT metric, label1, label2, label3, sum(amount)::BIGINT AS value
FROM samples WHERE label1 IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""

LATENCY_HISTOGRAM = f"""WITH {CALLS},
starts AS (SELECT source, tool, request_id, min(ts) AS started_at FROM timed WHERE status = 'STARTED' GROUP BY ALL),
spans AS (
    SELECT source, tool, min(epoch_us(ts) - epoch_us(started_at)) / 1e6 AS seconds
    FROM timed JOIN starts USING (source, tool, request_id)
    WHERE status IN ('OK', 'ERROR') AND ts >= started_at GROUP BY source, tool, request_id)
SELECT source, tool, upper_bound, count(*) FILTER (seconds <= upper_bound::DOUBLE) AS bucket_count,
    count(*) AS call_count, sum(seconds) AS duration_sum
FROM (SELECT *, unnest(split('0.005 0.01 0.025 0.05 0.1 0.25 0.5 1 2.5 5 10 30 60 +Inf', ' ')) AS upper_bound
    FROM spans)
GROUP BY ALL"""

ACTIVE_JOBS = f"""WITH {_RUNS},
changes(job_type, ts, step) AS (
    SELECT job_type, started_at, 1 FROM runs UNION ALL SELECT job_type, ended_at, -1 FROM runs
        WHERE ended_at IS NOT NULL)
SELECT job_type, ts, count(*) FILTER (step = 1) AS started, count(*) FILTER (step = -1) AS ended,
    (sum(sum(step)) OVER (PARTITION BY job_type ORDER BY ts))::BIGINT AS active
FROM changes GROUP BY job_type, ts"""

SLA_REPORT = f"""WITH {_RUNS}
SELECT job_type, final_status, count(*) AS jobs, avg(micros / 1e6) AS mean_seconds,
    quantile_cont(micros / 1e6, 0.99) AS p99_seconds, max(micros / 1e6) AS max_seconds, p99_seconds < 3600 AS within_sla
FROM runs GROUP BY job_type, final_status"""

RUN_TIME_HISTOGRAM = f"""WITH {_RUNS}
SELECT job_type, upper_bound, count(*) FILTER (micros / 1e6 <= upper_bound::DOUBLE) AS bucket_count,
    count(*) AS job_count, sum(micros / 1e6) AS duration_sum
FROM (SELECT *, unnest(split('5 10 30 60 120 300 600 1800 3600 +Inf', ' ')) AS upper_bound FROM runs)
WHERE micros IS NOT NULL GROUP BY ALL"""

TOPIC_RELATIONS = f"""WITH {CALLS}
SELECT submission_id, job_type, input_topic AS topic, 'consume' AS operation FROM submissions
    WHERE input_topic IS NOT NULL
UNION
SELECT s.submission_id, s.job_type, c.topic, c.tool FROM submissions s JOIN calls c USING (request_id)
WHERE c.status = 'OK' AND c.topic IS NOT NULL"""

EXTRACTED_PLANS = f"""WITH {_PLANS}
SELECT request_id, if(plan IS NULL, 'fallback', 'model') AS origin,
    CASE WHEN plan IS NOT NULL THEN coalesce(list_filter(
            list_transform({json_array("plan", "actions")}, lambda step: {json_string("step", "tool")}),
            lambda name: name IS NOT NULL), [])
        WHEN content LIKE '%topic%' AND content LIKE '%create%' THEN ['kafka_create_topic']
        WHEN content LIKE '%topic%' AND content LIKE '%list%' THEN ['kafka_list_topics']
        ELSE [] END AS tools,
    if(plan IS NULL, len(tools) = 0, coalesce(len({json_array("plan", "clarify")}) > 0, false)) AS needs_clarification
FROM plans"""

VALIDATED_ACTIONS = f"""WITH {_PLANS},
steps AS (
    SELECT plan_no, request_id, unnest(listed) AS step, (generate_subscripts(listed, 1) - 1)::INT AS position
    FROM (SELECT *, {json_array("plan", "actions")} AS listed FROM plans WHERE status = 'OK')),
typed AS (
    SELECT *, {json_string("step", "tool")} AS tool, {json_string("step", "args.topic")} AS topic,
        {json_number("step", "args.partitions")} AS partitions, {json_number("step", "args.retention_ms")} AS retention,
        {json_string("step", "args.submission_id")} AS submission
    FROM steps WHERE {json_kind("step")} = 'OBJECT'),
checked AS (
    SELECT *, list_filter([
        if(tool = 'kafka_create_topic' AND coalesce(topic, '') = '', 'topic', NULL),
        if(tool = 'kafka_create_topic' AND {json_kind("step", "args.partitions")} <> 'ABSENT'
            AND (partitions BETWEEN 1 AND 100) IS NOT TRUE, 'partitions', NULL),
        if(tool = 'kafka_set_retention' AND {json_kind("step", "args.retention_ms")} NOT IN ('ABSENT', 'NULL')
            AND (retention = 0 OR retention BETWEEN 3600000 AND 2592000000) IS NOT TRUE, 'retention_ms', NULL),
        if(tool IN ('spark_submit_job', 'spark_job_status', 'spark_kill_job', 'spark_job_logs')
            AND submission <> '' AND submission NOT LIKE 'spark-%', 'submission_id', NULL)
    ], lambda name: name IS NOT NULL) AS errors FROM typed)
SELECT request_id, position, tool, nullif(regexp_extract(tool, '^(kafka|spark|clickhouse)_', 1), '') AS server, errors,
    bool_and(len(errors) = 0) OVER (PARTITION BY plan_no) AS all_ok
FROM checked"""

TRACED_ACTIONS = f"""WITH {CALLS},
plans AS (
    SELECT request_id, ts AS planned_at, {_PLAN} AS plan FROM timed WHERE tool = 'make_plan' AND status = 'OK'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, result_preview NULLS LAST) = 1),
steps AS (
    SELECT request_id, planned_at, unnest(listed) AS step, (generate_subscripts(listed, 1) - 1)::INT AS position
    FROM (SELECT *, {json_array("plan", "actions")} AS listed FROM plans)),
actions AS (SELECT *, {json_string("step", "tool")} AS tool FROM steps WHERE {json_kind("step")} = 'OBJECT'),
judged AS (
    SELECT a.request_id, position, a.tool, count(*) FILTER (status = 'STARTED') AS attempts,
        CASE WHEN regexp_matches(a.tool, '^(kafka|spark|clickhouse)_') IS NOT TRUE THEN 'unknown_tool'
            WHEN bool_or(status = 'OK') THEN 'succeeded' WHEN bool_or(status = 'ERROR') THEN 'failed'
            WHEN bool_or(status = 'STARTED') THEN 'unfinished' END AS own,
        first(error ORDER BY ts DESC, error NULLS LAST) FILTER (status = 'ERROR') AS last_error
    FROM actions a LEFT JOIN timed c ON c.request_id = a.request_id AND ts >= planned_at
        AND a.tool IN ('kafka_' || c.tool, 'spark_' || c.tool, 'clickhouse_' || c.tool)
    GROUP BY a.request_id, position, a.tool)
SELECT request_id, position, tool, attempts,
    coalesce(own, if(min(position) FILTER (own IN ('failed', 'unknown_tool')) OVER (PARTITION BY request_id) < position,
        'blocked', 'not_run')) AS outcome,
    if(own = 'failed', last_error, NULL) AS error
FROM judged"""
