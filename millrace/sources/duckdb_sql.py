"""DuckDB SQL for the message log, with times converted to timezone-naive UTC timestamps."""

LOG = "log AS (SELECT * REPLACE (timezone('UTC', appended_at) AS appended_at) FROM topic_log)"
LOG_ORDER = "appended_at, partition_no, log_offset"
