"""DuckDB SQL reference queries for the schema jobs."""

from millrace.functions.duckdb_sql import json_array, json_kind, json_string
from millrace.sources.duckdb_sql import LOG, LOG_ORDER

_PROPOSALS = f"""{LOG},
declared AS (
    SELECT msg_key AS subject, appended_at, partition_no, log_offset,
        row_number() OVER (PARTITION BY msg_key ORDER BY {LOG_ORDER}) AS turn,
        list_transform({json_array("payload", "fields")}, lambda f: struct_pack(
            name := {json_string("f", "name")},
            is_union := {json_kind("f", "type")} = 'ARRAY',
            types := coalesce(
                list_transform({json_array("f", "type")}, lambda m: {json_string("m")}), [{json_string("f", "type")}])
        )) AS fields
    FROM log WHERE topic = '_schemas' AND msg_key IS NOT NULL),
proposals AS (
    SELECT *, coalesce(list_unique([f.name FOR f IN fields]) = len(fields)
        AND len([f FOR f IN fields IF list_count(f.types) < len(f.types)]) = 0, false) AS is_readable
    FROM declared),
readable AS (
    SELECT *, row_number() OVER (PARTITION BY subject ORDER BY turn)::INT AS schema_no FROM proposals
        WHERE is_readable)"""

PROPOSAL_VERDICTS = f"""WITH RECURSIVE {_PROPOSALS},
judged(subject, turn, in_force, versions, verdict, offending_fields) AS (
    SELECT subject, 0::BIGINT, coalesce(fields, [])[:0], 0, '', []::VARCHAR[] FROM proposals WHERE turn = 1
    UNION ALL
    SELECT subject, turn, if(outcome = 'registered', fields, in_force), versions + (outcome = 'registered')::INT,
        outcome,
        list_sort(CASE outcome WHEN 'fields_removed' THEN gone WHEN 'type_changed' THEN altered ELSE [] END)
    FROM (
        SELECT p.*, in_force, versions,
            [f.name FOR f IN in_force IF NOT list_contains([g.name FOR g IN fields], f.name)] AS gone,
            [f.name FOR f IN in_force
                IF NOT list_contains(fields, f) AND NOT (f.is_union AND list_contains(f.types, 'null'))] AS altered,
            CASE WHEN NOT is_readable THEN 'unreadable' WHEN len(gone) > 0 THEN 'fields_removed'
                WHEN len(altered) > 0 THEN 'type_changed' ELSE 'registered' END AS outcome
        FROM judged j JOIN proposals p ON p.subject = j.subject AND p.turn = j.turn + 1))
SELECT partition_no, log_offset, subject, verdict, if(verdict = 'registered', versions, NULL) AS version,
    offending_fields
FROM judged JOIN proposals USING (subject, turn)"""

FIELD_CHANGES = f"""WITH {_PROPOSALS},
listed AS (
    SELECT subject, schema_no, field.name AS field_name, field
    FROM (SELECT *, unnest(fields) AS field FROM readable)),
sides AS (
    SELECT subject, schema_no, field_name, a.field AS before, b.field AS after
    FROM (SELECT * REPLACE (schema_no + 1 AS schema_no) FROM listed) a
    FULL JOIN listed b USING (subject, schema_no, field_name))
SELECT partition_no, log_offset, field_name, subject,
    CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'retyped' END AS change,
    array_to_string(before.types, '|') AS old_type, array_to_string(after.types, '|') AS new_type,
    change = 'removed'
        OR (change = 'retyped' AND NOT (before.is_union AND list_contains(before.types, 'null'))) AS breaking
FROM sides JOIN readable USING (subject, schema_no) WHERE schema_no > 1 AND before IS DISTINCT FROM after"""

MESSAGE_VERDICTS = f"""WITH {_PROPOSALS},
latest AS (SELECT subject AS topic, arg_max(fields, schema_no) AS fields FROM readable GROUP BY subject),
messages AS (
    SELECT *, {json_kind("payload")} = 'OBJECT' AS is_object FROM log LEFT JOIN latest USING (topic)
        WHERE topic <> '_schemas'),
cells AS (
    SELECT topic, partition_no, log_offset, field,
        json_extract(try_cast(payload AS JSON), '$."' || field.name || '"') AS cell,
        CASE coalesce(json_type(cell), 'NULL')
            WHEN 'NULL' THEN ['null'] WHEN 'VARCHAR' THEN ['string'] WHEN 'BOOLEAN' THEN ['boolean']
            WHEN 'ARRAY' THEN [] WHEN 'OBJECT' THEN [] WHEN 'DOUBLE' THEN ['float', 'double']
            ELSE ['float', 'double', if(try_cast(cell AS BIGINT) IS NULL, NULL, 'long'),
                if(try_cast(cell AS INT) IS NULL, NULL, 'int')] END AS admitting
    FROM (SELECT *, unnest(fields) AS field FROM messages WHERE is_object)),
faults AS (
    SELECT topic, partition_no, log_offset, true AS is_faulty,
        list(field.name ORDER BY field.name) FILTER (cell IS NULL) AS missing,
        list(field.name ORDER BY field.name) FILTER (cell IS NOT NULL) AS mistyped
    FROM cells WHERE NOT list_has_any(field.types, admitting) GROUP BY topic, partition_no, log_offset)
SELECT topic, partition_no, log_offset,
    CASE WHEN fields IS NULL THEN 'no_schema' WHEN NOT is_object THEN 'not_json_object'
        WHEN is_faulty THEN 'invalid' ELSE 'valid' END AS verdict,
    coalesce(missing, []) AS missing_fields, coalesce(mistyped, []) AS mistyped_fields
FROM messages LEFT JOIN faults USING (topic, partition_no, log_offset)"""

SCHEMAS_AS_OF = f"""WITH {_PROPOSALS}
SELECT m.topic, m.partition_no, m.log_offset, schema_no, s.appended_at AS schema_at, len(fields)::INT AS field_count
FROM log m LEFT JOIN readable s ON s.subject = m.topic AND s.appended_at <= m.appended_at WHERE m.topic <> '_schemas'
QUALIFY row_number() OVER (PARTITION BY m.topic, m.partition_no, m.log_offset ORDER BY schema_no DESC) = 1"""

VALIDITY_REPORT = f"""WITH
listed AS (
    SELECT *, {json_string("payload", "name")} AS record,
        list_transform({json_array("payload", "fields")}, lambda f: struct_pack(
            name := {json_string("f", "name")}, kinds := coalesce({json_array("f", "type")}, [f.type]))) AS fields
    FROM topic_log WHERE topic = '_schemas'),
faulted AS (
    SELECT *, [f.name FOR f IN fields IF len([g FOR g IN fields IF g.name = f.name]) > 1] AS repeated,
        [f.name FOR f IN fields IF 'OBJECT' IN [{json_kind("k")} FOR k IN f.kinds]] AS nested,
        [f.name FOR f IN fields IF NOT list_has_all(
            [record, 'null', 'boolean', 'int', 'long', 'float', 'double', 'bytes', 'string'],
            [{json_string("k")} FOR k IN f.kinds])] AS strange,
        [f FOR f IN fields IF f.name IS NULL
            OR NOT list_has_all(['VARCHAR', 'OBJECT'], [{json_kind("k")} FOR k IN f.kinds])] AS malformed
    FROM listed)
SELECT partition_no, log_offset, msg_key AS subject,
    CASE WHEN {json_kind("payload")} <> 'OBJECT' THEN 'not_json_object'
        WHEN ({json_string("payload", "type")} = 'record' AND record <> '') IS NOT TRUE THEN 'not_record'
        WHEN fields IS NULL THEN 'no_fields' WHEN len(malformed) > 0 THEN 'malformed_field'
        WHEN len(repeated) > 0 THEN 'repeated_field' WHEN len(nested) > 0 THEN 'nested_type'
        WHEN len(strange) > 0 THEN 'unknown_type' ELSE 'valid' END AS verdict,
    list_sort(list_distinct(CASE verdict WHEN 'repeated_field' THEN repeated WHEN 'nested_type' THEN nested
        WHEN 'unknown_type' THEN strange ELSE [] END)) AS offending_fields
FROM faulted"""
