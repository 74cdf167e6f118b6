"""DuckDB reference queries for line deduplication and archiving. Input tables must have unique ids."""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content
    FROM lines WHERE content <> ''),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER down AS last_line,
        [content, lead(content) OVER down, lead(content, 2) OVER down] AS contents
    FROM filled WINDOW down AS (PARTITION BY doc_id ORDER BY number) QUALIFY last_line IS NOT NULL),
later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line))::INT AS number FROM later),
spans AS (
    SELECT doc_id, {'first': min(number), 'last': max(number)} AS span
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered)
    GROUP BY doc_id, run),
removed AS (SELECT doc_id, list(span ORDER BY span) AS spans FROM spans GROUP BY doc_id),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text, coalesce(spans, []) AS removed_spans
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN removed USING (doc_id)"""

ARCHIVE_RECORDS = """
WITH captures AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS digest_bits,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
SELECT page_id, payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(digest_bits, place, 5))::INT + 1, 1)
        FOR place IN range(1, 160, 5)], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM captures"""
