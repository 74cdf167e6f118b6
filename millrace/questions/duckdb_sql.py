"""DuckDB reference queries for the question-answering jobs."""

from millrace.functions.duckdb_sql import json_boolean, json_number, json_string, words

LABELLED_ITEMS = "labelled AS (FROM qa_items WHERE question IS NOT NULL AND passage IS NOT NULL AND answer IS NOT NULL)"

_VALID_REPLIES = rf"""
asked AS (
    SELECT qa_id, answer, unnest(['naive', 'few_shot', 'chain_of_thought', 'role']) AS technique
    FROM qa_items WHERE data_split = 'validation' AND question IS NOT NULL AND passage IS NOT NULL),
entries AS (
    SELECT qa_id, entry.technique, entry.attempt, regexp_extract(entry.reply, '(?s)\{{.*\}}') AS reply
    FROM (SELECT qa_id, unnest(replies) AS entry, generate_subscripts(replies, 1) AS place FROM qa_items)
    QUALIFY row_number() OVER (PARTITION BY qa_id, entry.technique, entry.attempt ORDER BY place) = 1),
parsed AS (
    SELECT qa_id, technique, attempt, {json_boolean("reply", "answer")} AS said,
        if(technique = 'few_shot', {json_number("reply", "confidence")}, NULL) AS confidence,
        CASE technique WHEN 'chain_of_thought' THEN {json_string("reply", "reasoning")}
            WHEN 'role' THEN {json_string("reply", "evidence")} END AS explanation
    FROM entries WHERE attempt BETWEEN 1 AND 3),
valid AS (
    FROM parsed
    WHERE said IS NOT NULL AND (technique = 'naive' OR confidence BETWEEN 0 AND 1 OR explanation IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY qa_id, technique ORDER BY attempt) = 1)"""

SCORED_QUESTIONS = f"""WITH {_VALID_REPLIES}
SELECT qa_id, technique, coalesce(attempt, 3) AS tries, said IS NULL AS defaulted, coalesce(said, false) AS predicted,
    confidence, explanation
FROM asked LEFT JOIN valid USING (qa_id, technique)"""

TECHNIQUE_METRICS = f"""WITH {_VALID_REPLIES},
judged AS (
    SELECT technique, answer::INT AS truth, coalesce(said, false)::INT AS guess, said IS NULL AS is_default
    FROM asked LEFT JOIN (FROM valid WHERE attempt <= 2) USING (qa_id, technique) WHERE answer IS NOT NULL)
SELECT technique, count(*) AS item_count, count(*) FILTER (is_default) AS defaulted,
    avg((truth = guess)::INT) AS accuracy,
    coalesce(avg(truth) FILTER (guess = 1), 0) AS precision, coalesce(avg(guess) FILTER (truth = 1), 0) AS recall,
    coalesce(2 * sum(truth * guess) / nullif(sum(truth + guess), 0), 0) AS f1
FROM judged GROUP BY technique"""

EVALUATION_SAMPLE = f"""WITH {LABELLED_ITEMS},
drawn AS (
    FROM labelled WHERE data_split = 'validation'
    QUALIFY row_number() OVER (PARTITION BY answer ORDER BY md5(qa_id || ':42'), qa_id) <= 50)
SELECT qa_id, row_number() OVER (ORDER BY md5(qa_id || ':43'), qa_id)::INT AS position, question, answer FROM drawn"""

VALIDATION_PROMPTS = f"""WITH {LABELLED_ITEMS},
prompted AS (SELECT *, 'text: ' || passage || '\nquestion: ' || question || '\nanswer: ' AS plain_prompt FROM labelled),
examples AS (
    SELECT row_number() OVER (ORDER BY answer) AS number, answer, arg_min(plain_prompt, qa_id) AS prompt
    FROM prompted WHERE data_split = 'train' GROUP BY answer),
preface AS (
    SELECT string_agg('Example ' || number || ':\n' || prompt || answer || '\n\n', '' ORDER BY number) FROM examples)
SELECT qa_id, plain_prompt, concat((FROM preface), '\nNow answer this question:\n', plain_prompt) AS few_shot_prompt
FROM prompted WHERE data_split = 'validation'"""

PADDED_TOKEN_IDS = f"""WITH {LABELLED_ITEMS},
items AS (SELECT qa_id, {words("passage")} || {words("question")} AS tokens FROM labelled WHERE data_split = 'train'),
slots AS (
    SELECT *, dense_rank() OVER (ORDER BY token)::INT AS id
    FROM (SELECT qa_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS slot FROM items)),
encoded AS (SELECT qa_id, list(id ORDER BY slot) AS ids FROM slots GROUP BY qa_id)
SELECT qa_id, len(tokens)::INT AS token_count, list_resize(coalesce(ids, []), 2048, 0) AS input_ids,
    [least(id, 1) FOR id IN input_ids] AS attention_mask
FROM items LEFT JOIN encoded USING (qa_id)"""
