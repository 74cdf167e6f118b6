"""DuckDB reference queries for the text jobs. DuckDB's regex engine cannot reproduce the chapter split."""

from millrace.functions.duckdb_sql import words

HERO_VERBS = rf"""
WITH sentences AS (
    SELECT book_id, lower(hero) AS hero,
        unnest(split(regexp_replace(substr(body, 656), '([.!?])[\s\v]', '\1' || chr(30), 'g'), chr(30))) AS sentence
    FROM books WHERE hero <> ''),
verbs AS (
    SELECT form, coalesce(min(lemma), form) AS verb FROM lexicon
    WHERE word_class = 'verb' AND form NOT IN (SELECT form FROM lexicon WHERE word_class = 'stop') GROUP BY form),
forms AS (SELECT book_id, unnest({words("sentence")}) AS form FROM sentences WHERE contains(lower(sentence), hero))
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY count(*) DESC, verb)::INT AS position, verb,
    count(*) AS verb_count
FROM forms JOIN verbs USING (form) GROUP BY book_id, verb QUALIFY position <= 10"""

DISTINCTIVE_TERMS = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS term_count
    FROM (SELECT doc_id, unnest({words("text")}) AS term FROM documents) GROUP BY ALL),
scored AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS document_count,
        term_count / sum(term_count) OVER (PARTITION BY doc_id)
            * ln((SELECT count(*) FROM documents) / document_count) AS score
    FROM counts)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, term)::INT AS position,
    term, term_count, document_count, score
FROM scored QUALIFY position <= 10"""

WORD_COUNTS = r"""
WITH counts AS (SELECT doc_id, coalesce(len(regexp_extract_all(text, '[^\s\v]+')), 0) AS word_count FROM documents)
SELECT *, (sum(word_count) OVER ())::BIGINT AS corpus_words FROM counts"""
