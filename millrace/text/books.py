"""Extract chapter keywords and the verbs associated with each book's protagonist (`hero`).

Stop words, lemmas and parts of speech come from a lexicon table of `form`, `lemma` and `word_class`. Word counts
are aggregated before the lexicon join. Each book is a single row, so books are partitioned by ID once, and
counting and ranking within a book need no further shuffle. The partition count scales with the text size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.rules import is_true
from millrace.functions.strings import concat_parts, sentences, words
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import top_rows
from millrace.plans.lineage import materialize
from millrace.plans.shaping import with_columns_no_pushdown, repartition_by_text_size
from millrace.sources.files import read_whole_texts
from millrace.text.terms import descending_score_order, tf_idf

# Expected book layout: the length of the table of contents in characters, and the chapter heading pattern.
TOC_LENGTH = 655
CHAPTER_HEADING = r"(?iU)\bchapter\s{0,3}.{1,5}\b"

_CHAPTER_KEY = ["book_id", "chapter"]


def read_books(
    spark: SparkSession, path: str, heroes: DataFrame | None = None
) -> DataFrame:
    """Read each `<book_id>.txt` file into a `body` column, joining `hero` from `heroes` on `book_id` if given."""
    files = read_whole_texts(spark, path)
    books = files.select(
        F.col("name").cast("bigint").alias("book_id"), F.col("text").alias("body")
    )
    if heroes is None:
        return books.withColumn("hero", F.lit(None).cast("string"))
    return books.join(heroes.select("book_id", "hero"), "book_id", "left")


def _strip_table_of_contents(books: DataFrame, outline_length: int) -> DataFrame:
    """Return each book's lowercased hero name and its text after the table of contents."""
    main_text = F.substr("body", F.lit(outline_length + 1))
    repartitioned_df = repartition_by_text_size(books, ["book_id"], "body")
    return repartitioned_df.select(
        "book_id", F.lower("hero").alias("hero"), main_text.alias("story")
    )


def _with_lemmas(
    form_counts: DataFrame, lexicon: DataFrame, word_class: str
) -> DataFrame:
    """Remove stop words and lemmatize each `form` into `word`.

    Uses the lexicographically smallest lemma in `word_class`, falling back to the form itself.
    `is_listed` indicates whether the lexicon lists the form in that class.
    """
    in_class = F.col("word_class") == word_class
    lookup_df = lexicon.groupBy("form").agg(
        F.bool_or(F.col("word_class") == "stop").alias("is_stop"),
        F.bool_or(in_class).alias("is_listed"),
        F.min(F.when(in_class, F.col("lemma"))).alias("lemma"),
    )
    content_words = lookup_join(form_counts, lookup_df, ["form"]).filter(
        ~is_true(F.col("is_stop"))
    )
    return content_words.withColumn("word", F.coalesce("lemma", "form"))


def _count_chapter_words(
    books: DataFrame, lexicon: DataFrame, outline_length: int
) -> DataFrame:
    """Count content words per chapter. Chapter 0 is the text before the first heading."""
    keys = [*_CHAPTER_KEY, "hero", "chapters"]
    form_counts = (
        with_columns_no_pushdown(
            _strip_table_of_contents(books, outline_length),
            pieces=F.split("story", CHAPTER_HEADING),
        )
        .withColumn("chapters", F.size("pieces"))
        .select(
            "book_id",
            "hero",
            "chapters",
            F.posexplode("pieces").alias("chapter", "text"),
        )
        .select(*keys, F.explode(words(F.col("text"))).alias("form"))
        .groupBy(*keys, "form")
        .count()
    )
    return (
        _with_lemmas(form_counts, lexicon, "noun")
        .groupBy(*keys, "word")
        .agg(F.sum("count").alias("word_count"))
    )


def _is_keyword_candidate() -> Column:
    return (F.col("chapter") > 0) & ~F.col("word").eqNullSafe(F.col("hero"))


def _write_report(
    ranked_df: DataFrame, heading: Column, entry: Column, path: str
) -> None:
    """Write one line per heading, listing its entries in rank order."""
    entries = F.sort_array(F.collect_list(F.struct("position", entry.alias("entry"))))[
        "entry"
    ]
    lines = ranked_df.groupBy(heading.alias("heading")).agg(
        F.array_join(entries, ", ").alias("entries")
    )
    lines.select(concat_parts(F.col("heading"), ": ", F.col("entries"))).write.text(
        path
    )


def extract_chapter_keywords(
    books: DataFrame,
    lexicon: DataFrame,
    report: str,
    limit: int = 10,
    outline_length: int = TOC_LENGTH,
) -> DataFrame:
    """Return each chapter's most frequent content words, excluding the hero's name, and write a text report."""
    word_counts = _count_chapter_words(books, lexicon, outline_length).filter(
        _is_keyword_candidate()
    )
    ranked_df = top_rows(
        word_counts, _CHAPTER_KEY, [F.desc("word_count"), "word"], limit
    )
    keywords = materialize(
        ranked_df.select(*_CHAPTER_KEY, "position", "word", "word_count")
    )
    heading = F.format_string("Book %d, chapter %d", *_CHAPTER_KEY)
    _write_report(
        keywords, heading, F.format_string("%s (%d)", "word", "word_count"), report
    )
    return keywords


def compute_chapter_tfidf(
    books: DataFrame,
    lexicon: DataFrame,
    limit: int = 10,
    outline_length: int = TOC_LENGTH,
) -> DataFrame:
    """Return each chapter's top words by TF-IDF, using the chapters of the same book as the corpus."""
    chapter_length = F.sum("word_count").over(Window.partitionBy(*_CHAPTER_KEY))
    doc_frequency = F.count("*").over(Window.partitionBy("book_id", "word"))
    score = tf_idf(
        F.col("word_count"), chapter_length, doc_frequency, F.col("chapters")
    )
    scored_df = (
        _count_chapter_words(books, lexicon, outline_length)
        .withColumn("score", score)
        .filter(_is_keyword_candidate())
    )
    ranked_df = top_rows(
        scored_df, _CHAPTER_KEY, descending_score_order("score", "word"), limit
    )
    return ranked_df.select(*_CHAPTER_KEY, "position", "word", "score")


def extract_hero_verbs(
    books: DataFrame,
    lexicon: DataFrame,
    report: str,
    limit: int = 10,
    outline_length: int = TOC_LENGTH,
) -> DataFrame:
    """Return the most frequent verbs in sentences that mention each book's hero, and write a text report."""
    form_counts = (
        _strip_table_of_contents(books.filter(F.col("hero") != ""), outline_length)
        .select(
            "book_id", "hero", F.explode(sentences(F.col("story"))).alias("sentence")
        )
        .filter(F.lower("sentence").contains(F.col("hero")))
        .select("book_id", F.explode(words(F.col("sentence"))).alias("form"))
        .groupBy("book_id", "form")
        .count()
    )
    verb_counts = (
        _with_lemmas(form_counts, lexicon, "verb")
        .filter("is_listed")
        .groupBy("book_id", F.col("word").alias("verb"))
        .agg(F.sum("count").alias("verb_count"))
    )
    ranked_df = top_rows(
        verb_counts, ["book_id"], [F.desc("verb_count"), "verb"], limit
    )
    verbs = materialize(ranked_df.select("book_id", "position", "verb", "verb_count"))
    heading = F.format_string("Book %d", "book_id")
    _write_report(
        verbs, heading, F.format_string("%s (%d)", "verb", "verb_count"), report
    )
    return verbs
