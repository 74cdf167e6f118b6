"""Word counts and TF-IDF over a corpus of documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.strings import word_count, words
from millrace.operators.joins import frequency_join
from millrace.operators.ordering import top_rows
from millrace.plans.lineage import materialize, materialize_to_parquet
from millrace.plans.shaping import (
    with_columns_no_pushdown,
    scalar_aggregate,
    repartition_by_text_size,
)
from millrace.session import temporary_settings

# Scores are rounded to this precision for ranking, so floating-point error cannot break ties.
_RANKING_DECIMALS = 9

# Use small input splits: stored term counts expand about tenfold when read, and each task sorts its entire input.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def tf_idf(
    term_count: Column, doc_length: Column, doc_frequency: Column, documents: Column
) -> Column:
    """Compute length-normalized TF-IDF for a corpus of size `documents`. Unlike in MLlib, the IDF is not smoothed."""
    return term_count / doc_length * F.log(documents / doc_frequency)


def descending_score_order(score_col: str, term_col: str) -> list[Column]:
    return [F.rint(F.col(score_col) * 10**_RANKING_DECIMALS).desc(), F.col(term_col)]


def count_words(documents: DataFrame) -> DataFrame:
    """Return each document's word count and the corpus total."""
    counts = materialize(
        documents.select("doc_id", word_count(F.col("text")).alias("word_count"))
    )
    return counts.withColumn(
        "corpus_words", scalar_aggregate(counts, F.sum("word_count"))
    )


def top_tfidf_terms(documents: DataFrame, limit: int = 10) -> DataFrame:
    """Return each document's top terms by TF-IDF over the whole corpus.

    Documents are partitioned by ID, so counting terms needs no further shuffle. Frequent terms are scored with a
    broadcast join and pruned to the top N within each partition; only terms too rare to broadcast use a shuffle join.
    """
    term_counts = materialize_to_parquet(
        with_columns_no_pushdown(
            repartition_by_text_size(documents, ["doc_id"], "text"),
            terms=words(F.col("text")),
        )
        .withColumn("length", F.size("terms"))
        .select("doc_id", "length", F.explode("terms").alias("term"))
        .groupBy("doc_id", "length", "term")
        .agg(F.count("*").alias("term_count"))
    )
    doc_frequencies = materialize_to_parquet(
        term_counts.groupBy("term").agg(F.count("*").alias("document_count"))
    )
    score = tf_idf(
        F.col("term_count"),
        F.col("length"),
        F.col("document_count"),
        F.lit(documents.count()),
    )
    scored_df = frequency_join(
        term_counts, doc_frequencies, ["term"], "document_count"
    ).withColumn("score", score)
    ranked_df = top_rows(
        scored_df, ["doc_id"], descending_score_order("score", "term"), limit
    )
    with temporary_settings(documents.sparkSession, _SMALL_SPLIT_SETTINGS):
        return materialize_to_parquet(
            ranked_df.select(
                "doc_id", "position", "term", "term_count", "document_count", "score"
            )
        )
