"""Queries that run the text jobs on a directory's `books`, `lexicon` and `documents` datasets."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.lineage import scratch_path
from millrace.sources.files import read_dataset, read_repartitioned
from millrace.text.books import compute_chapter_tfidf, extract_hero_verbs
from millrace.text.compression import (
    compute_compression_ratios,
    build_corpus_huffman_code,
)
from millrace.text.terms import count_words, top_tfidf_terms


def book_chapter_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words by TF-IDF for each chapter."""
    return compute_chapter_tfidf(
        read_dataset(spark, data_dir, "books"), read_dataset(spark, data_dir, "lexicon")
    )


def book_hero_verbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent verbs in sentences that mention each book's hero."""
    books = read_dataset(spark, data_dir, "books")
    lexicon = read_dataset(spark, data_dir, "lexicon")
    return extract_hero_verbs(books, lexicon, scratch_path(spark, "verb-report"))


def document_tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms by TF-IDF for each document."""
    return top_tfidf_terms(read_dataset(spark, data_dir, "documents"))


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and the corpus total."""
    return count_words(read_repartitioned(spark, data_dir, "documents"))


def corpus_prefix_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Huffman code for the characters of all documents."""
    return build_corpus_huffman_code(read_repartitioned(spark, data_dir, "documents"))


def document_compression_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Huffman and LZW compression ratios for each document."""
    return compute_compression_ratios(read_repartitioned(spark, data_dir, "documents"))
