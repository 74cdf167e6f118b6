"""Corpus pipeline from raw documents to token ids: quality filtering, deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` datasets. Every stage
except the last preserves its input columns, regardless of their names. Null, empty and long texts are handled as
documented by each operator, and empty input produces empty output. Filtering stages remove documents by `doc_id`, so
rows that share an id are kept or dropped together, and rows with a null id are kept.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe, decontamination, lines, resampling, simhash
from millrace.llm.documents import exclude_documents
from millrace.llm.vocabulary import read_ranks
from millrace.plans.lineage import materialize_to_parquet
from millrace.plans.shaping import repartition_small_scan
from millrace.sources.files import read_dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using importance resampling that targets well-written, harmless text."""
    selection_df = resampling.select_by_quality(
        repartition_small_scan(docs), read_dataset(spark, sf_dir, "labels")
    )
    return exclude_documents(docs, selection_df.filter(~F.col("selected")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line windows and update `n_chars`. Documents that become empty are dropped."""
    deduplicated_df = lines.remove_repeated_lines(
        repartition_small_scan(docs).select(
            "doc_id", "text", F.struct("*").alias("row")
        )
    )
    is_changed = F.size("removed_spans") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        deduplicated_df.filter(
            ~is_changed | (lines.trim_whitespace(F.col("text")) != "")
        )
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group: the document with the smallest id, even if its row is duplicated."""
    return simhash.deduplicate_by_group(
        docs,
        simhash.near_duplicate_groups(
            repartition_small_scan(docs), shingle_words=3, max_distance=2
        ),
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    return exclude_documents(
        docs,
        decontamination.find_benchmark_items(
            repartition_small_scan(docs), read_dataset(spark, sf_dir, "benchmark")
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids` and `n_tokens`, and the SHA-256 of the decoded text."""
    return bpe.round_trip(repartition_small_scan(docs), read_ranks()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
