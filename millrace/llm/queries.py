"""Queries that run the training-data operators with production settings on a directory of Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    backoff,
    bpe,
    decontamination,
    lines,
    neighbours,
    resampling,
    simhash,
    warc,
)
from millrace.llm.vocabulary import read_ranks
from millrace.plans.lineage import scratch_path
from millrace.sources.files import read_dataset, read_repartitioned


def document_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return backoff.backoff_scores(read_repartitioned(spark, data_dir, "documents"))


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_repartitioned(spark, data_dir, "documents"),
        shingle_words=3,
        max_distance=2,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read back each page's record with revisits resolved."""
    path = scratch_path(spark, "archives")
    warc.write_archives(
        read_repartitioned(spark, data_dir, "pages").withColumn(
            "payload", F.col("html")
        ),
        path,
    )
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": warc.payload_digest(F.col("payload")),
    }
    records = (
        warc.read_archives(spark, path)
        .withColumns(payload_cols)
        .drop("payload", "url", "captured_at")
    )
    return warc.resolve_revisits(records, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen three-line windows removed, along with the removed spans."""
    return lines.remove_repeated_lines(
        read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(
        read_repartitioned(spark, data_dir, "documents"), read_ranks()
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, returning one row per document and matched item."""
    documents = read_repartitioned(spark, data_dir, "documents")
    return decontamination.find_benchmark_items(
        documents, read_dataset(spark, data_dir, "benchmark")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    embeddings = read_dataset(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 20 == 0),
        k=20,
    )


def document_quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is selected as high quality and non-toxic."""
    documents = read_repartitioned(spark, data_dir, "documents")
    return resampling.select_by_quality(
        documents, read_dataset(spark, data_dir, "labels")
    )
