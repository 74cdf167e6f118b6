"""Registry of the training-data jobs available through `python -m millrace.llm`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.llm import (
    backoff,
    bpe,
    chat,
    decontamination,
    lines,
    neighbours,
    resampling,
    simhash,
    urls,
    warc,
)
from millrace.llm.vocabulary import MULTILINGUAL_RANKS, read_ranks


def tokenize(
    documents: DataFrame,
    ranks_file: str = MULTILINGUAL_RANKS,
    ranks_folder: str | None = None,
) -> DataFrame:
    """Encode `text` as byte-level BPE ids. `ranks_folder` defaults to the TOKENIZER_DIR environment variable."""
    return bpe.encode(documents, read_ranks(ranks_file, ranks_folder))


def detokenize(
    sequences: DataFrame,
    ranks_file: str = MULTILINGUAL_RANKS,
    ranks_folder: str | None = None,
) -> DataFrame:
    """Decode each row's `token_ids` into a binary `decoded` column."""
    return bpe.decode(sequences, read_ranks(ranks_file, ranks_folder))


def format_conversations(
    conversations: DataFrame,
    trained_role: str = "assistant",
    ranks_file: str = MULTILINGUAL_RANKS,
    ranks_folder: str | None = None,
) -> DataFrame:
    """Merge rows of `conv_id`, `turn`, `role` and `text` into token trees that deduplicate shared prefixes."""
    return chat.build_prefix_trees(
        conversations, read_ranks(ranks_file, ranks_folder), trained_role
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    partitions: int = 64,
    recall: float = 0.95,
) -> DataFrame:
    """Index rows of `vec_id` and `embedding`, and find each query's `k` nearest neighbours by inner product."""
    return neighbours.search(
        neighbours.build_index(embeddings, partitions), queries, k, recall=recall
    )


def _parse_rule(action: str, url_prefix: str) -> urls.Rule:
    host, slash, path = url_prefix.partition("/")
    return urls.Rule(action, host.lower(), slash + path)


def filter_urls(
    pages: DataFrame,
    labelled: DataFrame,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's `url` by rules, falling back to a tree model trained on rows of `url` and `blocked`.

    A rule is a host with an optional path prefix, such as example.com/ads/.
    """
    rules = [
        *(_parse_rule("allow", site) for site in allow),
        *(_parse_rule("block", site) for site in block),
    ]
    return urls.classify_urls(pages, urls.train_url_model(labelled), rules, threshold)


JOBS = {
    "select-quality": resampling.select_by_quality,
    "dedup-lines": lines.remove_repeated_lines,
    "near-duplicates": simhash.near_duplicate_groups,
    "one-per-group": simhash.deduplicate_by_group,
    "find-benchmark-items": decontamination.find_benchmark_items,
    "score-backoff": backoff.backoff_scores,
    "tokenize": tokenize,
    "detokenize": detokenize,
    "chat-trees": format_conversations,
    "warc-write": warc.write_archives,
    "warc-read": warc.read_archives,
    "warc-resolve": warc.resolve_revisits,
    "neighbours": nearest_neighbours,
    "filter-urls": filter_urls,
}
