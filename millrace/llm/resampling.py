"""Selection of documents that resemble a target distribution, by importance resampling (Xie et al., 2023).

Two generative bag-of-n-grams models are fitted on hashed unigram and bigram counts: one on the target documents and
one on the whole corpus. A document's importance weight is its likelihood ratio under the two. Adding Gumbel noise to
the log weights and keeping the top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    Batches,
    iter_rows,
    pack,
    iter_strings,
    iter_text_blocks,
    unpack,
)
from millrace.llm.documents import id_and_text, keep_documents, exclude_documents
from millrace.llm.words import mix64, split_words
from millrace.operators.joins import broadcast_if_small
from millrace.operators.ordering import running_sums
from millrace.plans.lineage import materialize, materialize_to_parquet

_REPEATED_NGRAM_SIZE = 4
_UNIFORM_BITS = 52

# Likelihood ratios are comparable only at equal length, so longer texts are normalised to this many words.
_EXAMPLE_WORDS = 256

# Per-task bucket counts are split into this many slices for aggregation.
_NUM_SLICES = 64

# Each bucket has a separate count for each of the three label classes.
_LABEL_CLASSES = _UNLABELLED, _WANTED, _UNWANTED = range(3)

# With `corroborate`, expected counts are capped at this many standard deviations above the labelled-sample estimate.
_SAMPLING_DEVIATIONS = 2


class Target(NamedTuple):
    """The target documents, marked true in `labels` (`doc_id`, `wanted`), and the smoothing settings for their model.

    The target model differs from the corpus model only in buckets whose count deviates by at least `significance`
    standard deviations and whose absolute log ratio is at least `least_log_ratio`. Raise the latter when only a few
    words distinguish the target, since small differences across all other words would outweigh them.

    With `stem_letters`, each word's prefix of that length is counted as an extra feature. This pools the counts of a
    rare word's forms, which are individually too infrequent to be significant.

    Set `corroborate` when the labels are a sample of the corpus that includes negative examples. Each bucket's
    expected count is then capped using the estimate from that sample. Without the cap, a heavily duplicated text with
    no labelled copies is penalised merely for being unlabelled.

    Log weights are divided by `temperature` before sampling. Below 1, fewer documents with minor defects are
    selected through noise.
    """

    labels: DataFrame
    significance: float = 4.0
    least_log_ratio: float = 0.0
    stem_letters: int | None = None
    corroborate: bool = False
    temperature: float = 1.0


class _Features(NamedTuple):
    """The document index and hash bucket of each n-gram in a block, and the word count of each document."""

    owners: np.ndarray
    buckets: np.ndarray
    n_words: np.ndarray


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * (buckets - 1) >> 32).view(np.int64) + 1


def _extract_features(
    texts: pa.ChunkedArray, buckets: int, stem_letters: int | None
) -> _Features:
    """Hash all unigrams and bigrams, preserving case and symbols, plus case-folded stems if `stem_letters` is set.

    A bag of n-grams cannot detect repetition within a text, so n-grams that end a repeated phrase are all mapped
    to bucket 0.
    """
    words = split_words(iter_strings(texts), symbols=True)
    doc_idx = words.owners()
    unigrams, bigrams, *_, phrases = words.ngrams(_REPEATED_NGRAM_SIZE)
    phrases = mix64(phrases) + doc_idx.view(np.uint64)
    order = np.argsort(phrases)
    features = _hash_to_bucket(np.stack([unigrams, bigrams]), buckets)
    features[:, order[1:][np.diff(phrases[order]) == 0]] = 0
    doc_idx = np.tile(doc_idx, 2)
    features = features.ravel()
    if stem_letters:
        stems = split_words(
            map(str.casefold, iter_strings(texts)), stem_letters=stem_letters
        )
        doc_idx = np.concatenate([doc_idx, stems.owners()])
        # Rehash stems so they do not collide with short words that have the same spelling.
        features = np.concatenate(
            [features, _hash_to_bucket(mix64(stems.hashes), buckets)]
        )
    return _Features(doc_idx, features, words.lengths)


def _encode_labels(block: pa.Table) -> np.ndarray:
    return (
        pc.if_else(block["wanted"], _WANTED, _UNWANTED)
        .fill_null(_UNLABELLED)
        .to_numpy()
    )


def _count_features(
    batches: Batches, buckets: int, stem_letters: int | None
) -> Batches:
    counts = np.zeros(len(_LABEL_CLASSES) * buckets, np.int64)
    for block in iter_text_blocks(batches):
        doc_idx, features, _ = _extract_features(block["text"], buckets, stem_letters)
        np.add.at(
            counts, len(_LABEL_CLASSES) * features + _encode_labels(block)[doc_idx], 1
        )
    if counts.any():
        packed = [pack(part) for part in np.array_split(counts, _NUM_SLICES)]
        yield pa.record_batch({"slice": np.arange(_NUM_SLICES), "counts": packed})


def _add_counts(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
    total = sum(unpack(row["counts"]) for row in iter_rows(batches))
    yield pa.record_batch({"slice": [key[0].as_py()], "counts": [pack(total)]})


def _fit_models(texts: DataFrame, buckets: int, stem_letters: int | None) -> np.ndarray:
    """Return a matrix of feature counts with one row per bucket and one column per label class."""
    schema = "slice bigint, counts binary"
    partials = texts.mapInArrow(
        partial(_count_features, buckets=buckets, stem_letters=stem_letters), schema
    )
    counts = np.zeros(len(_LABEL_CLASSES) * buckets, np.int64)
    slices = np.array_split(counts, _NUM_SLICES)
    for index, total in materialize_to_parquet(
        partials.groupBy("slice").applyInArrow(_add_counts, schema)
    ).collect():
        slices[index][:] = unpack(total)
    return counts.reshape(buckets, len(_LABEL_CLASSES))


def _log_ratios(
    found: np.ndarray, expected: np.ndarray, significance: float, least_log_ratio: float
) -> np.ndarray:
    """Compute add-one smoothed log count ratios, zeroing those that are small or insignificant by Poisson deviance."""
    log_ratios = np.log((found + 1) / (expected + 1))
    deviances = 2 * ((found + 1) * log_ratios - found + expected)
    return np.where(
        (deviances >= significance**2) & (np.abs(log_ratios) >= least_log_ratio),
        log_ratios,
        0,
    )


def _compute_log_weights(
    batches: Batches,
    models: Broadcast,
    log_ratios: Callable[[np.ndarray, np.ndarray], np.ndarray],
    stem_letters: int | None,
    corroborate: bool,
) -> Batches:
    counts = models.value
    buckets = len(counts)
    totals = np.array([counts[:, label].sum() for label in _LABEL_CLASSES])
    for block in iter_text_blocks(batches):
        doc_idx, features, n_words = _extract_features(
            block["text"], buckets, stem_letters
        )
        is_target = _encode_labels(block) == _WANTED
        n_features = np.bincount(doc_idx, minlength=block.num_rows)
        target_total = totals[_WANTED] - n_features * is_target
        fraction_of_corpus = target_total / np.maximum(totals.sum() - n_features, 1)
        fraction_of_labelled = target_total / np.maximum(
            target_total + totals[_UNWANTED], 1
        )
        pairs, term_counts = np.unique(
            features * block.num_rows + doc_idx, return_counts=True
        )
        features, doc_idx = np.divmod(pairs, block.num_rows)
        unlabelled, positive, negative = counts.take(features, axis=0).T
        observed = positive - term_counts * is_target[doc_idx]
        expected = (
            unlabelled + positive + negative - term_counts
        ) * fraction_of_corpus[doc_idx]
        if corroborate:
            sample_estimate = (observed + negative) * fraction_of_labelled[doc_idx]
            expected = np.minimum(
                expected,
                sample_estimate + _SAMPLING_DEVIATIONS * np.sqrt(sample_estimate + 1),
            )
        log_weights = np.bincount(
            doc_idx, term_counts * log_ratios(observed, expected), block.num_rows
        )
        log_weights = log_weights / np.maximum(n_words / _EXAMPLE_WORDS, 1)
        yield from block.drop_columns("text").append_column(
            "log_weight", pa.array(log_weights)
        ).to_batches()


def importance_weights(
    documents: DataFrame, target: Target, buckets: int = 1 << 20
) -> DataFrame:
    """Return `doc_id`, its label `wanted`, and `log_weight`: the target-to-corpus log likelihood ratio.

    Both models are fitted on all their documents, and their size is fixed by `buckets`. Scoring is leave-one-out: a
    document's own counts are excluded, so labelled and unlabelled documents are treated alike.
    """
    labels = (
        target.labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.bool_and("wanted").alias("wanted"))
    )
    texts = id_and_text(documents).join(
        broadcast_if_small(materialize(labels)), "doc_id", "left"
    )
    models = documents.sparkSession.sparkContext.broadcast(
        _fit_models(texts, buckets, target.stem_letters)
    )
    log_ratios = partial(
        _log_ratios,
        significance=target.significance,
        least_log_ratio=target.least_log_ratio,
    )
    compute_weights = partial(
        _compute_log_weights,
        models=models,
        log_ratios=log_ratios,
        stem_letters=target.stem_letters,
        corroborate=target.corroborate,
    )
    return texts.mapInArrow(
        compute_weights, "doc_id bigint, wanted boolean, log_weight double"
    )


def _gumbel_noise(key: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _UNIFORM_BITS) + 0.5
    ) / 2**_UNIFORM_BITS
    return -F.log(-F.log(uniform))


def gumbel_top_k(
    weights: DataFrame,
    k: int | None = None,
    false_negative_cost: int = 4,
    seed: int = 0,
    temperature: float = 1.0,
) -> DataFrame:
    """Mark as `selected` the top `k` rows of `importance_weights`, ranked by log weight / `temperature` + noise.

    `k` defaults to the largest value that minimises the misclassification cost on the labels, where a false positive
    costs 1 and a false negative costs `false_negative_cost`. With no negative labels, this selects every row.
    """
    if temperature <= 0:
        raise ValueError("The temperature must be above 0.")
    sample_key = F.col("log_weight") / temperature + _gumbel_noise(
        F.col("doc_id"), seed
    )
    keyed = materialize_to_parquet(weights.withColumn("sample_key", sample_key))
    gain = (
        F.when(F.col("wanted"), false_negative_cost)
        .when(~F.col("wanted"), -1)
        .otherwise(0)
    )
    ranked = materialize(
        running_sums(
            keyed, [], [F.desc("sample_key"), "doc_id"], draw_no=F.lit(1), gain=gain
        )
    )
    if k is None:
        best_cutoff = ranked.agg(F.max(F.struct("gain", "draw_no"))).first()[0]
        k = best_cutoff.draw_no if best_cutoff and best_cutoff.gain >= 0 else 0
    return ranked.select(
        "doc_id", "log_weight", "sample_key", (F.col("draw_no") <= k).alias("selected")
    )


def resample(
    documents: DataFrame, target: Target, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Weight and sample the documents, returning `doc_id`, `log_weight`, `sample_key` and `selected` for every row.

    Null or empty texts have log weight 0, and long texts are not truncated. The noise depends only on the id and the
    seed, and ties are broken by the smaller id, nulls first. Duplicate rows are counted and sampled separately. Null
    labels are ignored, and conflicting labels resolve to false. Other columns are ignored.
    """
    return gumbel_top_k(
        importance_weights(documents, target),
        k,
        seed=seed,
        temperature=target.temperature,
    )


def resample_sequentially(
    documents: DataFrame, targets: Mapping[str, Target], seed: int = 0
) -> DataFrame:
    """Run one resampling round per named target, each on the documents selected by the previous round.

    Removing the worst documents from the corpus model makes subtler defects detectable. Each document gets the result
    of its last round, with that target's name in `rejected_by` unless it is selected. Rows that share an id are
    rejected together, and rows with a null id are decided by the final round.
    """
    results = []
    for round_num, (name, target) in enumerate(targets.items(), 1):
        sample = resample(documents, target, seed=seed + round_num)
        rejected = sample.filter(~F.col("selected"))
        round_result = keep_documents(sample, rejected).withColumn(
            "selected", F.lit(False)
        )
        if round_num < len(targets):
            documents = exclude_documents(documents, rejected)
        else:
            round_result = round_result.unionByName(exclude_documents(sample, rejected))
        results.append(
            round_result.withColumn("rejected_by", F.when(~F.col("selected"), name))
        )
    return reduce(DataFrame.unionByName, results)


def select_by_quality(documents: DataFrame, ratings: DataFrame) -> DataFrame:
    """Resample for high quality, then for low toxicity, using 0/1 `quality` and `toxic` ratings of some documents."""
    quality_target = Target(
        ratings.select("doc_id", (F.col("quality") == 1).alias("wanted")),
        corroborate=True,
    )
    non_toxic_labels = ratings.select("doc_id", (F.col("toxic") == 0).alias("wanted"))
    non_toxic_target = Target(
        non_toxic_labels,
        least_log_ratio=1.0,
        stem_letters=5,
        corroborate=True,
        temperature=0.25,
    )
    return resample_sequentially(
        documents, {"quality": quality_target, "toxicity": non_toxic_target}
    )
