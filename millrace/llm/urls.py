"""URL classification by explicit rules, falling back to gradient-boosted trees on lexical features."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import size_aware_join
from millrace.plans.lineage import materialize

# Captures the host, path and query string after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

_SUFFIX_COLUMNS = ("host_suffix", "path_suffix")

# Pseudo-count for smoothing each suffix's block rate towards the overall rate.
_PRIOR_EXAMPLES = 20


class Rule(NamedTuple):
    """An allow or block rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """A URL classifier. `trees` is None if the training data had one class; every URL then scores `blocked_share`."""

    trees: GBTClassificationModel | None
    suffix_statistics: dict[str, DataFrame]
    blocked_share: float


def _parse_urls(urls: DataFrame, passthrough_col: Column) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = urls.select(
        passthrough_col,
        url.alias("url"),
        host.alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    extension = F.lower(F.regexp_extract("path", r"\.(\w{1,8})$", 1))
    return parsed.withColumns(
        {"host_suffix": F.substring_index("host", ".", -1), "path_suffix": extension}
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return _count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a text's characters, in bits."""
    distinct_chars = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probabilities = F.transform(
        distinct_chars,
        lambda char: 1 - F.length(F.replace(text, char)) / F.length(text),
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _lexical_features() -> list[Column]:
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))
    return [
        *(F.length(part) for part in (url, host, path, query)),
        *(_digit_ratio(part) for part in (url, host, path)),
        *(entropy(part) for part in (url, host)),
        _count_matches(path, "[^/]+"),
        _count_matches(host, "[^.]+"),
        _count_matches(host, "-"),
        _count_matches(query, "[^&;]+"),
        _count_matches(url, "[%@]"),
        *(F.length(suffix) for suffix in _SUFFIX_COLUMNS),
    ]


def _with_features(
    parsed: DataFrame, suffix_statistics: dict[str, DataFrame], block_rate: float
) -> DataFrame:
    features = _lexical_features()
    for suffix, statistics in suffix_statistics.items():
        parsed = size_aware_join(parsed, statistics, [suffix])
        n_seen, n_blocked = (
            F.coalesce(f"{suffix}_{name}", F.lit(0)) for name in ("seen", "blocked")
        )
        features += [
            F.log1p(n_seen),
            (n_blocked + _PRIOR_EXAMPLES * block_rate) / (n_seen + _PRIOR_EXAMPLES),
        ]
    return parsed.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    num_trees: int = 12,
    max_depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a URL classifier on `url` and the boolean label `blocked`, dropping rows with a null label.

    Suffix statistics are computed over all labelled rows. The trees are fitted on at most `max_examples` distinct
    rows, sampled by hash, so a heavily duplicated URL does not dominate the training set.
    """
    examples = materialize(
        _parse_urls(labelled, F.col("blocked").cast("int").alias("label")).dropna(
            subset="label"
        )
    )
    block_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    statistics = {
        suffix: materialize(
            examples.groupBy(suffix).agg(
                F.count("*").alias(f"{suffix}_seen"),
                F.sum("label").alias(f"{suffix}_blocked"),
            )
        )
        for suffix in _SUFFIX_COLUMNS
    }
    if block_rate in (0, 1):
        return UrlModel(None, statistics, block_rate)
    sample = (
        examples.distinct()
        .orderBy(F.xxhash64(F.lit(seed), "url"), "url", "label")
        .limit(max_examples)
    )
    sample = _with_features(materialize(sample), statistics, block_rate)
    # GBT samples split points per partition, so a single sorted partition makes training reproducible on any cluster.
    sample = materialize(
        sample.coalesce(1)
        .sortWithinPartitions("url", "label")
        .select("features", "label")
    )
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=seed
    )
    return UrlModel(classifier.fit(sample), statistics, block_rate)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule. Ties prefer the longer host, then block rules."""
    host, path = F.col("host"), F.col("path")
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the model's `block_score` for every row's `url`.

    The longest matching rule determines the verdict. If none matches, a URL is blocked when it scores above
    `threshold`. The host follows the first "://", with A to Z lowercased. A null URL, or one without "://", has an
    empty host and path and falls back to the model. Long URLs are not truncated. Rows are classified independently,
    so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    parsed = _parse_urls(pages, F.col("page_id"))
    if model.trees is None:
        scored = parsed.withColumn("block_score", F.lit(model.blocked_share))
    else:
        predictions = model.trees.transform(
            _with_features(parsed, model.suffix_statistics, model.blocked_share)
        )
        scored = predictions.withColumn(
            "block_score", vector_to_array("probability")[1]
        )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return scored.withColumn("fitting", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        F.col("fitting.name").alias("rule"),
        F.coalesce("fitting.verdict", model_verdict).alias("verdict"),
        "block_score",
    )
