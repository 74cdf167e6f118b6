"""Corpus-wide deduplication of consecutive lines, using only built-in column functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.plans.lineage import materialize

# Composite key that identifies a document even when ids are null or duplicated.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
# Two independent 64-bit hashes, so that trillions of windows do not collide.
_WINDOW_KEYS = ["low", "high"]

_WHITE_SPACE = " \t\n\v\f\r"


def trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE_SPACE))


def _hash_lines(text: Column) -> Column:
    """Return the line number and hashes of each non-blank line."""
    numbered_lines = F.transform(
        F.split(text, "\n"),
        lambda line, index: F.struct(
            index.alias("number"), trim_whitespace(line).alias("text")
        ),
    )
    return F.transform(
        F.filter(numbered_lines, lambda line: line.text != ""),
        lambda line: F.struct(
            line.number.alias("number"),
            F.xxhash64(line.text).alias("low"),
            F.xxhash64(F.lit(1), line.text).alias("high"),
        ),
    )


def _build_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per sliding window of lines, with its hashes and its `first` and `last` line numbers."""
    num_windows = F.greatest(F.size("lines") - window_lines + 1, F.lit(0))
    line_cols = [f"line_{offset}" for offset in range(window_lines)]
    shifted_lines = [
        F.slice("lines", start, num_windows).alias(name)
        for start, name in enumerate(line_cols, 1)
    ]
    return (
        texts.select(*_DOCUMENT_KEYS, _hash_lines(F.col("text")).alias("lines"))
        .select(*_DOCUMENT_KEYS, F.inline(F.arrays_zip(*shifted_lines)))
        .select(
            *_DOCUMENT_KEYS,
            F.col(line_cols[0]).number.alias("first"),
            F.col(line_cols[-1]).number.alias("last"),
            *(
                F.xxhash64(*(F.col(name)[key] for name in line_cols)).alias(key)
                for key in _WINDOW_KEYS
            ),
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    position_cols = [*_DOCUMENT_KEYS, "first"]
    earliest_cols = [f"earliest_{name}" for name in position_cols]
    duplicates = (
        windows.groupBy(*_WINDOW_KEYS)
        .agg(
            F.min(F.struct(*position_cols)).alias("earliest"),
            F.count("*").alias("occurrences"),
        )
        .filter(F.col("occurrences") > 1)
        .select(*_WINDOW_KEYS, "earliest.*")
        .toDF(*_WINDOW_KEYS, *earliest_cols)
    )
    return lookup_join(windows, duplicates, _WINDOW_KEYS, "inner").filter(
        F.array(*position_cols) != F.array(*earliest_cols)
    )


def _merge_windows(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into spans. The input must be sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right["first"] > left["last"] + 1, F.lit(True))

    span_starts = F.filter(
        windows, lambda window, index: has_gap(F.get(windows, index - 1), window)
    )
    span_ends = F.filter(
        windows, lambda window, index: has_gap(window, F.get(windows, index + 1))
    )
    return F.zip_with(
        span_starts,
        span_ends,
        lambda start, end: F.struct(
            start["first"].alias("first"), end["last"].alias("last")
        ),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        prev_ends = F.array_prepend(spans["last"], -1)
        next_starts = F.array_append(spans["first"], F.size(lines))
        gaps = F.zip_with(
            prev_ends,
            next_starts,
            lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
        )
        return F.array_join(F.flatten(gaps), "\n")

    # Pass the lines as a lambda argument so the text is split once rather than once per span.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line covered by a window of `window_lines` lines that occurred earlier in the corpus.

    Occurrences are ordered by document id, then line number. Lines are trimmed before comparison. Blank lines are
    skipped when building windows, but are removed if they fall inside a duplicate window.

    Returns all rows and columns, with the duplicate lines removed from `text`. `removed_spans` lists the zero-based
    `first` and `last` line numbers of each removed span, and overwrites any existing column of that name. Null texts
    and texts shorter than one window are unchanged; a text with all its lines removed becomes empty. Null ids sort
    first, and texts that share an id are ordered by hash. Rows with the same id and text are treated as one document
    and get the same result.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    text = F.col("text").cast("string")
    key_cols = [F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_hash")]
    windows = materialize(
        _build_line_windows(documents.select(*key_cols, text), window_lines)
    )
    duplicate_spans = (
        _find_duplicate_windows(windows)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("windows"))
        .select(*_DOCUMENT_KEYS, _merge_windows(F.col("windows")).alias("spans"))
    )

    joined = lookup_join(
        documents.select(*key_cols, F.struct("*").alias("row")),
        duplicate_spans,
        _DOCUMENT_KEYS,
    )
    text = F.col("row.text").cast("string")
    spans = F.col("spans")
    deduplicated_text = F.when(spans.isNull(), text).otherwise(
        _remove_spans(text, spans)
    )
    row = (
        F.col("row")
        .withField("text", deduplicated_text)
        .withField("removed_spans", F.coalesce(spans, F.array()))
    )
    return joined.select(row.alias("row")).select("row.*")
