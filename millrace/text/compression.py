"""How far texts compress under an optimal prefix code and under dictionary coding."""

import heapq
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bits that ratios assume for an uncompressed symbol and for a dictionary code.
UNCOMPRESSED_SYMBOL_BITS = 8
LZW_CODE_BITS = 12


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def build_huffman_code(frequencies: Sequence[int]) -> list[str]:
    """Huffman's code for symbols of these frequencies. A lone symbol gets one bit."""
    symbols = len(frequencies)
    waiting = [(frequency, node) for node, frequency in enumerate(frequencies)]
    heapq.heapify(waiting)
    merges = []
    while len(waiting) > 1:
        (first_weight, first), (second_weight, second) = heapq.heappop(
            waiting
        ), heapq.heappop(waiting)
        heapq.heappush(waiting, (first_weight + second_weight, symbols + len(merges)))
        merges.append((first, second))
    codes = [""] * (symbols + len(merges))
    for first, second in reversed(merges):
        stem = codes.pop()
        codes[first], codes[second] = stem + "0", stem + "1"
    return [code or "0" for code in codes]


def huffman_bits(text: str) -> int:
    frequencies = np.unique(_code_points(text), return_counts=True)[1].tolist()
    return sum(
        count * len(code)
        for count, code in zip(
            frequencies, build_huffman_code(frequencies), strict=True
        )
    )


def lzw_codes(data: bytes) -> int:
    """The number of codes that LZW emits with an unbounded dictionary: one per phrase it learns, and a last."""
    if not data:
        return 0
    learned: dict[int, int] = {}
    phrase = data[0]
    for byte in data[1:]:
        longer = phrase << 8 | byte
        phrase = learned.get(longer)
        if phrase is None:
            learned[longer] = 256 + len(learned)
            phrase = byte
    return len(learned) + 1


def count_characters(documents: DataFrame) -> DataFrame:
    """The occurrences of every Unicode code point. Tasks count their own texts, without a row per character."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(sys.maxunicode + 1, np.int64)
        for batch in batches:
            for text in batch["text"].drop_null():
                counts = np.bincount(_code_points(text.as_py()))
                totals[: len(counts)] += counts
        seen = np.flatnonzero(totals)
        yield pa.record_batch(
            {"code_point": seen.astype(np.int32), "frequency": totals[seen]}
        )

    partials = documents.select("text").mapInArrow(
        count, "code_point int, frequency bigint"
    )
    return partials.groupBy("code_point").agg(F.sum("frequency").alias("frequency"))


def build_corpus_huffman_code(documents: DataFrame) -> DataFrame:
    """An optimal prefix code for the corpus's characters, with the encoded size and compression ratio.

    The code is built in one task from the counts, of which Unicode allows about a million at most.
    """

    def build(alphabet: pd.DataFrame) -> pd.DataFrame:
        alphabet = alphabet.sort_values("code_point")
        alphabet["code"] = build_huffman_code(alphabet["frequency"].tolist())
        bits = int((alphabet["frequency"] * alphabet["code"].str.len()).sum())
        return alphabet.assign(
            total_bits=bits,
            compression_ratio=UNCOMPRESSED_SYMBOL_BITS
            * int(alphabet["frequency"].sum())
            / bits,
        )

    schema = "code_point int, frequency bigint, code string, total_bits bigint, compression_ratio double"
    return count_characters(documents).groupBy().applyInPandas(build, schema)


def compute_compression_ratios(documents: DataFrame) -> DataFrame:
    """Each document's size and ratio under its own prefix code and under LZW on its UTF-8 bytes."""

    @F.pandas_udf("huffman_bits bigint, lzw_codes bigint")
    def measure(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        return pd.DataFrame(
            {
                "huffman_bits": texts.map(huffman_bits),
                "lzw_codes": texts.map(str.encode).map(lzw_codes),
            }
        )

    bits = F.col("sizes.huffman_bits")
    codes = F.col("sizes.lzw_codes")
    return documents.withColumn("sizes", measure("text")).select(
        "doc_id",
        bits,
        F.try_divide(float(UNCOMPRESSED_SYMBOL_BITS) * F.length("text"), bits).alias(
            "huffman_ratio"
        ),
        codes,
        F.try_divide(
            float(UNCOMPRESSED_SYMBOL_BITS) * F.octet_length("text"),
            LZW_CODE_BITS * codes,
        ).alias("lzw_ratio"),
    )
