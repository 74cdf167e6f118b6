"""Synthetic text and helpers for testing the training-data operators."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "block",
    "shard",
    "key",
    "count",
    "label",
    "fingerprint",
    "component_id",
    "text_hash",
    "spans",
    "lines",
    "wanted",
    "selected",
    "digest",
    "record_id",
    "host",
    "path",
    "features",
    "partition",
    "root",
    "offset",
    "listed_id",
    "token_ids",
    "item_id",
    "with.dot",
)


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate `num_words` random lowercase words, determined by `seed`."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))


def with_conflicting_columns(table: DataFrame) -> DataFrame:
    return table.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in table.columns
        }
    )


def final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]
