"""Read and clean a JSON Lines dump of cards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import json
from millrace.functions.numbers import ceil_quotient
from millrace.functions.rules import recode
from millrace.plans.shaping import with_columns_no_pushdown
from millrace.sources.files import with_scan_row_numbers

# Maps each card field to the JSON extractor for its type.
CARD_SCHEMA = {
    "id": json.string,
    "name": json.string,
    "set": json.string,
    "type": json.string,
    "cardClass": json.string,
    "rarity": json.string,
    "artist": json.string,
    "text": json.string,
    "cost": json.integer,
    "attack": json.integer,
    "health": json.integer,
    "mechanics": json.string_array,
}
REQUIRED_FIELDS = ["artist", "attack", "health"]

# Ordinal encoding of rarity, from most common to rarest.
RARITY_RANKS = {"FREE": 1, "COMMON": 2, "RARE": 3, "EPIC": 4, "LEGENDARY": 5}


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump as text lines, with a 1-based `line_no` that runs across files in file name order."""
    return with_scan_row_numbers(spark.read.text(path), "line_no").select(
        "line_no", F.col("value").alias("line")
    )


def parse_cards(dump: DataFrame) -> DataFrame:
    """Parse a dump using the card schema, dropping cards with a null `artist`, `attack` or `health`."""
    parsed = with_columns_no_pushdown(dump, card=json.parse(F.col("line")))
    fields = (
        extract(F.col("card"), name).alias(name)
        for name, extract in CARD_SCHEMA.items()
    )
    return parsed.select("line_no", *fields).dropna(subset=REQUIRED_FIELDS)


def rarity_rank(rarity: Column) -> Column:
    return recode(rarity, RARITY_RANKS, 0)


def load_catalog(dump: DataFrame) -> DataFrame:
    """Return valid cards with their rarity rank and the number of attacks each needs to destroy itself.

    The line number serves as the row ID because, unlike a generated ID, it is stable across runs.
    """
    self_kill_attacks = F.when(F.col("attack") == 0, -1).otherwise(
        ceil_quotient(F.col("health"), F.col("attack"))
    )
    return parse_cards(dump).select(
        "line_no",
        F.col("line_no").alias("unique_id"),
        "name",
        F.col("cardClass").alias("card_class"),
        "attack",
        "health",
        rarity_rank(F.col("rarity")).alias("rarity_int"),
        self_kill_attacks.alias("self_kill_attacks"),
    )


def summarize_rarity_by_class(dump: DataFrame) -> DataFrame:
    """Return the count and mean rarity rank of valid cards per class."""
    return (
        parse_cards(dump)
        .groupBy(F.col("cardClass").alias("card_class"))
        .agg(
            F.count("*").alias("card_count"),
            F.avg(rarity_rank(F.col("rarity"))).alias("average_rarity"),
        )
    )
