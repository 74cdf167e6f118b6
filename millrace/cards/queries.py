"""Queries that run the card jobs on the `cards` dataset in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.cards.catalog import summarize_rarity_by_class, parse_cards
from millrace.cards.duels import compute_duel_standings
from millrace.operators.profiling import column_profile
from millrace.sources.files import read_repartitioned


def card_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null and distinct counts for each field of the valid cards."""
    return column_profile(
        parse_cards(read_repartitioned(spark, data_dir, "cards")).drop("line_no")
    )


def card_class_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card count and mean rarity rank per class."""
    return summarize_rarity_by_class(read_repartitioned(spark, data_dir, "cards"))


def card_duel_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duel standings across the whole catalog."""
    return compute_duel_standings(read_repartitioned(spark, data_dir, "cards"))


def card_set_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duel standings within each card set."""
    return compute_duel_standings(
        read_repartitioned(spark, data_dir, "cards"), per_set=True
    )
