"""Evaluate duels in which two cards attack in turn, left first, until one runs out of health."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.cards.catalog import parse_cards
from millrace.functions.numbers import ceil_quotient
from millrace.operators.blocks import summarize_against
from millrace.operators.joins import lookup_join, size_aware_join
from millrace.operators.ordering import running_sums
from millrace.plans.lineage import materialize

_OUTCOMES = {"left_wins": "Left", "right_wins": "Right", "stalemates": "Draw"}
_INT64_MAX = np.iinfo(np.int64).max


def winner(left: Column, right: Column) -> Column:
    """Return 'Left', 'Right' or 'Draw' for a duel between two structs with `attack` and `health` fields.

    The card that needs fewer hits wins, with ties going to the left card. If either starts with
    health <= 0, the right card wins. Otherwise, if neither can deal damage, the duel is a draw.
    """
    left_hits = ceil_quotient(right["health"], left["attack"])
    right_hits = ceil_quotient(left["health"], right["attack"])
    return (
        F.when((left["health"] <= 0) | (right["health"] <= 0), "Right")
        .when((left["attack"] <= 0) & (right["attack"] <= 0), "Draw")
        .when(
            (left["attack"] > 0) & ((right["attack"] <= 0) | (left_hits <= right_hits)),
            "Left",
        )
        .otherwise("Right")
    )


def decide_duels(dump: DataFrame, matchups: DataFrame) -> DataFrame:
    """Add the card names and `winner` to matchups keyed by `left_line_no` and `right_line_no`."""
    cards = materialize(
        parse_cards(dump).select(
            "line_no", F.struct("name", "attack", "health").alias("card")
        )
    )
    duels = matchups
    for side in ("left", "right"):
        duels = size_aware_join(
            duels, cards.toDF(f"{side}_line_no", side), [f"{side}_line_no"], "inner"
        )
    return duels.select(
        *matchups.columns,
        F.col("left.name").alias("left_name"),
        F.col("right.name").alias("right_name"),
        winner(F.col("left"), F.col("right")).alias("winner"),
    )


def _count_outcomes(profiles: pa.Table, rivals: pa.Table) -> pa.Table:
    """Count left wins, right wins and draws against `rivals` for each (attack, health) profile.

    A card survives a fixed number of hits from rivals with the same attack value, so it beats exactly those
    whose health is at most the damage it deals in that time. Counting them takes one binary search and a
    lookup in their cumulative counts.
    """
    attack = profiles["attack"].to_numpy()
    health = profiles["health"].to_numpy()
    rivals = rivals.sort_by([("attack", "ascending"), ("health", "ascending")])
    rival_attack, rival_health, card_counts = (
        rivals[name].to_numpy() for name in ("attack", "health", "cards")
    )
    no_health_count = card_counts[rival_health <= 0].sum()
    no_attack_count = card_counts[(rival_health > 0) & (rival_attack <= 0)].sum()

    can_attack = (rival_health > 0) & (rival_attack > 0)
    attacks, offsets = np.unique(rival_attack[can_attack], return_index=True)
    groups = zip(
        attacks,
        np.split(rival_health[can_attack], offsets[1:]),
        np.split(card_counts[can_attack], offsets[1:]),
    )
    damage = np.maximum(attack, 1)
    win_counts = np.full((2, len(attack)), no_attack_count)
    for group_attack, healths, counts in groups:
        hits_as_right = (np.maximum(health, 1) - 1) // group_attack
        hits = np.stack([hits_as_right + 1, hits_as_right])
        total_damage = np.where(hits > _INT64_MAX // damage, _INT64_MAX, hits * damage)
        win_counts += np.concatenate([[0], counts.cumsum()])[
            np.searchsorted(healths, total_damage, side="right")
        ]

    wins_as_left, wins_as_right = np.where((health > 0) & (attack > 0), win_counts, 0)
    outcomes = {
        "left_wins": wins_as_left,
        "right_wins": np.where(
            health > 0, no_health_count + wins_as_right, card_counts.sum()
        ),
        "stalemates": np.where((health > 0) & (attack <= 0), no_attack_count, 0),
    }
    return pa.table(
        {**{name: profiles[name] for name in profiles.column_names}, **outcomes}
    )


def compute_duel_standings(dump: DataFrame, per_set: bool = False) -> DataFrame:
    """Compute each card's wins, draws, losses and rank by wins in a double round-robin.

    Each card plays every other card once from each side. With `per_set`, it only plays cards in its own set.
    To avoid generating card pairs, cards are aggregated to counts per (attack, health) and outcomes are
    derived from cumulative sums.
    """
    group_keys = ["card_set"] if per_set else []
    profile_keys = [*group_keys, "attack", "health"]
    cards = materialize(
        parse_cards(dump)
        .withColumnRenamed("set", "card_set")
        .select("line_no", *profile_keys)
        .dropna()
    )
    profiles = materialize(
        cards.groupBy(*profile_keys).agg(F.count("*").alias("cards"))
    )

    card_stats = F.struct("attack", "health")
    schema = ", ".join(
        [profiles.schema.toDDL(), *(f"{name} bigint" for name in _OUTCOMES)]
    )
    outcomes = materialize(
        summarize_against(profiles, profiles, _count_outcomes, schema, group_keys)
        .groupBy(*profile_keys, "cards")
        .agg(
            *(
                (
                    F.sum(name)
                    - (winner(card_stats, card_stats) == outcome).cast("int")
                ).alias(name)
                for name, outcome in _OUTCOMES.items()
            )
        )
        .withColumn("wins", F.col("left_wins") + F.col("right_wins"))
    )
    tie_counts = outcomes.groupBy(*group_keys, "wins").agg(F.sum("cards").alias("tied"))
    standings = running_sums(
        tie_counts, group_keys, [F.desc("wins")], placed=F.col("tied")
    ).select(
        *group_keys,
        "wins",
        (F.col("placed") - F.col("tied") + 1).alias("standing"),
        (2 * (F.col("placed_overall") - 1)).alias("duels"),
    )
    draws = 2 * F.col("stalemates")
    return lookup_join(
        size_aware_join(cards, outcomes, profile_keys), standings, [*group_keys, "wins"]
    ).select(
        "line_no",
        *group_keys,
        "left_wins",
        "right_wins",
        draws.alias("draws"),
        (F.col("duels") - F.col("wins") - draws).alias("losses"),
        "standing",
    )
