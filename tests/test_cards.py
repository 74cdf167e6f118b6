import json
import random
from collections import Counter
from itertools import permutations

import pytest

from millrace.cards import duckdb_sql as sql
from millrace.cards import queries
from millrace.cards.catalog import load_catalog, read_dump
from millrace.cards.duels import decide_duels, compute_duel_standings
from millrace.session import temporary_settings
from tests.support import assert_matches_sql, assert_rows_equal, make_df


def make_card_json(attack, health, **fields):
    return json.dumps({"artist": "", "attack": attack, "health": health, **fields})


def make_card_dump_df(spark, stats):
    return make_df(
        spark,
        [(i, make_card_json(*pair)) for i, pair in enumerate(stats)],
        "line_no bigint, line string",
    )


def simulate_duel(left, right):
    """Simulate a duel turn by turn and return "Left", "Right" or "Draw"."""
    health = {"Left": left[1], "Right": right[1]}
    if min(health.values()) <= 0:
        return "Right"
    for _ in range(100):
        for attacker, target, attack in (
            ("Left", "Right", left[0]),
            ("Right", "Left", right[0]),
        ):
            health[target] -= attack
            if health[target] <= 0:
                return attacker
    return "Draw"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.card_column_profile, sql.COLUMN_PROFILE),
        (queries.card_class_rarity, sql.CLASS_RARITY),
        (queries.card_duel_standings, sql.CATALOGUE_STANDINGS),
        (queries.card_set_standings, sql.SET_STANDINGS),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    # The truncated lines and wrong field types are intentional.
    (tmp_path / "a.jsonl").write_text(
        "\n".join(
            [
                make_card_json(2, 5, rarity="EPIC"),
                "",
                make_card_json(1, 1)[:-1],
                make_card_json(1.0, 1),
            ]
        )
    )
    (tmp_path / "b.jsonl").write_text(
        "\n".join(
            [
                make_card_json(0, 5, rarity="epic", name=3),
                *["[]"] * 90,
                make_card_json(-2, 5, name="x"),
            ]
        )
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        catalog_df = load_catalog(read_dump(spark, str(tmp_path)))
    expected = [(1, None, 4, 3), (5, None, 0, -1), (96, "x", 0, -2)]
    assert_rows_equal(
        catalog_df.select("line_no", "name", "rarity_int", "self_kill_attacks"),
        expected,
    )


def test_standings_and_matchups_match_brute_force_simulation(any_scale):
    rng = random.Random(2)
    stats = [(rng.randint(-1, 5), rng.randint(-1, 9)) for _ in range(45)]
    winners = {
        (a, b): simulate_duel(stats[a], stats[b])
        for a, b in permutations(range(len(stats)), 2)
    }
    matchups_df = make_df(
        any_scale, winners, "left_line_no bigint, right_line_no bigint"
    )
    outcomes_df = decide_duels(make_card_dump_df(any_scale, stats), matchups_df).drop(
        "left_name", "right_name"
    )
    assert_rows_equal(
        outcomes_df, [(*pair, winner) for pair, winner in winners.items()]
    )

    outcome_counts = [Counter() for _ in stats]
    for pair, winner in winners.items():
        for index, side in zip(pair, ("Left", "Right"), strict=True):
            outcome_counts[index][winner if winner in (side, "Draw") else "Loss"] += 1
    wins = [counts["Left"] + counts["Right"] for counts in outcome_counts]
    expected = [
        (
            i,
            counts["Left"],
            counts["Right"],
            counts["Draw"],
            counts["Loss"],
            1 + sum(other > wins[i] for other in wins),
        )
        for i, counts in enumerate(outcome_counts)
    ]
    assert_rows_equal(
        compute_duel_standings(make_card_dump_df(any_scale, stats)), expected
    )


def test_max_bigint_stats_do_not_overflow(spark):
    standings_df = compute_duel_standings(
        make_card_dump_df(spark, [(2**63 - 1, 2**63 - 1), (1, 2**63 - 1)])
    )
    assert_rows_equal(standings_df, [(0, 1, 1, 0, 0, 1), (1, 0, 0, 0, 2, 2)])
