import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from millrace.decisions import duckdb_sql as sql
from millrace.decisions import queries
from millrace.decisions.criteria import Criterion
from millrace.decisions.knapsack import solve_knapsacks
from millrace.decisions.loans import (
    OFFER_HEADERS,
    get_best_offer_per_bank,
    rank_offers,
    read_offer_files,
)
from millrace.decisions.pareto import (
    assign_boxes,
    pareto_front,
    find_candidate_box_pairs,
)
from millrace.decisions.time_budgets import allocate_hours
from millrace.session import temporary_settings
from millrace.settings import BLOCK_ROWS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_dataset_rows,
    make_df,
)

OFFERS_SCHEMA = "offer_id bigint, " + ", ".join(
    f"{name} string" for name in list(OFFER_HEADERS)[1:]
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.loan_offer_pareto_front, sql.PARETO_OPTIMAL_OFFERS),
        (queries.loan_offer_concessions, sql.BEST_OFFER_PER_BANK),
        (queries.loan_offer_epsilon_constraint, sql.CHEAPEST_UNDER_BOUNDS),
        (queries.time_budget_allocation, sql.ALLOCATED_HOURS),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_ranks_valid_offers_and_quarantines_invalid_rows(spark, tmp_path):
    lines = [
        ";".join(OFFER_HEADERS.values()),
        '1;"A;B";5;100;1;1;1;1',
        "2;;4; 100 ;1;3;1;1",
        "3;C;4.0;300;1;2;1;1",
        "4;D;1,5;1;1;1;1;1",
    ]
    (tmp_path / "offers.csv").write_text("\n".join(lines))
    ranked_df = rank_offers(
        read_offer_files(spark, str(tmp_path / "offers.csv")), str(tmp_path / "rejects")
    )
    expected = [
        (3, "C", 1, 1.0, 1.0, 1.0, 1.0, 1.0, 0.5),
        (2, None, 2, 1.0, 0.0, 1.0, 1.0, 1.0, 0.0),
        (1, "A;B", 3, 0.0, 0.0, 1.0, 1.0, 1.0, 1.0),
    ]
    assert_rows_equal(ranked_df, expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejects")).select(
            "offer_id", "interest_rate"
        ),
        [(4, "1,5")],
    )


def test_concession_bounds_are_inclusive_and_exact(any_scale):
    offer_terms = [
        ("0.7", "70", "9"),
        ("0.77", "63", "5"),
        ("0.770001", "999", "0"),
        ("0.7", "62.999999", "1"),
    ]
    offers_df = make_df(
        any_scale,
        [(i, None, *terms, "1", "1", "1") for i, terms in enumerate(offer_terms)],
        OFFERS_SCHEMA,
    )
    assert_rows_equal(
        get_best_offer_per_bank(offers_df),
        [(None, 1, 4, 0.7, 0), (None, 2, 3, 70.0, 0), (None, 3, 2, 5.0, 1)],
    )


def test_allocates_hours_for_distinct_valid_budgets(spark):
    allocations = {
        "concession": (12, 4, 4),
        "epsilon_33_33": (12, 4, 4),
        "epsilon_33_66": (10, 4, 6),
        "epsilon_66_33": (11, 5, 4),
        "epsilon_66_66": (9, 5, 6),
    }
    budgets_df = make_df(spark, [(20,), (20,), (8,), (169,), (None,)], "budget int")
    assert_rows_equal(
        allocate_hours(budgets_df),
        [(20, method, 127, *hours) for method, hours in allocations.items()],
    )


@pytest.mark.parametrize("keep_equal", [True, False])
def test_large_pareto_front_matches_pairwise_comparison(any_scale, keep_equal):
    rng = random.Random(6)
    points = [
        (a, b, a + b + rng.randrange(2))
        for a, b in ((rng.randrange(9), rng.randrange(9) / 2) for _ in range(150))
    ]

    def dominates(other, point):
        return (
            other[0] <= point[0]
            and other[1] <= point[1]
            and other[2] >= point[2]
            and (other != point or not keep_equal)
        )

    expected = [
        (i, *p)
        for i, p in enumerate(points)
        if not any(dominates(q, p) for j, q in enumerate(points) if j != i)
    ]
    options_df = make_df(
        any_scale,
        [(i, *point) for i, point in enumerate(points)],
        "id int, a int, b double, c double",
    )
    assert len(expected) > 20
    assert_rows_equal(
        pareto_front(
            options_df,
            [Criterion("a", False), Criterion("b", False), Criterion("c", True)],
            keep_equal,
        ),
        expected,
    )


def test_pareto_front_is_exact_when_most_box_pairs_are_pruned(spark):
    plane_df = spark.range(3600).selectExpr(
        "id % 60 AS a", "id DIV 60 AS b", "-(id % 60) - id DIV 60 AS c"
    )
    options_df = plane_df.union(
        plane_df.filter("a % 7 = 0").selectExpr("a", "b", "c + 1")
    )
    with temporary_settings(spark, {BLOCK_ROWS.name: "25"}):
        boxed_df = assign_boxes(plane_df)
        assert_rows_equal(
            boxed_df.groupBy("box").count(), [(box, 25) for box in range(144)]
        )
        assert find_candidate_box_pairs(boxed_df).count() < 0.05 * 144**2
        assert_rows_equal(
            pareto_front(options_df, [Criterion(name, False) for name in "abc"]),
            plane_df.collect(),
        )


def expected_knapsacks(rows):
    groups, solutions = defaultdict(list), []
    for key, weight, value in rows:
        if None not in (weight, value) and 1 <= weight < 51 and 1 <= value < 10**12 + 1:
            groups[key].append((int(weight), int(value)))
    for key, items in groups.items():
        remaining_capacity = capacity = sum(weight for weight, _ in items) // 2
        best_values = np.zeros(capacity + 1, int)
        greedy_value = 0
        for weight, value in sorted(
            items, key=lambda item: (Fraction(item[1], item[0]), item[0]), reverse=True
        ):
            best_values[weight:] = np.maximum(
                best_values[weight:], best_values[:-weight] + value
            )
            if weight <= remaining_capacity:
                remaining_capacity = remaining_capacity - weight
                greedy_value = greedy_value + value
        solutions.append(
            (
                key,
                len(items),
                capacity,
                int(best_values[-1]),
                greedy_value,
                100 * greedy_value / int(best_values[-1]) if greedy_value else 100.0,
            )
        )
    mean_greedy_pct = sum(row[-1] for row in solutions) / len(solutions)
    return [(*row, mean_greedy_pct) for row in solutions]


def test_order_knapsacks_match_dynamic_programming_reference(spark, data_dir):
    rows = [
        (row["l_orderkey"], row["l_quantity"], row["l_extendedprice"])
        for row in read_dataset_rows(data_dir, "lineitem")
    ]
    assert_rows_equal(queries.order_knapsack(spark, data_dir), expected_knapsacks(rows))


def test_knapsack_core_reduction_is_exact_for_large_groups(any_scale):
    rng = random.Random(8)
    rows = [
        (1, 6, 9),
        (1, 5, 7),
        (1, 5, 7),
        (1, 4, 1),
        (2, 3, 3),
        (3, 0.9, 5),
        (3, 51, 5),
        (3, float("nan"), 5),
        (3, 2, None),
    ]
    rows += [(4, 7, 10)] * 901 + [(4, 3, 4)] * 400
    for key, weights in enumerate(
        [(49, 50), (1, 50), (17, 31, 47), range(1, 51)], start=5
    ):
        rows += [
            (key, weight, 1000 * weight + rng.randrange(300))
            for weight in rng.choices(weights, k=1500)
        ]
    items_df = make_df(any_scale, rows, "key bigint, w double, v double")
    assert_rows_equal(
        solve_knapsacks(items_df, "key", "w", "v", most_collected=10),
        expected_knapsacks(rows),
    )
