"""Score, rank and select options by multiple numeric criteria."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join, size_aware_join
from millrace.operators.ordering import number_rows, percentiles
from millrace.plans.lineage import materialize


@dataclass(frozen=True)
class Criterion:
    """A non-null column to maximize or minimize. `concession` is the allowed relative deviation from its optimum."""

    column: str
    maximize: bool
    concession: Decimal = Decimal("0.1")

    def cost(self) -> Column:
        """Return the column, negated when maximizing so that lower is always better."""
        return -F.col(self.column) if self.maximize else F.col(self.column)


def with_scores(options: DataFrame, criteria: Sequence[Criterion]) -> DataFrame:
    """Add a min-max normalized `<column>_score` per criterion, from 0 (worst) to 1 (best), or 1 if all are equal."""
    ranges = options.agg(
        *(
            F.array(F.min(c.cost()), F.max(c.cost())).alias(f"_{c.column}_range")
            for c in criteria
        )
    )

    def score(criterion: Criterion) -> Column:
        best, worst = (F.col(f"_{criterion.column}_range")[i] for i in (0, 1))
        normalized = F.try_divide(
            (worst - criterion.cost()).cast("double"), (worst - best).cast("double")
        )
        return F.coalesce(normalized, F.lit(1.0)).alias(f"{criterion.column}_score")

    return lookup_join(options, ranges, []).select(
        *options.columns, *map(score, criteria)
    )


def rank_lexicographically(
    options: DataFrame, criteria: Sequence[Criterion], tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a `position` row number (1 is best), ordering by `criteria` in priority order and then by `tiebreakers`."""
    return number_rows(
        options, [], [*(criterion.cost() for criterion in criteria), *tiebreakers]
    )


def _best_candidate_aggregates(
    criterion: Criterion, tiebreakers: Sequence[str]
) -> list[Column]:
    """Return aggregates for the `candidates` count and a `best` struct of the best row's value and `tiebreakers`."""
    option = F.struct(
        criterion.cost().alias("cost"),
        *tiebreakers,
        F.col(criterion.column).alias("best_value"),
    )
    return [
        F.count("*").alias("candidates"),
        F.min(option).dropFields("cost").alias("best"),
    ]


def choose_by_concessions(
    options: DataFrame,
    keys: Sequence[str],
    criteria: Sequence[Criterion],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Select options using the method of successive concessions.

    Each criterion is optimized in turn over the options within the concessions of all earlier criteria.
    Returns one row per group and `step`, with the `candidates` count, the `best_value`, and the smallest
    `tiebreakers` among the options with that value. Bounds are exact for integer and decimal columns.
    """
    steps, candidates = [], options
    for step, criterion in enumerate(criteria, start=1):
        optima = candidates.groupBy(*keys).agg(
            *_best_candidate_aggregates(criterion, tiebreakers)
        )
        optima = materialize(
            optima.select(*keys, F.lit(step).alias("step"), "candidates", "best.*")
        )
        steps.append(optima)
        if step < len(criteria):
            deviation = F.abs(F.col(criterion.column) - F.col("best_value"))
            joined = size_aware_join(
                candidates, optima.select(*keys, "best_value"), keys
            )
            candidates = joined.filter(
                deviation <= F.abs("best_value") * F.lit(criterion.concession)
            ).drop("best_value")
    return reduce(DataFrame.unionByName, steps)


def choose_by_epsilon_constraint(
    options: DataFrame,
    keys: Sequence[str],
    objective: Criterion,
    constraint_cols: Sequence[str],
    tiebreakers: Sequence[str],
    percents: Sequence[int] = (33, 66),
) -> DataFrame:
    """Optimize `objective` subject to percentile lower bounds on `constraint_cols` (epsilon-constraint method).

    Returns one row per group and feasible combination of percentiles, with `<column>_percentile` and
    `<column>_bound` for each constraint column, then `candidates`, `best_value` and the smallest `tiebreakers`.
    """
    unpivoted = options.unpivot(list(keys), list(constraint_cols), "criterion", "value")
    quantiles = percentiles(
        unpivoted,
        [*keys, "criterion"],
        "value",
        {f"p{percent}": percent for percent in percents},
    )
    quantile_struct = F.struct(*quantiles.drop(*keys, "criterion").columns)
    bounds = quantiles.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col("criterion") == name, quantile_struct)).alias(f"_{name}")
            for name in constraint_cols
        )
    )

    def get_bounds_if_met(percent_combination: tuple[int, ...]) -> Column:
        fields, conditions = [], []
        for name, percent in zip(constraint_cols, percent_combination, strict=True):
            fields += [
                F.lit(percent).alias(f"{name}_percentile"),
                F.col(f"_{name}.p{percent}").alias(f"{name}_bound"),
            ]
            conditions.append(F.col(name) >= F.col(f"_{name}.p{percent}_ceiling"))
        return F.when(reduce(and_, conditions), F.struct(*fields))

    combinations = F.array(
        *map(get_bounds_if_met, product(percents, repeat=len(constraint_cols)))
    )
    return (
        lookup_join(options, bounds, keys)
        .withColumn("met", F.explode(combinations))
        .filter(F.col("met").isNotNull())
        .groupBy(*keys, "met")
        .agg(*_best_candidate_aggregates(objective, tiebreakers))
        .select(*keys, "met.*", "candidates", "best.*")
    )
