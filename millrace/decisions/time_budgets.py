"""Allocation of weekly hours between research, a job and fitness.

The utilities are 8 * sqrt(research), 6 * job and 5 * sqrt(fitness). Each increases monotonically with its hours,
so splits are compared on integer hours to avoid rounding errors. Retaining 90% of a utility means retaining
81% of the hours for the square-root utilities and 90% for the linear one.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.decisions.criteria import (
    Criterion,
    choose_by_concessions,
    choose_by_epsilon_constraint,
)
from millrace.plans.lineage import materialize
from millrace.plans.shaping import repartition_by_keys

HOURS_PER_WEEK = 168

# Minimum hours per activity, and the activities in priority order.
MIN_HOURS = {"research": 3, "job": 2, "fitness": 4}
PRIORITIES = (
    Criterion("research", maximize=True, concession=Decimal("0.19")),
    Criterion("job", maximize=True, concession=Decimal("0.1")),
    Criterion("fitness", maximize=True, concession=Decimal("0.19")),
)
_ACTIVITIES = list(MIN_HOURS)


def enumerate_feasible_splits(budgets: DataFrame) -> DataFrame:
    """Return every split of each `budget` that satisfies job <= research and fitness <= 2 * job."""

    def explode_hours(activity: str, max_hours: Column) -> Column:
        min_hours = F.lit(MIN_HOURS[activity])
        return F.explode(
            F.when(max_hours >= min_hours, F.sequence(min_hours, max_hours))
        )

    budget = F.col("budget")
    research = F.col("research")
    job = F.col("job")
    return (
        budgets.withColumn("research", explode_hours("research", budget))
        .withColumn("job", explode_hours("job", F.least(research, budget - research)))
        .withColumn(
            "fitness",
            explode_hours("fitness", F.least(2 * job, budget - research - job)),
        )
    )


def allocate_hours(budgets: DataFrame) -> DataFrame:
    """Select splits by successive concessions and by epsilon constraints for each distinct `budget` of up to a week."""
    valid_budgets = budgets.select("budget").filter(
        F.col("budget").between(sum(MIN_HOURS.values()), HOURS_PER_WEEK)
    )
    splits = enumerate_feasible_splits(
        materialize(repartition_by_keys(valid_budgets.distinct(), ["budget"]))
    )
    concession_splits = (
        choose_by_concessions(splits, ["budget"], PRIORITIES, _ACTIVITIES)
        .filter(F.col("step") == len(PRIORITIES))
        .select("budget", F.lit("concession").alias("method"), *_ACTIVITIES)
    )
    epsilon_splits = choose_by_epsilon_constraint(
        splits, ["budget"], PRIORITIES[0], ["job", "fitness"], _ACTIVITIES
    ).select(
        "budget",
        F.format_string("epsilon_%d_%d", "job_percentile", "fitness_percentile").alias(
            "method"
        ),
        *_ACTIVITIES
    )
    feasible_counts = splits.groupBy("budget").agg(F.count("*").alias("feasible"))
    return (
        concession_splits.unionByName(epsilon_splits)
        .join(feasible_counts, "budget")
        .select("budget", "method", "feasible", *_ACTIVITIES)
    )
