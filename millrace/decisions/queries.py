"""Entry points that run the decision jobs on the datasets in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.decisions.knapsack import solve_knapsacks
from millrace.decisions.loans import (
    get_best_offer_per_bank,
    get_cheapest_offers_under_bounds,
    get_pareto_optimal_offers,
)
from millrace.decisions.time_budgets import allocate_hours
from millrace.sources.files import read_dataset, read_repartitioned


def loan_offer_pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto-optimal loan offers."""
    return get_pareto_optimal_offers(read_repartitioned(spark, data_dir, "loan_offers"))


def loan_offer_concessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each bank's best offer by successive concessions."""
    return get_best_offer_per_bank(read_repartitioned(spark, data_dir, "loan_offers"))


def loan_offer_epsilon_constraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lowest-rate offer subject to percentile bounds on amount and tenure."""
    return get_cheapest_offers_under_bounds(
        read_repartitioned(spark, data_dir, "loan_offers")
    )


def time_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate weekly hours, using `p_size` from the `part` dataset as the budget."""
    return allocate_hours(
        read_dataset(spark, data_dir, "part").select(F.col("p_size").alias("budget"))
    )


def order_knapsack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve one knapsack per order, maximizing line item value within half the order's total quantity."""
    return solve_knapsacks(
        read_dataset(spark, data_dir, "lineitem"),
        "l_orderkey",
        "l_quantity",
        "l_extendedprice",
    )
