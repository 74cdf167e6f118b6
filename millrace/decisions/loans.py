"""Multi-criteria comparison of loan offers."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.decisions.criteria import (
    Criterion,
    choose_by_concessions,
    choose_by_epsilon_constraint,
    rank_lexicographically,
    with_scores,
)
from millrace.decisions.pareto import pareto_front
from millrace.functions.numbers import parse_decimal
from millrace.plans.lineage import materialize
from millrace.plans.shaping import with_columns_no_pushdown
from millrace.sources.files import read_by_header

# Column names mapped to offer file headers, in file order.
OFFER_HEADERS = {
    "offer_id": "Offer",
    "bank_name": "name",
    "interest_rate": "Interest Rate (%)",
    "max_loan_amount": "Max Loan Amount($)",
    "origination_fee": "Origination Fee (%)",
    "late_payment_fee": "Late Payment Fee ($)",
    "max_loan_tenure": "Max Loan Tenure (years)",
    "prepayment_penalty": "Prepayment Penalty (%)",
}

# Criteria keyed by short name, highest priority first.
CRITERIA = {
    "rate": Criterion("interest_rate", maximize=False),
    "amount": Criterion("max_loan_amount", maximize=True),
    "origination": Criterion("origination_fee", maximize=False),
    "tenure": Criterion("max_loan_tenure", maximize=True),
    "prepayment": Criterion("prepayment_penalty", maximize=False),
    "late_fee": Criterion("late_payment_fee", maximize=False),
}
_TERM_COLUMNS = list(OFFER_HEADERS)[2:]


def read_offer_files(spark: SparkSession, path: str) -> DataFrame:
    """Read semicolon-delimited offers, leaving loan terms as strings. Offers without an id are assigned a number."""
    id_header, *other_headers = OFFER_HEADERS.values()
    schema = f"`{id_header}` bigint" + "".join(
        f", `{header}` string" for header in other_headers
    )
    return read_by_header(spark, path, schema, ";").toDF(*OFFER_HEADERS)


def get_valid_offers(offers: DataFrame) -> DataFrame:
    """Parse loan terms as exact decimals, drop offers with any unparsable term and materialize the result."""
    parsed_terms = {name: parse_decimal(F.col(name)) for name in _TERM_COLUMNS}
    return materialize(
        with_columns_no_pushdown(offers, **parsed_terms).dropna(subset=_TERM_COLUMNS)
    )


def rank_offers(offers: DataFrame, rejects: str) -> DataFrame:
    """Score and rank valid offers, best first. Invalid offers are written unchanged to the `rejects` path."""
    is_valid = reduce(
        and_, (parse_decimal(F.col(name)).isNotNull() for name in _TERM_COLUMNS)
    )
    offers.filter(~is_valid).write.parquet(rejects)
    criteria = list(CRITERIA.values())
    ranked = with_scores(
        rank_lexicographically(get_valid_offers(offers), criteria, ["offer_id"]),
        criteria,
    )
    scores = (
        F.col(f"{criterion.column}_score").alias(f"{name}_score")
        for name, criterion in CRITERIA.items()
    )
    return ranked.select("offer_id", "bank_name", "position", *scores)


def get_pareto_optimal_offers(offers: DataFrame) -> DataFrame:
    """Return the offers on the Pareto front of the six loan terms."""
    front = pareto_front(get_valid_offers(offers), list(CRITERIA.values()))
    return front.select(
        "offer_id", "bank_name", *(F.col(name).cast("double") for name in _TERM_COLUMNS)
    )


def get_best_offer_per_bank(offers: DataFrame) -> DataFrame:
    """Select each bank's best offer by successive 10% concessions on rate, then amount, then by lowest fee."""
    criteria = [CRITERIA["rate"], CRITERIA["amount"], CRITERIA["origination"]]
    steps = choose_by_concessions(
        get_valid_offers(offers), ["bank_name"], criteria, ["offer_id"]
    )
    return steps.select(
        "bank_name",
        "step",
        "candidates",
        F.col("best_value").cast("double"),
        "offer_id",
    )


def get_cheapest_offers_under_bounds(offers: DataFrame) -> DataFrame:
    """Return the lowest-rate offer for each pair of lower bounds (33rd or 66th percentile) on amount and tenure."""
    constrained_columns = {name: CRITERIA[name].column for name in ("amount", "tenure")}
    choices = choose_by_epsilon_constraint(
        get_valid_offers(offers),
        [],
        CRITERIA["rate"],
        list(constrained_columns.values()),
        ["offer_id"],
    )
    bounds = (
        F.col(f"{column}_{suffix}").alias(f"{name}_{suffix}")
        for suffix in ("percentile", "bound")
        for name, column in constrained_columns.items()
    )
    return choices.select(
        *bounds,
        "candidates",
        "offer_id",
        F.col("best_value").cast("double").alias("interest_rate"),
    )
