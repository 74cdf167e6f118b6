"""DuckDB reference queries for the decision jobs."""

from millrace.decisions.loans import OFFER_HEADERS
from millrace.functions.duckdb_sql import parse_decimal

_TERM_COLUMNS = list(OFFER_HEADERS)[2:]
_DECIMAL_TERMS = ", ".join(
    f"{parse_decimal(name, 'DECIMAL(24, 6)')} AS {name}" for name in _TERM_COLUMNS
)

VALID_OFFERS = f"""
usable AS (FROM (SELECT offer_id, bank_name, {_DECIMAL_TERMS} FROM loan_offers) WHERE {" + ".join(_TERM_COLUMNS)} IS NOT NULL)"""

PARETO_OPTIMAL_OFFERS = f"""WITH {VALID_OFFERS}
SELECT offer_id, bank_name, {", ".join(f"{name}::DOUBLE AS {name}" for name in _TERM_COLUMNS)}
FROM usable o WHERE NOT EXISTS (
    FROM usable r
    WHERE r.interest_rate <= o.interest_rate AND r.max_loan_amount >= o.max_loan_amount
        AND r.origination_fee <= o.origination_fee AND r.late_payment_fee <= o.late_payment_fee
        AND r.max_loan_tenure >= o.max_loan_tenure AND r.prepayment_penalty <= o.prepayment_penalty
        AND ({" OR ".join(f"r.{name} <> o.{name}" for name in _TERM_COLUMNS)}))"""

BEST_OFFER_PER_BANK = f"""WITH {VALID_OFFERS},
cheap AS (FROM usable QUALIFY interest_rate <= 1.1 * min(interest_rate) OVER (PARTITION BY bank_name)),
generous AS (FROM cheap QUALIFY max_loan_amount >= 0.9 * max(max_loan_amount) OVER (PARTITION BY bank_name))
SELECT bank_name, 1 AS step, count(*) AS candidates, min(interest_rate)::DOUBLE AS best_value,
    first(offer_id ORDER BY interest_rate, offer_id) AS offer_id FROM usable GROUP BY bank_name
UNION ALL SELECT bank_name, 2, count(*), max(max_loan_amount), first(offer_id ORDER BY max_loan_amount DESC, offer_id)
    FROM cheap GROUP BY bank_name
UNION ALL SELECT bank_name, 3, count(*), min(origination_fee), first(offer_id ORDER BY origination_fee, offer_id)
    FROM generous GROUP BY bank_name"""

CHEAPEST_UNDER_BOUNDS = f"""WITH {VALID_OFFERS},
amounts AS (
    SELECT unnest([33, 66]) AS amount_percentile,
        unnest(quantile_cont(max_loan_amount::DECIMAL(30, 10), [0.33, 0.66])) AS amount FROM usable),
tenures AS (
    SELECT unnest([33, 66]) AS tenure_percentile,
        unnest(quantile_cont(max_loan_tenure::DECIMAL(30, 10), [0.33, 0.66])) AS tenure FROM usable)
SELECT amount_percentile, tenure_percentile, amount::DOUBLE AS amount_bound, tenure::DOUBLE AS tenure_bound,
    count(*) AS candidates, first(offer_id ORDER BY interest_rate, offer_id) AS offer_id,
    min(interest_rate)::DOUBLE AS interest_rate
FROM usable JOIN amounts ON max_loan_amount >= amount JOIN tenures ON max_loan_tenure >= tenure GROUP BY ALL"""

ALLOCATED_HOURS = """
WITH budgets AS (SELECT DISTINCT p_size AS budget FROM part WHERE p_size BETWEEN 9 AND 168),
with_research AS (SELECT budget, unnest(range(3, budget + 1))::INT AS research FROM budgets),
with_job AS (SELECT *, unnest(range(2, research + 1))::INT AS job FROM with_research),
splits AS (
    SELECT *, count(*) OVER week AS feasible,
        8 * sqrt(research) AS insight, 6 * job AS income, 5 * sqrt(fitness) AS health,
        quantile_cont(income, [0.33, 0.66]) OVER week AS incomes,
        quantile_cont(health, [0.33, 0.66]) OVER week AS healths
    FROM (SELECT *, unnest(range(4, 2 * job + 1))::INT AS fitness FROM with_job)
    WHERE research + job + fitness <= budget WINDOW week AS (PARTITION BY budget)),
studious AS (FROM splits QUALIFY insight >= 0.9 * max(insight) OVER (PARTITION BY budget) - 1e-9),
bounded AS (SELECT *, unnest([1, 1, 2, 2]) AS p, unnest([1, 2, 1, 2]) AS q FROM splits),
candidates AS (
    SELECT budget, 'concession' AS method, feasible, research, job, fitness, health AS aim FROM studious
    QUALIFY income >= 0.9 * max(income) OVER (PARTITION BY budget)
    UNION ALL
    SELECT budget, format('epsilon_{}_{}', 33 * p, 33 * q), feasible, research, job, fitness, insight FROM bounded
    WHERE income >= incomes[p] - 1e-9 AND health >= healths[q] - 1e-9)
SELECT * EXCLUDE (aim) FROM candidates
QUALIFY row_number() OVER (PARTITION BY budget, method ORDER BY aim DESC, research, job, fitness) = 1"""
