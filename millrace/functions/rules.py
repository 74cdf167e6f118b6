"""Column expressions for evaluating named rules and mapping values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules, in order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )


def recode(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Map a value using a small lookup table; return `default` for null or unmapped values."""
    return F.coalesce(
        *(F.when(value == old, F.lit(new)) for old, new in mapping.items()),
        F.lit(default)
    )


def is_true(condition: Column) -> Column:
    """Treat null as false so that the condition can be negated safely."""
    return condition.eqNullSafe(True)
