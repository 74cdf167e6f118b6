"""Numeric column functions that tolerate dirty input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"^ *\d{1,12}(\.\d{1,6})? *\z"

# Sigmoid inputs are clipped to this magnitude to prevent overflow in exp().
SIGMOID_LIMIT = 500.0


def parse_decimal(text: Column, as_type: str = "decimal(18, 6)") -> Column:
    """Parse a decimal with up to 12 integer and 6 fractional digits. Signs, units and separators return null."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(as_type))


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform truncating integer division without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_quotient(dividend: Column, divisor: Column) -> Column:
    """Perform integer ceiling division; return null on division by zero or overflow."""
    needs_round_up = (dividend % divisor != 0) & ((dividend > 0) == (divisor > 0))
    return F.when(divisor == -1, F.try_subtract(F.lit(0), dividend)).when(
        divisor != 0, quotient(dividend, divisor) + needs_round_up.cast("bigint")
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-clip(value, -SIGMOID_LIMIT, SIGMOID_LIMIT)))


def relu(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)


def bucket_index(value: Column, thresholds: Sequence[float]) -> Column:
    """Return the bucket index of `value`: the number of thresholds less than or equal to it."""
    return sum(((value >= threshold).cast("int") for threshold in thresholds), F.lit(0))


def polynomial(coefficients: Column, x: Column | float) -> Column:
    """Evaluate a polynomial using Horner's method, where `coefficients[k]` is the coefficient of x**k."""
    return F.aggregate(
        F.reverse(coefficients),
        F.lit(0.0),
        lambda acc, coefficient: acc * x + coefficient,
    )
