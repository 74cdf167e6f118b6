"""Two-parameter curve fitting and candidate curve scoring for points `x`, `y`.

The rational curves have the form a * basis(x, b). For a fixed b the loss is a quadratic in a whose
coefficients are sums over the points, so one aggregation evaluates every a for many values of b at once.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.blocks import Blocks, Sums, cached_blocks, summarize_against
from millrace.operators.ordering import running_minimum
from millrace.plans.lineage import materialize
from millrace.plans.shaping import scalar_aggregate
from millrace.sources.local import create_local_dataframe

# A rational curve is a * numerator(x) / (x + b).
NUMERATORS: Mapping[str, Callable[[np.ndarray], np.ndarray]] = {
    "reciprocal": np.ones_like,
    "saturation": np.asarray,
}
B_RANGE = (0.001, 1000.0)

_NUM_PROBES = 49
_TOLERANCE = 1e-12
_POLE_EPSILON = 1e-8


def _evaluate_offsets(
    blocks: Blocks, model: str, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each b in `offsets`, return the optimal a, its loss reduction and half the loss gradient with respect to b."""
    numerator = NUMERATORS[model]

    def compute_partial_sums(x: np.ndarray, y: np.ndarray) -> Sums:
        inverse = 1 / (x[:, None] + offsets)
        basis = numerator(x)[:, None] * inverse
        neg_derivative = basis * inverse
        return (
            y @ basis,
            (basis * basis).sum(axis=0),
            y @ neg_derivative,
            (basis * neg_derivative).sum(axis=0),
        )

    y_dot_basis, basis_dot_basis, y_dot_neg_derivative, basis_dot_neg_derivative = (
        blocks.sum(compute_partial_sums)
    )
    a = y_dot_basis / basis_dot_basis
    return a, a * y_dot_basis, a * (y_dot_neg_derivative - a * basis_dot_neg_derivative)


def _find_best_fit(blocks: Blocks, model: str) -> tuple[float, float, int]:
    """Bracket the minimum loss with a coarse scan of `B_RANGE`, then refine b to where the gradient changes sign."""
    offsets = np.geomspace(*B_RANGE, 4 * _NUM_PROBES)
    iterations = 1
    a, loss_reduction, _ = _evaluate_offsets(blocks, model, offsets)
    best_idx = loss_reduction.argmax()
    low = offsets[max(best_idx - 1, 0)]
    high = offsets[min(best_idx + 1, len(offsets) - 1)]
    while high - low > _TOLERANCE * high:
        offsets = np.linspace(low, high, _NUM_PROBES)
        iterations = iterations + 1
        a, _, gradient = _evaluate_offsets(blocks, model, offsets)
        best_idx = (
            np.argmax(gradient >= 0) if (gradient >= 0).any() else _NUM_PROBES - 1
        )
        low = offsets[max(best_idx - 1, 0)]
        high = offsets[best_idx]
    return a[best_idx], offsets[best_idx], iterations


def fit_rational(points: DataFrame, model: str) -> DataFrame:
    """Fit a / (x + b) ('reciprocal') or a * x / (b + x) ('saturation') to points with non-negative x.

    Returns one row, or no rows if the fit is underdetermined (fewer than two distinct positive x values).
    """
    rows, numerator = [], NUMERATORS[model]
    is_determined = (
        points.filter(F.col("x") > 0).agg(F.min("x") < F.max("x")).first()[0]
    )
    if is_determined:
        with cached_blocks(
            points, lambda batch: (batch["x"].to_numpy(), batch["y"].to_numpy())
        ) as blocks:
            a, b, iterations = _find_best_fit(blocks, model)
            (loss,) = blocks.sum(
                lambda x, y: (np.square(a * numerator(x) / (x + b) - y).sum(),)
            )
            rows.append((model, a, b, loss, blocks.rows, iterations))
    schema = (
        "model string, a double, b double, loss double, points bigint, iterations int"
    )
    return create_local_dataframe(points.sparkSession, rows, schema)


@dataclass(frozen=True)
class Grid:
    """Parameter grid in which a and b each take the values step / `steps_per_unit` for step from 0 to `steps` - 1."""

    steps: int = 200
    steps_per_unit: int = 100

    def expand(self, df: DataFrame, parameter: str) -> DataFrame:
        exploded = df.withColumn(
            f"{parameter}_step", F.explode(F.sequence(F.lit(0), F.lit(self.steps - 1)))
        )
        return exploded.withColumn(
            parameter, F.col(f"{parameter}_step") / self.steps_per_unit
        )


def _mark_best(cells: DataFrame, model: str, loss: Column) -> DataFrame:
    # `greatest` maps both a null loss (empty input) and a negative loss (rounding error) to 0.
    cells = materialize(
        cells.select("a_step", "b_step", F.greatest(loss, F.lit(0.0)).alias("loss"))
    )
    sort_key = F.struct("loss", "a_step", "b_step")
    return cells.select(
        F.lit(model).alias("model"),
        "*",
        (sort_key == scalar_aggregate(cells, F.min(sort_key))).alias("is_best"),
    )


def search_linear_grid(points: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Compute the squared error of a * x + b for every grid cell, using six sums over the points."""
    x, y, a, b = map(F.col, "xyab")
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    sums = points.agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    n, _, _, xx, xy, yy = map(F.col, terms)
    loss = a * a * xx + 2 * a * b * x + n * b * b - 2 * (a * xy + b * y) + yy
    return _mark_best(grid.expand(grid.expand(sums, "b"), "a"), "linear", loss)


def search_rational_grid(points: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Compute the squared error of a / (x + b) for every grid cell, using three sums per value of b."""
    x, y, a, b = map(F.col, "xyab")
    basis = 1 / (x + b + _POLE_EPSILON)
    # An all-null row does not affect the sums, but ensures every b has a group when the input is empty.
    null_row = points.sparkSession.range(1, numPartitions=1).select(
        F.lit(None), F.lit(None)
    )
    sums = (
        grid.expand(points.select("x", "y").union(null_row), "b")
        .groupBy("b_step")
        .agg(
            F.sum(basis * basis).alias("ss"),
            F.sum(basis * y).alias("sy"),
            F.sum(y * y).alias("yy"),
        )
    )
    return _mark_best(
        grid.expand(sums, "a"),
        "rational",
        a * a * F.col("ss") - 2 * a * F.col("sy") + F.col("yy"),
    )


def _compute_candidate_losses(points: pa.Table, candidates: pa.Table) -> pa.Table:
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    parameters = zip(*(candidates[name].to_pylist() for name in "abcd"), strict=True)
    losses = [
        np.square((a * x + b) / (x * x + c * x + d) - y).sum()
        for a, b, c, d in parameters
    ]
    return pa.table({"candidate": candidates["candidate"], "loss": losses})


def score_candidates(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each candidate's squared error for (a x + b) / (x^2 + c x + d) and the running minimum in id order.

    `candidates` holds one generation of any search algorithm, with a numeric `candidate` id and parameters `a` to `d`.
    """
    candidates = materialize(candidates)
    partial_losses = summarize_against(
        points, candidates, _compute_candidate_losses, "candidate int, loss double"
    )
    losses = partial_losses.groupBy("candidate").agg(F.sum("loss").alias("loss"))
    scored = candidates.join(losses, "candidate", "left").withColumn(
        "loss", F.coalesce("loss", F.lit(0.0))
    )
    return running_minimum(scored, [], ["candidate"], "best_so_far", F.col("loss"))
