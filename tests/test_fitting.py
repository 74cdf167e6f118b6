import numpy as np
import pytest

from millrace.fitting import queries
from millrace.fitting.curves import (
    Grid,
    fit_rational,
    score_candidates,
    search_linear_grid,
    search_rational_grid,
)
from tests.single_machine import load_usable_molecules
from tests.support import assert_rows_equal, make_df, collect_rows

POINTS_SCHEMA = "x double, y double"


def load_descriptors(data_dir):
    return np.array([row[2] for row in load_usable_molecules(data_dir)]).T


def test_candidate_losses_match_numpy(any_scale):
    rng = np.random.default_rng(5)
    (x, y), parameters = rng.random((2, 30)), (0.1 + rng.random((20, 4))).tolist()
    losses = [
        np.square((a * x + b) / (x * x + c * x + d) - y).sum().item()
        for a, b, c, d in parameters
    ]
    rows = [
        (candidate_id, *coefficients)
        for candidate_id, coefficients in enumerate(parameters)
    ]
    candidates_df = make_df(
        any_scale, rows, "candidate int, a double, b double, c double, d double"
    )
    points_df = make_df(any_scale, zip(x, y, strict=True), POINTS_SCHEMA)
    expected = [(*row, losses[row[0]], min(losses[: row[0] + 1])) for row in rows]
    assert_rows_equal(score_candidates(points_df, candidates_df), expected)
    assert_rows_equal(
        score_candidates(points_df.limit(0), candidates_df),
        [(*row, 0.0, 0.0) for row in rows],
    )


def test_grid_losses_match_sum_of_squared_residuals(spark, data_root):
    dataset_dir = f"{data_root}/sf0.001"
    grid_values = np.arange(200)[:, None] / 100
    expected = []
    x, y_reciprocal, _, y_linear, *_ = load_descriptors(dataset_dir)
    residual_fns = {
        "linear": lambda a: a * x + grid_values - y_linear,
        "rational": lambda a: a / (x + grid_values + 1e-8) - y_reciprocal,
    }
    for model, residual_fn in residual_fns.items():
        losses = np.array([np.square(residual_fn(a)).sum(axis=1) for a in grid_values])
        best_cell = np.unravel_index(losses.argmin(), losses.shape)
        expected += [
            (model, *cell, loss.item(), cell == best_cell)
            for cell, loss in np.ndenumerate(losses)
        ]
    assert_rows_equal(queries.grid_search_fit(spark, dataset_dir), expected)


@pytest.mark.parametrize("search", [search_linear_grid, search_rational_grid])
def test_grid_search_selects_first_cell_for_empty_input(spark, search):
    cells_df = search(make_df(spark, [], POINTS_SCHEMA), Grid(steps=2)).drop("model")
    assert_rows_equal(
        cells_df,
        [(0, 0, 0.0, True), (0, 1, 0.0, False), (1, 0, 0.0, False), (1, 1, 0.0, False)],
    )


def test_fitted_loss_is_no_worse_than_dense_grid_search(spark, data_dir):
    x, y_reciprocal, y_saturation, *_ = load_descriptors(data_dir)
    fits = collect_rows(queries.rational_curve_fit(spark, data_dir))
    assert [fit[0] for fit in fits] == ["reciprocal", "saturation"]
    for (_, a, b, loss, point_count, _), numerator, y in zip(
        fits, (1, x), (y_reciprocal, y_saturation), strict=True
    ):
        basis = numerator / (x + np.geomspace(0.001, 1000, 5000)[:, None])
        assert point_count == len(x) and loss == pytest.approx(
            np.square(a * numerator / (x + b) - y).sum()
        )
        assert (
            loss
            <= (y @ y - (basis @ y) ** 2 / np.square(basis).sum(axis=1)).min() + 1e-9
        )


def test_exact_curves_are_recovered_and_bounds_respected(spark):
    def fit(model, curve):
        return fit_rational(
            make_df(spark, [(x / 20, curve(x / 20)) for x in range(21)], POINTS_SCHEMA),
            model,
        )

    assert_rows_equal(
        fit("reciprocal", lambda x: -2 / (x + 0.3)).select("a", "b", "loss"),
        [(-2.0, 0.3, 0.0)],
    )
    assert_rows_equal(
        fit("saturation", lambda x: 5 * x / (7 + x)).select("a", "b", "loss"),
        [(5.0, 7.0, 0.0)],
    )
    assert_rows_equal(fit("saturation", lambda x: x * x).select("b"), [(1000.0,)])
    assert_rows_equal(fit("saturation", lambda x: 1.0).select("b"), [(0.001,)])
    assert_rows_equal(
        fit_rational(
            make_df(spark, [(0.0, 1.0), (0.5, 1.0), (0.5, 2.0)], POINTS_SCHEMA),
            "reciprocal",
        ),
        [],
    )
