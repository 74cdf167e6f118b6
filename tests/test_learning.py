import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.learning import duckdb_sql as sql
from millrace.learning import queries
from millrace.learning.descent import make_block_rng, sigmoid
from millrace.learning.estimators import fit, score
from millrace.learning.evaluation import (
    compute_curves,
    compute_metrics,
    count_by_threshold,
)
from millrace.learning.examples import bounded_sample
from millrace.learning.logistic import Run, _compute_sgd_updates, train
from millrace.learning.molecules import (
    build_training_table,
    descriptor_headers,
    read_assay_files,
    filter_valid_molecules,
)
from millrace.learning.trees import build_random_forest
from millrace.session import temporary_settings
from tests.single_machine import load_usable_molecules
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    collect_rows,
)

EXAMPLES_SCHEMA = "id bigint, label int, features array<double>"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.molecule_feature_selection, sql.DESCRIPTOR_RANKING),
        (queries.score_threshold_metrics, sql.THRESHOLD_METRICS),
        (queries.score_roc_pr_curves, sql.ROC_PR_CURVES),
        (queries.embedding_nearest_centroid, sql.NEAREST_CENTROIDS),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def is_in_test_split(molecule_id):
    return hashlib.md5(f"{molecule_id}:42".encode()).hexdigest() < "4"


def area_under_curve(labels, scores):
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()


def collect_holdout_predictions(result_df, data_dir):
    """Return labels, probabilities and predictions, asserting that the result covers exactly the test split."""
    ids, *columns = zip(*collect_rows(result_df), strict=True)
    assert sorted(ids) == sorted(
        row[0] for row in load_usable_molecules(data_dir) if is_in_test_split(row[0])
    )
    return map(np.array, columns)


def test_filters_out_invalid_molecules(spark):
    suffixes = [[1.0], [-0.0], [None], [float("nan")], [-1.0], [1.1], [], [0.5, 0.5]]
    rows = [(i, 1, [0.0] * 63 + suffix) for i, suffix in enumerate(suffixes)] + [
        (8, 2, [0.0] * 64),
        (9, None, [0.0] * 64),
        (10, 0, None),
    ]
    molecules_df = make_df(
        spark, rows, "molecule_id bigint, activity int, descriptors array<double>"
    )
    assert_rows_equal(
        filter_valid_molecules(molecules_df).select("molecule_id"), [(0,), (1,)]
    )


def test_training_table_assigns_splits_and_class_weights(spark, tmp_path):
    lines = [f"{i},{int(i % 4 == 0)}" + ",0.5" * 64 for i in range(40)] + [
        "40,1,0.5",
        "41,x" + ",0.5" * 64,
    ]
    (tmp_path / "assay.csv").write_text(
        "\n".join(
            [",".join(["molecule_id", "Activity", *descriptor_headers()]), *lines]
        )
    )
    training_df = build_training_table(
        read_assay_files(spark, str(tmp_path / "assay.csv")), str(tmp_path / "table")
    )
    splits = [
        (i, "rejected" if i >= 40 else "test" if is_in_test_split(i) else "train")
        for i in range(42)
    ]
    assert_rows_equal(training_df.select("molecule_id", "data_split"), splits)
    weight_per_class = sum(split == "train" for _, split in splits) / 2
    assert_rows_equal(
        training_df.groupBy("activity").sum("class_weight"),
        [(0, weight_per_class), (1, weight_per_class), (None, None)],
    )


def test_curves_and_metrics_with_ties_and_a_missing_class(any_scale):
    rows = [
        ("m", *pair)
        for pair in zip([0.9, 0.8, 0.8, 0.4, 0.4, 0.1], [1, 0, 1, 1, 0, 0], strict=True)
    ] + [("none", 0.0, 0)]
    counts_df = count_by_threshold(
        make_df(any_scale, rows, "model string, score double, label int"), ["model"]
    )
    roc_df = (
        compute_curves(counts_df, ["model"])
        .where("model = 'm'")
        .select("point_no", "false_positive_rate", "recall")
    )
    assert_rows_equal(
        roc_df,
        [
            (0, 0.0, 0.0),
            (1, 0.0, 1 / 3),
            (2, 1 / 3, 2 / 3),
            (3, 2 / 3, 1.0),
            (4, 1.0, 1.0),
        ],
    )
    metrics_df = compute_metrics(
        counts_df, ["model"], {"high": F.col("score") > 0.8}
    ).select("model", "precision", "f1", "auc")
    assert_rows_equal(metrics_df, [("m", 1.0, 0.5, 7 / 9), ("none", 0.0, 0.0, None)])


def reference_losses(features, labels, optimizer, learning_rate, epochs):
    inputs = np.column_stack([features, np.ones(len(labels))])
    first_moment = 0
    second_moment = 0
    weights = np.zeros(inputs.shape[1])
    for epoch in range(1, epochs + 1):
        p = 1 / (1 + np.exp(-inputs @ weights))
        clipped = p.clip(1e-15, 1 - 1e-15)
        yield epoch, -np.mean(
            labels * np.log(clipped) + (1 - labels) * np.log(1 - clipped)
        ).item()
        step = (p - labels) @ inputs / len(labels)
        if optimizer == "adam":
            first_moment = 0.9 * first_moment + 0.1 * step
            second_moment = 0.999 * second_moment + 0.001 * step**2
            step = (
                first_moment
                / (1 - 0.9**epoch)
                / (np.sqrt(second_moment / (1 - 0.999**epoch)) + 1e-8)
            )
        weights -= learning_rate * step


def test_learning_curves_match_numpy_reference(spark, data_dir):
    _, labels, features = map(
        np.array,
        zip(
            *(
                row
                for row in load_usable_molecules(data_dir)
                if not is_in_test_split(row[0])
            ),
            strict=True,
        ),
    )
    expected = [
        (optimizer, learning_rate, *point)
        for optimizer in ("gd", "adam")
        for learning_rate in ("0.01", "0.05", "0.1", "0.5", "1")
        for point in reference_losses(
            features, labels, optimizer, float(learning_rate), 100
        )
    ]
    assert_rows_equal(queries.logistic_learning_curves(spark, data_dir), expected)


def test_training_aggregates_across_blocks_and_handles_empty_input(any_scale):
    rng = np.random.default_rng(0)
    features = rng.random((100, 3))
    labels = rng.integers(0, 2, 100)
    examples_df = make_df(
        any_scale,
        zip(range(100), labels.tolist(), features.tolist(), strict=True),
        EXAMPLES_SCHEMA,
    )
    losses_df = train(examples_df, [Run("adam", "0.1")], epochs=5).learning_curves(
        any_scale
    )
    assert_rows_equal(
        losses_df.select("epoch", "loss"),
        reference_losses(features, labels, "adam", 0.1, 5),
    )
    assert_rows_equal(
        train(examples_df.limit(0), [Run("gd", "1")]).learning_curves(any_scale), []
    )


def test_stochastic_training_generalises(spark, data_dir):
    labels, probabilities, predicted = collect_holdout_predictions(
        queries.logistic_stochastic_training(spark, data_dir), data_dir
    )
    assert np.array_equal(predicted, probabilities > 0.5)
    assert (predicted == labels).mean() >= 0.68
    assert area_under_curve(labels, probabilities) >= 0.76


def test_sweep_meets_metric_thresholds_for_every_optimizer(spark, data_dir):
    runs = collect_rows(queries.molecule_optimizer_sweep(spark, data_dir))
    assert len(runs) == 15
    assert {run[2] + run[3] for run in runs} == {len(load_usable_molecules(data_dir))}
    for optimizer in ("gd", "sgd", "adam"):
        assert min(run[4] for run in runs if run[0] == optimizer) <= 0.52
        assert max(run[5] for run in runs if run[0] == optimizer) >= 0.72


def test_trees_and_forests_generalise(spark, data_dir):
    metrics_by_model = {
        row.model: row
        for row in queries.molecule_tree_comparison(spark, data_dir).collect()
    }
    labels = [
        row[1] for row in load_usable_molecules(data_dir) if is_in_test_split(row[0])
    ]
    assert set(metrics_by_model) == {
        "small_tree",
        "deep_tree",
        "small_forest",
        "deep_forest",
    }
    for name, metrics in metrics_by_model.items():
        assert (metrics.test_rows, metrics.test_positives) == (len(labels), sum(labels))
        assert metrics.accuracy >= (
            0.6 if name == "deep_tree" else 0.65
        ) and math.isfinite(metrics.log_loss)
        assert metrics.auc >= 0.78 or "tree" in name


def run_with_two_partitionings(df, compute_fn):
    """Return the results for a single input partition, and for many small partitions under low size limits."""
    with temporary_settings(
        df.sparkSession, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "5"}
    ):
        repartitioned_result = compute_fn(df.repartition(11))
    return compute_fn(df.coalesce(1)), repartitioned_result


def test_forest_learns_checkerboard_with_duplicates_regardless_of_partitioning(spark):
    points = np.vstack(
        [np.random.default_rng(9).random((3000, 2)), np.full((1500, 2), 0.1)]
    )
    labels = (3 * points).astype(int).sum(axis=1) % 2
    examples_df = make_df(
        spark,
        zip(range(len(points)), labels.tolist(), points.tolist(), strict=True),
        EXAMPLES_SCHEMA,
    )

    def fit_and_score(df):
        sample_df = bounded_sample(df.where("id >= 500"), 3000)
        assert sample_df.count() == 3000
        return sorted(
            collect_rows(
                score(
                    fit(build_random_forest(12, seed=1, trees=20), sample_df),
                    df.where("id < 500"),
                )
            )
        )

    first, second = run_with_two_partitionings(examples_df, fit_and_score)
    _, true_labels, scores = map(np.array, zip(*first, strict=True))
    assert first == second and len(scores) == 500
    assert ((scores > 0.5) == true_labels).mean() >= 0.9


def test_sgd_weights_are_identical_across_partitionings(spark):
    features = np.random.default_rng(1).random((3000, 3))
    labels = (features[:, 0] > features[:, 1]).astype(int)
    examples_df = make_df(
        spark,
        zip(range(3000), labels.tolist(), features.tolist(), strict=True),
        EXAMPLES_SCHEMA,
    )
    first, second = run_with_two_partitionings(
        examples_df, lambda df: train(df, [Run("sgd", "1")], 3, 4, block_rows=40)
    )
    assert np.array_equal(first.weights, second.weights)
    assert first.losses[-1] < first.losses[0]


def test_screening_has_high_recall_for_active_molecules(spark, data_dir):
    labels, probabilities, predicted = collect_holdout_predictions(
        queries.molecule_high_recall_forest(spark, data_dir), data_dir
    )
    assert np.array_equal(predicted, probabilities >= 0.2)
    assert predicted[labels == 1].mean() >= 0.9
    assert area_under_curve(labels, probabilities) >= 0.78


def test_shallow_trees_have_simpler_decision_surfaces(spark, data_dir):
    grid_pdf = queries.tree_decision_surface(spark, data_dir).toPandas()
    assert grid_pdf.test_accuracy.min() >= 0.6
    assert np.allclose(grid_pdf.x - 0.05 * grid_pdf.x_step, grid_pdf.x.min())
    surfaces = {
        name: group.pivot(index="x_step", columns="y_step", values="predicted")
        for name, group in grid_pdf.groupby("model")
    }
    assert len(surfaces) == 4 and not any(
        surface.isna().any(axis=None) for surface in surfaces.values()
    )
    assert (
        len(surfaces["depth_2"].drop_duplicates())
        <= 3
        < len(surfaces["deep"].drop_duplicates())
    )


def test_batched_sgd_updates_match_per_block_updates():
    rng = np.random.default_rng(2)
    learning_rates = np.array([0.1, 1.0])
    blocks = [
        (rng.random((row_count, 3)), rng.integers(0, 2, (row_count, 1)))
        for row_count in (9, 1, 30, 16)
    ]
    weights = rng.standard_normal((3, 2))
    for (inputs, labels), update in zip(
        blocks,
        _compute_sgd_updates(blocks, weights, learning_rates, 4, 42, 7),
        strict=True,
    ):
        local_weights = weights.copy()
        for batch in make_block_rng(inputs, 42, 7).integers(
            len(inputs), size=(math.ceil(len(inputs) / 4), 4)
        ):
            local_weights -= (
                learning_rates
                / 4
                * (
                    inputs[batch].T
                    @ (sigmoid(inputs[batch] @ local_weights) - labels[batch])
                )
            )
        assert update == pytest.approx(local_weights - weights, abs=1e-13)
