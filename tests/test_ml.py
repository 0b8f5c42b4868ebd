"""Tests for category indexing, logistic regression and ROC AUC."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer

from tallymill.core.literals import create_literal_df
from tallymill.ml.categories import CategoryIndex
from tallymill.ml.grouped_logistic import fit_logistic_per_group
from tallymill.ml.logistic import fit_logistic
from tallymill.ml.roc import area_under_roc, binned_auc_per_score
from tallymill.plans.points.queries import FEATURES, point_classifier, roc_auc_binned
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import read_rows, write_tables

POINTS_SCHEMA = "x double, y double, label int"


def generate_noisy_points(count, seed=3):
    rng = np.random.default_rng(seed)
    xy = rng.normal(size=(count, 2))
    labels = rng.random(count) < 1 / (1 + np.exp(-(xy @ [1.5, -0.5] + 0.3)))
    return [(x, y, int(label)) for (x, y), label in zip(xy.tolist(), labels)]


def compute_gradient(coefficients, points):
    design_matrix = np.array([[1.0, x, y] for x, y, _ in points])
    residuals = (
        0.5
        + np.tanh(design_matrix @ coefficients / 2) / 2
        - [label for *_, label in points]
    )
    return design_matrix.T @ residuals / len(points)


def test_category_index_matches_string_indexer_and_maps_unseen_to_null(spark):
    train_df = create_literal_df(
        spark, [(value,) for value in "cbbaadddB"], "kind string"
    )
    index = CategoryIndex.fit(train_df, "kind")
    labels = StringIndexer(inputCol="kind", outputCol="index").fit(train_df).labels
    assert dict(collect_tuples(index.table.select("kind_index", "kind"))) == dict(
        enumerate(labels)
    )
    test_df = create_literal_df(spark, [("a",), ("z",), (None,)], "kind string")
    assert_same_rows(index.apply(test_df), [("a", 1), ("z", None), (None, None)])


def test_point_classifier_matches_numpy_fit(spark, folder):
    points = [
        tuple(point.values())
        for point in read_rows(folder, "labelled_points")
        if point["label"] in (0, 1)
        and all(brute_force.is_finite(point[f]) for f in FEATURES)
    ]
    beta = brute_force.fit(
        [point[2:] for point in points], [point[1] for point in points]
    )
    expected = [(*point, *brute_force.score(beta, point[2:])[1:]) for point in points]
    assert_same_rows(point_classifier(spark, folder), expected, 1e-5)


@pytest.mark.parametrize(
    "label_of",
    [lambda x, y: int(x + 2 * y > 0.1), lambda x, y: 0, lambda x, y: 1],
    ids=["separable", "all_zero", "all_one"],
)
def test_separable_points_are_classified_correctly(spark, tmp_path, label_of):
    points = [
        (n, label_of(x, y), x, y)
        for n, (x, y, _) in enumerate(generate_noisy_points(2000))
    ]
    scored_df = point_classifier(spark, write_tables(tmp_path, labelled_points=points))
    assert scored_df.where("prediction = label").count() == len(points)


@pytest.mark.parametrize("penalty", [0.0, 0.1])
def test_grouped_fit_matches_mllib(spark, penalty):
    groups = {
        None: generate_noisy_points(300, seed=1),
        "a": generate_noisy_points(200, seed=2),
    }
    keyed_rows = [(key, *point) for key, points in groups.items() for point in points]
    df = create_literal_df(spark, keyed_rows, f"key string, {POINTS_SCHEMA}")
    expected = []
    for key, points in groups.items():
        model = fit_logistic(
            create_literal_df(spark, points, POINTS_SCHEMA),
            ["x", "y"],
            "label",
            penalty,
        )
        expected.append(
            (key, penalty, len(points), [value for _, value in model.terms()], True)
        )
    models_df = fit_logistic_per_group(df, ["key"], ["x", "y"], "label", [penalty])
    assert_same_rows(models_df, expected, 1e-5)


def test_grouped_fit_converges_on_degenerate_groups(spark):
    points = generate_noisy_points(200)
    groups = {
        "constant": [(x, 4.0, label) for x, _, label in points],
        "collinear": [(x, 2 * x, label) for x, _, label in points],
        "separable": [(x, y, int(x > 0)) for x, y, _ in points if abs(x) > 0.3],
        # Undamped Newton steps overshoot on these rows and fail to converge.
        "overshooting": [(0.0, 0.0, 0)] * 50
        + [(0.0, 0.0, 1), *[(0.001, 0.0, 0)] * 50, (100.0, 0.0, 0)]
        + [(-1.0, 0.0, 0)] * 5
        + [(-1.0, 0.0, 1)] * 10,
    }
    keyed_rows = [(key, *point) for key, rows in groups.items() for point in rows]
    df = create_literal_df(spark, keyed_rows, f"key string, {POINTS_SCHEMA}")
    models = fit_logistic_per_group(df, ["key"], ["x", "y"], "label").collect()
    assert len(models) == len(groups)
    for model in models:
        assert (
            np.abs(compute_gradient(model.coefficients, groups[model.key])).max() < 1e-6
        ), model.key


def test_grouped_fit_flags_non_convergence_at_max_steps(spark, caplog):
    df = create_literal_df(
        spark,
        [(1, *point) for point in generate_noisy_points(50)],
        f"k int, {POINTS_SCHEMA}",
    )
    (model,) = fit_logistic_per_group(
        df, ["k"], ["x", "y"], "label", max_steps=2
    ).collect()
    assert not model.converged and caplog.messages == [
        "1 logistic models have not converged"
    ]


@pytest.mark.parametrize(
    "second", [lambda x, y: 4.0, lambda x, y: 2 * x, lambda x, y: x + y / 1e3]
)
def test_fit_logistic_converges_on_collinear_features(spark, second):
    points = [(x, second(x, y), label) for x, y, label in generate_noisy_points(200)]
    model = fit_logistic(
        create_literal_df(spark, points, POINTS_SCHEMA), ["x", "y"], "label"
    )
    assert (
        np.abs(compute_gradient([value for _, value in model.terms()], points)).max()
        < 1e-6
    )


def test_pipeline_scores_match_model_scores(spark):
    df = create_literal_df(spark, generate_noisy_points(200), POINTS_SCHEMA)
    model = fit_logistic(df, ["x", "y"], "label")
    scored_rows = model.as_pipeline(spark).transform(df).collect()
    assert_same_rows(
        [(*row.features.tolist(), float(row.probability[1])) for row in scored_rows],
        model.score(df).select("x", "y", "probability"),
    )


def test_auc_matches_mllib_evaluator(spark, low_limits):
    # Add zero to normalize -0.0, which only MLlib treats as a different score from 0.0.
    tied_points = [
        (round(x, 1) + 0.0, y, label) for x, y, label in generate_noisy_points(500)
    ]
    df = create_literal_df(spark, tied_points, POINTS_SCHEMA)
    expected = BinaryClassificationEvaluator(rawPredictionCol="x", numBins=0).evaluate(
        df
    )
    assert area_under_roc(df, "x", "label").first().roc_auc == pytest.approx(expected)


def test_auc_is_null_unless_both_classes_are_present(spark):
    df = create_literal_df(
        spark, [(0.5, 0.0, 1), (0.7, 0.0, 1), (None, 0.0, 0)], POINTS_SCHEMA
    )
    assert collect_tuples(area_under_roc(df, "x", "label")) == [(2, 0, None)]
    assert collect_tuples(area_under_roc(df.limit(0), "x", "label")) == [(0, 0, None)]


def test_binned_auc_approximates_exact_auc(spark, folder):
    points = [
        point
        for point in read_rows(folder, "labelled_points")
        if point["label"] in (0, 1)
    ]
    auc_rows = collect_tuples(roc_auc_binned(spark, folder))
    assert sorted(name for name, *_ in auc_rows) == list(FEATURES)
    for name, positives, negatives, auc in auc_rows:
        pairs = [
            (p[name], p["label"]) for p in points if brute_force.is_finite(p[name])
        ]
        assert (positives, positives + negatives) == (
            sum(label for _, label in pairs),
            len(pairs),
        )
        assert auc == pytest.approx(brute_force.pairwise_auc(pairs), abs=0.002)


def test_binning_separates_frequent_score_from_adjacent_scores(spark):
    points = [(1.0, 0.0, 0)] * 3000 + [
        (1.001, 0.0, 1),
        (0.999, 0.0, 1),
        (1.002, 0.0, 1),
    ]
    auc_df = binned_auc_per_score(
        create_literal_df(spark, points, POINTS_SCHEMA), ["x"], "label", bins=10
    )
    assert_same_rows(auc_df, [("x", 3, 3000, 2 / 3)])


def test_point_queries_handle_empty_input(spark, empty_folder):
    assert collect_tuples(point_classifier(spark, empty_folder)) == []
    assert_same_rows(
        roc_auc_binned(spark, empty_folder), [(f, 0, 0, None) for f in FEATURES]
    )
