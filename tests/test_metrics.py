"""Tests for validation splits, evaluation metrics and Shapley values."""

import itertools
import math
from collections import Counter
from datetime import date
from functools import partial

import numpy as np
import pytest

from moundline.models import explain, metrics
from moundline.models.training import MISSING_VALUE_SENTINEL, TreeModel, random_forest
from moundline.sources.schemas import create_small_dataframe
from tests.support import make_dataframe, pitches, roc_auc, collect_sorted_rows


def test_holdout_is_latest_month_with_results(spark):
    days = date(2023, 9, 30), date(2024, 8, 31), date(2024, 9, 1), date(2024, 9, 20)
    no_result = {"game_date": date(2024, 10, 1), "events": None}
    df = pitches(spark, *({"game_date": day} for day in days), no_result)
    actual = collect_sorted_rows(
        metrics.validation_splits(df.union(df)), "game_date", "split"
    )
    assert actual == list(zip(days, ["train", "test", "holdout", "holdout"]))


def test_folds_are_grouped_by_game_and_balanced(spark):
    df = pitches(
        spark, *({"game_pk": 5 * game} for game in range(250) for _ in range(2))
    )
    folds = set(collect_sorted_rows(metrics.validation_splits(df), "game_pk", "fold"))
    assert folds == set(
        collect_sorted_rows(
            metrics.validation_splits(df.repartition(3)), "game_pk", "fold"
        )
    )
    fold_sizes = Counter(fold for _, fold in folds)
    assert len(folds) == 250 and all(
        25 <= fold_sizes[fold] <= 75 for fold in range(1, 6)
    )


def test_classification_metrics_match_definitions(spark):
    rng = np.random.default_rng(8)
    probs = rng.integers(0, 21, 500) / 20
    labels = rng.random(500) < probs
    rows = [
        *zip(["mixed"] * 500, labels.tolist(), probs.tolist()),
        ("one class", False, 0.2),
    ]
    scored_df = create_small_dataframe(
        spark, rows, {"set": "string", "label": "boolean", "probability": "double"}
    )

    predictions = probs >= 0.5
    tp = (predictions & labels).sum()
    fp = (predictions & ~labels).sum()
    rates = (predictions == labels).mean(), tp / predictions.sum(), tp / labels.sum()
    assert collect_sorted_rows(metrics.classification_metrics(scored_df, ["set"])) == [
        pytest.approx(
            ("mixed", 500, labels.sum(), tp, fp, *rates, roc_auc(labels, probs))
        ),
        ("one class", 1, 0, 0, 0, 1.0, None, None, None),
    ]


def test_regression_metrics_match_definitions(spark):
    rows = [("a", 1.0, 2.0), ("a", 5.0, 4.0), ("flat", 0.1, 0.1), ("flat", 0.1, 2.1)]
    scored_df = create_small_dataframe(
        spark, rows, {"set": "string", "y": "double", "guess": "double"}
    )
    assert collect_sorted_rows(
        metrics.regression_metrics(scored_df, ["set"], "y", "guess", baseline=3.0)
    ) == [
        pytest.approx(("a", 2, 3.0, 2.0, 1.0, 1.0, 0.75)),
        pytest.approx(("flat", 2, 0.1, 2.9, math.sqrt(2), 1.0, None)),
    ]


def test_calibration_keeps_empty_bins_and_puts_probability_one_in_last_bin(spark):
    schema = {f"is_{name}": "boolean" for name in metrics.OUTCOMES}
    schema |= {f"p_{name}": "double" for name in metrics.OUTCOMES}
    defaults = {
        name: False if dtype == "boolean" else 0.0 for name, dtype in schema.items()
    }
    hits = (True, 1.0), (False, 0.9), (False, 0.1)
    scored_df = make_dataframe(
        spark, schema, ({**defaults, "is_hit": hit, "p_hit": p} for hit, p in hits)
    )
    bins = collect_sorted_rows(metrics.calibration_table(scored_df))
    assert len(bins) == 30
    assert bins[0] == ("hit", 0, 0, 0, None, None, 3, 1)
    assert bins[1] == ("hit", 1, 1, 0, 0.1, 0.0, 3, 1)
    assert bins[9] == ("hit", 9, 2, 1, 0.95, 0.5, 3, 1)


def conditional_expectation(tree, node, row, known_features):
    """Return the tree's expected prediction given only the row's known features.

    Splits on unknown features average both branches, weighted by training row count.
    """
    if node.leftChild < 0:
        return node.prediction
    left = tree[node.leftChild]
    right = tree[node.rightChild]
    if node.split.featureIndex in known_features:
        goes_left = (
            row[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        )
        return conditional_expectation(
            tree, left if goes_left else right, row, known_features
        )
    outputs = [
        conditional_expectation(tree, child, row, known_features)
        for child in (left, right)
    ]
    return np.average(outputs, weights=[left.impurityStats[0], right.impurityStats[0]])


def shapley_by_permutations(trees, row):
    def evaluate(coalition):
        return np.mean(
            [conditional_expectation(tree, tree[0], row, coalition) for tree in trees]
        )

    permutations = list(itertools.permutations(range(len(row))))
    contributions = np.zeros(len(row))
    for permutation in permutations:
        for i, feature in enumerate(permutation):
            contributions[feature] += evaluate(permutation[: i + 1]) - evaluate(
                permutation[:i]
            )
    return contributions / len(permutations)


def test_attributions_are_exact_shapley_values(spark):
    rng = np.random.default_rng(9)
    inputs = rng.integers(0, 6, (600, 4)).astype(float)
    labels = rng.random(600) < 0.1 + 0.02 * inputs[:, 0] * inputs[:, 1] + 0.3 * (
        inputs[:, 2] == 3
    )
    records = [[i, *row, bool(labels[i])] for i, row in enumerate(inputs.tolist())]
    records[0][1], records[1][1], records[2][1] = None, math.nan, math.inf
    inputs[:3, 0] = MISSING_VALUE_SENTINEL
    df = create_small_dataframe(
        spark, records, {"id": "int", **dict.fromkeys("abcd", "double"), "y": "boolean"}
    )

    estimator_factory = partial(random_forest, numTrees=3, minInstancesPerNode=10)
    model = TreeModel(tuple("abcd"), {"p_y": "y"}, estimator_factory, key=["id"])
    fitted = model.fit(df)
    explanations = np.array(
        [
            row[2:]
            for row in collect_sorted_rows(
                explain.explain_predictions(model, fitted, df)
            )
        ]
    )
    assert explanations[:, 1:].sum(axis=1) == pytest.approx(explanations[:, 0])

    trees = explain.read_trees(spark, model.ensembles(fitted)["p_y"])
    for i in range(5):
        assert explanations[i, 2:] == pytest.approx(
            shapley_by_permutations(trees, inputs[i])
        )
