"""Tests that gradient boosting matches MLlib and trains all labels in shared passes over the data."""

from dataclasses import replace

import pytest
from pyspark.ml.regression import GBTRegressor

from moundline.models.training import TreeModel, gradient_boosting
from moundline.sources.scratch import materialize

FEATURES = ("smooth", "constant", "coarse", "patchy", "kind")
LABELS = {"p_flag": "flag", "predicted": "amount", "p_never": "never"}
MODEL = TreeModel(FEATURES, LABELS, gradient_boosting, key=["id"])


def make_synthetic_rows(spark, num_rows):
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id",
        "randn(1) AS smooth",
        "7 AS constant",
        "id % 5 - 2 AS coarse",
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN 0 ELSE rand(2) END"
        " AS patchy",
        "element_at(array('FF', 'SL', NULL), int(id % 3) + 1) AS kind",
    )
    amount_expr = "smooth * coarse + nvl2(patchy, 1, -2) + int(kind <=> 'SL') + randn(3) AS amount"
    return materialize(
        df.selectExpr("*", amount_expr, "smooth > randn(4) AS flag", "false AS never")
    )


@pytest.mark.parametrize("size", [1, 3_000, 45_000])
def test_saved_trees_match_mllib(spark, tmp_path, size):
    def make_mllib_regressor(**column_params):
        return GBTRegressor(
            maxIter=4,
            maxDepth=3,
            minInstancesPerNode=200,
            stepSize=0.3,
            **column_params,
        )

    df = make_synthetic_rows(spark, size + 500)
    results = []
    for learner, model_dir in (
        (replace(gradient_boosting, trees=4), str(tmp_path)),
        (make_mllib_regressor, None),
    ):
        model = replace(MODEL, learner=learner)
        fitted = model.fit(df.filter(f"id < {size}"), model_dir)
        scored = model.score(fitted, df.filter(f"id >= {size}")).toArrow().sort_by("id")
        importances = [
            ensemble.featureImportances.toArray()
            for ensemble in model.ensembles(fitted).values()
        ]
        results.append(
            [*(scored[output].to_numpy() for output in LABELS), *importances]
        )
    for actual, expected in zip(*results):
        assert actual == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_all_labels_share_each_training_pass(spark):
    df = make_synthetic_rows(spark, 3_000)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        MODEL.fit(df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tree_levels = 15 * 3
    assert (
        tree_levels
        <= len(sc.statusTracker().getJobIdsForGroup("boosting"))
        < tree_levels + 15
    )


def test_fit_rejects_null_labels(spark):
    df = make_synthetic_rows(spark, 10).replace(False, None, "never")
    with pytest.raises(ValueError, match="10 training labels"):
        MODEL.fit(df)
