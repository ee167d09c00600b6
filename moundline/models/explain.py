"""Global feature importance and per-at-bat SHAP values for the outcome random forests.

The SHAP values are exact for the trees' own conditional expectations (Lundberg et al. 2020).
A leaf's contribution depends only on which of its few path conditions a row satisfies, so it is
precomputed once per leaf (Yang 2021), and explaining a batch of rows is a table lookup.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from moundline.models.training import FEATURES_COLUMN, TreeModel
from moundline.session import map_concurrently
from moundline.sources.schemas import create_empty_dataframe, create_small_dataframe
from moundline.sources.scratch import make_scratch_folder

# Maps each feature on the path to a node to (lower bound, upper bound, fraction of rows in bounds).
PathConditions = Mapping[int, tuple[float, float, float]]


def _target_name(output_col: str) -> str:
    return output_col.removeprefix("p_")


def feature_importance(
    spark: SparkSession, model: TreeModel, fitted_model: PipelineModel | None
) -> DataFrame:
    """Rank each target's features by their share of the total error reduction."""
    importances = [
        (_target_name(output_col), feature, float(importance))
        for output_col, ensemble in (
            model.ensembles(fitted_model) if fitted_model else {}
        ).items()
        for feature, importance in zip(
            model.features, ensemble.featureImportances.toArray()
        )
    ]
    schema = {"target": "string", "feature": "string", "importance": "double"}
    rank_window = Window.partitionBy("target").orderBy(F.desc("importance"), "feature")
    rank = F.row_number().over(rank_window)
    return create_small_dataframe(spark, importances, schema).withColumn("rank", rank)


def read_trees(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> list[dict[int, Row]]:
    """Collect each tree's nodes by ID. The result is bounded by forest size, not data size."""
    path = f"{make_scratch_folder(spark)}/forest"
    forest.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    trees: list[dict[int, Row]] = [{} for _ in range(forest.getNumTrees)]
    for node in nodes.collect():
        trees[node.treeID][node.id] = node
    return trees


def _iter_leaves(
    tree: Mapping[int, Row], node: Row, conditions: PathConditions
) -> Iterator[tuple[float, PathConditions]]:
    if node.leftChild < 0:
        yield node.prediction, conditions
        return
    feature, (threshold,) = (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold,
    )
    low, high, fraction = conditions.get(feature, (-np.inf, np.inf, 1.0))
    child_intervals = {
        node.leftChild: (low, min(high, threshold)),
        node.rightChild: (max(low, threshold), high),
    }
    for child, interval in child_intervals.items():
        child_fraction = fraction * tree[child].impurityStats[0] / node.impurityStats[0]
        yield from _iter_leaves(
            tree, tree[child], {**conditions, feature: (*interval, child_fraction)}
        )


def _build_leaf_shap_table(fractions: np.ndarray) -> np.ndarray:
    """Tabulate SHAP values for reaching a leaf, by condition and bitmask of satisfied conditions.

    If each feature is known with probability t, the probability of reaching the leaf is a product
    that is polynomial in t. A Shapley value is the integral over t of one factor's derivative times
    the other factors (Owen 1972), which Gauss-Legendre quadrature evaluates exactly.
    """
    depth = len(fractions)
    satisfied = (np.arange(2**depth) >> np.arange(depth)[:, None]) & 1
    derivatives = satisfied - fractions[:, None]
    points, weights = np.polynomial.legendre.leggauss(depth)
    factors = fractions[:, None, None] + derivatives[:, :, None] * (points + 1) / 2
    return derivatives * ((factors.prod(axis=0) / factors) @ weights) / 2


def _compute_shap_values(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> tuple[float, Column]:
    """Return the forest's mean prediction and an array column of per-feature SHAP values."""
    trees = read_trees(spark, forest)
    base_value, leaf_tables = 0.0, []
    for tree in trees:
        for prediction, conditions in _iter_leaves(tree, tree[0], {}):
            value = prediction / len(trees)
            low, high, fractions = np.array(list(conditions.values())).reshape(-1, 3).T
            base_value += value * fractions.prod()
            if conditions:
                leaf_tables.append(
                    (
                        list(zip(conditions, low, high)),
                        value * _build_leaf_shap_table(fractions),
                    )
                )

    @F.pandas_udf("array<double>")
    def compute_contributions(vectors: pd.Series) -> pd.Series:
        inputs = np.stack(vectors.to_numpy(), axis=1)
        shap_values = np.zeros_like(inputs)
        for bounds, table in leaf_tables:
            bitmask = np.zeros(len(vectors), np.intp)
            for feature, lower, upper in reversed(bounds):
                bitmask = 2 * bitmask + (
                    (inputs[feature] > lower) & (inputs[feature] <= upper)
                )
            for (feature, _, _), shap_by_bitmask in zip(bounds, table):
                shap_values[feature] += shap_by_bitmask[bitmask]
        return pd.Series(list(shap_values.T))

    return float(base_value), compute_contributions(
        vector_to_array(F.col(FEATURES_COLUMN))
    )


def explain_predictions(
    model: TreeModel, fitted_model: PipelineModel | None, df: DataFrame
) -> DataFrame:
    """Return SHAP values for a random forest's probabilities, one row per input row and target.

    ``base_value`` and the ``shap_<feature>`` columns sum to ``probability``.
    """
    spark = df.sparkSession
    shap_cols = [f"shap_{feature}" for feature in model.features]
    if fitted_model is None:
        value_schema = dict.fromkeys(
            ["probability", "base_value", *shap_cols], "double"
        )
        key_schema = dict(df.select(*model.key).dtypes)
        return create_empty_dataframe(
            spark, {**key_schema, "target": "string", **value_schema}
        )

    def build_explanation(output_col: str) -> Column:
        base_value, shap_values = _compute_shap_values(
            spark, model.ensembles(fitted_model)[output_col]
        )
        return F.struct(
            F.lit(_target_name(output_col)).alias("target"),
            F.col(output_col).alias("probability"),
            F.lit(base_value).alias("base_value"),
            shap_values.alias("shap"),
        )

    # Computing SHAP values costs far more than the read, so repartition to use all cores.
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        df = df.repartition(parallelism, *model.key)
    explanations = F.array(*map_concurrently(spark, build_explanation, model.labels))
    return (
        model.score(fitted_model, df, FEATURES_COLUMN)
        .select(*model.key, F.inline(explanations))
        .selectExpr(
            "*", *(f"shap[{index}] AS {name}" for index, name in enumerate(shap_cols))
        )
        .drop("shap")
    )
