"""Gradient-boosted regression trees trained on multiple labels at once.

``GBTRegressor`` keeps several JVM objects per row and label, and scans them for every level of
every tree. Here the executors store one byte per row and feature, and one pass aggregates the
histograms for all labels. Candidate splits, gains and leaves follow MLlib, so the trees match.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.sources.scratch import cached

BINS = 32
# Approximate sample size for computing bin edges. The trees are trained on all rows.
EDGE_SAMPLE_ROWS = 10_000
BATCHES_PER_BLOCK = 5

_EPSILON = np.finfo(float).eps
_ROOT_NODE_ID = 1


class BoostedTrees(
    Transformer, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Pipeline stage that evaluates one label's fitted ensemble as a SQL expression."""

    formula = Param(Params._dummy(), "formula", "SQL for the weighted sum of the trees")
    importances = Param(
        Params._dummy(), "importances", "each feature's share of the error removed"
    )

    @property
    def featureImportances(self) -> DenseVector:
        """Feature importances, exposed under the same name as in MLlib's ensembles."""
        return DenseVector(self.getOrDefault(self.importances))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getPredictionCol(), F.expr(self.getOrDefault(self.formula))
        )


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib's trees for this seed, which ``DataFrame.sample`` does not."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    derived_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, derived_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _compute_bin_edges(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return midpoints for roughly equal-frequency bins, zero-padding to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (num_zeros := expected_size - counts.sum()) > 100 * _EPSILON * counts.sum():
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    edges, cum_counts = [], counts.cumsum().tolist()
    target = stride = expected_size / BINS
    for midpoint, cum_count, next_cum_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(cum_count - target) < abs(next_cum_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def _build_binned_blocks(
    df: DataFrame, edges: Mapping[str, np.ndarray], labels: Sequence[str]
) -> RDD:
    """Convert rows to an RDD of (binned feature matrix, label matrix) blocks."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_BLOCK)):
            block = pa.Table.from_batches(chunk)
            bins = [
                np.searchsorted(cuts, block[name].to_numpy())
                for name, cuts in edges.items()
            ]
            targets = [block[name].to_numpy() for name in labels]
            matrices = {
                "bins": np.array(bins, np.uint8),
                "truth": np.array(targets, float),
            }
            yield pa.record_batch(
                {name: [matrix.tobytes()] for name, matrix in matrices.items()}
            )

    def deserialize_block(block: tuple[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
        bins = np.frombuffer(block[0], np.uint8)
        targets = np.frombuffer(block[1], float)
        return bins.reshape(len(edges), -1), targets.reshape(len(labels), -1)

    return df.mapInArrow(serialize_blocks, "bins binary, truth binary").rdd.map(
        deserialize_block
    )


def _variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count


class _Tree:
    """Binary regression tree in which node ``n`` has children ``2n`` and ``2n + 1``.

    A node's moments are the count, sum and sum of squares of the target.
    """

    def __init__(self, depth: int, weight: float, num_features: int):
        self.weight = weight
        self.moments = np.zeros((2 ** (depth + 1), 3))
        self.splits: dict[int, tuple[int, int]] = {}
        self.error_removed = np.zeros(num_features)
        self.open = [_ROOT_NODE_ID]

    def values(self) -> np.ndarray:
        """Return each node's prediction, scaled by the tree weight."""
        return self.moments[:, 1] / np.maximum(self.moments[:, 0], 1) * self.weight

    def grow(self, histograms: np.ndarray, min_leaf_rows: int) -> None:
        """Split each open node on the feature and bin with the largest variance reduction."""
        nodes, self.open = self.open, []
        for node in nodes:
            left = histograms[:, :, node].cumsum(axis=2)
            right = left[:, :, -1:] - left
            if node == _ROOT_NODE_ID:
                self.moments[node] = (left + right)[:, np.argmax(right[0, :, 0] > 0), 0]
            count, variance = self.moments[node, 0], _variance(self.moments[node])
            with np.errstate(divide="ignore", invalid="ignore"):
                weighted_variances = [
                    side[0] / count * _variance(side) for side in (left, right)
                ]
            is_valid = np.minimum(left[0], right[0]) >= min_leaf_rows
            gains = np.where(
                is_valid, variance - weighted_variances[0] - weighted_variances[1], 0
            )
            feature, split_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
            if gains[feature, split_bin] > 0:
                self.splits[node] = feature, split_bin
                self.error_removed[feature] += gains[feature, split_bin] * count
                for child, side in enumerate((left, right), 2 * node):
                    self.moments[child] = side[:, feature, split_bin]
                    if abs(_variance(self.moments[child])) >= _EPSILON:
                        self.open.append(child)

    def sql(self, edges: Mapping[str, np.ndarray], node: int = _ROOT_NODE_ID) -> str:
        """Render the tree's weighted prediction as SQL over the feature columns in ``edges``."""
        if node not in self.splits:
            return f"{self.values()[node]:.17e}"
        feature, split_bin = self.splits[node]
        name = list(edges)[feature]
        left, right = (self.sql(edges, child) for child in (2 * node, 2 * node + 1))
        return f"if({name} <= {edges[name][split_bin]:.17e}, {left}, {right})"


def _compute_histograms(
    blocks: RDD, ensembles: Sequence[list[_Tree]], num_nodes: int, num_bins: int
) -> np.ndarray:
    """Aggregate the three moments by feature, node and bin for each ensemble's last tree."""
    tree_states = [
        [(tree.splits, tree.values()) for tree in trees] for trees in ensembles
    ]

    def assign_nodes(
        splits: Mapping[int, tuple[int, int]], binned: np.ndarray
    ) -> np.ndarray:
        node_ids = np.full(binned.shape[1], _ROOT_NODE_ID, np.uint16)
        for node, (feature, split_bin) in splits.items():
            node_ids += (node_ids == node) * (
                np.uint16(node) + (binned[feature] > split_bin)
            )
        return node_ids.astype(np.intp)

    def aggregate_block(block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        binned, labels = block
        histograms = np.empty((len(labels), 3, len(binned), num_nodes * num_bins))
        for histogram, label, (*prior_trees, (current_splits, _)) in zip(
            histograms, labels, tree_states
        ):
            predicted = sum(
                values[assign_nodes(splits, binned)] for splits, values in prior_trees
            )
            # The first tree fits the label; later trees fit the negative gradient of squared error.
            target = 2 * (label - predicted) if prior_trees else label.copy()
            powers, offsets = (None, target, target * target), assign_nodes(
                current_splits, binned
            ) * num_bins
            for feature, column in enumerate(binned):
                indices = offsets + column
                histogram[:, feature] = [
                    np.bincount(indices, weights, num_nodes * num_bins)
                    for weights in powers
                ]
        return histograms.reshape(*histograms.shape[:-1], num_nodes, num_bins)

    # Unlike treeReduce, reduce sums the partition results in a deterministic order.
    return blocks.map(aggregate_block).reduce(add)


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Squared-error gradient boosting. The first tree has weight 1, and later trees ``step``."""

    trees: int
    depth: int
    min_leaf_rows: int
    step: float

    def fit(
        self,
        df: DataFrame,
        num_rows: int,
        features: Sequence[str],
        labels: Mapping[str, str],
        seed: int,
    ) -> list[BoostedTrees]:
        """Fit one ensemble per ``output: label`` pair on ``num_rows`` rows of finite doubles."""
        fraction = min(EDGE_SAMPLE_ROWS / num_rows, 1)
        with cached(df.select(*features, *dict.fromkeys(labels.values()))) as cached_df:
            sample = _sample_like_mllib(
                cached_df.select(*features), fraction, seed
            ).toArrow()
            edges = {
                name: _compute_bin_edges(sample[name].to_numpy(), fraction * num_rows)
                for name in features
            }
            blocks = _build_binned_blocks(cached_df, edges, list(labels.values()))
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            num_invalid = blocks.map(
                lambda block: np.count_nonzero(~np.isfinite(block[1]))
            ).sum()
        try:
            if num_invalid:
                raise ValueError(
                    f"{num_invalid} training labels are null or not finite"
                )
            ensembles = self._grow(blocks, edges, len(labels))
        finally:
            blocks.unpersist()
        return [
            _stage(output_col, trees, edges)
            for output_col, trees in zip(labels, ensembles)
        ]

    def _grow(
        self, blocks: RDD, edges: Mapping[str, np.ndarray], num_labels: int
    ) -> list[list[_Tree]]:
        ensembles: list[list[_Tree]] = [[] for _ in range(num_labels)]
        num_bins = max(map(len, edges.values())) + 1
        for index in range(self.trees):
            for trees in ensembles:
                trees.append(_Tree(self.depth, self.step if index else 1.0, len(edges)))
            for level in range(self.depth):
                if any(trees[-1].open for trees in ensembles):
                    histograms = _compute_histograms(
                        blocks, ensembles, 2 ** (level + 1), num_bins
                    )
                    for trees, histogram in zip(ensembles, histograms):
                        trees[-1].grow(histogram, self.min_leaf_rows)
        return ensembles


def _stage(
    output_col: str, trees: Sequence[_Tree], edges: Mapping[str, np.ndarray]
) -> BoostedTrees:
    feature_gains = sum(tree.error_removed for tree in trees)
    stage = BoostedTrees()
    stage.set(stage.predictionCol, output_col)
    # Codegen would turn chained additions into a single method too large for the JVM to compile.
    tree_exprs = ", ".join(tree.sql(edges) for tree in trees)
    stage.set(
        stage.formula,
        f"aggregate(array({tree_exprs}), 0D, (total, part) -> total + part)",
    )
    stage.set(stage.importances, (feature_gains / (feature_gains.sum() or 1)).tolist())
    return stage
