"""Histogram-based regression trees with level-wise growth, and conversion to an MLlib model.

A set of rows is summarized by four sufficient statistics (``Tree.sums``): total weight, weighted
sum of residuals, weighted sum of squared residuals, and row count. A histogram holds these
statistics by node, feature and bin.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from rigtally.sources.scratch import new_scratch_dir

BINS = 32
# Minimum rows for a split's larger child to use histogram subtraction instead of aggregation.
MIN_INFERRED_ROWS = 20_000
# Below this fraction of the root's squared residuals, subtraction would lose too much precision.
MIN_INFERRED_SHARE = 1e-4

_SAVED_NODE = (
    "treeID int, nodeData struct<id:int, prediction:double, impurity:double, "
    "impurityStats:array<double>, rawCount:bigint, gain:double, leftChild:int, rightChild:int, "
    "split:struct<featureIndex:int, leftCategoriesOrThreshold:array<double>, numCategories:int>>"
)


@dataclass
class Tree:
    """A regression tree over features binned at ``cuts``, with nodes numbered in insertion order.

    Each split is a tuple of (node, feature, last bin of the left child). The children of split
    ``k`` are nodes ``2k + 1`` and ``2k + 2``. Nodes from ``first_open`` onward are open, meaning
    they can still be split. An ``inferred`` node's histogram is its parent's minus its sibling's.
    """

    cuts: Sequence[np.ndarray]
    levels_left: int
    first_open: int = 0
    splits: list[tuple[int, int, int]] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)
    sums: list[list[float]] = field(default_factory=list)
    inferred: dict[int, tuple[int, int]] = field(default_factory=dict)

    @property
    def growing(self) -> bool:
        """Whether the tree can grow another level."""
        return self.levels_left > 0 and self.first_open < len(self.sums)

    @property
    def summed_bins(self) -> int:
        """The maximum number of histogram bins a task aggregates for the open nodes."""
        open_nodes = range(self.first_open, 2 * len(self.splits) + 1)
        num_aggregated_nodes = sum(node not in self.inferred for node in open_nodes)
        return num_aggregated_nodes * sum(
            len(cut_points) + 1 for cut_points in self.cuts
        )

    def add_level(self, root_stats: list[float], best_splits: Sequence[tuple]) -> None:
        """Split the open nodes using the output of ``find_best_splits``."""
        self.sums = self.sums or [root_stats]
        node_offset, self.first_open = self.first_open, len(self.sums)
        for node, feature, last_bin, gain, left, right in (
            best_splits if self.levels_left else ()
        ):
            self.splits.append((node_offset + node, feature, last_bin))
            self.gains.append(gain)
            self.sums += [left, right]
            children = len(self.sums) - 2, len(self.sums) - 1
            smaller, larger = sorted(children, key=lambda child: self.sums[child][3])
            _, _, sum_squares, row_count = self.sums[larger]
            if (
                row_count >= MIN_INFERRED_ROWS
                and sum_squares >= MIN_INFERRED_SHARE * self.sums[0][2]
            ):
                self.inferred[larger] = node_offset + node, smaller
        self.levels_left -= 1

    def open_histogram(self, level_histograms: Sequence[np.ndarray]) -> np.ndarray:
        """Build the histogram of all open nodes from the per-level aggregates so far."""
        histogram = np.concatenate(level_histograms, axis=1)
        for node, (parent, sibling) in self.inferred.items():
            difference = histogram[:, parent] - histogram[:, sibling]
            # Zero out empty bins so rounding noise cannot break ties between equivalent splits.
            histogram[:, node] = np.where(difference[3] > 0, difference, 0)
        return histogram[:, self.first_open :]

    def means(self) -> np.ndarray:
        """Return each node's mean residual, or 0 for an empty node."""
        return np.array(
            [total / weight if weight else 0.0 for weight, total, *_ in self.sums]
        )

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total reduction in squared error."""
        feature_gains = np.zeros(len(self.cuts))
        for (node, feature, _), gain in zip(self.splits, self.gains):
            feature_gains[feature] += gain * self.sums[node][0]
        return feature_gains / (feature_gains.sum() or 1.0)


def compute_cut_points(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Compute thresholds that divide a feature sample into about ``BINS`` bins of similar weight.

    As in MLlib, any part of ``expected_weight`` not covered by nonzero values is assigned to zero.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 1e-9:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= BINS:
        return midpoints
    # A sample exceeding the expected weight yields extra bins, capped so the index fits in a byte.
    cum_weights = np.cumsum(np.bincount(inverse, weights))
    steps = np.arange(1, 256)
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        steps * expected_weight / BINS,
        "right",
    )
    # When one value's weight spans several bins, shift the duplicate cuts to the following values.
    cut_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[cut_indices[cut_indices < len(midpoints)]]


def find_best_splits(
    histogram: np.ndarray, cut_counts: Sequence[int], min_leaf_rows: int
) -> tuple[list[float], list[tuple]]:
    """Return the first node's statistics and each node's best split by variance reduction.

    Each split includes its gain and the statistics of both children. Nodes with no valid split
    are omitted.
    """
    left = np.cumsum(histogram, axis=-1)
    right = left[..., -1:] - left
    totals = left + right
    node_stats = totals[:, :, np.argmax(np.greater(cut_counts, 0)), 0]
    impurity = _variance(node_stats)[:, None, None]
    weight = np.maximum(totals[0], 1)
    gains = (
        impurity
        - left[0] / weight * _variance(left)
        - right[0] / weight * _variance(right)
    )
    is_valid = (np.minimum(left[3], right[3]) >= min_leaf_rows) & (impurity > 0)
    best_splits = []
    for node, node_gains in enumerate(np.where(is_valid, gains, 0)):
        best_cut = divmod(int(node_gains.argmax()), node_gains.shape[1])
        if node_gains[best_cut] > 0:
            child_stats = [
                stats[:, node, *best_cut].tolist() for stats in (left, right)
            ]
            best_splits.append(
                (node, *best_cut, float(node_gains[best_cut]), *child_stats)
            )
    return node_stats[:, 0].tolist(), best_splits


def as_one_model(
    spark: SparkSession, trees: Sequence[Tree], learning_rate: float
) -> GBTRegressionModel:
    """Build a standard MLlib model by writing the trees in MLlib's format and loading them back."""
    model_dir = new_scratch_dir(spark, "trees")
    num_features = len(trees[0].cuts)

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        identifiers = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": "boosted",
        }
        model_info = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "numFeatures": num_features,
        }
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(identifiers | model_info | params | extra_fields)

    def write_rows(
        name: str, rows: list[tuple], schema: str, file_format: str = "parquet"
    ) -> None:
        rows = spark.sparkContext.parallelize(rows, 1)
        df = spark.createDataFrame(rows, schema, verifySchema=False)
        df.write.save(f"{model_dir}/{name}", file_format)

    tree_metadata = build_metadata("DecisionTreeRegressionModel")
    tree_rows = [
        (i, tree_metadata, float(learning_rate if i else 1)) for i in range(len(trees))
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _to_mllib_nodes(tree)
    ]
    model_metadata = build_metadata("GBTRegressionModel", numTrees=len(trees))
    write_rows("metadata", [(model_metadata,)], "value string", "text")
    write_rows(
        "treesMetadata", tree_rows, "treeID int, metadata string, weights double"
    )
    write_rows("data", node_rows, _SAVED_NODE)
    return GBTRegressionModel.load(model_dir)


def _to_mllib_nodes(tree: Tree) -> Iterator[tuple]:
    """Yield nodes in MLlib's storage format, which requires child IDs to exceed their parent's."""
    internal_nodes = {
        node: (
            gain,
            2 * k + 1,
            2 * k + 2,
            (feature, [float(tree.cuts[feature][last_bin])], -1),
        )
        for k, ((node, feature, last_bin), gain) in enumerate(
            zip(tree.splits, tree.gains)
        )
    }
    leaf = (-1.0, -1, -1, (-1, [], -1))
    means = tree.means().tolist()
    variances = _variance(np.transpose(tree.sums)).tolist()
    for node, (*stats, count) in enumerate(tree.sums):
        yield node, means[node], variances[node], stats, int(
            count
        ), *internal_nodes.get(node, leaf)


def _variance(stats: np.ndarray) -> np.ndarray:
    weight = np.maximum(stats[0], 1)
    return (stats[2] - stats[1] * stats[1] / weight) / weight
