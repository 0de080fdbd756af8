"""Train gradient-boosted trees for all cross-validation folds in shared passes over the data.

MLlib scans boxed rows once for every level of every tree of every fit. Here the rows are cached as columns of one-byte
bin indices, one pass serves all fits, and histograms are built only for the smaller of two sibling nodes. Thresholds,
loss and split selection follow ``GBTClassifier``, so the models match its output up to rounding error.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flintmill.concurrency import map_concurrently
from flintmill.filesystem import join_path
from flintmill.ml.binned_trees import BINNED_SCHEMA, Block, Tree, bin_rows, tally
from flintmill.ml.training import TrainingSet
from flintmill.workspace import new_scratch_path

# MLlib computes split thresholds from a sample of at least this many rows.
_SAMPLE_SIZE = 10_000
# Checkpoint interval in rounds. Truncating the lineage bounds task size and recomputation after an executor is lost.
_CHAINED_ROUNDS = 10
# Approximate maximum number of task results that one process merges in treeReduce.
_FAN_IN = 256

_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
    >
"""


def fit_boosted_folds(
    estimator: GBTClassifier, training: TrainingSet
) -> dict[int | None, GBTClassificationModel]:
    """Fit and return models keyed by held-out fold, with the model fitted to all rows under ``None``.

    All features are treated as numeric. Training uses the estimator's ``maxIter``, ``maxDepth``, ``maxBins``,
    ``stepSize`` and ``seed`` parameters.
    """
    spark = training.rows.sparkSession
    held_out_folds = [None, *range(len(training.fold_sizes))]
    thresholds = map_concurrently(
        spark,
        lambda fold: _find_split_thresholds(estimator, training, fold),
        held_out_folds,
    )
    # A larger-than-expected sample can produce one more bin than requested.
    bins = 1 + max(
        len(splits) for fit_thresholds in thresholds for splits in fit_thresholds
    )
    if bins > 256:
        raise ValueError(f"{bins} bins cannot be numbered by one byte.")
    train_df = training.rows.select(
        vector_to_array(col("features")).alias("features"), "label", "fold"
    )
    binned_df = train_df.mapInArrow(
        lambda batches: bin_rows(batches, held_out_folds, thresholds), BINNED_SCHEMA
    )
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    ensembles = zip(
        *_run_boosting_rounds(
            binned_df.rdd.map(Block.from_row),
            len(held_out_folds),
            estimator.getMaxDepth(),
            bins,
            weights,
        )
    )
    models = map_concurrently(
        spark,
        lambda fit: _to_mllib_model(spark, estimator, *fit, weights),
        zip(ensembles, thresholds),
    )
    return dict(zip(held_out_folds, models))


def _run_boosting_rounds(
    blocks: RDD, num_fits: int, depth: int, bins: int, weights: Sequence[float]
) -> Iterator[list[Tree]]:
    """Yield the trees of each boosting round, one per fit."""
    reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN)))

    def aggregate_stats(trees: list[Tree], level: int) -> list[np.ndarray]:
        partition_stats = cached_rdds[-1].mapPartitions(
            partial(tally, trees=trees, level=level, bins=bins)
        )
        return partition_stats.treeReduce(
            lambda acc, stats: list(map(np.add, acc, stats)), reduce_depth
        )

    cached_rdds, trees = [blocks.persist(StorageLevel.MEMORY_AND_DISK)], [
        Tree(depth, on_signs=True) for _ in range(num_fits)
    ]
    try:
        root_histograms, _ = aggregate_stats(trees, 0)
        for iteration, weight in enumerate(weights, start=1):
            histograms = [
                tree.grow(root_histogram)
                for tree, root_histogram in zip(trees, root_histograms)
            ]
            for level in range(1, depth):
                smaller_child_histograms, _ = aggregate_stats(trees, level)
                histograms = [
                    tree.grow(*stats)
                    for tree, *stats in zip(trees, smaller_child_histograms, histograms)
                ]

            fitted_trees, trees = trees, [Tree(depth) for _ in range(num_fits)]
            boosted_rdd = cached_rdds[-1].map(
                partial(Block.boosted, trees=fitted_trees, weight=weight)
            )
            cached_rdds.append(boosted_rdd.persist(StorageLevel.MEMORY_AND_DISK))
            if iteration % _CHAINED_ROUNDS == 0 and iteration < len(weights):
                boosted_rdd.checkpoint()
            root_histograms, sum_squares = aggregate_stats(trees, 0)
            cached_rdds.pop(0).unpersist()
            for tree, leaf_squares in zip(fitted_trees, sum_squares):
                tree.leaf_squares = leaf_squares
            yield fitted_trees
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _find_split_thresholds(
    estimator: GBTClassifier, training: TrainingSet, held_out_fold: int | None
) -> list[np.ndarray]:
    """Find each feature's candidate splits from the same sample that MLlib draws. Its RNG exists only in the JVM."""
    spark, sample_df = training.rows.sparkSession, training.without_fold(
        held_out_fold
    ).select("features")
    num_rows = sum(
        size for fold, size in enumerate(training.fold_sizes) if fold != held_out_fold
    )
    bins = min(estimator.getMaxBins(), num_rows)
    fraction = min(1.0, max(bins * bins, _SAMPLE_SIZE) / num_rows)
    if fraction < 1:
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            estimator.getSeed()
        ).nextInt()
        sample_rdd = sample_df._jdf.javaRDD().sample(False, fraction, seed)
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, sample_df._jdf.schema()),
            spark,
        )
    features = np.array(
        [
            vector
            for (vector,) in sample_df.select(
                vector_to_array(col("features"))
            ).collect()
        ]
    )
    return [
        _find_quantile_splits(values, fraction * num_rows, bins)
        for values in features.T
    ]


def _find_quantile_splits(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Return midpoints that form near equal-frequency bins. Any shortfall from ``expected_size`` counts as zeros."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    zero_count = expected_size - counts.sum()
    zero_index = np.searchsorted(values, 0)
    if zero_count > 0.5:
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    splits = []
    target_count = expected_size / bins
    cumulative_counts = np.cumsum(counts)
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            splits.append(midpoint)
            target_count += expected_size / bins
    return np.array(splits)


def _to_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
    weights: Sequence[float],
) -> GBTClassificationModel:
    """Save the trees in MLlib's persistence format and load them back as a model."""
    folder = new_scratch_path(spark, "ensemble")

    def build_metadata(class_name: str, params: dict[str, object], **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": uuid.uuid4().hex,
                "paramMap": params,
                "defaultParamMap": {},
                **sizes,
            }
        )

    def create_df(rows: list[tuple], schema: str) -> DataFrame:
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)

    param_map = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    sizes = {"numFeatures": len(thresholds), "numTrees": len(trees)}
    ensemble_metadata = build_metadata(
        "classification.GBTClassificationModel", param_map, **sizes
    )
    tree_metadata = build_metadata(
        "regression.DecisionTreeRegressionModel", {"maxDepth": estimator.getMaxDepth()}
    )
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _build_node_rows(tree, thresholds)
    ]
    create_df([(ensemble_metadata,)], "value string").write.text(
        join_path(folder, "metadata")
    )
    create_df(tree_rows, "treeID int, metadata string, weights double").write.parquet(
        join_path(folder, "treesMetadata")
    )
    create_df(node_rows, _NODE_SCHEMA).write.parquet(join_path(folder, "data"))
    return GBTClassificationModel.load(folder)


def _build_node_rows(
    tree: Tree, thresholds: Sequence[np.ndarray], node: int = 1, preorder_id: int = 0
) -> list[tuple]:
    """Build MLlib node rows for the subtree rooted at ``node``, numbered in preorder."""
    count, total, sum_squares = stats = tree.sums(node)
    common_fields = (
        preorder_id,
        total / count,
        (sum_squares - total * total / count) / count,
        stats,
        int(count),
    )
    if not tree.gain[node]:
        return [(*common_fields, -1.0, -1, -1, (-1, [], -1))]
    left = _build_node_rows(tree, thresholds, 2 * node, preorder_id + 1)
    right = _build_node_rows(
        tree, thresholds, 2 * node + 1, preorder_id + 1 + len(left)
    )
    feature = int(tree.feature[node])
    split = feature, [float(thresholds[feature][tree.last_left_bin[node]])], -1
    return [
        (*common_fields, float(tree.gain[node]), left[0][0], right[0][0], split),
        *left,
        *right,
    ]
