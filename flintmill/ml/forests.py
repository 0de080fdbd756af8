"""Derive the shallower random forests in a parameter grid by pruning the deepest one instead of retraining.

Trees are grown level by level, and no level depends on the maximum depth. Pruning a deep forest is therefore
equivalent to training a shallower one. Only the model is read, and its size is bounded by tree count and depth.
"""

from collections.abc import Mapping

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Row, SparkSession

from flintmill.concurrency import run_concurrently
from flintmill.filesystem import join_path
from flintmill.workspace import new_scratch_path

_LEAF_FIELDS = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": (-1, [], -1)}


def upper_levels(
    model: RandomForestClassificationModel, setting: Mapping[str, float]
) -> RandomForestClassificationModel | None:
    """Return the forest pruned to ``setting["maxDepth"]`` by rewriting the saved model's node table.

    Returns None if ``maxDepth`` exceeds the model's maximum depth or is not the only parameter in ``setting``.
    """
    if set(setting) != {"maxDepth"} or setting["maxDepth"] > model.getMaxDepth():
        return None
    spark = SparkSession.active()
    depth = setting["maxDepth"]
    if depth == model.getMaxDepth():
        return model
    source_path = new_scratch_path(spark, "forest")
    pruned_path = new_scratch_path(spark, "forest")
    model.copy({model.maxDepth: depth}).save(source_path)

    def copy_dir(subdir: str, fmt: str) -> None:
        spark.read.load(join_path(source_path, subdir), fmt).write.save(
            join_path(pruned_path, subdir), fmt
        )

    def prune_nodes() -> None:
        nodes_df = spark.read.parquet(join_path(source_path, "data"))
        trees = {}
        for tree_id, node in nodes_df.collect():
            trees.setdefault(tree_id, {})[node.id] = node
        rows = [
            (tree_id, node)
            for tree_id, nodes in trees.items()
            for node in _prune_to_depth(nodes, depth)
        ]
        pruned_df = spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 1), nodes_df.schema
        )
        pruned_df.write.parquet(join_path(pruned_path, "data"))

    run_concurrently(
        spark,
        prune_nodes,
        lambda: copy_dir("metadata", "text"),
        lambda: copy_dir("treesMetadata", "parquet"),
    )
    return RandomForestClassificationModel.load(pruned_path)


def _prune_to_depth(
    nodes: Mapping[int, Row], depth: int, root_id: int = 0, new_id: int = 0
) -> list[dict]:
    """Return the subtree at ``root_id``, pruned to ``depth`` and renumbered in preorder starting from ``new_id``.

    Sibling leaves that predict the same class are merged, as they are at the end of training.
    """
    node = nodes[root_id].asDict() | {"id": new_id}
    if not depth or node["leftChild"] < 0:
        return [node | _LEAF_FIELDS]
    left = _prune_to_depth(nodes, depth - 1, node["leftChild"], new_id + 1)
    right = _prune_to_depth(
        nodes, depth - 1, node["rightChild"], new_id + 1 + len(left)
    )
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [node | _LEAF_FIELDS]
    return [
        node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
        *left,
        *right,
    ]
