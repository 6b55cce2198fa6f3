"""Conversion between trained trees and MLlib's ensemble format, which is used to save, load and apply them."""

import json
from collections.abc import Iterator, Sequence
from uuid import uuid4

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from cardrisk.modeling.blocks import MarginUpdate
from cardrisk.modeling.growth import Node
from cardrisk.session import run_concurrently
from cardrisk.sources.scratch import scratch_path, scratch_scope
from cardrisk.sources.tables import create_small_df

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,"
    " rawCount: bigint, gain: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


def build_ensemble(
    spark: SparkSession, trees: Sequence[tuple[Node, float]], cuts: Sequence[np.ndarray]
) -> GBTClassificationModel:
    """Build an MLlib model from (root, weight) pairs of trees trained on features binned at `cuts`."""

    def build_metadata_json(class_name: str, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uuid4().hex,
            "sparkVersion": spark.version,
        }
        parameters = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(header | sizes | parameters | {"timestamp": 0})

    model_metadata = build_metadata_json(
        "classification.GBTClassificationModel",
        numFeatures=len(cuts),
        numTrees=len(trees),
    )
    tree_metadata = [
        (i, build_metadata_json("regression.DecisionTreeRegressionModel"), weight)
        for i, (_, weight) in enumerate(trees)
    ]
    nodes = [
        (i, record)
        for i, (root, _) in enumerate(trees)
        for record in _iter_node_records(root, cuts)
    ]
    writers = {
        "metadata": create_small_df(spark, [(model_metadata,)], "value string")
        .coalesce(1)
        .write.text,
        "treesMetadata": create_small_df(
            spark, tree_metadata, "_1 int, _2 string, _3 double"
        )
        .coalesce(1)
        .write.parquet,
        "data": create_small_df(spark, nodes, _NODE_SCHEMA).coalesce(1).write.parquet,
    }
    with scratch_scope(spark):
        model_dir = scratch_path(spark, "trees")
        run_concurrently(
            spark,
            [
                lambda subdir=subdir: writers[subdir](f"{model_dir}/{subdir}")
                for subdir in writers
            ],
        )
        return GBTClassificationModel.load(model_dir)


def read_nodes(spark: SparkSession, ensemble_path: str) -> DataFrame:
    """Read a saved ensemble's nodes with their `tree` index. Within a tree, `id` increases from left to right."""
    return spark.read.parquet(f"{ensemble_path}/data").selectExpr(
        "treeID AS tree", "nodeData.*"
    )


def load_margin_updates(
    nodes_df: DataFrame, tree_weights: Sequence[float], cuts: Sequence[np.ndarray]
) -> list[MarginUpdate]:
    """Load the margin update of each tree in a saved ensemble, for rows binned with the cuts used in training."""
    split_exprs = ["split.featureIndex", "get(split.leftCategoriesOrThreshold, 0)"]
    table = nodes_df.selectExpr(
        "tree", "id", "prediction", *split_exprs, "leftChild", "rightChild"
    ).toArrow()
    records = {
        (tree_id, node_id): fields
        for tree_id, node_id, *fields in zip(*table.to_pydict().values())
    }

    def build_node(tree_id: int, node_id: int) -> Node:
        value, feature_index, threshold, *child_ids = records[tree_id, node_id]
        if threshold is None:
            return Node(value=value)
        children = tuple(build_node(tree_id, child_id) for child_id in child_ids)
        return Node(
            input=feature_index,
            last_left=int(cuts[feature_index].searchsorted(threshold)),
            children=children,
        )

    return [
        build_node(tree_id, 0).step(weight)
        for tree_id, weight in enumerate(tree_weights)
    ]


def _iter_node_records(root: Node, cuts: Sequence[np.ndarray]) -> Iterator[dict]:
    """Yield an MLlib record per node. Impurity is the variance reduction of the node's subtree, so 0 for a leaf."""
    node_ids = {node: node_id for node_id, node in enumerate(root.below())}
    subtree_gain = {}
    for node in reversed(node_ids):
        subtree_gain[node] = (
            node.gain * node.weight + sum(map(subtree_gain.get, node.children))
            if node.children
            else 0.0
        )
        left, right = map(node_ids.get, node.children) if node.children else (-1, -1)
        threshold = [cuts[node.input][node.last_left]] if node.children else []
        yield {
            "id": node_ids[node],
            "prediction": node.value,
            "impurity": subtree_gain[node] / (node.weight or 1),
            "impurityStats": [
                node.weight,
                node.weight * node.value,
                node.weight * node.value**2 + subtree_gain[node],
            ],
            "rawCount": node.rows,
            "gain": node.gain,
            "leftChild": left,
            "rightChild": right,
            "split": {
                "featureIndex": node.input,
                "leftCategoriesOrThreshold": threshold,
                "numCategories": -1,
            },
        }
