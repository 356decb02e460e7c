"""Read, traverse and update the nodes of Spark ML tree models through their saved Parquet data."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lotwatch.sources import files
from lotwatch.sources.workspace import make_unique_path


def extract_tree_nodes(spark: SparkSession, model: MLWritable) -> pa.Table:
    """Return one row per node of a tree or ensemble, sorted by ``tree`` and ``id``. Each root has id 0.

    A categorical split (``n_categories`` > 0) sends a record to ``left`` if its value in slot ``feature`` is in
    ``test``. A continuous split does so if the value is at most ``test[0]``. Leaves have -1 for both children.
    The size of the collected table is proportional to the size of the model.
    """
    model_path = make_unique_path(spark, "trees")
    model.save(model_path)
    df = spark.read.parquet(files.join(model_path, "data"))
    nodes_df = (
        df.select("treeID", "nodeData.*")
        if "treeID" in df.columns
        else df.withColumn("treeID", F.lit(0))
    )
    flattened_df = nodes_df.selectExpr(
        "treeID AS tree",
        "id",
        "prediction",
        "rawCount AS n_rows",
        "leftChild AS left",
        "rightChild AS right",
        "split.featureIndex AS feature",
        "split.leftCategoriesOrThreshold AS test",
        "split.numCategories AS n_categories",
    )
    return flattened_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])


def make_decision_path_fn(
    nodes: pa.Table,
) -> Callable[[pa.Array], Iterator[list[np.ndarray]]]:
    """Build an executor-side function that yields each tree's decision paths for a batch of slot values.

    A path has one array per depth, holding each row's index into ``nodes``. Rows that reach a leaf stay there.
    Values are binned once per batch at the split boundaries, so each traversal step is a table lookup.
    """
    tree_ids, node_ids, left, right, slots, n_categories = (
        nodes[name].to_numpy().astype(np.intp)
        for name in ("tree", "id", "left", "right", "feature", "n_categories")
    )
    roots = np.flatnonzero(node_ids == 0)
    is_internal = left >= 0
    children = np.where(
        is_internal, roots[tree_ids] + np.stack([right, left]), np.arange(len(tree_ids))
    ).T.ravel()
    split_values = nodes["test"].to_numpy()
    lookup_offsets = np.zeros(len(tree_ids), np.intp)
    # Leaves share the first lookup entry and read a dummy slot whose bin is always 0.
    bin_edges = {}
    lookup_tables = [np.zeros(1, bool)]
    n_entries = 1
    for slot in np.unique(slots[is_internal]).tolist():
        splits = np.flatnonzero(is_internal & (slots == slot))
        if (n_levels := n_categories[splits[0]]) > 0:
            bin_edges[slot], lookup = np.arange(n_levels), np.zeros(
                (len(splits), n_levels + 1), bool
            )
            for entries, left_levels in zip(lookup, split_values[splits]):
                # Levels unseen in training follow the branch with more levels.
                entries[left_levels.astype(np.intp)], entries[-1] = (
                    True,
                    2 * len(left_levels) > n_levels,
                )
        else:
            bin_edges[slot], ranks = np.unique(
                np.concatenate(split_values[splits]), return_inverse=True
            )
            lookup = np.arange(len(bin_edges[slot]) + 1) <= ranks[:, None]
        lookup_offsets[splits] = n_entries + np.arange(0, lookup.size, lookup.shape[1])
        lookup_tables.append(lookup.ravel())
        n_entries += lookup.size
    goes_left = np.concatenate(lookup_tables)
    split_columns = np.where(is_internal, slots + 1, 0)

    def iter_decision_paths(inputs: pa.Array) -> Iterator[list[np.ndarray]]:
        values = inputs.flatten().to_numpy().reshape(len(inputs), -1)
        bins = np.zeros((len(values), values.shape[1] + 1), np.int16)
        for slot, edges in bin_edges.items():
            bins[:, slot + 1] = edges.searchsorted(values[:, slot])
        row_offsets = np.arange(0, bins.size, bins.shape[1])
        for root in roots:
            path = [np.full(len(row_offsets), root)]
            while is_internal.take(current_nodes := path[-1]).any():
                entries = lookup_offsets.take(current_nodes) + bins.take(
                    row_offsets + split_columns.take(current_nodes)
                )
                path.append(children.take(2 * current_nodes + goes_left.take(entries)))
            yield path

    return iter_decision_paths


def replace_node_predictions(
    spark: SparkSession, model: GBTClassificationModel, values: pa.Table
) -> GBTClassificationModel:
    """Return a copy of ``model`` with each node's prediction set to ``value``, joining on ``tree`` and ``id``."""
    old_path = make_unique_path(spark, "trees")
    new_path = make_unique_path(spark, "trees")
    model.save(old_path)
    nodes_df = spark.read.parquet(files.join(old_path, "data"))
    joined_df = nodes_df.join(
        spark.createDataFrame(values), F.expr("treeID = tree AND nodeData.id = id")
    )
    updated_node = F.col("nodeData").withField("prediction", F.col("value"))
    joined_df.withColumn("nodeData", updated_node).select(
        *nodes_df.columns
    ).write.parquet(files.join(new_path, "data"))
    spark.read.parquet(files.join(old_path, "treesMetadata")).write.parquet(
        files.join(new_path, "treesMetadata")
    )
    spark.read.text(files.join(old_path, "metadata")).write.text(
        files.join(new_path, "metadata")
    )
    return GBTClassificationModel.load(new_path)
