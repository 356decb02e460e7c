"""L1 and L2 regularisation of boosted trees' leaf values, which Spark's GBT does not support.

Tree splits stay fixed. Each leaf becomes an indicator feature in a sparse elastic-net regression that minimises the
weighted sum of log losses plus ``l1 * sum(|w|) + l2 * sum(w^2) / 2``, where ``w`` is the leaf log-odds. The fitted
values are written back into the trees, so the model is scored, saved and explained like any other boosted model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lotwatch.learning.boosting import MARGIN_TO_LOG_ODDS
from lotwatch.learning.inputs import WEIGHT
from lotwatch.learning.nodes import (
    make_decision_path_fn,
    extract_tree_nodes,
    replace_node_predictions,
)
from lotwatch.operators.metrics import LABEL
from lotwatch.sources.workspace import checkpointed

# Number of (row, tree) leaf assignments that a task holds in memory at once.
_LEAVES_PER_CHUNK = 1_000_000


@dataclass(frozen=True)
class EnsembleLeaves:
    """The leaves of boosted ``trees``, with the training ``rows`` (feature vector, ``LABEL`` and ``WEIGHT``)."""

    trees: GBTClassificationModel
    rows: DataFrame

    @cached_property
    def nodes(self) -> pa.Table:
        return extract_tree_nodes(self.rows.sparkSession, self.trees)

    @cached_property
    def indicators(self) -> DataFrame:
        """Each row's leaf assignments as a sparse vector, computed once and reused for all penalty settings."""
        get_paths = make_decision_path_fn(self.nodes)
        leaf_index = self._leaf_number
        n_trees = self.trees.getNumTrees
        chunk_size = max(_LEAVES_PER_CHUNK // n_trees, 1)

        def encode_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    active_leaves = np.stack(
                        [
                            leaf_index.take(path[-1])
                            for path in get_paths(chunk["slots"])
                        ]
                    ).T.ravel()
                    offsets = np.arange(len(chunk) + 1) * n_trees
                    sparse_fields = {
                        "type": np.zeros(len(chunk), np.int8),
                        "size": np.full(len(chunk), leaf_index[-1] + 1, np.int32),
                        "indices": pa.ListArray.from_arrays(offsets, active_leaves),
                        "values": pa.ListArray.from_arrays(
                            offsets, np.ones(len(active_leaves))
                        ),
                    }
                    yield chunk.set_column(
                        0,
                        "features",
                        pa.StructArray.from_arrays(
                            sparse_fields.values(), list(sparse_fields)
                        ),
                    )

        slots_df = self.rows.select(
            vector_to_array(self.trees.getFeaturesCol()).alias("slots"), LABEL, WEIGHT
        )
        schema = StructType(
            [StructField("features", VectorUDT()), *slots_df.schema[1:]]
        )
        return checkpointed(slots_df.mapInArrow(encode_leaves, schema))

    @cached_property
    def _leaf_number(self) -> np.ndarray:
        """The ensemble-wide leaf index of each entry in ``nodes``. Only meaningful for leaf nodes."""
        return np.cumsum(self.nodes["left"].to_numpy() < 0, dtype=np.int32) - 1

    @cached_property
    def total_weight(self) -> float:
        return self.indicators.agg(F.sum(WEIGHT)).first()[0]

    def log_odds(self, l1: float, l2: float) -> tuple[float, np.ndarray]:
        """Fit the regression and return the unpenalised intercept and each leaf's log-odds contribution."""
        reg_params = {
            "regParam": (l1 + l2) / self.total_weight,
            "elasticNetParam": l1 / (l1 + l2),
        }
        estimator = LogisticRegression(
            labelCol=LABEL, weightCol=WEIGHT, standardization=False, **reg_params
        )
        model = estimator.fit(self.indicators)
        return model.intercept, model.coefficients.toArray()

    def summed(
        self, fits: Sequence[tuple[float, np.ndarray] | None], slots: Column
    ) -> Column:
        """Return a row's log-odds for each of ``fits``, matching ``with_log_odds``. None uses the original leaf values.

        The trees are traversed once per row, regardless of the number of fits.
        """
        tree_ids, left, predictions = (
            self.nodes[name].to_numpy() for name in ("tree", "left", "prediction")
        )
        original_fit = (
            0.0,
            (
                MARGIN_TO_LOG_ODDS
                * np.array(self.trees.treeWeights)[tree_ids]
                * predictions
            )[left < 0],
        )
        intercepts, leaf_values = zip(
            *(fit if fit and np.isfinite(fit[0]) else original_fit for fit in fits)
        )
        get_paths = make_decision_path_fn(self.nodes)
        leaf_index = self._leaf_number
        values_by_leaf = np.column_stack(leaf_values)

        def sum_log_odds(inputs: pa.Array) -> pa.Array:
            sums = np.tile(intercepts, (len(inputs), 1))
            for path in get_paths(inputs):
                sums += values_by_leaf.take(leaf_index.take(path[-1]), axis=0)
            return pa.ListArray.from_arrays(
                np.arange(len(inputs) + 1) * len(intercepts), sums.ravel()
            )

        return F.arrow_udf(sum_log_odds, "array<double>")(slots)

    def with_log_odds(
        self, intercept: float, leaf_values: np.ndarray
    ) -> GBTClassificationModel:
        """Return the model with ``leaf_values`` set and ``intercept`` in the first tree. No-op for single-class fits."""
        if not np.isfinite(intercept):
            return self.trees
        tree_ids, node_ids, left, right, n_rows = (
            self.nodes[name].to_numpy()
            for name in ("tree", "id", "left", "right", "n_rows")
        )
        values = np.zeros(len(tree_ids))
        values[left < 0] = leaf_values
        # Parents precede their children, so iterate in reverse to give each internal node the mean over its rows.
        for node in np.flatnonzero(left >= 0)[::-1]:
            children = node - node_ids[node] + np.array([left[node], right[node]])
            values[node] = np.average(values[children], weights=n_rows[children])
        values = (values + intercept * (tree_ids == 0)) / (
            MARGIN_TO_LOG_ODDS * np.array(self.trees.treeWeights)[tree_ids]
        )
        node_updates = self.nodes.select(["tree", "id"]).append_column(
            "value", [values]
        )
        return replace_node_predictions(
            self.rows.sparkSession, self.trees, node_updates
        )
