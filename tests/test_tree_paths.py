"""Test executor-side traversal of fitted trees against Spark ML model output."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from lotwatch.learning.inputs import assemble_slot_values, build_training_set, vector
from lotwatch.learning.leaf_penalties import EnsembleLeaves
from lotwatch.learning.models import fit_model
from lotwatch.learning.nodes import make_decision_path_fn
from lotwatch.learning.roles import resolve_roles
from lotwatch.learning.settings import RunSettings

pytestmark = pytest.mark.usefixtures("side_by_side")

SETTINGS = RunSettings(train_periods="2020, 2021", categorical_columns="soil, mill")


@pytest.fixture(scope="module")
def rows(spark):
    """Build rows where soil spans two feature slots, rain is nullable, and 2021 has unseen soil and mill values."""
    return spark.range(1_500).selectExpr(
        *(
            "id AS record_id",
            "2020 + int(id >= 1200) AS zafra",
            "nullif(pmod(hash(id), 70), 0) / 7 AS rain",
        ),
        *("string(id DIV 4) AS soil", "string(id % if(id < 1200, 5, 7)) AS mill"),
        "int(pmod(hash(soil), 5) + id % 5 + coalesce(rain, 12) > 9) AS target",
    )


def fit_tree_model(rows):
    training_set = build_training_set(
        rows, resolve_roles(rows.schema, SETTINGS), ["2020"], SETTINGS
    )
    model = fit_model(
        "boosted_trees",
        training_set,
        {"n_trees": 4, "max_depth": 5, "min_leaf_rows": 5},
        42,
    )
    return model, training_set, EnsembleLeaves(model.predictor, training_set.tree_rows)


@pytest.fixture(scope="module")
def grown(rows):
    return fit_tree_model(rows)


def test_decision_paths_and_leaf_indicators_match_spark_leaf_indices(rows, grown):
    model, training_set, leaves = grown
    leaf_nodes = np.flatnonzero(leaves.nodes["left"].to_numpy() < 0)
    leaf_offsets = leaves.nodes["tree"].to_numpy()[leaf_nodes].searchsorted(range(4))

    def predict_leaf_indices(features_df):
        leaves_df = (
            model.predictor.copy()
            .setLeafCol("leaves")
            .transform(features_df)
            .select("leaves")
        )
        return (
            np.array([row[0].toArray() for row in leaves_df.collect()], int)
            + leaf_offsets
        )

    encoded_df = model.encoder.encode(rows)
    inputs = (
        encoded_df.select(assemble_slot_values(model.slots))
        .toArrow()[0]
        .combine_chunks()
    )
    terminal_nodes = np.column_stack(
        [path[-1] for path in make_decision_path_fn(leaves.nodes)(inputs)]
    )
    assert (
        terminal_nodes.tolist()
        == leaf_nodes[
            predict_leaf_indices(encoded_df.select(vector(model.slots)))
        ].tolist()
    )
    indicators = [row[0] for row in leaves.indicators.collect()]
    assert [
        indicator.indices.tolist() for indicator in indicators
    ] == predict_leaf_indices(training_set.tree_rows).tolist()
    assert {(indicator.size, *indicator.values) for indicator in indicators} == {
        (len(leaf_nodes), 1, 1, 1, 1)
    }


@pytest.mark.parametrize("one_class", [False, True])
def test_single_pass_log_odds_match_predictions_for_each_penalty(
    rows, grown, one_class
):
    model, _, leaves = fit_tree_model(rows.filter("target = 0")) if one_class else grown
    fits = [None, leaves.log_odds(2, 30)]
    encoded_df = model.encoder.encode(rows)
    all_log_odds = np.array(
        [
            row[0]
            for row in encoded_df.select(
                leaves.summed(fits, assemble_slot_values(model.slots))
            ).collect()
        ]
    )
    for fit, log_odds in zip(fits, all_log_odds.T, strict=True):
        reference_model = (
            replace(model, predictor=leaves.with_log_odds(*fit)) if fit else model
        )
        assert log_odds == approx(
            [
                row.log_odds
                for row in reference_model.predict(encoded_df, "log_odds").collect()
            ],
            abs=1e-12,
        )
