"""Test that pruning constant and redundant feature slots leaves gradient-boosted tree predictions unchanged."""

import pytest
from pyspark.ml.classification import GBTClassifier

from lotwatch.learning.inputs import (
    MAX_SLOT_CARDINALITY,
    VECTOR,
    WEIGHT,
    build_training_set,
    vector,
)
from lotwatch.learning.models import Model, fit_model
from lotwatch.learning.roles import resolve_roles
from lotwatch.learning.settings import RunSettings
from lotwatch.operators.metrics import LABEL, SCORE

pytestmark = pytest.mark.usefixtures("side_by_side")

SETTINGS = RunSettings(train_periods="2020, 2021", categorical_columns="soil")


@pytest.fixture(scope="module")
def rows(spark):
    """Build a dataset where, in 2020 only, height is constant, wetness is rain squared, and soil equals zone."""
    return spark.range(900).selectExpr(
        *(
            "id AS record_id",
            "2020 + int(id >= 600) AS zafra",
            "if(id < 600, 2, id) AS height",
        ),
        *(
            "nullif(pmod(hash(id), 9), 0) AS rain",
            "if(id < 600, rain * rain, id % 50) AS wetness",
        ),
        *("id % 3 AS zone", "string(id % if(id < 600, 3, 4)) AS soil"),
        "int(coalesce(rain, 7) + 4 * int(zone = 1) + pmod(hash(id, 1), 5) > 8) AS target",
    )


@pytest.fixture(scope="module")
def training(rows):
    return build_training_set(
        rows, resolve_roles(rows.schema, SETTINGS), ["2020"], SETTINGS
    )


@pytest.mark.parametrize(("feature_fraction", "n_slots"), [(1.0, 4), (0.5, 9)])
def test_pruning_constant_and_redundant_slots_preserves_scores(
    spark, rows, training, tmp_path, feature_fraction, n_slots
):
    params = {"n_trees": 4, "max_depth": 4, "feature_fraction": feature_fraction}
    fit_model("boosted_trees", training, params, 42).save(spark, str(tmp_path))
    model = Model.load(spark, str(tmp_path))
    assert model.predictor.numFeatures == n_slots

    estimator = GBTClassifier(
        featuresCol=VECTOR,
        labelCol=LABEL,
        weightCol=WEIGHT,
        maxBins=MAX_SLOT_CARDINALITY,
        seed=42,
    )
    estimator.setParams(maxIter=4, maxDepth=4, stepSize=0.05, minInstancesPerNode=20)
    unpruned_model = estimator.setFeatureSubsetStrategy(repr(feature_fraction)).fit(
        training.tree_rows
    )
    expected_df = unpruned_model.transform(
        training.encoder.encode(rows).select(vector(training.encoder.slots()))
    )
    assert [row[SCORE] for row in model.score(rows).collect()] == [
        row.probability[1] for row in expected_df.collect()
    ]
