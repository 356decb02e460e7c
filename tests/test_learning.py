"""Tests for the training components: settings, validation, column roles, folds, inputs and estimators."""

import math
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pytest import approx

from lotwatch.errors import Refused
from lotwatch.learning.backtest import fit_fold, prepare_fold
from lotwatch.learning.boosting import (
    EarlyStopping,
    BestRoundEstimator,
    find_best_round,
    fit_with_early_stopping,
    estimate_best_round,
    truncate_ensemble,
    estimate_next_n_trees,
    estimate_initial_n_trees,
    truncate_losses_at_stop,
)
from lotwatch.learning.folds import Fold, build_walk_forward_folds
from lotwatch.learning.inputs import (
    INPUTS,
    ROUNDED,
    VECTOR,
    WEIGHT,
    FeatureEncoder,
    clean_inputs,
    build_training_set,
    vector,
    with_binned_inputs,
)
from lotwatch.learning.leaf_penalties import EnsembleLeaves
from lotwatch.learning.models import (
    LINEAR_FAMILIES,
    Model,
    fit_model,
    learning_rows,
    resolve_params,
)
from lotwatch.learning.roles import in_periods, resolve_roles
from lotwatch.learning.settings import COMPARED_MODELS, MODELS, RunSettings
from lotwatch.operators.metrics import LABEL, SCORE
from lotwatch.sources.literals import create_literal_df
from tests.brute_force import roc_auc

pytestmark = pytest.mark.usefixtures("side_by_side")

BASE_SETTINGS = {
    "train_periods": "2020, 2021",
    "categorical_columns": ["soil"],
    "forbidden_columns": ["cost"],
}
SETTINGS = RunSettings(
    stage="baseline", model="boosted_trees", early_stopping_rounds=10, **BASE_SETTINGS
)
SCHEMA = (
    "record_id string, zafra string, target int, soil string, rain double, cost double"
)
VALID_ROWS = [
    ("a", "2020", 0, "clay", 1.0, 0.0),
    ("b", "2021", 1, None, math.inf, 9.0),
    ("c", "2030", None, "", 2.0, 0.0),
]


@pytest.fixture(scope="module")
def dataset(spark):
    """Synthetic data where risk increases with rain, clay soil and missing sensor readings. `height` is constant."""
    rng, n = np.random.default_rng(0), 1600
    rain = rng.normal(size=n)
    soil = rng.choice(["clay", "sand", "silt", None], n)
    is_missing = rng.random(n) < 0.2
    log_odds = 2 * rain + 2 * (soil == "clay") + 2 * is_missing - 3
    pdf = pd.DataFrame(
        {
            "record_id": np.arange(n),
            "zafra": 2020 + np.arange(n) % 2,
            "rain": rain,
            "soil": soil,
        }
    )
    pdf["sensor.mv"] = np.where(is_missing, np.nan, rng.normal(size=n))
    return spark.createDataFrame(
        pdf.assign(height=2.0, target=rng.random(n) < 1 / (1 + np.exp(-log_odds)))
    )


@pytest.fixture(scope="module")
def roles(dataset):
    return resolve_roles(dataset.schema, SETTINGS)


@pytest.fixture(scope="module")
def prepared(dataset, roles):
    return prepare_fold(dataset, roles, Fold(1, ("2020",), "2021"), SETTINGS)


@pytest.mark.parametrize(
    "changes",
    [
        {"stage": "tuning"},
        {"stage": "baseline"},
        {"model": "boosted_trees"},
        {"train_periods": ""},
        {"min_train_periods": 0},
        {"min_train_periods": 2},
        {"evaluation_periods": [2021]},
        {"calibration": "beta"},
        {"minimum-recall": 1.1},
        {"trails": 3},
    ],
)
def test_rejects_invalid_settings(changes):
    assert RunSettings.from_mapping(BASE_SETTINGS).train_periods == ("2020", "2021")
    with pytest.raises(Refused):
        RunSettings.from_mapping({**BASE_SETTINGS, **changes})


@pytest.mark.parametrize(
    "params", [{"num_leaves": 31}, {"n_trees": 0}, {"learning_rate": -1}]
)
def test_rejects_unknown_and_out_of_range_params(params):
    with pytest.raises(Refused):
        resolve_params("boosted_trees", params)


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        ({"categorical_columns": []}, "not numbers"),
        (
            {"feature_columns": ["rain"], "audit_columns": ["rain"]},
            "derived from the target",
        ),
        ({"feature_columns": ["wind"]}, "lacks"),
        ({"exclude_features": ["rain", "soil"]}, "No column is left"),
    ],
)
def test_rejects_invalid_features(spark, changes, reason):
    schema = create_literal_df(spark, VALID_ROWS, SCHEMA).schema
    assert resolve_roles(schema, SETTINGS).features == ("soil", "rain")
    with pytest.raises(Refused, match=reason):
        resolve_roles(schema, RunSettings(**{**BASE_SETTINGS, **changes}))


def test_period_filter_uses_exact_string_match(spark):
    periods_df = spark.range(-1, 9)
    assert periods_df.where(
        in_periods(periods_df, "id", ["-1", "07", "8", "x"])
    ).collect() == [(-1,), (8,)]


def test_walk_forward_folds_use_expanding_window():
    assert build_walk_forward_folds(["2019", "2020", "2021", "2022"]) == [
        Fold(1, ("2019",), "2020"),
        Fold(2, ("2019", "2020"), "2021"),
        Fold(3, ("2019", "2020", "2021"), "2022"),
    ]
    assert build_walk_forward_folds(["b", "c", "a"], min_train_periods=2) == [
        Fold(1, ("b", "c"), "a")
    ]


@pytest.mark.parametrize(
    "fold", [Fold(1, ("2019",), "2020"), Fold(1, ("2021",), "2022")]
)
def test_rejects_fold_with_empty_training_or_validation_set(dataset, roles, fold):
    with pytest.raises(Refused, match="no labelled rows"):
        prepare_fold(dataset, roles, fold, SETTINGS)


def test_inputs_encode_missing_category_and_replace_infinity_with_null(spark):
    df = create_literal_df(spark, VALID_ROWS, SCHEMA)
    cleaned_df = clean_inputs(df, resolve_roles(df.schema, SETTINGS))
    assert cleaned_df.where("record_id = 'b'").first() == (
        "b",
        "2021",
        1,
        "__MISSING__",
        None,
    )
    encoder = FeatureEncoder(
        ["soil", "rain"], {"soil": ["__MISSING__", "clay"]}, {"rain": (1.0, 2.0)}
    )
    assert [row[INPUTS] for row in encoder.encode(df).collect()] == [
        [1, 1],
        [0, None],
        [2, 2],
    ]
    with pytest.raises(Refused, match="rain"):
        encoder.encode(df.drop("rain"))


def fit_and_score(df, family, params):
    training = build_training_set(
        df, resolve_roles(df.schema, SETTINGS), ["2020"], SETTINGS
    )
    return fit_model(family, training, params, 42).score(df).collect()


@pytest.mark.parametrize(
    ("n_levels", "family", "params"),
    [
        (100, "boosted_trees", {"n_trees": 1}),
        (100, "logistic_regression", {}),
        (400, "boosted_trees", {"n_trees": 1}),
    ],
)
def test_learns_every_level_of_perfectly_predictive_categorical(
    spark, n_levels, family, params
):
    df = spark.range(30 * n_levels).selectExpr(
        "id AS record_id",
        "2020 AS zafra",
        f"string(id % {n_levels}) AS soil",
        "pmod(hash(soil), 2) AS target",
    )
    assert all(
        round(row[SCORE]) == row.target for row in fit_and_score(df, family, params)
    )


def test_numeric_bins_are_independent_of_categorical_cardinality(spark):
    def get_bin_centres(n_levels):
        df = spark.range(3_000).selectExpr(
            "id AS record_id",
            "2020 AS zafra",
            f"string(id % {n_levels}) AS soil",
            "id AS rain",
            "id % 2 AS target",
        )
        training = build_training_set(
            df, resolve_roles(df.schema, SETTINGS), ["2020"], SETTINGS
        )
        return {row[0] for row in training.rows.select(F.col(ROUNDED)[1]).collect()}

    assert len(get_bin_centres(3)) == SETTINGS.max_bins and get_bin_centres(
        3
    ) == get_bin_centres(201)


def test_binning_rounds_to_nearest_centre_without_linear_scan(spark):
    values = [-1.7e308, -0.0, 0.0, 5e-324, 2.5, math.nextafter(2.5, 3), 1.7e308, None]
    df = spark.createDataFrame(
        [([value] * 3,) for value in values], f"{INPUTS} array<double>"
    )
    binned_df = with_binned_inputs(df, [[-1.0, 1.0, 4.0], [7.0], []])
    multi_bin, single_bin, unbinned = map(
        list, zip(*(row[ROUNDED] for row in binned_df.collect()))
    )
    assert (
        multi_bin == [-1, -1, -1, 1, 1, 4, 4, None]
        and single_bin == [7] * 7 + [None]
        and unbinned == values
    )
    assert "lambda" not in binned_df._jdf.queryExecution().analyzed().toString()


def test_l1_zeroes_leaves_l2_shrinks_them_and_model_uses_penalised_values(
    spark, prepared
):
    params = {"n_trees": 6, "max_depth": 3, "learning_rate": 0.3}
    base_model = fit_model("boosted_trees", prepared.training, params, 42)
    leaves = EnsembleLeaves(
        base_model.predictor, learning_rows("boosted_trees", prepared.training)
    )
    (_, baseline), (_, shrunk), (intercept, sparse) = (
        leaves.log_odds(*pair) for pair in ((0, 1), (0, 100), (6, 1))
    )
    assert np.abs(shrunk).sum() < np.abs(baseline).sum() / 2
    assert baseline.all() and shrunk.all() and (sparse == 0).mean() > 0.4

    rows = leaves.indicators.collect()
    one_hot, labels, weights = (
        np.array([row[0].toArray() for row in rows]),
        *np.array([row[1:] for row in rows]).T,
    )
    probabilities = 1 / (1 + np.exp(-(intercept + one_hot @ sparse)))
    grad = one_hot.T @ (weights * (labels - probabilities)) - sparse
    assert (
        grad[sparse != 0] == approx(6 * np.sign(sparse[sparse != 0]), abs=0.05)
        and np.abs(grad).max() < 6.05
    )

    model = fit_model(
        "boosted_trees", prepared.training, {**params, "leaf_l1": 6, "leaf_l2": 1}, 42
    )
    assert [
        row[SCORE] for row in model.predict(prepared.training.rows).collect()
    ] == approx(probabilities, abs=1e-6)


def test_logistic_regression_scores_in_session_with_observed_metrics(spark):
    df = spark.range(40).selectExpr(
        "id AS record_id", "2020 AS zafra", "id AS rain", "int(id >= 20) AS target"
    )
    df.observe(Observation(), F.count("*")).collect()
    assert all(
        round(row[SCORE]) == row.target
        for row in fit_and_score(df, "logistic_regression", {})
    )


@pytest.mark.parametrize("family", LINEAR_FAMILIES)
def test_linear_models_reuse_sparse_vectors_and_match_one_hot_scores(
    spark, family, tmp_path
):
    df = spark.range(600).selectExpr(
        *(
            "id AS record_id",
            "2020 + int(id >= 500) AS zafra",
            "nullif(id % 7, 0) AS rain",
        ),
        *(
            "string(id DIV 10) AS soil",
            "int(pmod(hash(soil), 5) + id % 7 > 5) AS target",
        ),
    )
    training = build_training_set(
        df, resolve_roles(df.schema, SETTINGS), ["2020"], SETTINGS
    )
    with ThreadPoolExecutor() as pool:
        first_df, second_df = pool.map(learning_rows, [family] * 2, [training] * 2)
    vectors = [row[0] for row in first_df.collect()]
    assert first_df is second_df and max(len(vec.values) for vec in vectors) <= 3

    model = fit_model(family, training, {"max_iterations": 5}, 42)
    assert vectors == [
        row[0] for row in training.rows.select(vector(model.slots)).collect()
    ]
    model.save(spark, str(tmp_path))
    encoded_df = model.encoder.encode(df)
    expected = (
        Model.load(spark, str(tmp_path))
        .predictor.transform(encoded_df.select(vector(model.slots)))
        .collect()
    )
    scores = [row[SCORE] for row in model.predict(encoded_df).collect()]
    assert scores == approx([row.probability[1] for row in expected], abs=1e-12)


def test_trees_distinguish_rare_nulls_from_lowest_values(spark):
    df = spark.range(4_000).selectExpr(
        "id AS record_id",
        "2020 AS zafra",
        "if(id % 100 = 0, NULL, id % 50) AS rain",
        "int(rain IS NULL) AS target",
    )
    assert all(
        round(row[SCORE]) == row.target
        for row in fit_and_score(df, "boosted_trees", {"n_trees": 2})
    )


def test_balanced_weights_split_evenly_between_classes(prepared):
    weights = dict(prepared.training.rows.groupBy(LABEL).sum(WEIGHT).collect())
    assert weights == approx({0: 400, 1: 400})


def collect_validation_scores(model, prepared):
    return sorted(
        model.predict(prepared.validation).select("record_id", SCORE).collect()
    )


def test_each_tree_fits_residuals_of_previous_trees(spark, prepared):
    model = fit_model(
        "boosted_trees",
        prepared.training,
        {"n_trees": 4, "max_depth": 2, "learning_rate": 0.5},
        42,
    )
    stages = [
        replace(model, predictor=truncate_ensemble(spark, model.predictor, n_trees))
        for n_trees in (1, 2, 3, 4)
    ]
    predictions = [
        stage.predict(prepared.training.rows, output="log_odds").toPandas()
        for stage in stages
    ]
    for before, after in zip(predictions, predictions[1:]):
        step = after["log_odds"] - before["log_odds"]
        # Spark's gradient is four times the residual, and tree outputs are doubled to get the log-odds.
        weighted = before.assign(
            pull=before[WEIGHT] * 8 * 0.5 * (before[LABEL] - before[SCORE])
        )
        leaves = weighted.groupby(step.round(9))[["pull", WEIGHT]].sum()
        assert 1 < len(leaves) <= 4 and (
            leaves["pull"] / leaves[WEIGHT]
        ).tolist() == approx(leaves.index.tolist())


_FIT_ON_CORES_SCRIPT = """
import sys
from lotwatch.learning.backtest import fit_final
from lotwatch.learning.roles import resolve_roles
from lotwatch.learning.settings import RunSettings
from lotwatch.session import build_session

spark = build_session(f"local[{sys.argv[1]}]", {"spark.sql.shuffle.partitions": sys.argv[1]})
rows = spark.range(24_000).selectExpr(
    "id AS record_id", "id % 2 AS zafra", "hash(id) AS rain", "hash(id, 1) AS wind", "int(rain > hash(id, 2)) AS target"
)
settings = RunSettings(stage="baseline", model="boosted_trees", train_periods="0, 1")
params = {"n_trees": 3, "max_depth": 3, "row_fraction": 0.7}
model, _ = fit_final(rows, resolve_roles(rows.schema, settings), settings, params)
print(model.score(rows).selectExpr("bit_xor(xxhash64(record_id, predicted_probability))").first()[0])
"""


def test_model_is_independent_of_core_count():
    def compute_score_checksum(cores: int) -> int:
        command = [sys.executable, "-c", _FIT_ON_CORES_SCRIPT, str(cores)]
        return int(
            subprocess.check_output(
                command, cwd=Path(__file__).parents[1], timeout=600
            ).split()[-1]
        )

    with ThreadPoolExecutor() as pool:
        assert len(set(pool.map(compute_score_checksum, (2, 4)))) == 1


def test_early_stopping_patience_counts_from_earliest_best_loss():
    losses = [0.9, 0.5, 0.6, 0.5, 0.7, 0.1]
    assert (
        truncate_losses_at_stop(losses, 3) == losses[:5]
        and find_best_round(losses[:5]) == 2
    )
    assert truncate_losses_at_stop(losses, 4) == losses


def test_best_round_estimate_exceeds_tree_limit_for_large_datasets():
    assert (
        estimate_best_round(1, 0.05)
        < estimate_best_round(2_000, 0.05)
        < 500
        < estimate_best_round(100_000, 0.05)
    )


def test_large_fold_with_early_loss_minimum_stops_before_tree_limit(prepared):
    def fit_with_row_count(reported_n_rows: int):
        tree_counts = []

        class RecordingGBT(GBTClassifier):
            def fit(self, dataset, params=None):
                tree_counts.append(params[self.maxIter])
                return super().fit(dataset, params)

        gbt = RecordingGBT(
            maxIter=500,
            stepSize=0.4,
            maxDepth=3,
            featuresCol=VECTOR,
            labelCol=LABEL,
            weightCol=WEIGHT,
        )
        early_stopping = EarlyStopping(
            prepared.validation.select(
                vector(prepared.training.encoder.slots()), LABEL
            ),
            3,
        )
        model, losses = fit_with_early_stopping(
            gbt.setSeed(42), train_df, reported_n_rows, early_stopping
        )
        return sum(tree_counts), losses, model.toDebugString.splitlines()[1:]

    train_df = prepared.training.tree_rows.withColumn(WEIGHT, F.lit(1.0))
    (n_trees, *large_fit), (_, *small_fit) = fit_with_row_count(
        100_000_000
    ), fit_with_row_count(prepared.training.n_rows)
    assert n_trees < 100 and large_fit == small_fit


def test_initial_n_trees_is_reduced_only_if_trial_loss_stops_improving():
    late_min, early_min = (
        [abs(iteration - best) for iteration in range(1, 41)] for best in (30, 16)
    )
    assert (
        estimate_initial_n_trees(late_min, 500, 0.05, 50) == 500
        and estimate_initial_n_trees(early_min, 500, 0.05, 50) == 178
    )
    assert estimate_initial_n_trees(early_min, 500, 0.005, 50) == 500


def test_next_n_trees_reaches_limit_only_if_loss_is_still_improving():
    late_min, early_min = (
        [abs(iteration - best) for iteration in range(1, 131)] for best in (130, 90)
    )
    assert (
        estimate_next_n_trees(late_min, 200_000, 0.05, 50) > 500
        and estimate_next_n_trees(early_min, 200_000, 0.05, 50) == 185
    )
    assert estimate_next_n_trees(late_min, 400, 0.05, 50) == 245


def test_best_round_estimator_is_robust_to_outliers():
    estimator = BestRoundEstimator()
    assert estimator.n_trees(400, 0.05, 50) == estimate_best_round(400, 0.05) + 50
    for best_round in (8, 10, 9, 300):
        estimator.record(best_round, 0.1)
    assert (estimator.n_trees(400, 0.1, 50), estimator.n_trees(400, 0.05, 50)) == (
        72,
        84,
    )


def test_inaccurate_best_round_estimate_does_not_affect_losses_or_trees(prepared):
    def fit_with_estimate(estimated_round: int):
        fold = replace(prepared, forecast=BestRoundEstimator())
        fold.forecast.record(estimated_round, 0.5)
        settings = replace(SETTINGS, reuse_fits="no", early_stopping_rounds=2)
        model = fit_fold(
            fold,
            settings,
            {"n_trees": 30, "learning_rate": 0.5, "max_depth": 2, "row_fraction": 0.8},
        )
        return model.validation_losses, model.predictor.toDebugString.splitlines()[1:]

    assert fit_with_estimate(1) == fit_with_estimate(30)


def test_early_stopping_truncates_to_best_round_without_altering_trees(prepared):
    params = {
        "n_trees": 200,
        "learning_rate": 0.25,
        "min_leaf_rows": 3,
        "max_depth": 3,
        "row_fraction": 0.8,
    }
    model = fit_fold(prepared, SETTINGS, params)
    best_round = find_best_round(model.validation_losses)
    assert (
        model.predictor.getNumTrees == best_round
        and len(model.validation_losses) == best_round + 10 < 200
    )

    scored_pdf = model.predict(prepared.validation).toPandas()
    log_loss = -np.log(
        np.where(scored_pdf[LABEL] == 1, scored_pdf[SCORE], 1 - scored_pdf[SCORE])
    ).mean()
    assert min(model.validation_losses) == approx(log_loss)
    reference_model = fit_model(
        "boosted_trees", prepared.training, {**params, "n_trees": best_round}, 42
    )
    assert collect_validation_scores(
        reference_model, prepared
    ) == collect_validation_scores(model, prepared)


def test_cached_fit_is_reused_only_for_same_data_and_settings(dataset, roles, prepared):
    params = {"n_trees": 2, "max_depth": 1}
    fold = prepared.fold
    original = fit_fold(prepared, SETTINGS, params)
    cached = fit_fold(
        prepare_fold(dataset.repartition(3), roles, fold, SETTINGS), SETTINGS, params
    )
    assert cached.predictor.uid == original.predictor.uid and collect_validation_scores(
        cached, prepared
    ) == collect_validation_scores(original, prepared)
    assert list(cached.validation_losses) == list(original.validation_losses)

    flipped_dfs = (
        dataset.withColumn("target", dataset["target"] != (dataset["record_id"] == i))
        for i in (0, 1)
    )
    refitted = [
        fit_fold(prepare_fold(df, roles, fold, SETTINGS), SETTINGS, params)
        for df in flipped_dfs
    ]
    refitted += [
        fit_fold(prepared, replace(SETTINGS, **change), params)
        for change in ({"random_seed": 1}, {"reuse_fits": "no"})
    ]
    assert original.predictor.uid not in {model.predictor.uid for model in refitted}


def test_selecting_features_before_or_after_fold_preparation_gives_same_scores(
    dataset, prepared
):
    roles = resolve_roles(dataset.schema, replace(SETTINGS, exclude_features=["rain"]))
    folds = prepared.with_only(roles.features), prepare_fold(
        dataset.drop("rain"), roles, prepared.fold, SETTINGS
    )
    actual, expected = (
        collect_validation_scores(
            fit_model("boosted_trees", fold.training, {"n_trees": 3}, 42), fold
        )
        for fold in folds
    )
    assert actual == expected


def test_model_is_independent_of_row_order_and_partitioning(dataset, roles, prepared):
    shuffled = build_training_set(
        dataset.orderBy("rain").repartition(5), roles, ["2020"], SETTINGS
    )
    params = {"n_trees": 4, "row_fraction": 0.8}
    first, second = (
        fit_model("boosted_trees", training, params, 42)
        for training in (prepared.training, shuffled)
    )
    assert collect_validation_scores(first, prepared) == collect_validation_scores(
        second, prepared
    )


@pytest.mark.parametrize("family", COMPARED_MODELS)
def test_fits_on_extreme_double_values(spark, family):
    df = spark.range(200).selectExpr(
        "id AS record_id",
        "2020 AS zafra",
        "if(id % 2 = 1, 1.7e308, -1.7e308) AS rain",
        "id % 2 AS target",
    )
    training = build_training_set(
        df, resolve_roles(df.schema, SETTINGS), ["2020"], SETTINGS
    )
    model = fit_model(
        family, training, {} if family in LINEAR_FAMILIES else {"n_trees": 10}, 42
    )
    assert all(round(row[SCORE]) == row.target for row in model.score(df).collect())


@pytest.mark.parametrize("family", MODELS)
def test_fits_on_single_row_of_single_class(spark, family):
    df = create_literal_df(spark, VALID_ROWS, SCHEMA)
    training = build_training_set(
        df, resolve_roles(df.schema, SETTINGS), ["2020"], SETTINGS
    )
    model = fit_model(
        family, training, {} if family in LINEAR_FAMILIES else {"n_trees": 3}, 42
    )
    assert all(0 <= row[SCORE] < 0.5 for row in model.score(df).collect())
