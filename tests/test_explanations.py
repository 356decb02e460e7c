"""Test Shapley values against exact enumeration, and permutation importance on small and large folds."""

from math import comb
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from lotwatch.learning import shapley
from lotwatch.learning.backtest import fit_final
from lotwatch.learning.inputs import INPUTS
from lotwatch.learning.roles import resolve_roles
from lotwatch.learning.settings import RunSettings
from lotwatch.learning.shapley import SamplingConfig
from lotwatch.operators.metrics import SCORE
from lotwatch.plans.training.explanations import (
    explain_records,
    shapley_risk_explanations,
)
from lotwatch.plans.training.setup import DEFAULT_SETTINGS
from tests.support import run_spec

pytestmark = pytest.mark.usefixtures("side_by_side")

FEATURES = ["soil", "rain", "heat", "wind", "height"]


def make_plots_df(spark, n_rows):
    """Build plots whose target depends on a rain, heat and clay interaction.

    Wind is noise with frequent nulls, and height is constant.
    """
    return spark.range(n_rows).selectExpr(
        "id AS record_id",
        "id % 2 AS zafra",
        "array('clay', 'clay', 'sand', NULL)[pmod(hash(id), 4)] AS soil",
        "pmod(hash(id, 1), 100) / 10 AS rain",
        "pmod(hash(id, 2), 100) / 10 AS heat",
        "nullif(pmod(hash(id, 3), 4), 0) / 1 AS wind",
        "2D AS height",
        "int(rain * heat * if(soil = 'clay', 2, 1) > pmod(hash(id, 4), 90)) AS target",
    )


def make_coalition_masks(n_features: int) -> np.ndarray:
    return (np.arange(1 << n_features)[:, None] >> np.arange(n_features) & 1).astype(
        bool
    )


def compute_exact_shapley(coalition_values: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values for each row from the values of all feature coalitions."""
    masks = make_coalition_masks(n := coalition_values.shape[1].bit_length() - 1)
    weights = 1 / (
        n * np.vectorize(comb)(n - 1, masks.sum(axis=1, keepdims=True) - masks)
    )
    return coalition_values @ np.where(masks, weights, -weights)


def assert_shapley_estimates(
    explanations: pd.DataFrame,
    features: list[str],
    coalition_values: np.ndarray,
    max_error: float,
) -> None:
    estimates, std_errors = (
        explanations.pivot(index="record_id", columns="feature", values=name)[
            features
        ].to_numpy()
        for name in ("contribution", "standard_error")
    )
    records = explanations.groupby("record_id").first()
    abs_errors = np.abs(estimates - compute_exact_shapley(coalition_values))
    assert records[["base_probability", SCORE]].to_numpy() == approx(
        coalition_values[:, [0, -1]], abs=1e-5
    )
    assert estimates.sum(axis=1) == approx(
        (records[SCORE] - records["base_probability"]).to_numpy(), abs=1e-9
    )
    assert std_errors.max() <= max_error and np.sqrt((abs_errors**2).mean()) < max_error
    assert (abs_errors <= 3 * std_errors + 1e-5).mean() > 0.95


def test_explanations_match_reference_ridge_logistic_regression(spark, rough_dir):
    inputs = (
        run_spec("model_inputs", rough_dir)
        .to_pandas()
        .set_index("record_id")
        .sort_index()
    )
    train = inputs.query("2019 <= zafra <= 2023 and target in (0, 1)")
    held_out = inputs.query("2024 <= zafra <= 2025")
    features = [name for name in inputs if name not in ("zafra", "target")]

    def encode_feature(name: str, values: pd.Series) -> np.ndarray:
        if name in DEFAULT_SETTINGS["categorical_columns"]:
            return (values.to_numpy()[:, None] == train[name].unique()).astype(float)
        return (
            ((values - train[name].mean()) / (train[name].std(ddof=0) or np.inf))
            .fillna(0)
            .to_numpy()[:, None]
        )

    feature_blocks = [encode_feature(name, train[name]) for name in features]
    design_matrix = np.column_stack([*feature_blocks, np.ones(len(train))])
    weights = np.zeros(design_matrix.shape[1])
    l2_penalty = np.diag([1.0] * (design_matrix.shape[1] - 1) + [0.0])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (probs - train["target"].to_numpy())
            + l2_penalty @ weights
        )
        weights -= np.linalg.solve(
            (design_matrix.T * probs * (1 - probs)) @ design_matrix + l2_penalty,
            gradient,
        )
    *feature_coefs, intercept = np.split(
        weights, np.cumsum([block.shape[1] for block in feature_blocks])
    )
    baseline = (
        train[list(DEFAULT_SETTINGS["categorical_columns"])]
        .mode()[:1]
        .reindex(columns=features)
    )
    record_terms, baseline_terms = (
        np.column_stack(
            [
                encode_feature(name, pdf[name]) @ coefs
                for name, coefs in zip(features, feature_coefs)
            ]
        )
        for pdf in (held_out, baseline)
    )
    coalition_values = 1 / (
        1
        + np.exp(
            -(
                intercept
                + baseline_terms.sum()
                + (record_terms - baseline_terms) @ make_coalition_masks(13).T
            )
        )
    )
    assert_shapley_estimates(
        shapley_risk_explanations(spark, rough_dir).toPandas(),
        features,
        coalition_values,
        SamplingConfig.max_error,
    )


def test_linear_contributions_match_coalition_scoring_without_row_expansion(spark):
    plots_df = make_plots_df(spark, 300)
    family = "logistic_regression"
    settings = RunSettings(
        stage="baseline",
        model=family,
        train_periods="0, 1",
        categorical_columns=["soil"],
    )
    model, _ = fit_final(
        plots_df,
        resolve_roles(plots_df.schema, settings),
        settings,
        {"max_iterations": 5},
    )
    encoded_df = (
        model.encoder.encode(plots_df)
        .selectExpr("record_id AS record", "record_id AS id", INPUTS)
        .coalesce(1)
    )
    baseline_literals = [f"{float(value)!r}D" for value in model.encoder.typical()]
    coalition_pdf, linear_pdf = (
        sample_contributions(
            model, encoded_df, baseline_literals, range(3, 23), 42
        ).toPandas()
        for sample_contributions in (
            shapley._sample_coalition_contributions,
            shapley._sample_linear_contributions,
        )
    )
    assert len(linear_pdf) == 2 * 300
    for name in ("n_pairs", "totals", "squares"):
        expected, actual = (
            np.array(
                [
                    np.sum(group.tolist(), axis=0)
                    for _, group in pdf.groupby("record")[name]
                ]
            )
            for pdf in (coalition_pdf, linear_pdf)
        )
        assert actual == approx(expected, abs=1e-12)


def test_single_class_training_data_returns_no_explanations(spark, tiny_dir, tmp_path):
    training_df = spark.read.parquet(str(Path(tiny_dir) / "training_rows.parquet"))
    training_df.where("target = 0").write.parquet(
        str(tmp_path / "training_rows.parquet")
    )
    assert shapley_risk_explanations(spark, str(tmp_path)).isEmpty()
