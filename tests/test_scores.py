"""Test exact and approximate metrics, thresholds and calibration against brute-force references."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from lotwatch.errors import Refused
from lotwatch.operators import score_sketches
from lotwatch.operators.calibration import (
    RAW_SCORE,
    Calibration,
    find_uncalibratable_groups,
    derive_alerts,
    mark_last_period,
)
from lotwatch.operators.isotonic import apply_isotonic, fit_isotonic
from lotwatch.operators.metrics import LABEL, SCORE, classification_metrics
from lotwatch.operators.sigmoid import apply_sigmoid, fit_sigmoid
from lotwatch.operators.thresholds import (
    STRATEGIES,
    ThresholdRule,
    choose_thresholds,
    threshold_sweep,
)
from lotwatch.plans.scores import alerts, evaluation, tracking
from lotwatch.sources.literals import create_literal_df
from tests import brute_force
from tests.support import assert_same_rows, load_csv_parts, get_single_path, rows_of

pytestmark = pytest.mark.usefixtures("side_by_side")

SCHEMA = f"model string, period string, {LABEL} int, {SCORE} double"


@pytest.fixture(scope="module")
def awkward_scores() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    risk = rng.random(12_000)
    labels = (rng.random(len(risk)) < risk**2).astype("int32")
    models = {
        "distinct": (labels, risk),
        "tied": (labels, risk.round(1)),
        "crowded": (labels, 0.5 + risk * 1e-9),
        "half_tied": (labels, np.maximum(risk, 0.8)),
        "reversed": (labels, 1 - risk),
        "rare": (labels * (rng.random(len(risk)) < 0.01), risk),
        "flat": (labels[:50], 0.5),
        "no_positives": (0, risk[:50]),
        "no_negatives": (1, risk[:50]),
    }
    return pd.concat(
        pd.DataFrame({"model": name, "period": "2020", LABEL: y, SCORE: p})
        for name, (y, p) in models.items()
    )


def load_valid_scores(data_dir: str) -> pd.DataFrame:
    scores_pdf = pd.read_parquet(Path(data_dir) / "risk_scores.parquet").set_index(
        "score_id"
    )
    return scores_pdf[scores_pdf[LABEL].isin([0, 1]) & scores_pdf[SCORE].between(0, 1)]


def calibrate_scores(scores_pdf: pd.DataFrame, fit) -> pd.Series:
    calibrated = []
    for _, group in scores_pdf.groupby("model_name"):
        train_pdf = group[group["zafra"] < group["zafra"].max()]
        if train_pdf[LABEL].nunique() == 2:
            calibrated.append(
                pd.Series(
                    fit(train_pdf[LABEL], train_pdf[SCORE])(group[SCORE]), group.index
                )
            )
    return pd.concat(calibrated).sort_index()


def test_exact_and_approx_ranking_metrics_match_brute_force(spark, awkward_scores):
    scores_df = spark.createDataFrame(awkward_scores)
    exact = {
        row.model: row for row in classification_metrics(scores_df, ["model"]).collect()
    }
    estimated = {
        row.model: row
        for row in score_sketches.approx_ranking_metrics(scores_df, ["model"]).collect()
    }
    for model, group in awkward_scores.groupby("model"):
        auc = brute_force.roc_auc(group[LABEL], group[SCORE])
        avg_precision = brute_force.average_precision(group[LABEL], group[SCORE])
        assert (exact[model].roc_auc, exact[model].average_precision) == approx(
            (auc, avg_precision), abs=1e-12
        )
        assert exact[model].tp == group[LABEL][group[SCORE] >= 0.5].sum()
        assert (estimated[model].n_rows, estimated[model].positives) == (
            len(group),
            group[LABEL].sum(),
        )
        assert estimated[model].roc_auc == approx(auc, abs=0.002)
        assert estimated[model].average_precision == approx(avg_precision, abs=0.008)


def test_approx_threshold_meets_target_recall_with_minimal_overshoot(
    spark, awkward_scores
):
    results = score_sketches.approx_recall_threshold(
        spark.createDataFrame(awkward_scores), ["model"], "period"
    ).collect()
    assert len(results) == awkward_scores["model"].nunique()
    for row in results:
        model_pdf = awkward_scores[awkward_scores["model"] == row.model]
        positives = model_pdf[SCORE][model_pdf[LABEL] == 1]
        if positives.empty:
            assert (row.positives, row.threshold, row.recall, row.precision) == (
                0,
                None,
                None,
                None,
            )
        else:
            assert row.recall == (positives >= row.threshold).mean() >= 0.85
            assert (positives > row.threshold).sum() <= 0.855 * len(positives) + 1
            assert row.alert_rate == (model_pdf[SCORE] >= row.threshold).mean()


def test_approx_metrics_on_score_log(spark, rough_dir):
    by_model = load_valid_scores(rough_dir).groupby("model_name")
    estimated = {
        row.model_name: row.roc_auc
        for row in evaluation.approx_ranking_metrics(spark, rough_dir).collect()
    }
    assert estimated == approx(
        {
            name: brute_force.roc_auc(group[LABEL], group[SCORE])
            for name, group in by_model
        },
        abs=0.002,
    )
    periods = {
        row.model_name: row.zafra
        for row in alerts.approx_recall_threshold(spark, rough_dir).collect()
    }
    assert periods == by_model["zafra"].max().to_dict()


def test_threshold_tie_breaking_and_fallback_without_positives(spark):
    rows = [
        ("clean", "2020", 1, 0.8),
        ("clean", "2020", 0, 0.2),
        ("quiet", "2020", 0, 0.004),
        ("quiet", "2020", 0, 0.7),
    ]
    rows += (
        [("exact", "2020", 1, 0.9)] * 17
        + [("exact", "2020", 1, 0.1)] * 3
        + [("exact", "2020", 0, 0.5)]
    )
    sweep_df = threshold_sweep(
        create_literal_df(spark, rows, SCHEMA), ["model"], also=[0.125]
    )
    selected_df = choose_thresholds(
        sweep_df, ["model"], [ThresholdRule(strategy, 0.125) for strategy in STRATEGIES]
    )
    thresholds = {
        (row.model, row.strategy): row.threshold for row in selected_df.collect()
    }
    assert [thresholds["clean", strategy] for strategy in STRATEGIES] == [
        0.125,
        0.21,
        0.8,
    ]
    assert [thresholds["quiet", strategy] for strategy in STRATEGIES] == [
        0.125,
        0.004,
        0.004,
    ]
    assert thresholds["exact", "recall_constraint"] == 0.9


@pytest.mark.parametrize(
    "rule", [{"strategy": "best"}, {"minimum_recall": 1.5}, {"fixed_threshold": -0.1}]
)
def test_rejects_invalid_threshold_rules(rule):
    with pytest.raises(Refused):
        ThresholdRule(**rule)


@pytest.mark.parametrize(
    ("fit", "apply", "expected"),
    [
        (
            lambda scores_df: fit_isotonic(scores_df, ["model"], fan_in=8),
            apply_isotonic,
            brute_force.isotonic_map,
        ),
        (
            lambda scores_df: fit_sigmoid(scores_df, ["model"], cells=4),
            apply_sigmoid,
            brute_force.sigmoid_map,
        ),
    ],
    ids=["isotonic pooled in three levels", "sigmoid refined from coarse cells"],
)
def test_distributed_calibration_matches_brute_force(
    spark, awkward_scores, fit, apply, expected
):
    scores_df = spark.createDataFrame(awkward_scores)
    test_df = (
        scores_df.select("model")
        .distinct()
        .selectExpr(
            "model", "explode(array(0D, .123D, .5D, .5000000004D, .85D, 1D)) AS p"
        )
    )
    calibrated_pdf = apply(test_df, fit(scores_df), ["model"], "p", "image").toPandas()
    assert set(awkward_scores["model"]) - set(calibrated_pdf["model"]) == {
        "no_positives",
        "no_negatives",
    }
    for model, actual in calibrated_pdf.groupby("model"):
        model_pdf = awkward_scores[awkward_scores["model"] == model]
        assert len(actual) == 6
        assert actual["image"].to_numpy() == approx(
            expected(model_pdf[LABEL], model_pdf[SCORE])(actual["p"]), abs=1e-9
        )


@pytest.mark.parametrize(
    ("method", "fit"),
    [("isotonic", brute_force.isotonic_map), ("sigmoid", brute_force.sigmoid_map)],
)
def test_calibrate_log_saves_calibrators_and_rejected_models(
    spark, rough_dir, tmp_path, method, fit
):
    expected = calibrate_scores(load_valid_scores(rough_dir), fit)
    result_df = alerts.calibrate_log(spark, rough_dir, method, str(tmp_path))
    run_dir = get_single_path(tmp_path.iterdir())
    for scored_df in (
        result_df,
        Calibration.load(spark, str(run_dir)).apply(
            evaluation.read_scores(spark, rough_dir)
        ),
    ):
        calibrated = scored_df.toPandas().set_index("score_id").sort_index()[SCORE]
        assert calibrated.index.tolist() == expected.index.tolist()
        assert calibrated.to_numpy() == approx(expected.to_numpy(), abs=1e-9)
    rejection_reasons = load_csv_parts(run_dir / "refused_models.csv").set_index(
        "model_name"
    )["reason"]
    assert "at least two" in rejection_reasons["pilot"]


def test_postprocessing_matches_brute_force(spark, rough_dir, tmp_path):
    scores_pdf = load_valid_scores(rough_dir)
    alerts_pdf = (
        alerts.postprocess_scores(spark, rough_dir, str(tmp_path))
        .toPandas()
        .set_index("score_id")
        .sort_index()
    )
    expected_by_method = {
        "none": scores_pdf[SCORE].sort_index(),
        "isotonic": calibrate_scores(scores_pdf, brute_force.isotonic_map),
    }
    for method, expected in expected_by_method.items():
        actual = alerts_pdf[alerts_pdf["calibration"] == method]
        assert actual[SCORE].to_numpy() == approx(expected.to_numpy(), abs=1e-12)
        assert actual[RAW_SCORE].tolist() == scores_pdf[SCORE][actual.index].tolist()
        assert (
            actual["predicted_class"] == (actual[SCORE] >= actual["threshold"])
        ).all()
        for _, group in actual.groupby("model_name"):
            last_period_pdf = group[group["zafra"] == group["zafra"].max()]
            assert group["threshold"].unique() == approx(
                [
                    brute_force.recall_threshold(
                        last_period_pdf[LABEL], expected[last_period_pdf.index]
                    )
                ]
            )
    assert len(
        load_csv_parts(get_single_path(tmp_path.iterdir()) / "alerts.csv")
    ) == len(alerts_pdf)


def test_calibrates_on_earlier_periods_and_selects_threshold_on_last(spark):
    rows = [
        ("long", period, label, 0.3 + 0.4 * label)
        for period in ("2020", "2021", "2022")
        for label in (0, 1)
    ]
    rows += [
        ("short", "2022", 1, 0.7),
        ("short", "2022", 0, 0.2),
        ("pure", "2020", 0, 0.1),
        ("pure", "2021", 1, 0.9),
    ]
    flagged_df = mark_last_period(
        create_literal_df(spark, rows, SCHEMA), ["model"], "period"
    )

    def get_roles(method):
        alerts_df = derive_alerts(
            flagged_df, ["model"], "period", method, ThresholdRule()
        ).rows
        return {
            (row.model, row.period): row.postprocessing_role
            for row in alerts_df.collect()
        }

    assert get_roles("sigmoid") == {
        ("long", "2020"): "calibration_fit",
        ("long", "2021"): "calibration_fit",
        ("long", "2022"): "threshold_selection",
    }
    uncalibrated_roles = get_roles("none")
    assert uncalibrated_roles["short", "2022"] == "threshold_selection"
    assert uncalibrated_roles["long", "2020"] == "model_validation_only"
    reasons = dict(find_uncalibratable_groups(flagged_df, ["model"]).collect())
    assert reasons.keys() == {"short", "pure"}
    assert "at least two" in reasons["short"] and "both classes" in reasons["pure"]


def test_run_tracking_log_is_idempotent(spark, tiny_dir, tmp_path):
    initial_rows = rows_of(tracking.run_tracking_log(spark, tiny_dir, str(tmp_path)))
    assert_same_rows(
        rows_of(tracking.run_tracking_log(spark, tiny_dir, str(tmp_path))), initial_rows
    )
