"""Test jobs on small inputs against hand-calculated expected values."""

import math
from datetime import date

import pytest
from pytest import approx

from lotwatch.errors import Refused
from lotwatch.plans.dataset import recipes, storage
from lotwatch.plans.features import climate, enso, satellite
from lotwatch.plans.scores import evaluation, tracking
from lotwatch.plans.training import readiness
from tests.support import make_samples_df, make_table_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def write_source_tables(spark, folder, samples=(), **tables) -> str:
    table_dfs = {"field_samples": make_samples_df(spark, *samples)} | {
        name: make_table_df(spark, name, table_rows)
        for name, table_rows in tables.items()
    }
    for name, df in table_dfs.items():
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def test_enso_features_use_max_january_value_for_target_year(spark, tmp_path):
    forecasts = [(2020, window, 10.0) for window in enso.WINDOWS] + [
        (2020, "JJA", 35.0),
        (2020, "DJF", 99.0),
    ]
    data_dir = write_source_tables(
        spark,
        tmp_path,
        [("a", f"{year}-06-01", 0.1) for year in (2019, 2020, 2022)],
        enso_forecasts=rows(
            "forecast_year target_season el_nino_pct",
            *forecasts,
            *[(2019, "JJA", 5.0)] * 5,
        ),
        enso_indices=rows(
            "year month oni",
            (2020, 1, 0.4),
            (2020, 1, 0.6),
            (2020, 2, 2.0),
            (2022, 1, -1.0),
        ),
    )
    features_df = enso.enso_features(spark, data_dir).select(
        "target_rainy_year",
        "enso_jja_el_nino_pct",
        "enso_jan_oni",
        enso.HAS_ALL_WINDOWS,
    )
    assert sorted(features_df.collect()) == [
        (2019, 5.0, None, False),
        (2020, 35.0, 0.6, True),
        (2022, None, -1.0, False),
    ]


def test_climate_history_weights_prior_rainy_seasons_equally(spark, tmp_path):
    readings = [
        (2017, 6, 10.0),
        (2017, 10, 30.0),
        (2017, 5, 500.0),
        (2019, 7, 100.0),
        (2020, 7, 900.0),
    ]
    climate_rows = rows(
        "cod_cg fecha_inicio mes precipitacion_sum",
        *(("a", date(y, m, 1), m, precip) for y, m, precip in readings),
    )
    data_dir = write_source_tables(
        spark,
        tmp_path,
        [("a", "2020-06-01", 0.1), ("b", "2020-06-01", 0.1)],
        lot_climate=climate_rows,
    )
    with_history, without_history = sorted(
        climate.climate_history_features(spark, data_dir).collect()
    )
    precip_stats = [
        with_history[f"hist_rainy_precip_sum_mm_{statistic}"]
        for statistic in ("mean", "min", "max")
    ]
    assert with_history[2:4] == (2, 3) and precip_stats == [70.0, 40.0, 100.0]
    assert (
        without_history[2] == 0
        and without_history.hist_rainy_precip_sum_mm_mean is None
    )


def test_satellite_features_exclude_readings_after_january_cutoff(spark, tmp_path):
    readings = [
        ("2019-06-01", 0.2),
        ("2019-06-01", 0.2),
        ("2019-06-01", 0.4),
        ("2019-10-31", 0.5),
        ("2019-11-01", 0.9),
    ]
    readings += [("2020-01-21", 0.7), ("2020-01-31", math.nan), ("2020-02-01", 0.1)]
    ndvi_rows = rows(
        "lote fecha ndvi",
        *(("p-a", date.fromisoformat(day), value) for day, value in readings),
    )
    samples = [("a", f"{year}-06-01", 0.1) for year in (2019, 2020, 2022)]
    data_dir = write_source_tables(
        spark, tmp_path, samples, vegetation_indices=ndvi_rows, radar_readings=[]
    )
    features = sorted(satellite.satellite_features(spark, data_dir).collect())
    assert [row[2:6] for row in features] == [
        (None, None, 0, None),
        (0.7, 10, 2, approx(0.4)),
        (0.1, 730, 0, None),
    ]


def test_core_recipe_overrides_months_years_and_nymph_limit(spark, tmp_path):
    samples = [
        ("a", "2019-06-01", 0.4),
        ("a", "2020-06-01", 0.9),
        ("a", "2020-12-01", 0.0),
    ]
    samples += [("b", "2021-06-01", 0.3), ("c", "2020-03-01", 0.6)]
    empty_tables = dict.fromkeys(
        [
            "enso_forecasts",
            "enso_indices",
            "lot_climate",
            "harvest_records",
            "lot_shapes",
        ],
        [],
    )
    data_dir = write_source_tables(spark, tmp_path, samples, **empty_tables)
    store_dir = str(tmp_path / "store")
    assert [
        row[:8]
        for row in sorted(
            recipes.recipe_comparison(spark, data_dir, store_dir).collect()
        )
    ] == [
        ("a", 2019, "relabelled", 0, 0, 1, 1, 1),
        # Three features differ: the previous year's target and both infested-year counts.
        ("a", 2020, "same_target", 3, 1, 1, 2, 1),
        ("b", 2021, "only_core", None, None, 0, None, 1),
        ("c", 2020, "only_standard", None, 1, None, 1, None),
    ]
    standard, core = (
        storage.read_manifest(spark, f"{store_dir}/{name}_v001")
        for name in ("standard", "core")
    )
    assert (
        core["season_rules"]["nymph_limit"] == 0.3
        and core["recipe_fingerprint"] != standard["recipe_fingerprint"]
    )
    assert set(core["view_counts"].values()) == {3}
    with pytest.raises(Refused, match="must be one of"):
        storage.build_dataset(spark, data_dir, store_dir, recipe="unheard-of")


@pytest.mark.parametrize("visits", [[], [("a", "2020-06-01", None)]], ids=len)
def test_dataset_without_targets_is_empty_but_manifest_counts_seasons(
    spark, tmp_path, visits
):
    empty_tables = dict.fromkeys(
        [
            "enso_forecasts",
            "enso_indices",
            "lot_climate",
            "harvest_records",
            "lot_shapes",
        ],
        [],
    )
    assert storage.build_dataset(
        spark,
        write_source_tables(spark, tmp_path, visits, **empty_tables),
        str(tmp_path),
    ).isEmpty()
    assert set(
        storage.read_manifest(spark, str(tmp_path / "standard_v001"))[
            "view_counts"
        ].values()
    ) == {len(visits)}


def test_validation_only_categories_do_not_change_training_codes(spark, tmp_path):
    training_rows = rows(
        "record_id zafra target variedad",
        ("1", 2019, 0, "m"),
        ("2", 2019, 1, None),
        ("3", 2020, 0, "m"),
        ("4", 2020, 1, "A"),
    )
    levels_df = readiness.category_levels(
        spark, write_source_tables(spark, tmp_path, training_rows=training_rows)
    )
    fold_df = levels_df.filter("fold = 1 AND feature = 'variedad'").select(
        "code", "level", "in_train", "in_validation"
    )
    assert sorted(fold_df.collect()) == [
        (0, "__MISSING__", True, False),
        (1, "m", True, True),
        (2, "A", False, True),
    ]


@pytest.fixture(scope="module")
def scores(spark, tmp_path_factory) -> str:
    """Write risk scores for two models and return the data directory.

    Records 0 and 1 are positive (infested). The erratic model ranks records perfectly in 2020 and in
    reverse in 2021; the steady model gives the same scores in both periods.
    """
    fold_scores = {
        ("erratic", "2020"): (0.95, 0.85, 0.15, 0.1),
        ("erratic", "2021"): (0.1, 0.15, 0.85, 0.95),
    }
    fold_scores |= dict.fromkeys(
        [("steady", "2020"), ("steady", "2021")], (0.7, 0.6, 0.9, 0.2)
    )
    records = [
        (*fold, str(i), int(i < 2), prob)
        for fold, probs in fold_scores.items()
        for i, prob in enumerate(probs)
    ]
    columns = "score_id model_name zafra record_id actual_target predicted_probability"
    return write_source_tables(
        spark,
        tmp_path_factory.mktemp("scores"),
        risk_scores=rows(columns, *((i, *row) for i, row in enumerate(records))),
    )


def test_fold_summary_uses_population_stddev(spark, scores):
    summary = {
        row[:2]: row[2:]
        for row in evaluation.fold_metric_summary(spark, scores).collect()
    }
    assert summary["erratic", "roc_auc"] == (0.5, 0.5, 2)
    assert summary["erratic", "average_precision"] == approx((17 / 24, 7 / 24, 2))
    assert summary["steady", "average_precision"] == approx((7 / 12, 0, 2))


def test_stability_penalty_favors_low_variance_model(spark, scores):
    best_df = evaluation.model_stability_ranking(spark, scores).filter(
        "metric = 'average_precision' AND is_best"
    )
    assert sorted(best_df.select("stability_penalty", "model_name").collect()) == [
        (0, "erratic"),
        (1, "steady"),
    ]


def test_budget_recall_interpolates_fractional_rows(spark, scores):
    recall_df = evaluation.scouting_budget_recall(spark, scores).filter(
        "model_name = 'steady' AND zafra = '2020'"
    )
    assert dict(recall_df.select("budget", "recall").collect()) == approx(
        {0.05: 0, 0.1: 0, 0.2: 0, 0.3: 0.1, 0.5: 0.5}
    )


def test_reliability_reports_mean_score_and_positive_rate_per_bin(spark, scores):
    bins_df = evaluation.score_reliability(spark, scores).filter(
        "model_name = 'erratic' AND zafra = '2021'"
    )
    assert [row[2:] for row in sorted(bins_df.collect())] == [
        (2, 2, 0.125, 1.0),
        (9, 1, 0.85, 0.0),
        (10, 1, 0.95, 0.0),
    ]


def test_auc_difference_is_not_significant_with_two_records_per_class(spark, scores):
    # The DeLong placement values differ by 1/2 for both positives, and by 1 and 0 for the negatives.
    result = (
        evaluation.paired_model_test(spark, scores).filter("zafra = '2020'").first()
    )
    assert result == ("2020", "erratic", "steady", 4, 2, 1.0, 0.5, approx(0.5), None)


def test_experiments_are_isolated_and_logging_is_idempotent(spark, scores, tmp_path):
    first, second = (
        sorted(tracking.experiment_leaderboard(spark, scores, str(tmp_path)).collect())
        for _ in range(2)
    )
    assert first == second
    assert [
        (
            row.experiment,
            row.model_name,
            row.n_rows,
            row.selected_threshold,
            row.position,
        )
        for row in first
    ] == [
        ("scores_2020", "erratic", 4, 0.85, 1),
        ("scores_2020", "steady", 4, 0.6, 2),
        ("scores_2021", "erratic", 8, 0.1, 1),
        ("scores_2021", "steady", 8, 0.6, 2),
    ]
