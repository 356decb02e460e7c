import json
from pathlib import Path

import pandas as pd
import pytest

from lotwatch.cli import build_parser, main
from lotwatch.plans.dataset.assembly import MODEL_FEATURES
from lotwatch.plans.dataset.sql_recipe import FARM_RECIPE_DIR
from lotwatch.plans.ingest.lookup import store_observations
from lotwatch.sources.tables import read_table
from lotwatch.sources.versioned import VersionedTable
from tests.support import load_csv_parts, load_json, get_single_path

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, **options) -> int:
    return main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_end_to_end_ingestion_to_scoring(spark, tiny_dir, tmp_path):
    source_dir = tmp_path / "data"
    source_dir.mkdir()
    for name in ("enso_forecasts", "enso_indices", "lot_climate", "harvest_records"):
        (source_dir / f"{name}.parquet").write_bytes(
            (Path(tiny_dir) / f"{name}.parquet").read_bytes()
        )
    samples_pdf = pd.read_parquet(
        Path(tiny_dir) / "field_samples.parquet", dtype_backend="numpy_nullable"
    )
    samples_pdf.to_csv(tmp_path / "delivery.csv", index=False)

    assert (
        run(
            "load-observations",
            source=tmp_path / "delivery.csv",
            target=source_dir / "field_samples",
        )
        == 0
    )
    assert VersionedTable(spark, source_dir / "field_samples").read().count() == len(
        samples_pdf
    )
    assert (
        run(
            "load-shapes",
            source=Path(tiny_dir) / "lot_shapes.parquet",
            target=source_dir / "lot_shapes",
        )
        == 0
    )
    assert run("build-dataset", data_dir=source_dir, output_dir=tmp_path / "store") == 0
    dataset_dir = tmp_path / "store" / "standard_v001"
    assert (
        run("category-qa", dataset=dataset_dir, output_dir=tmp_path / "qa", rare_rows=2)
        == 0
    )

    config = {
        "stage": "baseline",
        "model": "logistic_regression",
        "train_periods": "2018,2019,2020",
        "fixed_threshold": 0.3,
    }
    (tmp_path / "run.json").write_text(json.dumps(config))
    overrides = {
        "model": "random_forest",
        "fixed_params": '{"n_trees": 5}',
        "calibration": "sigmoid",
    }
    assert (
        run(
            "train",
            config=tmp_path / "run.json",
            dataset=dataset_dir,
            model_dir=tmp_path / "models",
            **overrides,
        )
        == 0
    )
    bundle_dir = get_single_path((tmp_path / "models").iterdir())
    metadata = load_json(bundle_dir / "bundle.json")
    assert (metadata["model"], metadata["threshold"], len(metadata["features"])) == (
        "random_forest",
        0.3,
        63,
    )

    scores_dir = tmp_path / "scores"
    period_options = {"periods": 2025, "period_column": "target_rainy_year"}
    assert (
        run(
            "score",
            dataset=dataset_dir,
            bundle=bundle_dir,
            target=scores_dir,
            **period_options,
        )
        == 0
    )
    assert VersionedTable(spark, scores_dir).read().count() > 0


def test_end_to_end_sql_recipe_to_model_explanations(spark, tiny_dir, tmp_path):
    assert (
        run(
            "build-sql",
            data_dir=tiny_dir,
            recipe_dir=FARM_RECIPE_DIR,
            output_dir=tmp_path,
        )
        == 0
    )
    dataset_dir = tmp_path / "farm_pressure_v001"
    options = {
        "stage": "baseline",
        "model": "ridge_regression",
        "train_periods": "2023,2024,2025",
    }
    options |= {
        "min_train_periods": 2,
        "exclude_features": ",".join(MODEL_FEATURES),
        "rate_columns": "mill_name",
    }
    assert (
        run("train", dataset=dataset_dir, model_dir=tmp_path / "models", **options) == 0
    )
    assert (
        run(
            "explain",
            dataset=dataset_dir,
            bundle=get_single_path(tmp_path.glob("models/*")),
            output_dir=tmp_path,
        )
        == 0
    )
    explained_features = load_csv_parts(
        get_single_path(tmp_path.glob("shapley-*/mean_absolute_contributions.csv"))
    )["feature"]
    assert set(explained_features) == {
        "farm_known_lots",
        "farm_infested_lots",
        "farm_infested_share",
        "mill_name_rate",
    }


def test_lookup_and_sql_commands_print_results(spark, tiny_dir, tmp_path, capsys):
    samples_df = read_table(spark, tiny_dir, "field_samples")
    store_observations(samples_df, str(tmp_path))
    first_row = samples_df.first()
    assert (
        run(
            "find-observations", table=tmp_path, key="record", value=first_row.record_id
        )
        == 0
    )
    assert first_row.observation_key in capsys.readouterr().out
    assert (
        run(
            "sql",
            data_dir=tiny_dir,
            statement="SELECT 'n=' || count(*) FROM field_samples",
        )
        == 0
    )
    assert f"n={samples_df.count()}" in capsys.readouterr().out


def test_diagnostics_on_csv_dataset(tmp_path):
    # Small synthetic dataset.
    rows = [
        (f"r{n}", 2019 + n % 3, ["07", "7", None][n % 3], n * 1.5, n % 2)
        for n in range(12)
    ]
    columns = ["record_id", "zafra", "mill", "rain", "target"]
    pd.DataFrame(rows, columns=columns).to_csv(tmp_path / "rows.csv", index=False)
    options = {
        "dataset": tmp_path / "rows.csv",
        "train_periods": "2019,2020,2021",
        "categorical_columns": "mill",
    }
    assert run("train", output_dir=tmp_path, **options) == 0
    assert load_csv_parts(
        get_single_path(tmp_path.glob("diagnostics-*")) / "feature_cardinality.csv"
    )["categories"].tolist() == [3]


def test_stream_processes_available_data_and_stops(spark, tiny_dir, tmp_path):
    assert (
        run(
            "stream",
            job="recall",
            source=Path(tiny_dir) / "risk_scores.parquet",
            target=tmp_path,
        )
        == 0
    )
    assert VersionedTable(spark, tmp_path).read().count() > 0


def test_invalid_settings_return_exit_code_2(tmp_path, caplog):
    assert (
        run("train", stage="baseline", dataset=tmp_path, train_periods="2020,2021") == 2
    )
    assert "Contradictory settings" in caplog.text


def test_help_lists_commands():
    help_text = build_parser().format_help()
    assert all(
        name in help_text
        for name in ("extract", "explore", "audit", "refresh-dataset", "rank-season")
    )
