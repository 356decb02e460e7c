"""Tests for SQL recipes at the January cutoff: scoring features, leakage audits and data quality checks."""

import pytest

from lotwatch.cli import main
from lotwatch.errors import Refused
from lotwatch.plans.dataset.assembly import MODEL_FEATURES, january_scoring_features
from lotwatch.plans.dataset.recipe_replay import recipe_leakage_audit
from lotwatch.plans.dataset.sql_recipe import FARM_RECIPE_DIR, build_from_sql
from lotwatch.plans.dataset.storage import read_manifest
from tests.support import (
    assert_same_rows,
    get_single_path,
    rows_of,
    run_spec,
    make_samples_df,
)
from tests.test_sql_recipes import FARM_COLUMNS, TARGETS_SQL, recipe

pytestmark = pytest.mark.usefixtures("side_by_side")


def write_visits(spark, data_dir) -> str:
    visits = [
        ("a", "2019-06-01", 0.9),
        ("a", "2020-01-31", 0.2),
        ("a", "2020-02-01", 0.7),
        ("b", "2020-06-01", 0.1),
    ]
    make_samples_df(spark, *visits).write.parquet(
        str(data_dir / "field_samples.parquet")
    )
    return str(data_dir)


def test_scoring_rows_include_standard_and_prior_year_farm_features(
    spark, tiny_dir, tmp_path
):
    cli_args = [
        "--data-dir",
        tiny_dir,
        "--recipe-dir",
        FARM_RECIPE_DIR,
        "--season",
        "2026",
        "--output-dir",
        str(tmp_path),
    ]
    assert main(["describe-season", *cli_args]) == 0
    features_df = spark.read.parquet(
        str(get_single_path(tmp_path.glob("*/features.parquet")))
    )
    standard_df = january_scoring_features(spark, tiny_dir)
    assert "target" not in features_df.columns
    assert_same_rows(
        rows_of(features_df.select(*standard_df.columns)), rows_of(standard_df)
    )

    outcomes = [
        row
        for row in run_spec("lot_year_targets", tiny_dir).to_pylist()
        if row["target_rainy_year"] == 2025
    ]
    farm_counts = features_df.select(
        "lot_key", "farm_known_lots", "farm_infested_lots"
    ).collect()
    assert any(n_known for _, n_known, _ in farm_counts)
    for lot, n_known, n_infested in farm_counts:
        farm_rows = [
            row for row in outcomes if row["lot_key"].split("-")[0] == lot.split("-")[0]
        ]
        other_targets = [
            row["clean_target"]
            for row in farm_rows
            if row["lot_key"] != lot and row["clean_target"] is not None
        ]
        assert (n_known, n_infested) == (len(other_targets), sum(other_targets))


def test_farm_recipe_has_no_feature_leakage(spark, tiny_dir):
    audit_pdf = recipe_leakage_audit(spark, tiny_dir).toPandas()
    seasons = run_spec("labelled_dataset", tiny_dir)["target_rainy_year"].to_pandas()
    expected_counts = dict.fromkeys(
        [*MODEL_FEATURES, *FARM_COLUMNS], seasons.between(2018, 2025).sum()
    )
    assert audit_pdf.groupby("feature")["n_rows"].sum().to_dict() == expected_counts
    assert audit_pdf[audit_pdf["leaks"]].empty


def test_audit_detects_feature_leakage(spark, tmp_path):
    sprays_sql = "VALUES ('a', '2020-01-31'), ('b', '2020-02-01'), ('a', NULL) AS sprays (lot_key, day)"
    spark.sql(sprays_sql).write.parquet(str(tmp_path / "sprays.parquet"))
    max_sql = "SELECT max(ninfas_tallo) FROM field_samples WHERE environmental_lot_key = targets.lot_key"
    dataset_sql = f"""
        SELECT *, ({max_sql}) AS highest_ever, ({max_sql} AND fecha <= '2020-01-31') AS highest_by_january,
               target AS own_outcome, (SELECT count(*) FROM sprays WHERE lot_key = targets.lot_key) AS n_sprays,
               lag(target) OVER (PARTITION BY lot_key ORDER BY target_rainy_year) AS last_outcome
        FROM targets"""
    recipe_dir = recipe(
        tmp_path,
        {"dated_by": {"sprays": "day"}},
        targets=TARGETS_SQL,
        dataset=dataset_sql,
    )
    audit_rows = recipe_leakage_audit(
        spark, write_visits(spark, tmp_path), recipe_dir, seasons=[2020, 2024]
    ).collect()
    assert {
        (row.target_rainy_year, row.n_rows, row.n_absent) for row in audit_rows
    } == {(2020, 2, 0)}
    assert {
        row.feature: (row.n_changed, row.example_id, row.leaks) for row in audit_rows
    } == {
        "highest_ever": (1, "b__2020", True),
        "highest_by_january": (0, None, False),
        "own_outcome": (2, "a__2020", True),
        "n_sprays": (1, "b__2020", True),
        "last_outcome": (0, None, False),
    }


def test_audit_detects_leakage_in_row_filters(spark, tmp_path):
    recipe_dir = recipe(
        tmp_path,
        targets=TARGETS_SQL,
        dataset="SELECT *, 1 AS constant FROM targets WHERE target = 1",
    )
    (audit_row,) = recipe_leakage_audit(
        spark, write_visits(spark, tmp_path), recipe_dir, seasons=[2020]
    ).collect()
    assert (audit_row.n_rows, audit_row.n_absent, audit_row.leaks) == (1, 1, True)
    assert recipe_leakage_audit(
        spark, str(tmp_path), recipe_dir, seasons=[2024]
    ).isEmpty()


def test_build_fails_when_check_query_returns_rows(spark, tmp_path):
    recipe_dir = recipe(
        tmp_path,
        dataset=TARGETS_SQL,
        check_lots="SELECT lot_key FROM dataset WHERE lot_key = :retired",
    )
    data_dir = write_visits(spark, tmp_path)
    output_dir = tmp_path / "out"
    with pytest.raises(
        Refused, match="check_lots.sql finds 2 rows, such as {'lot_key': 'a'}"
    ):
        build_from_sql(
            spark, data_dir, recipe_dir, str(output_dir), parameters={"retired": "a"}
        )
    assert not output_dir.exists()
    assert (
        build_from_sql(
            spark, data_dir, recipe_dir, str(output_dir), parameters={"retired": "z"}
        ).count()
        == 3
    )
    assert (
        read_manifest(spark, str(output_dir / "own_v001"))["steps"]["check_lots"][
            "rows"
        ]
        == 0
    )
