"""Tests for building datasets from directories of SQL steps."""

import hashlib
import json
from pathlib import Path

import pytest

from lotwatch.errors import Refused
from lotwatch.plans.dataset.assembly import (
    DATASET_COLUMNS,
    FAMILY_BUILDERS,
    MODEL_FEATURES,
)
from lotwatch.plans.dataset.sql_recipe import FARM_RECIPE_DIR, build_from_sql
from lotwatch.plans.dataset.storage import read_manifest
from lotwatch.sources.sql_steps import SqlSteps
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    get_earliest_season_rows,
    rows_of,
    run_spec,
    make_samples_df,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

RECIPES_DIR = Path(FARM_RECIPE_DIR.removeprefix("file://")).parent
FARM_COLUMNS = ["farm_known_lots", "farm_infested_lots", "farm_infested_share"]
TARGETS_SQL = """
    SELECT lot_key || '__' || target_rainy_year AS record_id, lot_key, target_rainy_year,
           target_plague_gt_050_clean AS target, target_status
    FROM season_spine WHERE target_trainable"""


def recipe(folder: Path, options: dict | None = None, **steps: str) -> str:
    (folder / "own").mkdir()
    for name, sql in steps.items():
        (folder / "own" / f"{name}.sql").write_text(sql)
    if options:
        (folder / "own" / "recipe.json").write_text(json.dumps(options))
    return str(folder / "own")


def test_farm_recipe_writes_dataset_with_step_row_counts_and_hashes(
    spark, tiny_dir, tmp_path
):
    dataset_df = build_from_sql(spark, tiny_dir, FARM_RECIPE_DIR, str(tmp_path), "v7")
    assert dataset_df.columns == [*DATASET_COLUMNS, *FARM_COLUMNS]
    assert_matches_spec(
        dataset_df.drop(*FARM_COLUMNS).toArrow(), "labelled_dataset", tiny_dir
    )

    manifest = read_manifest(spark, str(tmp_path / "farm_pressure_v7"))
    outcomes = run_spec("lot_year_targets", tiny_dir).to_pylist()
    assert {name: step["rows"] for name, step in manifest["steps"].items()} == {
        "farm_years": len(
            {
                (row["lot_key"].split("-")[0], row["target_rainy_year"])
                for row in outcomes
            }
        ),
        "farm_features": len(run_spec("season_spine", tiny_dir)),
        "dataset": dataset_df.count(),
    }
    for step in manifest["steps"].values():
        assert (
            step["sha256"]
            == hashlib.sha256(
                (RECIPES_DIR / "farm_pressure" / step["file"]).read_bytes()
            ).hexdigest()
        )
    assert manifest["summary"]["columns"] == 92
    assert manifest["training_settings"]["feature_columns"] == [
        *MODEL_FEATURES,
        *FARM_COLUMNS,
    ]


def test_farm_features_aggregate_other_lots_from_prior_year(spark, tiny_dir, tmp_path):
    for table_path in Path(tiny_dir).glob("*.parquet"):
        if table_path.stem != "field_samples":
            (tmp_path / table_path.name).symlink_to(table_path)
    prior_samples = [
        ("7-1", "2021-06-01", 9.0),
        ("7-2", "2021-06-01", 9.0),
        ("7", "2021-06-01", 0.0),
    ]
    prior_samples += [
        ("7-3", "2021-06-01", None),
        ("70-1", "2021-06-01", 9.0),
        ("7-4", "2020-06-01", 9.0),
    ]
    samples_df = make_samples_df(
        spark, *prior_samples, ("7-1", "2022-06-01", 0.0), ("7-2", "2022-06-01", 9.0)
    )
    samples_df.write.parquet(str(tmp_path / "field_samples.parquet"))

    def get_first_lot_farm_features(**parameters) -> tuple:
        dataset_df = build_from_sql(
            spark, str(tmp_path), FARM_RECIPE_DIR, parameters=parameters
        )
        return (
            dataset_df.filter("record_id = '7-1__2022'").select(*FARM_COLUMNS).first()
        )

    assert get_first_lot_farm_features() == (2, 1, 0.5)
    assert get_first_lot_farm_features(years_back=2) == (1, 1, 1.0)


def test_smoke_build_matches_earliest_rows_of_full_build(spark, tiny_dir):
    full_table = run_spec("farm_pressure_dataset", tiny_dir)
    smoke_df = build_from_sql(spark, tiny_dir, FARM_RECIPE_DIR, limit=30).select(
        *full_table.column_names
    )
    assert_same_rows(rows_of(smoke_df), get_earliest_season_rows(full_table, 30))


def test_joining_feature_families_reproduces_standard_dataset(
    spark, tiny_dir, tmp_path
):
    joins = " ".join(
        f"LEFT JOIN {name} USING (lot_key, target_rainy_year)"
        for name in FAMILY_BUILDERS
    )
    dataset_sql = f"SELECT {', '.join(DATASET_COLUMNS)} FROM targets NATURAL JOIN season_spine {joins}"
    dataset_df = build_from_sql(
        spark, tiny_dir, recipe(tmp_path, targets=TARGETS_SQL, dataset=dataset_sql)
    )
    assert_matches_spec(dataset_df.toArrow(), "labelled_dataset", tiny_dir)


def test_surroundings_recipe_adds_neighbour_and_satellite_features(spark, tiny_dir):
    actual = rows_of(build_from_sql(spark, tiny_dir, str(RECIPES_DIR / "surroundings")))
    labelled_keys = {
        (row["lot_key"], row["target_rainy_year"])
        for row in run_spec("labelled_dataset", tiny_dir).to_pylist()
    }
    for family in (
        run_spec(name, tiny_dir)
        for name in ("neighbor_pressure_features", "satellite_features")
    ):
        expected = [
            row
            for row in family.to_pylist()
            if (row["lot_key"], row["target_rainy_year"]) in labelled_keys
        ]
        assert_same_rows(
            [{name: row[name] for name in family.column_names} for row in actual],
            expected,
        )


def test_recipe_supports_custom_rules_parameters_and_column_roles(spark, tmp_path):
    samples_df = make_samples_df(
        spark, ("a", "2021-06-01", 0.3), ("b", "2020-06-01", 0.1)
    )
    samples_df.write.parquet(str(tmp_path / "field_samples.parquet"))
    spark.sql("SELECT 'a' AS lot_key, 'Ana' AS scout").write.parquet(
        str(tmp_path / "scouts.parquet")
    )
    options = {
        "season_rules": {"nymph_limit": 0.2, "excluded_years": []},
        "not_features": ["note"],
    }
    dataset_sql = "SELECT *, :note AS note, :nymph_limit AS cut FROM Targets LEFT JOIN scouts USING (lot_key); -- the end"
    recipe_dir = recipe(tmp_path, options, targets=TARGETS_SQL, dataset=dataset_sql)
    note = "it's {here}"
    dataset_df = build_from_sql(
        spark, str(tmp_path), recipe_dir, str(tmp_path), parameters={"note": note}
    )
    rows = dataset_df.select("target", "scout", "note", "cut").collect()
    assert sorted(rows) == [(0, None, note, 0.2), (1, "Ana", note, 0.2)]
    settings = read_manifest(spark, str(tmp_path / "own_v001"))["training_settings"]
    assert (settings["feature_columns"], settings["categorical_columns"]) == (
        ["scout", "cut"],
        ["scout"],
    )
    assert not spark.catalog.tableExists("targets")


def test_steps_are_sorted_in_dependency_order(spark, tmp_path):
    steps = {
        "1_last": "WITH own AS (SELECT * FROM middle) SELECT (SELECT max(x) FROM other) FROM own -- FROM last",
        "2_middle": "WITH middle AS (SELECT 'FROM last' AS last FROM `First`) SELECT * FROM middle",
        "3_first": "SELECT * FROM source WHERE EXISTS (SELECT 1 FROM lookup)",
        "other": "SELECT 1 AS x",
    }
    sql_steps = SqlSteps(spark, recipe(tmp_path, **steps))
    assert sql_steps.waves == [
        ["first", "other"],
        ["middle"],
        ["last"],
    ] and sql_steps.inputs == {"source", "lookup"}


@pytest.mark.parametrize(
    ("steps", "reason"),
    [
        (None, "no folder of SQL steps"),
        ({"targets": TARGETS_SQL}, "lacks its final step"),
        (
            {"dataset": "SELECT * FROM farm_years"},
            r"dataset.sql reads \['farm_years'\]",
        ),
        ({"dataset": "SELECT * FROM a", "a": "SELECT * FROM dataset"}, "circle"),
        ({"dataset": TARGETS_SQL, "1_dataset": TARGETS_SQL}, "no other step has"),
        ({"dataset": TARGETS_SQL, "field_samples": "SELECT 1"}, "names of tables"),
        ({"dataset": "DROP TABLE field_samples"}, "dataset.sql.*SYNTAX"),
        ({"dataset": "SELECT rain FROM season_spine"}, "dataset.sql.*rain"),
        ({"dataset": "SELECT :absent"}, "dataset.sql.*absent"),
        ({"dataset": "SELECT lot_key, lot_key FROM season_spine"}, "same name"),
        ({"dataset": "SELECT lot_key FROM season_spine"}, "lacks the columns"),
        (
            {"dataset": TARGETS_SQL, "options": {"season_rules": {"limit": 1}}},
            "Unknown entries",
        ),
    ],
)
def test_rejects_invalid_recipes_before_writing_output(
    spark, tiny_dir, tmp_path, steps, reason
):
    with pytest.raises(Refused, match=reason):
        build_from_sql(
            spark,
            tiny_dir,
            recipe(tmp_path, **steps) if steps else tmp_path / "own",
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_rejects_missing_source_tables_and_duplicate_record_ids(
    spark, tiny_dir, tmp_path
):
    with pytest.raises(Refused, match="lacks the tables"):
        build_from_sql(spark, str(tmp_path), FARM_RECIPE_DIR, str(tmp_path))
    with pytest.raises(Refused, match="2 rows with the record_id"):
        build_from_sql(
            spark,
            tiny_dir,
            recipe(tmp_path, dataset=f"{TARGETS_SQL} UNION ALL {TARGETS_SQL}"),
            str(tmp_path),
        )
    assert read_manifest(spark, str(tmp_path / "own_v001")) is None
