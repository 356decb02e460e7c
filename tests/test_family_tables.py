"""Test bucketed feature family tables and source filtering by lot key."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.operators.joins import Counted
from lotwatch.operators.key_filter import KeyFilter
from lotwatch.plans.dataset.assembly import (
    Sources,
    assemble_and_count,
    build_dataset_rows,
    build_spine,
)
from lotwatch.plans.dataset.family_tables import FamilyTables, bucketed_dataset
from lotwatch.plans.features.climate import aggregate_annual_climate
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    get_earliest_season_rows,
    get_physical_plan,
    rows_of,
    run_spec,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_new_session_assembles_dataset_without_shuffle(spark, rough_dir, tmp_path):
    stored_df = bucketed_dataset(
        spark, rough_dir, str(tmp_path / "with space"), n_buckets=3
    )
    assert_matches_spec(stored_df.toArrow(), "labelled_dataset", rough_dir)
    assert len(stored_df.inputFiles()) == 3

    tables = FamilyTables(spark.newSession(), str(tmp_path / "with space"))
    plan = get_physical_plan(tables.assemble())
    assert plan.count("SortMergeJoin") == 5 and "Exchange" not in plan
    assert_matches_spec(tables.assemble().toArrow(), "labelled_dataset", rough_dir)
    lot_count_df = (
        tables.read().filter("lot_key = '100-0101'").groupBy("lot_key").count()
    )
    assert "SelectedBucketsCount: 1 out of 3" in get_physical_plan(
        lot_count_df
    ) and "Exchange" not in get_physical_plan(lot_count_df)
    assert (
        lot_count_df.first()["count"]
        == spark.read.parquet(tables.path()).filter("lot_key = '100-0101'").count()
    )


def test_family_rebuild_reads_only_its_own_source(spark, tiny_dir, tmp_path):
    sources = Sources.read(spark, tiny_dir)
    tables = FamilyTables(spark, str(tmp_path))
    with pytest.raises(Refused, match="holds no tables"):
        tables.rebuild(sources, ["climate_history_features"])
    tables.build(
        replace(sources, lot_climate=sources.lot_climate.limit(0)), n_buckets=2
    )
    before_rebuild_df = tables.read()

    failing_sources = Sources(
        *(
            table.filter("raise_error('was read') IS NULL")
            for table in vars(sources).values()
        )
    )
    with pytest.raises(Exception, match="was read"):
        tables.rebuild(failing_sources, ["climate_history_features"])
    tables.rebuild(
        replace(failing_sources, lot_climate=sources.lot_climate),
        ["climate_history_features"],
    )
    assert_matches_spec(
        FamilyTables(spark, str(tmp_path)).read().toArrow(),
        "labelled_dataset",
        tiny_dir,
    )
    assert before_rebuild_df.agg(F.max("hist_rainy_year_count")).first()[0] == 0


@pytest.mark.parametrize(
    ("max_broadcast_rows", "most_others"), [(50_000, 0), (0, 3_000)]
)
def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_broadcast_rows, most_others
):
    df = spark.range(240_000).selectExpr(
        "if(id = 1, NULL, 'lot ' || id) AS lot", "id % 6 = 0 AS is_wanted"
    )
    filtered_df = KeyFilter(
        Counted(df.filter("is_wanted"), max_broadcast_rows), "lot"
    ).keep(df, "lot")
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(is_wanted)", "count_if(NOT is_wanted)"
    ).first()
    assert n_true_positives == 40_000 and n_false_positives <= most_others
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


def test_lot_filter_above_broadcast_limit_applies_at_scan_and_preserves_results(
    spark, data_dir
):
    sources = Sources.read(spark, data_dir)
    seasons = Counted(
        build_spine(sources.field_samples).filter("lot_key LIKE '%1'"),
        max_broadcast_rows=0,
    )
    filtered_sources = sources.of_lots(seasons)
    expected = [
        row
        for row in run_spec("labelled_dataset", data_dir).to_pylist()
        if row["lot_key"].endswith("1")
    ]
    assert_same_rows(
        rows_of(build_dataset_rows(seasons.rows, filtered_sources)), expected
    )
    assert (
        filtered_sources.lot_climate.filter("cod_cg NOT LIKE '%1'").count()
        < sources.lot_climate.count() / 30
    )
    plan = get_physical_plan(aggregate_annual_climate(filtered_sources.lot_climate))
    assert "Join" not in plan and re.search(
        r"partial_sum.*Filter[^\n]*ubquery", plan, re.DOTALL
    )


def test_smoke_build_computes_only_rows_within_limit(spark, data_dir):
    dataset_df, counts = assemble_and_count(Sources.read(spark, data_dir), limit=150)
    assert_same_rows(
        rows_of(dataset_df),
        get_earliest_season_rows(run_spec("labelled_dataset", data_dir), 150),
    )
    assert set(counts.values()) == {150}
