"""Tests for the target definition, data leakage prevention and dataset storage."""

from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.plans.dataset import audit, storage
from lotwatch.plans.dataset.assembly import (
    DATASET_COLUMNS,
    FAMILY_COLUMNS,
    Sources,
    register_family_views,
    build_scoring_rows,
)
from lotwatch.plans.features import harvest, plague
from lotwatch.plans.features.seasons import SUSPECT_FLAG, SeasonRules, lot_seasons
from lotwatch.sources.literals import create_literal_df
from tests.support import (
    assert_matches_spec,
    assert_same_rows,
    load_csv_parts,
    load_json,
    get_single_path,
    rows_of,
    run_spec,
    make_samples_df,
    make_table_df,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_target_is_nullable_binary_and_ignores_suspect_readings(spark):
    samples_df = make_samples_df(
        spark,
        ("at the limit", "2020-06-01", 0.5),
        ("above it", "2020-12-01", 0.51),
        ("no reading", "2020-06-01", None),
        ("only suspect", "2020-06-01", 3.0, {SUSPECT_FLAG: True}),
        ("also suspect", "2020-06-01", 3.0, {SUSPECT_FLAG: True}),
        ("also suspect", "2020-07-01", 0.1),
        ("flagged copy", "2020-06-01", 3.0, {"flag_duplicado_exacto": True}),
        ("excluded year", "2021-06-01", 3.0),
    )

    def get_targets_by_lot(rules):
        seasons = lot_seasons(samples_df, rules).collect()
        return {
            row.lot_key: (row.target_plague_gt_050_raw, row.target_plague_gt_050_clean)
            for row in seasons
        }

    assert get_targets_by_lot(SeasonRules()) == {
        "at the limit": (0, 0),
        "above it": (1, 1),
        "no reading": (None, None),
        "only suspect": (1, None),
        "also suspect": (1, 0),
    }
    custom_targets = get_targets_by_lot(
        SeasonRules(nymph_limit=0.25, excluded_years=())
    )
    assert custom_targets["at the limit"] == custom_targets["excluded year"] == (1, 1)


def test_harvest_cutoff_includes_january_31(spark):
    # Most of these closing dates are deliberately invalid.
    closing_dates = {
        "a": ["2020-01-31", "2020-02-01", "2019-03-01"],
        "b": ["2020-13-45", "1999-12-31", " 2019-03-01", None],
    }
    records = [
        {"lote": lot, "cierre": day}
        for lot, days in closing_dates.items()
        for day in days
    ]
    seasons_df = create_literal_df(
        spark,
        [(lot, lot, 2020) for lot in "ab"],
        "lot_key string, productivity_lot_key string, target_rainy_year int",
    )
    features_df = harvest.with_harvest_features(
        seasons_df, make_table_df(spark, "harvest_records", records)
    ).orderBy("lot_key")
    assert features_df.select(
        "crop_start_date", "crop_age_days_jun_01", "prod_has_record_by_jan31"
    ).collect() == [
        (date(2020, 2, 1), 121, True),
        (None, None, False),
    ]


def test_late_arrival_cutoff_uses_utc_regardless_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    samples_df = make_samples_df(
        session,
        (
            "in time",
            "2019-06-01",
            1.0,
            {"ingested_at_utc": datetime(2020, 1, 31, 23, 59, 59, tzinfo=timezone.utc)},
        ),
        (
            "late",
            "2019-06-01",
            1.0,
            {"ingested_at_utc": datetime(2020, 2, 1, tzinfo=timezone.utc)},
        ),
        ("in time", "2020-06-01", 0.0),
        ("late", "2020-06-01", 0.0),
    )
    leakage_df = plague.compare_point_in_time_history(samples_df).where(
        "target_rainy_year = 2020"
    )
    assert dict(leakage_df.select("lot_key", "leaks").collect()) == {
        "in time": False,
        "late": True,
    }


def test_january_scoring_features_match_training_features(spark, data_dir):
    full_sources = Sources.read(spark, data_dir)
    as_of_sources = replace(
        full_sources,
        field_samples=full_sources.field_samples.where("year(fecha) < 2023"),
        lot_climate=full_sources.lot_climate.where("year(fecha_inicio) < 2023"),
        harvest_records=full_sources.harvest_records.where("cierre < '2023-02'"),
        lot_shapes=full_sources.lot_shapes.where("shape_year <= 2023"),
    )
    scoring_rows = {
        (row["record_id"], row["productivity_lot_key"]): row
        for row in rows_of(build_scoring_rows(as_of_sources, 2023))
    }
    training_rows = {
        (row["record_id"], row["productivity_lot_key"]): row
        for row in run_spec("labelled_dataset", data_dir).to_pylist()
    }
    common_keys = scoring_rows.keys() & training_rows.keys()
    assert len(common_keys) > 50
    assert_same_rows(
        [scoring_rows[key] for key in common_keys],
        [
            {name: training_rows[key][name] for name in scoring_rows[key]}
            for key in common_keys
        ],
    )
    mapped_lots = {
        row["lot_key"]
        for row in run_spec("ranked_maps", data_dir).to_pylist()
        if row["shape_year"] <= 2023
    }
    assert sorted(row["lot_key"] for row in scoring_rows.values()) == sorted(
        mapped_lots
    )


def test_incremental_refresh_matches_full_build_and_is_idempotent(
    spark, data_dir, tmp_path
):
    sources = Sources.read(spark, data_dir)
    is_new = F.col("ingested_at_utc") >= "2021-08-01"
    store = storage.DatasetStore(spark, str(tmp_path))
    store.build(replace(sources, field_samples=sources.field_samples.where(~is_new)))
    for _ in range(2):
        store.refresh(sources, sources.field_samples.where(is_new))
        assert_matches_spec(store.table.read().toArrow(), "labelled_dataset", data_dir)


def test_feature_family_views_are_queryable_by_name(spark, tiny_dir):
    register_family_views(Sources.read(spark, tiny_dir))
    history_df = spark.sql(
        "SELECT * EXCEPT (productivity_lot_key) FROM plague_history_features"
    )
    assert_matches_spec(history_df.toArrow(), "plague_history_features", tiny_dir)


def test_build_writes_manifest(spark, tiny_dir, tmp_path):
    dataset_df = storage.build_dataset(
        spark, tiny_dir, str(tmp_path), version="smoke", limit=10
    )
    assert dataset_df.columns == list(DATASET_COLUMNS) and (
        len(DATASET_COLUMNS),
        len(FAMILY_COLUMNS),
    ) == (89, 66)
    manifest = storage.read_manifest(spark, str(tmp_path / "standard_smoke"))
    assert (
        manifest["summary"]["rows"]
        == dataset_df.count()
        == sum(manifest["target_years"].values())
        == 10
    )
    assert len(set(manifest["view_counts"].values())) == 1
    assert len(manifest["emptiest_columns"]) == 20
    assert "target_max_valid_ninfas" in manifest["training_settings"]["audit_columns"]


def test_build_rejects_missing_tables_and_columns(spark, tiny_dir, tmp_path):
    for name in (
        "field_samples",
        "enso_forecasts",
        "lot_climate",
        "harvest_records",
        "lot_shapes",
    ):
        (tmp_path / f"{name}.parquet").write_bytes(
            (Path(tiny_dir) / f"{name}.parquet").read_bytes()
        )
    with pytest.raises(Refused, match="enso_indices"):
        storage.build_dataset(spark, str(tmp_path))
    indices_pdf = pd.read_parquet(Path(tiny_dir) / "enso_indices.parquet")
    indices_pdf.drop(columns="soi").to_parquet(tmp_path / "enso_indices.parquet")
    with pytest.raises(Refused, match="soi"):
        storage.build_dataset(spark, str(tmp_path))


def test_audit_report_row_counts_are_consistent(spark, tiny_dir, tmp_path):
    n_rows = audit.spine_audit(spark, tiny_dir, str(tmp_path)).count()
    report_dir = get_single_path(tmp_path.iterdir())
    summary = load_json(report_dir / "summary.json")
    assert (
        summary["totals"]["total_rows"]["n"]
        == len(load_csv_parts(report_dir / "lot_seasons.csv"))
        == n_rows
    )
    assert load_csv_parts(report_dir / "by_year.csv")["n_rows"].sum() == n_rows
    for reason in audit.REVIEW_REASONS:
        assert (
            len(load_csv_parts(report_dir / f"review_{reason}.csv"))
            == summary["review"][reason]["n"]
        )
