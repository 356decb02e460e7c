"""Tests for distribution, correlation, category and key set profiling, using pandas as the reference."""

import re
import unicodedata
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from lotwatch.operators import categories, key_sets
from lotwatch.operators.binned_correlation import approx_spearman
from lotwatch.operators.distributions import PERCENTILES, describe, missingness
from lotwatch.plans.dataset import category_qa, profile
from lotwatch.plans.dataset.assembly import NUMERIC_FEATURES, january_scoring_features
from lotwatch.plans.explore import lot_keys, tables
from lotwatch.plans.training import readiness
from lotwatch.sources.literals import create_literal_df
from tests.support import (
    assert_matches_spec,
    load_csv_parts,
    load_json,
    get_single_path,
    run_spec,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


@pytest.fixture(scope="module")
def numbers() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    base = rng.normal(size=3000)
    pdf = pd.DataFrame(
        {
            "base": base,
            "noisy.copy": np.exp(base + rng.normal(size=3000)),
            "mostly_zero": np.where(base > 1, base, 0.0),
            "constant": 0.1,
            "absent": np.nan,
            "single": np.r_[1.0, np.full(2999, np.nan)],
            # Non-null only in a narrow range of `base`, so binning `base` cannot capture this pair's correlation.
            "narrow": np.where(np.abs(base) < 0.01, -base, np.nan),
        }
    )
    pdf.loc[::7, "noisy.copy"] = [np.nan, np.inf, -np.inf] * 143
    return pdf


def to_spark(spark, pdf: pd.DataFrame):
    """Convert a pandas DataFrame to Spark via Arrow, preserving NaN (direct conversion turns it into null)."""
    return spark.createDataFrame(
        pa.table({name: pa.array(pdf[name].to_numpy()) for name in pdf})
    )


def mask_infinite_values(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.astype(float).replace([np.inf, -np.inf], np.nan)


def assert_correlations(rows, pdf: pd.DataFrame, tolerance: float) -> None:
    expected = pdf.corr(method="spearman")
    not_null = pdf.notna().astype(int)
    pair_counts = not_null.T @ not_null
    for a, b, n_pairs, rho in rows:
        assert n_pairs == pair_counts[a][b]
        assert rho == (
            None if np.isnan(expected[a][b]) else approx(expected[a][b], abs=tolerance)
        ), (a, b)


def test_describe_matches_pandas(spark, numbers):
    actual = (
        describe(to_spark(spark, numbers), list(numbers))
        .toPandas()
        .set_index("feature")
    )
    expected = mask_infinite_values(numbers).describe(list(PERCENTILES.values())).T
    np.testing.assert_allclose(
        actual.loc[expected.index].to_numpy(float), expected.to_numpy(), atol=1e-12
    )
    assert actual["std_value"]["constant"] == 0


@pytest.mark.parametrize("bins", [256, 2], ids=["narrow table", "as for 2,000 columns"])
def test_approx_spearman_stays_within_error_bound_with_uninformative_bins(
    spark, numbers, bins
):
    rows = approx_spearman(to_spark(spark, numbers), list(numbers), bins=bins).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 21
    assert_correlations(rows, mask_infinite_values(numbers), 0.02)


def test_built_dataset_rank_correlation_matches_pandas(spark, data_dir):
    dataset = (
        run_spec("labelled_dataset", data_dir)
        .to_pandas()
        .query("2018 <= target_rainy_year <= 2023")
    )
    rows = profile.built_dataset_rank_correlation(spark, data_dir).collect()
    assert len(rows) == 1540 and all(row.feature_a < row.feature_b for row in rows)
    assert_correlations(
        rows, mask_infinite_values(dataset[list(NUMERIC_FEATURES)]), 0.02
    )


def test_scoring_feature_shift_matches_pandas(spark, rough_dir):
    features = list(NUMERIC_FEATURES)
    dataset = run_spec("labelled_dataset", rough_dir).to_pandas()
    baseline = mask_infinite_values(
        dataset.query("2018 <= target_rainy_year <= 2025")[features]
    )
    scoring = mask_infinite_values(
        january_scoring_features(spark, rough_dir).toPandas()[features]
    )
    shift = (scoring.mean() - baseline.mean()) / baseline.std().where(
        baseline.min() < baseline.max()
    )
    expected = pd.concat(
        [
            baseline.isna().mean(),
            scoring.isna().mean(),
            baseline.mean(),
            scoring.mean(),
            shift,
        ],
        axis=1,
    )
    actual = (
        profile.scoring_feature_shift(spark, rough_dir).toPandas().set_index("feature")
    )
    np.testing.assert_allclose(
        actual.loc[features].to_numpy(float), expected.to_numpy(), atol=1e-9
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, rough_dir):
    pdf = pd.read_parquet(Path(rough_dir) / "training_rows.parquet")
    rows = readiness.approx_feature_percentiles(spark, rough_dir).collect()
    assert len(rows) == 10 * pdf["zafra"].nunique()
    for row in rows:
        values = mask_infinite_values(
            pdf[row.feature][pdf["zafra"] == row.zafra]
        ).dropna()
        assert row.n_values == len(values)
        assert (row.min_value, row.max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        for name, quantile in PERCENTILES.items() if len(values) else ():
            tol = 0.001 * len(values) + 1
            assert (
                (values < row[name]).sum() + 1 - tol
                <= quantile * len(values)
                <= (values <= row[name]).sum() + tol
            )


def test_categorical_collisions_match_python_reference(spark, rough_dir):
    variants = defaultdict(set)
    for cell in run_spec("category_cells", rough_dir).to_pylist():
        if normalised := re.sub(
            "[^A-Z0-9]",
            "",
            unicodedata.normalize("NFKD", (cell["value"] or "").upper()),
        ):
            variants[cell["column_name"], normalised].add(cell["value"])
    expected = [
        (*key, len(values), " | ".join(sorted(values)[:25]))
        for key, values in variants.items()
        if len(values) > 1
    ]
    assert sorted(
        category_qa.categorical_collisions(spark, rough_dir).collect()
    ) == sorted(expected)


def test_collisions_count_all_variants_and_list_first_n(spark):
    variants = [["a" + "." * n_dots] for n_dots in range(40)]
    counts_df = categories.value_counts(
        create_literal_df(spark, variants, "soil string"), ["soil"]
    )
    assert categories.find_spelling_collisions(counts_df, listed=3).collect() == [
        ("soil", "A", 40, "a | a. | a..")
    ]


def test_value_counts_formats_whole_number_doubles_as_integers(spark):
    codes_df = create_literal_df(
        spark, [[1.0], [1.5], [10.0], [float("nan")], [None]], "cut double"
    )
    counts = {
        row.value: row.n_rows
        for row in categories.value_counts(codes_df, ["cut"]).collect()
    }
    assert counts == {"1": 1, "1.5": 1, "10": 1, None: 2}


def test_category_reports_skip_missing_columns(spark, tmp_path):
    dataset = pd.DataFrame(
        {"prod_variedad": ["A-1", "a 1", None, None], "prod_estrato": "low"}
    )
    dataset.to_parquet(tmp_path / "d.parquet")
    category_qa.write_category_reports(
        spark, str(tmp_path / "d.parquet"), str(tmp_path / "out"), rare_rows=1
    )
    report_dir = get_single_path((tmp_path / "out").iterdir())
    report = load_json(report_dir / "report.json")
    assert (report["collision_count"], report["columns_with_collisions"]) == (
        1,
        ["prod_variedad"],
    )
    top_values = [(row["column_name"], row["top_value"]) for row in report["summary"]]
    assert top_values == [("prod_variedad", None), ("prod_estrato", "low")]
    assert load_csv_parts(report_dir / "summary.csv")["cardinality"].tolist() == [2, 1]
    assert sorted(load_csv_parts(report_dir / "rare_values.csv")["value"]) == [
        "A-1",
        "a 1",
    ]


def test_sketches_count_small_key_sets_exactly(spark, rough_dir):
    assert_matches_spec(
        lot_keys.approx_mill_lot_counts(spark, rough_dir).toArrow(),
        "mill_lot_counts",
        rough_dir,
    )
    expected = {
        tuple(row.values())[:4]
        for row in run_spec("lot_key_cross_match", rough_dir).to_pylist()
    }
    assert (
        set(lot_keys.approx_key_overlap(spark, rough_dir).drop("n_rows").collect())
        == expected
    )


def test_sketches_estimate_large_key_sets(spark):
    def make_keys_df(start, end):
        return key_sets.extract_keys(spark.range(start, end), ["id"])

    other_key_sets = {
        "half": make_keys_df(150_000, 400_000),
        "empty": make_keys_df(0, 0),
    }
    half, empty = key_sets.approx_key_set_overlap(
        make_keys_df(0, 300_000), other_key_sets
    ).collect()
    assert half[1:] == (
        250_000,
        approx(300_000, rel=0.03),
        approx(250_000, rel=0.03),
        approx(150_000, rel=0.05),
    )
    assert (empty.n_rows, empty.other_keys, empty.shared_keys) == (0, 0, 0)


def test_explore_sources_skips_missing_and_unreadable_tables(spark, tmp_path):
    src_dir = tmp_path / "data"
    src_dir.mkdir()
    plots = pd.DataFrame(
        {"lot_id": [" a", "a", ""], "Start_Date": ["2020-01-02", "2020-13-45", None]}
    )
    plots.to_parquet(src_dir / "plots.parquet")
    # Deliberately invalid Parquet file to simulate an unreadable table.
    (src_dir / "radar_readings.parquet").write_text("broken")
    profiles = tables.explore_sources(
        spark,
        str(src_dir),
        ["nowhere", "radar_readings", "plots"],
        str(tmp_path / "out"),
    )
    (row,) = profiles.collect()
    assert (row.table_name, row.distinct_lots) == ("plots", 2)
    assert (row.date_column, str(row.date_max)) == ("Start_Date", "2020-01-02")
    catalogue = load_json(
        get_single_path((tmp_path / "out").iterdir()) / "catalogue.json"
    )
    assert list(catalogue["tables"]["plots"]["columns"]) == ["lot_id", "Start_Date"]
    assert {"nowhere", "radar_readings"} <= catalogue["problems"].keys()
