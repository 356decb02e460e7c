"""Tests for target encoding of categorical columns using earlier periods."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from lotwatch.errors import Refused
from lotwatch.operators.joins import MAX_BROADCAST_ROWS
from lotwatch.operators.metrics import LABEL, SCORE
from lotwatch.operators.target_rates import TargetEncoder
from lotwatch.plans.training.encodings import category_encoding_study
from lotwatch.plans.training.readiness import category_target_rates
from lotwatch.plans.training.setup import build_default_setup
from lotwatch.sources.literals import create_literal_df
from lotwatch.sources.tables import read_table
from tests.brute_force import roc_auc
from tests.support import assert_same_rows, rows_of

pytestmark = pytest.mark.usefixtures("side_by_side")


def compute_target_rates(df, periods=("1", "2", "3"), **options):
    return TargetEncoder.fit(
        df, ["lot"], "period", periods, "target", **options
    ).describe(df)


def test_target_rates_match_hand_computed_values(spark):
    history = [
        (1, "a", 1),
        (1, "a", 1),
        (1, None, 0),
        (1, "b", 0),
        (1, "b", 7),
        (1, "b", None),
        (0, "a", 0),
    ]
    later_rows = [
        (2, "a", 0),
        (2, None, 0),
        (2, "A", 0),
        (10, "a", None),
        (None, "a", 1),
    ]
    df = create_literal_df(
        spark, history + later_rows, "period int, lot string, target int"
    )
    actual = {
        row[:2]: row[3:] for row in compute_target_rates(df, smoothing=2).collect()
    }
    assert actual[0, "a"] == actual[1, "a"] == actual[None, "a"] == (None, 0, None)
    assert (actual[2, "a"], actual[2, None], actual[2, "A"]) == (
        (0.5, 2, 0.75),
        (0.5, 1, 1 / 3),
        (0.5, 0, 0.5),
    )
    assert actual[10, "a"] == approx((2 / 7, 3, (2 + 4 / 7) / 5))


def test_encoding_ignores_current_and_future_period_targets(spark):
    df = spark.range(900).selectExpr(
        "id", "id % 3 + 1 AS period", "id % 40 AS lot", "int(hash(id) > 0) AS target"
    )
    flipped_df = df.withColumn("target", F.expr("if(period >= 2, 1 - target, target)"))
    rates_df, flipped_rates_df = (
        compute_target_rates(input_df).drop("target") for input_df in (df, flipped_df)
    )
    assert_same_rows(
        rows_of(rates_df.where("period <= 2")),
        rows_of(flipped_rates_df.where("period <= 2")),
        tolerance=0,
    )
    assert not rates_df.subtract(flipped_rates_df).isEmpty()


def test_encoding_handles_skewed_key_and_cardinality_above_broadcast_limit(spark):
    n_lots = 3 * (MAX_BROADCAST_ROWS // 2 + 10)
    df = spark.range(2 * n_lots).selectExpr(
        "id",
        "id % 2 + 1 AS period",
        "if(id div 2 % 3 = 0, -1, id div 2) AS lot",
        "int(lot = -1) AS target",
    )
    counts = (
        compute_target_rates(df)
        .where("period = 2")
        .groupBy("lot_rows", F.round("lot_rate", 9))
        .count()
        .collect()
    )
    n_hot_rows = n_lots // 3
    assert sorted(counts) == [
        (1, round(10 / 33, 9), 2 * n_hot_rows),
        (n_hot_rows, round((n_hot_rows + 10 / 3) / (n_hot_rows + 10), 9), n_hot_rows),
    ]


def write_lot_dependent_rows(spark, data_dir: str, output_dir):
    """Write and return the training rows, hashed into 40 synthetic lots that fully determine the target."""
    df = read_table(spark, data_dir, "training_rows").withColumn(
        "lote", F.expr("string(pmod(hash(record_id), 40))")
    )
    df.withColumn("target", F.expr("int(lote) % 2")).write.parquet(
        str(output_dir / "training_rows.parquet")
    )
    return read_table(spark, str(output_dir), "training_rows")


def test_only_encoding_with_lot_key_learns_lot_dependent_target(
    spark, data_dir, tmp_path
):
    write_lot_dependent_rows(spark, data_dir, tmp_path)
    study_pdf = (
        category_encoding_study(spark, str(tmp_path), min_train_periods=4)
        .toPandas()
        .set_index("encoding")
    )
    assert study_pdf["n_features"].to_dict() == {
        "levels": 13,
        "rates": 13,
        "rates_with_keys": 14,
    }
    assert (
        study_pdf["roc_auc"][["levels", "rates"]].max() < 0.6
        and study_pdf["roc_auc"]["rates_with_keys"] > 0.95
    )
    assert (
        study_pdf["ap_gain"]["levels"] == 0
        and study_pdf["ap_gain"]["rates_with_keys"] > 0.3
    )


@pytest.mark.parametrize("column", ["target", "treatment_cost"])
def test_rejects_target_encoding_of_outcome_columns(spark, tiny_dir, column):
    with pytest.raises(Refused, match="cannot be features"):
        build_default_setup(spark, tiny_dir, rate_columns=column)


def test_report_contains_requested_columns(spark, tiny_dir):
    report_df = category_target_rates(spark, tiny_dir, rate_columns="lote")
    assert report_df.columns == [
        "record_id",
        "zafra",
        "prior_rate",
        "lote_rows",
        "lote_rate",
    ]
