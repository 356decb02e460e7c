import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwatch.operators.ordered import (
    BUCKET,
    approx_bucket_boundaries,
    interval_join,
    running_totals,
    with_bucket,
    with_row_number,
)
from lotwatch.sources.literals import create_literal_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_buckets_stay_balanced_on_skewed_values(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 10 = 0, id / 20000, 0.5 + id * 1e-12) AS value"
    )
    bucket_sizes_df = (
        with_bucket(df, "value", approx_bucket_boundaries(df, "value"))
        .groupBy(BUCKET)
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 400


@pytest.mark.parametrize("cuts", [[], [-1.0, 0.0, 0.0, 0.3, 9.0]])
def test_running_totals_are_independent_of_bucket_boundaries(spark, cuts):
    rng = np.random.default_rng(0)
    counts = pd.DataFrame(
        {
            "g": rng.choice(["a", "b"], 300),
            "v": rng.normal(size=300),
            "n": rng.integers(0, 9, 300),
        }
    )
    actual = (
        running_totals(spark.createDataFrame(counts), ["g"], "v", ["n"], cuts)
        .orderBy(F.desc("v"))
        .toPandas()
    )
    assert len(actual) == len(counts)
    assert actual["n_from_top"].tolist() == actual.groupby("g")["n"].cumsum().tolist()
    assert (
        actual["n_total"].tolist() == actual.groupby("g")["n"].transform("sum").tolist()
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).selectExpr(
        "id", "if(id % 10 = 0, 'small', 'large') AS g", "id * 7919 % 3 AS risk"
    )
    actual = with_row_number(df, ["g"], [F.desc("risk"), "id"], "place").toPandas()
    actual = actual.sort_values(["risk", "id"], ascending=[False, True])
    assert len(actual) == 5000
    assert actual["place"].tolist() == (actual.groupby("g").cumcount() + 1).tolist()


def test_interval_join_includes_lower_bound_and_excludes_upper_bound(spark):
    intervals = [
        ("a", -math.inf, 0.0, "low"),
        ("a", 0.0, 1.0, "mid"),
        ("a", 1.0, math.inf, "high"),
        ("b", 0.0, 1.0, "only"),
    ]
    rows = [
        ("a", -5.0),
        ("a", -0.0),
        ("a", 0.5),
        ("a", 1.0),
        ("b", 0.5),
        ("b", 1.0),
        ("c", 0.5),
    ]
    joined_df = interval_join(
        create_literal_df(spark, rows, "g string, v double"),
        create_literal_df(
            spark, intervals, "g string, lower double, upper double, name string"
        ),
        ["g"],
        "v",
    )
    assert [row.name for row in joined_df.orderBy("g", "v").collect()] == [
        "low",
        "mid",
        "mid",
        "high",
        "only",
    ]
