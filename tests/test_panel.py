import random

import pytest

from lotwatch.operators.joins import SALT, lookup_join, salt_hot_keys
from lotwatch.operators.panel import (
    FeatureHistory,
    LookbackAggregate,
    asof_join,
    with_history_features,
)
from lotwatch.sources.literals import create_literal_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_lookback_uses_calendar_periods_and_excludes_current_period(spark):
    panel = create_literal_df(
        spark,
        [("a", 2010), ("a", 2015), ("a", 2016), ("b", 2016)],
        "lot string, year int",
    )
    facts = create_literal_df(
        spark,
        [("a", 2010, 1), ("a", 2015, 10), ("a", 2017, 100)],
        "lot string, year int, n int",
    )
    lookbacks = {
        "last": LookbackAggregate("sum(n)", 1),
        "recent": LookbackAggregate("count(n)", 3),
        "ever": LookbackAggregate("sum(n)"),
    }
    assert sorted(
        with_history_features(
            panel, [FeatureHistory(facts, lookbacks)], "lot", "year"
        ).collect()
    ) == [
        ("a", 2010, None, 0, None),
        ("a", 2015, None, 0, 1),
        ("a", 2016, 10, 1, 11),
        ("b", 2016, None, 0, None),
    ]


@pytest.mark.parametrize("spread", [(), ("row",)])
def test_asof_join_selects_max_record_of_latest_available_period(spark, spread):
    rng = random.Random(1)
    keys = ["hot"] * 5 + ["a", "b", "c", None]
    panel = [
        (row_id, rng.choice([*keys, "unknown"]), rng.randrange(8))
        for row_id in range(5000)
    ]
    records = [
        (rng.choice(keys), rng.choice([None, 2, 3, 6]), rng.choice([None, 1, 2, 3]))
        for _ in range(40)
    ]
    joined_df = asof_join(
        create_literal_df(spark, panel, "row int, key string, year int"),
        create_literal_df(spark, records, "key string, year int, value int"),
        "key",
        "year",
        ["year", "value"],
        "found",
        spread,
    )

    def get_expected(key, year):
        matches = [
            record[1:]
            for record in records
            if key and record[0] == key and record[1] and record[1] <= year
        ]
        return max(
            matches, key=lambda record: (record[0], record[1] or 0), default=None
        )

    assert joined_df.columns == ["row", "key", "year", "found"]
    assert sorted(joined_df.collect()) == [
        (row_id, key, year, get_expected(key, year)) for row_id, key, year in panel
    ]


def test_salting_distributes_hot_key_and_replicates_only_its_lookup_row(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 500 END AS key"
    )
    salted_df, replicated_df = salt_hot_keys(
        df, spark.range(-1, 500).toDF("key"), ["key"], ["id"]
    )
    assert (
        salted_df.groupBy("key", SALT).count().agg({"count": "max"}).first()[0] < 1200
    )
    assert [
        row.key
        for row in replicated_df.groupBy("key").count().filter("count > 1").collect()
    ] == [-1]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_returns_same_rows_above_and_below_broadcast_limit(spark, how):
    df = spark.range(20_000).selectExpr("nullif(id % 7, 3) AS key", "id")
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    expected = df.join(lookup_df, "key", how).orderBy("id").collect()
    for max_rows in (2, 100):
        assert (
            lookup_join(df, lookup_df, ["key"], how, max_rows).orderBy("id").collect()
            == expected
        )
