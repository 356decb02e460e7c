"""Test that backtest scoring sends one model to each task, regardless of the number of folds."""

import pytest

from lotwatch.learning.backtest import Backtest
from lotwatch.learning.inputs import VECTOR
from lotwatch.learning.roles import resolve_roles
from lotwatch.learning.settings import RunSettings

SETTINGS = RunSettings(stage="baseline", model="boosted_trees", train_periods="0, 1, 2")


@pytest.fixture(scope="module")
def backtest(spark):
    df = spark.range(300).selectExpr(
        "id AS record_id", "id % 3 AS zafra", "id AS rain", "int(id > 150) AS target"
    )
    return Backtest(df, resolve_roles(df.schema, SETTINGS), SETTINGS)


@pytest.fixture(scope="module")
def models(backtest):
    return backtest.fit({"n_trees": 1, "max_depth": 1})


@pytest.fixture
def models_per_job(spark, monkeypatch):
    """Record the number of models in each checkpointed DataFrame's plan by counting its feature vectors."""
    df_class, counts = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        counts.append(
            df._jdf.queryExecution().analyzed().toString().count(f" AS {VECTOR}#")
        )
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return counts


def test_out_of_fold_predictions_apply_one_model_per_job(
    backtest, models, models_per_job
):
    predictions_df = backtest.predict(models).select("record_id", "fold")
    assert sorted(predictions_df.collect()) == [
        (record_id, record_id % 3) for record_id in range(300) if record_id % 3
    ]
    assert [count for count in models_per_job if count] == [1, 1]
