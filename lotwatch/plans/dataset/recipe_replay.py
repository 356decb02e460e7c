"""Run a SQL recipe as of the January cutoff to build scoring features and detect data leakage.

Training rows are built long after their seasons end, whereas scoring rows are built in January.
A feature that differs between the two depends on future data and inflates backtest results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.sql import literal, to_aliased_columns
from lotwatch.operators.joins import union_all
from lotwatch.plans.dataset.assembly import (
    UPCOMING_SEASON,
    FIRST_SEASON,
    LOT_ATTRIBUTE_COLUMNS,
    OUTCOME_COLUMNS,
    get_mapped_lots,
)
from lotwatch.plans.dataset.manifest import infer_role_settings
from lotwatch.plans.dataset.recipes import column_differs_sql
from lotwatch.plans.dataset.sql_recipe import FARM_RECIPE_DIR, FINAL_STEP, SqlRecipe
from lotwatch.plans.features.seasons import GRAIN, YEAR, lot_seasons
from lotwatch.session import run_in_parallel
from lotwatch.sources.reports import ReportWriter
from lotwatch.sources.tables import read_table
from lotwatch.sources.workspace import checkpointed


def recipe_scoring_features(
    spark: SparkSession,
    data_dir: str,
    recipe_dir: str = FARM_RECIPE_DIR,
    season: int = UPCOMING_SEASON,
    output_dir: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Build a recipe's features for every lot mapped as of ``season``, for scoring by a model trained on its dataset.

    The result is written to ``features.parquet`` in a new report directory.
    """
    recipe = SqlRecipe(spark, str(recipe_dir), parameters)
    recipe.rehearse(data_dir)
    scoring_df = recipe.run_in_january(
        data_dir,
        season,
        get_mapped_lots(read_table(spark, data_dir, "lot_shapes"), season),
    )
    return ReportWriter(spark, f"{recipe.name}-{season}", output_dir).parquet(
        "features", scoring_df.drop(*OUTCOME_COLUMNS)
    )


def recipe_leakage_audit(
    spark: SparkSession,
    data_dir: str,
    recipe_dir: str = FARM_RECIPE_DIR,
    seasons: Sequence[int] = range(FIRST_SEASON, UPCOMING_SEASON),
    output_dir: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Count feature changes between a recipe's dataset and a replay of each of ``seasons`` as of its January cutoff.

    Each season requires one recipe run. Its sampled lots, with their keys and mills, are assumed known at the cutoff.
    """
    recipe = SqlRecipe(spark, str(recipe_dir), parameters)
    recipe.rehearse(data_dir)
    baseline_df = recipe.run(data_dir)[FINAL_STEP].filter(F.col(YEAR).isin(*seasons))
    feature_columns = infer_role_settings(
        dict(baseline_df.dtypes), recipe.not_features
    )["feature_columns"]
    if not feature_columns:
        raise Refused(f"The recipe {recipe.name} has no features to audit")
    sampled_df = lot_seasons(read_table(spark, data_dir, "field_samples"), recipe.rules)
    lots = checkpointed(sampled_df.select(*GRAIN, *LOT_ATTRIBUTE_COLUMNS))
    replay_tasks = [
        partial(
            recipe.run_in_january, data_dir, season, lots.filter(F.col(YEAR) == season)
        )
        for (season,) in baseline_df.select(YEAR).distinct().collect()
    ]
    replayed_df = union_all(run_in_parallel(spark, replay_tasks) or [baseline_df])
    writer = ReportWriter(spark, f"{recipe.name}-leakage", output_dir)
    changes_df = writer.parquet(
        "feature_changes",
        count_feature_changes(baseline_df, replayed_df, feature_columns),
    )
    writer.csv("leaks", changes_df.filter("leaks").orderBy("feature", YEAR))
    return changes_df


def count_feature_changes(
    baseline_df: DataFrame, replayed_df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Count how many of the ``n_rows`` baseline rows change value in the replay, per season and feature.

    ``n_changed`` includes the ``n_absent`` rows missing from the replay. ``example_id`` is the smallest changed ID.
    """
    diff_flags = ", ".join(
        column_differs_sql(name, baseline_df.schema[name].dataType.simpleString())
        for name in feature_columns
    )
    diffs_df = (
        baseline_df.alias("a")
        .join(replayed_df.alias("b"), F.expr("a.record_id = b.record_id"), "left")
        .selectExpr(
            f"a.{YEAR}",
            "a.record_id",
            "b.record_id IS NULL AS absent",
            f"posexplode(array({diff_flags})) AS (place, mark)",
        )
    )
    agg_exprs = {
        "n_rows": "count(*)",
        "n_absent": "count_if(absent)",
        "n_changed": "count_if(absent OR mark = 1)",
        "example_id": "min(record_id) FILTER (WHERE absent OR mark = 1)",
    }
    feature_name_expr = (
        f"array({', '.join(map(literal, feature_columns))})[place] AS feature"
    )
    counts_df = diffs_df.groupBy(YEAR, "place").agg(*to_aliased_columns(agg_exprs))
    return counts_df.selectExpr(
        YEAR, feature_name_expr, *agg_exprs, "n_changed > 0 AS leaks"
    )
