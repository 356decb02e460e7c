"""Per-period and overall evaluation metrics for each model in the score log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators import metrics, score_sketches
from lotwatch.operators.paired_auc import paired_auc_test
from lotwatch.sources.tables import read_table
from lotwatch.sources.workspace import checkpointed

MODEL_KEY = ["model_name"]
PERIOD = "zafra"
FOLD_KEY = [*MODEL_KEY, PERIOD]
BUDGETS = (0.05, 0.1, 0.2, 0.3, 0.5)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the score log. Records logged more than once are not deduplicated."""
    scores = read_table(spark, data_dir, "risk_scores").select(
        "score_id", *FOLD_KEY, metrics.LABEL, metrics.SCORE
    )
    return metrics.filter_valid_scores(scores)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and probability accuracy metrics for each model and period."""
    return metrics.ranking_metrics(read_scores(spark, data_dir), FOLD_KEY)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert metrics at threshold 0.5 for each model and period."""
    return metrics.threshold_metrics(read_scores(spark, data_dir), FOLD_KEY)


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall and ROC curves for each model and period."""
    return metrics.score_curves(read_scores(spark, data_dir), FOLD_KEY)


def scouting_budget_recall(
    spark: SparkSession, data_dir: str, budgets: Sequence[float] = BUDGETS
) -> DataFrame:
    """Compute recall of infested lots when scouts can visit only a model's top-ranked fraction of lots."""
    return metrics.budget_metrics(read_scores(spark, data_dir), FOLD_KEY, budgets)


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed rates to show whether each model needs calibration."""
    return metrics.reliability_curve(read_scores(spark, data_dir), FOLD_KEY)


def fold_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of each model's metrics across periods, weighting periods equally."""
    return metrics.summarize_folds(
        metrics.classification_metrics(read_scores(spark, data_dir), FOLD_KEY),
        MODEL_KEY,
    )


def model_stability_ranking(
    spark: SparkSession, data_dir: str, penalties: Sequence[int] = (0, 1)
) -> DataFrame:
    """Compare the models on each tuning objective, with and without a penalty for variation across periods."""
    fold_metrics = metrics.classification_metrics(
        read_scores(spark, data_dir), FOLD_KEY
    )
    objective_key = ["metric", "stability_penalty"]
    objectives = checkpointed(
        metrics.summarize_folds(fold_metrics, MODEL_KEY, metrics.OBJECTIVE_METRICS)
        .withColumn("stability_penalty", F.explode(F.lit(list(penalties))))
        .select(
            *MODEL_KEY,
            *objective_key,
            metrics.stability_objective(F.col("stability_penalty")).alias("objective"),
        )
    )
    # Round so that floating-point summation order cannot break a tie. Select one best model per metric and penalty.
    best_model_expr = F.expr(
        "min(struct(-round(objective, 14), model_name)).model_name AS winner"
    )
    best_models = F.broadcast(
        objectives.filter("objective IS NOT NULL")
        .groupBy(*objective_key)
        .agg(best_model_expr)
    )
    return objectives.join(best_models, objective_key, "left").selectExpr(
        *objectives.columns, "model_name <=> winner AS is_best"
    )


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired AUC test per period and model pair, using the latest scores of the records both models scored."""
    scores = metrics.filter_valid_scores(
        read_table(spark, data_dir, "risk_scores")
    ).filter("record_id IS NOT NULL")
    latest_exprs = [
        F.max_by(name, "score_id").alias(name)
        for name in (metrics.LABEL, metrics.SCORE)
    ]
    return paired_auc_test(
        scores.groupBy(*FOLD_KEY, "record_id").agg(*latest_exprs),
        [PERIOD],
        "model_name",
        "record_id",
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and average precision over all periods without sorting the log."""
    return score_sketches.approx_ranking_metrics(
        read_scores(spark, data_dir), MODEL_KEY
    )
