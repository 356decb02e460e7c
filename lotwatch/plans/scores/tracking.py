"""Record the score log's models in the run log so they can be compared with new runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwatch.functions.sql import literal, to_aliased_columns
from lotwatch.learning.tracking import EXPERIMENT, RUN, RUN_KEY, RunLog, fold_entries
from lotwatch.operators.metrics import classification_metrics
from lotwatch.operators.thresholds import (
    ThresholdRule,
    choose_thresholds,
    threshold_sweep,
)
from lotwatch.plans.scores.evaluation import FOLD_KEY, PERIOD, read_scores
from lotwatch.session import run_in_parallel
from lotwatch.sources.workspace import checkpointed, make_unique_path


def _compute_period_metrics(
    spark: SparkSession, data_dir: str, rule: ThresholdRule
) -> DataFrame:
    """Compute the metrics and the threshold selected by ``rule`` for each model and period."""
    scores = read_scores(spark, data_dir)
    metrics, selected_thresholds = run_in_parallel(
        spark,
        [
            lambda: checkpointed(classification_metrics(scores, FOLD_KEY)),
            lambda: checkpointed(
                choose_thresholds(threshold_sweep(scores, FOLD_KEY), FOLD_KEY, [rule])
            ),
        ],
    )
    return metrics.join(
        selected_thresholds.selectExpr(*FOLD_KEY, "threshold AS selected_threshold"),
        FOLD_KEY,
    )


def _log_fold_metrics(
    folds: DataFrame, rule: ThresholdRule, tracking_dir: str | None
) -> RunLog:
    """Log per-period metrics as folds of the runs keyed by ``RUN_KEY``. Each run uses its last period's threshold."""
    folds = checkpointed(
        folds.withColumn(
            "fold", F.row_number().over(Window.partitionBy(*RUN_KEY).orderBy(PERIOD))
        )
    )
    threshold_exprs = {
        "metric": "'selected_threshold'",
        "step": "0",
        "value": "max_by(selected_threshold, fold)",
    }
    parameter_exprs = {
        "stage": "'baseline'",
        "model": "min(model_name)",
        "dataset": "min(dataset)",
        "periods": f"array_join(sort_array(collect_list({PERIOD})), ',')",
        "threshold_strategy": literal(rule.strategy),
        "minimum_recall": literal(str(rule.minimum_recall)),
    }
    runs = folds.groupBy(*RUN_KEY)
    spark = folds.sparkSession
    run_log = RunLog(spark, tracking_dir or make_unique_path(spark, "tracking"))
    parameters = runs.agg(*to_aliased_columns(parameter_exprs)).unpivot(
        RUN_KEY, None, "name", "value"
    )
    run_log.record(
        parameters,
        fold_entries(folds).unionByName(runs.agg(*to_aliased_columns(threshold_exprs))),
    )
    return run_log


def run_tracking_log(
    spark: SparkSession,
    data_dir: str,
    tracking_dir: str | None = None,
    rule: ThresholdRule = ThresholdRule(),
) -> DataFrame:
    """Log each model as a run with its fold metrics, summary metrics and threshold, and return the logged metrics."""
    run_exprs = {
        EXPERIMENT: "'risk_scores'",
        RUN: "model_name",
        "dataset": "'risk_scores.parquet'",
    }
    run_log = _log_fold_metrics(
        _compute_period_metrics(spark, data_dir, rule).select(
            "*", *to_aliased_columns(run_exprs)
        ),
        rule,
        tracking_dir,
    )
    return (
        run_log.metrics()
        .filter(f"{EXPERIMENT} = {run_exprs[EXPERIMENT]}")
        .drop(EXPERIMENT)
    )


def experiment_leaderboard(
    spark: SparkSession,
    data_dir: str,
    tracking_dir: str | None = None,
    experiment: str | None = None,
    rule: ThresholdRule = ThresholdRule(),
) -> DataFrame:
    """Log every model on a snapshot of the score log as of each period, and return the run log's leaderboard.

    Each snapshot is a separate experiment unless a shared ``experiment`` is given, in which case run names include
    the dataset name. A period's metrics are computed once and reused by every snapshot that contains it.
    """
    period_metrics = _compute_period_metrics(spark, data_dir, rule)
    periods = F.lit(
        [row[PERIOD] for row in period_metrics.select(PERIOD).distinct().collect()]
    ).cast("array<string>")
    folds = period_metrics.withColumn("last_period", F.explode(periods)).filter(
        f"{PERIOD} <= last_period"
    )
    dataset_expr = "'scores_' || last_period"
    run_exprs = {
        EXPERIMENT: literal(experiment) if experiment else dataset_expr,
        RUN: (
            f"'baseline__' || model_name || '__' || {dataset_expr}"
            if experiment
            else "'baseline__' || model_name"
        ),
        "dataset": f"{dataset_expr} || '.parquet'",
    }
    return _log_fold_metrics(
        folds.select("*", *to_aliased_columns(run_exprs)), rule, tracking_dir
    ).leaderboard()
