"""Calibration and alert thresholds for each model in the score log. Each model's last period is held out."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators import score_sketches, thresholds
from lotwatch.operators.calibration import (
    IN_LAST_PERIOD,
    RAW_SCORE,
    Calibration,
    find_uncalibratable_groups,
    derive_alerts,
    mark_last_period,
)
from lotwatch.operators.joins import union_all
from lotwatch.operators.metrics import LABEL, SCORE
from lotwatch.operators.thresholds import ThresholdRule
from lotwatch.plans.scores.evaluation import FOLD_KEY, MODEL_KEY, PERIOD, read_scores
from lotwatch.session import run_in_parallel
from lotwatch.sources.reports import ReportWriter
from lotwatch.sources.workspace import checkpointed


def _read_marked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_last_period(read_scores(spark, data_dir), MODEL_KEY, PERIOD)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert metrics at every candidate threshold in each model's last period."""
    return thresholds.threshold_sweep(
        _read_marked_scores(spark, data_dir).filter(IN_LAST_PERIOD), FOLD_KEY
    )


def threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's threshold with every strategy: fixed, best F2, and best precision at the target recall."""
    rules = [ThresholdRule(strategy) for strategy in thresholds.STRATEGIES]
    selected_thresholds = thresholds.choose_thresholds(
        threshold_sweep(spark, data_dir), FOLD_KEY, rules
    )
    return selected_thresholds.select(
        *MODEL_KEY,
        "strategy",
        PERIOD,
        "threshold",
        "precision",
        "recall",
        "f2",
        "alert_rate",
    )


def approx_recall_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the threshold that just meets the target recall in each model's last period, without a sweep."""
    return score_sketches.approx_recall_threshold(
        read_scores(spark, data_dir), MODEL_KEY, PERIOD
    )


def calibrate_log(
    spark: SparkSession, data_dir: str, method: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate all of each model's scores with a calibrator fitted on every period except its last.

    The calibrators are saved for serving, along with a report of the models that could not be calibrated and why.
    """
    marked_scores = _read_marked_scores(spark, data_dir)
    writer = ReportWriter(spark, f"{method}-calibration", output_dir)

    def fit_and_save() -> Calibration:
        calibration = Calibration.fit(
            marked_scores.filter(f"NOT {IN_LAST_PERIOD}"), method, MODEL_KEY
        )
        calibration.save(spark, writer.folder)
        return calibration

    uncalibratable_models = find_uncalibratable_groups(marked_scores, MODEL_KEY)
    calibration, _ = run_in_parallel(
        spark,
        [fit_and_save, partial(writer.csv, "refused_models", uncalibratable_models)],
    )
    return calibration.apply(read_scores(spark, data_dir)).select(
        "score_id", *FOLD_KEY, RAW_SCORE, SCORE
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``calibrate_log`` with sigmoid (logistic) calibration."""
    return calibrate_log(spark, data_dir, "sigmoid")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``calibrate_log`` with isotonic regression."""
    return calibrate_log(spark, data_dir, "isotonic")


def postprocess_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    methods: Sequence[str] = ("none", "isotonic"),
    rule: ThresholdRule = ThresholdRule(),
) -> DataFrame:
    """Classify every score as alert or no alert for each calibration method, and record the period split."""
    marked_scores = _read_marked_scores(spark, data_dir)

    def classify_scores(method: str) -> DataFrame:
        return derive_alerts(
            marked_scores, MODEL_KEY, PERIOD, method, rule
        ).rows.select(
            "score_id",
            F.lit(method).alias("calibration"),
            *FOLD_KEY,
            LABEL,
            "postprocessing_role",
            RAW_SCORE,
            SCORE,
            "threshold",
            "predicted_class",
        )

    alerts_df = checkpointed(
        union_all(
            run_in_parallel(
                spark, [partial(classify_scores, method) for method in methods]
            )
        )
    )
    is_calibration_row, is_threshold_row = (
        f"postprocessing_role = '{role}'"
        for role in ("calibration_fit", "threshold_selection")
    )
    split_exprs = {
        "calibration_periods": f"sort_array(collect_set(if({is_calibration_row}, {PERIOD}, NULL)))",
        "calibration_rows": f"count_if({is_calibration_row})",
        "threshold_period": f"max({PERIOD})",
        "threshold_rows": f"count_if({is_threshold_row})",
    }
    splits_df = alerts_df.groupBy(*MODEL_KEY, "calibration", "threshold").agg(
        *to_aliased_columns(split_exprs)
    )
    writer = ReportWriter(spark, "postprocess", output_dir)
    write_splits = partial(splits_df.write.json, writer.path("period_split.json"))
    run_in_parallel(spark, [partial(writer.csv, "alerts", alerts_df), write_splits])
    return alerts_df
