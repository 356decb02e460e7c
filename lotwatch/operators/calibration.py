"""Derive alerts from scores with a temporal split: calibrate on earlier periods, select the threshold on the last."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.errors import Refused
from lotwatch.functions.sql import to_aliased_columns, quoted
from lotwatch.operators.isotonic import apply_isotonic, fit_isotonic
from lotwatch.operators.joins import lookup_join
from lotwatch.operators.metrics import LABEL, SCORE
from lotwatch.operators.sigmoid import apply_sigmoid, fit_sigmoid
from lotwatch.operators.thresholds import (
    ThresholdRule,
    choose_thresholds,
    threshold_sweep,
)
from lotwatch.sources import files
from lotwatch.sources.workspace import checkpointed

METHODS = ("none", "sigmoid", "isotonic")
RAW_SCORE = "predicted_probability_raw"
IN_LAST_PERIOD = "in_last_period"


@dataclass(frozen=True)
class Calibration:
    """Per-group probability calibrators. ``maps`` holds the fitted parameters, or None for method "none"."""

    method: str = "none"
    by: tuple[str, ...] = ()
    maps: DataFrame | None = None

    @classmethod
    def fit(
        cls, scores_df: DataFrame, method: str, by: Sequence[str] = ()
    ) -> Calibration:
        """Fit a calibrator per group, skipping groups that do not contain both classes."""
        if method not in METHODS:
            raise Refused(f"calibration must be one of {METHODS}, not {method!r}")
        if method == "none":
            return cls()
        params_df = (
            fit_sigmoid(scores_df, by)
            if method == "sigmoid"
            else checkpointed(fit_isotonic(scores_df, by))
        )
        return cls(method, tuple(by), params_df)

    def apply(self, scores_df: DataFrame) -> DataFrame:
        """Calibrate the score, keeping the original as ``RAW_SCORE``. Groups without a calibrator are dropped."""
        raw_df = scores_df.withColumnRenamed(SCORE, RAW_SCORE)
        if self.maps is None:
            return raw_df.withColumn(SCORE, F.col(RAW_SCORE))
        calibrate = apply_sigmoid if self.method == "sigmoid" else apply_isotonic
        return calibrate(raw_df, self.maps, self.by, RAW_SCORE, SCORE)

    def save(self, spark: SparkSession, folder: str) -> None:
        if self.maps is not None:
            self.maps.write.parquet(files.join(folder, "calibration.parquet"))
        files.write_json(
            spark,
            files.join(folder, "calibration.json"),
            {"method": self.method, "by": self.by},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Calibration:
        metadata = files.read_json(spark, files.join(folder, "calibration.json"))
        if metadata["method"] == "none":
            return cls()
        return cls(
            metadata["method"],
            tuple(metadata["by"]),
            spark.read.parquet(files.join(folder, "calibration.parquet")),
        )


def mark_last_period(scores_df: DataFrame, by: Sequence[str], period: str) -> DataFrame:
    """Add an ``IN_LAST_PERIOD`` flag that is true for rows in their group's latest period."""
    last_period_df = (
        scores_df.select(*by, period)
        .distinct()
        .groupBy(*by)
        .agg(F.max(period).alias("_last"))
    )
    joined_df = lookup_join(scores_df, last_period_df, by)
    return joined_df.selectExpr(
        *map(quoted, scores_df.columns), f"{quoted(period)} = _last AS {IN_LAST_PERIOD}"
    )


def find_uncalibratable_groups(flagged_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the groups that cannot be calibrated on their earlier periods, with a ``reason`` column."""
    earlier_label = f"if({IN_LAST_PERIOD}, NULL, {LABEL})"
    reason = f"""
        CASE WHEN count({earlier_label}) = 0
             THEN 'calibration needs at least two validation periods: one to fit, a later one for the threshold'
             WHEN min({earlier_label}) = max({earlier_label})
             THEN 'calibration needs both classes in the periods before the last'
        END"""
    return (
        flagged_df.groupBy(*by)
        .agg(*to_aliased_columns({"reason": reason}))
        .filter("reason IS NOT NULL")
    )


@dataclass(frozen=True)
class AlertResult:
    """The result of ``derive_alerts``.

    ``rows`` holds the scores with postprocessing_role, raw and calibrated probability, threshold and
    predicted_class. ``choice`` holds the selected row of ``sweep`` for each group.
    """

    rows: DataFrame
    calibration: Calibration
    sweep: DataFrame
    choice: DataFrame


def derive_alerts(
    flagged_df: DataFrame,
    by: Sequence[str],
    period: str,
    method: str,
    rule: ThresholdRule,
) -> AlertResult:
    """Calibrate scores, select a threshold and classify each row. Requires the ``IN_LAST_PERIOD`` column.

    The threshold is selected on rows held out from calibration, so leakage does not inflate the reported recall.
    """
    calibration = Calibration.fit(
        flagged_df.filter(f"NOT {IN_LAST_PERIOD}"), method, by
    )
    calibrated_df = calibration.apply(flagged_df)
    fixed_thresholds = [rule.fixed_threshold] if rule.strategy == "fixed" else []
    sweep_df = threshold_sweep(
        calibrated_df.filter(IN_LAST_PERIOD), [*by, period], also=fixed_thresholds
    )
    thresholds_df = checkpointed(choose_thresholds(sweep_df, [*by, period], [rule]))
    earlier_role = "model_validation_only" if method == "none" else "calibration_fit"
    label_exprs = {
        "postprocessing_role": f"if({IN_LAST_PERIOD}, 'threshold_selection', '{earlier_role}')",
        "predicted_class": f"int({SCORE} >= threshold)",
    }
    predictions_df = lookup_join(
        calibrated_df, thresholds_df.select(*by, "threshold"), by
    ).select("*", *to_aliased_columns(label_exprs))
    return AlertResult(
        predictions_df.drop(IN_LAST_PERIOD), calibration, sweep_df, thresholds_df
    )
