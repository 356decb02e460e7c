"""Explain a saved model's risk predictions with Shapley values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.errors import Refused
from lotwatch.learning.folds import count_classes
from lotwatch.learning.serving import Bundle
from lotwatch.learning.settings import RunSettings
from lotwatch.learning.shapley import (
    SamplingConfig,
    mean_absolute_contributions,
    compute_shapley_values,
)
from lotwatch.plans.training.final_model import save_final_bundle
from lotwatch.plans.training.setup import build_default_setup
from lotwatch.sources.reports import ReportWriter, return_empty_if_refused


def explain_records(
    rows: DataFrame,
    bundle_dir: str,
    row_id: str = RunSettings.row_id_column,
    output_dir: str | None = None,
    precision: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Compute Shapley values for ``rows`` from a bundle's uncalibrated model. Any model family is supported.

    The values are written to a new report directory, along with a CSV of each feature's mean absolute contribution.
    """
    spark = rows.sparkSession
    bundle = Bundle.load(spark, bundle_dir)
    writer = ReportWriter(spark, "shapley", output_dir)
    shapley_values = writer.parquet(
        "contributions",
        compute_shapley_values(bundle.model, bundle.prepare(rows), row_id, precision),
    )
    writer.csv(
        "mean_absolute_contributions", mean_absolute_contributions(shapley_values)
    )
    return shapley_values


@return_empty_if_refused(
    "record_id string, feature string, contribution double, standard_error double, base_probability double,"
    " predicted_probability double"
)
def shapley_risk_explanations(
    spark: SparkSession, data_dir: str, **changes
) -> DataFrame:
    """Fit and save an unweighted ridge regression on the training periods, then explain every held-out record."""
    setup = build_default_setup(
        spark, data_dir, **{"model": "ridge_regression", "imbalance": "none", **changes}
    )
    dataset, roles, settings = setup
    class_counts = count_classes(dataset, roles, settings.train_periods)
    if not all(class_counts.selectExpr("sum(positives)", "sum(negatives)").first()):
        raise Refused("The training periods do not hold both classes")
    holdout_df = roles.rows_of(dataset, settings.evaluation_periods)
    sampling_config = SamplingConfig(seed=settings.random_seed)
    return explain_records(
        holdout_df,
        save_final_bundle(setup),
        roles.row_id,
        settings.output_dir,
        sampling_config,
    )
