"""Readiness jobs for the training table: validation, diagnostics, folds and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.learning.diagnostics import Diagnostics
from lotwatch.learning.folds import build_walk_forward_folds, assign_weighted_folds
from lotwatch.learning.inputs import clean_inputs, index_fold_levels
from lotwatch.learning.settings import RunSettings
from lotwatch.learning.validation import check_dataset
from lotwatch.operators.distributions import approx_percentiles
from lotwatch.operators.joins import union_all
from lotwatch.operators.target_rates import TargetEncoder
from lotwatch.plans.training.setup import (
    DEFAULT_SETTINGS,
    build_default_settings,
    build_default_setup,
)
from lotwatch.sources.tables import read_table

# Candidate training datasets: name -> (source table, overrides of the default settings).
CANDIDATE_DATASETS = {
    "standard": ("training_rows", {"scoring_periods": [2026]}),
    "with_legacy": (
        "training_rows",
        {"train_periods": range(2017, 2024), "scoring_periods": [2026]},
    ),
    "score_log": (
        "risk_scores",
        {
            "target_column": "actual_target",
            "train_periods": range(2020, 2024),
            "evaluation_periods": [],
        },
    ),
}


def dataset_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by type for each of ``CANDIDATE_DATASETS``, and identify the one that would fail a run."""
    return union_all(
        check_dataset(
            read_table(spark, data_dir, table),
            RunSettings.from_mapping(DEFAULT_SETTINGS | changes),
        ).select(F.lit(name).alias("setup"), "*")
        for name, (table, changes) in CANDIDATE_DATASETS.items()
    )


def _build_diagnostics(spark: SparkSession, data_dir: str, **changes) -> Diagnostics:
    dataset, roles, settings = build_default_setup(spark, data_dir, **changes)
    return Diagnostics(dataset, roles, settings.train_periods)


def class_balance(spark: SparkSession, data_dir: str, **changes) -> DataFrame:
    """Return the row count and positive (infested) rate of each training period."""
    return _build_diagnostics(spark, data_dir, **changes).class_balance()


def feature_missingness(spark: SparkSession, data_dir: str, **changes) -> DataFrame:
    """Rank the features by their missing-value rate in the training periods."""
    return _build_diagnostics(spark, data_dir, **changes).missingness()


def feature_cardinality(spark: SparkSession, data_dir: str, **changes) -> DataFrame:
    """Report each categorical feature's cardinality, rare levels and the share of its most frequent level."""
    return _build_diagnostics(spark, data_dir, **changes).cardinality()


def numeric_distributions(spark: SparkSession, data_dir: str, **changes) -> DataFrame:
    """Compute the count, moments and exact percentiles of each numeric feature."""
    return _build_diagnostics(spark, data_dir, **changes).distributions()


def spearman_correlation(spark: SparkSession, data_dir: str, **changes) -> DataFrame:
    """Compute the exact Spearman rank correlation for every pair of numeric features."""
    return _build_diagnostics(spark, data_dir, **changes).correlations()


def approx_feature_percentiles(
    spark: SparkSession, data_dir: str, **changes
) -> DataFrame:
    """Compute approximate percentiles of each numeric feature per period to detect drift."""
    dataset, roles, _ = build_default_setup(spark, data_dir, **changes)
    return approx_percentiles(dataset, [roles.period], roles.numeric)


def walk_forward_rows(spark: SparkSession, data_dir: str, **changes) -> DataFrame:
    """Return each fold's records with their role, including class weights for the training records."""
    dataset, roles, settings = build_default_setup(spark, data_dir, **changes)
    fold_rows = assign_weighted_folds(
        dataset,
        roles,
        build_walk_forward_folds(settings.train_periods, settings.min_train_periods),
    )
    return fold_rows.select(
        "fold",
        roles.row_id,
        "role",
        roles.period,
        roles.target,
        "balanced_weight",
        "ratio_weight",
    )


def model_inputs(spark: SparkSession, data_dir: str, **changes) -> DataFrame:
    """Return every record's features, cleaned for training and scoring."""
    dataset, roles, _ = build_default_setup(spark, data_dir, **changes)
    return clean_inputs(dataset, roles)


def category_levels(spark: SparkSession, data_dir: str, **changes) -> DataFrame:
    """Build a category index shared by each fold's training and validation sets, showing levels unseen in training."""
    dataset, roles, settings = build_default_setup(spark, data_dir, **changes)
    return index_fold_levels(
        dataset,
        roles,
        build_walk_forward_folds(settings.train_periods, settings.min_train_periods),
    )


def category_target_rates(spark: SparkSession, data_dir: str, **changes) -> DataFrame:
    """Target-encode each record's categories and lot using infestation rates from strictly earlier training periods."""
    dataset, roles, settings = build_default_setup(
        spark, data_dir, **{**changes, "rate_columns": ()}
    )
    requested_columns = build_default_settings(spark, data_dir, **changes).rate_columns
    columns = requested_columns or (*roles.categorical, *settings.metadata_columns)
    fit_args = (roles.period, settings.train_periods, roles.label)
    encoder = TargetEncoder.fit(dataset, columns, *fit_args, settings.rate_smoothing)
    return encoder.describe(dataset.select(roles.row_id, roles.period, *columns)).drop(
        *columns
    )
