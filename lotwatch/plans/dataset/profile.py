"""Profile the built dataset's numeric features before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators.binned_correlation import approx_spearman
from lotwatch.operators.distributions import describe, distribution_shift
from lotwatch.plans.dataset.assembly import (
    UPCOMING_SEASON,
    FIRST_SEASON,
    NUMERIC_FEATURES,
    january_scoring_features,
    labelled_dataset,
)
from lotwatch.plans.features.seasons import YEAR
from lotwatch.sources.workspace import checkpointed

# Later seasons form the holdout set, so they are excluded from profiling too.
TRAINING_YEARS = (2018, 2023)


def _load_training_features(
    spark: SparkSession, data_dir: str, years: tuple[int, int]
) -> DataFrame:
    training_df = labelled_dataset(spark, data_dir).filter(
        f"{YEAR} BETWEEN {years[0]} AND {years[1]}"
    )
    return training_df.selectExpr(*NUMERIC_FEATURES)


def built_dataset_distributions(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = TRAINING_YEARS
) -> DataFrame:
    """Compute the count, moments and exact percentiles of each numeric feature in the training seasons."""
    return describe(
        checkpointed(_load_training_features(spark, data_dir, years)), NUMERIC_FEATURES
    )


def built_dataset_rank_correlation(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = TRAINING_YEARS
) -> DataFrame:
    """Estimate pairwise Spearman correlations to within 0.02 to identify redundant numeric features."""
    return approx_spearman(
        checkpointed(_load_training_features(spark, data_dir, years)), NUMERIC_FEATURES
    )


def scoring_feature_shift(
    spark: SparkSession, data_dir: str, season: int = UPCOMING_SEASON
) -> DataFrame:
    """Measure each feature's distribution shift between all earlier training seasons and the lots to be scored.

    Training uses only sampled lots while scoring covers all mapped lots, and a source may not have been
    delivered for the new season. This check surfaces either problem before it degrades the ranking.
    """
    scoring_df = january_scoring_features(spark, data_dir, season)
    return distribution_shift(
        _load_training_features(spark, data_dir, (FIRST_SEASON, season - 1)),
        scoring_df,
        NUMERIC_FEATURES,
    )
