"""Target encoding for a job's ``rate_columns``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotwatch.errors import Refused
from lotwatch.functions.sql import quoted
from lotwatch.learning.settings import RunSettings
from lotwatch.operators.target_rates import TargetEncoder
from lotwatch.sources.workspace import checkpointed


def fit_target_rates(dataset: DataFrame, settings: RunSettings) -> TargetEncoder | None:
    """Fit a target encoder on the training periods, or return ``None`` if ``rate_columns`` is empty."""
    if not settings.rate_columns:
        return None
    if leaky_features := sorted(
        {settings.target_column, *settings.audit_columns}.intersection(
            settings.rate_columns
        )
    ):
        raise Refused(
            f"These columns are derived from the target and cannot be features: {leaky_features}"
        )
    if forbidden := sorted(
        set(settings.forbidden_columns).intersection(settings.rate_columns)
    ):
        raise Refused(
            f"These columns are forbidden and cannot be features: {forbidden}"
        )
    label_sql = f"try_cast({quoted(settings.target_column)} AS DOUBLE)"
    fit_args = (
        settings.period_column,
        settings.train_periods,
        label_sql,
        settings.rate_smoothing,
    )
    return TargetEncoder.fit(dataset, settings.rate_columns, *fit_args)


def with_target_rates(dataset: DataFrame, settings: RunSettings) -> DataFrame:
    """Add the target-encoded columns. They use only earlier periods, so they can be reused across folds."""
    encoder = fit_target_rates(dataset, settings)
    return checkpointed(encoder.encode(dataset)) if encoder else dataset
