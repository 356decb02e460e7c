"""Assign dataset columns to roles: row id, period, target, metadata or feature."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType, NumericType, StructType

from lotwatch.errors import Refused
from lotwatch.functions.sql import quoted
from lotwatch.learning.settings import RunSettings
from lotwatch.operators.target_rates import rate_column_names


@dataclass(frozen=True)
class ColumnRoles:
    """Column names grouped by role.

    ``metadata`` starts with the row id and period. ``features`` lists categorical and numeric features in schema order.
    """

    row_id: str
    period: str
    target: str
    metadata: tuple[str, ...]
    features: tuple[str, ...]
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    unused: tuple[str, ...]

    @property
    def label(self) -> str:
        """SQL expression that casts the target to 1 or 0, or null for any other value."""
        return f"CASE try_cast({quoted(self.target)} AS DOUBLE) WHEN 1 THEN 1 WHEN 0 THEN 0 END"

    def rows_of(self, dataset: DataFrame, periods: Collection[str]) -> DataFrame:
        return dataset.filter(in_periods(dataset, self.period, periods))

    def labelled_rows_of(
        self, dataset: DataFrame, periods: Collection[str]
    ) -> DataFrame:
        return self.rows_of(dataset, periods).filter(f"{self.label} IS NOT NULL")


def in_periods(dataset: DataFrame, column: str, periods: Collection[str]) -> Column:
    """Return a predicate that checks whether the column's string value is in ``periods``.

    Integer columns are compared without a cast to allow predicate pushdown.
    """
    period_col = F.col(quoted(column))
    if isinstance(dataset.schema[column].dataType, IntegralType):
        numeric_periods = [
            period for period in periods if period.removeprefix("-").isdecimal()
        ]
        return period_col.isin(
            [int(period) for period in numeric_periods if str(int(period)) == period]
        )
    return period_col.cast("string").isin(list(periods))


def resolve_roles(schema: StructType, settings: RunSettings) -> ColumnRoles:
    """Assign column roles, rejecting features that leak the target or have an unsupported type.

    Each of ``rate_columns`` is replaced by its target encoding. If it is also declared categorical, both are kept.
    """
    names = schema.names
    rate_names = rate_column_names(settings.rate_columns)
    passthrough = [
        settings.row_id_column,
        settings.period_column,
        settings.date_column,
        *settings.metadata_columns,
    ]
    metadata = tuple(name for name in dict.fromkeys(passthrough) if name in names)
    leaky_columns = {settings.target_column, *settings.audit_columns}
    if leaky_features := sorted(
        leaky_columns.intersection(
            [*settings.feature_columns, *settings.categorical_columns]
        )
    ):
        raise Refused(
            f"These columns are derived from the target and cannot be features: {leaky_features}"
        )
    if missing := sorted({*settings.feature_columns, *rate_names}.difference(names)):
        raise Refused(f"The dataset lacks the features {missing}")

    excluded = leaky_columns.union(
        metadata, settings.exclude_features, settings.forbidden_columns
    )
    replaced = set(settings.rate_columns).difference(settings.categorical_columns)
    selected = {*(settings.feature_columns or names), *rate_names} - excluded - replaced
    features = tuple(name for name in names if name in selected)
    if not features:
        raise Refused("No column is left to be a feature")
    categorical = tuple(
        name for name in features if name in settings.categorical_columns
    )
    numeric = tuple(name for name in features if name not in categorical)
    if non_numeric := [
        name
        for name in numeric
        if not isinstance(schema[name].dataType, (NumericType, BooleanType))
    ]:
        raise Refused(
            f"These features are not numbers; declare them categorical or exclude them: {non_numeric}"
        )
    unused = tuple(
        name
        for name in names
        if name not in {*features, *metadata, settings.target_column}
    )
    return ColumnRoles(
        row_id=settings.row_id_column,
        period=settings.period_column,
        target=settings.target_column,
        metadata=metadata,
        features=features,
        categorical=categorical,
        numeric=numeric,
        unused=unused,
    )
