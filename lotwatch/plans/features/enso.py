"""ENSO features: January climate indices and rainy-season forecasts, shared by all lots in a year."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.sql import literal, to_aliased_columns
from lotwatch.operators.joins import lookup_join
from lotwatch.plans.features.seasons import YEAR, read_seasons
from lotwatch.sources.tables import read_table

# Three-month forecast windows (April to October), forecast ENSO phases and monthly climate indices.
WINDOWS = ("AMJ", "MJJ", "JJA", "JAS", "ASO")
PHASES = ("la_nina_pct", "neutral_pct", "el_nino_pct")
INDICES = ("oni", "nino34", "soi", "mei", "pdo", "amo")

# Both tables contain duplicate and revised rows; deduplicate by taking the maximum value.
FORECAST_AGGREGATES = {
    f"enso_{window.lower()}_{phase}": f"max(if(target_season = '{window}', {phase}, NULL))"
    for window in WINDOWS
    for phase in PHASES
}
JANUARY_INDEX_AGGREGATES = {f"enso_jan_{index}": f"max({index})" for index in INDICES}
FEATURES = (*FORECAST_AGGREGATES, *JANUARY_INDEX_AGGREGATES)
HAS_ALL_WINDOWS = "enso_has_core_forecast_windows"


def _aggregate_by_year(
    rows: DataFrame, year: str, agg_exprs: Mapping[str, str]
) -> DataFrame:
    return rows.groupBy(F.col(year).alias(YEAR)).agg(*to_aliased_columns(agg_exprs))


def with_enso_features(
    seasons: DataFrame, forecasts: DataFrame, indices: DataFrame
) -> DataFrame:
    """Add ``FEATURES`` and a flag indicating whether the year has a forecast for every window."""
    all_windows_expr = " AND ".join(
        f"any(target_season <=> {literal(window)})" for window in WINDOWS
    )
    yearly_forecasts = _aggregate_by_year(
        forecasts,
        "forecast_year",
        {**FORECAST_AGGREGATES, "_complete": all_windows_expr},
    )
    january_indices = _aggregate_by_year(
        indices.filter("month = 1"), "year", JANUARY_INDEX_AGGREGATES
    )
    joined = lookup_join(
        seasons, yearly_forecasts.join(january_indices, YEAR, "full"), [YEAR], "left"
    )
    return joined.selectExpr(
        *seasons.columns, *FEATURES, f"_complete IS TRUE AS {HAS_ALL_WINDOWS}"
    )


def enso_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot-season with the January climate indices and the ENSO forecasts for all five windows."""
    forecasts, indices = (
        read_table(spark, data_dir, name) for name in ("enso_forecasts", "enso_indices")
    )
    return with_enso_features(read_seasons(spark, data_dir), forecasts, indices)
