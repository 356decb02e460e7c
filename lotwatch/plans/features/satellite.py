"""Per-lot satellite features as of January 31: latest readings and previous rainy-season aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.numbers import finite_or_null
from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.joins import union_all
from lotwatch.operators.panel import asof_join
from lotwatch.plans.features.harvest import HARVEST_KEY
from lotwatch.plans.features.seasons import (
    DEFAULT_RULES,
    LOT,
    YEAR,
    SeasonRules,
    read_seasons,
)
from lotwatch.sources.tables import read_table

# Vegetation and water indices, and radar backscatter in two polarisations.
OPTICAL = ("ndvi", "ndwi")
RADAR = ("vv_db", "vh_db")
MEASURES = (*OPTICAL, *RADAR)


def _daily_means(readings: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Average the distinct finite values per lot, day and measure, so duplicate readings count once."""
    stack_args = ", ".join(
        f"{MEASURES.index(name)}, {finite_or_null(name)}" for name in measures
    )
    unpivoted = readings.selectExpr(
        f"lote AS {HARVEST_KEY}",
        "fecha",
        f"stack({len(measures)}, {stack_args}) AS (measure, value)",
    )
    return (
        unpivoted.dropna()
        .groupBy(HARVEST_KEY, "fecha", "measure")
        .agg(*to_aliased_columns({"value": "avg(DISTINCT value)"}))
    )


def with_satellite_features(
    seasons: DataFrame,
    vegetation: DataFrame,
    radar: DataFrame,
    rules: SeasonRules = DEFAULT_RULES,
) -> DataFrame:
    """Add four features per measure to lot-seasons that have a ``HARVEST_KEY``.

    Daily means are aggregated by lot and the first January 31 cutoff on or after their date. The latest reading
    is forward-filled across years without one, so each lot-season only needs to join the most recent summary.
    """
    is_rainy = "month(fecha) BETWEEN {} AND {}".format(*rules.climate_months)
    agg_exprs = {}
    forward_fill_exprs = {}
    feature_exprs = {}
    for measure_idx, name in enumerate(MEASURES):
        rainy_value = f"if(measure = {measure_idx} AND {is_rainy}, value, NULL)"
        is_current = f"seen.year = {YEAR}"
        agg_exprs[name] = (
            f"max(if(measure = {measure_idx}, struct(fecha, value), NULL))"
        )
        agg_exprs |= {
            f"{name}_days": f"count({rainy_value})",
            f"{name}_mean": f"avg({rainy_value})",
        }
        forward_fill_exprs[f"{name}_latest"] = (
            f"max({name}) OVER (PARTITION BY {HARVEST_KEY} ORDER BY {YEAR})"
        )
        feature_exprs |= {
            f"{name}_last": f"seen.{name}_latest.value",
            f"{name}_age_days": f"datediff(make_date({YEAR}, 1, 31), seen.{name}_latest.fecha)",
            f"{name}_rainy_days": f"if({is_current}, seen.{name}_days, 0)",
            f"{name}_rainy_mean": f"if({is_current}, seen.{name}_mean, NULL)",
        }
    daily_means = union_all(
        [_daily_means(vegetation, OPTICAL), _daily_means(radar, RADAR)]
    )
    yearly_stats = daily_means.groupBy(
        HARVEST_KEY,
        *to_aliased_columns({YEAR: "year(fecha) + if(month(fecha) = 1, 0, 1)"}),
    ).agg(*to_aliased_columns(agg_exprs))
    summaries = yearly_stats.select(
        "*", *to_aliased_columns({"year": YEAR, **forward_fill_exprs})
    ).drop(*MEASURES)
    joined = asof_join(
        seasons,
        summaries,
        HARVEST_KEY,
        YEAR,
        summaries.columns[2:],
        "seen",
        spread=[LOT],
    )
    return joined.select("*", *to_aliased_columns(feature_exprs)).drop("seen")


def satellite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot-season's latest vegetation and radar values as of January 31, and prior rainy-season means."""
    vegetation, radar = (
        read_table(spark, data_dir, name)
        for name in ("vegetation_indices", "radar_readings")
    )
    return with_satellite_features(
        read_seasons(spark, data_dir, HARVEST_KEY), vegetation, radar
    ).drop(HARVEST_KEY)
