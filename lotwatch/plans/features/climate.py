"""Historical rainy-season climate features per lot, aggregated from pentad (five-day) weather data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.joins import Counted
from lotwatch.operators.key_filter import KeyFilter
from lotwatch.operators.panel import (
    FeatureHistory,
    LookbackAggregate,
    with_history_features,
)
from lotwatch.plans.features.seasons import (
    DEFAULT_RULES,
    LOT,
    YEAR,
    SeasonRules,
    read_seasons,
    filter_season_visits,
)
from lotwatch.sources.tables import read_table

# Aggregations applied to the pentad rows of one rainy season.
MEASURES = {
    "precip_sum_mm": "sum(precipitacion_sum)",
    "eto_sum_mm": "sum(eto_sum)",
    "temp_mean_c": "avg(temperatura_mean)",
    "temp_max_c": "avg(temperatura_max)",
    "temp_min_c": "avg(temperatura_min)",
    "relative_humidity_pct": "avg(humedad_relativa)",
    "radiation_sum": "sum(radiacion_sum)",
    "heat_index_max": "max(indice_calor_max)",
    "leaf_wetness_mean": "avg(mojadura_mean)",
}

# Prior years are weighted equally, regardless of row count. Precipitation also gets a min and max.
FEATURES = {
    "hist_rainy_year_count": LookbackAggregate("count(hist_rainy_pentads)"),
    "hist_rainy_pentad_count": LookbackAggregate("sum(hist_rainy_pentads)"),
    **{
        f"hist_rainy_{measure}_{statistic}": LookbackAggregate(
            f"{statistic}(annual_rainy_{measure})"
        )
        for measure in MEASURES
        for statistic in (
            ("mean", "min", "max") if measure == "precip_sum_mm" else ("mean",)
        )
    },
}


def filter_rainy_months(
    climate: DataFrame, rules: SeasonRules = DEFAULT_RULES
) -> DataFrame:
    """Keep pentads that have a lot key and whose midpoint month (``mes``) is in the rainy season."""
    start_month, end_month = rules.climate_months
    return climate.filter(
        f"mes BETWEEN {start_month} AND {end_month} AND cod_cg IS NOT NULL"
    )


def aggregate_annual_climate(
    climate: DataFrame, rules: SeasonRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate rainy-season weather by lot and ``climate_year``. Also supports streaming DataFrames."""
    agg_exprs = {
        "hist_rainy_pentads": "count(*)",
        **{f"annual_rainy_{name}": sql for name, sql in MEASURES.items()},
    }
    return (
        filter_rainy_months(climate, rules)
        .filter("fecha_inicio IS NOT NULL")
        .groupBy(
            *to_aliased_columns({LOT: "cod_cg", "climate_year": "year(fecha_inicio)"})
        )
        .agg(*to_aliased_columns(agg_exprs))
    )


def climate_history(
    climate: DataFrame, rules: SeasonRules = DEFAULT_RULES
) -> FeatureHistory:
    return FeatureHistory(
        aggregate_annual_climate(climate, rules).withColumnRenamed(
            "climate_year", YEAR
        ),
        FEATURES,
    )


def _read_climate_for_lots(
    spark: SparkSession, data_dir: str, lots: Counted
) -> DataFrame:
    return KeyFilter(lots, LOT).keep(
        read_table(spark, data_dir, "lot_climate"), "cod_cg"
    )


def climate_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rainy-season weather aggregates for each sampled lot and calendar year.

    Most rows for unsampled lots are filtered out during the scan, and a semi join removes the rest after
    aggregation. This avoids shuffling the raw pentad rows.
    """
    sampled_lots = Counted(
        filter_season_visits(read_table(spark, data_dir, "field_samples"))
        .select(LOT)
        .distinct()
    )
    return aggregate_annual_climate(
        _read_climate_for_lots(spark, data_dir, sampled_lots)
    ).join(sampled_lots.join_side(), LOT, "left_semi")


def climate_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build rainy-season climate features for each lot-season from all strictly earlier years."""
    seasons = Counted(read_seasons(spark, data_dir))
    return with_history_features(
        seasons.rows,
        [climate_history(_read_climate_for_lots(spark, data_dir, seasons))],
        LOT,
        YEAR,
    )
