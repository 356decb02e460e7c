"""Spatial features for infestation pressure from neighboring lots, since the pest spreads between lots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.geometry import rasterise_polygons
from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.coverage import covered_length
from lotwatch.operators.joins import union_all
from lotwatch.operators.proximity import sum_within_radius
from lotwatch.plans.features.plague import RECENT_YEARS, yearly_outcomes
from lotwatch.plans.features.seasons import GRAIN, LOT, YEAR, read_seasons
from lotwatch.plans.features.shapes import with_latest_map
from lotwatch.session import get_shuffle_partitions
from lotwatch.sources.tables import read_table
from lotwatch.sources.workspace import checkpointed

_SQUARE_METRES_PER_HECTARE = 10_000


def _collect_lot_years(
    seasons: DataFrame, neighbors: DataFrame, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Union both inputs and aggregate by lot and year, flagging the requested lot-seasons with ``is_season``.

    A lot can be a neighbor even in years when it has no lot-season.
    """
    lot_years = union_all([seasons.selectExpr(*GRAIN, "true AS asked"), neighbors])
    return lot_years.groupBy(*GRAIN).agg(
        *to_aliased_columns({"is_season": "count(asked) > 0", **agg_exprs})
    )


def neighbor_pressure(
    seasons: DataFrame, outcomes: DataFrame, shapes: DataFrame, radius_km: float = 2.0
) -> DataFrame:
    """Count each lot-season's neighbors with a known previous-year outcome, and how many of them were infested.

    Neighbors are other lots within ``radius_km``, measured between centroids as of the season year.
    """
    prev_year_outcomes = outcomes.filter("clean_target IS NOT NULL").selectExpr(
        LOT, f"{YEAR} + 1 AS {YEAR}", "clean_target"
    )
    lot_years = _collect_lot_years(
        seasons,
        prev_year_outcomes,
        {"known": "count(clean_target)", "infested": "count_if(clean_target = 1)"},
    )
    centroids = checkpointed(
        with_latest_map(lot_years, shapes)
        .selectExpr(
            *lot_years.columns, "shape.centroid_lon AS lon", "shape.centroid_lat AS lat"
        )
        .selectExpr("*", "(abs(lon) <= 180 AND abs(lat) <= 90) IS TRUE AS has_place")
    )
    radius_totals = sum_within_radius(
        centroids.filter("has_place"),
        [YEAR],
        ["known", "infested"],
        radius_km,
        spread=[LOT],
    )
    counts_excluding_self = {
        "n_neighbors": "coalesce(known_within - known, 0)",
        "n_infested": "coalesce(infested_within - infested, 0)",
    }
    return (
        union_all([radius_totals, centroids.filter("NOT has_place")])
        .filter("is_season")
        .select(*GRAIN, "has_place", *to_aliased_columns(counts_excluding_self))
        .selectExpr("*", "try_divide(n_infested, n_neighbors) AS infested_share")
    )


def buffer_overlap(
    seasons: DataFrame,
    outcomes: DataFrame,
    shapes: DataFrame,
    buffer_m: float = 500.0,
    lookback_years: int = RECENT_YEARS,
    spacing_m: float = 20.0,
) -> DataFrame:
    """Compute each lot-season's area within ``buffer_m`` of other lots infested during the lookback window.

    Geometries are taken as of the season year. Overlapping buffers count once, and a lot's own buffer is
    excluded. Areas are measured along east-west scanlines ``spacing_m`` apart. A lot whose geometry is missing,
    empty or not in degrees has ``has_outline`` set to false and null areas.
    """
    infestation_sources = outcomes.filter("clean_target = 1").selectExpr(
        LOT,
        f"explode(sequence({YEAR} + 1, {YEAR} + {lookback_years})) AS {YEAR}",
        "clean_target",
    )
    lot_years = _collect_lot_years(
        seasons, infestation_sources, {"is_source": "count(clean_target) > 0"}
    )
    # Rasterise each geometry once, even if it applies to several years. Rasterising is expensive relative to
    # the input size, so set an explicit partition count to prevent AQE from coalescing partitions.
    year_list_exprs = {
        f"{role}_years": f"collect_list(if(is_{role}, {YEAR}, NULL))"
        for role in ("season", "source")
    }
    spark = seasons.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    geometries = checkpointed(
        with_latest_map(lot_years, shapes, also=["geometry_wkt"])
        .repartition(num_partitions, LOT)
        .groupBy(LOT, "shape.shape_year")
        .agg(
            *to_aliased_columns({"wkt": "first(shape.geometry_wkt)", **year_list_exprs})
        )
    )

    def build_yearly_segments(years_col: str, margin_m: float) -> DataFrame:
        polygons = geometries.filter(f"size({years_col}) > 0").select(
            LOT, years_col, "wkt"
        )
        segments = checkpointed(
            rasterise_polygons(polygons, "wkt", spacing_m, margin_m)
        )
        return segments.selectExpr(
            f"* EXCEPT ({years_col})", f"explode({years_col}) AS {YEAR}"
        )

    lot_segments = build_yearly_segments("season_years", 0.0)
    buffer_segments = build_yearly_segments("source_years", buffer_m)
    lengths = covered_length(
        lot_segments, buffer_segments, line=[YEAR, "line"], owner=GRAIN
    )

    # A source lot is fully covered by its own buffer, so only double coverage indicates overlap with another lot's.
    overlap_expr = f"if(array_contains(source_years, {YEAR}), covered_twice, covered)"
    hectares_per_m = f"{spacing_m / _SQUARE_METRES_PER_HECTARE!r}D"
    feature_exprs = {
        "has_outline": "length IS NOT NULL",
        "outline_area_ha": f"length * {hectares_per_m}",
        "overlap_area_ha": f"{overlap_expr} * {hectares_per_m}",
        "overlap_share": f"{overlap_expr} / length",
    }
    target_seasons = geometries.selectExpr(
        LOT, f"explode(season_years) AS {YEAR}", "source_years"
    )
    return target_seasons.join(lengths, GRAIN, "left").select(
        *GRAIN, *to_aliased_columns(feature_exprs)
    )


def _inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    outcomes = yearly_outcomes(read_table(spark, data_dir, "field_samples"))
    return (
        read_seasons(spark, data_dir),
        outcomes,
        read_table(spark, data_dir, "lot_shapes"),
    )


def neighbor_pressure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot-season with previous-year infestation statistics for the lots within 2 km."""
    return neighbor_pressure(*_inputs(spark, data_dir))


def infestation_buffer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot-season with its area within 500 m of other lots infested in the previous three years."""
    return buffer_overlap(*_inputs(spark, data_dir))
