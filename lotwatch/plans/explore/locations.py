"""Validate sample coordinates against lot polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.geometry import extract_polygon_edges
from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.containment import point_in_polygon_join
from lotwatch.operators.joins import lookup_join
from lotwatch.operators.panel import build_validity_intervals
from lotwatch.plans.features.seasons import LOT
from lotwatch.plans.features.shapes import MAP_COLUMNS, clean_lot_maps
from lotwatch.sources.tables import read_table
from lotwatch.sources.workspace import checkpointed


def _is_valid_in_year_sql(interval: str) -> str:
    return f"{interval}._from <= year AND ({interval}._until IS NULL OR year < {interval}._until)"


def locate_samples(samples: DataFrame, shapes: DataFrame) -> DataFrame:
    """Find the lots whose polygons contain each sample and compare them with the sample's recorded lot.

    Each lot uses its latest map as of the visit year. If that map's geometry is missing, empty or not in degrees, the
    lot has no polygon. ``status`` is 'unplaced' without a date or valid coordinates, otherwise 'own_lot', 'other_lot'
    or 'outside'. ``mapped_lot_key`` is the recorded lot if it contains the point, otherwise the lowest matching key.
    """
    map_versions = build_validity_intervals(
        clean_lot_maps(shapes),
        LOT,
        "shape_year",
        [*MAP_COLUMNS, "geometry_wkt"],
        "shape",
    )
    geometries = map_versions.selectExpr(
        f"{LOT} AS mapped", "struct(_from, _until) AS span", "shape.geometry_wkt AS wkt"
    )
    polygons = checkpointed(
        geometries.withColumn("edges", extract_polygon_edges(F.col("wkt"))).drop("wkt")
    ).filter("size(edges) > 0")
    visits = samples.selectExpr(
        "record_id",
        f"environmental_lot_key AS {LOT}",
        "year(fecha) AS year",
        "longitude AS lon",
        "latitude AS lat",
    ).selectExpr(
        "*",
        "(year IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90) IS TRUE AS is_placed",
    )

    agg_exprs = {
        "n_lots": "count(*)",
        "in_own": f"any(mapped <=> {LOT})",
        "smallest": "min(mapped)",
    }
    matches_df = point_in_polygon_join(
        visits.filter("is_placed"), polygons, _is_valid_in_year_sql("span")
    )
    # Each lot has one validity interval per mapping year.
    lot_intervals = polygons.groupBy(F.col("mapped").alias(LOT)).agg(
        F.collect_list("span").alias("spans")
    )
    column_exprs = {
        "status": """
            CASE WHEN NOT is_placed THEN 'unplaced' WHEN in_own THEN 'own_lot'
                 WHEN n_lots > 0 THEN 'other_lot' ELSE 'outside' END""",
        "n_lots": "if(is_placed, coalesce(n_lots, 0), NULL)",
        "mapped_lot_key": f"if(in_own, {LOT}, smallest)",
        "has_own_outline": f"exists(spans, span -> {_is_valid_in_year_sql('span')}) IS TRUE",
    }
    return (
        lookup_join(visits, lot_intervals, [LOT], "left")
        .join(
            matches_df.groupBy("record_id").agg(*to_aliased_columns(agg_exprs)),
            "record_id",
            "left",
        )
        .select("record_id", LOT, *to_aliased_columns(column_exprs))
    )


def sample_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples recorded under the wrong lot and infer the lot for samples without a lot key."""
    return locate_samples(
        read_table(spark, data_dir, "field_samples"),
        read_table(spark, data_dir, "lot_shapes"),
    )
