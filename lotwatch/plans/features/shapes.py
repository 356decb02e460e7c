"""Lot location and size features from the latest map as of the season year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwatch.functions.numbers import nan_as_null
from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.panel import asof_join
from lotwatch.plans.features.seasons import LOT, YEAR, read_seasons
from lotwatch.sources.schemas import PLACEHOLDER_LOT_KEY
from lotwatch.sources.tables import read_table

# Order matters: these columns also break ties between maps for the same lot and year.
MAP_COLUMNS = (
    "shape_year",
    "centroid_lon",
    "centroid_lat",
    "area_ha_dissolved",
    "perimeter_m_dissolved",
    "geometry_valid",
    "geometry_empty",
)
FEATURES = {
    **{f"spatial_{name}": f"shape.{name}" for name in MAP_COLUMNS},
    "spatial_has_record": "shape IS NOT NULL",
}


def clean_lot_maps(shapes: DataFrame) -> DataFrame:
    """Drop rows with a null or placeholder lot key, replace NaN with null and rename the key to ``LOT``."""
    column_exprs = {
        name: nan_as_null(name) if dtype == "double" else name
        for name, dtype in shapes.dtypes
    }
    valid_shapes = shapes.filter(f"environmental_lot_key <> '{PLACEHOLDER_LOT_KEY}'")
    return valid_shapes.select(*to_aliased_columns(column_exprs)).withColumnRenamed(
        "environmental_lot_key", LOT
    )


def with_latest_map(
    lot_years: DataFrame, shapes: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """As-of join the single latest map row as a ``shape`` struct of ``MAP_COLUMNS`` and the columns in ``also``."""
    maps = clean_lot_maps(shapes).selectExpr("*", f"shape_year AS {YEAR}")
    return asof_join(lot_years, maps, LOT, YEAR, [*MAP_COLUMNS, *also], "shape")


def with_shape_features(seasons: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add ``FEATURES``. Nulls in the matched map are not forward-filled from older maps."""
    return (
        with_latest_map(seasons, shapes)
        .select("*", *to_aliased_columns(FEATURES))
        .drop("shape")
    )


def shape_asof_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot-season with the lot's location and size as of the season year."""
    return with_shape_features(
        read_seasons(spark, data_dir), read_table(spark, data_dir, "lot_shapes")
    )
