"""Exact sums within a great-circle radius of each location, without a cross join.

Locations are converted to 3D Cartesian coordinates, which avoids special cases at the poles and the antimeridian,
and indexed in a cubic grid. Each location queries the cells that its search radius overlaps. Sparse cells are
checked point by point. A dense cell is included or pruned as a whole when its bounding box is fully inside or
outside the radius, and is otherwise subdivided and processed recursively.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.geometry import EARTH_RADIUS_KM, lon_lat_to_cartesian
from lotwatch.functions.sql import to_aliased_columns
from lotwatch.operators.joins import Counted, salted_join, union_all
from lotwatch.sources.workspace import checkpointed

_AXES = ("x", "y", "z")
_SUBDIVISIONS_PER_AXIS = 4
# Each dense cell row lists its child cells, so it can take up to 3 kB.
_MAX_BROADCAST_CELLS = 20_000
# Stop subdividing at one millimetre, since a search boundary rarely crosses a cell that small.
_MIN_CELL_SIZE_KM = 1e-6


def sum_within_radius(
    points: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    radius_km: float,
    spread: Sequence[str],
    sparse_cell: int = 128,
) -> DataFrame:
    """Add ``m_within`` for each measure ``m``: its sum over the group's points within the radius.

    ``points`` must have valid ``lon`` and ``lat`` in degrees. Each point is included in its own sum. The
    ``spread`` columns are used for salting and should distinguish points at the same location.
    """
    location_keys = [*by, "lon", "lat"]
    sum_cols = to_aliased_columns({name: f"sum({name})" for name in measures})
    locations = checkpointed(
        points.groupBy(*location_keys)
        .agg(*sum_cols)
        .select("*", *to_aliased_columns(lon_lat_to_cartesian("lon", "lat")))
    )
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))

    def within_radius_sql(delta_template: str) -> str:
        return (
            " + ".join(f"pow({delta_template.format(axis=axis)}, 2)" for axis in _AXES)
            + f" <= {chord_km**2!r}D"
        )

    cell_size_km = 2 * chord_km
    queries = locations.selectExpr(
        *location_keys, *[f"{axis} AS from_{axis}" for axis in _AXES]
    )
    query_cols = queries.columns
    for axis in _AXES:
        min_cell, max_cell = (
            f"floor((from_{axis} {sign} {chord_km!r}D) / {cell_size_km!r}D)"
            for sign in "-+"
        )
        queries = queries.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS cell_{axis}"
        )
    locations = locations.drop("lon", "lat")
    cell_keys = [*by, *(f"cell_{axis}" for axis in _AXES)]

    matched_dfs = []
    while True:
        indexed_df = locations.selectExpr("*", *_cell_index_exprs(cell_size_km))
        dense_summary = Counted(
            _summarize_dense_cells(
                indexed_df, cell_keys, measures, cell_size_km, sparse_cell
            ),
            _MAX_BROADCAST_CELLS,
        )
        dense_cells = dense_summary.join_side()
        sparse_locations = indexed_df.join(dense_cells, cell_keys, "left_anti")
        neighbors = salted_join(
            queries, sparse_locations, cell_keys, ["lon", "lat"]
        ).filter(within_radius_sql("{axis} - from_{axis}"))
        matched_dfs.append(neighbors.select(*location_keys, *measures))
        if not dense_summary.n_rows:
            break
        candidates = queries.join(dense_cells, cell_keys)
        is_contained = within_radius_sql(
            "greatest(from_{axis} - min_{axis}, max_{axis} - from_{axis})"
        )
        intersects = within_radius_sql(
            "greatest(min_{axis} - from_{axis}, from_{axis} - max_{axis}, 0D)"
        )
        matched_dfs.append(
            candidates.filter(is_contained).select(*location_keys, *measures)
        )
        queries = checkpointed(
            candidates.filter(f"{intersects} AND NOT {is_contained}").select(
                *query_cols, F.inline("finer_cells")
            )
        )
        locations = checkpointed(
            indexed_df.join(dense_cells, cell_keys, "left_semi").select(
                *locations.columns
            )
        )
        cell_size_km /= _SUBDIVISIONS_PER_AXIS

    totals_df = (
        union_all(matched_dfs)
        .groupBy(*location_keys)
        .agg(
            *to_aliased_columns({f"{name}_within": f"sum({name})" for name in measures})
        )
    )
    return salted_join(points, totals_df, location_keys, spread)


def _cell_index_exprs(cell_size_km: float) -> list[str]:
    return [f"floor({axis} / {cell_size_km!r}D) AS cell_{axis}" for axis in _AXES]


def _summarize_dense_cells(
    indexed_df: DataFrame,
    cell_keys: Sequence[str],
    measures: Sequence[str],
    cell_size_km: float,
    sparse_cell: int,
) -> DataFrame:
    """Compute the totals, bounding box and non-empty child cells (at most 64) of each dense cell."""
    agg_exprs = {
        "places": "count(*)",
        **{name: f"sum({name})" for name in measures},
        **{
            f"{bound}_{axis}": f"{bound}({axis})"
            for bound in ("min", "max")
            for axis in _AXES
        },
        "finer_cells": f"collect_set(struct({', '.join(_cell_index_exprs(cell_size_km / _SUBDIVISIONS_PER_AXIS))}))",
    }
    return (
        indexed_df.groupBy(*cell_keys)
        .agg(*to_aliased_columns(agg_exprs))
        .filter(f"places > {sparse_cell} AND {cell_size_km > _MIN_CELL_SIZE_KM}")
    )
