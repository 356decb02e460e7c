"""Point-in-polygon spatial join that uses a multi-level grid index to avoid a cross join.

Each geometry is indexed at a grid level suited to its size, and each point probes its cell at every level in use. A cell
stores only the edges that intersect its grid row, so a point is tested against few edges even for complex geometries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators.joins import lookup_join
from lotwatch.sources.workspace import checkpointed

# Points within this distance of an edge count as inside.
EDGE_TOLERANCE = 1e-9
_CELL_COLUMNS = ["_level", "_row", "_column"]
# Cell width shrinks by a factor of four per level, down to about half a metre.
_FINEST_LEVEL = -9
_EDGES_PER_CELL = 16


def point_in_polygon_join(
    points_df: DataFrame, polygons_df: DataFrame, condition: str = "true"
) -> DataFrame:
    """Join each point (``lon``, ``lat``) to every geometry that contains it, keeping pairs that satisfy ``condition``.

    ``polygons_df`` must have the ``edges`` from ``extract_polygon_edges``. Edges are straight in lon/lat space, and
    containment uses the even-odd rule per polygon. Other column names must not overlap between the two DataFrames.
    """
    margin = f"{2 * EDGE_TOLERANCE!r}D"

    def build_cell_range_sql(axis: str) -> str:
        low = f"array_min(edges.{axis}0) - {margin}"
        high = f"array_max(edges.{axis}0) + {margin}"
        return f"sequence(floor(({low}) / pow(4, _level)), floor(({high}) / pow(4, _level)))"

    extent = "greatest(array_max(edges.x0) - array_min(edges.x0), array_max(edges.y0) - array_min(edges.y0))"
    level = f"greatest(ceil(log(4, {extent} / ceil(sqrt(size(edges) / {_EDGES_PER_CELL})))), {_FINEST_LEVEL})"
    intersects_row = (
        f"greatest(e.y0, e.y1) + {margin} >= _row * pow(4, _level)"
        f" AND least(e.y0, e.y1) - {margin} <= (_row + 1) * pow(4, _level)"
    )
    grid_rows_df = checkpointed(
        polygons_df.filter("size(edges) > 0")
        .selectExpr("*", f"int({level}) AS _level")
        .selectExpr(
            "*",
            f"{build_cell_range_sql('x')} AS _columns",
            f"explode({build_cell_range_sql('y')}) AS _row",
        )
        .withColumn("edges", F.expr(f"filter(edges, e -> {intersects_row})"))
    )
    levels = F.lit(
        [level for (level,) in grid_rows_df.select("_level").distinct().collect()]
    ).cast("array<int>")
    probes_df = points_df.withColumn("_level", F.explode(levels)).selectExpr(
        "*",
        "floor(lat / pow(4, _level)) AS _row",
        "floor(lon / pow(4, _level)) AS _column",
    )
    candidates_df = lookup_join(
        probes_df,
        grid_rows_df.selectExpr("* EXCEPT (_columns)", "explode(_columns) AS _column"),
        _CELL_COLUMNS,
    )
    return candidates_df.filter(
        f"({condition}) AND ({_is_inside_sql()} OR {_is_on_edge_sql()})"
    ).drop("edges", *_CELL_COLUMNS)


def _is_inside_sql() -> str:
    """Build a ray casting predicate: true if an eastward ray crosses any one polygon an odd number of times."""
    crosses = "(e.y0 <= lat) != (e.y1 <= lat) AND lon < e.x0 + (e.x1 - e.x0) * try_divide(lat - e.y0, e.y1 - e.y0)"
    is_odd = "exists(crossed, polygon -> (size(crossed) - size(array_remove(crossed, polygon))) % 2 = 1)"
    return f"exists(array(filter(edges, e -> {crosses}).polygon), crossed -> {is_odd})"


def _is_on_edge_sql() -> str:
    dx, dy = "(e.x1 - e.x0)", "(e.y1 - e.y0)"
    projection = f"try_divide((lon - e.x0) * {dx} + (lat - e.y0) * {dy}, {dx} * {dx} + {dy} * {dy})"
    clamped_projection = f"least(greatest({projection}, 0D), 1D)"
    distance = f"hypot(lon - e.x0 - {clamped_projection} * {dx}, lat - e.y0 - {clamped_projection} * {dy})"
    return f"exists(edges, e -> {distance} <= {EDGE_TOLERANCE!r}D)"
