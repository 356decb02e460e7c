"""Geographic coordinate conversion and scanline rasterisation of polygons along evenly spaced parallels."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_METRES_PER_DEGREE = math.radians(1) * EARTH_RADIUS_KM * 1000
_POLYGON_TAG = r"(?i)^\s*(MULTI)?POLYGON"
_POLYGON_SEPARATOR = r"(?<=\))\s*\)\s*,\s*\((?=\s*\()"
_RING_PATTERN = r"\(([^()]+)\)"
# Number of (edge, scanline) pairs to process per chunk.
_MAX_CROSSINGS_PER_CHUNK = 200_000


def lon_lat_to_cartesian(lon: str, lat: str) -> dict[str, str]:
    """Return SQL expressions for Earth-centred x, y and z coordinates in kilometres."""
    return {
        "x": f"{EARTH_RADIUS_KM}D * cos(radians({lat})) * cos(radians({lon}))",
        "y": f"{EARTH_RADIUS_KM}D * cos(radians({lat})) * sin(radians({lon}))",
        "z": f"{EARTH_RADIUS_KM}D * sin(radians({lat}))",
    }


def rasterise_polygons(
    df: DataFrame, wkt: str, spacing_m: float, margin_m: float = 0.0
) -> DataFrame:
    """Rasterise each WKT (multi)polygon, buffered by ``margin_m``, into rows of disjoint scanline intervals.

    The ``wkt`` column is replaced by ``line``, the index of a parallel (spaced ``spacing_m`` apart), and by ``start``
    and ``stop``, in whole metres along it, so length times spacing gives area. Holes and self-intersections follow the
    even-odd rule. Values that are not valid lon/lat polygons, or that cross the antimeridian, produce no rows.
    """

    def rasterise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(wkt)
            for geom_idx, *intervals in _compute_scanline_intervals(
                *_edges(batch[wkt]), spacing_m, margin_m
            ):
                yield pa.record_batch(
                    [*passthrough.take(geom_idx).columns, *intervals],
                    names=schema.names,
                )

    schema = (
        df.drop(wkt).selectExpr("*", "0L AS line", "0L AS start", "0L AS stop").schema
    )
    polygons_df = df.filter(F.col(wkt).rlike(_POLYGON_TAG))
    return polygons_df.withColumn(wkt, _parse_wkt_vertices(F.col(wkt))).mapInArrow(
        rasterise_batches, schema
    )


def extract_polygon_edges(wkt: Column) -> Column:
    """Return the edges of a WKT (multi)polygon in degrees. Values that cannot be rasterised give an empty array."""

    def build_edge_lists(geometries: pa.Array) -> pa.Array:
        geom_idx, polygon_idx, endpoints = _edges(geometries)
        part_idx = (
            polygon_idx - polygon_idx[np.searchsorted(geom_idx, geom_idx)]
        ).astype(np.int32)
        edges = pa.StructArray.from_arrays(
            [part_idx, *endpoints.T], ["polygon", "x0", "y0", "x1", "y1"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(geom_idx, np.arange(len(geometries) + 1)), edges
        )

    return_type = (
        "array<struct<polygon: int, x0: double, y0: double, x1: double, y1: double>>"
    )
    return F.arrow_udf(build_edge_lists, return_type)(
        _parse_wkt_vertices(F.when(wkt.rlike(_POLYGON_TAG), wkt).otherwise(""))
    )


def _parse_wkt_vertices(wkt: Column) -> Column:
    """Parse WKT into nested arrays of polygons, rings and vertices. Missing or non-numeric coordinates are null."""

    def parse_vertex(text: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(r"\S+"), 0),
            lambda coord: coord.try_cast("double"),
        )

    def parse_rings(polygon: Column) -> Column:
        ring_strings = F.regexp_extract_all(polygon, F.lit(_RING_PATTERN))
        return F.transform(
            ring_strings, lambda ring: F.transform(F.split(ring, ","), parse_vertex)
        )

    return F.transform(F.split(wkt, _POLYGON_SEPARATOR), parse_rings)


def _edges(geometries: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the geometry index, polygon index and (lon0, lat0, lon1, lat1) of each edge of the valid geometries."""
    polygons = geometries.flatten()
    vertices = polygons.flatten().flatten()
    ring_idx = pc.list_parent_indices(polygons.flatten()).to_numpy()
    polygon_idx = pc.list_parent_indices(polygons).to_numpy()[ring_idx]
    geom_idx = pc.list_parent_indices(geometries).to_numpy()[polygon_idx]
    points = pc.list_slice(vertices, 0, 2, return_fixed_size_list=True).flatten()
    points = points.to_numpy(zero_copy_only=False).reshape(-1, 2)

    ring_starts = np.flatnonzero(np.diff(ring_idx, prepend=-1))
    next_idx = np.arange(1, len(ring_idx) + 1)
    next_idx[np.roll(ring_starts, -1) - 1] = ring_starts
    lon_spans = np.maximum.reduceat(points[:, 0], ring_starts) - np.minimum.reduceat(
        points[:, 0], ring_starts
    )
    is_valid_vertex = (np.abs(points) <= [180, 90]).all(axis=1) & (
        lon_spans[ring_idx] <= 180
    )
    in_valid_geom = ~np.isin(geom_idx, geom_idx[~is_valid_vertex])
    return (
        geom_idx[in_valid_geom],
        polygon_idx[in_valid_geom],
        np.column_stack([points, points[next_idx]])[in_valid_geom],
    )


def _compute_scanline_intervals(
    geom_idx: np.ndarray,
    polygon_idx: np.ndarray,
    edges: np.ndarray,
    spacing: float,
    margin: float,
) -> Iterator[list[np.ndarray]]:
    """Yield the geometry index, line, start and stop of the intervals, in chunks that never split a geometry."""
    # Measure distances in a local equirectangular projection per geometry, then rescale each scanline to its parallel.
    lon_scale = np.cos(
        np.radians(
            np.bincount(geom_idx, edges[:, 1])[geom_idx]
            / np.bincount(geom_idx)[geom_idx]
        )
    )
    projected = edges * _METRES_PER_DEGREE
    projected[:, ::2] *= lon_scale[:, None]
    first_line = (
        np.ceil((projected[:, 1::2].min(axis=1) - margin) / spacing).astype(np.int64)
        - 1
    )
    n_lines = (
        np.floor((projected[:, 1::2].max(axis=1) + margin) / spacing).astype(np.int64)
        + 2
        - first_line
    )
    offsets = n_lines.cumsum() - n_lines
    chunk_ids = offsets[np.searchsorted(geom_idx, geom_idx)] // _MAX_CROSSINGS_PER_CHUNK
    for chunk_id in np.unique(chunk_ids):
        edge_idx = np.repeat(
            np.flatnonzero(chunk_ids == chunk_id), n_lines[chunk_ids == chunk_id]
        )
        line = (
            first_line[edge_idx]
            + np.arange(len(edge_idx))
            - (offsets[edge_idx] - offsets[edge_idx[0]])
        )
        coords = [*projected[edge_idx].T, line * spacing]
        crossing_x = _intersect_scanlines(*coords)
        hits = np.flatnonzero(~np.isnan(crossing_x))
        hits = hits[
            np.lexsort((crossing_x[hits], line[hits], polygon_idx[edge_idx[hits]]))
        ]
        pair_idx = hits[::2]
        intervals = crossing_x[hits].reshape(-1, 2).T
        if margin:
            buffers = np.stack(_intersect_edge_buffers(*coords, margin))
            buffer_hits = np.flatnonzero(~np.isnan(buffers[0]))
            pair_idx = np.concatenate([pair_idx, buffer_hits])
            intervals = np.concatenate([intervals, buffers[:, buffer_hits]], axis=1)
        line_scale = np.cos(np.radians(line[pair_idx] * spacing / _METRES_PER_DEGREE))
        intervals = (intervals / lon_scale[edge_idx[pair_idx]]).clip(
            -180 * _METRES_PER_DEGREE, 180 * _METRES_PER_DEGREE
        ) * line_scale
        yield _merge_intervals(
            geom_idx[edge_idx[pair_idx]],
            line[pair_idx],
            *np.rint(intervals).astype(np.int64),
        )


def _intersect_scanlines(x0, y0, x1, y1, y) -> np.ndarray:
    """Return the x at which each edge crosses its scanline, or NaN. Edges include only their lower endpoint."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            (y0 <= y) != (y1 <= y), x0 + (x1 - x0) * (y - y0) / (y1 - y0), np.nan
        )


def _intersect_edge_buffers(
    x0, y0, x1, y1, y, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each scanline's interval within ``margin`` of its edge, bounded by the round caps or offset edges."""
    with np.errstate(divide="ignore", invalid="ignore"):
        half_chord0 = np.sqrt(margin**2 - (y - y0) ** 2)
        half_chord1 = np.sqrt(margin**2 - (y - y1) ** 2)
        offset_x, offset_y = (
            np.array([y0 - y1, x1 - x0]) * margin / np.hypot(x1 - x0, y1 - y0)
        )
    side_crossings = [
        _intersect_scanlines(x0, y0, x1, y1, y - sign * offset_y) + sign * offset_x
        for sign in (-1, 1)
    ]
    bounds = [
        x0 - half_chord0,
        x0 + half_chord0,
        x1 - half_chord1,
        x1 + half_chord1,
        *side_crossings,
    ]
    return np.fmin.reduce(bounds), np.fmax.reduce(bounds)


def _merge_intervals(
    geom_idx: np.ndarray, line: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> list[np.ndarray]:
    """Merge adjacent or overlapping intervals within each geometry and scanline."""
    geom_idx, line, start, stop = np.stack([geom_idx, line, start, stop])[
        :, start < stop
    ]
    # With starts and stops sorted separately, there is a gap exactly where a start exceeds the previous stop.
    order = np.lexsort((start, line, geom_idx))
    stop = stop[np.lexsort((stop, line, geom_idx))]
    geom_idx = geom_idx[order]
    line = line[order]
    start = start[order]
    is_first = np.ones(len(line), bool)
    is_first[1:] = (
        (geom_idx[1:] != geom_idx[:-1])
        | (line[1:] != line[:-1])
        | (start[1:] > stop[:-1])
    )
    return [
        geom_idx[is_first],
        line[is_first],
        start[is_first],
        stop[np.roll(is_first, -1)],
    ]
