"""Test neighbour counts and buffer overlaps against all-pairs and point-sampling references."""

import math
import re
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
import pytest
from pytest import approx

from lotwatch.functions.geometry import EARTH_RADIUS_KM, rasterise_polygons
from lotwatch.operators.coverage import TILE_SIZE, covered_length
from lotwatch.operators.proximity import sum_within_radius
from lotwatch.plans.features import neighbors, shapes
from lotwatch.sources.literals import create_literal_df
from tests.support import make_table_df

pytestmark = pytest.mark.usefixtures("side_by_side")

METRES_PER_DEGREE = math.radians(1) * EARTH_RADIUS_KM * 1000
ORIGIN_LON, ORIGIN_LAT = -91.0, 14.0


def make_ring_wkt(*vertices) -> str:
    """Build a closed WKT ring in degrees from vertices given in metres east and north of the origin."""
    metres_per_lon_degree = METRES_PER_DEGREE * math.cos(math.radians(ORIGIN_LAT))
    points = [
        f"{ORIGIN_LON + x / metres_per_lon_degree} {ORIGIN_LAT + y / METRES_PER_DEGREE}"
        for x, y in [*vertices, vertices[0]]
    ]
    return f"({', '.join(points)})"


def make_square_wkt(x, y, side) -> str:
    return make_ring_wkt((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def test_sum_within_radius_matches_brute_force_for_dense_clusters_pole_and_antimeridian(
    spark,
):
    rng = np.random.default_rng(2)
    clusters = [
        (-91, 14, 0.03, 400),
        (-91, 14, 0.0005, 300),
        (-91.01, 14.01, 0, 100),
        (180, 0, 0.02, 100),
        (0, 89.99, 0.01, 50),
    ]
    lon = np.concatenate(
        [
            x + rng.uniform(-1, 1, n) * (180 if y > 89 else spread)
            for x, y, spread, n in clusters
        ]
    )
    lat = np.concatenate(
        [y + rng.uniform(-1, 1, n) * spread for _, y, spread, n in clusters]
    )
    points_pdf = pd.DataFrame(
        {"id": range(len(lon)), "lon": (lon + 180) % 360 - 180, "lat": lat}
    )
    points_pdf = points_pdf.assign(
        year=rng.integers(0, 2, len(lon)), weight=rng.integers(0, 5, len(lon))
    )
    result_df = sum_within_radius(
        spark.createDataFrame(points_pdf),
        ["year"],
        ["weight"],
        2.0,
        ["id"],
        sparse_cell=24,
    )

    lam = np.radians(lon)[:, None]
    phi = np.radians(lat)[:, None]
    haversine = (
        np.sin((phi - phi.T) / 2) ** 2
        + np.cos(phi) * np.cos(phi.T) * np.sin((lam - lam.T) / 2) ** 2
    )
    years = points_pdf[["year"]].to_numpy()
    is_neighbour = (2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine)) <= 2) & (
        years == years.T
    )
    assert (
        result_df.toPandas().sort_values("id")["weight_within"].tolist()
        == (is_neighbour @ points_pdf["weight"]).tolist()
    )


def test_covered_length_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    queries, covers = (
        np.sort(rng.integers(-2 * TILE_SIZE, 2 * TILE_SIZE, (n, 2))).tolist()
        for n in (12, 3)
    )
    queries += [queries[0], covers[0], [0, TILE_SIZE]]
    result_df = covered_length(
        create_literal_df(
            spark,
            [(1, n, *query) for n, query in enumerate(queries)],
            "line int, n int, start long, stop long",
        ),
        create_literal_df(
            spark,
            [(1, *cover) for cover in covers] + [(2, -TILE_SIZE, TILE_SIZE)],
            "line int, start long, stop long",
        ),
        ["line"],
        ["n"],
    )

    def brute_force_coverage(start, stop):
        depth = sum(
            (low <= np.arange(start, stop)) & (np.arange(start, stop) < high)
            for low, high in covers
        )
        return stop - start, (depth >= 1).sum(), (depth >= 2).sum()

    assert sorted(result_df.collect()) == [
        (n, *brute_force_coverage(*query)) for n, query in enumerate(queries)
    ]


def test_rasterised_areas_match_known_geometries(spark):
    expected_areas = {
        f"POLYGON ({make_square_wkt(0, 0, 400)})": 160_000,
        f"POLYGON ({make_square_wkt(0, 0, 400)}, {make_square_wkt(100, 100, 200)})": 120_000,
        f"MULTIPOLYGON (({make_square_wkt(0, 0, 400)}), ({make_square_wkt(200, 0, 400)}), ({make_square_wkt(900, 0, 100)}))": 250_000,
        f"POLYGON ({make_ring_wkt((0, 0), (400, 400), (400, 0), (0, 400))})": 80_000,
        # Synthetic examples of empty, invalid or unsupported geometries.
        **dict.fromkeys(
            [
                None,
                "",
                "POLYGON EMPTY",
                "POINT (1 2)",
                "POLYGON ((1 2, x y))",
                "POLYGON ((1))",
            ],
            0,
        ),
        "POLYGON ((355784 1006447, 355790 1006447, 355790 1006500, 355784 1006447))": 0,
    }
    wkt_df = create_literal_df(spark, [[wkt] for wkt in expected_areas], "wkt string")

    def compute_areas(buffer_m):
        raster_df = rasterise_polygons(
            wkt_df.selectExpr("wkt AS text", "wkt").coalesce(1), "wkt", 2.0, buffer_m
        )
        return dict.fromkeys(expected_areas, 0) | dict(
            raster_df.groupBy("text").agg(F.expr("2 * sum(stop - start)")).collect()
        )

    assert compute_areas(0) == approx(expected_areas, rel=0.01)
    assert next(iter(compute_areas(100).values())) == approx(
        160_000 + 4 * 400 * 100 + math.pi * 100**2, rel=0.01
    )


def test_outlier_vertex_yields_many_small_rows_without_affecting_other_polygons(spark):
    square_wkt = f"POLYGON ({make_square_wkt(0, 0, 400)})"
    polygons = [square_wkt, square_wkt.replace(",", ", 0 0,", 1), square_wkt]
    raster_df = rasterise_polygons(
        create_literal_df(spark, enumerate(polygons), "id int, wkt string").coalesce(1),
        "wkt",
        10.0,
        50.0,
    )
    spans = raster_df.toPandas().groupby("id")[["line", "start", "stop"]]
    assert (
        len(spans.get_group(1)) > 100_000
        and spans.get_group(0).values.tolist() == spans.get_group(2).values.tolist()
    )


def test_buffer_overlap_matches_point_sampling(spark):
    corners = {
        "west": (0, 0),
        "middle": (700, 300),
        "east": (1300, 900),
        "old": (700, 800),
        "far": (9000, 0),
    }
    shape_rows = [
        {
            "environmental_lot_key": lot,
            "geometry_wkt": f"POLYGON ({make_square_wkt(x, y, 400)})",
        }
        for lot, (x, y) in corners.items()
    ]
    outcomes = [
        ("west", 2022, 1),
        ("west", 2021, 1),
        ("east", 2020, 1),
        ("old", 2019, 1),
        ("middle", 2023, 1),
        ("far", 2022, 0),
    ]
    result_df = neighbors.buffer_overlap(
        create_literal_df(
            spark,
            [(lot, 2023) for lot in [*corners, "unmapped"]],
            "lot_key string, target_rainy_year int",
        ),
        create_literal_df(
            spark, outcomes, "lot_key string, target_rainy_year int, clean_target int"
        ),
        make_table_df(spark, "lot_shapes", shape_rows, shape_year=2018),
        spacing_m=4.0,
    )
    x, y = np.meshgrid(np.arange(0.5, 400), np.arange(0.5, 400))

    def estimate_overlap(lot):
        def axis_distance(coords, lower_bound):
            return np.maximum(
                0, np.maximum(lower_bound - coords, coords - lower_bound - 400)
            )

        infested_corners = [
            corners[infested_lot]
            for infested_lot in ("west", "east")
            if infested_lot != lot
        ]
        in_buffer = [
            np.hypot(
                axis_distance(x + corners[lot][0], east),
                axis_distance(y + corners[lot][1], north),
            )
            <= 500
            for east, north in infested_corners
        ]
        return np.any(in_buffer, axis=0).mean()

    assert 0.5 < estimate_overlap("middle") < 1 and estimate_overlap("west") == 0
    assert {row.lot_key: row.overlap_share for row in result_df.collect()} == approx(
        {**{lot: estimate_overlap(lot) for lot in corners}, "unmapped": None}, abs=0.01
    )


def shoelace_hectares(wkt: str) -> float:
    total_area = 0.0
    for ring in re.findall(r"\(([^()]+)\)", wkt):
        lon, lat = np.array([vertex.split() for vertex in ring.split(",")], float).T
        x = (lon - lon[0]) * math.cos(math.radians(lat[0]))
        y = lat - lat[0]
        total_area += abs(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2
    return total_area * METRES_PER_DEGREE**2 / 10_000


def test_buffer_overlap_uses_geometry_as_of_each_season(spark, data_dir):
    overlap_pdf = neighbors.infestation_buffer_overlap(spark, data_dir).toPandas()
    seasons_pdf = shapes.shape_asof_features(spark, data_dir).toPandas()
    joined_pdf = overlap_pdf.merge(
        seasons_pdf, on=["lot_key", "target_rainy_year"], validate="1:1"
    )
    assert len(overlap_pdf) == len(seasons_pdf) == len(joined_pdf)

    shapes_pdf = pd.read_parquet(Path(data_dir) / "lot_shapes.parquet").query(
        "geometry_valid == True"
    )
    matched_pdf = joined_pdf[joined_pdf["has_outline"]].merge(
        shapes_pdf,
        left_on=["lot_key", "spatial_shape_year"],
        right_on=["environmental_lot_key", "shape_year"],
    )
    assert len(matched_pdf) > 0.7 * len(overlap_pdf)
    assert (
        matched_pdf["overlap_share"].between(0, 1).all()
        and 0 < matched_pdf["overlap_share"].mean() < 1
    )
    relative_errors = (
        matched_pdf["outline_area_ha"]
        / matched_pdf["geometry_wkt"].map(shoelace_hectares)
        - 1
    )
    assert relative_errors.abs().quantile(0.9) < 0.02
