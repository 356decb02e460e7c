"""Tests for point-in-polygon matching of samples to lot boundaries."""

import math
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lotwatch.plans.explore.locations import locate_samples, sample_location_audit
from tests.support import make_samples_df, make_table_df

pytestmark = pytest.mark.usefixtures("side_by_side")


def make_square_wkt(west: float, south: float, side: float) -> str:
    vertices = [(0, 0), (side, 0), (side, side), (0, side), (0, 0)]
    return "(" + ", ".join(f"{west + x} {south + y}" for x, y in vertices) + ")"


def test_locate_samples_handles_holes_edges_overlaps_and_shape_years(spark):
    circle = ", ".join(
        f"{40 + 9 * math.cos(t)} {40 + 9 * math.sin(t)}"
        for t in np.linspace(0, 2 * math.pi, 3_000)
    )
    geometries = [
        *[
            (
                "ring",
                2019,
                f"POLYGON ({make_square_wkt(0, 0, 4)}, {make_square_wkt(1, 1, 2)})",
            )
        ]
        * 2,
        ("ring", 2022, "POLYGON EMPTY"),
        (
            "parts",
            2020,
            f"MULTIPOLYGON (({make_square_wkt(3.5, 0, 1)}), ({make_square_wkt(4.25, 0, 1)}), ({make_square_wkt(-9, -9, 0.001)}))",
        ),
        ("round", 2020, f"POLYGON (({circle}))"),
        ("later", 2030, f"POLYGON ({make_square_wkt(0, 0, 4)})"),
        ("metres", 2019, f"POLYGON ({make_square_wkt(0, 0, 400)})"),
        *(
            (lot, 2019, f"POLYGON ({make_square_wkt(0, 0, 4)})")
            for lot in ("nan-nan", None)
        ),
    ]
    cases = {
        ("ring", 2020, 0.5, 0.5): ("own_lot", 1, "ring", True),
        ("ring", 2020, 2.0, 2.0): ("outside", 0, None, True),
        ("ring", 2020, 2.0, 3 - 5e-10): ("own_lot", 1, "ring", True),
        ("ring", 2020, -5e-10, -5e-10): ("own_lot", 1, "ring", True),
        ("ring", 2020, 2.0, 4 + 3e-9): ("outside", 0, None, True),
        ("ring", 2020, 3.75, 0.5): ("own_lot", 2, "ring", True),
        ("ring", 2018, 0.5, 0.5): ("outside", 0, None, False),
        ("ring", 2023, 3.75, 0.5): ("other_lot", 1, "parts", False),
        (None, 2020, 3.75, 0.5): ("other_lot", 2, "parts", False),
        ("later", 2020, 4.4, 0.5): ("other_lot", 1, "parts", False),
        ("metres", 2020, -8.9995, -8.9995): ("other_lot", 1, "parts", False),
        ("round", 2020, 46.3, 46.3): ("own_lot", 1, "round", True),
        ("round", 2020, 46.4, 46.4): ("outside", 0, None, True),
        **{
            ("ring", 2020, lon, 0.5): ("unplaced", None, None, True)
            for lon in (None, math.nan, 180.5)
        },
    }
    samples_df = make_samples_df(
        spark,
        *(
            (lot, f"{year}-06-01", 0.0, {"longitude": lon, "latitude": lat})
            for lot, year, lon, lat in cases
        ),
    )
    shapes = [
        dict(zip(("environmental_lot_key", "shape_year", "geometry_wkt"), row))
        for row in geometries
    ]
    actual = {
        row.record_id: row[2:]
        for row in locate_samples(
            samples_df, make_table_df(spark, "lot_shapes", shapes)
        ).collect()
    }
    assert actual == {
        f"sample-{i}": expected for i, expected in enumerate(cases.values())
    }
    unmatched_df = locate_samples(samples_df, make_table_df(spark, "lot_shapes", []))
    assert {row.status for row in unmatched_df.collect()} == {"outside", "unplaced"}


def parse_rings(polygon_wkt: str) -> list[np.ndarray]:
    rings = re.findall(r"\(([^()]+)", polygon_wkt)
    return [
        np.array([vertex.split() for vertex in ring.split(",")], float)
        for ring in rings
    ]


def contains_points(
    polygons: list[list[np.ndarray]], lon: np.ndarray, lat: np.ndarray
) -> np.ndarray:
    is_contained = np.zeros(len(lon), bool)
    for rings in polygons:
        odd_crossings = np.zeros(len(lon), bool)
        for (x0, y0), (x1, y1) in (
            edge
            for ring in rings
            for edge in zip(ring, ring[1:])
            if any(edge[0] != edge[1])
        ):
            t = (
                ((lon - x0) * (x1 - x0) + (lat - y0) * (y1 - y0))
                / math.hypot(x1 - x0, y1 - y0) ** 2
            ).clip(0, 1)
            is_contained |= (
                np.hypot(lon - x0 - t * (x1 - x0), lat - y0 - t * (y1 - y0)) <= 1e-9
            )
            if y0 != y1:
                odd_crossings ^= ((y0 > lat) != (y1 > lat)) & (
                    lon > x0 + (x1 - x0) * (lat - y0) / (y1 - y0)
                )
        is_contained |= odd_crossings
    return is_contained


def test_sample_location_audit_matches_brute_force(spark, data_dir):
    samples = pq.read_table(Path(data_dir) / "field_samples.parquet").to_pandas()
    lon = samples["longitude"].to_numpy()
    lat = samples["latitude"].to_numpy()
    year = np.array([date.year if date else -1 for date in samples["fecha"]])
    is_valid = (year > 0) & (np.abs(lon) <= 180) & (np.abs(lat) <= 90)
    shapes = defaultdict(dict)
    containing_lots = defaultdict(set)
    has_shape = np.zeros(len(samples), bool)
    for row in pq.read_table(Path(data_dir) / "lot_shapes.parquet").to_pylist():
        shapes[row["environmental_lot_key"]][row["shape_year"]] = row["geometry_wkt"]
    for lot in shapes.keys() - {None, "nan-nan"}:
        for start, wkt in shapes[lot].items():
            polygons = [parse_rings(part) for part in wkt.split(")),")]
            if polygons[0] and np.abs(polygons[0][0]).max() <= 180:
                is_effective = (start <= year) & (
                    year < min((y for y in shapes[lot] if y > start), default=9999)
                )
                has_shape |= (
                    is_effective & (samples["environmental_lot_key"] == lot).to_numpy()
                )
                candidates = np.flatnonzero(is_effective & is_valid)
                for i in candidates[
                    contains_points(polygons, lon[candidates], lat[candidates])
                ]:
                    containing_lots[i].add(lot)

    actual = {
        row.record_id: row for row in sample_location_audit(spark, data_dir).collect()
    }
    assert (
        len(actual) == len(samples)
        and len({row.status for row in actual.values()}) == 4
    )
    for i, (record_id, lot) in enumerate(
        zip(samples["record_id"], samples["environmental_lot_key"])
    ):
        matched_lot = (
            lot if lot in containing_lots[i] else min(containing_lots[i], default=None)
        )
        assert actual[record_id][3:] == (
            len(containing_lots[i]) if is_valid[i] else None,
            matched_lot,
            has_shape[i],
        )
