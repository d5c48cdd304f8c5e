"""Zones as single outlines: areas, holes, and outlines judged in several runs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.union_area import union_area
from wildedge.functions import geodesy, planar, wkb
from wildedge.functions.zone_area import _nearest_pieces, rims, zone_area
from wildedge.operators import zones


def outline(*rings):
    rings = [np.array([*ring, ring[0]], float) for ring in rings]
    xy = np.concatenate(rings)
    return wkb.Outline(xy[:, 0], xy[:, 1], np.array([len(r) for r in rings]), np.array([len(rings)]))


SQUARE = outline([(0, 0), (50, 0), (50, 50), (0, 50)])
CLEARING = outline([(0, 0), (90, 0), (90, 90), (0, 90)], [(10, 10), (10, 80), (80, 80), (80, 10)])
HOOK = outline([(0, 0), (60, 0), (60, 60), (35, 60), (35, 20), (25, 20), (25, 60), (0, 60)])
WAVE = outline([(i, 8 * np.sin(i / 3)) for i in range(120)] + [(119, -60), (0, -60)])


def test_zones_are_one_region(spark, monkeypatch):
    monkeypatch.setattr(zones, "RUN_BYTES", 500)
    shapes = {1: SQUARE, 2: CLEARING, 3: HOOK, 4: WAVE}
    rows = [("e", i, wkb.encode(o)) for i, o in shapes.items()] + [("e", 8, None), ("e", 9, b"unreadable")]
    frame = spark.createDataFrame(rows, "edition string, id_polygon long, geom binary")
    distances = (0.0, 4.0, 20.0)
    got = {(r["id_polygon"], r["tier"]): r for r in zones.zone_outlines(frame, distances, srid=0).collect()}
    areas = {(r["id_polygon"], r["tier"]): r["zone_area"] for r in zones.zone_areas(frame, distances, srid=0).collect()}
    assert set(got) == set(areas) == {(i, t) for i in (1, 2, 3, 4, 8, 9) for t in (1, 2, 3)}
    assert all(got[i, t]["geom"] is None and areas[i, t] is None for i in (8, 9) for t in (1, 2, 3))
    for i, o in shapes.items():
        for t, d in enumerate(distances, start=1):
            want = union_area(zones.zone_region(planar.shape(o), d))
            region = planar.shape(wkb.try_decode(got[i, t]["geom"]))
            drawn = sum(planar.signed_area(x, y) for x, y in region.rings)
            assert [drawn, areas[i, t], got[i, t]["zone_area"]] == pytest.approx([want] * 3, rel=1e-6)
    holes = {t: len(planar.shape(wkb.try_decode(got[2, t]["geom"])).rings) - 1 for t in (1, 2, 3)}
    assert holes == {1: 1, 2: 1, 3: 1}


def test_plane_and_back():
    x, y = np.array([2.2e5, 5e5, 7.8e5]), np.array([4.1e6, 4.6e6, 0.0])
    lon, lat = geodesy.utm_inverse(x, y, 30)
    assert np.allclose(geodesy.utm_forward(lon, lat, 30), (x, y), atol=1e-5)


def test_zones_drawn_together_and_alone():
    shapes = [planar.shape(o) for o in (SQUARE, CLEARING, HOOK, WAVE)]
    for d in (0.0, 4.0, 20.0):
        of, x0, y0, x1, y1 = rims(shapes, d)
        together = np.bincount(of, (x0 * y1 - x1 * y0) / 2)
        assert together == pytest.approx([union_area(zones.zone_region(s, d)) for s in shapes], rel=1e-6)
        assert together == pytest.approx([zone_area(s, d) for s in shapes], rel=1e-9)


def test_large_outlines_give_the_same_zones(spark, monkeypatch):
    shapes = [SQUARE, CLEARING, HOOK]
    frame = spark.createDataFrame([("e", i, wkb.encode(o)) for i, o in enumerate(shapes)], "edition string, id_polygon long, geom binary")

    def drawn():
        rows = zones.zone_outlines(frame, (0.0, 4.0, 20.0), srid=0).orderBy("id_polygon", "tier").collect()
        regions = [planar.shape(wkb.try_decode(r["geom"])) for r in rows]
        return [(len(s.rings), r["zone_area"], sum(planar.signed_area(*ring) for ring in s.rings)) for r, s in zip(rows, regions)]

    small = drawn()
    monkeypatch.setattr(zones, "SMALL_BYTES", 0)
    assert len(small) == 9 and np.allclose(small, drawn(), rtol=1e-9)


def test_small_zones_are_drawn_in_several_tasks(spark):
    frame = spark.createDataFrame([("e", i, wkb.encode(SQUARE)) for i in range(64)], "edition string, id_polygon long, geom binary")
    joined = frame.join(frame.select("edition", "id_polygon").hint("merge"), ["edition", "id_polygon"])  # dealt by its keys
    drawn = zones.small_zones(joined, (0.0, 4.0, 20.0), srid=0, areas_only=True)
    assert drawn.select(F.spark_partition_id()).distinct().count() > 1


def test_nearest_pieces_come_from_the_nearest_parts():
    rng = np.random.default_rng(1)
    low, source = rng.uniform(0, 100, (300, 2)), np.column_stack([rng.uniform(0, 100, (500, 2)), rng.uniform(0, 0.2, 500)])
    boxes = np.column_stack([low, low + 0.1])
    gap = np.hypot(*((low + 0.05)[:, None] - source[:, :2]).T).T - source[:, 2]
    found = np.full(len(boxes), np.inf)
    for e, p in _nearest_pieces(boxes, source, 8):
        np.minimum.at(found, e, gap[e, p])
    assert np.allclose(found, gap.min(axis=1))
