"""Exposure pairs and meeting outlines where one polygon has very many neighbours."""

from pyspark.sql import functions as F

from tests.fixture_a import BOXES, PAIRS, box_outline, frames
from wildedge.functions import geodesy, wkb
from wildedge.operators import spatial
from wildedge.operators.geography import PLANAR_SRID
from wildedge.plans.analysis import Analysis
from wildedge.sources.config import Config


def test_many_neighbours_are_handled_in_bounded_rows(spark, monkeypatch):
    monkeypatch.setattr(spatial, "BUCKET_BYTES", 1000)
    forest = wkb.encode(box_outline((0, 0, 2000, 100)))
    near = [(i, wkb.encode(box_outline((10 * i, 105, 10 * i + 5, 110)))) for i in range(1, 150)]
    far = [(1000 + i, wkb.encode(box_outline((10 * i, 500, 10 * i + 5, 510)))) for i in range(20)]
    fuel = spark.createDataFrame([("e", 0, forest, 20.0)], "edition string, id_polygon bigint, geom binary, accum_fuel_ha double")
    houses = spark.createDataFrame([("e", *r, 1.0) for r in near + far],
                                   "edition string, id_polygon bigint, geom binary, accum_pop_ha double")
    boxes = [spatial.outline_boxes(df).withColumnRenamed("id_polygon", key) for df, key in ((fuel, "fuel_polygon"), (houses, "pop_polygon"))]
    grown = spatial.grow_boxes(boxes[0], 10.0, PLANAR_SRID)
    cands = spatial.grid_candidates(grown, boxes[1], "fuel_polygon", "pop_polygon", 300.0)
    rows = spatial.with_outlines(cands, fuel, houses)
    sizes = [r.n for r in rows.select(F.size("pops").alias("n")).collect()]
    assert sum(sizes) == len(near) and max(sizes) <= 1000 // len(near[0][1]) + 1
    pairs = spatial.exposure_pairs(fuel, houses, (1.0, 6.0, 10.0), PLANAR_SRID)
    found = {(r.tier, r.pop_polygon) for r in pairs.collect()}
    assert found == {(t, i) for t in (2, 3) for i, _ in near}


def test_outlines_that_share_a_point(spark):
    polygons = [(1, (0, 0, 10, 10)), (2, (10, 10, 20, 20)), (3, (10.5, 0, 20, 9)), (4, (2, 2, 4, 4)), (1, (30, 0, 40, 10)), (5, (35, 5, 50, 7))]
    rows = [("e", i, wkb.encode(box_outline(b))) for i, b in polygons] + [("e", 6, None), ("other", 7, wkb.encode(box_outline((0, 0, 9, 9))))]
    found = spatial.intersecting_pairs(spark.createDataFrame(rows, "edition string, id_polygon bigint, geom binary"), srid=PLANAR_SRID)
    assert sorted((r.id_a, r.id_b) for r in found.collect()) == [(1, 2), (1, 4), (1, 5)]


def test_pairs_in_degrees_across_a_zone_boundary(spark):
    """The golden boxes, laid around 6 degrees west, where two UTM zones meet."""
    (east,), (north,) = geodesy.utm_forward([-6.0], [38.0], 29)
    rows = []
    for i, (box, hole) in BOXES.items():
        o = box_outline(box, hole)
        lon, lat = geodesy.utm_inverse(o.xs + east, o.ys + north, 29)
        rows.append(("e1", i, wkb.encode(wkb.Outline(lon, lat, o.ring_sizes, o.part_sizes))))
    polygons = spark.createDataFrame(rows, "edition string, id_polygon bigint, geom binary")
    found = {(r.tier, r.fuel_polygon, r.pop_polygon) for r in Analysis(frames(spark)[0], polygons, Config()).pairs().collect()}
    # boxes 7 and 8 share a border, and so do 16's hole and 17
    assert found == {(t, *pair) for t, pairs in PAIRS.items() for pair in pairs}
