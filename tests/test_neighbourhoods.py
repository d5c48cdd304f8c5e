"""Patches, distances, grid shares, outline choice and stored lookups on the golden case."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.fixture_a import BOXES, PAIRS, box_outline, frames
from wildedge.functions import planar, wkb
from wildedge.operators import density
from wildedge.operators.geography import PLANAR_SRID
from wildedge.operators.nearest import nearest_fuel
from wildedge.operators.patches import patch_members, patch_summary
from wildedge.plans.analysis import Analysis
from wildedge.plans.materialize import lookup_batch, lookup_pairs, materialize
from wildedge.sources.config import Config


def test_close_fuel_polygons_form_one_patch(spark):
    a = Analysis(*frames(spark), replace(Config(), exposure_distance1=160.0), srid=PLANAR_SRID)
    members = patch_members(a.dense_fuel_polygons(), 160.0, PLANAR_SRID)
    got = {r.patch_id: (r.n_polygons, r.fuel_ha, r.n_exposed, r.exposed_ha)
           for r in patch_summary(members, a.pairs()).collect()}
    assert got == {1: (2, 1.75, 5, 3.75), 7: (1, 0.75, 2, 0.9375), 10: (1, 16.0, 2, 0.1875), 17: (1, 0.25, 1, 0.75)}


def test_nearest_fuel_at_any_distance(spark):
    a = Analysis(*frames(spark), Config(), srid=PLANAR_SRID)
    rows = nearest_fuel(a.dense_fuel_polygons(), a.residential_polygons(), PLANAR_SRID).collect()
    got = {r.id_polygon: (r.fuel_polygon, r.distance_m) for r in rows}
    expected = {2: (1, 5), 3: (1, 20), 4: (1, 60), 5: (1, 150), 6: (1, np.hypot(28, 7)), 7: (7, 0), 8: (7, 0),
                9: (7, 900), 11: (10, 140), 12: (10, 20), 16: (17, 0)}
    assert got.keys() == expected.keys()
    for polygon, (fuel, metres) in expected.items():
        assert got[polygon] == (fuel, pytest.approx(metres, abs=1e-6))


def test_distance_of_outlines_with_many_edges():
    angle = np.linspace(0, 2 * np.pi, 3001)
    ring = np.cos(angle) * (100 + np.sin(40 * angle)), np.sin(angle) * (100 + np.sin(40 * angle))
    a, b = (planar.shape(wkb.Outline(ring[0] + x, ring[1] + y, np.array([3001]), np.array([1]))) for x, y in ((0, 0), (190, 110)))
    every = min(np.sqrt(planar._point_seg_d2(p.ax[:, None], p.ay[:, None], q.ax, q.ay, q.bx, q.by).min())
                for p, q in ((a, b), (b, a)))
    assert planar.distance(a, b) == pytest.approx(every, abs=1e-9) and every > 1


def test_areas_in_grid_cells():
    covered = {c: a for c, a in density.cell_areas(box_outline(BOXES[2][0]), 100.0).items() if a > 0}
    assert covered == {(1, 0): pytest.approx(9500), (2, 0): pytest.approx(500)}
    found = density.cell_areas(box_outline(*BOXES[10]), 70.0)
    assert sum(found.values()) == pytest.approx(500 * 500 - 300 * 300)
    assert found[44, 2] == pytest.approx(20 * 70) and found[45, 2] == pytest.approx(0)


def test_many_outlines_are_laid_over_the_grid_together(monkeypatch):
    monkeypatch.setattr(density, "cell_areas", None)
    corners = np.random.default_rng(3).uniform(-30, 30, (60, 2))
    boxes = [(x, y, x + 17, y + 9) for x, y in corners]
    geoms = [wkb.encode(box_outline(b, (b[0] + 1, b[1] + 1, b[0] + 12, b[1] + 4))) for b in boxes]
    found = density.shares(pa.array([None, b"broken", *geoms]), 10.0)
    want = {}
    for i, (x, y, x2, y2) in enumerate(boxes, start=2):
        for c in range(-4, 6):
            for r in range(-4, 6):
                full, hole = (max(0, min(b[2], 10 * c + 10) - max(b[0], 10 * c)) * max(0, min(b[3], 10 * r + 10) - max(b[1], 10 * r))
                              for b in ((x, y, x2, y2), (x + 1, y + 1, x + 12, y + 4)))
                if full - hole > 1e-6:
                    want[i, c, r] = pytest.approx((full - hole) / (17 * 9 - 11 * 3))
    assert dict(zip(zip(*(c.tolist() for c in found[:3])), found[3].tolist())) == want


def test_grid_adds_up_to_all_housing(spark):
    a = Analysis(*frames(spark), Config(), srid=PLANAR_SRID)
    total = density.exposure_grid(a.residential_polygons(), a.pairs(), 30.0).agg(F.sum("housing_ha"), F.sum("exposed_ha")).first()
    assert total[0] == pytest.approx(a.residential_polygons().agg(F.sum("accum_pop_ha")).first()[0])
    assert total[1] == pytest.approx(a.interface().agg(F.sum("exposed_ha")).first()[0])


def test_lookups_on_stored_products(spark, scratch):
    when = F.lit("2010-01-01 00:00:00").cast("timestamp_ntz")
    materialize(Analysis(*(df.withColumn("loaded_at", when) for df in frames(spark)), Config(), srid=PLANAR_SRID), scratch)
    answers = lookup_batch(spark, scratch, [("exposed_ha", 0.5, 0.75), ("id_polygon", 2, 3), ("exposed_ha", 0.75, 0.75)])
    assert {(r.request, r.column_name, r.id_polygon) for r in answers.collect()} == {
        (1, "exposed_ha", 3), (1, "exposed_ha", 8), (1, "exposed_ha", 16), (2, "id_polygon", 2), (2, "id_polygon", 3),
        (3, "exposed_ha", 8), (3, "exposed_ha", 16)}
    assert lookup_batch(spark, scratch, []).count() == 0
    with pytest.raises(ValueError):
        lookup_batch(spark, scratch, [("selfexposed", 0, 1)])
    ids = spark.createDataFrame([(2,), (2,), (99,)], "id_polygon bigint")
    found = {(r.tier, r.fuel_polygon, r.pop_polygon) for r in lookup_pairs(spark, scratch, "pop_polygon", ids).collect()}
    assert found == {(t, *pair) for t, pairs in PAIRS.items() for pair in pairs if pair[1] == 2}
