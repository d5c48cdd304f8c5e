"""The whole interface chain in planar mode on the golden case."""

import pytest

from tests.fixture_a import INTERFACE, PAIRS, frames
from wildedge.operators import cover, polygons as poly_ops
from wildedge.operators.geography import PLANAR_SRID
from wildedge.plans.analysis import Analysis
from wildedge.sources.config import Config


@pytest.fixture(scope="module")
def golden(spark):
    obs, polys = frames(spark)
    return Analysis(obs, polys, Config(), srid=PLANAR_SRID)


def test_product_sizes(golden):
    assert golden.fuel.count() == 10
    assert golden.residential.count() == 14
    assert golden.fuel_polygons().count() == 7
    assert golden.residential_polygons().count() == 11


def test_pairs_per_tier(golden):
    rows = golden.pairs().collect()
    for t in (1, 2, 3):
        assert {(r.fuel_polygon, r.pop_polygon) for r in rows if r.tier == t} == PAIRS[t]


def test_interface_table(golden):
    rows = {r.id_polygon: r for r in golden.interface().collect()}
    assert set(rows) == set(INTERFACE)
    for i, (cls, q, ha, card, fha, selfx) in INTERFACE.items():
        r = rows[i]
        assert r.prevalent_exposure == cls
        assert abs(r.isoperimetric_quotient - q) < 1e-6
        assert r.exposed_ha == ha
        assert (r.exposure1_cardinality, r.exposure2_cardinality, r.exposure3_cardinality) == card
        assert (r.exposure1_fuel_ha, r.exposure2_fuel_ha, r.exposure3_fuel_ha) == fha
        assert r.selfexposed == selfx


def test_descending_distances_make_every_polygon_class_one(spark):
    obs, polys = frames(spark)
    cfg = Config(config_name="descending", exposure_distance1=100.0, exposure_distance3=10.0)
    rows = Analysis(obs, polys, cfg, srid=PLANAR_SRID).interface().collect()
    assert rows and all(r.prevalent_exposure == 1 for r in rows)


def test_zero_distance_pairs_touching_polygons_only(spark):
    obs, polys = frames(spark)
    cfg = Config(exposure_distance1=0.0)
    rows = Analysis(obs, polys, cfg, srid=PLANAR_SRID).pairs().where("tier = 1").collect()
    assert {(r.fuel_polygon, r.pop_polygon) for r in rows} == {(7, 7), (7, 8), (17, 16)}


def test_repeated_outline_of_any_fuel_polygon_fails(spark):
    obs, polys = frames(spark)
    # polygon 9 is fuel but below the interface threshold; repeat its outline
    polys = polys.unionByName(polys.where("id_polygon = 9"))
    a = Analysis(obs, polys, Config(), srid=PLANAR_SRID)
    with pytest.raises(poly_ops.DuplicateOutlineError):
        a.dense_fuel_polygons()
    dups = poly_ops.duplicate_keys(a.fuel, a.residential, a.polygons).collect()
    assert {(r.id_polygon, r.product) for r in dups} == {(9, "fuel_polygons"), (9, "residential_polygons")}


def test_cover_totals_count_repeats(spark):
    obs, polys = frames(spark)
    obs = obs.unionByName(obs.where("id_polygon = 1 AND id_coberturas = 312"))
    cfg = Config()
    tot = {(r.id_polygon, r.cover): r for r in
           cover.cover_totals(cover.fuel(obs, cfg), cover.residential(obs, cfg)).collect()}
    assert tot[(1, "fuel")].accum_rel_area == 130.0 and tot[(1, "fuel")].n_rows == 3
