"""Exposure under other parameter sets, deliveries and fuel treatments, on the golden case."""

import pytest
from pyspark.sql import functions as F

from tests.fixture_a import frames
from wildedge.operators import interface as iface_ops, sweep
from wildedge.operators.geography import PLANAR_SRID
from wildedge.operators.polygons import DuplicateOutlineError
from wildedge.operators.spatial import exposure_pairs
from wildedge.plans.analysis import Analysis
from wildedge.sources.config import Config

CONFIGS = [
    Config(config_name="any_share", interface_min_fuel_area=0.0),
    Config(config_name="descending", exposure_distance1=100.0, exposure_distance3=10.0),
    Config(),
    Config(config_name="few_codes", fuel_cover_ids=(312,), residential_attr_ids=(21, 22), interface_min_fuel_area=50.0),
    Config(config_name="no_fuel", fuel_cover_ids=()),
    Config(config_name="no_threshold", interface_min_fuel_area=None),
]


def test_one_join_gives_the_classes_of_every_parameter_set(spark):
    obs, polys = frames(spark)
    members = sweep.memberships(obs, CONFIGS)
    classes = sweep.exposure_classes(members, polys, CONFIGS, PLANAR_SRID)
    found = {(r.config, r.id_polygon): r.prevalent_exposure for r in classes.collect()}
    analyses = [Analysis(obs, polys, cfg, srid=PLANAR_SRID) for cfg in CONFIGS]
    expected = {(i, r.id_polygon): r.prevalent_exposure
                for i, a in enumerate(analyses) if a.config.fuel_cover_ids for r in a.interface().collect()}
    assert found == expected and {i for i, _ in found} == {0, 1, 2, 3}

    rows = sweep.classes_side_by_side(members, polys, classes, CONFIGS).collect()
    assert {r.id_polygon for r in rows} == {r.id_polygon for r in analyses[0].residential_polygons().collect()}
    for r in rows:
        assert [c.config_name for c in r.classes] == [cfg.config_name for cfg in CONFIGS]
        assert [c.prevalent_exposure for c in r.classes] == [found.get((i, r.id_polygon)) for i in range(len(CONFIGS))]


def test_repeated_outline_under_any_parameter_set_fails(spark):
    obs, polys = frames(spark)
    polys = polys.unionByName(polys.where("id_polygon = 9"))
    with pytest.raises(DuplicateOutlineError):
        sweep.exposure_classes(sweep.memberships(obs, CONFIGS), polys, CONFIGS, PLANAR_SRID)


def test_clearing_a_fuel_polygon(spark):
    pairs = Analysis(*frames(spark), Config(), srid=PLANAR_SRID).pairs()
    got = {r.id_polygon: (r.n_freed, r.freed_ha, r.n_relieved, r.relieved_ha)
           for r in iface_ops.fuel_treatment_gain(pairs).collect()}
    assert got == {1: (3, 1.75, 1, 1.0), 7: (2, 0.9375, 0, 0.0), 10: (1, 0.125, 0, 0.0),
                   13: (0, 0.0, 0, 0.0), 17: (1, 0.75, 0, 0.0)}


def test_exposed_housing_by_fuel_code(spark):
    a = Analysis(*frames(spark), Config(), srid=PLANAR_SRID)
    got = {(r.category, r.tier): (r.n_polygons, r.ha)
           for r in iface_ops.exposure_by_fuel_category(a.fuel, a.pairs()).collect()}
    assert {k: v for k, v in got.items() if k[1] == 3} == {
        (312, 3): (4, 2.75), (313, 3): (1, 0.75), (316, 3): (3, 1.0625), (320, 3): (4, 2.75)}
    assert got[320, 1] == (1, 1.0) and got[312, 2] == (2, 1.5)


def test_classes_changed_by_a_delivery(spark):
    obs, polys = frames(spark)
    cfg = Config()
    before = Analysis(obs.where("id_polygon <> 1"), polys, cfg, srid=PLANAR_SRID).pairs()
    after = Analysis(obs, polys, cfg, srid=PLANAR_SRID).pairs()
    changed = iface_ops.changed_classes(before, after).collect()
    assert {(r.id_polygon, r.exposure_before, r.exposure_after) for r in changed} == {
        (2, 3, 1), (3, None, 2), (4, None, 3), (6, None, 3)}
    assert iface_ops.changed_classes(after, after).isEmpty()


def test_one_join_gives_the_classes_before_and_after_a_delivery(spark, monkeypatch):
    obs, polys = frames(spark)
    joins = []
    monkeypatch.setattr(sweep, "exposure_pairs", lambda *args: joins.append(1) or exposure_pairs(*args))

    def changed(late):
        early = ~F.col("id_polygon").isin(late)
        return {(r.id_polygon, r.exposure_before, r.exposure_after)
                for r in sweep.changed_by_deliveries(obs, polys, Config(), early, PLANAR_SRID).collect()}

    assert changed([1]) == {(2, 3, 1), (3, None, 2), (4, None, 3), (6, None, 3)}
    assert changed([-1]) == set() and len(joins) == 2
