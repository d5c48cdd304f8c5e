"""Stored products: manifest, atomic rerun, lookups and refresh."""

from pyspark.sql import functions as F

from tests.fixture_a import frames
from wildedge.operators.geography import PLANAR_SRID
from wildedge.plans import store
from wildedge.plans.analysis import Analysis
from wildedge.plans.materialize import lookup, materialize
from wildedge.sources.config import Config
from wildedge.streaming.refresh import refresh


def _with_times(df, ts):
    return df.withColumn("loaded_at", F.lit(ts).cast("timestamp_ntz"))


def test_materialize_rerun_and_lookup(spark, scratch):
    obs, polys = frames(spark)
    a = Analysis(_with_times(obs, "2010-01-01 00:00:00"), _with_times(polys, "2010-01-01 00:00:00"),
                 Config(), srid=PLANAR_SRID)
    first = dict(materialize(a, scratch).collect())
    assert first["interface"] == 8 and first["config"] == 1
    assert first["intermix"] == 7 and first["intermix_polygons"] == 2
    assert first["interface1"] == 4 and first["interface3"] == 9
    again = dict(materialize(a, scratch).collect())
    assert again == first
    got = {r.id_polygon for r in lookup(spark, scratch, "exposed_ha", 0.5, 1.0).collect()}
    assert got == {2, 3, 4, 8, 16}


def test_refresh_equals_rebuild(spark, scratch):
    obs, polys = frames(spark)
    early = _with_times(obs.where("id_polygon <> 13"), "2010-01-01 00:00:00")
    late = _with_times(obs.where("id_polygon = 13"), "2015-01-01 00:00:00")
    polys = _with_times(polys, "2010-01-01 00:00:00")
    cfg = Config()
    materialize(Analysis(early, polys, cfg, srid=PLANAR_SRID), scratch)
    before = store.latest_commit(spark, scratch)["run_id"]
    out = dict(refresh(Analysis(early.unionByName(late), polys, cfg, srid=PLANAR_SRID), scratch).collect())
    assert store.latest_commit(spark, scratch)["run_id"] != before
    iface = {r.id_polygon: r.exposure3_cardinality
             for r in store.read_product(spark, scratch, "interface").collect()}
    assert iface[2] == 2 and out["interface3"] == 9
    unchanged = refresh(Analysis(early.unionByName(late), polys, cfg, srid=PLANAR_SRID), scratch)
    assert dict(unchanged.collect()) == out
