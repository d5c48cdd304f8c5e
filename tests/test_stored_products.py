"""Stored products under changed parameters, empty parameter sets and repeated keys."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.fixture_a import frames
from wildedge.functions import kernels, wkb
from wildedge.operators.geography import PLANAR_SRID
from wildedge.operators.polygons import DuplicateOutlineError
from wildedge.plans import jobs, store
from wildedge.plans.analysis import Analysis
from wildedge.plans.materialize import export_map_layers, materialize
from wildedge.sources.config import Config
from wildedge.streaming.refresh import refresh


@pytest.fixture
def tables(spark):
    when = F.lit("2010-01-01 00:00:00").cast("timestamp_ntz")
    return [df.withColumn("loaded_at", when) for df in frames(spark)]


def test_refresh_notices_changed_parameters(tables, scratch):
    assert dict(materialize(Analysis(*tables, Config(), srid=PLANAR_SRID), scratch).collect())["interface"] == 8
    strict = replace(Config(), interface_min_fuel_area=101.0)
    assert dict(refresh(Analysis(*tables, strict, srid=PLANAR_SRID), scratch).collect())["interface"] == 0


def test_parameters_without_fuel_codes_give_empty_products(spark, tables, scratch):
    a = Analysis(*tables, replace(Config(), fuel_cover_ids=()), srid=PLANAR_SRID)
    counts = dict(materialize(a, scratch).collect())
    assert counts["fuel"] == counts["interface"] == counts["interface1"] == 0 < counts["residential"]
    assert "edition" not in store.read_product(spark, scratch, "fuel").columns
    assert export_map_layers(a, scratch).count() == 0


def test_stored_products_belong_to_their_source(spark):
    assert len({jobs.default_target(spark, d, "products", "s2005", "default") for d in ("/a", "/a/", "/b")}) == 2


def test_lookups_notice_changed_parameters(spark, data_root, scratch):
    for name in ("cover_values", "polygon_geoms"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").where("edition = 's2005'").write.parquet(f"{scratch}/{name}.parquet")
    configs = spark.read.parquet(f"{data_root}/sf0.001/wui_config.parquet").where("config_name = 'default'")
    configs.write.parquet(f"{scratch}/wui_config.parquet")
    assert jobs.materialized_lookup(spark, scratch).count() > 0
    configs.withColumn("interface_min_fuel_area", F.lit(1e9)).write.mode("overwrite").parquet(f"{scratch}/wui_config.parquet")
    spark.catalog.refreshByPath(scratch)
    assert jobs.materialized_lookup(spark, scratch).count() == 0


def test_only_repeated_outlines_of_the_asked_kind_fail(tables):
    obs, polys = tables
    a = Analysis(obs, polys, Config(), srid=PLANAR_SRID)
    fuel_only = a.fuel.select("id_polygon").subtract(a.residential.select("id_polygon")).limit(1)
    again = polys.unionByName(polys.join(fuel_only, "id_polygon", "left_semi"))
    a = Analysis(obs, again, Config(), srid=PLANAR_SRID)
    assert a.residential_polygons().count() > 0
    with pytest.raises(DuplicateOutlineError):
        a.fuel_polygons()


def test_building_the_interface_does_not_run_the_join(spark, tables):
    a = Analysis(*tables, Config(), srid=PLANAR_SRID)
    spark.sparkContext.setJobGroup("build", "building only")
    a.interface()
    jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("build"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs_run <= 12  # the key check alone


def test_empty_last_part_has_no_area():
    square = np.array([0.0, 10, 10, 0, 0]), np.array([0.0, 0, 10, 10, 0])
    outline = wkb.encode(wkb.Outline(*square, np.array([5]), np.array([1, 0])))
    assert kernels.outline_measures(pa.array([outline]), PLANAR_SRID)["area_m2"].to_pylist() == [100.0]
