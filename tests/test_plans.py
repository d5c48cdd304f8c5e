"""Plan shape: the spatial join is equi-joined on cells, scans are pruned."""

from tests.fixture_a import frames
from wildedge.operators.geography import PLANAR_SRID
from wildedge.operators.interface import fuel_treatment_gain
from wildedge.plans import jobs
from wildedge.plans.analysis import Analysis
from wildedge.sources.config import Config
from wildedge.sources.tables import read_observations, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_join_has_no_nested_loop(spark):
    obs, polys = frames(spark)
    plan = _plan(Analysis(obs, polys, Config(), srid=PLANAR_SRID).pairs())
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_edition_filter_and_columns_reach_the_scan(spark, data_root):
    src = table_path(f"{data_root}/sf0.001", "cover_values")
    df = read_observations(spark, src, "s2005").select("id_polygon")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(edition), EqualTo(edition,s2005)]" in plan
    assert "loaded_at" not in plan


def _reads(df, table) -> bool:
    return any(f"/{table}.parquet" in f for f in df.inputFiles())


def test_observations_are_summed_once_for_the_interface(spark, data_root):
    found = jobs.interface(spark, f"{data_root}/sf0.001")
    assert _reads(found, "polygon_geoms") and not _reads(found, "cover_values")


def test_observations_are_summed_once_for_all_parameter_sets(spark, data_root):
    found = jobs.interface_change_by_config(spark, f"{data_root}/sf0.001")
    assert _reads(found, "polygon_geoms") and not _reads(found, "cover_values")


def test_treatment_gain_reads_the_pairs_once(spark, scratch):
    schema = "edition string, tier int, fuel_polygon bigint, pop_polygon bigint, accum_fuel_ha double, accum_pop_ha double"
    spark.createDataFrame([("s2005", 1, 1, 2, 1.0, 1.0)], schema).write.parquet(f"{scratch}/pairs")
    assert _plan(fuel_treatment_gain(spark.read.parquet(f"{scratch}/pairs"))).count("FileScan") == 1
