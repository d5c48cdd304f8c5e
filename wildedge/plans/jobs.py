"""Jobs over a folder of Parquet tables, one per analysis product or report.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the
standard defaults (edition ``s2005``, parameter set ``default``), reads
``cover_values``, ``polygon_geoms`` and ``wui_config`` from ``data_dir``, and
returns a DataFrame. Single-edition jobs drop the ``edition`` key from their
result; all-edition jobs keep it.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wildedge.functions import planar, wkb
from wildedge.operators import cover, geography, interface as iface_ops
from wildedge.operators import density, faults, intermix as mix_ops, nearest, polygons as poly_ops, sweep
from wildedge.operators.patches import patch_members, patch_summary
from wildedge.operators.resolve import resolve_outlines
from wildedge.operators.spatial import intersecting_pairs, outline_boxes
from wildedge.operators.zones import zone_areas, zone_outlines
from wildedge.plans.analysis import (
    CONFIGS, OBSERVATIONS, POLYGONS, Analysis, editions_present, editions_with_duplicates)
from wildedge.sources.config import Config, load_config, read_config_table, validate_configs
from wildedge.sources.tables import (
    read_observations, read_polygons, select_edition, table_path)
from wildedge.storage import stored

log = logging.getLogger("wildedge")

DEFAULT_EDITION = "s2005"
DEFAULT_CONFIG = "default"
ALL_EDITIONS = ("s2005", "s2011", "s2014")


def _one(df: DataFrame) -> DataFrame:
    return df.drop("edition")


def _obs(spark, data_dir, edition, with_loaded_at=False):
    return read_observations(spark, table_path(data_dir, OBSERVATIONS), edition, with_loaded_at)


def _polys(spark, data_dir, edition, with_loaded_at=False):
    return read_polygons(spark, table_path(data_dir, POLYGONS), edition, with_loaded_at)


# scans and parameters ---------------------------------------------------------

def observations_scan(spark: SparkSession, data_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """One edition's observations with their declared types, rows unaltered."""
    return _one(_obs(spark, data_dir, edition))


def polygons_scan(spark: SparkSession, data_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """One edition's polygon keys and outline bytes as stored."""
    return _one(_polys(spark, data_dir, edition))


def edition_select(spark: SparkSession, data_dir: str,
                   editions: Sequence[str] = ALL_EDITIONS) -> DataFrame:
    """The first listed edition that has rows in both tables, as a one-row table."""
    name = select_edition(_obs(spark, data_dir, None), _polys(spark, data_dir, None), editions)
    return spark.createDataFrame([(name,)], "edition string")


def config_load(spark: SparkSession, data_dir: str, config_name: str = DEFAULT_CONFIG) -> DataFrame:
    """The validated parameter row, unchanged; fails on a missing or invalid set."""
    load_config(spark, table_path(data_dir, CONFIGS), config_name)
    return read_config_table(spark, table_path(data_dir, CONFIGS)) \
        .where(F.col("config_name") == F.lit(config_name))


# cover ------------------------------------------------------------------------

def fuel(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Fuel observations of one edition."""
    return _one(Analysis.from_tables(spark, data_dir, edition, config_name).fuel)


def residential(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Housing observations of one edition, with the housing code as category."""
    return _one(Analysis.from_tables(spark, data_dir, edition, config_name).residential)


def cover_totals(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Fuel and housing totals per polygon and cover."""
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    return _one(cover.cover_totals(a.fuel, a.residential))


def cover_category_totals(spark, data_dir, edition=DEFAULT_EDITION,
                          config_name=DEFAULT_CONFIG) -> DataFrame:
    """Totals per land-cover code, marking the fuel codes."""
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    return _one(cover.cover_category_totals(a.observations, a.config))


def unparsed_attributes(spark, data_dir, edition=DEFAULT_EDITION) -> DataFrame:
    """Attribute texts the housing test cannot read, with their row counts."""
    return _one(cover.unparsed_attributes(_obs(spark, data_dir, edition)))


def repeated_observations(spark, data_dir, edition=DEFAULT_EDITION) -> DataFrame:
    """Observations delivered more than once, with copies and deliveries."""
    return _one(cover.repeated_observations(_obs(spark, data_dir, edition, with_loaded_at=True)))


# intermix ---------------------------------------------------------------------

def intermix(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Housing x fuel observation pairs of every intermix polygon."""
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    return _one(mix_ops.intermix(a.residential, a.fuel, a.config, a.qualifying))


def intermix_polygons(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Intermix polygons with totals and outline, one row per outline row."""
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    return _one(mix_ops.intermix_polygons(a.residential, a.fuel, a.polygons, a.config, a.qualifying))


def intermix_by_edition(spark, data_dir, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Intermix polygons of every edition in one job, editions kept apart."""
    a = Analysis.from_tables(spark, data_dir, None, config_name)
    return a.qualifying


def intermix_summary(spark, data_dir, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Per edition: intermix polygons and their housing and fuel hectares."""
    return mix_ops.intermix_summary(intermix_by_edition(spark, data_dir, config_name))


def intermix_category_mix(spark, data_dir, edition=DEFAULT_EDITION,
                          config_name=DEFAULT_CONFIG) -> DataFrame:
    """Which housing types mix with which fuel types in intermix polygons."""
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    return _one(mix_ops.intermix_category_mix(
        mix_ops.intermix(a.residential, a.fuel, a.config, a.qualifying)))


# polygon products -------------------------------------------------------------

def fuel_polygons(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Polygons with any fuel, with totals and outline; fails on repeated outlines."""
    return _one(Analysis.from_tables(spark, data_dir, edition, config_name).fuel_polygons())


def residential_polygons(spark, data_dir, edition=DEFAULT_EDITION,
                         config_name=DEFAULT_CONFIG) -> DataFrame:
    """Polygons with any housing, with totals and outline; fails on repeated outlines."""
    return _one(Analysis.from_tables(spark, data_dir, edition, config_name).residential_polygons())


def dense_fuel_polygons(spark, data_dir, edition=DEFAULT_EDITION,
                        config_name=DEFAULT_CONFIG) -> DataFrame:
    """Fuel polygons dense enough to expose nearby housing."""
    return _one(Analysis.from_tables(spark, data_dir, edition, config_name).dense_fuel_polygons())


def duplicate_keys(spark, data_dir, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Key violations of every edition that would make a build fail."""
    a = Analysis.from_tables(spark, data_dir, None, config_name)
    return poly_ops.duplicate_keys(a.fuel, a.residential, a.polygons)


def orphan_observations(spark, data_dir, edition=DEFAULT_EDITION,
                        config_name=DEFAULT_CONFIG) -> DataFrame:
    """Polygons whose fuel or housing rows have no outline row."""
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    return _one(poly_ops.orphan_observations(a.fuel, a.residential, a.polygons))


def edition_inventory(spark, data_dir) -> DataFrame:
    """Deliveries per edition: rows, polygons, missing outlines, repeated keys."""
    return poly_ops.edition_inventory(_obs(spark, data_dir, None), _polys(spark, data_dir, None))


# geography --------------------------------------------------------------------

def geography_table(spark, data_dir, edition=DEFAULT_EDITION) -> DataFrame:
    """Parts, rings, vertices and bounds of every outline row."""
    return _one(geography.to_geography(_polys(spark, data_dir, edition)))


def zone_srid(spark, data_dir, edition=DEFAULT_EDITION, srid: int = 4258) -> DataFrame:
    """Decoded outlines relabelled to another reference system, coordinates untouched."""
    g = geography.with_srid(geography.to_geography(_polys(spark, data_dir, edition)), srid)
    return g.select("id_polygon", "n_vertices", "xmin", "ymin", "xmax", "ymax", "srid")


def polygon_area(spark, data_dir, edition=DEFAULT_EDITION) -> DataFrame:
    """Ellipsoidal area of every outline row."""
    return geography.measures(_polys(spark, data_dir, edition)).select("id_polygon", "area_m2")


def polygon_perimeter(spark, data_dir, edition=DEFAULT_EDITION) -> DataFrame:
    """Geodesic boundary length of every outline row."""
    return geography.measures(_polys(spark, data_dir, edition)).select("id_polygon", "perimeter_m")


def isoperimetric_quotient(spark, data_dir, edition=DEFAULT_EDITION) -> DataFrame:
    """Compactness 4 pi A / P^2 of every outline row."""
    m = geography.isoperimetric_quotient(geography.measures(_polys(spark, data_dir, edition)))
    return m.select("id_polygon", "quotient")


def polygon_validation(spark, data_dir, edition=DEFAULT_EDITION, quarantine: str | None = None) -> DataFrame:
    """Outline rows that cannot serve as polygons, with the first reason.

    The failing rows are written as a quarantine table (Parquet) at
    ``quarantine``, by default a new folder under the shared checkpoint
    folder, and returned as read back from it.
    """
    from wildedge.plans.store import new_run_id
    bad = geography.polygon_validation(_polys(spark, data_dir, edition))
    target = quarantine or f"{default_target(spark, data_dir, 'quarantine', edition, 'outlines')}/{new_run_id()}"
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).drop("edition")


def crossing_outlines(spark, data_dir, edition=DEFAULT_EDITION) -> DataFrame:
    """Points where an outline's rings cross or overlap, and rings in the wrong place."""
    return _one(faults.crossing_outlines(_polys(spark, data_dir, edition)))


def area_consistency(spark, data_dir, edition=DEFAULT_EDITION) -> DataFrame:
    """Surveyed hectares and shares against the area of the outline."""
    obs = _obs(spark, data_dir, edition).groupBy("edition", "id_polygon").agg(
        F.sum("superf_ha").alias("obs_ha"), F.sum("superf_por").alias("share_sum"))
    m = geography.measures(_polys(spark, data_dir, edition).join(
        obs.select("edition", "id_polygon"), ["edition", "id_polygon"], "left_semi"))
    out = m.join(obs, ["edition", "id_polygon"]).withColumn("outline_ha", F.col("area_m2") / 1e4)
    ratio = F.when(F.col("outline_ha") != 0, F.col("obs_ha") / F.col("outline_ha"))
    return out.select("id_polygon", "obs_ha", "share_sum", "outline_ha", ratio.alias("ratio"))


def spatial_join(spark, data_dir, edition=DEFAULT_EDITION) -> DataFrame:
    """Pairs of distinct polygons of an edition whose outlines share a point."""
    return _one(intersecting_pairs(_polys(spark, data_dir, edition)))


def buffer_zones(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Area of each fuel polygon's zone at each tier distance, in its UTM plane."""
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    return _one(zone_areas(a.fuel_polygons(), a.config.distances))


def aoi_lookup(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG,
               lon_min: float = -6.02, lat_min: float = 37.98,
               lon_max: float = -5.98, lat_max: float = 38.02) -> DataFrame:
    """Polygons meeting a box, with their fuel, housing and exposure status."""
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    inside = polygons_in_box(a.polygons, (lon_min, lat_min, lon_max, lat_max))
    keys = ["edition", "id_polygon"]
    fuel_ids = a.dense_fuel_polygons().select(*keys).withColumn("is_fuel", F.lit(True))
    res_ids = a.residential_polygons().select(*keys).withColumn("is_residential", F.lit(True))
    inside = stored(inside, "polygons-in-box")
    housing = a.residential_polygons().join(inside, keys, "left_semi")
    cls = iface_ops.prevalent_exposure(iface_ops.exposure_profile(a.pairs(housing)))
    out = (inside.join(fuel_ids, keys, "left").join(res_ids, keys, "left").join(cls, keys, "left"))
    return out.select("id_polygon", F.coalesce("is_fuel", F.lit(False)).alias("is_fuel"),
                      F.coalesce("is_residential", F.lit(False)).alias("is_residential"),
                      "prevalent_exposure")


def polygons_in_box(polygons: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """Distinct (edition, id_polygon) whose outline shares a point with ``box``.

    The box filter on decoded bounds prunes rows before the exact test, which
    runs in an Arrow kernel against the box as a polygon.
    """
    x0, y0, x1, y1 = box
    ring = np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], dtype=np.float64)
    box_shape = planar.shape(wkb.Outline(ring[:, 0], ring[:, 1], np.array([5]), np.array([1])))
    eps = 1e-10
    boxes = outline_boxes(polygons).where(
        (F.col("xmin") <= x1 + eps) & (F.col("xmax") >= x0 - eps)
        & (F.col("ymin") <= y1 + eps) & (F.col("ymax") >= y0 - eps)).select("edition", "id_polygon")
    cand = polygons.select("edition", "id_polygon", "geom").join(
        boxes.distinct(), ["edition", "id_polygon"], "left_semi")
    schema = T.StructType([T.StructField("edition", T.StringType()),
                           T.StructField("id_polygon", T.LongType())])

    def run(batches):
        for b in batches:
            keep = []
            for g in b.column("geom").to_pylist():
                o = wkb.try_decode(g)
                keep.append(o is not None and not o.is_empty
                            and planar.shapes_meet(planar.shape(o), box_shape, eps))
            idx = pa.array(np.nonzero(np.array(keep, dtype=bool))[0], pa.int64())
            yield pa.RecordBatch.from_pydict(
                {"edition": b.column("edition").take(idx), "id_polygon": b.column("id_polygon").take(idx)},
                schema=pa.schema([("edition", pa.string()), ("id_polygon", pa.int64())]))

    return cand.mapInArrow(run, schema).distinct()


# interface ----------------------------------------------------------------------

def _analysis(spark, data_dir, edition, config_name) -> Analysis:
    return Analysis.from_tables(spark, data_dir, edition, config_name)


def exposure_pairs(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Exposure pairs of all three tiers in one table."""
    return _one(_analysis(spark, data_dir, edition, config_name).pairs())


def interface1(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Dense fuel / housing pairs within the tier-1 zone."""
    return _one(iface_ops.tier_pairs(_analysis(spark, data_dir, edition, config_name).pairs(), 1))


def interface2(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Dense fuel / housing pairs within the tier-2 zone."""
    return _one(iface_ops.tier_pairs(_analysis(spark, data_dir, edition, config_name).pairs(), 2))


def interface3(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Dense fuel / housing pairs within the tier-3 zone."""
    return _one(iface_ops.tier_pairs(_analysis(spark, data_dir, edition, config_name).pairs(), 3))


def self_exposure(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Whether each exposed polygon is paired with itself."""
    return _one(iface_ops.self_exposure(_analysis(spark, data_dir, edition, config_name).pairs()))


def exposure_profile(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Housing hectares and per-tier fuel counts and hectares of each exposed polygon."""
    p = iface_ops.exposure_profile(_analysis(spark, data_dir, edition, config_name).pairs())
    return _one(p.drop("selfexposed"))


def prevalent_exposure(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Exposure class of each exposed polygon."""
    prof = iface_ops.exposure_profile(_analysis(spark, data_dir, edition, config_name).pairs())
    return _one(iface_ops.prevalent_exposure(prof))


def interface(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """The interface table: class, compactness, profile and self-exposure."""
    return _one(_analysis(spark, data_dir, edition, config_name).interface())


def interface_polygons(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Interface rows with the stored outline bytes."""
    a = _analysis(spark, data_dir, edition, config_name)
    return _one(iface_ops.interface_polygons(a.interface(), a.polygons))


def interface_by_edition(spark, data_dir, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Interface rows of every edition that builds; editions with key violations are skipped."""
    probe = _analysis(spark, data_dir, None, config_name)
    present = editions_present(probe.observations, probe.polygons)
    skipped = editions_with_duplicates(probe)
    if skipped:
        log.warning("editions skipped for repeated outline rows: %s", ", ".join(skipped))
    good = [e for e in present if e not in skipped]
    a = _analysis(spark, data_dir, good, config_name)
    a.checked |= {"fuel", "pop"}  # editions with violations were removed above
    return a.interface()


def edition_exposure_change(spark, data_dir, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Each housing polygon's exposure class across the survey editions.

    Housing membership (housing rows and an outline row) is taken in every
    edition; the class comes from the editions whose build succeeds and is
    NULL where the polygon is unexposed, not housing, or its edition was
    skipped for repeated outline rows.
    """
    probe = _analysis(spark, data_dir, None, config_name)
    present = editions_present(probe.observations, probe.polygons)
    skipped = set(editions_with_duplicates(probe))
    if skipped:
        log.warning("editions skipped for repeated outline rows: %s", ", ".join(sorted(skipped)))
    good = [e for e in present if e not in skipped]
    keys = ["edition", "id_polygon"]
    members = (probe.residential.select(*keys).distinct()
               .where(F.col("edition").isin(*ALL_EDITIONS))
               .join(probe.polygons.select(*keys), keys, "left_semi"))
    if good:
        a = _analysis(spark, data_dir, good, config_name)
        a.checked |= {"fuel", "pop"}
        cls = a.interface().select(*keys, "prevalent_exposure")
    else:
        cls = spark.createDataFrame([], "edition string, id_polygon bigint, prevalent_exposure int")
    joined = members.join(cls, keys, "left")
    aggs = [F.max(F.when(F.col("edition") == e, F.col("prevalent_exposure"))).alias(f"exposure_{e}")
            for e in ALL_EDITIONS]
    out = joined.groupBy("id_polygon").agg(*aggs, F.count(F.lit(1)).cast("int").alias("n_editions"))
    return out.where(F.col("n_editions") >= 2)


def fuel_source_exposure(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Housing reached by each dense fuel polygon, per tier."""
    return _one(iface_ops.fuel_source_exposure(_analysis(spark, data_dir, edition, config_name).pairs()))


def top_fuel_sources(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG,
                     k: int = 100) -> DataFrame:
    """The k dense fuel polygons threatening most housing in the widest zone."""
    src = iface_ops.fuel_source_exposure(_analysis(spark, data_dir, edition, config_name).pairs())
    return iface_ops.top_fuel_sources(_one(src), k)


def exposure_class_summary(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Exposed polygons, hectares and self-exposed count per class."""
    return _one(iface_ops.exposure_class_summary(_analysis(spark, data_dir, edition, config_name).interface()))


def housing_exposure_share(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """How much of the edition's housing lies near dense fuel (one row)."""
    a = _analysis(spark, data_dir, edition, config_name)
    out = iface_ops.housing_exposure_share(a.residential_polygons(), a.interface())
    one = a.residential_polygons().sparkSession.createDataFrame([(edition,)], "edition string")
    full = one.join(out, "edition", "left")
    return full.select(
        F.coalesce("n_residential", F.lit(0).cast("bigint")).alias("n_residential"),
        F.coalesce("residential_ha", F.lit(0.0)).alias("residential_ha"),
        F.coalesce("n_exposed", F.lit(0).cast("bigint")).alias("n_exposed"),
        F.coalesce("exposed_ha", F.lit(0.0)).alias("exposed_ha"))


def exposed_housing_by_category(spark, data_dir, edition=DEFAULT_EDITION,
                                config_name=DEFAULT_CONFIG) -> DataFrame:
    """Exposed housing by housing type and exposure class."""
    a = _analysis(spark, data_dir, edition, config_name)
    return _one(iface_ops.exposed_housing_by_category(a.residential, a.interface()))


def wui_polygon_class(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Every housing polygon as intermix, exposed interface, both or neither."""
    a = _analysis(spark, data_dir, edition, config_name)
    return _one(iface_ops.wui_polygon_class(a.residential_polygons(), a.qualifying, a.interface()))


def exposure_by_fuel_category(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Exposed housing by the cover codes of the fuel that reaches it, per tier."""
    a = _analysis(spark, data_dir, edition, config_name)
    return _one(iface_ops.exposure_by_fuel_category(a.fuel, a.pairs()))


def fuel_treatment_gain(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Housing freed or relieved by clearing each dense fuel polygon alone."""
    return _one(iface_ops.fuel_treatment_gain(_analysis(spark, data_dir, edition, config_name).pairs()))


def late_delivery_impact(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG,
                         cutoff: str = "2008-01-01 00:00:00") -> DataFrame:
    """Housing polygons whose exposure class changed by what was delivered from ``cutoff`` on."""
    a = Analysis.from_tables(spark, data_dir, edition, config_name, with_loaded_at=True)
    early = F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")
    return _one(sweep.changed_by_deliveries(a.observations, a.polygons, a.config, early))


def fuel_patches(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG,
                 members_table: str | None = None) -> DataFrame:
    """Patches of dense fuel that fire can cross, with the housing each exposes.

    Every dense fuel polygon is written with its patch to ``members_table``, by
    default a new folder under the shared checkpoint folder.
    """
    a = _analysis(spark, data_dir, edition, config_name)
    a.check_keys()
    members = stored(patch_members(a.dense_fuel_polygons(), a.config.distances[0]), "patch-members", members_table)
    return _one(patch_summary(members, a.pairs()))


def exposure_grid(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG, cell: float = 0.01) -> DataFrame:
    """Hectares of housing and of exposed housing per grid cell of ``cell`` degrees."""
    a = _analysis(spark, data_dir, edition, config_name)
    return _one(density.exposure_grid(a.residential_polygons(), a.pairs(), cell))


def nearest_fuel(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """How far each housing polygon lies from the nearest dense fuel polygon."""
    a = _analysis(spark, data_dir, edition, config_name)
    a.check_keys()
    return _one(nearest.nearest_fuel(a.dense_fuel_polygons(), a.residential_polygons()))


def resolved_outlines(spark, data_dir, others_table: str | None = None) -> DataFrame:
    """One outline per polygon and edition, chosen among repeated and conflicting deliveries.

    The outline rows not chosen are written to ``others_table``, by default a new
    folder under the shared checkpoint folder.
    """
    chosen, others = resolve_outlines(_polys(spark, data_dir, None, with_loaded_at=True))
    stored(others, "outlines-not-chosen", others_table)
    return chosen


def _accepted_configs(spark, data_dir) -> list[Config]:
    """The valid parameter sets in name order; the others are logged."""
    accepted, rejected = validate_configs(spark, table_path(data_dir, CONFIGS))
    for name, why in rejected.items():
        log.warning("parameter set %s rejected: %s", name, why)
    return accepted


def config_sweep(spark, data_dir, edition=DEFAULT_EDITION) -> DataFrame:
    """Exposed polygons per class under every accepted parameter set, from one spatial join."""
    configs = _accepted_configs(spark, data_dir)
    if not configs:
        return spark.createDataFrame([], "config_name string, prevalent_exposure int, n_polygons bigint")
    classes = sweep.exposure_classes(stored(sweep.memberships(_obs(spark, data_dir, edition), configs), "memberships"),
                                     _polys(spark, data_dir, edition), configs)
    names = F.array(*(F.lit(cfg.config_name) for cfg in configs))
    return classes.groupBy("config", "prevalent_exposure").agg(F.count(F.lit(1)).alias("n_polygons")).select(
        F.get(names, F.col("config")).alias("config_name"), "prevalent_exposure", "n_polygons")


def interface_change_by_config(spark, data_dir, edition=DEFAULT_EDITION) -> DataFrame:
    """Each housing polygon's exposure class under every accepted parameter set, side by side."""
    configs = _accepted_configs(spark, data_dir)
    if not configs:
        return spark.createDataFrame(
            [], "id_polygon bigint, classes array<struct<config_name:string,prevalent_exposure:int>>")
    members = stored(sweep.memberships(_obs(spark, data_dir, edition), configs), "memberships")
    polygons = _polys(spark, data_dir, edition)
    classes = sweep.exposure_classes(members, polygons, configs)
    return _one(sweep.classes_side_by_side(members, polygons, classes, configs))


def rejected_configs(spark, data_dir) -> DataFrame:
    """Faults of the stored parameter sets that are refused, one row per parameter at fault."""
    lists = [(name, F.when(F.col(name).isNull(), "null")) for name in ("fuel_cover_ids", "residential_attr_ids")]
    distances = [(name, F.when(F.col(name).isNull(), "null").when(F.col(name) < 0, "negative"))
                 for name in ("exposure_distance1", "exposure_distance2", "exposure_distance3")]
    faults = F.array(*(F.struct(F.lit(name).alias("parameter"), reason.alias("reason")) for name, reason in lists + distances))
    return read_config_table(spark, table_path(data_dir, CONFIGS)).select(
        "config_name", F.inline(faults)).where("reason is not null")


# stored products ------------------------------------------------------------------

def default_target(spark: SparkSession, data_dir: str, kind: str, edition: str, config_name: str) -> str:
    """Storage location under the cluster's shared checkpoint folder, one for each source folder."""
    from wildedge.session import checkpoint_root
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/wildedge/{source}/{kind}/{edition}/{config_name}"


def wui_materialize(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG,
                    target: str | None = None) -> DataFrame:
    """Build and store every product of one edition and parameter set; return the manifest."""
    from wildedge.plans.materialize import materialize
    a = Analysis.from_tables(spark, data_dir, edition, config_name, with_loaded_at=True)
    return materialize(a, target or default_target(spark, data_dir, "products", edition, config_name))


def materialized_lookup(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG,
                        column: str = "exposed_ha", lo: float = 1.0, hi: float = 5.0,
                        target: str | None = None) -> DataFrame:
    """Range lookup on the stored interface table; builds the products only if none are stored."""
    from wildedge.plans.materialize import lookup
    return lookup(spark, _stored_products(spark, data_dir, edition, config_name, target), column, lo, hi)


def _stored_products(spark, data_dir, edition, config_name, target) -> str:
    """Where the products are stored; builds them only if none are, or if they were built with other parameters."""
    from wildedge.plans import materialize, store
    target = target or default_target(spark, data_dir, "products", edition, config_name)
    wanted = materialize.parameters(Analysis.from_tables(spark, data_dir, edition, config_name))
    try:
        current = store.latest_commit(spark, target).get("parameters") == wanted
    except store.NoStoredRun:
        current = False
    if not current:
        wui_materialize(spark, data_dir, edition, config_name, target)
    return target


#: One lookup on every column that can be asked for: column, lowest and highest value.
SAMPLE_REQUESTS = (
    ("id_polygon", 4398046511104, 4398583382015), ("isoperimetric_quotient", 0.5, 0.7), ("exposed_ha", 1, 5),
    ("exposure1_cardinality", 2, 4), ("exposure2_cardinality", 2, 4), ("exposure3_cardinality", 2, 4),
    ("exposure1_fuel_ha", 1, 5), ("exposure2_fuel_ha", 1, 5), ("exposure3_fuel_ha", 1, 5))


def interface_lookup_batch(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG,
                           requests: Sequence[tuple[str, float, float]] = SAMPLE_REQUESTS,
                           target: str | None = None) -> DataFrame:
    """Many range lookups on the stored interface table, answered in one scan."""
    from wildedge.plans.materialize import lookup_batch
    return lookup_batch(spark, _stored_products(spark, data_dir, edition, config_name, target), requests)


def stored_pair_lookup(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG,
                       end: str = "pop_polygon", ids: Sequence[int] | None = None,
                       target: str | None = None) -> DataFrame:
    """Stored exposure pairs of given polygons; by default of housing with 1 to 5 exposed hectares."""
    from wildedge.plans.materialize import lookup, lookup_pairs
    target = _stored_products(spark, data_dir, edition, config_name, target)
    wanted = lookup(spark, target) if ids is None else spark.createDataFrame([(i,) for i in ids], "id_polygon bigint")
    return lookup_pairs(spark, target, end, wanted)


def wui_map_export(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG,
                   target: str | None = None) -> DataFrame:
    """Intermix and interface polygons written as map layers; returns the written rows."""
    from wildedge.plans.materialize import export_map_layers
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    out = export_map_layers(a, target or default_target(spark, data_dir, "map_layers", edition, config_name))
    return out.drop("edition")


def interface_custom_config(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG,
                            target: str | None = None) -> DataFrame:
    """Interface under a chosen parameter set, stored beside that set's row."""
    from wildedge.plans.materialize import store_with_config
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    result = a.interface().drop("edition").withColumn("config_name", F.lit(config_name))
    return store_with_config(a, target or default_target(spark, data_dir, "custom", edition, config_name), result)


def exposure_zone_outlines(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Each fuel polygon's three zones as WKB outlines in its UTM plane, for mapping."""
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    zones = zone_outlines(a.fuel_polygons(), a.config.distances, geodetic=False)
    return zones.select("id_polygon", "tier", "distance", "utm_zone", F.col("geom").alias("zone_geom"))


def zone_dissolved_outlines(spark, data_dir, edition=DEFAULT_EDITION, config_name=DEFAULT_CONFIG) -> DataFrame:
    """Each fuel polygon's three zones as one outline each, in longitude and latitude, with its area."""
    a = Analysis.from_tables(spark, data_dir, edition, config_name)
    return zone_outlines(a.fuel_polygons(), a.config.distances).select("id_polygon", "tier", "distance", "geom", "zone_area")


def interface_planar(observations: DataFrame, planar_polygons: DataFrame, cfg) -> DataFrame:
    """The interface table for outlines already in plane metres (SRID 0).

    Zones are grown directly in that plane and area and perimeter are planar.
    """
    from wildedge.operators.geography import PLANAR_SRID
    return _one(Analysis(observations, planar_polygons, cfg, srid=PLANAR_SRID).interface())


def wui_refresh_tables(observations: DataFrame, polygons: DataFrame, cfg, target: str) -> DataFrame:
    """Refresh the products stored at ``target`` from the current tables; return the manifest."""
    from wildedge.streaming.refresh import refresh
    return refresh(Analysis(observations, polygons, cfg), target)
