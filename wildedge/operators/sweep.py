"""Exposure classes under several parameter sets, from one spatial join.

Parameter sets differ in codes, thresholds and distances, but not in the outlines.
Polygons that are dense fuel or housing under any set are joined once, at every
distance that some set uses; each set then takes its own pairs from the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildedge.functions.attributes import attribute_code
from wildedge.operators.geography import GEODETIC_SRID
from wildedge.operators.polygons import KEYS, require_unique_outlines
from wildedge.operators.spatial import exposure_pairs
from wildedge.sources.config import Config
from wildedge.storage import stored


def _positions(conditions: Sequence[Column]) -> Column:
    """Positions of the conditions that hold."""
    return F.array_compact(F.array(*(F.when(c, F.lit(i)) for i, c in enumerate(conditions))))


def memberships(observations: DataFrame, configs: Sequence[Config], counted: Sequence[Column] | None = None) -> DataFrame:
    """Positions of the sets under which each polygon is fuel, dense fuel and housing.

    One scan and one aggregate serve all sets. Columns ``fuel``, ``dense`` and
    ``housing`` are arrays of positions in ``configs``. ``counted`` tells for each set
    which observations count, by default all.
    """
    counted = counted or [F.lit(True)] * len(configs)
    rows = observations.select(*KEYS, "id_coberturas", attribute_code(F.col("atributos")).alias("code"), "superf_por",
                               *(c.alias(f"counted{i}") for i, c in enumerate(counted)))
    sums = []
    for i, cfg in enumerate(configs):
        is_fuel = F.col("id_coberturas").isin(list(cfg.fuel_cover_ids)) if cfg.fuel_cover_ids else F.lit(False)
        is_pop = F.col("code").isin(list(cfg.residential_attr_ids)) if cfg.residential_attr_ids else F.lit(False)
        is_fuel, is_pop = is_fuel & F.col(f"counted{i}"), is_pop & F.col(f"counted{i}")
        sums += [F.count_if(is_fuel).alias(f"fuel{i}"), F.count_if(is_pop).alias(f"pop{i}"),
                 F.sum(F.when(is_fuel, F.col("superf_por"))).alias(f"share{i}")]
    dense = [F.lit(False) if cfg.interface_min_fuel_area is None else F.col(f"share{i}") >= cfg.interface_min_fuel_area
             for i, cfg in enumerate(configs)]
    return rows.groupBy(*KEYS).agg(*sums).select(
        *KEYS, _positions([F.col(f"fuel{i}") > 0 for i in range(len(configs))]).alias("fuel"),
        _positions(dense).alias("dense"),
        _positions([F.col(f"pop{i}") > 0 for i in range(len(configs))]).alias("housing"))


def exposure_classes(members: DataFrame, polygons: DataFrame, configs: Sequence[Config],
                     srid: int = GEODETIC_SRID) -> DataFrame:
    """Exposure class of every exposed polygon under each set.

    Returns edition, id_polygon, config (position in ``configs``) and
    prevalent_exposure. Fails if a polygon that is fuel or housing under some set has
    several outline rows. Reads ``members`` several times, so they should be stored.
    """
    require_unique_outlines(members.where(F.size("fuel") > 0), members.where(F.size("housing") > 0), polygons)
    distances = sorted({d for cfg in configs for d in cfg.distances})
    tiers = [(i, distances.index(d) + 1, tier) for i, cfg in enumerate(configs)
             for tier, d in enumerate(cfg.distances, 1)]
    tiers = polygons.sparkSession.createDataFrame(tiers, "config int, tier int, class int")
    outlined = members.join(polygons.select(*KEYS, "geom"), KEYS)
    no_hectares = F.lit(None).cast("double")
    pairs = exposure_pairs(outlined.where(F.size("dense") > 0).withColumn("accum_fuel_ha", no_hectares),
                           outlined.where(F.size("housing") > 0).withColumn("accum_pop_ha", no_hectares),
                           tuple(distances), srid)
    sources = members.select("edition", F.col("id_polygon").alias("fuel_polygon"), "dense")
    reached = members.select("edition", F.col("id_polygon").alias("pop_polygon"), "housing")
    shared = pairs.join(sources, ["edition", "fuel_polygon"]).join(reached, ["edition", "pop_polygon"]).select(
        "edition", F.col("pop_polygon").alias("id_polygon"), "tier",
        F.explode(F.array_intersect("dense", "housing")).alias("config"))
    # three rows per parameter set
    return shared.join(F.broadcast(tiers), ["config", "tier"]).groupBy(*KEYS, "config").agg(
        F.min("class").alias("prevalent_exposure"))


def changed_by_deliveries(observations: DataFrame, polygons: DataFrame, cfg: Config, early: Column,
                          srid: int = GEODETIC_SRID) -> DataFrame:
    """Polygons whose exposure class from ``early`` rows alone differs from that of all rows; NULL where unexposed.

    An outline is the same before and after, so one spatial join serves both.
    """
    before, both = 0, [cfg, cfg]
    members = memberships(observations, both, [early, F.lit(True)])
    late = polygons.where(~F.coalesce(early, F.lit(False))).select(*KEYS).distinct().withColumn("late", F.lit(True))
    members = members.join(late, KEYS, "left").select(*KEYS, *(
        F.when(F.col("late"), F.array_remove(kind, before)).otherwise(F.col(kind)).alias(kind) for kind in ("fuel", "dense", "housing")))
    found = exposure_classes(stored(members, "memberships"), polygons, both, srid).groupBy(*KEYS).agg(*(
        F.max(F.when(F.col("config") == i, F.col("prevalent_exposure"))).alias(name)
        for i, name in enumerate(("exposure_before", "exposure_after"))))
    return found.where(~F.col("exposure_before").eqNullSafe(F.col("exposure_after")))


def classes_side_by_side(members: DataFrame, polygons: DataFrame, classes: DataFrame,
                         configs: Sequence[Config]) -> DataFrame:
    """One row per polygon that is housing under some set, with its class under every set.

    ``classes`` is an array of config_name and prevalent_exposure, which is NULL where
    the polygon is unexposed or not housing.
    """
    wide = classes.groupBy(*KEYS).agg(*(
        F.max(F.when(F.col("config") == i, F.col("prevalent_exposure"))).alias(f"class{i}") for i in range(len(configs))))
    entries = F.array(*(F.struct(F.lit(cfg.config_name).alias("config_name"), F.col(f"class{i}").alias("prevalent_exposure"))
                        for i, cfg in enumerate(configs)))
    housing = members.where(F.size("housing") > 0).select(*KEYS).join(polygons.select(*KEYS), KEYS, "left_semi")
    return housing.join(wide, KEYS, "left").select(*KEYS, entries.alias("classes"))
