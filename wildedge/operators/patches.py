"""Continuous patches of dense fuel, which fire can cross."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildedge.operators.components import components
from wildedge.operators.geography import GEODETIC_SRID
from wildedge.operators.spatial import exposure_pairs


def patch_members(dense_fuel: DataFrame, distance: float, srid: int = GEODETIC_SRID,
                  cell: float | None = None) -> DataFrame:
    """Dense fuel polygons of one edition with the patch each belongs to.

    Polygons are linked where one meets the other's zone at ``distance``; chains of
    links make a patch, named ``patch_id`` by its smallest polygon.
    """
    links = exposure_pairs(dense_fuel, dense_fuel.withColumn("accum_pop_ha", F.col("accum_fuel_ha")),
                           (distance,), srid, cell)
    groups = components(links.select(F.col("fuel_polygon").alias("a"), F.col("pop_polygon").alias("b")))
    names = groups.groupBy("component").agg(F.min("id").alias("patch_id"))
    patch = groups.join(names, "component").select(F.col("id").alias("id_polygon"), "patch_id")
    return dense_fuel.select("edition", "id_polygon", "accum_fuel_ha").join(patch, "id_polygon", "left").select(
        "edition", "id_polygon", F.coalesce("patch_id", "id_polygon").alias("patch_id"), "accum_fuel_ha")


def patch_summary(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Size and fuel of each patch, and the housing that its polygons expose in any tier."""
    keys = ["edition", "patch_id"]
    exposed = pairs.join(members.select("edition", F.col("id_polygon").alias("fuel_polygon"), "patch_id"),
                         ["edition", "fuel_polygon"]).groupBy(*keys, "pop_polygon").agg(F.max("accum_pop_ha").alias("ha"))
    exposed = exposed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_exposed"), F.sum("ha").alias("exposed_ha"))
    patches = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_polygons"), F.sum("accum_fuel_ha").alias("fuel_ha"))
    return patches.join(exposed, keys, "left").na.fill(0).select(
        *keys, "n_polygons", "fuel_ha", "n_exposed", "exposed_ha")
