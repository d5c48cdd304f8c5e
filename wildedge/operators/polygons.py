"""Polygon-level products: fuel and housing polygons with outlines, and key checks.

A polygon with fuel (or housing) rows and an outline row becomes one row of
``fuel_polygons`` (or ``residential_polygons``). Those products must hold one
outline per polygon and edition; :func:`require_unique_outlines` is the
build's key check and fails the job before any product is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildedge.operators.cover import cover_sums
from wildedge.sources.config import Config

KEYS = ["edition", "id_polygon"]


class DuplicateOutlineError(RuntimeError):
    """A polygon of a product has two or more outline rows in its edition."""


def outline_counts(polygons: DataFrame) -> DataFrame:
    """Outline rows per polygon and edition (reads the key columns only)."""
    return polygons.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_outlines"))


def fuel_polygons(fuel_rows: DataFrame, polygons: DataFrame) -> DataFrame:
    """Every polygon with any fuel row and an outline row, with its fuel totals.

    No threshold applies; outline bytes are kept as stored (NULL or empty too).
    """
    tot = cover_sums(fuel_rows, "fuel").drop("n_fuel_rows")
    return tot.join(polygons.select(*KEYS, "geom"), KEYS).select(
        *KEYS, "geom", "accum_fuel_rel_area", "accum_fuel_ha")


def residential_polygons(residential_rows: DataFrame, polygons: DataFrame) -> DataFrame:
    """Every polygon with any housing row and an outline row, with its housing totals."""
    tot = cover_sums(residential_rows, "pop").drop("n_pop_rows")
    return tot.join(polygons.select(*KEYS, "geom"), KEYS).select(
        *KEYS, "geom", "accum_pop_rel_area", "accum_pop_ha")


def dense_fuel_polygons(fuel_polys: DataFrame, cfg: Config) -> DataFrame:
    """Fuel polygons whose fuel share reaches the interface threshold (inclusive)."""
    thr = cfg.interface_min_fuel_area
    cond = F.col("accum_fuel_rel_area") >= F.lit(thr) if thr is not None else F.lit(False)
    return fuel_polys.where(cond)


def duplicate_keys(fuel_rows: DataFrame, residential_rows: DataFrame,
                   polygons: DataFrame) -> DataFrame:
    """Key violations: product members with two or more outline rows in the edition.

    One row per edition, polygon and product ('fuel_polygons' or
    'residential_polygons') with the number of outline rows. All inputs are
    reduced to keys (map-side) before the join.
    """
    members = (fuel_rows.select(*KEYS).distinct().withColumn("product", F.lit("fuel_polygons"))
               .unionByName(residential_rows.select(*KEYS).distinct()
                            .withColumn("product", F.lit("residential_polygons"))))
    dups = outline_counts(polygons).where(F.col("n_outlines") >= 2)
    return members.join(dups, KEYS).select(*KEYS, "product", "n_outlines")


def require_unique_outlines(fuel_rows: DataFrame | None, residential_rows: DataFrame | None,
                            polygons: DataFrame) -> None:
    """Fail when a fuel or housing polygon has several outline rows in its edition.

    Runs a small job over the key columns (no outline bytes are read) and
    raises :class:`DuplicateOutlineError` naming a few offenders. Fuel and
    housing rows are read only if some outline is repeated.
    """
    dups = outline_counts(polygons).where(F.col("n_outlines") >= 2)
    if dups.isEmpty():
        return
    parts = []
    if fuel_rows is not None:
        parts.append(fuel_rows.select(*KEYS).withColumn("product", F.lit("fuel_polygons")))
    if residential_rows is not None:
        parts.append(residential_rows.select(*KEYS)
                     .withColumn("product", F.lit("residential_polygons")))
    members = parts[0]
    for p in parts[1:]:
        members = members.unionByName(p)
    found = members.join(dups, KEYS, "left_semi").select(*KEYS, "product").limit(5).collect()
    if found:
        listed = ", ".join(f"{r.edition}/{r.id_polygon} ({r.product})" for r in found)
        raise DuplicateOutlineError(f"polygons with several outline rows: {listed}")


def orphan_observations(fuel_rows: DataFrame, residential_rows: DataFrame,
                        polygons: DataFrame) -> DataFrame:
    """Polygons with fuel or housing rows but no outline row in their edition."""
    f = fuel_rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_fuel_rows"))
    r = residential_rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_residential_rows"))
    both = f.join(r, KEYS, "full").select(
        *KEYS, F.coalesce("n_fuel_rows", F.lit(0)).alias("n_fuel_rows"),
        F.coalesce("n_residential_rows", F.lit(0)).alias("n_residential_rows"))
    return both.join(polygons.select(*KEYS), KEYS, "left_anti")


def edition_inventory(observations: DataFrame, polygons: DataFrame) -> DataFrame:
    """Per edition: rows, distinct polygons, missing outlines and repeated keys."""
    pc = outline_counts(polygons)
    poly = pc.groupBy("edition").agg(
        F.sum("n_outlines").alias("n_outline_rows"),
        F.count(F.lit(1)).alias("n_outlined"),
        F.count_if(F.col("n_outlines") >= 2).alias("n_repeated_ids"))
    oc = observations.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_obs"))
    obs = oc.groupBy("edition").agg(
        F.sum("n_obs").alias("n_observation_rows"),
        F.count(F.lit(1)).alias("n_observed"))
    missing = (oc.join(pc, KEYS, "left_anti").groupBy("edition")
               .agg(F.count(F.lit(1)).alias("n_missing_outlines")))
    out = poly.join(obs, "edition", "full").join(missing, "edition", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "edition",
        F.coalesce("n_outline_rows", zero).cast("bigint").alias("n_outline_rows"),
        F.coalesce("n_observation_rows", zero).cast("bigint").alias("n_observation_rows"),
        F.coalesce("n_outlined", zero).alias("n_outlined"),
        F.coalesce("n_observed", zero).alias("n_observed"),
        F.coalesce("n_missing_outlines", zero).alias("n_missing_outlines"),
        F.coalesce("n_repeated_ids", zero).alias("n_repeated_ids"))
