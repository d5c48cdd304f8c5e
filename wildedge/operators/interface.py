"""Interface: housing polygons within the exposure zones of dense fuel.

Every product here is derived from one table of exposure pairs carrying a
``tier`` column, so the three tiers share one candidate join, one exact test
and one aggregate (where a naive plan would run three joins, six
aggregations and two full outer joins).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildedge.operators.geography import GEODETIC_SRID, measures

TIERS = (1, 2, 3)
INTERFACE_COLUMNS = [
    "prevalent_exposure", "isoperimetric_quotient", "id_polygon", "exposed_ha",
    "exposure1_cardinality", "exposure2_cardinality", "exposure3_cardinality",
    "exposure1_fuel_ha", "exposure2_fuel_ha", "exposure3_fuel_ha", "selfexposed",
]


def tier_pairs(pairs: DataFrame, tier: int) -> DataFrame:
    """The pairs of one tier: (edition, fuel_polygon, pop_polygon, accum_fuel_ha, accum_pop_ha)."""
    return pairs.where(F.col("tier") == tier).drop("tier")


def exposure_profile(pairs: DataFrame) -> DataFrame:
    """Per exposed polygon: housing hectares, and per tier pair count and fuel hectares.

    Hectares are whole-polygon totals. Counts include the self pair; a tier
    without pairs has count 0 and fuel hectares 0; NULL fuel hectares are
    ignored. The self-exposure flag is computed in the same aggregate.
    """
    aggs = [F.max("accum_pop_ha").alias("exposed_ha")]
    for t in TIERS:
        aggs.append(F.count_if(F.col("tier") == t).alias(f"exposure{t}_cardinality"))
    for t in TIERS:
        aggs.append(F.coalesce(F.sum(F.when(F.col("tier") == t, F.col("accum_fuel_ha"))),
                               F.lit(0.0)).alias(f"exposure{t}_fuel_ha"))
    aggs.append(F.bool_or(F.col("fuel_polygon") == F.col("pop_polygon")).alias("selfexposed"))
    return (pairs.groupBy("edition", "pop_polygon").agg(*aggs)
            .withColumnRenamed("pop_polygon", "id_polygon"))


def prevalent_exposure_col() -> F.Column:
    """1 if tier 1 has a pair, else 2 if tier 2 has one, else 3."""
    return (F.when(F.col("exposure1_cardinality") > 0, F.lit(1))
            .when(F.col("exposure2_cardinality") > 0, F.lit(2))
            .otherwise(F.lit(3)))


def self_exposure(pairs: DataFrame) -> DataFrame:
    """Per exposed polygon: whether some tier pairs it with itself."""
    return (pairs.groupBy("edition", "pop_polygon")
            .agg(F.bool_or(F.col("fuel_polygon") == F.col("pop_polygon")).alias("selfexposed"))
            .withColumnRenamed("pop_polygon", "id_polygon"))


def prevalent_exposure(profile: DataFrame) -> DataFrame:
    """Per exposed polygon: its exposure class, the lowest tier that reaches it."""
    return profile.select("edition", "id_polygon",
                          prevalent_exposure_col().alias("prevalent_exposure"))


def interface(pairs: DataFrame, residential_polys: DataFrame,
              srid: int = GEODETIC_SRID) -> DataFrame:
    """Class, compactness, profile and self-exposure of every exposed polygon.

    Compactness is the isoperimetric quotient 4 pi A / P^2 of the polygon's
    outline, measured only for exposed polygons (the outline join comes after
    the aggregate).
    """
    prof = exposure_profile(pairs).withColumn("prevalent_exposure", prevalent_exposure_col())
    outl = prof.join(residential_polys.select("edition", "id_polygon", "geom"),
                     ["edition", "id_polygon"], "left")
    m = measures(outl, srid, keep=[c for c in prof.columns if c not in ("edition", "id_polygon")])
    p = F.col("perimeter_m")
    q = F.when(p > 0, F.lit(4 * np.pi) * F.col("area_m2") / F.pow(p, 2))
    return m.withColumn("isoperimetric_quotient", q).select("edition", *INTERFACE_COLUMNS)


def interface_polygons(iface: DataFrame, polygons: DataFrame) -> DataFrame:
    """Interface rows with the outline bytes exactly as stored."""
    out = iface.join(polygons.select("edition", "id_polygon", "geom"), ["edition", "id_polygon"])
    return out.select("edition", *INTERFACE_COLUMNS, "geom")


def fuel_source_exposure(pairs: DataFrame) -> DataFrame:
    """Per fuel polygon: housing polygons its zones reach per tier, and their hectares."""
    aggs = [F.count_if(F.col("tier") == t).alias(f"n_pop{t}") for t in TIERS]
    aggs += [F.coalesce(F.sum(F.when(F.col("tier") == t, F.col("accum_pop_ha"))),
                        F.lit(0.0)).alias(f"pop_ha{t}") for t in TIERS]
    return (pairs.groupBy("edition", "fuel_polygon").agg(*aggs)
            .withColumnRenamed("fuel_polygon", "id_polygon"))


def exposure_by_fuel_category(fuel_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per fuel cover code and tier: housing polygons reached, and their hectares.

    A housing polygon counts once per code and tier, however many fuel polygons or
    observations lead to it; one reached by several codes counts under each.
    """
    codes = fuel_rows.select("edition", F.col("id_polygon").alias("fuel_polygon"), "category").distinct()
    reached = pairs.join(codes, ["edition", "fuel_polygon"]).groupBy(
        "edition", "category", "tier", "pop_polygon").agg(F.max("accum_pop_ha").alias("ha"))
    return reached.groupBy("edition", "category", "tier").agg(
        F.count(F.lit(1)).alias("n_polygons"), F.sum("ha").alias("ha"))


def fuel_treatment_gain(pairs: DataFrame) -> DataFrame:
    """What clearing each fuel polygon alone would change for the housing it reaches.

    Housing is freed if no other fuel reaches it, and relieved if others do, but all
    in higher tiers. So at most one fuel polygon matters to each housing polygon: the
    only one in its lowest tier.
    """
    nearest = pairs.groupBy("edition", "fuel_polygon", "pop_polygon").agg(
        F.min("tier").alias("tier"), F.max("accum_pop_ha").alias("ha"))
    housing = Window.partitionBy("edition", "pop_polygon")
    in_tier = F.array(*[F.count_if(F.col("tier") == t).over(housing) for t in TIERS])
    seen = nearest.select("*", F.count(F.lit(1)).over(housing).alias("n"),
                          F.min("tier").over(housing).alias("first"), in_tier.alias("n_in_tier"))
    alone = (F.col("tier") == F.col("first")) & (F.element_at("n_in_tier", F.col("first")) == 1)
    freed, relieved = alone & (F.col("n") == 1), alone & (F.col("n") > 1)
    return seen.groupBy("edition", F.col("fuel_polygon").alias("id_polygon")).agg(
        F.count_if(freed).alias("n_freed"), F.sum(F.when(freed, F.col("ha"))).alias("freed_ha"),
        F.count_if(relieved).alias("n_relieved"), F.sum(F.when(relieved, F.col("ha"))).alias("relieved_ha")).na.fill(0)


def changed_classes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Polygons whose exposure class differs between two sets of pairs; NULL where unexposed."""
    keys = ["edition", "id_polygon"]
    old, new = (prevalent_exposure(exposure_profile(pairs)).withColumnRenamed("prevalent_exposure", name)
                for pairs, name in ((before, "exposure_before"), (after, "exposure_after")))
    return old.join(new, keys, "full").where(~F.col("exposure_before").eqNullSafe(F.col("exposure_after")))


def top_fuel_sources(sources: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` fuel polygons reaching most housing in the widest zone, ranked.

    Ordered by housing count, then hectares (NULL last), then id. The top-k
    is taken per partition before a final merge; only ``k`` rows are ranked.
    """
    order = [F.col("n_pop3").desc(), F.col("pop_ha3").desc_nulls_last(), F.col("id_polygon").asc()]
    top = sources.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "id_polygon", "n_pop3", "pop_ha3")


def exposure_class_summary(iface: DataFrame) -> DataFrame:
    """Per edition and exposure class: polygons, hectares and self-exposed count."""
    return iface.groupBy("edition", "prevalent_exposure").agg(
        F.count(F.lit(1)).alias("n_polygons"),
        F.sum("exposed_ha").alias("exposed_ha"),
        F.count_if(F.col("selfexposed")).alias("n_selfexposed"))


def housing_exposure_share(residential_polys: DataFrame, iface: DataFrame) -> DataFrame:
    """Per edition: housing polygons and hectares, and how many of them are exposed."""
    r = residential_polys.groupBy("edition").agg(
        F.count(F.lit(1)).alias("n_residential"),
        F.coalesce(F.sum("accum_pop_ha"), F.lit(0.0)).alias("residential_ha"))
    e = iface.groupBy("edition").agg(
        F.count(F.lit(1)).alias("n_exposed"),
        F.coalesce(F.sum("exposed_ha"), F.lit(0.0)).alias("exposed_ha"))
    return r.join(e, "edition", "full").select(
        "edition",
        F.coalesce("n_residential", F.lit(0).cast("bigint")).alias("n_residential"),
        F.coalesce("residential_ha", F.lit(0.0)).alias("residential_ha"),
        F.coalesce("n_exposed", F.lit(0).cast("bigint")).alias("n_exposed"),
        F.coalesce("exposed_ha", F.lit(0.0)).alias("exposed_ha"))


def exposed_housing_by_category(residential_rows: DataFrame, iface: DataFrame) -> DataFrame:
    """Per housing category and exposure class: polygons and housing hectares."""
    cls = iface.select("edition", "id_polygon", "prevalent_exposure")
    return (residential_rows.join(cls, ["edition", "id_polygon"])
            .groupBy("edition", "category", "prevalent_exposure").agg(
                F.countDistinct("id_polygon").alias("n_polygons"),
                F.sum("ha").alias("ha")))


def wui_polygon_class(residential_polys: DataFrame, qualifying: DataFrame,
                      iface: DataFrame) -> DataFrame:
    """Every housing polygon: intermix or not, and its exposure class (NULL if unexposed)."""
    keys = ["edition", "id_polygon"]
    mix = qualifying.select(*keys).withColumn("is_intermix", F.lit(True))
    cls = iface.select(*keys, "prevalent_exposure")
    return (residential_polys.select(*keys).join(mix, keys, "left").join(cls, keys, "left")
            .select(*keys, F.coalesce("is_intermix", F.lit(False)).alias("is_intermix"),
                    "prevalent_exposure"))
