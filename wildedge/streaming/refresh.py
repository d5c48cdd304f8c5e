"""Refresh stored products after new or late deliveries.

Deliveries are append-only and every row counts, whatever its ``loaded_at``.
The stored run records, per input table, the row count, an order-free
content fingerprint and the latest ``loaded_at`` (the watermark). A refresh:

1. recomputes the marks; if they and the parameters are unchanged the stored
   products stay as they are and their manifest is returned;
2. otherwise takes the rows delivered after the watermark; when the stored
   rows plus those rows account for the current tables exactly, only the
   polygons they touch are rebuilt: row products gain the new rows, polygon
   products and interface rows of touched polygons are recomputed, and the
   spatial join runs only for pairs with a touched end;
3. when the tables changed in any other way, rebuilds everything.

The result is written as a new run and committed at the end, so a refresh
that fails (invalid parameters, a broken key) or stops part way leaves the
earlier products readable and unchanged, and a restart ends as one refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildedge.operators import cover, interface as iface_ops
from wildedge.operators import polygons as poly_ops
from wildedge.operators.spatial import exposure_pairs
from wildedge.plans import materialize as mat
from wildedge.plans import store
from wildedge.plans.analysis import Analysis
from wildedge.storage import stored

KEYS = ["edition", "id_polygon"]


def _since(df: DataFrame, watermark: str | None) -> DataFrame:
    if watermark is None:
        return df
    return df.where(F.col("loaded_at") > F.lit(watermark).cast("timestamp_ntz"))


def _marks_of(df: DataFrame) -> dict:
    cols = [c for c in df.columns if c != "loaded_at"]
    r = df.agg(F.count(F.lit(1)).alias("n"),
               F.coalesce(F.sum(F.xxhash64(*cols).cast("decimal(38,0)")), F.lit(0)).alias("h")).collect()[0]
    return {"rows": int(r.n), "hash": str(r.h)}


def refresh(a: Analysis, target: str) -> DataFrame:
    """Bring the products stored at ``target`` up to date with the tables of ``a``."""
    spark = a.observations.sparkSession
    try:
        old = store.latest_commit(spark, target)
    except store.NoStoredRun:
        return mat.materialize(a, target)
    now = mat._input_marks(a)
    same_parameters = old.get("parameters") == mat.parameters(a)
    if (same_parameters and now["observations"]["hash"] == old["inputs"]["observations"]["hash"]
            and now["polygons"]["hash"] == old["inputs"]["polygons"]["hash"]
            and now["observations"]["rows"] == old["inputs"]["observations"]["rows"]
            and now["polygons"]["rows"] == old["inputs"]["polygons"]["rows"]):
        return mat.manifest(spark, old)
    a.check_keys()
    new_obs = _since(a.observations, old["inputs"]["observations"]["watermark"])
    new_poly = _since(a.polygons, old["inputs"]["polygons"]["watermark"])
    incremental = (same_parameters
                   and _accounts_for(old["inputs"]["observations"], new_obs, now["observations"])
                   and _accounts_for(old["inputs"]["polygons"], new_poly, now["polygons"]))
    run_id = store.new_run_id()
    if incremental:
        parts, pairs = _incremental_parts(a, target, old, new_obs, new_poly)
        mat.build_products(a, target, run_id, pairs=pairs, parts=parts)
    else:
        mat.build_products(a, target, run_id)
    record = mat.finish(a, target, run_id, now)
    return mat.manifest(spark, record)


def _accounts_for(old: dict, new_rows: DataFrame, now: dict) -> bool:
    """True when stored rows plus the new rows give exactly the current table."""
    m = _marks_of(new_rows)
    return (old["rows"] + m["rows"] == now["rows"]
            and int(old["hash"]) + int(m["hash"]) == int(now["hash"]))


def _incremental_parts(a: Analysis, target: str, old: dict, new_obs: DataFrame, new_poly: DataFrame):
    spark = a.observations.sparkSession

    def read(product):
        return store.read_keyed(spark, target, product, old)

    touched = (new_obs.select(*KEYS).unionByName(new_poly.select(*KEYS)).distinct())
    # the touched set is bounded by the new deliveries, not by the tables
    fuel = read("fuel").unionByName(cover.fuel(new_obs, a.config))
    res = read("residential").unionByName(cover.residential(new_obs, a.config))
    fuel_t = fuel.join(touched, KEYS, "left_semi")
    res_t = res.join(touched, KEYS, "left_semi")
    fp = (read("fuel_polygons").join(touched, KEYS, "left_anti")
          .unionByName(poly_ops.fuel_polygons(fuel_t, a.polygons)))
    rp = (read("residential_polygons").join(touched, KEYS, "left_anti")
          .unionByName(poly_ops.residential_polygons(res_t, a.polygons)))
    dense = poly_ops.dense_fuel_polygons(fp, a.config)
    t_f = touched.withColumnRenamed("id_polygon", "fuel_polygon")
    t_p = touched.withColumnRenamed("id_polygon", "pop_polygon")
    old_pairs = (read("interface1").withColumn("tier", F.lit(1))
                 .unionByName(read("interface2").withColumn("tier", F.lit(2)))
                 .unionByName(read("interface3").withColumn("tier", F.lit(3))))
    kept = (old_pairs.join(t_f, ["edition", "fuel_polygon"], "left_anti")
            .join(t_p, ["edition", "pop_polygon"], "left_anti"))
    d = a.config.distances
    # stored, since the pair tables and the interface rows both read them
    fresh_f = stored(exposure_pairs(dense.join(touched, KEYS, "left_semi"), rp, d, a.srid, a.cell), "pairs-of-touched-fuel")
    fresh_p = stored(exposure_pairs(dense.join(touched, KEYS, "left_anti"), rp.join(touched, KEYS, "left_semi"),
                                    d, a.srid, a.cell), "pairs-of-touched-housing")
    pairs = kept.unionByName(fresh_f).unionByName(fresh_p)
    # interface rows change only for housing polygons whose pair set may change
    changed = (touched.unionByName(
        old_pairs.join(t_f, ["edition", "fuel_polygon"], "left_semi")
        .select("edition", F.col("pop_polygon").alias("id_polygon")))
        .unionByName(fresh_f.select("edition", F.col("pop_polygon").alias("id_polygon")))
        .distinct())
    old_iface = read("interface").join(changed, KEYS, "left_anti")
    pairs_changed = pairs.join(changed.withColumnRenamed("id_polygon", "pop_polygon"),
                               ["edition", "pop_polygon"], "left_semi")
    new_iface = iface_ops.interface(pairs_changed, rp, a.srid)
    iface = old_iface.select("edition", *iface_ops.INTERFACE_COLUMNS).unionByName(new_iface) \
        if "edition" in old_iface.columns else new_iface
    parts = {"fuel": fuel, "residential": res, "fuel_polygons": fp,
             "residential_polygons": rp, "interface": iface}
    return parts, pairs
