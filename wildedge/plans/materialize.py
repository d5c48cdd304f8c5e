"""Build, store and read back every product of one edition and parameter set.

Stored products: ``fuel``, ``residential``, ``fuel_polygons``,
``residential_polygons``, ``interface1``, ``interface2``, ``interface3``,
``interface`` and the parameter row ``config``. Views over them:
``intermix``, ``intermix_polygons`` and ``interface_polygons``.

The exposure pairs of the three tiers are computed once and written first;
the tier tables and the interface table are derived from that stored copy,
which also cuts the lineage so a lost executor never recomputes the spatial
join. Files are ordered for the lookups the products serve: by polygon key,
and the interface table range-clustered on ``exposed_ha`` so Parquet min/max
statistics skip files in range lookups.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildedge.operators import interface as iface_ops
from wildedge.operators import intermix as mix_ops
from wildedge.plans import store
from wildedge.plans.analysis import Analysis
from wildedge.sources.config import Config

STORED = ["config", "fuel", "residential", "fuel_polygons", "residential_polygons",
          "interface1", "interface2", "interface3", "interface"]
VIEWS = ["intermix", "intermix_polygons", "interface_polygons"]

TABLE_COMMENTS = {
    "config": "Parameter set used by the run.",
    "fuel": "Observations whose land-cover code is a fuel code.",
    "residential": "Observations whose attribute text is a housing code.",
    "fuel_polygons": "Polygons with any fuel, with fuel totals and outline.",
    "residential_polygons": "Polygons with any housing, with housing totals and outline.",
    "interface1": "Dense fuel / housing pairs within the tier-1 zone.",
    "interface2": "Dense fuel / housing pairs within the tier-2 zone.",
    "interface3": "Dense fuel / housing pairs within the tier-3 zone.",
    "interface": "Exposed housing polygons: class, compactness, profile, self-exposure.",
}
COLUMN_COMMENTS = {
    "fuel_cover_ids": "Land-cover codes that count as fuel.",
    "residential_attr_ids": "Attribute codes that count as housing.",
    "category": "Land-cover code (fuel) or housing code (residential).",
    "rel_area": "Share of the polygon, percent.",
    "ha": "Area of the observation, hectares.",
    "accum_fuel_rel_area": "Summed fuel share of the polygon, percent.",
    "accum_fuel_ha": "Summed fuel hectares of the polygon.",
    "accum_pop_rel_area": "Summed housing share of the polygon, percent.",
    "accum_pop_ha": "Summed housing hectares of the polygon.",
    "prevalent_exposure": "Lowest tier whose zone reaches the polygon.",
    "isoperimetric_quotient": "4 pi area / perimeter squared of the outline.",
    "selfexposed": "The polygon is itself a dense fuel polygon.",
}


def _input_marks(a: Analysis) -> dict:
    """Row counts, content fingerprints and latest delivery of the inputs."""
    marks = {}
    for name, df in (("observations", a.observations), ("polygons", a.polygons)):
        cols = [c for c in df.columns if c != "loaded_at"]
        agg = [F.count(F.lit(1)).alias("n"),
               F.coalesce(F.sum(F.xxhash64(*cols).cast("decimal(38,0)")), F.lit(0)).alias("h")]
        if "loaded_at" in df.columns:
            agg.append(F.max("loaded_at").alias("w"))
        r = df.agg(*agg).collect()[0]
        marks[name] = {"rows": int(r.n), "hash": str(r.h),
                       "watermark": str(r.w) if "loaded_at" in df.columns and r.w is not None else None}
    return marks


def build_products(a: Analysis, target: str, run_id: str, pairs: DataFrame | None = None,
                   parts: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Write the stored products of ``a`` into the run folder; return their paths."""
    spark = a.observations.sparkSession
    base = store.run_dir(target, run_id)
    paths = {p: f"{base}/{p}" for p in STORED}
    if not parts:
        a.keep_totals()
    parts = parts or {}

    edition = _edition(a)

    def put(name, df, sort_by=None, range_by=None):
        df = df if edition is None else df.drop("edition")
        df = store.with_comments(df, COLUMN_COMMENTS)
        store.write_product(df, paths[name], sort_by=sort_by, range_by=range_by)

    put("config", a.config.to_df(spark))
    put("fuel", parts.get("fuel", a.fuel), sort_by=["id_polygon"])
    put("residential", parts.get("residential", a.residential), sort_by=["id_polygon"])
    put("fuel_polygons", parts.get("fuel_polygons", a.fuel_polygons()), sort_by=["id_polygon"])
    put("residential_polygons", parts.get("residential_polygons", a.residential_polygons()),
        sort_by=["id_polygon"])
    pairs_path = f"{base}/_exposure_pairs"
    pairs = a.pairs() if pairs is None else pairs
    pairs.write.mode("errorifexists").partitionBy("tier").parquet(pairs_path)
    stored_pairs = spark.read.schema(pairs.schema).parquet(pairs_path)
    for t in iface_ops.TIERS:
        put(f"interface{t}", iface_ops.tier_pairs(stored_pairs, t), sort_by=["fuel_polygon", "pop_polygon"])
    iface = parts.get("interface")
    if iface is None:
        res = store.read_keyed(spark, target, "residential_polygons", {"run_id": run_id, "edition": edition})
        iface = iface_ops.interface(stored_pairs, res, a.srid)
    put("interface", iface, range_by=["exposed_ha", "id_polygon"], sort_by=["exposed_ha"])
    paths["_exposure_pairs"] = pairs_path
    return paths


def views(spark: SparkSession, target: str, polygons: DataFrame, record: dict | None = None,
          register: bool = True) -> dict[str, DataFrame]:
    """The three views over the stored products (registered as temp views)."""
    record = record or store.latest_commit(spark, target)

    def read(product):
        return store.read_keyed(spark, target, product, record)

    cfg = Config.from_row(read("config").collect()[0])
    fuel, res = read("fuel"), read("residential")
    out = {
        "intermix": mix_ops.intermix(res, fuel, cfg),
        "intermix_polygons": mix_ops.intermix_polygons(res, fuel, polygons, cfg),
        "interface_polygons": iface_ops.interface_polygons(read("interface"), polygons),
    }
    if register:
        for name, df in out.items():
            df.createOrReplaceTempView(name)
    return out


def manifest(spark: SparkSession, record: dict) -> DataFrame:
    rows = [(p, int(n)) for p, n in record["manifest"]]
    return spark.createDataFrame(rows, "product string, n_rows bigint")


def finish(a: Analysis, target: str, run_id: str, marks: dict) -> dict:
    """Count the products, commit the run and return its record."""
    spark = a.observations.sparkSession
    base = store.run_dir(target, run_id)
    counts = [(p, spark.read.parquet(f"{base}/{p}").count()) for p in STORED]
    record = {"run_id": run_id, "edition": _edition(a), "config_name": a.config.config_name,
              "parameters": parameters(a), "inputs": marks, "table_comments": TABLE_COMMENTS}
    v = views(spark, target, a.polygons, record, register=False)
    counts += [(name, v[name].count()) for name in VIEWS]
    record["manifest"] = counts
    store.commit(spark, target, run_id, {k: val for k, val in record.items() if k != "run_id"})
    views(spark, target, a.polygons, record)
    return record


def parameters(a: Analysis) -> str:
    """The values of the parameter set, to tell whether a stored run used the same."""
    return json.dumps(asdict(a.config), sort_keys=True, default=str)


def _edition(a: Analysis) -> str | None:
    eds = [r.edition for r in a.polygons.select("edition").distinct().limit(2).collect()]
    return eds[0] if len(eds) == 1 else None


def materialize(a: Analysis, target: str) -> DataFrame:
    """Validate, build, store and commit every product; return the manifest.

    The parameter set is validated when ``a`` is built; the key check runs
    before anything is written, so a failing build leaves earlier products as
    they were.
    """
    a.check_keys()
    marks = _input_marks(a)
    run_id = store.new_run_id()
    build_products(a, target, run_id)
    record = finish(a, target, run_id, marks)
    return manifest(a.observations.sparkSession, record)


def lookup(spark: SparkSession, target: str, column: str = "exposed_ha",
           lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Stored interface rows whose ``column`` lies in [lo, hi]; NULLs never match.

    Reads the committed interface table only; the range filter is pushed into
    the Parquet scan and skips files outside the range.
    """
    iface = store.read_product(spark, target, "interface")
    if column not in iface.columns:
        raise ValueError(f"interface has no column {column!r}")
    return iface.where(F.col(column).between(F.lit(lo), F.lit(hi))).select(*iface_ops.INTERFACE_COLUMNS)


#: Columns of the interface table that batches of lookups may ask for.
LOOKUP_COLUMNS = ("id_polygon", "isoperimetric_quotient", "exposed_ha",
                  *(f"exposure{t}_{what}" for what in ("cardinality", "fuel_ha") for t in iface_ops.TIERS))


def lookup_batch(spark: SparkSession, target: str, requests: Sequence[tuple[str, float, float]]) -> DataFrame:
    """Stored interface rows that answer each request (column, lowest and highest value).

    One scan answers all requests. ``request`` is the position from 1.
    """
    unknown = {column for column, _, _ in requests} - set(LOOKUP_COLUMNS)
    if unknown:
        raise ValueError(f"no lookups on {', '.join(sorted(unknown))}")
    iface = store.read_product(spark, target, "interface")
    wanted, answers = F.lit(False), []
    for i, (column, lo, hi) in enumerate(requests, start=1):
        fits = F.col(column).between(F.lit(lo), F.lit(hi))
        wanted = wanted | fits
        answers.append(F.when(fits, F.struct(F.lit(i).alias("request"), F.lit(column).alias("column_name"))))
    answers.append(F.lit(None).cast("struct<request:int,column_name:string>"))
    return iface.where(wanted).select(
        "id_polygon", "prevalent_exposure", F.inline(F.array_compact(F.array(*answers)))).select(
        "request", "column_name", "id_polygon", "prevalent_exposure")


def lookup_pairs(spark: SparkSession, target: str, end: str, ids: DataFrame) -> DataFrame:
    """Stored exposure pairs of all tiers whose ``end`` is among the ``id_polygon`` of ``ids``."""
    if end not in ("fuel_polygon", "pop_polygon"):
        raise ValueError(f"pairs have no end {end!r}")
    record = store.latest_commit(spark, target)
    tiers = [store.read_product(spark, target, f"interface{t}", record).select(
        F.lit(t).alias("tier"), "fuel_polygon", "pop_polygon", "accum_fuel_ha", "accum_pop_ha") for t in iface_ops.TIERS]
    pairs = tiers[0].unionAll(tiers[1]).unionAll(tiers[2])
    return pairs.join(ids.select(F.col("id_polygon").alias(end)), end, "left_semi").select(*tiers[0].columns)


def export_map_layers(a: Analysis, target: str) -> DataFrame:
    """Write intermix and interface polygons as map layers, one folder per layer and edition.

    Outline bytes are written unchanged. Returns the rows read back from the
    written files.
    """
    spark = a.observations.sparkSession
    iface = a.interface()  # first, as it stores the totals that intermix polygons are found by
    mix = mix_ops.intermix_polygons(a.residential, a.fuel, a.polygons, a.config, a.qualifying).select(
        F.lit("intermix").alias("layer"), "edition", "id_polygon",
        F.lit(None).cast("int").alias("prevalent_exposure"), "geom")
    inter = iface_ops.interface_polygons(iface, a.polygons).select(
        F.lit("interface").alias("layer"), "edition", "id_polygon", "prevalent_exposure", "geom")
    path = f"{target.rstrip('/')}/{store.new_run_id()}"
    layers = mix.unionByName(inter)
    layers.write.partitionBy("layer", "edition").parquet(path)
    return spark.read.schema(layers.schema).parquet(path).select("layer", "edition", "id_polygon", "prevalent_exposure", "geom")


def store_with_config(a: Analysis, target: str, result: DataFrame) -> DataFrame:
    """Store a result beside the parameter row that produced it; return the stored result."""
    spark = a.observations.sparkSession
    run_id = store.new_run_id()
    base = store.run_dir(target, run_id)
    store.write_product(a.config.to_df(spark), f"{base}/config")
    store.write_product(result, f"{base}/result")
    store.commit(spark, target, run_id, {"config_name": a.config.config_name})
    return spark.read.parquet(f"{base}/result")

