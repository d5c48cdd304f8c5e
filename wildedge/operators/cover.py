"""Classification of cover observations into fuel and housing, and their totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildedge.functions.attributes import attribute_code, is_code_text
from wildedge.sources.config import Config

ROW_COLUMNS = ["edition", "id_polygon", "category", "rel_area", "ha"]

# What an observation says; rows that agree in all of these repeat each other.
OBSERVATION_COLUMNS = ("id_polygon", "id_coberturas", "atributos", "superf_por", "superf_ha")


def _codes(values) -> list[int]:
    return [int(v) for v in values]


def fuel(observations: DataFrame, cfg: Config) -> DataFrame:
    """Observations whose land-cover code is a fuel code.

    NULL codes never match and an empty code list gives no rows. The attribute
    text plays no part. Repeats stay separate rows; shares and hectares are
    passed through, NULLs kept.
    """
    ids = _codes(cfg.fuel_cover_ids)
    cond = F.col("id_coberturas").isin(ids) if ids else F.lit(False)
    return observations.where(cond).select(
        "edition", "id_polygon",
        F.col("id_coberturas").alias("category"),
        F.col("superf_por").alias("rel_area"),
        F.col("superf_ha").alias("ha"))


def residential(observations: DataFrame, cfg: Config) -> DataFrame:
    """Observations whose attribute text is a housing code; the code is the category.

    The text is trimmed of U+0020 spaces only and must then be exactly two
    characters reading as a base-10 integer listed as a housing code. Lists,
    tabs, newlines, non-ASCII digits and other lengths never match and never
    fail the job. The land-cover code plays no part, so a row can also be fuel.
    """
    ids = _codes(cfg.residential_attr_ids)
    code = attribute_code(F.col("atributos"))
    rows = observations.select(
        "edition", "id_polygon", code.alias("category"),
        F.col("superf_por").alias("rel_area"), F.col("superf_ha").alias("ha"))
    cond = F.col("category").isin(ids) if ids else F.lit(False)
    return rows.where(cond)


def cover_sums(rows: DataFrame, prefix: str) -> DataFrame:
    """Per polygon: summed share and hectares and the row count of ``rows``.

    Columns ``accum_{prefix}_rel_area``, ``accum_{prefix}_ha`` and
    ``n_{prefix}_rows``. Sums ignore NULLs (NULL when all are NULL), count
    repeats every time and are not capped at 100. The aggregate is combined
    map-side before the shuffle on the polygon key.
    """
    return rows.groupBy("edition", "id_polygon").agg(
        F.sum("rel_area").alias(f"accum_{prefix}_rel_area"),
        F.sum("ha").alias(f"accum_{prefix}_ha"),
        F.count(F.lit(1)).alias(f"n_{prefix}_rows"))


def polygon_totals(observations: DataFrame, cfg: Config) -> DataFrame:
    """Fuel and housing totals of every polygon from one scan and one aggregate.

    Columns ``accum_fuel_rel_area``, ``accum_fuel_ha``, ``n_fuel_rows`` and the
    same for ``pop``. Each row is classified on the fly and summed into both
    covers by conditional sums, so the observation table is read once and
    shuffled once (map-side combined) for every polygon product.
    """
    fids = _codes(cfg.fuel_cover_ids)
    rids = _codes(cfg.residential_attr_ids)
    is_fuel = F.col("id_coberturas").isin(fids) if fids else F.lit(False)
    is_pop = attribute_code(F.col("atributos")).isin(rids) if rids else F.lit(False)
    rows = observations.select("edition", "id_polygon", is_fuel.alias("f"), is_pop.alias("p"),
                               "superf_por", "superf_ha").where(F.col("f") | F.col("p"))
    return rows.groupBy("edition", "id_polygon").agg(
        F.sum(F.when(F.col("f"), F.col("superf_por"))).alias("accum_fuel_rel_area"),
        F.sum(F.when(F.col("f"), F.col("superf_ha"))).alias("accum_fuel_ha"),
        F.count_if(F.col("f")).alias("n_fuel_rows"),
        F.sum(F.when(F.col("p"), F.col("superf_por"))).alias("accum_pop_rel_area"),
        F.sum(F.when(F.col("p"), F.col("superf_ha"))).alias("accum_pop_ha"),
        F.count_if(F.col("p")).alias("n_pop_rows"))


def cover_totals(fuel_rows: DataFrame, residential_rows: DataFrame) -> DataFrame:
    """One row per polygon and cover ('fuel' or 'residential') with its totals."""
    tagged = (fuel_rows.withColumn("cover", F.lit("fuel"))
              .unionByName(residential_rows.withColumn("cover", F.lit("residential"))))
    return tagged.groupBy("edition", "id_polygon", "cover").agg(
        F.sum("rel_area").alias("accum_rel_area"),
        F.sum("ha").alias("accum_ha"),
        F.count(F.lit(1)).alias("n_rows"))


def cover_category_totals(observations: DataFrame, cfg: Config) -> DataFrame:
    """Per land-cover code (NULL forming one group): rows, share and hectare sums.

    ``is_fuel`` marks the codes listed as fuel (false for NULL). The hot code
    that holds a large share of all rows is combined map-side, so no task sees
    more than its own partition of it.
    """
    ids = _codes(cfg.fuel_cover_ids)
    is_fuel = F.coalesce(F.col("id_coberturas").isin(ids), F.lit(False)) if ids else F.lit(False)
    return (observations.groupBy("edition", "id_coberturas").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("superf_por").alias("rel_area_sum"),
        F.sum("superf_ha").alias("ha_sum"))
        .withColumn("is_fuel", is_fuel))


def unparsed_attributes(observations: DataFrame) -> DataFrame:
    """Distinct attribute texts that the housing test silently skips.

    A text is reported when it is not NULL, not empty after trimming U+0020
    spaces, and not a readable two-character code. The stored text is returned
    unchanged with the number of rows carrying it.
    """
    a = F.col("atributos")
    skipped = a.isNotNull() & (F.length(F.btrim(a, F.lit(" "))) > 0) & ~is_code_text(a)
    return (observations.where(skipped)
            .groupBy("edition", "atributos").agg(F.count(F.lit(1)).alias("n_rows")))


def repeated_observations(observations: DataFrame) -> DataFrame:
    """Groups of identical observations delivered more than once.

    Rows agree when all five observation columns are equal, NULL matching
    NULL (grouping treats NULLs as one value). Needs ``loaded_at`` to count
    the distinct deliveries among the copies.
    """
    keys = ["edition", *OBSERVATION_COLUMNS]
    return (observations.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("loaded_at").alias("n_deliveries"))
        .where(F.col("n_rows") >= 2))
