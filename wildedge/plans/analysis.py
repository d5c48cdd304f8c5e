"""One analysis run: the inputs of an edition (or all editions) and a parameter set.

:class:`Analysis` builds every product lazily from the two input frames and
the validated parameters, so a job that needs several products shares their
plans (Spark reuses identical exchanges within a job).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildedge.operators import cover, interface as iface_ops
from wildedge.operators import polygons as poly_ops
from wildedge.operators.geography import GEODETIC_SRID
from wildedge.operators.spatial import exposure_pairs
from wildedge.session import has_checkpoint_root
from wildedge.sources.config import Config, load_config
from wildedge.sources.tables import read_observations, read_polygons, table_path
from wildedge.storage import stored

log = logging.getLogger("wildedge")

OBSERVATIONS = "cover_values"
POLYGONS = "polygon_geoms"
CONFIGS = "wui_config"


@dataclass
class Analysis:
    """Products of one parameter set over the given observations and outlines."""

    observations: DataFrame
    polygons: DataFrame
    config: Config
    srid: int = GEODETIC_SRID
    cell: float | None = None
    checked: set[str] = field(default_factory=set, init=False)
    kept: bool = field(default=False, init=False)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str,
                    edition: str | Sequence[str] | None = "s2005",
                    config_name: str = "default", with_loaded_at: bool = False) -> "Analysis":
        cfg = load_config(spark, table_path(data_dir, CONFIGS), config_name)
        return cls(read_observations(spark, table_path(data_dir, OBSERVATIONS), edition, with_loaded_at),
                   read_polygons(spark, table_path(data_dir, POLYGONS), edition, with_loaded_at), cfg)

    # rows -----------------------------------------------------------------
    @cached_property
    def fuel(self) -> DataFrame:
        return cover.fuel(self.observations, self.config)

    @cached_property
    def residential(self) -> DataFrame:
        return cover.residential(self.observations, self.config)

    @cached_property
    def totals(self) -> DataFrame:
        """Fuel and housing totals per polygon, from one scan of the observations."""
        return cover.polygon_totals(self.observations, self.config)

    def keep_totals(self) -> None:
        """Store the totals, for products that need them several times.

        Each use would otherwise read and sum all observations again. Without a shared
        folder the totals stay a plan.
        """
        if not self.kept and has_checkpoint_root(self.observations.sparkSession):
            self.totals = stored(self.totals, "polygon-totals")
            self.__dict__.pop("_outlined", None)
            self.__dict__.pop("qualifying", None)
            self.kept = True

    # checks ---------------------------------------------------------------
    def check_keys(self, *kinds: str) -> None:
        """Fail when a polygon of these kinds (fuel, pop; both if none is named) has several outline rows."""
        new = set(kinds or ("fuel", "pop")) - self.checked
        if new:
            fuel, pop = (self.totals.where(F.col(f"n_{k}_rows") > 0) if k in new else None for k in ("fuel", "pop"))
            poly_ops.require_unique_outlines(fuel, pop, self.polygons)
            self.checked |= new

    # polygon products -----------------------------------------------------
    @cached_property
    def qualifying(self) -> DataFrame:
        thr = self.config.intermix_min_fuel_area
        cond = (F.col("n_pop_rows") > 0) & (F.col("n_fuel_rows") > 0)
        cond = cond & (F.col("accum_fuel_rel_area") >= F.lit(thr)) if thr is not None else F.lit(False)
        return self.totals.where(cond).select(
            "edition", "id_polygon", "accum_pop_rel_area", "accum_pop_ha",
            "accum_fuel_rel_area", "accum_fuel_ha")

    @cached_property
    def _outlined(self) -> DataFrame:
        return self.totals.join(self.polygons.select("edition", "id_polygon", "geom"),
                                ["edition", "id_polygon"])

    def fuel_polygons(self) -> DataFrame:
        self.check_keys("fuel")
        return self._outlined.where(F.col("n_fuel_rows") > 0).select(
            "edition", "id_polygon", "geom", "accum_fuel_rel_area", "accum_fuel_ha")

    def residential_polygons(self) -> DataFrame:
        self.check_keys("pop")
        return self._outlined.where(F.col("n_pop_rows") > 0).select(
            "edition", "id_polygon", "geom", "accum_pop_rel_area", "accum_pop_ha")

    def dense_fuel_polygons(self) -> DataFrame:
        return poly_ops.dense_fuel_polygons(self.fuel_polygons(), self.config)

    # interface ------------------------------------------------------------
    def pairs(self, housing: DataFrame | None = None) -> DataFrame:
        """Exposure pairs of all three tiers, with a ``tier`` column.

        ``housing`` limits them to some of the residential polygons.
        """
        self.check_keys()
        self.keep_totals()
        if not self.config.fuel_cover_ids:
            dense = self.dense_fuel_polygons().where(F.lit(False))
        else:
            dense = self.dense_fuel_polygons()
        return exposure_pairs(dense, self.residential_polygons() if housing is None else housing, self.config.distances,
                              self.srid, self.cell)

    def interface(self, pairs: DataFrame | None = None) -> DataFrame:
        pairs = self.pairs() if pairs is None else pairs
        return iface_ops.interface(pairs, self.residential_polygons(), self.srid)


def editions_present(observations: DataFrame, polygons: DataFrame) -> list[str]:
    """Editions with rows in both tables (a handful of values, read on the driver)."""
    a = observations.select("edition").distinct()
    b = polygons.select("edition").distinct()
    return sorted(r.edition for r in a.join(b, "edition").collect())


def editions_with_duplicates(analysis: Analysis) -> list[str]:
    """Editions whose build would fail on repeated outline rows."""
    dups = poly_ops.duplicate_keys(analysis.fuel, analysis.residential, analysis.polygons)
    return sorted(r.edition for r in dups.select("edition").distinct().collect())
