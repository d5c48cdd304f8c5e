"""Named parameter sets of the analysis.

A parameter set holds the cover codes that count as fuel, the attribute codes
that count as housing, the two fuel thresholds (percent of a polygon) and the
three exposure distances (metres). One set drives one run; it is read once on
the driver and enters the plans as literals, so Spark folds it into the
pushed filters and join conditions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONFIG_SCHEMA = T.StructType([
    T.StructField("config_name", T.StringType()),
    T.StructField("fuel_cover_ids", T.ArrayType(T.ShortType())),
    T.StructField("residential_attr_ids", T.ArrayType(T.ShortType())),
    T.StructField("intermix_min_fuel_area", T.DoubleType()),
    T.StructField("exposure_distance1", T.DoubleType()),
    T.StructField("exposure_distance2", T.DoubleType()),
    T.StructField("exposure_distance3", T.DoubleType()),
    T.StructField("interface_min_fuel_area", T.DoubleType()),
])


class ConfigError(ValueError):
    """A parameter set is missing, repeated or invalid."""


@dataclass(frozen=True)
class Config:
    """One validated parameter set.

    Thresholds are inclusive percentages on the fuel side; ``None`` means
    nothing reaches them. Distances are metres, one per exposure tier; zero
    means the fuel polygon itself, and they need not ascend.
    """

    config_name: str = "default"
    fuel_cover_ids: tuple[int, ...] = (312, 313, 316, 320)
    residential_attr_ids: tuple[int, ...] = (21, 22, 23, 24)
    intermix_min_fuel_area: float | None = 50.0
    exposure_distance1: float = 10.0
    exposure_distance2: float = 30.0
    exposure_distance3: float = 100.0
    interface_min_fuel_area: float | None = 75.0

    def __post_init__(self):
        if self.fuel_cover_ids is None or self.residential_attr_ids is None:
            raise ConfigError(f"{self.config_name}: a code list is NULL")
        for tier, d in enumerate(self.distances, start=1):
            if d is None or (isinstance(d, float) and math.isnan(d)):
                raise ConfigError(f"{self.config_name}: exposure_distance{tier} is NULL")
            if d < 0:
                raise ConfigError(f"{self.config_name}: exposure_distance{tier} is negative")
        object.__setattr__(self, "fuel_cover_ids",
                           tuple(int(v) for v in self.fuel_cover_ids if v is not None))
        object.__setattr__(self, "residential_attr_ids",
                           tuple(int(v) for v in self.residential_attr_ids if v is not None))

    @property
    def distances(self) -> tuple[float, float, float]:
        return (self.exposure_distance1, self.exposure_distance2, self.exposure_distance3)

    @property
    def max_distance(self) -> float:
        return max(self.distances)

    @classmethod
    def from_row(cls, row: Row) -> "Config":
        d = row.asDict()
        return cls(
            config_name=d["config_name"],
            fuel_cover_ids=d["fuel_cover_ids"],
            residential_attr_ids=d["residential_attr_ids"],
            intermix_min_fuel_area=_opt(d["intermix_min_fuel_area"]),
            exposure_distance1=d["exposure_distance1"],
            exposure_distance2=d["exposure_distance2"],
            exposure_distance3=d["exposure_distance3"],
            interface_min_fuel_area=_opt(d["interface_min_fuel_area"]),
        )

    def to_df(self, spark: SparkSession) -> DataFrame:
        """The set as a one-row table with the stored column types."""
        row = (self.config_name, list(self.fuel_cover_ids), list(self.residential_attr_ids),
               self.intermix_min_fuel_area, float(self.exposure_distance1),
               float(self.exposure_distance2), float(self.exposure_distance3),
               self.interface_min_fuel_area)
        return spark.createDataFrame([row], CONFIG_SCHEMA)


def _opt(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return float(v)


def read_config_table(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The parameter table with its declared column types."""
    df = source if isinstance(source, DataFrame) else (
        spark.read.parquet(source) if "/" in source else spark.table(source))
    missing = [f.name for f in CONFIG_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ConfigError(f"parameter table lacks {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in CONFIG_SCHEMA.fields])


def load_config(spark: SparkSession, source: str | DataFrame,
                config_name: str = "default") -> Config:
    """Read and validate the set named exactly ``config_name``.

    Raises :class:`ConfigError` when no row or several rows carry the name, a
    code list is NULL, or a distance is NULL or negative.
    """
    rows = (read_config_table(spark, source)
            .where(F.col("config_name") == F.lit(config_name))
            .limit(2).collect())
    if not rows:
        raise ConfigError(f"no parameter set named {config_name!r}")
    if len(rows) > 1:
        raise ConfigError(f"several parameter sets named {config_name!r}")
    return Config.from_row(rows[0])


def validate_configs(spark: SparkSession, source: str | DataFrame
                     ) -> tuple[list[Config], dict[str, str]]:
    """Every stored set, split into the accepted ones and the rejected ones.

    The parameter table is small and does not grow with the data, so it is
    read on the driver. Returns the accepted sets in name order and a mapping
    of rejected names to the reason.
    """
    accepted, rejected = [], {}
    rows = read_config_table(spark, source).collect()
    names = [r.config_name for r in rows]
    for row in sorted(rows, key=lambda r: r.config_name):
        if names.count(row.config_name) > 1:
            rejected[row.config_name] = "several parameter sets share the name"
            continue
        try:
            accepted.append(Config.from_row(row))
        except ConfigError as exc:
            rejected[row.config_name] = str(exc)
    return accepted, rejected
