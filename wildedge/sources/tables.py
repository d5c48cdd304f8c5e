"""Scans of the observation and outline tables.

Both tables hold every survey edition, told apart by an ``edition`` column; an
edition is a complete map of its own and editions are never mixed. Every scan
therefore keeps ``edition`` as the leading key column, and a single-edition
scan is an equality filter on it, which Spark pushes into the Parquet reader
(row-group skipping, or partition pruning when the files are partitioned by
edition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared columns of the cover observations (one row per observation).
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("id_polygon", T.LongType()),
    T.StructField("id_coberturas", T.ShortType()),
    T.StructField("atributos", T.StringType()),
    T.StructField("superf_por", T.DoubleType()),
    T.StructField("superf_ha", T.DoubleType()),
])

# Declared columns of the outlines (one row per polygon and edition).
POLYGON_SCHEMA = T.StructType([
    T.StructField("id_polygon", T.LongType()),
    T.StructField("geom", T.BinaryType()),
])

# Stored types that can be read as a declared type without loss.
_WIDENING = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.ShortType(): (T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.DoubleType(), T.FloatType()),
    T.StringType(): (T.StringType(),),
    T.BinaryType(): (T.BinaryType(),),
}


class SchemaError(ValueError):
    """A table lacks a declared column or stores it with an unreadable type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _load(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def _typed(df: DataFrame, schema: T.StructType, extra: Sequence[str]) -> DataFrame:
    """Check names and types against ``schema`` and cast safe widenings."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    missing += [c for c in extra if c not in stored]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")
    bad = [f"{f.name} is {stored[f.name].simpleString()}, expected "
           f"{f.dataType.simpleString()}"
           for f in schema.fields if stored[f.name] not in _WIDENING[f.dataType]]
    if bad:
        raise SchemaError("; ".join(bad))
    cols = [F.col(c) for c in extra]
    cols += [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def _editions(df: DataFrame, edition: str | Sequence[str] | None) -> DataFrame:
    if edition is None:
        return df
    if isinstance(edition, str):
        return df.where(F.col("edition") == F.lit(edition))
    return df.where(F.col("edition").isin(list(edition)))


def read_observations(spark: SparkSession, source: str | DataFrame,
                      edition: str | Sequence[str] | None = None,
                      with_loaded_at: bool = False) -> DataFrame:
    """Cover observations with their declared types, ``edition`` first.

    Rows are never dropped or altered: exact repeats and late deliveries stay,
    text is not trimmed. Fails with :class:`SchemaError` when a column is
    missing or stored with a type that cannot be read as the declared one.
    """
    extra = ["edition"] + (["loaded_at"] if with_loaded_at else [])
    df = _typed(_load(spark, source), OBSERVATION_SCHEMA, extra)
    return _editions(df, edition)


def read_polygons(spark: SparkSession, source: str | DataFrame,
                  edition: str | Sequence[str] | None = None,
                  with_loaded_at: bool = False) -> DataFrame:
    """Polygon keys and outline bytes exactly as stored, ``edition`` first.

    Repeated and conflicting rows are kept; outlines are not decoded here.
    """
    extra = ["edition"] + (["loaded_at"] if with_loaded_at else [])
    df = _typed(_load(spark, source), POLYGON_SCHEMA, extra)
    return _editions(df, edition)


def select_edition(observations: DataFrame, polygons: DataFrame,
                   editions: Sequence[str]) -> str:
    """The first of ``editions`` that has rows in both tables.

    Names match exactly. Only the distinct editions (a handful of values)
    reach the driver; the scans read the ``edition`` column alone.
    """
    wanted = list(editions)
    if not wanted:
        raise ValueError("no edition given")
    in_obs = observations.where(F.col("edition").isin(wanted)) \
        .select("edition").distinct()
    in_poly = polygons.where(F.col("edition").isin(wanted)) \
        .select("edition").distinct()
    present = {r.edition for r in in_obs.join(in_poly, "edition").collect()}
    for name in wanted:
        if name in present:
            return name
    raise ValueError(f"none of the editions {wanted} has rows in both tables")
