"""Outline decoding, validation, relabelling and ellipsoidal measures.

Decoding runs in Arrow-batched ``mapInArrow`` tasks that read only the key
and outline columns; every other column is joined back by key, so Catalyst
keeps pruning and pushing filters below the kernel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wildedge.functions import kernels, wkb

GEODETIC_SRID = kernels.GEODETIC_SRID
PLANAR_SRID = kernels.PLANAR_SRID

_STATS = [
    T.StructField("n_parts", T.IntegerType()),
    T.StructField("n_rings", T.IntegerType()),
    T.StructField("n_vertices", T.LongType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
]


def spread(df: DataFrame, *keys: str, merge: bool = True) -> DataFrame:
    """Hash-spread rows before a Python kernel.

    A scan of a few large files can yield fewer partitions than there are
    cores, and the Arrow kernels are CPU-bound. Adaptive execution merges the
    partitions that turn out small, unless ``merge`` is false: kernels that work
    long on few bytes would then leave most cores idle.
    """
    if merge:
        return df.repartition(*keys)
    # by a hash, since rows that a join has already dealt by the keys would stay in its merged partitions
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(*keys))


def _keys(df: DataFrame) -> list[str]:
    return [c for c in ("edition", "id_polygon") if c in df.columns]


def to_geography(polygons: DataFrame, srid: int = GEODETIC_SRID) -> DataFrame:
    """One row per outline row: parts, rings, vertices, bounds and reference system.

    NULL or unreadable outlines give NULL counts and bounds; an empty one gives
    zero counts and NULL bounds. Never fails on bad bytes.
    """
    keys = _keys(polygons)
    src = spread(polygons.select(*keys, "geom"), *keys)
    in_fields = [f for f in src.schema.fields if f.name != "geom"]
    schema = T.StructType(in_fields + _STATS + [T.StructField("srid", T.IntegerType())])

    def run(batches):
        for b in batches:
            cols = {n: b.column(n) for n in keys}
            cols.update(kernels.outline_stats(b.column("geom")))
            cols["srid"] = pa.array(np.full(b.num_rows, srid, np.int32))
            yield pa.RecordBatch.from_pydict(cols, schema=pa.schema(
                [(f.name, _arrow(f.dataType)) for f in schema.fields]))

    return src.mapInArrow(run, schema)


def with_srid(df: DataFrame, srid: int, column: str = "srid") -> DataFrame:
    """Relabel the reference system without moving any coordinate."""
    return df.withColumn(column, F.lit(srid).cast("int"))


def polygon_validation(polygons: DataFrame) -> DataFrame:
    """Outline rows that cannot serve as polygons, with the first reason.

    Reasons in order: null, unreadable, empty, short_ring, open_ring. Rows
    that pass are not listed.
    """
    keys = _keys(polygons)
    src = spread(polygons.select(*keys, "geom"), *keys)
    in_fields = [f for f in src.schema.fields if f.name != "geom"]
    schema = T.StructType(in_fields + [T.StructField("reason", T.StringType())])
    arrow_schema = pa.schema([(f.name, _arrow(f.dataType)) for f in schema.fields])

    def run(batches):
        for b in batches:
            reasons = [wkb.validation_reason(g) for g in b.column("geom").to_pylist()]
            keep = np.array([r is not None for r in reasons], dtype=bool)
            if not keep.any():
                continue
            idx = pa.array(np.nonzero(keep)[0])
            cols = {n: b.column(n).take(idx) for n in keys}
            cols["reason"] = pa.array([r for r in reasons if r is not None], pa.string())
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return src.mapInArrow(run, schema)


def measures(polygons: DataFrame, srid: int = GEODETIC_SRID, keep: list[str] | None = None) -> DataFrame:
    """Area (m², holes subtracted) and perimeter (m, all rings) of each outline row.

    On GRS80 for longitude / latitude outlines, in the plane for SRID 0. NULL
    or unreadable outlines give NULL; empty ones 0. ``keep`` names extra
    columns carried through unchanged (keys are always kept).
    """
    keys = _keys(polygons)
    carried = keys + [c for c in (keep or []) if c not in keys]
    src = spread(polygons.select(*carried, "geom"), *keys)
    in_fields = [f for f in src.schema.fields if f.name != "geom"]
    schema = T.StructType(in_fields + [T.StructField("area_m2", T.DoubleType()),
                                       T.StructField("perimeter_m", T.DoubleType())])
    arrow_schema = pa.schema([(f.name, _arrow(f.dataType)) for f in schema.fields])

    def run(batches):
        for b in batches:
            cols = {n: b.column(n) for n in carried}
            cols.update(kernels.outline_measures(b.column("geom"), srid))
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return src.mapInArrow(run, schema)


def isoperimetric_quotient(measured: DataFrame) -> DataFrame:
    """4 pi area / perimeter squared: 1 for a circle, pi/4 for a square.

    NULL when the perimeter is 0 or NULL.
    """
    p = F.col("perimeter_m")
    q = F.when(p > 0, F.lit(4 * np.pi) * F.col("area_m2") / F.pow(p, 2))
    return measured.withColumn("quotient", q)


def _arrow(dt: T.DataType) -> pa.DataType:
    return {
        T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.ShortType(): pa.int16(),
        T.DoubleType(): pa.float64(), T.StringType(): pa.string(), T.BinaryType(): pa.binary(),
        T.BooleanType(): pa.bool_(),
    }[dt]


def project_to_utm(polygons: DataFrame, zone: int) -> DataFrame:
    """Outlines re-expressed as easting / northing metres in one UTM zone (GRS80).

    Returns the same rows with ``geom`` replaced by planar WKB (same parts
    and rings); NULL and unreadable outlines stay NULL.
    """
    from wildedge.functions import geodesy

    cols = polygons.columns

    def run(batches):
        for b in batches:
            out = []
            for o in wkb.try_decode_all(b.column("geom")):
                if o is None:
                    out.append(None)
                    continue
                x, y = geodesy.utm_forward(o.xs, o.ys, zone) if not o.is_empty else (o.xs, o.ys)
                out.append(wkb.encode(wkb.Outline(x, y, o.ring_sizes, o.part_sizes)))
            i = b.schema.get_field_index("geom")
            yield b.set_column(i, "geom", pa.array(out, pa.binary()))

    return spread(polygons, *_keys(polygons)).mapInArrow(run, polygons.schema).select(*cols)
