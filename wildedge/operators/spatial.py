"""Distributed spatial joins: outline intersection and exposure-zone pairs.

The plan is a partition-based spatial-merge join (Patel and DeWitt, SIGMOD
1996) on a regular grid of cells in degrees:

1. A kernel decodes each outline once and returns its bounding box; the
   fuel side's box is grown by the largest exposure distance, converted to
   degrees conservatively at the box's latitude.
2. Both sides are exploded to the cells their boxes cover, carrying only
   keys and boxes, and equi-joined on (edition, cell). Boxes that overlap
   are kept in the single cell holding the lower-left corner of their
   overlap, so each candidate pair appears once without a ``distinct``
   (Dittrich and Seeger, ICDE 2000).
3. Candidates are grouped per fuel polygon into buckets that hold a bounded
   number of outline bytes, so a large forest with many neighbours is spread
   over several tasks, however dense or detailed they are. Each bucket row
   carries the fuel outline once and a bounded list of housing outlines.
4. An Arrow kernel projects both outlines into the UTM plane of the fuel
   outline and measures the distances of many pairs at once. Where these leave
   it open whether a tier's zone is met, the zone is built and tested exactly.

No step is a cross join or a nested-loop join: every join has an equality
key, and adaptive execution splits cells that turn out hot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wildedge.functions import kernels, planar, wkb
from wildedge.functions.outline_sets import (
    box_gaps, distances as outline_distances, meet_zones, misplaced_hole, outline_set, rims)
from wildedge.operators.geography import GEODETIC_SRID, PLANAR_SRID, _arrow, spread

# Grid cell side in degrees (about 330 m by 260 m at 40 degrees north), a
# few times the median outline; planar cells are in metres.
DEFAULT_CELL_DEGREES = 0.003
DEFAULT_CELL_METRES = 300.0
# Bytes of partners' outlines handled per bucket of one polygon; one outline may exceed them.
BUCKET_BYTES = 256 * 1024
# Cells of one polygon whose candidates are counted off together.
CELLS_PER_COUNT = 4096
# Metres per degree of latitude, and of longitude at the equator, rounded
# down so that grown boxes are never too small.
_M_PER_DEG_LAT = 110_000.0
_M_PER_DEG_LON = 111_000.0
# Intersection tolerance: plane metres, and degrees for stored coordinates.
EPS_METRES = 1e-6
EPS_DEGREES = 1e-10
# Metres beyond a zone's distance from which on an outline is surely outside.
CLEAR = 1e-3
# Fuel polygons whose pairs are measured together.
ROWS_AT_ONCE = 256

_BOX_FIELDS = [T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")]


def default_cell(srid: int) -> float:
    return DEFAULT_CELL_METRES if srid == PLANAR_SRID else DEFAULT_CELL_DEGREES


def outline_boxes(polygons: DataFrame, key: str = "id_polygon") -> DataFrame:
    """(edition, key, box, n_bytes) of every outline row with at least one vertex."""
    src = spread(polygons.select("edition", key, "geom"), "edition", key)
    schema = T.StructType([src.schema["edition"], src.schema[key]] + _BOX_FIELDS + [T.StructField("n_bytes", T.IntegerType())])
    arrow_schema = pa.schema([(f.name, _arrow(f.dataType)) for f in schema.fields])

    def run(batches):
        for b in batches:
            st = kernels.outline_stats(b.column("geom"))
            ok = np.asarray(st["xmin"].is_valid())
            if not ok.any():
                continue
            idx = pa.array(np.nonzero(ok)[0])
            cols = {"edition": b.column("edition").take(idx), key: b.column(key).take(idx)}
            for n in ("xmin", "ymin", "xmax", "ymax"):
                cols[n] = st[n].take(idx)
            cols["n_bytes"] = pc.binary_length(b.column("geom").take(idx)).cast(pa.int32())
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return src.mapInArrow(run, schema)


def grow_boxes(boxes: DataFrame, distance: float, srid: int) -> DataFrame:
    """Grow boxes by ``distance`` metres (converted to degrees when geodetic)."""
    if distance <= 0:
        return boxes
    if srid == PLANAR_SRID:
        dx = dy = F.lit(distance * 1.001)
    else:
        dlat = distance * 1.01 / _M_PER_DEG_LAT + 1e-7
        dy = F.lit(dlat)
        lat = F.least(F.greatest(F.abs("ymin"), F.abs("ymax")) + F.lit(dlat), F.lit(89.0))
        dx = F.lit(distance * 1.01 / _M_PER_DEG_LON) / F.cos(F.radians(lat)) + F.lit(1e-7)
    return boxes.select(
        "*", (F.col("xmin") - dx).alias("gxmin"), (F.col("ymin") - dy).alias("gymin"),
        (F.col("xmax") + dx).alias("gxmax"), (F.col("ymax") + dy).alias("gymax")) \
        .drop("xmin", "ymin", "xmax", "ymax") \
        .withColumnsRenamed({"gxmin": "xmin", "gymin": "ymin", "gxmax": "xmax", "gymax": "ymax"})


def _cells(df: DataFrame, cell: float, pad: float) -> DataFrame:
    c = F.lit(cell)
    ix0, ix1 = F.floor((F.col("xmin") - pad) / c), F.floor((F.col("xmax") + pad) / c)
    iy0, iy1 = F.floor((F.col("ymin") - pad) / c), F.floor((F.col("ymax") + pad) / c)
    n = (ix1 - ix0 + 1) * (iy1 - iy0 + 1)
    return (df.withColumn("n_cells", n)
            .withColumn("cx", F.explode(F.sequence(ix0, ix1)))
            .withColumn("cy", F.explode(F.sequence(iy0, iy1))))


def grid_candidates(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                    cell: float, pad: float = 0.0, extra: Column | None = None) -> DataFrame:
    """Pairs of rows whose boxes overlap (within ``pad``), each listed once.

    ``left`` and ``right`` hold (edition, key, xmin, ymin, xmax, ymax, n_bytes).
    The result has (edition, left_key, right_key, n_cells, n_bytes), ``n_cells``
    being the number of cells the left box covers and ``n_bytes`` the size of
    the right outline.
    """
    lc = _cells(left, cell, pad).select(
        "edition", left_key, "n_cells", "cx", "cy",
        *[F.col(n).alias("l_" + n) for n in ("xmin", "ymin", "xmax", "ymax")])
    rc = _cells(right, cell, pad).select(
        "edition", right_key, "n_bytes", "cx", "cy",
        *[F.col(n).alias("r_" + n) for n in ("xmin", "ymin", "xmax", "ymax")])
    overlap = ((F.col("l_xmin") <= F.col("r_xmax") + pad) & (F.col("r_xmin") <= F.col("l_xmax") + pad)
               & (F.col("l_ymin") <= F.col("r_ymax") + pad) & (F.col("r_ymin") <= F.col("l_ymax") + pad))
    # reference point: lower-left corner of the (padded) overlap
    rx = F.greatest(F.col("l_xmin"), F.col("r_xmin") - pad)
    ry = F.greatest(F.col("l_ymin"), F.col("r_ymin") - pad)
    own = (F.floor((rx - pad) / F.lit(cell)) == F.col("cx")) & \
          (F.floor((ry - pad) / F.lit(cell)) == F.col("cy"))
    cond = overlap & own
    if extra is not None:
        cond = cond & extra
    return (lc.join(rc, ["edition", "cx", "cy"]).where(cond)
            .select("edition", left_key, right_key, "n_cells", "n_bytes"))


def _bucketed(cands: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Candidates with ``bucket``: partners of one left polygon, up to ``BUCKET_BYTES`` each.

    Only keys and sizes are shuffled. The partners of a polygon that covers very many cells
    are dealt to several groups first, so that no task counts them all.
    """
    dealt = cands.withColumn("deal", F.pmod(F.xxhash64(right_key), (F.col("n_cells") / CELLS_PER_COUNT + 1).cast("long")))
    so_far = Window.partitionBy("edition", left_key, "deal").orderBy(right_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    full = F.floor(F.sum("n_bytes").over(so_far) / BUCKET_BYTES)
    return dealt.withColumn("bucket", F.struct("deal", full.alias("full"))).drop("deal", "n_cells", "n_bytes")


# --------------------------------------------------------------------------
# exposure pairs


_PAIR_SCHEMA = T.StructType([
    T.StructField("edition", T.StringType()),
    T.StructField("tier", T.IntegerType()),
    T.StructField("fuel_polygon", T.LongType()),
    T.StructField("pop_polygon", T.LongType()),
    T.StructField("accum_fuel_ha", T.DoubleType()),
    T.StructField("accum_pop_ha", T.DoubleType()),
])


def _exposure_kernel(distances: tuple[float, ...], srid: int):
    arrow_schema = pa.schema([(f.name, _arrow(f.dataType)) for f in _PAIR_SCHEMA.fields])

    def run(batches):
        for b in batches:
            for start in range(0, b.num_rows, ROWS_AT_ONCE):
                rows = b.slice(start, ROWS_AT_ONCE)
                pops = rows.column("pops")
                houses = pops.flatten()
                row_of = np.repeat(np.arange(rows.num_rows), np.diff(np.asarray(pops.offsets)))
                i, j, tier = _reached(rows.column("fuel_geom"), houses.field("pop_geom"),
                                      row_of, distances, srid)
                if len(tier):
                    yield pa.RecordBatch.from_arrays([
                        rows.column("edition").take(i), pa.array(tier + 1, pa.int32()), rows.column("fuel_polygon").take(i),
                        houses.field("pop_polygon").take(j), rows.column("accum_fuel_ha").take(i),
                        houses.field("accum_pop_ha").take(j)], schema=arrow_schema)

    return run


def _reached(fuel_geoms: pa.Array, house_geoms: pa.Array, row_of: np.ndarray, distances: tuple[float, ...], srid: int):
    """Fuel row, housing row and tier (from 0) of every housing outline that a zone of its row's fuel meets.

    The distance between the outlines settles most pairs: a zone holds everything nearer than
    ``planar.SURE_REACH`` of its distance, and nothing farther than that distance. Straight out
    from a fuel edge it holds all of that distance. Others are tested against the zone itself,
    as are outlines whose holes lie in the wrong place: many at once where the outlines lie apart.
    """
    fuel, houses = wkb.try_decode_all(fuel_geoms), wkb.try_decode_all(house_geoms)
    drawn = np.array([o is not None and not o.is_empty for o in fuel], bool)
    j = np.flatnonzero(np.array([o is not None and not o.is_empty for o in houses], bool) & drawn[row_of])
    if not len(j):
        return j, j, j
    rows, i = np.unique(row_of[j], return_inverse=True)
    sources = [fuel[r] for r in rows]
    zones = None if srid == PLANAR_SRID else kernels.center_zones(sources)
    a = outline_set(sources, zones)
    b = outline_set([houses[k] for k in j], None if zones is None else zones[i])
    k = np.arange(len(j))
    near = ~(box_gaps(a, b, i, k) > max(distances) + CLEAR)
    i, k = i[near], k[near]
    apart, straight = outline_distances(a, b, i, k, sides=True)
    reach = np.where(straight, 1 - 1e-9, planar.SURE_REACH)
    faulty = np.array([misplaced_hole(o) for o in sources], bool)[i]
    hit = np.zeros((len(i), len(distances)), bool)
    open_ = np.ones(len(i), bool)
    shapes, drawn_zones, edges = {}, {}, None

    def meets(pair: int, d: float) -> bool:
        x, y = a.vertices(i[pair])
        if i[pair] not in shapes:
            shapes[i[pair]] = planar.shape(a.outlines[i[pair]], x - x[0], y - y[0])
        if (i[pair], d) not in drawn_zones:
            drawn_zones[i[pair], d] = planar.Zone(shapes[i[pair]], d)
        hx, hy = b.vertices(k[pair])
        return drawn_zones[i[pair], d].meets(planar.shape(b.outlines[k[pair]], hx - x[0], hy - y[0]), EPS_METRES)

    # zones grow with the distance: the widest comes first, and a pair is done at its first miss
    for t in sorted(range(len(distances)), key=lambda t: -distances[t]):
        d = distances[t]
        sure = (apart < reach * d) & ~faulty
        unsure = open_ & ~sure & ~(apart > d + CLEAR)
        together = np.flatnonzero(unsure & (apart > 0))
        if len(together):
            edges = edges or rims(a)
            sure[together] = meet_zones(a, edges, b, i[together], k[together], d, EPS_METRES)
            unsure[together] = False
        for pair in np.flatnonzero(unsure):
            sure[pair] = meets(pair, d)
        open_ &= sure
        hit[:, t] = open_
    pair, tier = np.nonzero(hit)
    return rows[i[pair]], j[k[pair]], tier


def with_outlines(cands: DataFrame, fuel: DataFrame, pop: DataFrame) -> DataFrame:
    """Candidate pairs as rows of one fuel polygon and a list of housing, with all outlines."""
    with_pop = _bucketed(cands, "fuel_polygon", "pop_polygon").join(
        pop.withColumnsRenamed({"id_polygon": "pop_polygon", "geom": "pop_geom"}),
        ["edition", "pop_polygon"])
    grouped = (with_pop.groupBy("edition", "fuel_polygon", "bucket")
               .agg(F.collect_list(F.struct("pop_polygon", "accum_pop_ha", "pop_geom")).alias("pops")))
    return grouped.join(
        fuel.withColumnsRenamed({"id_polygon": "fuel_polygon", "geom": "fuel_geom"}),
        ["edition", "fuel_polygon"]).drop("bucket")


def exposure_pairs(dense_fuel: DataFrame, residential_polys: DataFrame,
                   distances: tuple[float, float, float], srid: int = GEODETIC_SRID,
                   cell: float | None = None) -> DataFrame:
    """(edition, tier, fuel_polygon, pop_polygon, accum_fuel_ha, accum_pop_ha).

    One row per tier and pair of a dense fuel polygon and a housing polygon
    whose outline shares at least one point with the fuel polygon's zone at
    that tier's distance. A polygon pairs with itself; NULL, empty and
    unreadable outlines pair with nothing.
    """
    cell = cell or default_cell(srid)
    dmax = max(distances)
    fuel = dense_fuel.select("edition", "id_polygon", "geom", "accum_fuel_ha")
    pop = residential_polys.select("edition", "id_polygon", "geom", "accum_pop_ha")
    fb = grow_boxes(outline_boxes(fuel), dmax, srid).withColumnRenamed("id_polygon", "fuel_polygon")
    pb = outline_boxes(pop).withColumnRenamed("id_polygon", "pop_polygon")
    cands = grid_candidates(fb, pb, "fuel_polygon", "pop_polygon", cell)
    work = with_outlines(cands, fuel, pop)
    return work.mapInArrow(_exposure_kernel(tuple(float(d) for d in distances), srid), _PAIR_SCHEMA)


# --------------------------------------------------------------------------
# plain outline intersection


_JOIN_SCHEMA = T.StructType([
    T.StructField("edition", T.StringType()),
    T.StructField("id_a", T.LongType()),
    T.StructField("id_b", T.LongType()),
])


def _intersect_kernel(eps: float):
    arrow_schema = pa.schema([(f.name, _arrow(f.dataType)) for f in _JOIN_SCHEMA.fields])

    def run(batches):
        for b in batches:
            out = {"edition": [], "id_a": [], "id_b": []}
            ed = b.column("edition").to_pylist()
            ida = b.column("id_a").to_pylist()
            ga = b.column("geom_a").to_pylist()
            rights = b.column("rights")
            offsets = np.asarray(rights.offsets)
            offsets = offsets - offsets[0]
            flat = rights.flatten()
            idb = flat.field("id_b").to_pylist()
            gb = flat.field("geom_b").to_pylist()
            for i in range(b.num_rows):
                a = wkb.try_decode(ga[i])
                if a is None or a.is_empty:
                    continue
                sa = planar.shape(a)
                for j in range(offsets[i], offsets[i + 1]):
                    o = wkb.try_decode(gb[j])
                    if o is None or o.is_empty:
                        continue
                    if planar.shapes_meet(sa, planar.shape(o), eps):
                        out["edition"].append(ed[i])
                        out["id_a"].append(ida[i])
                        out["id_b"].append(idb[j])
            if out["id_a"]:
                yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return run


def intersecting_pairs(polygons: DataFrame, cell: float | None = None,
                       srid: int = GEODETIC_SRID) -> DataFrame:
    """Pairs of distinct ids a < b of an edition whose outlines share a point.

    Coordinates are used as stored with straight edges. Holes are real. When
    an id has several outline rows, the pair counts when any row of one meets
    any row of the other, and is listed once.
    """
    cell = cell or default_cell(srid)
    eps = EPS_METRES if srid == PLANAR_SRID else EPS_DEGREES
    rows = polygons.select("edition", "id_polygon", "geom")
    ob = outline_boxes(rows)
    left = ob.withColumnRenamed("id_polygon", "id_a")
    right = ob.withColumnRenamed("id_polygon", "id_b")
    cands = grid_candidates(left, right, "id_a", "id_b", cell, pad=eps,
                            extra=F.col("id_a") < F.col("id_b"))
    # an id with several outline rows is a candidate once, with all of them
    cands = cands.groupBy("edition", "id_a", "id_b").agg(F.max("n_cells").alias("n_cells"), F.sum("n_bytes").alias("n_bytes"))
    rgeo = rows.select("edition", F.col("id_polygon").alias("id_b"), F.col("geom").alias("geom_b"))
    with_b = _bucketed(cands, "id_a", "id_b").join(rgeo, ["edition", "id_b"])
    grouped = (with_b.groupBy("edition", "id_a", "bucket")
               .agg(F.collect_list(F.struct("id_b", "geom_b")).alias("rights")))
    lgeo = rows.select("edition", F.col("id_polygon").alias("id_a"), F.col("geom").alias("geom_a"))
    work = grouped.join(lgeo, ["edition", "id_a"]).select("edition", "id_a", "geom_a", "rights")
    hits = work.mapInArrow(_intersect_kernel(eps), _JOIN_SCHEMA)
    return hits.distinct()
