"""Exposure zones as measurable regions and as map outlines.

The zone of a fuel polygon at distance ``d`` is drawn in the UTM plane (GRS80)
of the zone number holding the centre of the polygon's bounding box: the
outline grown by ``d`` with two chords per quarter circle at convex corners,
holes shrunk by ``d``. See :mod:`wildedge.functions.planar`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildedge.functions import geodesy, kernels, planar, rings, wkb
from wildedge.functions.outline_sets import misplaced_hole, outline_set
from wildedge.functions.zone_area import enclosed, rim, rims
from wildedge.operators.geography import GEODETIC_SRID, PLANAR_SRID, spread


def _oriented_piece_rings(p: planar.Pieces):
    polys = []
    for i in range(len(p)):
        x, y = p.px[i], p.py[i]
        keep = np.ones(len(x), dtype=bool)
        keep[1:] = (x[1:] != x[:-1]) | (y[1:] != y[:-1])
        x, y = x[keep], y[keep]
        if len(x) > 1 and x[0] == x[-1] and y[0] == y[-1]:
            x, y = x[:-1], y[:-1]
        if len(x) < 3:
            continue
        if planar.signed_area(x, y) < 0:
            x, y = x[::-1], y[::-1]
        polys.append([(x, y)])
    return polys


def zone_region(s: planar.Shape, d: float):
    """The zone as a list of polygons (outline and pieces) whose union it is."""
    polys = []
    for ring in s.rings:  # a shell runs counter-clockwise, its holes follow it clockwise
        if not polys or planar.signed_area(*ring) > 0:
            polys.append([ring])
        else:
            polys[-1].append(ring)
    if d > 0:
        polys += _oriented_piece_rings(planar.zone_pieces(s, d))
    return polys


#: Bytes of an outline whose edges one task judges: about 2,000 vertices.
RUN_BYTES = 32_000
#: Bytes of outlines whose zones are drawn together, and how many at once.
SMALL_BYTES = 1_000
ZONES_AT_ONCE = 128
KEYS = ("edition", "id_polygon", "tier", "distance")
_KEYS = "edition string, id_polygon long, tier int, distance double, "
_EDGES = _KEYS + "utm_zone int, area double, left double, bottom double, edges binary"
_KINDS = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
_OUTLINES = _KEYS + "utm_zone int, geom binary, zone_area double"


def _arrow_schema(columns: str) -> pa.Schema:
    return pa.schema([(name, _KINDS[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def small_zones(fuel_polys: DataFrame, distances: tuple[float, float, float], srid: int = GEODETIC_SRID,
                geodetic: bool = True, areas_only: bool = False) -> DataFrame:
    """Zones and areas of outlines with few vertices, many of which are drawn at once."""
    schema = _arrow_schema(_OUTLINES)

    def draw(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ZONES_AT_ONCE):
                rows = batch.slice(start, ZONES_AT_ONCE)
                outlines = [wkb.try_decode(g) for g in rows.column("geom").to_pylist()]
                at = [i for i, o in enumerate(outlines) if o is not None and not o.is_empty]
                zones = None if srid == PLANAR_SRID else np.array([kernels.center_zone(outlines[i]) for i in at], np.int64)
                shapes, corner, alone = [], np.zeros((len(at), 2)), []
                if at:
                    drawn = outline_set([outlines[i] for i in at], zones)
                    corner = np.stack([drawn.x[drawn.first[:-1]], drawn.y[drawn.first[:-1]]], axis=1)
                    shapes = [planar.shape(o, *(c - c[0] for c in drawn.vertices(i))) for i, o in enumerate(drawn.outlines)]
                    alone = [i for i, o in enumerate(drawn.outlines) if misplaced_hole(o)]
                utm = np.full(rows.num_rows, None)
                utm[at] = zones
                for tier, d in enumerate(distances, start=1):
                    area, geoms = np.full(rows.num_rows, None), np.full(rows.num_rows, None)
                    if at:
                        of, *edges = _edges(shapes, alone, d)
                        x0, y0, x1, y1 = edges
                        area[at] = np.bincount(of, 0.5 * (x0 * y1 - x1 * y0), len(at))
                        if not areas_only:
                            geoms[at] = _encoded(rings.regions(*edges, of, len(at)), corner, zones if geodetic else None)
                    yield pa.RecordBatch.from_arrays([
                        rows.column("edition"), rows.column("id_polygon"), pa.array([tier] * rows.num_rows, pa.int32()),
                        pa.array([float(d)] * rows.num_rows), pa.array(utm, pa.int32()), pa.array(geoms, pa.binary()),
                        pa.array(area, pa.float64())], schema=schema)

    rows = spread(fuel_polys.select("edition", "id_polygon", "geom"), "edition", "id_polygon", merge=False)
    return rows.mapInArrow(draw, _OUTLINES)


def _edges(shapes: list[planar.Shape], alone: list[int], d: float) -> list[np.ndarray]:
    """Edges of all zones with the number of their outline; those in ``alone`` have misplaced holes and are judged singly."""
    found = rims(shapes, d)
    rest = ~np.isin(found[0], alone)
    singly = [(i, rim(shapes[i], d)) for i in alone]
    parts = [[c[rest] for c in found]] + [[np.full(len(edges[0]), i), *edges] for i, edges in singly]
    return [np.concatenate(column) for column in zip(*parts)]


def _encoded(regions: list, corner: np.ndarray, zones: np.ndarray | None) -> np.ndarray:
    """Regions that count from a corner as WKB in their plane, or in longitude and latitude out of UTM zones."""
    found = np.full(len(regions), None)
    at = [i for i, r in enumerate(regions) if r is not None]
    if at:
        sizes = [regions[i].n_vertices for i in at]
        x, y = (np.concatenate([getattr(regions[i], c) for i in at]) + np.repeat(corner[at, k], sizes) for k, c in ((0, "xs"), (1, "ys")))
        if zones is not None:
            x, y = geodesy.utm_inverse(x, y, np.repeat(zones[at], sizes))
        cuts = np.cumsum(sizes)[:-1]
        for i, xs, ys in zip(at, np.split(x, cuts), np.split(y, cuts)):
            found[i] = wkb.encode(wkb.Outline(xs, ys, regions[i].ring_sizes, regions[i].part_sizes))
    return found


def _by_size(fuel_polys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with small or no outlines, and those with large ones."""
    large = F.coalesce(F.length("geom") > SMALL_BYTES, F.lit(False))
    return fuel_polys.where(~large), fuel_polys.where(large)


def zone_edges(fuel_polys: DataFrame, distances: tuple[float, float, float], srid: int = GEODETIC_SRID,
               areas_only: bool = False) -> DataFrame:
    """The boundary of each polygon's zone at each tier, as runs of edges.

    An outline gives as many rows as it has runs of about 2,000 vertices, so that those of
    a large forest are judged in parallel. Each has the run's part of the zone's area and
    its edges, as four rows of numbers that count from ``left`` and ``bottom``. NULL, empty
    or unreadable outlines give one row without them.
    """
    tiers = F.explode(F.array(*(F.struct(F.lit(t).alias("tier"), F.lit(float(d)).alias("distance"))
                                for t, d in enumerate(distances, start=1))))
    runs = F.greatest(F.lit(1), F.ceil(F.length("geom") / RUN_BYTES).cast("int"))
    src = fuel_polys.select("edition", "id_polygon", "geom", F.coalesce(runs, F.lit(1)).alias("runs"), tiers.alias("t")).select(
        "edition", "id_polygon", "t.*", "runs", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)).alias("run"), "geom")
    src = spread(src, "edition", "id_polygon", "tier", "run", merge=False)

    schema = _arrow_schema(_EDGES)

    def judge(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                found = (None,) * 5
                outline = wkb.try_decode(row["geom"])
                if outline is not None and not outline.is_empty:
                    zone = None if srid == PLANAR_SRID else kernels.center_zone(outline)
                    x, y = kernels.to_plane(outline, srid, zone)
                    edges = rim(planar.shape(outline, x - x[0], y - y[0]), row["distance"], row["run"], row["runs"])
                    found = (zone, enclosed(*edges), x[0], y[0], None if areas_only else np.stack(edges).tobytes())
                rows.append((*(row[k] for k in KEYS), *found))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    return src.mapInArrow(judge, _EDGES)


def zone_areas(fuel_polys: DataFrame, distances: tuple[float, float, float], srid: int = GEODETIC_SRID) -> DataFrame:
    """Area (m², overlaps counted once) of each polygon's zone at each tier.

    NULL, empty or unreadable outlines give NULL zone number and area. Distance 0 gives the
    outline's own planar area.
    """
    small, large = _by_size(fuel_polys)
    return small_zones(small, distances, srid, areas_only=True).drop("geom").unionByName(
        zone_edges(large, distances, srid, areas_only=True).groupBy(*KEYS).agg(
            F.max("utm_zone").alias("utm_zone"), F.sum("area").alias("zone_area")))


def zone_outlines(fuel_polys: DataFrame, distances: tuple[float, float, float], srid: int = GEODETIC_SRID,
                  geodetic: bool = True) -> DataFrame:
    """Each polygon's zone per tier as one outline without overlapping parts, and its area.

    In longitude and latitude, or in the plane of ``utm_zone`` unless ``geodetic``. NULL,
    empty or unreadable outlines give NULL. Distance 0 gives the polygon's own region.
    """
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        key, zone, geom = rows[list(KEYS)].iloc[0].to_list(), rows["utm_zone"].iloc[0], None
        edges = [np.frombuffer(e).reshape(4, -1) for e in rows["edges"] if e is not None]
        found = rings.region(*np.concatenate(edges, axis=1)) if edges else None
        if found is not None:
            found.xs, found.ys = found.xs + rows["left"].iloc[0], found.ys + rows["bottom"].iloc[0]
            if geodetic and srid != PLANAR_SRID:
                found.xs, found.ys = geodesy.utm_inverse(found.xs, found.ys, int(zone))
            geom = wkb.encode(found)
        zone = None if pd.isna(zone) else int(zone)
        area = rows["area"].sum() if edges else None
        return pd.DataFrame([(*key, zone, geom, area)], columns=[*KEYS, "utm_zone", "geom", "zone_area"])

    small, large = _by_size(fuel_polys)
    return small_zones(small, distances, srid, geodetic).unionByName(
        zone_edges(large, distances, srid).groupBy(*KEYS).applyInPandas(join, _OUTLINES))
