"""Per-outline NumPy kernels over Arrow record batches.

Each function takes an Arrow batch and returns the columns to append. They
run inside ``mapInArrow`` tasks: Spark partitions and shuffles the rows,
NumPy does the arithmetic of one batch at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wildedge.functions import geodesy, planar, wkb

GEODETIC_SRID = 4258
PLANAR_SRID = 0


def outline_stats(geoms: pa.Array) -> dict[str, pa.Array]:
    """Counts and bounds of each outline (NULL for NULL or unreadable bytes)."""
    n = len(geoms)
    parts = np.full(n, -1, np.int64)
    rings = np.full(n, -1, np.int64)
    verts = np.full(n, -1, np.int64)
    box = np.full((n, 4), np.nan)
    drawn = []
    for i, o in enumerate(outlines := wkb.try_decode_all(geoms)):
        if o is None:
            continue
        parts[i], rings[i], verts[i] = o.n_parts, o.n_rings, o.n_vertices
        if not o.is_empty:
            drawn.append(i)
    if drawn:
        first = np.cumsum(verts[drawn]) - verts[drawn]
        x, y = (np.concatenate([getattr(outlines[i], c) for i in drawn]) for c in ("xs", "ys"))
        box[drawn] = np.stack([np.minimum.reduceat(x, first), np.minimum.reduceat(y, first),
                               np.maximum.reduceat(x, first), np.maximum.reduceat(y, first)], axis=1)
    known = parts >= 0
    has_box = ~np.isnan(box[:, 0])
    return {
        "n_parts": pa.array(parts.astype(np.int32), mask=~known),
        "n_rings": pa.array(rings.astype(np.int32), mask=~known),
        "n_vertices": pa.array(verts, mask=~known),
        "xmin": pa.array(box[:, 0], mask=~has_box),
        "ymin": pa.array(box[:, 1], mask=~has_box),
        "xmax": pa.array(box[:, 2], mask=~has_box),
        "ymax": pa.array(box[:, 3], mask=~has_box),
    }


def outline_measures(geoms: pa.Array, srid: int) -> dict[str, pa.Array]:
    """Area (m², holes subtracted) and perimeter (m) of each outline.

    Vectorized over many outlines: every vertex of each of them is
    projected in one call (each outline about its own bounding-box centre)
    and every edge measured in one call, then summed per ring and outline.
    """
    if len(geoms) > wkb.ROWS_AT_ONCE:
        some = [outline_measures(geoms[i:i + wkb.ROWS_AT_ONCE], srid) for i in range(0, len(geoms), wkb.ROWS_AT_ONCE)]
        return {name: pa.concat_arrays([m[name] for m in some]) for name in some[0]}
    n = len(geoms)
    outlines = wkb.try_decode_all(geoms)
    known = np.array([o is not None for o in outlines], dtype=bool)
    drawn = [i for i, o in enumerate(outlines) if o is not None and not o.is_empty]
    area = np.where(known, 0.0, np.nan)
    perim = np.where(known, 0.0, np.nan)
    if drawn:
        x, y, rl, parts = (np.concatenate([getattr(outlines[i], c) for i in drawn])
                           for c in ("xs", "ys", "ring_sizes", "part_sizes"))
        sizes = np.array([len(outlines[i].xs) for i in drawn])
        owner = np.repeat(drawn, [len(outlines[i].ring_sizes) for i in drawn])
        shell = np.zeros(len(rl) + 1, dtype=bool)
        shell[np.cumsum(parts) - parts] = True
        shell = shell[:-1]
        keep = rl > 0
        rl, owner, shell = rl[keep], owner[keep], shell[keep]
        start = np.cumsum(rl) - rl
        ring_of = np.repeat(np.arange(len(rl)), rl)
        pos = np.arange(len(x)) - start[ring_of]
        nxt = np.where(pos + 1 < rl[ring_of], np.arange(len(x)) + 1, start[ring_of])
        if srid == PLANAR_SRID:
            px, py = x - x[start[ring_of]], y - y[start[ring_of]]
            seg = np.hypot(x[nxt] - x, y[nxt] - y)
        else:
            first = np.cumsum(sizes) - sizes
            lon0, lat0 = (np.repeat(0.5 * (np.minimum.reduceat(c, first) + np.maximum.reduceat(c, first)), sizes) for c in (x, y))
            px, py = geodesy.laea_forward(x, y, lon0, lat0)
            px, py = px - px[start[ring_of]], py - py[start[ring_of]]
            seg = geodesy.vincenty_distance(x, y, x[nxt], y[nxt])
        cross = px * py[nxt] - px[nxt] * py
        ring_area = np.abs(0.5 * np.bincount(ring_of, weights=cross, minlength=len(rl)))
        signed = np.where(shell, ring_area, -ring_area)
        area += np.bincount(owner, weights=signed, minlength=n)
        perim += np.bincount(owner[ring_of], weights=seg, minlength=n)
    return {"area_m2": pa.array(area, mask=np.isnan(area)),
            "perimeter_m": pa.array(perim, mask=np.isnan(perim))}


def to_plane(o: wkb.Outline, srid: int, zone: int | None):
    """Coordinates of ``o`` in the plane the tests use (UTM ``zone`` or as stored)."""
    if srid == PLANAR_SRID:
        return o.xs, o.ys
    return geodesy.utm_forward(o.xs, o.ys, zone)


def center_zone(o: wkb.Outline) -> int:
    """UTM zone holding the centre of the outline's bounding box."""
    return int(geodesy.utm_zone(0.5 * (o.xs.min() + o.xs.max())))


def center_zones(outlines: list[wkb.Outline]) -> np.ndarray:
    """What :func:`center_zone` gives for each outline; none may be empty."""
    x, sizes = np.concatenate([o.xs for o in outlines]), np.array([len(o.xs) for o in outlines])
    first = np.cumsum(sizes) - sizes
    return geodesy.utm_zone(0.5 * (np.minimum.reduceat(x, first) + np.maximum.reduceat(x, first)))
