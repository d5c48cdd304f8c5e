"""Well-known-binary codec for Polygon and MultiPolygon outlines (2-D only).

A decoded outline is held as flat NumPy arrays: all vertex coordinates in
storage order (``xs``, ``ys``, closing points included), the number of points
of each ring (``ring_sizes``) and the number of rings of each part
(``part_sizes``). The first ring of each part is its shell.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6
# Outlines handled together: their arrays fit in a processor's cache.
ROWS_AT_ONCE = 512


class WKBError(ValueError):
    """Bytes that are not a complete 2-D WKB Polygon or MultiPolygon."""


@dataclass
class Outline:
    xs: np.ndarray
    ys: np.ndarray
    ring_sizes: np.ndarray
    part_sizes: np.ndarray

    @property
    def n_parts(self) -> int:
        return len(self.part_sizes)

    @property
    def n_rings(self) -> int:
        return len(self.ring_sizes)

    @property
    def n_vertices(self) -> int:
        return len(self.xs)

    @property
    def is_empty(self) -> bool:
        return self.n_vertices == 0

    def rings(self):
        """Yield (xs, ys, is_shell) per ring."""
        start = 0
        k = 0
        for nr in self.part_sizes:
            for j in range(nr):
                n = int(self.ring_sizes[k])
                yield self.xs[start:start + n], self.ys[start:start + n], j == 0
                start += n
                k += 1


def _u32(buf: bytes, off: int, big: bool) -> int:
    if off + 4 > len(buf):
        raise WKBError("truncated")
    return struct.unpack_from(">I" if big else "<I", buf, off)[0]


def _order(buf: bytes, off: int) -> bool:
    if off >= len(buf):
        raise WKBError("truncated")
    b = buf[off]
    if b not in (0, 1):
        raise WKBError("bad byte-order mark")
    return b == 0


def _polygon(buf: bytes, off: int, big: bool, xs: list, ys: list, rings: list) -> tuple[int, int]:
    nrings = _u32(buf, off, big)
    off += 4
    dt = ">f8" if big else "<f8"
    for _ in range(nrings):
        npts = _u32(buf, off, big)
        off += 4
        end = off + 16 * npts
        if end > len(buf):
            raise WKBError("truncated")
        pts = np.frombuffer(buf, dtype=dt, count=2 * npts, offset=off)
        xs.append(pts[0::2])
        ys.append(pts[1::2])
        rings.append(npts)
        off = end
    return off, nrings


def decode(buf: bytes) -> Outline:
    """Decode one outline; raises :class:`WKBError` on anything unreadable."""
    if buf is None:
        raise WKBError("null")
    buf = bytes(buf)
    big = _order(buf, 0)
    gtype = _u32(buf, 1, big)
    xs: list = []
    ys: list = []
    rings: list = []
    if gtype == WKB_POLYGON:
        off, nr = _polygon(buf, 5, big, xs, ys, rings)
        part_sizes = [nr] if nr else []
    elif gtype == WKB_MULTIPOLYGON:
        nparts = _u32(buf, 5, big)
        off = 9
        part_sizes = []
        for _ in range(nparts):
            pbig = _order(buf, off)
            if _u32(buf, off + 1, pbig) != WKB_POLYGON:
                raise WKBError("multipolygon part is not a polygon")
            off, nr = _polygon(buf, off + 5, pbig, xs, ys, rings)
            part_sizes.append(nr)
    else:
        raise WKBError(f"geometry type {gtype} is not Polygon or MultiPolygon")
    if off != len(buf):
        raise WKBError("trailing bytes")
    if xs:
        x = np.concatenate(xs).astype(np.float64, copy=False)
        y = np.concatenate(ys).astype(np.float64, copy=False)
    else:
        x = np.zeros(0)
        y = np.zeros(0)
    return Outline(x, y, np.asarray(rings, dtype=np.int64), np.asarray(part_sizes, dtype=np.int64))


def try_decode(buf) -> Outline | None:
    """Decode, or ``None`` for NULL and unreadable bytes."""
    if buf is None:
        return None
    try:
        return decode(buf)
    except (WKBError, struct.error, ValueError):
        return None


def try_decode_all(geoms: pa.Array | list) -> list[Outline | None]:
    """What :func:`try_decode` gives for each outline.

    Polygons of one ring in little-endian order, which most are, are read together.
    """
    if len(geoms) > ROWS_AT_ONCE:
        return [o for i in range(0, len(geoms), ROWS_AT_ONCE) for o in try_decode_all(geoms[i:i + ROWS_AT_ONCE])]
    if not len(geoms):
        return []
    geoms = pa.array(geoms, pa.large_binary()) if isinstance(geoms, list) else geoms.cast(pa.large_binary())
    _, places, content = geoms.buffers()
    begin = np.frombuffer(places, np.int64, len(geoms) + 1, 8 * geoms.offset)
    content = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    at = np.flatnonzero(np.diff(begin) > 13)
    if geoms.null_count:
        at = at[np.asarray(geoms.is_valid())[at]]
    head = content[begin[at, None] + np.arange(13)]
    kind, rings, points = head[:, 1:].copy().view("<u4").T.astype(np.int64)
    plain = (head[:, 0] == 1) & (kind == WKB_POLYGON) & (rings == 1) & (np.diff(begin)[at] == 13 + 16 * points)
    at, points = at[plain], points[plain]
    found: list[Outline | None] = [None] * len(geoms)
    ends = np.cumsum(points)
    # what is left without the heads are coordinates
    marks = np.zeros(begin[-1] - begin[0] + 1, np.int8)
    marks[begin[at] + 13 - begin[0]] = 1
    marks[begin[at] + 13 + 16 * points - begin[0]] = -1
    inside = np.cumsum(marks[:-1], dtype=np.int8).view(bool)
    xy = content[begin[0]:begin[-1]][inside].view("<f8").astype(np.float64, copy=False).reshape(-1, 2)
    x, y, one = xy[:, 0].copy(), xy[:, 1].copy(), np.ones(1, np.int64)
    for i, n, end, size in zip(at.tolist(), points.tolist(), ends.tolist(), points[:, None]):
        found[i] = Outline(x[end - n:end], y[end - n:end], size, one)
    others = np.ones(len(geoms), bool)
    others[at] = False
    for i in np.flatnonzero(others).tolist():
        found[i] = try_decode(geoms[i].as_py())
    return found


def validation_reason(buf) -> str | None:
    """First fault of an outline as a polygon, or ``None`` when it passes.

    Order: null, unreadable, empty (no rings, or a part without rings),
    short_ring (under 4 points), open_ring (first and last point differ).
    Ring direction, repeated vertices, holes and byte order are not faults.
    """
    if buf is None:
        return "null"
    try:
        g = decode(buf)
    except (WKBError, struct.error, ValueError):
        return "unreadable"
    if g.n_rings == 0 or g.n_parts == 0 or np.any(g.part_sizes == 0):
        return "empty"
    if np.any(g.ring_sizes < 4):
        return "short_ring"
    for rx, ry, _ in g.rings():
        if rx[0] != rx[-1] or ry[0] != ry[-1]:
            return "open_ring"
    return None


def encode(outline: Outline, big_endian: bool = False) -> bytes:
    """WKB of an outline: a Polygon when it has one part, else a MultiPolygon."""
    fmt = ">" if big_endian else "<"
    order = b"\x00" if big_endian else b"\x01"
    dt = ">f8" if big_endian else "<f8"

    def poly(ring_iter) -> bytes:
        chunks = [order, struct.pack(fmt + "I", WKB_POLYGON), struct.pack(fmt + "I", len(ring_iter))]
        for rx, ry in ring_iter:
            pts = np.empty(2 * len(rx), dtype=dt)
            pts[0::2] = rx
            pts[1::2] = ry
            chunks.append(struct.pack(fmt + "I", len(rx)))
            chunks.append(pts.tobytes())
        return b"".join(chunks)

    parts = []
    rings = list(outline.rings())
    k = 0
    for nr in outline.part_sizes:
        parts.append([(rx, ry) for rx, ry, _ in rings[k:k + nr]])
        k += nr
    if len(parts) == 1:
        return poly(parts[0])
    return b"".join([order, struct.pack(fmt + "I", WKB_MULTIPOLYGON),
                     struct.pack(fmt + "I", len(parts))] + [poly(p) for p in parts])
