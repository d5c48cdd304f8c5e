"""Planar predicates and exposure zones, vectorized with NumPy.

Coordinates are plane metres (or degrees for the plain outline join). Rings
are oriented with the interior on the left: shells counter-clockwise, holes
clockwise. The exposure zone at distance ``d`` is the outline grown by ``d``,
each convex corner's arc replaced by ``max(1, floor(t / 45 + 0.5))`` equal
chords for a turn of ``t`` degrees (two segments per quarter circle); holes
shrink by ``d``. It is held as the outline itself plus convex pieces: one
rectangle of depth ``d`` outside each edge and one fan of chords at each
convex corner. A polygon meets the zone exactly when it meets the outline or
one of the pieces, so the pieces never need dissolving.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wildedge.functions.wkb import Outline

QUARTER_SEGMENTS = 2
# Share of its distance that a zone reaches in every direction: a chord spans at most 67.5 degrees.
SURE_REACH = 0.83
# Neighbouring edges tested together against the edges near their common box.
RUN_EDGES = 128
PAIRS_AT_ONCE = 2_000_000


def _next(a: np.ndarray) -> np.ndarray:
    """The array shifted by one along the last axis, wrapping (a cheap ``np.roll(a, -1)``)."""
    return np.concatenate((a[..., 1:], a[..., :1]), axis=-1)


def _prev(a: np.ndarray) -> np.ndarray:
    """The array shifted back by one, wrapping (a cheap ``np.roll(a, 1)``)."""
    return np.concatenate((a[..., -1:], a[..., :-1]), axis=-1)


@dataclass
class Shape:
    """An outline as oriented edge arrays with per-part anchor points."""

    ax: np.ndarray
    ay: np.ndarray
    bx: np.ndarray
    by: np.ndarray
    anchors_x: np.ndarray  # one vertex per part (first shell vertex)
    anchors_y: np.ndarray
    rings: list  # (xs, ys) oriented, open (no closing point), repeats removed
    bbox: tuple

    @property
    def is_empty(self) -> bool:
        return len(self.ax) == 0


def signed_area(x: np.ndarray, y: np.ndarray) -> float:
    """Shoelace area of an open or closed ring; positive when counter-clockwise."""
    if len(x) < 3:
        return 0.0
    x0, y0 = x[0], y[0]
    xr, yr = x - x0, y - y0
    return 0.5 * float(np.sum(xr * _next(yr) - _next(xr) * yr))


def _clean(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop the closing point and repeated consecutive vertices."""
    if len(x) == 0:
        return x, y
    keep = np.ones(len(x), dtype=bool)
    keep[1:] = (x[1:] != x[:-1]) | (y[1:] != y[:-1])
    x, y = x[keep], y[keep]
    if len(x) > 1 and x[0] == x[-1] and y[0] == y[-1]:
        x, y = x[:-1], y[:-1]
    return x, y


def shape(outline: Outline, xs: np.ndarray | None = None, ys: np.ndarray | None = None) -> Shape:
    """Oriented edges of ``outline``, optionally with replaced coordinates."""
    xs = outline.xs if xs is None else xs
    ys = outline.ys if ys is None else ys
    rings, anchors = [], []
    start = k = 0
    for nr in outline.part_sizes:
        for j in range(nr):
            n = int(outline.ring_sizes[k])
            x, y = _clean(xs[start:start + n], ys[start:start + n])
            start += n
            k += 1
            if len(x) == 0:
                continue
            a = signed_area(x, y)
            if (j == 0 and a < 0) or (j > 0 and a > 0):
                x, y = x[::-1], y[::-1]
            if j == 0:
                anchors.append((x[0], y[0]))
            rings.append((x, y))
    if not rings:
        z = np.zeros(0)
        return Shape(z, z, z, z, z, z, [], (np.nan,) * 4)
    ax = np.concatenate([r[0] for r in rings])
    ay = np.concatenate([r[1] for r in rings])
    bx = np.concatenate([_next(r[0]) for r in rings])
    by = np.concatenate([_next(r[1]) for r in rings])
    anc = np.asarray(anchors, dtype=np.float64).reshape(-1, 2)
    return Shape(ax, ay, bx, by, anc[:, 0], anc[:, 1], rings,
                 (float(ax.min()), float(ay.min()), float(ax.max()), float(ay.max())))


def points_in_shape(px: np.ndarray, py: np.ndarray, s: Shape) -> np.ndarray:
    """Even-odd containment of points in a shape (holes excluded)."""
    inside = np.zeros(len(px), dtype=bool)
    if s.is_empty or len(px) == 0:
        return inside
    near = np.flatnonzero((px >= s.bbox[0]) & (px <= s.bbox[2]) & (py >= s.bbox[1]) & (py <= s.bbox[3]))
    ax, ay, bx, by = s.ax[None, :], s.ay[None, :], s.bx[None, :], s.by[None, :]
    step = max(1, PAIRS_AT_ONCE // len(s.ax))
    for i in range(0, len(near), step):
        at = near[i:i + step]
        x, y = px[at, None], py[at, None]
        straddle = (ay > y) != (by > y)
        with np.errstate(divide="ignore", invalid="ignore"):
            xcross = ax + (y - ay) * (bx - ax) / (by - ay)
        inside[at] = np.count_nonzero(straddle & (x < xcross), axis=1) % 2 == 1
    return inside


def _point_seg_d2(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    ll = dx * dx + dy * dy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(ll > 0, ((px - ax) * dx + (py - ay) * dy) / np.where(ll > 0, ll, 1), 0.0)
    t = np.clip(t, 0.0, 1.0)
    ex, ey = px - (ax + t * dx), py - (ay + t * dy)
    return ex * ex + ey * ey


def segments_meet(p_ax, p_ay, p_bx, p_by, q_ax, q_ay, q_bx, q_by, eps: float) -> bool:
    """True when any segment of P comes within ``eps`` of any segment of Q."""
    if len(p_ax) == 0 or len(q_ax) == 0:
        return False
    e2 = eps * eps
    q_left, q_right = np.minimum(q_ax, q_bx) - eps, np.maximum(q_ax, q_bx) + eps
    q_low, q_high = np.minimum(q_ay, q_by) - eps, np.maximum(q_ay, q_by) + eps
    for i in range(0, len(p_ax), RUN_EDGES):
        run = slice(i, i + RUN_EDGES)
        a1x, a1y, a2x, a2y = p_ax[run, None], p_ay[run, None], p_bx[run, None], p_by[run, None]
        near = ((q_right >= min(a1x.min(), a2x.min())) & (q_left <= max(a1x.max(), a2x.max()))
                & (q_high >= min(a1y.min(), a2y.min())) & (q_low <= max(a1y.max(), a2y.max())))
        if not near.any():
            continue
        b1x, b1y, b2x, b2y = q_ax[None, near], q_ay[None, near], q_bx[None, near], q_by[None, near]
        d1 = (b2x - b1x) * (a1y - b1y) - (b2y - b1y) * (a1x - b1x)
        d2 = (b2x - b1x) * (a2y - b1y) - (b2y - b1y) * (a2x - b1x)
        d3 = (a2x - a1x) * (b1y - a1y) - (a2y - a1y) * (b1x - a1x)
        d4 = (a2x - a1x) * (b2y - a1y) - (a2y - a1y) * (b2x - a1x)
        if np.any((d1 * d2 < 0) & (d3 * d4 < 0)):
            return True
        if (np.any(_point_seg_d2(a1x, a1y, b1x, b1y, b2x, b2y) <= e2)
                or np.any(_point_seg_d2(a2x, a2y, b1x, b1y, b2x, b2y) <= e2)
                or np.any(_point_seg_d2(b1x, b1y, a1x, a1y, a2x, a2y) <= e2)
                or np.any(_point_seg_d2(b2x, b2y, a1x, a1y, a2x, a2y) <= e2)):
            return True
    return False


def _near(s: Shape, box, pad: float) -> np.ndarray:
    xmin, ymin, xmax, ymax = box
    return ((np.maximum(s.ax, s.bx) >= xmin - pad) & (np.minimum(s.ax, s.bx) <= xmax + pad)
            & (np.maximum(s.ay, s.by) >= ymin - pad) & (np.minimum(s.ay, s.by) <= ymax + pad))


def shapes_meet(a: Shape, b: Shape, eps: float) -> bool:
    """True when two shapes share at least one point (within ``eps``)."""
    if a.is_empty or b.is_empty:
        return False
    if (a.bbox[0] > b.bbox[2] + eps or b.bbox[0] > a.bbox[2] + eps
            or a.bbox[1] > b.bbox[3] + eps or b.bbox[1] > a.bbox[3] + eps):
        return False
    ma, mb = _near(a, b.bbox, eps), _near(b, a.bbox, eps)
    if segments_meet(a.ax[ma], a.ay[ma], a.bx[ma], a.by[ma],
                     b.ax[mb], b.ay[mb], b.bx[mb], b.by[mb], eps):
        return True
    if np.any(points_in_shape(b.anchors_x, b.anchors_y, a)):
        return True
    return bool(np.any(points_in_shape(a.anchors_x, a.anchors_y, b)))


def distance(a: Shape, b: Shape) -> float:
    """Shortest distance between two shapes; 0 if they share a point."""
    if shapes_meet(a, b, 0.0):
        return 0.0
    # going back and forth between nearest vertices gives an upper bound
    x, y = a.ax[0], a.ay[0]
    for other in (b, a, b, a):
        far = np.hypot(other.ax - x, other.ay - y)
        i = int(far.argmin())
        x, y, best = other.ax[i], other.ay[i], float(far[i])
    edges = np.flatnonzero(_near(a, b.bbox, best))
    for i in range(0, len(edges), RUN_EDGES):
        run = edges[i:i + RUN_EDGES]
        ax, ay, bx, by = a.ax[run, None], a.ay[run, None], a.bx[run, None], a.by[run, None]
        near = _near(b, (min(ax.min(), bx.min()), min(ay.min(), by.min()), max(ax.max(), bx.max()),
                         max(ay.max(), by.max())), best)
        if near.any():
            cx, cy, dx, dy = b.ax[None, near], b.ay[None, near], b.bx[None, near], b.by[None, near]
            # every vertex begins an edge, but its edge may lie outside the boxes, so both ends count
            best = min(best, *(float(np.sqrt(d.min())) for d in (
                _point_seg_d2(ax, ay, cx, cy, dx, dy), _point_seg_d2(bx, by, cx, cy, dx, dy),
                _point_seg_d2(cx, cy, ax, ay, bx, by), _point_seg_d2(dx, dy, ax, ay, bx, by))))
    return best


@dataclass
class Pieces:
    """Convex zone pieces, padded to a common vertex count by repeating the last."""

    px: np.ndarray  # (n_pieces, k)
    py: np.ndarray
    bbox: np.ndarray  # (n_pieces, 4)

    def __len__(self) -> int:
        return self.px.shape[0]


def fan_chords(turn: np.ndarray) -> np.ndarray:
    """Chords replacing the arc at a convex corner turning by ``turn`` radians."""
    q = (np.pi / 2) / QUARTER_SEGMENTS
    return np.maximum(1, np.floor(turn / q + 0.5)).astype(np.int64)


def zone_pieces(s: Shape, d: float) -> Pieces:
    """Rectangles outside every edge and chord fans at convex corners, at distance ``d``."""
    max_chords = int(fan_chords(np.array([np.pi]))[0])
    k = max(4, max_chords + 2)
    pxs, pys = [], []
    for x, y in s.rings:
        n = len(x)
        if n < 2:
            continue
        x2, y2 = _next(x), _next(y)
        ex, ey = x2 - x, y2 - y
        ln = np.hypot(ex, ey)
        ok = ln > 0
        ux, uy = np.where(ok, ex / np.where(ok, ln, 1), 0), np.where(ok, ey / np.where(ok, ln, 1), 0)
        nx, ny = uy, -ux  # outward normal: right of the direction of travel
        rx = np.stack([x, x2, x2 + d * nx, x + d * nx], axis=1)
        ry = np.stack([y, y2, y2 + d * ny, y + d * ny], axis=1)
        rx = np.concatenate([rx, np.repeat(rx[:, -1:], k - 4, axis=1)], axis=1)
        ry = np.concatenate([ry, np.repeat(ry[:, -1:], k - 4, axis=1)], axis=1)
        pxs.append(rx[ok])
        pys.append(ry[ok])
        # corners: vertex i joins edge i-1 and edge i
        pux, puy = _prev(ux), _prev(uy)
        turn = np.arctan2(pux * uy - puy * ux, pux * ux + puy * uy)
        convex = (turn > 0) & ok & _prev(ok)
        if np.any(convex):
            idx = np.nonzero(convex)[0]
            m = fan_chords(turn[idx])
            a0 = np.arctan2(-pux[idx], puy[idx])  # angle of the previous edge's normal
            steps = np.arange(k - 1)[None, :]
            frac = np.minimum(steps, m[:, None]) / m[:, None]
            ang = a0[:, None] + frac * turn[idx][:, None]
            fx = np.concatenate([x[idx][:, None], x[idx][:, None] + d * np.cos(ang)], axis=1)
            fy = np.concatenate([y[idx][:, None], y[idx][:, None] + d * np.sin(ang)], axis=1)
            pxs.append(fx)
            pys.append(fy)
    if not pxs:
        z = np.zeros((0, k))
        return Pieces(z, z, np.zeros((0, 4)))
    px = np.concatenate(pxs)
    py = np.concatenate(pys)
    bbox = np.stack([px.min(1), py.min(1), px.max(1), py.max(1)], axis=1)
    return Pieces(px, py, bbox)


def _pieces_meet(p: Pieces, sel: np.ndarray, s: Shape, eps: float) -> bool:
    """True when any selected piece shares a point with shape ``s``."""
    px, py = p.px[sel], p.py[sel]
    if len(px) == 0:
        return False
    qx, qy = _next(px), _next(py)
    m = _near(s, (px.min(), py.min(), px.max(), py.max()), eps)
    if segments_meet(px.ravel(), py.ravel(), qx.ravel(), qy.ravel(),
                     s.ax[m], s.ay[m], s.bx[m], s.by[m], eps):
        return True
    # a piece inside s: one vertex per piece
    if np.any(points_in_shape(px[:, 0].copy(), py[:, 0].copy(), s)):
        return True
    # s inside a piece: one anchor per part of s, convex containment
    hx, hy = s.anchors_x[:, None, None], s.anchors_y[:, None, None]
    cr = (qx[None] - px[None]) * (hy - py[None]) - (qy[None] - py[None]) * (hx - px[None])
    inside = np.all(cr >= -eps, axis=2) | np.all(cr <= eps, axis=2)
    return bool(np.any(inside))


class Zone:
    """The exposure zone of one outline at one distance, ready for repeated tests."""

    def __init__(self, s: Shape, d: float):
        self.shape = s
        self.d = float(d)
        self.pieces = zone_pieces(s, d) if d > 0 else None
        b = s.bbox
        self.bbox = (b[0] - d, b[1] - d, b[2] + d, b[3] + d)

    def meets(self, other: Shape, eps: float) -> bool:
        """True when ``other`` shares at least one point with the zone."""
        if self.shape.is_empty or other.is_empty:
            return False
        ob = other.bbox
        zb = self.bbox
        if ob[0] > zb[2] + eps or zb[0] > ob[2] + eps or ob[1] > zb[3] + eps or zb[1] > ob[3] + eps:
            return False
        if self.pieces is None:
            return shapes_meet(self.shape, other, eps)
        pb = self.pieces.bbox
        sel = ((pb[:, 0] <= ob[2] + eps) & (pb[:, 2] >= ob[0] - eps)
               & (pb[:, 1] <= ob[3] + eps) & (pb[:, 3] >= ob[1] - eps))
        if np.any(sel) and _pieces_meet(self.pieces, sel, other, eps):
            return True
        return bool(np.any(points_in_shape(other.anchors_x, other.anchors_y, self.shape)))
