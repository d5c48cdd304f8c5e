"""Distances between many small outlines at once.

Most outlines have a dozen vertices, so calling NumPy for each pair would take far longer
than the arithmetic. Here the edges of all outlines lie in one set of arrays, and all
pairs of edges of many pairs of outlines are measured together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wildedge.functions import geodesy
from wildedge.functions.planar import fan_chords
from wildedge.functions.wkb import Outline

# Pairs of edges measured at a time, which keeps the arrays in a processor's cache.
EDGE_PAIRS = 60_000
# Pairs of edges from which on a pair of outlines is left to methods that look at near edges only.
MOST_EDGE_PAIRS = 20_000


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs of these sizes begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


@dataclass
class OutlineSet:
    """Outlines with their vertices in one plane each; outline ``i`` has the vertices from ``first[i]``
    to ``first[i + 1]`` and the edges from ``start[i]`` to ``start[i + 1]``."""

    outlines: list[Outline]
    x: np.ndarray
    y: np.ndarray
    first: np.ndarray
    ax: np.ndarray
    ay: np.ndarray
    dx: np.ndarray
    dy: np.ndarray
    leads: np.ndarray  # edges that begin a part
    ring: np.ndarray  # ring of each edge, counted over all outlines
    hole: np.ndarray  # rings that are holes
    start: np.ndarray
    box: np.ndarray  # smallest x and y, largest x and y

    def vertices(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.first[i], self.first[i + 1])
        return self.x[own], self.y[own]


def outline_set(outlines: list[Outline], zones: np.ndarray | None) -> OutlineSet:
    """The outlines, none of them empty, each in the plane of its UTM zone or as stored."""
    x, y = np.concatenate([o.xs for o in outlines]), np.concatenate([o.ys for o in outlines])
    sizes = np.array([len(o.xs) for o in outlines])
    first = offsets(sizes)
    if zones is not None:
        x, y = geodesy.utm_forward(x, y, np.repeat(zones, sizes))
    rings = np.concatenate([o.ring_sizes for o in outlines])
    shell = np.zeros(len(rings) + 1, bool)
    shell[offsets(np.concatenate([o.part_sizes for o in outlines]))] = True
    shell, rings = shell[:-1][rings > 0], rings[rings > 0]
    begin = offsets(rings)
    following = np.arange(1, len(x) + 1)
    following[begin[1:] - 1] = begin[:-1]
    dx, dy = x[following] - x, y[following] - y
    leads, keep = np.zeros(len(x), bool), (dx != 0) | (dy != 0)
    leads[begin[:-1][shell]] = True
    keep[begin[:-1]] = True  # a ring without length still has a place
    box = np.stack([np.minimum.reduceat(x, first[:-1]), np.minimum.reduceat(y, first[:-1]),
                    np.maximum.reduceat(x, first[:-1]), np.maximum.reduceat(y, first[:-1])], axis=1)
    ring = np.repeat(np.arange(len(rings)), rings)
    return OutlineSet(outlines, x, y, first, x[keep], y[keep], dx[keep], dy[keep], leads[keep],
                      ring[keep], ~shell, offsets(keep)[first], box)


def misplaced_hole(outline: Outline) -> bool:
    """Whether a hole reaches out of the box around its shell."""
    if outline.n_rings == outline.n_parts:
        return False
    left = low = right = high = np.nan
    for x, y, is_shell in outline.rings():
        if len(x) and is_shell:
            left, low, right, high = x.min(), y.min(), x.max(), y.max()
        elif len(x) and (x.min() < left or y.min() < low or x.max() > right or y.max() > high):
            return True
    return False


def box_gaps(a: OutlineSet, b: OutlineSet, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Distance between the boxes around outlines ``i`` of ``a`` and ``j`` of ``b``."""
    p, q = a.box[i], b.box[j]
    gap = np.maximum(np.maximum(p[:, :2] - q[:, 2:], q[:, :2] - p[:, 2:]), 0)
    return np.hypot(gap[:, 0], gap[:, 1])


def distances(a: OutlineSet, b: OutlineSet, i: np.ndarray, j: np.ndarray, sides: bool = False):
    """Shortest distance between outlines ``i`` of ``a`` and ``j`` of ``b``; 0 if they share a point.

    NaN for pairs with more than ``MOST_EDGE_PAIRS`` pairs of edges. With ``sides``, also
    whether that distance runs straight out from an edge of ``a``, not from a corner.
    """
    n, m = np.diff(a.start)[i], np.diff(b.start)[j]
    found, straight = np.full(len(i), np.nan), np.zeros(len(i), bool)
    few = np.flatnonzero(n * m <= MOST_EDGE_PAIRS)
    groups = np.cumsum((n * m)[few]) // EDGE_PAIRS
    for own in np.split(few, np.flatnonzero(np.diff(groups)) + 1):
        if len(own):
            found[own], straight[own] = _distances(a, b, a.start[i[own]], b.start[j[own]], n[own], m[own])
    return (found, straight) if sides else found


def _distances(a: OutlineSet, b: OutlineSet, a_start, b_start, n, m) -> tuple[np.ndarray, np.ndarray]:
    """Distances of pairs whose edges begin at these places and are so many, and which run straight out from ``a``."""
    # each row is an edge of a, compared with all edges of its partner
    row_pair = np.repeat(np.arange(len(n)), n)
    row_edge = np.arange(len(row_pair)) + np.repeat(a_start - offsets(n)[:-1], n)
    width = m[row_pair]
    begin = offsets(width)
    row = np.repeat(np.arange(len(width)), width)
    q = np.arange(len(row)) + np.repeat(b_start[row_pair] - begin[:-1], width)
    p = row_edge[row]
    ux, uy, vx, vy = b.dx[q], b.dy[q], a.dx[p], a.dy[p]
    wx, wy = a.ax[p] - b.ax[q], a.ay[p] - b.ay[q]
    uu, vv = (np.maximum(s.dx ** 2 + s.dy ** 2, 1e-300) for s in (b, a))
    t = np.clip((wx * ux + wy * uy) / uu[q], 0, 1)
    s = np.clip(-(wx * vx + wy * vy) / vv[p], 0, 1)
    from_a = (wx + s * vx) ** 2 + (wy + s * vy) ** 2
    gap = np.minimum((wx - t * ux) ** 2 + (wy - t * uy) ** 2, from_a)
    side, other, turn = ux * wy - uy * wx, vx * wy - vy * wx, ux * vy - uy * vx
    gap[(side * (side + turn) < 0) & (other * (other + turn) < 0)] = 0
    pairs = offsets(n * m)[:-1]
    least = np.minimum.reduceat(gap, pairs)
    straight = np.minimum.reduceat(np.where((s > 0) & (s < 1), from_a, np.inf), pairs) <= least
    # an outline inside the other one: a ray from a vertex of each part crosses an odd number of edges
    at = np.flatnonzero(a.leads[p])
    odd = np.bincount(row[at], _crossed(wx[at], wy[at], ux[at], uy[at]), len(width)) % 2 == 1
    least[row_pair[odd]] = 0
    at = np.flatnonzero(b.leads[q])
    place = offsets(m)[row_pair[row[at]]] + at - begin[row[at]]
    odd = np.bincount(place, _crossed(-wx[at], -wy[at], vx[at], vy[at]), m.sum()) % 2 == 1
    least[np.repeat(np.arange(len(m)), m)[odd]] = 0
    return np.sqrt(least), straight


def _crossed(px, py, dx, dy) -> np.ndarray:
    """Whether a ray to the right from each point crosses its edge; positions count from the edge's start."""
    straddle = (py < 0) != (py < dy)
    return straddle & (px < py * dx / np.where(straddle, dy, 1))


@dataclass
class Rims:
    """What the zones around a set of outlines add outside each edge, and at the corner where it ends."""

    ux: np.ndarray  # direction of each edge
    uy: np.ndarray
    length: np.ndarray
    out: np.ndarray  # 1 if the outside lies to the right of the edge, else -1
    turn: np.ndarray  # angle to the next edge of the ring, 0 where the corner adds nothing
    start: np.ndarray


def rims(a: OutlineSet) -> Rims:
    """Edges and corners of all outlines; edges without length add nothing."""
    n = len(a.ax)
    length = np.hypot(a.dx, a.dy)
    long = np.flatnonzero(length > 0)
    ux, uy, turn, out = np.zeros(n), np.zeros(n), np.zeros(n), np.ones(n)
    ux[long], uy[long] = a.dx[long] / length[long], a.dy[long] / length[long]
    ring = a.ring[long]
    begin = np.flatnonzero(np.diff(ring, prepend=-1))
    if len(long):
        following = np.arange(1, len(long) + 1)
        following[np.append(begin[1:], len(long)) - 1] = begin
        following = long[following]
        turn[long] = np.arctan2(ux[long] * uy[following] - uy[long] * ux[following],
                                ux[long] * ux[following] + uy[long] * uy[following])
        x0, y0 = (np.repeat(c[long[begin]], np.diff(np.append(begin, len(long)))) for c in (a.ax, a.ay))
        area = np.add.reduceat((a.ax[long] - x0) * a.dy[long] - (a.ay[long] - y0) * a.dx[long], begin)
        hole = a.hole[ring[begin]]
        out[long] = np.repeat(np.where(np.where(hole, area > 0, area < 0), -1.0, 1.0), np.diff(np.append(begin, len(long))))
    turn[turn * out <= 0] = 0
    return Rims(ux, uy, length, out, turn, a.start)


def meet_zones(a: OutlineSet, edges: Rims, b: OutlineSet, i: np.ndarray, j: np.ndarray, distance: float, eps: float) -> np.ndarray:
    """Whether outlines ``j`` of ``b`` meet the zones of that distance around outlines ``i`` of ``a``.

    The outlines of a pair must not share a point. So only the zone's rim counts, which is
    a rectangle outside each edge and chords around each convex corner.
    """
    found = np.zeros(len(i), bool)
    m = np.diff(b.start)[j]
    n = np.diff(a.start)[i]
    groups = np.cumsum(n * m) // EDGE_PAIRS
    for own in np.split(np.arange(len(i)), np.flatnonzero(np.diff(groups)) + 1):
        if not len(own):
            continue
        pair = np.repeat(own, n[own])
        p = np.arange(len(pair)) + np.repeat(a.start[i[own]] - offsets(n[own])[:-1], n[own])
        box, reach = b.box[j[pair]], distance + 2 * eps
        x2, y2 = a.ax[p] + a.dx[p], a.ay[p] + a.dy[p]
        near = ((np.maximum(a.ax[p], x2) >= box[:, 0] - reach) & (np.minimum(a.ax[p], x2) <= box[:, 2] + reach)
                & (np.maximum(a.ay[p], y2) >= box[:, 1] - reach) & (np.minimum(a.ay[p], y2) <= box[:, 3] + reach))
        pair, p = pair[near], p[near]
        width = m[pair]
        row = np.repeat(np.arange(len(pair)), width)
        q = np.arange(len(row)) + np.repeat(b.start[j[pair]] - offsets(width)[:-1], width)
        found[pair[row[_meet_rims(a, edges, b, p[row], q, distance, eps)]]] = True
    return found


def _meet_rims(a: OutlineSet, edges: Rims, b: OutlineSet, p: np.ndarray, q: np.ndarray, distance: float, eps: float) -> np.ndarray:
    """Whether edges ``q`` of ``b`` meet what edges ``p`` of ``a`` add to a zone."""
    ux, uy, out = edges.ux[p], edges.uy[p], edges.out[p]
    wx, wy, vx, vy = b.ax[q] - a.ax[p], b.ay[q] - a.ay[p], b.dx[q], b.dy[q]
    # along the edge and away from it
    along, up = wx * ux + wy * uy, out * (wx * uy - wy * ux)
    d_along, d_up = vx * ux + vy * uy, out * (vx * uy - vy * ux)
    length = edges.length[p]
    hit = (length > 0) & _within([(-along, -d_along, eps), (along, d_along, length + eps),
                                  (-up, -d_up, eps), (up, d_up, distance + eps)])
    at = np.flatnonzero(~hit & (edges.turn[p] != 0))
    # around the corner at the edge's end, seen from there; angles grow from the edge's outward side to that of the next
    along, up, d_along, d_up = along[at] - length[at], up[at], d_along[at], d_up[at]
    turn = np.abs(edges.turn[p[at]])
    chords = fan_chords(turn)
    sides = [(-along, -d_along, eps), (along * np.cos(turn) - up * np.sin(turn), d_along * np.cos(turn) - d_up * np.sin(turn), eps)]
    for k in range(int(chords.max(initial=0))):
        middle = (np.minimum(k, chords - 1) + 0.5) / chords * turn
        sides.append((along * np.sin(middle) + up * np.cos(middle), d_along * np.sin(middle) + d_up * np.cos(middle),
                      distance * np.cos(turn / chords / 2) + eps))
    hit[at] = _within(sides)
    return np.flatnonzero(hit)


def _within(sides) -> np.ndarray:
    """Whether a part of each edge lies on the inner side of all lines.

    A side holds the edge's position across the line at its start, how that changes up to its end, and the line's own.
    """
    first, last, inside = 0.0, 1.0, True
    for value, change, bound in sides:
        room = bound - value
        t = room / np.where(change == 0, 1, change)
        first = np.maximum(first, np.where(change < 0, t, 0))
        last = np.minimum(last, np.where(change > 0, t, 1))
        inside = inside & ((change != 0) | (room >= 0))
    return inside & (first <= last)
