"""Outlines from loose boundary edges.

Edges come in any order, each with the region on its left. Their ends meet only to within
rounding, so ends that lie closer than ``SNAP`` are one point. Where edges cross at a very
small angle they may miss by more; points that lack an edge are then joined over ``GAP``.
Following the edges from point to point gives rings: shells run counter-clockwise, holes
clockwise.
"""

from __future__ import annotations

import numpy as np

from wildedge.functions import planar
from wildedge.functions.wkb import Outline

SNAP = 2e-5  # metres
GAP = 5e-3  # metres
SLIVER = 1e-4  # square metres: rings that rounding leaves between two pieces


def snapped(x: np.ndarray, y: np.ndarray, reach: float) -> np.ndarray:
    """Number of the point that each position belongs to; positions within ``reach`` share one."""
    point = np.arange(len(x))
    for shift in (0.0, 0.5):
        for other in (0.0, 0.5):
            column, row = np.floor(x / (2 * reach) + shift), np.floor(y / (2 * reach) + other)
            order = np.lexsort((row, column))
            column, row = column[order], row[order]
            cell = np.zeros(len(x), np.int64)
            cell[order[1:]] = np.cumsum((column[1:] != column[:-1]) | (row[1:] != row[:-1]))
            while True:  # a cell's positions take its smallest point, and so do all others of their points
                least = np.full(cell.max(initial=-1) + 1, len(x))
                np.minimum.at(least, cell, point)
                joined = np.arange(len(x))
                np.minimum.at(joined, point, least[cell])
                if (joined[point] == point).all():
                    break
                point = joined[point]
    return point


def chained(x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray, group: np.ndarray) -> list[np.ndarray]:
    """Rings that the edges form, as numbers of edges. Only edges of one group are joined.

    Where several go on from a point, the one farthest to the left is taken.
    """
    n = len(x0)
    # groups are laid side by side
    wide = 1 + max(x0.max(initial=0), x1.max(initial=0)) - min(x0.min(initial=0), x1.min(initial=0))
    x, y = np.concatenate([x0 + group * wide, x1 + group * wide]), np.concatenate([y0, y1])
    point = snapped(x, y, SNAP)
    loose = np.flatnonzero(np.bincount(point[:n], minlength=2 * n) != np.bincount(point[n:], minlength=2 * n))
    joined = np.arange(2 * n)
    joined[loose] = loose[snapped(x[loose], y[loose], GAP)]
    point = joined[point]
    start, end = point[:n], point[n:]
    real = np.flatnonzero(start != end)
    start, end = start[real], end[real]
    angle = np.arctan2(y1 - y0, x1 - x0)[real]
    leaving: dict[int, list[int]] = {}
    for i, at in enumerate(start.tolist()):
        leaving.setdefault(at, []).append(i)
    ends, angles, used = end.tolist(), angle.tolist(), [False] * len(start)
    rings = []
    for first in range(len(start)):
        path, at = [], first
        while at is not None and not used[at]:
            used[at] = True
            path.append(at)
            onward = [i for i in leaving.get(ends[at], ()) if not used[i]]
            back = angles[at] + np.pi
            if len(onward) > 1:  # the first way clockwise from the way back
                onward = [min(onward, key=lambda i: (back - angles[i]) % (2 * np.pi) or 2 * np.pi)]
            at = onward[0] if onward else None
        if len(path) > 2:
            rings.append(real[path])
    return rings


def straightened(x: np.ndarray, y: np.ndarray, most: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """The ring without vertices that lie on the line between their neighbours."""
    dx, dy = x - planar._prev(x), y - planar._prev(y)
    nx, ny = planar._next(x) - planar._prev(x), planar._next(y) - planar._prev(y)
    length = np.hypot(nx, ny)
    on_line = np.abs(dx * ny - dy * nx) <= most * length
    on_line &= dx * nx + dy * ny >= 0
    on_line[1:] &= ~on_line[:-1]  # neighbours are judged by one another, so only one may go
    return x[~on_line], y[~on_line]


def regions(x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray, group: np.ndarray, n: int) -> list[Outline | None]:
    """The regions that ``n`` groups of edges bound."""
    found: list[list] = [[] for _ in range(n)]
    for ring in chained(x0, y0, x1, y1, group):
        found[group[ring[0]]].append((x0[ring], y0[ring]))
    return [_assembled(rings) for rings in found]


def region(x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray) -> Outline | None:
    """The region that the edges bound."""
    return regions(x0, y0, x1, y1, np.zeros(len(x0), np.int64), 1)[0]


def _assembled(rings: list[tuple[np.ndarray, np.ndarray]]) -> Outline | None:
    """The region within these rings, each hole with the smallest shell around it."""
    shells, holes = [], []
    for x, y in rings:
        before = len(x) + 1
        while 3 < len(x) < before:
            before = len(x)
            x, y = straightened(x, y)
        area = planar.signed_area(x, y)
        if abs(area) > SLIVER:
            (shells if area > 0 else holes).append((area, x, y))
    if not shells:
        return None
    parts = [[shell] for shell in sorted(shells, key=lambda ring: ring[0])]
    for hole in holes:
        around = next((part for part in parts if -hole[0] < part[0][0] and _holds(part[0], hole)), None)
        if around is not None:
            around.append(hole)
    rings = [(np.append(x, x[0]), np.append(y, y[0])) for part in parts for _, x, y in part]
    return Outline(np.concatenate([x for x, _ in rings]), np.concatenate([y for _, y in rings]),
                   np.array([len(x) for x, _ in rings]), np.array([len(part) for part in parts]))


def _holds(shell: tuple, hole: tuple) -> bool:
    """Whether most vertices of a hole lie inside a shell; some may touch it."""
    _, x, y = shell
    _, hx, hy = hole
    some = np.linspace(0, len(hx) - 1, min(9, len(hx))).astype(int)
    ax, ay, bx, by = x[None], y[None], planar._next(x)[None], planar._next(y)[None]
    px, py = hx[some, None], hy[some, None]
    straddle = (ay > py) != (by > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        cross = ax + (py - ay) * (bx - ax) / (by - ay)
    return bool((np.count_nonzero(straddle & (px < cross), axis=1) % 2).mean() > 0.5)
