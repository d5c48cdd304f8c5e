"""Exact area of a union of polygons by slab integration.

Between consecutive event abscissae (vertices and edge crossings) the length
of a vertical cut through the union is linear in x, so the area is the sum
over slabs of slab width times the cut length at the slab's middle. A cut's
covered length comes from the winding number: all rings are oriented with
the interior on the left, each polygon contributes 0 or 1, and a point lies
in the union when the sum is positive.
"""

from __future__ import annotations

import numpy as np


def _edges(polys):
    x1, y1, x2, y2 = [], [], [], []
    for rings in polys:
        for x, y in rings:
            if len(x) < 3:
                continue
            x1.append(x)
            y1.append(y)
            x2.append(np.roll(x, -1))
            y2.append(np.roll(y, -1))
    if not x1:
        z = np.zeros(0)
        return z, z, z, z
    return np.concatenate(x1), np.concatenate(y1), np.concatenate(x2), np.concatenate(y2)


def _crossing_xs(x1, y1, x2, y2) -> np.ndarray:
    """Abscissae of proper crossings between edges (x-sorted sweep of candidates)."""
    lo, hi = np.minimum(x1, x2), np.maximum(x1, x2)
    order = np.argsort(lo, kind="stable")
    lo, hi = lo[order], hi[order]
    ax, ay, bx, by = x1[order], y1[order], x2[order], y2[order]
    ylo, yhi = np.minimum(ay, by), np.maximum(ay, by)
    end = np.searchsorted(lo, hi, side="right")
    counts = end - np.arange(len(lo)) - 1
    out = []
    total = int(counts.sum())
    if total == 0:
        return np.zeros(0)
    starts = np.cumsum(counts) - counts
    chunk = 4_000_000
    i0 = 0
    n = len(lo)
    while i0 < n:
        # take rows until about ``chunk`` pairs
        acc = np.cumsum(counts[i0:])
        i1 = i0 + int(np.searchsorted(acc, chunk, side="right")) + 1
        i1 = min(max(i1, i0 + 1), n)
        c = counts[i0:i1]
        tot = int(c.sum())
        if tot:
            i = np.repeat(np.arange(i0, i1), c)
            j = i + 1 + (np.arange(tot) - np.repeat(starts[i0:i1] - starts[i0], c))
            keep = (ylo[i] <= yhi[j]) & (ylo[j] <= yhi[i])
            i, j = i[keep], j[keep]
            d1 = (bx[j] - ax[j]) * (ay[i] - ay[j]) - (by[j] - ay[j]) * (ax[i] - ax[j])
            d2 = (bx[j] - ax[j]) * (by[i] - ay[j]) - (by[j] - ay[j]) * (bx[i] - ax[j])
            d3 = (bx[i] - ax[i]) * (ay[j] - ay[i]) - (by[i] - ay[i]) * (ax[j] - ax[i])
            d4 = (bx[i] - ax[i]) * (by[j] - ay[i]) - (by[i] - ay[i]) * (bx[j] - ax[i])
            prop = (d1 * d2 < 0) & (d3 * d4 < 0)
            if np.any(prop):
                i, j, d1, d2 = i[prop], j[prop], d1[prop], d2[prop]
                t = d1 / (d1 - d2)
                out.append(ax[i] + t * (bx[i] - ax[i]))
        i0 = i1
    return np.concatenate(out) if out else np.zeros(0)


def union_area(polys) -> float:
    """Area covered by at least one polygon.

    ``polys`` is a list of polygons, each a list of ``(xs, ys)`` open rings
    oriented with the interior on the left (shells counter-clockwise, holes
    clockwise).
    """
    x1, y1, x2, y2 = _edges(polys)
    keep = x1 != x2
    x1, y1, x2, y2 = x1[keep], y1[keep], x2[keep], y2[keep]
    if len(x1) == 0:
        return 0.0
    events = np.unique(np.concatenate([x1, x2, _crossing_xs(x1, y1, x2, y2)]))
    if len(events) < 2:
        return 0.0
    mid = 0.5 * (events[:-1] + events[1:])
    width = np.diff(events)
    lo, hi = np.minimum(x1, x2), np.maximum(x1, x2)
    k0 = np.searchsorted(events, lo, side="left")
    k1 = np.searchsorted(events, hi, side="left")
    cnt = k1 - k0
    delta_e = np.where(x2 > x1, 1, -1)
    slope = (y2 - y1) / (x2 - x1)
    area = 0.0
    # process edges in groups to bound memory
    e_order = np.arange(len(x1))
    limit = 8_000_000
    csum = np.cumsum(cnt)
    if csum[-1] <= limit:
        groups = [e_order]
    else:
        # split the slab range instead of the edges so each slab sees all its edges
        groups = None
    if groups is not None:
        area = _integrate(e_order, k0, cnt, mid, width, x1, y1, slope, delta_e)
        return area
    n_slabs = len(mid)
    per = max(1, int(n_slabs * limit / csum[-1]))
    for s0 in range(0, n_slabs, per):
        s1 = min(n_slabs, s0 + per)
        a0 = np.maximum(k0, s0)
        a1 = np.minimum(k1, s1)
        c = np.maximum(a1 - a0, 0)
        sel = np.nonzero(c)[0]
        area += _integrate(sel, a0, c, mid, width, x1, y1, slope, delta_e)
    return area


def _integrate(sel, k0, cnt, mid, width, x1, y1, slope, delta_e) -> float:
    c = cnt[sel]
    tot = int(c.sum())
    if tot == 0:
        return 0.0
    e = np.repeat(sel, c)
    starts = np.cumsum(c) - c
    k = k0[e] + (np.arange(tot) - np.repeat(starts, c))
    y = y1[e] + (mid[k] - x1[e]) * slope[e]
    order = np.lexsort((y, k))
    k, y, dl = k[order], y[order], delta_e[e][order]
    w = np.cumsum(dl)
    same = k[1:] == k[:-1]
    covered = (w[:-1] >= 1) & same
    return float(np.sum(width[k[:-1]][covered] * (y[1:] - y[:-1])[covered]))
