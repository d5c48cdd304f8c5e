"""The boundary of an exposure zone, and its exact area by integrating along it.

The zone is the outline F plus convex pieces (a rectangle outside each edge,
a fan of chords at each convex corner). Summing the boundaries of F and of
all pieces as oriented cycles, the shared sides cancel (F's edges against the
rectangles' inner sides, rectangle ends against fan sides at convex corners)
and what remains is the raw offset curve: rectangle outer sides, fan chords,
and at concave corners the two rectangle ends. Its winding number is the sum
of the pieces' and F's, so the zone is where that sum is positive.

A point of a raw edge lies on the zone's boundary exactly when the region
just to its right (outside its own piece) is covered by no piece and not by
F; coverage is therefore tested on a copy of the edge shifted a hair to the
right, which also settles edges that run along F's boundary or a piece side. So each raw edge is clipped against the
nearby pieces (convex: one interval each) and against F (split at crossings,
tested at midpoints), the covered intervals are merged, and Green's theorem
sums the uncovered parts. The work grows with the local overlap of pieces,
not with the product of edges and events, so densely digitized outlines of
tens of thousands of vertices stay tractable.
"""

from __future__ import annotations

import numpy as np

from wildedge.functions import planar

_TOL = 0.0  # metres: margin inside a piece's side for a point to count as covered
_CHUNK = 128  # raw edges compared with their surroundings at a time
_SHIFT = 1e-7  # metres: coverage is tested just right of each raw edge, outside its own piece


def _grid_pairs(a_box: np.ndarray, b_box: np.ndarray, cell: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) whose boxes overlap, found through a uniform grid."""
    def cells(box):
        ix0 = np.floor(box[:, 0] / cell).astype(np.int64)
        ix1 = np.floor(box[:, 2] / cell).astype(np.int64)
        iy0 = np.floor(box[:, 1] / cell).astype(np.int64)
        iy1 = np.floor(box[:, 3] / cell).astype(np.int64)
        nx, ny = ix1 - ix0 + 1, iy1 - iy0 + 1
        cnt = nx * ny
        obj = np.repeat(np.arange(len(box)), cnt)
        k = np.arange(cnt.sum()) - np.repeat(np.cumsum(cnt) - cnt, cnt)
        cx = ix0[obj] + k % nx[obj]
        cy = iy0[obj] + k // nx[obj]
        return obj, cx * 4_000_003 + cy

    if len(a_box) == 0 or len(b_box) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ao, ak = cells(a_box)
    bo, bk = cells(b_box)
    order = np.argsort(bk, kind="stable")
    bo, bk = bo[order], bk[order]
    lo = np.searchsorted(bk, ak, side="left")
    hi = np.searchsorted(bk, ak, side="right")
    cnt = hi - lo
    i = np.repeat(ao, cnt)
    j = bo[np.repeat(lo, cnt) + (np.arange(cnt.sum()) - np.repeat(np.cumsum(cnt) - cnt, cnt))]
    key = np.unique(i * (len(b_box) + 1) + j)
    i, j = key // (len(b_box) + 1), key % (len(b_box) + 1)
    ok = ((a_box[i, 0] <= b_box[j, 2]) & (b_box[j, 0] <= a_box[i, 2])
          & (a_box[i, 1] <= b_box[j, 3]) & (b_box[j, 1] <= a_box[i, 3]))
    return i[ok], j[ok]


def _raw_curve(rings: list, d: float):
    """Raw offset edges (ax, ay, bx, by, owner piece), the convex pieces, for each piece the
    part of F it comes from as centre and half length (x, y, half), and the number of its ring."""
    k = 6
    number = [r for r, (x, _) in enumerate(rings) if len(x) > 1]
    if not number:
        return None
    x, y = (np.concatenate([rings[r][c] for r in number]) for c in (0, 1))
    size = np.array([len(rings[r][0]) for r in number])
    last = np.cumsum(size) - 1
    after, before = np.arange(len(x)) + 1, np.arange(len(x)) - 1
    after[last], before[last - size + 1] = last - size + 1, last
    ring = np.repeat(number, size)
    x2, y2 = x[after], y[after]
    ln = np.hypot(x2 - x, y2 - y)
    ux, uy = (x2 - x) / ln, (y2 - y) / ln
    nx, ny = uy, -ux
    # rectangles, counter-clockwise: P1, P0, P0 + d n, P1 + d n
    rx = np.stack([x2, x, x + d * nx, x2 + d * nx], axis=1)
    ry = np.stack([y2, y, y + d * ny, y2 + d * ny], axis=1)
    rect_id = np.arange(len(x))
    # corners: vertex i joins edge i-1 and edge i
    pux, puy = ux[before], uy[before]
    dt = pux * ux + puy * uy
    turn = np.arctan2(pux * uy - puy * ux, dt)
    # raw edges: outer sides, and at concave corners the end of the previous rectangle, then the start of this one
    c = np.nonzero((turn < 0) | ((turn == 0) & (dt < 0)))[0]
    ex0, ey0 = [rx[:, 2], x[c] + d * nx[before[c]], x[c]], [ry[:, 2], y[c] + d * ny[before[c]], y[c]]
    ex1, ey1 = [rx[:, 3], x[c], x[c] + d * nx[c]], [ry[:, 3], y[c], y[c] + d * ny[c]]
    own = [rect_id, before[c], c]
    c = np.nonzero(turn > 0)[0]
    mm = planar.fan_chords(turn[c])
    frac = np.minimum(np.arange(k - 1)[None, :], mm[:, None]) / mm[:, None]
    ang = np.arctan2(-pux[c], puy[c])[:, None] + frac * turn[c][:, None]
    ax, ay = x[c][:, None] + d * np.cos(ang), y[c][:, None] + d * np.sin(ang)
    for q in range(k - 2):
        live = q < mm
        ex0.append(ax[live, q]); ey0.append(ay[live, q])
        ex1.append(ax[live, q + 1]); ey1.append(ay[live, q + 1]); own.append(len(x) + np.nonzero(live)[0])
    px = np.concatenate([np.concatenate([rx, np.repeat(rx[:, -1:], k - 4, axis=1)], axis=1), np.concatenate([x[c][:, None], ax], axis=1)])
    py = np.concatenate([np.concatenate([ry, np.repeat(ry[:, -1:], k - 4, axis=1)], axis=1), np.concatenate([y[c][:, None], ay], axis=1)])
    source = np.concatenate([np.stack([(x + x2) / 2, (y + y2) / 2, ln / 2], axis=1), np.stack([x[c], y[c], np.zeros(len(c))], axis=1)])
    return (*(np.concatenate(part) for part in (ex0, ey0, ex1, ey1, own)), px, py, source, np.concatenate([ring, ring[c]]))


def _inside_f(qx: np.ndarray, qy: np.ndarray, s: planar.Shape) -> np.ndarray:
    """Even-odd containment in F for many points, with a horizontal band index."""
    out = np.zeros(len(qx), dtype=bool)
    if len(qx) == 0 or s.is_empty:
        return out
    x0, y0, x1, y1 = s.bbox
    cand = (qx >= x0) & (qx <= x1) & (qy >= y0) & (qy <= y1)
    idx = np.nonzero(cand)[0]
    if len(idx) == 0:
        return out
    nb = int(max(1, min(4096, np.sqrt(len(s.ax)))))
    h = (y1 - y0) / nb if y1 > y0 else 1.0
    elo = np.clip(((np.minimum(s.ay, s.by) - y0) / h).astype(np.int64), 0, nb - 1)
    ehi = np.clip(((np.maximum(s.ay, s.by) - y0) / h).astype(np.int64), 0, nb - 1)
    qb = np.clip(((qy[idx] - y0) / h).astype(np.int64), 0, nb - 1)
    cnt = ehi - elo + 1
    e = np.repeat(np.arange(len(s.ax)), cnt)
    band = elo[e] + (np.arange(cnt.sum()) - np.repeat(np.cumsum(cnt) - cnt, cnt))
    order = np.argsort(band, kind="stable")
    e, band = e[order], band[order]
    starts = np.searchsorted(band, np.arange(nb + 1))
    qorder = np.argsort(qb, kind="stable")
    qs = np.searchsorted(qb[qorder], np.arange(nb + 1))
    for b in range(nb):
        qi = idx[qorder[qs[b]:qs[b + 1]]]
        if len(qi) == 0:
            continue
        es = e[starts[b]:starts[b + 1]]
        if len(es) == 0:
            continue
        px, py = qx[qi][:, None], qy[qi][:, None]
        ax, ay, bx, by = s.ax[es][None], s.ay[es][None], s.bx[es][None], s.by[es][None]
        straddle = (ay > py) != (by > py)
        with np.errstate(divide="ignore", invalid="ignore"):
            xc = ax + (py - ay) * (bx - ax) / (by - ay)
        out[qi] = (np.count_nonzero(straddle & (px < xc), axis=1) % 2) == 1
    return out


def _shorter(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray, own: np.ndarray, most: float):
    """The same edges in parts no longer than ``most``, which can be judged one by one."""
    n = np.maximum(1, np.ceil(np.hypot(bx - ax, by - ay) / most)).astype(np.int64)
    e = np.repeat(np.arange(len(ax)), n)
    k = np.arange(len(e)) - np.repeat(np.cumsum(n) - n, n)
    t0, t1 = k / n[e], (k + 1) / n[e]
    dx, dy = (bx - ax)[e], (by - ay)[e]
    return ax[e] + t0 * dx, ay[e] + t0 * dy, ax[e] + t1 * dx, ay[e] + t1 * dy, own[e]


def _deep(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray, s: planar.Shape, d: float) -> np.ndarray:
    """True for raw edges that lie wholly inside the zone, nearer than 0.83 d to a vertex of F.

    One vertex for each small cell stands for its neighbours, so a dense outline
    costs no more than a coarse one of the same size.
    """
    out = np.zeros(len(ax), dtype=bool)
    cells = np.stack([np.floor(s.ax / (d / 8)), np.floor(s.ay / (d / 8))], 1)
    _, first = np.unique(cells, axis=0, return_index=True)
    vx, vy = s.ax[first], s.ay[first]
    mx, my, reach = (ax + bx) / 2, (ay + by) / 2, 0.83 * d - np.hypot(bx - ax, by - ay) / 2
    for c in range(0, len(ax), _CHUNK):
        part = slice(c, c + _CHUNK)
        x, y = mx[part], my[part]
        near = (vx > x.min() - d) & (vx < x.max() + d) & (vy > y.min() - d) & (vy < y.max() + d)
        gap = np.hypot(x[:, None] - vx[near], y[:, None] - vy[near]).min(axis=1, initial=np.inf)
        out[part] = gap < reach[part]
    return out


def _near_pieces(e_box: np.ndarray, px: np.ndarray, py: np.ndarray, source: np.ndarray, d: float):
    """Pairs (edge, piece) that may meet, for a bounded number of edges at a time.

    A piece reaches no farther than ``d`` from the part of F it comes from.
    """
    p_box = _boxes(px.min(1), py.min(1), px.max(1), py.max(1))
    for e, near, gap, half in _source_gaps(e_box, source, lambda far, radius: far <= radius + d * (1 + 1e-9)):
        i, j = np.nonzero(gap <= (half[:, None] + source[near, 2] + d * (1 + 1e-9)) ** 2)
        i, p = e[i], near[j]
        meet = _overlap(e_box, p_box, i, p)
        yield i[meet], p[meet]


def _nearest_pieces(e_box: np.ndarray, source: np.ndarray, most: int):
    """Pairs (edge, piece) of each edge and up to ``most`` pieces from the nearest parts of F.

    Of neighbouring edges, only parts of F that can be the nearest to one of them are looked at.
    """
    for e, near, gap, _ in _source_gaps(e_box, source, lambda far, radius: far <= far.min() + 2 * radius + 1e-9):
        if len(near) > most:
            few = np.argpartition(gap, most, axis=1)[:, :most]
            yield np.repeat(e, most), near[few.ravel()]
        else:
            yield np.repeat(e, len(near)), np.tile(near, len(e))


def _source_gaps(e_box: np.ndarray, source: np.ndarray, wanted):
    """Groups of neighbouring edges, the pieces ``wanted`` for them, their squared distances and the edges' half lengths.

    ``wanted`` is asked with the distance of all parts of F from the group's centre, and its radius.
    """
    mid, half = (e_box[:, :2] + e_box[:, 2:]) / 2, np.hypot(*(e_box[:, 2:] - e_box[:, :2]).T) / 2
    order = _neighbours_together(mid)
    for c in range(0, len(order), _CHUNK):
        e = order[c:c + _CHUNK]
        low, high = e_box[e, :2].min(axis=0), e_box[e, 2:].max(axis=0)
        centre, radius = (low + high) / 2, np.hypot(*(high - low)) / 2
        near = np.flatnonzero(wanted(np.hypot(source[:, 0] - centre[0], source[:, 1] - centre[1]) - source[:, 2], radius))
        gap = (mid[e, :1] - source[near, 0]) ** 2
        gap += (mid[e, 1:] - source[near, 1]) ** 2
        yield e, near, gap, half[e]


def _neighbours_together(points: np.ndarray) -> np.ndarray:
    """An order of points in which neighbours mostly follow one another (Morton order)."""
    if not len(points):
        return np.zeros(0, np.int64)
    low = points.min(axis=0)
    code = ((points - low) / max(float((points.max(axis=0) - low).max()), 1e-9) * 65535).astype(np.int64)
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        code = (code | code << shift) & mask
    return np.argsort(code[:, 0] | code[:, 1] << 1, kind="stable")


def _right(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray):
    """The edges, shifted a hair to their right."""
    ln = np.hypot(bx - ax, by - ay)
    ln = np.where(ln > 0, ln, 1.0)
    sx, sy = (by - ay) / ln * _SHIFT, -(bx - ax) / ln * _SHIFT
    return ax + sx, ay + sy, bx + sx, by + sy


def _inside_piece(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray, vx: np.ndarray, vy: np.ndarray):
    """The part of each edge inside its convex piece, from t0 to t1, and whether there is one."""
    wx, wy = planar._next(vx), planar._next(vy)
    sx, sy = wx - vx, wy - vy
    sl = np.hypot(sx, sy)
    live = sl > 0
    sl = np.where(live, sl, 1.0)
    f0 = (sx * (ay[:, None] - vy) - sy * (ax[:, None] - vx)) / sl - _TOL
    f1 = (sx * (by[:, None] - vy) - sy * (bx[:, None] - vx)) / sl - _TOL
    with np.errstate(divide="ignore", invalid="ignore"):
        tc = f0 / (f0 - f1)
    enter = live & (f0 <= 0) & (f1 > 0)
    leave = live & (f0 > 0) & (f1 <= 0)
    never = live & (f0 <= 0) & (f1 <= 0)
    t0 = np.max(np.where(enter, tc, 0.0), axis=1)
    t1 = np.min(np.where(leave, tc, 1.0), axis=1)
    return t0, t1, ~np.any(never, axis=1) & (t1 > t0)


def zone_area(s: planar.Shape, d: float) -> float:
    """Area of the zone of ``s`` at distance ``d`` (overlaps counted once)."""
    return enclosed(*rim(s, d))


def enclosed(x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray) -> float:
    """What the edges of a boundary, or of a part of it, add to the area inside."""
    return float(0.5 * np.sum(x0 * y1 - x1 * y0))


def rim(s: planar.Shape, d: float, part: int = 0, parts: int = 1):
    """Edges (x0, y0, x1, y1) that bound the zone of ``s`` at distance ``d``, the zone on their left.

    The work can be done in ``parts``, each of which judges the edges of a band of the
    outline; together they give all edges.
    """
    raw = _raw_curve(s.rings, d) if d > 0 and not s.is_empty else None
    if raw is None:
        own = slice(part, None, parts)
        return s.ax[own], s.ay[own], s.bx[own], s.by[own]
    ax, ay, bx, by, own, px, py, source, _ = raw
    # neighbours stay together, as they are compared with their surroundings in groups
    band = np.sort(np.array_split(np.argsort(source[own, 1], kind="stable"), parts)[part])
    ax, ay, bx, by, own = ax[band], ay[band], bx[band], by[band], own[band]
    span = max(s.bbox[2] - s.bbox[0], s.bbox[3] - s.bbox[1]) + 2 * d
    ax, ay, bx, by, own = _shorter(ax, ay, bx, by, own, max(d / 8, span / 500))
    rim = ~_deep(ax, ay, bx, by, s, d)
    ax, ay, bx, by, own = ax[rim], ay[rim], bx[rim], by[rim], own[rim]
    ne = len(ax)
    # an edge that one of the nearest pieces holds wholly needs no more tests
    e_box = np.stack([np.minimum(ax, bx), np.minimum(ay, by), np.maximum(ax, bx), np.maximum(ay, by)], 1)
    ends = _right(ax, ay, bx, by)
    held = np.zeros(ne, dtype=bool)
    for e_, p_ in _nearest_pieces(e_box, source, 8):
        t0, t1, ok = _inside_piece(*(c[e_] for c in ends), px[p_], py[p_])
        held[e_[ok & (p_ != own[e_]) & (t0 <= 0) & (t1 >= 1)]] = True
    ax, ay, bx, by, own = ax[~held], ay[~held], bx[~held], by[~held], own[~held]
    ne = len(ax)
    e_box = _boxes(ax, ay, bx, by, 2 * _SHIFT)
    f_box = _boxes(s.ax, s.ay, s.bx, s.by)
    sizes = [float(np.median(box[:, 2:] - box[:, :2])) for box in (e_box, f_box) if len(box)]
    crossed = _grid_pairs(e_box, f_box, max(*sizes, span / 2000, 1e-9))
    return _uncovered(ax, ay, bx, by, own, px, py, _near_pieces(e_box, px, py, source, d), (s.ax, s.ay, s.bx, s.by), crossed,
                      lambda e, x, y: _inside_f(x, y, s))[1:]


def _boxes(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray, pad: float = 0.0) -> np.ndarray:
    return np.stack([np.minimum(ax, bx) - pad, np.minimum(ay, by) - pad, np.maximum(ax, bx) + pad, np.maximum(ay, by) + pad], 1)


def _uncovered(ax, ay, bx, by, own, px, py, near, outline, crossed, inside):
    """The parts of raw edges that nothing of the zone covers: number of the edge, x0, y0, x1, y1.

    ``near`` gives pairs (edge, piece) that may meet, ``crossed`` those of raw edges and edges of
    the ``outline``; ``inside`` tells which points on given raw edges lie in F.
    """
    ne = len(ax)
    (fax, fay, fbx, fby), (ci, fj) = outline, crossed
    # integrate the raw edges, test coverage on copies shifted to their right
    cax, cay, cbx, cby = _right(ax, ay, bx, by)
    iv_e, iv_0, iv_1 = [], [], []
    # coverage by convex pieces: one open interval per (edge, piece)
    for e_, p_ in near:
        sel = p_ != own[e_]
        e_, p_ = e_[sel], p_[sel]
        t0, t1, ok = _inside_piece(cax[e_], cay[e_], cbx[e_], cby[e_], px[p_], py[p_])
        iv_e.append(e_[ok]); iv_0.append(t0[ok]); iv_1.append(t1[ok])
    # coverage by F: split at crossings with F's edges, test midpoints
    rx, ry = cbx[ci] - cax[ci], cby[ci] - cay[ci]
    qx, qy = fbx[fj] - fax[fj], fby[fj] - fay[fj]
    den = rx * qy - ry * qx
    wx, wy = fax[fj] - cax[ci], fay[fj] - cay[ci]
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (wx * qy - wy * qx) / den
        u = (wx * ry - wy * rx) / den
    hit = (den != 0) & (t > 0) & (t < 1) & (u >= 0) & (u <= 1)
    cut_e = np.concatenate([ci[hit], np.arange(ne), np.arange(ne)])
    cut_t = np.concatenate([t[hit], np.zeros(ne), np.ones(ne)])
    order = np.lexsort((cut_t, cut_e))
    cut_e, cut_t = cut_e[order], cut_t[order]
    same = cut_e[1:] == cut_e[:-1]
    s_e, s_0, s_1 = cut_e[:-1][same], cut_t[:-1][same], cut_t[1:][same]
    span = s_1 > s_0
    s_e, s_0, s_1 = s_e[span], s_0[span], s_1[span]
    tm = 0.5 * (s_0 + s_1)
    held = inside(s_e, cax[s_e] + tm * (cbx[s_e] - cax[s_e]), cay[s_e] + tm * (cby[s_e] - cay[s_e]))
    iv_e.append(s_e[held]); iv_0.append(s_0[held]); iv_1.append(s_1[held])
    # merge covered intervals per edge; sentinels bound each edge to [0, 1]
    E = np.concatenate(iv_e + [np.arange(ne), np.arange(ne)])
    T0 = np.concatenate(iv_0 + [np.full(ne, -1.0), np.full(ne, 1.0)])
    T1 = np.concatenate(iv_1 + [np.zeros(ne), np.full(ne, 2.0)])
    order = np.lexsort((T0, E))
    E, T0, T1 = E[order], T0[order] + 4.0 * E[order], T1[order] + 4.0 * E[order]
    reach = np.maximum.accumulate(T1)
    g0 = reach[:-1]
    g1 = T0[1:]
    gap = (g1 > g0) & (E[1:] == E[:-1])
    ge = E[1:][gap]
    a0 = g0[gap] - 4.0 * ge
    a1 = g1[gap] - 4.0 * ge
    x0 = ax[ge] + a0 * (bx[ge] - ax[ge])
    y0 = ay[ge] + a0 * (by[ge] - ay[ge])
    x1 = ax[ge] + a1 * (bx[ge] - ax[ge])
    y1 = ay[ge] + a1 * (by[ge] - ay[ge])
    return ge, x0, y0, x1, y1


def rims(shapes: list[planar.Shape], d: float):
    """The edges that bound the zones of many small outlines: number of the outline, x0, y0, x1, y1.

    Each raw edge is compared with everything of its own outline, for all outlines at once.
    """
    outline = tuple(np.concatenate([getattr(s, c) for s in shapes]) for c in ("ax", "ay", "bx", "by"))
    f_start = np.concatenate([[0], np.cumsum([len(s.ax) for s in shapes])])
    raw = _raw_curve([ring for s in shapes for ring in s.rings], d) if d > 0 else None
    if raw is None:
        return np.repeat(np.arange(len(shapes)), np.diff(f_start)), *outline
    ax, ay, bx, by, own, px, py, _, ring = raw
    of_piece = np.repeat(np.arange(len(shapes)), [len(s.rings) for s in shapes])[ring]
    of_edge = of_piece[own]
    order = np.argsort(of_piece, kind="stable")
    p_start = np.searchsorted(of_piece[order], np.arange(len(shapes) + 1))
    e_box, p_box = _boxes(ax, ay, bx, by, 2 * _SHIFT), _boxes(px.min(1), py.min(1), px.max(1), py.max(1))
    e, p = _each(of_edge, p_start)
    p = order[p]
    meet = _overlap(e_box, p_box, e, p)
    ci, fj = _each(of_edge, f_start)
    cross = _overlap(e_box, _boxes(*outline), ci, fj)

    def inside(edge, x, y):
        q, f = _each(of_edge[edge], f_start)
        fax, fay, fbx, fby = (c[f] for c in outline)
        straddle = (fay > y[q]) != (fby > y[q])
        with np.errstate(divide="ignore", invalid="ignore"):
            hit = straddle & (x[q] < fax + (y[q] - fay) * (fbx - fax) / (fby - fay))
        return np.bincount(q[hit], minlength=len(edge)) % 2 == 1

    edge, *ends = _uncovered(ax, ay, bx, by, own, px, py, [(e[meet], p[meet])], outline, (ci[cross], fj[cross]), inside)
    return of_edge[edge], *ends


def _each(group: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of every item with each member of its group; group ``g`` has those from ``start[g]`` to ``start[g + 1]``."""
    n = (start[1:] - start[:-1])[group]
    item = np.repeat(np.arange(len(group)), n)
    return item, np.arange(len(item)) + np.repeat(start[group] - np.cumsum(n) + n, n)


def _overlap(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    return (a[i, 0] <= b[j, 2]) & (b[j, 0] <= a[i, 2]) & (a[i, 1] <= b[j, 3]) & (b[j, 1] <= a[i, 3])
