"""Rings that cross, touch, overlap or lie in the wrong place."""

import numpy as np
import pytest

from wildedge.functions import wkb
from wildedge.operators import faults


def outline(*parts):
    """An outline from parts, each a list of open rings of (x, y)."""
    rings = [np.array([*ring, ring[0]], float) for part in parts for ring in part]
    points = np.concatenate(rings)
    return wkb.Outline(points[:, 0], points[:, 1], np.array([len(r) for r in rings]), np.array([len(p) for p in parts]))


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


CASES = {
    "sound": (outline([box(0, 0, 10, 10), box(2, 2, 4, 4)], [box(20, 0, 30, 10)]), set()),
    "bow tie": (outline([[(0, 0), (4, 4), (4, 0), (0, 4)]]), {("crossing", 2, 2)}),
    "touches itself": (outline([[(0, 0), (10, 0), (10, 10), (5, 0), (0, 10)]]), {("crossing", 5, 0)}),
    "runs back": (outline([[(0, 0), (10, 0), (10, 10), (10, 15), (10, 10), (0, 10)]]), {("crossing", 10, 10), ("crossing", 10, 15)}),
    "hole touches shell": (outline([box(0, 0, 10, 10), [(0, 5), (3, 3), (3, 7)]]), set()),
    "hole crosses shell in its corners": (outline([box(0, 0, 10, 10), [(5, 0), (7, 5), (5, 10), (12, 5)]]),
                                          {("crossing", 10, y) for y in (5 - 10 / 7, 5 + 10 / 7)}),
    "crosses in a corner": (outline([box(0, 0, 10, 10)], [[(8, 9), (10, 10), (12, 11), (12, 9)]]), {("crossing", 10, 10), ("crossing", 10, 9)}),
    "parts touch in a corner": (outline([box(0, 0, 10, 10)], [[(10, 10), (9, 12), (20, 12), (20, 5), (10.5, 5)]]), set()),
    "parts share a border": (outline([box(0, 0, 10, 10)], [box(10, 2, 20, 8)]), {("crossing", 10, 2), ("crossing", 10, 8)}),
    "hole outside": (outline([box(0, 0, 10, 10), box(12, 2, 14, 4)]), {("misplaced", 12, 2)}),
    "hole in hole": (outline([box(0, 0, 10, 10), box(1, 1, 9, 9), box(3, 3, 5, 5)]), {("misplaced", 3, 3)}),
    "part on land": (outline([box(0, 0, 10, 10)], [box(3, 3, 5, 5)]), {("misplaced", 3, 3)}),
    "island with a lake": (outline([box(0, 0, 10, 10), box(1, 1, 9, 9)], [box(3, 3, 7, 7), box(4, 4, 5, 5)]), set()),
}


def test_faults_of_known_outlines(spark):
    names = list(CASES)
    rows = [("e", i, wkb.encode(CASES[n][0], big_endian=i % 2 == 1)) for i, n in enumerate(names)]
    rows += [("e", 1, wkb.encode(CASES["bow tie"][0], big_endian=True)), ("e", 90, None), ("e", 91, b""), ("e", 92, b"no outline")]
    got = {n: [] for n in names}
    for r in faults.crossing_outlines(spark.createDataFrame(rows, "edition string, id_polygon bigint, geom binary")).collect():
        got[names[r.id_polygon]].append((r.fault, round(r.lon, 6), round(r.lat, 6)))
    assert len(got.pop("bow tie")) == 2  # delivered twice
    for name, found in got.items():
        assert sorted(found) == sorted((f, round(x, 6), round(y, 6)) for f, x, y in CASES[name][1]), name


def test_long_ring_against_all_pairs_of_edges(monkeypatch):
    rng = np.random.default_rng(5)
    x, y = rng.uniform(0, 1, (2, 300))

    def found():
        rows = faults.ring_runs(outline([list(zip(x, y))]))
        return {(round(px, 9), round(py, 9)) for i, a in enumerate(rows) for b in rows[i:]
                for px, py in faults.meeting_points(a[-1], b[-1], True, a[3], b[3], a[4])}

    nx, ny = np.roll(x, -1), np.roll(y, -1)
    crossing = 0
    for i in range(300):
        for j in range(i + 2, 300 - (i == 0)):
            system = np.array([[nx[i] - x[i], x[j] - nx[j]], [ny[i] - y[i], y[j] - ny[j]]])
            s, t = np.linalg.solve(system, [x[j] - x[i], y[j] - y[i]])
            crossing += 0 < s < 1 and 0 < t < 1
    assert len(found()) == pytest.approx(crossing, abs=0)
    whole = found()
    monkeypatch.setattr(faults, "RUN_EDGES", 17)
    assert found() == whole
