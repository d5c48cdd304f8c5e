"""Distances of many pairs at once, against each pair on its own."""

import numpy as np

from tests.fixture_a import box_outline
from wildedge.functions import outline_sets, planar, wkb
from wildedge.operators import spatial
from wildedge.operators.geography import PLANAR_SRID


def star(x, y, size, points):
    turn = np.append(np.arange(points) * 2 * np.pi / points, 0)
    far = size * np.where(np.append(np.arange(points), 0) % 2, 0.5, 1.0)
    return wkb.Outline(x + far * np.cos(turn), y + far * np.sin(turn), np.array([points + 1]), np.array([1]))


def test_distances_of_many_pairs(monkeypatch):
    monkeypatch.setattr(outline_sets, "EDGE_PAIRS", 300)
    monkeypatch.setattr(outline_sets, "MOST_EDGE_PAIRS", 500)
    clearing = box_outline((0, 0, 90, 90), (10, 10, 80, 80))
    twice = box_outline((200, 0, 210, 10))
    twice = wkb.Outline(np.repeat(twice.xs, 2), np.repeat(twice.ys, 2), 2 * twice.ring_sizes, twice.part_sizes)
    shapes = [clearing, box_outline((40, 40, 50, 50)), box_outline((2, 2, 5, 5)), twice, star(60, 120, 35, 12),
              star(300, 40, 20, 40), box_outline((90, 90, 95, 95))]
    found = outline_sets.outline_set(shapes, None)
    i, j = (c.ravel() for c in np.indices((len(shapes), len(shapes))))
    got = outline_sets.distances(found, found, i, j)
    want = [planar.distance(planar.shape(shapes[p]), planar.shape(shapes[q])) for p, q in zip(i, j)]
    large = (i == 5) & (j == 5)
    assert np.isnan(got[large]).all() and np.allclose(got[~large], np.array(want)[~large], atol=1e-9)


def test_pairs_follow_the_zones_themselves():
    """Corners cut by chords, clearings, and a hole around its shell, whose zone has no part inside the shell."""
    swapped = box_outline((10, 10, 80, 80), (0, 0, 90, 90))
    fuel = [box_outline((0, 0, 90, 90), (10, 10, 80, 80)), swapped, star(45, 45, 40, 9)]
    houses = [star(x, y, 2, 5) for x in range(-30, 125, 7) for y in range(-30, 125, 7)]
    distances = (5.0, 12.0, 25.0)
    want = {(f, h, t) for f, o in enumerate(fuel) for t, d in enumerate(distances) for h, house in enumerate(houses)
            if all(planar.Zone(planar.shape(o), wide).meets(planar.shape(house), 1e-6) for wide in distances[t:])}
    rows = np.repeat(np.arange(len(fuel)), len(houses))
    i, j, tier = spatial._reached([wkb.encode(o) for o in fuel], [wkb.encode(h) for h in houses] * len(fuel), rows, distances, PLANAR_SRID)
    assert {(f, h % len(houses), t) for f, h, t in zip(i.tolist(), j.tolist(), tier.tolist())} == want


def test_pairs_straight_out_from_an_edge_need_no_zone(monkeypatch):
    monkeypatch.setattr(planar, "Zone", None)
    fuel, house = box_outline((0, 0, 50, 50)), star(61.5, 25, 2, 8)
    found = spatial._reached([wkb.encode(fuel)], [wkb.encode(house)], np.zeros(1, int), (10.0, 30.0), PLANAR_SRID)
    assert [c.tolist() for c in found] == [[0, 0], [0, 0], [0, 1]]  # 9.5 m away


def test_corners_of_zones_are_tested_together(monkeypatch):
    """Houses around corners, where chords cut the zone: the same as from the zone of each outline, without drawing it."""
    rng = np.random.default_rng(5)
    clearing = box_outline((0, 0, 90, 90), (10, 10, 80, 80))
    xs, ys = (c.reshape(2, -1)[:, ::-1].ravel() for c in (clearing.xs, clearing.ys))
    turned = wkb.Outline(xs, ys, clearing.ring_sizes, clearing.part_sizes)
    twice = wkb.Outline(np.repeat(clearing.xs, 2), np.repeat(clearing.ys, 2), 2 * clearing.ring_sizes, clearing.part_sizes)
    fuel = [clearing, turned, twice, star(45, 45, 40, 9), star(45, 45, 60, 3)]
    houses = [star(x, y, 2, 5) for x, y in rng.uniform(-40, 130, (400, 2))]
    rows = np.repeat(np.arange(len(fuel)), len(houses))
    distances = (12.0, 25.0)
    want = {(f, h, t) for f, o in enumerate(fuel) for t, d in enumerate(distances) for h, house in enumerate(houses)
            if planar.Zone(planar.shape(o), d).meets(planar.shape(house), 1e-6)}
    monkeypatch.setattr(planar, "Zone", None)
    i, j, tier = spatial._reached([wkb.encode(o) for o in fuel], [wkb.encode(h) for h in houses] * len(fuel), rows, distances, PLANAR_SRID)
    assert {(f, h % len(houses), t) for f, h, t in zip(i.tolist(), j.tolist(), tier.tolist())} == want
