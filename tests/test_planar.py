import numpy as np

from tests.fixture_a import BOXES, PAIRS, box_outline
from wildedge.functions import planar, wkb
from tests.union_area import union_area
from wildedge.operators.zones import zone_region

DENSE = [1, 7, 10, 13, 17]
HOUSING = [2, 3, 4, 5, 6, 7, 8, 11, 12, 16]


def _shape(i, clockwise=False):
    b, h = BOXES[i]
    return planar.shape(box_outline(b, h, clockwise=clockwise))


def test_golden_pairs_per_tier():
    for tier, d in ((1, 10.0), (2, 30.0), (3, 100.0)):
        got = set()
        for f in DENSE:
            z = planar.Zone(_shape(f), d)
            got |= {(f, r) for r in HOUSING if z.meets(_shape(r), 1e-6)}
        assert got == PAIRS[tier]


def test_ring_direction_does_not_matter():
    z = planar.Zone(_shape(1, clockwise=True), 30.0)
    assert z.meets(_shape(3), 1e-6) and not z.meets(_shape(6), 1e-6)


def test_zone_area_of_a_box_matches_closed_form():
    s = planar.shape(box_outline((0, 0, 100, 40)))
    for d in (0.0, 5.0, 30.0):
        want = 4000 + 2 * d * 140 + 2 * np.sqrt(2) * d * d
        assert abs(union_area(zone_region(s, d)) - want) < 1e-6 * want


def test_hole_shrinks_by_distance():
    b, h = BOXES[10]
    s = planar.shape(box_outline(b, h))
    outer = 500 * 500 + 2 * 100 * 1000 + 2 * np.sqrt(2) * 100 * 100
    assert abs(union_area(zone_region(s, 100.0)) - (outer - 100 * 100)) < 1e-6


def test_zone_area_is_invariant_under_start_vertex_and_direction():
    rng = np.random.default_rng(7)
    ang = np.sort(rng.uniform(0, 2 * np.pi, 40))
    r = rng.uniform(40, 90, 40)
    x, y = r * np.cos(ang), r * np.sin(ang)
    base = None
    for shift in (0, 11):
        for rev in (False, True):
            xs, ys = np.roll(x, shift), np.roll(y, shift)
            if rev:
                xs, ys = xs[::-1], ys[::-1]
            o = wkb.Outline(np.append(xs, xs[0]), np.append(ys, ys[0]), np.array([41]), np.array([1]))
            a = union_area(zone_region(planar.shape(o), 12.0))
            base = a if base is None else base
            assert abs(a - base) < 1e-6 * base


def test_touching_and_contained_polygons_meet():
    a = planar.shape(box_outline((0, 0, 10, 10)))
    touching = planar.shape(box_outline((10, 0, 20, 10)))
    inside = planar.shape(box_outline((2, 2, 3, 3)))
    in_hole = planar.shape(box_outline((4, 4, 6, 6)))
    holed = planar.shape(box_outline((0, 0, 10, 10), (3, 3, 7, 7)))
    assert planar.shapes_meet(a, touching, 1e-9)
    assert planar.shapes_meet(a, inside, 1e-9)
    assert not planar.shapes_meet(holed, in_hole, 1e-9)


def test_boundary_and_slab_zone_areas_agree():
    from wildedge.functions.zone_area import zone_area
    rng = np.random.default_rng(5)
    for trial in range(12):
        n = int(rng.integers(5, 50))
        ang = np.sort(rng.uniform(0, 2 * np.pi, n))
        r = rng.uniform(20, 100, n)
        x, y = r * np.cos(ang), r * np.sin(ang)
        xs, ys, sizes = np.append(x, x[0]), np.append(y, y[0]), [n + 1]
        if trial % 2:
            hx, hy = 0.3 * x[::-1], 0.3 * y[::-1]
            xs = np.concatenate([xs, np.append(hx, hx[0])])
            ys = np.concatenate([ys, np.append(hy, hy[0])])
            sizes.append(n + 1)
        s = planar.shape(wkb.Outline(xs, ys, np.array(sizes), np.array([len(sizes)])))
        for d in (4.0, 30.0):
            a = union_area(zone_region(s, d))
            assert abs(zone_area(s, d) - a) < 1e-6 * a
