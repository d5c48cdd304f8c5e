"""Golden case in planar metres: sixteen boxes and their observations.

Boxes are (xmin, ymin, xmax, ymax); two carry a hole. Polygon 15 has
observations but no outline on purpose.
"""

import numpy as np

from wildedge.functions import wkb

BOXES = {
    1: ((0, 0, 100, 100), None), 2: ((105, 0, 205, 100), None), 3: ((0, 120, 100, 170), None),
    4: ((-160, 0, -60, 100), None), 5: ((0, -250, 100, -150), None), 6: ((-78, -57, -28, -7), None),
    7: ((1000, 0, 1100, 100), None), 8: ((1100, 0, 1200, 100), None), 9: ((2000, 0, 2100, 100), None),
    10: ((3000, 0, 3500, 500), (3100, 100, 3400, 400)), 11: ((3240, 240, 3260, 260), None),
    12: ((3120, 200, 3160, 240), None), 13: ((255, 0, 355, 100), None), 14: ((6000, 0, 6100, 100), None),
    16: ((5000, 0, 5100, 100), (5025, 25, 5075, 75)), 17: ((5025, 25, 5075, 75), None),
}

# (id_polygon, id_coberturas, atributos, superf_por, superf_ha)
OBSERVATIONS = [
    (1, 312, None, 50.0, 0.5), (1, 320, None, 30.0, 0.25), (2, 101, "21", 100.0, 1.0),
    (3, 101, " 22 ", 100.0, 0.5), (4, 101, "23", 100.0, 1.0), (5, 101, "24", 100.0, 1.0),
    (6, 101, "21", 100.0, 0.25), (7, 316, None, 75.0, 0.75), (7, 101, "23", 15.0, 0.125),
    (7, 101, "24", 10.0, 0.0625), (8, 313, None, 25.0, 0.25), (8, 320, "21", 25.0, 0.25),
    (8, 101, "22", 50.0, 0.5), (9, 312, None, 49.0, 0.5), (9, 101, "21", 51.0, 0.5),
    (10, 316, None, 100.0, 16.0), (11, 101, "21", 100.0, 0.0625), (12, 101, "21", 100.0, 0.125),
    (13, 320, "", 100.0, 1.0), (14, 101, "21,41", 50.0, 0.5), (14, None, "25", 50.0, 0.5),
    (15, 312, "21", 60.0, 0.5), (16, 101, "24", 100.0, 0.75), (17, 313, None, 100.0, 0.25),
]

# id -> (class, quotient, exposed_ha, cardinalities, fuel hectares, selfexposed)
INTERFACE = {
    2: (1, 0.785398, 1.0, (1, 1, 2), (0.75, 0.75, 1.75), False),
    3: (2, 0.698132, 0.5, (0, 1, 1), (0, 0.75, 0.75), False),
    4: (3, 0.785398, 1.0, (0, 0, 1), (0, 0, 0.75), False),
    6: (3, 0.785398, 0.25, (0, 0, 1), (0, 0, 0.75), False),
    7: (1, 0.785398, 0.1875, (1, 1, 1), (0.75, 0.75, 0.75), True),
    8: (1, 0.785398, 0.75, (1, 1, 1), (0.75, 0.75, 0.75), False),
    12: (2, 0.785398, 0.125, (0, 1, 1), (0, 16, 16), False),
    16: (1, 0.261799, 0.75, (1, 1, 1), (0.25, 0.25, 0.25), False),
}

PAIRS = {
    1: {(1, 2), (7, 7), (7, 8), (17, 16)},
    2: {(1, 2), (7, 7), (7, 8), (17, 16), (1, 3), (10, 12)},
    3: {(1, 2), (7, 7), (7, 8), (17, 16), (1, 3), (10, 12), (1, 4), (1, 6), (13, 2)},
}


def box_outline(box, hole=None, clockwise=False) -> wkb.Outline:
    x0, y0, x1, y1 = box
    xs, ys = [x0, x1, x1, x0, x0], [y0, y0, y1, y1, y0]
    if clockwise:
        xs, ys = xs[::-1], ys[::-1]
    sizes = [5]
    if hole:
        h0, h1, h2, h3 = hole
        xs += [h0, h2, h2, h0, h0]
        ys += [h1, h1, h3, h3, h1]
        sizes.append(5)
    return wkb.Outline(np.array(xs, float), np.array(ys, float), np.array(sizes), np.array([len(sizes)]))


def frames(spark, edition="e1"):
    obs = spark.createDataFrame(
        [(edition, *r) for r in OBSERVATIONS],
        "edition string, id_polygon bigint, id_coberturas smallint, atributos string, "
        "superf_por double, superf_ha double")
    polys = spark.createDataFrame(
        [(edition, i, wkb.encode(box_outline(b, h))) for i, (b, h) in BOXES.items()],
        "edition string, id_polygon bigint, geom binary")
    return obs, polys
