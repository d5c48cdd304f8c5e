"""Outlines whose rings cross themselves or each other, or lie in the wrong place.

Rings become rows of at most ``RUN_EDGES`` edges. Runs of one outline are joined where
their boxes meet, so an outline of any length spreads over tasks, and only edges that
lie near each other are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wildedge.functions import planar, wkb
from wildedge.operators.resolve import serves_as_polygon
from wildedge.storage import stored

RUN_EDGES = 256
# Edges closer than this meet (degrees).
MEET = 1e-9
# Where along its longest edge a ring is tested for lying inside others; rings seldom touch there.
TEST_AT = 0.381966

_RUNS = T.StructType([T.StructField(n, t()) for n, t in {
    "outline": T.StringType, "part": T.IntegerType, "ring": T.IntegerType, "n_rings": T.IntegerType, "first": T.IntegerType,
    "size": T.IntegerType, "xmin": T.DoubleType, "ymin": T.DoubleType, "xmax": T.DoubleType, "ymax": T.DoubleType,
    "test_x": T.DoubleType, "test_y": T.DoubleType, "west_x": T.DoubleType, "west_y": T.DoubleType,
    "vertices": T.BinaryType}.items()])
_ARROW = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(), T.BinaryType: pa.binary()}


def ring_runs(outline: wkb.Outline) -> list[tuple]:
    """Rows of ``_RUNS`` without the outline's key; ``ring`` is 0 for the shell of each part.

    ``vertices`` holds a run's edges as a chain with one more vertex before and after it.
    The test point and the westernmost vertex of a ring come with its first run only.
    """
    places = [(part, ring) for part, n in enumerate(outline.part_sizes) for ring in range(n)]
    rows = []
    for (part, ring), (xs, ys, _) in zip(places, outline.rings()):
        x, y = planar._clean(xs, ys)
        n = len(x)
        if n < 2:
            continue
        k = int(np.argmax(np.hypot(planar._next(x) - x, planar._next(y) - y)))
        west = np.lexsort((y, x))[0]
        about = [float(c[k] + TEST_AT * (c[(k + 1) % n] - c[k])) for c in (x, y)] + [float(x[west]), float(y[west])]
        for first in range(0, n, RUN_EDGES):
            at = np.arange(first - 1, min(first + RUN_EDGES, n) + 2) % n
            chain = np.stack([x[at], y[at]])
            low, high = chain[:, 1:-1].min(axis=1), chain[:, 1:-1].max(axis=1)
            rows.append((part, ring, len(places), first, n, *low.tolist(), *high.tolist(), *about, chain.tobytes()))
            about = [None] * 4
    return rows


def _edges(vertices: bytes):
    """Per edge: the vertex before it, its ends, and the vertex after it, each as (x, y)."""
    v = np.frombuffer(vertices).reshape(2, -1)
    return v[:, :-3], v[:, 1:-2], v[:, 2:-1], v[:, 3:]


def _turn(o, a, b):
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def _passes_through(at, one, other) -> bool:
    """Whether the path ``other`` changes sides of the path ``one`` where both go through ``at``."""
    def angle(p):
        return np.arctan2(p[1] - at[1], p[0] - at[0])

    start = angle(one[0])
    end, first, second = ((angle(p) - start) % (2 * np.pi) for p in (one[1], *other))
    return (first < end) != (second < end)


def meeting_points(a: bytes, b: bytes, same_ring: bool, a_first: int, b_first: int, size: int) -> list[tuple[float, float]]:
    """Points where edges of two runs meet and should not.

    These are crossings, touches within one ring, and both ends of shared stretches. Left
    out are the common vertex of edges that follow each other, and points where two rings
    touch without crossing.
    """
    before_a, a0, a1, after_a = _edges(a)
    before_b, b0, b1, after_b = _edges(b)
    low_a, high_a, low_b, high_b = np.minimum(a0, a1), np.maximum(a0, a1), np.minimum(b0, b1), np.maximum(b0, b1)
    near = np.ones((a0.shape[1], b0.shape[1]), dtype=bool)
    for axis in (0, 1):
        near &= (low_a[axis][:, None] <= high_b[axis] + MEET) & (low_b[axis] <= high_a[axis][:, None] + MEET)
    i, j = np.nonzero(near)
    if same_ring:
        later = a_first + i < b_first + j
        i, j = i[later], j[later]
    if len(i) == 0:
        return []
    p0, p1, q0, q1 = a0[:, i], a1[:, i], b0[:, j], b1[:, j]
    ends = (p0, p1, q0, q1)
    touch = np.stack([planar._point_seg_d2(*p0, *q0, *q1), planar._point_seg_d2(*p1, *q0, *q1),
                      planar._point_seg_d2(*q0, *p0, *p1), planar._point_seg_d2(*q1, *p0, *p1)]) <= MEET ** 2
    sides = _turn(p0, p1, q0), _turn(p0, p1, q1), _turn(q0, q1, p0), _turn(q0, q1, p1)
    crossing = ~touch.any(axis=0) & ((sides[0] > 0) != (sides[1] > 0)) & ((sides[2] > 0) != (sides[3] > 0))
    share = sides[2][crossing] / (sides[2][crossing] - sides[3][crossing])
    found = list(zip(*(p0[:, crossing] + share * (p1[:, crossing] - p0[:, crossing])).tolist()))
    gap = (b_first + j) - (a_first + i)
    follow = same_ring & ((gap == 1) | (gap == size - 1))
    # edges that follow each other touch in two ends at least; more means that one runs back over the other
    for k in np.nonzero(touch.any(axis=0) & ~(follow & (touch.sum(axis=0) == 2) & (size > 2)))[0]:
        points = [tuple(ends[e][:, k].tolist()) for e in np.nonzero(touch[:, k])[0]]
        far = max(points, key=lambda p: np.hypot(p[0] - points[0][0], p[1] - points[0][1]))
        if np.hypot(far[0] - points[0][0], far[1] - points[0][1]) > 2 * MEET:
            found += [points[0], far]
        elif same_ring:
            found += [] if follow[k] else points[:1]
        else:
            paths = []
            for from_end, to_end, before, start, end, after, e in (
                    (touch[0, k], touch[1, k], before_a, a0, a1, after_a, i[k]), (touch[2, k], touch[3, k], before_b, b0, b1, after_b, j[k])):
                paths.append((before[:, e], end[:, e]) if from_end else (start[:, e], after[:, e]) if to_end else (start[:, e], end[:, e]))
            found += points[:1] if _passes_through(points[0], *paths) else []
    return found


@F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _meetings(a: pd.Series, b: pd.Series, same_ring: pd.Series, a_first: pd.Series, b_first: pd.Series, size: pd.Series) -> pd.Series:
    return pd.Series([[list(p) for p in meeting_points(*row)] for row in zip(a, b, same_ring, a_first, b_first, size)], dtype=object)


@F.pandas_udf(T.LongType())
def _edges_east_of(vertices: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
    """How many edges of a run a ray due east from a point crosses."""
    def count(run, px, py):
        _, (ax, ay), (bx, by), _ = _edges(run)
        at = np.nonzero((ay > py) != (by > py))[0]
        return int(np.sum(px < ax[at] + (py - ay[at]) * (bx[at] - ax[at]) / (by[at] - ay[at])))

    return pd.Series([count(*row) for row in zip(vertices, x, y)], dtype="int64")


def _run_rows(outlines: DataFrame) -> DataFrame:
    arrow = pa.schema([(f.name, _ARROW[type(f.dataType)]) for f in _RUNS.fields])

    def run(batches):
        for batch in batches:
            for key, geom in zip(batch.column("outline").to_pylist(), batch.column("geom").to_pylist()):
                rows = [(key, *r) for r in ring_runs(wkb.decode(geom))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)

    return outlines.select("outline", "geom").mapInArrow(run, _RUNS)


def _crossings(runs: DataFrame) -> DataFrame:
    cols = ["part", "ring", "first", "size", "xmin", "ymin", "xmax", "ymax", "vertices"]
    a, b = (runs.select("outline", *[F.col(c).alias(f"{side}_{c}") for c in cols]) for side in "ab")
    place = [F.struct(*[F.col(f"{side}_{c}").alias(c) for c in ("part", "ring", "first")]) for side in "ab"]
    meet = place[0] <= place[1]
    for low, high in (("xmin", "xmax"), ("ymin", "ymax")):
        meet &= (F.col(f"a_{low}") <= F.col(f"b_{high}") + MEET) & (F.col(f"b_{low}") <= F.col(f"a_{high}") + MEET)
    same = (F.col("a_part") == F.col("b_part")) & (F.col("a_ring") == F.col("b_ring"))
    points = a.join(b, "outline").where(meet).select("outline", F.explode(_meetings(
        "a_vertices", "b_vertices", same, "a_first", "b_first", "a_size")).alias("at"))
    points = points.select("outline", F.col("at")[0].alias("lon"), F.col("at")[1].alias("lat"))
    # several edges can meet in one point
    return points.groupBy("outline", F.round(F.col("lon") / MEET).alias("x"), F.round(F.col("lat") / MEET).alias("y")).agg(
        F.min(F.struct("lon", "lat")).alias("at")).select("outline", F.lit("crossing").alias("fault"), "at.lon", "at.lat")


def _misplaced(runs: DataFrame) -> DataFrame:
    several = runs.where("n_rings > 1")
    rings = several.where("first = 0").select("outline", "part", "ring", "test_x", "test_y", "west_x", "west_y")
    others = several.select("outline", F.col("part").alias("in_part"), F.col("ring").alias("in_ring"), "ymin", "ymax", "xmax", "vertices")
    beside = (F.col("test_y") >= F.col("ymin")) & (F.col("test_y") <= F.col("ymax")) & (F.col("test_x") <= F.col("xmax"))
    # a hole lies among the rings of its own part, a shell among those of other parts
    related = F.when(F.col("ring") > 0, (F.col("part") == F.col("in_part")) & (F.col("ring") != F.col("in_ring"))) \
        .otherwise(F.col("part") != F.col("in_part"))
    inside = rings.join(others, "outline").where(beside & related).groupBy("outline", "part", "ring", "in_part", "in_ring").agg(
        F.sum(_edges_east_of("vertices", "test_x", "test_y")).alias("n")).where("n % 2 = 1")
    around = inside.groupBy("outline", "part", "ring", "in_part").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(F.col("in_ring") == 0).alias("in_shell"))
    state = around.groupBy("outline", "part", "ring").agg(
        F.bool_or(F.col("n") % 2 == 1).alias("on_land"), F.bool_or(F.col("in_shell") & (F.col("n") == 1)).alias("well_placed"))
    wrong = F.when(F.col("ring") > 0, ~F.coalesce("well_placed", F.lit(False))).otherwise(F.coalesce("on_land", F.lit(False)))
    return rings.join(state, ["outline", "part", "ring"], "left").where(wrong).select(
        "outline", F.lit("misplaced").alias("fault"), F.col("west_x").alias("lon"), F.col("west_y").alias("lat"))


def crossing_outlines(polygons: DataFrame) -> DataFrame:
    """(edition, id_polygon, fault, lon, lat) of every fault of every outline row.

    ``crossing`` is a point where edges meet that should not. ``misplaced`` is a hole outside
    its shell or inside another hole, or a shell on another part's land, given by its
    westernmost vertex; it is looked for only in outlines without crossings. Rows that are no
    polygons at all (NULL, unreadable, empty, open or short rings) are left out, and repeated
    rows repeat their faults. Equal outlines are examined once.
    """
    rows = polygons.where(serves_as_polygon("geom")).withColumn("outline", F.sha2("geom", 256))
    runs = stored(_run_rows(rows.groupBy("outline").agg(F.first("geom").alias("geom"))), "outline-runs")
    crossings = stored(_crossings(runs), "outline-crossings")
    sound = runs.join(crossings.select("outline").distinct(), "outline", "left_anti")
    return rows.select("edition", "id_polygon", "outline").join(crossings.unionByName(_misplaced(sound)), "outline").drop("outline")
