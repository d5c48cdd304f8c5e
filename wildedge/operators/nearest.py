"""Distance from housing to the nearest dense fuel, without an upper limit.

The search widens in rounds. Each round joins housing without a result so far to the
fuel within reach, on a grid whose cells grow with the reach, so that few housing
polygons are left when it becomes wide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildedge.functions import kernels, planar, wkb
from wildedge.functions.outline_sets import box_gaps, distances, outline_set
from wildedge.operators.geography import GEODETIC_SRID, PLANAR_SRID
from wildedge.operators.spatial import (
    ROWS_AT_ONCE, default_cell, grid_candidates, grow_boxes, outline_boxes, with_outlines)
from wildedge.storage import stored

FIRST_REACH = 250.0
WIDER = 4.0
WIDEST_REACH = 4e7  # metres; no two places on Earth are farther apart
TIE = 0.01
METRES_PER_DEGREE = 110_000.0
DISTANCES = "edition string, fuel_polygon bigint, pop_polygon bigint, distance double"


def _distances(srid: int, reach: float):
    """Distances of up to ``reach``, each in the plane of the housing outline."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                pops = rows.column("pops")
                houses = [wkb.try_decode(g) for g in pops.flatten().field("pop_geom").to_pylist()]
                row_of = np.repeat(np.arange(rows.num_rows), np.diff(np.asarray(pops.offsets)))
                fuel = [wkb.try_decode(g) for g in rows.column("fuel_geom").to_pylist()]
                zones = np.array([0 if srid == PLANAR_SRID else kernels.center_zone(o) for o in houses])
                # a fuel outline is drawn once for each plane it is measured in
                drawn, i = np.unique(np.stack([row_of, zones], axis=1), axis=0, return_inverse=True)
                i, j = i.ravel(), np.arange(len(houses))
                a = outline_set([fuel[r] for r in drawn[:, 0]], None if srid == PLANAR_SRID else drawn[:, 1])
                b = outline_set(houses, None if srid == PLANAR_SRID else zones)
                near = box_gaps(a, b, i, j) <= reach
                i, j = i[near], j[near]
                found = distances(a, b, i, j)
                for k in np.flatnonzero(np.isnan(found)):
                    (x, y), (hx, hy) = a.vertices(i[k]), b.vertices(j[k])
                    found[k] = planar.distance(planar.shape(houses[j[k]], hx - hx[0], hy - hy[0]),
                                               planar.shape(a.outlines[i[k]], x - hx[0], y - hy[0]))
                near = found <= reach
                yield pa.RecordBatch.from_arrays([
                    rows.column("edition").take(row_of[j[near]]), rows.column("fuel_polygon").take(row_of[j[near]]),
                    pops.flatten().field("pop_polygon").take(j[near]), pa.array(found[near])],
                    names=["edition", "fuel_polygon", "pop_polygon", "distance"])

    return run


def nearest_fuel(dense_fuel: DataFrame, residential_polys: DataFrame, srid: int = GEODETIC_SRID) -> DataFrame:
    """The nearest dense fuel polygon of every housing polygon and its distance in metres.

    0 if they share a point. Of polygons within 0.01 m of the least distance, the one
    with the smallest id is named. Both are NULL without a housing or a fuel outline.
    """
    fuel = dense_fuel.select("edition", "id_polygon", "geom")
    pop = residential_polys.select("edition", "id_polygon", "geom", F.lit(None).cast("double").alias("accum_pop_ha"))
    sources = stored(outline_boxes(fuel).withColumnRenamed("id_polygon", "fuel_polygon"), "fuel-boxes")
    rest = stored(outline_boxes(pop).withColumnRenamed("id_polygon", "pop_polygon").join(
        sources.select("edition").distinct(), "edition", "left_semi"), "housing-boxes")
    keys, reach, rounds = ["edition", "pop_polygon"], FIRST_REACH, []
    while reach < WIDEST_REACH and not rest.isEmpty():
        cell = max(default_cell(srid), reach / (1 if srid == PLANAR_SRID else METRES_PER_DEGREE))
        near = grid_candidates(grow_boxes(sources, reach, srid), rest, "fuel_polygon", "pop_polygon", cell)
        apart = stored(with_outlines(near, fuel, pop).mapInArrow(_distances(srid, reach), DISTANCES), "distances")
        least = apart.groupBy(*keys).agg(F.min("distance").alias("distance_m")).where(F.col("distance_m") <= reach - TIE)
        rounds.append(stored(apart.join(least, keys).where(F.col("distance") <= F.col("distance_m") + TIE).groupBy(
            *keys, "distance_m").agg(F.min("fuel_polygon").alias("fuel_polygon")), "nearest"))
        rest = stored(rest.join(rounds[-1], keys, "left_anti"), "housing-boxes")
        reach *= WIDER
    housing = residential_polys.select("edition", F.col("id_polygon").alias("pop_polygon"))
    found = housing.sparkSession.createDataFrame([], "edition string, pop_polygon bigint, distance_m double, fuel_polygon bigint")
    for part in rounds:
        found = found.unionByName(part)
    return housing.join(found, keys, "left").select(
        "edition", F.col("pop_polygon").alias("id_polygon"), "fuel_polygon", "distance_m")
