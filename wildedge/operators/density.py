"""Housing spread over a regular grid, in proportion to the area in each cell."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildedge.functions import wkb
from wildedge.operators.geography import spread

SHARES = "edition string, id_polygon bigint, cell_x bigint, cell_y bigint, share double"
# Outlines laid over the grid together.
ROWS_AT_ONCE = 1024


def _steps(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each line, once for every cell from its ``first`` to its ``last`` one, and how many came before."""
    n = np.abs(last - first) + 1
    line = np.repeat(np.arange(len(n)), n)
    return line, np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)


def _cut(x0, y0, x1, y1) -> tuple[np.ndarray, ...]:
    """Lines cut where ``x`` is whole: line index, column and both ends of each piece."""
    first, last = np.floor(x0).astype(np.int64), np.floor(x1).astype(np.int64)
    line, step = _steps(first, last)
    way = np.sign(last - first)[line]
    column = first[line] + way * step
    slope = (y1 - y0) / np.where(x1 == x0, 1, x1 - x0)
    # each piece ends where the next one begins
    ends_here = column == last[line]
    end_x = np.where(ends_here, x1[line], column + (way > 0))
    end_y = np.where(ends_here, y1[line], y0[line] + (end_x - x0[line]) * slope[line])
    begins_here = step == 0
    begin_x = np.where(begins_here, x0[line], np.roll(end_x, 1))
    begin_y = np.where(begins_here, y0[line], np.roll(end_y, 1))
    return line, column, begin_x, begin_y, end_x, end_y


def areas(outlines: list[wkb.Outline], cell: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Area of each outline in each grid cell, holes left out, in squared units of its coordinates.

    Returns outline, column and row of the cell, and area. None of the outlines may be empty.
    Edges are cut at the grid's lines. Every piece then bounds what lies to its left: a part
    of its own cell, and all of the cells before it at its height.
    """
    x, y = (np.concatenate([getattr(o, c) for o in outlines]) / cell for c in ("xs", "ys"))
    rings = np.concatenate([o.ring_sizes for o in outlines])
    owner = np.repeat(np.arange(len(outlines)), [o.n_rings for o in outlines])
    parts = np.concatenate([o.part_sizes for o in outlines])
    hole = np.ones(len(rings) + 1, bool)
    hole[np.cumsum(parts) - parts] = False
    hole, owner, rings = hole[:-1][rings > 0], owner[rings > 0], rings[rings > 0]
    begin = np.cumsum(rings) - rings
    ring = np.repeat(np.arange(len(rings)), rings)
    # cells are counted from the lower left one around each ring, which also keeps the numbers small
    left, low = (np.floor(np.minimum.reduceat(c, begin)).astype(np.int64) for c in (x, y))
    wide, high = (np.floor(np.maximum.reduceat(c, begin)).astype(np.int64) - o + 1 for c, o in ((x, left), (y, low)))
    x, y = x - left[ring], y - low[ring]
    following = np.arange(1, len(x) + 1)
    following[begin + rings - 1] = begin
    line, column, x0, y0, x1, y1 = _cut(x, y, x[following], y[following])
    piece, row, y0, x0, y1, x1 = _cut(y0, x0, y1, x1)
    ring, column = ring[line[piece]], column[piece]
    # a line's end on a cell's border may be counted to the cell beyond, where it bounds nothing
    column, row = np.clip(column, 0, wide[ring] - 1), np.clip(row, 0, high[ring] - 1)
    first = np.cumsum(wide * high) - wide * high
    n = int((wide * high).sum())
    at = first[ring] + row * wide[ring] + column
    rise = np.bincount(at, y1 - y0, n)
    own = np.bincount(at, (y1 - y0) * ((x0 + x1) / 2 - column), n)
    # what rises in later columns of the same row bounds the whole height here
    of = np.repeat(np.arange(len(rings)), wide * high)
    place = np.arange(n) - first[of]
    column, row = place % wide[of], place // wide[of]
    before = np.cumsum(rise)
    row_end = first[of] + (row + 1) * wide[of] - 1
    area = np.abs(own + before[row_end] - before)
    cells = np.stack([owner[of], column + left[of], row + low[of]])
    order = np.lexsort(cells[::-1])
    cells = cells[:, order]
    new = np.flatnonzero(np.append(True, (np.diff(cells) != 0).any(axis=0)))
    total = np.add.reduceat(np.where(hole[of], -area, area)[order], new) * cell * cell
    return *cells[:, new], total


def cell_areas(outline: wkb.Outline, cell: float) -> dict[tuple[int, int], float]:
    """Area of one outline in each grid cell around it; see :func:`areas`."""
    if outline.is_empty:
        return {}
    _, column, row, area = areas([outline], cell)
    return dict(zip(zip(column.tolist(), row.tolist()), area.tolist()))


def shares(geoms: pa.Array, cell: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row of each outline with area, column and row of each cell it covers, and its share there."""
    outlines = wkb.try_decode_all(geoms)
    drawn = np.array([i for i, o in enumerate(outlines) if o is not None and not o.is_empty], np.int64)
    if not len(drawn):
        return drawn, drawn, drawn, np.zeros(0)
    owner, column, row, area = areas([outlines[i] for i in drawn], cell)
    total = np.bincount(owner, area, len(drawn))[owner]
    keep = (total > 0) & (area > 1e-9 * total)
    return drawn[owner[keep]], column[keep], row[keep], area[keep] / total[keep]


def cell_shares(polygons: DataFrame, cell: float) -> DataFrame:
    """Share of each polygon's area in each grid cell it covers; none for those without area."""
    src = spread(polygons.select("edition", "id_polygon", "geom"), "edition", "id_polygon")

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                i, column, row, share = shares(rows.column("geom"), cell)
                if len(i):
                    yield pa.RecordBatch.from_pydict({
                        "edition": rows.column("edition").take(pa.array(i)), "id_polygon": rows.column("id_polygon").take(pa.array(i)),
                        "cell_x": pa.array(column), "cell_y": pa.array(row), "share": pa.array(share)})

    return src.mapInArrow(run, SHARES)


def exposure_grid(residential_polys: DataFrame, pairs: DataFrame, cell: float) -> DataFrame:
    """Hectares of all and of exposed housing per grid cell."""
    keys = ["edition", "id_polygon"]
    exposed = pairs.select("edition", F.col("pop_polygon").alias("id_polygon")).distinct().withColumn("exposed", F.lit(True))
    housing = residential_polys.select(*keys, "accum_pop_ha").join(exposed, keys, "left")
    part = F.col("share") * F.col("accum_pop_ha")
    return cell_shares(residential_polys, cell).join(housing, keys).groupBy("edition", "cell_x", "cell_y").agg(
        F.coalesce(F.sum(part), F.lit(0.0)).alias("housing_ha"),
        F.coalesce(F.sum(F.when(F.col("exposed"), part)), F.lit(0.0)).alias("exposed_ha"))
