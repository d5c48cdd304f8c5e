"""Mixing sources to target weights by dependent rounding.

Every document of a source should appear ``target / source size`` times. The whole
part of that number is taken as it is; the fractions are rounded to 0 or 1 by the
pivotal method: two fractional documents meet, words move at random from one to
the other until one of them is whole, and the other meets the next. What moves is
words, not probability, so a source keeps its size in words, and each document
keeps its expected number of copies.

Groups of a bounded number of documents are rounded independently. Each leaves at
most one fractional document; those are grouped and rounded again, level by level,
until one per source is left, which goes to the nearer whole number. What this adds
to the source or takes from it is then evened out by its smaller documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildedge.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
GROUP_ROWS = 4096
WHOLE_SOURCE = -1
ALMOST = 1e-9
ROUNDED = "doc_id long, source string, size long, source_size long, target double, share double, copies long"


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(sources: Sequence[str | None]) -> list[float]:
    """Weights 1, 2, 3, 1, ... by code point of the source's name, null last."""
    order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
    weights = [0.0] * len(sources)
    for rank, i in enumerate(order):
        weights[i] = 1.0 + rank % 3
    return weights


def share_out(sizes: Sequence[int], weights: Sequence[float], budget: float,
              most: float) -> list[float]:
    """Divide ``budget`` by weight; none gets over ``most`` times its size.

    What a full source cannot take goes to the others by weight, until none is
    over its limit. A budget above the sum of all limits fills every source.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i in range(len(sizes)) if sizes[i] > 0 and weights[i] > 0]
    while open_:
        unit = budget / math.fsum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        budget = max(0.0, budget - math.fsum(targets[i] for i in full))
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def pivot(share: np.ndarray, size: np.ndarray, chance: np.random.Generator) -> int | None:
    """Round ``share`` in place to 0 and 1; return the index left fractional, if any.

    The sum of ``share * size`` stays as it is.
    """
    held: int | None = None
    for j in range(len(share)):
        if not ALMOST < share[j] < 1 - ALMOST:
            share[j] = round(share[j])
            continue
        if held is None:
            held = j
            continue
        i = held
        up = min((1 - share[i]) * size[i], share[j] * size[j])
        down = min(share[i] * size[i], (1 - share[j]) * size[j])
        moved = up if chance.random() * (up + down) < down else -down
        share[i] += moved / size[i]
        share[j] -= moved / size[j]
        left = [k for k in (i, j) if ALMOST < share[k] < 1 - ALMOST]
        for k in (i, j):
            if k not in left:
                share[k] = round(share[k])
        held = left[0] if left else None
    return held


def settle(share: np.ndarray, size: np.ndarray, over: float) -> None:
    """Turn rounded documents over, large ones first, as long as the total gets nearer.

    ``over`` is how many words the rounded documents are above their target.
    """
    for j in range(len(share)):
        change = size[j] if share[j] == 0 else -size[j]
        if abs(over + change) < abs(over):
            share[j], over = 1 - share[j], over + change


def _rounder(seed: int, level: int, last: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def round_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # large documents first: the one that stays fractional is then a small one
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        share = rows["share"].to_numpy("float64", copy=True)
        size = rows["size"].to_numpy("float64")
        chance = np.random.default_rng([seed, level, zlib.crc32(repr(key).encode())])
        may_turn = (share > ALMOST) & (share < 1 - ALMOST)
        left = pivot(share, size, chance)
        if left is not None and (last or key[1] == WHOLE_SOURCE):
            over = (round(share[left]) - share[left]) * size[left]
            share[left] = round(share[left])
            turned = share[may_turn]
            settle(turned, size[may_turn], over)
            share[may_turn] = turned
            left = None
        whole = np.ones(len(rows), bool)
        if left is not None:
            whole[left] = False
        copies = rows["copies"].to_numpy("int64") + np.where(whole, share, 0).astype("int64")
        return rows.assign(share=np.where(whole, np.nan, share), copies=copies)[
            [c.split()[0] for c in ROUNDED.split(", ")]]

    return round_group


def mix(docs: DataFrame, *, weights: Callable[[Sequence[str | None]], Sequence[float]] = rotating_weights,
        budget: float = 1.0, most: float = 3.0, seed: int = 7) -> DataFrame:
    """Number of copies of each document in a mix of the sources.

    ``docs`` has doc_id, source and text; other columns are ignored. ``weights``
    gives the weight of each source name. The mix is ``budget`` times as long as
    all documents, in words; no source is taken more than ``most`` times over.

    Returns one row per row of ``docs``: doc_id, source, size (words), source_size,
    target (of its source), copies and taken (copies * size). A null source is a
    source of its own. Documents without words, and those of sources that hold
    nothing else, are taken 0 times. Equal input gives equal results, however it is
    partitioned. The driver holds one total per source.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                               n_words(F.col("text")).alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    targets = share_out([t["size"] for t in totals], weights([t["source"] for t in totals]),
                        budget * sum(t["size"] for t in totals), most)
    plan = pd.DataFrame({
        "name": pd.Series([t["source"] for t in totals], dtype="object"),
        "source_size": pd.Series([t["size"] for t in totals], dtype="int64"),
        "target": pd.Series(targets, dtype="float64"),
        "groups": pd.Series([-(-t["n"] // GROUP_ROWS) for t in totals], dtype="int64")})
    plan = docs.sparkSession.createDataFrame(
        plan, "name string, source_size long, target double, groups long")
    each = F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumns({
        "each": F.when(F.col("size") > 0, each).otherwise(0.0)}).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("each") - F.floor("each")).alias("share"), F.floor("each").alias("copies"),
        F.when(F.col("groups") == 1, WHOLE_SOURCE).otherwise(F.pmod(F.xxhash64("doc_id"), "groups")).alias("group"))
    levels = _levels(max((t["n"] for t in totals), default=0))
    done = []
    for level in range(levels):
        rounded = stored(rows.groupBy("source", "group").applyInPandas(
            _rounder(seed, level, level == levels - 1), ROUNDED), "mix-level")
        done.append(rounded.where(F.isnull("share") | F.isnan("share")))
        rows = rounded.where(~(F.isnull("share") | F.isnan("share"))).withColumn(
            "group", F.lit(0) if level + 2 >= levels else
            F.pmod(F.xxhash64("doc_id"), F.lit(GROUP_ROWS ** (levels - level - 2))))
    result = done[0]
    for more in done[1:]:
        result = result.unionAll(more)
    return result.select("doc_id", "source", "size", "source_size", "target", "copies",
                         (F.col("copies") * F.col("size")).alias("taken"))


def _levels(most_rows: int) -> int:
    """Levels of the tree above which one group per source is left; 2 at least."""
    levels, groups = 2, -(-most_rows // GROUP_ROWS)
    while groups > GROUP_ROWS:
        groups = -(-groups // GROUP_ROWS)
        levels += 1
    return levels


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all columns of ``docs``.

    Rows that share a doc_id share a decision.
    """
    taken = mix(docs, **options).groupBy(F.col("doc_id").alias("_taken_id")).agg(
        F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    return docs.join(taken.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(taken["_taken_id"])).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*(docs[c] for c in docs.columns))
