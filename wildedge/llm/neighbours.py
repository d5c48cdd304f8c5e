"""Approximate nearest neighbours by inner product, over sharded graph indexes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wildedge.llm import graph
from wildedge.storage import stored

SHARD_ROWS = 16384
BLOCK_ROWS = 16384
PARTS = 1 << 32
INDEX = "dim int, shard long, ids binary, starts binary, vectors binary, layer_sizes array<long>, links binary"
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for vectors without nulls, NaN or infinities that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def size_class(vector: Column) -> Column:
    """Whole part of the binary logarithm of a vector's length."""
    most = F.array_max(F.transform(vector, F.abs))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / most) * (x / most))
    return F.floor(F.log2(most) + F.log2(squares) / 2)


def _index_shard(links: int, beam: int):
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        vectors = np.stack(rows["vector"].to_numpy()).astype("float64")
        ids = rows["vec_id"].to_numpy("int64")
        # equal vectors are one point of the graph, which lists their ids
        points, point = np.unique(vectors, axis=0, return_inverse=True)
        order = np.random.default_rng(len(points)).permutation(len(points))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        point = place[point.ravel()]
        by_point = np.argsort(point, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(point, minlength=len(points)))])
        layers = graph.build(graph.levelled(points[order]), links, beam)
        return pd.DataFrame([{
            "dim": key[0], "shard": key[1], "ids": ids[by_point].tobytes(),
            "starts": starts.astype("int64").tobytes(), "vectors": points[order].tobytes(),
            "layer_sizes": [len(x) for x in layers],
            "links": b"".join(x.astype("int32").tobytes() for x in layers)}])

    return build


def build_index(vectors: DataFrame, *, shard_rows: int = SHARD_ROWS, links: int = 32,
                beam: int = 64) -> DataFrame:
    """One graph per shard of about ``shard_rows`` vectors, as rows of flat arrays.

    ``vectors`` has vec_id and embedding. Vectors that are null, zero or hold nulls
    or non-finite numbers are left out. Those with different numbers of components go to
    different shards, as they have no inner product. So do those of which one is more than
    twice as long as the other: beside long vectors, short ones would all look alike.
    """
    rows = vectors.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumns({"dim": F.size("vector"), "size_class": size_class(F.col("vector"))})
    parts = rows.groupBy("dim", "size_class").agg(F.ceil(F.count("*") / shard_rows).alias("parts"))
    part = F.col("size_class") * PARTS + F.pmod(F.xxhash64("vec_id"), "parts")
    built = rows.join(parts, ["dim", "size_class"]).select("dim", part.alias("shard"), "vec_id", "vector").groupBy(
        "dim", "shard").applyInPandas(_index_shard(links, beam), INDEX)
    return stored(built, "vector-index")


def _search_shard(k: int, beam: int):
    def search(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = shard.iloc[0]
        ids, starts = np.frombuffer(index["ids"], "int64"), np.frombuffer(index["starts"], "int64")
        vectors = np.frombuffer(index["vectors"], "float64").reshape(len(starts) - 1, -1)
        sizes = np.asarray(index["layer_sizes"], "int64")
        flat = np.frombuffer(index["links"], "int32").reshape(int(sizes.sum()), -1).astype("int64")
        layers = np.split(flat, np.cumsum(sizes)[:-1])
        points = graph.levelled(vectors)
        return pd.concat([_nearest(queries.iloc[i:i + graph.BATCH], layers, points, vectors, ids, starts, k, beam)
                          for i in range(0, len(queries), graph.BATCH)])

    return search


def _nearest(queries: pd.DataFrame, layers: list[np.ndarray], points: np.ndarray, vectors: np.ndarray,
             ids: np.ndarray, starts: np.ndarray, k: int, beam: int) -> pd.DataFrame:
    asked = np.stack(queries["vector"].to_numpy()).astype("float64")
    # a query's length does not change its ranking, but could overflow single precision
    scaled = asked / np.abs(asked).max(axis=1, keepdims=True)
    found, near = graph.descend(layers, points, np.column_stack([scaled, np.zeros(len(asked))]).astype("float32"), beam)
    parts = []
    for query_id, vector, hits in zip(queries["query_id"], asked, np.where(near > -np.inf, found, -1), strict=True):
        hits = hits[hits >= 0]
        score = (vectors[hits] * vector).sum(axis=1)
        count = np.minimum(starts[hits + 1] - starts[hits], k + 1)  # ids of a point are in order
        own = np.concatenate([ids[starts[h]:starts[h] + c] for h, c in zip(hits, count, strict=True)])
        part = pd.DataFrame({"query_id": query_id, "vec_id": own, "score": np.repeat(score, count)})
        part = part[part["vec_id"] != query_id]
        parts.append(part.sort_values(["score", "vec_id"], ascending=[False, True]).head(k))
    return pd.concat(parts)


def nearest(index: DataFrame, queries: DataFrame, *, k: int = 20, beam: int = 160,
            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors of ``index`` with the largest inner product with each query.

    ``queries`` has vec_id and embedding; a vector with the query's own id is never
    its result. Every shard is searched for every block of queries, and the results
    are merged. Returns query_id, rank (from 1), vec_id and score, the inner product
    in double precision; equal scores rank by vec_id. Unusable queries get no rows.
    """
    asked = queries.where(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("vector"))
    blocks = max(1, -(-asked.count() // block_rows))
    shards = index.groupBy("dim").agg(F.collect_set("shard").alias("shards"))
    asked = asked.withColumns({"dim": F.size("vector"), "block": F.pmod(F.xxhash64("query_id"), F.lit(blocks))}).join(
        shards, "dim").withColumn("shard", F.explode("shards")).drop("shards")
    indexed = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keys = ("dim", "shard", "block")
    found = indexed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search_shard(k, beam), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def every_nth_neighbours(vectors: DataFrame, *, every: int = 20, k: int = 20) -> DataFrame:
    """Search all ``vectors`` for the neighbours of those whose id ``every`` divides."""
    return nearest(build_index(vectors), vectors.where(F.col("vec_id") % every == 0), k=k)
