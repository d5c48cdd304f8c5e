"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildedge.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Component of every id in ``links`` (columns a and b): id, component.

    The component is one of its ids. In each round every id joins the neighbour, or
    itself, that comes first in a random order; links then run between those, and
    shrink until none are left. Rounds grow with the logarithm of the longest chain.
    """
    rest = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    steps: list[DataFrame] = []
    while not rest.isEmpty():
        seed = F.lit(len(steps))
        first = F.struct(F.xxhash64("b", seed).alias("h"), F.col("b").alias("id"))
        own = F.struct(F.xxhash64("a", seed).alias("h"), F.col("a").alias("id"))
        ways = rest.unionAll(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(ways.groupBy("a").agg(F.min(first).alias("first")).select(
            F.col("a").alias("id"), F.least("first", own)["id"].alias("next")), "joined")
        steps.append(step)
        rest = stored(rest.join(step.toDF("a", "c"), "a").join(step.toDF("b", "d"), "b").where("c <> d").select(
            F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links")
    if not steps:
        return rest.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = steps[-1].toDF("id", "component")
    for step in reversed(steps[:-1]):
        later = found.toDF("next", "component")
        found = step.join(later, "next", "left").select("id", F.coalesce("component", "next").alias("component"))
    return found
