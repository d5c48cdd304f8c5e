"""The tree of prefixes that conversations share.

Training on many conversations with a common start repeats the start each time; the tree
shows where they part and what could be saved. It is built in two steps. Conversations
are first grouped by digests of whole blocks of turns, which halves and halves again what
is shuffled where many follow the same course. Only where the blocks after a common start
differ are their single turns compared, once for each distinct block.

A digest of a prefix is the exclusive or of the digests of its turns, each with its place.
So digests add up along a conversation, and equal prefixes have equal ones however they
were cut. Every node is named by the smallest conversation in it. The nodes that one
conversation names form a chain down to its end, and what lies under a node is the rest of
its chain and the whole chains of its other members. Sums over subtrees need no walk
through the tree then, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wildedge.llm.mixing import n_words
from wildedge.storage import stored

BLOCK_TURNS = 4
IDS_AT_ONCE = 4096
NODE = ("depth", "x", "y")
ABOVE = ("above", "above_x", "above_y")


def _zero() -> Column:
    return F.lit(0).cast("long")


def _prefixes(turns: DataFrame) -> DataFrame:
    """The node that each turn of each conversation leads to, the one above it, and the turn's words."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", said.alias("said"), n_words(text).alias("words"))
    own = Window.partitionBy("conv_id")
    placed = turns.withColumn("depth", F.row_number().over(own.orderBy(F.col("turn").asc_nulls_first(), "said")).cast("long"))
    so_far = own.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = placed.select("conv_id", "depth", "words", F.bit_xor(F.xxhash64("depth", "said")).over(so_far).alias("x"),
                          F.bit_xor(F.xxhash64("said", "depth")).over(so_far).alias("y"))
    return nodes.select("conv_id", *NODE, "words", (F.col("depth") - 1).alias("above"),
                        *(F.lag(c, 1, 0).over(own.orderBy("depth")).alias(f"above_{c}") for c in ("x", "y")))


def _spread(blocks: DataFrame, totals: dict[str, object]) -> DataFrame:
    """Totals per node from totals per distinct block; ``totals`` maps columns to the functions that add them up."""
    step = [F.col(f"step.{c}").alias(c) for c in (*NODE, *ABOVE, "words")]
    steps = blocks.select("alone", *totals, F.explode("steps").alias("step")).select("alone", *totals, *step)
    parted = steps.where("not alone").groupBy(*NODE).agg(
        *(F.first(c).alias(c) for c in (*ABOVE, "words")), *(add(c).alias(c) for c, add in totals.items()))
    columns = [*NODE, *ABOVE, "words", *totals]
    return steps.where("alone").select(*columns).unionAll(parted.select(*columns))


def _ends(last: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids, joined by commas, of the conversations that end at each node.

    Ids are joined in ranges of bounded size first; a node's ranges are then hashed one
    after the other, without holding them together.
    """
    ranges = last.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, found = None, None
        for batch in batches:
            done = []
            for *key, ids in batch[[*NODE, "ids"]].itertuples(index=False, name=None):
                if key == node:
                    found.update(b",")
                else:
                    if node:
                        done.append((*node, found.hexdigest()))
                    node, found = key, hashlib.sha256()
                found.update(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, found.hexdigest())], columns=[*NODE, "ends_sha256"])

    return ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInPandas(
        digest, "depth long, x long, y long, ends_sha256 string")


def _same(columns: tuple[str, ...], a: str, b: str) -> Column:
    match = F.lit(True)
    for c, d in zip(NODE, columns, strict=True):
        match = match & (F.col(f"{a}.{c}") == F.col(f"{b}.{d}"))
    return match


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The distinct starts of all conversations, each of which is a node of the tree.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn, null first, and
    equal ones by a digest of what they say; null roles and texts are empty. Repeated rows
    are turns of their own. Rows without conv_id belong to no conversation. ``conversations`` may name more of them by conv_id,
    which then have no turns. Returns one row per node:

    - conv_id, the smallest conversation that starts so, and depth, its number of turns;
      the root has depth 0 and holds all conversations
    - parent_conv_id, the conv_id of the node one turn shorter; null for the root
    - n_convs, n_children, and n_leaves, the nodes without children at or under it
    - saved_tokens, the words that need not be read again at or under it: those of each
      node's last turn, times its conversations but one
    - ends_sha256, the SHA-256 of the conv_ids that end there, ascending and joined by commas

    Without any conversation there is no node.
    """
    steps = _prefixes(turns)
    step = F.struct(*NODE, *ABOVE, "words")
    blocks = stored(steps.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block")).agg(
        F.array_sort(F.collect_list(step)).alias("steps")), "blocks")
    last = F.element_at("steps", -1)
    end = F.struct(*(last[c].alias(c) for c in NODE)).alias("end")
    before = F.struct(*(F.col("steps")[0][c].alias(c) for c in ABOVE)).alias("before")
    distinct = blocks.groupBy(end).agg(F.first("steps").alias("steps"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    distinct = stored(distinct.select("end", before, "steps", "n_convs", "conv_id"), "distinct")
    # first blocks are always compared turn by turn, as all conversations may part there
    later = distinct.where("before.above > 0")
    followers = later.groupBy("before").agg((F.count("*") == 1).alias("alone"))
    shapes = stored(distinct.where("before.above = 0").withColumn("alone", F.lit(False)).unionByName(later.join(followers, "before")), "shapes")

    everyone = blocks.select("conv_id") if conversations is None else blocks.select("conv_id").unionAll(
        conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ended = blocks.groupBy("conv_id").agg(F.max(end).alias("end"))
    ended = stored(everyone.distinct().join(ended, "conv_id", "left").select(
        "conv_id", *(F.coalesce(F.col("end")[c], _zero()).alias(c) for c in NODE)), "ends")
    root = ended.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        *(_zero().alias(c) for c in NODE), F.lit(-1).cast("long").alias("above"), _zero().alias("above_x"), _zero().alias("above_y"),
        _zero().alias("words"), "n_convs", "conv_id")
    nodes = _spread(shapes, {"n_convs": F.sum, "conv_id": F.min}).unionAll(root)
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(*ABOVE).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.alias("n").join(children.alias("c"), _same(ABOVE, "n", "c"), "left").select(
        "n.*", F.coalesce("n_children", _zero()).alias("n_children")).withColumns({
            "leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}), "children")

    # what is in the chains of a node's members, less what its own chain has above it
    chains = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    sums = {"saved": F.sum, "leaf": F.sum}
    held = blocks.select("conv_id", end).join(chains, "conv_id").groupBy("end").agg(*(add(c).alias(c) for c, add in sums.items()))
    under = _spread(held.join(shapes.select("end", "alone", "steps"), "end"), sums).select(*NODE, *sums).unionAll(
        chains.agg(*(add(c).alias(c) for c, add in sums.items())).select(*(_zero().alias(c) for c in NODE), *sums))
    chain = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    passed = nodes.select("*", *(F.coalesce(F.sum(c).over(chain), _zero()).alias(f"passed_{c}") for c in sums))
    full = passed.alias("n").join(under.alias("u"), _same(NODE, "n", "u")).join(
        _ends(ended).alias("e"), _same(NODE, "n", "e"), "left").join(
        nodes.select(*NODE, "conv_id").alias("p"), _same(ABOVE, "p", "n"), "left")
    return full.select(
        "n.conv_id", "n.depth", F.col("p.conv_id").alias("parent_conv_id"), "n.n_convs", "n.n_children",
        (F.col("u.leaf") - F.col("n.passed_leaf")).alias("n_leaves"), (F.col("u.saved") - F.col("n.passed_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
