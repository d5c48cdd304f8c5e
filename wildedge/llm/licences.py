"""Licence statements and texts in documents, found with Spark's own functions only.

Runs of consecutive lines and sentences of a document are compared with licence
templates by the Dice coefficient of their word bigrams. Two texts can only reach a
coefficient ``t`` if the smaller has at least ``t / (2 - t)`` as many bigrams as the
larger, and shares as many of each. So each template's bigrams are counted first, line by
line, and runs are only compared where enough of them lie close together. A run grows line
by line, and its bigrams with it, so none are built anew for each length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wildedge.llm.licence_texts import TEXTS
from wildedge.storage import stored

#: Common licence statements by SPDX identifier, or by a plain name where there is none.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This software is licensed under the MIT License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
    *TEXTS,
]
PASSAGE_END = r"\n|(?<=[.!?])\s+"


def normalised(text: Column) -> Column:
    """Lower-case words of letters and digits with single spaces; "licence" is "license"."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(plain, r"\blicence", "license")


def bigrams(plain: Column) -> Column:
    """Distinct pairs of neighbouring words of a normalised text."""
    words = F.split(plain, " ")
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def telling_pattern(templates: list[list[str]], least: float) -> str:
    """Pattern that the lower-case text of every passage like one of the templates matches.

    A passage with a Dice coefficient of ``least`` has at least ``least / (2 - least)`` of
    a template's bigrams, so it has one of any that outnumber the rest. The longest are
    taken, as they are rare elsewhere.
    """
    parts = {part for parts in templates for part in
             sorted(parts, key=len, reverse=True)[:int(len(parts) * (1 - least / (2 - least)) + 1e-9) + 1]}
    tree: dict[str, dict[str, list[str]]] = {}
    for first, second in sorted(part.split(" ") for part in parts):
        tree.setdefault(first[0], {}).setdefault(first[1:], []).append(second)
    starts = (letter + "(?:" + "|".join(rest + r"[^\p{L}\p{N}]+(?:" + "|".join(seconds) + ")" for rest, seconds in words.items()) + ")"
              for letter, words in tree.items())
    return (r"(?<![\p{L}\p{N}])(?:" + "|".join(starts) + ")").replace("icense", "icen[cs]e")


def lines_of(texts: DataFrame) -> DataFrame:
    """Lines and sentences with words of ``texts`` (text_id, text), by place.

    Returns text_id, at, raw, before (words of the text before it), link (the bigram that
    joins it to what comes before, null at the start) and grams, hashes of its bigrams.
    """
    lines = texts.select("text_id", F.posexplode(F.split("text", PASSAGE_END)).alias("at", "raw")).withColumn(
        "plain", normalised(F.col("raw"))).where("plain <> ''").withColumn("words", F.split("plain", " "))
    order = Window.partitionBy("text_id").orderBy("at")
    hashed = F.transform(bigrams(F.col("plain")), lambda pair: F.xxhash64(pair))
    link = F.xxhash64(F.concat_ws(" ", F.lag(F.element_at("words", -1)).over(order), F.col("words")[0]))
    return lines.select("text_id", F.row_number().over(order).alias("at"), "raw",
                        (F.sum(F.size("words")).over(order) - F.size("words")).alias("before"),
                        F.when(F.row_number().over(order) > 1, link).alias("link"), hashed.alias("grams"))


def like_templates(lines: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """Runs of ``lines`` that are like a template: text_id, at, until, passage, and dice, order and licence of the best.

    ``known`` has order, licence, grams and reach, the most words of a passage like it.
    """
    bound = least / (2 - least)
    wanted = F.broadcast(known.select("order", "reach", F.size("grams").alias("size"), F.explode("grams").alias("gram")))
    own = F.when(F.col("link").isNull(), F.col("grams")).otherwise(F.array_append("grams", F.col("link")))
    hits = lines.select("text_id", "at", "before", F.explode(own).alias("gram")).join(wanted, "gram").groupBy(
        "text_id", "order", "at").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("before", "reach", "size")))
    ahead = Window.partitionBy("text_id", "order").orderBy(F.col("before") / F.col("reach")).rangeBetween(0, 1)
    starts = hits.select("text_id", "order", "at", "size", F.sum("n").over(ahead).alias("near"), F.max("at").over(ahead).alias("end")).where(
        F.col("near") >= F.col("size") * bound - 1e-9)
    # a run that begins before its first shared bigram is never better, but that bigram may join it to the line before
    starts = starts.select("text_id", "order", F.explode(F.array(F.col("at") - 1, F.col("at"))).alias("start"), "end").where(
        "start > 0").groupBy("text_id", "order", "start").agg(F.max("end").alias("end"))
    rows = starts.select("text_id", "order", "start", F.explode(F.sequence("start", "end")).alias("at")).join(
        lines.select("text_id", "at", "raw", "link", "grams"), ["text_id", "at"])
    runs = rows.groupBy("text_id", "order", "start").agg(F.array_sort(F.collect_list(F.struct("at", "raw", "link", "grams"))).alias("run")).join(
        F.broadcast(known.select("order", "licence", F.col("grams").alias("template"))), "order")

    def longer(state: Column, line: Column) -> Column:
        linked = F.when(F.size(state["shares"]) == 0, F.array().cast("array<bigint>")).otherwise(F.array(line["link"]))
        seen = F.array_union(state["seen"], F.array_union(linked, line["grams"]))
        return F.struct(seen.alias("seen"), F.array_append(state["shares"], F.struct(
            F.size(seen).alias("size"), F.size(F.array_intersect(seen, F.col("template"))).alias("both"))).alias("shares"))

    empty = F.struct(F.array().cast("array<bigint>").alias("seen"), F.array().cast("array<struct<size:int,both:int>>").alias("shares"))
    grown = runs.select("text_id", "order", "licence", "start", "run", F.size("template").alias("size"),
                        F.posexplode(F.aggregate("run", empty, longer)["shares"]).alias("more", "share"))
    dice = 2 * F.col("share.both") / (F.col("size") + F.col("share.size"))
    similar = grown.withColumn("dice", dice).where(F.col("dice") >= least).select(
        "text_id", F.col("start").alias("at"), (F.col("start") + F.col("more")).alias("until"),
        F.struct("dice", (-F.col("order")).alias("order"), "licence").alias("best"),
        F.array_join(F.slice("run.raw", F.lit(1), F.col("more") + 1), " ").alias("passage"))
    return similar.groupBy("text_id", "at", "until").agg(F.max("best").alias("best"), F.first("passage").alias("passage"))


def apart(matches: DataFrame) -> DataFrame:
    """The best of ``matches`` that overlap one another, and of the rest those that it leaves room for."""
    order = Window.partitionBy("text_id").orderBy("at", "until")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    new = F.coalesce((F.col("at") > F.max("until").over(before)).cast("int"), F.lit(0))
    groups = matches.withColumn("new", new).withColumn("group", F.sum("new").over(order))
    match = F.struct((-F.col("best.dice")).alias("less"), "at", "until", "best.licence", "passage")
    kept = F.aggregate("matches", F.slice("matches", 1, 0), lambda kept, m: F.when(
        F.exists(kept, lambda k: (k["at"] <= m["until"]) & (m["at"] <= k["until"])), kept).otherwise(F.array_append(kept, m)))
    return groups.groupBy("text_id", "group").agg(F.array_sort(F.collect_list(match)).alias("matches")).select("text_id", F.inline(kept))


def find_licences(docs: DataFrame, *, templates: list[tuple[str, str]] | None = None,
                  least: float = 0.8) -> DataFrame:
    """Licences stated in ``docs`` (doc_id, text): doc_id, licence, dice and passage.

    One row for each document and licence that a run of its lines or sentences matches
    with a Dice coefficient of ``least`` or more, with the best match. A passage counts
    for the template it is most like, and not at all if it overlaps a better match.
    Documents without a statement, or without a text, have no row.
    """
    spark = docs.sparkSession
    given = spark.createDataFrame(list(enumerate(TEMPLATES if templates is None else templates)), "order long, t struct<licence:string,template:string>")
    plain = normalised(F.col("t.template"))
    known = given.select("order", "t.licence", bigrams(plain).alias("parts"), F.size(F.split(plain, " ")).alias("words")).where(F.size("parts") > 0)
    known = [tuple(r) for r in known.collect()]
    if not known:
        return docs.select("doc_id", F.lit("").alias("licence"), F.lit(0.0).alias("dice"), F.lit("").alias("passage")).where("false")
    text = F.col("text").cast("string")
    telling = docs.where(F.lower(text).rlike(telling_pattern([parts for _, _, parts, _ in known], least)))
    texts = stored(telling.select(F.monotonically_increasing_id().alias("text_id"), "doc_id", text.alias("text")), "telling")
    lines = stored(lines_of(texts), "lines")
    known = spark.createDataFrame(known, "order long, licence string, parts array<string>, words int").select(
        "order", "licence", F.transform("parts", lambda pair: F.xxhash64(pair)).alias("grams"),
        (F.col("words") * (2 - least) / least + 1).alias("reach"))
    found = apart(stored(like_templates(lines, known, least), "matches")).join(texts.select("text_id", "doc_id"), "text_id")
    return found.groupBy("text_id", "doc_id", "licence").agg(F.max(F.struct((-F.col("less")).alias("dice"), "passage")).alias("m")).groupBy(
        "doc_id", "licence").agg(F.max("m").alias("m")).select("doc_id", "licence", "m.dice", "m.passage")
