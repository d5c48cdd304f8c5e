"""Groups of near-duplicate documents by MinHash bands and exact checks.

1. Texts that are equal but for case and white space are one text from here on.
2. Each text gets a signature of darts (see ``darts``), cut into bands. Texts that
   share a band are candidates. With 25 bands of 5 coordinates, a pair of similarity
   0.8 shares none with probability 0.00005.
3. Each text is compared with the first of every band it shares, exactly, on its
   shingles. Similar ones are linked, and linked texts form groups.
4. Where a band still holds texts of several groups, those of different groups are
   compared with one another in blocks, which return only links that join groups.

So no list of all pairs of a band ever exists, and yet every candidate pair is
either in one group already or compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildedge.llm import darts
from wildedge.operators.components import components
from wildedge.storage import stored

BAND_ROWS = 5
N_BANDS = 25
BLOCK = 256
BATCH_SHINGLES = 250_000
SIGNED = "doc_id long, words binary, n_shingles int, bands array<long>"


def same_words(text: Column) -> Column:
    """Fingerprint of a text that ignores case and white space; null without words."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.unhex(F.md5(plain)))


def document_id(doc_id: Column, text: Column) -> Column:
    """The doc_id, or a large number made from the words of a text without one."""
    return F.coalesce(doc_id.cast("long"), _made_id(same_words(text)))


def _made_id(words: Column) -> Column:
    return F.lit(2**62) + F.pmod(F.xxhash64(F.coalesce(words, F.lit(b""))), F.lit(2**62))


def _identified(docs: DataFrame) -> DataFrame:
    """doc_id and text, with a made doc_id where there is none; equal texts without one are one row."""
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    made = rows.where("doc_id is null").select(document_id(F.col("doc_id"), F.col("text")).alias("doc_id"), "text")
    return rows.where("doc_id is not null").unionAll(made.dropDuplicates(["doc_id"]))


def _signer(weighted: bool):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, sets, size = [], [], 0
            for row in batch.itertuples(index=False):
                sets.append(darts.shingles(row.text))
                rows.append((row.doc_id, row.words, len(sets[-1][0])))
                size += len(sets[-1][0])
                if size > BATCH_SHINGLES:
                    yield _signed(rows, sets, weighted)
                    rows, sets, size = [], [], 0
            if rows:
                yield _signed(rows, sets, weighted)

    return sign


def _signed(rows: list, sets: list, weighted: bool) -> pd.DataFrame:
    owner = np.repeat(np.arange(len(sets)), [len(s[0]) for s in sets])
    weights = np.concatenate([s[1] for s in sets]).astype("float64")
    ranks = darts.signatures(np.concatenate([s[0] for s in sets]), weights if weighted else np.ones(len(weights)),
                             owner, len(sets), N_BANDS * BAND_ROWS)
    out = pd.DataFrame(rows, columns=["doc_id", "words", "n_shingles"])
    return out.assign(bands=list(darts.bands(ranks, BAND_ROWS)))


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [np.unique((darts.shingles(text)[0] >> np.uint64(32)).astype("uint32").view("int32"))
                for text in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "shingles": sets})


def _join_groups(similarity: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between similar texts of different groups, one for each two groups joined."""
        rows = rows.drop_duplicates("id")
        ids, sets = rows["id"].to_numpy(), rows["shingles"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        _, group = np.unique(rows["component"].to_numpy(), return_inverse=True)
        values, place = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        links = []
        for i in range(len(ids)):
            if (group == group[i]).all():
                break
            mark = np.zeros(len(values), "int32")
            mark[place[starts[i]:starts[i] + sizes[i]]] = 1
            shared = np.add.reduceat(mark[place], starts)
            alike = (shared >= similarity * (sizes + sizes[i] - shared)) & (group != group[i])
            for j in np.flatnonzero(alike):
                if group[j] != group[i]:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def near_duplicates(docs: DataFrame, *, similarity: float = 0.8, weighted: bool = False) -> DataFrame:
    """Group every document with its near-duplicates: doc_id, class_id.

    ``docs`` has doc_id and text. Two texts are linked if at least ``similarity`` of
    their runs of five words are common to both; ``weighted`` lets runs weigh as often
    as they occur when candidates are sought. A class is what links connect, named by
    its smallest doc_id. Documents without words are in a class of their own. A text
    without doc_id is in the class of those like it; a class that has no doc_id at all
    is named by a number made from a text.
    """
    classes = _classes(_identified(docs), similarity, weighted)
    nameless = docs.where("doc_id is null").select(document_id(F.col("doc_id"), F.col("text").cast("string")).alias("made"))
    named = classes.join(nameless.distinct(), F.col("doc_id") == F.col("made"), "left_anti")
    return named.unionAll(nameless.join(classes, F.col("doc_id") == F.col("made")).select(F.lit(None).cast("long"), "class_id"))


def _classes(docs: DataFrame, similarity: float = 0.8, weighted: bool = False) -> DataFrame:
    """Class of every document, all of which have a doc_id: doc_id, class_id."""
    signed = stored(docs.select("doc_id", same_words(F.col("text")).alias("words"), "text").mapInPandas(_signer(weighted), SIGNED), "signatures")
    texts = stored(signed.where("words is not null").groupBy("words").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands")).alias("t")).select("words", "t.*"), "texts")
    linked = _linked(docs, texts.withColumnRenamed("doc_id", "id"), similarity)
    classes = texts.select("words", F.col("doc_id").alias("id")).join(linked, "id", "left").select(
        "words", F.coalesce("class_id", "id").alias("class_id"))
    return signed.select("doc_id", "words").join(classes, "words", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def _linked(docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Class of every text that has a near-duplicate: id, class_id."""
    member = texts.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = member.groupBy("band").agg(F.min(F.struct("id", "n_shingles")).alias("first"),
                                        F.count("*").alias("size")).where("size > 1")
    member = stored(member.join(shared, "band").select(
        "band", "size", "id", "n_shingles", F.col("first.id").alias("first"),
        F.col("first.n_shingles").alias("first_n")), "bands")
    alike = F.least("n_shingles", "first_n") >= similarity * F.greatest("n_shingles", "first_n")
    pairs = member.where((F.col("id") != F.col("first")) & alike).select(
        F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    wanted = member.select("id").distinct()
    sets = stored(docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).join(
        wanted.hint("shuffle_hash"), "id", "left_semi").mapInPandas(_shingle_sets, "id long, shingles array<int>"), "shingles")
    both = F.size(F.array_intersect("x", "y"))
    links = stored(pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").withColumn("both", both).where(
        F.col("both") >= similarity * (F.size("x") + F.size("y") - F.col("both"))).select("a", "b"), "similar")
    groups = stored(components(links), "groups")
    grouped = member.where("size > 2").select("band", "size", "id").join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("band").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c <> d")
    blocks = F.ceil(F.col("size") / BLOCK)
    open_ = grouped.join(mixed.select("band"), "band", "left_semi").withColumns({
        "own": F.pmod(F.xxhash64("id"), blocks), "other": F.explode(F.sequence(F.lit(0), blocks - 1))}).select(
        "band", "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    more = open_.join(sets, "id").groupBy("band", "i", "j").applyInPandas(_join_groups(similarity), "a long, b long")
    joined = components(links.unionAll(more))
    return joined.join(joined.groupBy("component").agg(F.min("id").alias("class_id")), "component").select("id", "class_id")


def first_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents without near-duplicates of others: of each class, its smallest doc_id.

    Keeps all columns. A doc_id stands for one document; of rows that repeat it, one stays.
    Rows without doc_id are told apart by their words.
    """
    kept = _classes(_identified(docs), **options).where("doc_id = class_id").select(F.col("doc_id").alias("_kept_id"))
    known = docs.withColumn("_kept_id", document_id(F.col("doc_id"), F.col("text").cast("string")))
    return known.join(kept.hint("shuffle_hash"), "_kept_id", "left_semi").dropDuplicates(["_kept_id"]).select(*docs.columns)
