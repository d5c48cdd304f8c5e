"""Grouping words with their spelling variants.

Words are searched by length: those that one replaced letter turns into one another have
the same, and an inserted letter adds one. Words of a length are divided over tasks by a
k-d tree over their letter counts (see ``letters``), whose borders come from a sample. A
word is compared in every part that may hold words one edit away, so where the borders lie
decides only how the work is shared. Inside a part a finer tree is searched, and what it
finds is verified letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildedge.llm import letters
from wildedge.storage import stored

SAMPLE_WORDS = 50_000
PART_WORDS = 20_000
SAMPLED_LETTERS = 4096
SENT = "length long, part long, asks int, word string, n long"
PARTIAL = "word string, n long, n_near long, form string, form_n long"
HOME, SAME, SHORTER = range(3)


def runs_of_letters(text: Column) -> Column:
    """The runs of Latin letters of a text, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit("[a-zÀ-ÿ]+"), 0)


def borders(words: DataFrame) -> dict[int, letters.Part]:
    """A tree for each length of ``words`` (word, length), whose leaves hold about PART_WORDS of them.

    The driver gets one count per length, and a sample of about SAMPLE_WORDS words.
    """
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    sample: dict[int, list[str]] = {length: [] for length in sizes}
    chance = SAMPLE_WORDS / max(1, sum(sizes.values()))
    chosen = F.pmod(F.xxhash64("word"), F.lit(2**30)) < int(2**30 * chance)
    for row in words.where(chosen & (F.col("length") <= SAMPLED_LETTERS)).collect():
        sample[row["length"]].append(row["word"])
    return {length: letters.grow(_vectors(sample[length]), max(4, len(sample[length]) * PART_WORDS // size), tight=False)
            for length, size in sizes.items()}


def _vectors(words: list[str]) -> np.ndarray:
    return letters.counts(letters.spelt(words)) if words else np.zeros((0, letters.LETTERS), "int8")


def _sender(trees: dict[int, letters.Part]):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby("length"):
                vectors, rows = _vectors(list(own["word"])), np.arange(len(own))
                home = np.full(len(own), -1)
                for target, asks, more, less in ((length, HOME, 0, 0), (length, SAME, 1, 1), (length + 1, SHORTER, 1, 0)):
                    for leaf, found in letters.reached(trees[target], vectors, rows, more, less) if target in trees else ():
                        if asks == HOME:
                            home[found] = leaf.number
                        elif asks == SAME:
                            found = found[home[found] != leaf.number]
                        part = own.iloc[found]
                        yield pd.DataFrame({"length": target, "part": leaf.number, "asks": asks, "word": part["word"], "n": part["n"]})

    return send


def compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words inside one part: for every word how many, and the most frequent of them."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True], kind="stable", ignore_index=True)
    words, kind = rows["word"].to_numpy(), rows["asks"].to_numpy()
    home = np.flatnonzero(kind == HOME)
    n_near, best = np.zeros(len(rows), "int64"), np.full(len(rows), len(rows))
    known = letters.spelt(list(words[home])) if len(home) else None
    for asks in (SAME, SHORTER):
        own = np.flatnonzero(kind == SHORTER if asks == SHORTER else kind != SHORTER)
        if not len(own) or known is None:
            continue
        for i, j in letters.near_pairs(letters.spelt(list(words[own])), known):
            i, j = own[i], home[j]
            np.add.at(n_near, i, 1)
            np.minimum.at(best, i, j)
            if asks == SHORTER:
                np.add.at(n_near, j, 1)
                np.minimum.at(best, j, i)
    told = (n_near > 0) | (kind == HOME)
    best[n_near == 0] = 0
    form = np.where(n_near > 0, words[best], None)
    return pd.DataFrame({"word": words, "n": rows["n"], "n_near": n_near, "form": form, "form_n": rows["n"].to_numpy()[best]})[told]


def roots(forms: DataFrame) -> DataFrame:
    """Where each word of ``forms`` (word, form) leads to in the end: word, root.

    A form is more frequent than its word, so there are no circles. Each round doubles
    how far a word sees.
    """
    seen = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = seen.join(seen.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        seen = further.select("word", "root")
        if further.where("moved").isEmpty():
            return seen


def group_variants(words: DataFrame, *, least_letters: int = 7, least_uses: int = 2, ratio: int = 10) -> DataFrame:
    """Find for each word the common one that it may be a misspelling of.

    ``words`` has word, once for each use; nulls are left out, and so are words of fewer
    than ``least_letters`` code points or ``least_uses`` uses. Two words are near if they
    differ by one inserted, deleted or replaced code point. Returns one row per word:

    - n, its uses, and n_near, its number of near words
    - form, the near word with most uses, of equals the first by code point, and its uses
      form_n; both null unless form_n is ``ratio`` times n or more
    - root, where forms of forms lead to; the word itself if it has none
    """
    used = words.groupBy(F.col("word").cast("string").alias("word")).agg(F.count("*").alias("n"))
    used = stored(used.withColumn("length", F.length("word").cast("long")).where(
        (F.col("length") >= max(1, least_letters)) & (F.col("n") >= least_uses)), "words")
    sent = used.mapInPandas(_sender(borders(used)), SENT)
    partial = sent.groupBy("length", "part").applyInPandas(compare, PARTIAL)
    near = partial.groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
        F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    found = stored(near.select("word", "n", "n_near", F.when(common, F.col("best.form")).alias("form"),
                               F.when(common, -F.col("best.less")).alias("form_n")), "variants")
    return found.join(roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
