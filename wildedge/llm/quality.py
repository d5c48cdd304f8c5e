"""Quality filtering by weak supervision.

Each rule looks at one property of a text and votes good or bad, or abstains where it
cannot tell. How far each rule is to be trusted is not set by hand: expectation
maximisation estimates, from how the votes of all documents go together, how often
good and bad documents get each vote. The posterior probability that a document is
good then weighs all votes, so one failed rule does not reject a document by itself.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildedge.storage import stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
FEATURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, "
            "n_letters long, n_capitals long, n_marks long, n_stutters long, n_symbol_words long, n_bare_words long, "
            "n_distinct long")
GOOD, BAD, ABSTAIN = 1, -1, 0
_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [32, *range(9, 14)])
_SYMBOL = np.isin(_BYTES, list(SYMBOLS))
_WORDED = np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])

#: What a rule looks at, and the values up to which it votes good and above which it votes bad.
RULES: dict[str, tuple[Callable[[Column], Column], float, float]] = {
    "symbols": (lambda f: f["n_symbols"] / f["word_chars"], 0.01, 0.05),
    "symbol_words": (lambda f: f["n_symbol_words"] / f["n_words"], 0.05, 0.2),
    "bare_words": (lambda f: f["n_bare_words"] / f["n_words"], 0.05, 0.2),
    "capitals": (lambda f: f["n_capitals"] / F.greatest(f["n_letters"], F.lit(1)), 0.1, 0.25),
    "marks": (lambda f: f["n_marks"] / f["n_words"], 0.05, 0.2),
    "stutters": (lambda f: f["n_stutters"] / f["n_words"], 0.03, 0.1),
    "few_words": (lambda f: F.sqrt(f["n_words"]) / f["n_distinct"], 0.35, 0.5),
    "repeats": (lambda f: f["n_repeat_words"] / f["n_words"], 0.05, 0.3),
    "duplicate_lines": (lambda f: f["n_dup_lines"] / F.greatest(f["n_lines"], F.lit(1)), 0.1, 0.4),
    "word_length": (lambda f: F.abs(f["word_chars"] / f["n_words"] - 5.5), 2.0, 4.5),
}
#: Expected share of bad, abstaining and good votes on bad and on good documents, before any is seen.
EXPECTED = np.array([[0.4, 0.2, 0.4], [0.02, 0.08, 0.9]])
EXPECTED_GOOD = 0.8
EXPECTED_DOCS = 20


def repeated(ids: np.ndarray, window: int = WINDOW) -> int:
    """Number of words inside windows that occur at least twice; ``ids`` number the words.

    Runs of 1, 2, 4, ... words are numbered in turn, so equal numbers are equal runs.
    """
    runs, size = ids.astype("int64"), 1
    while size < window:
        step = min(size, window - size)
        if len(runs) <= step:
            return 0
        _, runs, count = np.unique(runs[:-step] * (int(runs.max()) + 1) + runs[step:],
                                   return_inverse=True, return_counts=True)
        size += step
        if (count == 1).all():
            return 0
    starts = np.flatnonzero(count[runs] > 1)
    change = np.zeros(len(ids) + 1, "int64")
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    """The properties in FEATURES of a text in UTF-8; all 0 for null."""
    if not text:
        return (0,) * 13
    words = text.split()
    number = {word: i for i, word in enumerate(words)}
    ids = np.fromiter(map(number.__getitem__, words), "int64", len(words))
    letters = np.frombuffer(text, "uint8")
    count = np.bincount(letters, minlength=256)
    inside = ~_SPACE[letters]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    symbol_words, worded = (np.add.reduceat(kind[letters], starts, dtype="int64") > 0 if len(starts) else np.zeros(0, bool)
                            for kind in (_SYMBOL, _WORDED))
    spaces = int(count[9:14].sum() + count[32])
    chars = len(text) - int(count[0x80:0xC0].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    capitals = int(count[65:91].sum())
    return (len(words), chars - spaces, int(count[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated(ids),
            len(lines), capitals + int(count[97:123].sum()), capitals, int(count[33] + count[63]),
            int((ids[1:] == ids[:-1]).sum()), int(symbol_words.sum()), int((~worded).sum()), len(number))


def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=[f.split()[0] for f in FEATURES.split(", ")])


def features(text: Column) -> Column:
    """Struct of counts that the rules look at; words are what ASCII white space divides."""
    return F.pandas_udf(_measured, FEATURES)(text.cast("string").cast("binary"))


def votes(found: Column) -> Column:
    """Votes of all rules on a struct of features, in order; texts without words get none."""
    return F.array(*(
        F.when(found["n_words"] == 0, ABSTAIN).when(value(found) <= good, GOOD).when(value(found) > bad, BAD)
        .otherwise(ABSTAIN) for value, good, bad in RULES.values()))


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and how often bad and good ones get each vote of each rule."""

    good: float
    shares: np.ndarray  # bad and good documents x rules x votes (bad, abstaining, good)

    def probability(self, voted: Column) -> Column:
        """Posterior probability that a document with these votes is good."""
        odds = F.lit(float(np.log(self.good / (1 - self.good))))
        for i, weight in enumerate(np.log(self.shares[1] / self.shares[0])):
            odds = odds + F.element_at(F.array(*map(F.lit, weight.tolist())), voted[i] + 2)
        return 1 / (1 + F.exp(-odds))


def expect(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> RuleModel:
    """Estimate rule accuracies from distinct rows of votes and how often each occurs."""
    seen = np.stack([patterns == v for v in (BAD, ABSTAIN, GOOD)], axis=2).astype("float64")
    good = EXPECTED_GOOD
    shares = np.repeat(EXPECTED[:, None, :], patterns.shape[1], axis=1)
    for _ in range(rounds):
        fit = np.einsum("prv,crv->pc", seen, np.log(shares)) + np.log([1 - good, good])
        chance = np.exp(fit - fit.max(axis=1, keepdims=True))
        chance *= (counts / chance.sum(axis=1))[:, None]
        good = (chance[:, 1].sum() + EXPECTED_DOCS * EXPECTED_GOOD) / (counts.sum() + EXPECTED_DOCS)
        shares = np.einsum("pc,prv->crv", chance, seen) + EXPECTED_DOCS * EXPECTED[:, None, :]
        shares /= shares.sum(axis=2, keepdims=True)
    return RuleModel(float(good), shares)


def learn(voted: DataFrame) -> RuleModel:
    """Fit to column ``votes`` of all rows; the driver gets one count per pattern of votes.

    Documents that fail the base say nothing about the others and should be left out.
    """
    rows = voted.groupBy("votes").count().collect()
    return expect(np.array([r["votes"] for r in rows], "int64").reshape(len(rows), len(RULES)),
                  np.array([r["count"] for r in rows], "float64"))


def base_failed(found: Column) -> Column:
    """True for fewer than 20 words, or if over 30 % of them are in repeated windows."""
    return (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])


def judge(docs: DataFrame, *, least: float = 0.5) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text) as a whole.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and good, the posterior probability. A document is kept if its
    base does not fail and it is good with probability ``least``.
    """
    found = stored(docs.select("doc_id", features(F.col("text")).alias("f")).withColumn("votes", votes(F.col("f"))), "votes")
    good = learn(found.where(~base_failed(F.col("f")))).probability(F.col("votes"))
    failed = base_failed(F.col("f"))
    return found.select("doc_id", *(f"f.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                        failed.alias("base_failed"), (~failed & (good >= least)).alias("kept"), good.alias("good"))


def good_documents(docs: DataFrame, *, least: float = 0.5) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    Texts are measured twice, once to learn the rules' accuracies and once to filter, as
    storing documents or moving them to their verdicts would take more than that.
    """
    found = features(F.col("text"))
    model = learn(docs.select(found.alias("f")).where(~base_failed(F.col("f"))).select(votes(F.col("f")).alias("votes")))
    measured = docs.select(F.struct("*").alias("doc"), found.alias("f"))
    return measured.where(~base_failed(F.col("f")) & (model.probability(votes(F.col("f"))) >= least)).select("doc.*")
