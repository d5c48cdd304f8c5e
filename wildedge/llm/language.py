"""Language identification with string kernels.

Two texts are as alike as the letter n-grams (of 1 to 4 letters) that both contain,
counted once each and divided by the lengths of their presence vectors. A bounded
sample of labelled texts trains one ridge regression per language in the space that
a set of landmark texts spans (the Nyström method). As the kernel is an inner product
of presence vectors, landmarks and weights fold into one matrix; a batch of texts is
scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_GRAM = 4
SLOTS = 1 << 14
TRAIN_DOCS = 2000
LANDMARKS = 300
RIDGE = 1e-2
UNKNOWN = "und"
SCORED = "lang string, score double"
ROWS_AT_ONCE = 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def presence(text: str | None) -> np.ndarray | None:
    """Which n-grams a text has, as booleans by hash; None for a text without letters.

    Runs of anything but letters count as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "uint32")
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    codes = np.concatenate([[32], codes[letter | np.concatenate([[False], letter[:-1]])], [32]]).astype("uint32")
    found = np.zeros(SLOTS, bool)
    grams = np.zeros(len(codes), "uint32")
    for size in range(1, LONGEST_GRAM + 1):
        if len(codes) < size:
            break
        grams = (grams[:len(codes) - size + 1] + codes[size - 1:]) * np.uint32(2654435769)
        grams ^= grams >> np.uint32(15)
        found[grams % SLOTS] = True
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for each, a weight per n-gram slot."""

    languages: list[str]
    weights: np.ndarray

    def score(self, present: np.ndarray) -> np.ndarray:
        """Share of each language in the positive scores; equal shares if there are none."""
        raw = present.astype("float32") @ self.weights / np.sqrt(present.sum(axis=1))[:, None]
        raw = np.maximum(raw, 0)
        total = raw.sum(axis=1, keepdims=True)
        return np.where(total > 0, raw / np.where(total > 0, total, 1), 1 / max(1, len(self.languages)))


def fit(present: np.ndarray, labels: list[str]) -> LanguageModel:
    """Kernel ridge regression, one language against the rest, on landmark features."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), "float32"))
    unit = present.astype("float32") / np.sqrt(present.sum(axis=1, dtype="float32"))[:, None]
    marks = unit[np.linspace(0, len(unit) - 1, min(LANDMARKS, len(unit))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype("float64"))
    real = values > 1e-6 * values.max()
    root = vectors[:, real] / np.sqrt(values[real])
    features = (unit @ marks.T) @ root
    goal = np.equal.outer(np.asarray(labels), np.asarray(languages)).astype("float64")
    gram = features.T @ features + RIDGE * len(features) * np.eye(features.shape[1]) / features.shape[1]
    solved = np.linalg.solve(gram, features.T @ goal)
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype("float32"))


def train(docs: DataFrame, *, train_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Learn from text and lang of ``docs``, from at most ``train_docs`` of them.

    The sample holds about as many documents of each language, chosen by the hash of
    their doc_id. Only its n-gram presence, 2 kB a document, reaches the driver.
    """

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if (p := presence(t)) is None else np.packbits(p).tobytes())

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col("lang").cast("string"), F.col("text").cast("string"), F.xxhash64("doc_id").alias("order"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = {lang: min(1.0, 1.2 * train_docs / len(counts) / n) for lang, n in counts.items()}
    chosen = F.lit(False)
    for lang, part in share.items():
        chosen = chosen | ((F.col("lang") == lang) & (F.pmod("order", F.lit(1_000_000)) < int(part * 1_000_000) + 1))
    sample = known.where(chosen).select("lang", "order", packed("text").alias("grams")).where(
        "grams is not null").orderBy("order", "lang", "grams").limit(train_docs).toPandas()
    bits = np.frombuffer(b"".join(sample["grams"]), "uint8").reshape(len(sample), SLOTS // 8)
    return fit(np.unpackbits(bits, axis=1).astype(bool), list(sample["lang"]))


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of the language of a text and its score from 0 to 1.

    Texts that are null or have no letters are ``und`` with score 0, as is every text
    if the model knows no language.
    """

    @F.pandas_udf(SCORED)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [texts.iloc[i:i + ROWS_AT_ONCE] for i in range(0, len(texts), ROWS_AT_ONCE)]
            yield pd.concat([_predicted(part, model) for part in parts]) if parts else pd.DataFrame(
                {"lang": [], "score": []})

    return predict(text)


def _predicted(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    grams = [presence(text) for text in texts]
    known = np.array([g is not None and bool(model.languages) for g in grams])
    lang, score = np.full(len(grams), UNKNOWN, object), np.zeros(len(grams))
    if known.any():
        shares = model.score(np.stack([g for g, k in zip(grams, known, strict=True) if k]))
        lang[known] = np.asarray(model.languages, object)[shares.argmax(axis=1)]
        score[known] = shares.max(axis=1)
    return pd.DataFrame({"lang": lang, "score": score})


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents kept from training, to measure accuracy on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def identify(docs: DataFrame) -> DataFrame:
    """Predict the language of every document by what the others teach.

    ``docs`` has doc_id, text and lang. Returns doc_id, held_out, lang_pred and score.
    """
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    model = train(docs.where(~out))
    return docs.select("doc_id", out.alias("held_out"), language(F.col("text").cast("string"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def in_known_language(docs: DataFrame, *, least_score: float = 0.3) -> DataFrame:
    """The documents whose language is recognised with at least ``least_score``."""
    model = train(docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False))))
    found = language(F.col("text").cast("string"), model)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least_score))
