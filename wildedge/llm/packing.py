"""Packing documents into sequences of a fixed number of tokens.

Documents longer than a sequence fill whole ones with all but their last piece. What
remains is known well enough by its histogram of lengths, which is small however many
documents there are. Combinations of up to three lengths that fill a sequence are
listed, and non-negative least squares finds how often to repeat each so that together
they use the histogram up. Counts are rounded to whole numbers, and what is left over
is packed greedily, largest first. Documents then look up their place by the rank
that they have among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wildedge.storage import stored

WINDOW = 2048
STEP = 8
END_ID = 1
CACHED_WORDS = 700_000
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
WORD_END = "</w>"
DOCS_AT_ONCE = 200
RANKED_ROWS = 20_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
Pattern = tuple[dict[int, int], int]  # how often each length occurs in a sequence, and the number of such sequences


class WordIds(dict):
    """Token ids of words, each as four bytes, lowest first; recent words are kept.

    The tokenizer looks at what white space divides alone, and at a run of letters apart
    from the punctuation after it, so most words of a text are known from others.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(WORD_END)]] = True

    def of(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text."""
        # capital sigma has two small forms, of which Python and the tokenizer choose differently
        split = [(text if "Σ" in text else text.lower()).encode().split() if text else [] for text in texts]
        if len(self) > CACHED_WORDS:
            self.clear()
        self.learn(set().union(*split).difference(self))
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def learn(self, words: set[bytes]) -> None:
        parts = {}
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if stem and len(stem) < len(word) and stem.decode()[-1].isalnum():
                parts[word] = (stem, word[len(stem):])
            else:
                parts[word] = (word,)
        new = [part.decode() for part in {p for found in parts.values() for p in found if p not in self}]
        letters = [part for part in new if part.isalpha()]
        ids = np.array(self.tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) == len(letters):  # each is one run of letters to the tokenizer too
            flat = ids.tobytes()
            self.update((part.encode(), flat[4 * a:4 * b]) for part, a, b in zip(
                letters, [0, *ends.tolist()], ends.tolist(), strict=False))
            new = [part for part in new if not part.isalpha()]
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[part.encode()] = np.array(found.ids, "<u4").tobytes()
        self.update((word, b"".join(self[p] for p in found)) for word, found in parts.items() if len(found) > 1)


@lru_cache(maxsize=1)
def word_ids(file: str) -> WordIds:
    return WordIds(file)


def cut(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Pieces of at most ``window`` tokens of every document, each but the last full."""
    end = np.array([END_ID], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.iloc[i:i + DOCS_AT_ONCE]
                rows = []
                for doc_id, ids in zip(part["doc_id"], word_ids(tokenizer_file).of(list(part["text"])), strict=True):
                    ids = memoryview(ids + end)
                    for at in range(0, len(ids), 4 * window):
                        piece = ids[at:at + 4 * window]
                        rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(pieces, PIECES)


def combinations(classes: int) -> np.ndarray:
    """All ways to reach ``classes`` with two or three of 1 .. classes - 1, as counts per class."""
    ways = [Counter((a, classes - a)) for a in range(1, classes // 2 + 1)]
    ways += [Counter((a, b, classes - a - b)) for a in range(1, classes // 3 + 1)
             for b in range(a, (classes - a) // 2 + 1)]
    out = np.zeros((len(ways), classes + 1), "float32")
    for row, way in zip(out, ways, strict=True):
        row[list(way)] = list(way.values())
    return out


def repeats(ways: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to take each way so as to use up ``counts``."""
    goal = (counts / max(counts.max(), 1)).astype("float32")
    step = 1 / np.linalg.norm(ways, 2) ** 2
    found = ahead = np.zeros(len(ways), "float32")
    pace = 1.0
    for _ in range(rounds):
        before, found = found, np.maximum(ahead - step * (ways @ (ahead @ ways - goal)), 0)
        pace, last = (1 + (1 + 4 * pace * pace) ** 0.5) / 2, pace
        ahead = found + (last - 1) / pace * (found - before)
    return found.astype("float64") * max(counts.max(), 1)


def plan(histogram: dict[int, int], window: int = WINDOW) -> list[Pattern]:
    """Sequences that hold all pieces of a histogram of lengths."""
    left = np.zeros(window + 1, "int64")
    for length, count in histogram.items():
        left[length] = count
    patterns: list[Pattern] = [({window: 1}, int(left[window]))]
    left[window] = 0
    step = max(1, min(STEP, window // 4))
    kind = -(-np.arange(window + 1) // step)
    ways = combinations(window // step)
    amount = repeats(ways, np.bincount(kind, left, minlength=window // step + 1)[:window // step + 1])
    for i in np.argsort(-amount, kind="stable"):
        times = round(amount[i])
        if times < 1:
            break
        slots = [int(c) for c in np.flatnonzero(ways[i]) for _ in range(int(ways[i][c]))]
        while times > 0 and (taken := _take(left, slots, step)):
            count = min(times, *(left[n] // k for n, k in taken.items()))
            for n, k in taken.items():
                left[n] -= k * count
            patterns.append((dict(taken), int(count)))
            times -= count
    return patterns + greedy(left)


def _take(left: np.ndarray, slots: list[int], step: int) -> Counter | None:
    """The longest piece left of each class in ``slots``; None if one has run out."""
    taken: Counter = Counter()
    for slot in slots:
        for length in range(slot * step, (slot - 1) * step, -1):
            if left[length] > taken[length]:
                taken[length] += 1
                break
        else:
            return None
    return +taken


def greedy(left: np.ndarray) -> list[Pattern]:
    """Fill sequence after sequence with the longest pieces that fit; uses up ``left``."""
    patterns = []
    lengths = np.flatnonzero(left)
    while len(lengths):
        room, at, taken = len(left) - 1, len(lengths) - 1, {}
        while at >= 0:
            length = int(lengths[at])
            taken[length] = int(min(left[length], room // length))
            room -= taken[length] * length
            at = min(at, int(np.searchsorted(lengths, room, side="right"))) - 1
        count = min(int(left[n]) // k for n, k in taken.items())
        for n, k in taken.items():
            left[n] -= k * count
        patterns.append((taken, count))
        lengths = lengths[left[lengths] > 0]
    return patterns


def places(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """For each length: first rank, first sequence and pieces per sequence of every pattern with it."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    ranks: Counter = Counter()
    sequence = 0
    for taken, count in patterns:
        for length, k in taken.items():
            rows.setdefault(length, []).append((ranks[length], sequence, k))
            ranks[length] += k * count
        sequence += count
    return {length: np.array(found, "int64") for length, found in rows.items()}


def pack(docs: DataFrame, tokenizer_file: str, *, window: int = WINDOW) -> DataFrame:
    """Pack the token ids of every document, each ended by id 1, into sequences.

    ``docs`` has doc_id and text; a null text is empty. Returns one row per piece:
    doc_id, start (its first token in the document), length, ids_crc32, doc_tokens,
    sequence_id and offset (its first token in the sequence). Sequences hold at most
    ``window`` tokens. Rows that repeat a doc_id are packed like any others.
    """
    pieces = stored(cut(docs, tokenizer_file, window), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    where = places(plan(histogram, window))

    @F.pandas_udf("long")
    def sequence(lengths: pd.Series, ranks: pd.Series) -> pd.Series:
        out = np.zeros(len(lengths), "int64")
        for length, own in ranks.groupby(lengths.to_numpy()):
            first, start, each = where[length][np.searchsorted(where[length][:, 0], own, side="right") - 1].T
            out[own.index] = start + (own.to_numpy() - first) // each
        return pd.Series(out)

    groups = max(1, -(-sum(histogram.values()) // RANKED_ROWS))
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = pieces.groupBy("length", "group").count().withColumn("before", F.sum("count").over(
        Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)))
    order = Window.partitionBy("length", "group").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("place", F.row_number().over(order) - 1).join(
        before.select("length", "group", "before"), ["length", "group"]).withColumn(
        "rank", F.col("place") + F.coalesce("before", F.lit(0)))
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank")
    return ranked.withColumn("sequence_id", sequence("length", "rank")).withColumn(
        "offset", F.sum("length").over(within) - F.col("length")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
