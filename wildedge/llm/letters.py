"""K-d trees over letter-count vectors, in NumPy.

Two words that one inserted, deleted or replaced letter turns into one another differ in
their letter counts by one letter more and one less at most, so by two in all. A tree
splits words by how often they have a letter. Every part has a box, the least and largest
count of each letter, and is passed over if all its words have too many letters more or
less than the word in question.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LETTERS = 32
MOST = 100
LEAF_WORDS = 128
BATCH = 2048
LETTERS_AT_ONCE = 4_000_000


def spelt(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words, f"U{len(words[0])}").view("uint32").reshape(len(words), -1)


def counts(codes: np.ndarray) -> np.ndarray:
    """How often each word has each letter, up to 100 times; those outside a-z share six columns."""
    kind = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % (LETTERS - 26)).astype("int64")
    rows = len(codes)
    found = np.zeros((rows, LETTERS), "int64")
    for column in kind.T:
        found[np.arange(rows), column] += 1
    return np.minimum(found, MOST).astype("int8")


def digits(vectors: np.ndarray) -> np.ndarray:
    """Counts as bits, of which as many are set, up to four a letter; so bits that differ count letters that do."""
    bits = vectors[:, :, None] > np.arange(4, dtype="int8")
    return np.packbits(bits.reshape(len(vectors), -1), axis=1).view("uint64")


@dataclass
class Part:
    """A part of the tree: its box, and either two smaller parts or a number and its rows."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    number: int = -1
    parts: tuple[Part, ...] = ()


def grow(vectors: np.ndarray, most: int, *, tight: bool = True) -> Part:
    """Split vectors at medians until no part has over ``most``.

    Boxes are ``tight`` around the vectors given. Otherwise they meet, so that any other
    vector is in the box of one leaf too; equal vectors then stay in one leaf however many
    they are. Leaves are numbered from 0.
    """
    n_leaves = 0

    def divide(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Part:
        nonlocal n_leaves
        own = vectors[rows]
        if tight and len(rows):
            low, high = own.min(axis=0), own.max(axis=0)
        if len(rows) > most:
            letter = int(own.std(axis=0, dtype="float32").argmax())
            column = own[:, letter]
            border = min(int(np.median(column)), int(column.max()) - 1)
            less = column <= border
            if less.any():
                middle, above = high.copy(), low.copy()
                middle[letter], above[letter] = border, border + 1
                return Part(low, high, rows, parts=(divide(rows[less], low, middle), divide(rows[~less], above, high)))
            if tight:
                half = len(rows) // 2
                return Part(low, high, rows, parts=(divide(rows[:half], low, high), divide(rows[half:], low, high)))
        n_leaves += 1
        return Part(low, high, rows, n_leaves - 1)

    size = vectors.shape[1]
    return divide(np.arange(len(vectors)), np.zeros(size, "int8"), np.full(size, 127, "int8"))


def reached(part: Part, vectors: np.ndarray, rows: np.ndarray, more: int, less: int) -> Iterator[tuple[Part, np.ndarray]]:
    """Leaves that may hold words with up to ``more`` letters more, and ``less`` less, than some of ``rows``; and which."""
    own = vectors[rows]
    lacking = np.maximum(part.low - own, 0).sum(axis=1, dtype="int32")
    spare = np.maximum(own - part.high, 0).sum(axis=1, dtype="int32")
    rows = rows[(lacking <= more) & (spare <= less)]
    if len(rows) and part.parts:
        for smaller in part.parts:
            yield from reached(smaller, vectors, rows, more, less)
    elif len(rows):
        yield part, rows


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words of the same length differ in exactly one place."""
    return (a != b).sum(axis=1) == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words of ``b``, one letter longer, are those of ``a`` with one letter inserted."""
    from_start = np.cumprod(a == b[:, :-1], axis=1, dtype="int8").sum(axis=1, dtype="int64")
    from_end = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1, dtype="int8").sum(axis=1, dtype="int64")
    return from_start + from_end >= a.shape[1]


def near_pairs(asked: np.ndarray, known: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words in ``asked`` and in ``known`` that are one edit apart.

    Both hold code points; words of ``known`` are as long as those of ``asked``, or one longer.
    """
    longer = known.shape[1] - asked.shape[1]
    verify = one_inserted if longer else one_replaced
    vectors, others = counts(asked), counts(known)
    bits, other_bits = digits(vectors), digits(others)
    tree = grow(others, LEAF_WORDS)
    step = 1 + LETTERS_AT_ONCE // known.shape[1]
    for start in range(0, len(asked), BATCH):
        for leaf, rows in reached(tree, vectors, np.arange(start, min(start + BATCH, len(asked))), 1, 1 - longer):
            apart = np.zeros((len(rows), len(leaf.rows)), "uint8")
            for word in range(bits.shape[1]):
                apart += np.bitwise_count(bits[rows, word, None] ^ other_bits[None, leaf.rows, word])
            i, j = np.nonzero(apart <= 2 - longer)
            i, j = rows[i], leaf.rows[j]
            for at in range(0, len(i), step):
                some, others_near = i[at:at + step], j[at:at + step]
                near = verify(asked[some], known[others_near])
                yield some[near], others_near[near]
