"""Weighted MinHash signatures by throwing darts.

Every element owns a plane of weight by rank over which hashing spreads darts, one
per unit of area on average. A set's darts are those that fall below each element's
weight; each belongs to one of ``k`` coordinates by hash, and a coordinate keeps its
dart of lowest rank. Two sets agree on a coordinate with a probability equal to their
weighted Jaccard similarity. Ranks are searched upwards in doubling steps, only until
every coordinate has a dart, so the work depends little on the size of a set.
"""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np

FIRST_RANKS = 1 / 8
U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that every input bit reaches every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers from 0 to below 1."""
    return (x >> U64(11)).astype("float64") / 2.0**53


def shingles(text: str | None, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``words`` words of a text and how often each occurs.

    Case and white space do not matter. A text of fewer words is one run; a null or
    one without words has none.
    """
    found = text.lower().encode().split() if text else []
    ids = np.fromiter(map(crc32, found), "uint64", len(found))
    if not len(ids):
        return ids, np.zeros(0, "int64")
    size = min(words, len(ids))
    runs = np.full(len(ids) - size + 1, size, "uint64")
    for i in range(size):
        runs = mix(runs + ids[i:len(ids) - size + 1 + i])
    return np.unique(runs, return_counts=True)


@lru_cache(maxsize=256)
def _counts(area: float) -> np.ndarray:
    """Probabilities of at most 0, 1, 2, ... darts in a region of this area."""
    n = np.arange(int(area + 12 * area**0.5 + 20))
    return np.cumsum(np.exp(n * np.log(area) - area - np.cumsum(np.log(np.maximum(n, 1)))))


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, k: int) -> np.ndarray:
    """Signatures of ``n`` weighted sets: the rank of the lowest dart per coordinate.

    The sets are given flat: element hashes, their weights and the set each belongs
    to. Sets without weight get infinite ranks only.
    """
    ranks = np.full(n * k, np.inf)
    elements, weights, owner = (x[weights > 0] for x in (elements, weights, owner))
    low, high, step = 0.0, FIRST_RANKS, 0
    while elements.size:
        near, far, ring = 0.0, 1.0, 0
        inside = np.arange(len(elements))
        while inside.size:
            _throw(ranks, elements[inside], weights[inside], owner[inside], k, (low, high), (near, far),
                   U64(step * 64 + ring))
            near, far, ring = far, far * 2, ring + 1
            inside = inside[weights[inside] > near]
        unfilled = np.isinf(ranks.reshape(n, k)).any(axis=1)[owner]
        elements, weights, owner = elements[unfilled], weights[unfilled], owner[unfilled]
        low, high, step = high, high * 2, step + 1
    return ranks.reshape(n, k)


def _throw(ranks: np.ndarray, elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, k: int,
           rank: tuple[float, float], weight: tuple[float, float], region: np.uint64) -> None:
    seed = mix(elements + mix(np.full(1, region + U64(1), "uint64")))
    darts = np.searchsorted(_counts((rank[1] - rank[0]) * (weight[1] - weight[0])), unit(seed), side="right")
    source = np.repeat(np.arange(len(elements)), darts)
    place = np.arange(len(source)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = mix(seed[source] + U64(0x9E3779B97F4A7C15) * (place.astype("uint64") + U64(1)))
    hit = weight[0] + unit(mix(dart + U64(1))) * (weight[1] - weight[0]) < weights[source]
    dart, source = dart[hit], source[hit]
    height = rank[0] + unit(dart) * (rank[1] - rank[0])
    np.minimum.at(ranks, owner[source] * k + (mix(dart + U64(2)) % U64(k)).astype("int64"), height)


def bands(ranks: np.ndarray, rows: int) -> np.ndarray:
    """One hash per ``rows`` coordinates of each signature."""
    n, k = ranks.shape
    bits = ranks.view("uint64").reshape(n, k // rows, rows)
    out = np.broadcast_to(np.arange(k // rows, dtype="uint64"), (n, k // rows)).copy()
    for i in range(rows):
        out = mix(out + bits[:, :, i])
    return out.view("int64")
