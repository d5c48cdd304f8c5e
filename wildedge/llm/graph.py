"""Hierarchical navigable small-world graph over one shard of vectors, in NumPy.

Points are inserted in random order, and layer ``l`` holds the first ``n / 32^l`` of
them, so every layer is a prefix of the points and its links are one flat array of
``points x links`` numbers, with -1 where a link is missing. Whole batches of points
are searched and linked at once.

Nearness is the inner product. Vectors get one more component that makes them
equally long, which leaves products with a query as they are and makes the nearest
by product the nearest by angle too, as the graph needs.
"""

from __future__ import annotations

import numpy as np

LAYER_STEP = 32
BATCH = 256
WIDTH = 4


def levelled(vectors: np.ndarray) -> np.ndarray:
    """The vectors over the length of the longest, with one more component that makes all equally long."""
    vectors = vectors / np.abs(vectors).max()
    squares = np.einsum("nd,nd->n", vectors, vectors)
    longest = squares.max()
    return (np.column_stack([vectors, np.sqrt(np.maximum(longest - squares, 0))]) / np.sqrt(longest)).astype("float32")


def products(candidates: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Inner products of each point with its own row of candidates."""
    return (candidates @ points[:, :, None])[:, :, 0]


def descend(layers: list[np.ndarray], points: np.ndarray, queries: np.ndarray, beam: int,
            down_to: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Search from the top layer to layer ``down_to``: ids and products, nearest first.

    Missing results have id -1 and product -inf.
    """
    start = np.zeros((len(queries), 1), "int64")
    for level in range(len(layers) - 1, down_to - 1, -1):
        wide = beam if level == down_to else 8
        ids, near = search(layers[level], points, queries, start, wide)
        start = ids[:, :8]
    return ids, near


def search(links: np.ndarray, points: np.ndarray, queries: np.ndarray, start: np.ndarray,
           beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for many queries at once."""
    n = len(queries)
    room = max(beam, start.shape[1])
    ids = np.full((n, room), -1, "int64")
    near = np.full((n, room), -np.inf, "float32")
    todo = np.zeros((n, room), bool)
    known = np.zeros((n, len(links) + 1), bool)  # the last column stands for a missing link
    known[:, -1] = True
    width = start.shape[1]
    ids[:, :width] = start
    there = start >= 0
    near[:, :width] = np.where(there, products(points[start], queries), -np.inf)
    todo[:, :width] = there
    np.put_along_axis(known, start, True, axis=1)
    active = np.arange(n)
    while active.size:
        score = np.where(todo[active], near[active], -np.inf)
        pick = np.argpartition(-score, min(WIDTH, room) - 1, axis=1)[:, :WIDTH]
        real = np.take_along_axis(score, pick, 1) > -np.inf
        going = real.any(axis=1)
        active, pick, real = active[going], pick[going], real[going]
        if not active.size:
            break
        todo[active[:, None], pick] &= ~real
        found = np.where(real[:, :, None], links[ids[active[:, None], pick]], -1).reshape(len(active), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        new = ~known[active[:, None], found]
        found = np.where(new, found, -1)
        known[active[:, None], found] = True
        reach = np.where(new, products(points[found], queries[active]), -np.inf)
        all_near = np.concatenate([near[active], reach], axis=1)
        keep = np.argpartition(-all_near, room - 1, axis=1)[:, :room]
        ids[active] = np.take_along_axis(np.concatenate([ids[active], found], axis=1), keep, 1)
        near[active] = np.take_along_axis(all_near, keep, 1)
        todo[active] = np.take_along_axis(np.concatenate([todo[active], new], axis=1), keep, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def spread_links(points: np.ndarray, own: np.ndarray, ids: np.ndarray, near: np.ndarray,
                 links: int) -> np.ndarray:
    """Choose up to ``links`` of the candidates of each point, in several directions.

    A candidate nearer to one already chosen than to the point itself waits; those
    that wait fill what room is left, nearest first.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    valid = (ids >= 0) & (ids != own[:, None]) & (near > -np.inf)
    there = points[ids]
    between = there @ there.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for c in range(ids.shape[1]):
        blocked = (chosen & (between[:, c] > near[:, c, None])).any(axis=1)
        chosen[:, c] = valid[:, c] & ~blocked & (chosen.sum(axis=1) < links)
    rank = np.where(chosen, 0, np.where(valid, 1, 2)) * ids.shape[1] + np.arange(ids.shape[1])
    best = np.argsort(rank, axis=1, kind="stable")[:, :links]
    out = np.where(np.take_along_axis(valid, best, 1), np.take_along_axis(ids, best, 1), -1)
    if out.shape[1] < links:
        out = np.pad(out, ((0, 0), (0, links - out.shape[1])), constant_values=-1)
    return out


def build(points: np.ndarray, links: int, beam: int) -> list[np.ndarray]:
    """Layers of links over ``points`` (made equally long, in random order), lowest first."""
    sizes = [len(points)]
    while sizes[-1] > LAYER_STEP * 2:
        sizes.append(max(1, sizes[-1] // LAYER_STEP))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        layer = np.full((size, links), -1, "int64")
        done = 0
        while done < size:
            batch = np.arange(done, min(size, done + min(BATCH, max(32, done))))
            _insert(layer, layers, points, batch, done, links, beam)
            done = int(batch[-1]) + 1
        layers.insert(0, layer)
    return layers


def _insert(layer: np.ndarray, above: list[np.ndarray], points: np.ndarray, batch: np.ndarray,
            done: int, links: int, beam: int) -> None:
    new = points[batch]
    mates = new @ new.T
    np.fill_diagonal(mates, -np.inf)
    near_mates = np.argsort(-mates, axis=1)[:, : links]
    ids, near = batch[near_mates], np.take_along_axis(mates, near_mates, 1)
    if done:
        if above:
            start = descend(above, points, new, 8)[0][:, :4]
            start[start >= done] = -1  # in the layers above, but not yet in this one
            start[:, 0] = np.where((start < 0).all(axis=1), 0, start[:, 0])
        else:
            start = np.zeros((len(batch), 1), "int64")
        old, old_near = search(layer[:done], points, new, start, beam)
        ids, near = np.concatenate([ids, old], axis=1), np.concatenate([near, old_near], axis=1)
    layer[batch] = spread_links(points, batch, ids, near, links)
    # links back: each point reached chooses anew among its links and the new ones
    source = np.repeat(batch, links)
    target = layer[batch].ravel()
    source, target = source[target >= 0], target[target >= 0]
    if not target.size:
        return
    product = np.einsum("nd,nd->n", points[source], points[target])
    order = np.lexsort((-product, target))
    source, target = source[order], target[order]
    reached, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    fits = place < links
    offered = np.full((len(reached), links), -1, "int64")
    offered[np.repeat(np.arange(len(reached)), count)[fits], place[fits]] = source[fits]
    both = np.concatenate([layer[reached], offered], axis=1)
    both.sort(axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
    for part in np.array_split(np.arange(len(reached)), max(1, len(reached) // 512)):
        near = np.where(both[part] >= 0, products(points[both[part]], points[reached[part]]), -np.inf)
        layer[reached[part]] = spread_links(points, reached[part], both[part], near, links)
