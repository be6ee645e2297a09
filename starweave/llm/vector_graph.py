"""A navigable graph over vectors of length one, and range search along its edges.

Each vector keeps a few edges, chosen by robust pruning: the nearest candidate is
kept, and candidates that lie much nearer to it than to the vector itself are
dropped, so edges lead in different directions and a greedy walk gets close to any
point in few steps.
"""

from __future__ import annotations

import numpy as np

EDGES = 24
BEAM = 48  # nearest vectors that a walk keeps
SPREAD = 1.2  # a candidate is dropped if it is nearer by this factor to a kept edge
ROWS = 256  # walks that go on at the same time
PAIRS = 1 << 16  # pairs that are expanded at a time


def walk(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray,
         beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Greedy walks from `start` to the vectors nearest to each query.

    Returns the nearest vectors that each query met and their cosines, best first.
    Absent edges and vectors are the number past the last vector.
    """
    none = len(vectors)
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), none + 1), bool)
    seen[:, [start, none]] = True
    best = np.full((len(queries), beam), none)
    near = np.full((len(queries), beam), -np.inf)
    best[:, 0], near[:, 0] = start, queries @ vectors[start]
    expanded = near == -np.inf
    while len(rows):
        at = np.where(expanded[rows], -np.inf, near[rows]).argmax(axis=1)
        expanded[rows, at] = True
        found = edges[best[rows, at]]
        new = ~seen[rows[:, None], found]
        seen[rows[:, None], found] = True
        i, j = np.nonzero(new)
        cosine = np.full(found.shape, -np.inf)
        cosine[i, j] = np.einsum("ij,ij->i", queries[rows[i]], vectors[found[i, j]])
        cosine = np.hstack([near[rows], cosine])
        order = np.argsort(-cosine, axis=1, kind="stable")[:, :beam]
        near[rows] = np.take_along_axis(cosine, order, axis=1)
        best[rows] = np.take_along_axis(np.hstack([best[rows], found]), order, axis=1)
        expanded[rows] = np.take_along_axis(
            np.hstack([expanded[rows], cosine[:, beam:] == -np.inf]), order, axis=1)
        rows = rows[~expanded[rows].all(axis=1)]
    return best, near


def different(numbers: np.ndarray, none: int) -> np.ndarray:
    """Each row's different numbers in order, then `none`, which is above all others."""
    numbers = np.sort(numbers, axis=1)
    numbers[:, 1:][numbers[:, 1:] == numbers[:, :-1]] = none
    return np.sort(numbers, axis=1)


def pruned(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The edges of each point: candidates that no nearer kept candidate stands for."""
    none = len(vectors)
    padded = np.vstack([vectors, np.zeros_like(vectors[:1])])
    candidates = different(np.where(candidates == points[:, None], none, candidates), none)
    places = padded[candidates]
    # Squared distances between vectors of length one.
    between = np.maximum(0, 2 - 2 * places @ places.transpose(0, 2, 1))
    away = np.maximum(0, 2 - 2 * (places @ vectors[points][:, :, None])[:, :, 0])
    away[candidates == none] = np.inf
    edges = np.full((len(points), EDGES), none)
    rows = np.arange(len(points))
    for place in range(EDGES):
        nearest = away.argmin(axis=1)
        able = np.isfinite(away[rows, nearest])
        if not able.any():
            break
        edges[able, place] = candidates[able, nearest[able]]
        away[between[rows, nearest] * SPREAD**2 <= away] = np.inf
        away[rows, nearest] = np.inf
    return edges


def build(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """The edges of every vector, padded with the number past the last one.

    Vectors join in random order.  Each walks over the graph built so far, links to
    the pruned vectors that it met and is linked back; a second round lets the first
    ones meet the last.
    """
    none = len(vectors)
    edges = np.full((none + 1, EDGES), none)
    start = medoid(vectors)
    order = np.random.default_rng(seed).permutation(none)
    for first in (True, False):
        done = 0
        while done < none:
            batch = order[done:done + (min(max(1, done), ROWS) if first else ROWS)]
            done += len(batch)
            met = walk(vectors, edges, start, vectors[batch])[0]
            edges[batch] = pruned(vectors, batch, np.hstack([met, edges[batch]]))
            link_back(vectors, edges, batch)
    return edges[:none]


def link_back(vectors: np.ndarray, edges: np.ndarray, batch: np.ndarray) -> None:
    """Give the ends of the batch's edges an edge back, and prune those that then have too many."""
    none = len(vectors)
    ends, starts = edges[batch].ravel(), np.repeat(batch, EDGES)
    real = ends != none
    order = np.argsort(ends[real], kind="stable")
    ends, starts = ends[real][order], starts[real][order]
    points, first, counts = np.unique(ends, return_index=True, return_counts=True)
    back = np.full((len(points), counts.max(initial=0)), none)
    back[np.repeat(np.arange(len(points)), counts), np.arange(len(ends)) - np.repeat(first, counts)] = starts
    joined = different(np.hstack([edges[points], back]), none)
    edges[points] = joined[:, :EDGES]
    full = np.flatnonzero((joined != none).sum(axis=1) > EDGES)
    for at in range(0, len(full), ROWS):
        some = full[at:at + ROWS]
        edges[points[some]] = pruned(vectors, points[some], joined[some])


def medoid(vectors: np.ndarray) -> int:
    """The vector nearest to the mean."""
    return int((vectors @ vectors.mean(axis=0)).argmax())


def in_range(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, least: float,
             beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of at least `least`.

    A walk finds the first ones; then the edges of every vector in range are followed
    until none leads to another one.
    """
    none = len(vectors)
    edges = np.vstack([edges, np.full((1, edges.shape[1]), none)])
    start = medoid(vectors)
    found: list[np.ndarray] = []
    for at in range(0, len(queries), ROWS):
        block = queries[at:at + ROWS]
        best, near = walk(vectors, edges, start, block, beam)
        query, place = np.nonzero(near >= least)
        ready = [np.stack([query, best[query, place]], axis=1)]
        seen = np.zeros((len(block), none + 1), bool)
        seen[:, none] = seen[query, best[query, place]] = True
        while ready:
            pairs = ready.pop()
            found.append(pairs + [at, 0])
            for i in range(0, len(pairs), PAIRS):
                query, here = pairs[i:i + PAIRS].T
                key = (query[:, None] * (none + 1) + edges[here])[~seen[query[:, None], edges[here]]]
                query, end = np.divmod(np.unique(key), none + 1)
                seen[query, end] = True
                close = np.einsum("ij,ij->i", block[query], vectors[end]) >= least
                if close.any():
                    ready.append(np.stack([query[close], end[close]], axis=1))
    pairs = np.concatenate(found) if found else np.empty((0, 2), "int64")
    return pairs[:, 0], pairs[:, 1]
