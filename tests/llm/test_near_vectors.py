"""Links and groups of vectors against brute force."""

from __future__ import annotations

import numpy as np

from starweave.llm import near_vectors as job
from starweave.llm.vector_graph import build, in_range

ROWS = "vec_id long, embedding array<float>, vector string, copies int"


def made_up(groups: int, members: int, alone: int, size: int = 16) -> np.ndarray:
    """Invented vectors: groups that lie close together, and others at random."""
    rng = np.random.default_rng(5)
    centers = np.repeat(rng.normal(size=(groups, size)), members, axis=0)
    noise = rng.uniform(0.02, 0.5, (len(centers), 1)) * rng.normal(size=centers.shape)
    return np.vstack([centers + noise, rng.normal(size=(alone, size))]).astype("f4")


def cosines(vectors: np.ndarray) -> np.ndarray:
    rows = vectors.astype("f8")
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows @ rows.T


def groups_of(linked: np.ndarray) -> list[int]:
    """For each row, the lowest row that links reach."""
    lowest = np.arange(len(linked))
    while True:
        new = np.where(linked | np.eye(len(linked), dtype=bool), lowest, len(linked)).min(axis=1)
        if (new == lowest).all():
            return lowest.tolist()
        lowest = new


def test_range_search_finds_what_is_in_range():
    vectors = made_up(6, 120, 1200)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query, found = in_range(vectors, build(vectors), vectors, 0.9)
    true = cosines(vectors) >= 0.9 - 1e-6
    assert true[query, found].all() and len(set(zip(query, found))) == len(query)
    links = np.zeros_like(true)
    links[query, found] = links[found, query] = True
    assert links.sum() >= 0.98 * (cosines(vectors) >= 0.9).sum()


def test_links_and_groups_equal_brute_force(spark, monkeypatch):
    vectors = made_up(5, 30, 300)
    vectors[40] = vectors[10]  # copies
    vectors[41] = vectors[10] * 2
    true = cosines(vectors) >= 0.9
    np.fill_diagonal(true, False)
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16),
           (904, [float("inf")] * 16), (905, []), (906, [1.0, 2.0]), (907, [2.0, 4.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame([(*r, "clash", 3) for r in rows], ROWS)
    expected = {i: (int(n), low) for i, (n, low) in enumerate(zip(true.sum(axis=1), groups_of(true)))}
    expected |= {i: (0, i) for i, _ in odd} | {906: (1, 906), 907: (1, 906)}
    for shard_rows in (4096, 60):  # one shard, then several that are divided
        monkeypatch.setattr(job, "SHARD_ROWS", shard_rows)
        found = job.near_vectors(frame).collect()
        got = {r.vec_id: (r.n_links, r.component_id) for r in found}
        assert len(found) == len(rows)
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
        assert all(got[i][0] <= expected[i][0] for i in got)
        assert sum(n for n, _ in got.values()) >= 0.95 * sum(n for n, _ in expected.values())
        assert sum(got[i] == expected[i] for i in got) >= 0.95 * len(rows)


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0]), (None, [0.0, 1.0])]
    found = job.near_vectors(spark.createDataFrame([(*r, "", 0) for r in rows], ROWS)).collect()
    assert sorted((r.vec_id or 0, r.n_links) for r in found) == [(0, 0), (1, 0), (1, 1), (2, 1)]
    assert {r.component_id for r in found if r.vec_id == 2} == {1}
    assert job.near_vectors(spark.createDataFrame([], ROWS)).count() == 0
