"""Operators on embeddings against brute-force versions. All vectors are made up for these tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from matchlens.llm import clustering, embedding_duplicates

SCHEMA = "vec_id long, embedding array<double>, cluster string, node long, distance int, root string"


def odd_vectors(dimensions: int) -> list[list | None]:
    """Null, empty, short, zero, and with a null, NaN or infinite component."""
    fine = [0.5] * (dimensions - 1)
    return [None, [], [1.0, 2.0], [0.0] * dimensions, [None, *fine], [math.nan, *fine], [math.inf, *fine], [-math.inf, *fine]]


def table(spark, vectors: list):
    rows = [(i * 3 + 1, None if v is None else [None if x is None else float(x) for x in v], "own", 7, 8, "own") for i, v in enumerate(vectors)]
    rows += rows[:2] + rows[-1:]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def finite(vector, dimensions: int) -> bool:
    return vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector)


def plain_k_means(rows: list[tuple], k: int, rounds: int, dimensions: int) -> list[tuple]:
    kept = [(r[0], np.floor(1024 * np.array(r[1])).astype(int).tolist()) for r in rows if finite(r[1], dimensions)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(b"3:%d" % r[0]).hexdigest(), r[1]))[:k]
    vectors, centroids = np.array([v for _, v in kept]), np.array([v for _, v in first])
    for _ in range(rounds):
        near = ((vectors[:, None] - centroids) ** 2).sum(2).argmin(1)
        for c in set(near.tolist()):
            centroids[c] = vectors[near == c].sum(0) // (near == c).sum()
    distances = ((vectors[:, None] - centroids) ** 2).sum(2)
    return sorted((name, int(d.argmin()), int(d.min()), centroids[d.argmin()].tolist()) for (name, _), d in zip(kept, distances))


@pytest.mark.parametrize("n, k, rounds", [(400, 5, 6), (400, 3, 1), (2, 5, 4)])
def test_clusters_match_plain_k_means(spark, n, k, rounds):
    rng = np.random.default_rng(n)
    middles = rng.normal(0, 0.3, (7, 6))
    vectors = [*(middles[rng.integers(0, 7, n)] + rng.normal(0, 0.2, (n, 6))).tolist(), [0.25] * 6, [0.25] * 6, [90.0, *[0] * 5]]
    rows, df = table(spark, odd_vectors(6) + vectors)
    got = clustering.cluster_vectors(df, k=k, rounds=rounds, dimensions=6)
    assert sorted(map(tuple, got.collect())) == plain_k_means(rows, k, rounds, 6)


def test_cells_never_settle_on_a_farther_centroid():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-500, 500, (3000, 8)), rng.integers(-400, 400, (6, 8))
    cells = clustering.Cells.of(vectors[:200], vectors.min(0), vectors.max(0))
    best, sure = cells.nearest(cells.number(vectors), centroids)
    exact = clustering.squared_distances(vectors, centroids).argmin(1)
    assert (best[sure] == exact[sure]).all()
    assert sure.mean() > 0.8


def test_no_vectors_no_clusters(spark):
    for rows in ([], odd_vectors(6)[:3]):
        df = spark.createDataFrame([(i, v, "own", 1, 2, "own") for i, v in enumerate(rows)], SCHEMA)
        assert clustering.cluster_vectors(df, k=3, rounds=2, dimensions=6).collect() == []


def plain_groups(rows: list[tuple], cosine: float, dimensions: int) -> list[tuple]:
    usable = [i for i, r in enumerate(rows) if finite(r[1], dimensions) and any(r[1])]
    scaled = np.array([np.array(rows[i][1]) / max(map(abs, rows[i][1])) for i in usable])
    unit = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    smallest = {i: rows[i][0] for i in range(len(rows))}
    for _ in usable:
        before = dict(smallest)
        for i, links in zip(usable, near):
            smallest[i] = min(before[usable[j]] for j in np.flatnonzero(links))
        if smallest == before:
            break
    links = dict(zip(usable, (near.sum(1) - 1).tolist()))
    return sorted((r[0], links.get(i, 0), smallest[i], smallest[i] == r[0]) for i, r in enumerate(rows))


@pytest.mark.parametrize("block", [8192, 40])
def test_similar_vectors_match_all_pairs(spark, monkeypatch, block):
    """Tight, loose and chained groups; with small blocks, cells are many and are cut."""
    monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
    rng = np.random.default_rng(5)
    base = rng.normal(0, 1, (4, 8))
    turn = [[math.cos(t), math.sin(t), *[0] * 6] for t in np.arange(0, 2, 0.2)]
    vectors = [*rng.normal(0, 1, (250, 8)), *(base[0] + rng.normal(0, 0.02, (150, 8))), *(base[1] + rng.normal(0, 0.25, (90, 8))),
               *(3 * base[2] + rng.normal(0, 0.1, (5, 8))), base[3], base[3], base[3] * 1e-200, base[3] * 1e200, -base[3], *turn]
    rows, df = table(spark, odd_vectors(8) + [list(v) for v in vectors])
    got = embedding_duplicates.group_similar_vectors(df, cosine=0.95)
    assert sorted(map(tuple, got.collect())) == plain_groups(rows, 0.95, 8)


def test_nothing_to_link(spark):
    for rows in ([], odd_vectors(8)):
        df = spark.createDataFrame([(i, v, "own", 1, 2, "own") for i, v in enumerate(rows)], SCHEMA)
        got = embedding_duplicates.group_similar_vectors(df).collect()
        assert sorted(map(tuple, got)) == [(i, 0, i, True) for i in range(len(rows))]
