"""Clusters and nearest neighbours against plain computations over all pairs."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from admitlake.llm import clustering, neighbours

ROWS = "vec_id long, embedding array<float>, score string, cluster string, rank string"


def rows_with_oddities(n: int, size: int, seed: int) -> list[tuple]:
    """Vectors around a few centres, copies, and rows that take no part."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(5, size))[rng.integers(0, 5, n)] + 0.4 * rng.normal(size=(n, size))
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(values)]
    rows += [(n + i, rows[7][1]) for i in range(40)]
    nan, infinite = [float("nan"), *rows[0][1][1:]], [float("inf"), *rows[0][1][1:]]
    odd = [None, [], [None, *rows[0][1][1:]], nan, infinite, [0.0] * size, [1.0] * (size - 1)]
    rows += [(50 * (n + i), v) for i, v in enumerate(odd)]
    return [(i, v, "x", "x", "x") for i, v in rows]


def usable(rows: list[tuple], size: int) -> tuple[np.ndarray, np.ndarray]:
    kept = [(i, v) for i, v, *_ in rows if v and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    return np.array([i for i, _ in kept]), np.array([v for _, v in kept])


def test_orchard_search_finds_what_a_full_comparison_finds():
    rng = np.random.default_rng(4)
    for spread in (2, 30, 1000):
        vectors, centroids = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (12, 3))
        apart = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
        best, distance = clustering.nearest(vectors, centroids)
        assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


@pytest.mark.parametrize("n", [0, 3, 300])
def test_clusters_equal_plain_rounds(spark, n):
    size, k = 8, 4
    rows = rows_with_oddities(300, size, 1)[-7:] if n == 0 else rows_with_oddities(300, size, 1)[:n] if n == 3 else rows_with_oddities(n, size, 1)
    table = spark.createDataFrame(rows, ROWS).repartition(3)
    found, centroids = clustering.cluster_vectors(table, k=k, rounds=5, size=size)
    ids, values = usable(rows, size)
    values = np.floor(1024 * values.reshape(len(ids), size)).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: sha256(f"3:{ids[i]}".encode()).hexdigest())[:k]
    expected = values[first]
    for _ in range(5):
        if len(ids):
            nearest = np.square(values[:, None] - expected[None]).sum(axis=2).argmin(axis=1)
            expected = np.array([values[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else e for c, e in enumerate(expected)])
    assert centroids.tolist() == expected.tolist()
    distances = np.square(values[:, None] - expected[None]).sum(axis=2) if len(ids) else np.zeros((0, k))
    assert sorted(map(tuple, found.collect())) == sorted(
        (int(i), int(d.argmin()), int(d.min())) for i, d in zip(ids, distances, strict=True))


def test_registered_clusters_carry_sums_and_digests(spark, tmp_path):
    rows = rows_with_oddities(60, 64, 2)
    spark.createDataFrame(rows, ROWS).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = clustering.embedding_clusters(spark, str(tmp_path)).toPandas()
    _, centroids = clustering.cluster_vectors(spark.createDataFrame(rows, ROWS))
    assert set(found.vec_id) == set(usable(rows, 64)[0])
    assert (found.inertia == found.distance.sum()).all()
    assert (found.cluster_inertia == found.groupby("cluster").distance.transform("sum")).all()
    assert all(d == sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest() for c, d in zip(found.cluster, found.centroid_sha256, strict=True))


def exact_neighbours(rows: list[tuple], query: int, size: int, k: int) -> list[int]:
    ids, values = usable([r for r in rows if r[1] and any(r[1])], size)
    scores = (values * values[ids == query][0]).sum(axis=1) / np.sqrt(np.square(values).sum(axis=1) * np.square(values[ids == query][0]).sum())
    others = ids != query
    order = np.lexsort((ids[others], -scores[others].round(12)))
    return ids[others][order][:k].tolist()


def test_nearest_vectors_are_found(spark):
    size, k = 16, 5
    rows = rows_with_oddities(2000, size, 3)
    table = spark.createDataFrame(rows, ROWS).repartition(3)
    found = neighbours.nearest_vectors(table, table.where("vec_id % 50 = 0"), k).toPandas().sort_values(["query_id", "rank"])
    queries = [i for i in usable(rows, size)[0] if i % 50 == 0 and any(next(r[1] for r in rows if r[0] == i))]
    assert set(found.query_id) == set(queries) and (found.groupby("query_id").size() == k).all()
    hits = sum(len(set(found.vec_id[found.query_id == q]) & set(exact_neighbours(rows, q, size, k))) for q in queries)
    assert hits >= 0.95 * k * len(queries)


def test_copies_come_by_id_and_few_candidates_all(spark):
    copies = [(i, [1.0, 2.0], "", "", "") for i in range(30)]
    few = [*copies, (100, [-1.0, 0.5], "", "", ""), (101, [3.0], "", "", ""), (None, [1.0, 2.0], "", "", "")]
    table = spark.createDataFrame(few, ROWS).repartition(4)
    found = neighbours.nearest_vectors(table, table.where("vec_id in (3, 100, 101)"), 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [
        *((3, n + 1, i) for n, i in enumerate([0, 1, 2, 4, 5])), *((100, n + 1, n) for n in range(5))]
    assert neighbours.nearest_vectors(table.where("vec_id < 3"), table.where("vec_id = 1"), 5).count() == 2
    assert neighbours.nearest_vectors(table.limit(0), table.limit(0), 5).count() == 0


def test_queries_in_several_blocks_give_the_same(spark, monkeypatch):
    table = spark.createDataFrame(rows_with_oddities(300, 16, 5), ROWS)
    queries = table.where("vec_id % 10 = 0")
    whole = neighbours.nearest_vectors(table, queries).collect()
    monkeypatch.setattr(neighbours, "BLOCK", 10)
    assert sorted(neighbours.nearest_vectors(table, queries).collect()) == sorted(whole)
