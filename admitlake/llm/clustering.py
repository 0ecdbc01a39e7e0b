"""Clusters vectors around centroids (Lloyd's rounds) in exact integer arithmetic.

The nearest centroid comes from Orchard's search: every centroid keeps a list of the others,
nearest first. A search walks the list of its best centroid so far and moves to the list of a
closer one as soon as it meets it. It ends where the list gets further away than twice the
current distance, as no centroid from there on can be closer.

Sums of integers don't depend on the order of the rows, so every run gives the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.tables import read_table
from admitlake.llm.vectors import finite_rows

# Beyond this, four times a squared distance between vectors of 64 components may not fit 64 bits.
LARGEST = 1 << 26


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(axis=-1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance to it; of equally near ones the first counts.

    All vectors search at the same time, each at its own place in the lists.
    """
    apart = squared(centroids[:, None], centroids[None])
    lists = np.argsort(apart, axis=1, kind="stable")
    best, place = np.zeros((2, len(vectors)), dtype=np.int64)
    distance = squared(vectors, centroids[0])
    visited = np.zeros((len(vectors), len(centroids)), dtype=bool)
    visited[:, 0] = True
    searching = np.arange(len(vectors))
    while len(searching):
        other = lists[best[searching], place[searching]]
        within = apart[best[searching], other] <= 4 * distance[searching]
        searching, other = searching[within], other[within]
        place[searching] += 1
        new = ~visited[searching, other]
        at, met = searching[new], other[new]
        visited[at, met] = True
        reached = squared(vectors[at], centroids[met])
        closer = (reached < distance[at]) | ((reached == distance[at]) & (met < best[at]))
        at, met = at[closer], met[closer]
        best[at], distance[at], place[at] = met, reached[closer], 0
        searching = searching[place[searching] < len(centroids)]
    return best, distance


def whole_numbers(vectors: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the vectors that take part, and their components scaled and rounded down."""
    rows, values = finite_rows(vectors, size)
    values = np.floor(values * scale)
    small = (np.abs(values) <= LARGEST).all(axis=1)
    return rows[small], values[small].astype(np.int64)


def first_centroids(vectors: DataFrame, k: int, seed: int, size: int, scale: int) -> np.ndarray:
    """The k vectors that come first by a hash of the seed and their id."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = whole_numbers(batch["vector"], size, scale)
            yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows)), pa.array(list(values), pa.list_(pa.int64()))], ["id", "vector"])

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.mapInArrow(usable, "id long, vector array<long>").orderBy(order.asc_nulls_last(), "vector").limit(k)
    return np.array([row["vector"] for row in first.collect()], dtype=np.int64).reshape(-1, size)


def moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid moved to the mean of the vectors nearest to it, rounded down; one without any stays."""
    k, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, size + 1), dtype=np.int64)
        for batch in batches:
            _, values = whole_numbers(batch["vector"], size, scale)
            cluster, _ = nearest(values, centroids)
            np.add.at(sums, cluster, np.column_stack([values, np.ones(len(values), dtype=np.int64)]))
        number, component = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (number, component, sums)], ["cluster", "component", "total"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, component long, total long")
    # One number for each centroid and component comes to the driver.
    totals = np.zeros((k, size + 1), dtype=np.int64)
    for cluster, component, total in parts.groupBy("cluster", "component").agg(F.sum("total")).collect():
        totals[cluster, component] = total
    count = totals[:, size:]
    return np.where(count > 0, totals[:, :size] // np.maximum(count, 1), centroids)


def cluster_vectors(table: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, size: int = 64, scale: int = 1024,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The cluster of every vector, as rows of id, `cluster` and squared `distance`, and the centroids.

    Vectors are multiplied by `scale` and rounded down. Left out are null vectors, those of
    another length than `size`, and those with null, non-finite or (scaled) components beyond
    2^26, whose squared distances don't fit a long. Repeated rows count each time, null ids come
    last among the first centroids, equally near centroids give the smaller number, and a table
    with fewer than k usable vectors has that many clusters. Other columns are ignored. The
    table is read once for each round and only sums per centroid leave the tasks.
    """
    vectors = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    centroids = first_centroids(vectors, k, seed, size, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if len(centroids) else ():
            rows, values = whole_numbers(batch["vector"], size, scale)
            cluster, distance = nearest(values, centroids)
            found = [batch["id"].take(pa.array(rows)), pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(found, [id_column, "cluster", "distance"])

    return vectors.mapInArrow(assign, f"`{id_column}` long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster with its squared distance, the inertia of its cluster and of all, and its centroid's digest."""
    found, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    # A sum that doesn't fit a long is null.
    inertia = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()
    total = sum(row["sum"] for row in inertia)
    digests = {i: sha256(",".join(map(str, c)).encode()).hexdigest() for i, c in enumerate(centroids.tolist())}
    clusters = spark.createDataFrame(
        [(row["cluster"], row["sum"], total, digests[row["cluster"]]) for row in inertia],
        "cluster int, cluster_inertia decimal(38,0), inertia decimal(38,0), centroid_sha256 string",
    )
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", F.col("cluster_inertia").try_cast("long").alias("cluster_inertia"),
        F.col("inertia").try_cast("long").alias("inertia"), "centroid_sha256")
