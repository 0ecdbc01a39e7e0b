"""Finds the nearest vectors by cosine with collision-counting hashing.

Each of many random projections puts the vectors in a sorted array. Around a query's own value
a window is cut out of every array; vectors near the query fall into most of the windows, others
into fewer. Those that collide often enough are verified by their exact cosine. While too few
near ones are known the windows widen (virtual rehashing); once the k-th best is known, the
windows fit its distance, so that a nearer vector is missed with small probability only.

Every task builds the arrays of the rows that it reads, a batch at a time, and searches them for
all queries of a block, carrying each query's best from batch to batch. Queries go out in blocks
of bounded size, and every vector is searched for every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlake.llm.tables import checkpointed, read_table
from admitlake.llm.vectors import finite_rows

PROJECTIONS = 64
# Half the width of a window in units of the distance searched.
HALF_WINDOW = 1.5
# A vector at just the distance searched collides often enough with at least this probability.
SURE = 0.97
# The first distance searched, and how much further each wider one reaches.
FIRST_DISTANCE, WIDER = 0.15, 2.0
# Queries per block: 25 MB with 64 components.
BLOCK = 100_000
FOUND = "query long, query_id long, vec_id long, score double"


def collisions_needed() -> int:
    """The largest count that a vector at the distance searched reaches with the wanted probability."""
    p = erf(HALF_WINDOW / sqrt(2))
    missed = 0.0
    for count in range(PROJECTIONS + 1):
        missed += comb(PROJECTIONS, count) * p**count * (1 - p) ** (PROJECTIONS - count)
        if missed > 1 - SURE:
            return count
    return PROJECTIONS


NEEDED = collisions_needed()


def projections(size: int) -> np.ndarray:
    """Random directions, orthogonal as far as `size` allows; along each, a difference has the spread of its length."""
    rng = np.random.default_rng(size)
    turned = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-PROJECTIONS // size))]
    return np.hstack(turned)[:, :PROJECTIONS] * sqrt(size)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a power of two each, so that squares of very large or small components stay exact."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1])


def cosines(vectors: np.ndarray, lengths: np.ndarray, query: np.ndarray, length: float) -> np.ndarray:
    # Summed row by row, so that equal vectors get equal scores wherever they are.
    return (vectors * query).sum(axis=1) / (lengths * length)


class Index:
    """Sorted arrays of the projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        order = np.lexsort((ids, *vectors.T))
        same = np.append(False, (vectors[order[1:]] == vectors[order[:-1]]).all(axis=1))
        place = np.arange(len(order))
        # No more than `copies` rows of one vector can be among the best, those of the smallest ids.
        order = order[place - np.maximum.accumulate(np.where(same, 0, place)) < copies]
        self.ids, self.vectors = ids[order], vectors[order]
        self.lengths = np.sqrt(np.square(self.vectors).sum(axis=1))
        along = (self.vectors / self.lengths[:, None] @ projections(vectors.shape[1])).T
        self.order = np.argsort(along, axis=1)
        self.values = np.take_along_axis(along, self.order, axis=1)

    def near(self, along: np.ndarray, distance: float) -> np.ndarray:
        """Places of the vectors that share enough windows of this distance with a query."""
        if distance >= 2:
            return np.arange(len(self.ids))
        half = HALF_WINDOW * distance
        windows = [values.searchsorted((at - half, at + half)) for values, at in zip(self.values, along, strict=True)]
        if sum(high - low for low, high in windows) * 2 <= self.values.size:
            inside = [order[low:high] for order, (low, high) in zip(self.order, windows, strict=True)]
            return np.flatnonzero(np.bincount(np.concatenate(inside), minlength=len(self.ids)) >= NEEDED)
        # Of wide windows it takes less to count what lies outside.
        outside = [part for order, (low, high) in zip(self.order, windows, strict=True) for part in (order[:low], order[high:])]
        return np.flatnonzero(np.bincount(np.concatenate(outside), minlength=len(self.ids)) <= PROJECTIONS - NEEDED)


class Search:
    """The best k vectors so far for each of some queries of one length."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.queries, self.ids, self.vectors, self.k = queries, ids, vectors, k
        self.lengths = np.sqrt(np.square(vectors).sum(axis=1))
        self.along = vectors / self.lengths[:, None] @ projections(vectors.shape[1])
        self.best = [(np.zeros(0, dtype=np.int64), np.zeros(0)) for _ in ids]

    def add(self, index: Index) -> None:
        for q, query_id in enumerate(self.ids):
            ids, scores = self.best[q]
            # Distance on the unit sphere, a little more than that of the k-th best, as ties count.
            distance = sqrt(max(0, 2 - 2 * scores[-1])) + 1e-6 if len(ids) == self.k else FIRST_DISTANCE
            while True:
                at = index.near(self.along[q], distance)
                at = at[index.ids[at] != query_id]
                found = np.append(ids, index.ids[at])
                score = np.append(scores, cosines(index.vectors[at], index.lengths[at], self.vectors[q], self.lengths[q]))
                if len(score) > self.k:
                    high = score >= np.partition(score, -self.k)[-self.k]
                    found, score = found[high], score[high]
                order = np.lexsort((found, -score))[: self.k]
                self.best[q] = found[order], score[order]
                near_enough = len(order) == self.k and sqrt(max(0, 2 - 2 * score[order[-1]])) <= distance
                if near_enough or distance >= 2:
                    break
                distance *= WIDER

    def rows(self) -> pa.RecordBatch:
        counts = [len(ids) for ids, _ in self.best]
        columns = [np.repeat(self.queries, counts), np.repeat(self.ids, counts), *map(np.concatenate, zip(*self.best, strict=True))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "query_id", "vec_id", "score"])


def usable(ids: pa.Array, vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, ids and values of the vectors of one length that have an id and aren't zero."""
    rows, values = finite_rows(vectors, size)
    kept = values.any(axis=1) & ids.is_valid().to_numpy(zero_copy_only=False)[rows]
    return rows[kept], ids.fill_null(0).to_numpy()[rows[kept]], scaled(values[kept])


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest vectors of `table` for each row of `queries`: query_id, `rank` from 1, vec_id, score.

    Both have vec_id and embedding; other columns are ignored. The score is the cosine in double
    precision, ties go to the smaller vec_id, and rows with the query's own vec_id are no
    candidates. Null and zero vectors, those with null or non-finite components and rows without
    an id take no part; vectors are compared with those of their own length. A query with fewer
    than k candidates gets them all, one without any no row, and repeated queries one answer each.
    """
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")]
    vectors = table.select(*columns)
    asked = checkpointed(queries.select(F.monotonically_increasing_id().alias("query"), *columns))
    blocks = -(-asked.count() // BLOCK) or 1
    results = []
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).toArrow().combine_chunks()
        shared = table.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            number, ids, asked_vectors = (shared.value[c].combine_chunks() for c in ("query", "id", "vector"))
            searches = {}
            for size in set(asked_vectors.value_lengths().drop_null().to_pylist()) - {0}:
                rows, own, values = usable(ids, asked_vectors, size)
                if len(rows):
                    searches[size] = Search(number.to_numpy()[rows], own, values, k)
            for batch in batches:
                for size, found in searches.items():
                    _, own, values = usable(batch["id"], batch["vector"], size)
                    if len(own):
                        # One more than k, as the query may be a copy itself.
                        found.add(Index(own, values, k + 1))
            for found in searches.values():
                yield found.rows()

        results.append(checkpointed(vectors.mapInArrow(search, FOUND)) if blocks > 1 else vectors.mapInArrow(search, FOUND))
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    ranked = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every embedding whose id is divisible by 50."""
    table = read_table(spark, folder, "embeddings")
    return nearest_vectors(table, table.where(F.col("vec_id") % 50 == 0))
