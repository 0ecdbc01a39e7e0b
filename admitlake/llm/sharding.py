"""Reproducible global shuffle into equal shards.

Every row gets a global row number in a fixed order of its content. A keyed Feistel
permutation of 0..n-1 turns that number into a position in the shuffled corpus, from which
shard (`position % shards`) and slot (`position // shards`) follow. Shard sizes differ by at
most one row, slots have no gaps, and the place of any row number can be computed (or, with
the inverse permutation, looked up) without touching the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.tables import read_table, row_and, with_results
from admitlake.operators.numbering import number_rows

ROUNDS = 6


def _round_value(x: np.ndarray, key: int) -> np.ndarray:
    """A keyed pseudo-random value of each number."""
    x = (x.astype(np.uint64) + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) >> np.uint64(2)


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """A seeded permutation of 0..n-1 applied to `numbers` (or undone).

    The Feistel network works on a grid of a x b cells, the smallest near-square one that
    holds n. Numbers that land in a cell past n walk on along their cycle until they are
    inside again, which keeps the map one-to-one on 0..n-1.
    """
    a = max(1, int(np.ceil(np.sqrt(n))))
    b = max(1, -(-n // a))
    keys = [int(k) for k in np.random.default_rng(seed).integers(0, 2**62, ROUNDS)]
    sign = -1 if inverse else 1

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x // b, x % b
        for i in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if i % 2:
                right = (right + sign * (_round_value(left, keys[i]) % np.uint64(b)).astype(np.int64)) % b
            else:
                left = (left + sign * (_round_value(right, keys[i]) % np.uint64(a)).astype(np.int64)) % a
        return left * b + right

    out = once(np.asarray(numbers, dtype=np.int64))
    while len(outside := np.flatnonzero(out >= n)):
        out[outside] = once(out[outside])
    return out


def shard_rows(df: DataFrame, shards: int, order: list[Column], seed: int = 0) -> DataFrame:
    """Adds `shard` (INT, 0 to shards - 1) and `slot` (BIGINT, gap-free from 0 in each shard).

    `order` fixes the row numbers; rows equal in all of it are interchangeable. Null values
    sort first, an empty table stays empty, and input columns named shard or slot are replaced.
    """
    keys = {f"key{i}": column for i, column in enumerate(order)}
    numbered = number_rows(row_and(df, **keys), [F.col(k).asc_nulls_first() for k in keys], out="number")
    n = numbered.count()

    @F.pandas_udf("long")
    def shuffled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permute(numbers.to_numpy() - 1, n, seed))

    placed = numbered.select("row", shuffled("number").alias("position")).select(
        "row",
        (F.col("position") % shards).cast("int").alias("shard"),
        F.floor(F.col("position") / shards).cast("long").alias("slot"),
    )
    return with_results(placed, ["shard", "slot"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a shuffled corpus of 40 shards with equal row counts."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = shard_rows(docs, 40, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], seed=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
