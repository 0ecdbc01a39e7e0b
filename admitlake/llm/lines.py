"""Removes lines that many documents share, and can take documents back out again.

An exact table counts how often each document has each long line. Lines found in enough
documents are removable; sharded cuckoo filters hold just these, so nearly all lines of a
document are cleared without a look at the exact table, and the few others are looked up
there. Inserting and deleting documents changes counts and filters alike: after a deletion
the index is as if the documents had never been there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.cuckoo import CuckooFilter
from admitlake.llm.tables import checkpointed, read_table, row_and, with_results

LEAST_CHARS = 40
LEAST_DOCS = 5
# Removable lines per filter; with more lines, there are more filters.
SHARD_LINES = 100_000
LEAST_SHARDS = 64
# Lines of one shard are spread over this many tasks, so a line that most documents have is no bottleneck.
SPREAD = 8


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\n\x0b\f\r"))


def _key(trimmed: Column) -> Column:
    """What stands for a line in the index: a digest of it with A-Z in lower case."""
    return F.unhex(F.md5(F.translate(trimmed, ascii_uppercase, ascii_lowercase)))


def _keyed_lines(docs: DataFrame, *others: str) -> DataFrame:
    """One row per line of each document that is long enough to be removed."""
    lines = docs.select("doc_id", *others, F.explode(_lines(F.col("text"))).alias("line"))
    long_lines = lines.where(F.length(_trimmed(F.col("line"))) >= LEAST_CHARS)
    return long_lines.select("doc_id", *others, _key(_trimmed(F.col("line"))).alias("key"))


@dataclass
class LineIndex:
    """`references` (key, doc_id, lines) and `filters` (shard, filter), both checkpointed tables.

    `size` is the number of removable lines, which the filters of all `shards` hold.
    """

    references: DataFrame
    filters: DataFrame
    shards: int = LEAST_SHARDS
    size: int = 0

    @classmethod
    def empty(cls, spark: SparkSession) -> LineIndex:
        return cls(spark.createDataFrame([], "key binary, doc_id long, lines long"), spark.createDataFrame([], "shard int, filter binary"))

    def insert(self, docs: DataFrame) -> LineIndex:
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Takes out documents as they were inserted."""
        return self._changed(docs, -1)

    def removable(self) -> DataFrame:
        """Lines (key) in enough documents, and the largest doc_id that has each."""
        return (
            self.references.groupBy("key")
            .agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last_doc"))
            .where(F.col("docs") >= LEAST_DOCS)
            .select("key", "last_doc")
        )

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        change = _keyed_lines(docs).groupBy("key", "doc_id").agg((sign * F.count(F.lit(1))).alias("lines"))
        references = self.references.unionByName(change).groupBy("key", "doc_id").agg(F.sum("lines").alias("lines"))
        after = LineIndex(checkpointed(references.where(F.col("lines") > 0)), self.filters, self.shards)
        was = self.removable().select("key", F.lit(-1).alias("by"))
        now = after.removable().select("key", F.lit(1).alias("by"))
        moved = checkpointed(was.unionByName(now).groupBy("key").agg(F.sum("by").alias("by")).where(F.col("by") != 0))
        after.size = self.size + (moved.agg(F.sum("by")).first()[0] or 0)
        while after.size > SHARD_LINES * after.shards:
            after.shards *= 2
        if after.shards > self.shards:
            after.filters = checkpointed(_changed_filters(self.filters.limit(0), now, after.shards))
            return after
        changed = checkpointed(_changed_filters(self.filters, moved, self.shards))
        full = changed.where("filter is null").select("shard")
        if full.isEmpty():
            after.filters = changed
        else:
            # A full filter is built anew from the exact table.
            again = _changed_filters(self.filters.limit(0), now, self.shards).join(full, "shard", "left_semi")
            after.filters = checkpointed(changed.where("filter is not null").unionByName(again))
        return after

    def may_hold(self, lines: DataFrame) -> DataFrame:
        """The rows of `lines` (doc_id, key and others) whose key the filters don't rule out."""
        names = lines.columns
        spread = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))
        asked = lines.withColumns({"hash": F.xxhash64("key"), "spread": spread}).withColumn("shard", _shard(F.col("hash"), self.shards))
        copies = self.filters.withColumn("spread", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
        both = asked.unionByName(copies, allowMissingColumns=True)
        together = both.repartition("shard", "spread").sortWithinPartitions("shard", "spread", F.col("filter").isNull())

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, held = None, None
            for batch in batches:
                shards, hashes = batch.column("shard").to_numpy(), batch.column("hash").fill_null(0).to_numpy()
                states = batch.column("filter")
                asked = states.is_null().to_numpy(zero_copy_only=False)
                passed = np.zeros(len(batch), dtype=bool)
                # A run of rows is asked of the filter that stands before it, if that is of its shard.
                begins = np.unique(np.concatenate([[0], np.flatnonzero(~asked), np.flatnonzero(np.diff(shards)) + 1]))
                for a, b in zip(begins, [*begins[1:], len(batch)]):
                    if not asked[a]:
                        shard, held = shards[a], CuckooFilter.from_bytes(states[int(a)].as_py())
                    if held and shards[a] == shard:
                        passed[a:b] = held.contains(hashes[a:b]) & asked[a:b]
                yield batch.filter(pa.array(passed)).select(names)

        return together.mapInArrow(probe, lines.schema)


def _shard(hash_: Column, shards: int) -> Column:
    return F.pmod(F.shiftright(hash_, 20), F.lit(shards)).cast("int")


def _changed_filters(filters: DataFrame, moved: DataFrame, shards: int) -> DataFrame:
    """Filters after lines became removable (`by` 1) or ceased to be (-1); null for a filter that is full."""
    changes = moved.select(_shard(F.xxhash64("key"), shards).alias("shard"), F.xxhash64("key").alias("hash"), "by")

    def change(key: tuple, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        gone, come = (new.loc[new["by"] == by, "hash"].to_numpy(dtype=np.int64) for by in (-1, 1))
        if len(old):
            held = CuckooFilter.from_bytes(old["filter"].iloc[0])
            held.delete(gone)
            data = held.to_bytes() if held.insert(come) else None
        else:
            data = CuckooFilter.build(come).to_bytes()
        return pd.DataFrame({"shard": [key[0]], "filter": [data]})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(change, "shard int, filter binary")


def dedup_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Replaces `text` by its lines that stay; adds `n_lines` (before) and `n_dropped`.

    Lines of 40 characters or more (white space at the ends and A-Z versus a-z apart) that
    at least 5 documents of the index have go, except from the largest doc_id that has
    them. A null or empty text is one empty line; rows without a doc_id count as one
    document that comes before all others. Repeated rows get equal results, an empty table
    stays empty, and input columns of the added names are replaced.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    removable = index.removable()
    found = index.may_hold(_keyed_lines(texts, "text_hash").distinct()).join(removable, "key")
    dropped = (
        found.where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias("from_doc"), F.col("text_hash").alias("from_text"))
        .agg(F.collect_set("key").alias("dropped"))
    )
    packed = row_and(docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"), lines=_lines(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col("from_doc")) & (F.col("text_hash") == F.col("from_text"))
    stays = F.filter("lines", lambda line: (F.length(line) < LEAST_CHARS) | ~F.array_contains("dropped", _key(_trimmed(line))))
    kept = (
        packed.join(dropped, same, "left")
        .withColumn("kept", F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(stays))
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dropped", (F.size("lines") - F.size("kept")).cast("long"))
        .withColumn("text", F.array_join("kept", "\n"))
    )
    return with_results(kept, ["text", "n_lines", "n_dropped"])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many shared ones it loses, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = dedup_lines(docs, LineIndex.empty(spark).insert(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
