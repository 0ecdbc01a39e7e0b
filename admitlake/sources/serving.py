"""Keyed serving tables on files, where a write replaces the rows with the same key.

Every write is a new folder of Parquet files with a version number (a batch run or a
micro-batch), and readers take the latest version of each key. A write counts once Spark has
finished it, so a failed one is never read, and one that is tried again after it succeeded
changes nothing. An ordinary job (`compact`) writes the current rows as one whole table, from
which later reads start; older folders are then no longer read and can be removed.

Rows lie in key order and in small pages, so a read of a few keys skips the rest of a file.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitlake.sources.files import find, list_names

VERSION = "v"
WHOLE = "whole"
# Versions per folder, which bounds what a read has to list.
BLOCK = 100
# Rows per page of a file: what a lookup reads at least.
PAGE_ROWS = 100


@dataclass
class ServingTable:
    spark: SparkSession
    path: str
    schema: T.StructType
    key: list[str]

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    def _finished(self, block: object, version: object = "*") -> dict[int, str]:
        """Versions in a block that were written to the end, each with the folder of its last write."""
        done = sorted(find(self.spark, f"{self.path}/block={block}/{VERSION}={version}/try=*/_SUCCESS"))
        folders = [path.rsplit("/", 1)[0] for path in done]
        return {int(folder.split(f"/{VERSION}=")[-1].split("/")[0]): folder for folder in folders}

    def is_committed(self, version: int) -> bool:
        return bool(self._finished(version // BLOCK, version))

    def _updates(self) -> dict[int, str]:
        """The versions written after the latest whole table."""
        base = self.latest_base()
        blocks = [name.split("=")[1] for name in list_names(self.spark, self.path) if name.startswith("block=")]
        recent = [b for b in blocks if b != WHOLE and (base is None or int(b) >= base // BLOCK)]
        found = {v: folder for b in recent for v, folder in self._finished(b).items()}
        return {v: found[v] for v in sorted(found) if base is None or v > base}

    def committed_versions(self) -> list[int]:
        """The versions that a read needs besides the latest whole table."""
        return list(self._updates())

    def latest_base(self) -> int | None:
        """The version up to which the latest whole table goes."""
        return max(self._finished(WHOLE), default=None)

    def latest_version(self) -> int:
        """The largest committed version; 0 for a table without any."""
        return max([*self._updates(), self.latest_base() or 0])

    def _read(self, folders: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).select(*schema.names)

    def writes_of(self, versions: list[int]) -> DataFrame:
        """The rows written by the given committed versions only."""
        return self._read([folder for v in versions for folder in self._finished(v // BLOCK, v).values()])

    def writes(self) -> DataFrame:
        """The rows that a read needs, with their versions: the latest whole table and the writes after it."""
        base = self.latest_base()
        whole = [] if base is None else [self._finished(WHOLE, base)[base]]
        return self._read([*whole, *self._updates().values()])

    def current(self, order: Column | None = None) -> DataFrame:
        """One row per key: the committed write with the latest version (or the largest `order`)."""
        return latest_per_key(self.writes(), self.key, self.columns, order if order is not None else F.col(VERSION))

    def _write(self, rows: DataFrame, block: object, version: int, files: int | None) -> None:
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        # The time puts a second write of a version after the first.
        attempt = f"try={time.time_ns():020d}-{uuid.uuid4().hex}"
        (typed.coalesce(files) if files else typed.repartitionByRange(*self.key)).sortWithinPartitions(*self.key).write.option(
            "parquet.page.row.count.limit", PAGE_ROWS).parquet(f"{self.path}/block={block}/{VERSION}={version}/{attempt}")

    def upsert(self, rows: DataFrame, version: int, files: int | None = None) -> bool:
        """Writes `rows` as `version`; returns False when that version was already committed.

        Columns of the table missing from `rows` are carried over from the current row
        of the same key (null for new keys), so a partial update leaves them as they were.
        `files` caps the number of files written, for small writes such as micro-batches.
        """
        if self.is_committed(version):
            return False
        base = self.latest_base()
        if base is not None and version <= base:
            raise ValueError(f"{self.path}: version {version} is not after the latest whole table {base}")
        missing = [c for c in self.columns if c not in rows.columns]
        if missing:
            earlier = self.writes().where(F.col(VERSION) < version)
            before = latest_per_key(earlier, self.key, self.columns, F.col(VERSION)).select(*self.key, *missing)
            same = reduce(Column.__and__, [rows[k].eqNullSafe(before[k]) for k in self.key])
            rows = rows.join(before, same, "left").select(*[rows[c] for c in rows.columns], *missing)
        self._write(rows, version // BLOCK, version, files)
        return True

    def replace(self, rows: DataFrame, version: int) -> None:
        """Writes `rows` as the whole table up to `version`; later versions add to it."""
        self._write(rows, WHOLE, version, None)

    def compact(self, keep: Column | None = None) -> int | None:
        """Writes the current rows as a whole table up to the latest version, which is returned.

        `keep` is an optional condition on the rows to carry over (for example an expiry
        test). Returns None when nothing was written since the last whole table.
        """
        versions = self.committed_versions()
        if versions:
            rows = latest_per_key(self.writes().where(F.col(VERSION) <= versions[-1]), self.key, self.columns, F.col(VERSION))
            self.replace(rows if keep is None else rows.where(keep), versions[-1])
        return versions[-1] if versions else None


def latest_per_key(writes: DataFrame, key: list[str], columns: list[str], order: Column) -> DataFrame:
    """Per key, the values of the write with the largest `order` (nulls in keys are values)."""
    values = [c for c in columns if c not in key]
    picked = writes.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in values]), order).alias("_row"))
    return picked.select(*key, *[F.col("_row").getField(c).alias(c) for c in values])


def expire(current: DataFrame, written_at: str, as_of, ttl_seconds: int) -> DataFrame:
    """Rows still alive at `as_of`: written less than `ttl_seconds` before it."""
    deadline = F.timestamp_add("SECOND", F.lit(int(ttl_seconds)), F.col(written_at))
    return current.where(deadline > F.lit(as_of))
