"""Helpers that the text operators share: reading a table, adding columns, cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.runtime import checkpoint_dir

# A word is a run of characters other than these six; matches `words.WHITE_SPACE`.
WORD = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_and(df: DataFrame, **columns: Column) -> DataFrame:
    """The whole input row as one struct `row`, beside new columns, so that no names can clash."""
    return df.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in columns.items()])


def with_results(df: DataFrame, names: list[str]) -> DataFrame:
    """Unpacks `row` again and adds the named columns; they replace input columns of the same name."""
    taken = {n.lower() for n in names}
    kept = [F.col("row").getField(f).alias(f) for f in df.schema["row"].dataType.names if f.lower() not in taken]
    return df.select(*kept, *names)


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the cluster's shared checkpoint folder.

    The shuffle files that led to it go at once, not when the session happens to collect its garbage.
    """
    checkpoint_dir(df.sparkSession)
    conf = df.sparkSession.conf
    previous = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # A frame takes the setting of the time when it is made.
        return df.select("*").checkpoint(eager=True)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous)


def text_key(text: str = "text") -> Column:
    """16 bytes that stand for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """A checkpointed table marked for broadcast if it has at most `max_rows` rows.

    Beyond that it is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
