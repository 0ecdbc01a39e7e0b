"""Small file-system operations on Spark's configured Hadoop file systems (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path`; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with `*` in it."""
    fs, hpattern = _fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hpattern) or []]


def kept_text(spark: SparkSession, path: str, first: Callable[[], str]) -> str:
    """The text kept at `path`; where there is none yet, `first()` gives it and it is kept from then on."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        _, draft = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(first().encode()))
        out.close()
        fs.rename(draft, hpath)
    return spark.read.text(path, wholetext=True).first()[0]
