"""From crawled documents to a sharded training corpus.

Each stage takes the documents that the one before it kept, works on all of them, and writes
what it keeps. Run it with `run(spark, folder)`, where the folder holds the tables
`documents` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.decontamination import remove_leaks
from admitlake.llm.mixing import take_mix
from admitlake.llm.quality import judge_quality
from admitlake.llm.sharding import shard_rows
from admitlake.llm.similar import keep_one_of_each
from admitlake.llm.tables import read_table
from admitlake.runtime import work_dir

SHARDS = 40


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal and similar texts."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark question, with its own or other values."""
    return remove_leaks(docs, read_table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents so that the sources reach their target weights; some come several times."""
    return take_mix(docs, F.struct("doc_id", F.xxhash64("text")))


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffles the corpus into equal shards and gives each document its slot."""
    return shard_rows(docs, SHARDS, [F.col("doc_id"), F.xxhash64("text")])


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents, keeping each stage's result in the shared checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
