"""The admission event log: a Kafka topic, or folder of files with Kafka's record columns.

Records carry `key` (the state, UTF-8), `value` (the event as UTF-8 JSON), `topic`,
`partition`, `offset` and `timestamp`. A file log holds Parquet files of such
records; each appended file plays the part of a produced batch, so a stream over
the folder with `maxFilesPerTrigger` sees the log grow like a topic.

The Kafka paths need the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from admitlake.functions.codec import encode_event
from admitlake.operators.numbering import number_rows
from admitlake.schemas import EVENT_COLUMNS, LOG_SCHEMA
from admitlake.sources.files import kept_text
from admitlake.sources.tables import is_missing_path

DEFAULT_TOPIC = "hosp-admissions"
DEAD_LETTER_TOPIC = "hosp-admissions-dlq"
LOG_PARTITIONS = 3
# Producer settings: all in-sync replicas acknowledge, 3 retries, gzip, 16 KiB batches, 10 ms linger.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.compression.type": "gzip",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "10",
}


@dataclass(frozen=True)
class KafkaLog:
    bootstrap_servers: str
    topic: str = DEFAULT_TOPIC
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class FileLog:
    path: str
    topic: str = DEFAULT_TOPIC


def event_key() -> Column:
    """The key of an event's record: its state."""
    return F.col("uf").cast("binary")


def event_value() -> Column:
    """The value of an event's record: its 22 fields as UTF-8 JSON."""
    return encode_event(EVENT_COLUMNS).cast("binary")


def event_partition(partitions: int = LOG_PARTITIONS) -> Column:
    """The log partition of an event: by state, so equal for equal keys; events without a state spread by content."""
    by_key = F.pmod(F.hash("uf"), F.lit(partitions))
    by_content = F.pmod(F.hash(*EVENT_COLUMNS), F.lit(partitions))
    return F.when(F.col("uf").isNotNull(), by_key).otherwise(by_content).cast("int")


def event_records(events: DataFrame, topic: str = DEFAULT_TOPIC, partitions: int = LOG_PARTITIONS) -> DataFrame:
    """Log records of events: state as key, the 22-field event as JSON value, partition by key."""
    return events.select(
        F.lit(topic).alias("topic"),
        event_partition(partitions).alias("partition"),
        event_key().alias("key"),
        event_value().alias("value"),
    )


def write_kafka(records: DataFrame, target: KafkaLog) -> None:
    """Writes records to a Kafka topic with all-replica acknowledgement, retries and gzip batches."""
    columns = [c for c in ("key", "value", "partition", "headers") if c in records.columns]
    writer = records.select(*columns).write.format("kafka")
    opts = {**KAFKA_PRODUCER_OPTIONS, "kafka.bootstrap.servers": target.bootstrap_servers,
            "topic": target.topic, **target.options}
    writer.options(**opts).save()


def log_end_offsets(spark: SparkSession, target: FileLog) -> DataFrame:
    """The next offset of each partition of a file log (empty when the log has no files yet)."""
    existing = read_file_log(spark, target.path)
    return existing.groupBy("partition").agg((F.max("offset") + 1).alias("_base"))


def write_file_log(events: DataFrame, target: FileLog, order: list[Column], record_time=None) -> DataFrame:
    """Appends events to a file log as one produced batch, with consecutive offsets per partition.

    Offsets follow `order` and continue from each partition's current end; every
    record gets the same record time (now, unless given). Events are encoded once, after
    they are put in order. Returns the written records.
    """
    spark = events.sparkSession
    stamp = F.lit(record_time or datetime.now(timezone.utc)).cast("timestamp")
    numbered = number_rows(events.withColumn("partition", event_partition()), order, out="_pos", group_by=["partition"],
                           keep=["partition", "key", "value"], computed={"key": event_key(), "value": event_value()})
    bases = log_end_offsets(spark, target)
    written = (
        numbered.join(bases, "partition", "left")
        .select(
            "key", "value", F.lit(target.topic).alias("topic"), F.col("partition").cast("int"),
            (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_pos") - 1).cast("long").alias("offset"),
            stamp.alias("timestamp"),
        )
    )
    written.write.mode("append").parquet(target.path)
    return written


def read_file_log(spark: SparkSession, path: str) -> DataFrame:
    """A file log read as a batch; a log with no files reads as empty."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(path)
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def read_log(spark: SparkSession, source: FileLog | KafkaLog) -> DataFrame:
    """All records that the log holds now, read as a batch."""
    if isinstance(source, FileLog):
        return read_file_log(spark, source.path)
    options = {"kafka.bootstrap.servers": source.bootstrap_servers, "subscribe": source.topic, **source.options}
    return spark.read.format("kafka").options(**options).load().select(*LOG_SCHEMA.names)


def read_log_stream(spark: SparkSession, source: FileLog | KafkaLog, starting: str = "earliest",
                    max_per_trigger: int | None = None, glob: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """The log as a stream of records.

    For Kafka, `starting` is `earliest` (backfill; lost offsets tolerated) or `latest`
    (skip history on first start) and `max_per_trigger` caps offsets per trigger. For a
    file log, files are taken in arrival order and `max_per_trigger` caps files per trigger;
    `latest` then needs the query's `checkpoint` folder, beside which the first start's end
    offsets are kept, so that records which arrive while the query is down are not skipped.
    """
    if isinstance(source, KafkaLog):
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", starting)
                  .option("failOnDataLoss", "false"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(int(max_per_trigger)))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in LOG_SCHEMA.fields])
    reader = spark.readStream.schema(LOG_SCHEMA).format("parquet")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_per_trigger)))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.load(source.path).select(*[f.name for f in LOG_SCHEMA.fields])
    if starting == "latest":
        if not checkpoint:
            raise ValueError("starting a file log at its latest record needs the query's checkpoint folder")
        stream = stream.where(after_first_start(spark, source.path, checkpoint))
    return stream


def after_first_start(spark: SparkSession, path: str, checkpoint: str) -> Column:
    """True for records past each partition's end offset at the first start with this checkpoint.

    The end offsets form one row per log partition, so they travel as a literal map.
    """

    def ends() -> str:
        rows = read_file_log(spark, path).groupBy("partition").agg(F.max("offset").alias("end")).collect()
        return json.dumps({row["partition"]: row["end"] for row in rows})

    kept = json.loads(kept_text(spark, f"{checkpoint.rstrip('/')}-start/offsets.json", ends))
    if not kept:
        return F.lit(True)
    end = F.create_map(*[F.lit(int(n)).cast("long") for pair in kept.items() for n in pair])[F.col("partition").cast("long")]
    return end.isNull() | (F.col("offset") > end)
