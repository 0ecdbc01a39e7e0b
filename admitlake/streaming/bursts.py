"""Bursts of admissions with the same diagnosis in one state, as they may mark an outbreak.

Copies that the producer sent again count once, and a burst ends after five minutes without an
admission. Both are remembered for as long as late records are waited for, so the state stays
bounded however long the log grows, and it is in the checkpoint, so a restart goes on with the
bursts that are running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admitlake.functions.codec import decode_records
from admitlake.functions.demographics import death_count
from admitlake.operators.logs import is_valid_event

PAUSE = "5 minutes"
LATE = "30 minutes"
LEAST_ADMISSIONS = 3


def admission_bursts(log: DataFrame) -> DataFrame:
    """Runs of three or more admissions of one state and diagnosis category, each within 5 minutes of the last.

    `log` is a stream; a burst comes out once it can't go on any more. Of records with the same
    key and value in a log partition, the first one read counts.
    """
    same = F.sha2(F.concat_ws(" ", F.coalesce(F.hex("key"), F.lit("-")), F.sha2("value", 256)), 256).alias("content")
    # Every record moves time on, also a rejected one.
    timed = log.withWatermark("timestamp", LATE)
    events = decode_records(timed, ["topic", "partition", "timestamp", same], ["uf", "cid_principal", "valor_aih", "obito"]).where(is_valid_event())
    counted = events.dropDuplicatesWithinWatermark(["topic", "partition", "content"])
    bursts = counted.groupBy("uf", F.left("cid_principal", F.lit(3)).alias("cid"), F.session_window("timestamp", PAUSE)).agg(
        F.min("timestamp").alias("inicio"), F.max("timestamp").alias("fim"), F.count(F.lit(1)).alias("internacoes"),
        F.sum(death_count("obito")).alias("obitos"))
    return bursts.where(F.col("internacoes") >= LEAST_ADMISSIONS).drop("session_window")


def start_burst_alerts(log_stream: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Starts writing each burst, once it is over, to a folder of Parquet files."""
    writer = admission_bursts(log_stream).writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
