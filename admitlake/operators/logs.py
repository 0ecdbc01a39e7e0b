"""Operators over the admission event log: decoding, validation, windows and log health.

The log has Kafka's record layout (key, value, topic, partition, offset, timestamp),
whether it comes from a Kafka topic or from files with the same columns. The same
functions serve batch reads and streaming reads of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlake.functions.codec import decode_records, is_json_object, payload_text
from admitlake.functions.demographics import death_count
from admitlake.functions.states import with_state
from admitlake.functions.text import clean_text, money_or_zero
from admitlake.schemas import CORE_EVENT_COLUMNS, EVENT_COLUMNS

# Speed-layer windows: one minute long, starting every 30 seconds, aligned to the epoch.
WINDOW_SIZE = "60 seconds"
WINDOW_SLIDE = "30 seconds"
WINDOWS_PER_RECORD = 2
# Late data: window state is kept until the watermark passes it.
WATERMARK_DELAY = "2 minutes"
# Log throughput is reported per minute.
THROUGHPUT_SPAN_SECONDS = 60
# A record this far behind the latest time already seen in its partition is late.
LATE_THRESHOLD_SECONDS = 120
# Offsets are grouped into blocks of this many for the running maximum of record time.
OFFSET_BLOCK = 1 << 17
# Backlog levels of a consumer on a partition: yellow from 100, red from 1,000.
LAG_YELLOW = 100
LAG_RED = 1000


def decode_log(log: DataFrame, columns: list[str] = CORE_EVENT_COLUMNS) -> DataFrame:
    """Each record's position and record time with its decoded event fields.

    A null payload or text that is not a JSON object gives all fields null; a field of
    unfitting JSON type is null alone; unknown fields are ignored. Invalid UTF-8 bytes
    are read as U+FFFD.
    """
    keep = ["topic", "partition", "offset", F.col("timestamp").alias("record_time")]
    return decode_records(log, keep, columns)


def is_valid_event() -> Column:
    """Fit for the speed layer: known state, known diagnosis and a non-negative cost (0 passes)."""
    return (
        F.col("uf").isNotNull()
        & F.col("cid_principal").isNotNull()
        & F.col("valor_aih").isNotNull()
        & (F.col("valor_aih") >= 0)
    )


def validate_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(is_valid_event())


def sliding_window(ts: str = "record_time") -> Column:
    """The two epoch-aligned one-minute windows, every 30 seconds, that hold the record time."""
    return F.window(ts, WINDOW_SIZE, WINDOW_SLIDE)


def window_rows(valid: DataFrame) -> DataFrame:
    """Each valid record once per window that holds it, with the window bounds."""
    return valid.select(
        "topic", "partition", "offset",
        sliding_window().alias("w"),
    ).select("topic", "partition", "offset",
             F.col("w.start").alias("janela_inicio"), F.col("w.end").alias("janela_fim"))


def window_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_internacoes"),
        F.sum(death_count("obito")).cast("long").alias("total_obitos"),
        F.sum("valor_aih").cast("double").alias("total_valor"),
    ]


def window_metrics(valid: DataFrame) -> DataFrame:
    """Admissions, deaths and cost per state and sliding window, running partial aggregation."""
    return (
        valid.groupBy("uf", sliding_window().alias("w"))
        .agg(*window_measures())
        .select("uf", F.col("w.start").alias("janela_inicio"), F.col("w.end").alias("janela_fim"),
                "total_internacoes", "total_obitos", "total_valor")
    )


def window_by_diagnosis(valid: DataFrame) -> DataFrame:
    """Admissions per state, sliding window and main diagnosis as written."""
    return (
        valid.groupBy("uf", sliding_window().alias("w"), "cid_principal")
        .agg(F.count(F.lit(1)).alias("internacoes"))
        .select("uf", F.col("w.start").alias("janela_inicio"), F.col("w.end").alias("janela_fim"),
                "cid_principal", "internacoes")
    )


def reject_reason(is_object: Column) -> Column:
    """The first reason a decoded record is rejected, or null when it is accepted."""
    return (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit("parse_error"))
        .when(F.col("uf").isNull(), F.lit("missing_uf"))
        .when(F.col("cid_principal").isNull(), F.lit("missing_cid"))
        .when(F.col("valor_aih").isNull() | (F.col("valor_aih") < 0), F.lit("bad_valor"))
    )


def dead_letters(log: DataFrame) -> DataFrame:
    """Rejected records with their original bytes and the first reason that applies.

    Invalid UTF-8 is a parse error here, even where a reader could replace the bytes.
    """
    is_object = is_json_object(payload_text("value")) & F.is_valid_utf8(F.col("value").cast("string"))
    checked = decode_records(log, ["topic", "partition", "offset", "value"],
                             ["uf", "cid_principal", "valor_aih"],
                             extra=[is_object.alias("_is_object")])
    return (
        checked.withColumn("reason", reject_reason(F.col("_is_object")))
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "value", "reason")
    )


def rebuilt_events(log: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Rejected records with a source row, their state, diagnosis and cost taken anew from it.

    Each comes with its position, original `value`, all event fields, and `recovered`: whether
    it is fit for the speed layer now.
    """
    events = decode_records(log, ["topic", "partition", "offset", "value"], EVENT_COLUMNS)
    rejected = events.where(~F.coalesce(is_valid_event(), F.lit(False)) & F.col("raw_aih").isNotNull())
    codes = rejected.withColumns({"_res": F.col("raw_aih.munic_res"), "_mov": F.col("raw_aih.munic_mov")}).drop("uf")
    rebuilt = with_state(codes, prefixes, "_res", "_mov").withColumns({
        "cid_principal": clean_text(F.col("raw_aih.diag_princ")), "valor_aih": money_or_zero(F.col("raw_aih.val_tot"))})
    return rebuilt.select("topic", "partition", "offset", "value", *EVENT_COLUMNS, is_valid_event().alias("recovered"))


def validation_gap(decoded_with_period: DataFrame) -> DataFrame:
    """Per state and admission month (nulls as values): all records, valid ones, and the rejected rest."""
    return (
        decoded_with_period.groupBy("uf", "ano", "mes")
        .agg(F.count(F.lit(1)).alias("total_records"),
             F.count_if(F.coalesce(is_valid_event(), F.lit(False))).alias("valid_records"))
        .select("uf", "ano", "mes", "total_records", F.col("valid_records").cast("long"),
                (F.col("total_records") - F.col("valid_records")).cast("long").alias("rejected_records"))
    )


def log_throughput(log: DataFrame, span_seconds: int = THROUGHPUT_SPAN_SECONDS) -> DataFrame:
    """Messages and bytes per topic and epoch-aligned minute of record time, and their per-second rates."""
    span = f"{span_seconds} seconds"
    return (
        log.groupBy("topic", F.window("timestamp", span).alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"),
             F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("bytes"))
        .select("topic", F.col("w.start").alias("janela_inicio"), F.col("w.end").alias("janela_fim"),
                "messages", "bytes",
                (F.col("messages") / F.lit(float(span_seconds))).alias("messages_per_s"),
                (F.col("bytes") / F.lit(float(span_seconds))).alias("bytes_per_s"))
    )


def log_end_offsets(log: DataFrame) -> DataFrame:
    """One more than the largest offset of each topic and partition."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))


def lag_level(lag: Column) -> Column:
    return F.when(lag >= LAG_RED, F.lit("red")).when(lag >= LAG_YELLOW, F.lit("yellow")).otherwise(F.lit("green"))


def consumer_lag(log: DataFrame, committed: DataFrame) -> DataFrame:
    """Backlog of each committed consumer position against the log end, with its level.

    The log side is reduced to one row per partition before the join, so only a
    partition-sized table meets the committed offsets.
    """
    ends = log_end_offsets(log)
    lag = F.greatest(F.col("log_end_offset") - F.col("committed_offset"), F.lit(0))
    return (
        committed.join(ends, ["topic", "partition"], "left")
        .withColumn("log_end_offset", F.coalesce(F.col("log_end_offset"), F.lit(0)).cast("long"))
        .select("group_id", "topic", "partition", "committed_offset", "log_end_offset",
                lag.cast("long").alias("lag"), lag_level(lag).alias("level"))
    )


def prior_max_time(log: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Each record with `prior_max`, the latest record time among earlier offsets of its partition.

    A running maximum over a whole partition would run in one task, so offsets are
    cut into blocks: the maxima of earlier blocks come from a small per-block table,
    and only rows of the same block share a window.
    """
    rows = log.select("topic", "partition", "offset", "timestamp").withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block)).cast("long"))
    per_block = rows.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_block_max"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_block.select("topic", "partition", "_block",
                               F.max("_block_max").over(earlier_blocks).alias("_before_block"))
    earlier_rows = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    within = rows.withColumn("_within", F.max("timestamp").over(earlier_rows))
    return (
        within.join(carried, ["topic", "partition", "_block"], "left")
        .withColumn("prior_max", F.greatest("_before_block", "_within"))
        .drop("_block", "_within", "_before_block")
    )


def late_records(log: DataFrame, threshold_seconds: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Records more than the threshold behind the latest record time already seen in their partition."""
    lateness = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (
        prior_max_time(log)
        .withColumn("lateness_s", lateness.cast("double"))
        .where(F.col("lateness_s") > threshold_seconds)
        .select("topic", "partition", "offset", "timestamp", "prior_max", "lateness_s")
    )


def _digest(c: str) -> Column:
    """A content digest of a nullable binary column; null gets its own marker."""
    return F.coalesce(F.sha2(F.col(c), 256), F.lit("null"))


def duplicate_records(log: DataFrame) -> DataFrame:
    """Records repeating an earlier record's key and payload bytes in the same partition.

    Records are matched by SHA-256 digests of key and value (null matching null), so
    the payloads themselves never shuffle. The first offset of each repeated
    content is found by a map-side-combined aggregate and joined back; adaptive
    execution broadcasts these few rows by their measured size, or splits a hot content.
    """
    digested = log.select("topic", "partition", "offset",
                          _digest("key").alias("_kd"), _digest("value").alias("_vd"))
    content = ["topic", "partition", "_kd", "_vd"]
    firsts = (
        digested.groupBy(*content)
        .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    return (
        digested.join(firsts, content, "inner")
        .where(F.col("offset") > F.col("first_offset"))
        .select("topic", "partition", "offset", "first_offset")
    )


def compare_window_totals(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Per state and window in either result: both admission totals and whether all measures agree."""
    key = ["uf", "janela_inicio", "janela_fim"]
    b = batch.select(*key, F.col("total_internacoes").alias("batch_total"),
                     F.col("total_obitos").alias("_bo"), F.col("total_valor").alias("_bv"))
    s = stream.select(*key, F.col("total_internacoes").alias("stream_total"),
                      F.col("total_obitos").alias("_so"), F.col("total_valor").alias("_sv"))
    same_cost = F.abs(F.col("_bv") - F.col("_sv")) <= F.lit(1e-6) * F.greatest(F.abs("_bv"), F.lit(1.0))
    equal = (F.col("batch_total").eqNullSafe(F.col("stream_total")) & F.col("_bo").eqNullSafe(F.col("_so"))
             & F.coalesce(same_cost, F.col("_bv").isNull() & F.col("_sv").isNull()))
    return b.join(s, key, "full_outer").select(*key, "batch_total", "stream_total", equal.alias("equal"))
