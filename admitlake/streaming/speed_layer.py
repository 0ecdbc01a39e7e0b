"""The speed layer: sliding-window measures of the live log, upserted into the speed serving table.

Each trigger decodes the new log records, keeps the valid ones, and updates the
running totals of their (state, window) groups in Spark's state store. Windows
are one minute long every 30 seconds on the log record time; a 2-minute
watermark bounds the state and drops contributions to windows it has closed.
In update mode only the groups that changed are emitted, with running totals,
and `foreachBatch` upserts them by key, idempotently per batch id. Offsets and
window state are kept in the checkpoint, so a restarted query resumes exactly.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from admitlake.operators import logs
from admitlake.operators.rollups import counts_as_map, empty_count_map
from admitlake.plans.batch_layer import FAILED, RUNNING, SPEED_LAYER, SUCCESS, ServingStore, seed
from admitlake.schemas import SPEED_VIEW_KEY, SPEED_VIEW_TTL_SECONDS
from admitlake.sources.files import kept_text
from admitlake.sources.serving import ServingTable, latest_per_key
from admitlake.streaming.reports import MicroBatchReports

TRIGGER_INTERVAL = "1 second"
# Micro-batches between compactions of a serving table, and rows per file that one writes.
COMPACT_EVERY = 100
ROWS_PER_FILE = 1_000_000
# A micro-batch without records would emit nothing here, yet move the late-row limit on, so that
# a stopped and restarted query would drop more than an uninterrupted one.
EMPTY_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
DECODED_FIELDS = ["uf", "cid_principal", "valor_aih", "obito"]
CID_VIEW_KEY = [*SPEED_VIEW_KEY, "cid_principal"]


def versions_before(table: ServingTable, checkpoint: str) -> int:
    """The table's latest version when the query of this checkpoint first started.

    Micro-batches count on from it, so a retried one finds its version committed, while a
    query with a new checkpoint over an existing table never takes old versions for its own.
    """
    name = table.path.rstrip("/").rsplit("/", 1)[-1]
    return int(kept_text(table.spark, f"{checkpoint.rstrip('/')}-start/{name}", lambda: str(table.latest_version())))


def valid_stream(log_stream: DataFrame, report: MicroBatchReports | None = None) -> DataFrame:
    """Decoded, validated records with the 2-minute watermark on the record time (validation first)."""
    decoded = logs.decode_log(log_stream, DECODED_FIELDS)
    if report:
        decoded = report.counting(decoded)
    return logs.validate_events(decoded).withWatermark("record_time", logs.WATERMARK_DELAY)


def speed_windows(log_stream: DataFrame, report: MicroBatchReports | None = None) -> DataFrame:
    """Running admissions, deaths and cost per state and sliding window."""
    return logs.window_metrics(valid_stream(log_stream, report))


def diagnosis_windows(log_stream: DataFrame) -> DataFrame:
    """Running admissions per state, sliding window and main diagnosis."""
    return logs.window_by_diagnosis(valid_stream(log_stream))


def upsert_batch(table: ServingTable, compact_every: int | None = None,
                 ttl_seconds: int | None = SPEED_VIEW_TTL_SECONDS, before: int = 0,
               report: MicroBatchReports | None = None):
    """A `foreachBatch` function upserting each non-empty micro-batch, stamped with its write time.

    With `compact_every`, every that many micro-batches the table is compacted into a
    base version, leaving out rows whose last write is older than `ttl_seconds`.
    `before` is the version that the first micro-batch follows.
    """

    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.persist()
        try:
            # Counting fills the cache in parallel; the few files are then written from it.
            rows = batch_df.count()
            if not rows:
                return
            if report and not table.is_committed(before + batch_id + 1):
                report.before_write(table, batch_df, batch_id)
            now = datetime.now(timezone.utc)
            stamped = batch_df.withColumn("processado_em", F.lit(now))
            table.upsert(stamped, before + batch_id + 1, files=-(-rows // ROWS_PER_FILE))
            if compact_every and (batch_id + 1) % compact_every == 0:
                alive = None
                if ttl_seconds:
                    alive = F.timestamp_add("SECOND", F.lit(int(ttl_seconds)), F.col("processado_em")) > F.lit(now)
                table.compact(alive)
        finally:
            batch_df.unpersist()

    return write


def _start(rows: DataFrame, sink, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    """Starts an update-mode query; the query runs on its own copy of the session settings."""
    writer = rows.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER_INTERVAL)
    if name:
        writer = writer.queryName(name)
    conf = rows.sparkSession.conf
    previous = conf.get(EMPTY_BATCHES_SETTING)
    conf.set(EMPTY_BATCHES_SETTING, "false")
    try:
        return writer.start()
    finally:
        conf.set(EMPTY_BATCHES_SETTING, previous)


def start_speed_layer(log_stream: DataFrame, store: ServingStore, checkpoint: str,
                      available_now: bool = False, name: str | None = None,
                      compact_every: int | None = COMPACT_EVERY,
                      report: MicroBatchReports | None = None) -> StreamingQuery:
    """Starts the speed layer on a log stream, upserting `speed_view` every trigger.

    `report` gets a report of each micro-batch; give every query a new one.
    """
    if report:
        store.spark.streams.addListener(report)
    sink = upsert_batch(store.speed_view, compact_every, before=versions_before(store.speed_view, checkpoint), report=report)
    query = _start(speed_windows(log_stream, report), sink, checkpoint, available_now, name)
    if report:
        report.query = query
    return query


def cid_table(store: ServingStore) -> ServingTable:
    """The per-diagnosis grain of the speed view, keyed by state, window and diagnosis."""
    schema = T.StructType([
        T.StructField("uf", T.StringType()), T.StructField("janela_inicio", T.TimestampType()),
        T.StructField("janela_fim", T.TimestampType()), T.StructField("cid_principal", T.StringType()),
        T.StructField("internacoes", T.LongType()), T.StructField("processado_em", T.TimestampType()),
    ])
    return ServingTable(store.spark, f"{store.root.rstrip('/')}/speed_view_cid", schema, CID_VIEW_KEY)


def start_diagnosis_stream(log_stream: DataFrame, store: ServingStore, checkpoint: str,
                           available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Streams per-diagnosis window counts into their own keyed table.

    Two chained aggregations are not allowed in update mode, so the finer grain is
    stored and folded into the speed view's diagnosis map when read.
    """
    table = cid_table(store)
    sink = upsert_batch(table, COMPACT_EVERY, before=versions_before(table, checkpoint))
    return _start(diagnosis_windows(log_stream), sink, checkpoint, available_now, name)


def speed_view_with_diagnoses(store: ServingStore) -> DataFrame:
    """The speed view as it stands, with `internacoes_por_cid` folded from the per-diagnosis grain."""
    cid_rows = cid_table(store).current()
    folded = counts_as_map(cid_rows, SPEED_VIEW_KEY, "cid_principal", "internacoes", "internacoes_por_cid")
    return (store.speed_view.current()
            .join(folded, SPEED_VIEW_KEY, "left")
            .withColumn("internacoes_por_cid", F.coalesce("internacoes_por_cid", empty_count_map())))


def control_version(batch_id: int, step: int) -> int:
    """Versions of one micro-batch's control writes: 1 running, 2 failed, 3 succeeded."""
    return 3 * int(batch_id) + step


def consumed_before(control: ServingTable, layer: str, batch_id: int, before: int = 0) -> int:
    """Records consumed before micro-batch `batch_id`, from the previous batch's committed row.

    Normally one small version is read; only after a gap (a failed or first batch) is
    the latest row of the whole table used.
    """
    previous = before + control_version(batch_id - 1, 3)
    if batch_id > 0 and control.is_committed(previous):
        rows = control.writes_of([previous])
    else:
        rows = latest_per_key(control.writes().where(F.col("v") < before + control_version(batch_id, 1)),
                              control.key, control.columns, F.col("v"))
    row = rows.where(F.col("tipo_processamento") == layer).select("offset_kafka").first()
    return (row["offset_kafka"] or 0) if row else 0


def track_consumption(control: ServingTable, layer: str = SPEED_LAYER, before: int = 0):
    """A `foreachBatch` function recording the records consumed in the control table's row for `layer`.

    Each micro-batch marks the row running, counts its records (malformed ones
    included) and adds them to `offset_kafka`; it ends as succeeded, or failed if the
    batch raised. Writes are versioned by batch, so a retried batch counts once.
    """
    spark = control.spark

    def row(status: str, consumed: int | None, details: str) -> DataFrame:
        values = [(layer, datetime.now(timezone.utc), status, details)]
        schema = "tipo_processamento string, ultima_execucao timestamp, status string, detalhes string"
        df = spark.createDataFrame(values, schema)
        if consumed is not None:
            df = df.withColumn("offset_kafka", F.lit(int(consumed)).cast("long"))
        return df

    def write(batch_df: DataFrame, batch_id: int) -> None:
        control.upsert(row(RUNNING, None, f"micro-batch {batch_id} em andamento"), before + control_version(batch_id, 1))
        try:
            consumed = batch_df.count()
            prior = consumed_before(control, layer, batch_id, before)
            total = prior + consumed
            details = f"micro-batch {batch_id}: {consumed} registros consumidos"
            control.upsert(row(SUCCESS, total, details), before + control_version(batch_id, 3))
            if (batch_id + 1) % COMPACT_EVERY == 0:
                control.compact()
        except Exception:
            control.upsert(row(FAILED, None, f"micro-batch {batch_id} falhou"), before + control_version(batch_id, 2))
            raise

    return write


def start_consumption_tracker(log_stream: DataFrame, store: ServingStore, checkpoint: str,
                              available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Starts a query recording the speed layer's consumption of the log in the control table."""
    control = store.speed_control
    # A row loaded from elsewhere is where the count goes on from.
    seed(control, store.run_control.current().where(F.col("tipo_processamento") == SPEED_LAYER))
    before = versions_before(control, checkpoint)
    writer = (log_stream.select("offset").writeStream.outputMode("append")
              .foreachBatch(track_consumption(control, before=before))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER_INTERVAL)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_consumed(queries: list[StreamingQuery]) -> None:
    """Waits for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
