"""The batch layer: a full recompute of the monthly measures, upserted into the serving tables.

One run reads the whole master dataset with the fixed event schema, groups it by
state and admission month, and upserts:

* `batch_view`: the keyed groups with `processado_em` and `versao_batch`;
* `merged_view`: the same measures marked `fonte = 'batch'`, in place of the months and log
  records that the run covers (see `merged`);
* `controle_processamento`: the `batch` row, with status, time and counts.

Groups whose state, year or month is null cannot be keyed; they are set aside and
counted in the run report. A missing or empty master dataset writes nothing.
Because every write is an upsert, running again on the same input changes nothing
but the run times.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitlake.operators import rollups
from admitlake.plans import merged
from admitlake.plans.incremental import incremental_rollup, partials_table
from admitlake.schemas import (
    BATCH_VIEW_KEY,
    BATCH_VIEW_SCHEMA,
    MERGED_PARTS_KEY,
    MERGED_PARTS_SCHEMA,
    MONTHLY_METRICS,
    RUN_CONTROL_KEY,
    RUN_CONTROL_SCHEMA,
    SPEED_VIEW_KEY,
    SPEED_VIEW_SCHEMA,
)
from admitlake.sources.eventlog import FileLog, KafkaLog
from admitlake.sources.master import scan_master
from admitlake.sources.serving import ServingTable

log = logging.getLogger(__name__)

BATCH_VERSION = 1
BATCH_LAYER = "batch"
SPEED_LAYER = "speed"
SUCCESS = "sucesso"
RUNNING = "em_andamento"
FAILED = "erro"
WAITING = "aguardando"
# A serving table with more committed versions than this is compacted after a run.
COMPACT_AFTER_VERSIONS = 100
# Run report written into the control table: records read and groups produced.
RUN_DETAILS = "Processados {records} registros, {groups} agregações geradas"


@dataclass
class ServingStore:
    """The serving tables of one deployment, each a keyed folder under `root`."""

    spark: SparkSession
    root: str

    def _table(self, name, schema, key) -> ServingTable:
        return ServingTable(self.spark, f"{self.root.rstrip('/')}/{name}", schema, key)

    @property
    def batch_view(self) -> ServingTable:
        return self._table("batch_view", BATCH_VIEW_SCHEMA, BATCH_VIEW_KEY)

    @property
    def speed_view(self) -> ServingTable:
        """Window measures; the diagnosis map is kept at its own grain and folded in on read."""
        stored = T.StructType([f for f in SPEED_VIEW_SCHEMA.fields if f.name != "internacoes_por_cid"])
        return self._table("speed_view", stored, SPEED_VIEW_KEY)

    @property
    def merged_parts(self) -> ServingTable:
        """The sums that `merged.merged_view` adds up."""
        return self._table("merged_view", MERGED_PARTS_SCHEMA, MERGED_PARTS_KEY)

    @property
    def batch_parts(self) -> ServingTable:
        """The months of each batch run and what it covers of the log, for the merged view to take over."""
        return self._table("merged_view_batch", MERGED_PARTS_SCHEMA, MERGED_PARTS_KEY)

    @property
    def run_control(self) -> ServingTable:
        """The batch layer's control rows, and those loaded from elsewhere."""
        return self._table("controle_processamento", RUN_CONTROL_SCHEMA, RUN_CONTROL_KEY)

    @property
    def speed_control(self) -> ServingTable:
        """The speed layer's control row; its versions count micro-batches, the batch layer's are run times."""
        return self._table("controle_processamento_speed", RUN_CONTROL_SCHEMA, RUN_CONTROL_KEY)

    def control_rows(self) -> DataFrame:
        """The control row of every layer; the speed layer's own row replaces a loaded one."""
        speed = self.speed_control.current()
        others = self.run_control.current().join(speed.select(*RUN_CONTROL_KEY), RUN_CONTROL_KEY, "left_anti")
        return others.unionByName(speed)


@dataclass
class BatchRunReport:
    records_read: int
    groups: int
    null_key_groups: int
    run_time: datetime


def run_version(run_time: datetime) -> int:
    """A version number that grows with the run time (microseconds since the epoch)."""
    return int(run_time.timestamp() * 1_000_000)


def batch_view_rows(keyed_rollup: DataFrame, run_time: datetime, version: int = BATCH_VERSION) -> DataFrame:
    """Serving rows of the monthly rollup: the measures with the run time and batch version."""
    return keyed_rollup.withColumn("processado_em", F.lit(run_time)).withColumn(
        "versao_batch", F.lit(int(version)))


def merged_from_batch(batch_view: DataFrame, written_at) -> DataFrame:
    """Merged-view rows copied from monthly serving rows, marked as coming from the batch layer."""
    return batch_view.select(
        *BATCH_VIEW_KEY, F.lit("batch").alias("fonte"), *MONTHLY_METRICS,
        F.lit(written_at).cast("timestamp").alias("atualizado_em"),
    )


def batch_control_row(spark: SparkSession, records: int, groups: int, run_time: datetime) -> DataFrame:
    """The `batch` control row of a successful run; its log offset is left as it was."""
    details = RUN_DETAILS.format(records=records, groups=groups)
    return spark.createDataFrame(
        [(BATCH_LAYER, run_time, SUCCESS, details)],
        "tipo_processamento string, ultima_execucao timestamp, status string, detalhes string",
    )


def run_batch_layer(
    spark: SparkSession,
    master_path: str | list[str],
    store: ServingStore,
    master_format: str = "parquet",
    run_time: datetime | None = None,
    with_breakdowns: bool = False,
    incremental: bool = False,
    log_source: FileLog | KafkaLog | None = None,
    covered: DataFrame | None = None,
) -> BatchRunReport | None:
    """Recomputes the monthly measures from the whole master dataset and upserts the serving tables.

    With `incremental`, the master dataset must be partitioned by archive date; the
    measures are then kept as per-day partials in the store and only the days that
    can still change are read (breakdowns are not kept incrementally). Where a stream
    keeps the merged view current, `log_source` is its log and `covered` has topic,
    partition and committed_offset, up to which the master dataset holds it. Returns the
    run report, or None when the master dataset is missing or empty (nothing is
    written then and the control table is untouched).
    """
    if incremental and with_breakdowns:
        raise ValueError("breakdowns are not kept incrementally")
    run_time = run_time or datetime.now(timezone.utc)
    version = run_version(run_time)
    master = scan_master(spark, master_path, master_format)
    if master.isEmpty():
        log.warning("master dataset %s is missing or empty; nothing written", master_path)
        return None
    # One scan of the master dataset: the grouped result (one row per group, or per
    # group and breakdown value) is checkpointed and every write below reads it.
    if incremental:
        table = partials_table(spark, f"{store.root.rstrip('/')}/monthly_partials")
        rollup = incremental_rollup(spark, master_path, table, version, master_format)
    elif with_breakdowns:
        rollup = rollups.breakdowns_from_sets(rollups.monthly_grouping_sets(master).checkpoint(eager=True))
    else:
        rollup = rollups.monthly_rollup(master)
    # Counted while the rows are computed, without a job of its own.
    counts = Observation()
    rollup = rollup.observe(
        counts,
        F.coalesce(F.sum("total_internacoes"), F.lit(0)).alias("records"),
        F.count(F.lit(1)).alias("groups"),
        F.count_if(~rollups.has_full_key()).alias("null_groups"),
    ).checkpoint(eager=True)
    found = counts.get
    report = BatchRunReport(int(found["records"]), int(found["groups"]), int(found["null_groups"]), run_time)
    keyed = rollups.keyed_groups(rollup)
    if report.null_key_groups:
        log.warning("%d monthly groups have a null state, year or month and were set aside",
                    report.null_key_groups)
    rows = batch_view_rows(keyed, run_time)
    store.batch_view.upsert(rows, version)
    store.batch_parts.replace(merged.stamped(merged.batch_parts(rollup, covered)), version)
    # While the stream is behind this run, it takes the run over itself when it gets there.
    merged.take_over(store.merged_parts, store.batch_parts, log_source)
    store.run_control.upsert(batch_control_row(spark, report.records_read, report.groups, run_time), version)
    for table in (store.batch_view, store.run_control):
        if len(table.committed_versions()) > COMPACT_AFTER_VERSIONS:
            table.compact()
    return report


def seed(table: ServingTable, rows: DataFrame) -> None:
    """Loads existing serving rows as the first version of a table that has none."""
    if table.latest_base() is None:
        table.upsert(rows, 0)
