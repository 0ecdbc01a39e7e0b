"""Batch-layer runs and bounded reads of the serving tables.

The query functions here build a serving store in a new folder under the session's
shared checkpoint folder, load the given serving-table state into it, run the job,
and return the resulting table.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitlake.operators import logs, rollups
from admitlake.plans import batch_layer, merged
from admitlake.plans.batch_layer import ServingStore, run_batch_layer, seed
from admitlake.runtime import work_dir
from admitlake.schemas import BATCH_VIEW_KEY, MONTHLY_METRICS, SPEED_VIEW_KEY, SPEED_VIEW_SCHEMA, SPEED_VIEW_TTL_SECONDS
from admitlake.sources.serving import ServingTable, expire, latest_per_key
from admitlake.sources.tables import read_table

BATCH_VIEW_TABLE = "batch_view_current"
SPEED_WRITES_TABLE = "speed_view_writes"
RUN_CONTROL_TABLE = "run_control"
MASTER_TABLE = "master_events"
LOG_TABLE = "event_log"

# Read limits of the table preview: 50 rows by default, never more than 500.
DEFAULT_LIMIT = 50
MAX_LIMIT = 500
# Parameters of the example reads.
EXPIRY_AS_OF = datetime(2026, 3, 2, 8, 0, 0, tzinfo=timezone.utc)
LOOKUP_STATE = "SP"
LOOKUP_YEAR = 2024
LOOKUP_MONTHS = 12
LOOKUP_WINDOWS = 20
EXAMPLE_SELECT = ("SELECT uf, ano, mes, total_internacoes, total_obitos, total_valor FROM batch_view "
                  "WHERE uf = 'SP' ORDER BY ano DESC, mes DESC")

# The tables that can be previewed, each with its key order (a minus sign: descending).
PREVIEW_ORDER = {
    "batch_view": ["uf", "ano", "-mes"],
    "merged_view": ["uf", "ano", "-mes"],
    "speed_view": ["uf", "-janela_inicio", "-janela_fim"],
    "controle_processamento": ["tipo_processamento"],
}
PREVIEW_COLUMNS = ["tabela", "pos", "uf", "ano", "mes", "fonte", "janela_inicio", "janela_fim", *MONTHLY_METRICS,
                   "processado_em", "versao_batch", "tipo_processamento", "ultima_execucao", "offset_kafka",
                   "status", "detalhes"]

BATCH_VIEW_COLUMNS = ["uf", "ano", "mes", *MONTHLY_METRICS, "processado_em", "versao_batch"]
SPEED_VIEW_COLUMNS = ["uf", "janela_inicio", "janela_fim", "total_internacoes", "total_obitos",
                      "total_valor", "processado_em", "batch_id"]
# A speed serving table that remembers the micro-batch of each row and how many writes it stands for.
COMPACTED_SCHEMA = T.StructType([*SPEED_VIEW_SCHEMA.fields, T.StructField("batch_id", T.LongType()),
                                 T.StructField("rows_before", T.LongType())])


def clamp_limit(limit: int, cap: int = MAX_LIMIT) -> int:
    """A read limit clamped to 1..cap."""
    return max(1, min(int(limit), cap))


def new_store(spark: SparkSession, data_dir: str, seed_batch: bool = True) -> ServingStore:
    """A serving store in a fresh folder, holding the given monthly view and control table."""
    store = ServingStore(spark, work_dir(spark, "serving"))
    if seed_batch:
        seed(store.batch_view, read_table(spark, data_dir, BATCH_VIEW_TABLE))
    seed(store.run_control, read_table(spark, data_dir, RUN_CONTROL_TABLE))
    return store


def _master_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/{MASTER_TABLE}.parquet"


def batch_layer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly serving table after one batch-layer run over the master dataset."""
    store = new_store(spark, data_dir)
    run_batch_layer(spark, _master_path(data_dir), store)
    return store.batch_view.current().select(*BATCH_VIEW_COLUMNS)


def batch_layer_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly serving table after two batch-layer runs on unchanged input."""
    store = new_store(spark, data_dir)
    run_batch_layer(spark, _master_path(data_dir), store)
    run_batch_layer(spark, _master_path(data_dir), store)
    return store.batch_view.current().select(*BATCH_VIEW_COLUMNS)


def run_control_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run control table after a batch run records its time, status and counts."""
    store = new_store(spark, data_dir)
    run_batch_layer(spark, _master_path(data_dir), store)
    return store.run_control.current()


def merged_view_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged view after a batch run: every keyed monthly group marked as coming from the batch layer."""
    store = new_store(spark, data_dir)
    run_batch_layer(spark, _master_path(data_dir), store)
    return merged.merged_view(store.merged_parts)


def batch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One batch run's report: records read, groups produced and groups set aside for a null key."""
    store = new_store(spark, data_dir)
    report = run_batch_layer(spark, _master_path(data_dir), store)
    rows = [] if report is None else [(report.run_time, report.records_read, report.groups, report.null_key_groups)]
    schema = "run_time timestamp, records_read bigint, groups bigint, null_key_groups bigint"
    return spark.createDataFrame(rows, schema)


def batch_view_with_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly serving rows with the age-band and diagnosis breakdowns filled in."""
    store = new_store(spark, data_dir, seed_batch=False)
    run_batch_layer(spark, _master_path(data_dir), store, with_breakdowns=True)
    return store.batch_view.current()


def merged_from_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly serving table copied into the merged view, marked as coming from the batch layer."""
    current = read_table(spark, data_dir, BATCH_VIEW_TABLE)
    return batch_layer.merged_from_batch(current, datetime.now(timezone.utc))


def merged_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows plus monthly totals of the log events after the last batch run, marked by origin.

    The cutoff is the latest `processado_em` of the monthly table; log records after
    it are decoded, validated and rolled up by admission month (null keys dropped).
    """
    current = read_table(spark, data_dir, BATCH_VIEW_TABLE)
    cutoff = current.agg(F.max("processado_em")).first()[0]
    batch_rows = current.select(*BATCH_VIEW_KEY, F.lit("batch").alias("fonte"), *MONTHLY_METRICS)
    log_rows = read_table(spark, data_dir, LOG_TABLE)
    if cutoff is not None:
        log_rows = log_rows.where(F.col("timestamp") > F.lit(cutoff))
    needed = ["uf", "cid_principal", "valor_aih", "obito", "dias_permanencia", "data_internacao"]
    recent = logs.validate_events(logs.decode_log(log_rows, needed))
    speed_rows = rollups.keyed_groups(rollups.monthly_rollup(recent)).select(
        *BATCH_VIEW_KEY, F.lit("speed").alias("fonte"), *MONTHLY_METRICS)
    return batch_rows.unionByName(speed_rows)


def speed_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SPEED_WRITES_TABLE)


def speed_view_latest(writes: DataFrame) -> DataFrame:
    """The speed serving table as it stands: per key, the write with the latest time, then batch."""
    order = F.struct(F.col("processado_em"), F.col("batch_id"))
    return latest_per_key(writes, SPEED_VIEW_KEY, SPEED_VIEW_COLUMNS, order)


def speed_view_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding-window serving table compacted to its latest write per state and window."""
    return speed_view_latest(speed_writes(spark, data_dir))


def microbatch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The speed serving table after applying every micro-batch in batch order as keyed upserts.

    Applying batches in ascending order leaves, per key, the write of the largest batch
    id; a repeated batch or row changes nothing. That end state is computed in one
    aggregate instead of one job per batch.
    """
    return latest_per_key(speed_writes(spark, data_dir), SPEED_VIEW_KEY, SPEED_VIEW_COLUMNS, F.col("batch_id"))


def compact_history(table: ServingTable, writes: DataFrame) -> int:
    """Rewrites a history of speed serving writes as the table's base version, which is returned.

    The base holds one whole row per key: the write with the latest time, then batch.
    `rows_before` is the number of writes it replaces. The base takes the number of the last
    micro-batch, so later ones go on top of it. Readers see it once it is written to the
    end; the history itself is left as it is. An empty history gives an empty base 0.
    """
    values = [f.name for f in SPEED_VIEW_SCHEMA.fields if f.name not in SPEED_VIEW_KEY] + ["batch_id"]
    latest = F.max_by(F.struct(*values), F.struct("processado_em", "batch_id"))
    base = writes.groupBy(*SPEED_VIEW_KEY).agg(latest.alias("write"), F.count(F.lit(1)).alias("rows_before"))
    version = writes.agg(F.max("batch_id")).first()[0] or 0
    table.replace(base.select(*SPEED_VIEW_KEY, "write.*", "rows_before"), version)
    return version


def master_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """All writes to the speed serving table rewritten as one base version, with the writes each row replaces."""
    table = ServingTable(spark, work_dir(spark, "speed-base"), COMPACTED_SCHEMA, SPEED_VIEW_KEY)
    compact_history(table, speed_writes(spark, data_dir))
    return table.current().select(*SPEED_VIEW_COLUMNS, "rows_before", F.lit(1).cast("long").alias("rows_kept"))


def view_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current speed serving rows still alive seven days after their last write."""
    return expire(speed_view_current(spark, data_dir), "processado_em", EXPIRY_AS_OF, SPEED_VIEW_TTL_SECONDS)


def preview(views: dict[str, DataFrame], name: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The first rows of the named serving table in its key order, with their positions; other names are refused."""
    if name not in PREVIEW_ORDER:
        raise ValueError(f"no serving table is named {name!r}")
    order = [F.col(c[1:]).desc() if c.startswith("-") else F.col(c).asc() for c in PREVIEW_ORDER[name]]
    top = views[name].orderBy(*order).limit(clamp_limit(limit))
    # At most MAX_LIMIT rows are numbered here.
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def view_preview(spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The first rows of the monthly serving table in key order, with a clamped limit and positions."""
    current = read_table(spark, data_dir, BATCH_VIEW_TABLE).select(*BATCH_VIEW_COLUMNS)
    return preview({"batch_view": current}, "batch_view", limit)


def serving_preview(spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The first rows of all four serving tables in one result; columns that a table lacks are null."""
    views = serving_views(spark, data_dir)
    tops = [preview(views, name, limit).withColumn("tabela", F.lit(name)) for name in PREVIEW_ORDER]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tops).select(*PREVIEW_COLUMNS)


def view_lookup(view: DataFrame, partition_key: dict, order: list, limit: int) -> DataFrame:
    """One partition key's rows of a serving table in clustering order, at most `limit` of them.

    The key equality is pushed into the scan; only the matching rows are sorted.
    """
    cond = F.lit(True)
    for name, value in partition_key.items():
        cond = cond & (F.col(name) == F.lit(value))
    return view.where(cond).orderBy(*order).limit(max(1, int(limit)))


def state_month_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One state's months of one year from the monthly serving table, newest first."""
    current = read_table(spark, data_dir, BATCH_VIEW_TABLE).select(*BATCH_VIEW_COLUMNS)
    return view_lookup(current, {"uf": LOOKUP_STATE, "ano": LOOKUP_YEAR}, [F.col("mes").desc()], LOOKUP_MONTHS)


def state_window_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One state's most recent windows from the speed serving table as it stands."""
    writes = speed_writes(spark, data_dir).where(F.col("uf") == LOOKUP_STATE)
    order = [F.col("janela_inicio").desc(), F.col("janela_fim").desc()]
    return view_lookup(speed_view_latest(writes), {"uf": LOOKUP_STATE}, order, LOOKUP_WINDOWS)


_SELECT_START = re.compile(r"^select\s", re.IGNORECASE)
_HAS_LIMIT = re.compile(r"\blimit\b", re.IGNORECASE)
# Quoted text and names, and comments: what they say is no part of the statement.
_QUOTED = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/""", re.DOTALL)


def select_views(spark: SparkSession, views: dict[str, DataFrame], sql: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Runs an ad-hoc read-only SELECT over the named views, refusing anything else.

    The text must start with SELECT; it is wrapped as a subquery, so a second
    statement or a command is a parse error. When the text has no LIMIT of its own,
    the clamped limit is added. This prevents accidents; it is not a security boundary.
    """
    text = sql.strip().rstrip(";").strip()
    if not _SELECT_START.match(text):
        raise ValueError("only SELECT statements are accepted")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(f"SELECT * FROM ({text}\n) AS ad_hoc")
    if not _HAS_LIMIT.search(_QUOTED.sub(" ", text)):
        result = result.limit(clamp_limit(limit))
    return result


def serving_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "batch_view": read_table(spark, data_dir, BATCH_VIEW_TABLE),
        "merged_view": merged_from_batch(spark, data_dir),
        "speed_view": speed_view_current(spark, data_dir),
        "controle_processamento": read_table(spark, data_dir, RUN_CONTROL_TABLE),
    }


def view_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """An example ad-hoc SELECT over the serving tables: São Paulo's months, newest first."""
    return select_views(spark, serving_views(spark, data_dir), EXAMPLE_SELECT)


# Reference SQL (DuckDB dialect) for the reads above, over a view per table.
_SPEED_COLUMNS_SQL = ", ".join(SPEED_VIEW_COLUMNS)
_BATCH_COLUMNS_SQL = ", ".join(BATCH_VIEW_COLUMNS)

SPEED_VIEW_CURRENT_SQL = f"""
SELECT {_SPEED_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY uf, janela_inicio, janela_fim
                               ORDER BY processado_em DESC, batch_id DESC) AS rn
  FROM speed_view_writes) WHERE rn = 1"""

MASTER_COMPACTION_SQL = f"""
SELECT {_SPEED_COLUMNS_SQL}, rows_before, CAST(1 AS BIGINT) AS rows_kept FROM (
  SELECT *, row_number() OVER (PARTITION BY uf, janela_inicio, janela_fim
                               ORDER BY processado_em DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY uf, janela_inicio, janela_fim) AS rows_before
  FROM speed_view_writes) WHERE rn = 1"""

MICROBATCH_UPSERT_SQL = f"""
SELECT {_SPEED_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY uf, janela_inicio, janela_fim ORDER BY batch_id DESC) AS rn
  FROM speed_view_writes) WHERE rn = 1"""

VIEW_EXPIRE_SQL = f"""{SPEED_VIEW_CURRENT_SQL}
  AND processado_em + INTERVAL 604800 second > TIMESTAMPTZ '2026-03-02 08:00:00+00'"""

VIEW_PREVIEW_SQL = f"""
SELECT {_BATCH_COLUMNS_SQL}, CAST(row_number() OVER (ORDER BY uf, ano, mes DESC) AS INTEGER) AS pos
FROM batch_view_current ORDER BY uf, ano, mes DESC LIMIT 50"""

SERVING_PREVIEW_SQL = f"""
WITH b AS ({VIEW_PREVIEW_SQL}),
s AS (SELECT *, row_number() OVER (ORDER BY uf, janela_inicio DESC, janela_fim DESC) AS pos
      FROM ({SPEED_VIEW_CURRENT_SQL}) ORDER BY pos LIMIT 50),
c AS (SELECT *, row_number() OVER (ORDER BY tipo_processamento) AS pos FROM run_control ORDER BY pos LIMIT 50),
u AS (
  SELECT 'batch_view' AS tabela, * FROM b
  UNION ALL BY NAME SELECT 'merged_view' AS tabela, 'batch' AS fonte, * EXCLUDE (processado_em, versao_batch) FROM b
  UNION ALL BY NAME SELECT 'speed_view' AS tabela, * EXCLUDE (batch_id) FROM s
  UNION ALL BY NAME SELECT 'controle_processamento' AS tabela, * FROM c)
SELECT {", ".join(PREVIEW_COLUMNS)} FROM u"""

STATE_MONTH_LOOKUP_SQL = f"""
SELECT {_BATCH_COLUMNS_SQL} FROM batch_view_current WHERE uf = 'SP' AND ano = 2024
ORDER BY mes DESC LIMIT 12"""

STATE_WINDOW_LOOKUP_SQL = f"""{SPEED_VIEW_CURRENT_SQL} AND uf = 'SP'
ORDER BY janela_inicio DESC, janela_fim DESC LIMIT 20"""

MERGED_SERVING_SQL = f"""
WITH cutoff AS (SELECT max(processado_em) AS c FROM batch_view_current),
recent AS (SELECT * FROM event_log WHERE "timestamp" > (SELECT c FROM cutoff)),
t AS (SELECT *, try(decode(value)) AS s FROM recent),
jt AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN CAST(s AS JSON) END AS j FROM t),
decoded AS (
  SELECT CASE WHEN json_type(j, '$.uf') = 'VARCHAR' THEN json_extract_string(j, '$.uf') END AS uf,
         CASE WHEN json_type(j, '$.cid_principal') = 'VARCHAR' THEN json_extract_string(j, '$.cid_principal') END
           AS cid_principal,
         CASE WHEN json_type(j, '$.valor_aih') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract(j, '$.valor_aih') AS DOUBLE) END AS valor_aih,
         CASE WHEN json_type(j, '$.obito') = 'BOOLEAN' THEN CAST(json_extract(j, '$.obito') AS BOOLEAN) END AS obito,
         CASE WHEN json_type(j, '$.dias_permanencia') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.dias_permanencia') AS INTEGER) END AS dias_permanencia,
         CAST(try_strptime(substr(CASE WHEN json_type(j, '$.data_internacao') = 'VARCHAR'
              THEN json_extract_string(j, '$.data_internacao') END, 1, 10), '%Y-%m-%d') AS DATE) AS d
  FROM jt),
speed AS (
  SELECT uf, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes, 'speed' AS fonte,
         CAST(count(*) AS BIGINT) AS total_internacoes,
         CAST(sum(CASE WHEN obito THEN 1 ELSE 0 END) AS BIGINT) AS total_obitos,
         CAST(sum(valor_aih) AS DOUBLE) AS total_valor,
         CAST(avg(dias_permanencia) AS DOUBLE) AS tempo_medio_permanencia
  FROM decoded
  WHERE uf IS NOT NULL AND cid_principal IS NOT NULL AND valor_aih IS NOT NULL AND valor_aih >= 0
  GROUP BY 1, 2, 3 HAVING ano IS NOT NULL AND mes IS NOT NULL)
SELECT uf, ano, mes, 'batch' AS fonte, total_internacoes, total_obitos, total_valor, tempo_medio_permanencia
FROM batch_view_current
UNION ALL
SELECT * FROM speed"""
