"""Reports over the admission event log read as a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlake.operators import logs, rollups
from admitlake.schemas import CORE_EVENT_COLUMNS
from admitlake.sources.tables import read_table

LOG_TABLE = "event_log"
COMMITTED_TABLE = "committed_offsets"


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_TABLE)


# The decoded fields the speed layer's measures need.
WINDOW_FIELDS = ["uf", "cid_principal", "valor_aih", "obito"]


def valid_events(spark: SparkSession, data_dir: str, columns: list[str] = CORE_EVENT_COLUMNS) -> DataFrame:
    """Decoded, validated log records with the given event fields (a narrower parse when fewer)."""
    return logs.validate_events(logs.decode_log(event_log(spark, data_dir), columns))


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log record's position and record time with its 18 decoded core event fields."""
    return logs.decode_log(event_log(spark, data_dir))


def event_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded records fit for the speed layer, with the fields it uses."""
    return valid_events(spark, data_dir, WINDOW_FIELDS).select(
        "topic", "partition", "offset", "record_time", "uf", "cid_principal", "valor_aih", "obito"
    )


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid record's two one-minute windows aligned to 30-second boundaries."""
    return logs.window_rows(valid_events(spark, data_dir, WINDOW_FIELDS))


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions, deaths and cost per state and sliding window over the whole log as a batch."""
    return logs.window_metrics(valid_events(spark, data_dir, WINDOW_FIELDS))


def window_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per state, sliding window and main diagnosis over the whole log as a batch."""
    return logs.window_by_diagnosis(valid_events(spark, data_dir, WINDOW_FIELDS))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records that cannot be decoded or fail validation, with their reason and original bytes."""
    return logs.dead_letters(event_log(spark, data_dir))


def validation_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and admission month, the log events the speed layer rejects that the batch layer counts."""
    decoded = logs.decode_log(event_log(spark, data_dir), ["uf", "cid_principal", "valor_aih", "data_internacao"])
    return logs.validation_gap(rollups.with_period(decoded))


def log_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and inbound bytes per second on each topic, per minute of record time."""
    return logs.log_throughput(event_log(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer's backlog on each log partition, with its dashboard level."""
    return logs.consumer_lag(event_log(spark, data_dir), read_table(spark, data_dir, COMMITTED_TABLE))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived more than two minutes behind the latest record time of their partition."""
    return logs.late_records(event_log(spark, data_dir))


def log_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeating an earlier record's key and payload in the same partition (producer retries)."""
    return logs.duplicate_records(event_log(spark, data_dir))


# Reference SQL (DuckDB dialect) for the reports above, over a view per table.
# A payload is decoded only when it is valid UTF-8 holding one JSON object; a field
# whose JSON type does not fit its declared type is null.
_STRING_FIELDS = {"id", "timestamp", "uf", "municipio_codigo", "cnes", "cid_principal", "cid_descricao",
                  "sexo", "faixa_etaria", "carater_internacao", "data_internacao", "data_alta",
                  "procedimento_principal"}
_INT_FIELDS = {"idade", "dias_permanencia"}
_DOUBLE_FIELDS = {"valor_aih"}
_BOOL_FIELDS = {"obito", "uti"}


def _field_sql(name: str) -> str:
    path = f"'$.{name}'"
    kind = f"json_type(j, {path})"
    if name in _STRING_FIELDS:
        return f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(j, {path}) END AS {name}"
    if name in _INT_FIELDS:
        return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract(j, {path}) AS INTEGER) END AS {name}")
    if name in _DOUBLE_FIELDS:
        return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN TRY_CAST(json_extract(j, {path}) AS DOUBLE) END AS {name}")
    return f"CASE WHEN {kind} = 'BOOLEAN' THEN CAST(json_extract(j, {path}) AS BOOLEAN) END AS {name}"


_DECODED = f"""
WITH t AS (SELECT *, try(decode(value)) AS s FROM event_log),
jt AS (SELECT *, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN CAST(s AS JSON) END AS j FROM t),
decoded AS (
  SELECT topic, "partition", "offset", "timestamp" AS record_time, value, j IS NOT NULL AS is_object,
         {", ".join(_field_sql(c) for c in CORE_EVENT_COLUMNS)}
  FROM jt),
valid AS (SELECT * FROM decoded
          WHERE uf IS NOT NULL AND cid_principal IS NOT NULL AND valor_aih IS NOT NULL AND valor_aih >= 0)"""

_WINDOWS = """
w AS (
  SELECT *, time_bucket(INTERVAL 30 second, record_time) - INTERVAL 30 second * k AS janela_inicio
  FROM valid, (VALUES (0), (1)) ks(k))"""

EVENT_DECODE_SQL = f"""{_DECODED}
SELECT topic, "partition", "offset", record_time, {", ".join(CORE_EVENT_COLUMNS)} FROM decoded"""

EVENT_VALIDATE_SQL = f"""{_DECODED}
SELECT topic, "partition", "offset", record_time, uf, cid_principal, valor_aih, obito FROM valid"""

SLIDING_WINDOW_SQL = f"""{_DECODED},{_WINDOWS}
SELECT topic, "partition", "offset", janela_inicio, janela_inicio + INTERVAL 60 second AS janela_fim FROM w"""

WINDOW_METRICS_SQL = f"""{_DECODED},{_WINDOWS}
SELECT uf, janela_inicio, janela_inicio + INTERVAL 60 second AS janela_fim,
       CAST(count(*) AS BIGINT) AS total_internacoes,
       CAST(sum(CASE WHEN obito THEN 1 ELSE 0 END) AS BIGINT) AS total_obitos,
       CAST(sum(valor_aih) AS DOUBLE) AS total_valor
FROM w GROUP BY uf, janela_inicio"""

WINDOW_BY_DIAGNOSIS_SQL = f"""{_DECODED},{_WINDOWS}
SELECT uf, janela_inicio, janela_inicio + INTERVAL 60 second AS janela_fim, cid_principal,
       CAST(count(*) AS BIGINT) AS internacoes
FROM w GROUP BY uf, janela_inicio, cid_principal"""

DEAD_LETTER_ROUTE_SQL = f"""{_DECODED}
SELECT topic, "partition", "offset", value, reason FROM (
  SELECT *, CASE WHEN NOT is_object THEN 'parse_error' WHEN uf IS NULL THEN 'missing_uf'
                 WHEN cid_principal IS NULL THEN 'missing_cid'
                 WHEN valor_aih IS NULL OR valor_aih < 0 THEN 'bad_valor' END AS reason
  FROM decoded) WHERE reason IS NOT NULL"""

VALIDATION_GAP_SQL = f"""{_DECODED},
p AS (SELECT *, CAST(try_strptime(substr(data_internacao, 1, 10), '%Y-%m-%d') AS DATE) AS d FROM decoded)
SELECT uf, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes,
       CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE uf IS NOT NULL AND cid_principal IS NOT NULL AND valor_aih >= 0) AS BIGINT)
         AS valid_records,
       CAST(count(*) - count(*) FILTER (WHERE uf IS NOT NULL AND cid_principal IS NOT NULL AND valor_aih >= 0)
            AS BIGINT) AS rejected_records
FROM p GROUP BY 1, 2, 3"""

LOG_THROUGHPUT_SQL = """
SELECT topic, time_bucket(INTERVAL 1 minute, "timestamp") AS janela_inicio,
       time_bucket(INTERVAL 1 minute, "timestamp") + INTERVAL 1 minute AS janela_fim,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
       count(*) / 60.0 AS messages_per_s,
       sum(coalesce(octet_length(value), 0)) / 60.0 AS bytes_per_s
FROM event_log GROUP BY 1, 2, 3"""

CONSUMER_LAG_SQL = """
WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM event_log GROUP BY 1, 2)
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       CAST(coalesce(ends.e, 0) AS BIGINT) AS log_end_offset,
       CAST(greatest(coalesce(ends.e, 0) - c.committed_offset, 0) AS BIGINT) AS lag,
       CASE WHEN greatest(coalesce(ends.e, 0) - c.committed_offset, 0) >= 1000 THEN 'red'
            WHEN greatest(coalesce(ends.e, 0) - c.committed_offset, 0) >= 100 THEN 'yellow'
            ELSE 'green' END AS level
FROM committed_offsets c LEFT JOIN ends ON ends.topic = c.topic AND ends."partition" = c."partition" """

LATE_RECORD_REPORT_SQL = """
SELECT topic, "partition", "offset", "timestamp", prior_max,
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lateness_s
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM event_log)
WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 > 120"""

LOG_DUPLICATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", first_offset FROM (
  SELECT *, min("offset") OVER (PARTITION BY topic, "partition", "key", value) AS first_offset FROM event_log)
WHERE "offset" > first_offset"""

