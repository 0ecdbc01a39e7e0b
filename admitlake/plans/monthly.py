"""Monthly reports over the archived event history (the master dataset).

Each function takes a session and the folder holding the tables and returns the
report as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlake.operators import rollups
from admitlake.sources.tables import read_table

MASTER_TABLE = "master_events"


def master_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MASTER_TABLE)


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions, deaths, total cost and mean stay per state and admission month, every row counted."""
    return rollups.monthly_rollup(master_events(spark, data_dir))


def admission_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived event's id and admission date with the year and month the rollup groups by."""
    return rollups.with_period(master_events(spark, data_dir)).select("id", "data_internacao", "ano", "mes")


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records read, monthly groups produced and their admissions, for a batch run's report."""
    return rollups.run_counts(master_events(spark, data_dir))


def null_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly groups with an unknown state, year or month, which the serving table cannot key."""
    return rollups.null_key_groups(rollups.monthly_rollup(master_events(spark, data_dir)))


def monthly_rollup_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly rollup counting each event id once, whatever its replays and re-archives."""
    return rollups.monthly_rollup_dedup(master_events(spark, data_dir))


def monthly_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per age band for each state and admission month."""
    return rollups.monthly_counts_by(master_events(spark, data_dir), "faixa_etaria")


def monthly_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per main diagnosis code, exactly as written, for each state and admission month."""
    return rollups.monthly_counts_by(master_events(spark, data_dir), "cid_principal")


def monthly_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of admission cost per state and admission month."""
    return rollups.monthly_cost_quantiles(master_events(spark, data_dir))


def monthly_distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct admitting facilities per state and admission month."""
    return rollups.monthly_distinct_facilities(master_events(spark, data_dir))


def top_diagnoses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent main diagnoses in each state."""
    return rollups.top_diagnoses_by_state(master_events(spark, data_dir), 10)


def hospital_mortality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital's deaths against those expected from its patients' age, sex and diagnosis."""
    return rollups.hospital_mortality(master_events(spark, data_dir))


def replay_inflation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much replays and re-archiving inflate the archived counts per state and month."""
    return rollups.replay_inflation(master_events(spark, data_dir))


# Reference SQL (DuckDB dialect) for the reports above, over a view per table.
# The admission period is the date in the first 10 characters of data_internacao.
_MASTER_WITH_PERIOD = """
WITH p AS (
  SELECT *, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes
  FROM (SELECT *, CAST(try_strptime(substr(data_internacao, 1, 10), '%Y-%m-%d') AS DATE) AS d
        FROM master_events)
)"""

_MONTHLY_MEASURES = """
  CAST(count(*) AS BIGINT) AS total_internacoes,
  CAST(sum(CASE WHEN obito THEN 1 ELSE 0 END) AS BIGINT) AS total_obitos,
  CAST(sum(valor_aih) AS DOUBLE) AS total_valor,
  CAST(avg(dias_permanencia) AS DOUBLE) AS tempo_medio_permanencia"""

MONTHLY_ROLLUP_SQL = f"""{_MASTER_WITH_PERIOD}
SELECT uf, ano, mes,{_MONTHLY_MEASURES}
FROM p GROUP BY uf, ano, mes"""

ADMISSION_PERIOD_SQL = f"""{_MASTER_WITH_PERIOD}
SELECT id, data_internacao, ano, mes FROM p"""

RUN_COUNTS_SQL = f"""{_MASTER_WITH_PERIOD}
SELECT CAST((SELECT count(*) FROM master_events) AS BIGINT) AS records_read,
       CAST(count(*) AS BIGINT) AS groups,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS admissions_total
FROM (SELECT uf, ano, mes, count(*) AS n FROM p GROUP BY uf, ano, mes) g"""

NULL_KEY_GROUPS_SQL = f"""{_MASTER_WITH_PERIOD}
SELECT uf, ano, mes,{_MONTHLY_MEASURES}
FROM p GROUP BY uf, ano, mes
HAVING uf IS NULL OR ano IS NULL OR mes IS NULL"""

MONTHLY_ROLLUP_DEDUP_SQL = f"""{_MASTER_WITH_PERIOD},
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _ingestao_timestamp, replay_sequence) AS rn
    FROM p WHERE id IS NOT NULL) WHERE rn = 1
  UNION ALL BY NAME
  SELECT *, 1 AS rn FROM p WHERE id IS NULL
)
SELECT uf, ano, mes,{_MONTHLY_MEASURES}
FROM kept GROUP BY uf, ano, mes"""

MONTHLY_BY_AGE_BAND_SQL = f"""{_MASTER_WITH_PERIOD}
SELECT uf, ano, mes, faixa_etaria, CAST(count(*) AS BIGINT) AS internacoes
FROM p WHERE uf IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL AND faixa_etaria IS NOT NULL
GROUP BY uf, ano, mes, faixa_etaria"""

MONTHLY_BY_DIAGNOSIS_SQL = f"""{_MASTER_WITH_PERIOD}
SELECT uf, ano, mes, cid_principal, CAST(count(*) AS BIGINT) AS internacoes
FROM p WHERE uf IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL AND cid_principal IS NOT NULL
GROUP BY uf, ano, mes, cid_principal"""

TOP_DIAGNOSES_BY_STATE_SQL = """
SELECT uf, CAST(rank AS INTEGER) AS rank, cid_principal, admissions FROM (
  SELECT uf, cid_principal, admissions,
         row_number() OVER (PARTITION BY uf ORDER BY admissions DESC, cid_principal ASC) AS rank
  FROM (SELECT uf, cid_principal, CAST(count(*) AS BIGINT) AS admissions FROM master_events
        WHERE uf IS NOT NULL AND cid_principal IS NOT NULL GROUP BY uf, cid_principal))
WHERE rank <= 10"""

REPLAY_INFLATION_SQL = f"""{_MASTER_WITH_PERIOD}
SELECT uf, ano, mes, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
       CAST(count(id) - count(DISTINCT id) AS BIGINT) AS repeated_rows
FROM p GROUP BY uf, ano, mes"""

HOSPITAL_MORTALITY_SQL = """
WITH a AS (
  SELECT DISTINCT id, cnes, faixa_etaria, sexo, coalesce(obito, false) AS death,
         nullif(translate(substr(cid_principal, 1, 1), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS g
  FROM master_events WHERE id IS NOT NULL),
r AS (SELECT *, avg(CAST(death AS INTEGER)) OVER (PARTITION BY faixa_etaria, sexo, g) AS rate FROM a)
SELECT cnes, count(*) AS internacoes, count(*) FILTER (WHERE death) AS obitos, sum(rate) AS obitos_esperados,
       count(*) FILTER (WHERE death) / nullif(sum(rate), 0) AS razao
FROM r GROUP BY cnes"""
