"""Reports over the raw admissions table: selection, extract order, replay numbering and normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.functions import dates, identity, text
from admitlake.functions.demographics import death_count
from admitlake.functions.states import with_state
from admitlake.operators import events, extract, flows
from admitlake.operators.rollups import PERIOD_KEY
from admitlake.schemas import AIH_COLUMNS, AIH_FIELDS, AIH_SCHEMA
from admitlake.sources.tables import read_table, scan_admissions

SOURCE_SCHEMA = "public"
SOURCE_TABLE = "aih"
PREFIX_TABLE = "uf_prefixes"

# Parameters of the example selections.
BILLING_YEARS = (2024, 2025)
ADMISSION_DATES = ("20240101", "20240630")
BACKFILL_CYCLES = 3
REPLAY_CYCLES = 2
CHUNK_SIZE = 10
EXTRACT_LIMIT = 1000
EXTRACT_TOTAL = 2500


def admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_admissions(spark, SOURCE_SCHEMA, SOURCE_TABLE, data_dir=data_dir)


def prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREFIX_TABLE)


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw admissions table `public.aih` with exactly its 42 declared columns."""
    return admissions(spark, data_dir)


def filter_billing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions billed in 2024 or 2025."""
    return extract.filter_billing_year(admissions(spark, data_dir), *BILLING_YEARS)


def filter_admission_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions billed in 2024-2025 whose raw admission date text lies in the first half of 2024."""
    billed = extract.filter_billing_year(admissions(spark, data_dir), *BILLING_YEARS)
    return extract.filter_admission_date(billed, *ADMISSION_DATES)


def ordered_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every admission numbered by its position in the default extract order."""
    return extract.ordered_extract(admissions(spark, data_dir), None, out="pos")


def limit_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1000 admissions in extract order, replayed in cycles until 2500 rows are emitted."""
    return extract.limit_extract(admissions(spark, data_dir), None, EXTRACT_LIMIT, EXTRACT_TOTAL)


def backfill_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three replay passes over every admission, each row tagged with its cycle."""
    return extract.backfill_cycles(admissions(spark, data_dir), BACKFILL_CYCLES)


def _positioned(spark: SparkSession, data_dir: str, keep: list[str]) -> tuple[DataFrame, int]:
    positioned = extract.ordered_extract(admissions(spark, data_dir), None, out="position", keep=keep)
    return positioned, positioned.count()


def sequence_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two replay cycles with a gap-free sequence that keeps counting across cycles."""
    positioned, n = _positioned(spark, data_dir, ["n_aih", "dt_inter"])
    replayed = extract.replay_positions(positioned, n, REPLAY_CYCLES)
    return replayed.select("replay_sequence", "replay_cycle", "position", "n_aih", "dt_inter")


def chunk_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two replay cycles cut into chunks of 10 rows, chunks numbered from 0 in each cycle."""
    positioned, n = _positioned(spark, data_dir, ["n_aih"])
    replayed = extract.replay_positions(positioned, n, REPLAY_CYCLES)
    return replayed.select("replay_sequence", "replay_cycle",
                           extract.chunk_of("position", CHUNK_SIZE).alias("chunk"), "n_aih")


def chunk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published chunk: rows, running total sent and the admission-date range it covers."""
    positioned, n = _positioned(spark, data_dir, ["dt_inter"])
    return extract.chunk_summary(positioned, n, REPLAY_CYCLES, CHUNK_SIZE)


def event_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission's normalised place, diagnosis, dates, stay, cost and death fields."""
    return events.event_build(admissions(spark, data_dir), prefixes(spark, data_dir))


def event_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission's sex, age in years, age band and intensive-care flag."""
    return events.event_demographics(admissions(spark, data_dir))


def state_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission's state from its residence municipality, else its treatment municipality."""
    rows = admissions(spark, data_dir).select("n_aih", "munic_res", "munic_mov")
    return with_state(rows, prefixes(spark, data_dir))


def stable_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission's content identifier: SHA-1 of its canonical JSON."""
    return admissions(spark, data_dir).select("n_aih", identity.stable_id(AIH_FIELDS).alias("id"))


def admissions_monthly_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions, deaths, cost and mean stay per state and admission month, straight from raw rows."""
    rows = admissions(spark, data_dir).select(
        "munic_res", "munic_mov", "dt_inter", "dt_saida", "morte", "val_tot"
    )
    admitted = dates.parse_compact_date("dt_inter")
    normalised = with_state(rows, prefixes(spark, data_dir)).select(
        "uf",
        F.year(admitted).alias("ano"),
        F.month(admitted).alias("mes"),
        F.col("morte").eqNullSafe(1).alias("obito"),
        text.money_or_zero("val_tot").alias("valor_aih"),
        dates.length_of_stay("dt_inter", "dt_saida").alias("dias_permanencia"),
    )
    return normalised.groupBy(*PERIOD_KEY).agg(
        F.count(F.lit(1)).alias("total_internacoes"),
        F.sum(death_count("obito")).cast("long").alias("total_obitos"),
        F.sum("valor_aih").cast("double").alias("total_valor"),
        F.avg("dias_permanencia").cast("double").alias("tempo_medio_permanencia"),
    )


def interstate_patient_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions and cost by state of residence, state of treatment and year, with each flow's share."""
    return flows.patient_flow(admissions(spark, data_dir), prefixes(spark, data_dir))


def normalisation_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billing month, how many admissions lose or get replaced values when they become events."""
    return flows.normalisation_loss(admissions(spark, data_dir), prefixes(spark, data_dir))


# Reference SQL (DuckDB dialect) for the reports above, over a view per table.
# Clean(x): whitespace (the same class as the Spark rule) stripped at both ends, empty as null.
_WS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def clean_sql(c: str) -> str:
    return f"nullif({_strip_sql(c)}, '')"


def date_sql(c: str) -> str:
    cleaned = clean_sql(c)
    return (f"CASE WHEN regexp_full_match({cleaned}, '[0-9]{{8}}') AND substr({cleaned}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime({cleaned}, '%Y%m%d') AS DATE) END")


def _prefix_sql(c: str) -> str:
    cleaned = clean_sql(c)
    return f"CASE WHEN length({cleaned}) >= 2 THEN substr({cleaned}, 1, 2) END"


_ORDER_SQL = ", ".join(
    [f"{c} ASC NULLS LAST" for c in extract.DEFAULT_SORT_SPEC.split(",")]
    + [f"{c} ASC NULLS LAST" for c in AIH_COLUMNS if c not in extract.DEFAULT_SORT_SPEC.split(",")]
)
_COLUMNS_SQL = ", ".join(AIH_COLUMNS)

_LOCATED = f"""
located AS (
  SELECT a.*, coalesce(r.uf, m.uf) AS uf
  FROM aih a
  LEFT JOIN uf_prefixes r ON r.prefixo = {_prefix_sql('a.munic_res')}
  LEFT JOIN uf_prefixes m ON m.prefixo = {_prefix_sql('a.munic_mov')}
)"""

SOURCE_SCAN_SQL = f"SELECT {_COLUMNS_SQL} FROM aih"

FILTER_BILLING_YEAR_SQL = f"SELECT {_COLUMNS_SQL} FROM aih WHERE ano_cmpt BETWEEN 2024 AND 2025"

FILTER_ADMISSION_DATE_SQL = (f"SELECT {_COLUMNS_SQL} FROM aih WHERE ano_cmpt BETWEEN 2024 AND 2025 "
                             "AND dt_inter >= '20240101' AND dt_inter <= '20240630'")

ORDERED_EXTRACT_SQL = f"SELECT {_COLUMNS_SQL}, row_number() OVER (ORDER BY {_ORDER_SQL}) AS pos FROM aih"

BACKFILL_CYCLES_SQL = f"""
SELECT {_COLUMNS_SQL}, CAST(c.range AS INTEGER) AS replay_cycle FROM aih, range(1, 4) c"""

_POSITIONS = f"""
WITH o AS (SELECT *, row_number() OVER (ORDER BY {_ORDER_SQL}) AS position FROM aih),
n AS (SELECT count(*) AS n FROM aih),
cyc AS (SELECT CAST(range AS INTEGER) AS replay_cycle FROM range(1, 3))"""

SEQUENCE_NUMBER_SQL = f"""{_POSITIONS}
SELECT CAST((replay_cycle - 1) * n.n + position AS BIGINT) AS replay_sequence, replay_cycle,
       CAST(position AS BIGINT) AS position, n_aih, dt_inter
FROM o, n, cyc"""

CHUNK_ASSIGN_SQL = f"""{_POSITIONS}
SELECT CAST((replay_cycle - 1) * n.n + position AS BIGINT) AS replay_sequence, replay_cycle,
       CAST((position - 1) // 10 AS INTEGER) AS chunk, n_aih
FROM o, n, cyc"""

CHUNK_SUMMARY_SQL = f"""{_POSITIONS},
ch AS (
  SELECT CAST((position - 1) // 10 AS INTEGER) AS chunk, count(*) AS rows, max(position) AS last_pos,
         min(nullif({_strip_sql('dt_inter')}, '')) AS dt_inter_min,
         max(nullif({_strip_sql('dt_inter')}, '')) AS dt_inter_max
  FROM o GROUP BY 1)
SELECT replay_cycle, chunk, CAST(rows AS BIGINT) AS rows,
       CAST((replay_cycle - 1) * n.n + last_pos AS BIGINT) AS sent_total, dt_inter_min, dt_inter_max
FROM ch, n, cyc"""

LIMIT_EXTRACT_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (ORDER BY {_ORDER_SQL}) AS p FROM aih),
l AS (SELECT least(1000, count(*)) AS l FROM aih),
s AS (SELECT range AS s FROM range(1, 2501))
SELECT {", ".join("o." + c for c in AIH_COLUMNS)}, CAST(s.s AS BIGINT) AS replay_sequence,
       CAST((s.s - 1) // l.l + 1 AS INTEGER) AS replay_cycle
FROM s, l, o WHERE l.l > 0 AND o.p = (s.s - 1) % l.l + 1"""

STATE_LOOKUP_SQL = f"""WITH {_LOCATED.strip()}
SELECT n_aih, munic_res, munic_mov, uf FROM located"""

EVENT_BUILD_SQL = f"""WITH {_LOCATED.strip()},
d AS (SELECT *, {date_sql('dt_inter')} AS din, {date_sql('dt_saida')} AS dout FROM located)
SELECT n_aih, uf,
  coalesce({clean_sql('munic_res')}, {clean_sql('munic_mov')}) AS municipio_codigo,
  {clean_sql('cnes')} AS cnes,
  {clean_sql('diag_princ')} AS cid_principal,
  coalesce({clean_sql('proc_rea')}, {clean_sql('proc_solic')}) AS procedimento_principal,
  strftime(din, '%Y-%m-%d 00:00:00') AS data_internacao,
  strftime(dout, '%Y-%m-%d 00:00:00') AS data_alta,
  CAST(CASE WHEN din IS NULL OR dout IS NULL THEN 0 ELSE greatest(date_diff('day', din, dout), 0) END AS INTEGER)
    AS dias_permanencia,
  coalesce(CAST(val_tot AS DOUBLE), 0.0) AS valor_aih,
  coalesce(morte = 1, false) AS obito,
  'public.aih' AS source_table
FROM d"""

INTERSTATE_PATIENT_FLOW_SQL = f"""
WITH a AS (
  SELECT r.uf AS uf_residencia, m.uf AS uf_atendimento, CAST(year({date_sql('a.dt_inter')}) AS INTEGER) AS ano, val_tot
  FROM aih a
  LEFT JOIN uf_prefixes r ON r.prefixo = {_prefix_sql('a.munic_res')}
  LEFT JOIN uf_prefixes m ON m.prefixo = {_prefix_sql('a.munic_mov')})
SELECT uf_residencia, uf_atendimento, ano, CAST(count(*) AS BIGINT) AS internacoes,
       CAST(sum(coalesce(val_tot, 0)) AS DOUBLE) AS total_valor,
       count(*) / sum(count(*)) OVER (PARTITION BY uf_residencia, ano) AS parcela
FROM a GROUP BY 1, 2, 3"""

NORMALISATION_LOSS_SQL = f"""
WITH a AS (
  SELECT a.*, r.uf IS NOT NULL AS res, m.uf IS NOT NULL AS mov,
         {date_sql('dt_inter')} AS din, {date_sql('dt_saida')} AS dout
  FROM aih a
  LEFT JOIN uf_prefixes r ON r.prefixo = {_prefix_sql('a.munic_res')}
  LEFT JOIN uf_prefixes m ON m.prefixo = {_prefix_sql('a.munic_mov')})
SELECT ano_cmpt, mes_cmpt, count(*) AS registros,
       count(*) FILTER (WHERE NOT res AND mov) AS uf_substituida,
       count(*) FILTER (WHERE NOT res AND NOT mov) AS sem_uf,
       count(*) FILTER (WHERE {clean_sql('diag_princ')} IS NULL) AS sem_cid,
       count(*) FILTER (WHERE din IS NULL) AS sem_data_internacao,
       count(*) FILTER (WHERE din IS NULL OR dout IS NULL OR dout < din) AS permanencia_zerada,
       count(*) FILTER (WHERE val_tot IS NULL) AS valor_zerado
FROM a GROUP BY 1, 2"""

EVENT_DEMOGRAPHICS_SQL = """
WITH a AS (
  SELECT n_aih, sexo, uti_mes_to, marca_uti, val_uti,
    CAST(CASE WHEN idade IS NULL THEN NULL WHEN cod_idade IN (2, 3) THEN 0
         WHEN cod_idade = 5 THEN greatest(idade, 100) ELSE idade END AS INTEGER) AS age
  FROM aih)
SELECT n_aih,
  CASE WHEN sexo = 1 THEN 'M' WHEN sexo IN (2, 3) THEN 'F' END AS sexo,
  age AS idade,
  CASE WHEN age IS NULL THEN NULL WHEN age <= 4 THEN '0-4' WHEN age <= 9 THEN '5-9'
       WHEN age <= 14 THEN '10-14' WHEN age <= 19 THEN '15-19' WHEN age <= 29 THEN '20-29'
       WHEN age <= 39 THEN '30-39' WHEN age <= 49 THEN '40-49' WHEN age <= 59 THEN '50-59'
       WHEN age <= 69 THEN '60-69' WHEN age <= 79 THEN '70-79' ELSE '80+' END AS faixa_etaria,
  (coalesce(uti_mes_to, 0) > 0 OR coalesce(marca_uti, 0) > 0 OR coalesce(val_uti, 0) > 0) AS uti
FROM a"""

ADMISSIONS_MONTHLY_FROM_SOURCE_SQL = f"""WITH {_LOCATED.strip()},
d AS (SELECT *, {date_sql('dt_inter')} AS din, {date_sql('dt_saida')} AS dout FROM located)
SELECT uf, CAST(year(din) AS INTEGER) AS ano, CAST(month(din) AS INTEGER) AS mes,
  CAST(count(*) AS BIGINT) AS total_internacoes,
  CAST(sum(CASE WHEN morte = 1 THEN 1 ELSE 0 END) AS BIGINT) AS total_obitos,
  CAST(sum(coalesce(CAST(val_tot AS DOUBLE), 0.0)) AS DOUBLE) AS total_valor,
  CAST(avg(CASE WHEN din IS NULL OR dout IS NULL THEN 0 ELSE greatest(date_diff('day', din, dout), 0) END)
       AS DOUBLE) AS tempo_medio_permanencia
FROM d GROUP BY 1, 2, 3"""


def _json_string_sql(c: str) -> str:
    """A string as a JSON literal the way Python's json module writes it (non-ASCII kept)."""
    expr = f"replace(replace({c}, '\\', '\\\\'), '\"', '\\\"')"
    short = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}
    for code in range(1, 32):
        escaped = short.get(code, f"\\u{code:04x}")
        expr = f"replace({expr}, chr({code}), '{escaped}')"
    return f"'\"' || {expr} || '\"'"


def _json_value_sql(name: str, data_type) -> str:
    from pyspark.sql import types as T

    if isinstance(data_type, T.StringType):
        text_sql = _json_string_sql(name)
    elif isinstance(data_type, T.DecimalType):
        text_sql = f"regexp_replace(CAST({name} AS VARCHAR), '0$', '')"
    else:
        text_sql = f"CAST({name} AS VARCHAR)"
    return f"coalesce({text_sql}, 'null')"


STABLE_ID_SQL = "SELECT n_aih, sha1('{' || " + " || ', ' || ".join(
    f"'\"{f.name}\": ' || {_json_value_sql(f.name, f.dataType)}"
    for f in sorted(AIH_SCHEMA.fields, key=lambda f: f.name)
) + " || '}') AS id FROM aih"
