"""Studies over all admissions: hospitals, patients, costs, diagnoses and referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlake.operators import billing, diagnoses, referrals, stays, trends
from admitlake.plans.source import admissions, clean_sql, date_sql, prefixes
from admitlake.sources.tables import read_table


def bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many patients each hospital had in its beds, as runs of days with the same number."""
    return stays.bed_occupancy(admissions(spark, data_dir))


def readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each hospital's discharged patients who are admitted again, to any hospital, within 30 days."""
    return stays.readmission_rate(admissions(spark, data_dir))


def billing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions billed far above or below what their procedure usually costs."""
    return billing.billing_outliers(admissions(spark, data_dir))


def mortality_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods between lasting changes of each state's in-hospital death rate."""
    return trends.mortality_shifts(read_table(spark, data_dir, "master_events"))


def referral_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities ranked by how strongly patients from elsewhere are drawn to them."""
    return referrals.referral_centres(admissions(spark, data_dir), prefixes(spark, data_dir))


def diagnosis_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses that occur together in the same admissions, and how much more often than by chance."""
    return diagnoses.diagnosis_combinations(admissions(spark, data_dir))


# Reference SQL (DuckDB dialect), over a view per table.
_STAYS_SQL = f"""
SELECT DISTINCT {clean_sql('n_aih')} AS n_aih, {clean_sql('cnes')} AS cnes, {date_sql('dt_inter')} AS entrada,
       {date_sql('dt_saida')} AS saida"""

# Every day of every stay on its own.
BED_OCCUPANCY_SQL = f"""
WITH stays AS ({_STAYS_SQL} FROM aih),
days AS (SELECT cnes, CAST(unnest(generate_series(entrada, greatest(saida - 1, entrada), INTERVAL 1 day)) AS DATE) AS dia
         FROM stays WHERE saida >= entrada),
counts AS (SELECT cnes, dia, count(*) AS pacientes FROM days GROUP BY ALL),
runs AS (SELECT *, dia - CAST(row_number() OVER (PARTITION BY cnes, pacientes ORDER BY dia) AS INTEGER) AS run FROM counts)
SELECT cnes, min(dia) AS de, max(dia) AS ate, pacientes FROM runs GROUP BY cnes, pacientes, run"""

READMISSION_RATE_SQL = f"""
WITH stays AS ({_STAYS_SQL}, {date_sql('nasc')} AS nasc, {clean_sql('cep')} AS cep,
  CASE WHEN sexo = 1 THEN 'M' WHEN sexo IN (2, 3) THEN 'F' END AS sexo, coalesce(morte = 1, false) AS obito FROM aih),
s AS (SELECT * FROM stays WHERE saida >= entrada AND nasc IS NOT NULL AND cep IS NOT NULL AND sexo IS NOT NULL),
judged AS (
  SELECT cnes, obito, EXISTS (
    SELECT 1 FROM s AS t WHERE t.nasc = s.nasc AND t.cep = s.cep AND t.sexo = s.sexo
      AND t.n_aih IS DISTINCT FROM s.n_aih AND t.entrada BETWEEN s.saida + 1 AND s.saida + 30) AS again FROM s)
SELECT cnes, count(*) FILTER (WHERE NOT obito) AS altas, count(*) FILTER (WHERE NOT obito AND again) AS readmissoes,
       CASE WHEN count(*) FILTER (WHERE NOT obito) > 0
            THEN count(*) FILTER (WHERE NOT obito AND again) / count(*) FILTER (WHERE NOT obito) END AS taxa
FROM judged GROUP BY cnes"""

BILLING_OUTLIERS_SQL = f"""
WITH r AS (SELECT n_aih, cnes, coalesce({clean_sql('proc_rea')}, {clean_sql('proc_solic')}) AS procedimento, val_tot,
                  ln(CAST(val_tot AS DOUBLE)) AS l FROM aih WHERE val_tot > 0),
c AS (SELECT procedimento, median(l) AS centro FROM r WHERE procedimento IS NOT NULL GROUP BY 1 HAVING count(*) >= 30),
s AS (SELECT procedimento, any_value(centro) AS centro, 1.4826 * median(abs(l - centro)) AS dispersao
      FROM r JOIN c USING (procedimento) GROUP BY 1)
SELECT n_aih, cnes, procedimento, val_tot, exp(centro) AS valor_tipico, (l - centro) / dispersao AS desvio
FROM r JOIN s USING (procedimento) WHERE dispersao > 0 AND abs((l - centro) / dispersao) > 3"""
