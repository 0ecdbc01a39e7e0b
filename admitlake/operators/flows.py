"""Reports on raw admissions by place: patient flow between states, and what normalisation loses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlake.functions.dates import parse_compact_date
from admitlake.functions.states import with_known_states
from admitlake.functions.text import clean_text, money_or_zero

STATES = {"uf_residencia": "munic_res", "uf_atendimento": "munic_mov"}


def patient_flow(admissions: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Admissions and cost by state of residence, state of treatment and admission year.

    Unknown states and years are groups of their own. `parcela` is the flow's share of
    the admissions with the same state of residence and year.
    """
    rows = admissions.select("munic_res", "munic_mov", F.year(parse_compact_date("dt_inter")).alias("ano"),
                             money_or_zero("val_tot").alias("_cost"))
    same_origin = Window.partitionBy("uf_residencia", "ano")
    return (
        with_known_states(rows, prefixes, STATES)
        .groupBy(*STATES, "ano")
        .agg(F.count(F.lit(1)).alias("internacoes"), F.sum("_cost").alias("total_valor"))
        .withColumn("parcela", F.col("internacoes") / F.sum("internacoes").over(same_origin))
    )


def normalisation_loss(admissions: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Per billing month, the admissions whose event has a missing or replaced value, by kind of loss.

    `permanencia_zerada` counts stays set to 0 for want of two valid dates in order, not
    same-day stays. One admission may count in several columns.
    """
    rows = admissions.select(
        "ano_cmpt", "mes_cmpt", "munic_res", "munic_mov", "val_tot", clean_text("diag_princ").alias("_cid"),
        parse_compact_date("dt_inter").alias("_in"), parse_compact_date("dt_saida").alias("_out"))
    no_residence, no_treatment = (F.col(c).isNull() for c in STATES)
    losses = {
        "uf_substituida": no_residence & ~no_treatment,
        "sem_uf": no_residence & no_treatment,
        "sem_cid": F.col("_cid").isNull(),
        "sem_data_internacao": F.col("_in").isNull(),
        "permanencia_zerada": ~F.coalesce(F.col("_out") >= F.col("_in"), F.lit(False)),
        "valor_zerado": F.col("val_tot").isNull(),
    }
    return (
        with_known_states(rows, prefixes, STATES)
        .groupBy("ano_cmpt", "mes_cmpt")
        .agg(F.count(F.lit(1)).alias("registros"), *[F.count_if(lost).alias(name) for name, lost in losses.items()])
    )
