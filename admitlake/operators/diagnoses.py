"""Diagnoses that occur together in the same admissions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.functions.text import strip_whitespace

DIAGNOSIS_COLUMNS = ["diag_princ", "diag_secun", *(f"diagsec{i}" for i in range(1, 10))]
# A combination is reported when one admission in this many has it.
ONE_IN = 1000


def diagnosis_combinations(admissions: DataFrame) -> DataFrame:
    """Sets of two or more diagnosis categories that one admission in 1,000 has in full, and their lift.

    A category is a letter and two digits, the beginning of a code; anything else is ignored.
    `elevacao` says how many times more often the set occurs than if its categories were
    independent of each other.
    """
    codes = F.array(*[F.translate(F.substring(strip_whitespace(c), 1, 3), ascii_lowercase, ascii_uppercase) for c in DIAGNOSIS_COLUMNS])
    sets = admissions.select(F.array_distinct(F.filter(codes, lambda c: c.rlike("^[A-Z][0-9]{2}$"))).alias("items"))
    total = sets.count()
    # Half an admission less than needed, so that rounding never costs a set; the exact test follows.
    least = max(0.0, (total / ONE_IN - 0.5) / max(1, total))
    found = FPGrowth(itemsCol="items", minSupport=least).fit(sets).freqItemsets.where(F.col("freq") * ONE_IN >= total)
    found = found.select(F.array_sort("items").alias("items"), "freq").persist()
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("parcela"))
    several = found.where(F.size("items") > 1).select(
        F.array_join("items", ",").alias("diagnosticos"), F.size("items").alias("tamanho"), F.col("freq").alias("internacoes"), F.explode("items").alias("item"))
    return several.join(single, "item").groupBy("diagnosticos", "tamanho", "internacoes").agg(
        (F.first("internacoes") / total / F.product("parcela")).alias("elevacao"))
