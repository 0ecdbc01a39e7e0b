"""Reports on hospital stays: beds in use per day, and patients who come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlake.functions.dates import parse_compact_date
from admitlake.functions.demographics import death_flag, decode_sex
from admitlake.functions.text import clean_text

# A new stay this many days after a discharge at most is a readmission.
READMISSION_DAYS = 30
PATIENT = ["nascimento", "cep", "sexo"]


def stays(admissions: DataFrame, **more: Column) -> DataFrame:
    """Distinct stays with both dates in order; a row billed again is the same stay.

    `more` columns tell stays apart, too.
    """
    rows = admissions.select(
        clean_text("n_aih").alias("n_aih"), clean_text("cnes").alias("cnes"), parse_compact_date("dt_inter").alias("entrada"),
        parse_compact_date("dt_saida").alias("saida"), *[c.alias(name) for name, c in more.items()])
    return rows.where(F.col("saida") >= F.col("entrada")).distinct()


def bed_occupancy(admissions: DataFrame) -> DataFrame:
    """Each hospital's runs of days with the same number of patients in its beds, days without any left out.

    A patient takes a bed from the day of admission to the day before discharge, at least one
    day. Arrivals and departures are summed per day first, so a stay of any length is two rows,
    and the running count of a hospital sees no more rows than there are days.
    """
    free_again = F.greatest("saida", F.date_add("entrada", 1))
    changes = stays(admissions).select("cnes", F.inline(F.array(
        F.struct(F.col("entrada").alias("de"), F.lit(1).alias("mudanca")), F.struct(free_again.alias("de"), F.lit(-1).alias("mudanca")))))
    per_day = changes.groupBy("cnes", "de").agg(F.sum("mudanca").alias("mudanca")).where("mudanca != 0")
    by_day = Window.partitionBy("cnes").orderBy("de")
    return per_day.select(
        "cnes", "de", F.date_sub(F.lead("de").over(by_day), 1).alias("ate"), F.sum("mudanca").over(by_day).alias("pacientes")
    ).where("pacientes > 0")


def readmission_rate(admissions: DataFrame) -> DataFrame:
    """Per hospital: discharges alive, those followed by another stay within 30 days in any hospital, and their share.

    Patients are told apart by birth date, postal code and sex; stays without one of them are
    left out. A patient's next stays are looked up in one row per day, not stay by stay.
    """
    rows = stays(admissions, nascimento=parse_compact_date("nasc"), cep=clean_text("cep"), sexo=decode_sex("sexo"), obito=death_flag("morte"))
    # Cleaned numbers are never empty, so empty text stands for a missing one.
    rows = rows.dropna(subset=PATIENT).withColumn("n_aih", F.coalesce("n_aih", F.lit("")))
    days = rows.select(*PATIENT, F.col("entrada").alias("dia"), "n_aih").unionByName(
        rows.select(*PATIENT, F.col("saida").alias("dia"), F.lit(None).cast("string").alias("n_aih")))
    days = days.groupBy(*PATIENT, "dia").agg(F.min("n_aih").alias("menor"), F.max("n_aih").alias("maior"))
    ahead = Window.partitionBy(*PATIENT).orderBy(F.unix_date("dia")).rangeBetween(1, READMISSION_DAYS)
    following = days.select(*PATIENT, F.col("dia").alias("saida"), F.min("menor").over(ahead).alias("menor"), F.max("maior").over(ahead).alias("maior"))
    # Another number is among those that follow if the least or the greatest of them is another.
    again = F.coalesce((F.col("menor") != F.col("n_aih")) | (F.col("maior") != F.col("n_aih")), F.lit(False))
    counted = rows.join(following, [*PATIENT, "saida"]).groupBy("cnes").agg(
        F.count_if(~F.col("obito")).alias("altas"), F.count_if(~F.col("obito") & again).alias("readmissoes"))
    return counted.withColumn("taxa", F.when(F.col("altas") > 0, F.col("readmissoes") / F.col("altas")))
