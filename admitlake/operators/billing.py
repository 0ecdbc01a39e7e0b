"""Admissions billed far from what their procedure usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.functions.text import first_non_blank

# A procedure is judged from this many admissions on.
LEAST_ADMISSIONS = 30
# Robust deviations from the procedure's centre beyond which a cost stands out.
LARGEST_DEVIATION = 3.0
# The median distance from the median, times this, is the standard deviation of a normal distribution.
TO_STANDARD_DEVIATION = 1.4826


def billing_outliers(admissions: DataFrame) -> DataFrame:
    """Admissions whose cost, on a log scale, is over 3 robust deviations from their procedure's median.

    The medians are exact. They are taken over each procedure's distinct costs with their
    counts, so a procedure with very many admissions is summed up before it is sorted.
    """
    rows = admissions.select("n_aih", "cnes", first_non_blank("proc_rea", "proc_solic").alias("procedimento"), "val_tot")
    rows = rows.where("procedimento is not null and val_tot > 0")
    costs = rows.groupBy("procedimento", "val_tot").agg(F.count(F.lit(1)).alias("n")).withColumn("log", F.log(F.col("val_tot").cast("double")))
    centres = costs.groupBy("procedimento").agg(F.percentile("log", F.lit(0.5), F.col("n")).alias("centro"), F.sum("n").alias("total"))
    centres = centres.where(F.col("total") >= LEAST_ADMISSIONS).drop("total")
    distances = costs.join(centres, "procedimento").withColumn("distancia", F.abs(F.col("log") - F.col("centro")))
    spreads = distances.groupBy("procedimento", "centro").agg(
        (TO_STANDARD_DEVIATION * F.percentile("distancia", F.lit(0.5), F.col("n"))).alias("dispersao")).where("dispersao > 0")
    deviation = (F.log(F.col("val_tot").cast("double")) - F.col("centro")) / F.col("dispersao")
    return rows.join(spreads, "procedimento").withColumn("desvio", deviation).where(F.abs("desvio") > LARGEST_DEVIATION).select(
        "n_aih", "cnes", "procedimento", "val_tot", F.exp("centro").alias("valor_tipico"), "desvio")
