"""The death-risk model: one score per distinct id, and held-out ranking quality."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from admitlake.plans.risk import death_risk_model


def test_held_out_auc(spark, sf001):
    scored = death_risk_model(spark, sf001)
    archived = spark.read.parquet(f"{sf001}/master_events.parquet").where("id IS NOT NULL AND obito IS NOT NULL")
    labels = archived.groupBy("id").agg(F.max(F.col("obito").cast("double")).alias("label"))
    assert scored.count() == labels.count()
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    held = scored.join(labels, "id").where("held_out")
    assert held.where(~F.substring("id", 1, 1).isin(*"cdef")).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(held)
    assert auc >= 0.75


def test_scores_in_a_session_that_has_observed_a_query(spark, sf0001):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    scored = death_risk_model(spark, sf0001)
    assert scored.where("risk between 0 and 1").count() == scored.count() > 0
