"""The death-risk report: a model learned from the archived events, scoring every admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitlake.operators import risk
from admitlake.sources.tables import read_table


def death_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archived admission's learned in-hospital death risk, with held-out ids flagged."""
    data = risk.examples(read_table(spark, data_dir, "master_events")).persist()
    model = risk.train(data)
    return risk.score(model, data)
