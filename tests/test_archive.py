"""Publishing and archive reads: exact round trips and the rules of the published records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from admitlake.operators.numbering import number_rows
from admitlake.plans import source
from admitlake.sources.eventlog import FileLog


def test_merged_from_batch_copies_every_row(spark, odd_dir):
    from admitlake.plans import serving

    out = serving.merged_from_batch(spark, odd_dir)
    current = spark.read.parquet(f"{odd_dir}/batch_view_current.parquet")
    cols = ["uf", "ano", "mes", "total_internacoes", "total_obitos", "total_valor", "tempo_medio_permanencia"]
    assert out.where(F.col("fonte") != "batch").count() == 0
    assert out.select(*cols).exceptAll(current.select(*cols)).count() == 0
    assert current.select(*cols).exceptAll(out.select(*cols)).count() == 0


def test_columns_computed_in_order_are_computed_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def doubled(value):
        calls.add(1)
        return 2 * value

    numbered = number_rows(spark.range(1000), [F.col("id").desc()], computed={"twice": doubled("id")})
    assert numbered.where("pos = 1000 - id AND twice = 2 * id").count() == 1000
    assert calls.value == 1000
