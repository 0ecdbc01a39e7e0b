"""Serving-table reads compared with DuckDB, and batch-layer runs checked against their rules."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from admitlake.plans import monthly, serving
from admitlake.plans.batch_layer import RUN_DETAILS, ServingStore
from admitlake.schemas import SPEED_VIEW_KEY
from admitlake.sources.serving import ServingTable
from admitlake.streaming.speed_layer import upsert_batch
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (serving.speed_view_current, serving.SPEED_VIEW_CURRENT_SQL),
    (serving.microbatch_upsert, serving.MICROBATCH_UPSERT_SQL),
    (serving.master_compaction, serving.MASTER_COMPACTION_SQL),
    (serving.view_expire, serving.VIEW_EXPIRE_SQL),
    (serving.view_preview, serving.VIEW_PREVIEW_SQL),
    (serving.serving_preview, serving.SERVING_PREVIEW_SQL),
    (serving.state_month_lookup, serving.STATE_MONTH_LOOKUP_SQL),
    (serving.state_window_lookup, serving.STATE_WINDOW_LOOKUP_SQL),
    (serving.merged_serving, serving.MERGED_SERVING_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duckdb_frame(data_dir, sql))


def _metrics(df):
    cols = ["uf", "ano", "mes", "total_internacoes", "total_obitos", "total_valor", "tempo_medio_permanencia"]
    return df.select(*cols)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_batch_run_upserts_over_current_view(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    out = serving.batch_layer_run(spark, sf001)
    rollup = monthly.monthly_rollup(spark, sf001)
    keyed = rollup.where(F.col("uf").isNotNull() & F.col("ano").isNotNull() & F.col("mes").isNotNull())
    current = spark.read.parquet(f"{sf001}/batch_view_current.parquet")
    untouched = current.join(keyed.select("uf", "ano", "mes"), ["uf", "ano", "mes"], "left_anti")
    expected = keyed.unionByName(_metrics(untouched))

    def rounded(df):
        return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)

    assert rounded(_metrics(out)) == rounded(expected)
    assert out.where(F.col("versao_batch") != 1).count() == 0
    assert out.select("uf", "ano", "mes").distinct().count() == out.count()


def test_rerun_leaves_metrics_unchanged(spark, sf001):
    once = _metrics(serving.batch_layer_run(spark, sf001)).collect()
    twice = _metrics(serving.batch_layer_rerun(spark, sf001)).collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice), key=str)


def test_run_control_records_counts(spark, sf001):
    rows = {r["tipo_processamento"]: r for r in serving.run_control_update(spark, sf001).collect()}
    given = {r["tipo_processamento"]: r for r in
             spark.read.parquet(f"{sf001}/run_control.parquet").collect()}
    counts = monthly.run_counts(spark, sf001).first()
    batch = rows["batch"]
    assert batch["status"] == "sucesso"
    assert batch["detalhes"] == RUN_DETAILS.format(records=counts["records_read"], groups=counts["groups"])
    assert batch["offset_kafka"] == given["batch"]["offset_kafka"]
    assert rows["speed"].asDict() == given["speed"].asDict()


def test_breakdowns_sum_to_totals(spark, odd_dir):
    out = serving.batch_view_with_breakdowns(spark, odd_dir)
    assert out.where(F.col("uf").isNull() | F.col("ano").isNull() | F.col("mes").isNull()).count() == 0
    assert out.where(F.col("internacoes_por_cid").isNull()).count() == 0
    bands = monthly.monthly_by_age_band(spark, odd_dir)
    folded = out.select("uf", "ano", "mes", F.explode("internacoes_por_faixa_etaria").alias("faixa_etaria",
                                                                                         "internacoes"))
    assert sorted(map(tuple, folded.collect()), key=str) == sorted(map(tuple, bands.collect()), key=str)


def test_view_select_refuses_non_select(spark, sf001):
    views = serving.serving_views(spark, sf001)
    with pytest.raises(ValueError):
        serving.select_views(spark, views, "DROP TABLE batch_view")
    with pytest.raises(Exception):
        serving.select_views(spark, views, "SELECT 1; DROP TABLE batch_view")
    assert serving.select_views(spark, views, "select * from batch_view", limit=501).count() == 500
    assert serving.select_views(spark, views, "select * from batch_view", limit=-5).count() == 1
    assert serving.select_views(spark, views, "select * from batch_view limit 600").count() == 600


def test_clamp_limit():
    assert [serving.clamp_limit(x) for x in (-5, 0, 50, 501)] == [1, 1, 50, 500]


def test_upserts_retries_partial_columns_and_compaction(spark):
    import tempfile

    from admitlake.sources.serving import ServingTable
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("a", T.LongType()),
                           T.StructField("b", T.StringType())])
    table = ServingTable(spark, tempfile.mkdtemp(prefix="serving-test-"), schema, ["k"])
    table.upsert(spark.createDataFrame([("A", 1, "x"), ("B", 2, "y")], schema), 1)
    table.upsert(spark.createDataFrame([("B", 3, "z"), ("C", 4, "w")], schema), 2)
    assert not table.upsert(spark.createDataFrame([("B", 99, "bad")], schema), 2)
    # What an attempt left that failed before its commit is never read.
    lost = spark.createDataFrame([("X", 1, "lost")], schema).write
    lost.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/block=0/v=3/try=9")
    table.upsert(spark.createDataFrame([("A", 5)], "k string, a bigint"), 3)
    expected = {("A", 5, "x"), ("B", 3, "z"), ("C", 4, "w")}
    assert set(map(tuple, table.current().collect())) == expected
    assert table.compact() == 3
    assert table.committed_versions() == []
    assert set(map(tuple, table.current().collect())) == expected
    table.upsert(spark.createDataFrame([("C", 7, "v")], schema), 4)
    assert set(map(tuple, table.current().collect())) == {("A", 5, "x"), ("B", 3, "z"), ("C", 7, "v")}
    with pytest.raises(ValueError):
        table.upsert(spark.createDataFrame([("D", 1, "u")], schema), 0)


def test_merged_view_and_run_report(spark, sf001):
    merged = serving.merged_view_current(spark, sf001)
    assert merged.where(F.col("fonte") != "batch").count() == 0
    report = serving.batch_run_report(spark, sf001).first()
    counts = monthly.run_counts(spark, sf001).first()
    assert report["records_read"] == counts["records_read"] and report["groups"] == counts["groups"]
    nulls = monthly.null_key_groups(spark, sf001).count()
    assert report["null_key_groups"] == nulls
    assert merged.count() == counts["groups"] - nulls


def test_micro_batches_one_by_one_give_what_one_aggregate_gives(spark, tmp_path):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rng = random.Random(3)
    rows = [(batch, uf, start, start + timedelta(minutes=1), rng.randint(1, 9), 0, 1.0, None, start)
            for batch in (1, 2, 4, 5) for uf in rng.sample(["SP", "RJ", "MG", ""], 2)]
    schema = ("batch_id long, uf string, janela_inicio timestamp, janela_fim timestamp, total_internacoes long, total_obitos long, "
              "total_valor double, internacoes_por_cid map<string,long>, processado_em timestamp")
    writes = spark.createDataFrame([*rows, rows[0]], schema)
    writes.write.parquet(f"{tmp_path}/speed_view_writes.parquet")
    table = ServingStore(spark, f"{tmp_path}/serving").speed_view
    apply = upsert_batch(table)
    # Batch 3 is empty, and batch 2 comes twice.
    for batch in (1, 2, 3, 2, 4, 5):
        apply(writes.where(F.col("batch_id") == batch).drop("batch_id", "internacoes_por_cid").distinct(), batch)
    assert table.committed_versions() == [2, 3, 5, 6]
    columns = ["uf", "janela_inicio", "total_internacoes"]
    expected = serving.microbatch_upsert(spark, str(tmp_path)).select(*columns).collect()
    assert sorted(table.current().select(*columns).collect()) == sorted(expected)


def test_compacted_history_reads_the_same_and_takes_later_batches(spark, odd_dir, tmp_path):
    writes = serving.speed_writes(spark, odd_dir)
    table = ServingTable(spark, f"{tmp_path}/base", serving.COMPACTED_SCHEMA, SPEED_VIEW_KEY)
    version = serving.compact_history(table, writes)
    columns = serving.SPEED_VIEW_COLUMNS
    before = sorted(serving.speed_view_latest(writes).select(*columns).collect(), key=str)
    assert sorted(table.current().select(*columns).collect(), key=str) == before
    assert table.current().agg(F.sum("rows_before")).first()[0] == writes.count()

    again = ServingTable(spark, f"{tmp_path}/again", serving.COMPACTED_SCHEMA, SPEED_VIEW_KEY)
    serving.compact_history(again, table.current())
    assert sorted(again.current().select(*columns).collect(), key=str) == before
    assert {r.rows_before for r in again.current().collect()} == {1}

    one = table.current().where("uf IS NOT NULL").limit(1).withColumn("total_obitos", F.lit(-7).cast("long")).checkpoint()
    assert table.upsert(one, version + 1) and not table.upsert(one, version + 1)
    assert table.current().where("total_obitos = -7").count() == 1
    assert table.current().count() == len(before)


def test_compacting_an_empty_history(spark, odd_dir, tmp_path):
    table = ServingTable(spark, f"{tmp_path}/base", serving.COMPACTED_SCHEMA, SPEED_VIEW_KEY)
    assert serving.compact_history(table, serving.speed_writes(spark, odd_dir).limit(0)) == 0
    assert table.current().count() == 0
