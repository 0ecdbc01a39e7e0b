"""Batch-layer and serving rules on small event tables built by the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from admitlake.operators import rollups
from admitlake.operators.extract import filter_billing_year
from admitlake.plans.batch_layer import ServingStore, run_batch_layer, seed
from admitlake.schemas import MASTER_SCHEMA
from admitlake.sources.serving import expire

UTC = dt.timezone.utc


def _events(spark, rows):
    """Archived events with only the fields the rollup reads; the rest are null."""
    names = [f.name for f in MASTER_SCHEMA.fields]
    full = []
    for uf, admitted, cost, stay, died in rows:
        values = dict.fromkeys(names)
        values.update(uf=uf, data_internacao=admitted, valor_aih=cost, dias_permanencia=stay, obito=died,
                      _ingestao_timestamp=dt.datetime(2024, 1, 1, tzinfo=UTC))
        full.append(tuple(values[n] for n in names))
    return spark.createDataFrame(full, MASTER_SCHEMA)


THREE = [("SP", "2020-01-05 00:00:00", 100.0, 4, True), ("SP", "2020-01-06 00:00:00", 50.0, 2, False),
         ("SP", "2020-01-07 00:00:00", -10.0, 0, False)]


def test_three_events_in_one_month(spark):
    row = rollups.monthly_rollup(_events(spark, THREE)).first()
    assert (row.uf, row.ano, row.mes, row.total_internacoes, row.total_obitos) == ("SP", 2020, 1, 3, 1)
    assert row.total_valor == 140.0 and row.tempo_medio_permanencia == 2.0


def test_two_cycles_double_counts_but_keep_the_mean(spark):
    row = rollups.monthly_rollup(_events(spark, THREE + THREE)).first()
    assert (row.total_internacoes, row.total_obitos, row.total_valor, row.tempo_medio_permanencia) == (6, 2, 280.0, 2.0)


def test_admission_month_not_billing_month(spark):
    from admitlake.schemas import AIH_SCHEMA

    values = [None] * len(AIH_SCHEMA.fields)
    values[0], values[1], values[2] = 2020, 1, "20191228"
    admissions = spark.createDataFrame([tuple(values)], AIH_SCHEMA)
    assert filter_billing_year(admissions, 2020, 2020).count() == 1
    row = rollups.monthly_rollup(_events(spark, [("SP", "2019-12-28 00:00:00", 1.0, 0, False)])).first()
    assert (row.ano, row.mes) == (2019, 12)


def test_missing_master_writes_nothing(spark):
    root = tempfile.mkdtemp(prefix="batch-missing-")
    store = ServingStore(spark, os.path.join(root, "serving"))
    control = spark.createDataFrame([("batch", None, 0, "aguardando", "none")],
                                    "tipo_processamento string, ultima_execucao timestamp, offset_kafka bigint, "
                                    "status string, detalhes string")
    seed(store.run_control, control)
    assert run_batch_layer(spark, os.path.join(root, "absent"), store) is None
    empty = os.path.join(root, "empty")
    _events(spark, THREE).where(F.lit(False)).write.parquet(empty)
    assert run_batch_layer(spark, empty, store) is None
    assert store.batch_view.committed_versions() == []
    assert store.run_control.current().first()["status"] == "aguardando"


def test_null_keys_are_set_aside(spark):
    root = tempfile.mkdtemp(prefix="batch-nulls-")
    master = os.path.join(root, "master")
    _events(spark, THREE + [(None, "2020-01-05 00:00:00", 1.0, 1, False), ("SP", None, 1.0, 1, False)]).write.parquet(
        master)
    store = ServingStore(spark, os.path.join(root, "serving"))
    report = run_batch_layer(spark, master, store)
    assert (report.records_read, report.groups, report.null_key_groups) == (5, 3, 2)
    assert [tuple(r) for r in store.batch_view.current().select("uf", "ano", "mes").collect()] == [("SP", 2020, 1)]


def test_speed_row_expires_seven_days_after_its_last_write(spark):
    written = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = spark.createDataFrame([("SP", written)], "uf string, processado_em timestamp")
    ttl = 604_800
    alive = expire(rows, "processado_em", written + dt.timedelta(seconds=ttl - 1), ttl)
    gone = expire(rows, "processado_em", written + dt.timedelta(seconds=ttl), ttl)
    assert alive.count() == 1 and gone.count() == 0
