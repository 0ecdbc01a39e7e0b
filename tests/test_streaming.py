"""The speed layer on a small file log built by the test, micro-batch by micro-batch."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from admitlake.plans.batch_layer import ServingStore, batch_control_row, run_version
from admitlake.schemas import LOG_SCHEMA
from admitlake.sources.eventlog import FileLog, read_log_stream
from admitlake.streaming import bursts, speed_layer

# Micro-batches of (state, record time on 2024-01-01, cost); all events are valid.
BATCHES = [
    [("SP", "00:00:10", 10.0), ("SP", "00:00:30", 20.0), ("RJ", "00:00:40", 5.0)],
    [("SP", "00:00:50", 1.0), ("SP", "00:05:00", 2.0)],
    [("RJ", "00:05:10", 3.0)],
    [("SP", "00:00:20", 100.0), ("SP", "00:04:00", 7.0)],
]


def _record(uf, clock, cost, offset):
    ts = datetime.fromisoformat(f"2024-01-01T{clock}+00:00")
    # A made-up event for the test.
    event = {"id": f"{offset:040x}", "uf": uf, "cid_principal": "A09", "valor_aih": cost, "obito": False,
             "data_internacao": "2024-01-01 00:00:00", "dias_permanencia": 1}
    return (uf.encode(), json.dumps(event).encode(), "hosp-admissions", 0, offset, ts)


def _write_batches(spark, path, batches, start_offset=0):
    offset = start_offset
    for batch in batches:
        rows = []
        for uf, clock, cost in batch:
            rows.append(_record(uf, clock, cost, offset))
            offset += 1
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return offset


def _run(spark, log_path, store, checkpoint):
    stream = read_log_stream(spark, FileLog(log_path), max_per_trigger=1)
    query = speed_layer.start_speed_layer(stream, store, checkpoint, available_now=True)
    speed_layer.run_until_consumed([query])
    return query


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="speed-test-")


def test_late_data_and_running_totals(spark, scratch):
    log_path = os.path.join(scratch, "log")
    _write_batches(spark, log_path, BATCHES)
    store = ServingStore(spark, os.path.join(scratch, "serving"))
    query = _run(spark, log_path, store, os.path.join(scratch, "ckpt"))
    view = {(r.uf, r.janela_inicio.strftime("%H:%M:%S")): (r.total_internacoes, r.total_valor)
            for r in store.speed_view.current().collect()}
    assert len(view) == 11
    assert sum(n for n, _ in view.values()) == 14
    assert view[("SP", "00:00:00")] == (3, 31.0)
    assert view[("SP", "00:04:00")] == (1, 7.0)
    dropped = sum(sum(o.get("numRowsDroppedByWatermark", 0) for o in p["stateOperators"])
                  for p in query.recentProgress if p.get("stateOperators"))
    assert dropped == 2


def test_compaction_keeps_the_same_view(spark, scratch):
    log_path = os.path.join(scratch, "log")
    _write_batches(spark, log_path, BATCHES)
    store = ServingStore(spark, os.path.join(scratch, "serving"))
    stream = read_log_stream(spark, FileLog(log_path), max_per_trigger=1)
    query = speed_layer.start_speed_layer(stream, store, os.path.join(scratch, "ckpt"), available_now=True,
                                          compact_every=2)
    speed_layer.run_until_consumed([query])
    assert store.speed_view.latest_base() is not None
    rows = store.speed_view.current().collect()
    assert len(rows) == 11 and sum(r.total_internacoes for r in rows) == 14


def test_restart_from_checkpoint_matches_uninterrupted(spark, scratch):
    log_path = os.path.join(scratch, "log")
    ckpt = os.path.join(scratch, "ckpt")
    store = ServingStore(spark, os.path.join(scratch, "serving"))
    nxt = _write_batches(spark, log_path, BATCHES[:1])
    _run(spark, log_path, store, ckpt)
    _write_batches(spark, log_path, BATCHES[1:], nxt)
    _run(spark, log_path, store, ckpt)
    rows = store.speed_view.current().collect()
    assert len(rows) == 11 and sum(r.total_internacoes for r in rows) == 14


def test_new_checkpoint_over_an_existing_table_writes_again(spark, scratch):
    log_path = os.path.join(scratch, "log")
    store = ServingStore(spark, os.path.join(scratch, "serving"))
    nxt = _write_batches(spark, log_path, [[("SP", "00:00:10", 1.0)]])
    _run(spark, log_path, store, os.path.join(scratch, "first"))
    _write_batches(spark, log_path, [[("SP", "00:00:11", 1.0)]], nxt)
    _run(spark, log_path, store, os.path.join(scratch, "second"))
    assert [r.total_internacoes for r in store.speed_view.current().collect()] == [2, 2]


def test_batch_runs_between_consumption_counts(spark, scratch):
    log_path, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    store = ServingStore(spark, os.path.join(scratch, "serving"))
    nxt = 0
    for run_time in (datetime(2024, 1, 1), datetime(2024, 1, 2)):
        nxt = _write_batches(spark, log_path, [BATCHES[0]], nxt)
        stream = read_log_stream(spark, FileLog(log_path), max_per_trigger=1)
        query = speed_layer.start_consumption_tracker(stream, store, ckpt, available_now=True)
        speed_layer.run_until_consumed([query])
        store.run_control.upsert(batch_control_row(spark, 5, 1, run_time), run_version(run_time))
        store.run_control.compact()
    rows = {r.tipo_processamento: r.offset_kafka for r in store.control_rows().collect()}
    assert rows == {"batch": None, "speed": 6}


def test_micro_batches_write_running_totals(spark, scratch):
    log_path = os.path.join(scratch, "log")
    _write_batches(spark, log_path, [[("SP", "00:00:10", 1.0)], [("SP", "00:00:11", 2.0)]])
    store = ServingStore(spark, os.path.join(scratch, "serving"))
    _run(spark, log_path, store, os.path.join(scratch, "ckpt"))
    writes = store.speed_view.writes().where(F.minute("janela_inicio") == 0).orderBy("v")
    assert [(r.total_internacoes, r.total_valor) for r in writes.collect()] == [(1, 1.0), (2, 3.0)]


def test_bursts_end_after_a_pause_and_count_copies_once(spark, scratch):
    log_path, found, ckpt = (os.path.join(scratch, name) for name in ("log", "bursts", "ckpt"))
    first = [("SP", f"00:0{m}:00", 1.0) for m in (0, 4, 8)]
    later = [("SP", "00:12:30", 1.0), ("RJ", "00:12:40", 1.0), ("RJ", "00:13:00", 1.0), ("SP", "00:20:00", 1.0), ("SP", "00:21:00", -1.0)]
    end = [[("SP", "02:00:00", -1.0)], [("SP", "04:00:00", -1.0)]]
    start = 0
    # The burst of the first micro-batch goes on after a restart.
    for batches in ([first], [later, *end]):
        start = _write_batches(spark, log_path, batches, start)
        if len(batches) == 1:
            copy = spark.read.parquet(log_path).where("offset = 1").withColumn("offset", F.lit(100).cast("long"))
            copy.withColumn("timestamp", F.expr("timestamp + interval 2 minutes")).write.mode("append").parquet(log_path)
        stream = read_log_stream(spark, FileLog(log_path), max_per_trigger=1)
        speed_layer.run_until_consumed([bursts.start_burst_alerts(stream, found, ckpt, available_now=True)])
    rows = [(r.uf, r.cid, r.inicio.strftime("%H:%M:%S"), r.fim.strftime("%H:%M:%S"), r.internacoes, r.obitos) for r in spark.read.parquet(found).collect()]
    assert rows == [("SP", "A09", "00:00:00", "00:12:30", 4, 0)]
