"""Reports on a few made-up rows, with the expected rows worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from admitlake.operators import extract, flows, logs, rollups
from admitlake.plans.serving import speed_view_latest
from admitlake.sources.tables import billing_slices

START = datetime(2024, 1, 1, 12, 0, 0)
EVENT = ("id string, uf string, data_internacao string, cid_principal string, valor_aih double, obito boolean, "
         "dias_permanencia int, cnes string, faixa_etaria string, sexo string, _ingestao_timestamp timestamp, "
         "replay_sequence long")
LOG = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def events(spark, *given):
    """Events of (id, state, diagnosis, death, hospital), all admitted in March 2024 at a cost of 10."""
    full = [(i, uf, "2024-03-05 00:00:00", cid, 10.0, dead, 2, cnes, "20-29", "F", START, n)
            for n, (i, uf, cid, dead, cnes) in enumerate(given)]
    return spark.createDataFrame(full, EVENT)


def log(spark, *given):
    """Log records of (partition, offset, payload, seconds after the start)."""
    full = [("t", p, o, None, None if v is None else bytearray(v.encode()), START + timedelta(seconds=s))
            for p, o, v, s in given]
    return spark.createDataFrame(full, LOG)


def test_repeated_events(spark):
    data = events(spark, ("a", "SP", "I10", True, "h1"), ("a", "SP", "I10", True, "h1"), ("b", "SP", "J18", False, "h1"),
                  (None, "SP", "J18", False, "h2"), (None, "SP", "J18", False, "h2"))
    assert rows(rollups.monthly_rollup_dedup(data), "uf", "ano", "mes", "total_internacoes", "total_obitos") == [
        ("SP", 2024, 3, 4, 1)]
    assert rows(rollups.replay_inflation(data)) == [("SP", 2024, 3, 5, 2, 1)]


def test_top_diagnoses_break_ties_by_code(spark):
    data = events(spark, *[(str(i), "SP", c, False, "h") for i, c in enumerate(["B", "A", "C", "C", "D"])])
    assert rows(rollups.top_diagnoses_by_state(data, 2)) == [("SP", 1, "C", 2), ("SP", 2, "A", 1)]


def test_expected_deaths_come_from_the_stratum(spark):
    data = events(spark, ("a", "SP", "i10", True, "h1"), ("a", "SP", "I10", True, "h1"), ("b", "SP", "I20", False, "h1"),
                  ("c", "SP", "I30", False, "h2"), ("d", "SP", "I30", False, "h2"), ("e", "SP", "J1", False, "h3"))
    assert rows(rollups.hospital_mortality(data)) == [
        ("h1", 2, 1, 0.5, 2.0), ("h2", 2, 0, 0.5, 0.0), ("h3", 1, 0, 0.0, None)]


def test_flows_between_states(spark):
    raw = spark.createDataFrame(
        [("35x", "33x", "20240105", "20240101", None, "A", 2024, 1), (" 35", "35", "20240105", "20240105", 5.0, " ", 2024, 1),
         ("99", "33", "bad", "20240105", -1.0, "A", 2024, 1), (None, "9", None, None, 2.0, "A", None, 1)],
        "munic_res string, munic_mov string, dt_inter string, dt_saida string, val_tot double, diag_princ string, "
        "ano_cmpt int, mes_cmpt int")
    prefixes = spark.createDataFrame([("35", "SP"), ("33", "RJ")], "prefixo string, uf string")
    assert rows(flows.patient_flow(raw, prefixes)) == [
        ("SP", "RJ", 2024, 1, 0.0, 0.5), ("SP", "SP", 2024, 1, 5.0, 0.5),
        (None, "RJ", None, 1, -1.0, 0.5), (None, None, None, 1, 2.0, 0.5)]
    assert rows(flows.normalisation_loss(raw, prefixes)) == [
        (2024, 1, 3, 1, 0, 1, 1, 2, 1), (None, 1, 1, 0, 1, 0, 1, 1, 0)]


def test_chunks_repeat_in_each_cycle(spark):
    positioned = spark.createDataFrame([(1, "20240103"), (2, " "), (3, "20240101")], "position long, dt_inter string")
    assert rows(extract.chunk_summary(positioned, 3, 2, 2)) == [
        (1, 0, 2, 2, "20240103", "20240103"), (1, 1, 1, 3, "20240101", "20240101"),
        (2, 0, 2, 5, "20240103", "20240103"), (2, 1, 1, 6, "20240101", "20240101")]
    chunks = positioned.select(extract.chunk_of("position", 2).alias("chunk"))
    assert rows(chunks) == [(0,), (0,), (1,)]


def test_log_health(spark):
    data = log(spark, (0, 0, "abc", 0), (0, 1, "abc", 59), (0, 5, None, 60), (1, 0, "abc", 0))
    assert rows(logs.duplicate_records(data)) == [("t", 0, 1, 0)]
    assert rows(logs.log_throughput(data), "messages", "bytes", "messages_per_s") == [(1, 0, 1 / 60), (3, 9, 3 / 60)]
    committed = spark.createDataFrame([("g", "t", 0, 2), ("g", "t", 1, 9), ("g", "t", 7, 0)],
                                      "group_id string, topic string, partition int, committed_offset long")
    assert rows(logs.consumer_lag(data, committed)) == [
        ("g", "t", 0, 2, 6, 4, "green"), ("g", "t", 1, 9, 1, 0, "green"), ("g", "t", 7, 0, 0, 0, "green")]


def test_late_records_look_back_across_offset_blocks(spark):
    data = log(spark, (0, 0, "a", 500), (0, 1, "b", 379), (0, 2, "c", 380), (1, 3, "d", 0))
    assert rows(logs.late_records(data), "partition", "offset", "lateness_s") == [(0, 1, 121.0)]
    prior = {(r.partition, r.offset): r.prior_max for r in logs.prior_max_time(data, block=1).collect()}
    assert prior[(0, 2)] == START + timedelta(seconds=500) and prior[(1, 3)] is None


def test_rejected_records_stay_in_the_gap(spark):
    data = log(spark, (0, 0, '{"uf":"SP","cid_principal":"A","valor_aih":0}', 0), (0, 1, '{"uf":"SP","valor_aih":1}', 0), (0, 2, "x", 0))
    decoded = rollups.with_period(logs.decode_log(data, ["uf", "cid_principal", "valor_aih", "data_internacao"]))
    assert rows(logs.validation_gap(decoded)) == [("SP", None, None, 2, 1, 1), (None, None, None, 1, 0, 1)]


def test_latest_write_wins(spark):
    writes = spark.createDataFrame(
        [("SP", START, START, 1, 0, 1.0, START, 1), ("SP", START, START, 3, 0, 3.0, START, 2),
         ("SP", START, START, 2, 0, 2.0, START - timedelta(seconds=1), 3)],
        "uf string, janela_inicio timestamp, janela_fim timestamp, total_internacoes long, total_obitos long, "
        "total_valor double, processado_em timestamp, batch_id long")
    assert rows(speed_view_latest(writes), "total_internacoes", "batch_id") == [(3, 2)]


def test_each_admission_is_in_one_billing_slice(spark):
    periods = [(y, m) for y in (None, 1999, 2000, 2001, 2002) for m in (None, 0, 1, 12, 13)]
    table = spark.createDataFrame(periods, "ano_cmpt int, mes_cmpt int")
    met = sum((F.coalesce(F.expr(f"({s})").cast("int"), F.lit(0)) for s in billing_slices(2000, 2001)), F.lit(0))
    assert {r.n for r in table.select(met.alias("n")).collect()} == {1}
