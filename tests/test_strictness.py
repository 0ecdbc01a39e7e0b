"""Inputs that lenient readers accept: non-JSON payloads, numbers as text, and LIMIT inside quotes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admitlake.functions.codec import decode_payload, decode_records, is_json_object, payload_text
from admitlake.operators.logs import dead_letters
from admitlake.plans.serving import DEFAULT_LIMIT, select_views

# Made-up payloads, deliberately malformed.
NOT_ONE_OBJECT = ['{"uf":"SP"} junk', '{"uf":"SP"}{"uf":"RJ"}', '{"uf":"SP"},{"uf":"RJ"}', "[1]", "7", "", "{bad", '{"uf":"SP"']


@pytest.mark.parametrize("payload", NOT_ONE_OBJECT)
def test_payload_must_be_one_object(spark, payload):
    table = spark.createDataFrame([(payload,)], "value string").select(F.col("value").cast("binary").alias("value"))
    assert table.select(decode_payload("value").alias("event")).first().event is None


@pytest.mark.parametrize("payload", ['{"uf":"SP"}\n', ' \t{"uf":"SP"}\r\n', '{"uf":"SP","more":[{"a":"}]"}]}'])
def test_white_space_and_unknown_fields_are_no_fault(spark, payload):
    table = spark.createDataFrame([(payload,)], "value string").select(F.col("value").cast("binary").alias("value"))
    found = table.select(decode_payload("value").alias("event"), is_json_object(payload_text("value")).alias("is_object")).first()
    assert found.event.uf == "SP" and found.is_object


@pytest.mark.parametrize("cost", ['"NaN"', '"Infinity"', "NaN", "-Infinity"])
def test_cost_must_be_a_number(spark, cost):
    payload = f'{{"uf":"SP","valor_aih":{cost}}} '
    table = spark.createDataFrame([(payload,)], "value string").select(F.col("value").cast("binary").alias("value"))
    event = table.select(decode_payload("value").alias("event")).first().event
    assert event is None or (event.uf, event.valor_aih) == ("SP", None)


@pytest.mark.parametrize("state", ["12", "true", '{"a":1}', '["SP"]', "null"])
def test_text_field_must_be_text(spark, state):
    payload = f'{{"uf":{state},"idade":7,"cnes":"12"}}'
    table = spark.createDataFrame([(payload,)], "value string").select(F.col("value").cast("binary").alias("value"))
    event = table.select(decode_payload("value").alias("event")).first().event
    assert (event.uf, event.idade, event.cnes) == (None, 7, "12")


def test_invalid_bytes_are_replaced_but_reported(spark):
    # Made-up payload with a byte that is no UTF-8.
    payload = b'{"uf":"S\xff","cid_principal":"A00","valor_aih":1.5}'
    log = spark.createDataFrame([("t", 0, 0, bytearray(payload))], "topic string, partition int, offset long, value binary")
    assert log.select(decode_payload("value").alias("event")).first().event.uf == "S\ufffd"
    assert [r.reason for r in dead_letters(log).collect()] == ["parse_error"]


@pytest.mark.parametrize("where", ["'limit'", r"'it\'s limit'", "'x' -- limit 900", "'x' /* limit */"])
def test_limit_inside_quotes_is_no_limit(spark, where):
    views = {"many": spark.range(700).withColumn("name", F.lit("a"))}
    assert select_views(spark, views, f"SELECT * FROM many WHERE name <> {where}\n").count() == DEFAULT_LIMIT
    assert select_views(spark, views, "SELECT * FROM many LIMIT 60").count() == 60


def test_records_decode_like_single_payloads(spark):
    # Made up for the test: texts that read like other JSON values, and other values in text fields.
    values = ['"A09"', '"12"', "12", "-1.50", "1e3", "true", '"true"', "null", '{"a": 1}', '"{"', "[1]", '""', '"12\\n"', '" 12"', '"\\u0031"']
    payloads = [f'{{"uf": {v}, "cnes": {v}, "valor_aih": 1.0, "raw_aih": {{"cnes": 7}}}}' for v in values]
    payloads += ['{"uf": "SP"} {"uf": "RJ"}', '{"uf": "SP"}, {"uf": "RJ"}', "[1]", "", '{"uf": 1, "uf": "SP"}', '{"uf": "SP", "uf": 1}']
    log = spark.createDataFrame([(n, bytearray(p.encode())) for n, p in enumerate(payloads)] + [(99, None)], "offset long, value binary")
    fields = ["uf", "cnes", "valor_aih"]
    decoded = decode_records(log, ["offset"], fields)
    single = log.select("offset", decode_payload("value").alias("event")).select("offset", *[f"event.{f}" for f in fields])
    assert sorted(map(repr, decoded.collect())) == sorted(map(repr, single.collect()))
    assert {r.uf for r in decoded.where("offset < 8").collect()} == {"A09", "12", "true", None}
    # A transform would copy each parsed event.
    assert "transform(" not in decoded._jdf.queryExecution().optimizedPlan().toString()
