"""Scalar rules on small rows built by the test, including awkward values."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from admitlake.functions import dates, demographics, text
from admitlake.functions.codec import decode_records
from admitlake.schemas import LOG_SCHEMA


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], f"i int, {ddl}")
    return [r["out"] for r in df.select("i", expr.alias("out")).orderBy("i").collect()]


def test_clean_text_matches_python_strip(spark):
    samples = [" A09 ", "\tA09\n", "", " ", None, "\x1cA\x1f", "　x ", "a b", "  "]
    got = _one(spark, [(s,) for s in samples], "s string", text.clean_text("s"))
    assert got == [(s.strip() or None) if s is not None else None for s in samples]


def test_lenient_int_and_money(spark):
    assert _one(spark, [(" 7 ",), ("1.9",), ("x",), (None,)], "s string", text.lenient_int("s")) == [7, None, None, None]
    assert _one(spark, [(1.9,), (None,)], "d double", text.lenient_int("d")) == [1, None]
    assert _one(spark, [(" 7 ",), ("x",), (None,), ("-1",)], "s string", text.money_or_zero("s")) == [7.0, 0.0, 0.0, -1.0]


def test_compact_dates(spark):
    values = ["20200229", " 20200229 ", "20210229", "20201301", "00000000", "00000101", "2020011", "2020-1-1", None]
    got = _one(spark, [(v,) for v in values], "s string", dates.parse_compact_date("s"))
    assert got == [dt.date(2020, 2, 29), dt.date(2020, 2, 29)] + [None] * 7
    assert _one(spark, [("20200229",), ("x",)], "s string", dates.format_event_date("s")) == [
        "2020-02-29 00:00:00", None]


def test_length_of_stay(spark):
    pairs = [("20200228", "20200301"), ("20200228", "20200228"), ("20200301", "20200228"), ("x", "20200301"),
             (None, None)]
    assert _one(spark, pairs, "a string, b string", dates.length_of_stay("a", "b")) == [2, 0, 0, 0, 0]


def test_sex_age_band_icu_death(spark):
    assert _one(spark, [(1,), (2,), (3,), (0,), (9,), (None,)], "c int", demographics.decode_sex("c")) == [
        "M", "F", "F", None, None, None]
    ages = [(20, 2), (11, 3), (34, 4), (34, None), (3, 5), (104, 5), (None, 5), (None, 2)]
    assert _one(spark, ages, "a int, u int", demographics.age_years("a", "u")) == [0, 0, 34, 34, 100, 104, None, None]
    bands = [(-1,), (0,), (4,), (5,), (19,), (20,), (79,), (80,), (None,)]
    assert _one(spark, bands, "a int", demographics.age_band("a")) == [
        "0-4", "0-4", "0-4", "5-9", "15-19", "20-29", "70-79", "80+", None]
    icu = [(1, 0, decimal.Decimal("0")), (0, 75, None), (None, None, decimal.Decimal("0.01")),
           (0, 0, decimal.Decimal("0")), (-1, 0, decimal.Decimal("0")), (None, None, None)]
    assert _one(spark, icu, "a int, b int, c decimal(12,2)", demographics.icu_flag("a", "b", "c")) == [
        True, True, True, False, False, False]
    assert _one(spark, [(1,), (0,), (2,), (None,)], "m int", demographics.death_flag("m")) == [True, False, False, False]


def test_decode_keeps_fitting_fields_only(spark):
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up payloads for the test: a good one, mistyped fields, junk, invalid UTF-8 and an array.
    payloads = [b'{"uf": "SP", "idade": 12, "valor_aih": 1.5, "extra": {"x": [1]}}',
                b'{"uf": "SP", "idade": "doze", "valor_aih": "1.234,56"}',
                b"{bad", b"", b'{"uf": "S\xffP"}', b"[1, 2]", None]
    log = spark.createDataFrame([(None, p, "t", 0, i, ts) for i, p in enumerate(payloads)], LOG_SCHEMA)
    rows = decode_records(log, ["offset"], ["uf", "idade", "valor_aih"]).orderBy("offset").collect()
    assert [(r.uf, r.idade, r.valor_aih) for r in rows] == [
        ("SP", 12, 1.5), ("SP", None, None), (None, None, None), (None, None, None), ("S\ufffdP", None, None),
        (None, None, None), (None, None, None)]


@pytest.mark.parametrize("bad", ["2024010", "2024-01-01", "x"])
def test_date_bounds_are_refused(bad):
    from admitlake.operators.extract import check_compact_date

    with pytest.raises(ValueError):
        check_compact_date(bad, "start date")


def test_identifiers_are_refused():
    from admitlake.sources.tables import check_identifier

    for bad in ["1aih", "aih;drop", "a-b", "", "a b"]:
        with pytest.raises(ValueError):
            check_identifier(bad, "table")
    assert check_identifier("_aih2", "table") == "_aih2"


def test_sort_spec(spark):
    from admitlake.operators.extract import parse_sort_spec

    cols = ["a", "b", "c"]
    assert parse_sort_spec("", cols + ["ano_cmpt", "mes_cmpt", "dt_inter", "dt_saida", "n_aih"])[0] == ("ano_cmpt", False)
    assert parse_sort_spec("b,-a", cols) == [("b", False), ("a", True)]
    with pytest.raises(ValueError):
        parse_sort_spec("zz", cols)
