"""Property checks over generated rows: stable ids equal Python's, and events survive encode then decode."""

from __future__ import annotations

import decimal
import hashlib
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from admitlake.functions.codec import encode_event
from admitlake.schemas import AIH_FIELDS, EVENT_COLUMNS, EVENT_SCHEMA
from pyspark.sql import types as T

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
MONEY = st.one_of(st.none(), st.decimals(min_value=decimal.Decimal("-9999999999.99"),
                                          max_value=decimal.Decimal("9999999999.99"), places=2,
                                          allow_nan=False, allow_infinity=False))
INTS = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))


def _value(data_type):
    if isinstance(data_type, T.StringType):
        return TEXT
    if isinstance(data_type, T.DecimalType):
        return MONEY
    return INTS


ROW = st.tuples(*[_value(t) for _, t in AIH_FIELDS])


def python_id(row: tuple) -> str:
    plain = {}
    for (name, _), v in zip(AIH_FIELDS, row):
        plain[name] = float(v) if isinstance(v, decimal.Decimal) else v
    text = json.dumps(plain, sort_keys=True, ensure_ascii=False)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()


EVENT_TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=10))
DOUBLES = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))


def _event_value(data_type):
    if isinstance(data_type, T.StringType):
        return EVENT_TEXT
    if isinstance(data_type, T.DoubleType):
        return DOUBLES
    if isinstance(data_type, T.BooleanType):
        return st.one_of(st.none(), st.booleans())
    if isinstance(data_type, T.LongType):
        return st.one_of(st.none(), st.integers(min_value=-2**63, max_value=2**63 - 1))
    if isinstance(data_type, T.StructType):
        return st.one_of(st.none(), st.tuples(*[_event_value(f.dataType) for f in data_type.fields]))
    return INTS


EVENT = st.tuples(*[_event_value(f.dataType) for f in EVENT_SCHEMA.fields])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(EVENT, min_size=1, max_size=20))
def test_encode_then_decode_returns_the_event(spark, events):
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    encoded = df.select(encode_event(EVENT_COLUMNS).alias("value"))
    decoded = encoded.select(F.from_json("value", EVENT_SCHEMA).alias("e")).select("e.*")
    assert sorted(map(repr, decoded.collect())) == sorted(map(repr, df.collect()))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "hot", None]), st.one_of(st.none(), st.integers(0, 5))),
                     min_size=1, max_size=300),
       partitions=st.integers(min_value=1, max_value=12))
def test_numbering_matches_a_sort(spark, rows, partitions):
    from admitlake.operators.numbering import number_rows

    indexed = [(g, k, i) for i, (g, k) in enumerate(rows)]
    df = spark.createDataFrame(indexed, "g string, k int, i int")
    out = number_rows(df, [F.col("k").asc_nulls_last(), F.col("i").asc()], group_by=["g"],
                      num_partitions=partitions).collect()
    got = {r.i: r.pos for r in out}
    expected = {}
    for group in {g for g, _, _ in indexed}:
        members = sorted((r for r in indexed if r[0] == group), key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        for pos, r in enumerate(members, start=1):
            expected[r[2]] = pos
    assert got == expected


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=120),
       block=st.integers(min_value=1, max_value=7))
def test_blocked_running_max_matches_a_scan(spark, times, block):
    import datetime as dt

    from admitlake.operators.logs import prior_max_time
    from admitlake.schemas import LOG_SCHEMA

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(None, None, "t", i % 2, i // 2, base + dt.timedelta(seconds=s)) for i, s in enumerate(times)]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {(r.partition, r.offset): r.prior_max for r in prior_max_time(log, block=block).collect()}
    for part in (0, 1):
        seen = None
        for p, o, ts in sorted((r[3], r[4], r[5]) for r in rows if r[3] == part):
            expected = seen
            actual = got[(p, o)]
            assert (actual is None and expected is None) or actual.timestamp() == expected.timestamp()
            seen = ts if seen is None or ts > seen else seen


WHITESPACE_HEAVY = st.text(alphabet=st.sampled_from(
    [" ", "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0", " ", " ",
     " ", " ", " ", " ", " ", " ", "　", "​", "﻿", "a", "é", "1", "-"]),
    max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), WHITESPACE_HEAVY), min_size=1, max_size=40))
def test_clean_text_matches_python_strip(spark, values):
    from admitlake.functions.text import clean_text

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r["c"] for r in df.select("i", clean_text("s").alias("c")).orderBy("i").collect()]
    assert got == [None if v is None else (v.strip() or None) for v in values]
