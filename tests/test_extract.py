"""Gap-free numbering and replay selection against brute-force versions built in pandas."""

from __future__ import annotations

from pyspark.sql import functions as F

from admitlake.operators.extract import limit_extract
from admitlake.operators.numbering import number_rows
from admitlake.schemas import AIH_SCHEMA


def test_numbering_with_hot_group_and_ties(spark):
    # A third of the rows share one group; sort keys repeat and include nulls.
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else f"g{i % 17}"
        key = None if i % 41 == 0 else (i * 7) % 101
        rows.append((group, key, i))
    df = spark.createDataFrame(rows, "grp string, k int, i int")
    out = number_rows(df, [F.col("k").asc_nulls_last(), F.col("i").asc()], out="pos", group_by=["grp"],
                      num_partitions=16).toPandas()
    pdf = df.toPandas()
    pdf["k2"] = pdf["k"].fillna(10**9)
    pdf = pdf.sort_values(["grp", "k2", "i"])
    pdf["expected"] = pdf.groupby("grp").cumcount() + 1
    merged = out.merge(pdf[["i", "expected"]], on="i")
    assert len(merged) == 3000
    assert (merged["pos"] == merged["expected"]).all()


def test_numbering_whole_table(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(500)], "a int, b int")
    out = number_rows(df, [F.col("a").desc(), F.col("b").asc()], num_partitions=5).toPandas()
    expected = df.toPandas().sort_values(["a", "b"], ascending=[False, True]).reset_index(drop=True)
    expected["pos"] = range(1, 501)
    assert out.sort_values("pos")[["a", "b", "pos"]].reset_index(drop=True).equals(expected[["a", "b", "pos"]])


def test_limit_and_total_loop_over_cycles(spark):
    values = []
    for i in range(5):
        row = [None] * len(AIH_SCHEMA.fields)
        row[0] = 2020
        row[1] = 1
        row[2] = f"2020010{i + 1}"
        row[26] = f"{i:013d}"
        values.append(tuple(row))
    df = spark.createDataFrame(values, AIH_SCHEMA)
    out = limit_extract(df, None, limit=3, total=7).orderBy("replay_sequence").collect()
    assert [r.replay_sequence for r in out] == [1, 2, 3, 4, 5, 6, 7]
    assert [r.replay_cycle for r in out] == [1, 1, 1, 2, 2, 2, 3]
    assert [r.dt_inter for r in out] == ["20200101", "20200102", "20200103"] * 2 + ["20200101"]
    no_limit = limit_extract(df, None, limit=0, total=7).orderBy("replay_sequence").collect()
    assert [r.replay_cycle for r in no_limit] == [1, 1, 1, 1, 1, 2, 2]


def test_unsorted_extract_numbers_every_row_once(spark, odd_dir):
    from admitlake.operators.extract import ordered_extract
    from admitlake.plans.source import admissions

    rows = admissions(spark, odd_dir)
    out = ordered_extract(rows, sort=False)
    n = rows.count()
    assert out.count() == n
    assert sorted(r.pos for r in out.select("pos").collect()) == list(range(1, n + 1))
    assert out.drop("pos").exceptAll(rows).count() == 0
