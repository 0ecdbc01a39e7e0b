"""Studies compared with DuckDB or with plain computations over the same tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log, prod

import numpy as np
import pytest

from admitlake.operators import diagnoses, referrals, stays, trends
from admitlake.operators.diagnoses import DIAGNOSIS_COLUMNS
from admitlake.plans import studies
from admitlake.schemas import AIH_SCHEMA
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (studies.bed_occupancy, studies.BED_OCCUPANCY_SQL),
    (studies.readmission_rate, studies.READMISSION_RATE_SQL),
    (studies.billing_outliers, studies.BILLING_OUTLIERS_SQL),
]


def admissions(spark, rows: list[dict]):
    """Admissions with only some fields; the rest are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in AIH_SCHEMA.names) for row in rows], AIH_SCHEMA)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duckdb_frame(data_dir, sql))


def test_beds_of_one_hospital(spark):
    days = [("1", "20240101", "20240104"), ("1", "20240101", "20240104"), ("2", "20240102", "20240102"), ("3", "20240104", "20240106"),
            ("4", "20240105", "20240101"), ("5", None, "20240101"), (None, "20240110", "20240111")]
    found = stays.bed_occupancy(admissions(spark, [{"n_aih": n, "cnes": " 7 ", "dt_inter": a, "dt_saida": b} for n, a, b in days]))
    assert sorted((str(r.de), str(r.ate), r.pacientes) for r in found.collect()) == [
        ("2024-01-01", "2024-01-01", 1), ("2024-01-02", "2024-01-02", 2), ("2024-01-03", "2024-01-05", 1), ("2024-01-10", "2024-01-10", 1)]


def test_readmissions_need_another_number(spark):
    def stay(number, start, end, **more):
        return {"n_aih": number, "cnes": "7", "dt_inter": start, "dt_saida": end, "nasc": "19500101", "cep": "1", "sexo": 1} | more

    rows = [stay("1", "20240101", "20240105"), stay("1", "20240110", "20240112"), stay("2", "20240204", "20240205"), stay(None, "20240301", "20240302", cnes="8"),
            stay("3", "20240302", "20240303", morte=1), stay("9", "20240303", "20240304", cep=None)]
    found = {r.cnes: (r.altas, r.readmissoes, r.taxa) for r in stays.readmission_rate(admissions(spark, rows)).collect()}
    # Number 1 is followed by 2 within 30 days of both its stays, and 2 by a stay without a number.
    assert found == {"7": (3, 3, 1.0), "8": (1, 0, 0.0)}


def best_cut_by_trying_all(n: list[int], d: list[int]) -> float:
    def misfit(a: int, b: int) -> float:
        total, dead = sum(n[a:b]), sum(d[a:b])
        return -2 * sum(part * log(part / total) for part in (dead, total - dead) if part)

    months = len(n)
    cuts = (c for k in range(months) for c in combinations(range(1, months), k))
    return min(sum(misfit(a, b) for a, b in zip((0, *c), (*c, months), strict=True)) + 2 * log(months) * len(c) for c in cuts)


def test_periods_are_the_cheapest_of_all_cuts():
    rng = random.Random(2)
    for _ in range(40):
        n = [rng.randint(1, 60) for _ in range(rng.randint(1, 9))]
        d = [rng.randint(0, x) if rng.random() < 0.5 else x // 5 for x in n]
        firsts = trends.cut_into_periods(np.array(n), np.array(d))
        ends = [*firsts[1:], len(n)]
        cost = sum(float(trends.misfit(np.array(sum(n[a:b])), np.array(sum(d[a:b])))) for a, b in zip(firsts, ends, strict=True))
        assert firsts[0] == 0 and abs(cost + 2 * log(len(n)) * (len(firsts) - 1) - best_cut_by_trying_all(n, d)) < 1e-6


def test_a_planted_change_of_mortality_is_found(spark):
    rows = [(f"{m}-{i}", "SP", f"2024-{m:02d}-05 00:00:00", i < (10 if m < 7 else 60)) for m in range(1, 13) for i in range(200)]
    rows += [*rows[:50], (None, "SP", "2024-01-05", True), ("x", None, "2024-01-05", True), ("y", "SP", "2024-02-31", True), ("z", "RJ", "2024-01-05", None)]
    found = trends.mortality_shifts(spark.createDataFrame(rows, "id string, uf string, data_internacao string, obito boolean"))
    assert sorted((r.uf, str(r.inicio), str(r.fim), r.internacoes, r.obitos) for r in found.collect()) == [
        ("RJ", "2024-01-01", "2024-01-01", 1, 0), ("SP", "2024-01-01", "2024-06-01", 1200, 60), ("SP", "2024-07-01", "2024-12-01", 1200, 360)]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_referral_centres_solve_their_equation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {r.municipio: r for r in studies.referral_centres(spark, data_dir).collect()}
    known = {r.prefixo: r.uf for r in spark.read.parquet(f"{data_dir}/uf_prefixes.parquet").collect()}
    flows: Counter = Counter()
    for home, hospital in spark.read.parquet(f"{data_dir}/aih.parquet").select("munic_res", "munic_mov").collect():
        pair = tuple((x or "").strip() for x in (home, hospital))
        if pair[0] != pair[1] and all(re.fullmatch("[0-9]{6}", x) and x[:2] in known for x in pair):
            flows[pair] += 1
    places = sorted({p for pair in flows for p in pair})
    at = {p: i for i, p in enumerate(places)}
    shares = np.zeros((len(places), len(places)))
    for (home, hospital), n in flows.items():
        shares[at[hospital], at[home]] = n
    sent = shares.sum(axis=0)
    shares = np.where(sent > 0, shares / np.maximum(sent, 1), 1 / len(places))
    exact = np.linalg.solve(np.eye(len(places)) - 0.85 * shares, np.full(len(places), 0.15 / len(places)))
    assert sorted(found) == places
    assert np.allclose([found[p].posto for p in places], exact, rtol=1e-4, atol=0)
    assert all(found[p].enviadas == sent[at[p]] and found[p].uf == known[p[:2]] for p in places)


def test_a_further_step_to_the_referral_weights_is_one_job_without_a_shuffle(spark, sf001, monkeypatch):
    steps = []
    solve = np.linalg.lstsq
    monkeypatch.setattr(np.linalg, "lstsq", lambda *a, **b: steps.append(1) or solve(*a, **b))

    def run(settled: float) -> tuple[int, int]:
        monkeypatch.setattr(referrals, "SETTLED", settled)
        steps.clear()
        group = f"weights-{settled}"
        spark.sparkContext.setJobGroup(group, "weights of municipalities")
        studies.referral_centres(spark, sf001)
        return len(steps), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        (few, jobs), (many, more_jobs) = run(1e-2), run(1e-9)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert many > few and more_jobs - jobs == many - few


def test_no_journeys_no_centres(spark):
    prefixes = spark.createDataFrame([("35", "SP")], "prefixo string, uf string")
    assert referrals.referral_centres(admissions(spark, [{"munic_res": "350001", "munic_mov": "350001"}]), prefixes).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_diagnosis_combinations_equal_counting_every_subset(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts: dict[tuple, int] = defaultdict(int)
    total = 0
    for row in spark.read.parquet(f"{data_dir}/aih.parquet").select(*DIAGNOSIS_COLUMNS).collect():
        total += 1
        codes = {m[0].upper() for c in row if c and (m := re.match("[A-Za-z][0-9]{2}", c.strip()))}
        for size in range(1, len(codes) + 1):
            for some in combinations(sorted(codes), size):
                counts[some] += 1
    expected = {",".join(s): (len(s), n, n / total / prod(counts[(c,)] / total for c in s))
                for s, n in counts.items() if len(s) > 1 and n * 1000 >= total}
    found = {r.diagnosticos: (r.tamanho, r.internacoes, r.elevacao) for r in studies.diagnosis_combinations(spark, data_dir).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k][:2] == expected[k][:2] and abs(found[k][2] / expected[k][2] - 1) < 1e-9 for k in found)


def test_no_admissions_no_combinations(spark):
    assert diagnoses.diagnosis_combinations(admissions(spark, [])).count() == 0
