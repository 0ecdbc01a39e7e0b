"""Monthly reports over the archived history compared with DuckDB."""

from __future__ import annotations

import pytest

from admitlake.plans import monthly
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (monthly.monthly_rollup, monthly.MONTHLY_ROLLUP_SQL),
    (monthly.admission_period, monthly.ADMISSION_PERIOD_SQL),
    (monthly.run_counts, monthly.RUN_COUNTS_SQL),
    (monthly.null_key_groups, monthly.NULL_KEY_GROUPS_SQL),
    (monthly.monthly_rollup_dedup, monthly.MONTHLY_ROLLUP_DEDUP_SQL),
    (monthly.monthly_by_age_band, monthly.MONTHLY_BY_AGE_BAND_SQL),
    (monthly.monthly_by_diagnosis, monthly.MONTHLY_BY_DIAGNOSIS_SQL),
    (monthly.top_diagnoses_by_state, monthly.TOP_DIAGNOSES_BY_STATE_SQL),
    (monthly.replay_inflation_report, monthly.REPLAY_INFLATION_SQL),
    (monthly.hospital_mortality_ratio, monthly.HOSPITAL_MORTALITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duckdb_frame(data_dir, sql))


def test_rollup_law_sums_to_input(spark, odd_dir):
    from pyspark.sql import functions as F

    got = monthly.monthly_rollup(spark, odd_dir).agg(F.sum("total_internacoes")).first()[0]
    assert got == monthly.master_events(spark, odd_dir).count()
