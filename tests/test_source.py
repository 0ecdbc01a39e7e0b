"""Source-side reports compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from admitlake.plans import source
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    (source.source_scan, source.SOURCE_SCAN_SQL),
    (source.filter_billing_year, source.FILTER_BILLING_YEAR_SQL),
    (source.filter_admission_date, source.FILTER_ADMISSION_DATE_SQL),
    (source.ordered_extract, source.ORDERED_EXTRACT_SQL),
    (source.backfill_cycles, source.BACKFILL_CYCLES_SQL),
    (source.sequence_number, source.SEQUENCE_NUMBER_SQL),
    (source.chunk_assign, source.CHUNK_ASSIGN_SQL),
    (source.chunk_summary, source.CHUNK_SUMMARY_SQL),
    (source.limit_extract, source.LIMIT_EXTRACT_SQL),
    (source.state_lookup, source.STATE_LOOKUP_SQL),
    (source.event_build, source.EVENT_BUILD_SQL),
    (source.event_demographics, source.EVENT_DEMOGRAPHICS_SQL),
    (source.admissions_monthly_from_source, source.ADMISSIONS_MONTHLY_FROM_SOURCE_SQL),
    (source.stable_id, source.STABLE_ID_SQL),
    (source.interstate_patient_flow, source.INTERSTATE_PATIENT_FLOW_SQL),
    (source.normalisation_loss_report, source.NORMALISATION_LOSS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duckdb_frame(data_dir, sql))
