"""Physical-plan properties: no Python evaluation, pruned scans, pushed filters, one parse per payload."""

from __future__ import annotations

import pytest

from admitlake.plans import log, monthly, serving, source

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_QUERIES = [
    monthly.monthly_rollup, monthly.admission_period, monthly.run_counts, monthly.null_key_groups,
    monthly.monthly_rollup_dedup, monthly.monthly_by_age_band, monthly.monthly_by_diagnosis,
    monthly.monthly_cost_quantiles, monthly.monthly_distinct_facilities, monthly.top_diagnoses_by_state,
    monthly.replay_inflation_report, source.source_scan, source.filter_billing_year,
    source.filter_admission_date, source.state_lookup, source.event_build, source.event_demographics,
    source.stable_id, source.admissions_monthly_from_source, log.event_decode, log.event_validate,
    log.sliding_window, log.window_metrics, log.window_by_diagnosis, log.rejected_records,
    log.validation_gap_report, log.log_throughput, log.consumer_lag, log.late_record_report,
    log.log_duplicate_records, serving.speed_view_current, serving.microbatch_upsert, serving.view_expire,
    serving.view_preview, serving.state_month_lookup, serving.state_window_lookup, serving.merged_serving,
    
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_in_plan(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_rollup_reads_only_needed_columns(spark, sf0001):
    text = plan_text(monthly.monthly_rollup(spark, sf0001))
    assert "ReadSchema: struct<uf:string,data_internacao:string,dias_permanencia:int,valor_aih:double," in text
    assert "raw_aih" not in text


def test_merged_view_pushes_cutoff_into_log_scan(spark, sf0001):
    text = plan_text(serving.merged_serving(spark, sf0001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp," in text
