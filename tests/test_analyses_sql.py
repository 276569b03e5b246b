"""Analyses of history, store and purchases match their DuckDB statements on sf0.01 and on the untidy copy."""

from __future__ import annotations

import pytest

from cartlens import jobs
from cartlens.plans import analysis_sql, history_sql, monitoring_sql
from tests.helpers import assert_frames_match, data_dir, run_duckdb

CASES = [
    (jobs.backfill_feature_history, history_sql.FEATURE_HISTORY_SQL, ["customer_id", "as_of"]),
    (jobs.correct_late_loads, history_sql.LATE_CORRECTIONS_SQL, ["customer_id", "as_of"]),
    (jobs.churn_backtest, history_sql.CHURN_BACKTEST_SQL, ["as_of", "churn_risk"]),
    (jobs.cohort_retention, history_sql.COHORT_RETENTION_SQL, ["cohort_month", "month_number"]),
    (jobs.feature_drift, monitoring_sql.FEATURE_DRIFT_SQL, ["feature_group", "feature_name", "valid_from"]),
    (jobs.segment_migration, monitoring_sql.SEGMENT_MIGRATION_SQL, ["valid_from", "from_segment", "to_segment"]),
    (jobs.purchase_history_features, monitoring_sql.PURCHASE_HISTORY_SQL, ["transaction_id"]),
    (jobs.historical_training_set, monitoring_sql.TRAINING_OUTCOMES_SQL, ["request_id"]),
    (jobs.clean_purchases, analysis_sql.CLEAN_PURCHASES_SQL, ["transaction_id"]),
    (jobs.ab_test_readout, analysis_sql.AB_TEST_SQL, ["arm"]),
    (jobs.related_products, analysis_sql.RELATED_PRODUCTS_SQL, ["product_name", "rank"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, folder, job, sql, key):
    """Some statements return part of the columns; those are compared."""
    expected = run_duckdb(sql, data_dir(folder))
    actual = job(spark, data_dir(folder)).toPandas()[list(expected.columns)]
    assert_frames_match(actual, expected, key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_duckdb_sql(spark, folder):
    expected = run_duckdb(monitoring_sql.AUDIT_SQL, data_dir(folder))
    found = jobs.audit_store_values(spark, data_dir(folder)).toPandas()
    found = found[found["feature_name"].isin(expected["feature_name"])][list(expected.columns)]
    assert_frames_match(found, expected, ["valid_from", "feature_name"])
