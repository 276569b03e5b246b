"""Feature store jobs match their DuckDB statements on sf0.01 and on the untidy copy."""

from __future__ import annotations

import pytest

from cartlens import jobs
from cartlens.plans import features_sql, store_sql
from tests.helpers import assert_frames_match, data_dir, run_duckdb

KEY = ["customer_id", "feature_group", "feature_name"]


def _published_without_rfm(spark, where):
    return jobs.populate_feature_store(spark, where).where("feature_group <> 'rfm'")


CASES = [
    ("valid_features", jobs.valid_features, store_sql.VALID_FEATURES_SQL, KEY, False),
    ("point_in_time_features", jobs.point_in_time_features, store_sql.POINT_IN_TIME_FEATURES_SQL, KEY, False),
    ("feature_versions", jobs.feature_versions, store_sql.FEATURE_VERSIONS_SQL, KEY + ["valid_from"], False),
    ("get_customer_features", jobs.get_customer_features, store_sql.GET_CUSTOMER_FEATURES_SQL, None, True),
    ("get_features_by_group", jobs.get_features_by_group, store_sql.GET_FEATURES_BY_GROUP_SQL, None, True),
    ("get_specific_features", jobs.get_specific_features, store_sql.GET_SPECIFIC_FEATURES_SQL, ["feature_name"], False),
    ("get_batch_features", jobs.get_batch_features, store_sql.GET_BATCH_FEATURES_SQL, None, True),
    ("feature_matrix", jobs.feature_matrix, store_sql.FEATURE_MATRIX_SQL, ["customer_id"], False),
    ("point_in_time_matrix", jobs.point_in_time_matrix, store_sql.POINT_IN_TIME_MATRIX_SQL, ["customer_id"], False),
    ("store_coverage", jobs.store_coverage, store_sql.STORE_COVERAGE_SQL, None, True),
    ("sample_entity_features", jobs.sample_entity_features, store_sql.SAMPLE_ENTITY_FEATURES_SQL, None, True),
    ("serve_feature_requests", jobs.serve_feature_requests, store_sql.SERVE_FEATURE_REQUESTS_SQL,
     ["request_id", "feature_group", "feature_name"], False),
    ("feature_quality", jobs.feature_quality, store_sql.FEATURE_QUALITY_SQL, ["feature_group", "feature_name"], False),
    ("clustered_store_write", jobs.clustered_store_write, store_sql.CLUSTERED_STORE_WRITE_SQL, ["feature_store_id"], False),
    ("streaming_store_current", jobs.streaming_store_current, store_sql.STREAMING_STORE_CURRENT_SQL, KEY, False),
    ("load_aggregation_features", jobs.load_aggregation_features, store_sql.LOAD_AGGREGATION_FEATURES_SQL, KEY, False),
    ("populate_feature_store", _published_without_rfm, store_sql.PUBLISHED_AGGREGATION_SQL, KEY, False),
    ("streaming_customer_totals", jobs.streaming_customer_totals, features_sql.STREAMING_CUSTOMER_TOTALS_SQL,
     ["customer_id"], False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key,ordered", CASES, ids=[c[0] for c in CASES])
def test_store_job_matches_duckdb_sql(spark, folder, name, job, sql, key, ordered):
    where = data_dir(folder)
    actual = job(spark, where).toPandas()
    expected = run_duckdb(sql, where)
    assert_frames_match(actual, expected, key, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_access_log_matches_duckdb_sql(spark, folder):
    where = data_dir(folder)
    actual = jobs.log_feature_access(spark, where).toPandas()
    assert actual["log_id"].notna().all() and actual["log_id"].is_unique
    expected = run_duckdb(store_sql.LOG_FEATURE_ACCESS_WITHOUT_ID_SQL, where)
    assert_frames_match(actual.drop(columns=["log_id"]), expected, ["request_id"])
