"""Each job matches its DuckDB statement on the sf0.01 tables and on the untidy copy."""

from __future__ import annotations

import pytest

from cartlens import jobs
from cartlens.plans import features_sql, rfm_sql
from tests.helpers import assert_frames_match, data_dir, run_duckdb

CASES = [
    ("activity_features", jobs.activity_features, features_sql.ACTIVITY_FEATURES_SQL, ["customer_id"]),
    ("revenue_features", jobs.revenue_features, features_sql.REVENUE_FEATURES_SQL, ["customer_id"]),
    ("product_features", jobs.product_features, features_sql.PRODUCT_FEATURES_SQL, ["customer_id"]),
    ("discount_features", jobs.discount_features, features_sql.DISCOUNT_FEATURES_SQL, ["customer_id"]),
    ("engagement_features", jobs.engagement_features, features_sql.ENGAGEMENT_FEATURES_SQL, ["customer_id"]),
    ("preference_features", jobs.preference_features, features_sql.PREFERENCE_FEATURES_SQL, ["customer_id"]),
    ("temporal_features", jobs.temporal_features, features_sql.TEMPORAL_FEATURES_SQL, ["customer_id"]),
    ("purchase_rate", jobs.purchase_rate, features_sql.PURCHASE_RATE_SQL, ["customer_id"]),
    ("demographic_features", jobs.demographic_features, features_sql.DEMOGRAPHIC_FEATURES_SQL, ["customer_id"]),
    ("customer_features", jobs.customer_features_table, features_sql.CUSTOMER_FEATURES_SQL, ["customer_id"]),
    ("customer_feature_summary", jobs.customer_feature_summary, features_sql.CUSTOMER_FEATURE_SUMMARY_SQL, None),
    ("rfm_base", jobs.rfm_base, rfm_sql.RFM_BASE_SQL, ["customer_id"]),
    ("rfm_scores", jobs.rfm_scores, rfm_sql.RFM_SCORES_SQL, ["customer_id"]),
    ("rfm_composite", jobs.rfm_composite, rfm_sql.RFM_COMPOSITE_SQL, ["customer_id"]),
]

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb_sql(spark, folder, name, job, sql, key):
    where = data_dir(folder)
    actual = job(spark, where).toPandas()
    expected = run_duckdb(sql, where)
    assert_frames_match(actual, expected, key)
