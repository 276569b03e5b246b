"""Physical-plan properties: no Python evaluation, pushed-down lookups, distributed ranking."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlens import defaults, jobs
from cartlens.plans import features as fe, rfm, store as st
from cartlens.sources import generate as gen
from cartlens.sources.raw import RawTables
from tests.helpers import data_dir

PYTHON_NODES = ["PythonUDF", "EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas"]

PLANNED_JOBS = ["customer_features_table", "rfm_feature_table", "valid_features", "feature_versions",
                "feature_matrix", "point_in_time_matrix", "get_batch_features", "store_coverage",
                "sample_entity_features", "constraint_violations", "high_value_label", "label_distribution",
                "one_hot_encode", "split_counts", "feature_statistics", "zscore_normalize", "model_features",
                "confusion_matrix", "model_metrics", "feature_importance", "predict_struct",
                "approx_rfm_scores", "approx_revenue_percentiles", "demographic_features"]


def _plan(df) -> str:
    """The physical plan text with untruncated scan details."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "CartesianProduct" not in plan


def test_lookup_reaches_the_scan(spark):
    rows = RawTables(spark, data_dir("sf0.01")).store_loads()
    df = st.get_customer_features(st.valid_features(rows, defaults.AS_OF), "CUST_0000000001")
    plan = _plan(df)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("EqualTo(customer_id,CUST_0000000001)" in p for p in pushed)
    assert any("LessThanOrEqual(valid_from" in p for p in pushed)


def test_feature_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.rfm_base(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("product_name" not in s and "referral_source" not in s for s in schemas)


def test_scores_use_no_window_over_customers(spark):
    plan = _plan(rfm.rfm_scores(rfm.rfm_base(RawTables(spark, data_dir("sf0.001")).transactions())))
    windows = [line for line in plan.splitlines() if line.strip(" +-:").startswith("Window [")]
    assert windows and "ntile" not in plan
    # Every window runs over the per-partition row counts, never over customers.
    for line in windows:
        assert "_rank_pid" in line or "sum(_n" in line


def test_higher_is_better_reverses_every_order(spark):
    base = rfm.rfm_base(RawTables(spark, data_dir("sf0.01")).transactions())
    ours = rfm.rfm_scores(base, higher_is_better=True).select("customer_id", "recency_score",
                                                               "frequency_score", "monetary_score")
    k = F.col("customer_id").asc()
    builtin = base.select(
        "customer_id",
        F.ntile(5).over(Window.orderBy(F.col("recency_days").desc_nulls_first(), k)).alias("recency_score"),
        F.ntile(5).over(Window.orderBy(F.col("frequency_count").asc_nulls_last(), k)).alias("frequency_score"),
        F.ntile(5).over(Window.orderBy(F.col("monetary_value").asc_nulls_last(), k)).alias("monetary_score"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, builtin.collect()))


def test_generated_customers_and_products(spark):
    c1 = gen.generate_customers(spark, 200, seed=1).toPandas()
    c2 = gen.generate_customers(spark, 200, seed=1).toPandas()
    assert c1.equals(c2) and c1["customer_id"].is_unique and c1["customer_id"].iloc[0] == "CUST_000000"
    assert c1["customer_age"].between(18, 75).all() and set(c1["gender"]) <= set(gen.GENDERS)
    age = (defaults.AS_OF.date() - c1["account_created_date"]).apply(lambda d: d.days)
    assert age.between(30, 730).all()
    p = gen.generate_products(spark, 50, seed=2).toPandas()
    assert p["product_id"].is_unique and p["base_price"].astype(float).between(99, 89999).all()
    assert p["rating"].astype(float).between(3.0, 5.0).all() and set(p["product_category"]) <= set(gen.CATEGORIES)
    assert p["product_name"].str.match(r"^(Laptop|Phone|Headphones|Watch|Tablet) ([1-9]|10)$").all()


def test_sql_scorer_and_lookups(spark):
    from cartlens.functions.sql import register_lookups, register_scorer
    register_scorer(spark)
    got = [tuple(r[0]) for r in spark.sql(
        "SELECT predict_high_value_customer(r, f, m, v) FROM VALUES (5, 5, 5, 100000.0), (3, 3, 3, 75000.0), "
        "(2, 2, 2, 15000.0), (4, 1, 1, 100.0) AS t(r, f, m, v)").collect()]
    assert got == [(1, 0.95, "Champion"), (1, 0.85, "High Value"), (0, 0.30, "Regular"),
                   (0, 0.30, "Potential Loyalist")]
    where = data_dir("sf0.01")
    register_lookups(spark, st.valid_features(RawTables(spark, where).store_loads(), defaults.AS_OF))
    a = spark.sql("SELECT * FROM get_customer_features('CUST_0000000001') ORDER BY feature_group, feature_name")
    assert [tuple(r) for r in a.collect()] == [tuple(r) for r in jobs.get_customer_features(spark, where).collect()]
    b = spark.sql("SELECT * FROM get_features_by_group('CUST_0000000001', 'rfm') ORDER BY feature_name")
    assert [tuple(r) for r in b.collect()] == [tuple(r) for r in jobs.get_features_by_group(spark, where).collect()]
    c = spark.sql("SELECT * FROM get_specific_features('CUST_0000000001', "
                  "array('total_revenue', 'rfm_segment', 'churn_risk', 'churn_risk', 'nope'))")
    assert sorted(map(tuple, c.collect())) == sorted(map(tuple, jobs.get_specific_features(spark, where).collect()))


def test_single_product_generation(spark):
    products = RawTables(spark, data_dir("sf0.001")).products()
    rows = gen.generate_transactions(products, n=500, customers=20, seed=3, single_product=True)
    assert rows.select("product_name").distinct().count() == 1


def test_feature_groups_read_only_their_columns(spark, data_root):
    plan = jobs.activity_features(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all({c.split("#")[0] for c in scan.split(",")} == {"transaction_id", "customer_id", "transaction_date"}
                         for scan in scans)


def test_label_inputs_leave_unused_columns_unread(spark, data_root):
    raw = RawTables(spark, f"{data_root}/sf0.001")
    value = {"transaction_id", "customer_id", "transaction_date", "product_price", "quantity", "discount_percentage"}
    inputs = [(fe.customer_revenue(raw.transactions()), value), (fe.customer_totals(raw.transactions()), value),
              (fe.training_inputs(raw.transactions(), raw.demographics()),
               value | {"product_category", "session_duration_minutes"})]
    for df, columns in inputs:
        scans = [{c.split("#")[0] for c in scan.split(",")}
                 for scan in re.findall(r"FileScan parquet \[([^\]]*)\]", _plan(df))]
        assert [s for s in scans if "transaction_id" in s] == [columns]
