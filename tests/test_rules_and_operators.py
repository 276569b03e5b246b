"""Small hand-built cases for the rules, ranking, percentiles, hashing and metrics."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartlens.functions import rules
from cartlens.functions.columns import json_number, json_number_decimal, json_text, md5_bucket, to_json_value
from cartlens.operators.ranking import exact_percentiles, global_rank, grouped_exact_percentiles, ntile_scores
from cartlens.plans import scoring as sc
from cartlens.plans import training as tr


def test_lifecycle_labels_cover_all_125_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "recency_score int, frequency_score int, monetary_score int")
    got = {r[0]: r[1] for r in df.groupBy(rules.lifecycle_segment().alias("s")).count().collect()}
    assert got == {"Champions": 8, "Loyal Customers": 12, "Potential Loyalists": 22, "New Customers": 20,
                   "At Risk": 10, "Cannot Lose Them": 8, "Hibernating": 12, "Lost": 6, "Others": 27}


def test_churn_bands_at_their_limits(spark):
    df = spark.createDataFrame([(d,) for d in [None, 0, 90, 91, 180, 181]], "recency_days int")
    got = [r[0] for r in df.select(rules.churn_risk()).collect()]
    assert got == ["Low Risk", "Low Risk", "Low Risk", "Medium Risk", "Medium Risk", "High Risk"]


def test_scalar_scorer_examples(spark):
    df = spark.createDataFrame([(5, 5, 5, 100000.0), (3, 3, 3, 75000.0), (2, 2, 2, 15000.0), (4, 1, 1, 100.0),
                                (3, 3, 3, 50000.0), (4, 4, 4, None)], "r int, f int, m int, revenue double")
    got = [tuple(r) for r in df.select(rules.score_struct("r", "f", "m", "revenue").alias("s"))
           .select("s.*").collect()]
    assert got == [(1, 0.95, "Champion"), (1, 0.85, "High Value"), (0, 0.30, "Regular"),
                   (0, 0.30, "Potential Loyalist"), (0, 0.30, "Regular"), (1, 0.95, "Champion")]


def test_batch_rules_have_the_060_step(spark):
    df = spark.createDataFrame([(3, 3, 3, 50000.0), (None, None, None, None)], "r int, f int, m int, revenue double")
    pred, conf = rules.rule_prediction("r", "f", "m", "revenue")
    assert [tuple(r) for r in df.select(pred, conf).collect()] == [(0, 0.60), (0, 0.30)]


@pytest.mark.parametrize("n,expected", [(7, [1, 1, 2, 2, 3, 4, 5]), (3, [1, 2, 3]), (5, [1, 2, 3, 4, 5]),
                                        (11, [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5])])
def test_ntile_bucket_sizes(spark, n, expected):
    df = spark.createDataFrame([(f"c{i:02d}", i) for i in range(n)], "k string, v int")
    got = ntile_scores(df, "k", [("s", [F.col("v").asc(), F.col("k").asc()])], 5).orderBy("v")
    assert [r.s for r in got.collect()] == expected


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_distributed_ntile_equals_builtin_with_ties_and_nulls(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(f"c{i:04d}", rnd.choice([None, 1, 2, 2, 3, 5, 8]), rnd.random()) for i in range(997)]
    df = spark.createDataFrame(rows, "k string, a int, b double").repartition(partitions)
    order = [F.col("a").desc_nulls_first(), F.col("k").asc()]
    ours = ntile_scores(df, "k", [("s", order)], 5).select("k", "s")
    builtin = df.select("k", F.ntile(5).over(Window.orderBy(*order)).alias("s"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, builtin.collect()))


def test_global_rank_is_a_permutation(spark):
    df = spark.range(5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    ranked = global_rank(df, [F.col("k").asc()], "r", "n")
    rows = ranked.orderBy("k").collect()
    assert [r.r for r in rows] == list(range(1, 5001))
    assert {r.n for r in rows} == {5000}


def test_percentile_and_label_examples(spark):
    df = spark.createDataFrame([(f"c{i}", float(v)) for i, v in enumerate([10, 20, 30, 40, 50])] + [("cx", None)],
                               "customer_id string, total_revenue double")
    cuts = tr.revenue_cut_points(df).collect()[0]
    assert (cuts.p50, cuts.p75, cuts.p90) == (30.0, 40.0, 46.0)
    got = {r.customer_id: (r.is_high_value_customer, r.customer_tier) for r in tr.labels(df).collect()}
    assert [got[f"c{i}"] for i in range(5)] == [(0, "Bronze"), (0, "Bronze"), (0, "Silver"), (1, "Gold"),
                                                (1, "Platinum")]
    assert got["cx"] == (0, "Bronze")


def test_percentiles_of_nothing_are_null(spark):
    df = spark.createDataFrame([("a", None)], "customer_id string, total_revenue double")
    row = exact_percentiles(df, "total_revenue", "customer_id", [0.5], ["p"]).collect()
    assert row[0].p is None


def test_grouped_percentiles_match_numpy(spark):
    import numpy as np
    rnd = random.Random(3)
    rows = [(g, f"k{i}", rnd.choice([None, rnd.random() * 100])) for g in "abc" for i in range(rnd.randint(1, 60))]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    got = {r.g: (r.p25, r.p50) for r in grouped_exact_percentiles(df, ["g"], "v", "k", [0.25, 0.5],
                                                                  ["p25", "p50"]).collect()}
    for g in "abc":
        vals = [v for gg, _, v in rows if gg == g and v is not None]
        if not vals:
            assert g not in got
            continue
        assert got[g][0] == pytest.approx(np.quantile(vals, 0.25))
        assert got[g][1] == pytest.approx(np.quantile(vals, 0.5))


def test_split_buckets_of_known_ids(spark):
    df = spark.createDataFrame([(f"CUST_{i:06d}",) for i in range(8)], "customer_id string")
    assert [r[0] for r in df.select(md5_bucket("customer_id", 10)).collect()] == [4, 1, 5, 6, 7, 2, 6, 2]


def test_metric_example_and_empty_predictions(spark):
    conf = spark.createDataFrame([(3, 4, 1, 2)], "true_positive long, true_negative long, false_positive long, "
                                                 "false_negative long")
    assert tuple(sc.model_metrics(conf).collect()[0]) == (70.0, 75.0, 60.0, 66.67, 80.0)
    empty = spark.createDataFrame([], "actual_value int, predicted_value int")
    confusion = sc.confusion_matrix(empty)
    assert tuple(confusion.collect()[0]) == (None, None, None, None)
    assert tuple(sc.model_metrics(confusion).collect()[0]) == (None,) * 5


def test_constant_feature_gives_null_scaling_and_correlation(spark):
    rows = [(f"c{i}", 5.0, i % 2) for i in range(6)]
    df = spark.createDataFrame(rows, "customer_id string, total_revenue double, is_high_value_customer int")
    corr = sc.feature_importance(df, ["total_revenue"]).collect()[0]
    assert corr.correlation is None and corr.importance_score is None
    scaled = tr.zscore_normalize(
        df.select("customer_id", "total_revenue", F.col("total_revenue").alias("total_transactions"),
                  F.col("total_revenue").alias("avg_order_value"),
                  *[F.lit(0).alias(c) for c in tr.NORMALIZED_INDICATORS], "is_high_value_customer"),
        df.select("total_revenue", F.col("total_revenue").alias("total_transactions"),
                  F.col("total_revenue").alias("avg_order_value")))
    assert all(r.total_revenue_norm is None for r in scaled.collect())


def test_json_values_decode_and_encode(spark):
    df = spark.createDataFrame([("1234.5",), ('"345"',), (None,), ('"Mobile"',), ("3",), ("-2.5e3",),
                                ('"a \\"b\\""',)], "v string")
    got = [tuple(r) for r in df.select(json_number("v"), json_text("v"), json_number_decimal("v")).collect()]
    assert [g[:2] for g in got] == [(1234.5, None), (None, "345"), (None, None), (None, "Mobile"), (3.0, None),
                                    (-2500.0, None), (None, 'a "b"')]
    texts = spark.createDataFrame([("Home & Kitchen",), ('say "hi"',), (None,)], "t string")
    back = texts.select(json_text(to_json_value(F.col("t"), False)).alias("x")).collect()
    assert [r.x for r in back] == ["Home & Kitchen", 'say "hi"', None]


def test_one_hot_is_exact_match_only(spark):
    cols = {c: None for c in tr.MATRIX_FEATURES + tr.COMPUTED_FEATURES}
    rows = []
    for cat in ["Books", "books", "Books ", None]:
        r = dict(cols, customer_id=cat or "none", preferred_category=cat, is_high_value_customer=0,
                 customer_tier="Bronze", created_at=dt.datetime(2025, 1, 1))
        rows.append(r)
    schema = ("customer_id string, total_revenue decimal(18,2), total_transactions int, "
              "avg_order_value decimal(18,2), days_since_last_purchase int, recency_score int, "
              "frequency_score int, monetary_score int, preferred_category string, preferred_device string, "
              "customer_lifecycle_segment string, churn_risk string, active_months bigint, "
              "unique_categories_purchased bigint, avg_session_duration double, discount_usage_rate double, "
              "customer_age int, customer_location string, customer_segment string, "
              "is_high_value_customer int, customer_tier string, created_at timestamp_ntz")
    names = [f.split()[0] for f in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)
    got = [r.cat_books for r in tr.one_hot_encode(df).orderBy("customer_id").collect()]
    assert sorted(got) == [0, 0, 0, 1]


def test_skew_aware_join_equals_plain_join(spark):
    from cartlens.operators.skew import hot_keys, skew_aware_join
    # Made-up rows: one key holds a third of the left side, some keys are NULL or unmatched.
    left = spark.createDataFrame([("hot", i) for i in range(300)] + [(f"k{i % 50}", i) for i in range(600)]
                                 + [(None, 1), ("lonely", 2)], "key string, v int")
    right = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"R{i}") for i in range(40)], "key string, r string")
    assert [r.key for r in hot_keys(left, ["key"], share=0.1).collect()] == ["hot"]
    for how in ["inner", "left"]:
        got = sorted(map(tuple, skew_aware_join(left, right, ["key"], how, share=0.1).collect()), key=str)
        want = sorted(map(tuple, left.join(right, ["key"], how).collect()), key=str)
        assert got == want


def test_skew_aware_join_without_hot_keys(spark):
    from cartlens.operators.skew import skew_aware_join
    left = spark.createDataFrame([(f"k{i}", i) for i in range(5000)], "key string, v int")
    right = spark.createDataFrame([(f"k{i}", f"R{i}") for i in range(0, 5000, 2)], "key string, r string")
    joined = skew_aware_join(left, right, ["key"], "left")
    assert "Union" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 5000 and joined.where("r IS NOT NULL").count() == 2500
