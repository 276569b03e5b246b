"""Analyses and their building blocks on small tables with known results."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.operators import skew
from cartlens.operators.running import running_totals
from cartlens.plans import monitoring, outcomes, segmentation
from cartlens.plans import store as st
from cartlens.sources.raw import RawTables
from cartlens.sources.tables import read_table, upsert_table
from cartlens.streaming.changelog import read_batches
from cartlens.streaming.predictions import predict_requests, start_predictions
from tests.helpers import data_dir

DAY = dt.datetime(2024, 10, 1)


def load(customer, group, name, value, day, written=0, kind="numeric"):
    return (f"{customer}-{name}-{day}-{written}", customer, group, name, value, kind, DAY + dt.timedelta(days=day),
            DAY + dt.timedelta(days=day, hours=written), "loader", None, None)


def store(spark, rows):
    from cartlens.sources.schemas import STORE_LOADS
    return spark.createDataFrame(rows, STORE_LOADS)


def test_running_totals_of_a_group_larger_than_a_task(spark):
    rng = random.Random(2)
    rows = [("big" if i % 3 else f"g{i % 7}", i, rng.choice([None, 1, 5]), rng.randint(0, 99)) for i in range(900)]
    frame = spark.createDataFrame(rows, "g string, t int, s long, m long").repartition(6)
    found = {r.t: (r.s, r.m) for r in running_totals(frame, ["g"], ["t"], sums=["s"], maxima=["m"]).collect()}
    for group, t, _, _ in rows:
        before = [r for r in rows if r[0] == group and r[1] <= t]
        values = [r[2] for r in before if r[2] is not None]
        assert found[t] == (sum(values) if values else None, max(r[3] for r in before))


@pytest.mark.parametrize("limit", [0, 100_000])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_keys_join_the_same_by_broadcast_and_by_dealing_out(spark, monkeypatch, limit, how):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", limit)
    left = spark.createDataFrame([("hot" if i % 2 else f"k{i % 50}", i) for i in range(1_000)] + [(None, -1)], "k string, i int")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k4", 3)], "k string, v int")
    found = skew.skew_aware_join(left, right, ["k"], how, share=0.1)
    assert sorted(found.collect(), key=str) == sorted(left.join(right, ["k"], how).collect(), key=str)


def test_an_upsert_updates_adds_and_keeps(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert_table(spark.createDataFrame([("a", 1, 1), (None, 2, 2)], "k string, v int, first int"), path, ["k"], keep=["first"])
    for _ in range(2):
        upsert_table(spark.createDataFrame([(None, 5, 5), ("b", None, 6)], "k string, v int, first int"), path, ["k"],
                     keep=["first"])
    assert sorted(map(tuple, read_table(spark, path).collect()), key=str) == [("a", 1, 1), ("b", None, 6), (None, 5, 2)]


def test_the_registry_follows_the_store(spark, tmp_path):
    path = str(tmp_path / "registry")
    rows = [load("c1", "rfm", "churn_risk", '"Low Risk"', 0, kind="categorical"), load("c2", "rfm", "churn_risk", None, 0)]
    st.refresh_registry(st.current_rows(store(spark, rows)), path, DAY)
    rows.append(load("c2", "rfm", "churn_risk", '"High Risk"', 31, kind="categorical"))
    found = {r.feature_name: r for r in st.refresh_registry(
        st.current_rows(store(spark, rows)), path, DAY + dt.timedelta(days=40)).collect()}
    assert len(found) == 11 and found["total_revenue"].last_updated is None
    churn = found["churn_risk"]
    assert (churn.last_updated, churn.null_percentage, churn.uniqueness_percentage) == (DAY + dt.timedelta(days=31), 0.0, 100.0)
    assert churn.created_date == DAY and churn.computation_logic and churn.dependencies == ["purchases"]


def test_drift_of_hand_made_loads(spark):
    rows = [load(f"c{i}", "a", "n", str(v), 0) for i, v in enumerate([1, 2, 3, 4])]
    rows += [load(f"c{i}", "a", "n", str(v), 30) for i, v in enumerate([3, 4, 5, 6])] + [load("c9", "a", "n", None, 30)]
    rows += [load("c1", "a", "t", '"x"', 0, kind="categorical"), load("c1", "a", "t", None, 30, kind="categorical"),
             load("c1", "a", "t", '"y"', 60, kind="categorical"), load("c1", "a", "t", '"x"', 90, kind="categorical")]
    found = {(r.feature_name, (r.valid_from - DAY).days): r for r in monitoring.feature_drift(store(spark, rows)).collect()}
    assert {k: r.drift for k, r in found.items()} == {("n", 30): 0.5, ("t", 30): None, ("t", 60): None, ("t", 90): 1.0}
    assert (found["n", 30].customers, found["n", 30].null_percentage, found["n", 30].is_drifted) == (5, 20.0, True)
    assert not found["t", 30].is_drifted
    told = {r.feature_name: r for r in monitoring.drift_findings(
        monitoring.feature_drift(store(spark, rows)).filter("is_drifted"), DAY).collect()}
    assert set(told) == {"n", "t"} and all(r.metric_id and r.anomaly_description for r in told.values())


def request(i, day, customer="c1", purpose="inference"):
    return (i, DAY + dt.timedelta(days=day), customer, None, None, purpose, "m", "u")


def test_predictions_use_only_loads_of_their_moment(spark):
    from cartlens.sources.schemas import FEATURE_REQUESTS
    rows = [load("c1", "rfm", n, "4", 10) for n in ("recency_score", "frequency_score", "monetary_score")]
    rows += [load("c1", "aggregation", "total_revenue", "60000", 20), load("c1", "rfm", "monetary_score", None, 30)]
    asked = spark.createDataFrame([request(1, 9), request(2, 10), request(3, 30), request(4, 30, "nobody")], FEATURE_REQUESTS)
    found = {r.request_id: (r.features_found, r.prediction, r.confidence, r.segment)
             for r in predict_requests(asked, store(spark, rows)).collect()}
    assert found == {1: (0, 0, 0.3, "Regular"), 2: (3, 1, 0.95, "Champion"), 3: (3, 1, 0.85, "High Value"),
                     4: (0, 0, 0.3, "Regular")}


def test_a_restarted_stream_answers_each_request_once(spark, tmp_path):
    from cartlens.sources.schemas import FEATURE_REQUESTS
    source, answers, log = str(tmp_path / "in"), str(tmp_path / "answers"), str(tmp_path / "log")
    loads = store(spark, [load("c1", "aggregation", "total_revenue", "60000", 0)])
    for first in (1, 3):
        spark.createDataFrame([request(first, 1), request(first + 1, 2), request(90 + first, 2, purpose="training")],
                              FEATURE_REQUESTS).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):
            start_predictions(spark, source, lambda: loads, answers, log, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r.request_id for r in read_batches(spark, answers).collect()) == [1, 2, 3, 4]
    assert sorted(r.request_id for r in read_batches(spark, log).collect()) == [1, 2, 3, 4]


def test_streams_read_a_rewritten_file_anew(spark, tmp_path):
    tables = RawTables(spark, data_dir("sf0.001"))
    path = tmp_path / "purchases.parquet"
    rows = tables.transactions().toArrow()
    for share in (0.1, 1.0):
        pq.write_table(rows.slice(0, int(len(rows) * share)), path)
        expected = spark.read.parquet(str(path)).filter("transaction_date < '2025-01-01'").select(
            F.count_distinct("customer_id"), F.count_distinct("transaction_id")).first()
        totals = jobs.streaming_customer_totals(spark, str(tmp_path)).agg(F.count("*"), F.sum("total_transactions")).first()
        assert tuple(totals) == tuple(expected)


def test_value_forecasts_beat_constant_ones_and_ignore_the_quarter(spark):
    found = jobs.predict_customer_value(spark, data_dir("sf0.01")).toPandas()
    error = (found["predicted_revenue"] - found["actual_revenue"]).abs().mean()
    assert len(found) >= 500 and (found["predicted_revenue"] >= 0).all()
    assert error < found["actual_revenue"].abs().mean()
    assert error < (found["actual_revenue"] - found["actual_revenue"].mean()).abs().mean()


def test_segments_are_tight_and_independent_of_layout(spark):
    rng = np.random.default_rng(3)
    centres = [(5, 100, 1e6), (300, 50, 3e5), (20, 8, 5e4), (400, 2, 900)]
    rows = [(f"c{i}", int(centres[i % 4][0] * rng.uniform(.9, 1.1)), int(centres[i % 4][1] * rng.uniform(.9, 1.1)),
             float(centres[i % 4][2] * rng.uniform(.9, 1.1))) for i in range(200)] + [("odd", 3, 1, None), ("negative", 9, 1, -5.0)]
    schema = "customer_id string, recency_days int, frequency_count long, monetary_value double"
    base = spark.createDataFrame(rows, schema)
    one = {r.customer_id: (r.segment, r.distance) for r in segmentation.segment_customers(base)[0].collect()}
    other = {r.customer_id: (r.segment, r.distance) for r in segmentation.segment_customers(
        base.repartition(9, "monetary_value"))[0].collect()}
    assert one == other
    assert all(len({one[f"c{i}"][0] for i in range(g, 200, 4)}) == 1 for g in range(3))
    assert len({segment for segment, _ in one.values()}) == 4
    same = spark.createDataFrame(rows[:1] * 3 + rows[1:2], schema)
    assert sorted(r.segment for r in segmentation.segment_customers(same)[0].collect()) == [1, 1, 1, 2]
    assert segmentation.segment_customers(base.limit(0))[0].count() == 0


def test_purchase_history_answers_in_one_sorted_pass(spark):
    day = "timestamp_ntz'2024-03-31 12:00:00'"
    # Made-up purchases: two at one moment, one exactly 30 days earlier, one a second before that, one without amount.
    rows = spark.sql(f"""select id as transaction_id, 'C1' as customer_id, {day} - make_dt_interval(days, 0, 0, secs) as transaction_date,
        category as product_category, cast(price as decimal(10,2)) as product_price, 1 as quantity, cast(0 as decimal(5,2)) as discount_percentage
        from values ('a', 30, 1, 'x', 8), ('b', 30, 0, 'x', 4), ('c', 5, 0, 'y', null), ('d', 0, 0, 'x', 3), ('e', 0, 0, 'z', 6)
        as t(id, days, secs, category, price)""")
    history = outcomes.purchase_history_features(rows)
    found = {r["transaction_id"]: tuple(r)[3:] for r in history.collect()}
    assert found == {"a": (8.0, 0, 0.0, 0, 0.0, None, None, True), "b": (4.0, 1, 8.0, 1, 8.0, 0, 0.5, False),
                     "c": (None, 2, 12.0, 2, 12.0, 25, None, True), "d": (3.0, 3, 12.0, 2, 4.0, 5, 0.5, False),
                     "e": (6.0, 3, 12.0, 2, 4.0, 5, 1.0, True)}
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(transaction_id" not in plan  # no purchase is brought together with its answers again
