"""Segments, predictions and metrics of a few customers worked out by hand, and how the jobs pass them on."""

from __future__ import annotations

import pytest

from cartlens import jobs
from cartlens.plans import rfm
from cartlens.plans import scoring as sc
from cartlens.plans import training as tr
from tests.helpers import data_dir

SCORED = "customer_id string, recency_days int, frequency_count long, monetary_value double, recency_score int, " \
         "frequency_score int, monetary_score int"


@pytest.fixture()
def customers(spark):
    return spark.createDataFrame([
        ("a", 200, 9, 100.0, 5, 5, 4), ("b", 181, 3, 50.005, 4, 4, 4), ("c", 91, 1, None, 1, 1, 1), ("d", 90, 2, 10.0, 3, 2, 2)],
        SCORED)


def test_labels_and_distributions(customers):
    labelled = rfm.label_scores(customers)
    assert {r.customer_id: (r.rfm_segment, r.rfm_total_score, r.customer_lifecycle_segment, r.churn_risk)
            for r in labelled.collect()} == {
        "a": ("554", 14, "Champions", "High Risk"), "b": ("444", 12, "Champions", "High Risk"),
        "c": ("111", 3, "Hibernating", "Medium Risk"), "d": ("322", 7, "Others", "Low Risk")}
    assert [tuple(r) for r in rfm.segment_distribution(labelled).collect()] == [
        ("Champions", 2, 75.0, 6.0, 190.5), ("Hibernating", 1, None, 1.0, 91.0), ("Others", 1, 10.0, 2.0, 90.0)]
    assert [tuple(r) for r in rfm.churn_distribution(labelled).collect()] == [
        ("High Risk", 2, 75.0), ("Medium Risk", 1, None), ("Low Risk", 1, 10.0)]


def test_predictions_and_their_metrics(spark):
    test = spark.createDataFrame([("a", 1, 5, 4, 4, 10.0), ("b", 0, 1, 1, 1, 50000.01), ("c", 1, 3, 3, 1, 50000.0),
                                  ("d", 0, 4, 2, 5, 1.0), ("e", 1, 4, 3, 1, None)],
                                 "customer_id string, is_high_value_customer int, recency_score int, frequency_score int, "
                                 "monetary_score int, total_revenue double")
    predicted = sc.rule_predictions(test)
    assert {r.customer_id: (r.predicted_value, r.confidence_score) for r in predicted.collect()} == {
        "a": (1, 0.95), "b": (1, 0.85), "c": (0, 0.6), "d": (0, 0.3), "e": (1, 0.75)}
    confusion = sc.confusion_matrix(predicted)
    assert confusion.first().asDict() == {"true_positive": 2, "true_negative": 1, "false_positive": 1, "false_negative": 1}
    assert {r.metric: r.value for r in sc.metrics_summary(sc.model_metrics(confusion)).collect()} == {
        "Accuracy": 60.0, "Precision": 66.67, "Recall": 66.67, "F1-Score": 66.67}


def test_scaling_by_the_training_rows(spark):
    columns = [*tr.NORMALIZED_SOURCES, *tr.NORMALIZED_INDICATORS, "is_high_value_customer"]
    rows = spark.createDataFrame([("a", *[10.0] * 3, *[1] * 12), ("b", *[20.0] * 3, *[0] * 12), ("c", None, *[30.0] * 2, *[0] * 12)],
                                 ["customer_id", *columns])
    found = {r.customer_id: r for r in tr.zscore_normalize(rows, rows.where("customer_id < 'c'")).collect()}
    assert found["a"].total_revenue_norm == pytest.approx(-0.5 ** 0.5) and found["c"].total_revenue_norm is None
    assert found["c"].avg_order_value_norm == pytest.approx(1.5 / 0.5 ** 0.5) and found["a"].cat_books == 1


def test_stored_scores_are_those_of_the_feature_table(spark):
    where = data_dir("sf0.001")
    stored = {(r.customer_id, r.feature_name): r.value_text or r.value_num for r in jobs.load_rfm_features(spark, where).collect()}
    table = jobs.rfm_feature_table(spark, where).collect()
    assert len(stored) == 6 * len(table)
    for row in table:
        for name in ("recency_score", "monetary_score", "rfm_segment", "customer_lifecycle_segment", "churn_risk"):
            assert stored[row.customer_id, name] == row[name]


def test_a_run_registers_the_metrics_of_its_predictions(spark):
    where = data_dir("sf0.001")
    row, metrics = jobs.score_and_register(spark, where).first(), jobs.model_metrics(spark, where).first()
    assert (row.accuracy, row.precision_score, row.recall_score, row.f1_score) == tuple(metrics)[:4]
    counts = {r.dataset: r.record_count for r in jobs.split_counts(spark, where).collect()}
    assert (row.training_records, row.testing_records) == (counts["Training"], counts["Testing"])
    assert set(jobs.model_features(spark, where).columns) == {*sc.MODEL_INPUTS, "target"}
