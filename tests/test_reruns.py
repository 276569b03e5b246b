"""Jobs that store results keep one folder per data folder: what a second run does to the first one's tables."""

import os

import pytest

from cartlens import jobs, session
from cartlens.plans import store as st
from cartlens.sources.tables import read_table
from tests.helpers import assert_frames_match, data_dir

WHERE = "sf0.001"


def _twice(spark, job):
    return job(spark, data_dir(WHERE)).toPandas(), job(spark, data_dir(WHERE)).toPandas()


def _stored(spark, name, *parts):
    return os.path.join(session.job_root(spark, name, data_dir(WHERE)), *parts)


@pytest.mark.parametrize("job, table", [
    (jobs.customer_features, ("features", "customer_features")),
    (jobs.rfm_features, ("features", "rfm_features")),
    (jobs.training_dataset, ("training", "training_dataset")),
    (jobs.rule_predictions, ("models", "predictions")),
    (jobs.snapshot_table, ("tables", "shoppers"))])
def test_replaced_tables_hold_one_run(spark, job, table):
    first, second = _twice(spark, job)
    assert len(first) > 0
    assert_frames_match(second, first, None)
    assert read_table(spark, _stored(spark, job.__name__, *table)).count() == len(first)


def test_raw_tables_are_replaced(spark):
    first, second = _twice(spark, jobs.prepare_raw_data)
    assert_frames_match(second, first, ["table_name"])


@pytest.mark.parametrize("job, folder, table", [
    (jobs.load_aggregation_features, "load_aggregation", ("feature_store",)),
    (jobs.load_rfm_features, "load_rfm", ("feature_store",)),
    (jobs.populate_feature_store, "populate_feature_store", ("store", "feature_store"))])
def test_loads_are_stored_once(spark, job, folder, table):
    first, second = _twice(spark, job)
    assert len(first) > 0
    assert_frames_match(second, first, st.KEY)
    assert spark.read.parquet(_stored(spark, folder, *table)).count() == len(first)


@pytest.mark.parametrize("job, table", [
    (jobs.log_feature_access, ("usage_log",)), (jobs.register_model, ("models", "registry")),
    (jobs.score_and_register, ("models", "registry")), (jobs.end_to_end_run, ("models", "registry"))])
def test_logs_and_registries_keep_earlier_rows(spark, job, table):
    first, second = _twice(spark, job)
    assert len(second) == len(first) > 0
    assert spark.read.parquet(_stored(spark, job.__name__, *table)).count() == len(first) + len(second)


@pytest.mark.parametrize("job, table", [(jobs.streaming_customer_totals, "customer_totals"),
                                        (jobs.streaming_store_current, "store_current")])
def test_streams_resume_from_their_checkpoint(spark, job, table):
    first = job(spark, data_dir(WHERE)).toPandas()
    log = spark.read.parquet(_stored(spark, job.__name__, "streams", table))
    rows = log.count()
    second = job(spark, data_dir(WHERE)).toPandas()
    assert_frames_match(second, first, None)
    assert spark.read.parquet(_stored(spark, job.__name__, "streams", table)).count() == rows


def test_cluster_sessions_need_a_shared_warehouse(spark, monkeypatch):
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    assert session.warehouse_dir(spark)
    monkeypatch.chdir(os.path.dirname(session.warehouse_dir(spark).removeprefix("file:")))
    monkeypatch.setattr(session.os.path, "abspath", lambda _: session.os.getcwd() + "/warehouse")
    named = os.path.dirname(session.checkpoint_dir(spark))
    assert named.endswith("/checkpoints")
    assert session.warehouse_dir(spark) == f"{named}/cartlens-warehouse"
    stored = jobs.clustered_store_write(spark, data_dir(WHERE))
    assert all(f.startswith(f"file://{named.removeprefix('file:')}/") for f in stored.inputFiles())
    known = spark.conf.get
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, *default: None if key == "spark.checkpoint.dir" else known(key, *default))
    with pytest.raises(RuntimeError):
        session.warehouse_dir(spark)


@pytest.mark.parametrize("job", [
    jobs.backfill_feature_history,
    jobs.append_with_defaults,
    jobs.build_training_sets,
    jobs.clean_purchases,
    jobs.clustered_store_write,
    jobs.correct_late_loads,
    jobs.customer_features,
    jobs.end_to_end_run,
    jobs.feature_drift,
    jobs.audit_store_values,
    jobs.fit_high_value_classifier,
    jobs.load_aggregation_features,
    jobs.feature_quality,
    jobs.historical_training_set,
    jobs.load_rfm_features,
    jobs.hash_split,
    jobs.populate_feature_store,
    jobs.predict_customer_value,
    jobs.log_feature_access,
    jobs.prepare_raw_data,
    jobs.refresh_feature_registry,
    jobs.rfm_features,
    jobs.rule_predictions,
])
def test_cluster_jobs_run_without_a_named_warehouse(spark, monkeypatch, tmp_path, job):
    unnamed, known = f"file:{tmp_path}/spark-warehouse", spark.conf.get
    monkeypatch.chdir(tmp_path)
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda key, *default: unnamed if key == "spark.sql.warehouse.dir" else known(key, *default))
    assert job(spark, data_dir(WHERE)).count() > 0
    assert not os.listdir(tmp_path)
