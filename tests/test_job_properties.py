"""Properties of jobs whose results SQL cannot pin down, on built rows and the given tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlens import defaults, jobs
from cartlens.plans import features as fe
from cartlens.plans import rfm, runs, scoring as sc, store as st, store_sql, training as tr
from cartlens.sources import generate as gen
from cartlens.sources import schemas
from cartlens.sources.raw import RawTables
from cartlens.sources.tables import clustered_write, read_table
from cartlens.streaming import store_current, totals
from tests.helpers import assert_frames_match, data_dir, run_duckdb

T = dt.datetime


def _purchases(spark, rows):
    cols = [f.name for f in schemas.TRANSACTIONS.fields]
    full = []
    for i, r in enumerate(rows):
        cust, when, price, qty, disc, device = r
        full.append(dict(zip(cols, [f"T{i}", cust, when, "Books", f"P{i}", price, qty, disc, "Cash",
                                    device, 10, 5, False, "Direct", when])))
    return spark.createDataFrame([tuple(d[c] for c in cols) for d in full], schemas.TRANSACTIONS)


def test_edge_purchases(spark):
    from decimal import Decimal as D
    # Made-up purchases around week, day, NULL and churn-band edges.
    tx = _purchases(spark, [
        ("U1", T(2024, 1, 7, 23, 59), D("100.00"), 2, D("0"), "Mobile"),
        ("U1", T(2024, 1, 8, 0, 1), D("50.00"), 1, D("10"), "Desktop"),
        ("U2", T(2024, 4, 2, 12, 0), D("19.99"), 3, D("15"), "App"),
        ("U3", T(2024, 4, 1, 8, 0), D("10.00"), 1, None, None),
        ("U3", T(2024, 4, 1, 20, 0), D("10.00"), 4, D("20"), "Tablet"),
        ("U4", T(2024, 1, 3, 9, 0), D("32.00"), 1, D("0"), "Mobile"),
        ("U9", T(2024, 1, 2, 9, 0), None, 1, D("0"), None),
        ("U9", T(2024, 7, 2, 9, 0), D("5.00"), 1, D("0"), "Mobile"),
    ]).unionByName(_purchases(spark, [("U1", T(2024, 1, 7, 23, 59), D("100.00"), 2, D("0"), "Mobile")]))
    demo = spark.createDataFrame(
        [(f"U{i}", 30 + i, "Other", "Town", dt.date(2024, 1, 1), True, False, "Regular", T(2024, 1, 1))
         for i in range(1, 6)], schemas.DEMOGRAPHICS)
    as_of = T(2024, 7, 1)
    f = {r.customer_id: r for r in fe.customer_features(tx, demo, as_of).collect()}
    assert set(f) == {"U1", "U2", "U3", "U4", "U9"}
    assert f["U9"].customer_age is None and f["U1"].customer_age == 31
    exp = {"U1": (2, 2, 245.0, 122.5, 50.0, 1, 2.0, 175, "Desktop"),
           "U2": (1, 1, 50.9745, 50.9745, 100.0, 0, None, 90, "App"),
           "U3": (2, 1, 32.0, 32.0, 50.0, 0, None, 91, "Tablet"),
           "U4": (1, 1, 32.0, 32.0, 0.0, 0, None, 180, "Mobile"),
           "U9": (1, 1, None, None, 0.0, 0, None, 181, None)}
    for c, e in exp.items():
        r = f[c]
        got = (r.total_transactions, r.active_weeks, r.total_revenue, r.avg_order_value, r.discount_usage_rate,
               r.customer_lifetime_days, r.avg_daily_transaction_rate, r.days_since_last_purchase,
               r.preferred_device)
        assert got == pytest.approx(e) if c != "U9" else got == e, c
    assert f["U1"].order_value_std == pytest.approx(109.601551, abs=1e-6)
    assert f["U2"].order_value_std is None
    r = {x.customer_id: x for x in rfm.rfm_features(tx, as_of).collect()}
    assert {c: (r[c].rfm_segment, r[c].customer_lifecycle_segment, r[c].churn_risk) for c in r} == {
        "U1": ("312", "Others", "Medium Risk"), "U2": ("133", "At Risk", "Low Risk"),
        "U3": ("224", "Cannot Lose Them", "Medium Risk"), "U4": ("445", "Champions", "Medium Risk"),
        "U9": ("551", "Potential Loyalists", "High Risk")}


def _store_row(spark, value, when, created, row_id):
    return (row_id, "C1", "aggregation", "total_revenue", value, "numeric", when, created, "u", "m", "s")


def test_versions_and_historical_reads(spark):
    t1, t2 = T(2024, 10, 1), T(2024, 11, 1)
    rows = spark.createDataFrame([_store_row(spark, "100", t1, t1, "a"), _store_row(spark, "80", t2, t2, "b"),
                                  _store_row(spark, "80", t2, T(2024, 11, 2), "c")], schemas.STORE_LOADS)
    versions = st.feature_versions(rows).orderBy("valid_from").collect()
    assert [(v.feature_version, v.value_num, v.is_active, v.valid_to) for v in versions] == [
        (1, 100.0, False, t2), (2, 80.0, True, None)]
    assert st.valid_features(rows, None).collect()[0].value_num == 80.0
    assert st.point_in_time_features(rows, t1).collect()[0].value_num == 100.0
    assert st.point_in_time_features(rows, T(2024, 9, 1)).count() == 0


def test_matrix_round_trip(spark):
    where = data_dir("sf0.01")
    current = st.current_rows(RawTables(spark, where).store_loads(), defaults.AS_OF)
    matrix = st.feature_matrix(current)
    back = st.unpivot_matrix(matrix)
    again = st.feature_matrix(
        back.select("customer_id", "feature_name",
                    F.coalesce(F.col("value_num").cast("string"),
                               F.to_json(F.array("value_text")).substr(F.lit(2), F.length(F.to_json(
                                   F.array("value_text"))) - 2)).alias("feature_value")))
    assert_frames_match(again.toPandas(), matrix.toPandas(), ["customer_id"])


def test_publish_is_versioned_and_idempotent(spark, scratch):
    where = data_dir("sf0.001")
    raw = RawTables(spark, where)
    ws = runs.Workspace(scratch)
    as_of = defaults.PUBLISH_AS_OF
    features = runs.store_customer_features(spark, raw.transactions(), raw.demographics(), ws, as_of)
    rfm_rows = runs.store_rfm_features(spark, rfm.rfm_base_from_features(features), ws, as_of)
    store = ws.store(spark, [raw.store_loads()])
    first = runs.publish_load(spark, store, features, rfm_rows, ws, as_of).toPandas()
    size = spark.read.parquet(store.path).count()
    second = runs.publish_load(spark, store, features, rfm_rows, ws, as_of).toPandas()
    assert spark.read.parquet(store.path).count() == size == len(first) == 12 * features.count()
    assert_frames_match(second, first, ["customer_id", "feature_group", "feature_name"])
    earlier = run_duckdb("SELECT customer_id, feature_group, feature_name, count(DISTINCT valid_from) AS n "
                         "FROM store_loads GROUP BY ALL", where)
    n = {(r.customer_id, r.feature_group, r.feature_name): r.n for r in earlier.itertuples()}
    for r in first.itertuples():
        assert r.feature_version == 1 + n.get((r.customer_id, r.feature_group, r.feature_name), 0)
    current = st.valid_features(store.rows(), None)
    assert current.where(F.col("valid_from") == F.lit("2025-02-01").cast("timestamp_ntz")).count() == len(first)
    registry = read_table(spark, ws.path("store", "feature_registry"))
    assert registry.count() == 11


def test_end_to_end_rerun_keeps_one_load(spark, scratch):
    where = data_dir("sf0.001")
    ws = runs.Workspace(scratch)
    row1 = runs.end_to_end(spark, where, ws).collect()[0]
    store_rows = spark.read.parquet(ws.path("store", "feature_store")).count()
    row2 = runs.end_to_end(spark, where, ws).collect()[0]
    assert spark.read.parquet(ws.path("store", "feature_store")).count() == store_rows
    assert spark.read.parquet(ws.path("models", "registry")).count() == 2
    assert row1.accuracy == row2.accuracy and row1.training_records == row2.training_records
    buyers = fe.purchases_before(RawTables(spark, where).transactions(), defaults.PUBLISH_AS_OF) \
        .select("customer_id").distinct().count()
    assert row1.training_records + row1.testing_records == buyers


def _staged_files(spark, df, folder, parts, name):
    staging = folder + "_staging"
    df.orderBy(F.rand(5)).repartition(parts).write.parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "*.parquet")))


def test_streaming_totals_any_order_and_restart(spark, scratch):
    where = data_dir("sf0.01")
    raw = RawTables(spark, where)
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    files = _staged_files(spark, raw.transactions(), source, 6, "purchases")
    table, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    for f in files[:2]:
        shutil.copy(f, source)
    totals.start_totals(spark, source, table, ckpt, files_per_batch=1).awaitTermination()
    for f in files[2:]:
        shutil.copy(f, source)
    totals.start_totals(spark, source, table, ckpt, files_per_batch=2).awaitTermination()
    got = totals.read_totals(spark, table).toPandas()
    want = fe.customer_features(raw.transactions(), raw.demographics()).select(
        "customer_id", "total_transactions", "total_revenue", "first_purchase_date", "last_purchase_date",
        "days_since_last_purchase").toPandas()
    assert_frames_match(got, want, ["customer_id"])


def test_streaming_store_current_matches_batch(spark, scratch):
    where = data_dir("sf0.01")
    raw = RawTables(spark, where)
    source = os.path.join(scratch, "loads")
    os.makedirs(source)
    for f in _staged_files(spark, raw.store_loads(), source, 5, "loads"):
        shutil.copy(f, source)
    table, ckpt = os.path.join(scratch, "current"), os.path.join(scratch, "ckpt")
    store_current.start_current(spark, source, table, ckpt, files_per_batch=1).awaitTermination()
    got = store_current.read_store_current(spark, table).toPandas()
    current = st.valid_features(raw.store_loads(), None)
    counts = raw.store_loads().groupBy(*st.KEY).agg(F.count_distinct("valid_from").cast("int").alias("feature_version"))
    want = current.join(counts, st.KEY).select(*st.KEY, "value_num", "value_text", "feature_data_type",
                                               "feature_version", "valid_from").toPandas()
    assert_frames_match(got, want, st.KEY)


def test_approx_scores_stay_within_the_error_law(spark):
    n = 40000
    df = spark.range(n).select(F.format_string("c%06d", "id").alias("customer_id"),
                               (F.pmod(F.xxhash64("id"), F.lit(97))).cast("int").alias("recency_days"),
                               F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(5000)).alias("frequency_count"),
                               F.when(F.col("id") % 50 == 0, None)
                               .otherwise(F.pmod(F.xxhash64(F.lit(2), "id"), F.lit(100000)) / 1000.0)
                               .alias("monetary_value"))
    exact = rfm.rfm_scores(df).toPandas().set_index("customer_id")
    approx = rfm.approx_rfm_scores(df).toPandas().set_index("customer_id")
    differing = 0
    approx = approx.loc[exact.index]
    specs = {"recency_score": ("recency_days", True, False), "frequency_score": ("frequency_count", False, True),
             "monetary_score": ("monetary_value", False, True)}
    cuts = [(n // 5) * b for b in range(1, 5)]
    for score, (metric, asc, nulls_first) in specs.items():
        frame = exact.reset_index().sort_values([metric, "customer_id"], ascending=[asc, True],
                                                 na_position="first" if nulls_first else "last")
        pos = {c: i for i, c in enumerate(frame["customer_id"])}
        diff = approx[score] != exact[score]
        differing += int(diff.sum())
        for c in approx.index[diff]:
            assert abs(approx.loc[c, score] - exact.loc[c, score]) == 1
            assert min(abs(pos[c] - k) for k in cuts) <= 0.01 * n
        for _, group in exact.assign(a=approx[score]).groupby(metric, dropna=False):
            if group["a"].nunique() > 1:
                assert group[score].nunique() > 1
    assert differing == 0  # rows near a boundary are ranked, so nothing is left to differ


def test_approx_percentiles_rank_error(spark):
    where = data_dir("sf0.01")
    features = jobs.customer_features_table(spark, where)
    values = sorted(r[0] for r in features.select("total_revenue").collect() if r[0] is not None)
    n = len(values)
    for row in tr.approx_revenue_percentiles(features).collect():
        below = sum(v < row.revenue for v in values)
        above = sum(v > row.revenue for v in values)
        assert below <= (row.percentile + 0.01) * n and above <= (1 - row.percentile + 0.01) * n


def test_approx_coverage_is_close(spark):
    where = data_dir("sf0.01")
    exact = {r.feature_group: r for r in jobs.store_coverage(spark, where).collect()}
    for r in jobs.approx_store_coverage(spark, where).collect():
        assert r.feature_count == exact[r.feature_group].feature_count
        assert abs(r.customer_count - exact[r.feature_group].customer_count) <= 0.03 * exact[r.feature_group].customer_count


def test_classifier_beats_majority_and_rules(spark):
    where = data_dir("sf0.01")
    scored = jobs.fit_high_value_classifier(spark, where).toPandas()
    split = jobs._split(spark, where)
    test = tr.test_rows(split).toPandas().set_index("customer_id")
    joined = scored.set_index("customer_id").join(test["is_high_value_customer"])
    assert len(joined) == len(test)
    assert joined["probability"].between(0, 1).all()
    acc = (joined["predicted"] == joined["is_high_value_customer"]).mean()
    majority = max(test["is_high_value_customer"].mean(), 1 - test["is_high_value_customer"].mean())
    rules = sc.rule_predictions(tr.test_rows(split)).toPandas()
    rule_acc = (rules["predicted_value"] == rules["actual_value"]).mean()
    assert acc >= majority and acc >= rule_acc


def test_generator_is_seeded_and_partition_free(spark):
    products = RawTables(spark, data_dir("sf0.001")).products()
    a = gen.generate_transactions(products, n=3000, customers=50, seed=7).toPandas()
    b = gen.generate_transactions(products.repartition(7), n=3000, customers=50, seed=7).toPandas()
    assert_frames_match(a, b, ["transaction_id"])
    assert a["transaction_id"].is_unique and len(a) == 3000
    assert a["quantity"].between(1, 5).all() and set(a["discount_percentage"].astype(float)) <= {0, 10, 15, 20}
    mins = (pd_ts(defaults.AS_OF) - a["transaction_date"]).dt.total_seconds() / 60
    assert mins.between(1, 525600).all()
    names = set(products.toPandas()["product_name"])
    assert set(a["product_name"].dropna()) <= names


def pd_ts(value):
    import pandas as pd
    return pd.Timestamp(value)


def test_clustered_write_layout(spark, scratch):
    rows = RawTables(spark, data_dir("sf0.01")).store_loads()
    path = os.path.join(scratch, "store")
    clustered_write(rows, path, ["customer_id", "feature_group"], partitions=4)
    files = sorted(glob.glob(os.path.join(path, "*.parquet")))
    ranges = []
    for f in files:
        t = pq.read_table(f, columns=["customer_id", "feature_group"]).to_pylist()
        if not t:
            continue
        keys = [(r["customer_id"], r["feature_group"]) for r in t]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(path).count() == rows.count()


def test_preview_rows_are_real_rows(spark):
    where = data_dir("sf0.01")
    full = {r.customer_id: r for r in jobs.rfm_feature_table(spark, where).collect()}
    preview = jobs.feature_preview(spark, where).collect()
    assert len(preview) == min(10, len(full)) and len({r.customer_id for r in preview}) == len(preview)
    assert all(full[r.customer_id] == r for r in preview)


def test_register_model_appends(spark, scratch):
    where = data_dir("sf0.001")
    ws = runs.Workspace(scratch)
    split = jobs._split(spark, where)
    train, test = tr.train_rows(split), tr.test_rows(split)
    metrics = sc.model_metrics(sc.confusion_matrix(sc.rule_predictions(test)))
    a = runs.append_registry_row(spark, sc.registry_row(metrics, train, test), ws).collect()[0]
    b = runs.append_registry_row(spark, sc.registry_row(metrics, train, test), ws).collect()[0]
    stored = spark.read.parquet(ws.path("models", "registry")).collect()
    assert {r.model_id for r in stored} == {a.model_id, b.model_id} and a.model_id != b.model_id
    assert a.features_used == sc.IMPORTANCE_FEATURES and a.is_production


def test_append_with_defaults_fills_bookkeeping(spark):
    df = jobs.append_with_defaults(spark, data_dir("sf0.001")).toPandas()
    src = RawTables(spark, data_dir("sf0.001")).store_loads().count()
    assert len(df) == src and df["feature_store_id"].is_unique and df["feature_store_id"].notna().all()
    assert (df["feature_version"] == 1).all() and df["is_active"].all() and df["valid_to"].isna().all()
    assert (df["created_by"] == "feature_job").all()


def test_store_stream_restart_resumes(spark, scratch):
    where = data_dir("sf0.01")
    raw = RawTables(spark, where)
    source = os.path.join(scratch, "loads")
    os.makedirs(source)
    files = _staged_files(spark, raw.store_loads(), source, 4, "loads")
    table, ckpt = os.path.join(scratch, "current"), os.path.join(scratch, "ckpt")
    shutil.copy(files[0], source)
    store_current.start_current(spark, source, table, ckpt).awaitTermination()
    batches_before = len(glob.glob(os.path.join(table, "batch_id=*")))
    for f in files[1:]:
        shutil.copy(f, source)
    store_current.start_current(spark, source, table, ckpt).awaitTermination()
    assert len(glob.glob(os.path.join(table, "batch_id=*"))) > batches_before
    got = store_current.read_store_current(spark, table).toPandas()
    want = run_duckdb(store_sql.STREAMING_STORE_CURRENT_SQL, where)
    assert_frames_match(got, want, st.KEY)


def test_raw_tables_and_snapshots_are_replaced_on_rerun(spark, scratch):
    where = data_dir("sf0.001")
    ws = runs.Workspace(scratch)
    first = runs.prepare_raw_data(spark, where, ws).toPandas()
    second = runs.prepare_raw_data(spark, where, ws).toPandas()
    assert_frames_match(second, first, ["table_name"])
    assert read_table(spark, ws.path("raw", "purchases")).count() == RawTables(spark, where).transactions().count()
    from cartlens.sources.tables import snapshot_table
    shoppers = RawTables(spark, where).demographics()
    path = ws.path("tables", "shoppers")
    snapshot_table(shoppers, path)
    again = snapshot_table(shoppers, path)
    assert again.count() == shoppers.count()


def test_serving_many_loads_matches_brute_force(spark):
    import random
    rnd = random.Random(9)
    start = T(2024, 1, 1)
    loads = []
    for d in range(60):
        when = start + dt.timedelta(days=d)
        for name in ["total_revenue", "recency_score"]:
            value = None if (d, name) == (7, "total_revenue") else str(d * 10 + (name == "recency_score"))
            loads.append((f"id{d}{name}", "C1", "aggregation" if name == "total_revenue" else "rfm", name, value,
                          "numeric", when, when, "u", "m", "s"))
    rows = spark.createDataFrame(loads, schemas.STORE_LOADS)
    # Made-up requests, some exactly at a load time and some before the first load.
    times = [start + dt.timedelta(days=d) for d in (0, 7, 59)] + [T(2023, 12, 31)]
    times += [start + dt.timedelta(minutes=rnd.randint(0, 70 * 24 * 60)) for _ in range(120)]
    reqs = []
    for i, t in enumerate(times):
        group = rnd.choice([None, "aggregation", "rfm", "RFM"])
        names = rnd.choice([None, [], ["total_revenue"], ["recency_score", "recency_score", "nope"]])
        reqs.append((i, t, rnd.choice(["C1", "C2"]), group, names, "training", None, "u"))
    requests = spark.createDataFrame(reqs, schemas.FEATURE_REQUESTS)
    got = sorted((r.request_id, r.feature_name, r.value_num, r.valid_from)
                 for r in st.serve_requests(requests, rows).collect())
    want = []
    for rid, t, cust, group, names, *_ in reqs:
        if cust != "C1":
            continue
        for grp, name in [("aggregation", "total_revenue"), ("rfm", "recency_score")]:
            if group is not None and group != grp:
                continue
            if names is not None and name not in names:
                continue
            valid = [x for x in loads if x[3] == name and x[6] <= t]
            if valid:
                best = max(valid, key=lambda x: x[6])
                want.append((rid, name, None if best[4] is None else float(best[4]), best[6]))
    assert got == sorted(want)


def test_bounded_dedup_stream_in_arrival_order(spark, scratch):
    where = data_dir("sf0.01")
    raw = RawTables(spark, where)
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    # Arrival order: the stored order, cut into consecutive files.
    indexed = raw.transactions().withColumn("_pos", F.monotonically_increasing_id())
    staging = os.path.join(scratch, "staging")
    indexed.repartitionByRange(6, "_pos").sortWithinPartitions("_pos").drop("_pos").write.parquet(staging)
    # The file source takes files oldest first, so the copies get increasing modification times.
    for i, f in enumerate(sorted(glob.glob(os.path.join(staging, "*.parquet")))):
        target = shutil.copy(f, source)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    table, ckpt = os.path.join(scratch, "totals"), os.path.join(scratch, "ckpt")
    totals.start_totals(spark, source, table, ckpt, files_per_batch=1, dedup_within="1 day").awaitTermination()
    got = totals.read_totals(spark, table).toPandas()
    want = fe.customer_features(raw.transactions(), raw.demographics()).select(
        "customer_id", "total_transactions", "total_revenue", "first_purchase_date", "last_purchase_date",
        "days_since_last_purchase").toPandas()
    assert_frames_match(got, want, ["customer_id"])


def test_results_do_not_depend_on_partitioning(spark):
    raw = RawTables(spark, data_dir("sf0.01"))
    base = fe.customer_features(raw.transactions(), raw.demographics()).toPandas()
    scores = rfm.rfm_features(raw.transactions()).toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ["3", "13"]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            tx = raw.transactions().repartition(int(parts))
            again = fe.customer_features(tx, raw.demographics().repartition(2)).toPandas()
            assert_frames_match(again, base, ["customer_id"])
            assert_frames_match(rfm.rfm_features(tx).toPandas(), scores, ["customer_id"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("table, job", [("purchases", jobs.streaming_customer_totals),
                                        ("store_loads", jobs.streaming_store_current)])
def test_streams_read_tables_stored_as_folders(spark, tmp_path, table, job):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), job(spark, source))


def assert_same_rows(one, other):
    assert one.count() == other.count() > 0
    assert one.exceptAll(other).isEmpty()
