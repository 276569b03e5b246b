"""Multi-step runs that store their results: raw tables to a registered model.

Every run writes under one workspace folder. Each stored table is written
whole (replacing the previous one) or appended idempotently, then read back,
so every later step starts from stored data rather than a long lineage, and a
run stopped midway can simply be started again.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens import defaults
from cartlens.plans import customer_value as cv
from cartlens.plans import features as fe
from cartlens.plans import rfm
from cartlens.plans import scoring as sc
from cartlens.plans import segmentation
from cartlens.plans import store as st
from cartlens.plans import training as tr
from cartlens.sources.raw import RawTables
from cartlens.sources.tables import append_table, checkpointed, path_exists, read_table, snapshot_table


class Workspace:
    """Folder layout of the tables one run writes."""

    def __init__(self, root: str):
        self.root = root

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def store(self, spark: SparkSession, history: list[DataFrame] | None = None) -> st.FeatureStore:
        return st.FeatureStore(spark, self.path("store", "feature_store"), history or [])


def prepare_raw_data(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """Write the typed purchase, profile and catalog tables and report their sizes.

    Nothing is dropped, trimmed or deduplicated; rerunning replaces the tables.
    One report row per table: rows, distinct non-NULL keys, and the time range.
    """
    raw = RawTables(spark, data_dir)
    specs = [
        ("purchases", raw.transactions(), "transaction_id", F.col("transaction_date")),
        ("shoppers", raw.demographics(), "customer_id", F.col("account_created_date").cast("timestamp_ntz")),
        ("products", raw.products(), "product_id", F.col("created_at")),
    ]
    reports = []
    for name, df, key, moment in specs:
        stored = snapshot_table(df, ws.path("raw", name))
        reports.append(stored.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.min(moment).alias("min_time"), F.max(moment).alias("max_time"))
            .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys", "min_time", "max_time"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def store_customer_features(spark: SparkSession, transactions: DataFrame, demographics: DataFrame,
                            ws: Workspace, as_of: _dt.datetime) -> DataFrame:
    """Compute the customer feature table and store it, replacing the previous one."""
    return snapshot_table(fe.customer_features(transactions, demographics, as_of),
                          ws.path("features", "customer_features"))


def store_rfm_features(spark: SparkSession, base: DataFrame, ws: Workspace,
                       as_of: _dt.datetime) -> DataFrame:
    """Score an RFM base table and store the RFM features, replacing the previous table."""
    return snapshot_table(rfm.label_scores(rfm.rfm_scores(base), as_of), ws.path("features", "rfm_features"))


def publish_load(spark: SparkSession, store: st.FeatureStore, customer_features: DataFrame,
                 rfm_features: DataFrame, ws: Workspace, as_of: _dt.datetime,
                 user: str = "feature_job") -> DataFrame:
    """Append a new load of the 12 stored features at ``as_of``; return that load.

    Versions continue after the loads already stored. Reappending the same
    load is a no-op, so the returned rows are the same on a rerun. Also
    refreshes the feature registry and writes a coverage report.
    """
    long_rows = st.aggregation_load_rows(customer_features).unionByName(st.rfm_load_rows(rfm_features))
    prior = store.rows()
    load = store.append_load(st.prepare_load(long_rows, prior, as_of, user), as_of)
    current = checkpointed(st.current_rows(store.rows()))
    st.refresh_registry(current, ws.path("store", "feature_registry"), as_of)
    snapshot_table(st.store_coverage(current), ws.path("reports", "store_coverage"))
    return st.load_view(load)


def build_training_sets(spark: SparkSession, store: st.FeatureStore, customer_features: DataFrame,
                        ws: Workspace, as_of: _dt.datetime) -> DataFrame:
    """Store the training dataset and its encoded train and test sets; report split sizes.

    Returns one row per customer with its split and labels.
    """
    matrix = st.feature_matrix(st.current_rows(store.rows(), as_of))
    dataset = snapshot_table(tr.training_dataset(matrix, customer_features, as_of),
                             ws.path("training", "training_dataset"))
    split = tr.hash_split(tr.one_hot_encode(dataset))
    train = snapshot_table(tr.train_rows(split), ws.path("training", "train_set"))
    test = snapshot_table(tr.test_rows(split), ws.path("training", "test_set"))
    snapshot_table(tr.split_counts_of(train, test), ws.path("reports", "split_counts"))
    return (train.select("customer_id", F.lit("train").alias("split"), "is_high_value_customer", "customer_tier")
            .unionByName(test.select("customer_id", F.lit("test").alias("split"),
                                     "is_high_value_customer", "customer_tier")))


def score_and_register(spark: SparkSession, ws: Workspace, as_of: _dt.datetime) -> DataFrame:
    """Score the stored test set with the rules, evaluate, and append one registry row.

    Also stores the predictions (replacing earlier ones), the metric summary
    and the feature importance. Returns the appended registry row.
    """
    train = read_table(spark, ws.path("training", "train_set"))
    test = read_table(spark, ws.path("training", "test_set"))
    predictions = snapshot_table(sc.rule_predictions(test, as_of), ws.path("models", "predictions"))
    metrics = sc.model_metrics(sc.confusion_matrix(predictions))
    snapshot_table(sc.metrics_summary(metrics), ws.path("reports", "metrics_summary"))
    snapshot_table(sc.feature_importance(train), ws.path("reports", "feature_importance"))
    return append_registry_row(spark, sc.registry_row(metrics, train, test, as_of), ws)


def append_registry_row(spark: SparkSession, row: DataFrame, ws: Workspace) -> DataFrame:
    """Append a registry row (earlier rows kept) and return it as stored."""
    fixed = checkpointed(row)
    append_table(fixed, ws.path("models", "registry"))
    return fixed


def end_to_end(spark: SparkSession, data_dir: str, ws: Workspace,
               as_of: _dt.datetime = defaults.PUBLISH_AS_OF) -> DataFrame:
    """Raw tables to a registered model in one run, all at one cut-off ``as_of``.

    Customer and RFM features are computed and stored, a new store load is
    appended after the delivered history, the training sets are built from
    the store's current rows, and the rule model is scored and registered.
    Rerunning after a stop repeats no store load.
    """
    raw = RawTables(spark, data_dir)
    features = store_customer_features(spark, raw.transactions(), raw.demographics(), ws, as_of)
    rfm_rows = store_rfm_features(spark, rfm.rfm_base_from_features(features), ws, as_of)
    store = ws.store(spark, [raw.store_loads()])
    publish_load(spark, store, features, rfm_rows, ws, as_of)
    build_training_sets(spark, store, features, ws, as_of)
    return score_and_register(spark, ws, as_of)


def fit_and_register_classifier(spark: SparkSession, ws: Workspace, as_of: _dt.datetime,
                                seed: int = 7) -> DataFrame:
    """Fit the classifier on the stored train set, save it, score the test set and register it."""
    train = read_table(spark, ws.path("training", "train_set"))
    test = read_table(spark, ws.path("training", "test_set"))
    model = sc.fit_classifier(train, seed)
    sc.save_model(model, ws.path("models", "high_value_classifier"))
    scored = snapshot_table(sc.score_classifier(model, test), ws.path("models", "classifier_predictions"))
    evaluated = scored.join(test.select("customer_id", "is_high_value_customer"), "customer_id").select(
        F.col("is_high_value_customer").alias("actual_value"), F.col("predicted").alias("predicted_value"))
    metrics = sc.model_metrics(sc.confusion_matrix(evaluated))
    row = sc.registry_row(metrics, train, test, as_of, name="High_Value_Customer_Classifier",
                          model_type="Logistic Regression", version="v1.0",
                          features=sc.MODEL_INPUTS, is_production=False,
                          description="Logistic regression on the 25 numeric model inputs")
    append_registry_row(spark, row, ws)
    return scored


def load_history(store: st.FeatureStore, history: DataFrame, features: list[tuple[str, str, str, str]],
                 cut_offs: list[_dt.datetime], load_time: _dt.datetime, user: str = "feature_job") -> None:
    """Append one store load per past cut-off (``as_of``), valid from then; loads already stored are left out."""
    number = F.row_number().over(Window.partitionBy("customer_id").orderBy("as_of"))
    numbered = history.withColumn("valid_from", F.col("as_of")).withColumn("feature_version", number)
    rows = st.long_rows(numbered, features, ["customer_id", "valid_from", "feature_version"])
    store.append_loads(st.load_rows(rows, load_time, user), cut_offs)


def forecast_customer_value(spark: SparkSession, transactions: DataFrame, demographics: DataFrame, ws: Workspace,
                            train_from: _dt.datetime, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Fit a value model on the quarter before ``start``, forecast revenue up to ``end``, store and register both.

    Forecasts use nothing dated ``start`` or later.
    """
    amounts = checkpointed(cv.purchase_amounts(transactions))
    training = checkpointed(cv.with_outcome(cv.value_features(amounts, demographics, train_from), amounts, train_from, start))
    model = cv.fit_value_model(training)
    sc.save_model(model, ws.path("models", "customer_value"))
    forecast = cv.forecast_value(model, cv.value_features(amounts, demographics, start))
    stored = snapshot_table(cv.with_outcome(forecast, amounts, start, end).select(
        "customer_id", "predicted_revenue", F.col("spent").alias("actual_revenue")), ws.path("models", "value_forecasts"))
    error = stored.agg(F.avg(F.abs(F.col("predicted_revenue") - F.col("actual_revenue"))).alias("mean")).first()["mean"]
    append_registry_row(spark, sc.model_entry(
        spark, "Customer_Value_Forecast", "Linear Regression", cv.INPUTS, {"mean_absolute_error": error},
        training.count(), start), ws)
    return stored


def fit_segments(spark: SparkSession, base: DataFrame, ws: Workspace, as_of: _dt.datetime) -> DataFrame:
    """Segment all customers of an RFM base; store mean points, profile and segments, and register the model."""
    segments, centres = segmentation.segment_customers(base)
    stored = snapshot_table(segments, ws.path("features", "customer_segments"))
    snapshot_table(spark.createDataFrame([(i, *c) for i, c in enumerate(centres, 1)],
                                         "segment int, recency double, frequency double, monetary double"),
                   ws.path("models", "segment_centres"))
    profile = snapshot_table(segmentation.segment_profile(stored), ws.path("reports", "segment_profile"))
    total = profile.agg(F.sum("customers").alias("n"), F.sum("squared_distance").alias("error")).first()
    append_registry_row(spark, sc.model_entry(
        spark, "Customer_Segments", "K-Means", segmentation.METRICS, {"sum_of_squared_distances": total["error"]},
        total["n"] or 0, as_of), ws)
    return stored.select("customer_id", "segment", "distance")


def has_table(spark: SparkSession, ws: Workspace, *parts: str) -> bool:
    return path_exists(spark, ws.path(*parts))
