"""Ready-to-run jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the raw Parquet tables ``purchases``, ``shoppers``,
``products``, ``store_loads`` and ``feature_requests``. Jobs that store
results write under the session's warehouse (``spark.sql.warehouse.dir``), in a
folder of their own for each data folder, and return what they read back. A rerun
finds the earlier tables there: it replaces snapshots, appends no load twice, adds
to logs and registries, and resumes streams. The underlying plan functions in
``cartlens.plans`` take explicit paths.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import defaults
from cartlens.functions.columns import ts_ntz
from cartlens.plans import checks, cleaning, experiments, history, monitoring, outcomes, products, segmentation
from cartlens.plans import customer_value as cv
from cartlens.plans import features as fe
from cartlens.plans import rfm
from cartlens.plans import runs
from cartlens.plans import scoring as sc
from cartlens.plans import store as st
from cartlens.plans import training as tr
from cartlens.session import job_root, new_run_root
from cartlens.sources import generate as gen
from cartlens.sources import tables as tb
from cartlens.sources.raw import RawTables
from cartlens.streaming import predictions as stream_predictions
from cartlens.streaming import store_current as stream_current
from cartlens.streaming.changelog import read_batches
from cartlens.streaming import totals as stream_totals


# --- customer features -------------------------------------------------------

def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purchases, months and weeks with purchases, per buying customer."""
    return fe.activity_features(RawTables(spark, data_dir).transactions(), defaults.AS_OF)


def revenue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean, max, min and deviation of net purchase amounts per buying customer."""
    return fe.revenue_features(RawTables(spark, data_dir).transactions(), defaults.AS_OF)


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, mean units, distinct categories and product names per buying customer."""
    return fe.product_features(RawTables(spark, data_dir).transactions(), defaults.AS_OF)


def discount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean discount, discounted purchases and their share per buying customer."""
    return fe.discount_features(RawTables(spark, data_dir).transactions(), defaults.AS_OF)


def engagement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session minutes and page views, and first-purchase flags, per buying customer."""
    return fe.engagement_features(RawTables(spark, data_dir).transactions(), defaults.AS_OF)


def preference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent device, payment method, category and referral per buying customer."""
    return fe.preference_features(RawTables(spark, data_dir).transactions(), defaults.AS_OF)


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase, lifetime and days since the last purchase."""
    return fe.temporal_features(RawTables(spark, data_dir).transactions(), defaults.AS_OF)


def purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per day of customer lifetime."""
    return fe.purchase_rate(RawTables(spark, data_dir).transactions(), defaults.AS_OF)


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile attributes and account age of every buying customer."""
    raw = RawTables(spark, data_dir)
    return fe.demographic_features(raw.transactions(), raw.demographics(), defaults.AS_OF)


def customer_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 36-column customer feature table, computed but not stored."""
    raw = RawTables(spark, data_dir)
    return fe.customer_features(raw.transactions(), raw.demographics(), defaults.AS_OF)


def customer_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean revenue, purchases and lifetime of the buying population."""
    return fe.customer_feature_summary(fe.customer_totals(RawTables(spark, data_dir).transactions(), defaults.AS_OF))


# --- RFM ---------------------------------------------------------------------

def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency days, distinct purchases and total net amount per buying customer."""
    return rfm.rfm_base(RawTables(spark, data_dir).transactions(), defaults.AS_OF)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global quintile scores of recency, frequency and monetary value."""
    return rfm.rfm_scores(rfm_base(spark, data_dir))


def rfm_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12-column RFM feature table, computed but not stored."""
    return rfm.rfm_features(RawTables(spark, data_dir).transactions(), defaults.AS_OF)


def rfm_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-digit RFM code and score sum per buying customer."""
    return rfm.rfm_composite(rfm_scores(spark, data_dir))


def lifecycle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle label per buying customer from its RFM scores."""
    return rfm.lifecycle_segments(rfm_scores(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn band per buying customer from days since the last purchase."""
    return rfm.churn_risk(rfm_base(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean value per lifecycle segment, largest segment first."""
    return rfm.segment_distribution(rfm_feature_table(spark, data_dir))


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and mean revenue per churn band, high to low."""
    return rfm.churn_distribution(rfm_feature_table(spark, data_dir))


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the RFM feature table."""
    return rfm.feature_preview(rfm_feature_table(spark, data_dir))


# --- feature store -----------------------------------------------------------



def _store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).store_loads()


def valid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored features current at the default cut-off, one row per customer, group and name."""
    return st.valid_features(_store_rows(spark, data_dir), defaults.AS_OF)


def feature_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version, activity and end of validity of every load of every stored feature."""
    return st.feature_versions(_store_rows(spark, data_dir))


def get_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current features of the example customer."""
    return st.get_customer_features(valid_features(spark, data_dir), defaults.LOOKUP_CUSTOMER)


def get_features_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current RFM features of the example customer."""
    return st.get_features_by_group(valid_features(spark, data_dir), defaults.LOOKUP_CUSTOMER, "rfm")


def get_specific_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three named current features of the example customer."""
    return st.get_specific_features(valid_features(spark, data_dir), defaults.LOOKUP_CUSTOMER,
                                    ["total_revenue", "rfm_segment", "churn_risk"])


def get_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current features of every customer named in the feature requests."""
    raw = RawTables(spark, data_dir)
    return st.get_batch_features(st.valid_features(raw.store_loads(), defaults.AS_OF),
                                 raw.feature_requests())


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide typed feature matrix of current stored features."""
    return st.feature_matrix(st.current_rows(_store_rows(spark, data_dir), defaults.AS_OF))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored features as they stood at the default historical moment."""
    return st.point_in_time_features(_store_rows(spark, data_dir), defaults.POINT_IN_TIME)


def point_in_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide feature matrix as it stood at the default historical moment."""
    return st.feature_matrix(st.current_rows(_store_rows(spark, data_dir), defaults.POINT_IN_TIME))


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows and distinct customers per feature group."""
    return st.store_coverage(st.current_rows(_store_rows(spark, data_dir)))


def approx_store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows and an approximate distinct-customer count per feature group."""
    return st.approx_store_coverage(st.current_rows(_store_rows(spark, data_dir)))


def sample_entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current features of the customer with the smallest ID."""
    return st.sample_entity_features(st.current_rows(_store_rows(spark, data_dir)))


def log_feature_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one usage-log row per feature request and return the appended rows."""
    raw = RawTables(spark, data_dir)
    log = st.log_feature_access(raw.feature_requests(), st.current_rows(raw.store_loads()))
    path = st.store_paths(job_root(spark, "log_feature_access", data_dir))["usage_log"]
    return tb.append_with_checkpoint(log, path)


def feature_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored feature over current rows and append it to the quality table."""
    quality = st.feature_quality(st.current_rows(_store_rows(spark, data_dir)))
    path = st.store_paths(job_root(spark, "feature_quality", data_dir))["quality_metrics"]
    told = F.format_string("%d distinct values, %.2f percent NULL", "unique_count", "null_percentage")
    stamped = quality.withColumns({"metric_id": F.expr("uuid()"), "check_timestamp": ts_ntz(defaults.AS_OF),
                                   "anomaly_description": F.when(F.col("has_anomalies"), told)})
    return tb.append_with_checkpoint(stamped, path).select(*quality.columns)


def serve_feature_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every feature request as of its request time and log each request."""
    raw = RawTables(spark, data_dir)
    requests = raw.feature_requests()
    served = tb.checkpointed(st.serve_requests(requests, raw.store_loads()))
    path = st.store_paths(job_root(spark, "serve_feature_requests", data_dir))["usage_log"]
    tb.append_table(st.served_usage_log(requests, served), path)
    return served


def append_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the store rows without bookkeeping columns to an empty store, defaults filled."""
    rows = _store_rows(spark, data_dir).select(
        "customer_id", "feature_group", "feature_name", "feature_value", "feature_data_type",
        "computation_method", "source_tables")
    path = st.store_paths(new_run_root(spark, "append_with_defaults"))["feature_store"]
    tb.append_with_defaults(rows, path, defaults.AS_OF, "feature_job")
    return spark.read.parquet(path)


def clustered_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store clustered by customer and group, and read it back."""
    path = st.store_paths(new_run_root(spark, "clustered_store_write"))["feature_store"]
    tb.clustered_write(_store_rows(spark, data_dir), path, ["customer_id", "feature_group"])
    return spark.read.parquet(path)


def load_aggregation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six aggregation, behavioral and temporal features into the job's own store; a rerun adds nothing."""
    store = st.FeatureStore(spark, st.store_paths(job_root(spark, "load_aggregation", data_dir))["feature_store"])
    long_rows = st.aggregation_load_rows(customer_features_table(spark, data_dir))
    load = st.prepare_load(long_rows, store.rows(), defaults.AS_OF, "feature_job")
    return st.load_view(store.append_load(load, defaults.AS_OF))


def load_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six RFM features into the job's own store; a rerun adds nothing."""
    store = st.FeatureStore(spark, st.store_paths(job_root(spark, "load_rfm", data_dir))["feature_store"])
    long_rows = st.rfm_load_rows(rfm_feature_table(spark, data_dir))
    load = st.prepare_load(long_rows, store.rows(), defaults.AS_OF, "feature_job")
    return st.load_view(store.append_load(load, defaults.AS_OF))


# --- training data -----------------------------------------------------------

def _revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer revenue at the default cut-off, stored once, since labels read it twice."""
    return tb.checkpointed(fe.customer_revenue(RawTables(spark, data_dir).transactions(), defaults.AS_OF))


def high_value_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value label from the interpolated revenue P75."""
    return tr.high_value_label(_revenue(spark, data_dir))


def customer_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue tier from the interpolated P50, P75 and P90."""
    return tr.customer_tier(_revenue(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and percentage per high-value class."""
    return tr.label_distribution(tr.high_value_label(_revenue(spark, data_dir)))


def _training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    matrix = st.feature_matrix(st.current_rows(raw.store_loads(), defaults.AS_OF))
    features = fe.training_inputs(raw.transactions(), raw.demographics(), defaults.AS_OF)
    return tr.training_dataset(matrix, tb.checkpointed(features), defaults.AS_OF)


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training dataset (stored matrix, computed features, labels) and read it back."""
    ws = runs.Workspace(job_root(spark, "training_dataset", data_dir))
    return tb.snapshot_table(_training_dataset(spark, data_dir), ws.path("training", "training_dataset"))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return tb.checkpointed(tr.hash_split(tr.one_hot_encode(_training_dataset(spark, data_dir))))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features, 13 indicators and labels of the training dataset."""
    return tr.one_hot_encode(_training_dataset(spark, data_dir))


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket and split of every customer; stores the train and test sets."""
    split = _split(spark, data_dir)
    ws = runs.Workspace(job_root(spark, "hash_split", data_dir))
    tb.snapshot_table(tr.train_rows(split), ws.path("training", "train_set"))
    tb.snapshot_table(tr.test_rows(split), ws.path("training", "test_set"))
    return split.select("customer_id", "bucket", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the training and testing sets."""
    return tr.split_counts(_split(spark, data_dir))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-set statistics of revenue, purchase count and recency score."""
    return tr.feature_statistics(tr.train_rows(_split(spark, data_dir)))


def zscore_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row scaled by train-set mean and deviation."""
    split = _split(spark, data_dir)
    return tr.zscore_normalize(split.select(*tr.ENCODED_COLUMNS), tr.train_rows(split))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows as model input with the label renamed target."""
    return tr.model_features(tr.train_rows(_split(spark, data_dir)))


# --- scoring and evaluation --------------------------------------------------

def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.rule_predictions(tr.test_rows(_split(spark, data_dir)), defaults.AS_OF)


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based class and confidence of every test customer, stored and read back."""
    ws = runs.Workspace(job_root(spark, "rule_predictions", data_dir))
    return tb.snapshot_table(_predictions(spark, data_dir), ws.path("models", "predictions"))


def predict_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalar scorer over every buying customer's RFM scores and revenue."""
    return sc.predict_struct(rfm_feature_table(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positives and negatives of the rule predictions."""
    return sc.confusion_matrix(_predictions(spark, data_dir))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and specificity of the rule predictions."""
    return sc.model_metrics(sc.confusion_matrix(_predictions(spark, data_dir)))


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline metrics as rows."""
    return sc.metrics_summary(model_metrics(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of six features with the label on the train set."""
    return sc.feature_importance(tr.train_rows(_split(spark, data_dir)))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features most correlated with the label."""
    return sc.top_features(feature_importance(spark, data_dir))


def register_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one registry row for the rule-based classifier and return it."""
    split = _split(spark, data_dir)
    train, test = tr.train_rows(split), tr.test_rows(split)
    metrics = sc.model_metrics(sc.confusion_matrix(sc.rule_predictions(test, defaults.AS_OF)))
    ws = runs.Workspace(job_root(spark, "register_model", data_dir))
    row = runs.append_registry_row(spark, sc.registry_row(metrics, train, test, defaults.AS_OF), ws)
    return row.select(*sc.REGISTRY_COLUMNS)


def fit_high_value_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the train set and score the test set."""
    ws = runs.Workspace(job_root(spark, "fit_high_value_classifier", data_dir))
    split = _split(spark, data_dir)
    tb.snapshot_table(tr.train_rows(split), ws.path("training", "train_set"))
    tb.snapshot_table(tr.test_rows(split), ws.path("training", "test_set"))
    return runs.fit_and_register_classifier(spark, ws, defaults.AS_OF)


# --- multi-step runs ---------------------------------------------------------

_REGISTRY_RESULT = ["model_name", "model_type", "model_version", "features_used", "accuracy",
                    "precision_score", "recall_score", "f1_score", "training_records",
                    "testing_records", "is_production"]


def prepare_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed raw tables and report rows, keys and time range per table."""
    return runs.prepare_raw_data(spark, data_dir, runs.Workspace(job_root(spark, "prepare_raw_data", data_dir)))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the customer feature table."""
    raw = RawTables(spark, data_dir)
    ws = runs.Workspace(job_root(spark, "customer_features", data_dir))
    return runs.store_customer_features(spark, raw.transactions(), raw.demographics(), ws, defaults.AS_OF)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the RFM feature table."""
    ws = runs.Workspace(job_root(spark, "rfm_features", data_dir))
    return runs.store_rfm_features(spark, rfm_base(spark, data_dir), ws, defaults.AS_OF)


def populate_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a new load after the delivered store history and return it."""
    raw = RawTables(spark, data_dir)
    ws = runs.Workspace(job_root(spark, "populate_feature_store", data_dir))
    as_of = defaults.PUBLISH_AS_OF
    features = runs.store_customer_features(spark, raw.transactions(), raw.demographics(), ws, as_of)
    rfm_rows = runs.store_rfm_features(spark, rfm.rfm_base_from_features(features), ws, as_of)
    store = ws.store(spark, [raw.store_loads()])
    return runs.publish_load(spark, store, features, rfm_rows, ws, as_of)


def build_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training dataset and its train and test sets; return each customer's split."""
    raw = RawTables(spark, data_dir)
    ws = runs.Workspace(job_root(spark, "build_training_sets", data_dir))
    features = runs.store_customer_features(spark, raw.transactions(), raw.demographics(), ws, defaults.AS_OF)
    store = ws.store(spark, [raw.store_loads()])
    return runs.build_training_sets(spark, store, features, ws, defaults.AS_OF)


def score_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sets, score the test set with the rules and register the result."""
    raw = RawTables(spark, data_dir)
    ws = runs.Workspace(job_root(spark, "score_and_register", data_dir))
    features = runs.store_customer_features(spark, raw.transactions(), raw.demographics(), ws, defaults.AS_OF)
    store = ws.store(spark, [raw.store_loads()])
    runs.build_training_sets(spark, store, features, ws, defaults.AS_OF)
    return runs.score_and_register(spark, ws, defaults.AS_OF).select(*_REGISTRY_RESULT)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables to a registered rule model, with a new store load, in one run."""
    ws = runs.Workspace(job_root(spark, "end_to_end_run", data_dir))
    return runs.end_to_end(spark, data_dir, ws, defaults.PUBLISH_AS_OF).select(*_REGISTRY_RESULT)


# --- scans, checks, sinks and generators -------------------------------------

def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase feed as a typed 15-column transaction table, rows as stored."""
    return RawTables(spark, data_dir).transactions()


def scan_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shopper profiles as a typed 9-column table, rows as stored."""
    return RawTables(spark, data_dir).demographics()


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog as a typed 8-column table, rows as stored."""
    return RawTables(spark, data_dir).products()


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the customer, product and transaction tables."""
    raw = RawTables(spark, data_dir)
    return checks.entity_counts(raw.demographics(), raw.products(), raw.transactions())


def transaction_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase time in the feed and the days between them."""
    return checks.transaction_date_range(RawTables(spark, data_dir).transactions())


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of declared keys and required columns in the raw and store tables."""
    raw = RawTables(spark, data_dir)
    return checks.constraint_violations(raw.transactions(), raw.demographics(), raw.products(),
                                        raw.store_loads())


def snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the shopper profiles as a named table, replacing any earlier one, and read it back."""
    path = runs.Workspace(job_root(spark, "snapshot_table", data_dir)).path("tables", "shoppers")
    return tb.snapshot_table(RawTables(spark, data_dir).demographics(), path)


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One million seeded synthetic purchases over the given catalog."""
    return gen.generate_transactions(RawTables(spark, data_dir).products(), n=1_000_000,
                                     customers=100_000, seed=7, as_of=defaults.AS_OF)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores from approximate boundaries, for very large customer bases."""
    return rfm.approx_rfm_scores(rfm_base(spark, data_dir))


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue P50, P75 and P90 of buying customers."""
    return tr.approx_revenue_percentiles(
        fe.customer_revenue(RawTables(spark, data_dir).transactions(), defaults.AS_OF))


# --- streaming ---------------------------------------------------------------

#: Most files that a stream takes up in one micro-batch.
FILES_PER_BATCH = 1_000


def _stream(spark: SparkSession, data_dir: str, job: str, table: str) -> tuple[Callable[[str], str], str, str]:
    """Where a stream keeps what it stores, and the folder and file name pattern from which it reads a table.

    A table stored as a folder gains files, and the stream goes on where it stopped. A table
    stored as one file can only be rewritten, so each state of the file is streamed anew, to
    a folder of its own.
    """
    path, ws = f"{data_dir}/{table}.parquet", runs.Workspace(job_root(spark, job, data_dir))
    grows = tb.is_folder(spark, path)
    state = "source_state=growing" if grows else f"source_state={tb.file_stamp(spark, path)}"
    source, pattern = (path, "*.parquet") if grows else (data_dir, f"{table}.parquet")
    return lambda name: ws.path("streams", name, state), source, pattern


def streaming_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the purchase feed into per-customer totals and return the final table."""
    kept, source, pattern = _stream(spark, data_dir, "streaming_customer_totals", "purchases")
    query = stream_totals.start_totals(spark, source, kept("customer_totals"), kept("customer_totals_checkpoint"),
                                       defaults.AS_OF, files_per_batch=FILES_PER_BATCH, pattern=pattern)
    query.awaitTermination()
    return stream_totals.read_totals(spark, kept("customer_totals"), defaults.AS_OF)


def streaming_store_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream store loads into a current-value table and return it."""
    kept, source, pattern = _stream(spark, data_dir, "streaming_store_current", "store_loads")
    query = stream_current.start_current(spark, source, kept("store_current"), kept("store_current_checkpoint"),
                                         files_per_batch=FILES_PER_BATCH, pattern=pattern)
    query.awaitTermination()
    return stream_current.read_store_current(spark, kept("store_current"))


def streaming_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the inference requests that arrive as a stream with high-value predictions; return all answers."""
    kept, source, pattern = _stream(spark, data_dir, "streaming_predictions", "feature_requests")
    query = stream_predictions.start_predictions(
        spark, source, lambda: _store_rows(spark, data_dir), kept("predictions"), kept("usage_log"),
        kept("predictions_checkpoint"), files_per_batch=FILES_PER_BATCH, pattern=pattern)
    query.awaitTermination()
    return read_batches(spark, kept("predictions")).select(
        "request_id", "customer_id", "requested_at", "features_found", "prediction", "confidence", "segment")


# --- history and store monitoring ----------------------------------------------

def _months() -> list[_dt.datetime]:
    return history.month_starts(defaults.FIRST_MONTH, defaults.AS_OF)


def backfill_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve stored features of every customer as of each past month, loaded into the job's own store."""
    ws = runs.Workspace(job_root(spark, "backfill_feature_history", data_dir))
    rows = tb.checkpointed(history.feature_history(RawTables(spark, data_dir).transactions(), _months()))
    runs.load_history(ws.store(spark), rows, st.AGGREGATION_FEATURES + st.RFM_FEATURES, _months(), defaults.AS_OF)
    return rows


def correct_late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose purchases arrived after a monthly cut-off, with old and corrected totals, which are stored."""
    ws = runs.Workspace(job_root(spark, "correct_late_loads", data_dir))
    rows = tb.checkpointed(history.late_corrections(RawTables(spark, data_dir).transactions(), _months()))
    corrected = [f for f in st.AGGREGATION_FEATURES if f[1] in rows.columns]
    runs.load_history(ws.store(spark), rows, corrected, _months(), defaults.AS_OF)
    return rows


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each churn band bought again within 90 days of each past month."""
    return history.churn_backtest(RawTables(spark, data_dir).transactions(),
                                  history.month_starts(defaults.FIRST_MONTH, defaults.LAST_BACKTEST))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers and revenue of each first-purchase month as the months pass."""
    return history.cohort_retention(RawTables(spark, data_dir).transactions(), defaults.AS_OF)


def refresh_feature_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the feature registry up to date with the stored loads; a rerun adds no rows."""
    path = st.store_paths(job_root(spark, "refresh_feature_registry", data_dir))["feature_registry"]
    return st.refresh_registry(st.current_rows(_store_rows(spark, data_dir)), path, defaults.AS_OF).select(
        "feature_group", "feature_name", "feature_description", "feature_data_type", "feature_category", "update_frequency",
        "last_updated", "null_percentage", "uniqueness_percentage", "owner", "team")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load of every feature with the one before and append the findings to the quality metrics."""
    path = st.store_paths(job_root(spark, "feature_drift", data_dir))["quality_metrics"]
    drift = tb.checkpointed(monitoring.feature_drift(_store_rows(spark, data_dir)))
    tb.append_table(monitoring.drift_findings(drift, defaults.AS_OF), path)
    return drift


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who moved between lifecycle segments, or stayed, from one load to the next."""
    return monitoring.segment_migration(_store_rows(spark, data_dir))


def feature_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, customers, models and users of every stored feature, and its last use."""
    raw = RawTables(spark, data_dir)
    requests = raw.feature_requests()
    return monitoring.feature_usage(requests, st.serve_requests(requests, raw.store_loads()), raw.store_loads())


def audit_store_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored values with recomputed ones; those that disagree are written to a table of their own."""
    raw = RawTables(spark, data_dir)
    compared = tb.checkpointed(monitoring.compared_values(raw.store_loads(), raw.transactions()))
    ws = runs.Workspace(job_root(spark, "audit_store_values", data_dir))
    tb.snapshot_table(compared.where("verdict <> 'matching'"), ws.path("reports", "disagreeing_values"))
    return monitoring.audit_summary(compared)


# --- analyses of purchases -------------------------------------------------------

def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchase with repaired categories; usable and quarantined ones are stored apart, with a report."""
    raw = RawTables(spark, data_dir)
    ws = runs.Workspace(job_root(spark, "clean_purchases", data_dir))
    cleaned = tb.checkpointed(cleaning.clean_purchases(raw.transactions(), raw.products()))
    columns = cleaning.CLEAN_COLUMNS
    tb.snapshot_table(cleaned.where("is_valid").select(*columns), ws.path("tables", "purchases"))
    tb.snapshot_table(cleaned.where("not is_valid").select(*columns, "reason"), ws.path("tables", "quarantine"))
    tb.snapshot_table(cleaning.cleaning_report(cleaned), ws.path("reports", "cleaning"))
    return cleaned.select(*columns)


def ab_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the arm of every customer and compare what both arms bought during the experiment."""
    raw = RawTables(spark, data_dir)
    ws = runs.Workspace(job_root(spark, "ab_test_readout", data_dir))
    arms = tb.snapshot_table(experiments.assign_arms(raw.demographics(), defaults.EXPERIMENT), ws.path("experiments", "arms"))
    return experiments.readout(arms, raw.transactions(), defaults.LAST_QUARTER, defaults.AS_OF)


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products that share most buyers with each product."""
    return products.related_products(RawTables(spark, data_dir).transactions())


def purchase_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with what was known of its customer just before it."""
    return outcomes.purchase_history_features(RawTables(spark, data_dir).transactions())


def historical_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training requests with the features of their moment and the purchases of the 30 days after it, stored."""
    raw = RawTables(spark, data_dir)
    ws = runs.Workspace(job_root(spark, "historical_training_set", data_dir))
    rows = outcomes.historical_training_set(raw.feature_requests(), raw.store_loads(), raw.transactions())
    return tb.snapshot_table(rows, ws.path("training", "historical_set"))


def predict_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every customer's revenue in the last quarter from the time before, beside what they then spent."""
    raw = RawTables(spark, data_dir)
    ws = runs.Workspace(job_root(spark, "predict_customer_value", data_dir))
    return runs.forecast_customer_value(spark, raw.transactions(), raw.demographics(), ws, defaults.TRAINING_QUARTER,
                                        defaults.LAST_QUARTER, defaults.AS_OF)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four groups of customers who buy alike; stores their mean points and profile and registers the model."""
    ws = runs.Workspace(job_root(spark, "segment_customers", data_dir))
    return runs.fit_segments(spark, rfm_base(spark, data_dir), ws, defaults.AS_OF)
