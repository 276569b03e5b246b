"""Rule scoring, evaluation, feature importance, model registry and a fitted classifier."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens import defaults
from cartlens.functions import rules
from cartlens.functions.columns import round_half_up, ts_ntz
from cartlens.plans.training import INDICATOR_COLUMNS, KEY, NUMERIC_FEATURES
from cartlens.sources.tables import new_version

# The six features whose correlation with the label is reported and registered.
IMPORTANCE_FEATURES = ["recency_score", "frequency_score", "monetary_score", "total_revenue",
                       "total_transactions", "avg_order_value"]
MODEL_NAME = "High_Value_Customer_Predictor"
MODEL_TYPE = "Rule-Based Classifier"
MODEL_VERSION = "v1.0"
CREATOR = "feature_job"
REGISTRY_COLUMNS = ["model_id", "model_name", "model_type", "model_version", "training_date",
                    "features_used", "accuracy", "precision_score", "recall_score", "f1_score",
                    "training_records", "testing_records", "is_production"]


def rule_predictions(test: DataFrame, as_of: _dt.datetime = defaults.AS_OF,
                     threshold: float = defaults.REVENUE_THRESHOLD) -> DataFrame:
    """Predicted class and confidence of every test row from the fixed rules."""
    pred, conf = rules.rule_prediction("recency_score", "frequency_score", "monetary_score",
                                       "total_revenue", threshold)
    return test.select(
        KEY, F.col("is_high_value_customer").alias("actual_value"),
        pred.alias("predicted_value"), conf.alias("confidence_score"),
        "total_revenue", "recency_score", "frequency_score", "monetary_score",
        ts_ntz(as_of).alias("prediction_timestamp"))


def predict_struct(rfm_rows: DataFrame, threshold: float = defaults.REVENUE_THRESHOLD) -> DataFrame:
    """Scalar scorer applied to every customer: prediction, confidence, segment."""
    scored = rfm_rows.select(KEY, rules.score_struct("recency_score", "frequency_score", "monetary_score",
                                                     "monetary_value", threshold).alias("s"))
    return scored.select(KEY, "s.prediction", "s.confidence", "s.segment")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """True and false positives and negatives; all NULL for no predictions."""
    a, p = F.col("actual_value"), F.col("predicted_value")

    def count(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    return predictions.agg(
        count((a == 1) & (p == 1)).alias("true_positive"),
        count((a == 0) & (p == 0)).alias("true_negative"),
        count((a == 0) & (p == 1)).alias("false_positive"),
        count((a == 1) & (p == 0)).alias("false_negative"))


def _pct(num: F.Column, den: F.Column) -> F.Column:
    ratio = F.try_divide(num.cast("decimal(38,10)") * 100, F.when(den != 0, den).cast("decimal(38,0)"))
    return round_half_up(ratio, 2)


def model_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and specificity in percent, 2 decimals; NULL on a zero divisor."""
    tp, tn, fp, fn = (F.col(c) for c in ["true_positive", "true_negative", "false_positive", "false_negative"])
    return confusion.select(
        _pct(tp + tn, tp + tn + fp + fn).alias("accuracy_percentage"),
        _pct(tp, tp + fp).alias("precision_percentage"),
        _pct(tp, tp + fn).alias("recall_percentage"),
        _pct(2 * tp, 2 * tp + fp + fn).alias("f1_score_percentage"),
        _pct(tn, tn + fp).alias("specificity_percentage"))


def metrics_summary(metrics: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 as (metric, value) rows."""
    return metrics.select(F.expr(
        "stack(4, 'Accuracy', accuracy_percentage, 'Precision', precision_percentage, "
        "'Recall', recall_percentage, 'F1-Score', f1_score_percentage) AS (metric, value)"))


def _guarded_corr(x: str, y: str) -> F.Column:
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    sxx, syy, sxy = F.regr_sxx(yv, xv), F.regr_syy(yv, xv), F.regr_sxy(yv, xv)
    den = F.sqrt(sxx * syy)
    return F.when(F.regr_count(yv, xv) >= 2, F.when(den > 0, sxy / den))


def feature_importance(train: DataFrame, features: list[str] = IMPORTANCE_FEATURES,
                       label: str = "is_high_value_customer") -> DataFrame:
    """Pearson correlation of each feature with the label, and its absolute value.

    Undefined correlations (fewer than two pairs, or a constant side) are NULL
    and sort last.
    """
    one = train.agg(*[_guarded_corr(f, label).alias(f) for f in features])
    long = one.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature_name"), F.col(f).alias("correlation")) for f in features])))
    return (long.withColumn("importance_score", F.abs("correlation"))
            .orderBy(F.desc_nulls_last("importance_score"), "feature_name"))


def top_features(importance: DataFrame, k: int = 5) -> DataFrame:
    """The k most important features, importance rounded half up to 4 decimals."""
    return (importance.orderBy(F.desc_nulls_last("importance_score"), F.asc("feature_name")).limit(k)
            .select("feature_name", round_half_up(F.col("importance_score"), 4).alias("importance")))


def registry_row(metrics: DataFrame, train: DataFrame, test: DataFrame,
                 as_of: _dt.datetime = defaults.AS_OF, name: str = MODEL_NAME,
                 model_type: str = MODEL_TYPE, version: str = MODEL_VERSION,
                 features: list[str] = IMPORTANCE_FEATURES, is_production: bool = True,
                 description: str = "Fixed rules on RFM scores and revenue",
                 created_by: str = CREATOR) -> DataFrame:
    """One model registry row from one-row metric and size aggregates."""
    n_train, n_test = F.lit(train.count()), F.lit(test.count())
    return metrics.select(
        F.expr("uuid()").alias("model_id"),
        F.lit(name).alias("model_name"), F.lit(model_type).alias("model_type"),
        F.lit(version).alias("model_version"), ts_ntz(as_of).alias("training_date"),
        F.array(*[F.lit(f) for f in features]).alias("features_used"),
        F.col("accuracy_percentage").alias("accuracy"),
        F.col("precision_percentage").alias("precision_score"),
        F.col("recall_percentage").alias("recall_score"),
        F.col("f1_score_percentage").alias("f1_score"),
        n_train.cast("long").alias("training_records"), n_test.cast("long").alias("testing_records"),
        F.lit(is_production).alias("is_production"),
        F.lit(description).alias("model_description"), F.lit(created_by).alias("created_by"))


def model_entry(spark: SparkSession, name: str, model_type: str, features: list[str], quality: dict[str, float],
                records: int, as_of: _dt.datetime, created_by: str = CREATOR) -> DataFrame:
    """A registry row for a fitted model that is no classifier, with its own measures of ``quality``."""
    measures = F.create_map(*[F.lit(x) for pair in quality.items() for x in pair]).cast("map<string,double>")
    return spark.range(1).select(
        F.expr("uuid()").alias("model_id"), F.lit(name).alias("model_name"), F.lit(model_type).alias("model_type"),
        ts_ntz(as_of).alias("training_date"), F.array(*map(F.lit, features)).alias("features_used"), measures.alias("quality"),
        F.lit(records).cast("long").alias("training_records"), F.lit(created_by).alias("created_by"))


# --- fitted classifier -------------------------------------------------------

MODEL_INPUTS = NUMERIC_FEATURES + INDICATOR_COLUMNS


def fit_classifier(train: DataFrame, seed: int = 7):
    """Fit a logistic regression of the label on the 25 numeric model inputs.

    Missing values are filled with train-set means (fitted on train rows only),
    inputs are standardised, and the regression is lightly regularised.
    Returns a fitted Spark ML pipeline model.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    cast = [F.col(c).cast("double").alias(c) for c in MODEL_INPUTS]
    data = train.select(*cast, F.col("is_high_value_customer").cast("double").alias("label"))
    imputed = [f"{c}_filled" for c in MODEL_INPUTS]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=MODEL_INPUTS, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01,
                           elasticNetParam=0.0, standardization=False),
    ])
    return pipeline.fit(data)


def score_classifier(model, rows: DataFrame) -> DataFrame:
    """Probability of the positive class and the 0.5-threshold prediction per row."""
    from pyspark.ml.functions import vector_to_array

    cast = [F.col(c).cast("double").alias(c) for c in MODEL_INPUTS]
    scored = model.transform(rows.select(KEY, *cast))
    prob = vector_to_array("probability")[1]
    return scored.select(KEY, prob.alias("probability"),
                         F.when(prob >= 0.5, 1).otherwise(0).cast("int").alias("predicted"))


def save_model(model, path: str) -> None:
    """Save the fitted model as the newest version at ``path``; earlier ones are kept."""
    model.write().save(new_version(path))
