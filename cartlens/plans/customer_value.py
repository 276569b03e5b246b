"""Forecast what customers will spend in the coming quarter."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.columns import date_lit, net_amount, ts_ntz
from cartlens.plans.features import KEY, unique_profiles
from cartlens.plans.history import AMOUNT_COLUMNS
from cartlens.session import materialize

#: Days before a cut-off over which spending is measured.
SPANS = [30, 90, 180, 365]
#: The model's inputs, all amounts per quarter.
INPUTS = [f"pace_{n}" for n in SPANS] + ["pace_all", "pace_quiet_30", "pace_quiet_90", "pace_premium"]
#: Times that the regression is fitted again with weights that make it follow absolute errors.
ROUNDS = 5
#: Errors below this amount all weigh the same.
SMALL_ERROR = 10.0


def purchase_amounts(transactions: DataFrame) -> DataFrame:
    """Customer, time and net amount of every purchase, each once."""
    return transactions.select("transaction_id", KEY, "transaction_date", *AMOUNT_COLUMNS).distinct().select(
        KEY, "transaction_date", net_amount().alias("net"))


def value_features(amounts: DataFrame, demographics: DataFrame, cut_off: _dt.datetime) -> DataFrame:
    """Spending per quarter of every customer who bought before ``cut_off``, measured over several spans.

    Spending counts once more for customers who have been quiet for a while, and for those of
    the premium segment, so that the model can treat them differently. Unknown amounts are 0.
    """
    known = amounts.filter(F.col("transaction_date") < ts_ntz(cut_off))

    def amount(value: Column) -> Column:
        return F.greatest(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0))
    spans = [(amount(F.sum(F.when(F.col("transaction_date") >= ts_ntz(cut_off - _dt.timedelta(days=n)), F.col("net"))))
              * 90 / n).alias(f"pace_{n}") for n in SPANS]
    days = F.greatest(F.datediff(date_lit(cut_off), F.to_date(F.min("transaction_date"))), F.lit(90))
    quiet = F.datediff(date_lit(cut_off), F.to_date(F.max("transaction_date")))
    spent = known.groupBy(KEY).agg(*spans, (amount(F.sum("net")) * 90 / days).alias("pace_all"), quiet.alias("quiet"))
    premium = unique_profiles(demographics).groupBy(KEY).agg(F.max(F.col("customer_segment") == "Premium").alias("premium"))
    return spent.join(premium, KEY, "left").select(
        KEY, *[f"pace_{n}" for n in SPANS], "pace_all",
        F.when(F.col("quiet") > 30, F.col("pace_90")).otherwise(0.0).alias("pace_quiet_30"),
        F.when(F.col("quiet") > 90, F.col("pace_180")).otherwise(0.0).alias("pace_quiet_90"),
        F.when(F.col("premium"), F.col("pace_180")).otherwise(0.0).alias("pace_premium"))


def revenue_between(amounts: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Per customer the ``spent`` amount from ``start`` to before ``end``."""
    return amounts.filter((F.col("transaction_date") >= ts_ntz(start)) & (F.col("transaction_date") < ts_ntz(end))).groupBy(
        KEY).agg(F.sum("net").cast("double").alias("spent"))


def with_outcome(features: DataFrame, amounts: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Features and what each customer ``spent`` from ``start`` to before ``end``, 0 if nothing."""
    return features.join(revenue_between(amounts, start, end), KEY, "left").fillna(0.0, ["spent"])


def fit_value_model(training: DataFrame) -> PipelineModel:
    """A linear forecast of ``spent`` with small absolute errors.

    A plain regression would follow the few customers who spend most. Here each round weighs
    customers by the inverse of their last error, which leads to the least absolute errors.
    """
    assembler = VectorAssembler(inputCols=INPUTS, outputCol="inputs")
    rows = materialize(training.select(*INPUTS, "spent"))
    forecast = F.col("pace_180")
    for _ in range(ROUNDS):
        weight = 1 / F.greatest(F.abs(F.col("spent") - forecast), F.lit(SMALL_ERROR))
        weighted = assembler.transform(rows.withColumn("weight", weight))
        fitted = LinearRegression(featuresCol="inputs", labelCol="spent", weightCol="weight", fitIntercept=False,
                                  solver="normal", regParam=1e-3, predictionCol="forecast").fit(weighted)
        forecast = sum((F.col(name) * float(w) for name, w in zip(INPUTS, fitted.coefficients)), F.lit(0.0))
    return PipelineModel([assembler, fitted])


def forecast_value(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``predicted_revenue`` of every customer, in whole cents and never negative."""
    return model.transform(features).withColumn("predicted_revenue", F.round(F.greatest("forecast", F.lit(0.0)), 2))
