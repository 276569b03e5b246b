"""A/B tests: stable assignment of customers to arms, and the readout with lift and significance."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.columns import net_amount, ts_ntz
from cartlens.plans.features import KEY
from cartlens.plans.history import AMOUNT_COLUMNS


def assign_arms(demographics: DataFrame, experiment: str) -> DataFrame:
    """The arm of every customer: ``treatment`` where a hash salted with the experiment's name is odd, else ``control``."""
    last_digit = F.substring(F.md5(F.concat(F.lit(experiment + ":"), F.col(KEY))), 8, 1)
    return demographics.select(KEY).distinct().select(
        KEY, F.when(F.conv(last_digit, 16, 10).cast("int") % 2 == 0, "control").otherwise("treatment").alias("arm"))


def readout(arms: DataFrame, transactions: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Per arm: customers, buyers, mean revenue and its deviation; for treatment also lift and t statistic.

    Revenue counts purchases from ``start`` to before ``end``; customers without any count with 0.
    """
    revenue = transactions.filter((F.col("transaction_date") >= ts_ntz(start)) & (F.col("transaction_date") < ts_ntz(end))).select(
        "transaction_id", KEY, *AMOUNT_COLUMNS).distinct().groupBy(KEY).agg(F.sum(net_amount()).cast("double").alias("net"))
    spent = arms.join(revenue.withColumn("bought", F.lit(True)), KEY, "left").withColumn("net", F.coalesce("net", F.lit(0.0)))
    stats = spent.groupBy("arm").agg(F.count("*").alias("customers"), F.count("bought").alias("buyers"),
                                     F.avg("net").alias("mean_revenue"), F.stddev_samp("net").alias("std_dev"))
    arms_together = Window.partitionBy()  # two rows
    both = stats.withColumns({f"base_{c}": F.max(F.when(F.col("arm") == "control", F.col(c))).over(arms_together)
                              for c in ("customers", "mean_revenue", "std_dev")})
    gain = F.col("mean_revenue") - F.col("base_mean_revenue")
    error = F.sqrt(F.col("std_dev") ** 2 / F.col("customers") + F.col("base_std_dev") ** 2 / F.col("base_customers"))
    treated = F.col("arm") == "treatment"
    return both.select(
        "arm", "customers", "buyers", (F.col("buyers") * 100.0 / F.col("customers")).alias("conversion_percentage"),
        "mean_revenue", "std_dev",
        F.when(treated & (F.col("base_mean_revenue") != 0), gain * 100 / F.col("base_mean_revenue")).alias("lift_percentage"),
        F.when(treated & (error > 0), gain / error).alias("t_statistic"))
