"""What purchases tell about one moment: before each purchase, and after each training request.

Both questions ask for totals of a customer up to a moment. Purchases and questions are
sorted together and totals run along that order, which costs the same for a customer with
a third of all purchases as for any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens import defaults
from cartlens.functions.columns import calendar_days, json_number_decimal, json_text, net_amount, ts_ntz
from cartlens.operators.running import running_totals
from cartlens.operators.skew import skew_aware_join
from cartlens.plans.features import KEY
from cartlens.plans.history import AMOUNT_COLUMNS
from cartlens.plans.store import MATRIX_COLUMNS, customer_loads, load_at
from cartlens.session import materialize


def _days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def totals_before(purchases: DataFrame, questions: DataFrame) -> DataFrame:
    """Answer ``questions`` (``customer_id``, ``moment`` and others) about the purchases before each moment.

    Adds ``purchases``, their number, ``revenue`` and ``amounts``, sum and number of the non-NULL
    ``net`` values, and ``latest``, the last purchase. Purchases at the moment itself don't count.
    """
    extra = [c for c in questions.columns if c not in (KEY, "moment")]
    events = questions.withColumns({"asked": F.lit(0), "purchases": F.lit(0).cast("long"), "amounts": F.lit(0).cast("long"),
                                    "revenue": F.lit(None).cast("decimal(38,6)"), "latest": F.lit(None).cast("timestamp_ntz")})
    bought = purchases.select(
        KEY, F.col("transaction_date").alias("moment"), F.lit(1).alias("asked"), F.lit(1).cast("long").alias("purchases"),
        F.when(F.col("net").isNull(), 0).otherwise(1).cast("long").alias("amounts"),
        F.col("net").cast("decimal(38,6)").alias("revenue"), F.col("transaction_date").alias("latest"))
    summed = running_totals(events.unionByName(bought, allowMissingColumns=True), [KEY], ["moment", "asked"],
                            sums=["purchases", "amounts", "revenue"], maxima=["latest"])
    return summed.filter("asked = 0").select(KEY, "moment", *extra, "purchases", "amounts", "revenue", "latest")


def purchase_history_features(transactions: DataFrame) -> DataFrame:
    """Every purchase with what was known of its customer just before it, in the last 30 days and overall.

    Each purchase becomes three rows: one that asks for the totals so far, one that adds the purchase
    to them, and one that adds it to the old ones 30 days later. So one sorted pass answers everything.
    """
    purchases = materialize(transactions.select(
        "transaction_id", KEY, "transaction_date", "product_category", net_amount().alias("net")).distinct())
    first = purchases.filter("product_category is not null").groupBy(KEY, "product_category").agg(
        F.min("transaction_date").alias("first_date"))
    known = skew_aware_join(purchases, first, [KEY, "product_category"], "left")
    date = F.col("transaction_date")
    asks, adds, ages = 0, 1, 2

    def event(moment: Column, kind: int) -> Column:
        own = [F.when(F.lit(kind == asks), c).alias(name) for name, c in (
            ("transaction_id", F.col("transaction_id")), ("is_new_category", F.col("first_date") >= date))]
        return F.struct(moment.alias("moment"), F.lit(kind).alias("kind"), F.col("net").cast("decimal(38,6)").alias("net"), *own)

    def only(kind: int, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)
    events = known.select(KEY, F.inline(F.array(event(date, asks), event(date, adds), event(date + _days(30), ages))))
    one, net = F.lit(1).cast("long"), F.col("net")
    told = running_totals(events, [KEY], ["moment", "kind"], maxima={"latest": only(adds, F.col("moment"))}, sums={
        "purchases": only(adds, one), "amounts": only(adds, F.when(net.isNotNull(), one)), "revenue": only(adds, net),
        "old_purchases": only(ages, one), "old_revenue": only(ages, net)})
    count, old_count, revenue, old = (F.coalesce(c, F.lit(0)) for c in ("purchases", "old_purchases", "revenue", "old_revenue"))
    mean = F.col("revenue").cast("double") / F.when(F.col("amounts") > 0, F.col("amounts"))
    return told.filter((F.col("kind") == asks) & F.col("transaction_id").isNotNull()).select(
        "transaction_id", KEY, F.col("moment").alias("transaction_date"), net.cast("double").alias("net_amount"),
        count.alias("earlier_purchases"), revenue.cast("double").alias("earlier_revenue"),
        (count - old_count).alias("purchases_30d"), (revenue - old).cast("double").alias("revenue_30d"),
        calendar_days("latest", "moment").alias("days_since_previous"),
        F.try_divide(net.cast("double"), F.when(mean != 0, mean)).alias("amount_ratio"), "is_new_category")


def historical_training_set(requests: DataFrame, store_rows: DataFrame, transactions: DataFrame,
                            known_until: _dt.datetime = defaults.PUBLISH_AS_OF, days: int = 30) -> DataFrame:
    """Training requests with the stored features of their moment and the purchases of the ``days`` after it.

    Only requests whose outcome is known in full, with purchases up to ``known_until``.
    """
    wanted = materialize(requests.filter(
        (F.col("access_purpose") == "training") & (F.col("requested_at") + _days(days) <= ts_ntz(known_until))).select(
        "request_id", KEY, "requested_at"))
    bought = transactions.join(wanted.select(KEY).distinct(), KEY, "left_semi").select(
        "transaction_id", KEY, "transaction_date", *AMOUNT_COLUMNS).distinct().withColumn("net", net_amount())
    asked = wanted.select("request_id", KEY, F.inline(F.array(
        F.struct(F.col("requested_at").alias("moment"), F.lit(-1).alias("sign")),
        F.struct((F.col("requested_at") + _days(days)).alias("moment"), F.lit(1).alias("sign")))))
    outcome = totals_before(bought, asked).groupBy("request_id").agg(
        F.sum(F.col("purchases") * F.col("sign")).alias("next_purchases"),
        F.coalesce(F.sum(F.col("revenue") * F.col("sign")), F.lit(0)).cast("double").alias("next_revenue"))

    loads = skew_aware_join(wanted, customer_loads(store_rows, wanted), [KEY], "left")
    current = F.transform("features", lambda f: F.struct(
        f["feature_name"].alias("name"), load_at(f["loads"], F.col("requested_at"))["feature_value"].alias("value")))

    def value(name: str, kind: str) -> Column:
        text = F.filter("current", lambda f: f["name"] == name)
        decoded = F.transform(text, lambda f: json_text(f["value"]) if kind == "string" else F.round(
            json_number_decimal(f["value"]), 2 if kind.startswith("decimal") else 0).cast(kind))
        return F.array_max(decoded).alias(name)
    features = loads.withColumn("current", current).select(
        "request_id", KEY, "requested_at", *[value(name, kind) for name, kind in MATRIX_COLUMNS])
    return features.join(outcome, "request_id").withColumn("bought_again", F.when(F.col("next_purchases") > 0, 1).otherwise(0))
