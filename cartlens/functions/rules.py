"""Fixed business rules: lifecycle segments, churn bands and high-value scoring.

Each rule list is first-match-wins, written as one ``when`` chain so Spark
evaluates it inside generated code. A comparison with NULL is false, so NULL
inputs fall through to later branches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens import defaults

# Lifecycle labels in match order, from the three RFM scores.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
POTENTIAL_LOYALISTS = "Potential Loyalists"
NEW = "New Customers"
AT_RISK = "At Risk"
CANNOT_LOSE = "Cannot Lose Them"
HIBERNATING = "Hibernating"
LOST = "Lost"
OTHERS = "Others"

# Churn-risk band labels.
HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"
LOW_RISK = "Low Risk"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lifecycle_segment(r: str | Column = "recency_score", f: str | Column = "frequency_score",
                      m: str | Column = "monetary_score") -> Column:
    """Lifecycle label of a customer from its R, F and M scores."""
    r, f, m = _c(r), _c(f), _c(m)
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), CHAMPIONS)
            .when((f >= 4) & (m >= 4), LOYAL)
            .when((r >= 4) & (f >= 3), POTENTIAL_LOYALISTS)
            .when((r >= 4) & (f <= 2), NEW)
            .when((f >= 3) & (m >= 3) & (r <= 2), AT_RISK)
            .when((m >= 4) & (r <= 2), CANNOT_LOSE)
            .when((r <= 2) & (f <= 2), HIBERNATING)
            .when(r == 1, LOST)
            .otherwise(OTHERS))


def churn_risk(recency_days: str | Column = "recency_days",
               high_days: int = defaults.HIGH_RISK_DAYS,
               medium_days: int = defaults.MEDIUM_RISK_DAYS) -> Column:
    """Churn band: more than ``high_days`` high, more than ``medium_days`` medium."""
    days = _c(recency_days)
    return (F.when(days > high_days, HIGH_RISK)
            .when(days > medium_days, MEDIUM_RISK)
            .otherwise(LOW_RISK))


def churn_order(band: str | Column = "churn_risk") -> Column:
    """Sort key listing bands high, medium, low."""
    band = _c(band)
    return F.when(band == HIGH_RISK, 1).when(band == MEDIUM_RISK, 2).when(band == LOW_RISK, 3).otherwise(4)


def rule_prediction(r: str | Column, f: str | Column, m: str | Column, revenue: str | Column,
                    threshold: float = defaults.REVENUE_THRESHOLD) -> tuple[Column, Column]:
    """Batch scoring rules: (predicted class, confidence)."""
    r, f, m, revenue = _c(r), _c(f), _c(m), _c(revenue)
    conds = [
        ((r >= 4) & (f >= 4) & (m >= 4), 1, 0.95),
        (revenue > threshold, 1, 0.85),
        ((r >= 4) & (f >= 3), 1, 0.75),
        ((r >= 3) & (f >= 3), 0, 0.60),
    ]
    pred = F.when(conds[0][0], conds[0][1])
    conf = F.when(conds[0][0], conds[0][2])
    for cond, p, c in conds[1:]:
        pred = pred.when(cond, p)
        conf = conf.when(cond, c)
    return pred.otherwise(0).cast("int"), conf.otherwise(0.30).cast("double")


def score_struct(r: str | Column, f: str | Column, m: str | Column, revenue: str | Column,
                 threshold: float = defaults.REVENUE_THRESHOLD) -> Column:
    """Scalar scorer: struct(prediction, confidence, segment).

    Unlike the batch rules it has no 0.60 step, and it labels a value segment
    with its own rule chain.
    """
    r, f, m, revenue = _c(r), _c(f), _c(m), _c(revenue)
    top = (r >= 4) & (f >= 4) & (m >= 4)
    rich = revenue > threshold
    likely = (r >= 4) & (f >= 3)
    prediction = F.when(top, 1).when(rich, 1).when(likely, 1).otherwise(0).cast("int")
    confidence = F.when(top, 0.95).when(rich, 0.85).when(likely, 0.75).otherwise(0.30).cast("double")
    segment = (F.when(top, "Champion").when(rich, "High Value")
               .when(r >= 4, "Potential Loyalist").otherwise("Regular"))
    return F.struct(prediction.alias("prediction"), confidence.alias("confidence"),
                    segment.alias("segment"))
