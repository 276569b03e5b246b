"""Default parameters of the jobs.

The cut-off ``AS_OF`` replaces the wall clock, so one run sees one consistent
moment and reruns give the same features.
"""

from __future__ import annotations

import datetime as _dt

# Default cut-off of feature computation: purchases at or after it are ignored.
AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

# Cut-off of a new store load published after every existing load.
PUBLISH_AS_OF = _dt.datetime(2025, 2, 1, 0, 0, 0)

# Moment of historical (point-in-time) store reads.
POINT_IN_TIME = _dt.datetime(2024, 11, 15, 0, 0, 0)

# Revenue above which the scoring rules call a customer high value.
REVENUE_THRESHOLD = 50000

# Number of RFM score buckets (quintiles).
SCORE_BUCKETS = 5

# Churn-risk bands: more days since the last purchase than these.
HIGH_RISK_DAYS = 180
MEDIUM_RISK_DAYS = 90

# Hash split: buckets 0..9, those below TRAIN_BUCKETS train.
SPLIT_MODULUS = 10
TRAIN_BUCKETS = 8

# The single customer shown by the lookup examples.
LOOKUP_CUSTOMER = "CUST_0000000001"

# First monthly cut-off of backfilled features, and the last one whose following 90 days are known.
FIRST_MONTH = _dt.date(2023, 2, 1)
LAST_BACKTEST = _dt.date(2024, 10, 1)

# Distance between two loads of a feature, from 0 to 1, above which it counts as drifted.
DRIFT_THRESHOLD = 0.1

# Quarters over which a value forecast is trained and then tested; the second one also holds the experiment.
TRAINING_QUARTER = _dt.datetime(2024, 7, 1)
LAST_QUARTER = _dt.datetime(2024, 10, 1)
EXPERIMENT = "q4_offer"
