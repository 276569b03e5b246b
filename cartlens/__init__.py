"""cartlens: a PySpark customer feature engine.

Turns a purchase feed, shopper profiles and a product catalog into per-customer
features, publishes them to an append-only long-format feature store, serves them
back by customer or as a wide matrix, prepares labelled train and test sets, and
scores, evaluates and registers rule-based and fitted classifiers.

Every job is a DataFrame plan: Spark decides the physical strategy.
"""

__version__ = "0.1.0"
