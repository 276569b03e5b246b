"""Equi-joins whose left side may concentrate on a few hot keys.

A key holding a large share of the left rows sends all of them to one task
of a shuffle join. Here the hot keys are found first: those holding more
than ``share`` of the left rows. There are fewer than 1/share of them by
construction (at most 1,000 for the default). Their right-side rows are
counted, and broadcast if they are few enough: hot rows then join locally,
without a shuffle, and all other rows take the ordinary shuffle join. If they
are too many, hot rows are dealt over several tasks a key instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.001

#: Most right-side rows of hot keys that are broadcast, and the tasks that share a hot key beyond that.
BROADCAST_ROWS = 100_000
SALTS = 64


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = HOT_SHARE) -> DataFrame:
    """Keys holding more than ``share`` of the rows of ``df`` (fewer than 1/share keys)."""
    total = df.count()
    limit = max(1, int(total * share))
    return (df.where(F.col(keys[0]).isNotNull()).groupBy(*keys).count()
            .where(F.col("count") > limit).select(*keys))


def dealt_join(left: DataFrame, right: DataFrame, keys: Sequence[str], hot: DataFrame, how: str = "inner") -> DataFrame:
    """``left.join(right, keys, how)`` with the left rows of the few ``hot`` keys dealt over ``SALTS`` tasks a key.

    Each of these tasks gets a copy of the key's right-side rows. Both sides are read once.
    """
    keys = list(keys)
    marked = F.broadcast(hot.select(*keys).withColumn("_last", F.lit(SALTS - 1).cast("long")))
    last = F.coalesce("_last", F.lit(0).cast("long"))
    dealt = left.join(marked, keys, "left").withColumn(
        "_salt", F.pmod(F.monotonically_increasing_id(), last + 1)).drop("_last")
    copies = right.join(marked, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("_last")
    return dealt.join(copies, [*keys, "_salt"], how).drop("_salt")


def skew_aware_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                    share: float = HOT_SHARE) -> DataFrame:
    """``left.join(right, keys, how)`` with the left side's hot keys joined by broadcast.

    ``how`` is "inner" or "left".
    """
    keys = list(keys)
    from cartlens.session import materialize
    hot = materialize(hot_keys(left, keys, share))
    if hot.isEmpty():
        return left.join(right, keys, how)
    hot_b = F.broadcast(hot)
    left_hot = left.join(hot_b, keys, "left_semi")
    left_cold = left.join(hot_b, keys, "left_anti")
    right_hot = right.join(hot_b, keys, "left_semi")
    if right_hot.limit(BROADCAST_ROWS + 1).count() > BROADCAST_ROWS:
        return dealt_join(left, right, keys, hot, how)
    return (left_hot.join(F.broadcast(right_hot), keys, how)
            .unionByName(left_cold.join(right, keys, how)))
