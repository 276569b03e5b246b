"""Group customers who buy alike, found from recency, frequency and monetary value (k-means).

Sums are taken over exact decimals, so the result is the same however the rows are stored.
A good start is found on a summary of bounded size: how many customers lie in each cell of a
grid. The groups are then refined over all customers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.plans.features import KEY
from cartlens.session import materialize

METRICS = ["recency_days", "frequency_count", "monetary_value"]
AXES = ["x", "y", "z"]
#: Cells per standard deviation, and the distance from the mean beyond which cells are not told apart.
#: Together they bound the summary to 125,000 cells; usually some thousand are filled.
CELLS, FAR = 5, 5
#: Distinct points up to which the points themselves are the summary.
FEW = 5_000
#: Starts tried on the summary, and most rounds over all customers.
STARTS, ROUNDS = 20, 30

_EXACT = "decimal(38,12)"


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast(_EXACT))


def customer_points(base: DataFrame) -> DataFrame:
    """Every customer as a point: logarithms of the three metrics, less their mean, in standard deviations."""
    logs = materialize(base.select(KEY, *METRICS, *[
        F.log1p(F.greatest(F.coalesce(F.col(m).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(a)
        for a, m in zip(AXES, METRICS)]))
    n = F.count("*")
    found = logs.agg(*[(_exact_sum(F.col(a)) / n).cast("double").alias(f"mean_{a}") for a in AXES]).first()
    means = {a: found[f"mean_{a}"] or 0.0 for a in AXES}
    found = logs.agg(*[F.sqrt((_exact_sum((F.col(a) - means[a]) ** 2) / n).cast("double")).alias(a) for a in AXES]).first()
    return logs.select(KEY, *METRICS, *[
        ((F.col(a) - means[a]) / found[a] if found[a] else F.lit(0.0)).alias(a) for a in AXES])


def _summary(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean points of the filled grid cells, or all distinct points if they are few, and their weights."""
    distinct = points.groupBy(*AXES).count()
    if distinct.limit(FEW + 1).count() > FEW:
        cells = [F.floor(F.greatest(F.least(F.col(a), F.lit(FAR - 1e-9)), F.lit(-FAR)) * CELLS).alias(f"c{a}") for a in AXES]
        distinct = points.groupBy(*cells).agg(F.count("*").alias("count"), *[
            (_exact_sum(F.col(a)) / F.count("*")).cast("double").alias(a) for a in AXES])
    rows = sorted(tuple(r) for r in distinct.select(*AXES, "count").collect())
    table = np.array(rows, float).reshape(-1, 4)
    return table[:, :3], table[:, 3]


def starting_centres(points: np.ndarray, weights: np.ndarray, groups: int, seed: int) -> np.ndarray:
    """The best of several weighted k-means runs from starts spread far apart."""
    rng, best = np.random.default_rng(seed), (np.inf, points[:0])
    groups = min(groups, len(points))
    for _ in range(STARTS if groups else 0):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < groups:
            gap = ((points[:, None] - centres) ** 2).sum(-1).min(1) * weights
            centres = np.vstack([centres, points[rng.choice(len(points), p=gap / gap.sum())]])
        for _ in range(100):
            gap = ((points[:, None] - centres) ** 2).sum(-1)
            nearest = gap.argmin(1)
            moved = np.array([np.average(points[nearest == g], axis=0, weights=weights[nearest == g])
                              if (nearest == g).any() else centres[g] for g in range(groups)])
            if np.allclose(moved, centres, atol=1e-9):
                break
            centres = moved
        error = (((points[:, None] - centres) ** 2).sum(-1).min(1) * weights).sum()
        if error < best[0] - 1e-9:
            best = (error, centres)
    return best[1]


def _distance(centre) -> Column:
    return sum(((F.col(a) - F.lit(float(c))) ** 2 for a, c in zip(AXES, centre)), F.lit(0.0))


def _nearest(centres: list) -> Column:
    return F.array_min(F.array(*[F.struct(_distance(c).alias("d"), F.lit(g).alias("g")) for g, c in enumerate(centres)]))["g"]


def segment_customers(base: DataFrame, groups: int = 4, seed: int = 7) -> tuple[DataFrame, list[tuple[float, ...]]]:
    """The segment of every customer, the distance to its mean point, and these points.

    Segments are numbered from 1 by descending mean monetary value. There are fewer than
    ``groups`` only if there are fewer distinct points.
    """
    points = materialize(customer_points(base))
    centres = [tuple(c) for c in starting_centres(*_summary(points), groups, seed)]
    if not centres:
        return points.select(KEY, *METRICS, F.lit(1).alias("segment"), F.lit(0.0).alias("distance")), []
    for _ in range(ROUNDS):
        means = points.groupBy(_nearest(centres).alias("g")).agg(*[
            (_exact_sum(F.col(a)) / F.count("*")).cast("double").alias(a) for a in AXES]).collect()
        moved = list(centres)
        for row in means:
            moved[row["g"]] = tuple(row[a] for a in AXES)
        still = np.allclose(moved, centres, atol=1e-6)
        assigned, centres = centres, moved
        if still:
            break
    order = sorted(range(len(centres)), key=lambda g: -centres[g][2])
    group = _nearest(assigned)
    number = F.element_at(F.array(*[F.lit(order.index(g) + 1) for g in range(len(centres))]), group + 1)
    away = F.element_at(F.array(*[F.sqrt(_distance(c)) for c in centres]), group + 1)
    return points.select(KEY, *METRICS, number.alias("segment"), away.alias("distance")), [centres[g] for g in order]


def segment_profile(segments: DataFrame) -> DataFrame:
    """Size and mean recency, frequency and monetary value of every segment."""
    return segments.groupBy("segment").agg(F.count("*").alias("customers"), *[F.avg(m).alias(f"mean_{m}") for m in METRICS],
                                           F.sum(F.col("distance") ** 2).alias("squared_distance")).orderBy("segment")
