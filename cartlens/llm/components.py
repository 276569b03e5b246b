"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every ``node`` that occurs in ``edges`` (``a``, ``b``).

    Alternates two steps that keep components and shrink them to stars: every
    larger neighbour, then every smaller one, is linked to the smallest neighbour
    of a node. Each round is written to the shared checkpoint folder. Minima are
    combined before the shuffle, so a node with very many neighbours is no burden.
    """
    links = materialize(_ordered(edges))
    while True:
        bigger = _relinked(links.union(links.select("b", "a")), "large")
        after = materialize(_ordered(_relinked(_ordered(bigger), "small")))
        if _digest(after) == _digest(links):
            break
        links = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller one."""
    return edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _relinked(edges: DataFrame, step: str) -> DataFrame:
    """Link the neighbours ``b`` of each node ``a`` to the smallest of them and the node itself."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = edges.join(smallest, "a")
    if step == "large":
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        smallest.select("a", F.col("low").alias("b")))


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
