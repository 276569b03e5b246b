"""Global ranking, quantile buckets and exact percentiles without a one-partition window.

``Window.orderBy(...)`` with no partition key moves every row into one task.
Here the rows are range-partitioned on the full sort key instead, sorted within
each partition, and numbered locally; the per-partition row counts (one small
row per partition, so the broadcast is bounded by the partition count) give
each partition's offset. The numbered rows are checkpointed to the session's
reliable checkpoint folder first, so the counts and the offsets see the same
partitioning even if a lost executor forces a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize

_PID = "_rank_pid"
_ROW = "_rank_row"

#: Groups whose sizes are sent to every task; sizes of more groups are joined by a shuffle.
BROADCAST_GROUPS = 10_000


def _num_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                total_col: str | None = None) -> DataFrame:
    """Add a 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for the ranks to
    be deterministic. With ``total_col`` the row count is added too.
    """
    numbered = materialize(df.repartitionByRange(_num_partitions(df), *order)
                           .sortWithinPartitions(*order)
                           .withColumn(_PID, F.spark_partition_id())
                           .withColumn(_ROW, F.monotonically_increasing_id()))
    counts = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"), F.min(_ROW).alias("_first"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"))
    ranked = numbered.join(F.broadcast(offsets), _PID)
    ranked = ranked.withColumn(rank_col, (F.col("_offset") + F.col(_ROW) - F.col("_first") + 1).cast("long"))
    keep = [c for c in df.columns] + [rank_col]
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_total").cast("long"))
        keep.append(total_col)
    return ranked.select(*keep)


def bucket_of_rank(rank: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of position ``rank`` among ``total`` rows, NTILE style.

    With q, r = total div buckets, total mod buckets, the first r buckets hold
    q + 1 rows and the rest q.
    """
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    rest = r + F.floor((rank - 1 - big) / q) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def ntile_scores(df: DataFrame, key: str, specs: Sequence[tuple[str, Sequence[Column]]],
                 buckets: int) -> DataFrame:
    """Add one NTILE score column per ``(name, order)`` spec, each a global ranking.

    ``order`` should end with the unique ``key`` so that ties are broken by it.
    The rankings are chained: each one carries the scores already computed
    through its own range shuffle, so no join back on ``key`` is needed.
    """
    out = df
    for name, order in specs:
        ranked = global_rank(out, order, rank_col="_r", total_col="_t")
        out = ranked.withColumn(name, bucket_of_rank(F.col("_r"), F.col("_t"), buckets)).drop("_r", "_t")
    return out


def grouped_exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, key: str,
                              probabilities: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Continuous (interpolated) percentiles of the non-NULL ``value`` per group.

    Percentile p of n values sits at position 1 + p(n - 1) of the sorted
    values, interpolating linearly between the two neighbours. The rows are
    ranked once over (groups, value, key) with the distributed ranking, so no
    task ever holds a whole group; each group's first rank and size come from
    a grouped aggregate. Groups without values give no row.
    """
    groups = list(groups)
    values = (df.select(*groups, key, F.col(value).cast("double").alias("_v"))
              .where(F.col("_v").isNotNull()))
    order = [F.col(g).asc() for g in groups] + [F.col("_v").asc(), F.col(key).asc()]
    ranked = global_rank(values, order, rank_col="_r")
    if groups:
        sizes = ranked.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_r").alias("_r0"))
        sizes = materialize(sizes)
        few = sizes.count() <= BROADCAST_GROUPS
        ranked = ranked.join(F.broadcast(sizes) if few else sizes, groups)
    else:
        whole = ranked.agg(F.count(F.lit(1)).alias("n"), F.min("_r").alias("r0")).first()
        ranked = ranked.withColumn("_n", F.lit(whole["n"]).cast("long")).withColumn(
            "_r0", F.lit(whole["r0"]).cast("long"))
    ranked = ranked.withColumn("_i", F.col("_r") - F.col("_r0") + 1)
    positions = [F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - 1) for p in probabilities]
    needed = None
    for pos in positions:
        hit = (F.col("_i") == F.floor(pos)) | (F.col("_i") == F.ceil(pos))
        needed = hit if needed is None else (needed | hit)
    picked = ranked.where(needed)
    aggs = []
    for pos, name in zip(positions, names):
        lo = F.max(F.when(F.col("_i") == F.floor(pos), F.col("_v")))
        hi = F.max(F.when(F.col("_i") == F.ceil(pos), F.col("_v")))
        frac = F.max(pos - F.floor(pos))
        aggs.append((lo + frac * (hi - lo)).alias(name))
    if groups:
        return picked.groupBy(*groups).agg(*aggs)
    return picked.agg(*aggs)


def exact_percentiles(df: DataFrame, value: str, key: str, probabilities: Sequence[float],
                      names: Sequence[str]) -> DataFrame:
    """One row of continuous percentiles of the non-NULL ``value``; NULLs for no values."""
    return grouped_exact_percentiles(df, [], value, key, probabilities, names)
