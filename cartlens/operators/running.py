"""Running totals in groups of any size.

A window puts all rows of a group into one task, too much where one customer holds a
third of all purchases. Here rows are sorted by ranges, so a large group spreads over
several tasks. Each task sums up its own part and adds the totals of the parts before.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize

_PART = "_part"


def running_totals(rows: DataFrame, groups: Sequence[str], order: Sequence[str], sums: Sequence[str] | Mapping[str, Column] = (),
                   maxima: Sequence[str] | Mapping[str, Column] = ()) -> DataFrame:
    """Replace each column of ``sums`` and ``maxima`` by its total over the group's rows up to this one.

    Given as new columns with their expressions, they are added, and only the columns of ``rows`` are shuffled.
    NULLs add nothing. Rows equal in ``order`` come in any order, so ``order`` should tell
    apart what must not count for each other. Groups hold no NULLs.
    """
    groups, order = list(groups), list(order)
    folds = [(c, F.sum) for c in sums] + [(c, F.max) for c in maxima]
    value = {c: given[c] if isinstance(given, Mapping) else F.col(c) for given in (sums, maxima) for c in given}
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sorted rows take far less space, stored and shuffled.
    ranged = materialize(rows.repartitionByRange(parts, *groups, *order).sortWithinPartitions(*groups, *order)
                         .withColumn(_PART, F.spark_partition_id()))
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*groups, _PART).agg(*[fold(value[c]).alias(c) for c, fold in folds])
    # Only a group that began in an earlier part needs an addition, at most one in each part.
    carried = totals.select(*groups, _PART, F.row_number().over(Window.partitionBy(*groups).orderBy(_PART)).alias("_nth"),
                            *[fold(c).over(earlier).alias(f"_before_{c}") for c, fold in folds]).filter("_nth > 1").drop("_nth")
    here = Window.partitionBy(_PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Dealt out before the totals and their parts are columns, which would be shuffled as well.
    joined = ranged.repartition(_PART, *groups).join(F.broadcast(carried), [*groups, _PART], "left")
    own = {c: fold(value[c]).over(here) for c, fold in folds}
    joined = joined.select(*groups, *[c for c in rows.columns if c not in own and c not in groups],
                           *[v.alias(c) for c, v in own.items()], *[f"_before_{c}" for c in own])
    both = {c: F.coalesce(F.col(c) + F.col(f"_before_{c}"), c, f"_before_{c}") for c in sums}
    both |= {c: F.greatest(c, f"_before_{c}") for c in maxima}
    return joined.withColumns(both).select(*rows.columns, *[c for c in own if c not in rows.columns])
