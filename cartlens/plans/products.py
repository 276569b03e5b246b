"""Products that share buyers, for recommendations.

Listing all pairs of products that a customer bought would be hopeless for customers who
bought nearly everything. Instead the customers of a task form a 0/1 matrix of customers by
products, and its product with itself counts the shared buyers of all pairs at once. What is
shuffled depends on the number of products, not on that of purchases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.ranking import global_rank
from cartlens.operators.skew import skew_aware_join
from cartlens.session import materialize

#: Products on a side of a count matrix, customers multiplied at a time, and matrices held before they are passed on.
BLOCK, CUSTOMERS, HELD = 2_048, 1_024, 16


def _emitted(counts: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
    for (i, j), matrix in counts.items():
        one, other = np.nonzero(np.triu(matrix, 1) if i == j else matrix)
        yield pa.RecordBatch.from_arrays(
            [pa.array(one + i * BLOCK), pa.array(other + j * BLOCK), pa.array(matrix[one, other].astype(np.int64))],
            ["one", "other", "shared"])


def _shared_buyers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, for every two products, the baskets that hold both."""
    counts: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, CUSTOMERS):
            baskets = batch[0].slice(start, CUSTOMERS)
            products = baskets.flatten().to_numpy()
            owner = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())
            bought = {}
            for block in np.unique(products // BLOCK).tolist():
                inside = products // BLOCK == block
                bought[block] = np.zeros((len(baskets), BLOCK), np.float32)
                bought[block][owner[inside], products[inside] % BLOCK] = 1
            for i, mine in bought.items():
                for j, others in bought.items():
                    if i <= j:
                        found = (mine.T @ others).astype(np.int32)
                        counts[i, j] = counts[i, j] + found if (i, j) in counts else found
                        if len(counts) > HELD:
                            yield from _emitted(counts)
                            counts.clear()
    yield from _emitted(counts)


def related_products(transactions: DataFrame, most: int = 5) -> DataFrame:
    """Per product the up to ``most`` others with the largest share of common among all buyers of either.

    Names compare exactly. Ties go to the smaller name. Products that share no buyer have no row.
    """
    bought = materialize(transactions.filter("product_name is not null").select("customer_id", "product_name").distinct())
    names = materialize(global_rank(bought.groupBy("product_name").agg(F.count("*").alias("buyers")),
                                    [F.col("product_name")], "id").withColumn("id", F.col("id") - 1))
    baskets = skew_aware_join(bought, names.select("product_name", "id"), ["product_name"]).groupBy("customer_id").agg(
        F.collect_list("id").alias("basket"))
    pairs = baskets.select("basket").mapInArrow(_shared_buyers, "one long, other long, shared long").groupBy(
        "one", "other").agg(F.sum("shared").alias("shared_buyers"))
    both = pairs.unionByName(pairs.select(F.col("other").alias("one"), F.col("one").alias("other"), "shared_buyers"))

    def about(prefix: str, key: str) -> DataFrame:
        return names.select(F.col("id").alias(key), F.col("product_name").alias(prefix + "_name"), F.col("buyers").alias(prefix))
    either = F.col("mine") + F.col("theirs") - F.col("shared_buyers")
    compared = both.join(about("mine", "one"), "one").join(about("theirs", "other"), "other").withColumn(
        "similarity", F.col("shared_buyers") / either)
    best = Window.partitionBy("one").orderBy(F.desc("similarity"), "other")
    return compared.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).select(
        F.col("mine_name").alias("product_name"), "rank", F.col("theirs_name").alias("related_product"), "shared_buyers",
        "similarity")
