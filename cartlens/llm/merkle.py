"""A Merkle manifest of a dataset, with a proof for every row.

Each row is hashed to a leaf. The leaves of a source, in order of their keys, are hashed
in runs of ``FANOUT`` to parents, level by level, up to the source's subroot; the subroots
are hashed likewise up to one root. The proof of a leaf are the digests of its siblings on
every level. Whoever has a row, its proof and the root can tell whether the row changed.

Leaves are dealt out in blocks that are aligned with the tree. Each block hashes its own
subtree. Then blocks meet in a butterfly exchange: in round r those that differ only in
digit r of their number (in base ``FANOUT``) swap the roots of their subtrees, and each of
them hashes the common parent by itself. After the last round every block knows all
siblings above it, so nothing has to be passed down again. Groups never exceed ``FANOUT``
roots, however many rows a source has.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartlens.llm.frames import map_rows
from cartlens.session import materialize

#: Digests hashed to one parent.
FANOUT = 16
#: Levels of the tree inside a block, which so holds up to 4,096 leaves.
LEVELS = 3

_DIGEST = 64


def row_digest(columns: list[Column]) -> Column:
    """The leaf of a row: SHA-256 over all values, each with its length in bytes; nulls are ``-``."""
    def told(value: Column) -> Column:
        value = value.cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))
    return F.sha2(F.concat(*map(told, columns)), 256)


def parents(digests: list[str]) -> list[str]:
    """The digests one level up."""
    return [hashlib.sha256("".join(digests[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(digests), FANOUT)]


def subtree(digests: list[str], count: int, levels: int) -> list[list[str]]:
    """The leaves of a block and ``levels`` levels above them, or all up to one node if the tree has one block."""
    nodes, whole = [digests], count <= FANOUT ** levels
    while len(nodes[-1]) > 1 if whole else len(nodes) <= levels:
        nodes.append(parents(nodes[-1]))
    return nodes


def siblings(nodes: list[list[str]], place: int) -> str:
    """The siblings of the leaf at ``place`` and of its ancestors, joined from the lowest level to the highest."""
    proof = []
    for level in nodes:
        start = place // FANOUT * FANOUT
        proof += level[start:place] + level[place + 1:start + FANOUT]
        place //= FANOUT
    return "".join(proof)


def fold(leaf: str, proof: str, place: int, count: int, upper_place: int, upper_count: int) -> str:
    """The root that follows from a leaf and its proof, given its place in its source and that of the source."""
    for at, size in ((place, count), (upper_place, upper_count)):
        while size > 1:
            before, others = at % FANOUT, min(FANOUT, size - at // FANOUT * FANOUT) - 1
            run, proof = proof[:others * _DIGEST], proof[others * _DIGEST:]
            leaf = hashlib.sha256((run[:before * _DIGEST] + leaf + run[before * _DIGEST:]).encode()).hexdigest()
            at, size = at // FANOUT, -(-size // FANOUT)
    return leaf


def _placed(leaves: DataFrame, order: list[str], levels: int) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree``, from 0, their ``block`` and the tree's ``count``.

    Rows are sorted by ranges, so a large tree spreads over many tasks.
    """
    by = ["tree", *order]
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(leaves.repartitionByRange(parts, *by).sortWithinPartitions(*by).withColumns(
        {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    runs = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", "first", F.sum("n").over(tree).alias("count"),
                       (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"))
    placed = ranged.join(runs, ["tree", "part"]).withColumn("place", F.col("row") - F.col("first") + F.col("before"))
    return materialize(placed.withColumn("block", F.floor(F.col("place") / FANOUT ** levels)).drop(
        "part", "row", "first", "before"))


def _block_roots(leaves: DataFrame, levels: int) -> DataFrame:
    """The root of every block's subtree."""
    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        count = block["count"][0].as_py()
        top = subtree(block["leaf"].to_pylist(), count, levels)[-1][0]
        return block.select(["tree", "block"]).slice(0, 1).append_column(
            "blocks", pa.array([-(-count // FANOUT ** levels)])).append_column("digest", pa.array([top]))
    return leaves.select("tree", "block", "place", "count", "leaf").groupBy("tree", "block").applyInArrow(
        root, "tree string, block long, blocks long, digest string")


def _exchange(blocks: DataFrame, size: int) -> DataFrame:
    """One round: blocks whose ancestors span ``size`` blocks swap digests and hash their parents.

    A last subtree with fewer than ``size`` blocks has no partner for some of the others,
    so its blocks answer for the missing ones too.
    """
    ancestor, lower = F.floor(F.col("block") / size), F.col("block") % size
    held = F.least(F.lit(size), F.col("blocks") - ancestor * size)
    sent = blocks.withColumns({"ancestor": ancestor, "lower": lower}).withColumn(
        "slot", F.explode(F.sequence(F.col("lower"), F.lit(size - 1), held)))
    own = F.when(F.col("slot") == F.col("lower"), F.struct("block", "blocks", "ancestor", "proof"))
    met = sent.groupBy("tree", F.floor(F.col("ancestor") / FANOUT).alias("parent"), "slot").agg(
        F.array_sort(F.collect_list(F.struct("ancestor", "digest"))).alias("run"), F.collect_list(own).alias("members"))
    hashed = met.select("tree", "run", F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
                        F.explode("members").alias("m"))
    others = F.filter("run", lambda r: r["ancestor"] != F.col("m.ancestor"))
    return hashed.select("tree", "m.block", "m.blocks", "digest", F.concat(
        "m.proof", F.array_join(F.transform(others, lambda r: r["digest"]), "")).alias("proof"))


def _proved_blocks(leaves: DataFrame, levels: int) -> DataFrame:
    """Every block with the siblings above it (``proof``) and the root of its tree (``digest``)."""
    blocks = materialize(_block_roots(leaves, levels).withColumn("proof", F.lit("")))
    most, size = blocks.agg(F.max("blocks")).first()[0] or 0, 1
    while size < most:
        rising = F.col("blocks") > size
        blocks = materialize(_exchange(blocks.filter(rising), size).unionByName(blocks.filter(~rising)))
        size *= FANOUT
    return blocks


def _proved_leaves(leaves: DataFrame, blocks: DataFrame, levels: int) -> DataFrame:
    """Every leaf with its whole ``proof``: siblings inside its block, then those that the block knows.

    Other columns of ``blocks`` are added to the leaves.
    """
    own = [f for f in leaves.schema.fields if f.name not in ("tree", "block")]
    added = [f for f in blocks.schema.fields if f.name not in ("tree", "block", "proof")]

    def prove(leaf: pa.Table, block: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("place")
        nodes = subtree(leaf["leaf"].to_pylist(), leaf["count"][0].as_py(), levels)
        above = block["proof"][0].as_py()
        proofs = pa.array([siblings(nodes[:-1], i) + above for i in range(len(leaf))], pa.string())
        repeated = [pa.array([block[f.name][0].as_py()] * len(leaf), block[f.name].type) for f in added]
        return pa.table([*(leaf[f.name] for f in own), *repeated, proofs], [f.name for f in [*own, *added]] + ["proof"])

    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        prove, StructType([*own, *added, StructField("proof", StringType())]))


def manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", source: str = "source",
             claims: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """One row per row of ``docs``: its key, ``leaf``, ``proof``, the ``subroot`` of its source and the ``root``.

    ``place`` and ``count``, ``upper_place`` and ``upper_count`` say where the leaf stands among
    those of its source, and the source among all, as ``fold`` needs them. Leaves of a source
    stand in order of key, nulls first, and equal keys in order of their leaves. Rows without a
    source form one of their own, the first. An empty table gives no rows. ``claims`` adds
    digests of other versions of the rows, to be checked against the manifest. ``levels`` sets
    the size of a block, not the result.
    """
    claims = claims or {}
    leaves = docs.select(
        docs[key].alias("key"), F.coalesce(F.concat(F.lit("="), docs[source].cast("string")), F.lit("")).alias("tree"),
        row_digest([docs[c] for c in columns]).alias("leaf"), *[c.alias(f"claim_{name}") for name, c in claims.items()])
    placed = _placed(leaves, ["key", "leaf"], levels)
    blocks = _proved_blocks(placed, levels)

    tops = blocks.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                             F.col("digest").alias("leaf"))
    sources = _placed(tops, ["name"], levels)
    roots = _proved_blocks(sources, levels).select("tree", "block", "proof", F.col("digest").alias("root"))
    sources = _proved_leaves(sources, roots, levels)
    known = blocks.select("tree", "block", F.col("proof").alias("own_proof")).join(sources.select(
        F.col("name").alias("tree"), F.col("leaf").alias("subroot"), F.col("place").alias("upper_place"),
        F.col("count").alias("upper_count"), F.col("proof").alias("upper_proof"), "root"), "tree")
    known = known.withColumn("proof", F.concat("own_proof", "upper_proof")).drop("own_proof", "upper_proof")
    return _proved_leaves(placed, known, levels).withColumnsRenamed(
        {"key": key, **{f"claim_{name}": name for name in claims}})


def checked(rows: DataFrame, claim: str, key: str = "doc_id") -> DataFrame:
    """Fold the digests in column ``claim`` with the proofs of a manifest: ``folded_root`` and ``verified``."""
    kept = [f for f in rows.schema.fields if f.name in (key, "leaf", "subroot", "root")]
    names = ["proof", "place", "count", "upper_place", "upper_count"]

    def run(batch) -> dict[str, list]:
        given = {name: batch[name].to_pylist() for name in [claim, *names]}
        out = {f.name: batch[f.name] for f in kept}
        out["folded_root"] = [fold(*values) for values in zip(*given.values())]
        out["proof_sha256"] = [hashlib.sha256(proof.encode()).hexdigest() for proof in given["proof"]]
        return out
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return map_rows(rows, run, f"{schema}, proof_sha256 string, folded_root string").withColumn(
        "verified", F.col("folded_root") == F.col("root"))
