"""SimHash fingerprints and groups of documents whose fingerprints differ in a few bits.

Fingerprints are compared by Hamming distance. A vantage-point tree built from a
bounded sample deals them out to shards: a vantage point's near half goes one
way, the far half the other. By the triangle inequality two fingerprints within
``radius`` bits can only be separated if the near one lies within ``radius`` of
the border, so those are sent to both sides and no pair is lost. Each shard is
split further by the same rule in memory, down to blocks that are compared bit by
bit. Shards return only the links that join a fingerprint to its group, never all
pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import connected_components
from cartlens.llm.frames import key_type, keyed_texts, map_rows
from cartlens.session import materialize

#: Distinct fingerprints that a shard gets on average, before those near its border.
SHARD = 20_000
#: Sampled fingerprints per shard, and the most shards, which together bound the sample.
SAMPLED, MOST_SHARDS = 16, 1 << 16
#: Fingerprints compared directly with each other.
BLOCK = 1_024

_SEED = 42


def fingerprint(text: str, shingle: int = 3) -> int:
    """Bits set in over half the XXH64 hashes of the text's word shingles; 0 without words.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = [*map(partial(xxhash.xxh64_intdigest, seed=_SEED), map(b" ".join, runs))]
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The fingerprint of every document, as a signed 64-bit integer ``print``."""
    def run(batch: pa.RecordBatch) -> dict[str, list]:
        prints = np.array([fingerprint(t.as_py(), shingle) for t in batch[1]], dtype=np.uint64)
        return {key: batch[0].to_pylist(), "print": prints.view(np.int64).tolist()}

    return map_rows(keyed_texts(docs, key, text), run, f"`{key}` {key_type(docs, key)}, print long")


def vantage_tree(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Vantage points and the largest near distance of a full binary tree, level by level."""
    tree, level = [], [sample]
    for _ in range(depth):
        below = []
        for members in level:
            point = int(members[0]) if len(members) else 0
            far = np.bitwise_count(members ^ np.uint64(point))
            border = int(np.median(far)) if len(members) else 32
            tree.append((point, border))
            below += [members[far <= border], members[far > border]]
        level = below
    return tree


def shards_of(prints: np.ndarray, tree: list[tuple[int, int]], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and shards: each fingerprint's own shard, and those across a border near it."""
    rows, nodes = np.arange(len(prints)), np.zeros(len(prints), np.int64)
    if not tree:
        return rows, nodes
    points = np.array([p for p, _ in tree], np.uint64)
    borders = np.array([b for _, b in tree], np.int64)
    for _ in range((len(tree) + 1).bit_length() - 1):
        far = np.bitwise_count(prints[rows] ^ points[nodes]).astype(np.int64) - borders[nodes]
        near, outer = far <= 0, far > -radius
        rows, nodes = (np.concatenate([rows[near], rows[outer]]),
                       np.concatenate([2 * nodes[near] + 1, 2 * nodes[outer] + 2]))
    return rows, nodes - len(tree)


def links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join each of these distinct fingerprints to all it reaches within ``radius``."""
    parent = list(range(len(prints)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    pending = [np.arange(len(prints))]
    while pending:
        members = pending.pop()
        own = prints[members]
        if len(members) > BLOCK:
            far = np.bitwise_count(own ^ own[len(own) // 2])
            border = int(np.median(far))
            near, outer = members[far <= border], members[far.astype(np.int64) > border - radius]
            if max(len(near), len(outer)) < 0.9 * len(members):
                pending += [near, outer]
                continue
        for start in range(0, len(members), BLOCK):
            close = np.bitwise_count(own[start:start + BLOCK, None] ^ own[None, start:]) <= radius
            for i, j in np.argwhere(close).tolist():
                if i < j:
                    a, b = root(int(members[start + i])), root(int(members[start + j]))
                    parent[max(a, b)] = min(a, b)
    return [(i, r) for i in range(len(prints)) if (r := root(i)) != i]


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect every group of distinct ``print`` values within ``radius`` bits."""
    total = prints.count()
    depth = max(0, min(MOST_SHARDS, -(-total // SHARD)) - 1).bit_length()
    sample = prints.orderBy(F.xxhash64("print")).limit(SAMPLED << depth) if depth else prints.limit(0)
    tree = vantage_tree(np.array([r["print"] for r in sample.collect()], np.int64).view(np.uint64), depth)

    def deal(batch: pa.RecordBatch) -> dict[str, list]:
        values = batch["print"].to_numpy()
        rows, shards = shards_of(values.view(np.uint64), tree, radius)
        return {"print": values[rows].tolist(), "shard": shards.tolist()}

    def join(frame):
        import pandas as pd

        values = frame["print"].to_numpy()
        found = np.array(links(values.view(np.uint64), radius), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": values[found[:, 0]], "b": values[found[:, 1]]})

    dealt = map_rows(prints.select("print"), deal, "print long, shard long")
    return dealt.groupBy("shard").applyInPandas(join, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 2) -> DataFrame:
    """Each document's fingerprint and the smallest key of the group that links reach from it.

    Equal fingerprints belong together; others are linked at ``radius`` or fewer
    differing bits. Texts without words, null ones included, share the fingerprint
    zero. Repeated rows are returned as often as they occur.
    """
    marked = materialize(fingerprints(docs, key, text, shingle))
    distinct = materialize(marked.groupBy("print").agg(F.min(key).alias("smallest")))
    groups = connected_components(fingerprint_links(distinct, radius))
    grouped = distinct.join(groups, distinct["print"] == groups["node"], "left").select(
        "print", "smallest", F.coalesce("root", "print").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = grouped.select("print", "root").join(smallest, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
