"""The Merkle manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cartlens.llm.merkle import checked, manifest, row_digest

COLUMNS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of ``nodes`` and the siblings on the way up from each."""
    proofs = [""] * len(nodes)
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(under):
            run = nodes[i // 16 * 16:i // 16 * 16 + 16]
            for m in members:
                proofs[m] += "".join(run[:i % 16] + run[i % 16 + 1:])
        under = [sum(under[i:i + 16], []) for i in range(0, len(under), 16)]
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows):
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf(r))):
        by_source.setdefault(row[1], []).append(leaf(row))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree(by_source[s]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    return sorted((own, trees[s][0], root, proof + up) for s, up in zip(sources, above)
                  for own, proof in zip(by_source[s], trees[s][1]))


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_proofs_equal_those_of_a_plain_tree(spark, levels):
    # A source with 530 rows needs three rounds of blocks of 16; 18 more sources need two levels above them.
    rows = [(i, "big", f"Text {i}") for i in range(530)] + [(1000 + i, f"s{i % 17}", "é") for i in range(40)]
    rows += [(7, None, None), (7, None, None), (8, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    found = manifest(docs, COLUMNS, levels=levels).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows)


def test_only_changed_rows_fail_the_check(spark):
    rows = [(i, "ab"[i % 2], "Word" if i % 3 else "word", i) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, leaf long")
    claim = row_digest([F.col("doc_id"), F.col("source"), F.lower("text")])
    found = checked(manifest(docs, COLUMNS, claims={"lowered": claim}), "lowered").collect()
    assert {r.doc_id: r.verified for r in found} == {i: i % 3 == 0 for i in range(100)}
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_a_lone_row_is_the_root_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(None, None, None)], "doc_id long, source string, text string")
    row = manifest(docs, COLUMNS).first()
    assert (row.doc_id, row.root, row.subroot, row.proof) == (None, row.leaf, row.leaf, "")
    assert manifest(docs.limit(0), COLUMNS).count() == 0
