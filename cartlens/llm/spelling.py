"""Spelling variants: words that differ by one inserted, deleted or replaced character.

Two such words share their first or their last half. So every word goes to a few groups,
keyed by length and by the half that its partners share; the rest of the word is compared.
A group that holds very many words is divided again by the same rule, so none has to fit
in a task. At each division a pair belongs to the group of its shared beginning if it has
one, else to that of its shared end, and is found exactly once.

Groups are searched by dynamic programming over their sorted rests. Neighbours in sorted
order share a prefix, and with it the first rows of the edit matrix, of which only a band
of three cells can stay within one edit. Each shared prefix is computed once for all words
behind it, and where the band exceeds one edit the whole range is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.text_columns import lower_ascii
from cartlens.session import materialize

#: Maximal runs of letters.
WORD = r"[A-Za-zÀ-ÿ]+"

#: Characters that the rests of a group have together before it is divided again.
GROUP = 1 << 20
#: Words searched at a time, which bounds the memory of a search.
SEARCHED = 20_000


def frequent_words(words: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """Distinct ``word`` values of at least ``shortest`` characters that occur ``rarest`` times or more, with ``n``."""
    return words.filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(
        F.col("n") >= rarest)


def _halved(entries: DataFrame) -> DataFrame:
    """Each entry in the group of words that share the first half of its rest, and in that of the last half.

    ``size`` is the length of the shorter word's rest. Partners must differ within the first ``differ`` characters.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    length = F.char_length("rest")
    first = F.struct(F.concat("head", F.substring("rest", F.lit(1), half)).alias("head"), F.col("tail").alias("tail"),
                     F.substring("rest", half + 1, length - half).alias("rest"), (F.col("differ") - half).alias("differ"))
    last = F.struct(F.col("head").alias("head"), F.concat(F.right("rest", half), F.col("tail")).alias("tail"),
                    F.substring("rest", F.lit(1), length - half).alias("rest"),
                    F.least("differ", half).alias("differ"))
    return entries.select("word", "n", "letters", (F.col("size") - half).alias("size"),
                          F.explode(F.array(first, last)).alias("e")).select(
        "word", "n", "letters", "size", "e.*").filter("differ > 0")


def _groups(words: DataFrame, largest: int) -> DataFrame:
    """The entries of all groups, none larger than ``largest`` unless its rests have one or two characters."""
    length = F.char_length("word")
    entries = _halved(words.select(
        "word", "n", F.explode(F.array(length - 1, length)).alias("letters"), F.lit("").alias("head"),
        F.lit("").alias("tail"), F.col("word").alias("rest")).withColumns(
        {"size": F.col("letters"), "differ": F.col("letters") + 1}))
    key, done = ["letters", "head", "tail"], []
    while True:
        entries = materialize(entries)
        large = materialize(entries.filter("size > 1").groupBy(*key).agg(
            F.sum(F.char_length("rest")).alias("held")).filter(F.col("held") > largest).select(*key))
        if large.isEmpty():
            break
        done.append(entries.join(large, key, "left_anti"))
        entries = _halved(entries.join(large, key, "left_semi"))
    for part in done:
        entries = entries.unionByName(part)
    return entries


def near_pairs(rests: list[str], groups: np.ndarray, sizes: np.ndarray,
               differ: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of rests that are one edit apart, the first with ``sizes`` characters, the second no shorter.

    Rests are distinct in their group and sorted by group, then by code points. ``groups`` numbers the groups.
    """
    lengths = np.array([len(r) for r in rests], np.int64)
    # One row per rest. Its first character stands in column 1; zeros around it equal no character.
    text = np.zeros((len(rests), int(lengths.max()) + 3), np.uint32)
    text[:, 1:-2] = np.array(rests).view(np.uint32).reshape(len(rests), -1)
    # Characters that a rest shares with the one before it; -1 at the start of a group.
    alike = np.argmin(text[1:, 1:] == text[:-1, 1:], axis=1)
    shared = np.concatenate([[-1], np.where(groups[1:] == groups[:-1], alike, -1)])

    starts = np.flatnonzero(shared < 0)
    root = np.cumsum(shared < 0) - 1
    queries = np.flatnonzero(lengths == sizes)
    for at in range(0, len(queries), SEARCHED):
        query = queries[at:at + SEARCHED]
        node, nodes = root[query], starts
        # Edits between the prefix of a range and the query's prefix that is one shorter, as long, one longer.
        band = np.repeat(np.array([[2], [0], [1]], np.int8), len(query), axis=1)
        depth = 0
        while len(query):
            first = nodes[node]
            # The first rests of a range are those that end with its prefix.
            ended = lengths[first] == depth
            beyond = lengths[query] - depth
            edits = np.where(beyond == 0, band[1], np.where(beyond == -1, band[0], 2))
            hit = np.flatnonzero(ended & (edits == 1))
            if len(hit):
                yield query[hit], first[hit]
            # Go on with every range that shares one character more.
            below = np.flatnonzero(shared <= depth)
            below_of = np.searchsorted(below, np.append(nodes, len(rests)))
            begin = below_of[node] + ended
            count = below_of[node + 1] - begin
            source = np.repeat(np.arange(len(query)), count)
            child = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin, count)
            query, old = query[source], band[:, source]
            letter = text[below[child], depth + 1]
            less = np.minimum(old[0] + (letter != text[query, depth]), old[1] + 1)
            even = np.minimum(np.minimum(old[1] + (letter != text[query, depth + 1]), old[2] + 1), less + 1)
            more = np.minimum(old[2] + (letter != text[query, depth + 2]), even + 1)
            band = np.stack([less, even, more])
            depth += 1
            alive = (band.min(axis=0) <= 1) & ~((even == 0) & (depth >= differ[query]))
            query, node, band = query[alive], child[alive], band[:, alive]
            nodes = below


def _best_partners(table: pa.Table) -> pa.RecordBatch:
    """Per word of some whole groups, how many words are near it and the most frequent of them."""
    keys = table["group"].combine_chunks()
    changes = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
    groups = np.concatenate([[0], np.cumsum(changes)])
    size, differ, n = (table[c].to_numpy() for c in ("size", "differ", "n"))
    rests, words = table["rest"].to_pylist(), table["word"].combine_chunks()
    found = [*near_pairs(rests, groups, size, differ)]
    one = np.concatenate([np.zeros(0, np.int64), *(a for a, _ in found)])
    other = np.concatenate([np.zeros(0, np.int64), *(b for _, b in found)])
    # Words of equal length find each other; a longer one learns of the shorter here.
    longer = np.array([len(r) for r in rests])[other] > size[other]
    one, other = np.concatenate([one, other[longer]]), np.concatenate([other, one[longer]])
    rank = np.empty(len(words), np.int64)
    rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[other], -n[other], one))
    one, other = one[order], other[order]
    _, first, count = np.unique(one, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [words.take(pa.array(one[first])), pa.array(count), words.take(pa.array(other[first])), pa.array(n[other[first]])],
        ["word", "near", "partner", "partner_n"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search sorted entries, some whole groups at a time."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        kept.append(batch)
        if sum(b.num_rows for b in kept) < SEARCHED:
            continue
        table = pa.Table.from_batches(kept)
        complete = pc.index(table["group"], table["group"][-1]).as_py()
        if complete:
            yield _best_partners(table.slice(0, complete))
            kept = table.slice(complete).combine_chunks().to_batches()
    if kept:
        yield _best_partners(pa.Table.from_batches(kept))


def near_words(words: DataFrame, largest: int = GROUP) -> DataFrame:
    """How many of the distinct ``words`` (``word``, ``n``) are one edit from each, and the most frequent of these.

    Words without such a partner are left out. Of equally frequent partners the smallest counts.
    """
    group = F.concat_ws("|", "letters", "head", "tail")
    entries = _groups(words, largest).select("letters", group.alias("group"), "rest", "size", "differ", "word", "n")
    found = entries.repartition("group").sortWithinPartitions("letters", "group", "rest").mapInArrow(
        _search, "word string, near long, partner string, partner_n long")
    best = F.min(F.struct((-F.col("partner_n")).alias("rare"), "partner"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.partner").alias("partner"), (-F.col("best.rare")).alias("partner_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow every ``word`` to its ``form``, that one's form and so on, twice as far in each step."""
    ways = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = materialize(ways.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if ways.filter("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.select("word", "root")


def spelling_variants(words: DataFrame, dominance: int = 2, shortest: int = 5, rarest: int = 3,
                      largest: int = GROUP) -> DataFrame:
    """The usual form of every frequent word, from one row per occurrence (``word``).

    A word's ``form`` is the most frequent of the words one edit away, if that is at least
    ``dominance`` times as frequent; else null. ``root`` follows forms to the last one and is
    the word itself if it has none. ``n``, ``form_n`` and ``n_near`` count the word, its form
    and the words near it. Null words are ignored; an empty table gives no rows.
    """
    counted = materialize(frequent_words(words, shortest, rarest))
    usual = F.col("partner_n") >= dominance * F.col("n")
    formed = materialize(counted.join(near_words(counted, largest), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("partner")).alias("form"),
        F.when(usual, F.col("partner_n")).alias("form_n")))
    return formed.join(_last_forms(formed.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per maximal run of letters in every text: ``key`` and ``word``, with A-Z in lower case."""
    runs = F.regexp_extract_all(lower_ascii(F.coalesce(docs[text], F.lit(""))), F.lit(WORD), F.lit(0))
    return docs.select(docs[key].alias(key), F.explode(runs).alias("word"))
