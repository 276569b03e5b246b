"""Remove strings that occur more than once anywhere in a set of documents.

All suffixes of a large corpus can't be sorted in one place, so strings that may be
equal are first brought together. Every string of ``length`` bytes names an anchor:
the smallest hash among its substrings of half that length. Equal strings name
equal anchors. Neighbouring strings mostly share theirs, so a text becomes a short
list of slices, each with one anchor and all the strings that named it.

An anchor that occurs once has no repeats. Where all slices of an anchor are equal
they repeat as a whole. The others are sorted: each task builds suffix arrays over
the distinct slices of its anchors and marks the strings whose common prefix with a
neighbour has the full length. An anchor with very many distinct slices, such as a
notice that stands in a third of all documents, is spread over all tasks instead:
its strings are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.frames import key_type, map_rows
from cartlens.llm.suffix_array import repeated_starts
from cartlens.operators.skew import HOT_SHARE, dealt_join
from cartlens.session import materialize

#: Bytes of slices in one suffix array, and distinct slices from which an anchor is spread out.
SORTED_BYTES, SPREAD_SLICES = 1 << 18, 1_000

#: Windows of a text that are looked at together, to bound the memory for very long texts.
_AT_ONCE = 1 << 22

#: Stands between slices; UTF-8 never uses this byte.
_BETWEEN = b"\xff"


class _Hashes:
    """Hashes of all substrings of a text from prefix sums, modulo 2**64."""

    _letters = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    _base, _inverse = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(_Hashes._powers) <= len(data):
            size = 2 * len(data) + 1
            for name, base in (("_powers", self._base), ("_inverses", self._inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(_Hashes, name, np.cumprod(steps, dtype=np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._letters[data] * self._powers[:len(data)], dtype=np.uint64, out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(32))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], onward[width - 1:width - 1 + count])


def slices(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, hashes, starts and ends of the slices that hold all strings of ``length`` bytes."""
    found = []
    gram = length // 2
    for base in range(0, len(data) - length + 1, _AT_ONCE):
        part = np.frombuffer(data, np.uint8, min(_AT_ONCE + length - 1, len(data) - base), base)
        hashes = _Hashes(part)
        grams = hashes.of(slice(0, len(part) - gram + 1), slice(gram, len(part) + 1))
        places = np.arange(len(grams), dtype=np.uint64)
        least = _sliding_minimum((grams >> np.uint64(23) << np.uint64(23)) | places, length - gram + 1)
        anchors = (least & np.uint64((1 << 23) - 1)).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
        ends = np.append(starts[1:], len(anchors)) + length - 1
        shape = ((ends - starts) << 23 | (anchors[starts] - starts)).astype(np.uint64)
        found.append((grams[anchors[starts]], hashes.of(starts, ends) ^ shape * np.uint64(0x94D049BB133111EB),
                      starts + base, ends + base))
    if not found:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    return tuple(np.concatenate(columns) for columns in zip(*found, strict=True))


def spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings of ``length`` at these ascending starts."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, -1)] + length).tolist(), strict=True))


def _sorted_repeats(length: int):
    """For a task's slices in order of their anchors: the repeated spans within each slice."""
    def flush(batch: list[tuple]) -> pa.RecordBatch:
        places = np.cumsum([0, *(len(text) + 1 for *_, text in batch)])
        found = repeated_starts(_BETWEEN.join(text for *_, text in batch), length)
        owner = np.searchsorted(places, found, side="right") - 1
        inside = found + length < places[owner + 1]
        found, owner = found[inside], owner[inside]
        cuts = np.searchsorted(owner, np.arange(len(batch) + 1))
        rows = [(anchor, print_, a, b) for i, (anchor, print_, _) in enumerate(batch)
                for a, b in spans(found[cuts[i]:cuts[i + 1]] - places[i], length)]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
            names=["anchor", "print", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size >= SORTED_BYTES and row[0] != last:
                    yield flush(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size, last = size + len(row[2]), row[0]
        if waiting:
            yield flush(waiting)

    return run


def _counted_repeats(wanted: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many slices: every string is a row, counted by its hash."""
    def strings(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {c: [] for c in ("anchor", "print", "from", "one", "two")}
        for anchor, print_, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for start in range(len(text) - length + 1):
                digest = xxhash.xxh3_128_intdigest(text[start:start + length])
                out["anchor"].append(anchor)
                out["print"].append(print_)
                out["from"].append(start)
                out["one"].append((digest >> 64) - (1 << 63))
                out["two"].append((digest & ((1 << 64) - 1)) - (1 << 63))
        return out

    rows = materialize(map_rows(wanted, strings, "anchor long, print long, from int, one long, two long"))
    often = rows.groupBy("one", "two").count().filter("count > 1").drop("count")
    return rows.join(often, ["one", "two"]).select("anchor", "print", "from", (F.col("from") + length).alias("to"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Repeated byte spans (``from``, ``to``) by ``id`` for rows of ``id`` and ``data``; they may overlap."""
    def cut(batch: pa.RecordBatch) -> dict[str, list]:
        found = [slices(t.as_py(), length) for t in batch["data"]]
        anchors, prints, starts, ends = (np.concatenate(c) for c in zip(*found, strict=True))
        return {"id": np.repeat(batch["id"].to_numpy(), [len(f[0]) for f in found]),
                "anchor": anchors.view(np.int64), "print": prints.view(np.int64),
                "from": starts.astype(np.int32), "to": ends.astype(np.int32)}

    cuts = materialize(map_rows(docs, cut, "id long, anchor long, print long, from int, to int"))
    anchors = materialize(cuts.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("print") == F.max("print")).alias("equal")).filter("n > 1"))
    # A passage in a third of all documents has an anchor in each; its rows must not meet in one task.
    crowded = F.col("n") > max(1, int(HOT_SHARE * cuts.count()))
    hot = materialize(anchors.filter(crowded).select("anchor"))
    candidates = materialize(dealt_join(cuts, anchors.select("anchor", "equal"), ["anchor"], hot))
    differing = candidates.filter("not equal")
    distinct = materialize(differing.groupBy("anchor", "print").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "from", "to")).alias("first")))
    many = distinct.groupBy("anchor").agg((F.count("*") > SPREAD_SLICES).alias("many"))
    chosen = dealt_join(distinct, many, ["anchor"], hot).select("anchor", "print", "many", "first.*")
    texts = materialize(chosen.join(docs, "id").select(
        "anchor", "print", "many", F.expr("substring(data, from + 1, to - from)").alias("text")))
    few = texts.filter("not many").select("anchor", "print", "text")
    ordered = few.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "anchor")
    within = ordered.sortWithinPartitions("anchor").mapInArrow(
        _sorted_repeats(length), "anchor long, print long, from int, to int").union(
        _counted_repeats(texts.filter("many").select("anchor", "print", "text"), length))
    copied = distinct.filter("n > 1").select(
        "anchor", "print", F.lit(0).alias("from"), F.expr("first.to - first.from").alias("to"))
    parts = within.union(copied).select("anchor", "print", F.col("from").alias("a"), F.col("to").alias("b"))
    return candidates.filter("equal").select("id", "from", "to").union(
        dealt_join(differing, parts, ["anchor", "print"], distinct.filter(crowded)).select("id", F.expr("from + a"), F.expr("from + b"))).distinct()


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Every document without the bytes covered by strings that also start elsewhere.

    Texts are taken as UTF-8 bytes, null as empty, and strings never cross documents.
    All repeats are judged on the input, so no occurrence is spared. Returns
    ``n_bytes``, ``n_removed``, the number of maximal removed runs ``n_spans`` and the
    remaining bytes ``kept``. Documents with equal keys are told apart by their text.
    """
    data = F.coalesce(docs[text], F.lit("")).cast("binary")
    rows = docs.select(docs[key].alias("key"), data.alias("data"),
                       F.xxhash64(docs[key], F.coalesce(docs[text], F.lit(""))).alias("id"))
    found = repeated_spans(rows.select("id", "data"), length).groupBy("id").agg(
        F.collect_list(F.struct("from", "to")).alias("spans"))

    def remove(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {c: [] for c in (key, "n_bytes", "n_removed", "n_spans", "kept")}
        for value, own, runs in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            kept, done, removed, count = [], 0, 0, 0
            for start, end in sorted((r["from"], r["to"]) for r in runs or ()):
                if start > done or not count:
                    kept.append(own[done:start])
                    count += 1
                    done = start
                removed += max(0, end - done)
                done = max(done, end)
            out[key].append(value)
            out["n_bytes"].append(len(own))
            out["n_removed"].append(removed)
            out["n_spans"].append(count)
            out["kept"].append(b"".join([*kept, own[done:]]))
        return out

    return map_rows(rows.join(found, "id", "left").select("key", "data", "spans"), remove,
                    f"`{key}` {key_type(docs, key)}, n_bytes long, n_removed long, n_spans long, kept binary")

