"""Foresee a word from the two words before it.

A hashed table keeps, for every pair of words, the word that mostly followed it in
the training texts. How far to trust it is measured on texts that the table has not
seen. This is what lets a language model profit from phrases and passages that
documents share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

END = b"\n"

#: Entries of the table, and of the pieces in which it is counted, as powers of two.
FOLLOWER_BITS, PIECE_BITS = 22, 10
#: Levels of how often a pair was followed by its word, and steps of a word's price, four to a digit.
LEVELS, PRICES = 8, 48
#: Words that a task gathers before it hands on their counts.
_AT_ONCE = 4_000_000

_PIECES = "part int, slots binary, words binary, counts binary"
_TYPES = {"slots": np.uint16, "words": np.uint32, "counts": np.uint32}


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, and the end mark."""
    return [*(text or "").encode().lower().split(), END]


def context_slots(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The table entry for the two words before each word of a text, and each word's hash."""
    hashes = np.fromiter(map(crc32, words), np.uint32, len(words))
    before = np.concatenate([np.zeros(2, np.uint64), hashes])
    mixed = (before[1:-1] * np.uint64(0x9E3779B97F4A7C15) + before[:-2]) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - FOLLOWER_BITS)).astype(np.uint32), hashes


def strongest(slots: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each slot's word with the highest total count, and that count; the larger hash wins a tie."""
    pairs, place = np.unique(slots.astype(np.uint64) << np.uint64(32) | words, return_inverse=True)
    sums = np.bincount(place, counts).astype(np.int64)
    order = np.lexsort((sums, pairs >> np.uint64(32)))
    slot = pairs[order] >> np.uint64(32)
    best = order[np.append(slot[1:] != slot[:-1], True)]
    return pairs[best] >> np.uint64(32), (pairs[best] & np.uint64(0xFFFFFFFF)).astype(np.uint32), sums[best]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word followed in each entry, in pieces of the table, every ``_AT_ONCE`` words."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def pieces() -> Iterator[pa.RecordBatch]:
        slots, words = map(np.concatenate, zip(*waiting, strict=True))
        waiting.clear()
        pairs, counts = np.unique(slots.astype(np.uint64) << np.uint64(32) | words, return_counts=True)
        slots = pairs >> np.uint64(32)
        parts, starts = np.unique(slots >> np.uint64(PIECE_BITS), return_index=True)
        values = [v.astype(t) for v, t in zip(
            (slots & np.uint64((1 << PIECE_BITS) - 1), pairs & np.uint64(0xFFFFFFFF), counts), _TYPES.values(), strict=True)]
        ends = np.append(starts[1:], len(pairs))
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts.astype(np.int32))] + [
                pa.array([v[i:j].tobytes() for i, j in zip(starts, ends, strict=True)], pa.binary()) for v in values],
            names=["part", *_TYPES])

    size = 0
    for batch in batches:
        for text in batch["text"]:
            waiting.append(context_slots(tokens(text.as_py())))
            size += len(waiting[-1][0])
            if size >= _AT_ONCE:
                yield from pieces()
                size = 0
    if waiting:
        yield from pieces()


def _merge(frame):
    columns = [np.concatenate([np.frombuffer(v, t) for v in frame[c]]) for c, t in _TYPES.items()]
    merged = zip(_TYPES.items(), strongest(*columns), strict=True)
    return frame.head(1).assign(**{c: [np.minimum(v, np.iinfo(t).max).astype(t).tobytes()] for (c, t), v in merged})


class Followers:
    """The word that mostly follows each pair of words, and how far to trust it."""

    def __init__(self, words: np.ndarray, levels: np.ndarray):
        self.words, self.levels = words, levels
        self.trust = np.zeros(LEVELS + 1)

    def foresee(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each word of a text, the level of its context (0: never seen) and whether it was foreseen."""
        slots, hashes = context_slots(words)
        levels = self.levels[slots]
        return levels, (self.words[slots] == hashes) & (levels > 0)


def learn_followers(texts: DataFrame) -> Followers:
    """Build the table from every ``text``.

    An entry's word is chosen once all its counts have met, so the table does not
    depend on how the texts are stored. Counts are summed per task first, which
    keeps the rows of a frequent pair few.
    """
    merged = texts.select("text").mapInArrow(_count, _PIECES).groupBy("part").applyInPandas(_merge, _PIECES)
    words, levels = np.zeros(1 << FOLLOWER_BITS, np.uint32), np.zeros(1 << FOLLOWER_BITS, np.int8)
    for row in merged.toLocalIterator():
        slots, found, counts = (np.frombuffer(row[c], t) for c, t in _TYPES.items())
        place = (row["part"] << PIECE_BITS) + slots.astype(np.int64)
        words[place], levels[place] = found, np.minimum(np.log2(counts) + 1, LEVELS)
    return Followers(words, levels)


def measure_trust(texts: DataFrame, followers: Callable[[], Followers],
                  price: Callable[[list[bytes]], np.ndarray]) -> np.ndarray:
    """How much of a word's probability to give to the foreseen word, per level.

    Counts over every ``text`` how often the foreseen word came, by the log
    ``price`` it has otherwise, and takes the shares under which those texts are
    most probable. A level that was never met gets no share.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((LEVELS + 1) * (PRICES + 1), np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = tokens(text.as_py())
                levels, hit = followers().foresee(words)
                step = np.clip(np.round(-4 * price(words)), 0, PRICES - 1).astype(np.int64)
                seen += np.bincount(levels.astype(np.int64) * (PRICES + 1) + np.where(hit, step, PRICES),
                                    minlength=len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(seen)), pa.int32()), pa.array(seen)], names=["cell", "seen"])

    cells = np.zeros((LEVELS + 1) * (PRICES + 1))
    for row in texts.select("text").mapInArrow(count, "cell int, seen long").groupBy("cell").sum("seen").collect():
        cells[row[0]] = row[1]
    cells = cells.reshape(LEVELS + 1, PRICES + 1)
    other, share = 10 ** (-np.arange(PRICES) / 4), np.full((LEVELS + 1, 1), 0.5)
    for _ in range(100):
        owed = share / (share + (1 - share) * other)
        share = ((cells[:, :-1] * owed).sum(axis=1) / (cells.sum(axis=1) + 1))[:, None]
    share[0] = 0
    return share[:, 0]
