"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut; all pieces but the first are full.
Pieces are dealt at random into groups of bounded size. Each group is packed
best-fit, largest first, and then improved by local search: bins exchange up to two
pieces for up to two others, or for none, whenever that raises the sum of squared
fills. Bins are indexed by their room and the lengths they could give, so a fitting
partner is found directly among all of them. A group stops when no exchange is left,
or when its number of bins equals the least that its tokens need.
"""

from __future__ import annotations

import heapq
import itertools
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.frames import key_type, keyed_texts, map_rows
from cartlens.llm.tokens import encoder
from cartlens.session import materialize

#: Pieces packed together by one task.
GROUP_PIECES = 50_000


def cut_points(tokens: int, size: int) -> list[int]:
    """Starts of the pieces of a document; only the first piece may be shorter than ``size``."""
    first = tokens % size or min(tokens, size)
    return [0, *range(first, tokens, size)]


def token_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                 end_id: int = 2, size: int = 1024) -> DataFrame:
    """One row per piece with its place in the document, its length and the CRC-32 of its IDs."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> dict[str, list]:
        encode = encoder(vocabulary).encode
        out: dict[str, list] = {c: [] for c in (key, "piece", "start", "length", "ids_crc32")}
        for value, words in zip(batch[0].to_pylist(), batch[1], strict=True):
            ids = encode(words.as_py()) + end
            starts = cut_points(len(ids) // 4, size)
            for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4], strict=True)):
                out[key].append(value)
                out["piece"].append(piece)
                out["start"].append(a)
                out["length"].append(b - a)
                out["ids_crc32"].append(zlib.crc32(ids[4 * a:4 * b]))
        return out

    return map_rows(keyed_texts(docs, key, text), cut,
                    f"`{key}` {key_type(docs, key)}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of item numbers: each item goes to the fullest bin that still holds it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while a bin with r tokens of room exists
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need = lengths[item]
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, target = size, len(bins)
            bins.append([])
        bins[target].append(item)
        by_room[room - need].append(target)
        rooms |= 1 << (room - need)
    return bins


def _choices(items: list[int], lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """At most two of these items for every total length that so few can have."""
    by_length: dict[int, list[int]] = {}
    for item in items:
        by_length.setdefault(lengths[item], []).append(item)
    few = [item for same in by_length.values() for item in same[:2]]
    totals: dict[int, tuple[int, ...]] = {0: ()}
    for chosen in itertools.chain(((i,) for i in few), itertools.combinations(few, 2)):
        totals.setdefault(sum(lengths[i] for i in chosen), chosen)
    return totals


class _Underfull:
    """Bins with room, found by their room and by the total length of up to two of their items."""

    def __init__(self, size: int):
        self.size = size
        self.holders: dict[tuple[int, int], set[int]] = {}
        #: Rooms of the bins as bits, by the total of the chosen items, and by that total plus the room.
        self.by_total, self.by_reach = [0] * (size + 1), [0] * (size + 1)

    def add(self, number: int, room: int, totals: Iterable[int]) -> None:
        for total in totals:
            self.holders.setdefault((total, room), set()).add(number)
            self.by_total[total] |= 1 << room
            self.by_reach[total + room] |= 1 << room

    def remove(self, number: int, room: int, totals: Iterable[int]) -> None:
        for total in totals:
            holders = self.holders[total, room]
            holders.remove(number)
            if not holders:
                del self.holders[total, room]
                self.by_total[total] &= ~(1 << room)
                self.by_reach[total + room] &= ~(1 << room)

    def exchange(self, room: int, totals: Iterable[int]) -> tuple[int, int, int] | None:
        """How a bin with this ``room`` and these ``totals`` can raise the squared fill most.

        Returns the total that leaves the bin, the total it gets back and the partner;
        nothing if no exchange raises the squared fill.
        """
        best, found = 0, None
        for out in totals:
            for left in range(room):  # the partner gains, and ``left`` tokens of its room remain
                if out * (room - left) <= best:
                    break
                other = self.by_reach[out + left].bit_length() - 1
                if (other - left) * (room - left) > best:
                    best, found = (other - left) * (room - left), (out, out + left - other, other)
            for left in range(room):  # the bin itself gains, and ``left`` tokens of its room remain
                if (self.size - room - out) * (room - left) <= best:
                    break
                other = self.by_total[out + room - left].bit_length() - 1
                if (other - left) * (room - left) > best:
                    best, found = (other - left) * (room - left), (out, out + room - left, other)
        return found and (*found[:2], next(iter(self.holders[found[1:]])))


def improve(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Exchange items, emptiest bins first, until nothing raises the squared fill or no bin can be saved."""
    fill = [sum(lengths[i] for i in b) for b in bins]
    spare = len(bins) + -sum(fill) // size
    if spare <= 0:
        return bins
    underfull, totals, waiting = _Underfull(size), {}, []

    def enter(number: int) -> None:
        if 0 < fill[number] < size:
            totals[number] = _choices(bins[number], lengths)
            underfull.add(number, size - fill[number], totals[number])
            heapq.heappush(waiting, (fill[number], number))

    def leave(number: int) -> dict[int, tuple[int, ...]]:
        own = totals.pop(number)
        underfull.remove(number, size - fill[number], own)
        return own

    for number in range(len(bins)):
        enter(number)
    # A bin waits until no partner is left for it, and again after each change, so pairs are never missed.
    while waiting and spare > 0:
        filled, number = heapq.heappop(waiting)
        if number not in totals or fill[number] != filled:
            continue
        own = leave(number)
        change = underfull.exchange(size - filled, own)
        if not change:
            totals[number] = own
            underfull.add(number, size - filled, own)
            continue
        out, back, other = change
        given, taken = own[out], leave(other)[back]
        bins[number] = [i for i in bins[number] if i not in given] + list(taken)
        bins[other] = [i for i in bins[other] if i not in taken] + list(given)
        fill[number] += back - out
        fill[other] += out - back
        spare -= (not bins[number]) + (not bins[other])
        enter(number)
        enter(other)
    return [b for b in bins if b]


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Give every piece a sequence and its place there.

    Takes rows with a ``length`` from 1 to ``size`` and returns them with
    ``sequence_id`` and ``offset``; the pieces of a sequence follow each other
    without gaps. Repeated rows are packed as often as they occur, and an empty
    table gives an empty result.
    """
    stored = materialize(pieces)
    groups = max(1, -(-stored.count() // GROUP_PIECES))
    columns = stored.columns
    dealt = stored.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)))

    def fill(frame):
        frame = frame.sort_values(columns).reset_index(drop=True)
        lengths = frame["length"].tolist()
        sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
        for number, members in enumerate(improve(best_fit(lengths, size), lengths, size)):
            place = 0
            for item in members:
                sequence[item], offset[item] = number, place
                place += lengths[item]
        base = int(frame["_group"].iloc[0]) << 32
        return frame[columns].assign(sequence_id=base + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema)
    return dealt.groupBy("_group").applyInPandas(fill, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                     end_id: int = 2, size: int = 1024) -> DataFrame:
    """Tokenise whole texts, append ``end_id``, cut and pack them; a null text counts as empty."""
    return pack(token_pieces(docs, vocabulary, key, text, end_id, size), size)
