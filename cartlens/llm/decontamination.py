"""Find benchmark items inside training documents.

Items are cut into segments and indexed by word with BM25 weights, scaled so that
a segment scores 1 against itself. Every passage of every document is a query that
must retrieve all segments above a threshold. A bound on what a passage can score,
from each word's largest weight in each block of segments, rules out nearly all
passages at once. The rest run block-max WAND: posting lists advance together,
and segments are skipped while the largest weights of the lists, and then those of
their current blocks, stay below the threshold. An item found this way leaked if
the document repeats most five-word shingles of the whole item, so that an edited
or missing sentence hides no copy, or most of its question and most of its answer.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.frames import filter_rows, key_type, keyed_texts, map_rows

#: Words of a passage, words between starts of passages, and most words of a segment.
PASSAGE, STRIDE, SEGMENT = 80, 32, 48
#: Share of its own score that a segment must reach in a passage.
THRESHOLD = 0.6
#: Share of the shingles, of the item or of both question and answer, that a document must repeat.
OVERLAP, SHINGLE = 0.8, 5
#: Postings per block, and bytes of item text in one index; larger benchmarks are searched in turns.
BLOCK, INDEX_BYTES = 4, 8 << 20
#: Bytes of the table that rules out passages. With more words each of its columns covers more segments.
BOUNDS_BYTES = 64 << 20

_K1, _B = 1.2, 0.75

#: ASCII letters in lower case, digits and bytes of other characters as they are, the rest as blanks.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def _parts(text: str) -> list[list[bytes]]:
    """Question and answer of an item: the answer is its last sentence, if there are several."""
    cut = max(text.rstrip().rfind(mark, 0, -1) for mark in (". ", ".\n", "? ", "?\n", "! ", "\n"))
    parts = [words_of(text[:cut + 1]), words_of(text[cut + 1:])] if cut > 0 else [words_of(text)]
    return [p for p in parts if p]


def _shingles(words: list[bytes], size: int = SHINGLE) -> set[bytes]:
    return {b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


class ItemIndex:
    """An inverted index of benchmark items with the largest weight of every block of postings."""

    def __init__(self, items: list[tuple]):
        self.items = [(item, _parts(text or "")) for item, text in items]
        segments = []
        for number, (_, parts) in enumerate(self.items):
            words = [w for p in parts for w in p]
            pieces = max(1, -(-len(words) // SEGMENT))
            cuts = [len(words) * i // pieces for i in range(pieces + 1)]
            segments += [(number, words[a:b]) for a, b in zip(cuts, cuts[1:], strict=False) if a < b]
        self.owner = [number for number, _ in segments]
        counts = [Counter(words) for _, words in segments]
        known = Counter(w for c in counts for w in c)
        mean = sum(c.total() for c in counts) / max(1, len(counts))
        self.postings: dict[bytes, tuple[list[int], list[float]]] = {w: ([], []) for w in known}
        for segment, c in enumerate(counts):
            weights = {w: math.log(1 + (len(counts) - known[w] + 0.5) / (known[w] + 0.5))
                       * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * c.total() / mean)) for w, n in c.items()}
            own = sum(weights.values())
            for w, weight in weights.items():
                self.postings[w][0].append(segment)
                self.postings[w][1].append(weight / own)
        self.blocks = {w: [max(p[i:i + BLOCK]) for i in range(0, len(p), BLOCK)]
                       for w, (_, p) in self.postings.items()}
        self.most = {w: max(b) for w, b in self.blocks.items()}
        self.numbers = {w: i + 1 for i, w in enumerate(known)}
        #: Largest weight of each word among each run of segments; row 0 is for other words.
        run = max(BLOCK, -(-len(segments) * 4 * (len(known) + 1) // BOUNDS_BYTES))
        self.bounds = np.zeros((len(known) + 1, max(1, -(-len(segments) // run))), np.float32)
        for w, (ids, weights) in self.postings.items():
            np.maximum.at(self.bounds[self.numbers[w]], np.array(ids) // run, weights)

    def passages(self, words: list[bytes]) -> Iterator[list[bytes]]:
        """Passages that could reach the threshold with some segment."""
        get = self.numbers.get
        numbers = np.zeros(len(words) + PASSAGE, np.int64)
        numbers[:len(words)] = [get(w, 0) for w in words]
        passages = np.lib.stride_tricks.sliding_window_view(numbers, PASSAGE)[:len(words):STRIDE]
        for first in range(0, len(passages), 256):
            distinct = np.sort(passages[first:first + 256], axis=1)
            distinct[:, 1:][distinct[:, 1:] == distinct[:, :-1]] = 0
            able = self.bounds[distinct].sum(axis=1).max(axis=1) >= THRESHOLD - 1e-3
            for place in (first + np.flatnonzero(able)).tolist():
                yield words[place * STRIDE:place * STRIDE + PASSAGE]

    def search(self, passage: list[bytes], threshold: float = THRESHOLD) -> dict[int, float]:
        """Score of every segment that reaches the threshold with a passage, by block-max WAND."""
        lists = [[self.postings[w][0][0], 0, w] for w in set(passage) if w in self.postings]
        found: dict[int, float] = {}
        threshold -= 1e-9
        while lists:
            lists.sort()
            bound, pivot = 0.0, -1
            for place, (_, _, word) in enumerate(lists):
                bound += self.most[word]
                if bound >= threshold:
                    pivot = place
                    break
            if pivot < 0:
                break
            segment = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == segment:
                pivot += 1
            ahead, upto = lists[:pivot + 1], []
            for entry in ahead:
                ids = self.postings[entry[2]][0]
                at = bisect_left(ids, segment, entry[1])
                upto.append((at, ids))
            best = sum(self.blocks[e[2]][at // BLOCK] for e, (at, ids) in zip(ahead, upto, strict=True) if at < len(ids))
            if best >= threshold:
                score = sum(self.postings[e[2]][1][at] for e, (at, ids) in zip(ahead, upto, strict=True)
                            if at < len(ids) and ids[at] == segment)
                if score >= threshold:
                    found[segment] = score
                onward = segment + 1
            else:  # no segment before the end of the nearest block, or before the next list, can do it
                ends = [ids[min(len(ids), (at // BLOCK + 1) * BLOCK) - 1] + 1 for at, ids in upto if at < len(ids)]
                onward = max(segment + 1, min([*ends, *(e[0] for e in lists[pivot + 1:pivot + 2])]))
            for entry in ahead:
                ids = self.postings[entry[2]][0]
                entry[1] = bisect_left(ids, onward, entry[1])
                entry[0] = ids[entry[1]] if entry[1] < len(ids) else -1
            lists = [e for e in lists if e[0] >= 0]
        return found

    def leaks(self, text: str | None) -> list[tuple]:
        """Items that a document repeats: (item, BM25 share, overlaps of the item, its question and its answer)."""
        words = words_of(text)
        scores: dict[int, float] = {}
        for passage in self.passages(words) if words else ():
            for segment, score in self.search(passage).items():
                owner = self.owner[segment]
                scores[owner] = max(score, scores.get(owner, 0.0))
        if not scores:
            return []
        own = {size: _shingles(words, size) for size in range(1, SHINGLE + 1)}
        leaked = []
        for number, score in sorted(scores.items()):
            item, parts = self.items[number]
            shares = []
            for part in [[w for p in parts for w in p], *parts]:
                needed = _shingles(part)
                shares.append(len(needed & own[min(SHINGLE, len(part))]) / len(needed))
            if shares[0] >= OVERLAP or min(shares[1:]) >= OVERLAP:
                leaked.append((item, min(1.0, score), *shares[:2], shares[-1]))
        return leaked


def item_indexes(items: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[ItemIndex]:
    """Indexes that together hold every item, each of at most about ``INDEX_BYTES`` of text."""
    rows = items.select(items[item].alias("item"), F.coalesce(items[text], F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = -(-total // INDEX_BYTES) or 1
    for turn in range(turns):
        yield ItemIndex([tuple(r) for r in rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn)
                         .orderBy("item", "text").collect()])


def leaked_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item that it repeats, with the score and all overlaps.

    Null and empty texts leak nothing, and items without words are never found.
    Repeated documents are reported as often as they occur.
    """
    def run(index: ItemIndex):
        def find(batch: pa.RecordBatch) -> dict[str, list]:
            rows = [(k, *leak) for k, t in zip(batch[0].to_pylist(), batch[1], strict=True)
                    for leak in index.leaks(t.as_py())]
            names = (key, item, "score", "item_overlap", "question_overlap", "answer_overlap")
            return dict(zip(names, zip(*rows, strict=True), strict=True)) if rows else {n: [] for n in names}
        return find

    schema = (f"`{key}` {key_type(docs, key)}, `{item}` {key_type(items, item)}, score double, "
              "item_overlap double, question_overlap double, answer_overlap double")
    found = None
    for index in item_indexes(items, item, item_text):
        part = map_rows(keyed_texts(docs, key, text), run(index), schema)
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns."""
    for index in item_indexes(items, item, item_text):
        docs = filter_rows(docs, text, lambda t, index=index: not index.leaks(t))
    return docs
