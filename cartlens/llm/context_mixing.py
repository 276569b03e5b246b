"""Score texts with a language model that mixes several bit predictors.

A text is read as lower-case words and an end mark, and each word as bits. For
every bit, predictors that know the last one to five letters or the whole word so
far look up how often a 1 followed their context in the training texts; contexts
are hashed into tables of fixed size. A logistic mixer adds their votes with
weights that a gate picks by how often the longest contexts were seen. The weights
are learned online from training texts that the tables have not seen, and a last
adaptive table corrects the mixed probability where it was too sure or too timid.

These contexts end where a word begins, so a word is spelled at the same cost
wherever it stands and is priced once for the whole corpus. What the words before it
tell is mixed in per place: a share of the probability goes to the word that mostly
followed the same two words in training.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.frames import key_type
from cartlens.llm.word_context import END, learn_followers, measure_trust, tokens
from cartlens.session import materialize

#: Letters known to each predictor; 0 stands for the whole word so far.
ORDERS = (1, 2, 3, 4, 5, 0)
#: Entries of a predictor's table, as a power of two.
TABLE_BITS = 20
#: Gates: how often the whole word so far was seen (8 levels), then its last letters (4), and the bit of the byte (8).
GATES = 256
#: Steps of the correcting table from the lowest to the highest mixed vote.
STEPS = 33

#: Most words that every task keeps in memory with their scores; all others are joined.
FREQUENT = 300_000
#: Distinct words counted by a task before it hands them on, and words per table-building task.
COUNTED, TABLE_WORDS = 300_000, 1_000_000
#: Distinct words from which one run of the mixer learns its weights.
RUN_WORDS = 100_000
#: Words turned into bits at a time.
_AT_ONCE = 4_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bits(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table entries (predictor by bit), bits, their places in the byte and their words."""
    ended = [w if w == END else w + b" " for w in words]
    text = np.frombuffer(b"".join(ended), np.uint8).astype(np.uint64)
    sizes = np.array([len(w) for w in ended])
    owner = np.repeat(np.arange(len(words)), sizes)
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(text)) - starts[owner]
    node = np.stack([(text | np.uint64(256)) >> np.uint64(8 - t) for t in range(8)], axis=1)
    bit = np.stack([(text >> np.uint64(7 - t)) & np.uint64(1) for t in range(8)], axis=1).astype(np.uint8)
    contexts, known = {}, np.zeros(len(text), np.uint64)
    for back in range(1, max(ORDERS) + 1):
        earlier = np.zeros(len(text), np.uint64)
        earlier[back:] = text[:-back]
        known = known * np.uint64(257) + np.where(place >= back, earlier + np.uint64(1), np.uint64(0))
        contexts[back] = known
    powers = np.cumprod(np.full(int(place.max()) + 2, 0x100000001B3, np.uint64), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * powers[place], dtype=np.uint64)])
    contexts[0] = sums[:-1] - sums[starts[owner]]
    entries = np.empty((len(ORDERS), len(text), 8), np.int32)
    for i, order in enumerate(ORDERS):
        mixed = (contexts[order][:, None] * _MIX + node) * np.uint64(0xD6E8FEB86659FD93)
        entries[i] = ((mixed ^ (mixed >> np.uint64(32))) * _MIX) >> np.uint64(64 - TABLE_BITS)
    return entries.reshape(len(ORDERS), -1), bit.ravel(), np.tile(np.arange(8), len(text)), np.repeat(owner, 8)


def _batches(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list]:
    for batch in batches:
        for start in range(0, batch.num_rows, _AT_ONCE):
            part = batch.slice(start, _AT_ONCE)
            yield [part[c].to_pylist() for c in columns]


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every ``word`` in texts to ``learn`` from and to ``tune`` by; 0 if only elsewhere.

    ``docs`` has a ``text`` and a ``role``: ``learn``, ``tune`` or anything else.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {"learn": Counter(), "tune": Counter(), "other": Counter()}

        def flush() -> pa.RecordBatch:
            words = list(set().union(*counts.values()))
            columns = [pa.array(words, pa.binary())] + [
                pa.array([counts[r][w] for w in words], pa.int64()) for r in ("learn", "tune")]
            for c in counts.values():
                c.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "learn", "tune"])

        for batch in batches:
            for text, role in zip(batch["text"], batch["role"].to_pylist(), strict=True):
                counts[role if role in counts else "other"].update(tokens(text.as_py()))
                if sum(map(len, counts.values())) > COUNTED:
                    yield flush()
        yield flush()

    rows = docs.select("text", "role").mapInArrow(count, "word binary, learn long, tune long")
    return rows.groupBy("word").agg(F.sum("learn").alias("learn"), F.sum("tune").alias("tune"))


def votes_of(counts: np.ndarray) -> np.ndarray:
    """Votes for a 1 in eighths, and levels of how often an entry was seen, from counts of 0 and 1."""
    votes = np.clip(8 * np.log((counts[:, 1] + 0.2) / (counts[:, 0] + 0.2)), -127, 127).round()
    levels = np.minimum(np.ceil(np.log2(counts.sum(axis=1) + 1) / 2), 7)
    return np.stack([votes, levels]).astype(np.int8)


def context_tables(words: DataFrame) -> np.ndarray:
    """Votes and levels for each predictor and table entry, from all words to learn from."""
    part = 1 << 15

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(ORDERS), 2 << TABLE_BITS))
        waiting: tuple[list, list] = ([], [])

        def add() -> None:
            entries, bit, _, owner = _bits(waiting[0])
            weight = np.array(waiting[1], np.float64)[owner]
            for i, entry in enumerate(entries):
                seen[i] += np.bincount(2 * entry + bit, weight, 2 << TABLE_BITS)
            for column in waiting:
                column.clear()

        for names, counts in _batches(batches, "word", "learn"):
            waiting[0].extend(names)
            waiting[1].extend(counts)
            if len(waiting[0]) >= 10 * _AT_ONCE:
                add()
        if waiting[0]:
            add()
        pieces = seen.reshape(-1, part)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([pieces[i].tobytes() for i in used], pa.binary())],
            names=["part", "counts"])

    def vote(frame):
        total = sum(np.frombuffer(c) for c in frame["counts"]).reshape(-1, 2)
        return frame.head(1).assign(counts=[votes_of(total).tobytes()])

    learned = words.filter("learn > 0")
    tasks = max(1, -(-learned.count() // TABLE_WORDS))
    rows = learned.coalesce(tasks).mapInArrow(count, "part int, counts binary")
    tables = np.zeros((2, len(ORDERS) << TABLE_BITS), np.int8)
    for row in rows.groupBy("part").applyInPandas(vote, "part int, counts binary").collect():
        start = row["part"] * part // 2
        tables[:, start:start + part // 2] = np.frombuffer(row["counts"], np.int8).reshape(2, -1)
    return tables.reshape(2, len(ORDERS), -1)


class Mixer:
    """Combines the predictors' votes for a bit; all numbers are log-odds."""

    def __init__(self, tables: np.ndarray):
        self.tables = tables
        self.weights = np.full((GATES, len(ORDERS)), 0.3, np.float32)
        self.hits = np.zeros((2, GATES, STEPS))

    def _mixed(self, words: list[bytes]):
        entries, bit, place, owner = _bits(words)
        votes, levels = self.tables
        inputs = np.stack([v[e] for v, e in zip(votes, entries, strict=True)], axis=1).astype(np.float32) / 8
        gate = (levels[-1][entries[-1]].astype(np.int64) * 4 + np.minimum(levels[-2][entries[-2]], 3)) * 8 + place
        return inputs, np.clip((inputs * self.weights[gate]).sum(axis=1), -12, 12), bit, gate, owner

    @staticmethod
    def _step(mixed: np.ndarray) -> np.ndarray:
        return np.round((mixed + 12) * (STEPS - 1) / 24).astype(np.int64)

    def learn(self, words: list[bytes], counts: list[int], rate: float) -> None:
        """One online step for each gate against the errors made on these words."""
        inputs, mixed, bit, gate, owner = self._mixed(words)
        weight = np.array(counts, np.float64)[owner]
        wrong = (bit - 1 / (1 + np.exp(-mixed))) * weight
        total = np.bincount(gate, weight, GATES) + 1e-9
        for i in range(len(ORDERS)):
            self.weights[:, i] += rate * np.bincount(gate, wrong * inputs[:, i], GATES) / total

    def observe(self, words: list[bytes], counts: list[int]) -> None:
        """Note how often a 1 followed each mixed vote."""
        _, mixed, bit, gate, owner = self._mixed(words)
        weight, cell = np.array(counts, np.float64)[owner], gate * STEPS + self._step(mixed)
        for i, value in enumerate((weight, weight * bit)):
            self.hits[i] += np.bincount(cell, value, GATES * STEPS).reshape(GATES, STEPS)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word."""
        _, mixed, bit, gate, owner = self._mixed(words)
        chance = 1 / (1 + np.exp(-mixed.astype(np.float64)))
        seen, ones = (h[gate, self._step(mixed)] for h in self.hits)
        chance = (chance + (ones + 50 * chance) / (seen + 50)) / 2
        return np.bincount(owner, np.log10(np.where(bit, chance, 1 - chance)), len(words))


def fit_mixer(words: DataFrame, tables: np.ndarray) -> Mixer:
    """Learn weights in runs over the tuning words, average them by words seen, then fill the correcting table.

    Words are dealt to runs and ordered by their hashes, so the weights do not depend on how the texts are stored.
    """
    mixer = Mixer(tables)
    shared = words.sparkSession.sparkContext.broadcast(mixer)
    tuning = words.filter("tune > 0")
    runs = tuning.repartition(1 + tuning.count() // RUN_WORDS, "word").sortWithinPartitions(F.xxhash64("word"), "word")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, rounds = Mixer(shared.value.tables), 0, 0
        for names, counts in _batches(batches, "word", "tune"):
            for start in range(0, len(names), 250):
                rounds += 1
                own.learn(names[start:start + 250], counts[start:start + 250], 0.03 / (1 + 0.005 * rounds))
            seen += len(names)
        yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([own.weights.tobytes()], pa.binary())],
                                         names=["seen", "weights"])

    found = [(r["seen"], np.frombuffer(r["weights"], np.float32))
             for r in runs.mapInArrow(learn, "seen long, weights binary").collect() if r["seen"]]
    if found:
        mixer.weights = (sum(n * w for n, w in found) / sum(n for n, _ in found)).reshape(GATES, -1).astype(np.float32)
    weighted = words.sparkSession.sparkContext.broadcast(mixer)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Mixer(weighted.value.tables)
        own.weights = weighted.value.weights
        for names, counts in _batches(batches, "word", "tune"):
            own.observe(names, counts)
        yield pa.RecordBatch.from_arrays([pa.array([own.hits.tobytes()], pa.binary())], names=["hits"])

    for row in tuning.mapInArrow(observe, "hits binary").toLocalIterator():
        mixer.hits = mixer.hits + np.frombuffer(row["hits"]).reshape(2, GATES, STEPS)
    return mixer


def _frequent(words: DataFrame, most: int = FREQUENT) -> Column:
    """A condition that holds for the most frequent words, at most ``most`` of them."""
    level = F.floor(4 * F.log2(F.col("count") + 1))
    least, total = None, 0
    for row in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return F.lit(False) if least is None else level >= least


def score_texts(docs: DataFrame, role: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log probabilities of whole texts under the mixed model and under plain word frequencies.

    ``role`` names the texts to ``learn`` from and to ``tune`` the mixer by; all texts
    are scored. Returns per row ``n_tokens``, ``n_known`` (tokens that occur in the
    training texts), ``train_tokens``, ``base_score``, ``score`` and
    ``bits_per_byte``. Null texts count as empty and hold the end mark alone.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"), role.alias("role"))
    words = materialize(word_counts(rows))
    train, distinct = words.agg(F.coalesce(F.sum(F.expr("learn + tune")), F.lit(0)),
                                F.count_if(F.expr("learn + tune > 0"))).first()
    model = spark.sparkContext.broadcast(fit_mixer(words, context_tables(words)))
    unseen = math.log10(train + 0.1 * (distinct + 1))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, learn, tune in _batches(batches, "word", "learn", "tune"):
            counts = np.array(learn) + np.array(tune)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), pa.array(counts, pa.int64()),
                 pa.array(np.log10(counts + 0.1) - unseen), pa.array(model.value.log10(names))],
                names=["word", "count", "base", "model"])

    priced = materialize(words.mapInArrow(price, "word binary, count long, base double, model double"))
    frequent = _frequent(priced)
    common = priced.filter(frequent).toPandas()
    prices = spark.sparkContext.broadcast((
        {w: i for i, w in enumerate(map(bytes, common["word"]))},
        common[["base", "model"]].assign(known=common["count"] > 0).to_numpy(np.float64)))

    def spelled(own: list[bytes]) -> np.ndarray:
        place, values = prices.value
        numbers = np.fromiter((place.get(w, -1) for w in own), np.int64, len(own))
        return np.where(numbers < 0, -np.inf, values[numbers, 1]) if len(values) else np.full(len(own), -np.inf)

    followers = learn_followers(rows.filter("role = 'learn'"))
    untried = spark.sparkContext.broadcast(followers)
    followers.trust = measure_trust(rows.filter("role = 'tune'"), lambda: untried.value, spelled)
    context = spark.sparkContext.broadcast(followers)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (place, values), ahead = prices.value, context.value
        row = TaskContext.get().partitionId() << 40
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                sums, rare = [], []
                for value in batch["text"]:
                    row += 1
                    own = tokens(value.as_py())
                    numbers = np.array([place.get(w, -1) for w in own], np.int64)
                    levels, hit = ahead.foresee(own)
                    share, common = ahead.trust[levels], numbers >= 0
                    hit &= share > 0
                    base, _, known = values[numbers[common]].sum(axis=0).tolist()
                    chance = 1 - share
                    chance[common] *= 10 ** values[numbers[common], 1]
                    chance[~common & hit] = 0
                    score = float(np.log10(chance + share * hit).sum())
                    rare += [(row, own[i], not hit[i]) for i in np.flatnonzero(~common).tolist()]
                    sums.append((row, len(own), sum(map(len, own)) + len(own) - 2, int(known), base, score))
                none = len(rare)
                columns = [c + (None,) * none for c in zip(*sums, strict=True)]
                columns[0] = columns[0][:len(sums)] + tuple(r for r, _, _ in rare)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array([None] * len(sums) + [w for _, w, _ in rare], pa.binary()),
                     pa.array([None] * len(sums) + [s for _, _, s in rare], pa.bool_()),
                     pa.array(batch["key"].to_pylist() + [None] * none, batch.schema.field("key").type),
                     pa.array(batch["role"].to_pylist() + [None] * none, pa.string()),
                     *(pa.array(c, t) for c, t in zip(columns[1:], [pa.int64()] * 3 + [pa.float64()] * 2, strict=True))],
                    names=["row", "word", "spelled", "key", "role", "n_tokens", "n_bytes", "known", "base", "model"])

    added = materialize(rows.mapInArrow(
        add, f"row long, word binary, spelled boolean, key {key_type(docs, key)}, role string, n_tokens long, n_bytes long, "
             "known long, base double, model double"))
    rest = (added.filter("word is not null").select("row", "word", "spelled").join(priced.filter(~frequent), "word")
            .groupBy("row").agg(F.sum((F.col("count") > 0).cast("long")).alias("more_known"),
                                F.sum("base").alias("more_base"), F.sum(F.when(F.col("spelled"), F.col("model"))).alias("more_model")))
    total = added.filter("word is null").drop("word", "spelled").join(rest, "row", "left").fillna(
        0, ["more_known", "more_base", "more_model"])
    score = F.col("model") + F.col("more_model")
    return total.select(
        F.col("key").alias(key), "role", "n_tokens", (F.col("known") + F.col("more_known")).alias("n_known"),
        F.lit(train).cast("long").alias("train_tokens"), (F.col("base") + F.col("more_base")).alias("base_score"),
        score.alias("score"), (-score / math.log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
