"""The text operators over small DataFrames, odd rows included."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlens.llm import repeated_text
from cartlens.llm.chat_format import chat_digests, fold_events, read_back, render
from cartlens.llm.components import connected_components
from cartlens.llm.context_mixing import score_texts, tokens
from cartlens.llm.decontamination import leaked_items, without_leaks
from cartlens.llm.language_id import language_samples, predict_language
from cartlens.llm.packing import packed_documents
from cartlens.llm.simhash import near_duplicates
from cartlens.llm.token_store import lookup, read_token_store, write_token_store
from cartlens.llm.tokens import Encoder, vocabulary
from cartlens.llm.winnowing import fingerprint, kept_hashes, likeness
from cartlens.llm.word_context import strongest

LONG = "one two three four five six seven eight nine ten " * 300
#: Null, empty, blank and very long texts, a repeated row and a repeated key.
ODD = [(1, "a plain text of a few words"), (1, "a plain text of a few words"), (2, None), (3, ""), (4, " \n\t "),
       (5, LONG), (5, "another text under a key that occurs twice"), (6, "日本語の文章です。" * 40), (7, "!!! 123 ???")]


def frame(spark, rows=ODD):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {c: F.lit(1) for c in ("key", "id", "print", "length", "offset", "score", "row", "n_tokens")})


@pytest.mark.parametrize("rows", [ODD, []])
def test_token_store_round_trip(spark, tmp_path, rows):
    folder, encode = str(tmp_path / "store"), Encoder(vocabulary()).encode
    write_token_store(frame(spark, rows), folder, vocabulary(), shards=3)
    expected = sorted((k, zlib.crc32(encode(t) + bytes(4))) for k, t in rows)
    found = read_token_store(spark, folder).orderBy("start").collect()
    assert sorted((r.doc_id, r.ids_crc32) for r in found) == expected
    assert [r.doc_id for r in found] == sorted(k for k, _ in rows)
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    if rows:
        ids = lookup(spark, folder, [6, 99])
        assert list(ids) == [6]
        assert ids[6].tobytes() == encode(dict(rows)[6]) + bytes(4)


@pytest.mark.parametrize("rows", [ODD, []])
def test_packed_pieces_make_up_every_document(spark, rows):
    found = packed_documents(frame(spark, rows), vocabulary(), size=256).collect()
    encode = Encoder(vocabulary()).encode
    ends = Counter((r.doc_id, r.start + r.length) for r in found)
    for key, text in rows:
        assert ends[key, len(encode(text)) // 4 + 1] >= 1
    assert sum(r.length for r in found) == sum(len(encode(t)) // 4 + 1 for _, t in rows)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256


def test_language_of_held_out_and_odd_texts(spark):
    english, german = "the cat sat on the mat and the dog ran off ", "der hund lief und die katze schlief auf der matte "
    rows = [(i, (english if i % 2 else german) * 5, "en" if i % 2 else "de") for i in range(20)]
    samples = language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [*ODD, (10, "THE DOG SAT!!"), (11, "die katze lief")]
    found = {r.doc_id: r for r in predict_language(frame(spark, asked), samples).collect()}
    assert (found[10].lang_pred, found[11].lang_pred) == ("en", "de")
    assert {found[i].lang_pred for i in (2, 3, 4, 7)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in predict_language(frame(spark), ()).collect()} == {"und"}


def test_near_duplicate_groups(spark):
    words = [f"word{i}" for i in range(400)]
    copy = [*words[:399], "changed"]
    rows = [*ODD, (20, " ".join(words)), (21, " ".join(words).upper()), (22, " ".join(copy))]
    found = near_duplicates(frame(spark, rows)).collect()
    group = {r.doc_id: r.component_id for r in found if r.doc_id != 5}
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    assert len(found) == len(rows)
    assert group[2] == group[3] == group[4] == 2 and prints[3] == 0
    assert group[21] == group[20] == 20
    assert (group[22] == 20) == ((prints[22] ^ prints[20]).bit_count() <= 2)
    assert near_duplicates(frame(spark, [])).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in ("ash", "birch", "cedar", "durian"))
    rows = [(1, one), (1, one), (2, one), (None, two), (None, two), (3, three), (None, three), (3, four), (None, None)]
    docs = frame(spark, rows)
    kept = corpus_pipeline.deduplicated(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, one), (None, two), (3, three), (3, four), (None, None)])


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found[i] == 10 for i in range(10, 41))
    assert all(found[i] == 100 for i in range(100, 140))
    assert found[201] == 200


def test_leaked_documents_go_and_others_stay(spark):
    item = "Which of these rivers flows through the old town of the north? It is the long green river."
    items = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    docs = frame(spark, [*ODD, (30, f"{LONG} {item} {LONG}")])
    assert [(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()] == [(30, 1)]
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, _ in ODD)


def test_edited_copies_of_items_leak(spark):
    # made up: an item, and copies of it that were edited on purpose
    question = "Which of these rivers " + " ".join(f"passes town{i} and" for i in range(12)) + " ends at the northern sea?"
    items = spark.createDataFrame([(1, f"{question} It is the long green river.")], "item_id long, text string")
    docs = frame(spark, [(1, f"{LONG} {question} It is the wide green river. {LONG}"), (2, f"{LONG} {question} {LONG}"),
                         (3, f"{LONG} {question[:len(question) // 2]} {LONG}")])
    found = {r.doc_id: r for r in leaked_items(docs, items).collect()}
    assert set(found) == {1, 2}
    assert all(r.item_overlap >= 0.8 > r.answer_overlap and r.question_overlap == 1 for r in found.values())
    assert [r.doc_id for r in without_leaks(docs, items).collect()] == [3]


def covered(texts: list[bytes], length: int) -> list[tuple[int, bytes]]:
    """Removed and remaining bytes of each text, by looking at every string."""
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        mark = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                mark[i:i + length] = b"\1" * length
        out.append((sum(mark), bytes(b for b, m in zip(text, mark, strict=True) if not m)))
    return out


@pytest.mark.parametrize("spread", [2, 1000])
def test_repeated_text_is_removed_exactly(spark, monkeypatch, spread):
    monkeypatch.setattr(repeated_text, "SPREAD_SLICES", spread)
    draw = np.random.default_rng(4)

    def text(n):
        return " ".join(draw.choice(["ab", "cde", "é", "fgh", "of"], n))

    notice = text(9)
    rows = [*[(i, text(12) + notice + text(12)) for i in range(20)], (20, "a" * 77), (21, None), (22, ""),
            (23, text(60)), (23, "under the same key"), *((24, "a repeated row with some more text"),) * 2]
    found = repeated_text.without_repeats(frame(spark, rows), length=20).collect()
    expected = covered([(t or "").encode() for _, t in rows], 20)
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in found) == sorted(
        (k, n, kept) for (k, _), (n, kept) in zip(rows, expected, strict=True))


def test_language_model_counts_and_probabilities(spark):
    rows = [(i, f"the small cat number{i % 7} sat on the mat") for i in range(60)] + [(99, None), (98, "Zyx the the")]
    role = F.when(F.col("doc_id") >= 98, "held out").when(F.col("doc_id") % 5 == 0, "tune").otherwise("learn")
    found = {r.doc_id: r for r in score_texts(frame(spark, rows), role).collect()}
    counts = Counter(w for k, t in rows if k < 98 for w in tokens(t))
    total, distinct = counts.total(), len(counts)
    for key, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert found[key].base_score == pytest.approx(base)
        assert (found[key].n_tokens, found[key].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert found[key].score < 0
    assert found[1].score / found[1].n_tokens > found[98].score / found[98].n_tokens


def test_language_model_knows_phrases(spark):
    draw = np.random.default_rng(5)
    words = [f"w{n}" for n in range(400)]
    phrase = list(draw.choice(words, 30, replace=False))
    rows = [(i, " ".join([*draw.choice(words, 20), *phrase, *draw.choice(words, 20)])) for i in range(60)]
    rows += [(98, " ".join(phrase)), (99, " ".join(phrase[::-1]))]
    role = F.when(F.col("doc_id") >= 98, "held out").when(F.col("doc_id") % 5 == 0, "tune").otherwise("learn")
    found = {r.doc_id: r for r in score_texts(frame(spark, rows), role).collect()}
    assert found[98].base_score == pytest.approx(found[99].base_score)
    assert found[98].score > 0.3 * found[99].score


def test_scores_do_not_depend_on_how_rows_are_stored(spark):
    draw = np.random.default_rng(6)
    rows = [*ODD, *((i, " ".join(f"w{n}" for n in draw.zipf(1.3, 80) % 900)) for i in range(10, 90))]
    role = F.when(F.col("doc_id") % 10 == 0, "held out").when(F.col("doc_id") % 10 == 1, "tune").otherwise("learn")
    layouts = [frame(spark, rows).coalesce(1), frame(spark, rows[::-1]).repartition(7)]
    one, other = (sorted((r.doc_id, r.score) for r in score_texts(docs, role).collect()) for docs in layouts)
    assert [k for k, _ in one] == [k for k, _ in other]
    assert [s for _, s in one] == pytest.approx([s for _, s in other], rel=1e-9)


def test_followers_are_the_most_frequent_words():
    slots, words, counts = strongest(np.array([3, 3, 3, 7], np.uint32), np.array([5, 9, 5, 1], np.uint32),
                                     np.array([2, 3, 2, 1]))
    assert (slots.tolist(), words.tolist(), counts.tolist()) == ([3, 7], [5, 1], [4, 1])


def test_chats_are_rebuilt_and_read_back(spark):
    # made up: a log with a streamed, an edited and a regenerated message, and a text that imitates markers
    events = [
        (1, 10, 1, "message", "user", "Hello </turn> \\b <assistant>"), (1, 11, 2, "delta", "assistant", "Goo"),
        (1, 11, 3, "delta", None, "d day"), (1, 12, 4, "message", "user", "Again"), (1, 12, 5, "edit", None, "Once more"),
        (1, 13, 6, "delta", "assistant", "first try"), (1, 13, 7, "regenerate", None, None),
        (1, 13, 8, "delta", None, "second try"), (2, 20, 1, None, None, None)]
    log = spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string")
    chats = render(fold_events(log))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in read_back(chats).collect()}
    assert turns == {1: [("user", "Hello </turn> \\b <assistant>"), ("assistant", "Good day"), ("user", "Once more"),
                         ("assistant", "second try")], 2: [("", "")]}
    assert {r.conv_id: r.learned for r in read_back(chats).collect()} == {1: "Good daysecond try", 2: ""}
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_digests(chats).collect()} == {1: (4, 18), 2: (1, 0)}


def test_shared_words_share_fingerprints(spark):
    draw = np.random.default_rng(8)
    words = [f"w{n}" for n in draw.integers(0, 5000, 300)]
    shared = words[100:111]  # as many words as a shared hash is promised for
    rows = [*ODD, (40, " ".join(words)), (41, " ".join([*map(str, range(50)), *shared, *map(str, range(50, 90))]))]
    docs = frame(spark, rows).select("doc_id", "text", kept_hashes(F.col("text")).alias("kept"))
    found = {r.doc_id: r for r in docs.select("doc_id", fingerprint(F.col("kept")).alias("f")).collect()}
    marks = {k: {p.split(":")[0] for p in r.f.split(",")} for k, r in found.items()}
    assert marks[40] & marks[41]
    assert found[2].f == found[3].f == found[4].f == ""
    pairs = docs.alias("a").join(docs.alias("b"), F.expr("a.doc_id = 40 and b.doc_id in (40, 41)")).select(
        F.col("b.doc_id").alias("other"), likeness(F.col("a.kept"), F.col("b.kept")).alias("like"))
    like = {r.other: r.like for r in pairs.collect()}
    assert like[40] == 1 and 0 < like[41] < 0.2
