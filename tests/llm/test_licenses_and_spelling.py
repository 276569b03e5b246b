"""License notices and spelling variants against plain Python on small tables with odd rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cartlens.llm.license_scan import NOTICES, PHRASES, license_digests, license_notices
from cartlens.llm.spelling import letter_runs, spelling_variants


def phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_every_phrase_is_found_wherever_it_stands(spark):
    phrases = list(PHRASES)
    filler = ["by", "all", "license", "the", "É", "rights", "İ", "general", "K"]
    rng = random.Random(3)
    texts = [None, "", " .,", "CC-BY", "ccby cc by", "All\nRIGHTS... reserved", "all rights all rights reserved"]
    for length in (5, 31, 32, 33, 64, 65, 400):
        words = rng.choices(filler, k=length)
        for _ in range(length // 10 + 1):
            words.insert(rng.randrange(len(words) + 1), rng.choice(phrases))
        texts.append(" ".join(words))
    rows = [(i if i % 5 else None, text, "x") for i, text in enumerate(texts)] * 2  # repeated rows and null keys
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    found = license_digests(license_notices(docs)).collect()
    expected = []
    for key, text, _ in rows:
        n_words, places = phrase_places(text)
        starts = [i for i, _ in places]
        expected.append((key, n_words, len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(expected, key=str)
    assert all((r.score == 1.0) == bool(r.labels) for r in found)


def test_notices_match_with_few_words_missing_but_not_by_chance(spark):
    mit = NOTICES["mit-text"]
    texts = {1: "word " * 40 + mit, 2: mit.replace("charge", "cost"), 3: mit[:90], 4: "the software and this license",
             5: NOTICES["apache-2.0"].upper() + "."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in license_digests(license_notices(docs)).collect()}
    assert {k: r.labels for k, r in found.items()} == {1: "mit-text", 2: "mit-text", 3: "", 4: "", 5: "apache-2.0"}
    assert 0.9 <= found[2].score < 1 == found[1].score
    assert license_notices(docs.limit(0)).count() == 0


def variants(words):
    """Forms and roots by comparing every two words."""
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    partners = defaultdict(list)
    for a in counts:
        partners[a] = [b for b in counts if near(a, b)]
    form = {}
    for word, others in partners.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(partners[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("largest", [1 << 20, 8])
def test_variants_equal_those_of_comparing_all_words(spark, largest):
    # Few letters make many near words; a tiny group size forces groups to be divided again.
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(150)] + ["a" * 300, "a" * 301]
    words = [w for w in vocabulary for _ in range(rng.choice([1, 3, 4, 9, 20, 45]))] + [None, ""]
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    found = spelling_variants(rows, largest=largest).select("word", "form", "root", "n", "n_near", "form_n")
    assert {tuple(r) for r in found.collect()} == variants(words)


def test_letter_runs_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Été-OK don't"), (None, "x1Y"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(map(tuple, letter_runs(docs).collect()), key=str) == sorted(
        [(1, "Été"), (1, "ok"), (1, "don"), (1, "t"), (None, "x"), (None, "y")], key=str)
    assert spelling_variants(letter_runs(docs.limit(0))).count() == 0
