"""Language identification by cross-parsing.

For every language a suffix automaton holds all substrings of some labelled text.
A new text is parsed against each automaton into the longest phrases that occur
there. Text in the automaton's language needs few long phrases, other text many
short ones; the language with the fewest phrases per character wins.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.frames import key_type, keyed_texts, map_rows, worker_table

#: Labelled documents drawn per language, and characters of them that are learned.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 64, 60_000

_LETTER = re.compile(r"[^\W\d_]")
_BETWEEN_WORDS = re.compile(r"[\W\d_]+")

#: Mean length of phrases under which a text is no text in any known language.
SHORTEST_PHRASES = 2.0

UNDETERMINED = "und"


def plain(text: str) -> str:
    """Words in lower case with one blank between them; digits and signs tell nothing of a language."""
    return _BETWEEN_WORDS.sub(" ", text.lower())


def suffix_automaton(text: str) -> dict:
    """The start state of the automaton that reads every substring of ``text``.

    A state is a dictionary from the next character to the next state.
    """
    start: dict = {}
    states, link, length, last = [start], [-1], [0], 0
    for char in text:
        new = len(states)
        states.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and char not in states[at]:
            states[at][char] = new
            at = link[at]
        if at >= 0:
            found = states[at][char]
            if length[found] == length[at] + 1:
                link[new] = found
            else:
                copy = len(states)
                states.append(dict(states[found]))
                link.append(link[found])
                length.append(length[at] + 1)
                while at >= 0 and states[at].get(char) == found:
                    states[at][char] = copy
                    at = link[at]
                link[found] = link[new] = copy
        last = new
    for state in states:
        for char, number in state.items():
            state[char] = states[number]
    return start


def phrases(text: str, start: dict) -> int:
    """Number of longest phrases into which the automaton parses ``text``."""
    count, state = 1, start
    for char in text:
        onward = state.get(char)
        if onward is None:
            count += 1
            onward = start.get(char, start)
        state = onward
    return count


def _automata(samples: tuple[tuple[str, str], ...]) -> list[tuple[str, dict, float]]:
    """Per language its automaton and the cost of a phrase, which names a place in the sample."""
    return worker_table(("languages", samples), lambda: [
        (lang, suffix_automaton(text), math.log2(len(text) + 2)) for lang, text in samples])


def identify(text: str, samples: tuple[tuple[str, str], ...]) -> tuple[str, float, float]:
    """The language, how sure it is (0 to 1) and the mean length of its phrases."""
    if not samples or not _LETTER.search(text):
        return UNDETERMINED, 0.0, 0.0
    text = plain(text)
    parsed = []
    for lang, start, cost in _automata(samples):
        count = phrases(text, start)
        parsed.append((count * cost, lang, len(text) / count))
    parsed.sort()
    best = parsed[0]
    score = 1 - best[0] / (best[0] + parsed[1][0]) if len(parsed) > 1 else 1.0
    return best[1], score, best[2]


def is_language(text: str, samples: tuple[tuple[str, str], ...]) -> bool:
    """Whether a text has letters and, if languages were learned, fits one of them."""
    if not samples:
        return bool(_LETTER.search(text))
    return identify(text, samples)[2] >= SHORTEST_PHRASES


def language_samples(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     label: str = "lang") -> tuple[tuple[str, str], ...]:
    """Labelled text per language, drawn by a hash of the key.

    At most ``SAMPLE_DOCUMENTS`` documents and ``SAMPLE_CHARACTERS`` characters per
    language. Rows without text or label teach nothing.
    """
    labelled = docs.filter(docs[text].isNotNull() & docs[label].isNotNull())
    ids = labelled.select(labelled[key].alias("key"), labelled[label].alias("label"),
                          F.xxhash64(labelled[key]).alias("draw"))
    drawn = (ids.groupBy("label", F.pmod("draw", F.lit(SAMPLE_DOCUMENTS)).alias("place"))
             .agg(F.min_by("key", "draw").alias("key")))
    keys = [row["key"] for row in drawn.collect()]
    texts: dict[str, str] = {}
    chosen = labelled.filter(labelled[key].isin(keys)).select(
        labelled[label], F.substring(labelled[text], 1, SAMPLE_CHARACTERS), labelled[key])
    for lang, sample, _ in sorted(chosen.collect(), key=lambda r: (r[0], str(r[2]), r[1])):
        texts[lang] = (texts.get(lang, "") + plain(sample) + " ")[:SAMPLE_CHARACTERS]
    return tuple(sorted((lang, sample) for lang, sample in texts.items() if sample.strip()))


def predict_language(docs: DataFrame, samples: tuple[tuple[str, str], ...], key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` of every whole text.

    ``und`` with score 0 stands for texts that are null or without letters, and for
    every text if nothing was learned.
    """
    def run(batch: pa.RecordBatch) -> dict[str, list]:
        found = [identify(t.as_py(), samples) for t in batch[1]]
        return {key: batch[0].to_pylist(), "lang_pred": [f[0] for f in found],
                "score": [f[1] for f in found], "phrase_length": [f[2] for f in found]}

    return map_rows(keyed_texts(docs, key, text), run,
                    f"`{key}` {key_type(docs, key)}, lang_pred string, score double, phrase_length double")


def fold(key: Column | str, folds: int) -> Column:
    """A stable fold number from 0 for a key: the CRC-32 of its text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds
