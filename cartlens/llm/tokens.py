"""Fast, exact token IDs for whole texts with the tokenizers library.

A byte-level BPE splits text before it merges, and no piece of that split runs
from a word into the white space after it. A text can therefore be cut wherever
white space follows a word, and around single line breaks, and be encoded chunk
by chunk. Chunks repeat often, so each worker remembers the IDs of those it has
seen.
"""

from __future__ import annotations

import os
import re
import struct

from cartlens.llm.frames import worker_table

#: Chunks that each of a worker's two dictionaries remembers at most.
REMEMBERED = 300_000

_CHUNK = re.compile(r"\s*\S+|\s+")
#: White space other than single spaces and line breaks between words.
_ODD_SPACE = ["  ", "\n\n", " \n", "\n ", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,!?;:*#%&$|]*)")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _forget(known: dict[str, bytes]) -> None:
    """Drop the newer half: common words turn up early, and what came late is mostly rare."""
    for chunk in list(known)[len(known) // 2:]:
        del known[chunk]


class Encoder:
    """Token IDs of texts, as little-endian unsigned 32-bit integers in ``bytes``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._model._resize_cache(0)  # the dictionaries below take its place
        self._letters = _byte_letters()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        #: Bytes that hold every ID of the vocabulary.
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._line_break = self._whole("\n")
        self._plain: dict[str, bytes] = {}
        self._spaced: dict[str, bytes] = {}  # by the chunk without the space before it

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return _packed(ids)

    def _piece(self, piece: str) -> bytes:
        """IDs of text that the splitter keeps in one piece."""
        letters = piece.encode().decode("latin1").translate(self._letters)
        return _packed([t.id for t in self._model.tokenize(letters)])

    def _learn(self, chunk: str, space: str, known: dict[str, bytes]) -> bytes:
        if len(known) >= REMEMBERED:
            _forget(known)
        match = _WORD.fullmatch(chunk)
        if match:
            word, marks = match.groups()
            ids = known.get(word) or known.setdefault(word, self._piece(space + word))
            if marks:
                ids += self._plain.get(marks) or self._plain.setdefault(marks, self._piece(marks))
        else:
            ids = self._whole(space + chunk)
        if chunk and len(chunk) < 64:
            known[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """IDs of a whole text; a null text counts as empty."""
        if not text:
            return b""
        if any(s in text for s in self._special):
            return self._whole(text)
        plain, spaced, learn = self._plain, self._spaced, self._learn
        if any(s in text for s in _ODD_SPACE):
            return b"".join([plain.get(c) or learn(c, "", plain) for c in _CHUNK.findall(text)])
        out = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            out.append(plain.get(first) or learn(first, "", plain))
            out += [spaced.get(c) or learn(c, " ", spaced) for c in rest]
            out.append(self._line_break)
        return b"".join(out[:-1])


def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, kept until it needs another large table."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return worker_table(("encoder", path), lambda: Encoder(path))


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
