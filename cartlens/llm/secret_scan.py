"""Find secrets in text: by their form, and by how badly a tokenizer compresses them.

Fixed patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Beyond those, a long unbroken string is a secret if a common
vocabulary needs many tokens for it: words and names compress well, random
characters do not. Known digests and identifiers are random too but no secrets;
they are left out of that test.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

#: Kinds of spans in the order in which they are listed at one position.
KINDS = ("assign", "access", "hex", "random")

#: Characters per token under which a string counts as random.
RANDOM_RATIO = 2.1
#: Shortest string that the tokenizer judges.
SHORTEST = 20

_ASSIGN = re.compile(
    r"((?:[pP][aA][sS][sS](?:[wW][oO][rR][dD]|[wW][dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"
    r"|[aA][pP][iI]_?[kK][eE][yY]))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")

#: Digests by length in hexadecimal digits (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512).
_DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
                     re.IGNORECASE)
#: UUIDs, and numbers such as card or account numbers with or without separators.
_IDENTIFIER = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+", re.IGNORECASE)

#: The split pattern that belongs to the vocabulary's ranks.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def looks_random(string: str, vocabulary: str) -> bool:
    """Whether a string without spaces needs so many tokens that it can't be words or names."""
    if len(string) < SHORTEST or _DIGEST.fullmatch(string) or _IDENTIFIER.fullmatch(string):
        return False
    return len(string) / len(_encoding(vocabulary).encode_ordinary(string)) < RANDOM_RATIO


def find_secrets(text: str, vocabulary: str) -> list[tuple[int, int, int]]:
    """All spans as (start, place of the kind in ``KINDS``, end) in ascending order."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known: list[list[int]] = []  # disjoint and in order, so that one pass finds what overlaps
    for start, _, end in sorted(spans):
        if known and start < known[-1][1]:
            known[-1][1] = max(known[-1][1], end)
        else:
            known.append([start, end])
    at = 0
    for m in _LONG.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        if (at == len(known) or m.end() <= known[at][0]) and looks_random(m[0], vocabulary):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def redact(text: str, vocabulary: str, mask: str = "[secret]") -> str:
    """The text with every span of a secret replaced; overlapping spans become one mask."""
    parts, done = [], 0
    for start, _, end in find_secrets(text, vocabulary):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text
