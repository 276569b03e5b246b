"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed. Of each window of neighbouring hashes the
smallest is kept, the rightmost of equal ones, together with its position. Two
texts that share ``GRAM + WINDOW - 1`` words in a row are sure to share a kept
hash, while only a small part of all hashes is stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words per hash and hashes per window, both powers of two.
GRAM, WINDOW = 4, 8
#: Longest part of an unbroken string that counts as one word, so that scripts without blanks work too.
WORD = 16

#: A kept hash and its position share one number: 40 bits of hash above 24 bits that fall with the position.
_POSITIONS = (1 << 24) - 1


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it in inner functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _over_neighbours(values: Column, width: int, join) -> Column:
    """``join`` over each run of ``width`` neighbours (a power of two), or over all if there are fewer.

    Runs double in length with each step, so the work grows with the logarithm of ``width``.
    ``join`` must skip nulls, which stand for values past the end.
    """
    step = 1
    while step < width:
        values = _with(values, lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), join))
        step *= 2
    return _with(values, lambda v: F.slice(v, F.lit(1), F.greatest(F.size(v) - (width - 1), F.lit(1))))


def kept_hashes(text: Column) -> Column:
    """The kept hashes with their positions, in order of position; none for a text without words."""
    words = F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(rf"\S{{1,{WORD}}}"), F.lit(0)),
                        lambda w: F.xxhash64(w))

    def marked(grams: Column) -> Column:
        return F.transform(grams, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 24), 24).bitwiseOR(
            F.lit(_POSITIONS) - i))

    def kept(hashes: Column) -> Column:
        grams = _over_neighbours(hashes, GRAM, lambda a, b: F.xxhash64(a, b))
        return F.array_distinct(_over_neighbours(marked(grams), WINDOW, lambda a, b: F.least(a, b)))

    none = F.array().cast("array<bigint>")
    return _with(words, lambda h: F.when(F.size(h) == 0, none).otherwise(kept(h)))


def fingerprint(kept: Column) -> Column:
    """Kept hashes as text: ``hash:position`` pairs joined by commas."""
    return F.array_join(F.transform(kept, lambda m: F.concat(
        F.lower(F.hex(F.shiftrightunsigned(m, 24))), F.lit(":"),
        (F.lit(_POSITIONS) - m.bitwiseAND(F.lit(_POSITIONS))).cast("string"))), ",")


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct kept hashes of two texts that both have; 1 if neither has any."""
    a, b = (F.array_distinct(F.transform(k, lambda m: F.shiftrightunsigned(m, 24))) for k in (one, other))
    both = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - both
    return F.when(either == 0, F.lit(1.0)).otherwise(both / either)
