"""Suffix arrays by two-stage sorting, and repeated strings from common prefixes.

A suffix is either smaller than its successor (the suffix one byte later) or
larger. Only the smaller ones are compared directly. The larger ones follow from a
scan of the buckets in order: when a suffix is reached, the one that starts a byte
earlier takes the next free place in the bucket of its first byte.
"""

from __future__ import annotations

import numpy as np


def smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before its successor; the last one does not."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[change] < text[change + 1], False)
    return rises[np.searchsorted(change, np.arange(n))]


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes."""
    text = np.frombuffer(data, np.uint8)
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    smaller = smaller_than_successor(text)
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: data[i:i + depth]), np.int64)
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))

    def before(sorted_suffixes: np.ndarray) -> np.ndarray:
        earlier = sorted_suffixes[sorted_suffixes > 0] - 1
        return earlier[~smaller[earlier]]

    order = []
    for byte in range(256):
        bucket = induced[byte]
        reached = 0
        while reached < len(bucket):  # a run of one byte induces its own bucket
            earlier = before(bucket[reached])
            same = earlier[text[earlier] == byte]
            if len(same):
                bucket.append(same)
            reached += 1
        bucket.append(direct[bounds[byte]:bounds[byte + 1]])
        done = np.concatenate(bucket)
        order.append(done)
        earlier = before(done)
        earlier = earlier[text[earlier] > byte]
        first = text[earlier]
        earlier, first = earlier[by := np.argsort(first, kind="stable")], first[by]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part in np.split(earlier, cuts) if len(earlier) else ():
            induced[text[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(data: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """Common prefix of each suffix in ``order`` with the one before it, counted up to ``depth``."""
    lengths = np.zeros(len(order), np.int64)
    if len(order) < 2:
        return lengths
    eights = np.ndarray(len(data) + depth, "<u8", data + bytes(depth + 8), strides=(1,))
    pairs, one, other = np.arange(1, len(order)), order[:-1], order[1:]
    for place in range(0, depth, 8):
        differing = eights[one + place] ^ eights[other + place]
        lengths[pairs] += np.bitwise_count((differing - np.uint64(1)) & ~differing) // 8
        alike = differing == 0
        pairs, one, other = pairs[alike], one[alike], other[alike]
        if not len(pairs):
            break
    room = len(data) - np.maximum(order[1:], order[:-1])
    lengths[1:] = np.minimum(lengths[1:], np.minimum(room, depth))
    return lengths


def repeated_starts(data: bytes, length: int) -> np.ndarray:
    """Ascending starts of all strings of ``length`` bytes that occur more than once."""
    order = suffix_array(data, length)
    alike = common_prefixes(data, order, length) >= length
    repeated = alike.copy()
    repeated[:-1] |= alike[1:]
    return np.sort(order[repeated])
