"""A minimal perfect hash index: every key gets its own slot, with a stored fingerprint.

Keys are hashed into small groups. Groups are placed largest first, each with the
first displacement that sends all its keys to free slots; groups of one key name
their slot outright. A lookup hashes the key once and reads one slot. A key that
was never indexed is told apart by its fingerprint, wrongly once in 2**32 lookups.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Average number of keys that share one displacement.
GROUP = 2
#: Displacements tried for a group before all keys are hashed anew.
TRIES = 1 << 16
#: A prime above every number of keys; stepping modulo a prime reaches every slot.
PRIME = (1 << 31) - 1


def _hashed(keys: list[bytes], seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two 31-bit positions and a 32-bit fingerprint of each key."""
    raw = b"".join(xxhash.xxh3_128_digest(k, seed) for k in keys)
    words = np.frombuffer(raw, dtype="<u4").reshape(-1, 4).astype(np.int64)
    return words[:, 0] >> 1, (words[:, 1] >> 1) | 1, words[:, 2]


class KeyIndex:
    """Slots of distinct keys; ``values[slot]`` is the number given with the key."""

    def __init__(self, seed: int, shifts: np.ndarray, prints: np.ndarray, values: np.ndarray):
        self.seed, self.shifts, self.prints, self.values = seed, shifts, prints, values

    @classmethod
    def build(cls, keys: list[bytes], values: list[int]) -> KeyIndex:
        """Index distinct keys; with none, every lookup misses."""
        seed = 0
        while (made := cls._try(keys, values, seed)) is None:
            seed += 1
        return made

    @classmethod
    def _try(cls, keys: list[bytes], values: list[int], seed: int) -> KeyIndex | None:
        n = len(keys)
        if not n:
            return cls(seed, np.zeros(1, "<i8"), np.zeros(0, "<u4"), np.zeros(0, "<i8"))
        first, step, prints = _hashed(keys, seed)
        groups = max(1, n // GROUP)
        group = first % groups
        shifts, slots, taken = np.zeros(groups, "<i8"), np.zeros(n, np.int64), bytearray(n)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(groups + 1))
        sizes = np.diff(bounds)
        by_size = np.argsort(-sizes, kind="stable")
        starts, steps = first.tolist(), step.tolist()
        for g in by_size[: int((sizes > 1).sum())].tolist():
            members = order[bounds[g]:bounds[g + 1]].tolist()
            for shift in range(TRIES):
                placed = {(starts[i] + shift * steps[i]) % PRIME % n for i in members}
                if len(placed) == len(members) and not any(taken[s] for s in placed):
                    break
            else:
                return None
            shifts[g] = shift
            for i in members:
                slots[i] = (starts[i] + shift * steps[i]) % PRIME % n
                taken[slots[i]] = 1
        free = iter(np.flatnonzero(np.frombuffer(taken, np.uint8) == 0).tolist())
        for g in by_size[int((sizes > 1).sum()):int((sizes > 0).sum())].tolist():
            slots[order[bounds[g]]] = slot = next(free)
            shifts[g] = -1 - slot
        own_prints, own_values = np.zeros(n, "<u4"), np.zeros(n, "<i8")
        own_prints[slots], own_values[slots] = prints, values
        return cls(seed, shifts, own_prints, own_values)

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The number stored with each key, -1 for a key that is not indexed."""
        n = len(self.values)
        if not n or not keys:
            return np.full(len(keys), -1, np.int64)
        first, step, prints = _hashed(keys, self.seed)
        shift = self.shifts[first % len(self.shifts)]
        slot = np.where(shift < 0, -1 - shift, (first + np.maximum(shift, 0) * step) % PRIME % n)
        return np.where(self.prints[slot] == prints, self.values[slot], -1)

    def to_bytes(self) -> bytes:
        head = np.array([self.seed, len(self.shifts), len(self.values)], "<i8")
        return b"".join(x.tobytes() for x in (head, self.shifts, self.values, self.prints))

    @classmethod
    def from_bytes(cls, raw: bytes) -> KeyIndex:
        seed, groups, n = np.frombuffer(raw, "<i8", 3).tolist()
        shifts = np.frombuffer(raw, "<i8", groups, 24)
        values = np.frombuffer(raw, "<i8", n, 24 + 8 * groups)
        return cls(seed, shifts, np.frombuffer(raw, "<u4", n, 24 + 8 * (groups + n)), values)
