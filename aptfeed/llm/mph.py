"""A minimal perfect hash over integer keys, with fingerprints, in NumPy.

Keys that meet no other key in a level's bit table are settled there; the
others go on to the next, smaller level. A key's slot is the number of set bits
before its own, so ``n`` keys take the slots ``0 .. n-1``. A lookup reads about
one bit per level and one fingerprint.
"""

from __future__ import annotations

import io

import numpy as np

_LOAD = 2  # bits in a level for each key that reaches it
_FINGERPRINT_SEED = 0x5D


def mix64(x: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        z = x.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


class PerfectHash:
    """Slots for a fixed set of distinct 64-bit keys."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray):
        self.sizes, self.fingerprints = sizes, fingerprints
        self._bits = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
        self._packed = bits
        self._rank = np.concatenate(([0], np.cumsum(self._bits)))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct int64 values, in any order."""
        sizes, tables, left = [], [], keys
        while len(left):
            size = max(8, _LOAD * len(left))
            at = (mix64(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            tables.append(alone)
            left = left[~alone[at]]
        bits = np.packbits(np.concatenate(tables)) if tables else np.zeros(0, np.uint8)
        made = cls(np.array(sizes, np.int64), bits, np.zeros(len(keys), np.uint32))
        made.fingerprints[made._place(keys)] = _fingerprint(keys)
        return made

    def _place(self, keys: np.ndarray) -> np.ndarray:
        slot, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + (mix64(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self._bits[at]
            slot[open_[hit]] = self._rank[at[hit]]
            open_, base = open_[~hit], base + size
        return slot

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 where the key isn't stored."""
        slot = self._place(keys)
        known = slot >= 0
        known[known] = self.fingerprints[slot[known]] == _fingerprint(keys[known])
        return np.where(known, slot, -1)

    def to_bytes(self, **more: np.ndarray) -> bytes:
        """The hash and further arrays as one uncompressed NumPy archive."""
        out = io.BytesIO()
        np.savez(out, sizes=self.sizes, bits=self._packed, fingerprints=self.fingerprints, **more)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[PerfectHash, dict[str, np.ndarray]]:
        with np.load(io.BytesIO(data), allow_pickle=False) as z:
            arrays = {k: z[k] for k in z.files}
        return cls(arrays.pop("sizes"), arrays.pop("bits"), arrays.pop("fingerprints")), arrays


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys, _FINGERPRINT_SEED) >> np.uint64(32)).astype(np.uint32)
