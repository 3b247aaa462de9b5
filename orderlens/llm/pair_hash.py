"""A minimal perfect hash of whole numbers: n known keys get the places 0 to n - 1."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Well spread 64-bit numbers, others on each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PairHash:
    """On each level, keys that fall alone on a bit are placed there; the others go to the next level.

    ``bits`` holds all levels in words of 64 bits and ``before`` the number of set bits
    before each word, so a key's place is the number of set bits before its own: about
    four bits a key.  The keys themselves are kept by place; a number that is no key
    is told by comparing.
    """

    PARTS = ("starts", "bits", "before", "keys")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.starts, self.bits, self.before, self.keys = (arrays[p] for p in self.PARTS)

    @property
    def arrays(self) -> dict[str, np.ndarray]:
        return {p: getattr(self, p) for p in self.PARTS}

    @classmethod
    def build(cls, keys: np.ndarray) -> PairHash:
        """From distinct keys."""
        left, levels = keys.astype(np.int64), []
        while len(left):
            # an even number of free bits for each key leaves few levels
            words = -(-2 * len(left) // 64)
            slot = _mixed(left, len(levels)) % np.uint64(words * 64)
            alone = np.bincount(slot.astype(np.int64), minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[slot.astype(np.int64)]]
        starts = np.cumsum([0, *map(len, levels)])
        bits = np.concatenate([*levels, np.zeros(1, np.uint64)])
        set_bits = np.bitwise_count(bits).astype(np.int64)
        found = cls({"starts": starts, "bits": bits, "before": np.cumsum(set_bits) - set_bits, "keys": np.zeros(len(keys), np.int64)})
        found.keys[found.places(keys)] = keys
        return found

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key; of other numbers, any place or -1."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.starts[:-1], self.starts[1:], strict=True)):
            slot = _mixed(keys[left], level) % np.uint64((end - start) * 64)
            word, bit = start + (slot >> np.uint64(6)).astype(np.int64), slot & np.uint64(63)
            held = self.bits[word]
            own = held >> bit & _ONE != 0
            out[left[own]] = self.before[word[own]] + np.bitwise_count(held[own] & ((_ONE << bit[own]) - _ONE))
            left = left[~own]
            if not len(left):
                break
        return out

    def verified(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, -1 for numbers that are no key."""
        places = self.places(keys)
        if not len(self.keys):
            return places
        return np.where((places >= 0) & (self.keys[places] == keys), places, -1)
