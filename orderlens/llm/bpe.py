"""Byte-pair merging and the byte-level vocabulary, shared by the token operators."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable
from functools import cached_property, lru_cache

import numpy as np
import regex

#: Pre-tokens of byte-level vocabularies: contractions, words, numbers, other signs, white space.
PRETOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?![^\p{White_Space}])|\p{White_Space}+"
)


#: For the signs of most Latin texts the standard library finds the same pre-tokens in half the time.
_LATIN = re.compile("[\t\n\r -~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f\u00a1\u00ab\u00bb\u00bf\u2013\u2014\u2018-\u201e\u2026]*")
_LATIN_PRETOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?[0-9]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")

#: A pair's value holds its rank above these bits and the merged symbol in them.
SYMBOL_BITS = 20
NO_MERGE = 1 << 62
#: Up to so many symbols, looking for the lowest value directly is faster than a queue.
SHORT = 24

Pairs = dict[tuple[int, int], int]


def _merge_short(symbols: list[int], pairs: Pairs) -> list[int]:
    get = pairs.get
    values = [get(pair, NO_MERGE) for pair in zip(symbols, symbols[1:], strict=False)]
    while values and (best := min(values)) != NO_MERGE:
        i = values.index(best)
        symbols[i] = best & ((1 << SYMBOL_BITS) - 1)
        del symbols[i + 1], values[i]
        if i:
            values[i - 1] = get((symbols[i - 1], symbols[i]), NO_MERGE)
        if i < len(values):
            values[i] = get((symbols[i], symbols[i + 1]), NO_MERGE)
    return symbols


def merge(symbols: list[int], pairs: Pairs) -> list[int]:
    """``symbols`` after all merges, lowest value first and leftmost among equals, in O(n log n)."""
    n = len(symbols)
    if n <= SHORT:
        return _merge_short(symbols, pairs)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(pairs[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:], strict=False)) if p in pairs]
    heapq.heapify(queue)
    while queue:
        value, i, left, right = heapq.heappop(queue)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue
        symbols[i], symbols[j] = value & ((1 << SYMBOL_BITS) - 1), None
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n and (symbols[a], symbols[b]) in pairs:
                heapq.heappush(queue, (pairs[symbols[a], symbols[b]], a, symbols[a], symbols[b]))
    return [s for s in symbols if s is not None]


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabulary files."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteVocabulary:
    """Tokens as bytes, merge ranks and special strings of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        to_byte = printable_bytes()
        vocabulary = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in vocabulary.items():
            self.tokens[i] = token.encode() if token in self.special else bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = [0] * 256
        for c, b in to_byte.items():
            self.byte_ids[b] = vocabulary[c]
        self.pairs = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.pairs[vocabulary[a], vocabulary[b]] = rank << SYMBOL_BITS | vocabulary[a + b]

    @cached_property
    def pair_arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """The pairs as sorted numbers, and their values."""
        keys = np.array([a << SYMBOL_BITS | b for a, b in self.pairs], np.int64)
        order = np.argsort(keys)
        return keys[order], np.fromiter(self.pairs.values(), np.int64, len(keys))[order]

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one pre-token by exact merging."""
        return merge([self.byte_ids[b] for b in word], self.pairs)


@lru_cache(maxsize=2)
def byte_vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


def pretokens(text: str) -> list[str]:
    """The pieces that merging works on, one by one."""
    return _LATIN_PRETOKEN.findall(text) if _LATIN.fullmatch(text) else PRETOKEN.findall(text)


class RecentCache(dict):
    """Values found once for each short text; of the others, those not asked for lately are forgotten.

    At most twice ``size`` values are kept: the texts asked for since the last change
    of generation, and those of the generation before.
    """

    def __init__(self, find: Callable[[str], object], size: int = 300_000, longest: int = 32):
        super().__init__()
        self.find, self.size, self.longest = find, size, longest
        self.before: dict[str, object] = {}

    def __missing__(self, text: str) -> object:
        value = self.before.get(text)
        if value is None:
            value = self.find(text)
        if len(text) <= self.longest:
            if len(self) >= self.size:
                self.before = dict(self)
                self.clear()
            self[text] = value
        return value


def merge_words(words: list[bytes], vocabulary: ByteVocabulary) -> list[bytes]:
    """Ids of each pre-token, as little-endian 32-bit numbers; all short words merge in step."""
    out = [b""] * len(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    keys, values = vocabulary.pair_arrays
    for shortest, width in ((0, 6), (6, 10), (10, 16), (16, SHORT)):
        chosen = np.flatnonzero((lengths > shortest) & (lengths <= width))
        if not len(chosen):
            continue
        columns = np.arange(width)
        filled = columns < lengths[chosen, None]
        symbols = np.full((len(chosen), width + 1), -1, np.int64)
        symbols[:, :width][filled] = np.asarray(vocabulary.byte_ids)[np.frombuffer(b"".join(words[i] for i in chosen), np.uint8)]

        def value(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            key = left << SYMBOL_BITS | right
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            return np.where((keys[at] == key) & (right >= 0), values[at], NO_MERGE)

        ranks = value(symbols[:, :-1], symbols[:, 1:])
        active = np.arange(len(chosen))
        while True:
            place = ranks[active].argmin(axis=1)
            best = ranks[active, place]
            active, place, best = (x[best != NO_MERGE] for x in (active, place, best))
            if not len(active):
                break
            # everything after the merged pair moves one place to the left
            source = np.minimum(columns + (columns > place[:, None]), width)
            own, moved = symbols[active], ranks[active]
            own[:, :width] = np.take_along_axis(own, source, axis=1)
            moved = np.take_along_axis(np.pad(moved, ((0, 0), (0, 1)), constant_values=NO_MERGE), source, axis=1)
            rows = np.arange(len(active))
            own[rows, place] = best & ((1 << SYMBOL_BITS) - 1)
            moved[rows, place] = value(own[rows, place], own[rows, place + 1])
            later = rows[place > 0]
            moved[later, place[later] - 1] = value(own[later, place[later] - 1], own[later, place[later]])
            symbols[active], ranks[active] = own, moved
        ends = np.cumsum((symbols >= 0).sum(axis=1)) * 4
        ids = symbols[symbols >= 0].astype("<u4").tobytes()
        for i, start, end in zip(chosen.tolist(), [0, *ends.tolist()], ends.tolist(), strict=False):
            out[i] = ids[start:end]
    for i in np.flatnonzero(lengths > SHORT):
        out[i] = np.array(vocabulary.encode_word(words[i]), "<u4").tobytes()
    return out
