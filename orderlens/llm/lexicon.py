"""BPE encoding and decoding with a minimal acyclic transducer as lexicon.

The corpus's most frequent words are compiled, with their token ids as output,
into the smallest acyclic automaton that accepts them: words share prefixes and
suffixes.  Every transition carries the number of words before it, so a walk
ends at the word's number, which points to its ids.  The automaton is a few flat
arrays in one file that Spark hands to each executor, where all Python processes
map the same pages.  Words outside the lexicon are merged exactly, so results
never depend on which words were frequent.

Defined results: a null text counts as empty and has no ids; special strings
inside a text become their special ids; further columns are kept, but one named
``ids`` gives way to the result.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize
from orderlens.llm.bpe import ByteVocabulary, byte_vocabulary, merge_words, pretokens

#: Words whose ids a process remembers; beyond that it keeps those of the texts at hand.
KNOWN_WORDS = 400_000


class Transducer:
    """Minimal acyclic automaton from words to id sequences, stored as flat arrays."""

    PARTS = ("edges", "targets", "skipped", "final", "starts", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.edges, self.targets, self.skipped, self.final, self.starts, self.ids = (arrays[p] for p in self.PARTS)

    @classmethod
    def compile(cls, entries: dict[bytes, list[int]]) -> Transducer:
        """Build from word to ids; states with equal futures become one as soon as no later word can change them."""
        known: dict[tuple, int] = {}
        states: list[tuple] = []
        sizes: list[int] = []

        def frozen(node: list) -> int:
            signature = (node[0], tuple(node[1]))
            if signature not in known:
                known[signature] = len(states)
                states.append(signature)
                sizes.append(node[0] + sum(sizes[t] for _, t in node[1]))
            return known[signature]

        words = sorted(entries)
        path: list[list] = [[0, []]]
        previous = b""
        for word in [*words, None]:
            shared = len(os.path.commonprefix([previous, word])) if word is not None else 0
            while len(path) - 1 > shared:
                child = path.pop()
                path[-1][1].append((previous[len(path) - 1], frozen(child)))
            if word is not None:
                path.extend([0, []] for _ in word[shared:])
                path[-1][0] = 1
                previous = word
        root = frozen(path[0])
        # the root is moved to place 0, where every walk begins
        place = {root: 0} | {s: i for i, s in enumerate((s for s in range(len(states)) if s != root), 1)}
        rows = []
        for state, (final, edges) in enumerate(states):
            skipped = final
            for byte, target in edges:
                rows.append((place[state] << 8 | byte, place[target], skipped))
                skipped += sizes[target]
        edges, targets, skipped = np.array(sorted(rows), np.int64).reshape(-1, 3).T
        final = np.zeros(len(states), np.int8)
        for state, (accepts, _) in enumerate(states):
            final[place[state]] = accepts
        starts = np.cumsum([0, *(len(entries[w]) for w in words)])
        ids = np.array([i for w in words for i in entries[w]], "<u4")
        # every key of a walk fits the type of the edges, also one that is no edge
        edges = edges.astype(np.min_scalar_type(len(states) << 8))
        targets, skipped, starts = (n.astype(np.min_scalar_type(n.max(initial=0))) for n in (targets, skipped, starts))
        return cls(dict(zip(cls.PARTS, (edges, targets, skipped, final, starts, ids), strict=True)))

    def save(self, folder: str) -> None:
        for part in self.PARTS:
            np.save(os.path.join(folder, f"{part}.npy"), np.ascontiguousarray(getattr(self, part)))

    @classmethod
    def load(cls, folder: str) -> Transducer:
        return cls({part: np.load(os.path.join(folder, f"{part}.npy"), mmap_mode="r") for part in cls.PARTS})

    def lookup(self, words: list[bytes]) -> list[np.ndarray | None]:
        """Ids of each word, None for words outside the lexicon; all words walk in step."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        begins = np.cumsum(lengths) - lengths
        state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        active = np.flatnonzero(lengths)
        step = 0
        while len(active) and len(self.edges):
            # with another type, every search would convert all edges
            key = (state[active] << 8 | text[begins[active] + step]).astype(self.edges.dtype)
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[edge] == key
            state[active[~known]] = -1
            active, edge = active[known], edge[known]
            state[active] = self.targets[edge]
            number[active] += self.skipped[edge]
            step += 1
            active = active[lengths[active] > step]
        if not len(self.edges):
            return [None] * len(words)
        accepted = (state >= 0) & (self.final[np.maximum(state, 0)] == 1)
        return [self.ids[self.starts[n] : self.starts[n + 1]] if ok else None for n, ok in zip(number, accepted, strict=True)]


def frequent_words(docs: DataFrame, size: int, text_column: str = "text") -> list[str]:
    """The words found most often in all texts: all above the lowest frequency that leaves no more than ``size``."""
    words = docs.select(F.explode(F.split(text_column, r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    # 16 steps for each doubling of the frequency: at most a thousand rows for any corpus
    step = F.floor(16 * F.log2("n"))
    steps = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect()
    fitting = [row.step for row, total in zip(steps, accumulate(row.words for row in steps), strict=True) if total <= size]
    return [r.word for r in counts.where(step >= fitting[-1]).select("word").collect()] if fitting else []


def share_lexicon(docs: DataFrame, vocabulary_path: str, size: int) -> str:
    """Compile the lexicon of ``docs`` and hand it to the executors; returns its file name."""
    vocabulary = byte_vocabulary(vocabulary_path)
    entries = {w: vocabulary.encode_word(w) for w in (f" {word}".encode() for word in frequent_words(docs, size))}
    name = f"lexicon-{uuid.uuid4().hex}"
    # executors fetch the file from the driver when they first need it, also those started later
    scratch = tempfile.mkdtemp(prefix="lexicon-")
    atexit.register(shutil.rmtree, scratch, ignore_errors=True)
    parts = os.path.join(scratch, "parts")
    os.mkdir(parts)
    Transducer.compile(entries).save(parts)
    packed = shutil.make_archive(os.path.join(scratch, name), "zip", parts)
    docs.sparkSession.sparkContext.addArchive(f"{packed}#{name}")
    return name


class Encoder:
    """Texts to ids: lexicon first, exact merging for the rest."""

    def __init__(self, vocabulary: ByteVocabulary, lexicon: Transducer):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        special = {s: np.array([i], "<u4").tobytes() for s, i in vocabulary.special.items()}
        self.special = special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Find the ids of new words: all walk through the lexicon in step, and the rest are merged."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {w: self.known[w] for w in words & self.known.keys()}
        new = list(words - self.known.keys())
        encoded = [w.encode() for w in new]
        ids = [None if i is None else i.tobytes() for i in self.lexicon.lookup(encoded)]
        unseen = [k for k, i in enumerate(ids) if i is None]
        for k, merged in zip(unseen, merge_words([encoded[k] for k in unseen], self.vocabulary), strict=True):
            ids[k] = merged
        self.known.update(zip(new, ids, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        parts = []
        for text in texts:
            own = self.cut.split(text) if self.cut and any(s in text for s in self.special) else [text]
            parts.append([w for part in own for w in ([part] if part in self.special else pretokens(part))] if len(own) > 1 else pretokens(text))
        self.learn(set(chain.from_iterable(parts)) - self.special.keys())
        self.known.update(self.special)
        return [b"".join(map(self.known.__getitem__, own)) for own in parts]


def in_portions(texts: pa.Array, encode: Callable[[list[str]], list[bytes]], characters: int = 2_000_000) -> list[bytes]:
    """``encode`` over texts of about so many characters at a time, which bounds the memory for their pieces."""
    out, portion, held = [], [], 0
    for text in texts:
        portion.append(text.as_py() or "")
        held += len(portion[-1])
        if held >= characters:
            out += encode(portion)
            portion, held = [], 0
    return out + encode(portion)


@lru_cache(maxsize=2)
def _encoder(vocabulary_path: str, lexicon: str) -> Encoder:
    return Encoder(byte_vocabulary(vocabulary_path), Transducer.load(SparkFiles.get(lexicon)))


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Little-endian 32-bit ids as an Arrow list of integers per text."""
    offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode_texts(docs: DataFrame, vocabulary_path: str, lexicon_words: int = 200_000) -> DataFrame:
    """``docs`` with ``ids array<int>``, the token ids of each whole text."""
    lexicon = share_lexicon(docs, vocabulary_path, lexicon_words)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(in_portions(texts, _encoder(vocabulary_path, lexicon).encode))

    return docs.withColumn("ids", encode(F.col("text")))


def decode_ids(ids: Column, vocabulary_path: str) -> Column:
    """The text of each id list; bytes that are no valid UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        token = byte_vocabulary(vocabulary_path).tokens.__getitem__
        texts = (b"".join(map(token, ids.values.to_numpy().tolist())).decode("utf-8", "replace") for ids in lists)
        return pa.array(texts, pa.string())

    return decode(ids)
