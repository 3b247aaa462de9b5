"""Toxicity scores after noisy-channel deobfuscation.

Words can be disguised by look-alike signs (``1d10t``), spacing (``i d i o t``) and
repetition (``idiiiot``).  Each disguised word or chain of words becomes a lattice of
the letters its characters may stand for, where a sign that stands for none is either
dropped or ends a word; Viterbi decoding picks the path that is likeliest under
a character trigram model counted over all documents of the corpus.  The restored
text is scored by a sparse logistic regression on words and word beginnings,
fitted on a bounded sample of the documents of each label, so that rare toxic ones are
learned too; scores then follow the labels' true shares.

Defined results: null and empty texts get the score of a text without any known
word; without labels every score is 0; further columns are kept.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bpe import RecentCache
from orderlens.llm.ftrl import Penalties, fit, temperature
from orderlens.llm.language import sampled_by
from orderlens.llm.stored import stored

#: Letters that a sign may stand for, the usual one first.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
LOOKALIKE_COST, DROP_COST, REPEAT_COST = 1.0, 0.5, 0.5
MIXED = regex.compile(r"\p{L}")
SPACED = regex.compile(r"(?<![^\s])(?:[\p{L}0-9@$!][ .\-_*]){3,}[\p{L}0-9@$!](?![^\s.,;:!?])")
#: Every match of SPACED begins like this, and few texts have it at all.
SPACED_START = re.compile(r"(?<!\S)(?:[\w@$!][ .\-_*]){3}")
REPEATED = regex.compile(r"(\p{L})\1\1")
EDGES = ".,;:?\"'()[]{}<>|#*%&/\\-_=~"
BUCKETS = 1 << 18
LETTERS = 28  # other signs, a to z, other letters


def letter_codes(text: str) -> np.ndarray:
    """0 for signs that are no letters, 1 to 26 for a to z, 27 for other letters."""
    signs = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    plain = (signs >= 97) & (signs <= 122)
    return np.where(plain, signs - 96, np.where(signs >= 0xC0, 27, 0)).astype(np.int32)


def trigram_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Counts of all letter trigrams in all texts; one table per task is summed by trigram."""

    def count(batches):
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                codes = letter_codes(f" {text or ''} ")
                total += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=LETTERS**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["gram", "n"])

    parts = docs.select(text_column).mapInArrow(count, "gram bigint, n bigint")
    rows = parts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(LETTERS**3)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape(LETTERS, LETTERS, LETTERS)


class Restorer:
    """Viterbi decoding of disguised words under a character trigram model."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=2, keepdims=True)
        self.cost = (-np.log((counts + 0.01) / (pairs + 0.01 * LETTERS))).tolist()

    def decode(self, run: str) -> list[str]:
        """The likeliest words behind ``run``."""
        # a path is its cost and its letters, each linked to the one before, so a step costs the same at any length
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        settled: list[str] = []
        previous = ""
        for sign in run.lower():
            options = [(LOOKALIKE_COST * (i > 0), c) for i, c in enumerate(LOOKALIKES.get(sign, sign if sign.isalpha() else " "))]
            dropped = REPEAT_COST if sign == previous else DROP_COST if options[0][1] == " " else None
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, letters) in paths.items():
                if dropped is not None and cost + dropped < following.get((a, b), (np.inf,))[0]:
                    following[a, b] = (cost + dropped, letters)
                for own, letter in options:
                    code = 0 if letter == " " else ord(letter) - 96 if "a" <= letter <= "z" else 27
                    total = cost + own + self.cost[a][b][code]
                    if total < following.get((b, code), (np.inf,))[0]:
                        following[b, code] = (total, (letters, letter))
            if len(following) == 1:
                # all that follows continues this path
                [(state, (cost, letters))] = following.items()
                settled += _linked(letters)
                following = {state: (cost, None)}
            paths, previous = following, sign
        best = min(paths, key=lambda state: paths[state][0] + self.cost[state[0]][state[1]][0])
        return "".join(settled + _linked(paths[best][1])).split()


def _linked(letters: tuple | None) -> list[str]:
    found = []
    while letters:
        letters, letter = letters
        found.append(letter)
    return found[::-1]


class RestoredWords:
    """Plain lower-case words behind the tokens between spaces."""

    def __init__(self, restorer: Restorer):
        self.restorer = restorer
        self.known = RecentCache(self.restore)

    def restore(self, token: str) -> list[str]:
        word = token.strip(EDGES)
        disguised = REPEATED.search(word) if word.isalpha() else len(word) >= 3 and MIXED.search(word)
        # a closing exclamation mark is more often one than a letter
        return self.restorer.decode(word.rstrip("!")) if disguised else [word] if word.isalpha() else []

    def spaced(self, text: str) -> list[str]:
        """Words whose letters are set apart by single signs."""
        if not SPACED_START.search(text):
            return []
        return [word for m in SPACED.finditer(text) for word in self.restorer.decode(m[0])]

    def of(self, text: str) -> set[str]:
        """The distinct words of ``text``."""
        text = text.lower()
        return {*chain.from_iterable(map(self.known.__getitem__, set(text.split()))), *self.spaced(text)}


def word_features(word: str) -> tuple[int, ...]:
    """Buckets of a word and of its beginnings, which inflected forms share."""
    return tuple(crc32(f.encode()) % BUCKETS for f in {word, f"{word[:4]}+", f"{word[:5]}+"})


@dataclass(frozen=True)
class ToxicityModel:
    counts: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    bias: float
    temperature: float

    @cached_property
    def restored(self) -> RestoredWords:
        return RestoredWords(Restorer(self.counts))

    @cached_property
    def by_feature(self) -> dict[int, float]:
        return dict(zip(self.features.tolist(), self.weights.tolist(), strict=True))

    def weighted(self, word: str) -> tuple[int, ...]:
        """The features of ``word`` that have a weight."""
        return tuple(f for f in word_features(word) if f in self.by_feature)

    @cached_property
    def telling(self) -> RecentCache:
        """Features with a weight, by token between spaces."""
        return RecentCache(lambda token: tuple(f for word in self.restored.restore(token) for f in self.weighted(word)))

    def score(self, text: str | None) -> float:
        if not len(self.features):
            return 0.0
        text = (text or "").lower()
        words = chain(map(self.telling.__getitem__, set(text.split())), map(self.weighted, self.restored.spaced(text)))
        found = set(chain.from_iterable(words))
        total = self.bias + sum(map(self.by_feature.__getitem__, found))
        return float(1 / (1 + np.exp(np.clip(-total / self.temperature, -50, 50))))


def fit_toxicity_model(
    docs: DataFrame, labelled: DataFrame, per_label: int = 5000, penalties: Penalties = Penalties(rate=0.3, l1=1.0, passes=3)
) -> ToxicityModel:
    """Count letters over all ``docs``; learn weights from those ``labelled`` (doc_id, toxic), about ``per_label`` of each label.

    Labels are chosen before they meet the texts, so texts are not shuffled.
    """
    counts = trigram_counts(docs)
    restored = RestoredWords(Restorer(counts))

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        found = [{f for w in restored.of(t or "") for f in word_features(w)} for t in texts.to_pylist()]
        return pa.array([sorted(f) for f in found], pa.list_(pa.int32()))

    known = labelled.where(F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    chosen = stored(sampled_by(known, "toxic", per_label, counted=docs.select("doc_id").join(known, "doc_id")))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    rows = texts.select("doc_id", "toxic", "one_in", features(F.col("text")).alias("f")).toArrow().sort_by("doc_id")
    labels, one_in = rows["toxic"].to_numpy(), rows["one_in"].to_numpy()
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(counts, np.zeros(0, int), np.zeros(0), 0.0, 1.0)
    # the last bucket is in every example and becomes the bias
    examples = [np.append(f.values.to_numpy(), BUCKETS) for f in rows["f"].combine_chunks()]
    examples = [(f, np.ones(len(f))) for f in examples]
    kept_back = np.arange(len(labels)) % 5 == 0 if len(labels) >= 500 else np.zeros(len(labels), bool)
    train, check = np.flatnonzero(~kept_back), np.flatnonzero(kept_back)
    both = fit([examples[i] for i in train], labels[train], 2, BUCKETS + 1, penalties)
    weights = both[:, 1] - both[:, 0]
    scale = 1.0
    if len(check):
        totals = np.array([weights[examples[i][0]].sum() for i in check])
        scale = temperature(np.stack([np.zeros(len(check)), totals], axis=1), labels[check])
    # the sample holds more of the rarer label than the corpus does
    bias = weights[BUCKETS] + scale * np.log(one_in[labels == 1][0] / one_in[labels == 0][0])
    kept = np.flatnonzero(weights[:BUCKETS])
    return ToxicityModel(counts, kept, weights[kept], float(bias), scale)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1, higher for likelier toxic ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
