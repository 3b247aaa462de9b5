"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The model is fitted on a bounded sample of each language's labelled documents, so
that rare languages are learned in tables of every size.  Their n-gram
counts are made on the executors; only these hashed counts reach the driver,
where the weights are learned and the scores calibrated on held-back examples.
Every document is then classified from its whole text.

Defined results: a text that is null or has no letter is ``und`` with score 0;
with no labelled document at all, every text is ``und``; further columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.ftrl import Penalties, fit, softmax, temperature

UNDETERMINED = "und"
BUCKETS = 1 << 15
LETTER = regex.compile(r"\p{L}")
_BLOCK = 1 << 20


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's lower-case character bigrams and trigrams by bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), _BLOCK):
        # blocks overlap by two characters, and their bigrams by one
        block = (" " * (at == 0) + text[max(0, at - 2) : at + _BLOCK]).lower() + " " * (at + _BLOCK >= len(text))
        signs = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), "<u4")
        pairs = signs[:-1] * np.uint32(0x9E3779B1) + signs[1:]
        triples = pairs[:-1] * np.uint32(0x85EBCA6B) + signs[2:]
        for hashed in (pairs[at > 0 :], triples):
            counts += np.bincount((hashed * np.uint32(0xC2B2AE35)) >> np.uint32(17), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def features(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _tf_idf(np.flatnonzero(counts), counts[counts > 0], self.idf)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0
        features, values = self.features(ngram_counts(text))
        chances = softmax(values @ self.weights[features] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = (1 + np.log(counts)) * idf[features]
    return features, values / (np.linalg.norm(values) or 1)


def sampled_by(docs: DataFrame, label: str, size: int, counted: DataFrame | None = None) -> DataFrame:
    """About ``size`` rows of each label chosen by a hash of the id, all rows of a label that has no more.

    ``one_in`` tells how many rows each chosen one stands for.  Where the chosen rows are
    joined to others later, ``counted`` has the rows of the whole join.
    """
    shares = (docs if counted is None else counted).groupBy(label).agg(F.greatest(F.floor(F.count(F.lit(1)) / size), F.lit(1)).alias("one_in"))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.col("one_in")) == 0
    return docs.join(F.broadcast(shares), label).where(chosen)


def fit_language_model(labelled: DataFrame, per_language: int = 1000, penalties: Penalties = Penalties()) -> LanguageModel:
    """Learn from rows (doc_id, text, lang) with a language; about ``per_language`` of each are used."""

    @F.arrow_udf("struct<features:array<int>,counts:array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        found = [ngram_counts(t or "") for t in texts.to_pylist()]
        features = [np.flatnonzero(c).astype(np.int32) for c in found]
        return pa.StructArray.from_arrays(
            [pa.array(features, pa.list_(pa.int32())), pa.array([c[f].astype(np.int32) for c, f in zip(found, features, strict=True)], pa.list_(pa.int32()))],
            ["features", "counts"],
        )

    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = sampled_by(known, "lang", per_language).select("doc_id", "lang", counted(F.col("text")).alias("c")).toArrow().sort_by("doc_id")
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)
    labels = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    structs = rows["c"].combine_chunks()
    lists = [[x.values.to_numpy() for x in structs.field(name)] for name in ("features", "counts")]
    held = np.bincount(np.concatenate(lists[0]), minlength=BUCKETS)
    idf = np.log((1 + len(labels)) / (1 + held)) + 1
    examples = [_tf_idf(f, c, idf) for f, c in zip(*lists, strict=True)]
    kept_back = np.zeros(len(labels), bool)
    if len(labels) >= 50:
        # every fifth of each language, so that one with few examples is still learned
        for language in range(len(languages)):
            kept_back[np.flatnonzero(labels == language)[4::5]] = True
    train = np.flatnonzero(~kept_back)
    weights = fit([examples[i] for i in train], labels[train], len(languages), BUCKETS, penalties)
    check = np.flatnonzero(kept_back)
    scores = np.array([examples[i][1] @ weights[examples[i][0]] for i in check])
    return LanguageModel(languages, idf, weights.astype(np.float32), temperature(scores, labels[check]) if len(check) else 1.0)


def language_of(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score) of each whole text."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"]
        )

    return predict(text)
