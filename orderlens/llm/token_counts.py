"""Token counts of every prefix of a text, by prefix dynamic programming.

The last token of a prefix's encoding is the one token that ends there and fits
the encoding of what stands before it: two neighbouring tokens fit if encoding
their joint text gives the same two tokens.  So the table of a text grows from
left to right, one entry per character, and no prefix is encoded again.  Since
no token reaches over the beginning of a word, tables are kept per word and a
text's table is put together from them.

With the stored table, "how many tokens has this prefix" and "how much text fits
this budget" are lookups.

Defined results: a null text counts as empty and has no tokens; special strings
inside a text are ordinary text; characters outside the vocabulary count one
token per byte.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bpe import SYMBOL_BITS, RecentCache, merge

SPACE_SIGN = "▁"
WORD = regex.compile(f"{SPACE_SIGN}*[^{SPACE_SIGN}]+|{SPACE_SIGN}+")


#: Stands for a character that is no piece, and for the beginning of a word.
OUTSIDE = -1


class Known(dict):
    """Answers found once for each key, for keys as few as the vocabulary's tokens."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, key):
        found = self[key] = self.find(key)
        return found


class PrefixCounter:
    """Prefix tables for a SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {
            model.id_to_piece(i): model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        self.ids: dict[str, int] = {}
        for piece in pieces:
            for symbol in (piece, *piece):
                self.ids.setdefault(symbol, len(self.ids))
        order = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        self.pairs = {
            (self.ids[piece[:i]], self.ids[piece[i:]]): order[score] << SYMBOL_BITS | self.ids[piece]
            for piece, score in pieces.items()
            for i in range(1, len(piece))
            if piece[:i] in self.ids and piece[i:] in self.ids
        }
        self.pieces, self.longest = pieces, max(map(len, pieces))
        self.symbols = {i: s for s, i in self.ids.items()}
        # two characters that no piece holds side by side always belong to different tokens
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        self.totals = RecentCache(self.total, size=400_000)
        self.alone, self.fits = Known(lambda token: self._encodes_to(token)), RecentCache(lambda pair: self._encodes_to(*pair))

    def _encodes_to(self, *tokens: int) -> bool:
        """Whether the tokens' joint text is encoded as these tokens."""
        text = "".join(self.symbols[t] for t in tokens)
        if any(len(s) == 1 and s not in self.pieces for s in (self.symbols[t] for t in tokens)):
            return False
        return merge([self.ids[c] for c in text], self.pairs) == list(tokens)

    def table(self, word: str) -> list[int]:
        """Tokens of each prefix of ``word``, from the empty one on."""
        counts, last = [0], [OUTSIDE]
        ids, fits = self.ids, self.fits
        for end in range(1, len(word) + 1):
            # exactly one token can end here, and short ones are the most common
            for begin in range(end - 1, max(-1, end - 1 - self.longest), -1):
                token = ids.get(word[begin:end])
                if token is None:
                    continue
                before = last[begin]
                # the first token, and one after a character outside the vocabulary, have nothing to merge with
                fitting = self.alone[token] if before == OUTSIDE else fits[before, token]
                if fitting:
                    counts.append(counts[begin] + 1)
                    last.append(token)
                    break
            else:
                counts.append(counts[-1] + len(word[end - 1].encode("utf-8", "replace")))
                last.append(OUTSIDE)
        return counts

    def total(self, word: str) -> int:
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined), len(word)]
        if len(cuts) > 2:
            return sum(self.totals[word[a:b]] for a, b in pairwise(cuts))
        return self.table(word)[-1]

    def words(self, text: str) -> list[str]:
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE_SIGN in text:
            return WORD.findall(SPACE_SIGN + text.replace(" ", SPACE_SIGN))
        return list(map(SPACE_SIGN.__add__, text.split(" ")))

    def count(self, text: str) -> int:
        return sum(map(self.totals.__getitem__, self.words(text)))

    def prefixes(self, text: str) -> np.ndarray:
        """Tokens of each prefix of ``text``: entry n is for its first n characters."""
        words = self.words(text)
        before = accumulate(map(self.totals.__getitem__, words), initial=0)
        parts = [np.array(self.table(w)[1:]) + b for w, b in zip(words, before, strict=False)]
        # the model puts one space sign before a text; it is no character of it
        table = np.concatenate([[0], *parts])[1:] if text else np.zeros(1, np.int64)
        table[0] = 0
        return table


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(text: Column, model_path: str) -> Column:
    """Tokens of each whole text."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = prefix_counter(model_path)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def with_prefix_counts(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``prefix_tokens``: element n (from 0) holds the tokens of the first n characters."""

    @F.arrow_udf("array<int>")
    def tables(texts: pa.Array) -> pa.Array:
        counter = prefix_counter(model_path)
        return pa.array([counter.prefixes(t or "").astype(np.int32) for t in texts.to_pylist()], pa.list_(pa.int32()))

    return docs.withColumn("prefix_tokens", tables(F.col(text_column)))


def tokens_of_prefix(prefix_tokens: Column, characters: Column) -> Column:
    return F.get(prefix_tokens, characters)


def characters_within(prefix_tokens: Column, budget: Column) -> Column:
    """Length of the longest prefix with at most ``budget`` tokens."""
    fitting = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i))
    return F.coalesce(F.array_max(fitting), F.lit(0))
