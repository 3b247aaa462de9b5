"""Packing documents into training sequences: best-two-fit over a histogram of lengths.

Documents are tokenised and end with a closing id.  Only those longer than a
sequence are cut; then every piece but the first fills a sequence.

Pieces of equal length are interchangeable, so the packing is planned on the
number of pieces per length: at most as many numbers as a sequence has tokens,
however large the corpus.  A bin is filled greedily, largest fitting piece first;
then its smallest piece is replaced by two unpacked ones if they fill the bin
further.  The finished pattern is repeated as often as the histogram allows.
Pieces take their places by their rank among those of equal length, counted
within salted groups, so a length shared by a third of the corpus stays spread.

Defined results: a null text counts as empty and is one piece with the closing
id; repeated rows are packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.functions.lineage import materialize
from orderlens.llm.bpe import byte_vocabulary

#: The vocabulary's own split pattern, as its library reads it.
LIBRARY_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_WORD = 10_000
PIECE_TYPE = "array<struct<piece:int,start:bigint,length:int,ids:binary>>"


#: Scripts whose letters and signs have long been settled.  Others may belong to other classes in another
#: version of Unicode, so there the vocabulary's own library decides.
SETTLED = re.compile("[\u0000-\u04ff\u2000-\u2064\u20a0-\u20ac\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]*")


class TextEncoder:
    """Ids of whole texts: by the faster of two libraries with the same vocabulary where both must agree."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        vocabulary = byte_vocabulary(path)
        self.special = list(vocabulary.special)
        ranks = {token: i for i, token in enumerate(vocabulary.tokens) if i not in vocabulary.special.values()}
        self.fast = tiktoken.Encoding("plain", pat_str=LIBRARY_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids."""
        # a very long word takes the faster library quadratic time
        short = len(text) < LONG_WORD or max(map(len, text.split()), default=0) < LONG_WORD
        if short and SETTLED.fullmatch(text) and not any(s in text for s in self.special):
            return self.fast.encode_to_numpy(text).astype("<u4", copy=False).tobytes()
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, closing_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): the documents' ids in pieces of at most ``capacity``.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    closing = closing_id.to_bytes(4, "little")

    @F.arrow_udf(PIECE_TYPE)
    def cut(texts: pa.Array) -> pa.Array:
        encode = _encoder(vocabulary_path).encode
        counts, numbers, starts, lengths, parts = [0], [], [], [], []
        for text in texts:
            ids = encode(text.as_py() or "") + closing
            total = len(ids) // 4
            ends = range((total - 1) % capacity + 1, total + 1, capacity)
            at = 0
            for number, end in enumerate(ends):
                numbers.append(number)
                starts.append(at)
                lengths.append(end - at)
                parts.append(ids[4 * at : 4 * end])
                at = end
            counts.append(len(numbers))
        fields = {
            "piece": pa.array(numbers, pa.int32()),
            "start": pa.array(starts, pa.int64()),
            "length": pa.array(lengths, pa.int32()),
            "ids": pa.array(parts, pa.binary()),
        }
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    return docs.select("doc_id", F.inline(cut(F.col("text"))))


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Bins for ``counts`` pieces per length, as (pieces per length in a bin, number of such bins)."""
    left = dict(counts)
    lengths = sorted(n for n in left if left[n])
    bins = []
    while lengths:
        used: dict[int, int] = {}
        gap = capacity

        def free(n: int) -> int:
            return left[n] - used.get(n, 0)

        at = bisect_right(lengths, gap)
        while at and gap:
            n = lengths[at - 1]
            if fitting := min(free(n), gap // n):
                used[n] = used.get(n, 0) + fitting
                gap -= fitting * n
            at = min(at - 1, bisect_right(lengths, gap))
        smallest = min(used)
        if gap and len(used) + used[smallest] > 2:
            room, best = gap + smallest, (smallest, 0, 0)
            unpacked = [n for n in lengths if n < room and free(n)]
            for a in unpacked:
                b = bisect_right(unpacked, min(room - a, a)) - 1
                if b >= 0 and unpacked[b] == a and free(a) < 2:
                    b -= 1
                if b >= 0:
                    best = max(best, (a + unpacked[b], a, unpacked[b]))
            if best[1]:
                used[smallest] -= 1
                for n in best[1:]:
                    used[n] = used.get(n, 0) + 1
        used = {n: k for n, k in used.items() if k}
        times = min(left[n] // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * times
        lengths = [n for n in lengths if left[n]]
        bins.append((used, times))
    return bins


def _places(bins: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length and first rank, first sequence, pieces of that length per bin, offset), sorted."""
    rows, taken, sequence = [], {}, 0
    for used, times in bins:
        offset = 0
        for n, k in sorted(used.items(), reverse=True):
            rank = taken.get(n, 0)
            rows.append((n << 48 | rank, sequence, k, offset))
            taken[n] = rank + k * times
            offset += n * k
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any other columns) with ``sequence_id`` and ``offset``."""
    stored = materialize(pieces)
    counts = {r.length: r["count"] for r in stored.groupBy("length").count().collect()}
    places = _places(best_two_fit(counts, capacity))
    salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = stored.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    groups = salted.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_held"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("length", "_salt", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    ranked = salted.withColumn("_rank", F.row_number().over(own) - 1).join(offsets, ["length", "_salt"])

    @F.arrow_udf("struct<sequence_id:bigint,offset:int>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False).astype(np.int64), ranks.to_numpy(zero_copy_only=False)
        first, sequence, each, offset = places[np.searchsorted(places[:, 0], length << 48 | rank, side="right") - 1].T
        turn, slot = np.divmod(rank - (first & ((1 << 48) - 1)), each)
        return pa.StructArray.from_arrays(
            [pa.array(sequence + turn), pa.array((offset + slot * length).astype(np.int32))], ["sequence_id", "offset"]
        )

    placed = ranked.withColumn("_place", place("length", (F.col("_before") + F.col("_rank")).cast("bigint")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
