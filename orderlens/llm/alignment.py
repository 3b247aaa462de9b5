"""Aligning the tokens of two tokenizers, and how often each pair of tokens meets.

Two tokenizers cut the same bytes in different places.  Where both cut, the tokens
before and after are independent groups; inside a group, tokens are linked if their
bytes overlap.  How often a pair of ids is linked in the corpus tells which token of one
vocabulary best stands for a token of the other.

The distinct pairs, which the two vocabularies bound and not the corpus, get a minimal
perfect hash.  A first pass over the documents finds the pairs of each task.  Their
counts go into a dense vector with one place for each pair, and the tasks' vectors are
added up in a tree, a few at a time.  A second pass aligns the documents again and looks
their counts up; keys are compared, so a number that is no pair is told.

Both tokenizers begin anew at a space after another sign, so texts are cut there and
each distinct part is tokenised once as long as a task remembers it.

Defined results: texts that are null or empty, or that either tokenizer does not give
back byte for byte, have no tokens: their counts are zero and their groups are empty;
special strings inside a text are ordinary text; repeated rows count each; an empty
table gives an empty result; further columns are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize
from orderlens.llm.bpe import byte_vocabulary
from orderlens.llm.packing import LONG_WORD, SETTLED, TextEncoder
from orderlens.llm.pair_hash import PairHash
from orderlens.llm.shared_arrays import share_arrays, shared_arrays

SPACE_SIGN = "▁"
#: Parts of texts whose tokens a process remembers.
KNOWN_PARTS = 600_000
#: Parts tokenised in one call.
TOGETHER = 20_000
#: Characters aligned at a time.
PORTION = 2_000_000
#: Entries of a count vector in one row, and vectors added up at a time.
SLICE, FAN_IN = 1 << 18, 16
ALIGNED = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,n_best:bigint,count_sum:bigint,groups:string>"

_AFTER_SPACE = re.compile(r"(?:^|\s) ")
_CUT = re.compile(r"(?<=\S)(?= )")


def parts_of(text: str) -> list[str]:
    """``text`` with a space before it, cut before each space that follows another sign; without these spaces."""
    if _AFTER_SPACE.search(text):
        return [part[1:] for part in _CUT.split(" " + text)]
    return text.split(" ")


class Aligner:
    """Tokens, groups and links of text parts, found once for each part and kept in step by its row."""

    def __init__(self, byte_path: str, piece_path: str, with_groups: bool = True):
        self.with_groups = with_groups
        self.encoder = TextEncoder(byte_path)
        # special strings are ordinary text here
        self.encoder.special, self.encoder.exact.encode_special_tokens = [], True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        a = byte_vocabulary(byte_path).tokens
        ids = range(self.pieces.get_piece_size())
        b = [
            bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(SPACE_SIGN, " ").encode()
            for i, p in ((i, self.pieces.id_to_piece(i)) for i in ids)
        ]
        self.tokens = (a, b)
        self.lengths = tuple(np.array(list(map(len, t)), np.int64) for t in self.tokens)
        self.alone = self.pieces.piece_to_id(SPACE_SIGN)
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.groups: list[str] = []
        # tokens of either kind, groups and whether both give the part's bytes back
        self.numbers = np.zeros((0, 4), np.int64)
        self.links, self.link_starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def learn(self, parts: set[str]) -> None:
        new = list(parts - self.rows.keys())
        if len(self.rows) + len(new) > KNOWN_PARTS and self.rows:
            self.forget()
            new = list(parts)
        # the piece vocabulary gives this sign back as a space
        broken = [part for part in new if SPACE_SIGN in part]
        if broken:
            new = [part for part in new if SPACE_SIGN not in part]
        # parts that end without white space can be tokenised side by side, as in a text
        side_by_side = [part for part in new if part and not part[-1].isspace()]
        settled = [part for part in side_by_side if len(part) < LONG_WORD and SETTLED.fullmatch(part)]
        rest = set(new).difference(settled)
        for start in range(0, len(settled), TOGETHER):
            self._add_joined(settled[start : start + TOGETHER])
        for part in rest:
            self._add_joined([part])
        for part in broken:
            self._add([part], np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64))

    def _add_joined(self, new: list[str]) -> None:
        text = " ".join(new)
        a = np.frombuffer(self.encoder.encode(" " + text), "<u4").astype(np.int64)
        # the library puts a space before a text, but not before an empty one
        b = np.array(self.pieces.encode(text, num_threads=1) or [self.alone], np.int64)
        own = (" " + text).encode()
        if all(b"".join(map(tokens.__getitem__, ids.tolist())) == own for tokens, ids in zip(self.tokens, (a, b), strict=True)):
            self._add(new, a, b, np.fromiter((len(part.encode()) + 1 for part in new), np.int64, len(new)))
        elif len(new) == 1:
            self._add(new, a[:0], b[:0], np.zeros(1, np.int64))
        else:
            for part in new:
                self._add_joined([part])

    def _add(self, new: list[str], a_ids: np.ndarray, b_ids: np.ndarray, sizes: np.ndarray) -> None:
        """Align parts that stand side by side, each of so many bytes; none for a part that is not given back."""
        part_ends = np.cumsum(sizes)
        a_ends, b_ends = np.cumsum(self.lengths[0][a_ids]), np.cumsum(self.lengths[1][b_ids])
        owner = np.searchsorted(part_ends, a_ends)
        tokens = [np.bincount(np.searchsorted(part_ends, ends), minlength=len(new)) for ends in (a_ends, b_ends)]
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        group_owner = owner[np.searchsorted(a_ends, shared)]
        # between two neighbouring ends lies the overlap of exactly one token of each kind
        ends = np.union1d(a_ends, b_ends)
        at = np.searchsorted(a_ends, ends)
        links = a_ids[at] << 32 | b_ids[np.searchsorted(b_ends, ends)]
        held = np.bincount(owner[at], minlength=len(new))

        self.groups += self._written(shared, group_owner, (a_ids, b_ids), (a_ends, b_ends), held) if self.with_groups else [""] * len(new)
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
        groups = np.bincount(group_owner, minlength=len(new))
        self.numbers = np.concatenate([self.numbers, np.stack([*tokens, groups, sizes > 0], axis=1)])
        self.links = np.concatenate([self.links, links])
        self.link_starts = np.concatenate([self.link_starts, self.link_starts[-1] + np.cumsum(held)])

    @staticmethod
    def _written(shared: np.ndarray, group_owner: np.ndarray, tokens: tuple, ends: tuple, held: np.ndarray) -> list[str]:
        """The ids of each part's groups as text; ``held`` is zero for parts without tokens."""
        (a_ids, b_ids), (a_ends, b_ends) = tokens, ends
        side = np.concatenate([2 * np.searchsorted(shared, a_ends), 2 * np.searchsorted(shared, b_ends) + 1])
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate([a_ids, b_ids])[order]
        last = np.append(side[1:] != side[:-1], True) if len(side) else np.zeros(0, bool)
        ends_part = np.append(group_owner[1:] != group_owner[:-1], True) if len(shared) else np.zeros(0, bool)
        kind = np.where(~last, 0, np.where(side % 2 == 0, 1, 2 + ends_part[side // 2]))
        text = "".join([f"{i}{',|;'[k] if k < 3 else '\n'}" for i, k in zip(ids.tolist(), kind.tolist(), strict=True)])
        written = iter(text.split("\n"))
        return [next(written) if n else "" for n in held.tolist()]

    def portions(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For some texts at a time: the row of every part, where each text's parts begin, and which texts have tokens."""
        held: list[list[str]] = []
        characters = 0
        for i, value in enumerate(texts, 1):
            text = value.as_py()
            held.append(parts_of(text) if text else [])
            characters += len(text or "")
            if characters >= PORTION or i == len(texts):
                self.learn(set(chain.from_iterable(held)))
                sizes = np.fromiter(map(len, held), np.int64, len(held))
                rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(held)), np.int64, sizes.sum())
                starts = np.concatenate([[0], np.cumsum(sizes)])
                broken = _sums(self.numbers[rows, 3] == 0, starts)
                yield rows, starts, (sizes > 0) & (broken == 0)
                held, characters = [], 0

    def links_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links of the parts in ``rows``, and how many each part has."""
        sizes = self.link_starts[rows + 1] - self.link_starts[rows]
        begins = np.cumsum(sizes) - sizes
        return self.links[np.arange(sizes.sum()) + np.repeat(self.link_starts[rows] - begins, sizes)], sizes


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``starts``, along the first axis."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


@lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str, with_groups: bool) -> Aligner:
    return Aligner(byte_path, piece_path, with_groups)


def linked_pairs(docs: DataFrame, byte_path: str, piece_path: str, text_column: str = "text") -> DataFrame:
    """(pair, links): the pairs of ids linked in each task's documents, and how many links hold them.

    A pair is one number: the first id above 32 bits of the second.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, known, counts = _aligner(byte_path, piece_path, False), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for rows, starts, usable in aligner.portions(batch.column(0)):
                times = np.bincount(rows[np.repeat(usable, np.diff(starts))], minlength=1)
                found = np.flatnonzero(times)
                links, sizes = aligner.links_of(found)
                known, place = np.unique(np.concatenate([known, links]), return_inverse=True)
                added = np.concatenate([counts, np.repeat(times[found], sizes)])
                counts = np.zeros(len(known), np.int64)
                np.add.at(counts, place, added)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(counts)], ["pair", "links"])

    return docs.select(text_column).mapInArrow(pairs, "pair bigint, links bigint")


def pair_counts(linked: DataFrame, hashed: PairHash) -> np.ndarray:
    """How many links hold each pair, by its place in ``hashed``: the tasks' dense vectors, added up in a tree."""
    size, shared = len(hashed.keys), share_arrays(linked.sparkSession, hashed.arrays)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = PairHash(shared_arrays(shared)), np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(counts, pairs.verified(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        task = TaskContext.get().partitionId()
        for at in range(0, size, SLICE):
            values = pa.array([counts[at : at + SLICE].tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([task]), pa.array([at]), values], ["task", "start", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table.column("counts"))
        task, start = table.column("task")[0].as_py(), table.column("start")[0].as_py()
        return pa.table({"task": [task // FAN_IN], "start": [start], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "task bigint, start bigint, counts binary"
    vectors, tasks = linked.mapInArrow(count, schema), linked.rdd.getNumPartitions()
    while tasks > 1:
        vectors = vectors.groupBy("start", F.floor(F.col("task") / FAN_IN).alias("_sum")).applyInArrow(add, schema)
        tasks = -(-tasks // FAN_IN)
    slices = {r.start: np.frombuffer(r.counts, np.int64) for r in vectors.collect()}
    return np.concatenate([np.zeros(0, np.int64), *(slices[at] for at in sorted(slices))])


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``aligned``: tokens of both kinds, groups, links and their corpus-wide counts.

    ``n_best`` links hold a pair that no other pair of the same second id exceeds, and
    ``count_sum`` adds the pair's count over all links.  ``groups`` names the ids of each
    group, such as ``12,7|300;5|8,9``.
    """
    spark = docs.sparkSession
    linked = materialize(linked_pairs(docs, byte_path, piece_path, text_column))
    hashed = PairHash.build(linked.select("pair").distinct().toArrow().column("pair").to_numpy())
    counts = pair_counts(linked, hashed)
    second = hashed.keys & ((1 << 32) - 1)
    highest = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    shared = share_arrays(spark, hashed.arrays | {"counts": counts, "best": counts == highest[second]})

    @F.arrow_udf(ALIGNED)
    def align(texts: pa.Array) -> pa.Array:
        aligner, arrays = _aligner(byte_path, piece_path, True), shared_arrays(shared)
        pairs, found, groups = PairHash(arrays), [np.zeros((0, 6), np.int64)], []
        for rows, starts, usable in aligner.portions(texts):
            own, turn = np.unique(rows, return_inverse=True)
            links, sizes = aligner.links_of(own)
            places = pairs.verified(links)
            known = places >= 0
            values = np.stack([np.where(known, arrays[c][places], 0) for c in ("best", "counts")], axis=1) if len(links) else np.zeros((0, 2), np.int64)
            per_part = np.concatenate([aligner.numbers[own, :3], sizes[:, None], _sums(values, np.concatenate([[0], np.cumsum(sizes)]))], axis=1)
            found.append(_sums(per_part[turn], starts) * usable[:, None])
            written = list(map(aligner.groups.__getitem__, rows.tolist()))
            groups += [";".join(written[a:b]) if ok else "" for a, b, ok in zip(starts[:-1].tolist(), starts[1:].tolist(), usable.tolist(), strict=True)]
        columns = [pa.array(c) for c in np.concatenate(found).T]
        return pa.StructArray.from_arrays([*columns, pa.array(groups, pa.string())], ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return docs.withColumn("aligned", align(F.col(text_column)))
