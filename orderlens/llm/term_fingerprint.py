"""Document fingerprints from terms of middling frequency (I-Match).

Terms that most documents hold say little about a document, and terms that hardly any
other holds are often typing errors.  Only terms within a band of inverse document
frequency enter the lexicon.  The lexicon is cut at random into many subsets.  For each
subset, the document's distinct terms are sorted and hashed together; the fingerprint
is the list of these hashes.  A changed word alters only the hash of its own subset, so
the share of equal hashes tells how alike two documents are.

The band is given as shares of the documents, so it means the same for every corpus
size.  It also bounds the lexicon: documents with d distinct terms on average have at
most d / ``min_share`` terms above that share.  Copies of a text count once.

Defined results: a null text counts as empty; a text without a term in the band, the
empty one included, has one hash of the whole text as its fingerprint; equal texts have
equal fingerprints; rows repeated under one id with one text are one row; an empty
table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.stored import later_copies
from orderlens.llm.text import let

NO_LETTERS = r"[^\p{L}]+"
#: Bits of a subset's hash within an entry; the subset's number stands above them.
HASH_BITS = 16
#: Bits that stand for a term within its subset.
TERM_BITS = 22


@dataclass(frozen=True)
class TermBand:
    """Shares of the distinct texts that a term must at least and at most stand in, and the number of lexicon subsets."""

    min_share: float = 0.001
    max_share: float = 0.2
    subsets: int = 256


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), NO_LETTERS)
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, band: TermBand = TermBand(), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(term, code): the terms within the band; the code begins with the number of the term's subset."""
    copies = later_copies(docs, id_column, text_column)
    texts = docs.count() - copies.count()
    terms = docs.join(copies, id_column, "left_anti").select(F.explode(distinct_terms(F.col(text_column))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    within = counts.where(F.col("documents").between(band.min_share * texts, band.max_share * texts))
    mixed = F.xxhash64("term")
    subset = F.pmod(mixed, F.lit(band.subsets))
    # the other bits tell the terms of one subset apart
    code = F.shiftleft(subset, TERM_BITS).bitwiseOR(F.shiftrightunsigned(mixed, 64 - TERM_BITS))
    return within.select("term", code.cast("int").alias("code"))


def _subset_hashes(codes: Column) -> Column:
    """One entry for each subset that has terms: its number and the hash of its sorted terms."""

    def hashed(ordered: Column) -> Column:
        def subset(at: Column) -> Column:
            return F.shiftright(F.get(ordered, at), TERM_BITS)

        starts = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: (i == 0) | (subset(i) != subset(i - 1)))

        def entries(s: Column) -> Column:
            def entry(start: Column, n: Column) -> Column:
                end = F.coalesce(F.get(s, n + 1), F.size(ordered))
                terms = F.xxhash64(F.slice(ordered, start + 1, end - start))
                return (F.shiftleft(subset(start), HASH_BITS) + F.pmod(terms, F.lit(1 << HASH_BITS))).cast("int")

            return F.transform(s, entry)

        return let(starts, entries)

    return let(F.sort_array(codes), hashed)


def fingerprints(
    docs: DataFrame, terms: DataFrame, band: TermBand = TermBand(), id_columns: Sequence[str] = ("doc_id",), text_column: str = "text"
) -> DataFrame:
    """The id columns and ``fingerprint array<int>`` of each document; ``terms`` is the lexicon."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    # a term of every document: it keeps those without any other
    own = F.lit(0).cast("bigint")
    known = terms.select("term", "code").unionByName(docs.sparkSession.range(1).select(own.alias("term"), F.lit(-1).alias("code")))
    held = docs.select(
        *id_columns, F.xxhash64(text).alias("whole"), F.explode(F.array_append(distinct_terms(text), own)).alias("term")
    )
    # the band bounds the lexicon, whatever the number of documents
    found = held.join(F.broadcast(known), "term").groupBy(*id_columns, "whole").agg(F.collect_set("code").alias("codes"))
    codes = F.filter("codes", lambda c: c >= 0)
    without = F.array((F.lit(band.subsets << HASH_BITS) + F.pmod(F.col("whole"), F.lit(1 << HASH_BITS))).cast("int"))
    return found.select(*id_columns, F.when(F.size(codes) == 0, without).otherwise(_subset_hashes(codes)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either fingerprint has terms of, from 0 to 1."""
    subsets = lambda f: F.transform(f, lambda e: F.shiftright(e, HASH_BITS))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(subsets(a), subsets(b)))


def fingerprint_text(fingerprint: Column) -> Column:
    """Hexadecimal form: seven digits for each subset, in order."""
    return F.array_join(F.transform(fingerprint, lambda e: F.lower(F.lpad(F.hex(e), 7, "0"))), "")
