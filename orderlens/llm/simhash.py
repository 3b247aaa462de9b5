"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's bit is set if it is set in over half of the document's shingle
hashes.  Two documents are linked if their fingerprints differ in at most two
bits, and documents linked through others form one component.

Links are found with deletion-variant signatures.  A fingerprint is cut into
two segments of 32 bits.  Two linked fingerprints either share a whole segment,
or each segment differs by one bit.  So every fingerprint is indexed under both
whole segments and under the first one with each of its bits deleted (34 keys),
and linked fingerprints share a key.  A key with two fingerprints is verified
directly.  Under a key with more, they can differ only in the deleted bit and in
the other segment; they are keyed again by that segment and by its one-bit
neighbours.  Fingerprints that share such a key differ in at most two bits, so
each key links at most 34 fingerprints to their smallest: no list of pairs is
formed, however many near copies there are.  Keys and links outnumber the
documents, so joins merge them sorted and none is gathered to be sent to every task.

Defined results: a null text counts as empty; empty texts have fingerprint zero
and link like any other; rows repeated under one id are one document; an empty
table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize
from orderlens.llm.components import connected_components
from orderlens.llm.stored import stored

SEED = 42
SEGMENT_BITS = 32
# Keys 0 to 31 delete that bit of the first segment; these two hold a whole segment.
WHOLE_FIRST, WHOLE_SECOND = 32, 33
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's 64-bit SimHash as a signed integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :], strict=False)
    counts, total = np.zeros(64, np.int64), 0
    while True:
        hashes = np.array([digest(joined[a:b], SEED) for a, b in islice(spans, _BLOCK)], "<u8")
        if not len(hashes):
            break
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return prints(text)


def _rotated(value: Column, bits: Column) -> Column:
    left = F.call_function("shiftleft", value, bits.cast("int"))
    return left.bitwiseOR(F.call_function("shiftrightunsigned", value, (64 - bits).cast("int")))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b), a < b, that connect all distinct fingerprints within two bits of each other."""
    one, low_half = F.lit(1).cast("bigint"), F.lit((1 << SEGMENT_BITS) - 1)
    value, slot = F.col("fingerprint"), F.col("slot")
    deleted = value.bitwiseAND(F.bitwise_not(F.call_function("shiftleft", one, slot)))
    segment = (
        F.when(slot < SEGMENT_BITS, deleted.bitwiseAND(low_half))
        .when(slot == WHOLE_FIRST, value.bitwiseAND(low_half))
        .otherwise(F.call_function("shiftrightunsigned", value, F.lit(SEGMENT_BITS)))
    )
    key = F.call_function("shiftleft", slot.cast("bigint"), F.lit(SEGMENT_BITS)).bitwiseOR(segment)

    def turn(slot: Column) -> Column:
        """Rotation that makes a deleted bit the sign, so the smallest and largest value tell whether it differs."""
        return F.when(slot < SEGMENT_BITS, 63 - slot).otherwise(0)

    variants = prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(WHOLE_SECOND))).alias("slot")).select(
        key.alias("key"), _rotated(value, turn(slot)).alias("rotated")
    )
    # one sum holds both counts: members in the low 32 bits, those with a negative value above them
    groups = variants.groupBy("key").agg(
        F.sum(F.when(F.col("rotated") < 0, one + (1 << 32)).otherwise(one)).alias("tally"),
        F.min("rotated").alias("low"),
        F.max("rotated").alias("high"),
    )
    members, negative = F.col("tally").bitwiseAND(low_half), F.call_function("shiftright", F.col("tally"), F.lit(32))
    slot_of_key = F.call_function("shiftright", F.col("key"), F.lit(SEGMENT_BITS))
    whole = slot_of_key >= SEGMENT_BITS
    back = 64 - turn(slot_of_key)
    shared = groups.where((members > 1) & (whole | ((F.col("low") < 0) & (F.col("high") >= 0))))
    pairs = shared.where((members == 2) & (F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= 2)).select(
        _rotated(F.col("low"), back).alias("a"), _rotated(F.col("high"), back).alias("b")
    )
    large = shared.where(members > 2).select("key", (2 * negative <= members).alias("few_set"))
    crowded = variants.join(large.hint("merge"), "key")
    # where the other segment lies after the rotation
    offset = F.when(~whole, 31 - slot_of_key).when(slot_of_key == WHOLE_FIRST, SEGMENT_BITS).otherwise(0)
    # under a deleted bit only fingerprints on either side of it are left to link:
    # those of the smaller side look for their neighbours among the rest
    searches = whole | ((F.col("rotated") < 0) == F.col("few_set"))
    flips = F.when(searches, F.sequence(F.lit(-1), F.lit(SEGMENT_BITS - 1))).otherwise(F.array(F.lit(-1)))
    start = F.when(whole, F.col("rotated")).otherwise(F.col("rotated").bitwiseAND(F.lit((1 << 63) - 1)))
    place = (F.col("flip") + F.col("offset")).cast("int")
    centre = F.when(F.col("flip") < 0, start).otherwise(start.bitwiseXOR(F.call_function("shiftleft", one, place)))
    near = (
        crowded.select("key", "rotated", offset.alias("offset"), F.explode(flips).alias("flip"))
        .groupBy("key", centre.alias("centre"))
        .agg(F.collect_set("rotated").alias("near"))
        .where(F.size("near") > 1)
        .select("key", F.array_min("near").alias("low"), F.explode("near").alias("high"))
        .where(F.col("low") != F.col("high"))
        .select(_rotated(F.col("low"), back).alias("a"), _rotated(F.col("high"), back).alias("b"))
    )
    return pairs.unionByName(near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def simhash_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Each document's fingerprint and the smallest id it is linked to, directly or through others.

    Returns (id, fingerprint bigint, component_id).  ``max_bits`` is at most 2,
    which is what two segments can cover without pairs.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = materialize(
        docs.select(F.col(id_column).alias("id"), fingerprint_column(F.col(text_column), shingle_words).alias("fingerprint"))
    )
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("root"), F.count(F.lit(1)).alias("copies"))
    roots = classes.select("fingerprint", "root")
    # few bytes, but each row becomes 34: spread over as many tasks as a shuffle has.  By the
    # fingerprint itself they would already lie together, in the few tasks that their bytes fill.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = linked_fingerprints(roots.repartition(tasks, F.xxhash64("fingerprint"))) if max_bits else roots.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    links = links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    edges = (
        links.join(roots.select(F.col("fingerprint").alias("a"), F.col("root").alias("from")).hint("merge"), "a")
        .join(roots.select(F.col("fingerprint").alias("b"), F.col("root").alias("to")).hint("merge"), "b")
        .select("from", "to")
    )
    merged = connected_components(edges)
    # only fingerprints with several documents or links need looking up
    known = (
        classes.join(merged.withColumnRenamed("node", "root").hint("merge"), "root", "left")
        .where((F.col("copies") > 1) | F.col("component").isNotNull())
        .select("fingerprint", F.coalesce("component", "root").alias("component"))
    )
    return prints.join(known.hint("merge"), "fingerprint", "left").select(
        F.col("id").alias(id_column), "fingerprint", F.coalesce("component", "id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest id of each component, with all its columns; one row of each id."""
    parts = simhash_components(docs, shingle_words=shingle_words, max_bits=max_bits)
    rows = parts.groupBy("doc_id").agg(F.max(F.col("component_id") != F.col("doc_id")).alias("repeats"), F.count(F.lit(1)).alias("rows"))
    known = stored(rows.where(F.col("repeats") | (F.col("rows") > 1)))
    single = docs.join(known, "doc_id", "left_anti").select(*docs.columns)
    delivered_again = known.where(~F.col("repeats"))
    if delivered_again.isEmpty():
        return single
    return single.unionByName(docs.join(delivered_again, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))
