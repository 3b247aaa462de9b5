"""Personal data in texts, and terms that reveal whose data it is.

Emails, IP addresses, payment cards and phone numbers are found by their form.
They are the protected entities.  A term discloses an entity as far as seeing the
term tells that the entity is meant: their pointwise mutual information, as a
share of the entity's own information.  Both are estimated over all distinct texts
from how often the term stands near the entity and how often it stands anywhere.
Terms above the threshold are generalised; those found with the entity only are
removed.

An entity must be seen with a term in several different contexts.  Copies of a
passage are one context, so they give no evidence, and copies of a text are one
text, so they take none away.  The terms found are replaced in every copy.

Defined results: a null text counts as empty; rows repeated under one id count as
they stand; further columns are kept, but one named like a result gives way to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.stored import later_copies, stored
from orderlens.llm.text import merged_spans, pattern_spans, replace_spans

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and checks of the sign before keep long runs of letters or digits linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORDS = r"[^\p{L}]+"


@dataclass(frozen=True)
class DisclosureRules:
    """Characters of context on each side, contexts needed as evidence, and the share of information that discloses."""

    reach: int = 60
    min_contexts: int = 3
    threshold: float = 0.9


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    digits = _digits(match)
    length = F.length(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, length - place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), length - 1), F.lit(0), add)
    return F.when(length.between(12, 19), total % 10 == 0).otherwise(F.lit(False))


def personal_spans(text: Column) -> Column:
    """Spans of emails, IP addresses, cards and phone numbers."""
    text = F.coalesce(text, F.lit(""))
    none = F.lit("")
    # a text without the sign that a form needs is not searched for it
    with_at = F.when(F.contains(text, F.lit("@")), text).otherwise(none)
    with_digit = F.when(text.rlike("[0-9]"), text).otherwise(none)
    return merged_spans(
        [
            pattern_spans(with_at, EMAIL, "email", 0, lambda m: F.lit(True)),
            pattern_spans(with_digit, IP, "ip", 1, lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
            pattern_spans(with_digit, CARD, "card", 2, _passes_luhn),
            pattern_spans(with_digit, PHONE, "phone", 3, lambda m: F.length(_digits(m)).between(9, 15)),
        ]
    )


def _terms(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(F.lower(text), WORDS)), lambda t: t != "")


def terms_near_entities(docs: DataFrame, texts: int, rules: DisclosureRules) -> DataFrame:
    """(term, together, limit) of each term that stands near one entity in enough contexts.

    The term discloses an entity if it stands in at most ``limit`` of the distinct texts:
    then its share of texts with the entity tells ``threshold`` of the entity's information.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    located = docs.select(text.alias("text"), personal_spans(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    first = F.greatest(F.col("span.start") - rules.reach, F.lit(0))
    around = F.concat(
        F.substr("text", first + 1, F.col("span.start") - first), F.lit(" "), F.substr("text", F.col("span.end") + 1, F.lit(rules.reach))
    )
    contexts = (
        located.select("text", F.explode("spans").alias("span"))
        .select(F.lower("span.value").alias("entity"), F.lower(around).alias("context"))
        .distinct()
    )
    # the empty term stands for the context itself, so that one count gives both
    counted = (
        contexts.select("entity", F.explode(F.array_append(_terms(F.col("context")), F.lit(""))).alias("term"))
        .groupBy("entity", "term")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= rules.min_contexts)
    )
    entities = counted.where("term = ''").select("entity", F.log2(F.lit(texts) / F.col("together")).alias("information"))
    limit = F.col("together") * F.pow(F.lit(2.0), (1 - rules.threshold) * F.col("information"))
    return (
        counted.where("term <> ''").join(entities.where("information > 0"), "entity")
        .groupBy("term").agg(F.max("together").alias("together"), F.max(limit).alias("limit"))
    )


def disclosing_terms(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """(doc_id, removed, generalised): the disclosing terms that each document holds."""
    text = F.coalesce(F.col("text"), F.lit(""))
    copies = later_copies(docs)
    near = stored(terms_near_entities(docs, docs.count() - copies.count(), rules))
    words = docs.join(copies, "doc_id", "left_anti").select(F.explode(_terms(text)).alias("term"))
    frequency = words.groupBy("term").agg(F.count(F.lit(1)).alias("anywhere"))
    judged = frequency.join(near, "term").where(F.col("anywhere") <= F.col("limit"))
    disclosing = stored(judged.select("term", (F.col("together") >= F.col("anywhere")).alias("only")))
    held = docs.select("doc_id", F.explode(_terms(text)).alias("term")).join(disclosing, "term")
    return held.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("only"), F.col("term"))).alias("removed"),
        F.collect_set(F.when(~F.col("only"), F.col("term"))).alias("generalised"),
    )


def sanitise(docs: DataFrame, rules: DisclosureRules = DisclosureRules()) -> DataFrame:
    """``docs`` with ``personal`` spans, all ``spans`` and ``clean_text``, where spans are replaced by their kind."""
    terms = disclosing_terms(docs, rules).select(
        F.col("doc_id").alias("_of"), F.col("removed").alias("_removed"), F.col("generalised").alias("_generalised")
    )
    terms = stored(terms)
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.join(terms, F.col("doc_id") == F.col("_of"), "left")
    searched = F.when(F.col("_of").isNotNull(), text).otherwise(F.lit(""))
    revealing = [
        pattern_spans(searched, r"\p{L}+", kind, rank, lambda m, c=column: F.array_contains(F.col(c), F.lower(m)))
        for rank, (kind, column) in enumerate((("removed", "_removed"), ("generalised", "_generalised")), len(KINDS))
    ]
    found = found.withColumns({"personal": personal_spans(F.col("text")), "_terms": F.concat(*revealing)})
    found = found.withColumn("spans", F.array_sort(F.concat("personal", "_terms")))
    label = lambda s: F.when(s["kind"] == "removed", "").when(s["kind"] == "generalised", "[TERM]").otherwise(
        F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
    )
    clean = replace_spans(F.col("text"), F.col("spans"), label)
    return found.withColumn("clean_text", clean).drop("_of", "_terms", "_removed", "_generalised")
