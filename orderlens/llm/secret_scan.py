"""Secrets in texts: known forms, and strings of high entropy.

Known forms are values assigned to telling names, access key ids and long
hexadecimal strings.  Other long strings of letters and digits are searched with
a sliding window: its Shannon entropy follows from the count of each character
in it, and moving on by one character changes two counts.  The entropy above
which a window counts as random depends on the string's character class.  Strings
on the allow list, such as UUIDs and placeholders, are left alone.

Defined results: a null text counts as empty; further columns are kept.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import let, merged_spans, pattern_spans, replace_spans

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEXADECIMAL = r"[0-9a-f]{24,}+"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "entropy")


@dataclass(frozen=True)
class EntropyRules:
    """Window length, least entropy in bits per character class, and patterns of strings to leave alone."""

    window: int = 20
    hex_bits: float = 3.0
    mixed_bits: float = 3.8
    allowed: Sequence[str] = (
        r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
        r"^(sha1|sha256|sha384|sha512)-",
        r"(?i)example|placeholder|xxxxxx|123456|abcdef",
    )


def peak_entropy(value: Column, window: int) -> Column:
    """Highest entropy, in bits per character, of any ``window`` neighbouring characters of an ASCII string."""

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def scan(codes: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            entering, leaving = F.get(codes, at), F.get(codes, at - window)
            counts, full = state["counts"], at >= window
            added, removed = F.get(counts, entering), F.get(counts, leaving)
            same = full & (entering == leaving)
            gained = weight(added + 1) - weight(added)
            lost = F.when(full, weight(removed) - weight(removed - 1)).otherwise(F.lit(0.0))
            total = F.when(same, state["total"]).otherwise(state["total"] + gained - lost)
            moved = F.transform(
                counts, lambda n, code: n + (code == entering).cast("int") - (full & (code == leaving)).cast("int")
            )
            return F.struct(
                F.when(same, counts).otherwise(moved).alias("counts"),
                total.alias("total"),
                F.when(at >= window - 1, F.greatest(state["peak"], F.lit(math.log2(window)) - total / window))
                .otherwise(state["peak"])
                .alias("peak"),
            )

        start = F.struct(
            F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda s: s["peak"])

    return let(F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.ascii(F.substr(value, i, F.lit(1)))), scan)


def _is_random(value: Column, rules: EntropyRules) -> Column:
    allowed = F.lit(False)
    for pattern in rules.allowed:
        allowed |= value.rlike(pattern)
    least = F.when(value.rlike("^[0-9a-fA-F]+$"), rules.hex_bits).otherwise(rules.mixed_bits)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(mixed & ~allowed, peak_entropy(value, rules.window) >= least).otherwise(F.lit(False))


def secret_spans(text: Column, rules: EntropyRules = EntropyRules()) -> tuple[Column, Column]:
    """Spans of the known forms, and of random strings; the caller joins them with ``all_spans``."""
    text = F.coalesce(text, F.lit(""))
    known = merged_spans(
        [
            pattern_spans(text, ASSIGNED, "assign", 0, lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 6),
            pattern_spans(text, ACCESS_KEY, "access", 1, lambda m: F.lit(True)),
            pattern_spans(text, HEXADECIMAL, "hex", 2, lambda m: F.lit(True)),
        ]
    )
    return known, pattern_spans(text, CANDIDATE, "entropy", 3, lambda m: _is_random(m, rules))


def all_spans(known: Column, random: Column) -> Column:
    """Known spans and those random ones that overlap none of them."""
    apart = F.filter(random, lambda r: ~F.exists(known, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return merged_spans([known, apart])


def scan_secrets(docs: DataFrame, rules: EntropyRules = EntropyRules()) -> DataFrame:
    """``docs`` with ``known_spans``, all ``spans`` and ``redacted``, the text with secrets replaced by their kind."""
    known, random = secret_spans(F.col("text"), rules)
    found = docs.withColumns({"known_spans": known, "_random": random})
    spans = found.withColumn("spans", all_spans(F.col("known_spans"), F.col("_random"))).drop("_random")
    label = lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
    return spans.withColumn("redacted", replace_spans(F.col("text"), F.col("spans"), label))
