"""Quality rules from line frequencies across documents.

Lines are normalised (lower case, digits as 0, trimmed) and hashed with their
host.  Every line is counted once per distinct document of its host; exact copies
of a document are one document.  A line that enough documents hold is boilerplate,
however large the host is.  One of its documents keeps it, so that no text is lost
altogether: of a group of near copies, one stays whole.  From the others the line is
removed, and a document that keeps too few of its words is rejected, as is one that
fails the base rules (too short, or mostly repeating itself).

Lines are counted and found again by the hash of host and line, so the lines of a
large host are spread over all tasks.  Only the places of a document's own
boilerplate lines come back to it.

Defined results: a null text has no words and is rejected; a null host is a host
of its own; an empty table gives an empty result; further columns are kept, but one
named like a result gives way to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import SPACE, WORD, let

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class LineRules:
    """Limits of the quality rules.

    A line is boilerplate if at least ``min_documents`` distinct documents of
    its host hold it.  A document is depleted if less than ``min_left`` of its
    words are outside boilerplate.
    """

    min_documents: int = 20
    min_left: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def _line_hashes(host: Column, text: Column) -> Column:
    """Hash of the host and each normalised line, in order; 0 for lines without a word."""
    lines = F.split(F.lower(F.regexp_replace(text, "[0-9]+", "0")), "\n")
    return F.transform(lines, lambda line: let(F.trim(line), lambda t: F.when(t == "", F.lit(0).cast("bigint")).otherwise(F.xxhash64(host, t))))


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(o: Column) -> Column:
            def same(x: Column, j: Column) -> Column:
                return x["h"].eqNullSafe(F.get(o, j)["h"])

            found = F.filter(o, lambda x, i: same(x, i - 1) | same(x, i + 1))
            places = F.sort_array(F.transform(found, lambda x: x["i"]))
            return let(places, lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(3)), F.lit(3))),
                F.lit(0), lambda a, b: a + b,
            ))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ordered, repeated))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(let(windows, covered))


def base_measures(text: Column) -> dict[str, Column]:
    """Counts that need only the document itself."""
    text = F.coalesce(text, F.lit(""))
    words = let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(F.size(w).alias("n_words"), _repeat_words(w).alias("n_repeat_words")),
    )
    repeated_lines = let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda k: F.size(k) - F.size(F.array_distinct(k))
    )
    return {
        "_words": words,
        "word_chars": F.length(F.translate(text, WHITE_SPACE, "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": repeated_lines.cast("bigint"),
    }


def _line_words(text: Column) -> Column:
    """Number of words of each line, in order."""
    return F.transform(F.split(text, "\n"), lambda line: F.size(F.filter(F.split(line, SPACE), lambda w: w != "")))


def boilerplate_lines(docs: DataFrame, rules: LineRules, host_column: str = "source") -> DataFrame:
    """(document, places, lost): where each distinct document loses boilerplate lines, and the words in them."""
    text, host = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col(host_column).cast("string"), F.lit(""))
    whole = docs.select(
        F.xxhash64(host, text).alias("document"), _line_hashes(host, text).alias("lines"), _line_words(text).alias("words")
    ).dropDuplicates(["document"])
    held = whole.select("document", F.explode(F.array_distinct("lines")).alias("line")).where("line <> 0")
    # the order of hashes is the same for every line, so one document keeps all lines that a group shares
    counted = held.groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.min("document").alias("keeper"))
    common = counted.where(F.col("documents") >= rules.min_documents)
    placed = whole.select("document", F.posexplode(F.arrays_zip("lines", "words")).alias("place", "at"))
    placed = placed.select("document", "place", F.col("at.lines").alias("line"), F.col("at.words").alias("words")).where("line <> 0")
    found = placed.join(common.select("line", "keeper"), "line").where(F.col("document") != F.col("keeper"))
    return found.groupBy("document").agg(F.collect_list("place").alias("places"), F.sum("words").alias("lost"))


def line_quality(docs: DataFrame, rules: LineRules = LineRules(), host_column: str = "source") -> DataFrame:
    """``docs`` with the base measures, ``base_failed``, ``words_left``, ``kept`` and ``clean_text``."""
    text, host = F.coalesce(F.col("text"), F.lit("")), F.coalesce(F.col(host_column).cast("string"), F.lit(""))
    marks = boilerplate_lines(docs, rules, host_column).select(*(F.col(c).alias(f"_{c}") for c in ("document", "places", "lost")))
    measured = docs.withColumns(base_measures(F.col("text")) | {"_key": F.xxhash64(host, text)})
    joined = measured.join(marks, F.col("_key") == F.col("_document"), "left")

    def without_places(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_places"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    clean = let(F.split(text, "\n"), without_places)
    n_words, repeats = F.col("_words.n_words").cast("bigint"), F.col("_words.n_repeat_words").cast("bigint")
    return (
        joined.withColumns({"n_words": n_words, "n_repeat_words": repeats})
        .withColumns(
            {
                "base_failed": (F.col("n_words") < rules.min_words)
                | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")),
                "words_left": F.col("n_words") - F.coalesce("_lost", F.lit(0)),
                "clean_text": F.when(F.col("_places").isNull(), F.col("text")).otherwise(clean),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= rules.min_left * F.col("n_words")))
        .drop("_words", "_key", "_document", "_places", "_lost")
    )
