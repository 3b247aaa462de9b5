"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

SPAN_TYPE = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def pattern_spans(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column]) -> Column:
    """Spans of the leftmost non-overlapping matches that ``keep`` accepts; offsets count code points.

    The text between matches comes from ``split``, so a match starts where the
    pieces and matches before it end.  A text without a match is scanned once.
    """
    empty = F.array().cast(SPAN_TYPE)

    def located(matches: Column) -> Column:
        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["piece"])
            end = start + F.length(pair["match"])
            span = F.struct(
                start.cast("int").alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("kind"),
                end.cast("int").alias("end"),
                pair["match"].alias("value"),
            )
            found = F.when(keep(pair["match"]), F.concat(state["found"], F.array(span))).otherwise(state["found"])
            return F.struct(end.cast("int").alias("at"), found.alias("found"))

        pairs = F.zip_with(
            F.slice(F.split(text, pattern), F.lit(1), F.size(matches)),
            matches,
            lambda piece, match: F.struct(piece.alias("piece"), match.alias("match")),
        )
        start = F.struct(F.lit(0).alias("at"), empty.alias("found"))
        return F.when(F.size(matches) == 0, empty).otherwise(F.aggregate(pairs, start, step, lambda s: s["found"]))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def merged_spans(parts: Sequence[Column]) -> Column:
    """All spans in order of start, then of kind as listed."""
    return F.array_sort(F.concat(*parts)) if len(parts) > 1 else F.array_sort(parts[0])


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def replace_spans(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced by ``label(span)``; a span inside an earlier one adds no label."""

    def step(state: Column, span: Column) -> Column:
        inside = span["start"] < state["at"]
        between = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], span["end"]).cast("int").alias("at"),
            F.when(inside, state["out"]).otherwise(F.concat(state["out"], between, label(span))).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(done)
