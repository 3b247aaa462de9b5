"""Joining order lines to sheets when one ID can have a large share of all lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: IDs with at least this share of the lines are spread.
SHARE = 0.005
#: Parts that the lines of such an ID are dealt into.
PARTS = 32


def frequent_ids(lines: DataFrame, *keys: str) -> dict[str, list[str]]:
    """Per key, every ID with at least ``SHARE`` of the lines and perhaps some others: at most 200 (one pass, no shuffle)."""
    found = lines.stat.freqItems(list(keys), SHARE).first()
    return {key: sorted(i for i in found[f"{key}_freqItems"] or [] if i is not None) for key in keys}


def spread_join(lines: DataFrame, sheet: DataFrame, key: str, frequent: list[str], how: str = "inner") -> DataFrame:
    """``lines`` joined to ``sheet`` by ``key``, with the lines of ``frequent`` IDs dealt over many tasks by ``order_id``.

    The sheet's rows of such an ID are repeated once for each part, so every line still
    meets each of them once.  Which IDs are frequent changes only where lines are joined.
    """
    part = F.pmod(F.xxhash64("order_id"), F.lit(PARTS)).cast("int")
    # a line without an ID meets nothing, so it can go anywhere
    dealt = lines.withColumn("_part", F.when(F.col(key).isNull() | F.col(key).isin(frequent), part).otherwise(0))
    parts = F.when(F.col(key).isin(frequent), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    repeated = sheet.select("*", F.explode(parts).alias("_part"))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
