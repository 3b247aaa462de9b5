"""Global ranks without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Instead:

1. sort globally (Spark range-partitions on a sample of the full sort key, so
   even one heavily repeated value is spread over several partitions);
2. tag each row with ``monotonically_increasing_id`` -- partition index in the
   upper bits, row number within the partition in the lower 33 bits;
3. materialise once, so the positions are fixed;
4. count rows per partition (one row per partition), turn the counts into
   offsets and broadcast them -- their size is bounded by the partition count;
5. the global position is offset + local row number + 1.

Ranks with ties come from the first and last position of each value, found
per (partition, value) so that a value shared by many rows stays spread over
the partitions it spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize

_LOCAL_BITS = 33


def with_global_positions(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``_pos`` (1-based position in ``order``), ``_n`` (row count) and ``_pid`` (sorted partition)."""
    tagged = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumns(
        {
            "_pid": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(F.lit(1))).alias("_n"),
    )
    positioned = tagged.join(F.broadcast(offsets), "_pid")
    return positioned.withColumn("_pos", F.col("_offset") + F.col("_local") + 1).drop("_mid", "_local", "_offset")


def with_value_ranks(positioned: DataFrame, value: str) -> DataFrame:
    """Add ``_rank_asc`` (1 + rows with a lower value) and ``_rank_desc`` (1 + rows with a higher value).

    ``positioned`` comes from ``with_global_positions`` with an ascending order
    on ``value``, NULLs first, so NULL counts as the lowest value.  A row's
    ranks follow from the first and last position of its value.  Those are
    found per (sorted partition, value) first, so a value shared by very many
    rows is spread over the partitions it spans; the per-value bounds then
    come from at most one row per partition.
    """
    keyed = positioned.withColumn("_vkey", F.coalesce(F.col(value).cast("string"), F.lit("NULL")))
    local = keyed.groupBy("_pid", "_vkey").agg(F.min("_pos").alias("_lfirst"), F.max("_pos").alias("_llast"))
    bounds = local.groupBy("_vkey").agg(F.min("_lfirst").alias("_first"), F.max("_llast").alias("_last"))
    local_bounds = local.join(bounds, "_vkey").select("_pid", "_vkey", "_first", "_last")
    joined = keyed.join(local_bounds, ["_pid", "_vkey"])
    return joined.withColumns(
        {"_rank_asc": F.col("_first"), "_rank_desc": F.col("_n") - F.col("_last") + 1}
    ).drop("_first", "_last", "_vkey", "_pid")


def ntile_of_position(pos: Column, n: Column, tiles: int) -> Column:
    """``ntile(tiles)`` of a 1-based position among n rows: the first ``n mod tiles`` tiles get one extra row."""
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    within_big = F.floor((pos - 1) / (q + 1)) + 1
    after_big = r + F.floor((pos - big - 1) / q) + 1
    return F.when(pos <= big, within_big).otherwise(after_big).cast("int")
