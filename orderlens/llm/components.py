"""Connected components by alternating star contraction.

Large stars link every larger neighbour of a node to the smallest node around
it; small stars do the same for the smaller neighbours.  Repeated, the links
end as one star per component, centred on its smallest node.  A round costs a
few shuffles of the links that are left and is written to the checkpoint
folder, so nothing is gathered on the driver and a lost executor costs no more
than its part of the last round.  Joins merge sorted links: sending one side to
every task would gather it on the driver first, and it grows with the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("from", "to").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (from, to) to (node, component): the smallest node reachable; isolated nodes are left out."""
    ordered = edges.where(F.col("from") != F.col("to")).select(
        F.greatest("from", "to").alias("from"), F.least("from", "to").alias("to")
    )
    links = materialize(ordered.distinct())
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("to").alias("from"), F.col("from").alias("to")))
        least = both.groupBy("from").agg(F.min("to").alias("low")).select("from", F.least("low", "from").alias("low"))
        large = both.where(F.col("to") > F.col("from")).join(least.hint("merge"), "from").select(F.col("to").alias("from"), F.col("low").alias("to"))
        large = large.distinct()
        smallest = large.groupBy("from").agg(F.min("to").alias("low"))
        small = large.join(smallest.hint("merge"), "from").where(F.col("to") != F.col("low")).select(F.col("to").alias("from"), F.col("low").alias("to"))
        links = materialize(small.unionByName(smallest.select("from", F.col("low").alias("to"))).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("from").alias("node"), F.col("to").alias("component"))
