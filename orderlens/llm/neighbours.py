"""Approximate nearest neighbours with shifted space-filling curves.

Vectors are projected onto a few random directions, shifted, and put in the order
of a Hilbert curve, which keeps most near points close together.  Several curves
with other directions and shifts make up for the neighbours that one of them tears
apart.  Spark sorts the rows of all curves by range partitioning; each curve's order
is cut into blocks of equal size, and a query is compared with the blocks around
its own.  The best candidates of all curves are merged and ranked by inner product.

``reach`` is the share of a curve on either side that a query looks at.  Vectors with
structure need little; vectors spread evenly in many dimensions have no order that a
curve could keep, and need a large share for a high recall.

Vectors that differ too little for the curve's cells share a key.  Each curve orders
them by their finer place along its own first direction, so that a large group of
them is in another order on every curve and a query meets other members each time.

Equal vectors are searched once and share their result, so a vector that a third of
the rows hold costs no more than another.

Defined results: vectors that are null, empty, zero, of another length than most, or
hold a null or non-finite component take no part; ties go to the smaller id; with
fewer candidates than asked for, all are returned; an empty table gives an empty
result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.lineage import materialize
from orderlens.functions.ranking import with_global_positions

FOUND = "array<struct<query:bigint,node:bigint,score:double>>"
#: Blocks into which a curve is cut before they grow, and how many times larger than given they may become.
BLOCKS, LARGEST = 64, 16


@dataclass(frozen=True)
class CurveSettings:
    """Number of curves, projected dimensions, bits per dimension, rows per block and share looked at on each side.

    Blocks grow with the table, up to ``LARGEST`` times ``block``, so that fewer copies of the
    queries travel to them.
    """

    curves: int = 8
    dimensions: int = 8
    bits: int = 7
    block: int = 1024
    reach: float = 0.1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, whole numbers below 2**bits."""
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in x:
            inside = (axis & bit) != 0
            swapped = np.where(inside, 0, (x[0] ^ axis) & below).astype(np.uint64)
            x[0] ^= np.where(inside, below, swapped)
            if axis is not x[0]:
                axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint64(level)) & one != 0, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turned
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << one | (axis >> np.uint64(level)) & one
    return key.astype(np.int64)


def curve_keys(vectors: np.ndarray, settings: CurveSettings) -> tuple[np.ndarray, np.ndarray]:
    """One key per row and curve, and the place along the curve's first direction that orders equal keys.

    Directions and shifts follow from the curve's number.
    """
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    width = vectors.shape[1]
    dimensions = min(settings.dimensions, width)
    keys, fine = [], []
    for curve in range(settings.curves):
        random = np.random.default_rng(curve)
        directions = np.linalg.qr(random.normal(size=(width, dimensions)))[0]
        # most components of a projected unit vector lie within three standard deviations
        projected = vectors @ directions
        spread = np.clip(projected * np.sqrt(width) / 6 + 0.5, 0, 1)
        cells = (spread + random.uniform(size=dimensions)) / 2 * (1 << settings.bits)
        keys.append(hilbert_keys(np.minimum(cells, (1 << settings.bits) - 1), settings.bits))
        fine.append(projected[:, 0])
    return np.stack(keys, axis=1), np.stack(fine, axis=1)


def _usable(vector: Column) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of each row's ``k`` highest scores and all that tie with the last of them; only these need sorting."""
    last = max(scores.shape[1] - k, 0)
    return np.nonzero(scores >= np.partition(scores, last, axis=1)[:, last, None])


def _best(queries: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` highest scores of each query; ties to the smaller node, a node counts once."""
    order = np.lexsort((-scores, nodes, queries))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(queries[order]) != 0) | (np.diff(nodes[order]) != 0)
    order = order[first]
    order = order[np.lexsort((nodes[order], -scores[order], queries[order]))]
    own = queries[order]
    return order[np.arange(len(order)) - np.searchsorted(own, own) < k]


def _found(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Array:
    columns = [np.concatenate(c) if c else np.zeros(0) for c in zip(*rows, strict=True)] if rows else [np.zeros(0)] * 3
    offsets = np.cumsum([0, *(len(r[0]) for r in rows)], dtype=np.int32)
    kinds = (pa.int64(), pa.int64(), pa.float64())
    parts = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(parts, ["query", "node", "score"]))


def nearest_neighbours(
    vectors: DataFrame, searched: Column, k: int = 20, settings: CurveSettings = CurveSettings(),
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other rows found for each row where ``searched`` holds."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), searched.alias("searched"))
    rows = rows.where(_usable(F.col("vector")))
    width = rows.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    rows = rows.where(F.size("vector") == F.lit(width or 0))

    # a result needs at most k + 1 rows of equal vectors, so no more of their ids travel
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    members = rows.withColumn("_n", smallest).where(F.col("_n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = rows.groupBy("vector").agg(F.min("id").alias("node"), F.max("searched").alias("searched"))

    @F.arrow_udf("array<struct<key:bigint,fine:double>>")
    def keys(batch: pa.Array) -> pa.Array:
        found, fine = curve_keys(batch.flatten().to_numpy().reshape(len(batch), -1).astype(np.float64), settings)
        places = pa.StructArray.from_arrays([pa.array(found.ravel()), pa.array(fine.ravel())], ["key", "fine"])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * settings.curves), places)

    nodes = materialize(nodes.withColumn("keys", keys("vector")))
    on_curves = nodes.select("node", F.posexplode("keys").alias("curve", "place"))
    on_curves = on_curves.select("node", "curve", "place.key", "place.fine")
    # vectors of one direction can tie even in their finer place; the hash orders them anew on each curve
    order = [F.col("curve"), F.col("key"), F.col("fine"), F.xxhash64("curve", "node"), F.col("node")]
    placed = with_global_positions(on_curves, order)
    per_curve = F.col("_n") / settings.curves
    size = F.greatest(F.lit(settings.block), F.least(F.lit(LARGEST * settings.block), F.ceil(per_curve / BLOCKS)))
    blocks = F.ceil(per_curve / size)
    placed = placed.select(
        "node", "curve", blocks.alias("blocks"),
        F.floor((F.col("_pos") - 1 - F.col("curve") * per_curve) * blocks / per_curve).alias("block"),
    ).join(nodes.select("node", "vector", "searched"), "node")

    def packed(df: DataFrame, ids: str, values: str) -> DataFrame:
        held = df.groupBy("curve", "block").agg(F.collect_list(F.struct("node", "vector")).alias("held"), F.max("blocks").alias("blocks"))
        return held.select("curve", "block", "blocks", F.col("held.node").alias(ids), F.flatten("held.vector").alias(values))

    data = packed(placed, "nodes", "values").drop("blocks")
    aside = F.ceil(F.col("blocks") * settings.reach)
    around = F.sequence(F.greatest(F.col("block") - aside, F.lit(0)), F.least(F.col("block") + aside, F.col("blocks") - 1))
    queries = packed(placed.where("searched"), "queries", "sought").select(
        "curve", F.col("block").alias("home"), "queries", "sought", F.explode(around).alias("block")
    )

    @F.arrow_udf(FOUND)
    def compare(queries: pa.Array, sought: pa.Array, nodes: pa.Array, values: pa.Array) -> pa.Array:
        out = []
        for i in range(len(queries)):
            q, n = queries[i].values.to_numpy(), nodes[i].values.to_numpy()
            a = sought[i].values.to_numpy().astype(np.float64).reshape(len(q), -1)
            b = values[i].values.to_numpy().astype(np.float64).reshape(len(n), -1)
            scores = a @ b.T
            row, column = highest(scores, k + 1)
            left, right, kept = q[row], n[column], scores[row, column]
            best = _best(left, right, kept, k + 1)
            out.append((left[best], right[best], kept[best]))
        return _found(out)

    @F.arrow_udf(FOUND)
    def merge(found: pa.Array) -> pa.Array:
        out = []
        for i in range(len(found)):
            q, n, s = (found[i].values.field(c).to_numpy() for c in ("query", "node", "score"))
            best = _best(q, n, s, k + 1)
            out.append((q[best], n[best], s[best]))
        return _found(out)

    compared = queries.join(data, ["curve", "block"]).select("curve", "home", compare("queries", "sought", "nodes", "values").alias("found"))
    merged = compared.groupBy("curve", "home").agg(F.flatten(F.collect_list("found")).alias("found")).select(F.inline(merge("found")))
    # at most k + 1 candidates per curve are left for each query
    candidates = merged.groupBy("query", "node").agg(F.max("score").alias("score"))
    ids = nodes.select("node", "vector").join(members, "vector").select("node", "ids")
    ordered = (
        candidates.join(ids, "node")
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "ids"))).alias("near"))
    )
    entries = F.flatten(F.transform("near", lambda c: F.transform(c["ids"], lambda i: F.struct(c["far"].alias("far"), i.alias("id")))))
    best = F.slice(F.sort_array(entries), 1, k + 1)
    results = ordered.select(F.col("query").alias("node"), best.alias("best"))
    asked = rows.where("searched").select(F.col("id").alias("query_id"), "vector").join(nodes.select("vector", "node"), "vector")
    own = asked.join(results, "node").select(
        "query_id", F.slice(F.filter("best", lambda c: c["id"] != F.col("query_id")), 1, k).alias("best")
    )
    return own.select("query_id", F.posexplode("best").alias("at", "c")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("c.id").alias(id_column), (-F.col("c.far")).alias("score")
    )
