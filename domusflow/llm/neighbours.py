"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions in several random ways, each with its
own shift, and each projection orders all vectors along a Hilbert curve, which
keeps near points near.  Every query looks at a window of the vectors around
its place in each order; the windows' candidates are ranked by their distances
on the original vectors.

Each order is range-partitioned into blocks with equally many vectors, at
quantiles of its keys, and a query's window is its own block and the two beside
it.  Rows of one key that fills several blocks are dealt to all of them, so
often repeated vectors crowd no task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domusflow.llm.tables import materialize

BITS = 8


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``points`` (non-negative
    integers below ``2 ** bits``), as one unsigned 64-bit key."""
    x = points.astype(np.uint64).T.copy()
    dims = len(x)
    one = np.uint64(1)
    # Undo, from the coarsest bit on, the turns and mirrorings of the curve.
    for level in range(bits - 1, 0, -1):
        high, low = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i in range(dims):
            mirrored = (x[i] & high) != 0
            swapped = np.where(mirrored, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] = np.where(mirrored, x[0] ^ low, x[0] ^ swapped)
            if i:
                x[i] ^= swapped
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << one) | ((x[i] >> np.uint64(level)) & one)
    return key


class Curves:
    """Several shifted Hilbert orders of randomly projected vectors."""

    def __init__(self, dimension: int, orders: int, axes: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.axes = axes
        self.projection = np.hstack([np.linalg.qr(rng.normal(size=(dimension, min(
            axes, dimension))))[0] for _ in range(orders)])
        self.axes = self.projection.shape[1] // orders
        self.shift = rng.uniform(-0.5, 0.5, self.projection.shape[1])

    def fit(self, mean: np.ndarray, std: np.ndarray) -> "Curves":
        """Scale the projected axes so that nearly all vectors lie within six
        standard deviations."""
        self.mean, self.std = mean, np.where(std > 0, std, 1.0)
        return self

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """One column of signed 64-bit keys for each order."""
        steps = 1 << BITS
        at = ((vectors @ self.projection - self.mean) / self.std + self.shift) / 6 + 0.5
        cells = np.clip(at * steps, 0, steps - 1).astype(np.int64)
        return np.stack([(hilbert_keys(cells[:, i:i + self.axes]) >> np.uint64(1)).astype(np.int64)
                         for i in range(0, cells.shape[1], self.axes)], axis=1)


def _usable(vectors: DataFrame, key: str, vector: str) -> tuple[DataFrame, int]:
    """Ids and vectors that are neither null, zero nor hold null or non-finite
    components, all of the most frequent length, and that length."""
    v = F.col("vector")
    rows = (vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
            .where(F.col("id").isNotNull() & v.isNotNull())
            .where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                   & F.exists(v, lambda x: x != 0)))
    length = (rows.groupBy(F.size(v).alias("length")).count()
              .orderBy(F.desc("count"), "length").first())
    dimension = length["length"] if length else 0
    return rows.where(F.size(v) == dimension), dimension


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
            vector: str = "embedding", orders: int = 18, axes: int = 8, blocks: int = 40,
            least_rows: int = 256) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: ``query_id``,
    ``rank`` from 1, the neighbour's key and ``score``, the Euclidean distance
    in double precision.  Ties go to the smaller key.

    ``queries`` holds keys of ``vectors``.  Vectors that are null, zero, of an
    unusual length or hold null or non-finite components take no part.  More
    ``blocks`` make smaller windows, and a block has at least about
    ``least_rows`` rows, so small collections are searched completely.  Rows
    that repeat a key count once.
    """
    usable, dimension = _usable(vectors, key, vector)
    id_type = dict(vectors.dtypes)[key]
    empty = vectors.sparkSession.createDataFrame(
        [], f"query_id {id_type}, rank int, `{key}` {id_type}, score double")
    if not dimension:
        return empty
    curves = Curves(dimension, orders, axes)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((3, curves.projection.shape[1]))
        for batch in batches:
            if len(batch):
                at = np.stack(batch["vector"]).astype(float) @ curves.projection
                total += np.stack([np.ones(at.shape[1]) * len(at), at.sum(0), (at * at).sum(0)])
        yield pd.DataFrame({"axis": np.arange(total.shape[1]), "n": total[0], "one": total[1],
                            "two": total[2]})

    sums = (usable.mapInPandas(moments, "axis int, n double, one double, two double")
            .groupBy("axis").agg(*[F.sum(c).alias(c) for c in ("n", "one", "two")])
            .toPandas().sort_values("axis"))
    n = int(sums["n"].iloc[0])
    mean = (sums["one"] / n).to_numpy()
    curves.fit(mean, np.sqrt(np.maximum((sums["two"] / n).to_numpy() - mean ** 2, 0)))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys = curves.keys(np.stack(batch["vector"]).astype(float))
                yield batch.assign(keys=list(keys))

    placed = materialize(usable.mapInPandas(
        keyed, f"id {id_type}, vector {dict(vectors.dtypes)[vector]}, keys array<bigint>"))
    n_blocks = max(1, min(blocks, n // least_rows))
    cuts = [i / n_blocks for i in range(1, n_blocks)]
    each = placed.select("id", "vector", F.posexplode("keys").alias("order", "place"))
    if cuts:
        bounds = {r["order"]: np.array(r["cuts"]) for r in each.groupBy("order").agg(
            F.percentile_approx("place", cuts, 10_000).alias("cuts")).collect()}
    else:
        bounds = {i: np.empty(0) for i in range(orders)}

    def blocked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block = np.zeros(len(batch), np.int64)
            spread = pd.util.hash_array(batch["id"].to_numpy()) % np.uint64(1 << 20)
            for order, cut in bounds.items():
                at = (batch["order"] == order).to_numpy()
                place = batch["place"].to_numpy()[at]
                low, high = np.searchsorted(cut, place), np.searchsorted(cut, place, "right")
                block[at] = low + spread[at].astype(np.int64) * (order + 1) % (high - low + 1)
            yield batch.drop(columns="place").assign(block=block)

    vector_type = dict(vectors.dtypes)[vector]
    rows = each.mapInPandas(
        blocked, f"id {id_type}, vector {vector_type}, order int, block long")
    window = F.explode(F.array(*[F.col("block") + i for i in (-1, 0, 1)]))
    asked = (rows.join(queries.select(F.col(key).alias("id")).distinct(), "id", "left_semi")
             .select(F.col("id").alias("query"), F.col("vector").alias("asked"),
                     F.col("order").alias("in_order"), window.alias("in_block")))

    def search(group: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        group = group.drop_duplicates("id")
        if len(group) and len(asked):
            ids, all_vectors = group["id"].to_numpy(), np.stack(group["vector"]).astype(float)
            for query, v in zip(asked["query"], asked["asked"]):
                distance = np.sqrt(((all_vectors - np.asarray(v, float)) ** 2).sum(axis=1))
                distance[ids == query] = np.inf
                limit = np.partition(distance, min(k, len(ids)) - 1)[min(k, len(ids)) - 1]
                near = np.flatnonzero((distance <= limit) & (distance < np.inf))
                near = near[np.lexsort((ids[near], distance[near]))][:k]
                out.append(pd.DataFrame({"query_id": query, "id": ids[near],
                                         "score": distance[near]}))
        return (pd.concat(out) if out else
                pd.DataFrame({"query_id": [], "id": [], "score": []}))

    found = (rows.groupBy("order", "block").cogroup(asked.groupBy("in_order", "in_block"))
             .applyInPandas(search, f"query_id {id_type}, id {id_type}, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.dropDuplicates(["query_id", "id"])
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
