"""Connected groups of linked ids, with work that shuffles links only.

Links are rewired until every id points straight at the smallest id of its group.
A round has two halves: each id links its larger neighbours to the smallest one
(itself included), then its smaller neighbours and itself.  Neither half parts or joins
groups, and the number of rounds grows with the logarithm of the group's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.operators.joins import materialize


def _rewired(links: DataFrame) -> DataFrame:
    """From (high, low) links: every id and its smaller neighbours, linked to the
    smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return (moved.where("high > low").union(least.select("high", F.col("least").alias("low")))
            .distinct())


def _spread(links: DataFrame) -> DataFrame:
    """From (high, low) links: every id's larger neighbours, linked to the smallest
    of its neighbours and itself."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (links.join(least.withColumnRenamed("high", "low"), "low", "left")
            .select("high", F.coalesce("least", "low").alias("low")).distinct())


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, group): the smallest id connected with each id that has a link to
    another one.  Links may repeat and point either way; NULLs link nothing."""
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"),
                                                     F.least(a, b).alias("low")).distinct()
    state, pairs = None, materialize(pairs)
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            break
        state, pairs = now, materialize(_rewired(_spread(pairs)))
    roots = pairs.select(F.col("low").alias("id"), F.col("low").alias("group")).distinct()
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("group")).union(roots)
