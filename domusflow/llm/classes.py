"""Classes of alike items from shared hash buckets.

Items that share a bucket are candidates.  In small buckets all pairs are
compared.  In large ones the members are first compared with the few most
typical ones, one after the other: in a group of near copies, those are the
original or the copies nearest to it, which nearly all others are alike.
Verified links join items into classes.  Members of a large bucket that are
then still in different classes are compared with one another, so the classes
are those of comparing all pairs, while the pairs inside a class are spared.

Thousands of items may share most buckets and yet not be alike, for example
texts with a common passage.  For these a caller can name finer keys, of which
alike items still have one in common.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.llm.tables import materialize, stored
from domusflow.operators.joins import bounded

PIVOTS = 3
SMALL_BUCKET = 4
BLOCK = 1000
Compare = Callable[[DataFrame], DataFrame]
Keys = Callable[[DataFrame], DataFrame]


def alike_classes(keys: DataFrame, prepare: Callable[[DataFrame], Compare],
                  similarity: float, finer: Keys | None = None,
                  every: DataFrame | None = None) -> DataFrame:
    """The class of every node that is alike another: (``node``, ``root``).

    ``keys`` has ``node``, ``bucket``, ``size`` and ``rank``, which is lowest for
    typical nodes.  Of two alike nodes, the smaller has at least ``similarity``
    times the size of the larger.  ``prepare`` takes the nodes that have
    candidates and returns the comparison: from distinct pairs (``node``,
    ``pivot``) to those alike.

    ``finer`` takes the nodes of large buckets that hold several classes and
    returns new keys for them: ``node``, ``bucket``, ``size`` and ``left``, the
    most that the node can share with another one if this is the first key that
    they have in common.

    ``every`` has the columns ``node``, ``bucket`` and ``size`` of all buckets, if
    those of ``keys`` are only a choice that joins most alike nodes.  Members of any
    of them that are then still in different classes are compared.
    """
    shared = (keys.groupBy("bucket").agg(F.min("node").alias("one"), F.max("node").alias("other"),
                                         F.count(F.lit(1)).alias("n"))
              .where("one != other").select("bucket", (F.col("n") > SMALL_BUCKET).alias("large")))
    members = materialize(keys.join(shared, "bucket").distinct())
    alike = prepare(members.select("node").distinct())
    near = (F.least("size", "pivot_size") * (1 + 1e-9)
            >= similarity * F.greatest("size", "pivot_size"))

    def linked(pairs: DataFrame) -> DataFrame:
        return materialize(alike(pairs.where(near).select("node", "pivot").distinct()))

    small = members.where("not large").select("bucket", "node", "size")
    links = [linked(small.join(_as_pivots(small), "bucket").where("node > pivot"))]
    large = members.where("large").drop("large")
    pivots_left, left = large, large.select("node", "bucket", "size")
    for _ in range(PIVOTS):
        pivots = materialize(pivots_left.groupBy("bucket")
                             .agg(F.min(F.struct("rank", "node", "size")).alias("first"))
                             .select("bucket", F.col("first.node").alias("pivot"),
                                     F.col("first.size").alias("pivot_size")))
        pairs = left.join(pivots, "bucket").where("node != pivot")
        links.append(linked(pairs))
        left = materialize(pairs.join(links[-1], ["node", "pivot"], "left_anti")
                           .select("node", "bucket", "size"))
        pivots_left = pivots_left.join(pivots.select("bucket", F.col("pivot").alias("node")),
                                       ["bucket", "node"], "left_anti")
    found = reduce(DataFrame.union, links).distinct()
    roots = materialize(classes_of(found))
    rest = large if every is None else every
    mixed = _mixed_buckets(rest.withColumn("left", F.col("size")), roots)
    if finer is not None:
        mixed = _mixed_buckets(finer(mixed.select("node").distinct()), roots)
    bridges = linked(_pairs_across(mixed, similarity))
    return roots if bridges.isEmpty() else classes_of(found.union(bridges))


def _as_pivots(members: DataFrame) -> DataFrame:
    return members.withColumnsRenamed({"node": "pivot", "size": "pivot_size"})


def _mixed_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with their class, the
    bucket's largest class and the numbers of blocks to deal its members into."""
    placed = stored(members.join(roots, "node", "left").select(
        "bucket", "node", "size", "left", F.coalesce("root", "node").alias("root")))
    # Most buckets hold one class, so they go before whole rows are shuffled.
    several, _ = bounded(placed.groupBy("bucket")
                         .agg(F.min("root").alias("least"), F.max("root").alias("most"))
                         .where("least != most").select("bucket"))
    placed = placed.join(several, "bucket", "left_semi")
    mixed = (placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("main"),
                                    F.sum("n").alias("n"))
             .where(F.col("n") > F.col("main.n"))
             .select("bucket", F.col("main.root").alias("main"),
                     F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("rows"),
                     F.ceil(F.col("n") / BLOCK).alias("columns")))
    return placed.join(mixed, "bucket")


def _pairs_across(placed: DataFrame, similarity: float) -> DataFrame:
    """Pairs of members of one bucket that are in different classes and can share
    enough to be alike.

    All members outside a bucket's largest class meet all others.  Both sides
    are dealt into blocks, so that no task gets a whole bucket.
    """
    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks))

    def each(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    outside = placed.where("root != main").select(
        "bucket", "node", "size", "left", "root", own("rows").alias("row"),
        each("columns").alias("column"))
    others = _as_pivots(placed.select(
        "bucket", "node", "size", F.col("left").alias("pivot_left"),
        F.col("root").alias("pivot_root"), (F.col("root") == F.col("main")).alias("in_main"),
        each("rows").alias("row"), own("columns").alias("column")))
    # What both share is at least this part of their sizes together.
    enough = (F.least("left", "pivot_left") * (1 + 1e-9)
              >= similarity / (1 + similarity) * (F.col("size") + F.col("pivot_size")))
    return (outside.join(others, ["bucket", "row", "column"]).where(enough)
            .where("root != pivot_root and (in_main or node > pivot)"))


def classes_of(links: DataFrame) -> DataFrame:
    """The class of every linked node: (``node``, ``root``), where the root is
    one of the nodes of the class.

    A node's links all meet in its class, so each of its pivots is tied to the
    smallest one.  Most ties repeat, or tie a pivot to itself; what is left is
    a small graph, in which the smallest label spreads until nothing changes.
    """
    ends = links.select("node", "pivot").union(
        links.select(F.col("pivot").alias("node"), "pivot")).distinct()
    first = materialize(ends.groupBy("node").agg(F.min("pivot").alias("first")))
    ties = (links.join(first, "node").select(F.col("pivot").alias("a"), F.col("first").alias("b"))
            .union(first.select(F.col("node").alias("a"), F.col("first").alias("b"))
                   .join(links.select(F.col("pivot").alias("a")).distinct(), "a", "left_semi"))
            .where("a != b").distinct())
    both = materialize(ties.union(ties.select("b", "a")).distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("other"))
                         .select("a", F.least("a", "other").alias("label")))
    while not labels.isEmpty():
        near = (both.join(labels.select(F.col("a").alias("b"), "label"), "b")
                .groupBy("a").agg(F.min("label").alias("near")))
        # A label is itself a node, whose own label may be smaller still.
        further = labels.select(F.col("a").alias("label"), F.col("label").alias("further"))
        after = materialize(
            labels.join(near, "a").join(further, "label", "left")
            .select("a", F.least("label", "near", "further").alias("after"),
                    (F.least("label", "near", "further") != F.col("label")).alias("changed")))
        labels = after.select("a", F.col("after").alias("label"))
        if after.where("changed").isEmpty():
            break
    return (first.join(labels.select(F.col("a").alias("first"), "label"), "first", "left")
            .select("node", F.coalesce("label", "first").alias("root")))
