import random

import pytest
from pyspark.sql import functions as F

from domusflow.llm import classes


def classes_by_all_pairs(buckets, alike):
    root = {n: n for members in buckets.values() for n in members}
    for members in buckets.values():
        for a in members:
            for b in members:
                if a < b and alike(a, b) and root[a] != root[b]:
                    old, new = root[a], root[b]
                    root = {n: new if r == old else r for n, r in root.items()}
    groups = {}
    for n, r in root.items():
        groups.setdefault(r, set()).add(n)
    return {frozenset(g) for g in groups.values() if len(g) > 1}


@pytest.mark.parametrize("block", [4, 1000])
def test_chains_and_bridges_join_as_by_all_pairs(spark, monkeypatch, block):
    """Nodes are numbers, alike if they differ by at most 10: a chain of versions
    links ends that are not alike, and some nodes are alike two pivots."""
    monkeypatch.setattr(classes, "BLOCK", block)
    rng = random.Random(8)
    buckets = {0: [0, 10, 20, 500, 1000], 1: [2000 + 9 * i for i in range(40)],
               2: [3000, 3008, 3016, 3024, 3032, 3040], 3: [1, 4000], 4: [5000, 5001, 5012]}
    buckets |= {i: rng.sample(range(10_000 * i, 10_000 * i + 400), 30) for i in range(5, 25)}
    # The typical nodes of a bucket are those that come first in a random order.
    rows = [(n, b, 1.0, rng.randrange(100)) for b, members in buckets.items() for n in members]
    keys = spark.createDataFrame(rows, "node long, bucket long, size double, rank int")
    got = classes.alike_classes(
        keys, lambda nodes: lambda pairs: pairs.where("abs(node - pivot) <= 10"), 0.8)
    found = {frozenset(r["nodes"]) for r in
             got.groupBy("root").agg(F.collect_set("node").alias("nodes")).collect()}
    assert found == classes_by_all_pairs(buckets, lambda a, b: abs(a - b) <= 10)
