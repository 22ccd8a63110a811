"""Generic operators against brute-force answers on made-up rows."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from domusflow.operators.checks import null_counts, repeated_keys, values_outside
from domusflow.operators.dedup import SortKey, first_per_key
from domusflow.operators.keys import assign_dense_keys
from domusflow.operators.medians import exact_median
from domusflow.operators.modes import group_mode


def _groups_and_values(seed: int):
    rnd = random.Random(seed)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 101), ("d", 1000), (None, 7)):
        for _ in range(n):
            rows.append((g, rnd.choice([rnd.uniform(0, 100), float(rnd.randint(0, 5))])))
    rows.append(("e", None))  # a group with no value gets no row
    return rows


def test_exact_median_matches_brute_force(spark):
    rows = _groups_and_values(1)
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    # The last setting brackets nothing around a coarse sketch, so most
    # groups go through the exact fallback.
    for accuracy, bracket in ((10_000, None), (10, None), (10, 0.0)):
        got = {r["g"]: (r["n"], r["m"]) for r in
               exact_median(df, ["g"], "v", "m", "n", accuracy=accuracy,
                            bracket=bracket).collect()}
        want = {}
        for g in {r[0] for r in rows}:
            vals = [v for k, v in rows if k == g and v is not None]
            if vals:
                want[g] = (len(vals), statistics.median(vals))
        assert got.keys() == want.keys()
        for g in want:
            assert got[g][0] == want[g][0]
            assert abs(got[g][1] - want[g][1]) < 1e-9


def test_exact_median_keeps_empty_groups_when_asked(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), (None, 2.0)],
                               "g string, v double")
    got = {r["g"]: (r["n"], r["m"]) for r in
           exact_median(df, ["g"], "v", "m", "n", include_empty_groups=True).collect()}
    assert got == {"a": (2, 2.0), "b": (0, None), None: (1, 2.0)}


def test_exact_median_without_groups(spark):
    rows = _groups_and_values(2)
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_median(df, [], "v", "m", "n").collect()
    vals = [v for _, v in rows if v is not None]
    assert len(got) == 1
    assert got[0]["n"] == len(vals)
    assert abs(got[0]["m"] - statistics.median(vals)) < 1e-9
    empty = exact_median(df.where("v > 1e9"), [], "v", "m", "n").collect()
    assert empty == []


def test_dense_keys_match_sorted_distinct(spark):
    rnd = random.Random(3)
    values = [(rnd.choice(["x", "y", None]), rnd.choice(["b", "a", "é", "Z", None]))
              for _ in range(300)]
    df = spark.createDataFrame(values, "p string, q string").repartition(7)
    got = [(r["k"], r["p"], r["q"]) for r in
           assign_dense_keys(df, ["p", "q"], "k").orderBy("k").collect()]

    def order(t):
        return tuple((x is None, x or "") for x in t)

    distinct = sorted(set(values), key=order)
    assert got == [(i + 1, p, q) for i, (p, q) in enumerate(distinct)]


def test_first_per_key_is_independent_of_partitioning(spark):
    rows = [(1, "2023-01-01", 10.0, "b"), (1, "2023-01-01", 10.0, "a"), (1, "2022-01-01", 99.0, "c"),
            (2, None, 5.0, "x"), (2, "2020-01-01", None, "y"), (3, None, None, None)]
    df = spark.createDataFrame(rows, "id long, d string, p double, t string").withColumn(
        "d", F.to_date("d"))
    order = [SortKey("d", True), SortKey("p", True), SortKey("t")]
    results = set()
    for parts in (1, 3, 6):
        out = first_per_key(df.repartition(parts), "id", order).orderBy("id").collect()
        results.add(tuple(tuple(r) for r in out))
    assert len(results) == 1
    out = {r["id"]: r["t"] for r in first_per_key(df, "id", order).collect()}
    assert out == {1: "a", 2: "y", 3: None}


def test_group_mode_ties_go_to_smallest_value(spark):
    df = spark.createDataFrame([("k", "b"), ("k", "a"), ("k", "b"), ("k", "a"), ("j", None),
                                (None, "z")], "k string, v string")
    got = {r["k"]: (r["m"], r["votes"]) for r in
           group_mode(df, ["k"], "v", "m", donor=F.col("v").isNotNull()).collect()}
    assert got == {"k": ("a", 2), None: ("z", 1)}


def test_checks(spark):
    df = spark.createDataFrame([(1, "ok"), (1, "bad"), (None, None), (2, "ok")],
                               "id long, s string")
    assert {r["column_name"]: r["null_count"] for r in null_counts(df).collect()} == {
        "id": 1, "s": 1}
    assert [tuple(r) for r in repeated_keys(df, "id").collect()] == [(1, 2)]
    assert [tuple(r) for r in values_outside(df, {"s": ["ok"]}).collect()] == [("s", "bad", 1)]
