"""Histories, price estimates and relisted homes."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from domusflow import jobs
from domusflow.operators.components import connected_groups
from domusflow.plans import pricing
from domusflow.plans.comparables import _shelves_to_search, comparable_listings
from domusflow.plans.price_index import market_price_index
from domusflow.plans.pricing import estimate_prices
from domusflow.plans.relistings import relisted_properties
from domusflow.plans.statistics import prepare_raw
from domusflow.sources.schemas import (AUDITED_COLUMNS, LISTING_RAW, SILVER_STORED, TYPE_BOUNDS)


def test_estimates_are_useful_and_ignore_the_own_price(spark, data_dir):
    silver = jobs._current_silver(spark, f"{data_dir}/sf0.01", with_sources=True)
    got = {r["listing_id"]: r for r in estimate_prices(silver).collect()}
    assert len(got) == silver.count()
    assert all(r["estimated_price"] > 0 and math.isfinite(r["estimated_price"]) for r in got.values())
    asked = {i: r["asking_price"] for i, r in got.items() if r["asking_price"]}
    middle = statistics.median(asked.values())
    error = statistics.median(abs(math.log(p / got[i]["estimated_price"])) for i, p in asked.items())
    plain = statistics.median(abs(math.log(p / middle)) for p in asked.values())
    assert error <= 0.75 * plain

    changed = sorted(asked)[7]
    mistyped = silver.withColumn("price", F.when(F.col("listing_id") == changed, F.col("price") * 1e4)
                                 .otherwise(F.col("price")))
    after = {r["listing_id"]: r["estimated_price"] for r in estimate_prices(mistyped).collect()}
    assert after[changed] == pytest.approx(got[changed]["estimated_price"], abs=0.011)
    assert any(after[i] != got[i]["estimated_price"] for i in got)


def stored_silver(spark, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SILVER_STORED.fields) for r in rows],
                                 SILVER_STORED)


def test_estimates_without_prices_or_attributes(spark):
    own = {f"{c}__source": "own" for c in AUDITED_COLUMNS}
    rows = [{"listing_id": 1} | own, {"listing_id": 2, "surface_m2": float("nan"), "num_rooms": 1e300} | own]
    assert [r["estimated_price"] > 0 for r in estimate_prices(stored_silver(spark, rows)).collect()] == [True] * 2
    rows.append({"listing_id": 3, "price": 5000.0, "city": "Nowhere", "property_type": "tent"} | own)
    got = {r["listing_id"]: r for r in estimate_prices(stored_silver(spark, rows)).collect()}
    assert got[3]["asking_price"] == 5000.0 and all(r["estimated_price"] > 0 for r in got.values())
    assert estimate_prices(stored_silver(spark, [])).count() == 0


def test_price_index_is_that_of_a_regression_on_all_listings(spark):
    rng = random.Random(8)
    own = {f"{c}__source": "own" for c in AUDITED_COLUMNS}

    def home(country, city, month, **changed):
        return own | {"country": country, "city": city, "property_type": rng.choice(["house", "loft"]),
                      "listing_date": dt.date(2023 + month // 12, month % 12 + 1, rng.randint(1, 28)),
                      "price_per_m2": rng.uniform(500, 9000)} | changed

    # Rome was on offer in the first months and Turin in the last ones only.
    rows = [home("France", rng.choice("abcde"), rng.randint(0, 17)) for _ in range(300)]
    rows += [home("Italy", "Rome", m) for m in (0, 1, 1, 2, 2, 0) for _ in range(5)]
    rows += [home("Italy", "Turin", m) for m in (7, 8, 8)] + [home("Spain", "Madrid", 3)]
    n = len(rows)
    rows += [home("France", "a", 30, price__source="global"), home("France", None, 30),
             home("France", "a", 30, price_per_m2=None), home("France", "a", 30, price_per_m2=0.0),
             home("France", "a", 30, price_per_m2=float("nan"))]
    rows = [r | {"listing_id": i} for i, r in enumerate(rows)]

    def indices(listings):
        got = market_price_index(stored_silver(spark, listings)).collect()
        return {(r["country"], r["month"]): (r["listings"], r["price_index"]) for r in got}

    got = indices(rows)
    first_day = [r["listing_date"].replace(day=1) for r in rows]
    assert {k: v[0] for k, v in got.items()} == {
        k: sum((r["country"], day) == k for r, day in zip(rows[:n], first_day))
        for k in {(r["country"], day) for r, day in zip(rows[:n], first_day)}}
    french = [(r, day) for r, day in zip(rows[:n], first_day) if r["country"] == "France"]
    months = sorted({day for _, day in french})
    segments = sorted({(r["city"], r["property_type"]) for r, _ in french})
    x = np.array([[day == m for m in months[1:]] + [(r["city"], r["property_type"]) == s for s in segments]
                  for r, day in french], float)
    effects = np.linalg.lstsq(x, np.log([r["price_per_m2"] for r, _ in french]), rcond=None)[0]
    for month, effect in zip(months, [0.0, *effects]):
        assert got["France", month][1] == pytest.approx(100 * math.exp(effect), rel=1e-9)
    assert got["Spain", dt.date(2023, 4, 1)] == (1, 100.0)
    assert got["Italy", dt.date(2023, 1, 1)][1] == 100.0
    assert got["Italy", dt.date(2023, 8, 1)][1] is got["Italy", dt.date(2023, 9, 1)][1] is None
    dearer = [r | {"price_per_m2": r["price_per_m2"] * 7} if r["price_per_m2"] and
              (r["city"], r["property_type"]) == ("b", "loft") else r for r in rows]
    assert all(v[1] == pytest.approx(got[k][1], rel=1e-9) for k, v in indices(dearer).items() if v[1])
    assert indices([]) == {}


def test_price_estimates_keep_one_sum_an_attribute_for_each_city(spark, monkeypatch):
    """Products of attributes are summed per fold only: there may be many cities."""
    kept = []
    monkeypatch.setattr(pricing, "materialize", lambda df: kept.append(df) or df)
    own = {"price__source": "own", "property_type": "house", "surface_m2": 50.0}
    rows = [own | {"listing_id": i, "city": f"c{i % 7}", "price": 1000.0 + i} for i in range(50)]
    assert estimate_prices(stored_silver(spark, rows)).count() == 50
    assert {len(r["x"]) for r in kept[0].collect()} == {len(pricing.attributes()) + 1}


def test_comparables_are_those_of_comparing_all(spark):
    rng, nan, inf = random.Random(12), float("nan"), float("inf")
    rows = [{"listing_id": i, "country": "France", "price": float(rng.randint(1000, 9000)),
             "city": rng.choice(["Paris"] * 20 + ["Lyon", "Nice", None]),
             "property_type": rng.choice(["house", "house", "loft"]),
             "surface_m2": rng.choice([None, nan, inf, 50.0, 50.0] + [rng.randint(20, 90) / 2] * 9),
             "year_built": rng.choice([None, nan, 1990.0, 1990.0, float(rng.randint(1980, 2000))]),
             "price__source": rng.choice(["own", "own", "global"])} for i in range(500)]
    rows += [{"listing_id": 900 + i, "country": "Italy", "city": "Rome", "property_type": "loft",
              "surface_m2": s, "price": 5000.0, "price__source": "own"}
             for i, s in enumerate([nan, None, inf, 40.0])]

    def apart(a, b):
        distance = nan if a is None or b is None else abs(a - b)
        return (math.isnan(distance), 0 if math.isnan(distance) else distance)

    expected = []
    for r in rows:
        market = [o for o in rows if o is not r and o["price__source"] == "own" and r["city"] and all(
            o[c] == r[c] for c in ("country", "city", "property_type"))]
        market.sort(key=lambda o: (apart(o["surface_m2"], r["surface_m2"]),
                                   apart(o.get("year_built"), r.get("year_built")), o["listing_id"]))
        expected += [(r["listing_id"], i + 1, o["listing_id"], o["price"])
                     for i, o in enumerate(market[:5])]
    got = comparable_listings(stored_silver(spark, rows)).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert comparable_listings(stored_silver(spark, [])).count() == 0


def test_comparables_are_sought_no_further_than_needed(spark):
    """Many homes on offer at 50 m2, few at other surfaces."""
    homes = [(1, 50.0, True)] * 8 + [(1, float(s), True) for s in range(51, 80)] + [(1, 90.0, False)]
    df = spark.createDataFrame(homes, "market long, surface double, priced boolean")
    shelves = {r["surface"]: sorted(r["shelves"]) for r in _shelves_to_search(df).collect()}
    assert shelves[50.0] == [50.0]
    assert shelves[51.0] == [50.0, 51.0, 52.0]
    assert shelves[65.0] == [62.0, 63.0, 64.0, 65.0, 66.0, 67.0, 68.0]
    assert shelves[90.0] == [float(s) for s in range(74, 80)]


def test_planted_relistings_are_found(spark):
    rng, rows = random.Random(4), []
    own = {f"{c}__source": "own" for c in AUDITED_COLUMNS}

    def home(i):
        return own | {
            "listing_id": i, "city": rng.choice(["Paris", "Paris", "Rome", "Turin"]),
            "property_type": rng.choice(["apartment", "house"]),
            "surface_m2": float(rng.randint(20, 200)), "year_built": float(rng.randint(1900, 2024)),
            "neighborhood": f"n{rng.randint(1, 60)}", "floor": float(rng.randint(0, 9)),
            "num_rooms": float(rng.randint(1, 6)), "num_bathrooms": float(rng.randint(1, 3)),
            "heating_type": rng.choice(["gas", "oil", "wood"]), "parking": rng.choice(["YES", "NO"]),
            "energy_rating": rng.choice("ABCDEFG")}

    rows = [home(i) for i in range(3000)]
    planted = {}
    for i in range(0, 300, 2):  # advertised again, some twice, with a trait changed or missing
        for copy in range(1 + (i % 10 == 0)):
            again = rows[i] | {"listing_id": 10_000 + 10 * i + copy}
            trait = rng.choice(["surface_m2", "floor", "energy_rating", "parking", "neighborhood"])
            again |= rng.choice([{}, {trait: home(0)[trait]}, {f"{trait}__source": "group"}])
            rows.append(again)
            planted[again["listing_id"]] = i
    # Nothing is known about these, so nothing tells that they are one home.
    rows += [{"listing_id": 50_000 + i, "city": "Paris", "property_type": "house"} for i in range(50)]
    got = {r["listing_id"]: r for r in relisted_properties(stored_silver(spark, rows)).collect()}
    found = sum(i in got and got[i]["home_id"] == original for i, original in planted.items())
    true_ids = set(planted) | set(planted.values())
    assert found >= 0.95 * len(planted)
    assert sum(i in true_ids for i in got) >= 0.98 * len(got)
    sizes = {}
    for r in got.values():
        sizes.setdefault(r["home_id"], []).append(r)
    assert all({r["listings"] for r in group} == {len(group)} and len(group) > 1
               and min(r["listing_id"] for r in group) == home for home, group in sizes.items())


def test_connected_groups(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(100, 160)] + [(300, i) for i in range(200, 420)]
    links += [(rng.randint(500, 900), rng.randint(500, 900)) for _ in range(250)]
    links += [(5, 5), (None, 7), (8, 9), (9, 8), (8, 9)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    rng.shuffle(links)
    got = connected_groups(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert sorted(tuple(r) for r in got) == sorted((x, find(x)) for x in root)
