"""Approximate reports against exact answers computed by brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from domusflow import jobs

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_listings_within_five_percent(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    exact = {r["country"]: r["n"] for r in jobs.impute_country(spark, root).groupBy("country")
             .agg(F.count_distinct("listing_id").alias("n")).collect()}
    approx = {r["country"]: r["approx_listings"] for r in
              jobs.approx_distinct_listings_by_country(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(approx[country] - n) <= 0.05 * n, (country, approx[country], n)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_median_rank(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    star = jobs.star_view(spark, root).where(F.col("price_per_m2").isNotNull())
    values: dict = {}
    for r in star.select("city", "price_per_m2").collect():
        values.setdefault(r["city"], []).append(r["price_per_m2"])
    result = jobs.approx_median_price_per_m2_by_city(spark, root).collect()
    assert {r["city"] for r in result} == set(values)
    for r in result:
        vals = sorted(values[r["city"]])
        n = len(vals)
        assert r["listings"] == n
        allowed = max(1.0, 0.01 * n)
        middle = (n + 1) / 2
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["approx_median"]]
        assert ranks and min(abs(k - middle) for k in ranks) <= allowed, (r["city"], n)
