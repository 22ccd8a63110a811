"""A price index per country for a constant mix of homes.

The logarithm of each asking price per square metre is explained by an effect of
its month and one of its segment (city and property type), by least squares.  The
segments' effects drop out when months are compared within segments only: two
months are linked by what they have in common, with the difference of their means.
What is left to solve per country has one unknown for each month.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT = ["country", "city", "property_type"]


def month_indices(links: pd.DataFrame) -> pd.DataFrame:
    """The index of each of one country's months, 100 in the first one and missing
    where no chain of common segments leads to it.

    ``links`` has a row for each month (``other`` missing, ``weight`` its listings)
    and one for each two months that share a segment.
    """
    alone = links["other"].isna()
    months = links[alone].sort_values("month")
    pairs = links[~alone]
    place = pd.Series(range(len(months)), index=months["month"])
    a, b = place[pairs["month"]].to_numpy(), place[pairs["other"].astype(int)].to_numpy()
    weights = np.zeros((len(months), len(months)))
    weights[a, b] = weights[b, a] = pairs["weight"]
    gaps = np.zeros(len(months))
    np.add.at(gaps, a, pairs["gap"].to_numpy())
    np.add.at(gaps, b, -pairs["gap"].to_numpy())

    linked = np.arange(len(months)) == 0
    while (wider := linked | (weights[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = wider
    effects = np.where(linked, 0.0, np.nan)
    rest = np.flatnonzero(linked)[1:]
    system = np.diag(weights.sum(axis=1)) - weights
    effects[rest] = np.linalg.solve(system[np.ix_(rest, rest)], gaps[rest])
    return pd.DataFrame({
        "country": months["country"].to_numpy(), "number": months["month"].to_numpy(),
        "listings": months["weight"].astype("int64").to_numpy(),
        "value": 100 * np.exp(effects)})


def market_price_index(silver: DataFrame) -> DataFrame:
    """(country, month, listings, price_index) from the stored silver with its fill
    sources.

    Only listings with a price, surface and date of their own take part, and only
    with a city, a type and a finite price per square metre above 0.
    """
    own = [F.col(f"{c}__source") == "own" for c in ("price", "surface_m2", "listing_date")]
    price = F.col("price_per_m2")
    cells = (silver.where(own[0] & own[1] & own[2] & (price > 0) & (price < float("inf")))
             .where("city is not null and property_type is not null")
             .groupBy(*SEGMENT, (F.year("listing_date") * 12 + F.month("listing_date") - 1)
                      .alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg(F.ln(price)).alias("mean")))
    # A segment has no more cells than there are months.
    segments = cells.groupBy(*SEGMENT).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("month", "n", "mean")).alias("cells"))
    pairs = (segments.select("country", "total", "cells", F.explode("cells").alias("a"))
             .select("country", "total", "a", F.explode("cells").alias("b"))
             .where("a.month < b.month")
             .withColumn("weight", F.col("a.n") * F.col("b.n") / F.col("total"))
             .groupBy("country", F.col("a.month").alias("month"), F.col("b.month").alias("other"))
             .agg(F.sum("weight").alias("weight"),
                  F.sum(F.col("weight") * (F.col("a.mean") - F.col("b.mean"))).alias("gap")))
    months = cells.groupBy("country", "month").agg(F.sum("n").cast("double").alias("weight"))
    links = pairs.unionByName(months.select("country", "month", F.lit(None).cast("int").alias("other"),
                                            "weight", F.lit(0.0).alias("gap")))
    found = links.groupBy("country").applyInPandas(
        month_indices, "country string, number int, listings long, value double")
    return found.select(
        "country", F.expr("make_date(number div 12, number % 12 + 1, 1)").alias("month"),
        "listings", F.when(~F.isnan("value"), F.col("value")).alias("price_index"))
