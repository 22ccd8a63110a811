"""Listings that advertise the same home under different ids.

Two listings of one city and type are taken for the same home if their traits agree
more than chance explains.  An agreement on a trait counts by how rarely any two
listings agree on it; a contradiction counts against; a missing value counts nothing,
and neither does one that was filled in.  The more listings a market has, the more
evidence a match needs: the expected number of matches by chance stays the same.

Listings with all traits equal are compared once for all of them.  Others
meet if they agree on two of their three most telling traits (surface, construction
year, neighborhood) and on the floor or the number of rooms.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.operators.components import connected_groups
from domusflow.operators.joins import lookup_join, materialize

MARKET = ["city", "property_type"]
TELLING, SUPPORTING = ["surface_m2", "year_built", "neighborhood"], ["floor", "num_rooms"]
TRAITS = TELLING + SUPPORTING + ["num_bathrooms", "heating_type", "energy_rating", "parking"]
CONTRADICTION = 2.0   # about how much rarer it is that one home is described in two ways
CHANCE_MATCHES = 0.05  # expected in a market


def known_traits(silver: DataFrame) -> DataFrame:
    """The traits of each listing as text, without filled values."""
    def own(name: str) -> Column:
        value = F.round(name) if name == "surface_m2" else F.col(name)
        return F.when(F.col(f"{name}__source") == "own", value.cast("string")).alias(name)

    return silver.where(F.col("city").isNotNull() & F.col("property_type").isNotNull()).select(
        "listing_id", *MARKET, *[own(t) for t in TRAITS])


def agreement_weights(traits: DataFrame) -> dict[str, float]:
    """For each trait, minus the logarithm of how often two listings agree on it."""
    pairs = F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS])
    counts = (traits.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("trait", "value").agg(F.count(F.lit(1)).cast("double").alias("n")))
    rows = counts.groupBy("trait").agg(F.sum(F.col("n") ** 2), F.sum("n")).collect()
    return dict.fromkeys(TRAITS, 0.0) | {t: -math.log(squares / n ** 2) for t, squares, n in rows}


def relisted_properties(silver: DataFrame) -> DataFrame:
    """(home_id, listing_id, listings) for each listing of a home that has several:
    ``home_id`` is the smallest of their ids and ``listings`` their number."""
    traits = materialize(known_traits(silver))
    weights = agreement_weights(traits)
    market = traits.groupBy(*MARKET).agg(F.count(F.lit(1)).cast("double").alias("n"))
    needed = market.select(*MARKET, (F.log(F.col("n") ** 2 / 2) - math.log(CHANCE_MATCHES))
                           .alias("needed"))
    # One description for all listings that share it, if it can identify a home.
    known = reduce(Column.__add__, [F.when(F.col(t).isNotNull(), w).otherwise(0.0)
                                    for t, w in weights.items()])
    alike = traits.groupBy(*MARKET, *TRAITS).agg(F.min("listing_id").alias("first"))
    alike = materialize(lookup_join(alike, needed, MARKET).where(known >= F.col("needed")))

    same = reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
                                   for c in [*MARKET, *TRAITS]])
    copies = traits.alias("a").join(alike.alias("b"), same).select("listing_id", "first")

    keys = []
    for strong, weak in product(combinations(TELLING, 2), SUPPORTING):
        parts = [*strong, weak]
        complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in parts])
        keys.append(F.when(complete, F.xxhash64(F.lit("+".join(parts)), *MARKET, *parts)))
    met = alike.withColumn("key", F.explode(F.array_compact(F.array(*keys))))
    a, b = met.alias("a"), met.alias("b")

    def evidence(trait: str, weight: float) -> Column:
        agree = F.col(f"a.{trait}") == F.col(f"b.{trait}")
        return F.when(agree, weight).when(~agree, -CONTRADICTION).otherwise(0.0)

    score = reduce(Column.__add__, [evidence(t, w) for t, w in weights.items()])
    one_market = reduce(Column.__and__, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in MARKET])
    matches = a.join(b, F.col("a.key") == F.col("b.key")).where(
        (F.col("a.first") < F.col("b.first")) & one_market & (score >= F.col("a.needed"))).select(
        F.col("a.first").alias("listing_id"), F.col("b.first").alias("first"))

    homes = materialize(connected_groups(copies.union(matches), "listing_id", "first"))
    sizes = homes.groupBy("group").agg(F.count(F.lit(1)).alias("listings"))
    return homes.join(sizes, "group").select(F.col("group").alias("home_id"),
                                             F.col("id").alias("listing_id"), "listings")
