"""Market prices estimated from attributes, never from a listing's own price.

The listings are dealt to folds by id.  Prices are modelled on a logarithmic scale
by a ridge regression on the attributes plus an effect of the city.  The regression
comes from sums per fold, the effects from fewer sums per city and fold; a fold's model
uses the sums of all other folds, so no price takes part in its own estimate, by way of
the city neither.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.functions.listing import PROPERTY_TYPES
from domusflow.operators.joins import lookup_join, materialize

FOLDS = 5
CITY_PRIOR = 5.0          # a city's effect is drawn to 0 as if by so many listings
RIDGE = 1.0
DEFAULT_PRICE = 100_000.0  # without any other asking price
ESTIMATE_RANGE = (1.0, 1e12)


def _amount(name: str, limit: float) -> Column:
    """ln(1 + x) of an attribute, 0 where it is missing or not a number."""
    x = F.col(name)
    return F.when(x.isNull() | F.isnan(x), 0.0).otherwise(
        F.log1p(F.least(F.greatest(x, F.lit(0.0)), F.lit(limit))))


def attributes() -> list[Column]:
    known = F.coalesce(F.col("surface_m2") > 0, F.lit(False)) & ~F.isnan("surface_m2")
    return [F.lit(1.0), known.cast("double"), _amount("surface_m2", 1e5),
            _amount("num_rooms", 1e3), _amount("num_bathrooms", 1e3), _amount("floor", 1e3),
            _amount("property_age", 1e3),
            *[F.coalesce((F.col("property_type") == t).cast("double"), F.lit(0.0))
              for t in PROPERTY_TYPES]]


def fold_models(priced: DataFrame, names: list[str]) -> list[list[float]]:
    """The regression of each fold from the sums of the others."""
    size = len(names)
    # Row i of the moments: x_i times every attribute, then times the price.
    moments = [F.sum(F.col(a) * F.col(b)) for a in names for b in [*names, "y"]]
    total = np.zeros((FOLDS, size, size + 1))
    for row in priced.groupBy("fold").agg(*moments).collect():  # one row per fold
        total[row["fold"]] = np.reshape(row[1:], (size, size + 1))
    models = []
    for others in total.sum(0) - total:
        if others[0, 0] < 0.5:  # no listing
            models.append([math.log(DEFAULT_PRICE)] + [0.0] * (size - 1))
            continue
        penalty = RIDGE * np.eye(size)
        penalty[0, 0] = 0.0
        models.append(np.linalg.solve(others[:, :size] + penalty, others[:, size]).tolist())
    return models


def estimate_prices(silver: DataFrame) -> DataFrame:
    """(listing_id, asking_price, estimated_price, price_gap) for every row of the
    stored silver with its fill sources; a filled price is no asking price."""
    x = attributes()
    size = len(x)
    rows = silver.select(
        "listing_id", "city", F.pmod(F.xxhash64("listing_id"), F.lit(FOLDS)).cast("int").alias("fold"),
        F.when(F.col("price__source") == "own", F.col("price")).alias("asking_price"),
        *[c.alias(f"x{i}") for i, c in enumerate(x)])
    names = [f"x{i}" for i in range(size)]
    priced = rows.where(F.col("asking_price") > 0).withColumn("y", F.ln("asking_price"))
    models = F.array(*[F.array(*map(F.lit, m)) for m in fold_models(priced, names)])
    # A city's effect needs only the sums of its attributes and prices, not their products.
    sums = materialize(priced.groupBy("city", "fold").agg(
        F.array(*[F.sum(c) for c in [*names, "y"]]).alias("x")))

    def predicted(fold: Column, values: list[Column]) -> Column:
        return sum((v * models[fold][i] for i, v in enumerate(values)), F.lit(0.0))

    # What a city's prices in the other folds exceed the fold's model by.
    fold = F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))
    others = sums.withColumnRenamed("fold", "of").withColumn("fold", fold).where("of != fold")
    excess = F.col("x")[size] - predicted(F.col("fold"), [F.col("x")[i] for i in range(size)])
    cities = others.groupBy("city", "fold").agg(
        (F.sum(excess) / (F.sum(F.col("x")[0]) + CITY_PRIOR)).alias("effect"))

    low, high = (F.lit(v) for v in ESTIMATE_RANGE)
    log_price = predicted(F.col("fold"), [F.col(n) for n in names]) + F.coalesce("effect", F.lit(0.0))
    priced_rows = lookup_join(rows, cities, ["city", "fold"]).select(
        "listing_id", "asking_price",
        # Cents, so that the order in which sums were added does not show.
        F.round(F.greatest(low, F.least(high, F.exp(log_price))), 2).alias("estimated_price"))
    return priced_rows.withColumn("price_gap", F.col("asking_price") / F.col("estimated_price") - 1)
