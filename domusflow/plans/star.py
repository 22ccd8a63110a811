"""Gold layer: three deduplicated dimensions and the listing fact.

Each dimension holds one row per distinct natural key of silver, numbered
with dense surrogate keys in natural-key order (NULLs last).  The fact has
exactly one row per silver listing: the keys are looked up by plain equality,
so a listing with a NULL natural-key part keeps its row with a NULL key.
Dimensions are broadcast to the fact join after a row-count check; a
dimension too large for that (locations grow with the feed) is joined with a
shuffle, where AQE splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.operators.joins import lookup_join
from domusflow.operators.keys import assign_dense_keys

LOCATION_KEY = ["country", "city", "neighborhood"]
PROPERTY_KEY = ["property_type", "condition", "heating_type", "parking", "energy_rating"]
DATE_KEY = ["listing_date"]

FACT_MEASURES = ["surface_m2", "num_rooms", "num_bathrooms", "floor", "year_built",
                 "property_age", "price", "price_per_m2"]


@dataclass
class Star:
    dim_location: DataFrame
    dim_property: DataFrame
    dim_date: DataFrame
    fact_listing: DataFrame


def dim_location(silver: DataFrame) -> DataFrame:
    return assign_dense_keys(silver, LOCATION_KEY, "location_key")


def dim_property(silver: DataFrame) -> DataFrame:
    return assign_dense_keys(silver, PROPERTY_KEY, "property_key")


def dim_date(silver: DataFrame) -> DataFrame:
    dates = silver.where(F.col("listing_date").isNotNull())
    keyed = assign_dense_keys(dates, DATE_KEY, "date_key")
    d = F.col("listing_date")
    return keyed.select("date_key", "listing_date", F.year(d).alias("year"),
                        F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
                        F.quarter(d).alias("quarter"))


def lookup_dimension_keys(silver: DataFrame, location: DataFrame, prop: DataFrame,
                          date: DataFrame, stored: bool = False) -> DataFrame:
    """Silver rows with location_key, property_key and date_key attached by
    plain equality on the natural keys (a NULL part matches nothing).
    ``stored`` says the dimensions are read from storage (only counted
    before the broadcast decision, not materialised again)."""
    store = not stored
    out = lookup_join(silver, location, LOCATION_KEY, store=store)
    out = lookup_join(out, prop, PROPERTY_KEY, store=store)
    return lookup_join(out, date.select("date_key", "listing_date"), DATE_KEY, store=store)


def fact_listing(keyed: DataFrame) -> DataFrame:
    return keyed.select("listing_id", "date_key", "location_key", "property_key",
                        *FACT_MEASURES, "listing_date")


def build_star(silver: DataFrame) -> Star:
    """The four gold tables from a (stored) silver table."""
    location, prop, date = dim_location(silver), dim_property(silver), dim_date(silver)
    fact = fact_listing(lookup_dimension_keys(silver, location, prop, date))
    return Star(location, prop, date, fact)


def star_view(star: Star, stored: bool = True,
              attributes: Collection[str] | None = None) -> DataFrame:
    """The fact joined to its dimensions by key: the flat table the market
    reports read.  A NULL key gives NULL attributes.  ``stored`` says the
    dimensions are read from storage, so they are only counted, not
    materialised again, before the broadcast decision.  With ``attributes``,
    only the dimensions that hold one of them are joined."""
    out, columns = star.fact_listing, star.fact_listing.columns
    for dimension, key, held in (
            (star.dim_location, "location_key", LOCATION_KEY),
            (star.dim_property, "property_key", PROPERTY_KEY),
            (star.dim_date, "date_key", ["year", "month", "quarter"])):
        wanted = [c for c in held if attributes is None or c in attributes]
        if wanted:
            out = lookup_join(out, dimension.select(key, *wanted), key, store=not stored)
            columns = columns + wanted
    return out.select(*columns)
