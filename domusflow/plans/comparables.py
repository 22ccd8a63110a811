"""The most similar homes on offer for every listing, found without comparing all.

Homes of one market (country, city and type) are compared by surface, then by
construction year.  A market's homes stand on shelves, one for each surface.  Running
counts of homes tell how far a search must go: first which shelves beside a listing's
own surface can hold its nearest homes, then which years on each of those shelves.
Listings alike in surface and year share one search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domusflow.operators.joins import bounded

MARKET = ["country", "city", "property_type"]
COMPARABLES = 5
# A search may find the listing itself, so it looks for one more.
SOUGHT = COMPARABLES + 1
NAN, INF = float("nan"), float("inf")
CELL = ["market", "surface", "year"]


def _apart(a: Column, b: Column) -> Column:
    """The distance of two measures; NaN, which sorts last, if it is no number."""
    return F.abs(a - b)


def _finite(measure: str) -> Column:
    return F.abs(measure) < INF


def _least_ids(homes: DataFrame, keys: list[str]) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("id")
    return homes.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SOUGHT).drop("n")


def _with_near(rows: DataFrame, group: list[str], measure: str, homes: Column,
               item: Column) -> DataFrame:
    """``rows`` with ``near``: the items of the group among which are the nearest
    homes of the row's own, finite measure.

    ``homes`` is the row's number of homes, of which there are at most ``SOUGHT`` of one
    measure, and ``item`` is NULL if it has none.  An item counts if fewer than
    ``SOUGHT`` homes lie between it and the row; those without a finite measure
    stand behind all others.
    """
    upward = Window.partitionBy(*group).orderBy("place")
    beside = Window.partitionBy(*group).orderBy("up_to").rangeBetween(1 - SOUGHT, 2 * SOUGHT - 1)
    return (rows.withColumn("place", F.when(_finite(measure), F.col(measure)).otherwise(NAN))
            .withColumn("up_to", F.sum(F.when(_finite(measure), homes).otherwise(0)).over(upward))
            .withColumn("near", F.collect_list(item).over(beside)).drop("place", "up_to"))


def _shelves_to_search(listings: DataFrame) -> DataFrame:
    """For every surface of a market the ``shelves`` that can hold the nearest homes.
    The shelf NULL holds homes of any finite surface, for listings without one."""
    surfaces = listings.groupBy("market", "surface").agg(
        F.least(F.count_if("priced"), F.lit(SOUGHT)).alias("homes"))
    item = F.when(F.col("homes") > 0, F.struct("surface", "homes"))

    def needed(shelf: Column) -> Column:
        distance = _apart(shelf["surface"], F.col("surface"))
        nearer = F.filter("near", lambda s: _apart(s["surface"], F.col("surface")) < distance)
        return F.aggregate(nearer, F.lit(0).cast("long"), lambda n, s: n + s["homes"]) < SOUGHT

    return _with_near(surfaces, ["market"], "surface", F.col("homes"), item).select(
        "market", "surface",
        F.when(_finite("surface"), F.transform(F.filter("near", needed), lambda s: s["surface"]))
        .otherwise(F.array(*[F.lit(s).cast("double") for s in (None, INF, -INF, NAN)])).alias("shelves"))


def comparable_listings(silver: DataFrame) -> DataFrame:
    """(listing_id, rank, comparable_id, comparable_price) from the stored silver
    with its fill sources.

    Comparables are other listings of the same market with an asking price, by
    difference in surface, then in year (unknown ones last), then by id.  A listing
    has fewer than five if the market has, and none without a city or type.
    """
    named = silver.dropna(subset=MARKET)
    markets, _ = bounded(named.select(*MARKET).distinct()
                         .withColumn("market", F.monotonically_increasing_id()))
    listings = named.join(markets, MARKET).select(
        "market", F.coalesce(F.col("surface_m2").cast("double"), F.lit(NAN)).alias("surface"),
        F.coalesce(F.col("year_built").cast("double"), F.lit(NAN)).alias("year"), "listing_id", "price",
        F.coalesce(F.col("price__source") == "own", F.lit(False)).alias("priced"))

    homes = _least_ids(listings.where("priced").select(*CELL, F.col("listing_id").alias("id"),
                                                       "price"), CELL)
    of_any = _least_ids(homes.where(_finite("surface")), ["market", "year"])
    home = F.struct("year", "id", "price").alias("home")
    shelves = (homes.select("market", F.col("surface").alias("shelf"), "year", home)
               .union(of_any.select("market", F.lit(None).cast("double"), "year", home)))

    searches = (listings.select(*CELL).distinct()
                .join(_shelves_to_search(listings), ["market", "surface"])
                .select(*CELL, F.explode("shelves").alias("shelf")))
    on_shelves = _with_near(
        searches.where(_finite("year")).unionByName(shelves, allowMissingColumns=True),
        ["market", "shelf"], "year", F.col("home").isNotNull().cast("int"), F.col("home"))
    # A surface has few searches without a finite year; they go through whole shelves.
    whole = shelves.select(F.col("market").alias("of"), F.col("shelf").alias("on"),
                           F.array("home").alias("near"))
    through = searches.where(~_finite("year")).join(
        whole, (F.col("market") == F.col("of")) & F.col("shelf").eqNullSafe(F.col("on")))

    by_surface = _apart(F.coalesce("shelf", F.lit(0.0)), F.col("surface"))
    nearest = F.slice(F.sort_array(F.transform("near", lambda h: F.struct(
        by_surface.alias("by_surface"), _apart(h["year"], F.col("year")).alias("by_year"),
        h["id"].alias("id"), h["price"].alias("price")))), 1, SOUGHT)
    found = (on_shelves.where("home is null").select(*CELL, nearest.alias("nearest"))
             .union(through.select(*CELL, nearest.alias("nearest")))
             .groupBy(*CELL).agg(F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))),
                                         1, SOUGHT).alias("found")))

    others = F.filter("found", lambda home: home["id"] != F.col("listing_id"))
    return (listings.join(found, CELL)
            .select("listing_id", F.posexplode(F.slice(others, 1, COMPARABLES)).alias("at", "home"))
            .select("listing_id", (F.col("at") + 1).cast("long").alias("rank"),
                    F.col("home.id").alias("comparable_id"),
                    F.col("home.price").alias("comparable_price")))
