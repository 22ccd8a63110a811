"""Market reports over the star view (the tables behind the dashboard).

All reports are single aggregations over the star; shares use a window over
the already-aggregated groups (a few hundred rows), never over the listings.
Exact medians of price per m² use the distributed ``exact_median``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domusflow.functions.aggregates import exact_mean
from domusflow.operators.joins import bounded
from domusflow.operators.medians import exact_median

PRICE_BIN_WIDTH = 50_000.0
SURFACE_BIN_WIDTH = 25.0
TOP_CITIES_PER_COUNTRY = 3
TOP_CITIES_MIN_LISTINGS = 10


def _count() -> Column:
    return F.count(F.lit(1))


def market_kpis(star: DataFrame) -> DataFrame:
    return star.agg(_count().alias("listings"), exact_mean("price").alias("avg_price"),
                    exact_mean("surface_m2").alias("avg_surface"))


def _counts_with_share(star: DataFrame, column: str) -> DataFrame:
    counts = star.groupBy(column).agg(_count().alias("listings"))
    total = F.sum("listings").over(Window.partitionBy())
    return counts.select(column, "listings", (F.col("listings") / total).alias("share"))


def listings_by_country(star: DataFrame) -> DataFrame:
    return _counts_with_share(star, "country")


def listings_by_type(star: DataFrame) -> DataFrame:
    return _counts_with_share(star, "property_type")


def energy_distribution(star: DataFrame) -> DataFrame:
    return _counts_with_share(star, "energy_rating")


def avg_price_by_country(star: DataFrame) -> DataFrame:
    return star.groupBy("country").agg(_count().alias("listings"),
                                       exact_mean("price").alias("avg_price"))


def avg_price_by_city(star: DataFrame) -> DataFrame:
    return star.groupBy("city").agg(_count().alias("listings"), exact_mean("price").alias("avg_price"))


def _with_all_scope(per_group: DataFrame, overall: DataFrame, group: str,
                    scope_name: str) -> DataFrame:
    """Union of the overall row (scope 'all', group NULL) and the per-group
    rows (scope ``scope_name``)."""
    cols = [c for c in per_group.columns if c != group]
    return (overall.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias(group),
                           *cols)
            .unionByName(per_group.select(F.lit(scope_name).alias("scope"), group, *cols)))


def median_price_per_m2(star: DataFrame) -> DataFrame:
    """Exact median price per m² overall and per country, groups without a value
    included (listings 0, median NULL).  Each listing counts for both levels, so
    one pair of passes serves them."""
    levels = F.array(F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("country")),
                     F.struct(F.lit("country").alias("scope"), "country"))
    medians = exact_median(star.select("price_per_m2", F.inline(levels)), ["scope", "country"],
                           "price_per_m2", "median_price_per_m2", "listings",
                           include_empty_groups=True)
    # Without any listing, the overall row is still there.
    whole = star.sparkSession.range(1).select(F.lit("all").alias("scope"))
    overall = whole.join(medians.where("scope = 'all'"), "scope", "left").select(
        "scope", "country", F.coalesce("listings", F.lit(0)).alias("listings"), "median_price_per_m2")
    return medians.where("scope = 'country'").unionByName(overall).select(
        "scope", "country", F.col("listings").cast("long").alias("listings"), "median_price_per_m2")


def _histogram(star: DataFrame, column: str, width: float) -> DataFrame:
    start = (F.floor(F.col(column) / width) * width).cast("double")
    return (star.where(F.col(column).isNotNull()).groupBy(start.alias("bin_start"))
            .agg(_count().alias("listings")))


def price_distribution(star: DataFrame, width: float = PRICE_BIN_WIDTH) -> DataFrame:
    return _histogram(star, "price", width)


def surface_distribution(star: DataFrame, width: float = SURFACE_BIN_WIDTH) -> DataFrame:
    return _histogram(star, "surface_m2", width)


def price_trend(star: DataFrame) -> DataFrame:
    return (star.where(F.col("date_key").isNotNull()).groupBy("year", "month")
            .agg(_count().alias("listings"), exact_mean("price").alias("avg_price")))


def avg_property_age(star: DataFrame) -> DataFrame:
    aggs = [F.count("property_age").alias("listings"),
            exact_mean("property_age").alias("avg_property_age")]
    return _with_all_scope(star.groupBy("property_type").agg(*aggs), star.agg(*aggs),
                           "property_type", "type")


def parking_share(star: DataFrame) -> DataFrame:
    with_parking = F.count_if(F.col("parking") == "YES")
    aggs = [_count().alias("listings"), with_parking.alias("with_parking"),
            (with_parking / _count()).alias("parking_share")]
    return _with_all_scope(star.groupBy("country").agg(*aggs), star.agg(*aggs),
                           "country", "country")


def city_summary(star: DataFrame) -> DataFrame:
    return star.groupBy("city").agg(
        _count().alias("listings"), exact_mean("price").alias("avg_price"),
        exact_mean("surface_m2").alias("avg_surface"),
        exact_mean("price_per_m2").alias("avg_price_per_m2"))


def price_trend_by_country(star: DataFrame) -> DataFrame:
    """Monthly mean price per country with the change from the previous
    calendar month (NULL when that month has no listings)."""
    monthly = (star.where(F.col("country").isNotNull() & F.col("date_key").isNotNull())
               .groupBy("country", "year", "month")
               .agg(_count().alias("listings"), exact_mean("price").alias("avg_price")))
    month_index = F.col("year") * 12 + F.col("month") - 1
    previous = monthly.select(
        F.col("country").alias("_c"), (month_index + 1).alias("_next"),
        F.col("avg_price").alias("prev_avg_price"))
    joined = monthly.join(previous, (monthly["country"] == previous["_c"])
                          & (month_index == previous["_next"]), "left")
    return joined.select(
        "country", "year", "month", "listings", "avg_price", "prev_avg_price",
        (F.col("avg_price") / F.col("prev_avg_price") - 1).alias("change"))


def top_cities_by_price_per_m2(star: DataFrame, top: int = TOP_CITIES_PER_COUNTRY,
                               min_listings: int = TOP_CITIES_MIN_LISTINGS) -> DataFrame:
    """Per country, the ``top`` cities by exact median price per m² among
    cities with at least ``min_listings`` priced listings."""
    rows = star.where(F.col("country").isNotNull() & F.col("city").isNotNull()
                      & F.col("price_per_m2").isNotNull())
    medians = exact_median(rows, ["country", "city"], "price_per_m2",
                           "median_price_per_m2", "listings")
    ranked = medians.where(F.col("listings") >= min_listings).withColumn(
        "rank", F.row_number().over(Window.partitionBy("country").orderBy(
            F.col("median_price_per_m2").desc(), F.col("city").asc())))
    return ranked.where(F.col("rank") <= top).select(
        "country", F.col("rank").cast("int").alias("rank"), "city",
        F.col("listings").cast("long").alias("listings"), "median_price_per_m2")


def approx_median_price_per_m2_by_city(star: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city, an approximate median price per m² from a bounded sketch
    (rank error at most listings / accuracy) and the exact listing count."""
    rows = star.where(F.col("price_per_m2").isNotNull())
    return rows.groupBy("city").agg(
        _count().alias("listings"),
        F.percentile_approx("price_per_m2", 0.5, accuracy).alias("approx_median"))


def _selection_matches(star: DataFrame, filters: DataFrame) -> DataFrame:
    """Star rows paired with every saved selection that keeps them.

    Saved selections are a dashboard's list; after a size check they are
    broadcast and each listing is tested against all of them in one pass.
    An empty or NULL list and a NULL bound impose nothing; a NULL attribute
    fails any condition that applies to it."""
    def allowed(values: str, attr: str) -> Column:
        v = F.col(values)
        return (v.isNull() | (F.size(v) == 0)
                | F.coalesce(F.array_contains(v, F.col(attr)), F.lit(False)))

    price = F.col("price")
    keep = (allowed("countries", "country") & allowed("property_types", "property_type")
            & allowed("conditions", "condition")
            & (F.col("price_min").isNull() | F.coalesce(price >= F.col("price_min"), F.lit(False)))
            & (F.col("price_max").isNull() | F.coalesce(price <= F.col("price_max"), F.lit(False))))
    selections, _ = bounded(filters.select("filter_id", "countries", "property_types",
                                           "conditions", "price_min", "price_max"), store=False)
    return star.join(selections, keep, "inner")


def filter_listings(star: DataFrame, filters: DataFrame) -> DataFrame:
    """Every (filter_id, listing) pair a saved selection keeps."""
    return _selection_matches(star, filters).select(
        "filter_id", "listing_id", "country", "property_type", "condition", "price")


def filtered_market_kpis(star: DataFrame, filters: DataFrame) -> DataFrame:
    """Listing count, mean price and mean surface per saved selection, also
    for selections keeping nothing."""
    per_filter = (_selection_matches(star, filters).groupBy("filter_id")
                  .agg(_count().alias("listings"), exact_mean("price").alias("avg_price"),
                       exact_mean("surface_m2").alias("avg_surface")))
    return (filters.select("filter_id").join(per_filter, "filter_id", "left")
            .select("filter_id", F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
                    "avg_price", "avg_surface"))


def filter_star(star: DataFrame, countries: list[str] | None = None,
                price_range: tuple[float | None, float | None] | None = None,
                property_types: list[str] | None = None,
                conditions: list[str] | None = None) -> DataFrame:
    """The four dashboard filters as plain predicates (pushed to the scan
    when the star is read from storage)."""
    out = star
    if countries:
        out = out.where(F.col("country").isin(*countries))
    if property_types:
        out = out.where(F.col("property_type").isin(*property_types))
    if conditions:
        out = out.where(F.col("condition").isin(*conditions))
    if price_range:
        lo, hi = price_range
        if lo is not None:
            out = out.where(F.col("price") >= lo)
        if hi is not None:
            out = out.where(F.col("price") <= hi)
    return out
