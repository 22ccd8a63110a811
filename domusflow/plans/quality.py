"""Data-quality checks and feed-monitoring reports.

Every check is an aggregation that returns its failures (or counts), so the
suite runs as a few scans of the checked table rather than one query per
assertion.  Checks on the star read the stored gold tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.functions import listing as L
from domusflow.functions.text import is_blank, upper_trimmed
from domusflow.operators.checks import null_counts, repeated_keys, values_outside
from domusflow.operators.joins import bounded
from domusflow.plans.star import LOCATION_KEY, PROPERTY_KEY, Star
from domusflow.sources.schemas import AUDITED_COLUMNS, FEED_COLUMNS, SILVER_COLUMNS

# The declared domains of silver columns (compared exactly).
ACCEPTED_VALUES = {
    "property_type": L.PROPERTY_TYPES,
    "condition": L.CONDITIONS,
    "parking": L.PARKING_VALUES,
    "energy_rating": L.ENERGY_CLASSES,
}


def check_not_null(silver: DataFrame) -> DataFrame:
    return null_counts(silver, SILVER_COLUMNS)


def check_accepted_values(silver: DataFrame) -> DataFrame:
    return values_outside(silver, ACCEPTED_VALUES)


def silver_quality_report(silver: DataFrame) -> DataFrame:
    """The 23 declared assertions on silver, one row each:
    (check, column_name, failures, passed)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in SILVER_COLUMNS]
    aggs += [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*dom)).alias(f"accepted_values:{c}")
             for c, dom in ACCEPTED_VALUES.items()]
    counted = silver.agg(*aggs)
    names = [a for a in counted.columns]
    long = counted.unpivot([], names, "_name", "failures")
    unique = repeated_keys(silver, "listing_id").agg(
        F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique:listing_id").alias("_name"), "failures")
    rows = long.unionByName(unique)
    parts = F.split(F.col("_name"), ":")
    return rows.select(parts[0].alias("check"), parts[1].alias("column_name"),
                       F.col("failures").cast("long").alias("failures"),
                       (F.col("failures") == 0).alias("passed"))


def profile_silver(silver: DataFrame) -> DataFrame:
    nulls = sum((F.count_if(F.col(c).isNull()) for c in SILVER_COLUMNS), F.lit(0))
    return silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct("listing_id").alias("distinct_ids"),
        nulls.cast("long").alias("null_values"),
        (F.count(F.lit(1)) - F.count_distinct("listing_id")).alias("duplicate_ids"),
        F.min("price").alias("min_price"),
        F.max("surface_m2").alias("max_surface"),
    )


def _version_counts(raw: DataFrame) -> DataFrame:
    """Rows per (listing_id, distinct record), load time left out; exact
    copies collapse in the map-side partial aggregation."""
    return (raw.where(F.col("listing_id").isNotNull())
            .groupBy("listing_id", *[c for c in FEED_COLUMNS if c != "listing_id"])
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.min("load_timestamp").alias("_first"), F.max("load_timestamp").alias("_last")))


def check_unique(raw: DataFrame) -> DataFrame:
    """Ids occurring in more than one bronze row: copies and distinct versions."""
    per_id = _version_counts(raw).groupBy("listing_id").agg(
        F.sum("_rows").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
    return per_id.where(F.col("copies") > 1)


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Ids whose copies disagree, the columns that differ and the load span.

    A column differs when its versions hold two different values or mix NULL
    and non-NULL, tested with min/max/count so the aggregation stays partial."""
    versions = _version_counts(raw)
    compared = sorted(c for c in FEED_COLUMNS if c != "listing_id")
    aggs: list[Column] = [F.sum("_rows").alias("copies"), F.count(F.lit(1)).alias("versions"),
                          F.min("_first").alias("first_load"), F.max("_last").alias("last_load")]
    for c in compared:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    per_id = versions.groupBy("listing_id").agg(*aggs).where(F.col("versions") > 1)
    differs = [F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                      | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("versions"))),
                      F.lit(c)) for c in compared]
    return per_id.select("listing_id", "copies", "versions",
                         F.array_compact(F.array(*differs)).alias("differing_columns"),
                         "first_load", "last_load")


def bronze_load_profile(raw: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per load day: volume, missing ids, distinct ids, late and unparsed
    listing dates."""
    parsed = L.parse_listing_date("listing_date")
    day = F.to_date("load_timestamp")
    rows = raw.select(day.alias("load_date"), "listing_id", parsed.alias("_parsed"))
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("listing_id").isNull()).alias("null_ids"),
        F.count_distinct("listing_id").alias("distinct_ids"),
        F.count_if(F.datediff("load_date", "_parsed") > late_after_days).alias("late_rows"),
        F.count_if(F.col("_parsed").isNull()).alias("unparsed_dates"),
    )


def rejected_value_report(prep: DataFrame) -> DataFrame:
    """(column_name, reason, rows) for raw values cleaning rejected or found
    missing, over all bronze rows, in one pass."""
    price_text = F.col("price")
    parsed_price = L.parse_price("price")
    rating = upper_trimmed("energy_rating")
    s = F.col("surface_m2")
    reasons = [
        ("price", F.when(is_blank(price_text), "missing")
         .when(parsed_price.isNull(), "unparseable")
         .when(parsed_price < L.MIN_PLAUSIBLE_PRICE, "below_minimum")),
        ("listing_date", F.when(is_blank("listing_date"), "missing")
         .when(L.parse_listing_date("listing_date").isNull(), "unparseable")),
        ("surface_m2", F.when(s.isNull(), "missing").when(s == L.SURFACE_SENTINEL, "sentinel")
         .when(F.col("surface_ok").isNull(), "out_of_bounds")),
        ("num_rooms", F.when(F.col("num_rooms").isNull(), "missing")
         .when(F.col("rooms_ok").isNull(), "above_cap")),
        ("parking", F.when(is_blank("parking"), "missing")
         .when(L.normalize_parking("parking").isNull(), "unrecognized")),
        ("energy_rating", F.when(is_blank("energy_rating"), "missing")
         .when(rating == L.UNKNOWN_RATING, "unknown")
         .when(L.validate_energy_rating("energy_rating").isNull(), "invalid")),
        ("listing_id", F.when(F.col("listing_id").isNull(), "missing")),
    ]
    pairs = F.array(*[F.when(reason.isNotNull(), F.struct(F.lit(name).alias("column_name"),
                                                          reason.alias("reason")))
                      for name, reason in reasons])
    flat = prep.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
    return flat.groupBy(F.col("p.column_name").alias("column_name"),
                        F.col("p.reason").alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def imputation_audit(silver_with_sources: DataFrame) -> DataFrame:
    """(column_name, source, rows): which rung of each fill chain gave the
    surviving row's value ('own', 'group', 'global' or 'default')."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"{c}__source").alias("source")) for c in AUDITED_COLUMNS])
    flat = silver_with_sources.select(F.explode(pairs).alias("p"))
    return flat.groupBy(F.col("p.column_name").alias("column_name"),
                        F.col("p.source").alias("source")).agg(F.count(F.lit(1)).alias("rows"))


def check_key_integrity(star: Star) -> DataFrame:
    """Per fact key: NULL keys and keys with no dimension row."""
    fact = star.fact_listing
    results = []
    for key, dim in (("location_key", star.dim_location), ("property_key", star.dim_property),
                     ("date_key", star.dim_date)):
        known = dim.select(key).distinct().withColumn("_known", F.lit(True))
        checked = fact.select(key).join(known, key, "left").agg(
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & F.col("_known").isNull()).alias("orphan_keys"))
        results.append(checked.select(F.lit(key).alias("key_column"), "null_keys", "orphan_keys"))
    out = results[0].unionByName(results[1]).unionByName(results[2])
    return out.withColumn("passed", (F.col("null_keys") == 0) & (F.col("orphan_keys") == 0))


def _repeated(df: DataFrame, cols: list[str]) -> Column:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.count_if(F.col("_n") > 1).alias("failures"))


def check_star_consistency(silver: DataFrame, star: Star) -> DataFrame:
    """Grain checks: unique surrogate and natural keys per dimension, one
    fact row per listing, as many fact rows as silver rows."""
    checks = [
        ("dim_location_key_unique", _repeated(star.dim_location, ["location_key"])),
        ("dim_property_key_unique", _repeated(star.dim_property, ["property_key"])),
        ("dim_date_key_unique", _repeated(star.dim_date, ["date_key"])),
        ("dim_location_natural_unique", _repeated(star.dim_location, LOCATION_KEY)),
        ("dim_property_natural_unique", _repeated(star.dim_property, PROPERTY_KEY)),
        ("dim_date_natural_unique", _repeated(star.dim_date, ["listing_date"])),
        ("fact_listing_unique", star.fact_listing.where(F.col("listing_id").isNotNull())
         .groupBy("listing_id").agg(F.count(F.lit(1)).alias("_n"))
         .agg(F.count_if(F.col("_n") > 1).alias("failures"))),
        ("fact_matches_silver", star.fact_listing.agg(F.count(F.lit(1)).alias("_f")).crossJoin(
            silver.agg(F.count(F.lit(1)).alias("_s"))).select(
            F.abs(F.col("_f") - F.col("_s")).alias("failures"))),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check"), F.col("failures").cast("long").alias("failures"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("passed", F.col("failures") == 0)


def city_country_conflicts(raw: DataFrame, city_lookup: DataFrame) -> DataFrame:
    """(city, supplied_country, lookup_country, rows, listings): records whose
    supplied country, once trimmed, differs from the fixed lookup's country
    for their trimmed city.  Silver keeps a supplied country as it is, so
    these rows reach the star under the supplied name; the report tells the
    feed owner which cities and spellings to fix.  Cities outside the lookup
    and records without a country are not conflicts."""
    lookup = city_lookup.select(F.col("city").alias("_city"),
                                F.col("country").alias("lookup_country"))
    rows = raw.select(L.clean_city("city").alias("city"),
                      L.clean_country("country").alias("supplied_country"), "listing_id")
    rows = rows.where(F.col("supplied_country").isNotNull())
    lookup, _ = bounded(lookup, store=False)
    joined = rows.join(lookup, rows["city"] == lookup["_city"], "inner")
    return (joined.where(F.col("supplied_country") != F.col("lookup_country"))
            .groupBy("city", "supplied_country", "lookup_country")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("listing_id").alias("listings")))
