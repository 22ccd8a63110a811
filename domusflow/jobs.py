"""Runnable jobs: each takes a SparkSession and a feed root folder.

A feed root holds the input tables as Parquet (``listing_raw``,
``feed_lines``, ``city_lookup``, ``type_bounds``, ``dashboard_filters``).
Jobs that publish tables write them to the session's warehouse folder
(``spark.domusflow.warehouse.dir``, else under ``spark.sql.warehouse.dir``),
in a subfolder per feed root.  Every job returns a lazy DataFrame; the
valuation date is ``spark.domusflow.asOf`` (2026-07-01 unless set).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusflow.functions import listing as L
from domusflow.functions.text import trimmed
from domusflow.operators.joins import materialize
from domusflow.operators.keys import assign_dense_keys
from domusflow.plans import comparables, history, price_index, pricing, relistings
from domusflow.plans import monitoring as M
from domusflow.plans import quality as Q
from domusflow.plans import refresh as R
from domusflow.plans import reports as Rep
from domusflow.plans import silver as Sil
from domusflow.plans import statistics as S
from domusflow.plans import star as St
from domusflow.plans.dashboard import dashboard_visuals
from domusflow.settings import as_of_date
from domusflow.sources import bronze
from domusflow.sources.feed import split_feed_lines, typed_feed_rows
from domusflow.sources.tables import ListingSource
from domusflow.sources.warehouse import Build, Warehouse


# --- shared building blocks --------------------------------------------------

def _source(spark: SparkSession, root: str) -> ListingSource:
    return ListingSource(spark, root)


def _prep(spark: SparkSession, root: str) -> DataFrame:
    src = _source(spark, root)
    return S.prepare_raw(src.listing_raw, src.type_bounds)


def _records(spark: SparkSession, root: str) -> tuple[DataFrame, Sil.FillStatistics]:
    """Raw rows with a listing id (keys prepared) and the fill statistics
    over all raw rows."""
    prep = _prep(spark, root)
    return prep.where(F.col("listing_id").isNotNull()), Sil.fill_statistics(prep)


def _chain(name: str) -> F.Column:
    return Sil.fill_chains()[name][0].alias(name)


def _new_build(spark: SparkSession, root: str) -> Build:
    """The star, built and stored anew."""
    return R.build_star(_source(spark, root), Warehouse.for_source(spark, root),
                        as_of_date(spark))


def _current_build(spark: SparkSession, root: str) -> Build:
    """The star, reused from storage while the inputs are unchanged."""
    return R.current_star(_source(spark, root), Warehouse.for_source(spark, root),
                          as_of_date(spark))


def _star_view(spark: SparkSession, root: str) -> DataFrame:
    return St.star_view(R.read_star(_current_build(spark, root)))


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("n"))


# --- value-level cleaning rules (one row per distinct raw value) -------------

def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Canonical spelling of the six free-text columns, per distinct value."""
    raw = _source(spark, root).listing_raw
    rules = {
        "country": L.clean_country, "city": L.clean_city,
        "neighborhood": L.clean_neighborhood, "condition": L.clean_condition,
        "heating_type": L.clean_heating, "energy_rating": L.clean_rating_text,
    }
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                      for c in rules])
    counts = (raw.select(F.explode(pairs).alias("p"))
              .groupBy(F.col("p.column_name").alias("column_name"),
                       F.col("p.raw_value").alias("raw_value"))
              .agg(F.count(F.lit(1)).alias("n")))
    clean = None
    for name, rule in rules.items():
        cond = F.col("column_name") == name
        clean = (F.when(cond, rule("raw_value")) if clean is None
                 else clean.when(cond, rule("raw_value")))
    return counts.select("column_name", "raw_value", clean.alias("clean_value"), "n")


def canonicalize_type(spark: SparkSession, root: str) -> DataFrame:
    counts = _value_counts(_source(spark, root).listing_raw, "property_type")
    return counts.select("raw_value", L.canonical_type("raw_value").alias("property_type"), "n")


def normalize_parking(spark: SparkSession, root: str) -> DataFrame:
    counts = _value_counts(_source(spark, root).listing_raw, "parking")
    return counts.select("raw_value", L.normalize_parking("raw_value").alias("parking"), "n")


def validate_energy_rating(spark: SparkSession, root: str) -> DataFrame:
    counts = _value_counts(_source(spark, root).listing_raw, "energy_rating")
    return counts.select("raw_value", L.validate_energy_rating("raw_value").alias("energy_rating"),
                         "n")


def parse_prices(spark: SparkSession, root: str) -> DataFrame:
    counts = _value_counts(_source(spark, root).listing_raw, "price")
    return counts.select("raw_value", L.parse_price("raw_value").alias("price"), "n")


def mask_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    counts = _value_counts(_source(spark, root).listing_raw, "price")
    return counts.select("raw_value", L.mask_price("raw_value").alias("price"), "n")


def parse_listing_dates(spark: SparkSession, root: str) -> DataFrame:
    counts = _value_counts(_source(spark, root).listing_raw, "listing_date")
    return counts.select("raw_value", L.listing_date("raw_value").alias("listing_date"), "n")


def mask_surface_outliers(spark: SparkSession, root: str) -> DataFrame:
    prep = _prep(spark, root)
    return (prep.groupBy("type", F.col("surface_m2").alias("raw_surface"))
            .agg(F.first("surface_ok").alias("surface_m2"), F.count(F.lit(1)).alias("n")))


def mask_room_outliers(spark: SparkSession, root: str) -> DataFrame:
    prep = _prep(spark, root)
    return (prep.groupBy("type", F.col("num_rooms").alias("raw_rooms"))
            .agg(F.first("rooms_ok").alias("num_rooms"), F.count(F.lit(1)).alias("n")))


def bucket_year_built(spark: SparkSession, root: str) -> DataFrame:
    counts = _source(spark, root).listing_raw.groupBy("year_built").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("year_built", L.year_era("year_built").alias("year_range"), "n")


def bucket_surface(spark: SparkSession, root: str) -> DataFrame:
    counts = _source(spark, root).listing_raw.groupBy("surface_m2").agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("surface_m2", L.surface_band("surface_m2").alias("surface_range"), "n")


def drop_null_ids(spark: SparkSession, root: str) -> DataFrame:
    return _source(spark, root).listing_raw.where(F.col("listing_id").isNotNull())


# --- fill statistics ------------------------------------------------------------

def neighborhood_mode(spark: SparkSession, root: str) -> DataFrame:
    return S.neighborhood_mode(_prep(spark, root))


def heating_mode(spark: SparkSession, root: str) -> DataFrame:
    return S.heating_mode(_prep(spark, root))


def energy_mode(spark: SparkSession, root: str) -> DataFrame:
    return S.energy_mode(_prep(spark, root))


def energy_global_mode(spark: SparkSession, root: str) -> DataFrame:
    return S.energy_global_mode(_prep(spark, root))


def parking_mode(spark: SparkSession, root: str) -> DataFrame:
    return S.parking_mode(_prep(spark, root))


def surface_mean_by_type(spark: SparkSession, root: str) -> DataFrame:
    return S.surface_mean_by_type(_prep(spark, root))


def rooms_median_by_type(spark: SparkSession, root: str) -> DataFrame:
    return S.rooms_median_by_type(_prep(spark, root))


def floor_median_by_type(spark: SparkSession, root: str) -> DataFrame:
    return S.floor_median_by_type(_prep(spark, root))


def global_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.global_stats(_prep(spark, root))


def top_value_per_group(spark: SparkSession, root: str) -> DataFrame:
    return S.top_type_per_city(_prep(spark, root))


# --- attaching statistics to records -------------------------------------------

def attach_group_stats(spark: SparkSession, root: str) -> DataFrame:
    prep = _prep(spark, root)
    rows = Sil.attach_group_stats(prep, Sil.fill_statistics(prep))
    return rows.select("listing_id", F.col("city_key").alias("city"), "type",
                       "neighborhood_mode", "heating_mode",
                       F.col("type_avg_surface").alias("avg_surface"),
                       F.col("type_median_rooms").alias("median_rooms"),
                       F.col("type_median_floor").alias("median_floor"))


def attach_bucketed_stats(spark: SparkSession, root: str) -> DataFrame:
    prep = _prep(spark, root)
    rows = Sil.attach_bucketed_stats(prep, Sil.fill_statistics(prep))
    return rows.select("listing_id", "type", "year_range", F.col("heating_key").alias("heating"),
                       "surface_range", "energy_mode", "parking_mode")


def attach_global_stats(spark: SparkSession, root: str) -> DataFrame:
    prep = _prep(spark, root)
    rows = Sil.attach_global_stats(prep, Sil.fill_statistics(prep))
    return rows.select("listing_id", "avg_price", "avg_surface", "median_rooms",
                       "median_bathrooms", "median_year_built", "median_floor",
                       "global_energy_mode")


# --- per-record imputation --------------------------------------------------------

def impute_country(spark: SparkSession, root: str) -> DataFrame:
    src = _source(spark, root)
    rows = _prep(spark, root).where(F.col("listing_id").isNotNull())
    rows = Sil.attach_city_country(rows, src.city_lookup)
    return rows.select("listing_id", F.col("country").alias("raw_country"),
                       F.col("city").alias("raw_city"), _chain("country"))


def impute_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    rows, stats = _records(spark, root)
    rows = stats.neighborhood.attach(rows, "city_key")
    return rows.select("listing_id", F.col("neighborhood").alias("raw_neighborhood"),
                       F.col("city").alias("raw_city"), _chain("neighborhood"))


def _with_measures_and_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    rows, stats = _records(spark, root)
    rows = stats.measures.attach(rows, "type")
    return Sil.attach_global_stats(rows, stats)


def impute_surface(spark: SparkSession, root: str) -> DataFrame:
    rows = _with_measures_and_fallbacks(spark, root)
    return rows.select("listing_id", "type", F.col("surface_m2").alias("raw_surface"),
                       _chain("surface_m2"))


def impute_rooms(spark: SparkSession, root: str) -> DataFrame:
    rows = _with_measures_and_fallbacks(spark, root)
    return rows.select("listing_id", "type", F.col("num_rooms").alias("raw_rooms"),
                       _chain("num_rooms"))


def impute_floor(spark: SparkSession, root: str) -> DataFrame:
    rows = _with_measures_and_fallbacks(spark, root)
    return rows.select("listing_id", "type", F.col("floor").alias("raw_floor"), _chain("floor"))


def _with_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    rows, stats = _records(spark, root)
    return Sil.attach_global_stats(rows, stats)


def impute_bathrooms(spark: SparkSession, root: str) -> DataFrame:
    return _with_fallbacks(spark, root).select(
        "listing_id", F.col("num_bathrooms").alias("raw_bathrooms"), _chain("num_bathrooms"))


def impute_year_built(spark: SparkSession, root: str) -> DataFrame:
    return _with_fallbacks(spark, root).select(
        "listing_id", F.col("year_built").alias("raw_year_built"), _chain("year_built"))


def impute_price(spark: SparkSession, root: str) -> DataFrame:
    return _with_fallbacks(spark, root).select(
        "listing_id", F.col("price").alias("raw_price"), _chain("price"))


def impute_condition(spark: SparkSession, root: str) -> DataFrame:
    rows = _source(spark, root).listing_raw.where(F.col("listing_id").isNotNull())
    return rows.select("listing_id", F.col("condition").alias("raw_condition"),
                       F.col("energy_rating").alias("raw_energy_rating"), _chain("condition"))


def impute_heating(spark: SparkSession, root: str) -> DataFrame:
    rows, stats = _records(spark, root)
    rows = stats.heating.attach(rows, "type")
    return rows.select("listing_id", "type", F.col("heating_type").alias("raw_heating"),
                       _chain("heating_type"))


def impute_parking(spark: SparkSession, root: str) -> DataFrame:
    rows, stats = _records(spark, root)
    rows = stats.parking.attach(rows, ["type", "surface_range"])
    return rows.select("listing_id", "type", F.col("surface_m2").alias("raw_surface"),
                       F.col("parking").alias("raw_parking"), _chain("parking"))


def impute_energy_rating(spark: SparkSession, root: str) -> DataFrame:
    rows, stats = _records(spark, root)
    rows = stats.energy.attach(rows, ["type", "year_range", "heating_key"])
    rows = Sil.attach_global_stats(rows, stats)
    return rows.select("listing_id", "type", F.col("year_built").alias("raw_year_built"),
                       F.col("heating_type").alias("raw_heating"),
                       F.col("energy_rating").alias("raw_energy_rating"),
                       _chain("energy_rating"))


# --- silver ----------------------------------------------------------------------

def build_silver_listings(spark: SparkSession, root: str) -> DataFrame:
    """Builds and stores silver_listings; returns the stored table."""
    return R.read_silver(R.build_silver_alone(
        _source(spark, root), Warehouse.for_source(spark, root), as_of_date(spark)))


def deduplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    src = _source(spark, root)
    prep = S.prepare_raw(src.listing_raw, src.type_bounds)
    return Sil.deduplicate(Sil.cleaned_rows(prep, src.city_lookup))


def _current_silver(spark: SparkSession, root: str, with_sources: bool = False) -> DataFrame:
    """The stored silver while the inputs are unchanged, else rebuilt."""
    build = R.current_silver(_source(spark, root), Warehouse.for_source(spark, root),
                             as_of_date(spark))
    return R.read_silver(build, with_sources)


def derive_property_age(spark: SparkSession, root: str) -> DataFrame:
    return _current_silver(spark, root).select("listing_id", "year_built", "property_age")


def derive_price_per_m2(spark: SparkSession, root: str) -> DataFrame:
    return _current_silver(spark, root).select("listing_id", "price", "surface_m2",
                                               "price_per_m2")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(_current_silver(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_accepted_values(_current_silver(spark, root))


def profile_silver(spark: SparkSession, root: str) -> DataFrame:
    return Q.profile_silver(_current_silver(spark, root))


def silver_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.silver_quality_report(_current_silver(spark, root))


def imputation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fill sources of the current silver (stored with it)."""
    return Q.imputation_audit(_current_silver(spark, root, with_sources=True))


# --- bronze monitoring ---------------------------------------------------------------

def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique(_source(spark, root).listing_raw)


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_conflicts(_source(spark, root).listing_raw)


def bronze_load_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.bronze_load_profile(_source(spark, root).listing_raw)


def rejected_value_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.rejected_value_report(_prep(spark, root))


def approx_distinct_listings_by_country(spark: SparkSession, root: str,
                                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per imputed country (1% RSD)."""
    rows = impute_country(spark, root)
    return rows.groupBy("country").agg(
        F.approx_count_distinct("listing_id", rsd).cast("double").alias("approx_listings"))


def city_country_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Supplied countries that disagree with the city lookup, per city."""
    src = _source(spark, root)
    return Q.city_country_conflicts(src.listing_raw, src.city_lookup)


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    cities = _source(spark, root).listing_raw.select(trimmed("city").alias("city"))
    return assign_dense_keys(cities.where(F.col("city").isNotNull()), ["city"], "city_key")


# --- gold ----------------------------------------------------------------------------

def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Builds and stores the star; returns the stored dim_location."""
    return R.read_star(_new_build(spark, root)).dim_location


def dim_property(spark: SparkSession, root: str) -> DataFrame:
    """Builds and stores the star; returns the stored dim_property."""
    return R.read_star(_new_build(spark, root)).dim_property


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Builds and stores the star; returns the stored dim_date."""
    return R.read_star(_new_build(spark, root)).dim_date


def fact_listing(spark: SparkSession, root: str) -> DataFrame:
    """Builds and stores the star; returns the stored fact_listing."""
    return R.read_star(_new_build(spark, root)).fact_listing


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Builds and stores the three dimensions and the fact; returns the fact."""
    return R.read_star(_new_build(spark, root)).fact_listing


def lookup_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    return R.read_star(_current_build(spark, root)).fact_listing.select(
        "listing_id", "location_key", "property_key", "date_key")


def star_view(spark: SparkSession, root: str) -> DataFrame:
    return _star_view(spark, root)


def check_key_integrity(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_key_integrity(R.read_star(_current_build(spark, root)))


def check_star_consistency(spark: SparkSession, root: str) -> DataFrame:
    star = R.read_star(_current_build(spark, root))
    return Q.check_star_consistency(_current_silver(spark, root), star)


# --- market reports -------------------------------------------------------------------

def market_kpis(spark: SparkSession, root: str) -> DataFrame:
    return Rep.market_kpis(_star_view(spark, root))


def listings_by_country(spark: SparkSession, root: str) -> DataFrame:
    return Rep.listings_by_country(_star_view(spark, root))


def listings_by_type(spark: SparkSession, root: str) -> DataFrame:
    return Rep.listings_by_type(_star_view(spark, root))


def avg_price_by_country(spark: SparkSession, root: str) -> DataFrame:
    return Rep.avg_price_by_country(_star_view(spark, root))


def avg_price_by_city(spark: SparkSession, root: str) -> DataFrame:
    return Rep.avg_price_by_city(_star_view(spark, root))


def median_price_per_m2(spark: SparkSession, root: str) -> DataFrame:
    return Rep.median_price_per_m2(_star_view(spark, root))


def price_distribution(spark: SparkSession, root: str) -> DataFrame:
    return Rep.price_distribution(_star_view(spark, root))


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    return Rep.price_trend(_star_view(spark, root))


def surface_distribution(spark: SparkSession, root: str) -> DataFrame:
    return Rep.surface_distribution(_star_view(spark, root))


def energy_distribution(spark: SparkSession, root: str) -> DataFrame:
    return Rep.energy_distribution(_star_view(spark, root))


def avg_property_age(spark: SparkSession, root: str) -> DataFrame:
    return Rep.avg_property_age(_star_view(spark, root))


def parking_share(spark: SparkSession, root: str) -> DataFrame:
    return Rep.parking_share(_star_view(spark, root))


def city_summary(spark: SparkSession, root: str) -> DataFrame:
    return Rep.city_summary(_star_view(spark, root))


def filter_listings(spark: SparkSession, root: str) -> DataFrame:
    return Rep.filter_listings(_star_view(spark, root), _source(spark, root).dashboard_filters)


def filtered_market_kpis(spark: SparkSession, root: str) -> DataFrame:
    return Rep.filtered_market_kpis(_star_view(spark, root),
                                    _source(spark, root).dashboard_filters)


def price_trend_by_country(spark: SparkSession, root: str) -> DataFrame:
    return Rep.price_trend_by_country(_star_view(spark, root))


def top_cities_by_price_per_m2(spark: SparkSession, root: str) -> DataFrame:
    return Rep.top_cities_by_price_per_m2(_star_view(spark, root))


def approx_median_price_per_m2_by_city(spark: SparkSession, root: str) -> DataFrame:
    return Rep.approx_median_price_per_m2_by_city(_star_view(spark, root))


# --- ingest and refresh -------------------------------------------------------------

def ingest_listing_files(spark: SparkSession, root: str) -> DataFrame:
    """Parses the export lines and loads new files into bronze, bad lines into the
    quarantine; returns the typed good rows."""
    lines, warehouse = _source(spark, root).feed_lines, Warehouse.for_source(spark, root)
    split = materialize(split_feed_lines(lines))
    files, load = bronze.new_files(lines, warehouse), F.lit(dt.datetime.now())
    if not files.isEmpty():
        bronze.store_files(split, files, warehouse, load, uuid.uuid4().hex)
    return typed_feed_rows(split, load)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The daily refresh; returns the 23-assertion report of the run (its steps are
    logged in ``checks/refresh_log``)."""
    warehouse = Warehouse.for_source(spark, root)
    return R.refresh_warehouse(spark, root, warehouse, as_of_date(spark)).report


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All visuals of the dashboard over the gold that the refresh published."""
    build = R.published_build(spark, root, Warehouse.for_source(spark, root), as_of_date(spark))
    return dashboard_visuals(R.read_star(build))


def withdraw_export_file(spark: SparkSession, root: str) -> DataFrame:
    """The published silver after the last export file was loaded and taken back,
    in a warehouse of its own."""
    source = _source(spark, root)
    warehouse = Warehouse(spark, f"{Warehouse.for_source(spark, root).root}-withdrawal")
    bronze.load_lines(source.feed_lines, warehouse)
    last = source.feed_lines.agg(F.max("file_name")).first()[0]
    return R.read_silver(R.withdraw_export_file(source, warehouse, last, as_of_date(spark)))


# --- operations -----------------------------------------------------------------------

def refresh_run_history(spark: SparkSession, root: str) -> DataFrame:
    """How each logged refresh run went."""
    return M.refresh_run_history(_source(spark, root).table("refresh_log"))


def refresh_step_times(spark: SparkSession, root: str) -> DataFrame:
    """When each step of each logged refresh attempt began and ended, and how."""
    return M.refresh_step_times(_source(spark, root).table("refresh_log"))


def late_listing_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Which listing months and loads have records that came late."""
    src = _source(spark, root)
    return M.late_listing_arrivals(src.listing_raw, src.city_lookup)


# --- market analysis -------------------------------------------------------------------

def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every listing with its period of validity."""
    return history.listing_history(_prep(spark, root))


def estimate_listing_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's market price, estimated from others, beside its asking price."""
    return pricing.estimate_prices(_current_silver(spark, root, with_sources=True))


def find_relisted_properties(spark: SparkSession, root: str) -> DataFrame:
    """Listings that advertise the same home under different ids."""
    return relistings.relisted_properties(_current_silver(spark, root, with_sources=True))


def market_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Each country's monthly asking prices for a constant mix of homes."""
    return price_index.market_price_index(_current_silver(spark, root, with_sources=True))


def comparable_listings(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar homes with an asking price for every listing."""
    return comparables.comparable_listings(_current_silver(spark, root, with_sources=True))
