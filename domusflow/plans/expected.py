"""SQL statements of what each query returns, for DuckDB.

Each ``.sql`` file in this folder states one result in DuckDB SQL over the
input tables registered as views (``listing_raw``, ``city_lookup``,
``type_bounds``, ``dashboard_filters``, ``refresh_log``).  Statements may read the shared
relations ``prep`` (raw rows with normalised keys), ``silver`` and the star
tables; ``statement`` puts the needed relations in front as CTEs.  They are
an independent statement of the results the Spark jobs must reproduce, and
the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Shared relations in dependency order: name -> (file, relations it reads).
_STATS = ["neighborhood_mode", "heating_mode", "energy_mode", "energy_global_mode",
          "parking_mode", "surface_mean_by_type", "rooms_median_by_type",
          "floor_median_by_type", "global_stats"]
_RELATIONS: dict[str, tuple[str, list[str]]] = {
    "prep": ("raw_prepared", []),
    **{name: (name, ["prep"]) for name in _STATS},
    "records": ("cleaned_records", ["prep", *_STATS]),
    "silver": ("silver_listings", ["records"]),
    "dim_location": ("dim_location", ["silver"]),
    "dim_property": ("dim_property", ["silver"]),
    "dim_date": ("dim_date", ["silver"]),
    "fact_listing": ("fact_listing", ["silver", "dim_location", "dim_property", "dim_date"]),
    "star": ("star_view", ["fact_listing", "dim_location", "dim_property", "dim_date"]),
}

# Query name -> (file, relations it reads).
QUERIES: dict[str, tuple[str, list[str]]] = {
    "canonicalize_type": ("canonical_types", []),
    "normalize_parking": ("parking_answers", []),
    "validate_energy_rating": ("energy_classes", []),
    "parse_prices": ("parsed_prices", []),
    "mask_price_outliers": ("masked_prices", []),
    "bucket_year_built": ("year_eras", []),
    "bucket_surface": ("surface_bands", []),
    "drop_null_ids": ("listings_with_id", []),
    "check_unique": ("repeated_listing_ids", []),
    "city_country_conflicts": ("city_country_conflicts", []),
    "assign_surrogate_keys": ("city_keys", []),
    "mask_surface_outliers": ("masked_surfaces", ["prep"]),
    "mask_room_outliers": ("masked_rooms", ["prep"]),
    **{name: (name, ["prep"]) for name in _STATS},
    "top_value_per_group": ("top_type_per_city", ["prep"]),
    "build_silver_listings": ("silver_listings", ["records"]),
    "parse_listing_dates": ("parsed_listing_dates", ["prep"]),
    "normalize_text": ("normalized_text", []),
    "impute_country": ("imputed_countries", ["records"]),
    "impute_neighborhood": ("imputed_neighborhoods", ["records"]),
    "impute_surface": ("imputed_surfaces", ["records"]),
    "impute_rooms": ("imputed_rooms", ["records"]),
    "impute_bathrooms": ("imputed_bathrooms", ["records"]),
    "impute_floor": ("imputed_floors", ["records"]),
    "impute_year_built": ("imputed_years", ["records"]),
    "impute_price": ("imputed_prices", ["records"]),
    "impute_condition": ("imputed_conditions", ["records"]),
    "impute_heating": ("imputed_heating", ["records"]),
    "impute_parking": ("imputed_parking", ["records"]),
    "impute_energy_rating": ("imputed_energy_ratings", ["records"]),
    "attach_group_stats": ("group_stats_per_record", ["prep", *_STATS]),
    "attach_bucketed_stats": ("bucketed_stats_per_record", ["prep", *_STATS]),
    "attach_global_stats": ("global_stats_per_record", ["prep", *_STATS]),
    "deduplicate_listings": ("deduplicated_listings", ["silver"]),
    "imputation_audit": ("imputation_sources", ["records"]),
    "rejected_value_report": ("rejected_values", ["prep"]),
    "bronze_load_profile": ("load_profile", ["prep"]),
    "duplicate_conflicts": ("conflicting_duplicates", []),
    "silver_quality_report": ("silver_assertions", ["silver"]),
    "lookup_dimension_keys": ("dimension_keys", ["fact_listing"]),
    "check_key_integrity": ("key_integrity", ["fact_listing"]),
    "check_star_consistency": ("star_grain", ["fact_listing"]),
    "derive_property_age": ("property_ages", ["silver"]),
    "derive_price_per_m2": ("prices_per_m2", ["silver"]),
    "check_not_null": ("silver_null_counts", ["silver"]),
    "check_accepted_values": ("silver_domain_violations", ["silver"]),
    "profile_silver": ("silver_profile", ["silver"]),
    "dim_location": ("dim_location", ["silver"]),
    "dim_property": ("dim_property", ["silver"]),
    "dim_date": ("dim_date", ["silver"]),
    "fact_listing": ("fact_listing", ["fact_listing"]),
    "build_star_schema": ("fact_listing", ["fact_listing"]),
    "star_view": ("star_view", ["star"]),
    "market_kpis": ("market_kpis", ["star"]),
    "listings_by_country": ("listings_by_country", ["star"]),
    "listings_by_type": ("listings_by_type", ["star"]),
    "energy_distribution": ("energy_distribution", ["star"]),
    "avg_price_by_country": ("avg_price_by_country", ["star"]),
    "avg_price_by_city": ("avg_price_by_city", ["star"]),
    "price_distribution": ("price_distribution", ["star"]),
    "surface_distribution": ("surface_distribution", ["star"]),
    "price_trend": ("price_trend", ["star"]),
    "avg_property_age": ("avg_property_age", ["star"]),
    "parking_share": ("parking_share", ["star"]),
    "city_summary": ("city_summary", ["star"]),
    "median_price_per_m2": ("median_price_per_m2", ["star"]),
    "top_cities_by_price_per_m2": ("top_cities_by_price_per_m2", ["star"]),
    "price_trend_by_country": ("price_trend_by_country", ["star"]),
    "filter_listings": ("filter_listings", ["star"]),
    "filtered_market_kpis": ("filtered_market_kpis", ["star"]),
    "refresh_step_times": ("refresh_step_times", []),
}

# Statements embedded in others, by placeholder.
_EMBEDDED = {
    "__SILVER_NULL_COUNTS__": "silver_null_counts",
    "__FILTER_LISTINGS__": "filter_listings",
}


def _text(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()
    for marker, other in _EMBEDDED.items():
        if marker in body:
            body = body.replace(marker, _text(other))
    return body


def _closure(names: list[str]) -> list[str]:
    ordered: list[str] = []

    def visit(n: str) -> None:
        for dep in _RELATIONS[n][1]:
            visit(dep)
        if n not in ordered:
            ordered.append(n)

    for n in names:
        visit(n)
    return ordered


def statement(query: str) -> str:
    """The full DuckDB statement for ``query``."""
    file, reads = QUERIES[query]
    relations = _closure(reads)
    if query in ("fact_listing", "build_star_schema"):
        return "WITH " + ",\n".join(f"{r} AS ({_text(_RELATIONS[r][0])})" for r in relations) + \
            "\nSELECT * FROM fact_listing"
    if not relations:
        return _text(file)
    ctes = ",\n".join(f"{r} AS ({_text(_RELATIONS[r][0])})" for r in relations)
    return f"WITH {ctes}\nSELECT * FROM ({_text(file)})"


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in QUERIES}
