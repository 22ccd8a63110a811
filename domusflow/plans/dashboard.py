"""The dashboard's visuals as one table, over one published star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.plans import reports as R
from domusflow.plans.star import Star, star_view

# The report behind each visual, the star attributes it reads, and what its rows
# are labelled and numbered by; all other columns are measures.
VISUALS = {
    "market_kpis": (R.market_kpis, [], None, None),
    "listings_by_country": (R.listings_by_country, ["country"], "country", None),
    "listings_by_type": (R.listings_by_type, ["property_type"], "property_type", None),
    "avg_price_by_country": (R.avg_price_by_country, ["country"], "country", None),
    "avg_price_by_city": (R.avg_price_by_city, ["city"], "city", None),
    "median_price_per_m2": (R.median_price_per_m2, ["country"], "country", None),
    "price_distribution": (R.price_distribution, [], None, "bin_start"),
    "price_trend": (R.price_trend, ["year", "month"], None, "year * 100 + month"),
    "surface_distribution": (R.surface_distribution, [], None, "bin_start"),
    "energy_distribution": (R.energy_distribution, ["energy_rating"], "energy_rating", None),
    "avg_property_age": (R.avg_property_age, ["property_type"], "property_type", None),
    "parking_share": (R.parking_share, ["country", "parking"], "country", None),
    "city_summary": (R.city_summary, ["city"], "city", None),
}
KEYS = {"scope", "country", "city", "property_type", "energy_rating", "bin_start", "year", "month"}


def dashboard_visuals(star: Star) -> DataFrame:
    """(visual, scope, label, number, measure, value): one row per visual, row of
    it and measure.  ``scope`` is 'all' for figures over the whole market."""
    parts = []
    for visual, (report, attributes, label, number) in VISUALS.items():
        rows = report(star_view(star, attributes=attributes))
        if "scope" in rows.columns:
            scope = F.when(F.col("scope") == "all", "all").otherwise("group")
        else:
            scope = F.lit("group" if label or number else "all")
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                    for c in rows.columns if c not in KEYS]
        parts.append(rows.select(
            F.lit(visual).alias("visual"), scope.alias("scope"),
            (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
            (F.expr(number) if number else F.lit(None)).cast("double").alias("number"),
            F.inline(F.array(*measures))))
    return reduce(DataFrame.unionByName, parts)
