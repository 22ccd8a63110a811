"""Fill statistics taken over the whole bronze table.

Every statistic reads all raw rows - repeats and rows without an id included
- because the pipeline imputes from the feed as received.  Keys use the raw
spelling normalised only by trimming and case (the type before alias
mapping, the raw year's era, the raw surface's band), and values are counted
per group with partial aggregation, so a city or type holding a third of the
feed is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.functions.aggregates import exact_mean
from domusflow.functions import listing as L
from domusflow.functions.text import is_blank, lower_trimmed, trimmed
from domusflow.operators.joins import lookup_join
from domusflow.operators.modes import group_mode


def prepare_raw(raw: DataFrame, type_bounds: DataFrame) -> DataFrame:
    """Raw rows plus the normalised keys and masked values every statistic
    and the cleaning step share.  The bounds table is broadcast after a size
    check; a type without bounds gets NULL bounds, which do not apply."""
    bounds = type_bounds.select(F.col("property_type").alias("type"),
                                "surface_min", "surface_max", "room_cap")
    typed = raw.withColumn("type", L.type_key("property_type"))
    joined = lookup_join(typed, bounds, "type", "left", store=False)
    return joined.select(
        *raw.columns,
        "type",
        trimmed("city").alias("city_key"),
        L.year_era("year_built").alias("year_range"),
        lower_trimmed("heating_type").alias("heating_key"),
        L.surface_band("surface_m2").alias("surface_range"),
        L.mask_surface("surface_m2", "surface_min", "surface_max").alias("surface_ok"),
        L.mask_rooms("num_rooms", "room_cap").alias("rooms_ok"),
        L.mask_price("price").alias("price_ok"),
        L.parse_listing_date("listing_date").alias("date_ok"),
        F.when(~is_blank("neighborhood"), lower_trimmed("neighborhood")).alias("neighborhood_vote"),
        F.when(~is_blank("heating_type"), lower_trimmed("heating_type")).alias("heating_vote"),
        F.when(L.is_rating_donor("energy_rating"),
               L.clean_rating_text("energy_rating")).alias("rating_vote"),
        L.normalize_parking("parking").alias("parking_vote"),
    )


def _voted(vote: str) -> F.Column:
    return F.col(vote).isNotNull()


def neighborhood_mode(prep: DataFrame) -> DataFrame:
    """(city, neighborhood_mode, votes): most frequent neighborhood per
    trimmed city."""
    p = prep.select(F.col("city_key").alias("city"), "neighborhood_vote")
    return group_mode(p, ["city"], "neighborhood_vote", "neighborhood_mode",
                      donor=_voted("neighborhood_vote"))


def heating_mode(prep: DataFrame) -> DataFrame:
    """(type, heating_mode, votes): most frequent heating per type."""
    return group_mode(prep, ["type"], "heating_vote", "heating_mode",
                      donor=_voted("heating_vote"))


def energy_mode(prep: DataFrame) -> DataFrame:
    """(type, year_range, heating, energy_mode, votes)."""
    p = prep.withColumnRenamed("heating_key", "heating")
    return group_mode(p, ["type", "year_range", "heating"], "rating_vote", "energy_mode",
                      donor=_voted("rating_vote"))


def energy_global_mode(prep: DataFrame) -> DataFrame:
    """Exactly one row (energy_mode, votes); NULL and 0 without donors."""
    m = group_mode(prep, [], "rating_vote", "energy_mode", donor=_voted("rating_vote"))
    return m.select("energy_mode", F.coalesce("votes", F.lit(0).cast("long")).alias("votes"))


def parking_mode(prep: DataFrame) -> DataFrame:
    """(type, surface_range, parking_mode, votes); a tie gives 'NO', the
    smaller answer."""
    return group_mode(prep, ["type", "surface_range"], "parking_vote", "parking_mode",
                      donor=_voted("parking_vote"))


# The per-group modes the cleaning looks up: name -> (key columns, vote).
FILL_MODES = {
    "neighborhood": (["city_key"], "neighborhood_vote"),
    "heating": (["type"], "heating_vote"),
    "energy": (["type", "year_range", "heating_key"], "rating_vote"),
    "parking": (["type", "surface_range"], "parking_vote"),
    "energy_global": ([], "rating_vote"),
}
MODE_KEYS = ["k1", "k2", "k3"]


def fill_modes(prep: DataFrame) -> DataFrame:
    """All FILL_MODES in one pass over the raw rows: every row emits one
    (mode, keys, vote) entry per mode it votes in, entries are counted per
    (mode, keys, vote) with partial aggregation, and each (mode, keys) keeps
    its top vote.  Columns: mode, k1, k2, k3 (unused keys NULL), value, votes."""
    entries = []
    for name, (keys, vote) in FILL_MODES.items():
        padded = [F.col(k) for k in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
        entries.append(F.struct(F.lit(name).alias("mode"),
                                *[c.alias(k) for c, k in zip(padded, MODE_KEYS)],
                                F.col(vote).alias("value")))
    votes = prep.select(F.explode(F.filter(F.array(*entries),
                                           lambda e: e["value"].isNotNull())).alias("e"))
    flat = votes.select("e.mode", *[f"e.{k}" for k in MODE_KEYS], "e.value")
    return group_mode(flat, ["mode", *MODE_KEYS], "value", "value")


def split_fill_modes(modes: DataFrame) -> dict[str, DataFrame]:
    """One lookup table per mode, with its own key names and value column
    ``<name>_mode`` (at most one row for the keyless global mode)."""
    out = {}
    for name, (keys, _) in FILL_MODES.items():
        out[name] = modes.where(F.col("mode") == name).select(
            *[F.col(k).alias(key) for k, key in zip(MODE_KEYS, keys)],
            F.col("value").alias(f"{name}_mode"))
    return out


def _plain_surface() -> F.Column:
    s = F.col("surface_m2")
    return F.when(s.isNotNull() & ~F.isnan(s) & (s != L.SURFACE_SENTINEL)
                  & (s >= L.MIN_GLOBAL_SURFACE), s)


def measures_with_totals(prep: DataFrame) -> DataFrame:
    """The per-type measures and the table-wide fallbacks in one pass:
    ``rollup('type')`` yields one row per type (``total`` false) and one
    grand-total row (``total`` true), each with every aggregate; the
    per-type rows are read for the type columns, the total row for the
    table-wide ones."""
    return prep.rollup("type").agg(
        (F.grouping_id() == 1).alias("total"),
        L.round_half_up(exact_mean("surface_ok")).alias("type_avg_surface"),
        F.median("rooms_ok").alias("type_median_rooms"),
        F.median("floor").alias("type_median_floor"),
        exact_mean("price_ok").alias("avg_price"),
        L.round_half_up(exact_mean(_plain_surface())).alias("avg_surface"),
        F.median("num_rooms").alias("median_rooms"),
        F.median("num_bathrooms").alias("median_bathrooms"),
        F.median("year_built").alias("median_year_built"),
        F.median("floor").alias("median_floor"),
    )


def surface_mean_by_type(prep: DataFrame) -> DataFrame:
    return (prep.where(F.col("surface_ok").isNotNull()).groupBy("type")
            .agg(L.round_half_up(exact_mean("surface_ok")).alias("avg_surface"),
                 F.count(F.lit(1)).alias("donors")))


def rooms_median_by_type(prep: DataFrame) -> DataFrame:
    return (prep.where(F.col("rooms_ok").isNotNull()).groupBy("type")
            .agg(F.median("rooms_ok").alias("median_rooms"), F.count(F.lit(1)).alias("donors")))


def floor_median_by_type(prep: DataFrame) -> DataFrame:
    return (prep.where(F.col("floor").isNotNull()).groupBy("type")
            .agg(F.median("floor").alias("median_floor"), F.count(F.lit(1)).alias("donors")))


def global_stats(prep: DataFrame) -> DataFrame:
    """Exactly one row of table-wide fallbacks; type bounds do not apply."""
    return prep.agg(
        exact_mean("price_ok").alias("avg_price"),
        L.round_half_up(exact_mean(_plain_surface())).alias("avg_surface"),
        F.median("num_rooms").alias("median_rooms"),
        F.median("num_bathrooms").alias("median_bathrooms"),
        F.median("year_built").alias("median_year_built"),
        F.median("floor").alias("median_floor"),
    )


def top_type_per_city(prep: DataFrame) -> DataFrame:
    """(city, property_type, votes): most common type per trimmed city."""
    p = prep.select(F.col("city_key").alias("city"), "type")
    return group_mode(p, ["city"], "type", "property_type", donor=F.col("type").isNotNull())
