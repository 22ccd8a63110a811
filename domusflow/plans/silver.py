"""Silver build: clean, impute and deduplicate bronze listings.

Plan shape, chosen for very large feeds:

* bronze is read three times: once for every mode, once for the per-type
  measures and table-wide fallbacks (a rollup), once for the records;
* the fill statistics are aggregations over the raw rows; each result is
  stored once (checkpoint) and broadcast after a row-count check, so the raw
  rows stream through a chain of hash lookups without being shuffled;
* the table-wide fallbacks are a single row joined to every record;
* the records themselves are shuffled twice: once to deal them evenly to the
  tasks, and once for the deduplication on ``listing_id``, done as a partial
  aggregation so an id sent a billion times is collapsed inside each map task.
  The first shuffle also parts the parsing from the fills: in one step, their
  generated method is too long for the JVM to compile.

Every fill reads raw values only (the raw city, the type before alias
mapping, the raw year's era and the raw surface's band), never another
imputed value, so the order of the fills does not matter.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domusflow.functions import listing as L
from domusflow.operators.dedup import SortKey, first_per_key
from domusflow.operators.joins import Lookup, bounded, lookup_join, materialize
from domusflow.plans import statistics as S
from domusflow.settings import broadcast_row_limit
from domusflow.sources.schemas import AUDITED_COLUMNS, CLEANED_COLUMNS, SILVER_COLUMNS


# Survivor order among the cleaned copies of one listing: newest date, then
# highest price, then every other column ascending; NULLs always last.
SURVIVOR_ORDER = [SortKey("listing_date", True), SortKey("price", True)] + [
    SortKey(c) for c in CLEANED_COLUMNS
    if c not in ("listing_id", "listing_date", "price")
]

ROWS_PER_TASK = 200_000


@dataclass
class FillStatistics:
    """The fill tables, keyed the way the records look them up."""

    neighborhood: Lookup      # city_key -> neighborhood_mode
    heating: Lookup           # type -> heating_mode
    energy: Lookup            # type, year_range, heating_key -> energy_mode
    parking: Lookup           # type, surface_range -> parking_mode
    measures: Lookup          # type -> type_avg_surface, type_median_rooms, type_median_floor
    fallbacks: DataFrame      # one row of table-wide values


GLOBAL_COLUMNS = ["avg_price", "avg_surface", "median_rooms", "median_bathrooms",
                  "median_year_built", "median_floor"]


def fill_statistics(prep: DataFrame) -> FillStatistics:
    """The fill tables from two aggregation passes over the raw rows, each
    stored once: every mode (the table-wide rating mode included) from one pass,
    the per-type measures and the table-wide fallbacks from a second (a rollup).
    Each table is broadcast if its own row count allows."""
    limit = broadcast_row_limit(prep.sparkSession)
    modes = materialize(S.fill_modes(prep))
    sizes = dict(modes.groupBy("mode").count().collect())  # one row per mode
    parts = {name: Lookup(part, sizes.get(name, 0) <= limit)
             for name, part in S.split_fill_modes(modes).items()}
    measures, small_measures = bounded(S.measures_with_totals(prep))
    per_type = measures.where(~F.col("total")).select(
        "type", "type_avg_surface", "type_median_rooms", "type_median_floor")
    # The rollup has exactly one total row; the rating mode at most one row.
    totals = measures.where(F.col("total")).select(*GLOBAL_COLUMNS)
    fallbacks = totals.join(parts.pop("energy_global").table.select(
        F.col("energy_global_mode").alias("global_energy_mode")), how="left")
    return FillStatistics(**parts, measures=Lookup(per_type, small_measures), fallbacks=fallbacks)


def attach_group_stats(rows: DataFrame, stats: FillStatistics) -> DataFrame:
    """Per-city and per-type fills, by plain equality (NULL keys match
    nothing)."""
    out = stats.neighborhood.attach(rows, "city_key")
    return stats.measures.attach(stats.heating.attach(out, "type"), "type")


def attach_bucketed_stats(rows: DataFrame, stats: FillStatistics) -> DataFrame:
    """Rating mode by (type, era, heating) and parking mode by (type, band)."""
    out = stats.energy.attach(rows, ["type", "year_range", "heating_key"])
    return stats.parking.attach(out, ["type", "surface_range"])


def attach_global_stats(rows: DataFrame, stats: FillStatistics) -> DataFrame:
    """The single row of fallbacks on every record (a one-row broadcast)."""
    return rows.crossJoin(F.broadcast(stats.fallbacks))


def attach_city_country(rows: DataFrame, city_lookup: DataFrame) -> DataFrame:
    lookup = city_lookup.select(F.col("city").alias("city_key"),
                                F.col("country").alias("lookup_country"))
    return lookup_join(rows, lookup, "city_key", store=False)


def _chain(*rungs: tuple[str, Column]) -> tuple[Column, Column]:
    """First non-NULL value of a fill chain and the name of the rung."""
    value = F.coalesce(*[v for _, v in rungs])
    source = None
    for name, v in rungs:
        source = (F.when(v.isNotNull(), F.lit(name)) if source is None
                  else source.when(v.isNotNull(), F.lit(name)))
    return value, source.otherwise(F.lit(rungs[-1][0]))


def fill_chains() -> dict[str, tuple[Column, Column]]:
    """For each cleaned column, (value, source): the first non-NULL rung of
    its fill chain over a record carrying its fill columns, and the rung's
    name ('own', 'group', 'global' or 'default')."""
    c = F.col
    rating_rule = F.when(L.validate_energy_rating("energy_rating").isNotNull(),
                         L.condition_from_rating("energy_rating"))
    own = F.lit("own")
    return {
        "listing_id": (c("listing_id"), own),
        "property_type": (L.canonical_type("property_type"), own),
        "country": _chain(("own", L.clean_country("country")), ("group", c("lookup_country")),
                          ("default", F.lit(L.UNKNOWN_COUNTRY))),
        "city": (L.clean_city("city"), own),
        "neighborhood": _chain(("own", L.clean_neighborhood("neighborhood")),
                               ("group", c("neighborhood_mode")),
                               ("default", F.lit(L.UNKNOWN_TEXT))),
        "surface_m2": _chain(("own", c("surface_ok")), ("group", c("type_avg_surface")),
                             ("global", c("avg_surface"))),
        "num_rooms": _chain(("own", c("rooms_ok")),
                            ("group", L.round_half_up(c("type_median_rooms"))),
                            ("global", L.round_half_up(c("median_rooms")))),
        "num_bathrooms": _chain(("own", c("num_bathrooms")), ("global", c("median_bathrooms"))),
        "floor": _chain(("own", c("floor")), ("group", c("type_median_floor")),
                        ("global", c("median_floor"))),
        "year_built": _chain(("own", c("year_built")), ("global", c("median_year_built"))),
        "price": _chain(("own", c("price_ok")), ("global", c("avg_price"))),
        "listing_date": _chain(("own", c("date_ok")),
                               ("default", F.lit(L.FALLBACK_LISTING_DATE))),
        "condition": _chain(("own", L.clean_condition("condition")), ("group", rating_rule),
                            ("default", F.lit(L.CONDITION_DEFAULT))),
        "heating_type": _chain(("own", L.clean_heating("heating_type")),
                               ("group", c("heating_mode")), ("default", F.lit(L.UNKNOWN_TEXT))),
        "parking": _chain(("own", c("parking_vote")), ("group", c("parking_mode")),
                          ("default", F.lit(L.DEFAULT_PARKING))),
        "energy_rating": _chain(("own", L.validate_energy_rating("energy_rating")),
                                ("group", c("energy_mode")),
                                ("global", c("global_energy_mode"))),
    }


def imputed_columns(with_sources: bool = False) -> list[Column]:
    """The sixteen cleaned values of a record carrying its fill columns,
    plus ``<column>__source`` for the audited columns when asked."""
    chains = fill_chains()
    cols = [chains[name][0].alias(name) for name in CLEANED_COLUMNS]
    if with_sources:
        cols += [chains[name][1].alias(f"{name}__source") for name in AUDITED_COLUMNS]
    return cols


def dealt_evenly(rows: DataFrame) -> DataFrame:
    """The rows in tasks of at most about ``ROWS_PER_TASK``.  Every task sorts its
    cleaned records by listing before they are shuffled, and a task that reads a
    whole block of a well compressed file would hold millions of them."""
    tasks = max(math.ceil(rows.count() / ROWS_PER_TASK),
                rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, F.monotonically_increasing_id())


def cleaned_rows(prep: DataFrame, city_lookup: DataFrame,
                 stats: FillStatistics | None = None, with_sources: bool = False) -> DataFrame:
    """One cleaned row per raw row with a listing id (repeats kept).  The
    statistics come from all raw rows in ``prep``; only the records are
    limited to those with an id."""
    stats = stats or fill_statistics(prep)
    rows = dealt_evenly(prep.where(F.col("listing_id").isNotNull()))
    rows = attach_city_country(rows, city_lookup)
    rows = attach_group_stats(rows, stats)
    rows = attach_bucketed_stats(rows, stats)
    rows = attach_global_stats(rows, stats)
    return rows.select(*imputed_columns(with_sources))


def deduplicate(cleaned: DataFrame) -> DataFrame:
    """One row per listing_id, the first under SURVIVOR_ORDER."""
    return first_per_key(cleaned, "listing_id", SURVIVOR_ORDER)


def finish(deduplicated: DataFrame, as_of: dt.date) -> DataFrame:
    """Add property age at ``as_of`` and price per m² (imputed values)."""
    return deduplicated.select(
        *[c for c in deduplicated.columns if c in CLEANED_COLUMNS],
        L.property_age("year_built", as_of).alias("property_age"),
        L.price_per_m2("price", "surface_m2").alias("price_per_m2"),
        *[c for c in deduplicated.columns if c not in CLEANED_COLUMNS],
    )


def build_silver(raw: DataFrame, city_lookup: DataFrame, type_bounds: DataFrame,
                 as_of: dt.date | None = None, with_sources: bool = False) -> DataFrame:
    """Silver listings (18 columns in SILVER_COLUMNS order), lazily."""
    as_of = as_of or dt.date.today()
    prep = S.prepare_raw(raw, type_bounds)
    silver = finish(deduplicate(cleaned_rows(prep, city_lookup, with_sources=with_sources)),
                    as_of)
    extra = [c for c in silver.columns if c not in SILVER_COLUMNS]
    return silver.select(*SILVER_COLUMNS, *extra)
