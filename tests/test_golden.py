"""A hand-worked case: eight raw records through silver and the star.

The records are made up for the test; the expected values were worked out
by hand from the cleaning rules (as_of 2026-07-01).
"""

from __future__ import annotations

import datetime as dt

import pytest

from domusflow.plans import reports
from domusflow.plans.silver import build_silver
from domusflow.plans.star import build_star, star_view
from domusflow.sources import schemas

RAW = [
    (1, "Studio", "France", "Paris", "Center", 20.0, 1.0, 1.0, 2.0, 2015.0, "100000",
     "2023-03-04", "new", "Electric", "yes", "a"),
    (2, "studio ", None, "Paris", "CENTER", 25.0, 2.0, 1.0, 3.0, 2012.0, "200000 EUR",
     "04/03/2023", "GOOD", "electric", "1", "A"),
    (3, "STUDIO", "", " Paris", None, 9999.0, 5.0, None, None, 2018.0, "500", "05.03.2023",
     None, "electric", None, None),
    (4, "APT", None, "Oslo", None, 900.0, 9.0, 2.0, 1.0, None, "300000", "06-03-2023", None,
     None, "0", "c"),
    (5, "villa", "Spain", "Madrid", "Suburbs", 70.0, None, 3.0, 0.0, 1985.0, "n/a",
     "03/25/2023", "", "gas", "maybe", "unknown"),
    (6, "house", None, "Berlin", "Old Town", 120.0, 4.0, 2.0, 0.0, 1995.0, "400000",
     "2023-07-01", "old", "Gas", "NO", "C"),
    (6, "house", None, "Berlin", "Old Town", 120.0, 4.0, 2.0, 0.0, 1995.0, "400000",
     "2023-07-01", "old", "Gas", "NO", "C"),
    (None, "house", "Germany", "Berlin", "Mitte", 200.0, 6.0, 2.0, 1.0, 2000.0, "700000",
     "2023-07-02", "Good", "gas", "yes", "D"),
]

D = dt.date
SILVER = [
    (1, "studio", "France", "Paris", "center", 20.0, 1.0, 1.0, 2.0, 2015.0, 100000.0,
     D(2023, 3, 4), "New", "electric", "YES", "A", 11.0, 5000.0),
    (2, "studio", "France", "Paris", "center", 25.0, 2.0, 1.0, 3.0, 2012.0, 200000.0,
     D(2023, 3, 4), "Good", "electric", "YES", "A", 14.0, 8000.0),
    (3, "studio", "France", "Paris", "center", 23.0, 2.0, 2.0, 2.5, 2018.0, 350000.0,
     D(2023, 3, 5), "Good", "electric", "NO", "A", 8.0, 15217.39),
    (4, "apartment", "Unknown", "Oslo", "unknown", 900.0, 9.0, 2.0, 1.0, 2000.0, 300000.0,
     D(2023, 3, 6), "Good", "unknown", "NO", "C", 26.0, 333.33),
    (5, "villa", "Spain", "Madrid", "suburbs", 208.0, 4.0, 3.0, 0.0, 1985.0, 350000.0,
     D(2022, 1, 1), "Good", "gas", "NO", "C", 41.0, 1682.69),
    (6, "house", "Germany", "Berlin", "old town", 120.0, 4.0, 2.0, 0.0, 1995.0, 400000.0,
     D(2023, 7, 1), "Old", "gas", "NO", "C", 31.0, 3333.33),
]

# listing_id -> (date_key, location_key, property_key)
KEYS = {1: (2, 1, 5), 2: (2, 1, 4), 3: (3, 1, 3), 4: (4, 4, 1), 5: (1, 3, 6), 6: (5, 2, 2)}


@pytest.fixture(scope="module")
def inputs(spark):
    raw_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in schemas.LISTING_RAW.fields if f.name != "load_timestamp")
    raw = spark.createDataFrame(RAW, raw_schema)
    cities = spark.createDataFrame([("Paris", "France"), ("Berlin", "Germany"),
                                    ("Madrid", "Spain")], "city string, country string")
    bounds = spark.createDataFrame(
        [("studio", 15.0, 60.0, 2.0), ("apartment", 30.0, 300.0, 6.0),
         ("duplex", 50.0, 350.0, 8.0), ("house", 60.0, 600.0, 10.0),
         ("villa", 80.0, 800.0, 12.0), ("penthouse", 80.0, 500.0, 8.0)],
        "property_type string, surface_min double, surface_max double, room_cap double")
    return raw, cities, bounds


def test_silver_matches_hand_worked_rows(inputs):
    raw, cities, bounds = inputs
    silver = build_silver(raw, cities, bounds, D(2026, 7, 1))
    assert silver.columns == schemas.SILVER_COLUMNS
    got = sorted(tuple(r) for r in silver.collect())
    assert got == SILVER


def test_star_keys_and_kpis(inputs):
    raw, cities, bounds = inputs
    silver = build_silver(raw, cities, bounds, D(2026, 7, 1))
    star = build_star(silver)
    fact = {r["listing_id"]: (r["date_key"], r["location_key"], r["property_key"])
            for r in star.fact_listing.collect()}
    assert fact == KEYS
    assert (star.dim_date.count(), star.dim_location.count(), star.dim_property.count()) == (
        5, 4, 6)
    kpis = reports.market_kpis(star_view(star, stored=False)).collect()[0]
    assert kpis["listings"] == 6
    assert round(kpis["avg_price"], 2) == 283333.33
    assert kpis["avg_surface"] == 216.0


def test_no_usable_rating_keeps_rows(inputs, spark):
    _, cities, bounds = inputs
    raw_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                           for f in schemas.LISTING_RAW.fields if f.name != "load_timestamp")
    no_ratings = [r[:15] + (v,) for r, v in zip(RAW, ["UNKNOWN", None, "", " unknown "] * 2)]
    silver = build_silver(spark.createDataFrame(no_ratings, raw_schema), cities, bounds,
                          D(2026, 7, 1))
    rows = silver.collect()
    assert len(rows) == 6
    assert all(r["energy_rating"] is None for r in rows)


def test_dashboard_filters_compose_with_reports(inputs):
    raw, cities, bounds = inputs
    view = star_view(build_star(build_silver(raw, cities, bounds, D(2026, 7, 1))), stored=False)
    kept = reports.filter_star(view, countries=["France", "Spain"], price_range=(200000.0, None),
                               property_types=["studio", "villa"], conditions=["Good"])
    assert sorted(r["listing_id"] for r in kept.collect()) == [2, 3, 5]
    kpis = reports.market_kpis(kept).collect()[0]
    assert kpis["listings"] == 3 and kpis["avg_price"] == (200000.0 + 350000.0 + 350000.0) / 3


def test_empty_input_gives_empty_tables(inputs, spark):
    raw, cities, bounds = inputs
    silver = build_silver(raw.limit(0), cities, bounds, D(2026, 7, 1))
    assert silver.columns == schemas.SILVER_COLUMNS and silver.count() == 0
    star = build_star(silver)
    assert [star.dim_location.count(), star.dim_property.count(), star.dim_date.count(),
            star.fact_listing.count()] == [0, 0, 0, 0]
    assert star.fact_listing.columns == [f.name for f in schemas.FACT_LISTING.fields]
    kpis = reports.market_kpis(star_view(star, stored=False)).collect()[0]
    assert (kpis["listings"], kpis["avg_price"], kpis["avg_surface"]) == (0, None, None)
