"""Cleaning rules on small made-up values, boundaries and odd spellings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from domusflow.functions import listing as L


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def _apply(spark, values, rule, dtype="string"):
    df = _one_column(spark, values, dtype)
    return [r[0] for r in df.select(rule(F.col("x"))).collect()]


def test_prices(spark):
    got = _apply(spark, ["1000", "999.99", "5000 eur", "1,200", "NaN", "5000d", "250000 EUR",
                         " 250000 ", "3.870E6", "€ 250000", "", None, "1e400", ".5", "-3"],
                 L.parse_price)
    assert got == [1000.0, 999.99, None, None, None, None, 250000.0, 250000.0, 3870000.0,
                   None, None, None, None, 0.5, -3.0]
    masked = _apply(spark, ["1000", "999.99", "n/a"], L.mask_price)
    assert masked == [1000.0, None, None]


def test_listing_dates(spark):
    got = _apply(spark, ["2021-3-4", "31/02/2021", "04/03/21", "04/03/2023", "04.03.2023",
                         "04-03-2023", "2023-03-04 10:00", " 2023-03-04", "not a date", None,
                         "03/25/2023", "2023-002-3"], L.listing_date)
    fallback = L.FALLBACK_LISTING_DATE
    assert got == [dt.date(2021, 3, 4), fallback, fallback, dt.date(2023, 3, 4),
                   dt.date(2023, 3, 4), dt.date(2023, 3, 4), fallback, fallback, fallback,
                   fallback, fallback, fallback]


def test_year_eras_and_surface_bands(spark):
    eras = _apply(spark, [1989.0, 1990.0, 2019.0, 2020.0, None, float("nan")], L.year_era,
                  "double")
    assert eras == ["before-1990", "1990-1999", "2010-2019", "2020+", "before-1990",
                    "before-1990"]
    bands = _apply(spark, [50.0, 51.0, 100.0, 150.0, 151.0, None, 9999.0, float("nan")],
                   L.surface_band, "double")
    assert bands == ["small", "medium", "medium", "medium-large", "large", "small", "large",
                     "small"]


def test_surface_and_room_bounds(spark):
    rows = [(15.0, 15.0, 60.0), (14.0, 15.0, 60.0), (60.0, 15.0, 60.0), (61.0, 15.0, 60.0),
            (9999.0, None, None), (0.0, None, None), (None, 15.0, 60.0)]
    df = spark.createDataFrame(rows, "s double, lo double, hi double")
    got = [r[0] for r in df.select(L.mask_surface("s", "lo", "hi")).collect()]
    assert got == [15.0, None, 60.0, None, None, 0.0, None]
    rooms = spark.createDataFrame([(2.0, 2.0), (3.0, 2.0), (0.0, 2.0), (99.0, None)],
                                  "r double, cap double")
    assert [r[0] for r in rooms.select(L.mask_rooms("r", "cap")).collect()] == [2.0, None, 0.0,
                                                                                 99.0]


def test_text_rules(spark):
    assert _apply(spark, [" APT ", "Studio", "loft", "", None], L.canonical_type) == [
        "apartment", "studio", "loft", "", None]
    assert _apply(spark, ["YES", " yes", "1", "No", "0", "maybe", "TRUE", "2", None],
                  L.normalize_parking) == ["YES", "YES", "YES", "NO", "NO", None, None, None,
                                           None]
    assert _apply(spark, ["a", " B ", "UNKNOWN", "H", "A+", "", None],
                  L.validate_energy_rating) == ["A", "B", None, None, None, None, None]
    assert _apply(spark, [" like-new ", "GOOD", "", "  ", None, "very good"],
                  L.clean_condition) == ["Like-new", "Good", None, None, None, "Very Good"]
    # Only U+0020 is padding: a tab or a no-break space is kept.
    assert _apply(spark, [" Paris ", "\tParis", "Paris ", ""], L.clean_city) == [
        "Paris", "\tParis", "Paris ", ""]
    assert _apply(spark, ["a", "B", "c", "d", "E", "f", "G", "H", None],
                  L.condition_from_rating) == ["New", "New", "Good", "Renovated", "Old", "Old",
                                               "Old", "Good", "Good"]


def test_price_per_m2_rounds_half_up(spark):
    df = spark.createDataFrame([(100023.0, 40.0), (100.0, 0.0), (0.0, 10.0), (None, 10.0),
                                (374376.73, 74.0)], "p double, s double")
    got = [r[0] for r in df.select(L.price_per_m2("p", "s")).collect()]
    assert got == [2500.58, None, None, None, 5059.14]
