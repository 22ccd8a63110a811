"""Cleaning rules for listing records, one Column builder per rule.

Each builder maps raw columns to a cleaned value and never filters rows, so
the same expression serves the per-row silver build, the value-level rule
tables and the data-quality reports.  All of them are built-in expressions
that run inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from domusflow.functions.text import (
    blank_as_null,
    capitalized_words,
    col,
    lower_trimmed,
    trimmed,
    upper_trimmed,
)

# --- Rule constants --------------------------------------------------------

# Canonical property types (the accepted domain of silver.property_type) and
# the one alias the feed uses for apartments.
PROPERTY_TYPES = ["apartment", "house", "villa", "studio", "duplex", "penthouse"]
TYPE_ALIASES = {"apt": "apartment"}

# Accepted domains of the silver columns that have one.
CONDITIONS = ["New", "Good", "Renovated", "Old"]
PARKING_VALUES = ["YES", "NO", "UNKNOWN"]
ENERGY_CLASSES = ["A", "B", "C", "D", "E", "F", "G"]

# Parking answers, compared after trimming and lower-casing.
PARKING_YES = ["yes", "1"]
PARKING_NO = ["no", "0"]

# Construction eras: (lower bound inclusive, label), checked top-down; any
# other year, NULL and NaN included, is 'before-1990'.
YEAR_ERAS = [(2020, "2020+"), (2010, "2010-2019"), (2000, "2000-2009"), (1990, "1990-1999")]
YEAR_ERA_DEFAULT = "before-1990"

# Size bands: (exclusive lower bound, label), checked top-down; anything else,
# NULL and NaN included, is 'small'.
SURFACE_BANDS = [(150, "large"), (100, "medium-large"), (50, "medium")]
SURFACE_BAND_DEFAULT = "small"

# Condition inferred from the raw energy rating when the condition is missing.
CONDITION_FROM_RATING = {
    "A": "New", "B": "New", "C": "Good", "D": "Renovated", "E": "Old", "F": "Old", "G": "Old",
}
CONDITION_DEFAULT = "Good"

SURFACE_SENTINEL = 9999.0      # "surface unknown" marker in the feed
MIN_PLAUSIBLE_PRICE = 1000.0   # prices below this are treated as missing
MIN_GLOBAL_SURFACE = 10.0      # table-wide surface mean ignores smaller values
PRICE_SUFFIX = " EUR"          # the one currency suffix stripped from prices
FALLBACK_LISTING_DATE = _dt.date(2022, 1, 1)
UNKNOWN_COUNTRY = "Unknown"
UNKNOWN_TEXT = "unknown"
DEFAULT_PARKING = "NO"
UNKNOWN_RATING = "UNKNOWN"

# Accepted listing-date layouts, tried in order, as (full-text regex, Spark
# datetime pattern): year-month-day with '-', day/month/year, day.month.year
# and day-month-year; one- or two-digit day and month, four-digit year,
# nothing else.  The regex fixes the digit counts; the pattern then parses
# the same text strictly (no 31 February).
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$", "d.M.yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
]

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


# --- Types -----------------------------------------------------------------

def type_key(raw_type: Column | str) -> Column:
    """Lower-case trimmed property type *before* alias mapping: the key of
    the type bounds and of every per-type statistic ('apt' stays 'apt')."""
    return lower_trimmed(raw_type)


def canonical_type(raw_type: Column | str) -> Column:
    """Lower-case trimmed type with aliases resolved; others pass through."""
    t = lower_trimmed(raw_type)
    expr = None
    for alias, target in TYPE_ALIASES.items():
        expr = (F.when(t == alias, F.lit(target)) if expr is None
                else expr.when(t == alias, F.lit(target)))
    return expr.otherwise(t) if expr is not None else t


# --- Text columns ----------------------------------------------------------

def clean_country(raw: Column | str) -> Column:
    return blank_as_null(trimmed(raw))


def clean_city(raw: Column | str) -> Column:
    return trimmed(raw)


def clean_neighborhood(raw: Column | str) -> Column:
    return blank_as_null(lower_trimmed(raw))


def clean_heating(raw: Column | str) -> Column:
    return blank_as_null(lower_trimmed(raw))


def clean_condition(raw: Column | str) -> Column:
    return blank_as_null(capitalized_words(trimmed(raw)))


def clean_rating_text(raw: Column | str) -> Column:
    """Upper-case trimmed rating, '' kept (the text normalisation only)."""
    return upper_trimmed(raw)


def normalize_parking(raw: Column | str) -> Column:
    v = lower_trimmed(raw)
    return (F.when(v.isin(*PARKING_YES), F.lit("YES"))
            .when(v.isin(*PARKING_NO), F.lit("NO")))


def validate_energy_rating(raw: Column | str) -> Column:
    v = upper_trimmed(raw)
    return F.when(v.isin(*ENERGY_CLASSES), v)


def is_rating_donor(raw: Column | str) -> Column:
    """Ratings that vote in the rating modes: present, not blank and not
    'UNKNOWN' (other invalid classes such as 'H' do vote)."""
    v = upper_trimmed(raw)
    return v.isNotNull() & (v != "") & (v != UNKNOWN_RATING)


def condition_from_rating(raw_rating: Column | str) -> Column:
    v = upper_trimmed(raw_rating)
    return F.coalesce(
        F.create_map(*[F.lit(x) for kv in CONDITION_FROM_RATING.items() for x in kv])[v],
        F.lit(CONDITION_DEFAULT),
    )


# --- Numbers and dates -----------------------------------------------------

def finite_double(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number whose value is
    finite, else NULL ('NaN', '5000d', '1,200' and '1e400' give NULL)."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & ~F.isnan(value)
                  & (F.abs(value) != F.lit(float("inf"))), value)


def parse_price(raw: Column | str) -> Column:
    """Price text as euros: drop every ' EUR', trim, read a finite decimal."""
    return finite_double(F.trim(F.replace(col(raw), F.lit(PRICE_SUFFIX), F.lit(""))))


def mask_price(raw: Column | str) -> Column:
    p = parse_price(raw)
    return F.when(p >= MIN_PLAUSIBLE_PRICE, p)


def parse_listing_date(raw: Column | str) -> Column:
    """The first accepted layout that gives a real calendar date, else NULL."""
    s = col(raw)
    candidates = []
    for pattern, layout in DATE_LAYOUTS:
        parsed = F.try_to_date(s, layout)
        # There is no year zero in the calendar: '0000' is not a real date.
        candidates.append(F.when(s.rlike(pattern) & (F.year(parsed) >= 1), parsed))
    return F.coalesce(*candidates)


def listing_date(raw: Column | str) -> Column:
    return F.coalesce(parse_listing_date(raw), F.lit(FALLBACK_LISTING_DATE))


def _is_number(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def year_era(year: Column | str) -> Column:
    y = col(year)
    expr = None
    for bound, label in YEAR_ERAS:
        cond = _is_number(y) & (y >= bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(YEAR_ERA_DEFAULT))


def surface_band(surface: Column | str) -> Column:
    s = col(surface)
    expr = None
    for bound, label in SURFACE_BANDS:
        cond = _is_number(s) & (s > bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SURFACE_BAND_DEFAULT))


def mask_surface(surface: Column | str, surface_min: Column | str,
                 surface_max: Column | str) -> Column:
    """NULL for NULL, NaN and the 9999 sentinel, and outside the type's
    inclusive bounds; a NULL bound (type without rules) does not apply."""
    s, lo, hi = col(surface), col(surface_min), col(surface_max)
    keep = (_is_number(s) & (s != SURFACE_SENTINEL)
            & (lo.isNull() | (s >= lo)) & (hi.isNull() | (s <= hi)))
    return F.when(keep, s)


def mask_rooms(rooms: Column | str, room_cap: Column | str) -> Column:
    r, cap = col(rooms), col(room_cap)
    return F.when(_is_number(r) & (cap.isNull() | (r <= cap)), r)


def round_half_up(x: Column, digits: int = 0) -> Column:
    """Spark's ``round`` rounds half away from zero on the decimal value."""
    return F.round(x, digits)


def property_age(year_built: Column | str, as_of: _dt.date) -> Column:
    return F.lit(float(as_of.year)) - col(year_built)


def price_per_m2(price: Column | str, surface: Column | str) -> Column:
    p, s = col(price), col(surface)
    return F.when((p > 0) & (s > 0), F.round(p / s, 2))
