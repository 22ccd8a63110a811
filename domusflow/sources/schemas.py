"""Declared schemas of every table the pipeline reads or writes.

Schemas are never inferred: readers pass these to Spark so a changed or
corrupted input fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The sixteen fields of a listing record as a feed delivers them, in file order.
FEED_FIELDS: list[tuple[str, object]] = [
    ("listing_id", LongType()),
    ("property_type", StringType()),
    ("country", StringType()),
    ("city", StringType()),
    ("neighborhood", StringType()),
    ("surface_m2", DoubleType()),
    ("num_rooms", DoubleType()),
    ("num_bathrooms", DoubleType()),
    ("floor", DoubleType()),
    ("year_built", DoubleType()),
    ("price", StringType()),
    ("listing_date", StringType()),
    ("condition", StringType()),
    ("heating_type", StringType()),
    ("parking", StringType()),
    ("energy_rating", StringType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
NUMERIC_FEED_COLUMNS = ["surface_m2", "num_rooms", "num_bathrooms", "floor", "year_built"]

LISTING_RAW = _schema(*FEED_FIELDS, ("load_timestamp", TimestampNTZType()))

FEED_LINES = _schema(("file_name", StringType()), ("line_no", LongType()), ("line", StringType()))

CITY_LOOKUP = _schema(("city", StringType()), ("country", StringType()))

TYPE_BOUNDS = _schema(
    ("property_type", StringType()),
    ("surface_min", DoubleType()),
    ("surface_max", DoubleType()),
    ("room_cap", DoubleType()),
)

DASHBOARD_FILTERS = _schema(
    ("filter_id", LongType()),
    ("filter_name", StringType()),
    ("countries", ArrayType(StringType())),
    ("property_types", ArrayType(StringType())),
    ("conditions", ArrayType(StringType())),
    ("price_min", DoubleType()),
    ("price_max", DoubleType()),
)

BRONZE_FEED = _schema(("file_name", StringType()), ("line_no", LongType()), *FEED_FIELDS,
                      ("load_timestamp", TimestampNTZType()))

QUARANTINE = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
    ("reason", StringType()),
    ("load_timestamp", TimestampNTZType()),
)

SILVER_LISTINGS = _schema(
    ("listing_id", LongType()),
    ("property_type", StringType()),
    ("country", StringType()),
    ("city", StringType()),
    ("neighborhood", StringType()),
    ("surface_m2", DoubleType()),
    ("num_rooms", DoubleType()),
    ("num_bathrooms", DoubleType()),
    ("floor", DoubleType()),
    ("year_built", DoubleType()),
    ("price", DoubleType()),
    ("listing_date", DateType()),
    ("condition", StringType()),
    ("heating_type", StringType()),
    ("parking", StringType()),
    ("energy_rating", StringType()),
    ("property_age", DoubleType()),
    ("price_per_m2", DoubleType()),
)
SILVER_COLUMNS = [f.name for f in SILVER_LISTINGS.fields]

# Silver as stored: the 18 columns plus, for the 13 imputed columns, the
# rung of the fill chain that gave the value.  Readers of silver name the 18
# columns, so Parquet never reads the source columns for them.
AUDITED_COLUMNS = [
    "country", "neighborhood", "surface_m2", "num_rooms", "num_bathrooms", "floor",
    "year_built", "price", "listing_date", "condition", "heating_type", "parking",
    "energy_rating",
]
SILVER_STORED = StructType(SILVER_LISTINGS.fields + [
    StructField(f"{c}__source", StringType(), True) for c in AUDITED_COLUMNS])
CLEANED_COLUMNS = SILVER_COLUMNS[:16]

DIM_LOCATION = _schema(
    ("location_key", LongType()), ("country", StringType()), ("city", StringType()),
    ("neighborhood", StringType()),
)
DIM_PROPERTY = _schema(
    ("property_key", LongType()), ("property_type", StringType()), ("condition", StringType()),
    ("heating_type", StringType()), ("parking", StringType()), ("energy_rating", StringType()),
)
DIM_DATE = _schema(
    ("date_key", LongType()), ("listing_date", DateType()), ("year", IntegerType()),
    ("month", IntegerType()), ("day", IntegerType()), ("quarter", IntegerType()),
)
FACT_LISTING = _schema(
    ("listing_id", LongType()), ("date_key", LongType()), ("location_key", LongType()),
    ("property_key", LongType()), ("surface_m2", DoubleType()), ("num_rooms", DoubleType()),
    ("num_bathrooms", DoubleType()), ("floor", DoubleType()), ("year_built", DoubleType()),
    ("property_age", DoubleType()), ("price", DoubleType()), ("price_per_m2", DoubleType()),
    ("listing_date", DateType()),
)

QUALITY_REPORT = _schema(
    ("check", StringType()), ("column_name", StringType()), ("failures", LongType()),
    ("passed", BooleanType()),
)

# The refresh's run log: one row per logged line.
REFRESH_LOG = _schema(
    ("run_id", LongType()), ("attempt", LongType()), ("logged_at", TimestampNTZType()),
    ("as_of", DateType()), ("step", StringType()), ("event", StringType()),
    ("check", StringType()), ("column_name", StringType()), ("failures", LongType()))
