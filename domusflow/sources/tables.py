"""Readers for the input tables of one listing feed.

A feed root is a folder holding one Parquet dataset per table
(``listing_raw.parquet``, ``city_lookup.parquet`` ...).  Every reader passes
the declared schema, so Spark never samples files to infer one, and returns
a lazy DataFrame: only the columns a plan uses are read from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from domusflow.sources import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "listing_raw": schemas.LISTING_RAW,
    "feed_lines": schemas.FEED_LINES,
    "city_lookup": schemas.CITY_LOOKUP,
    "type_bounds": schemas.TYPE_BOUNDS,
    "dashboard_filters": schemas.DASHBOARD_FILTERS,
    "refresh_log": schemas.REFRESH_LOG,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class ListingSource:
    """The tables of one feed root, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def listing_raw(self) -> DataFrame:
        return self.table("listing_raw")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def city_lookup(self) -> DataFrame:
        return self.table("city_lookup")

    @property
    def type_bounds(self) -> DataFrame:
        return self.table("type_bounds")

    @property
    def dashboard_filters(self) -> DataFrame:
        return self.table("dashboard_filters")
