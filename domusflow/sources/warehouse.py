"""Table storage for the bronze, silver and gold layers.

Silver and gold are written as *builds*.  Each build has a folder of its own,
``<root>/builds/<scope>/<build>/<layer>/<name>``, which is never written again,
so rows read from it stay readable whatever runs later or at the same time.
When all its tables are complete, one small record names the build; readers
look up the newest record of their scope and keep that build's path.  What an
interrupted build left behind has no record and is never read.

Bronze only grows: each ingest adds a folder of its own below the table
(see ``bronze``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domusflow.settings import warehouse_root

# Builds published by the refresh, and silver and stars made from listing_raw alone.
PUBLISHED, SILVER_ONLY, DERIVED = "published", "silver", "derived"
RECORD = "build string, as_of date, inputs string, finished_at timestamp"


@dataclass(frozen=True)
class Build:
    """One set of silver and gold tables."""

    spark: SparkSession
    root: str

    def read(self, layer: str, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{layer}/{name}")

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write a table of this build and return the stored rows."""
        df.write.parquet(f"{self.root}/{layer}/{name}")
        return self.read(layer, name, df.schema)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_root: str) -> "Warehouse":
        """The session's warehouse folder for tables built from one feed
        root; each feed root gets its own subfolder."""
        name = source_root.rstrip("/").rsplit("/", 1)[-1] or "feed"
        digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:10]
        return cls(spark, f"{warehouse_root(spark)}/{name}-{digest}")

    def new_build(self, scope: str) -> Build:
        return Build(self.spark, f"{self.root}/builds/{scope}/{uuid.uuid4().hex}")

    def record_build(self, build: Build, scope: str, as_of: dt.date, inputs: str = "") -> None:
        """Make a complete build visible to ``latest_build``."""
        row = self.spark.range(1).select(
            F.lit(build.root).alias("build"), F.lit(as_of).alias("as_of"),
            F.lit(inputs).alias("inputs"), F.current_timestamp().alias("finished_at"))
        row.write.parquet(f"{self.root}/records/{scope}/{uuid.uuid4().hex}")

    def latest_build(self, scope: str, as_of: dt.date | None = None,
                     inputs: str | None = None) -> Build | None:
        """The newest complete build of a scope (with that valuation date and
        those inputs, if given)."""
        records = self.read_appended(f"records/{scope}", RECORD)
        if records is None:
            return None
        if as_of is not None:
            records = records.where(F.col("as_of") == F.lit(as_of))
        if inputs is not None:
            records = records.where(F.col("inputs") == inputs)
        newest = records.orderBy(F.desc("finished_at"), "build").first()
        return Build(self.spark, newest["build"]) if newest else None

    def read_appended(self, table: str, schema: StructType | str) -> DataFrame | None:
        """All rows appended to a table such as ``bronze/feed_listings``, or
        nothing if there is none yet."""
        try:
            return (self.spark.read.schema(schema).option("recursiveFileLookup", "true")
                    .parquet(f"{self.root}/{table}"))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def append(self, df: DataFrame, table: str) -> None:
        df.write.parquet(f"{self.root}/{table}/{uuid.uuid4().hex}")

    def write_part(self, df: DataFrame, table: str, part: str) -> None:
        """Write a named part of a table, or write it again after a failure."""
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/{part}")
