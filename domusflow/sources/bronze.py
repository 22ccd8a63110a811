"""The bronze table of export lines: every export file is loaded once.

Batch refreshes and streams load files alike.  An ingest first writes the good and
the bad lines of files that are new to folders of its own, marked with its name,
and then enters the files in a ledger.  That entry is what counts: readers take
a file's lines from the ingest that entered it first.  So what a killed ingest
left behind is never read, a repeated ingest finds its files entered already,
and of two ingests that load a file at the same time one wins.  Withdrawing a file
adds an entry too: from then on its lines are not read, and it is not loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from domusflow.operators.joins import lookup_join, materialize
from domusflow.sources import schemas
from domusflow.sources.feed import quarantined_lines, split_feed_lines, typed_feed_rows
from domusflow.sources.warehouse import Warehouse

FEED_LISTINGS = "bronze/feed_listings"
FEED_QUARANTINE = "bronze/feed_quarantine"
FEED_FILES = "bronze/feed_files"
# An entry without an ingest withdraws the file.
LEDGER = "file_name string, lines bigint, ingest string, entered_at timestamp"


def _ledger(warehouse: Warehouse) -> DataFrame | None:
    return warehouse.read_appended(FEED_FILES, LEDGER)


def loaded_files(warehouse: Warehouse) -> DataFrame | None:
    """(file_name, ingest): the ingest whose lines count for each file."""
    ledger = _ledger(warehouse)
    if ledger is None:
        return None
    first = F.min(F.struct("entered_at", "ingest")).alias("first")
    return (ledger.groupBy("file_name").agg(first, F.bool_or(F.col("ingest").isNull()).alias("out"))
            .where(~F.col("out")).select("file_name", "first.ingest"))


def new_files(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """(file_name, lines) of the files that are not in the ledger yet."""
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    entered = _ledger(warehouse)
    if entered is not None:
        files = files.join(entered, "file_name", "left_anti")
    return materialize(files)


def store_files(split: DataFrame, files: DataFrame, warehouse: Warehouse, load: Column,
                ingest: str) -> None:
    """Write the parsed lines of ``files`` and enter the files in the ledger."""
    name = F.lit(ingest).alias("ingest")
    split = lookup_join(split, files.select("file_name"), "file_name", "left_semi", store=False)
    for rows, table in ((quarantined_lines(split, load), FEED_QUARANTINE),
                        (typed_feed_rows(split, load), FEED_LISTINGS)):
        warehouse.write_part(rows.select("*", name), table, ingest)
    entries = files.select("file_name", "lines", name, F.current_timestamp().alias("entered_at"))
    # One file, so that the entries appear together.
    warehouse.write_part(entries.coalesce(1), FEED_FILES, ingest)


def load_lines(lines: DataFrame, warehouse: Warehouse, ingest: str | None = None) -> bool:
    """Load the lines of export files that are new; false if none is.  An ingest
    that may be repeated after a failure keeps its name."""
    files = new_files(lines, warehouse)
    if files.isEmpty():
        return False
    fresh = lookup_join(lines, files.select("file_name"), "file_name", "left_semi", store=False)
    store_files(materialize(split_feed_lines(fresh)), files, warehouse, F.localtimestamp(),
                ingest or uuid.uuid4().hex)
    return True


def withdraw_file(warehouse: Warehouse, file_name: str) -> None:
    """Leave out a file's lines from now on, and never load it (again)."""
    entry = warehouse.spark.range(1).select(
        F.lit(file_name).alias("file_name"), F.lit(None).cast("bigint").alias("lines"),
        F.lit(None).cast("string").alias("ingest"), F.current_timestamp().alias("entered_at"))
    warehouse.append(entry, FEED_FILES)


def _loaded_rows(warehouse: Warehouse, table: str, schema: StructType) -> DataFrame | None:
    rows = warehouse.read_appended(table, StructType([*schema.fields]).add("ingest", StringType()))
    loaded = loaded_files(warehouse)
    if rows is None or loaded is None:
        return None
    return lookup_join(rows, loaded, ["file_name", "ingest"], "left_semi").drop("ingest")


def read_feed_listings(warehouse: Warehouse) -> DataFrame | None:
    """The typed rows of all loaded files, or nothing if none was loaded."""
    return _loaded_rows(warehouse, FEED_LISTINGS, schemas.BRONZE_FEED)


def read_quarantine(warehouse: Warehouse) -> DataFrame | None:
    """The rejected lines of all loaded files, or nothing if none was loaded."""
    return _loaded_rows(warehouse, FEED_QUARANTINE, schemas.QUARANTINE)
