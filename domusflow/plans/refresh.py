"""The daily warehouse refresh as one Spark application.

1. load new export files into bronze (each file once) and quarantine
   malformed lines;
2. rebuild silver from the full bronze table, and the four gold tables from
   the stored silver;
3. run the 23 silver assertions on the stored silver.

Silver, gold and the report are written as one new build and published
together at the end, so readers see the previous tables until the new ones are
complete, and running again after a failure part-way gives the same tables.  A
failed assertion does not hold data back; it marks the run failed.  Every step is
logged when it starts and when it ends.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domusflow import build_id
from domusflow.plans.quality import silver_quality_report
from domusflow.plans.silver import build_silver
from domusflow.plans.star import (
    Star,
    dim_date,
    dim_location,
    dim_property,
    fact_listing,
    lookup_dimension_keys,
)
from domusflow.sources import bronze, schemas
from domusflow.sources.run_log import BUILD, CHECK, LOAD, RunLog
from domusflow.sources.tables import ListingSource, table_path
from domusflow.sources.warehouse import DERIVED, PUBLISHED, SILVER_ONLY, Build, Warehouse

SILVER = "silver"
GOLD = "gold"
STAR_INPUTS = ["listing_raw", "city_lookup", "type_bounds"]


class RefreshFailed(RuntimeError):
    """Raised by ``run_refresh`` when an assertion fails after the write."""


def bronze_listings(source: ListingSource, warehouse: Warehouse) -> DataFrame:
    """listing_raw plus every loaded export row, in listing_raw's layout."""
    raw = source.listing_raw
    fed = bronze.read_feed_listings(warehouse)
    return raw if fed is None else raw.unionByName(fed.select(*raw.columns))


def store_silver(source: ListingSource, build: Build, as_of: dt.date,
                 listings: DataFrame | None = None) -> DataFrame:
    """Build silver from ``listings`` (listing_raw by default) and store it."""
    raw = listings if listings is not None else source.listing_raw
    silver = build_silver(raw, source.city_lookup, source.type_bounds, as_of, with_sources=True)
    build.write(silver, SILVER, "silver_listings")
    return read_silver(build)


def read_silver(build: Build, with_sources: bool = False) -> DataFrame:
    """The stored silver: its 18 columns, or with the fill sources."""
    schema = schemas.SILVER_STORED if with_sources else schemas.SILVER_LISTINGS
    return build.read(SILVER, "silver_listings", schema)


def store_star(silver: DataFrame, build: Build) -> Star:
    """Write the three dimensions, then the fact keyed from the stored
    dimensions, so the fact's keys are exactly the published ones."""
    location = build.write(dim_location(silver), GOLD, "dim_location")
    prop = build.write(dim_property(silver), GOLD, "dim_property")
    date = build.write(dim_date(silver), GOLD, "dim_date")
    fact = fact_listing(lookup_dimension_keys(silver, location, prop, date, stored=True))
    return Star(location, prop, date, build.write(fact, GOLD, "fact_listing"))


def read_star(build: Build) -> Star:
    return Star(build.read(GOLD, "dim_location", schemas.DIM_LOCATION),
                build.read(GOLD, "dim_property", schemas.DIM_PROPERTY),
                build.read(GOLD, "dim_date", schemas.DIM_DATE),
                build.read(GOLD, "fact_listing", schemas.FACT_LISTING))


_code = cache(build_id)


def build_inputs(source: ListingSource) -> str:
    """What a build depends on: the library's code, how many files the input
    tables have, their size, and when the last one changed, from a listing of
    the files without their content."""
    files = None
    for name in STAR_INPUTS:
        listed = (source.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                  .load(table_path(source.root, name)).select("modificationTime", "length"))
        files = listed if files is None else files.union(listed)
    n, size, last = files.agg(F.count(F.lit(1)), F.sum("length"), F.max("modificationTime")).first()
    return f"code {_code()}, {n} files, {size} bytes, {last}"


def build_silver_alone(source: ListingSource, warehouse: Warehouse, as_of: dt.date) -> Build:
    """Build and record silver from listing_raw alone, apart from what the
    refresh published."""
    inputs = build_inputs(source)
    build = warehouse.new_build(SILVER_ONLY)
    store_silver(source, build, as_of)
    warehouse.record_build(build, SILVER_ONLY, as_of, inputs)
    return build


def current_silver(source: ListingSource, warehouse: Warehouse, as_of: dt.date) -> Build:
    """The newest silver from listing_raw alone and its present files, made now
    if there is none."""
    return (warehouse.latest_build(SILVER_ONLY, as_of, build_inputs(source))
            or build_silver_alone(source, warehouse, as_of))


def build_star(source: ListingSource, warehouse: Warehouse, as_of: dt.date) -> Build:
    """Build and record the star of the current silver."""
    inputs = build_inputs(source)
    build = warehouse.new_build(DERIVED)
    store_star(read_silver(current_silver(source, warehouse, as_of)), build)
    warehouse.record_build(build, DERIVED, as_of, inputs)
    return build


def current_star(source: ListingSource, warehouse: Warehouse, as_of: dt.date) -> Build:
    """The newest star from listing_raw alone and its present files, made now if
    there is none."""
    return (warehouse.latest_build(DERIVED, as_of, build_inputs(source))
            or build_star(source, warehouse, as_of))


def bronze_state(source: ListingSource, warehouse: Warehouse) -> str:
    """What a published build depends on: its inputs and the loaded files."""
    loaded = bronze.loaded_files(warehouse)
    files = () if loaded is None else tuple(
        loaded.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file_name"))).first())
    return f"{build_inputs(source)}, export files {files}"


@dataclass
class RefreshResult:
    report: DataFrame
    failed: bool
    silver: DataFrame
    star: Star
    build: Build


def publish(source: ListingSource, warehouse: Warehouse, as_of: dt.date,
            log: RunLog) -> RefreshResult:
    """Rebuild silver and gold from all of bronze, check them and publish them."""
    state = bronze_state(source, warehouse)
    build = warehouse.new_build(PUBLISHED)
    with log.step(BUILD):
        silver = store_silver(source, build, as_of, bronze_listings(source, warehouse))
        star = store_star(silver, build)
    with log.step(CHECK):
        report = build.write(silver_quality_report(silver), "checks", "silver_quality_report")
        passed = log.results(report)
    warehouse.record_build(build, PUBLISHED, as_of, state)
    return RefreshResult(report, not passed, silver, star, build)


def refresh_warehouse(spark: SparkSession, source_root: str, warehouse: Warehouse,
                      as_of: dt.date, run_id: int | None = None) -> RefreshResult:
    """One run; pass the ``run_id`` of a failed run to retry it."""
    source = ListingSource(spark, source_root)
    log = RunLog(warehouse, as_of, run_id)
    with log.step(LOAD):
        bronze.load_lines(source.feed_lines, warehouse)
    return publish(source, warehouse, as_of, log)


def published_build(spark: SparkSession, source_root: str, warehouse: Warehouse,
                    as_of: dt.date) -> Build:
    """What the last refresh published; if there was none, one runs now."""
    return (warehouse.latest_build(PUBLISHED)
            or refresh_warehouse(spark, source_root, warehouse, as_of).build)


def withdraw_export_file(source: ListingSource, warehouse: Warehouse, file_name: str,
                         as_of: dt.date) -> Build:
    """Take a faulty export file out of bronze and the quarantine for good, and
    publish silver and gold without it."""
    log = RunLog(warehouse, as_of)
    with log.step(LOAD):
        bronze.withdraw_file(warehouse, file_name)
    current = warehouse.latest_build(PUBLISHED, as_of, bronze_state(source, warehouse))
    return current or publish(source, warehouse, as_of, log).build


def run_refresh(spark: SparkSession, source_root: str, warehouse_root: str,
                as_of: dt.date, run_id: int | None = None) -> RefreshResult:
    """Refresh and fail loudly (after writing) when an assertion fails."""
    result = refresh_warehouse(spark, source_root, Warehouse(spark, warehouse_root), as_of, run_id)
    if result.failed:
        failures = [r.asDict() for r in result.report.where(~F.col("passed")).collect()]
        raise RefreshFailed(json.dumps(failures, default=str))
    return result
