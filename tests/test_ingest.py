"""Batch ingest and refresh on a real feed: counts, exactly-once, report."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from domusflow import jobs
from domusflow.plans import refresh as R
from domusflow.settings import warehouse_root
from domusflow.sources import bronze as B
from domusflow.sources.run_log import  RunLog
from domusflow.sources.tables import ListingSource
from domusflow.sources.warehouse import Warehouse


def test_ingest_appends_each_line_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    good = jobs.ingest_listing_files(spark, root)
    warehouse = Warehouse.for_source(spark, root)
    again = jobs.ingest_listing_files(spark, root)
    assert good.count() == again.count()
    bronze, quarantine = B.read_feed_listings(warehouse), B.read_quarantine(warehouse)
    assert bronze.count() == good.count()
    assert bronze.select("file_name", "line_no").distinct().count() == bronze.count()
    assert quarantine.select("file_name", "line_no").distinct().count() == quarantine.count()
    text = F.regexp_replace(F.regexp_replace("line", "\r$", ""), "^﻿", "")
    skipped = lines.where((text == "") | F.lower(text).startswith("listing_id,property_type")).count()
    assert bronze.count() + quarantine.count() + skipped == lines.count()


AS_OF = dt.date(2026, 7, 1)
LINES = "file_name string, line_no long, line string"


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, f"{warehouse_root(spark)}/test-{uuid.uuid4().hex}")


def lines_of(spark, *names):
    """Made-up export files with one good and one bad line each."""
    return spark.createDataFrame(
        [(n, i + 1, line) for n in names for i, line in enumerate(["7" + "," * 15, "bad"])], LINES)


def file_names(rows):
    return sorted(r["file_name"] for r in rows.collect())


def test_files_are_loaded_once(spark, warehouse):
    assert B.read_feed_listings(warehouse) is None
    assert B.load_lines(lines_of(spark, "a", "b"), warehouse)
    assert not B.load_lines(lines_of(spark, "b", "a"), warehouse)
    assert B.load_lines(lines_of(spark, "b", "c"), warehouse)
    for read in (B.read_feed_listings, B.read_quarantine):
        assert file_names(read(warehouse)) == ["a", "b", "c"]


def test_a_killed_ingest_is_repeated_and_a_simultaneous_one_loses(spark, warehouse, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(B, "FEED_FILES", "bronze/\0")  # fails once the lines are written
        with pytest.raises(Exception):
            B.load_lines(lines_of(spark, "a"), warehouse, "first")
    assert B.read_feed_listings(warehouse) is None
    seen_by_both = B.new_files(lines_of(spark, "a"), warehouse)
    assert B.load_lines(lines_of(spark, "a"), warehouse, "first")
    B.store_files(B.split_feed_lines(lines_of(spark, "a")), seen_by_both, warehouse,
                  F.localtimestamp(), "second")
    assert file_names(B.read_feed_listings(warehouse)) == ["a"]


def test_a_withdrawn_file_stays_away(spark, data_dir, warehouse):
    source = ListingSource(spark, f"{data_dir}/sf0.001")
    before = R.refresh_warehouse(spark, source.root, warehouse, AS_OF)
    B.load_lines(lines_of(spark, "faulty"), warehouse)
    with_file = R.publish(source, warehouse, AS_OF, RunLog(warehouse, AS_OF)).silver
    assert with_file.count() == before.silver.count() + 1
    build = R.withdraw_export_file(source, warehouse, "faulty", AS_OF)
    after = R.read_silver(build)
    assert after.exceptAll(before.silver).isEmpty() and before.silver.exceptAll(after).isEmpty()
    assert not B.load_lines(lines_of(spark, "faulty"), warehouse)
    assert "faulty" not in file_names(B.read_quarantine(warehouse))
    assert R.withdraw_export_file(source, warehouse, "faulty", AS_OF) == build
