"""The ingest stream appends each line once across stops and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from domusflow.plans import refresh as R
from domusflow.sources.bronze import (load_lines, loaded_files, read_feed_listings,
                                      read_quarantine)
from domusflow.sources.tables import ListingSource
from domusflow.sources.warehouse import Warehouse
from domusflow.streaming import feed_stream
from domusflow.streaming.feed_stream import refresh_from_stream, start_feed_stream

# Made-up export lines, three files.
FILES = {
    "in/a.csv": ["1,house,France,Paris,x,100,4,1,0,1990,300000,2023-01-01,Good,gas,yes,C",
                 "bad,house,France,Paris,x,100,4,1,0,1990,300000,2023-01-01,Good,gas,yes,C"],
    "in/b.csv": ["2,villa,Spain,Madrid,y,200,6,2,0,2001,900000,2023-02-01,New,oil,no,B"],
    "in/c.csv": ["3,studio,Italy,Rome,z,30,1,1,3,2015,150000,2023-03-01,Old,gas,1,A",
                 "4,studio,Italy,Rome,z,30,1"],
}


def _land(spark, folder, names):
    rows = [(n, i + 1, line) for n in names for i, line in enumerate(FILES[n])]
    (spark.createDataFrame(rows, "file_name string, line_no long, line string")
     .coalesce(1).write.parquet(folder))


def test_stream_restarts_append_each_line_once(spark):
    run = tempfile.mkdtemp(prefix="stream-test-")
    landing, checkpoint, warehouse = f"{run}/landing", f"{run}/checkpoint", Warehouse(spark, run)
    _land(spark, f"{landing}/1", ["in/a.csv"])
    start_feed_stream(warehouse, landing, checkpoint, available_now=True).awaitTermination()
    # A restart with nothing new appends nothing.
    start_feed_stream(warehouse, landing, checkpoint, available_now=True).awaitTermination()
    _land(spark, f"{landing}/2", ["in/b.csv", "in/c.csv"])
    start_feed_stream(warehouse, landing, checkpoint, max_files_per_trigger=1,
                      available_now=True).awaitTermination()
    # Nor does a stream that has lost its checkpoint.
    start_feed_stream(warehouse, landing, f"{checkpoint}-new", available_now=True).awaitTermination()
    rows = read_feed_listings(warehouse).select("file_name", "line_no", "listing_id")
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("in/a.csv", 1, 1), ("in/b.csv", 1, 2), ("in/c.csv", 1, 3)]
    bad = read_quarantine(warehouse).select("file_name", "line_no", "reason")
    assert sorted(tuple(r) for r in bad.collect()) == [
        ("in/a.csv", 2, "bad_listing_id"), ("in/c.csv", 2, "field_count")]


def test_batches_are_measured_by_size_not_by_files(spark, monkeypatch):
    for size, batches in ((2**30, 1), (1, 3)):
        monkeypatch.setattr(feed_stream, "BATCH_SIZE", size)
        run = tempfile.mkdtemp(prefix="stream-test-")
        for name in FILES:
            _land(spark, f"{run}/landing/{name}", [name])
        warehouse = Warehouse(spark, run)
        start_feed_stream(warehouse, f"{run}/landing", f"{run}/checkpoint",
                          available_now=True).awaitTermination()
        assert loaded_files(warehouse).select("ingest").distinct().count() == batches


def test_streamed_and_batch_refreshes_publish_the_same_silver(spark, data_dir):
    as_of, source = dt.date(2026, 7, 1), ListingSource(spark, f"{data_dir}/sf0.001")
    run = tempfile.mkdtemp(prefix="stream-test-")
    batch = R.refresh_warehouse(spark, source.root, Warehouse(spark, f"{run}/batch"), as_of).silver
    warehouse = Warehouse(spark, f"{run}/streamed")
    feed = source.feed_lines
    names = sorted(r[0] for r in feed.select("file_name").distinct().collect())
    # A refresh has loaded the first file before its lines arrive by stream.
    load_lines(feed.where(feed.file_name == names[0]), warehouse)
    builds = []
    for i, arrived in enumerate((names[:2], names[2:], [])):
        lines = feed.where(feed.file_name.isin(arrived))
        lines.coalesce(1).write.parquet(f"{run}/landing/{i}")
        builds.append(refresh_from_stream(source, warehouse, f"{run}/landing", f"{run}/checkpoint", as_of))
    assert builds[0] != builds[1] == builds[2]  # nothing new, nothing published
    streamed = R.read_silver(builds[-1])
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
