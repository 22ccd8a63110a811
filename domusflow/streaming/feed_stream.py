"""Stream export lines into bronze, each file once across stops and restarts.

Export lines land as Parquet files (``file_name``, ``line_no``, ``line``) in
a landing folder, each export file's lines together.  A Structured Streaming
file source reads them with the declared schema, and each micro-batch is loaded
like a batch ingest.  The checkpoint records which landed files belong to a batch
before it runs, so after a crash the same batch is repeated under the same name; the
ledger of loaded files then tells whether it was complete.  Files that a batch
refresh or another stream has loaded are passed over.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from domusflow.plans.refresh import bronze_state, publish
from domusflow.sources import schemas
from domusflow.sources.bronze import load_lines
from domusflow.sources.run_log import LOAD, RunLog
from domusflow.sources.tables import ListingSource
from domusflow.sources.warehouse import PUBLISHED, Build, Warehouse

BATCH_SIZE = 2**30  # bytes


def start_feed_stream(warehouse: Warehouse, landing_path: str, checkpoint_path: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = False,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` processes what has landed
    and stops, otherwise it runs every ``processing_time``.  A batch takes
    ``BATCH_SIZE`` of landed files, however many they are, unless their number is
    limited: every batch has its own jobs, which small batches mostly wait for."""
    stream = hashlib.sha1(checkpoint_path.rstrip("/").encode()).hexdigest()[:12]

    def load(batch: DataFrame, batch_id: int) -> None:
        load_lines(batch, Warehouse(batch.sparkSession, warehouse.root),
                   f"stream-{stream}-{batch_id}")

    reader = (warehouse.spark.readStream.schema(schemas.FEED_LINES)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_SIZE)
    writer = (reader.parquet(landing_path).writeStream.foreachBatch(load)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def refresh_from_stream(source: ListingSource, warehouse: Warehouse, landing_path: str,
                        checkpoint_path: str, as_of: dt.date,
                        max_files_per_trigger: int | None = None) -> Build:
    """Load what has landed, and publish silver and gold anew if bronze has
    changed since they were published.  Run it as often as the tables should
    follow the feed; stopped at any point, the next run goes on from there."""
    log = RunLog(warehouse, as_of)
    with log.step(LOAD):
        start_feed_stream(warehouse, landing_path, checkpoint_path, max_files_per_trigger,
                          available_now=True).awaitTermination()
    current = warehouse.latest_build(PUBLISHED, as_of, bronze_state(source, warehouse))
    return current or publish(source, warehouse, as_of, log).build
