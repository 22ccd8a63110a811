"""Session-level settings the pipeline reads from the active SparkSession.

Nothing here creates a session: the caller owns it.  Values that a cluster
operator sets (checkpoint folder, warehouse folder) are always read from the
session first; the library only falls back to a folder beneath the session's
warehouse directory when they are unset, which keeps every write on the same
shared storage the cluster already uses for tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Largest number of rows a lookup table (statistics, dimensions, rule tables)
# may have to be broadcast to every task.  Beyond it the join is left to a
# shuffle join, which AQE may still turn into a broadcast at run time.
BROADCAST_ROWS_KEY = "spark.domusflow.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

# Root folder for the bronze/silver/gold tables the jobs write.
WAREHOUSE_KEY = "spark.domusflow.warehouse.dir"


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_KEY, str(DEFAULT_BROADCAST_ROWS)))


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/domusflow"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, wiring it into the context.

    ``spark.checkpoint.dir`` names the shared folder on a cluster; when the
    context has no folder yet it is taken from that setting, and only when
    both are unset a folder under the warehouse root is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or (
        warehouse_root(spark) + "/_checkpoints"
    )
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


# Valuation date of the published tables (property age is counted to it).
AS_OF_KEY = "spark.domusflow.asOf"
DEFAULT_AS_OF = "2026-07-01"


def as_of_date(spark: SparkSession):
    import datetime as dt

    return dt.date.fromisoformat(spark.conf.get(AS_OF_KEY, DEFAULT_AS_OF))
