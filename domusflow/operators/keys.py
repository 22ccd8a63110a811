"""Dense surrogate keys numbered in natural-key order, computed in parallel.

A ``row_number()`` over an unpartitioned window would move every distinct
key to a single task.  Instead the distinct keys are range-partitioned and
sorted by Spark (``orderBy``), each row gets its position inside its
partition, and a tiny table of per-partition counts (one row per partition)
turns positions into global ranks.  The tagged rows are checkpointed, so the
counts and the ranks come from the same stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domusflow.operators.joins import materialize


def assign_dense_keys(df: DataFrame, key_columns: Sequence[str], key_name: str) -> DataFrame:
    """One row per distinct combination of ``key_columns`` (NULLs equal),
    numbered 1, 2, ... without gaps in ascending order, NULLs last."""
    cols = list(key_columns)
    ordered = (df.select(*cols).distinct()
               .orderBy(*[F.col(c).asc_nulls_last() for c in cols]))
    tagged = materialize(ordered.select(*cols, F.monotonically_increasing_id().alias("_row")))
    # monotonically_increasing_id puts the partition index in the upper bits.
    tagged = tagged.withColumn("_part", F.shiftright("_row", 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"),
                                        F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # ``offsets`` has one row per partition of ``tagged``: bounded, broadcast.
    return (tagged.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias(key_name),
                    *cols))
