"""Most frequent value per group.

The mode is computed as two hash aggregations: rows are counted per
(group, value), then each group keeps the value with the highest count, ties
going to the smallest value.  The second step is ``min`` over a
(-count, value) struct, so both steps aggregate partially before the shuffle:
a group holding a third of all rows is reduced inside every map task and
never lands whole on one reducer, and no window sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: Column | str,
                 donor: Column | None = None) -> DataFrame:
    """Rows per (keys, value); ``donor`` limits which rows are counted."""
    v = F.col(value) if isinstance(value, str) else value
    rows = df if donor is None else df.where(donor)
    return rows.groupBy(*keys, v.alias("_value")).agg(F.count(F.lit(1)).alias("_votes"))


def top_value_per_group(counts: DataFrame, keys: Sequence[str], value_name: str,
                        votes_name: str = "votes", value_col: str = "_value",
                        count_col: str = "_votes") -> DataFrame:
    """One row per group: the value with most votes, ties to the smallest
    value in code-point order (Spark compares strings as UTF-8 bytes, which
    is code-point order).  NULL keys form groups of their own."""
    best = F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(value_col).alias("v")))
    return (counts.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, F.col("_best.v").alias(value_name),
                    (-F.col("_best.neg")).alias(votes_name)))


def group_mode(df: DataFrame, keys: Sequence[str], value: Column | str, value_name: str,
               donor: Column | None = None, votes_name: str = "votes") -> DataFrame:
    """Mode of ``value`` per group over the rows matching ``donor``."""
    return top_value_per_group(value_counts(df, keys, value, donor), keys, value_name,
                               votes_name)
