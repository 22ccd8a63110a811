"""Data-quality assertions as aggregations that return their failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, null_count) for every column, zero counts included,
    computed in a single aggregation pass."""
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_count")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values occurring more than once, with their row count."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def values_outside(df: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """(column_name, value, rows) for each non-NULL value outside its domain.

    One pass: each row yields one (column, value) pair per checked column
    that is out of its domain, and the pairs are counted together."""
    pairs = F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c, allowed in domains.items()
    ])
    bad = df.select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
    return (bad.groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))
