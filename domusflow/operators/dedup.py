"""Keep one row per key with a fixed, repeatable choice of survivor.

Instead of a ``row_number`` window (one sort per key, a whole hot key in one
task) the survivor is the ``min`` of an order-encoding struct per key: a hash
aggregation that reduces every key inside each map task before the shuffle.
The result does not depend on partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, TimestampType


@dataclass(frozen=True)
class SortKey:
    column: str
    descending: bool = False


def _reversed(c: Column, dtype: DataType) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, NumericType):
        return -c
    raise TypeError(f"descending order on {dtype} is not supported")


def _restored(c: Column, dtype: DataType) -> Column:
    """The value that ``_reversed`` was given."""
    if isinstance(dtype, DateType):
        return F.date_from_unix_date(-c)
    if isinstance(dtype, TimestampType):
        return F.timestamp_micros(-c)
    return (-c).cast(dtype)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[SortKey]) -> DataFrame:
    """One row per combination of ``key`` columns, NULL or not: the row that
    sorts first under ``order``, NULLs last.

    The compared struct has a NULL flag and a value for each order column, from
    which the row is rebuilt, so every column is shuffled once; other columns
    ride along behind them."""
    keys = [key] if isinstance(key, str) else list(key)
    types = {f.name: f.dataType for f in df.schema.fields}
    fields, values = [], {}
    for i, k in enumerate(order):
        c, dtype = F.col(k.column), types[k.column]
        fields += [c.isNull().alias(f"n{i}"),
                   (_reversed(c, dtype) if k.descending else c).alias(f"v{i}")]
        v = F.col(f"_first.v{i}")
        values[k.column] = _restored(v, dtype) if k.descending else v
    for c in df.columns:
        if c not in values and c not in keys:
            fields.append(F.col(c))
            values[c] = F.col(f"_first.{c}")
    return df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first")).select(
        *keys, *[values[c].alias(c) for c in df.columns if c not in keys])
