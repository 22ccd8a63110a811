"""Lookup joins whose small side is broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.settings import broadcast_row_limit, ensure_checkpoint_dir

# Tasks that the rows of one frequent key are spread over in a salted join.
SALTS = 32


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its
    lineage, so later plans reuse the stored rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded(df: DataFrame, max_rows: int | None = None,
            store: bool = True) -> tuple[DataFrame, bool]:
    """Mark a lookup table for broadcast when its row count is within the
    limit; returns (table, broadcast?).  Computed tables are materialised
    first (``store``) so the count and the join read the same stored rows;
    tables read straight from files are only counted."""
    limit = broadcast_row_limit(df.sparkSession) if max_rows is None else max_rows
    stored = materialize(df) if store else df
    if stored.count() <= limit:
        return F.broadcast(stored), True
    return stored, False


def lookup_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str] | str,
                how: str = "left", max_rows: int | None = None,
                store: bool = True) -> DataFrame:
    """Join ``rows`` with a lookup table on plain equality (a NULL key
    matches nothing); the lookup is broadcast when its checked size allows,
    otherwise Spark shuffles both sides (and AQE may still switch strategy
    or split skewed partitions)."""
    table, _ = bounded(lookup, max_rows, store)
    return rows.join(table, on, how)


@dataclass(frozen=True)
class Lookup:
    """A lookup table and whether it is small enough to be broadcast."""

    table: DataFrame
    small: bool

    def attach(self, rows: DataFrame, on: Sequence[str] | str) -> DataFrame:
        """Every row with its lookup values, NULL where there are none.  A table
        too large for a broadcast is copied for each of ``SALTS`` salts, which the
        rows are dealt to, so that those of a frequent key don't meet in one task."""
        if self.small:
            return rows.join(F.broadcast(self.table), on, "left")
        keys = [on] if isinstance(on, str) else list(on)
        salted = rows.withColumn("_salt", F.monotonically_increasing_id() % SALTS)
        copies = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
        return salted.join(copies, [*keys, "_salt"], "left").drop("_salt")
