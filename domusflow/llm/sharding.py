"""Balanced shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells.  A row falls in the cell of its hash and
belongs to the next virtual node clockwise.  Every shard has a fixed capacity:
the rows divided by the shards, where the remainder gives some shards one row
more.  A shard first takes its own rows up to its capacity; the rest continue
clockwise to the next virtual node whose shard has room.  As the capacities add
up to the number of rows, every shard ends full: counts differ by at most one,
and only the overflow leaves its home shard.

Which rows overflow depends only on the number of rows per cell, so the ring is
settled from one small table of counts (one row per cell, however large the
corpus), and each row finds its place from its rank within its cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14


@dataclass(frozen=True)
class Segment:
    """Rows ``low`` to ``high`` (exclusive, by rank) of a cell and the shard
    that takes them, from slot ``slot`` on."""

    cell: int
    low: int
    high: int
    shard: int
    slot: int


def _mix(value: int) -> int:
    """A 64-bit integer hash (the SplitMix64 finaliser)."""
    value = (value + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
    value = ((value ^ (value >> 30)) * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF
    value = ((value ^ (value >> 27)) * 0x94D049BB133111EB) & 0xFFFFFFFFFFFFFFFF
    return value ^ (value >> 31)


def ring_owners(shards: int, virtual_nodes: int, cells: int = CELLS) -> list[int]:
    """The shard that owns each cell: that of the next virtual node clockwise.
    Where two virtual nodes meet in one cell, the smaller hash wins, so a new
    shard changes the owner of no cell except those it takes over."""
    points: dict[int, tuple[int, int]] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            h = _mix(_mix(shard) ^ node)
            cell, claim = h % cells, (h, shard)
            points[cell] = min(points.get(cell, claim), claim)
    owner = points[min(points)][1]
    owners = [0] * cells
    for cell in range(cells - 1, -1, -1):
        owner = points[cell][1] if cell in points else owner
        owners[cell] = owner
    return owners


def settle_ring(counts: dict[int, int], shards: int, virtual_nodes: int,
                cells: int = CELLS) -> list[Segment]:
    """Divide the rows of each cell among the shards (see the module's text)."""
    total = sum(counts.values())
    owners = ring_owners(shards, virtual_nodes, cells)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    segments: list[Segment] = []

    def place(cell: int, low: int, high: int, shard: int) -> int:
        taken = min(high - low, room[shard])
        if taken:
            segments.append(Segment(cell, low, low + taken, shard, filled[shard]))
            room[shard] -= taken
            filled[shard] += taken
        return low + taken

    surplus = []
    for cell in sorted(counts):
        low = place(cell, 0, counts[cell], owners[cell])
        if low < counts[cell]:
            surplus.append((cell, low, counts[cell]))
    for cell, low, high in surplus:
        step = cell
        while low < high:
            step = (step + 1) % cells
            low = place(cell, low, high, owners[step])
    return segments


def assign_shards(docs: DataFrame, shards: int = 24, virtual_nodes: int = 256,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key, ``size`` (UTF-8 bytes of the text
    plus 8 for the key), ``text_crc32``, ``shard`` from 0 and ``slot``, a gapless number
    from 0 within the shard.

    A null text has no bytes and the checksum 0.  Null and repeated keys are
    spread by their texts; rows equal in both are placed in any order.  An
    empty table gives an empty result.  Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    rows = rows.withColumn("spot", F.xxhash64("key", "text_crc32"))
    rows = rows.withColumn("cell", F.pmod("spot", F.lit(CELLS)).cast("int"))
    counts = {r["cell"]: r["n"] for r in
              rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(
        [(s.cell, s.low, s.high, s.shard, s.slot)
         for s in settle_ring(counts, shards, virtual_nodes)],
        "home int, low long, high long, shard int, first_slot long")
    order = Window.partitionBy("cell").orderBy("spot", "key", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    # At most one segment per cell and shard boundary: a few times CELLS rows.
    placed = ranked.join(F.broadcast(plan), (F.col("cell") == F.col("home"))
                         & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    return placed.select(F.col("key").alias(key), "size", "text_crc32", "shard",
                         (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot"))
