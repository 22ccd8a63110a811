"""Exact deduplication of arriving texts against an indexed history.

The history's distinct texts are indexed by their SHA-256 digests.  The digests
are dealt to shards of bounded size, and each shard gets a minimal perfect hash:
a function that sends its n digests to n slots without gaps or collisions.  A
slot holds the whole digest, where to find the row that stays, and how many rows
have the text.  An arriving text is looked up in one slot; only if all bytes of the
digest there agree is it a repeat.  Texts that no slot holds form groups among
themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.tables import materialize

DIGESTS_PER_SHARD = 500_000
# Groups holding more than this share of all rows are joined by broadcast: there
# can be no more than 10,000 of them.
FREQUENT = 10_000
NO_KEY = -2**63  # stands for a null key, which every other key outranks

GROUPS = "shard int, digest binary, key bigint, row bigint, size bigint"
INDEX = ("shard int, level_sizes array<bigint>, levels binary, digests binary, "
         "keys array<bigint>, rows array<bigint>, sizes array<bigint>")


class PerfectHash:
    """A minimal perfect hash of distinct digests, kept as bit arrays.  On each
    level, a digest whose place no other one takes is settled there; the others
    go on to the next level.  A digest's slot is the number of settled places
    before its own."""

    def __init__(self, level_sizes: list[int], bits: np.ndarray):
        self.level_sizes, self.bits = level_sizes, bits
        self.rank = np.cumsum(bits) - 1

    @staticmethod
    def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
        """Where each digest, given as four words, goes on a level."""
        mixed = np.full(len(words), (level * 0x9E3779B97F4A7C15) % 2**64, np.uint64)
        for i in range(words.shape[1]):
            mixed = (mixed ^ words[:, i]) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(31)
        return (mixed % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, words: np.ndarray) -> "PerfectHash":
        sizes, levels = [], []
        while len(words):
            size = 2 * len(words)
            places = cls._places(words, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            words = words[~alone[places]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot of every indexed digest; any slot, or -1, for others."""
        found = np.full(len(words), -1, np.int64)
        left, start = np.arange(len(words)), 0
        for level, size in enumerate(self.level_sizes):
            places = start + self._places(words[left], level, size)
            settled = self.bits[places]
            found[left[settled]] = self.rank[places[settled]]
            left, start = left[~settled], start + size
        return found


def _words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def _index_shard(groups: pd.DataFrame) -> pd.DataFrame:
    words = _words(b"".join(groups["digest"]))
    table = PerfectHash.build(words)
    order = np.argsort(table.slots(words))
    return pd.DataFrame([{
        "shard": groups["shard"].iloc[0], "level_sizes": table.level_sizes,
        "levels": np.packbits(table.bits).tobytes(), "digests": words[order].tobytes(),
        "keys": groups["key"].to_numpy()[order], "rows": groups["row"].to_numpy()[order],
        "sizes": groups["size"].to_numpy()[order]}])


def _look_up_shard(index: pd.DataFrame, arrived: pd.DataFrame) -> pd.DataFrame:
    """The groups of a shard's indexed and arrived texts together."""
    if index.empty:
        return arrived
    entry = index.iloc[0]
    places = int(sum(entry["level_sizes"]))
    table = PerfectHash(list(entry["level_sizes"]),
                        np.unpackbits(np.frombuffer(entry["levels"], np.uint8),
                                      count=places).astype(bool))
    known = _words(entry["digests"])
    keys, rows, sizes = (np.array(entry[c], np.int64) for c in ("keys", "rows", "sizes"))
    words = _words(b"".join(arrived["digest"]))
    slots = table.slots(words)
    repeats = (slots >= 0) & (known[slots] == words).all(axis=1)
    at, new = slots[repeats], arrived[repeats]
    later = ((new["key"] > keys[at]) | ((new["key"] == keys[at]) & (new["row"] > rows[at]))).to_numpy()
    keys[at[later]], rows[at[later]] = new["key"][later], new["row"][later]
    sizes[at] += new["size"].to_numpy()
    old = pd.DataFrame({"shard": entry["shard"], "digest": [w.tobytes() for w in known],
                        "key": keys, "row": rows, "size": sizes})
    return pd.concat([old, arrived[~repeats]])


def text_groups(rows: DataFrame, shards: int) -> DataFrame:
    """Distinct digests with the largest (key, row) and the number of rows."""
    shard = (F.crc32("digest") % shards).cast("int")
    return (rows.groupBy("digest")
            .agg(F.max(F.struct("key", "row")).alias("last"), F.count(F.lit(1)).alias("size"))
            .select(shard.alias("shard"), "digest", "last.key", "last.row", "size"))


def index_texts(groups: DataFrame) -> DataFrame:
    """One row per shard: its hash, and by slot the digests, the rows that stay
    and the group sizes.  It can be written as a table and used again."""
    return groups.groupBy("shard").applyInPandas(_index_shard, INDEX)


def look_up_texts(arrived: DataFrame, index: DataFrame) -> DataFrame:
    """The groups of indexed and arrived texts together."""
    return (index.groupBy("shard").cogroup(arrived.groupBy("shard"))
            .applyInPandas(_look_up_shard, GROUPS))


def duplicate_texts(history: DataFrame, arrivals: DataFrame, key: str = "doc_id",
                    text: str = "text",
                    digests_per_shard: int = DIGESTS_PER_SHARD) -> DataFrame:
    """For every row of ``history`` and ``arrivals``: its key, ``keep_id`` (key
    of the row that stays for this text), ``group_size``, ``kept`` and
    ``text_sha256``.

    The row with the largest key stays.  Keys are whole numbers; a null key is
    the smallest.  Of rows with equal key and text exactly one is kept.  Null texts
    equal empty ones.  Either table may be empty.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))

    def digests(df: DataFrame, arrived: bool) -> DataFrame:
        return df.select(F.coalesce(F.col(key).cast("bigint"), F.lit(NO_KEY)).alias("key"),
                         digest.alias("digest"), F.lit(arrived).alias("arrived"))

    rows = materialize(digests(history, False).union(digests(arrivals, True))
                       .withColumn("row", F.monotonically_increasing_id()))
    n_rows = rows.count()
    shards = n_rows // digests_per_shard + 1
    index = index_texts(text_groups(rows.where(~F.col("arrived")), shards))
    arrived = text_groups(rows.where("arrived"), shards)
    groups = materialize(look_up_texts(arrived, index)).select(
        "digest", F.col("key").alias("keep"), F.col("row").alias("keep_row"), "size")

    frequent = F.col("size") * FREQUENT > n_rows
    tried = rows.join(F.broadcast(groups.where(frequent)), "digest", "left")
    rest = tried.where(F.col("size").isNull()).select("digest", "key", "row").join(
        groups.where(~frequent), "digest")
    columns = [F.nullif("key", F.lit(NO_KEY)).alias(key),
               F.nullif("keep", F.lit(NO_KEY)).alias("keep_id"),
               F.col("size").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"),
               F.lower(F.hex("digest")).alias("text_sha256")]
    return tried.where(F.col("size").isNotNull()).select(*columns).union(rest.select(*columns))
