"""Exact removal of byte strings that occur earlier in the corpus.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts
earlier, in a document with a smaller key or before it in the same document.

Every window of that length has an anchor: the short string within it whose
hash is smallest.  Equal windows have equal anchors, so windows are compared
only with those of the same anchor.  Neighbouring windows mostly share their
anchor, and such a run of windows is compared as one: inside a repeated
passage, whole runs are equal.  At the ends of passages and around edits, runs
share their anchor and what stands on one side of it, but not all their bytes.
Only those are compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from domusflow.llm.tables import materialize, stored
from domusflow.settings import broadcast_row_limit

LENGTH = 100
ANCHOR = 32
# Long texts are hashed piece by piece; pieces overlap so that no window is lost.
PIECE = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64((1 << 32) - 1)
_BYTE_CODES = np.random.default_rng(13).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + _ODD


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return x ^ (x >> np.uint64(29))


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


class Hashes:
    """Hashes of all strings of 32, 64 and LENGTH bytes in a piece of text."""

    def __init__(self, data: np.ndarray):
        h = _BYTE_CODES[data]
        by_size = {1: h}
        for size in (1, 2, 4, 8, 16, 32):
            h = _join(h[:-size], h[size:])
            by_size[2 * size] = h
        self.anchor, self.half = by_size[ANCHOR], by_size[64]
        n = len(data) - LENGTH + 1
        self.window = _join(_join(self.half[:n], self.anchor[64:64 + n]), by_size[4][96:96 + n])


def _pieces(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, max(1, len(data) - LENGTH + 1), PIECE):
        piece = data[start:start + PIECE + LENGTH - 1]
        if len(piece) >= LENGTH:
            yield start, piece


def window_runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of windows with one anchor: the anchor's hash, the hash of all
    bytes of the run, two short hashes in one number, the run's first window and
    its number of windows.

    The short hashes are of the 64 bytes that end and that begin with the
    anchor: every window of the run holds one of the two strings."""
    found = []
    for start, piece in _pieces(data):
        hashes = Hashes(piece)
        n = len(piece) - LENGTH + 1
        # The place in the low bits makes the first of equal hashes the smallest.
        low = np.uint64((1 << 24) - 1)
        least = (hashes.anchor & ~low) | np.arange(len(hashes.anchor), dtype=np.uint64)
        span, wanted = 1, LENGTH - ANCHOR + 1
        while span * 2 <= wanted:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:n], least[wanted - span:wanted - span + n])
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        count = np.diff(first, append=n)
        # Three strings of 64 bytes cover a run (at most 168 bytes).
        last = first + count + LENGTH - 1 - 64
        whole = _join(_join(hashes.half[first], hashes.half[(first + last) // 2]),
                      hashes.half[last] + count.astype(np.uint64) * _ODD)
        whole = _join(whole, (place[first] - first).astype(np.uint64))
        at = place[first]
        left = hashes.half[np.maximum(at + ANCHOR - 64, 0)]
        right = hashes.half[np.minimum(at, len(hashes.half) - 1)]
        sides = (left & ~_LOW_HALF) | (right & _LOW_HALF)
        found.append((hashes.anchor[at].view(np.int64), whole.view(np.int64),
                      sides.view(np.int64), first + start, count))
    if not found:
        return (np.empty(0, np.int64),) * 5
    return tuple(np.concatenate(column) for column in zip(*found))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _concat(parts: list[dict], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate([p[name] for p in parts]) if parts else []
                         for name in names})


def _runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["anchor", "whole", "sides", "doc", "run"]
    for batch in batches:
        parts = []
        for doc, text in zip(batch["doc"], batch["text"]):
            anchor, whole, sides, start, count = window_runs(_bytes(text))
            parts.append({"anchor": anchor, "whole": whole, "sides": sides,
                          "run": start * LENGTH + count,
                          "doc": np.full(len(start), doc, np.int64)})
        yield _concat(parts, names)


def _windows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["window", "doc", "start"]
    for batch in batches:
        parts = []
        for doc, text, runs in zip(batch["doc"], batch["text"], batch["runs"]):
            data = _bytes(text)
            wanted = np.zeros(len(data), bool)
            for run in runs:
                wanted[run // LENGTH:run // LENGTH + run % LENGTH] = True
            for start, piece in _pieces(data):
                at = np.flatnonzero(wanted[start:start + len(piece) - LENGTH + 1])
                if len(at):
                    parts.append({"window": Hashes(piece).window[at].view(np.int64),
                                  "start": at + start, "doc": np.full(len(at), doc, np.int64)})
        yield _concat(parts, names)


def _spans_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The maximal stretches of bytes that the repeated runs of each document
    cover, as the start and end of each in turn."""
    for batch in batches:
        spans = []
        for runs in batch["runs"]:
            runs = np.sort(runs)
            start, end = runs // LENGTH, runs // LENGTH + runs % LENGTH + LENGTH - 1
            end = np.maximum.accumulate(end)
            fresh = np.flatnonzero(start[1:] > end[:-1]) + 1
            spans.append(np.column_stack([start[np.append(0, fresh)],
                                          end[np.append(fresh - 1, -1)]]).ravel())
        yield pd.DataFrame({"doc": batch["doc"], "spans": spans})


def _kept(text: str | None, spans: np.ndarray | None) -> tuple[int, int, int, bytes]:
    data = _bytes(text)
    if spans is None:
        return len(data), 0, 0, data.tobytes()
    kept = np.ones(len(data), bool)
    for start, end in spans.reshape(-1, 2):
        kept[start:end] = False
    return len(data), int(len(data) - kept.sum()), len(spans) // 2, data[kept].tobytes()


def _listed(rows: DataFrame, size: Column) -> DataFrame:
    """Stored lists by document, marked for broadcast if the checked number of
    items in all of them allows."""
    lists = materialize(rows)
    n = lists.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(lists) if n <= broadcast_row_limit(rows.sparkSession) else lists


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stretches of bytes to remove: (``doc``, ``spans``), where ``spans``
    lists each one's start and end."""
    texts = docs.where(F.octet_length(text) >= LENGTH).select(
        F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    # ``run`` is the run's first window times LENGTH, plus its number of windows.
    runs = texts.mapInPandas(_runs_of, "anchor long, whole long, sides long, doc long, run long")
    alike = Window.partitionBy("anchor")
    ordered = alike.orderBy("whole", "doc", "run")
    shared = materialize(
        runs.withColumn("before", F.lag("whole").over(ordered))
        .withColumn("after", F.lead("whole").over(ordered))
        .withColumn("several", F.min("whole").over(alike) != F.max("whole").over(alike))
        .where("before is not null or after is not null")
        .withColumn("repeats", F.coalesce(F.col("before") == F.col("whole"), F.lit(False)))
        .where("repeats or several")
        .select("doc", "run", *[F.when(~F.col("repeats"), F.col(c)).alias(c)
                                for c in ("anchor", "sides")]))
    partly = shared.where("anchor is not null")
    sides = F.shiftright("sides", 32), F.col("sides").bitwiseAND(F.lit((1 << 32) - 1))
    for i, side in enumerate(sides):
        partly = partly.withColumn(f"n{i}", F.count(F.lit(1)).over(
            Window.partitionBy("anchor", side)))
    partly = partly.where("n0 > 1 or n1 > 1")
    compared = _listed(partly.groupBy("doc").agg(F.collect_list("run").alias("runs")),
                       F.size("runs"))
    windows = texts.join(compared, "doc").mapInPandas(
        _windows_of, "window long, doc long, start long")
    earlier = Window.partitionBy("window").orderBy("doc", "start")
    single = (windows.withColumn("place", F.row_number().over(earlier)).where("place > 1")
              .select("doc", (F.col("start") * LENGTH + 1).alias("run")))
    found = shared.where("anchor is null").select("doc", "run").union(single)
    return _listed(found.groupBy("doc").agg(F.collect_list("run").alias("runs"))
                   .mapInPandas(_spans_of, "doc long, spans array<long>"), F.size("spans"))


def _in_order(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents as (``id``, ``doc``, ``text``), where ``doc`` differs between rows
    and follows the order of their keys.  Keys serve as they are unless some are
    missing or repeated; then the rows are numbered and stored."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    unfit = rows.groupBy("id").count().where("count > 1 or id is null")
    if unfit.isEmpty():
        return rows.withColumn("doc", F.col("id").cast("long"))
    # The random part lets the rows of a frequent key lie in several partitions.
    order = [F.col("id").asc_nulls_last(), F.col("chance")]
    return stored(rows.withColumn("chance", F.rand(1)).repartitionByRange(*order)
                  .sortWithinPartitions(*order)
                  .select("id", "text", F.monotonically_increasing_id().alias("doc")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   keep_bytes: bool = True) -> DataFrame:
    """One row per document: its key, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed stretches), ``kept_sha256`` and, if ``keep_bytes``, ``kept``: the
    remaining UTF-8 bytes, which may begin or end within a letter.

    Keys are whole numbers.  Of rows with the same key, any may count as the
    earlier one; rows without a key come last.  Null texts count as empty, and
    texts shorter than 100 bytes lose nothing.
    """
    rows = _in_order(docs, key, text)
    found = repeated_spans(rows, "doc", "text")
    schema = StructType([StructField(key, docs.schema[key].dataType)] + [
        StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans")]
        + [StructField("kept_sha256", StringType())])
    if keep_bytes:
        schema = schema.add("kept", "binary")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = []
            for value, spans in zip(batch["text"], batch["spans"]):
                *counts, kept = _kept(value, spans)
                row = (*counts, hashlib.sha256(kept).hexdigest())
                results.append((*row, kept) if keep_bytes else row)
            result = pd.DataFrame(results, columns=schema.names[1:])
            result.insert(0, key, batch["id"].to_numpy())
            yield result

    return rows.join(found, "doc", "left").mapInPandas(cut, schema)
