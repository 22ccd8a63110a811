"""Near-duplicate documents by consistent weighted sampling.

1. Every text becomes its set of five-word shingles, weighted by how often the
   text has them and how rare they are in the corpus (TF-IDF).
2. Improved consistent weighted sampling draws samples from each weighted set
   so that two sets draw the same sample with a probability equal to their
   weighted Jaccard similarity.
3. Samples are banded: texts with a whole band in common are candidates.
4. Candidates are compared by their exact weighted Jaccard similarity.
5. Texts that share a long passage meet in many bands without being alike.  They
   are matched by their rarest shingles instead: alike texts have one in common
   within the first fifth of their weight.

Document frequencies are counted over the whole corpus in a table of fixed
size, where a shingle's hash names its cell.  Cells are shared, which adds the
same small share of all documents to each, so common shingles stand out at any
corpus size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.classes import Compare, alike_classes
from domusflow.llm.decontamination import words_of
from domusflow.llm.tables import fresh_name, materialize
from domusflow.operators.joins import bounded

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 14, 5
FREQUENCY_CELLS = 1 << 18
_CHUNK = 1 << 12
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of a text, sorted, and their counts.  A text
    with fewer words than a shingle has one shingle; without words, none."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n = min(SHINGLE_WORDS, len(codes))
    mixed = np.zeros(len(codes) - n + 1, np.uint64)
    for i in range(n):
        mixed = (mixed ^ codes[i:len(codes) - n + 1 + i]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * _ODD, return_counts=True)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 18)).astype(np.int64)


def inverse_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """Per cell of shingle hashes, documents / (documents + documents with a
    shingle of the cell), over all documents.  The usual logarithm would give
    what thousands of near copies share a fraction of the weight of each one's
    own edits, and so tell the copies apart."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(FREQUENCY_CELLS + _CHUNK, np.int64)
        for batch in batches:
            for value in batch["text"]:
                np.add.at(counts, np.unique(_cells(shingles(value)[0])), 1)
            counts[FREQUENCY_CELLS] += len(batch)
        yield pd.DataFrame({"chunk": np.arange(len(counts) // _CHUNK),
                            "counts": list(counts.reshape(-1, _CHUNK))})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"], batch["counts"]):
                sums[chunk] = sums.get(chunk, 0) + np.asarray(counts)
        if sums:
            yield pd.DataFrame({"chunk": list(sums), "counts": list(sums.values())})

    schema = "chunk int, counts array<long>"
    rows = (docs.select(F.col(text).alias("text")).mapInPandas(count, schema)
            .repartition("chunk").mapInPandas(add, schema).toPandas().sort_values("chunk"))
    if not len(rows):
        return np.ones(FREQUENCY_CELLS)
    counts = np.concatenate(list(rows["counts"]))
    total = max(1, counts[FREQUENCY_CELLS])
    return total / (total + counts[:FREQUENCY_CELLS])


class WeightedSampler:
    """Improved consistent weighted sampling.  The random numbers that belong to
    a shingle and a sample come from tables, at a place that both name."""

    def __init__(self, samples: int = BANDS * BAND_ROWS, seed: int = 5):
        rng = np.random.default_rng(seed)
        size = 1 << 16
        self.r = rng.gamma(2, 1, size)
        self.log_c = np.log(rng.gamma(2, 1, size))
        self.beta = rng.uniform(0, 1, size)
        self.factors = rng.integers(1, 1 << 63, samples, np.uint64) | np.uint64(1)

    def sample(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit code for each sample, naming the drawn shingle and its
        quantised weight."""
        best = np.full(len(self.factors), np.inf)
        codes = np.zeros(len(self.factors), np.uint64)
        rows = np.arange(len(self.factors))
        for i in range(0, len(hashes), 2048):
            h, log_w = hashes[i:i + 2048], np.log(weights[i:i + 2048])
            place = ((h * self.factors[:, None]) >> np.uint64(48)).astype(np.int64)
            r, beta = self.r[place], self.beta[place]
            step = np.floor(log_w / r + beta)
            log_a = self.log_c[place] - r * (step - beta + 1)
            at = log_a.argmin(axis=1)
            value, drawn = log_a[rows, at], h[at]
            code = (drawn ^ (step[rows, at].astype(np.int64).astype(np.uint64) * _ODD)) * _ODD
            better = value < best
            best[better], codes[better] = value[better], code[better]
        return codes


def _band_keys(codes: np.ndarray) -> np.ndarray:
    bands = codes.reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1).astype(np.uint64)
    for i in range(BAND_ROWS):
        keys = (keys ^ bands[:, i]) * _ODD
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def weighted_jaccard(a: tuple, b: tuple, idf: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts' shingles."""
    common, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    least = (np.minimum(a[1][at_a], b[1][at_b]) * idf[_cells(common)]).sum()
    total = sum((counts * idf[_cells(hashes)]).sum() for hashes, counts in (a, b))
    return least / (total - least) if total else 0.0


def rare_shingles(text: str, idf: np.ndarray,
                  similarity: float) -> tuple[np.ndarray, np.ndarray, float]:
    """The shingles of which any alike text has at least one, the weight of each
    together with all more frequent ones, and the weight of the whole text.

    Take the rarest shingle that two texts share.  All rarer ones of either text
    are missing in the other, so they weigh at most 1 - similarity of the text."""
    hashes, counts = shingles(text)
    order = np.lexsort((hashes, -idf[_cells(hashes)]))
    weights = (counts * idf[_cells(hashes)])[order]
    total = weights.sum()
    left = total - (weights.cumsum() - weights)
    first = left >= similarity * total * (1 - 1e-9)
    return hashes[order][first].view(np.int64), left[first], total


def duplicate_texts(docs: DataFrame, text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """Classes of near-duplicate texts: (``node``, ``root``), digests of a text
    and of its class, for texts that are alike another, different text."""
    idf = inverse_frequencies(docs, text)
    texts = docs.where(F.col(text).isNotNull()).select(
        F.unhex(F.md5(F.col(text).cast("binary"))).alias("node"), F.col(text).alias("text"))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler()
        for batch in batches:
            keys, ranks, sizes = [], [], []
            for value in batch["text"]:
                hashes, counts = shingles(value)
                weights = counts * idf[_cells(hashes)]
                keys.append(_band_keys(sampler.sample(hashes, weights)) if len(hashes) else [])
                # What is typical of a group of copies is frequent in the corpus.
                sizes.append(weights.sum())
                ranks.append(int(1e6 * weights.sum() / max(1, counts.sum())))
            yield pd.DataFrame({"node": batch["node"], "rank": ranks, "size": sizes,
                                "keys": keys})

    signed = materialize(texts.mapInPandas(
        keyed, "node binary, rank int, size double, keys array<long>"))

    def prepare(nodes: DataFrame) -> Compare:
        needed = materialize(texts.join(nodes, "node", "left_semi").dropDuplicates(["node"]))
        pivots = needed.select(*[F.col(c).alias(f"pivot_{c}") for c in needed.columns])
        return lambda pairs: (
            pairs.withColumnRenamed("pivot", "pivot_node").join(needed, "node")
            .join(pivots, "pivot_node")
            .select("node", "text", F.col("pivot_node").alias("pivot"), "pivot_text")
            .mapInPandas(compare, "node binary, pivot binary"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivot, of_pivot = None, None
        for batch in batches:
            same = []
            for p, a, b in zip(batch["pivot"], batch["text"], batch["pivot_text"]):
                if p != pivot:
                    pivot, of_pivot = p, shingles(b)
                same.append(weighted_jaccard(shingles(a), of_pivot, idf) >= similarity)
            yield batch.loc[same, ["node", "pivot"]]

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [rare_shingles(value, idf, similarity) for value in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "size": [total for _, _, total in found],
                                "buckets": [hashes for hashes, _, _ in found],
                                "lefts": [left for _, left, _ in found]})

    def finer(nodes: DataFrame) -> DataFrame:
        few, _ = bounded(nodes)
        return (texts.join(few, "node", "left_semi").mapInPandas(
            rarest, "node binary, size double, buckets array<long>, lefts array<double>")
            .dropDuplicates(["node"])
            .select("node", "size", F.inline(F.arrays_zip(F.col("buckets").alias("bucket"),
                                                          F.col("lefts").alias("left")))))

    keys = signed.select("node", "rank", "size", F.explode("keys").alias("bucket"))
    return alike_classes(keys, prepare, similarity, finer)


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: its key and ``class_id``, the smallest key of
    the documents in its class.  Equal texts are in one class, and so are texts
    of at least the given similarity.  A document with a null text is a class
    of its own, and so is one without an alike text."""
    digest = F.unhex(F.md5(F.col(text).cast("binary")))
    rows = docs.select(F.col(key).alias("key"), digest.alias("node"))
    roots = materialize(duplicate_texts(docs, text, similarity))
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("n"))
             .join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    least = nodes.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("n").alias("n"))
    # Only classes of several documents: all others keep their own key.
    named = materialize(nodes.select("node", "root").join(least.where("n > 1"), "root")
                        .select("node", "class_id"))
    return (rows.join(named, "node", "left")
            .select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id")))


def remove_duplicates(docs: DataFrame, text: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates: the smallest row,
    by its columns in order, of the smallest text digest.  Rows with a null text
    all stay."""
    roots = duplicate_texts(docs, text, similarity)
    others = materialize(roots.where("node != root").select("node"))
    node = fresh_name(docs, "node")
    first = F.min(F.struct(*[F.col(c) for c in docs.columns])).alias("row")
    kept = (docs.where(F.col(text).isNotNull())
            .withColumn(node, F.unhex(F.md5(F.col(text).cast("binary"))))
            .join(others.withColumnRenamed("node", node), node, "left_anti")
            .groupBy(node).agg(first).select("row.*"))
    return kept.union(docs.where(F.col(text).isNull()))
