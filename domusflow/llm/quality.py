"""Document quality by kernel ridge regression with calibrated scores.

1. Every whole text is reduced to a few statistics (letter, symbol, case and
   repetition shares, word and line lengths).
2. Random Fourier features turn the statistics into a space where a linear
   model acts like one with a Gaussian kernel.
3. Each partition sums its part of the normal equations; the sums, whose size
   depends only on the number of features, give the ridge weights.
4. Isotonic regression on labelled rows kept out of the fit turns raw scores
   into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from domusflow.llm.tables import materialize

FEATURES = 128
RIDGE = 1e-3
KERNEL_WIDTH = 3.0
SCORE_BINS = 1000
RAW_LOW, RAW_HIGH = -0.5, 1.5
SYMBOLS = b"#$%&*+<=>@\\^_`{|}~"
STATISTICS = 14


def text_statistics(text: str | None) -> list[float]:
    """Statistics of one text; an empty or null text has all of them zero."""
    if not text:
        return [0.0] * STATISTICS
    raw = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n = len(raw)
    words = text.split()
    seen = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    return [
        float(np.log1p(n)),
        letters / n,
        counts[65:91].sum() / max(1, letters),
        counts[48:58].sum() / n,
        sum(counts[b] for b in SYMBOLS) / n,
        counts[33] / n_words,
        (counts[44] + counts[46]) / n_words,
        counts[128:].sum() / n,
        n / n_words / 10,
        len(seen) / n_words,
        len(seen) / n_words ** 0.75,
        max(seen.values(), default=0) / n_words,
        len(set(lines)) / n_lines,
        float(np.log1p(n_words / n_lines)),
    ]


def _statistics_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"key": batch["key"],
                            "stats": [text_statistics(t) for t in batch["text"]]})


class KernelFeatures:
    """Standardised statistics mapped to random Fourier features plus a constant."""

    def __init__(self, mean: np.ndarray, std: np.ndarray, features: int = FEATURES, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.std = mean, np.where(std > 1e-9, std, 1.0)
        self.weights = rng.normal(size=(len(mean), features)) / KERNEL_WIDTH
        self.shift = rng.uniform(0, 2 * np.pi, features)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.std, -8, 8)
        z = np.sqrt(2 / len(self.shift)) * np.cos(x @ self.weights + self.shift)
        return np.hstack([z, np.ones((len(z), 1))])


def _sum_by_entry(rows: DataFrame, function) -> np.ndarray:
    """Sum the equally long vectors that ``function`` makes of every batch."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = function(np.stack(batch["stats"]), batch["label"].to_numpy(float))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"entry": np.arange(len(total)), "value": total})

    sums = (rows.mapInPandas(partial, "entry int, value double")
            .groupBy("entry").agg(F.sum("value").alias("value")).toPandas())
    return sums.sort_values("entry")["value"].to_numpy()


def isotonic(counts: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Non-decreasing rates that fit ``positives / counts`` best (pool adjacent
    violators); bins without rows take the value interpolated between others."""
    used = np.flatnonzero(counts)
    if not len(used):
        return np.full(len(counts), 0.5)
    blocks: list[list[float]] = []
    for i in used:
        blocks.append([positives[i], counts[i], 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    rates = np.concatenate([np.full(int(k), p / n) for p, n, k in blocks])
    return np.interp(np.arange(len(counts)), used, rates)


def _bin(raw: np.ndarray) -> np.ndarray:
    share = (np.clip(raw, RAW_LOW, RAW_HIGH) - RAW_LOW) / (RAW_HIGH - RAW_LOW)
    return np.minimum((share * SCORE_BINS).astype(int), SCORE_BINS - 1)


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """Score every row of ``docs``: its key, ``score`` (probability of label 1).

    ``labels`` holds the keys and 0/1 labels to learn from.  Null labels and
    labels without a document are ignored; repeated ones count repeatedly.
    Without any labels every score is 0.5.  Null texts count as empty.
    """
    stats = materialize(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                        .mapInPandas(_statistics_of, docs.select(F.col(key).alias("key")).schema
                                     .add("stats", ArrayType(DoubleType()))))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"),
                                                         F.col(label).alias("label"))
    known = materialize(stats.join(known, "key").select(
        "stats", "label", (F.pmod(F.xxhash64("key"), F.lit(4)) == 0).alias("calibrates")))
    fits, calibrates = known.where("not calibrates"), known.where("calibrates")

    moments = _sum_by_entry(fits, lambda x, y: np.concatenate(
        [[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]))
    if not len(moments):
        return stats.select(F.col("key").alias(key), F.lit(0.5).alias("score"))
    n, moments = moments[0], moments[1:] / moments[0]
    mean = moments[:STATISTICS]
    features = KernelFeatures(mean, np.sqrt(np.maximum(moments[STATISTICS:] - mean ** 2, 0)))

    upper = np.triu_indices(FEATURES + 1)

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = features(x)
        return np.concatenate([(z.T @ z)[upper], z.T @ y])

    sums = _sum_by_entry(fits, equations)
    gram = np.zeros((FEATURES + 1, FEATURES + 1))
    gram[upper] = sums[:len(upper[0])]
    gram = gram + gram.T - np.diag(np.diag(gram))
    weights = np.linalg.solve(gram + RIDGE * n * np.eye(FEATURES + 1), sums[len(upper[0]):])

    def by_bin(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = _bin(features(x) @ weights)
        return np.concatenate([np.bincount(at, minlength=SCORE_BINS),
                               np.bincount(at, weights=y, minlength=SCORE_BINS)])

    # Few labels may leave none to calibrate with; then those of the fit serve.
    tally = _sum_by_entry(calibrates, by_bin)
    tally = tally if len(tally) else _sum_by_entry(fits, by_bin)
    rates = isotonic(tally[:SCORE_BINS], tally[SCORE_BINS:])

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                raw = features(np.stack(batch["stats"])) @ weights
                yield pd.DataFrame({key: batch["key"], "score": rates[_bin(raw)]})

    return stats.mapInPandas(scored, docs.select(key).schema.add("score", "double"))
