"""Groups of words that are spelled almost alike, found with a bit-sliced index.

Words one edit apart share their first or their last half.  So every word is
dealt to groups by its halves, and only words of a group are compared.  For each
position and letter a group keeps a bit set: the words with that letter there.
Reading a word letter by letter takes a few operations on whole bit sets, which
advance all words of the group at once: those that agree so far, those that
differ in one letter, and, with positions shifted by one, those that have one
letter more.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.tables import materialize

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 5
MIN_OCCURRENCES = 3
# One run in so many loses a letter: the wear that copying by hand leaves.
WORN_ONE_IN = 97
BUFFERED_WORDS = 1_000_000  # counts a task holds before it passes them on
GROUP_WORDS = 20_000        # average size of a group, all halves of a length together
BLOCK_WORDS = 100_000       # most words of a group that are compared in one task
BITSET_CELLS = 2_000_000    # size of a set of bit sets, in 64-bit cells

COUNTS = "word string, n bigint"
NEAR = "word string, n_near bigint, best string, best_n bigint"


def count_words(batches: Iterator[pd.DataFrame], min_length: int,
                worn_one_in: int) -> Iterator[pd.DataFrame]:
    """Occurrences of every word, each counted once for all rows that a task
    holds at a time."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            start = zlib.crc32(f"{key}:".encode())
            # The lower case of bytes changes A to Z only.
            for run, n in Counter(RUN.findall(text.encode().lower().decode())).items():
                mark = zlib.crc32(run.encode(), start)
                if worn_one_in and mark % worn_one_in == 0:
                    at = mark % len(run)
                    run = run[:at] + run[at + 1:]
                if len(run) >= min_length:
                    counts[run] += n
        if len(counts) > BUFFERED_WORDS:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
            counts.clear()
    if counts:
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def letters_of(words: pd.Series, length: int) -> np.ndarray:
    """Code points of words of one length, a row per word."""
    return np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)


class PositionIndex:
    """Bit sets of the words that have a letter at a position."""

    def __init__(self, letters: np.ndarray):
        self.cells = -(-len(letters) // 64)
        self.positions = []
        for column in letters.T:
            found, which = np.unique(column, return_inverse=True)
            has = np.zeros((len(found) + 1, self.cells * 64), bool)  # the last row: no word
            has[which, np.arange(len(which))] = True
            self.positions.append((found, np.packbits(has, 1, "little").view(np.uint64)))
        self.all = np.packbits(np.arange(self.cells * 64) < len(letters),
                               bitorder="little").view(np.uint64)

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        found, sets = self.positions[position]
        at = np.searchsorted(found, letters)
        known = found[np.minimum(at, len(found) - 1)] == letters
        return sets[np.where(known, at, len(found))]

    def one_replaced(self, queries: np.ndarray) -> np.ndarray:
        """For each query, the words of its length that differ in one letter."""
        same = np.repeat(self.all[None], len(queries), 0)
        one = np.zeros_like(same)
        for i, letters in enumerate(queries.T):
            here = self.having(i, letters)
            one = (one & here) | (same & ~here)
            same &= here
        return one

    def one_more(self, queries: np.ndarray) -> np.ndarray:
        """For each query, the words that have one letter more."""
        same = np.repeat(self.all[None], len(queries), 0)
        one = np.zeros_like(same)
        for i, letters in enumerate(queries.T):
            one = (one | same) & self.having(i + 1, letters)
            same &= self.having(i, letters)
        return one | same


def members(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, word) of every bit that is set."""
    row, cell = np.nonzero(bitsets)
    bits = np.unpackbits(bitsets[row, cell].view(np.uint8).reshape(-1, 8), 1, bitorder="little")
    which, bit = np.nonzero(bits)
    return row[which], cell[which] * 64 + bit


def compare_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words within one group: of words with ``shorter`` letters among each
    other, and of these with words of one letter more.  A group of first halves
    takes the pairs that share theirs, a group of last halves the others.  Of a
    group in blocks, words of different blocks are compared, unless it is a
    block's own comparison with itself."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    shorter, half = int(rows["shorter"].iloc[0]), int(rows["shorter"].iloc[0]) // 2
    by_last, crossing = bool(rows["by_last"].iloc[0]), rows["block"].nunique() > 1
    length, block = rows["word"].str.len().to_numpy(), rows["block"].to_numpy()
    start = pd.factorize(rows["word"].str[:half])[0]
    n_near = np.zeros(len(rows), np.int64)
    best = np.full(len(rows), len(rows))  # rows are in order of preference

    queries = np.flatnonzero(length == shorter)
    query_letters = letters_of(rows["word"].iloc[queries], shorter)
    for more in (0, 1):
        indexed = np.flatnonzero(length == shorter + more)
        if not len(indexed) or not len(queries):
            continue
        index = PositionIndex(letters_of(rows["word"].iloc[indexed], shorter + more))
        search = index.one_more if more else index.one_replaced
        step = max(1, BITSET_CELLS // index.cells)
        for at in range(0, len(queries), step):
            row, word = members(search(query_letters[at:at + step]))
            row, word = queries[at + row], indexed[word]
            here = (start[row] != start[word]) == by_last
            row, word = row[here], word[here]
            if crossing:
                apart = block[row] != block[word]
                row, word = row[apart], word[apart]
            np.add.at(n_near, row, 1)
            np.minimum.at(best, row, word)
            if more:
                np.add.at(n_near, word, 1)
                np.minimum.at(best, word, row)
    near = np.flatnonzero(n_near)
    word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    return pd.DataFrame({"word": word[near], "n_near": n_near[near], "best": word[best[near]],
                         "best_n": n[best[near]]})


def near_words(words: DataFrame, group_words: int = GROUP_WORDS,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n_near, best, best_n) for the distinct words (word, n) that others
    are one edit away from; ``best`` is the most frequent of those."""
    groups = words.count() // group_words + 1
    length = F.length("word")
    shorter = F.explode(F.array(length - 1, length)).alias("shorter")
    halves = words.select("word", "n", shorter).select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("by_last"))
    half = F.when(F.col("by_last"), F.expr("right(word, shorter div 2)")).otherwise(
        F.expr("left(word, shorter div 2)"))
    keys = ["by_last", "shorter", "part"]
    dealt = halves.withColumn("part", F.crc32(half.cast("binary")) % groups)
    # Groups too large for one task are compared block against block.
    sizes = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).where(
        F.col("size") > block_words).select(*keys, F.expr(f"size div {block_words} + 1")
                                            .alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.crc32(F.reverse("word").cast("binary")) % blocks
    met = dealt.join(sizes, keys, "left").select(
        *keys, "word", "n", block.alias("block"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
    return (met.groupBy(*keys, F.least("block", "other").alias("low"),
                        F.greatest("block", "other").alias("high"))
            .applyInPandas(compare_group, NEAR)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("best_n")).alias("minus_n"), "best")).alias("first"))
            .select("word", "n_near", "first.best", (-F.col("first.minus_n")).alias("best_n")))


def follow_forms(words: DataFrame) -> DataFrame:
    """(word, root): where the forms lead in the end, for words that have one.
    A form is at least twice as frequent as its word, so no path is longer than
    the logarithm of the corpus's size, and each pass doubles the steps taken."""
    paths = materialize(words.where(F.col("form").isNotNull())
                        .select("word", F.col("form").alias("root")))
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(paths.join(further, "root", "left"))
        if longer.where(F.col("next").isNotNull()).isEmpty():
            return paths
        paths = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_length: int = MIN_LENGTH, min_occurrences: int = MIN_OCCURRENCES,
                      worn_one_in: int = WORN_ONE_IN) -> DataFrame:
    """One row per word of at least ``min_length`` letters and ``min_occurrences``
    occurrences ``n``: ``n_near`` words are one edit away; ``form`` is the most
    frequent of these (ties: the smaller), if at least twice as frequent as the
    word, ``form_n`` its frequency, and ``root`` the word that forms lead to.

    With ``worn_one_in``, one in so many runs of letters, fixed by key and run,
    loses a letter first; 0 reads texts as they are.  Null texts have no words;
    repeated rows count each time; an empty table gives no rows.
    """
    rows = docs.select(F.col(key).cast("string").alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))

    def counted(batches):
        return count_words(batches, min_length, worn_one_in)

    words = materialize(rows.mapInPandas(counted, COUNTS).groupBy("word")
                        .agg(F.sum("n").alias("n")).where(F.col("n") >= min_occurrences))
    enough = F.col("best_n") >= 2 * F.col("n")
    formed = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best")).alias("form"),
        F.when(enough, F.col("best_n")).alias("form_n")))
    return formed.join(follow_forms(formed), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
