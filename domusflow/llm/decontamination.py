"""Benchmark decontamination by a prefix-filtered containment join.

Every benchmark item is cut into windows of consecutive words.  A text that
contains a window contains all its words, so also the rarest one: the window's
words are ordered by how often they occur in the corpus, and the rarest (the
prefix that exact containment needs) is the join key.  Where a text has that
word, its place in the window fixes where the window would have to start; the
window must then fit within the text (the length and positional bounds), and
only then are its words compared with the text's.

Words are what remains of a text between ASCII characters that are neither
letters nor digits, with A-Z lower-cased.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from domusflow.llm.tables import fresh_name, materialize

WINDOW = 10
# Words of one block of windows: about 200 MB in a task.
BLOCK_WORDS = 2_000_000

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256))

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("hits", ArrayType(LongType())),
    StructField("items", ArrayType(StringType())),
])


def words_of(text: str | None) -> list[bytes]:
    """The words of a text; null has none."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split() if text else []


def item_windows(items: DataFrame, item_key: str, text: str, window: int) -> DataFrame:
    """The distinct windows (words joined by spaces) with the ids of the items
    they come from.  An item with fewer words than a window is one window."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = set()
            for item, value in zip(batch["item"], batch["text"]):
                words = words_of(value)
                for i in range(max(1, len(words) - window + 1) if words else 0):
                    rows.add((b" ".join(words[i:i + window]).decode("utf-8", "surrogatepass"),
                              item))
            yield pd.DataFrame(list(rows), columns=["words", "item"])

    return (items.select(F.col(item_key).cast("string").alias("item"), F.col(text).alias("text"))
            .where(F.col("item").isNotNull()).mapInPandas(cut, "words string, item string")
            .groupBy("words").agg(F.collect_set("item").alias("items")))


def count_words(docs: DataFrame, text: str, wanted: set[bytes]) -> Counter:
    """How often each wanted word occurs in the whole corpus."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                counts.update(filter(wanted.__contains__, words_of(value)))
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    sums = (docs.select(F.col(text).alias("text")).mapInPandas(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))
    return Counter({bytes(r["word"]): r["n"] for r in sums.toLocalIterator()})


class WindowIndex:
    """Windows by their rarest word: its place, the window and its items."""

    def __init__(self, windows: list[tuple[list[bytes], list[str]]], frequency: Counter):
        self.by_word: dict[bytes, list[tuple[int, list[bytes], list[str]]]] = defaultdict(list)
        for words, items in windows:
            place = min(range(len(words)), key=lambda i: (frequency[words[i]], words[i], i))
            if frequency[words[place]]:
                self.by_word[words[place]].append((place, words, items))

    def search(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """The places of the words covered by windows, and the items found."""
        hits: set[int] = set()
        items: set[str] = set()
        if self.by_word.keys().isdisjoint(words):
            return [], items
        for at, word in enumerate(words):
            for place, window, of_items in self.by_word.get(word, ()):
                start = at - place
                end = start + len(window)
                if start >= 0 and end <= len(words) and words[start:end] == window:
                    hits.update(range(start, end))
                    items.update(of_items)
        return sorted(hits), items


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       found: str = "found", keep_text: bool = False,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` (without its text unless ``keep_text``) with the struct
    ``found``: ``n_words``, ``hits`` (places of the words that any occurrence
    of a window covers) and ``items`` (ids of the items with such windows).

    Null texts have no words, items without words or id are never found, and
    an empty benchmark finds nothing.  The windows are sent to the tasks in
    blocks of at most ``block_words`` words; a benchmark of several blocks is
    searched in as many passes, each adding to what the earlier ones found.
    """
    windows = materialize(item_windows(items, item_key, item_text, window))
    n_blocks = -(-windows.count() * window // block_words) or 1
    block = F.pmod(F.xxhash64("words"), F.lit(n_blocks))
    kept = [c for c in docs.columns if keep_text or c != text]
    result = docs.withColumn(found, F.lit(None).cast(FOUND))
    for i in range(n_blocks):
        rows = [(r["words"].encode("utf-8", "surrogatepass").split(b" "), sorted(r["items"]))
                for r in windows.where(block == i).toLocalIterator()]
        index = WindowIndex(rows, count_words(docs, text, {w for words, _ in rows for w in words}))
        columns = kept if i == n_blocks - 1 else docs.columns
        schema = StructType([*result.select(*columns).schema.fields, StructField(found, FOUND)])

        def searched(batches, index=index, columns=columns):
            for batch in batches:
                out = batch[columns].copy()
                before = batch[found]
                values = []
                for value, old in zip(batch[text], before):
                    words = words_of(value)
                    hits, of_items = index.search(words)
                    if old is not None:
                        hits = sorted({*hits, *old["hits"]})
                        of_items |= set(old["items"])
                    values.append({"n_words": len(words), "hits": hits,
                                   "items": sorted(of_items)})
                out[found] = values
                yield out

        result = result.mapInPandas(searched, schema)
        if i < n_blocks - 1:
            result = materialize(result)
    return result


def contamination_report(docs: DataFrame, items: DataFrame, key: str = "doc_id",
                         **options) -> DataFrame:
    """Per document: its key, ``n_words``, ``n_hit``, ``n_items``,
    ``items_sha256`` (hash of the sorted, comma-joined item ids) and
    ``contaminated``."""
    text = options.get("text", "text")
    found = find_contamination(docs.select(key, text), items, found="found", **options)
    return found.select(
        key, F.col("found.n_words").alias("n_words"),
        F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"))


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which no window of a benchmark item occurs."""
    found = fresh_name(docs, "found")
    checked = find_contamination(docs, items, found=found, keep_text=True, **options)
    return checked.where(F.size(f"{found}.hits") == 0).drop(found)
