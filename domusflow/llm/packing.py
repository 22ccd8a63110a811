"""Best-fit packing of tokenized documents into fixed-length sequences.

Texts become token ids; a document longer than a sequence is cut into full
sequences, of which the first piece may be shorter.  How to combine pieces
depends only on how many there are of each length, so the plan is made from
that small table: an index of the sums of one, two and three lengths gives
combinations that fill the gap beside a long piece exactly, used as often as
all their lengths are available; what no combination completes is packed by
best fit.  Each piece then finds its place from its rank among the pieces of
its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from domusflow.llm.tables import materialize

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
SALTS = 256
MEMO_WORDS = 700_000

# The splitting rule of byte-level BPE vocabularies, for texts of Latin letters
# and ASCII, where Python's character classes are easily named.  The vocabulary
# never joins tokens across these parts, so equal parts have equal ids.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼½¾"
_SPACE = "\t\n\x0b\x0c\r "
LATIN_TEXT = re.compile("[\t-\r -~¡-ɏ‐-‧]*")
PART = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+"
    f"| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# Byte-level vocabularies write every byte as a visible letter: printable
# Latin-1 characters stand for themselves, the other bytes count up from 256.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class TokenEncoder:
    """Token ids of texts as little-endian 32-bit bytes, by a tokenizer file of
    the ``tokenizers`` library.  Ids of parts seen before are remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Tokens such as <|endoftext|> are one id wherever a text spells them.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids,
                        "<u4").tobytes()

    def _part_ids(self, part: str) -> bytes:
        letters = part.encode().decode("latin-1").translate(BYTE_LETTERS)
        return np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.added) or not LATIN_TEXT.fullmatch(text):
            return self._ids(text)
        parts = PART.findall(text)
        memo = self.memo
        try:
            return b"".join([memo[part] for part in parts])
        except KeyError:
            if len(memo) > MEMO_WORDS:
                memo.clear()
            for part in parts:
                if part not in memo:
                    memo[part] = self._part_ids(part)
            return b"".join([memo[part] for part in parts])


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first is short."""
    first = n_tokens % size or size
    return [(0, first)] + [(start, size) for start in range(first, n_tokens, size)]


def tokenized_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                     size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: the key, ``piece`` from 0, ``start``, ``length`` and
    ``ids_crc32``.  A null text has only the end token."""
    schema = StructType([
        StructField(key, docs.schema[key].dataType), StructField("piece", IntegerType()),
        StructField("start", LongType()), StructField("length", LongType()),
        StructField("ids_crc32", LongType())])
    end = np.array([end_token], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TokenEncoder(tokenizer)
        for batch in batches:
            rows = []
            for value, content in zip(batch[key].astype(object), batch[text]):
                ids = encoder.encode(content or "") + end
                for i, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((value, i, start, length, crc))
            yield pd.DataFrame(rows, columns=schema.names)

    return docs.select(key, text).mapInPandas(pieces, schema)


def find_fill(counts: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that add up to ``gap``, with the
    longest first, or nothing."""
    if counts[gap]:
        return (gap,)
    available = np.flatnonzero(counts[:gap])[::-1]
    other = gap - available
    for a in available[(counts[other] > 0) & (available >= other)]:
        if a * 2 != gap or counts[a] > 1:
            return int(a), int(gap - a)
    for a in available:
        if a * 3 < gap:
            break
        rest = gap - a
        b = available[(available <= a) & (available < rest) & (available * 2 >= rest)]
        for b in b[counts[rest - b] > 0]:
            three = (int(a), int(b), int(rest - b))
            if all(counts[x] >= three.count(x) for x in three):
                return three
    return ()


def plan_packing(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple, int]]:
    """(lengths of a sequence's pieces, number of such sequences), using every
    piece once.  The work depends on the number of lengths, not of pieces."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple, int]] = []
    for length in range(size, 0, -1):
        while left[length]:
            left[length] -= 1
            lengths, gap = (length,), size - length
            while gap and left[1:gap + 1].any():
                fill = find_fill(left, gap) or (int(np.flatnonzero(left[:gap + 1])[-1]),)
                for x in fill:
                    left[x] -= 1
                lengths, gap = lengths + fill, gap - sum(fill)
            # The same combination again, as long as all its lengths last.
            again = min(int(left[x]) // lengths.count(x) for x in set(lengths))
            for x in lengths:
                left[x] -= again
            plan.append((lengths, again + 1))
    return plan


class Places:
    """Where the piece of a given length and rank goes."""

    def __init__(self, plan: list[tuple[tuple, int]]):
        segments: dict[int, list[tuple[int, int, int]]] = {}
        used: dict[int, int] = {}
        sequence = 0
        for lengths, times in plan:
            offset = 0
            for x in lengths:
                segments.setdefault(x, []).append((used.get(x, 0), sequence, offset))
                used[x] = used.get(x, 0) + times
                offset += x
            sequence += times
        self.segments = {x: np.array(rows, np.int64).T for x, rows in segments.items()}

    def find(self, length: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_rank, first_sequence, offset = self.segments[length]
        at = np.searchsorted(first_rank, ranks, side="right") - 1
        return first_sequence[at] + ranks - first_rank[at], offset[at]


def pack_documents(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id",
                   text: str = "text", size: int = SEQUENCE_TOKENS,
                   end_token: int = END_TOKEN) -> DataFrame:
    """Pack all documents: one row per piece with the columns of
    ``tokenized_pieces`` and its ``sequence_id`` and ``offset`` there.

    ``tokenizer`` is a tokenizer file; by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.  Null and
    repeated keys are packed like others; an empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = materialize(tokenized_pieces(docs, tokenizer, key, text, size, end_token))
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(key, "piece", "ids_crc32"),
                                              F.lit(SALTS)).cast("int"))
    # At most one row per length and salt, however many pieces there are.
    counts = np.zeros((size + 1, SALTS), np.int64)
    for r in salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r["length"], r["salt"]] = r["n"]
    first_rank = np.cumsum(counts, axis=1) - counts
    totals = counts.sum(axis=1)
    places = Places(plan_packing({int(x): int(totals[x]) for x in np.flatnonzero(totals)}, size))

    order = Window.partitionBy("length", "salt").orderBy(key, "piece", "ids_crc32")
    ranked = salted.withColumn("rank", F.row_number().over(order) - 1)
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[pieces_columns].copy()
            length = batch["length"].to_numpy()
            rank = batch["rank"].to_numpy() + first_rank[length, batch["salt"].to_numpy()]
            sequence, offset = np.empty_like(length), np.empty_like(length)
            for x in np.unique(length):
                at = length == x
                sequence[at], offset[at] = places.find(int(x), rank[at])
            out["sequence_id"], out["offset"] = sequence, offset
            yield out

    pieces_columns = pieces.columns
    return ranked.mapInPandas(placed, schema)
