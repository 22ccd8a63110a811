"""Toxicity by a fuzzy lexicon, with context that tells abuse from quotation.

The lexicon is learned from labelled texts: word stems that appear in many
different contexts of toxic texts and almost never elsewhere.  A trie of the
stems is intersected with a Levenshtein automaton, so misspelled and inflected
forms match too; its states are worked out once, as texts need them, and each
further word costs one table lookup a letter.  The words around a match decide
its weight: a term within quotation marks, or next to words of reported
speech, counts little.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domusflow.llm.tables import materialize

WORD = re.compile(r"[^\W_]+")
SHORTEST_STEM, LONGEST_STEM = 4, 10
CONTEXT_WORDS = 6
QUOTED_WEIGHT = 0.15
OPENING, CLOSING = "\"“„«‹", "\"”“»›"
# Words of reported speech or of talk about a word, in the corpus's languages.
REPORTING = frozenset(
    "said says wrote writes called quoted quote quotes term word insult "
    "sagte schrieb nannte zitat wort begriff beleidigung "
    "dijo escribió llamó cita palabra término insulto "
    "dit écrit appelé citation mot terme insulte".split())


class FuzzyLexicon:
    """Finds words that begin with a stem, up to one edit for stems of five or
    more letters.  A state is the set of (trie node, edits used) pairs that the
    letters read so far can lead to."""

    def __init__(self, stems: list[str]):
        self.stems = sorted(set(stems))
        self.children: list[dict[str, int]] = [{}]
        self.stem_at: dict[int, int] = {}
        self.fuzzy = [False]
        for i, stem in enumerate(self.stems):
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.fuzzy.append(False)
                node = self.children[node][letter]
                self.fuzzy[node] |= len(stem) > SHORTEST_STEM
            self.stem_at[node] = i
        self.fuzzy[0] = any(self.fuzzy)
        self.start = self._close({(0, 0)})
        self.moves: dict[tuple, dict[str, tuple]] = defaultdict(dict)

    def _close(self, pairs: set[tuple[int, int]]) -> tuple:
        """Add the nodes reached by leaving out a letter of the stem."""
        for node, edits in list(pairs):
            if not edits:
                pairs.update((child, 1) for child in self.children[node].values()
                             if self.fuzzy[child])
        return tuple(sorted(p for p in pairs if not (p[1] and (p[0], 0) in pairs)))

    def _step(self, state: tuple, letter: str) -> tuple:
        pairs = set()
        for node, edits in state:
            if letter in self.children[node]:
                pairs.add((self.children[node][letter], edits))
            if not edits and self.fuzzy[node]:
                pairs.add((node, 1))
                pairs.update((child, 1) for child in self.children[node].values()
                             if self.fuzzy[child])
        return self._close(pairs)

    def _found(self, state: tuple) -> tuple[int, int] | None:
        ends = [(edits, self.stem_at[node]) for node, edits in state if node in self.stem_at
                and (not edits or len(self.stems[self.stem_at[node]]) > SHORTEST_STEM)]
        return (min(ends)[1], min(ends)[0]) if ends else None

    def match(self, word: str) -> tuple[int, int] | None:
        """(stem number, edits) of the best stem that the word begins with."""
        state, best = self.start, None
        for letter in word[:LONGEST_STEM + 1]:
            moves = self.moves[state]
            if letter not in moves:
                after = self._step(state, letter)
                moves[letter] = (after, self._found(after))
            state, found = moves[letter]
            if found and (best is None or found[1] < best[1]):
                best = found
                if not found[1]:
                    break
            if not state:
                break
        return best


def _is_quoted(text: str, start: int, end: int) -> bool:
    """Whether a match stands in quotation marks on its line or near words of
    reported speech."""
    before = text[max(text.rfind("\n", 0, start), start - 400) + 1:start]
    after = text[end:end + 400].split("\n", 1)[0]
    opened = max(before.rfind(mark) for mark in OPENING)
    if opened >= 0 and any(mark in after for mark in CLOSING):
        inside = before[opened + 1:]
        if before.count('"') % 2 or before[opened] != '"' and not any(
                mark in inside for mark in CLOSING):
            return True
    near = WORD.findall(before)[-CONTEXT_WORDS:] + WORD.findall(after)[:CONTEXT_WORDS]
    return any(word in REPORTING for word in near)


def find_terms(text: str | None, lexicon: FuzzyLexicon) -> list[tuple[int, int, float]]:
    """(stem number, edits, context weight) of every match in a text."""
    if not text:
        return []
    text = text.lower()
    known = {w: m for w in set(WORD.findall(text)) if (m := lexicon.match(w))}
    if not known:
        return []
    return [(*known[m.group()], QUOTED_WEIGHT if _is_quoted(text, m.start(), m.end()) else 1.0)
            for m in WORD.finditer(text) if m.group() in known]


def _stem_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = set()
        for text, toxic in zip(batch["text"], batch["label"]):
            words = ["", *WORD.findall((text or "").lower()), ""]
            for before, word, after in zip(words, words[1:], words[2:]):
                context = zlib.crc32(f"{before} {after}".encode()) & 0x7FFFFFFF
                for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
                    rows.add((word[:n], context, toxic))
        yield pd.DataFrame(list(rows), columns=["stem", "context", "toxic"])


def learn_stems(sample: DataFrame, chance: float = 1e-5, purity: float = 0.97) -> list[str]:
    """Stems of which at least ``purity`` of the different contexts are in toxic
    texts, and which have so many of them that an ordinary word would do so
    with a probability of at most ``chance``.  Counting contexts rather than
    texts keeps the ordinary words of an often copied toxic text out."""
    contexts = sample.mapInPandas(_stem_contexts, "stem string, context int, toxic int")
    uses = materialize(contexts.distinct().groupBy("stem")
                       .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("all")))
    toxic_uses, all_uses = uses.agg(F.sum("toxic"), F.sum("all")).first()
    if not toxic_uses or toxic_uses == all_uses:
        return []
    least_contexts = np.log(chance) / np.log(toxic_uses / all_uses)
    found = uses.where((F.col("toxic") >= float(least_contexts))
                       & (F.col("toxic") >= purity * F.col("all")))
    counts = {r["stem"]: r["toxic"] for r in found.collect()}
    # Of stems that continue each other keep the shortest, lengthened as long
    # as nearly all its uses go on the same way.
    stems = []
    for stem in sorted(counts, key=lambda s: (len(s), s)):
        if not any(stem.startswith(kept[0]) for kept in stems):
            last = stem
            while longer := [s for s in counts if len(s) == len(last) + 1 and s.startswith(last)
                             and counts[s] >= 0.9 * counts[last]]:
                last = longer[0]
            stems.append((stem, last))
    return [last for _, last in stems]


@dataclass
class ToxicityModel:
    """Learned stems, the evidence of exact and misspelled uses of each, and
    the logistic curve from a text's evidence to its score."""

    stems: list[str]
    evidence: np.ndarray
    curve: tuple[float, float, float]

    def features(self, matches: list[tuple[int, int, float]]) -> tuple[float, float]:
        values = [self.evidence[stem, edits] * weight for stem, edits, weight in matches]
        return max(values, default=0.0), float(np.log1p(sum(values)))

    def score(self, matches: list[tuple[int, int, float]]) -> float:
        strongest, total = self.features(matches)
        a, b, c = self.curve
        return float(1 / (1 + np.exp(-(a + b * strongest + c * total))))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small penalty."""
    z = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        hessian = (z * (p * (1 - p))[:, None]).T @ z + 0.05 * np.eye(3)
        w = w - np.linalg.solve(hessian, z.T @ (p - y) + 0.05 * w)
    return tuple(w)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", rows_per_class: int = 3000) -> ToxicityModel:
    """Learn from at most about ``rows_per_class`` texts with each label, taken
    by the hash of their keys.  Without toxic texts the lexicon stays empty."""
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"),
                                                         F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.xxhash64("key", F.lit(1)) / 2.0 ** 64 + 0.5
    wanted = known.where(F.lit(False))
    for value, n in sizes.items():
        wanted = wanted.union(known.where((F.col("label") == value)
                                          & (share < min(1.0, rows_per_class / n))))
    # Bounded by the two classes' sample sizes, so it may be sent everywhere.
    sample = materialize(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                         .join(F.broadcast(wanted), "key").select("text", "label"))
    stems = learn_stems(sample)
    lexicon = FuzzyLexicon(stems)

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "matches": [
                [[float(v) for v in m] for m in find_terms(t, lexicon)] for t in batch["text"]]})

    rows = [([(int(s), int(e), w) for s, e, w in r["matches"]], r["label"]) for r in
            sample.mapInPandas(matches, "label int, matches array<array<double>>")
            .toLocalIterator()]
    y = np.array([label for _, label in rows], float)
    seen = np.zeros((2, max(1, len(stems)), 2))
    for found, toxic in rows:
        for stem, edits in {(s, e) for s, e, _ in found}:
            seen[toxic, stem, edits] += 1
    # Log-odds of a use in a toxic text; uses that tell nothing weigh nothing.
    evidence = np.maximum(0, np.log((seen[1] + 0.5) / (y.sum() + 1))
                          - np.log((seen[0] + 0.5) / (len(y) - y.sum() + 1)))
    evidence[seen[1] < 3 * seen[0]] = 0
    evidence[:, 1] = np.where(seen.sum(axis=0)[:, 1] > 0, evidence[:, 1], evidence[:, 0] / 2)
    model = ToxicityModel(stems, evidence, (0.0, 0.0, 0.0))
    if len(y):
        model.curve = _fit_curve(np.array([model.features(m) for m, _ in rows]), y)
    else:
        model.curve = (-1.0, 0.0, 0.0)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   score: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs``, without its text unless ``keep_text``, plus the column
    ``score`` (0 to 1).  Null and empty texts score as texts without any term."""
    lexicon = FuzzyLexicon(model.stems)
    kept = [c for c in docs.columns if keep_text or c != text]

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[kept].copy()
            out[score] = [model.score(find_terms(t, lexicon)) for t in batch[text]]
            yield out

    return docs.mapInPandas(scored, docs.select(*kept).schema.add(score, "double"))
