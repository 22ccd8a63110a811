"""How far the sources of a language differ in the words they use.

Every source gets a smoothed share of each common term.  Two shares differ by
their squared difference over their sum; a pair of sources by the sum of that
over all terms.  Most terms are absent from most sources, so the sum is not
taken term by term.  It starts as if every term were absent everywhere, and
is then corrected: once for each source and share, and once for each pair of
sources that have a term in common.  For these pairs the terms' shares, in the
order of the sources, are inserted in a frequent-pattern tree with the number of
terms that have them.  Terms with equal shares are one path, terms that begin
alike share its first nodes, and each node is compared once with each ancestor.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domusflow.llm.tables import materialize
from domusflow.operators.joins import bounded

# Letters A to Z in either case, and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
MIN_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000     # shares are whole numbers of this part
SMOOTHING = 2             # occurrences added to every term
BUFFERED_TERMS = 400_000  # counts a task holds before it passes them on

COUNTS = "lang string, source string, term string, n bigint, docs bigint"
PAIRS = "lang string, source string, other string, value bigint"


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of every term, per language and source, each
    counted once for all rows that a task holds at a time."""
    occurrences, documents = defaultdict(Counter), defaultdict(Counter)

    def flush() -> pd.DataFrame:
        parts = [pd.DataFrame({"lang": lang, "source": source, "term": list(counts),
                               "n": list(counts.values()),
                               "docs": [documents[lang, source][t] for t in counts]})
                 for (lang, source), counts in occurrences.items()]
        occurrences.clear()
        documents.clear()
        return pd.concat(parts)

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            # The lower case of bytes changes A to Z only.
            terms = TERM.findall(text.encode().lower().decode())
            occurrences[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, occurrences.values())) > BUFFERED_TERMS:
            yield flush()
    if occurrences:
        yield flush()


def _share(count: str, total: str) -> Column:
    """A term's smoothed share, exact: decimals keep the product whole."""
    return F.expr(f"1 + ({SCALE}BD * ({count} + {SMOOTHING})) div ({total} + {SMOOTHING} * terms)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def pair_corrections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What common terms add to the distance of two sources, beyond what each
    of the two adds alone.  A row of ``path`` holds, in the order of the sources,
    (source, share, share of absent terms); ``terms`` terms have this path."""
    for batch in batches:
        names: dict[tuple[str, str], int] = {}
        nodes: dict[tuple[int, int, int], int] = {}
        parent, of_source, share, absent, terms = [], [], [], [], []
        for lang, path, n in zip(batch["lang"], batch["path"], batch["terms"]):
            node = -1
            for entry in path:
                source = names.setdefault((lang, entry["source"]), len(names))
                key = (node, source, entry["share"])
                if key not in nodes:
                    nodes[key] = len(parent)
                    parent.append(node)
                    of_source.append(source)
                    share.append(entry["share"])
                    absent.append(entry["absent"])
                    terms.append(0)
                node = nodes[key]
                terms[node] += n
        up, of_source, p, z, m = (np.array(a, np.int64)
                                  for a in (parent, of_source, share, absent, terms))
        sums: Counter[int] = Counter()
        node = np.flatnonzero(up >= 0)
        above = up[node]
        while len(node):
            value = m[node] * (_distances(p[node], p[above]) - _distances(p[node], z[above])
                               - _distances(z[node], p[above]) + _distances(z[node], z[above]))
            pair = of_source[above] * len(names) + of_source[node]
            order = np.argsort(pair, kind="stable")
            keys, starts = np.unique(pair[order], return_index=True)
            for key, total in zip(keys.tolist(), np.add.reduceat(value[order], starts).tolist()):
                sums[key] += total
            above = up[above]
            node, above = node[above >= 0], above[above >= 0]
        if sums:
            label = list(names)
            yield pd.DataFrame([(*label[key // len(label)], label[key % len(label)][1], total)
                                for key, total in sums.items()],
                               columns=["lang", "source", "other", "value"])


def _ranked(items: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return items.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang",
                      source: str = "source", min_documents: int = MIN_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) of two parts.  ``pair``: every
    other source of the language and its distance, largest first.  ``term``: up
    to ``top_terms`` terms that the source uses more than its language does.

    Only terms in at least ``min_documents`` documents of the language count.
    Null texts, languages and sources are taken as ''.  A source without terms
    is compared like any other; in a language without common terms all
    distances are 0.  Ties go to the smaller item; repeated rows count each
    time; an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name)
                         for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    counts = (rows.mapInPandas(count_terms, COUNTS).groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    common = materialize(
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"),
             F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("docs") >= min_documents).drop("docs"))
    uses = common.select("lang", "term", "in_lang", F.inline("uses"))

    languages = common.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"),
                                           F.sum("in_lang").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources, _ = bounded(
        rows.select("lang", "source").distinct()
        .join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
        .na.fill(0, ["terms", "lang_total", "total"])
        .withColumn("absent", F.when(F.col("terms") > 0, _share("0", "total"))))

    shares = materialize(uses.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "terms", "absent", _share("n", "total").alias("share"),
        _share("in_lang", "lang_total").alias("lang_share")))
    telling = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"),
        _distance("share", "lang_share").alias("value"))
    return (_ranked(_source_pairs(sources, shares)).withColumn("part", F.lit("pair"))
            .unionByName(_ranked(telling).where(F.col("rank") <= top_terms)
                         .withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def _source_pairs(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of every two sources of a language, in both directions."""
    others = sources.select("lang", F.col("source").alias("other"),
                            F.col("absent").alias("other_absent"))
    different = F.col("source") != F.col("other")
    base = (sources.join(others, "lang").where(different).select(
        "lang", "source", "other",
        F.coalesce(F.col("terms") * _distance("absent", "other_absent"), F.lit(0))
        .alias("value")))
    # Terms of one source, as if the other source had none of them.
    alone = (shares.groupBy("lang", "source", "share", "absent")
             .agg(F.count(F.lit(1)).alias("n")).join(others, "lang").where(different)
             .select("lang", "source", "other",
                     (F.col("n") * (_distance("share", "other_absent")
                                    - _distance("absent", "other_absent"))).alias("value")))
    path = F.sort_array(F.collect_list(F.struct("source", "share", "absent")))
    paths = (shares.groupBy("lang", "term").agg(path.alias("path"))
             .groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms"))
             .repartitionByRange("lang", "path").sortWithinPartitions("lang", "path"))
    one_way = alone.unionByName(paths.mapInPandas(pair_corrections, PAIRS))
    turned = one_way.select("lang", F.col("other").alias("source"),
                            F.col("source").alias("other"), "value")
    return (base.unionByName(one_way).unionByName(turned)
            .groupBy("lang", "source", F.col("other").alias("item"))
            .agg(F.sum("value").alias("value")))
