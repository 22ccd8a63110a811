import random
import re
from collections import Counter, defaultdict

from domusflow.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string, rank int"


def expected(rows, min_documents=10):
    counts, groups, documents = defaultdict(Counter), set(), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        sources = sorted(s for g, s in groups if g == lang)

        def shares(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))

        def f(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(p[s][t], q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out += [(lang, s, part, item, value, rank + 1)
                        for rank, (item, value) in enumerate(items[:most])]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def test_distances_match_a_sum_over_all_terms(spark):
    rng = random.Random(3)
    words = [a + b for a in "abcdeÄß" for b in ("x", "Yo", "z", "ñu", "k")]
    rows = []
    for i in range(400):
        source = None if i % 50 == 0 else f"s{min(i % 9, 5)}"
        lang = ("en", "en", "de", None)[i % 4]
        rows.append((i, " ".join(rng.choices(words, [1 / (1 + (j * (i % 9 + 1)) % 35)
                                                     for j in range(35)], k=20)) + " 12-3",
                     lang, source, "x", 1))
    rows += [(500, None, "en", "silent", "x", 1), (501, "", "xx", "a", "x", 1),
             (502, "rare words", "xx", "b", "x", 1), (503, "ax " * 40_000, "en", "s1", "x", 1)]
    rows += rows[:5]
    got = found(source_divergence(spark.createDataFrame(rows, SCHEMA)))
    assert got == expected(rows)
    assert ("xx", "a", "pair", "b", 0, 1) in got


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
