import random
import re
import zlib
from collections import Counter

from domusflow.llm import spelling
from domusflow.llm.spelling import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n int"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(rows):
    counts = Counter()
    for key, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{key}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v)) if near[w] else None for w in words}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w], 0))
                  for w, n in words.items())


def found(df):
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0)
                  for r in df.collect())


def sample_rows():
    """Made-up words over few letters, so that many are alike."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randint(3, 9))) for _ in range(500)]
    words += ["colour", "Colour", "color", "colours", "collour"] * 3
    rows = [(i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(len(words))], k=100)), "x", 1)
            for i in range(150)]
    return rows + [(900, None, "x", 1), (901, "", "x", 1), (902, "x" * 50_000 + " 12 ab_cdéf", "x", 1),
                   (903, "colour, colour!", None, 1), (903, "colour, colour!", None, 1)]


def test_variants_match_a_comparison_of_all_words(spark):
    rows = sample_rows()
    got = found(spelling_variants(spark.createDataFrame(rows, SCHEMA)))
    assert got == expected(rows) and sum(r[1] != "" for r in got) > 20


def test_large_groups_are_compared_in_blocks(spark):
    words = spark.createDataFrame(
        sorted({w: n for w, _, _, n, _, _ in expected(sample_rows())}.items()), "word string, n long")
    def rows(df):
        return sorted((r["word"], r["n_near"], r["best"]) for r in df.collect())
    whole = rows(near_words(words))
    assert whole and rows(near_words(words, group_words=50, block_words=7)) == whole


def test_bit_sets_larger_than_a_step(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BITSET_CELLS", 1)
    pdf = spelling.pd.DataFrame({"word": ["abcde", "abcdx", "abcdef", "zbcde"], "n": [3, 9, 5, 6],
                                 "shorter": 5, "by_last": False, "block": 0})
    out = spelling.compare_group(pdf).set_index("word")
    assert out["n_near"].to_dict() == {"abcde": 2, "abcdx": 1, "abcdef": 1}
    assert out["best"]["abcde"] == "abcdx"


def test_no_words(spark):
    for rows in ([], [(1, None, "x", 1), (2, "one two", "x", 1)]):
        assert spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect() == []
