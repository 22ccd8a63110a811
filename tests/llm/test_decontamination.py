import hashlib
import random
import re

import pytest

from domusflow.llm.decontamination import contamination_report, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, items, window):
    for doc_id, text, *_ in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item, *_ in items:
            w = words(item)
            if item_id is None:
                continue
            for i in range(max(1, len(w) - window + 1) if w else 0):
                part = w[i:i + window]
                for j in range(len(own) - len(part) + 1):
                    if own[j:j + len(part)] == part:
                        hit.update(range(j, j + len(part)))
                        found.add(str(item_id))
        yield (doc_id, len(own), len(hit), len(found),
               hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)

    def text(n):
        return " ".join(rng.choice(["a", "B", "cé", "D'd", "E-e"]) for _ in range(n))

    items = [(i, text(rng.randrange(1, 9)), "x") for i in range(12)]
    items += [(100, None, "x"), (101, "", "x"), (None, "a b", "x"), (3, "twice used id", "x")]
    docs = [(i, text(rng.randrange(60)), "x") for i in range(60)]
    docs += [(70, None, "x"), (71, "", "x"), (None, text(30), "x"), (5, "a B cé", "x")]
    docs += [(80, "B! " * 30_000, "x"), (81, "twice USED id", "x")]
    return docs, items


@pytest.mark.parametrize("block_words", [2_000_000, 20])
def test_matches_brute_force(spark, rows, block_words):
    docs, items = rows
    got = contamination_report(spark.createDataFrame(docs, "doc_id long, text string, found string"),
                               spark.createDataFrame(items, "item_id long, text string, n string"),
                               window=5, block_words=block_words)
    expected = brute_force(docs, items, 5)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_removal_keeps_clean_rows_whole(spark, rows):
    docs, items = rows
    df = spark.createDataFrame(docs, "doc_id long, text string, found string")
    item_df = spark.createDataFrame(items, "item_id long, text string, n string")
    kept = remove_contaminated(df, item_df, window=5)
    clean = [d for d, r in zip(docs, brute_force(docs, items, 5)) if not r[-1]]
    assert kept.columns == df.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, clean))


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[0], "doc_id long, text string, found string")
    items = spark.createDataFrame(rows[1], "item_id long, text string, n string")
    assert contamination_report(docs.limit(0), items).count() == 0
    assert contamination_report(docs, items.limit(0)).where("contaminated").count() == 0
