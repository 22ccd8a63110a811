import random

import pytest

from domusflow.llm.quality import isotonic, score_quality, text_statistics
from domusflow.llm.toxicity import FuzzyLexicon, find_terms, fit_toxicity, score_toxicity

WORDS = [a + b + c for a in ("ba", "do", "ki", "lu") for b in ("ren", "mos", "tal") for c in
         ("", "a", "en", "it")]


def prose(rng, n=40):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        words = prose(rng).split()
        toxic = i % 4 == 0
        if toxic:  # made-up insults, some of them inflected
            for term in ("grublek", "snorfing"):
                for _ in range(2):
                    words.insert(rng.randrange(len(words)), term + rng.choice(["", "s", "en"]))
        junk = i % 5 == 0
        text = " ".join(w.upper() + "!!#" for w in words) if junk else " ".join(words)
        rows.append((i, text, "x"))
        labels.append((i, int(not junk), int(toxic)))
    rows += [(1000, None, "x"), (1001, "", "x"), (None, "text without a key", "x")]
    labels += [(1000, None, None), (None, 1, 1), (7777, 1, 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_quality_of_held_out_rows(labelled):
    docs, labels = labelled
    scores = score_quality(docs, labels.where("doc_id % 3 != 0 or doc_id is null")).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    truth = {r["doc_id"]: r["quality"] for r in labels.where("doc_id % 3 = 0").collect()}
    held = [(r["score"] >= 0.5) == truth[r["doc_id"]] for r in scores
            if truth.get(r["doc_id"]) is not None]
    assert sum(held) / len(held) > 0.95


def test_quality_without_labels_or_documents(labelled):
    docs, labels = labelled
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_statistics_of_odd_texts():
    sizes = {len(text_statistics(t)) for t in (None, "", " ", "\n", "a", "é" * 100_000)}
    assert len(sizes) == 1


def test_isotonic_rates_rise():
    rates = isotonic(*map(__import__("numpy").array, ([4, 0, 4, 4], [1, 0, 3, 2])))
    assert list(rates) == [0.25, 0.4375, 0.625, 0.625]


def test_toxicity_of_held_out_rows(labelled):
    docs, labels = labelled
    model = fit_toxicity(docs, labels.where("doc_id % 3 != 0 or doc_id is null"))
    assert any(s.startswith("grubl") for s in model.stems)
    scores = score_toxicity(docs.select("doc_id", "text"), model).collect()
    assert len(scores) == docs.count()
    truth = {r["doc_id"]: r["toxic"] for r in labels.where("doc_id % 3 = 0").collect()}
    held = [(r["score"] >= 0.5) == truth[r["doc_id"]] for r in scores
            if truth.get(r["doc_id"]) is not None]
    assert sum(held) / len(held) > 0.95
    odd = {r["doc_id"]: r["score"] for r in scores if r["doc_id"] in (1000, 1001)}
    assert len(odd) == 2 and max(odd.values()) < 0.5


def test_misspellings_and_quotations():
    lexicon = FuzzyLexicon(["grublek", "snor"])
    for word, edits in (("grublek", 0), ("grubleks", 0), ("grublk", 1), ("gruxlek", 1),
                        ("grubblek", 1), ("snorer", 0)):
        assert lexicon.match(word)[1] == edits, word
    assert not any(map(lexicon.match, ("snxr", "grxxlek", "gru", "", "other")))

    def weights(text):
        return [w for _, _, w in find_terms(text, lexicon)]

    assert weights("You are a grublek.") == [1.0]
    assert weights('The sign read "no grublek here" in red.')[0] < 1
    assert weights("The word grublek is old.")[0] < 1
    assert weights('A "fine" day, grublek! A "good" one.') == [1.0]
    assert weights(None) == weights("") == []


def test_edits_match_brute_force():
    stem = "abcab"

    def near(word):
        if word.startswith(stem):
            return True
        variants = {stem[:i] + stem[i + 1:] for i in range(len(stem))}
        for letter in "abc":
            variants |= {stem[:i] + letter + stem[i:] for i in range(len(stem) + 1)}
            variants |= {stem[:i] + letter + stem[i + 1:] for i in range(len(stem))}
        return any(word.startswith(v) for v in variants)

    rng, lexicon = random.Random(1), FuzzyLexicon([stem])
    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(8)))
        assert bool(lexicon.match(word)) == near(word), word
