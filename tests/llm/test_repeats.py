import hashlib
import random

from domusflow.llm.repeats import LENGTH, remove_repeats


def brute_force(docs):
    seen, out = set(), {}
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            window = data[i:i + LENGTH]
            if window in seen:
                removed[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(window)
        kept = bytes(b for b, r in zip(data, removed) if not r)
        spans = sum(bool(r) and not (i and removed[i - 1]) for i, r in enumerate(removed))
        out[doc_id] = (len(data), sum(removed), spans, hashlib.sha256(kept).hexdigest(), kept)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(8)

    def text(n, letters="abcdé \n"):
        return "".join(rng.choice(letters) for _ in range(n))

    passages = [text(rng.randrange(90, 400)) for _ in range(6)]
    docs = []
    for i in range(120):
        parts = [text(rng.randrange(120)) if rng.random() < 0.5 else
                 rng.choice(passages)[rng.randrange(20):] for _ in range(rng.randrange(6))]
        docs.append((i * 3 - 50, "".join(parts), "x"))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, "a" * 500, "x"), (1003, "ab" * 300, "x"),
             (1004, "a" * 99, "x"), (1005, "a" * 100, "x"), (1006, docs[50][1] * 3, "x"),
             (1007, text(97, "ab") * 5, "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, runs string")
    got = {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(df).collect()}
    assert got == brute_force(docs)


def test_text_longer_than_a_piece(spark):
    rng = random.Random(9)
    part = "".join(rng.choice("abcdefgh") for _ in range(300_000))
    docs = [(1, part, "x"), (2, "x" + part * 4 + "y", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, runs string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(df).collect()}
    assert got == {1: part.encode(), 2: b"xy"}


def test_repeated_and_missing_keys_keep_one_text(spark):
    rng = random.Random(10)
    one, other, last = ("".join(rng.choice("abcdefgh ") for _ in range(500)) for _ in range(3))
    docs = [(7, one), (7, one), (7, other), (3, "short"), (3, "short"), (9, one + other),
            (None, last), (None, last), (None, other)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = sorted(((r["doc_id"] or 99, bytes(r["kept"]).decode()) for r in remove_repeats(df).collect()))
    assert got == sorted([(7, one), (7, ""), (7, other), (3, "short"), (3, "short"), (9, ""),
                          (99, last), (99, ""), (99, "")])


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
