import hashlib

import numpy as np
import pytest

from domusflow.llm.exact_duplicates import PerfectHash, duplicate_texts

SCHEMA = "doc_id long, text string, keep_id string, digest int"
# Texts made up for the test; the third column only has a clashing name.
HISTORY = ([(i, f"text {i % 40}", "x", 1) for i in range(100)]
           + [(500 + i, "a very frequent text", "x", 1) for i in range(300)]
           + [(7000, "long " * 30_000, "x", 1), (7001, "only here", "x", 1)])
ARRIVALS = ([(1000 + i, f"text {i % 60}", "x", 1) for i in range(100)]
            + [(2000 + i, "a very frequent text", "x", 1) for i in range(300)]
            + [(3000, None, "x", 1), (3001, "", "x", 1), (3002, "Text 1", "x", 1),
               (3003, "text 1 ", "x", 1), (4, "text 5", "x", 1), (3004, "long " * 30_000, "x", 1)]
            # Rows that repeat, with and without a key.
            + [(3005, "twice", "x", 1)] * 2 + [(None, "twice", "x", 1), (None, "no key", "x", 1)] * 2)


def check(rows, got):
    texts = {}
    for key, text, *_ in rows:
        texts.setdefault(text or "", []).append(key)
    assert len(got) == len(rows)
    by_text = {}
    for r in got:
        by_text.setdefault(r["text_sha256"], []).append(r)
    for text, keys in texts.items():
        group = by_text.pop(hashlib.sha256(text.encode()).hexdigest())
        last = max(keys, key=lambda k: (k is not None, k or 0))
        assert sorted(str(r["doc_id"]) for r in group) == sorted(map(str, keys))
        assert {(r["keep_id"], r["group_size"]) for r in group} == {(last, len(keys))}
        assert [r["doc_id"] for r in group if r["kept"]] == [last]
    assert not by_text


@pytest.mark.parametrize("per_shard", [100, 500_000])
def test_equal_texts_are_grouped_across_history_and_arrivals(spark, per_shard):
    out = duplicate_texts(spark.createDataFrame(HISTORY, SCHEMA),
                          spark.createDataFrame(ARRIVALS, SCHEMA), digests_per_shard=per_shard)
    check(HISTORY + ARRIVALS, out.collect())


@pytest.mark.parametrize("history, arrivals", [([], ARRIVALS), (HISTORY, []), ([], [])])
def test_either_side_may_be_empty(spark, history, arrivals):
    out = duplicate_texts(spark.createDataFrame(history, SCHEMA),
                          spark.createDataFrame(arrivals, SCHEMA))
    check(history + arrivals, out.collect())


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_the_hash_is_perfect_and_minimal(n):
    words = np.random.default_rng(1).integers(0, 2**63, (n, 4)).astype(np.uint64)
    assert sorted(PerfectHash.build(words).slots(words)) == list(range(n))
