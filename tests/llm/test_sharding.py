import zlib
from collections import Counter

from domusflow.llm.sharding import assign_shards, ring_owners, settle_ring

SCHEMA = "doc_id long, text string, shard string"


def test_counts_are_even_and_slots_gapless(spark):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 7), "x") for i in range(1003)]
    rows += [(None, "a", "x"), (None, None, "x"), (5, "same", "x"), (5, "same", "x")]
    out = assign_shards(spark.createDataFrame(rows, SCHEMA), shards=10).collect()
    assert len(out) == len(rows)
    counts = Counter(r["shard"] for r in out)
    assert set(counts) == set(range(10)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in out if r["shard"] == shard) == list(range(n))
    texts = Counter((i, t) for i, t, _ in rows)
    for r in out:
        assert any(r["doc_id"] == i and r["size"] == len((t or "").encode()) + 8
                   and r["text_crc32"] == zlib.crc32((t or "").encode()) for i, t in texts)


def test_empty_table(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0


def test_fewer_rows_than_shards(spark):
    out = assign_shards(spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], SCHEMA)).collect()
    assert len({r["shard"] for r in out}) == 2 and {r["slot"] for r in out} == {0}


def test_a_new_shard_takes_over_cells_only_for_itself():
    before, after = ring_owners(24, 256), ring_owners(25, 256)
    assert all(a == b or b == 24 for a, b in zip(before, after))


def test_a_new_shard_moves_few_rows():
    counts = {cell: 20 + cell % 5 for cell in range(1 << 14)}

    def homes(shards):
        return {(s.cell, rank): s.shard for s in settle_ring(counts, shards, 256)
                for rank in range(s.low, s.high)}

    before, after = homes(24), homes(25)
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.2  # an even deal by rank would move almost every row
