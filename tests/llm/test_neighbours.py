import numpy as np

from domusflow.llm.neighbours import hilbert_keys, nearest

SCHEMA = "vec_id long, embedding array<float>, rank string"


def exact(vectors, query, k):
    ids = np.array([i for i in vectors if i != query])
    distance = np.array([np.sqrt(((vectors[i] - vectors[query]) ** 2).sum()) for i in ids])
    return [int(ids[i]) for i in np.lexsort((ids, distance))[:k]]


def test_curve_visits_neighbouring_cells():
    for axes in (2, 3):
        cells = np.stack(np.meshgrid(*[np.arange(8)] * axes), -1).reshape(-1, axes)
        keys = hilbert_keys(cells, 3)
        steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
        assert len(set(keys)) == len(cells) and set(steps) == {1}


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(size=(2000, 16)).astype(np.float32).astype(float)))
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], SCHEMA)
    found = nearest(df, df.where("vec_id % 100 = 0"), k=5, least_rows=100).collect()
    hits = sum(r["vec_id"] in exact(vectors, r["query_id"], 5) for r in found)
    assert len(found) == 100 and hits >= 90


def test_odd_vectors_and_ties(spark):
    good = {i: [1.0, float(i % 3)] for i in range(12)}
    rows = [(i, v, "x") for i, v in good.items()] + [
        (20, None, "x"), (21, [0.0, 0.0], "x"), (22, [1.0, None], "x"),
        (23, [float("nan"), 1.0], "x"), (24, [float("inf"), 1.0], "x"), (25, [], "x"),
        (26, [1.0, 2.0, 3.0], "x"), (None, [1.0, 1.0], "x"), (0, good[0], "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = nearest(df, df, k=4).collect()
    vectors = {i: np.array(v) for i, v in good.items()}
    for query in good:
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in mine] == exact(vectors, query, 4)
        assert [r["rank"] for r in mine] == [1, 2, 3, 4]
    assert {r["query_id"] for r in found} == set(good)


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert nearest(df, df).count() == 0
